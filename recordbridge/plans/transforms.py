"""Scan, filter, clean and export jobs over a snapshot folder, with their SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordbridge.functions import text as T
from recordbridge.functions.periods import filter_period as _filter_period
from recordbridge.operators import transforms as O
from recordbridge.operators.crosswalk import XW_COLUMNS
from recordbridge.plans.migration import persist
from recordbridge.session import run_dir
from recordbridge.sources import crosswalk_io as io
from recordbridge.sources.sinks import delete_matching as _delete_matching
from recordbridge.sources.sinks import export_json as _export_json
from recordbridge.sources.snapshot import read_table
from recordbridge.sources.snapshot import scan_snapshot as _scan_snapshot

AS_OF = "2025-12-31"


def scan_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Active products with the declared columns, after a schema check."""
    return _scan_snapshot(spark, folder, "product", ["id", "default_code", "name", "active"])


SCAN_SNAPSHOT_SQL = "SELECT id, default_code, name, active FROM product WHERE active"


def search_records(spark: SparkSession, folder: str) -> DataFrame:
    """Active partners whose name contains 'công ty' (any case), by name then id, first page of 80."""
    partners = read_table(spark, folder, "partner")
    where = O.domain_predicate([("name", "ilike", "công ty"), ("active", "=", True)])
    return O.search_records(partners, where, ["id", "name"], [("name", "asc"), ("id", "asc")], limit=80, offset=0)


SEARCH_RECORDS_SQL = """
WITH m AS (SELECT id, name FROM partner WHERE lower(name) LIKE '%công ty%' AND active)
SELECT id, name, (SELECT CAST(COUNT(*) AS BIGINT) FROM m) AS total
FROM m ORDER BY name ASC NULLS LAST, id ASC LIMIT 80
"""


def filter_related(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger lines on accounts whose code starts with '13' (receivables, input VAT)."""
    lines = read_table(spark, folder, "move_line")
    accounts = read_table(spark, folder, "account_account")
    return O.filter_related(lines, "account_id", accounts, F.col("code").like("13%")).select(
        "id", "account_id", "balance"
    )


FILTER_RELATED_SQL = """
SELECT id, account_id, balance FROM move_line
WHERE account_id IN (SELECT id FROM account_account WHERE code LIKE '13%')
"""

FILTER_PERIOD = "this_quarter"


def filter_period(spark: SparkSession, folder: str) -> DataFrame:
    """Orders dated in the quarter that ends with the as-of day."""
    orders = read_table(spark, folder, "sale_order")
    return _filter_period(orders, "date_order", FILTER_PERIOD, AS_OF).select("id", "date_order")


FILTER_PERIOD_SQL = """
SELECT id, date_order FROM sale_order
WHERE date_order >= TIMESTAMP '2025-10-01' AND date_order < TIMESTAMP '2026-01-01'
"""

# Time zone aliases and partner types renamed in the new version.
TZ_ALIASES = {"Asia/Saigon": "Asia/Ho_Chi_Minh"}
PARTNER_TYPES = {"private": "contact"}


def recode_values(spark: SparkSession, folder: str) -> DataFrame:
    partners = read_table(spark, folder, "partner")
    return partners.select("id", T.recode("tz", TZ_ALIASES).alias("tz"), T.recode("type", PARTNER_TYPES).alias("type"))


RECODE_VALUES_SQL = """
SELECT id, CASE WHEN tz = 'Asia/Saigon' THEN 'Asia/Ho_Chi_Minh' ELSE tz END AS tz,
       CASE WHEN type = 'private' THEN 'contact' ELSE type END AS type
FROM partner
"""


def split_product_type(spark: SparkSession, folder: str) -> DataFrame:
    return O.split_product_type(read_table(spark, folder, "product")).select("id", "type", "is_storable")


SPLIT_PRODUCT_TYPE_SQL = """
SELECT id, CASE WHEN detailed_type = 'service' THEN 'service' ELSE 'consu' END AS type,
       COALESCE(detailed_type = 'product', false) AS is_storable
FROM product
"""


def convert_units(spark: SparkSession, folder: str) -> DataFrame:
    """Quantities of products sold by the kilogram (unit 12) restated in grams (unit 13)."""
    lines = read_table(spark, folder, "sale_order_line")
    products = read_table(spark, folder, "product")
    return O.convert_units(lines, products, 12, 13, 1000).select("id", "product_uom_qty", "uom_id")


CONVERT_UNITS_SQL = """
SELECT l.id,
       CAST(CASE WHEN p.uom_id = 12 THEN ROUND(l.product_uom_qty * 1000, 2) ELSE l.product_uom_qty END AS DECIMAL(18,4))
         AS product_uom_qty,
       CAST(CASE WHEN p.uom_id = 12 THEN 13 ELSE p.uom_id END AS BIGINT) AS uom_id
FROM sale_order_line l LEFT JOIN product p ON p.id = l.product_id
"""


def sanitize_identifier(spark: SparkSession, folder: str) -> DataFrame:
    partners = read_table(spark, folder, "partner")
    return partners.filter(F.col("vat").isNotNull()).select("id", T.sanitize_identifier("vat").alias("vat_clean"))


SANITIZE_IDENTIFIER_SQL = r"""
SELECT id, regexp_replace(vat, '[^\p{L}\p{N} -]', '', 'g') AS vat_clean FROM partner WHERE vat IS NOT NULL
"""


def fill_defaults(spark: SparkSession, folder: str) -> DataFrame:
    """Message audit date falls back to the message date, subtype to 1, body to ''."""
    messages = read_table(spark, folder, "mail_message")
    out = O.fill_defaults(messages, {"create_date": F.col("date"), "subtype_id": 1, "body": ""})
    return out.select("id", "create_date", F.col("subtype_id").cast("bigint"), "body")


FILL_DEFAULTS_SQL = """
SELECT id, COALESCE(create_date, date) AS create_date, CAST(COALESCE(subtype_id, 1) AS BIGINT) AS subtype_id,
       COALESCE(body, '') AS body
FROM mail_message
"""

CHATTER_EXPORT_COLUMNS = ["id", "model", "res_id", "date", "message_type", "author_id", "body"]


def dedupe_chatter_export(spark: SparkSession, folder: str) -> DataFrame:
    """Drop rows an interrupted export wrote twice; ids whose copies differ are quarantined."""
    messages = read_table(spark, folder, "mail_message")
    result = O.dedupe_export(messages, "id")
    path = run_dir(spark, "dedupe_chatter_export")
    result.quarantined.write.mode("overwrite").parquet(f"{path}/quarantine")
    return persist(result.rows, f"{path}/mail_message").select(*CHATTER_EXPORT_COLUMNS)


DEDUPE_CHATTER_EXPORT_SQL = """
WITH d AS (SELECT DISTINCT * FROM mail_message),
ok AS (SELECT id FROM d GROUP BY id HAVING COUNT(*) = 1)
SELECT id, model, res_id, date, message_type, author_id, body FROM d WHERE id IN (SELECT id FROM ok)
"""


def delete_matching(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines left after deleting the note lines (no product) by (order, sequence)."""
    lines = read_table(spark, folder, "sale_order_line")
    keys = lines.filter(F.col("product_id").isNull()).select("order_id", "sequence")
    return _delete_matching(lines, keys, ["order_id", "sequence"]).select("id", "order_id", "sequence", "product_id")


DELETE_MATCHING_SQL = """
SELECT l.id, l.order_id, l.sequence, l.product_id FROM sale_order_line l
WHERE NOT EXISTS (SELECT 1 FROM sale_order_line k
                  WHERE k.product_id IS NULL AND k.order_id = l.order_id AND k.sequence = l.sequence)
"""


def export_json(spark: SparkSession, folder: str) -> DataFrame:
    """Accounting documents as JSON lines; returns the written line per id."""
    moves = read_table(spark, folder, "account_move")
    path = run_dir(spark, "export_json")
    _export_json(moves, f"{path}/account_move.jsonl", key="id")
    lines = spark.read.text(f"{path}/account_move.jsonl")
    return lines.select(F.get_json_object("value", "$.id").cast("bigint").alias("id"), F.col("value").alias("json"))


def write_crosswalk(spark: SparkSession, folder: str) -> DataFrame:
    """Crosswalk saved partitioned by model and as nested JSON; entries per model."""
    xw = read_table(spark, folder, "id_map").select(*XW_COLUMNS)
    path = run_dir(spark, "write_crosswalk")
    io.write_crosswalk_table(xw, f"{path}/table")
    io.write_crosswalk_json(xw, f"{path}/json")
    stored = io.read_crosswalk_table(spark, f"{path}/table")
    return stored.groupBy("model").agg(F.count(F.lit(1)).alias("entries"))


WRITE_CROSSWALK_SQL = "SELECT model, CAST(COUNT(*) AS BIGINT) AS entries FROM id_map GROUP BY model"


def write_model_reports(spark: SparkSession, folder: str) -> DataFrame:
    """One CSV of mappings per model, sorted by source id; returns the summary."""
    xw = read_table(spark, folder, "id_map").select(*XW_COLUMNS)
    path = run_dir(spark, "write_model_reports")
    summary = io.write_model_reports(xw, f"{path}/csv")
    return persist(summary, f"{path}/summary")


WRITE_MODEL_REPORTS_SQL = """
SELECT model, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(DISTINCT dst_id) AS BIGINT) AS targets
FROM id_map GROUP BY model
"""

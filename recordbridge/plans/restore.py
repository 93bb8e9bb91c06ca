"""Jobs that restore taxes, names and authors from the old version, and check references, each with the SQL that states its result.

What a loader has to apply (links, amounts, patches) is written to a fresh run folder.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordbridge.operators import crosswalk as X
from recordbridge.operators import links as K
from recordbridge.operators import restore as R
from recordbridge.operators import taxes as T
from recordbridge.plans.migration import persist
from recordbridge.plans.operations import records
from recordbridge.session import run_dir
from recordbridge.sources.snapshot import read_table

_XW_SQL = "xw AS (SELECT model, src_id, MAX(dst_id) AS dst_id FROM id_map GROUP BY model, src_id)"


# ---------------------------------------------------------------- product taxes

def sync_product_taxes(spark: SparkSession, folder: str) -> DataFrame:
    """Changes that make the taxes of all target products equal those of their sources; writes the resulting links and counts per tax."""
    xw = read_table(spark, folder, "id_map")
    mapped = lambda df, column, model, name: X.remap_foreign_key(df, column, X.entries(xw, model), "drop", out_col=name)
    source = records(spark, folder, "product_tax").select("product_tmpl_id", "tax_id", "type_tax_use")
    expected = mapped(mapped(source, "product_tmpl_id", "product.template", "product_id"), "tax_id", "account.tax", "new_tax")
    expected = expected.select("product_id", "type_tax_use", F.col("new_tax").alias("tax_id"))
    present = records(spark, folder, "target_product_tax").select(F.col("product_tmpl_id").alias("product_id"), "type_tax_use", "tax_id")
    path = run_dir(spark, "sync_product_taxes")
    changes = persist(K.link_changes(expected, present), f"{path}/changes")
    expected.dropna().distinct().write.parquet(f"{path}/links")
    changes.groupBy("tax_id", "action").count().write.parquet(f"{path}/changes_per_tax")
    return changes


SYNC_PRODUCT_TAXES_SQL = f"""
WITH {_XW_SQL},
want AS (
  SELECT p.dst_id AS product_id, f.type_tax_use, t.dst_id AS tax_id FROM further_record f
  JOIN xw p ON p.model = 'product.template' AND p.src_id = f.product_tmpl_id JOIN xw t ON t.model = 'account.tax' AND t.src_id = f.tax_id
  WHERE f.kind = 'product_tax' AND f.type_tax_use IS NOT NULL
), have AS (
  SELECT product_tmpl_id AS product_id, type_tax_use, tax_id FROM further_record
  WHERE kind = 'target_product_tax' AND product_tmpl_id IS NOT NULL AND type_tax_use IS NOT NULL AND tax_id IS NOT NULL
)
SELECT *, 'add' AS action FROM (SELECT * FROM want EXCEPT SELECT * FROM have)
UNION ALL SELECT *, 'remove' FROM (SELECT * FROM have EXCEPT SELECT * FROM want)
"""


# ---------------------------------------------------------------- order taxes

def repair_order_taxes(spark: SparkSession, folder: str) -> DataFrame:
    """Tax links, line taxes and totals of every migrated order; writes all three."""
    xw = read_table(spark, folder, "id_map")
    lines = T.repair_line_taxes(
        read_table(spark, folder, "sale_order_line"),
        records(spark, folder, "target_sale_order_line"),
        records(spark, folder, "target_sale_order_line_tax").select("line_id", "tax_id"),
        read_table(spark, folder, "account_tax"),
        X.entries(read_table(spark, folder, "id_map_later"), "sale.order.line"),
        X.entries(xw, "account.tax"),
    )
    path = run_dir(spark, "repair_order_taxes")
    lines = persist(lines, f"{path}/line_taxes")
    lines.select("line_id", F.explode("taxes").alias("tax_id")).write.parquet(f"{path}/links")
    orders = X.entries(xw, "sale.order").select(F.col("dst_id").alias("order_id")).distinct()
    return persist(T.order_totals(orders, lines), f"{path}/order_totals")


REPAIR_ORDER_TAXES_SQL = f"""
WITH {_XW_SQL},
lx AS (SELECT src_id, MAX(dst_id) AS dst_id FROM id_map_later WHERE model = 'sale.order.line' GROUP BY src_id),
s AS (
  SELECT lx.dst_id AS line_id, arg_max(l.id, l.id) AS src_id FROM sale_order_line l JOIN lx ON lx.src_id = l.id GROUP BY lx.dst_id
), own AS (
  SELECT DISTINCT s.line_id, f.order_id, s.src_id FROM s JOIN further_record f ON f.kind = 'target_sale_order_line' AND f.id = s.line_id
), rates AS (SELECT t.dst_id, arg_max(a.amount, a.id) AS rate FROM xw t JOIN account_tax a ON a.id = t.src_id WHERE t.model = 'account.tax' GROUP BY t.dst_id),
x AS (
  SELECT DISTINCT o.line_id, t.dst_id AS tax_id FROM own o JOIN (SELECT id, UNNEST(tax_ids) AS tax_id FROM sale_order_line) l ON l.id = o.src_id
  JOIN xw t ON t.model = 'account.tax' AND t.src_id = l.tax_id JOIN rates r ON r.dst_id = t.dst_id
), n AS (SELECT x.line_id, list(x.tax_id ORDER BY x.tax_id) AS taxes, SUM(r.rate) AS rate FROM x JOIN rates r ON r.dst_id = x.tax_id GROUP BY x.line_id),
h AS (
  SELECT line_id, list(DISTINCT tax_id ORDER BY tax_id) AS taxes FROM further_record
  WHERE kind = 'target_sale_order_line_tax' AND line_id IS NOT NULL AND tax_id IS NOT NULL GROUP BY line_id
), v AS (
  SELECT o.order_id, l.price_subtotal AS untaxed, CAST(l.price_subtotal * COALESCE(n.rate, 0) AS DECIMAL(38,6)) AS cents,
         COALESCE(n.taxes, []) <> COALESCE(h.taxes, []) AS relinked
  FROM own o JOIN sale_order_line l ON l.id = o.src_id LEFT JOIN n ON n.line_id = o.line_id LEFT JOIN h ON h.line_id = o.line_id
), w AS (
  SELECT order_id, COUNT(*) AS lines, COUNT(*) FILTER (WHERE relinked) AS relinked, SUM(untaxed) AS untaxed,
         SUM((FLOOR(cents) + CASE WHEN cents - FLOOR(cents) > 0.5 THEN 1 WHEN cents - FLOOR(cents) < 0.5 THEN 0
                                  WHEN CAST(FLOOR(cents) AS HUGEINT) % 2 = 0 THEN 0 ELSE 1 END) / 100) AS tax
  FROM v GROUP BY order_id
)
SELECT o.dst_id AS order_id, COALESCE(w.lines, 0) AS lines, COALESCE(w.relinked, 0) AS relinked,
       CAST(COALESCE(w.untaxed, 0) AS DECIMAL(18,2)) AS amount_untaxed, CAST(COALESCE(w.tax, 0) AS DECIMAL(18,2)) AS amount_tax,
       CAST(COALESCE(w.untaxed, 0) + COALESCE(w.tax, 0) AS DECIMAL(18,2)) AS amount_total
FROM (SELECT DISTINCT dst_id FROM xw WHERE model = 'sale.order') o LEFT JOIN w ON w.order_id = o.dst_id
"""


# ---------------------------------------------------------------- names, salespersons, authors

def restore_invoice_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Names and salespersons of all migrated moves as the old version has them; writes the patch of those that change."""
    found = R.restore_invoice_headers(
        read_table(spark, folder, "account_move"), read_table(spark, folder, "target_account_move"), read_table(spark, folder, "id_map")
    )
    path = run_dir(spark, "restore_invoice_headers")
    found = persist(found, f"{path}/headers")
    found.where("changed").drop("changed").write.parquet(f"{path}/patch")
    return found


RESTORE_INVOICE_HEADERS_SQL = rf"""
WITH {_XW_SQL},
s AS (
  SELECT x.dst_id, m.invoice_user_id, CASE WHEN m.move_type IN ('out_invoice', 'in_invoice', 'out_refund', 'in_refund')
         THEN NULLIF(NULLIF(regexp_replace(m.name, '^\s+|\s+$', '', 'g'), ''), '/') END AS name
  FROM xw x JOIN account_move m ON m.id = x.src_id WHERE x.model = 'account.move'
  QUALIFY ROW_NUMBER() OVER (PARTITION BY x.dst_id ORDER BY m.id DESC) = 1
), v AS (
  SELECT t.id, t.name AS old_name, t.invoice_user_id AS old_user, COALESCE(s.name, t.name) AS name,
         CASE WHEN s.invoice_user_id IS NULL THEN t.invoice_user_id ELSE COALESCE(u.dst_id, 2) END AS invoice_user_id
  FROM target_account_move t LEFT JOIN s ON s.dst_id = t.id LEFT JOIN xw u ON u.model = 'res.users' AND u.src_id = s.invoice_user_id
)
SELECT id, name, invoice_user_id, name IS DISTINCT FROM old_name OR invoice_user_id IS DISTINCT FROM old_user AS changed FROM v
"""

#: Models whose authors are restored, and their tables.
AUTHORED = {"res.partner": "partner", "product.template": "product", "sale.order": "sale_order", "account.move": "account_move"}
_AUTHOR_COLUMNS = ["id", "create_uid", "write_uid", "create_date", "write_date"]


def restore_authorship(spark: SparkSession, folder: str) -> DataFrame:
    """Creators, last writers and dates of migrated partners, products, orders and moves; writes a patch and a count per model."""
    xw, path = read_table(spark, folder, "id_map"), run_dir(spark, "restore_authorship")
    found = []
    for model, table in AUTHORED.items():
        rows = read_table(spark, folder, table)
        # Only partners name their last writer, and only partners and moves their creator.
        rows = rows.select(*[c for c in _AUTHOR_COLUMNS if c in rows.columns])
        found.append(persist(R.restore_authorship(rows, model, xw), f"{path}/{model.replace('.', '_')}"))
    whole = reduce(DataFrame.unionAll, found)
    whole.groupBy("model").count().write.parquet(f"{path}/patched_per_model")
    return whole


def _authors_sql(model: str, table: str, creator: str, writer: str) -> str:
    user = lambda c: "CAST(NULL AS BIGINT)" if c == "NULL" else f"CAST(COALESCE((SELECT u.dst_id FROM xw u WHERE u.model = 'res.users' AND u.src_id = r.{c}), 2) AS BIGINT)"
    return f"""
SELECT '{model}' AS model, x.dst_id AS id, {user(creator)} AS create_uid, {user(writer)} AS write_uid,
       date_trunc('second', r.create_date) AS create_date, date_trunc('second', r.write_date) AS write_date
FROM xw x JOIN {table} r ON r.id = x.src_id WHERE x.model = '{model}'
QUALIFY ROW_NUMBER() OVER (PARTITION BY x.dst_id ORDER BY r.id DESC) = 1
"""


RESTORE_AUTHORSHIP_SQL = f"WITH {_XW_SQL} " + " UNION ALL ".join(
    f"(SELECT * FROM ({sql}))" for sql in (
        _authors_sql("res.partner", "partner", "create_uid", "write_uid"), _authors_sql("product.template", "product", "NULL", "NULL"),
        _authors_sql("sale.order", "sale_order", "NULL", "NULL"), _authors_sql("account.move", "account_move", "create_uid", "NULL"),
    )
)


# ---------------------------------------------------------------- references

#: Table, column, table referred to, and whether every row needs it.
REFERENCES = (
    ("sale_order", "partner_id", "partner", True),
    ("account_move", "partner_id", "partner", False),
    ("stock_picking", "partner_id", "partner", False),
    ("sale_order_line", "product_id", "product", False),
    ("stock_move", "product_id", "product_product", False),
    ("mrp_production", "product_id", "product_product", False),
    ("move_line", "account_id", "account_account", False),
)
_KINDS = ("stock_picking", "stock_move", "mrp_production", "product_product")


def reference_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, empty and broken references of the business tables."""
    read = lambda name, column: (records(spark, folder, name) if name in _KINDS else read_table(spark, folder, name)).select(column)
    references = [(f"{table}.{column}", read(table, column), required) for table, column, _, required in REFERENCES]
    to = {f"{table}.{column}": target for table, column, target, _ in REFERENCES}
    return K.reference_integrity(references, {name: read(name, "id") for name in set(to.values())}, to)


def _reference_sql(table: str, column: str, target: str, required: bool) -> str:
    source = lambda name: f"(SELECT * FROM further_record WHERE kind = '{name}')" if name in _KINDS else name
    broken = f"COUNT(*) FILTER (WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT id FROM {source(target)}))"
    broken += f" + COUNT(*) FILTER (WHERE {column} IS NULL)" if required else ""
    return f"""
SELECT '{table}.{column}' AS reference, COUNT(*) AS rows, COUNT(*) FILTER (WHERE {column} IS NULL) AS empty, {broken} AS broken,
       CASE WHEN {broken} = 0 THEN 'ok' ELSE 'fail' END AS status
FROM {source(table)}
"""


REFERENCE_INTEGRITY_SQL = " UNION ALL ".join(_reference_sql(*r) for r in REFERENCES)

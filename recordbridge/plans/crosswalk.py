"""Crosswalk jobs over a snapshot folder: remapping references, inverting, pairing and de-duplicating.

Each job reads the snapshot and its crosswalk (``id_map``) and returns the
rewritten references or the derived mapping; the ``*_SQL`` constants state
the same results in plain SQL.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordbridge.functions import text as T
from recordbridge.operators import crosswalk as X
from recordbridge.operators import dedupe as D
from recordbridge.plans.migration import persist
from recordbridge.plans.operations import records
from recordbridge.session import run_dir
from recordbridge.sources.snapshot import read_table


def _xw(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "id_map")


def remap_foreign_key(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger line partners rewritten into the target id space; unmapped ids become NULL."""
    lines = read_table(spark, folder, "move_line").select("id", "partner_id")
    out = X.remap_foreign_key(lines, "partner_id", X.entries(_xw(spark, folder), "res.partner"), "null", out_col="partner_dst_id")
    return out.select("id", "partner_dst_id")


REMAP_FOREIGN_KEY_SQL = """
WITH pm AS (SELECT src_id, MAX(dst_id) AS dst_id FROM id_map WHERE model = 'res.partner' GROUP BY src_id)
SELECT l.id, pm.dst_id AS partner_dst_id FROM move_line l LEFT JOIN pm ON pm.src_id = l.partner_id
"""


def remap_polymorphic(spark: SparkSession, folder: str) -> DataFrame:
    """Chatter record references rewritten through the crosswalk of each message's model."""
    msgs = read_table(spark, folder, "mail_message").select("id", "model", "res_id")
    out = X.remap_polymorphic(msgs, "model", "res_id", _xw(spark, folder), "res_dst_id")
    return out.select("id", "model", "res_dst_id")


REMAP_POLYMORPHIC_SQL = """
WITH xm AS (SELECT model, src_id, MAX(dst_id) AS dst_id FROM id_map GROUP BY model, src_id)
SELECT m.id, m.model, xm.dst_id AS res_dst_id
FROM mail_message m LEFT JOIN xm ON xm.model = m.model AND xm.src_id = m.res_id
"""


def remap_many_to_many(spark: SparkSession, folder: str) -> DataFrame:
    """Order line tax sets mapped to target taxes; a set is replaced only when something maps."""
    lines = read_table(spark, folder, "sale_order_line").select("id", "tax_ids")
    out = X.remap_many_to_many(lines, "id", "tax_ids", X.entries(_xw(spark, folder), "account.tax"))
    return out.select("id", F.col("mapped").alias("tax_dst_ids"), "replaced")


REMAP_MANY_TO_MANY_SQL = """
WITH tm AS (SELECT src_id, MAX(dst_id) AS dst_id FROM id_map WHERE model = 'account.tax' GROUP BY src_id),
m AS (
  SELECT l.id, list_sort(list_distinct(list(tm.dst_id))) AS s
  FROM (SELECT id, UNNEST(tax_ids) AS tax_id FROM sale_order_line) l JOIN tm ON tm.src_id = l.tax_id GROUP BY l.id
)
SELECT l.id, COALESCE(m.s, CAST([] AS BIGINT[])) AS tax_dst_ids, COALESCE(len(m.s), 0) > 0 AS replaced
FROM sale_order_line l LEFT JOIN m ON m.id = l.id
"""


def invert_crosswalk(spark: SparkSession, folder: str) -> DataFrame:
    """Target-to-source lookup of the whole crosswalk."""
    return X.invert_crosswalk(_xw(spark, folder)).select("model", "dst_id", "src_id")


INVERT_CROSSWALK_SQL = "SELECT model, dst_id, MAX(src_id) AS src_id FROM id_map GROUP BY model, dst_id"


def match_by_position(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger lines of mapped moves paired by rank within the move."""
    return X.match_by_position(
        read_table(spark, folder, "move_line").select("id", "move_id"),
        read_table(spark, folder, "target_move_line").select("id", "move_id"),
        X.entries(_xw(spark, folder), "account.move"),
    )


MATCH_BY_POSITION_SQL = """
WITH mm AS (SELECT src_id, MAX(dst_id) AS dst_id FROM id_map WHERE model = 'account.move' GROUP BY src_id),
s AS (SELECT id, move_id, ROW_NUMBER() OVER (PARTITION BY move_id ORDER BY id) AS pos FROM move_line),
t AS (SELECT id, move_id, ROW_NUMBER() OVER (PARTITION BY move_id ORDER BY id) AS pos FROM target_move_line)
SELECT s.id AS src_id, t.id AS dst_id, s.move_id, CAST(s.pos AS BIGINT) AS position
FROM s JOIN mm ON mm.src_id = s.move_id JOIN t ON t.move_id = mm.dst_id AND t.pos = s.pos
"""


def derive_group_crosswalk(spark: SparkSession, folder: str) -> DataFrame:
    """Settlement group pairs: a source group maps where its mapped line pair is settled in the target too."""
    return X.derive_group_crosswalk(
        read_table(spark, folder, "partial_reconcile"),
        read_table(spark, folder, "target_partial_reconcile"),
        X.entries(_xw(spark, folder), "account.move.line"),
    )


DERIVE_GROUP_CROSSWALK_SQL = """
WITH lm AS (SELECT src_id, MAX(dst_id) AS dst_id FROM id_map WHERE model = 'account.move.line' GROUP BY src_id),
t AS (
  SELECT debit_move_id, credit_move_id, arg_max(full_reconcile_id, id) AS g FROM target_partial_reconcile
  WHERE full_reconcile_id IS NOT NULL GROUP BY ALL
)
SELECT p.full_reconcile_id AS src_group_id, arg_max(t.g, p.id) AS dst_group_id
FROM partial_reconcile p JOIN lm d ON d.src_id = p.debit_move_id JOIN lm c ON c.src_id = p.credit_move_id
JOIN t ON t.debit_move_id = d.dst_id AND t.credit_move_id = c.dst_id
WHERE p.full_reconcile_id IS NOT NULL GROUP BY p.full_reconcile_id
"""


def retry_rejected(spark: SparkSession, folder: str) -> DataFrame:
    """Partners whose tax id the new version rejects: created without it, then patched with the cleaned value.

    Writes the created rows (tax id left empty) and the patch of cleaned
    tax ids to the run folder.
    """
    partners = read_table(spark, folder, "partner")
    rejected = partners.filter(T.has_invalid_identifier_chars("vat"))
    path = run_dir(spark, "retry_rejected")
    rejected.withColumn("vat", F.lit(None).cast("string")).write.mode("overwrite").parquet(f"{path}/created")
    out = rejected.select(
        F.col("id").alias("src_id"),
        F.lit(None).cast("string").alias("created_vat"),
        T.sanitize_identifier("vat").alias("patch_vat"),
    )
    out = persist(out, f"{path}/outcomes")
    out.select(F.col("src_id").alias("id"), F.col("patch_vat").alias("vat")).write.mode("overwrite").parquet(f"{path}/patch")
    return out


RETRY_REJECTED_SQL = r"""
SELECT id AS src_id, CAST(NULL AS VARCHAR) AS created_vat, regexp_replace(vat, '[^\p{L}\p{N} -]', '', 'g') AS patch_vat
FROM partner WHERE regexp_matches(vat, '[^\p{L}\p{N} -]')
"""


def find_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Duplicate products, archived ones included."""
    return D.find_product_duplicates(read_table(spark, folder, "product"))


_KEYED_PRODUCTS_SQL = r"""
SELECT id, CASE WHEN regexp_full_match(COALESCE(default_code, ''), '\s*') THEN 'name' ELSE 'code' END AS kind,
       CASE WHEN regexp_full_match(COALESCE(default_code, ''), '\s*') THEN name ELSE trim(default_code) END AS key
FROM product
"""

FIND_DUPLICATES_SQL = f"""
WITH k AS ({_KEYED_PRODUCTS_SQL}), g AS (
  SELECT kind, key, MIN(id) AS survivor_id, COUNT(*) AS group_size FROM k WHERE key IS NOT NULL GROUP BY kind, key HAVING COUNT(*) > 1
)
SELECT k.id, k.kind, k.key, g.survivor_id, CAST(g.group_size AS BIGINT) AS group_size FROM k JOIN g USING (kind, key)
"""


def find_variant_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Variants of one template that carry the same trimmed code, archived ones included."""
    return D.find_variant_duplicates(records(spark, folder, "product_product"))


FIND_VARIANT_DUPLICATES_SQL = r"""
WITH k AS (
  SELECT id, product_tmpl_id, regexp_replace(default_code, '^\s+|\s+$', '', 'g') AS code FROM further_record
  WHERE kind = 'product_product' AND product_tmpl_id IS NOT NULL AND NOT regexp_full_match(COALESCE(default_code, ''), '\s*')
), g AS (
  SELECT product_tmpl_id, code, MIN(id) AS survivor_id, COUNT(*) AS group_size FROM k
  GROUP BY product_tmpl_id, code HAVING COUNT(*) > 1
)
SELECT k.id, k.product_tmpl_id, k.code, g.survivor_id, CAST(g.group_size AS BIGINT) AS group_size
FROM k JOIN g USING (product_tmpl_id, code)
"""


def count_references(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines referring to each duplicate product that is not its group's survivor."""
    products = read_table(spark, folder, "product")
    ids = D.losers(D.find_product_duplicates(products)).select(F.col("loser").alias("product_id"))
    lines = read_table(spark, folder, "sale_order_line")
    per = D.count_references(ids, {"sale_order_line.product_id": (lines, "product_id")})
    return per.select("product_id", "refs", (F.col("refs") == 0).alias("safe"))


COUNT_REFERENCES_SQL = f"""
WITH d AS ({FIND_DUPLICATES_SQL}), r AS (SELECT product_id, COUNT(*) AS n FROM sale_order_line GROUP BY product_id)
SELECT d.id AS product_id, CAST(COALESCE(r.n, 0) AS BIGINT) AS refs, COALESCE(r.n, 0) = 0 AS safe
FROM d LEFT JOIN r ON r.product_id = d.id WHERE d.id <> d.survivor_id
"""


def redirect_crosswalk(spark: SparkSession, folder: str) -> DataFrame:
    """Product crosswalk entries pointing at a merged-away duplicate now point at its survivor."""
    entries = X.entries(_xw(spark, folder), "product.template")
    pairs = D.losers(D.find_product_duplicates(read_table(spark, folder, "product")))
    merges = (
        pairs.join(entries.select(F.col("src_id").alias("loser"), F.col("dst_id").alias("_ld")), "loser")
        .join(entries.select(F.col("src_id").alias("survivor"), F.col("dst_id").alias("_sd")), "survivor")
        .select(F.col("_ld").alias("loser"), F.col("_sd").alias("survivor"))
    )
    return X.redirect_crosswalk(entries, merges)


REDIRECT_CROSSWALK_SQL = f"""
WITH e AS (SELECT src_id, MAX(dst_id) AS dst_id FROM id_map WHERE model = 'product.template' GROUP BY src_id),
d AS ({FIND_DUPLICATES_SQL}),
m AS (
  SELECT le.dst_id AS loser, MIN(se.dst_id) AS survivor
  FROM d JOIN e le ON le.src_id = d.id JOIN e se ON se.src_id = d.survivor_id WHERE d.id <> d.survivor_id
  GROUP BY le.dst_id
)
SELECT e.src_id, COALESCE(m.survivor, e.dst_id) AS dst_id, m.survivor IS NOT NULL AND m.survivor <> e.dst_id AS redirected
FROM e LEFT JOIN m ON m.loser = e.dst_id
"""


def merge_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Merge duplicate products: lines repointed to survivors, survivor gaps filled, losers deleted.

    Writes the merged product table and the repointed order lines to the
    run folder and returns the merged products.
    """
    products = read_table(spark, folder, "product")
    pairs = D.losers(D.find_product_duplicates(products))
    path = run_dir(spark, "merge_duplicates")
    pairs = persist(pairs, f"{path}/pairs")
    lines = D.repoint(read_table(spark, folder, "sale_order_line"), "product_id", pairs)
    lines.write.mode("overwrite").parquet(f"{path}/sale_order_line")
    merged = D.merge_records(products, pairs, ["default_code", "list_price"])
    return persist(merged, f"{path}/product")


#: The tables with a name for the records of each model: (table, kind of ``further_record``, label column).
SOURCE_LABELS = {
    "res.partner": ("partner", None, "name"),
    "product.template": ("product", None, "name"),
    "sale.order": ("sale_order", None, "name"),
    "account.move": ("account_move", None, "name"),
    "account.move.line": ("move_line", None, "name"),
    "account.account": ("account_account", None, "name"),
    "account.tax": ("account_tax", None, "name"),
    "res.users": ("further_record", "res_users", "login"),
}
TARGET_LABELS = {
    "account.move": ("target_account_move", None, "name"),
    "account.move.line": ("target_move_line", None, "name"),
    "res.users": ("further_record", "target_res_users", "login"),
}


def _labels(spark: SparkSession, folder: str, tables: dict[str, tuple[str, str | None, str]], side: str) -> DataFrame:
    """``(model, <side>_id, <side>_label)`` of every record in ``tables``."""
    parts = []
    for model, (table, kind, label) in tables.items():
        rows = records(spark, folder, kind) if kind else read_table(spark, folder, table)
        parts.append(rows.select(F.lit(model).alias("model"), F.col("id").alias(f"{side}_id"), F.col(label).alias(f"{side}_label")))
    return reduce(DataFrame.unionByName, parts)


def mapping_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each mapping of every model with the source and target labels; 'OK' when equal, else 'MAPPED'.

    A label is NULL where the snapshot has no such record or no table of that model.
    """
    mappings = _xw(spark, folder).select("model", "src_id", "dst_id").distinct()
    joined = mappings.join(_labels(spark, folder, SOURCE_LABELS, "src"), ["model", "src_id"], "left")
    joined = joined.join(_labels(spark, folder, TARGET_LABELS, "dst"), ["model", "dst_id"], "left")
    status = F.when(F.col("src_label").eqNullSafe(F.col("dst_label")), F.lit("OK")).otherwise(F.lit("MAPPED"))
    return joined.select("model", "src_id", "dst_id", "src_label", "dst_label", status.alias("status"))


MAPPING_REPORT_SQL = """
WITH s AS (
  SELECT 'res.partner' AS model, id, name FROM partner
  UNION ALL SELECT 'product.template', id, name FROM product
  UNION ALL SELECT 'sale.order', id, name FROM sale_order
  UNION ALL SELECT 'account.move', id, name FROM account_move
  UNION ALL SELECT 'account.move.line', id, name FROM move_line
  UNION ALL SELECT 'account.account', id, name FROM account_account
  UNION ALL SELECT 'account.tax', id, name FROM account_tax
  UNION ALL SELECT 'res.users', id, login FROM further_record WHERE kind = 'res_users'
), t AS (
  SELECT 'account.move' AS model, id, name FROM target_account_move
  UNION ALL SELECT 'account.move.line', id, name FROM target_move_line
  UNION ALL SELECT 'res.users', id, login FROM further_record WHERE kind = 'target_res_users'
)
SELECT e.model, e.src_id, e.dst_id, s.name AS src_label, t.name AS dst_label,
       CASE WHEN s.name IS NOT DISTINCT FROM t.name THEN 'OK' ELSE 'MAPPED' END AS status
FROM (SELECT DISTINCT model, src_id, dst_id FROM id_map) e
LEFT JOIN s ON s.model = e.model AND s.id = e.src_id LEFT JOIN t ON t.model = e.model AND t.id = e.dst_id
"""

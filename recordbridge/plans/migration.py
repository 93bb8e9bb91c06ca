"""Migration jobs over a snapshot folder.

Each job writes its created rows, its crosswalk and its per-row outcomes
into a fresh run folder under the shared work folder, then returns the
outcomes read back from storage, so nothing downstream recomputes the
migration and a lost executor replays from files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordbridge.operators import crosswalk as X
from recordbridge.operators import migrate_more as M
from recordbridge.operators.hierarchy import hierarchy_levels
from recordbridge.operators.migrate import Migration, Reference, migrate_messages as _migrate_messages
from recordbridge.operators.migrate import migrate_table, migrate_with_lines
from recordbridge.session import run_dir
from recordbridge.sources.crosswalk_io import extend_crosswalk, write_crosswalk_table
from recordbridge.sources.snapshot import read_table, scan_after


def persist(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet and return the stored copy."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def save_migration(
    result: Migration, xw: DataFrame, path: str, model: str, remapped: dict[str, str] | None = None
) -> tuple[DataFrame, DataFrame]:
    """Write outcomes, created rows and the extended crosswalk; return (outcomes, crosswalk).

    The outcomes are stored first and the rest is taken from them, so the migration runs once. ``remapped`` names, for
    columns of the created rows, the outcome column that holds the new reference. Of the crosswalk only the entries that this run adds are
    written (see ``extend_crosswalk``).
    """
    remapped = remapped or {}
    outcomes = persist(result.rows, f"{path}/outcomes")
    created = outcomes.filter(F.col("outcome") == "created")
    columns = [c for c in result.created.columns if c != "id" and c not in remapped.values()]
    values = [F.col(remapped.get(c, c)).alias(c) for c in columns]
    created.select(F.col("dst_id").alias("id"), *values).write.parquet(f"{path}/{model.replace('.', '_')}")
    return outcomes, extend_crosswalk(xw, created.select(F.lit(model).alias("model"), "src_id", "dst_id"), f"{path}/crosswalk")


# ---------------------------------------------------------------- partners

PARTNER_OUTCOME_COLUMNS = ["src_id", "outcome", "dst_id", "parent_dst_id"]


def migrate_partner_rows(partners: DataFrame, xw: DataFrame) -> Migration:
    """Partners keep every field; ``parent_id`` is remapped, also to parents created now."""
    return migrate_table(
        partners,
        xw,
        "res.partner",
        references={"parent_id": Reference("res.partner", "null", out_col="parent_dst_id")},
    )


def migrate_partners(spark: SparkSession, folder: str) -> DataFrame:
    """Migrate all partners (archived too); one outcome row per source partner."""
    partners = read_table(spark, folder, "partner")
    xw = read_table(spark, folder, "id_map")
    result = migrate_partner_rows(partners, xw)
    outcomes, _ = save_migration(result, xw, run_dir(spark, "migrate_partners"), "res.partner", {"parent_id": "parent_dst_id"})
    return outcomes.select(*PARTNER_OUTCOME_COLUMNS)


MIGRATE_PARTNERS_SQL = """
WITH xw AS (SELECT src_id, MAX(dst_id) AS dst_id FROM id_map WHERE model = 'res.partner' GROUP BY src_id),
start AS (SELECT COALESCE(MAX(dst_id), 0) + 1 AS s FROM xw),
base AS (SELECT p.id AS src_id, p.parent_id, x.dst_id AS existing FROM partner p LEFT JOIN xw x ON x.src_id = p.id),
created AS (
  SELECT src_id, (SELECT s FROM start) + ROW_NUMBER() OVER (ORDER BY src_id) - 1 AS new_id
  FROM base WHERE existing IS NULL),
allx AS (SELECT src_id, dst_id FROM xw UNION ALL SELECT src_id, new_id FROM created)
SELECT b.src_id, CASE WHEN b.existing IS NULL THEN 'created' ELSE 'skipped' END AS outcome,
       CAST(COALESCE(b.existing, c.new_id) AS BIGINT) AS dst_id, CAST(px.dst_id AS BIGINT) AS parent_dst_id
FROM base b LEFT JOIN created c ON c.src_id = b.src_id LEFT JOIN allx px ON px.src_id = b.parent_id
"""


def resume_partner_migration(spark: SparkSession, folder: str, stop_id: int | None = None) -> DataFrame:
    """A partner migration interrupted after ``stop_id`` and resumed from its checkpoint.

    Run one handles ids up to ``stop_id`` and saves its crosswalk; run two
    reads that saved crosswalk and scans only ids above ``stop_id``. Parents
    created by a later run are filled in by a final pass over the last
    crosswalk, which also yields a parent patch for rows created earlier.
    The result equals an uninterrupted migration.
    """
    partners = read_table(spark, folder, "partner")
    xw = read_table(spark, folder, "id_map")
    if stop_id is None:
        ids = partners.agg(F.min("id"), F.max("id")).first()
        stop_id = 0 if ids[0] is None else (int(ids[0]) + int(ids[1])) // 2
    base = run_dir(spark, "resume_partner_migration")

    first = migrate_partner_rows(partners.filter(F.col("id") <= stop_id), xw)
    out1, xw1 = save_migration(first, xw, f"{base}/run1", "res.partner", {"parent_id": "parent_dst_id"})

    # Run two starts from the snapshot's crosswalk plus the entries run one saved.
    saved = xw1
    second = migrate_partner_rows(scan_after(partners, stop_id), saved)
    out2, xw2 = save_migration(second, saved, f"{base}/run2", "res.partner", {"parent_id": "parent_dst_id"})

    final_xw = X.entries(xw2, "res.partner")
    rows = out1.select("src_id", "outcome", "dst_id", "parent_id").unionByName(
        out2.select("src_id", "outcome", "dst_id", "parent_id")
    )
    fixed = X.remap_foreign_key(rows, "parent_id", final_xw, "null", out_col="parent_dst_id")
    fixed = persist(fixed, f"{base}/outcomes")
    patch = fixed.join(out1.select("src_id", F.col("parent_dst_id").alias("_before")), "src_id").filter(
        (F.col("outcome") == "created") & ~F.col("parent_dst_id").eqNullSafe(F.col("_before"))
    )
    patch.select(F.col("dst_id").alias("id"), F.col("parent_dst_id").alias("parent_id")).write.mode(
        "overwrite"
    ).parquet(f"{base}/parent_patch")
    return fixed.select(*PARTNER_OUTCOME_COLUMNS)


def allocate_partner_ids(spark: SparkSession, folder: str) -> DataFrame:
    """New consecutive ids for partners without a crosswalk entry."""
    partners = read_table(spark, folder, "partner")
    mine = X.entries(read_table(spark, folder, "id_map"), "res.partner")
    todo = partners.select(F.col("id").alias("src_id")).join(mine, "src_id", "left_anti")
    return X.allocate_ids(todo, X.next_id(mine), "src_id", "new_id").select("src_id", "new_id")


ALLOCATE_IDS_SQL = """
WITH xw AS (SELECT DISTINCT src_id, dst_id FROM id_map WHERE model = 'res.partner')
SELECT id AS src_id,
       CAST((SELECT COALESCE(MAX(dst_id), 0) FROM xw) + ROW_NUMBER() OVER (ORDER BY id) AS BIGINT) AS new_id
FROM partner WHERE id NOT IN (SELECT src_id FROM xw)
"""


# ---------------------------------------------------------------- orders

ORDER_OUTCOME_COLUMNS = [
    "src_id", "outcome", "dst_id", "partner_dst_id", "user_dst_id", "name", "state", "amount_total",
]


def migrate_order_rows(orders: DataFrame, xw: DataFrame) -> Migration:
    return migrate_table(
        orders,
        xw,
        "sale.order",
        references={
            "partner_id": Reference("res.partner", "null", out_col="partner_dst_id"),
            "user_id": Reference("res.users", "null", out_col="user_dst_id"),
        },
    )


def migrate_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Migrate sales orders; references that do not map are left empty."""
    orders = read_table(spark, folder, "sale_order")
    xw = read_table(spark, folder, "id_map")
    result = migrate_order_rows(orders, xw)
    remapped = {"partner_id": "partner_dst_id", "user_id": "user_dst_id"}
    outcomes, _ = save_migration(result, xw, run_dir(spark, "migrate_orders"), "sale.order", remapped)
    return outcomes.select(*ORDER_OUTCOME_COLUMNS)


MIGRATE_ORDERS_SQL = """
WITH xw AS (SELECT model, src_id, MAX(dst_id) AS dst_id FROM id_map GROUP BY model, src_id),
mine AS (SELECT src_id, dst_id FROM xw WHERE model = 'sale.order'),
start AS (SELECT COALESCE(MAX(dst_id), 0) + 1 AS s FROM mine),
base AS (SELECT o.*, m.dst_id AS existing FROM sale_order o LEFT JOIN mine m ON m.src_id = o.id),
created AS (
  SELECT id, (SELECT s FROM start) + ROW_NUMBER() OVER (ORDER BY id) - 1 AS new_id FROM base WHERE existing IS NULL)
SELECT b.id AS src_id, CASE WHEN b.existing IS NULL THEN 'created' ELSE 'skipped' END AS outcome,
       CAST(COALESCE(b.existing, c.new_id) AS BIGINT) AS dst_id,
       p.dst_id AS partner_dst_id, u.dst_id AS user_dst_id, b.name, b.state, b.amount_total
FROM base b LEFT JOIN created c ON c.id = b.id
LEFT JOIN xw p ON p.model = 'res.partner' AND p.src_id = b.partner_id
LEFT JOIN xw u ON u.model = 'res.users' AND u.src_id = b.user_id
"""


# ---------------------------------------------------------------- invoices

INVOICE_LINE_COLUMNS = ["src_id", "move_src_id", "outcome", "dst_id", "move_dst_id", "account_dst_id", "partner_dst_id", "balance"]


def migrate_invoices(spark: SparkSession, folder: str) -> DataFrame:
    """Migrate unmapped invoices, bills and entries with their lines; one outcome row per line.

    Writes the created moves and lines, the crosswalk extended by both, and the rejected moves with their reason.
    """
    xw = read_table(spark, folder, "id_map")
    last_line = read_table(spark, folder, "target_move_line").agg(F.max("id")).first()[0] or 0
    path = run_dir(spark, "migrate_invoices")
    found = migrate_with_lines(
        read_table(spark, folder, "account_move"), read_table(spark, folder, "move_line"), xw, last_line + 1, lambda df, name: persist(df, f"{path}/{name}")
    )
    added = [df.where("outcome = 'created'").select(F.lit(m).alias("model"), "src_id", "dst_id") for m, df in (("account.move", found.moves), ("account.move.line", found.lines))]
    extend_crosswalk(xw, added[0].unionByName(added[1]), f"{path}/crosswalk")
    found.moves.where("outcome = 'rejected'").select("src_id", "reason").write.parquet(f"{path}/rejected")
    new_lines = {"id": "dst_id", "move_id": "move_dst_id", "account_id": "account_dst_id", "partner_id": "partner_dst_id"}
    for df, name, renamed in ((found.moves, "account_move", {"id": "dst_id", "partner_id": "partner_dst_id"}), (found.lines, "account_move_line", new_lines)):
        kept = [c for c in df.columns if c not in ("src_id", "move_src_id", "outcome", "reason", *renamed, *renamed.values())]
        df.where("outcome = 'created'").select(*[F.col(v).alias(k) for k, v in renamed.items()], *kept).write.parquet(f"{path}/{name}")
    return found.lines.select(*INVOICE_LINE_COLUMNS)


MIGRATE_INVOICES_SQL = """
WITH xw AS (SELECT model, src_id, MAX(dst_id) AS dst_id FROM id_map GROUP BY model, src_id),
todo AS (SELECT id FROM account_move WHERE id NOT IN (SELECT src_id FROM xw WHERE model = 'account.move')),
l AS (
  SELECT m.id AS src_id, m.move_id, a.dst_id AS account_dst_id, p.dst_id AS partner_dst_id, m.balance
  FROM move_line m JOIN todo ON todo.id = m.move_id
  LEFT JOIN xw a ON a.model = 'account.account' AND a.src_id = m.account_id
  LEFT JOIN xw p ON p.model = 'res.partner' AND p.src_id = m.partner_id
), bad AS (SELECT DISTINCT move_id FROM l WHERE account_dst_id IS NULL),
moves AS (
  SELECT id, (SELECT COALESCE(MAX(dst_id), 0) FROM xw WHERE model = 'account.move') + ROW_NUMBER() OVER (ORDER BY id) AS dst_id
  FROM todo WHERE id NOT IN (SELECT move_id FROM bad)
), ids AS (
  SELECT src_id, (SELECT COALESCE(MAX(id), 0) FROM target_move_line) + ROW_NUMBER() OVER (ORDER BY src_id) AS dst_id
  FROM l WHERE move_id NOT IN (SELECT move_id FROM bad)
)
SELECT l.src_id, l.move_id AS move_src_id, CASE WHEN m.id IS NULL THEN 'rejected' ELSE 'created' END AS outcome,
       CAST(ids.dst_id AS BIGINT) AS dst_id, CAST(m.dst_id AS BIGINT) AS move_dst_id, l.account_dst_id, l.partner_dst_id, l.balance
FROM l LEFT JOIN moves m ON m.id = l.move_id LEFT JOIN ids ON ids.src_id = l.src_id
"""


# ---------------------------------------------------------------- order of creation

def migrate_hierarchy(spark: SparkSession, folder: str) -> DataFrame:
    """Level and root of every partner, so that parents can be created before their children; writes those in circles apart."""
    path = run_dir(spark, "migrate_hierarchy")
    found = persist(hierarchy_levels(read_table(spark, folder, "partner"), "parent_id"), f"{path}/partners")
    found.where("status <> 'ok'").write.parquet(f"{path}/quarantine")
    return found


MIGRATE_HIERARCHY_SQL = """
WITH RECURSIVE tree AS (
  SELECT id, CAST(0 AS BIGINT) AS level, id AS root_id FROM partner WHERE parent_id IS NULL OR parent_id NOT IN (SELECT id FROM partner)
  UNION ALL SELECT p.id, t.level + 1, t.root_id FROM partner p JOIN tree t ON p.parent_id = t.id
), above AS (
  SELECT id, parent_id FROM partner WHERE id NOT IN (SELECT id FROM tree)
  UNION SELECT a.id, p.parent_id FROM above a JOIN partner p ON p.id = a.parent_id
)
SELECT p.id, t.level, t.root_id,
       CASE WHEN t.id IS NOT NULL THEN 'ok' WHEN p.id IN (SELECT id FROM above WHERE id = parent_id) THEN 'cycle' ELSE 'blocked' END AS status
FROM partner p LEFT JOIN tree t ON t.id = p.id
"""


# ---------------------------------------------------------------- messages

MESSAGE_COLUMNS = [
    "src_id", "dst_id", "model", "res_id", "author_id", "create_uid", "subtype_id", "date", "create_date", "body",
]
MESSAGE_START_ID = 1


def migrate_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Migrate chatter of mapped records with new ids from 1."""
    messages = read_table(spark, folder, "mail_message")
    xw = read_table(spark, folder, "id_map")
    result = _migrate_messages(messages, xw, MESSAGE_START_ID)
    path = run_dir(spark, "migrate_messages")
    result.created.write.mode("overwrite").parquet(f"{path}/mail_message")
    write_crosswalk_table(result.new_entries, f"{path}/crosswalk")
    return persist(result.rows, f"{path}/outcomes").select(*MESSAGE_COLUMNS)


MIGRATE_MESSAGES_SQL = """
WITH msgs AS (SELECT DISTINCT * FROM mail_message),
xw AS (SELECT model, src_id, MAX(dst_id) AS dst_id FROM id_map GROUP BY model, src_id),
kept AS (
  SELECT m.*, r.dst_id AS res_dst FROM msgs m
  JOIN xw r ON r.model = m.model AND r.src_id = m.res_id)
SELECT k.id AS src_id, CAST(ROW_NUMBER() OVER (ORDER BY k.id) AS BIGINT) AS dst_id, k.model, k.res_dst AS res_id,
       COALESCE(a.dst_id, k.author_id) AS author_id, COALESCE(u.dst_id, k.create_uid) AS create_uid,
       CAST(COALESCE(k.subtype_id, 1) AS BIGINT) AS subtype_id, k.date, COALESCE(k.create_date, k.date) AS create_date,
       k.body
FROM kept k
LEFT JOIN xw a ON a.model = 'res.partner' AND a.src_id = k.author_id
LEFT JOIN xw u ON u.model = 'res.users' AND u.src_id = k.create_uid
"""


# ---------------------------------------------------------------- referenced products

def backfill_referenced(spark: SparkSession, folder: str) -> DataFrame:
    """Products referenced by migrated order lines but absent from the target, created archived.

    Migrated lines are those of orders with a crosswalk entry; a product
    is absent when it has no template entry. Each gets an archived
    template and variant with ids after the largest mapped template and variant, and
    crosswalk entries for both. Created rows and entries are written to a
    fresh run folder; the result is ``(src_id, id, variant_id, name,
    default_code, active)`` read back from it.
    """
    xw = read_table(spark, folder, "id_map").unionByName(read_table(spark, folder, "id_map_later"))
    orders = X.entries(xw, "sale.order").select(F.col("src_id").alias("order_id"))
    lines = read_table(spark, folder, "sale_order_line").select("order_id", "product_id").join(orders, "order_id", "left_semi")
    products = read_table(spark, folder, "product").select("id", "name", "default_code")
    created, new_entries = M.backfill_referenced(lines, products, xw, exists_model="product.template")
    path = run_dir(spark, "backfill_referenced")
    write_crosswalk_table(new_entries, f"{path}/crosswalk")
    rows = new_entries.filter(F.col("model") == "product.template").select("src_id", F.col("dst_id").alias("id"))
    return persist(created.join(rows, "id").select("src_id", "id", "variant_id", "name", "default_code", "active"), f"{path}/product")


BACKFILL_REFERENCED_SQL = """
WITH t AS (SELECT src_id, MAX(dst_id) AS dst_id FROM id_map WHERE model = 'product.template' GROUP BY src_id),
m AS (
  SELECT DISTINCT l.product_id AS src_id FROM sale_order_line l
  WHERE l.order_id IN (SELECT src_id FROM id_map WHERE model = 'sale.order') AND l.product_id IS NOT NULL
    AND l.product_id NOT IN (SELECT src_id FROM t)
), n AS (
  SELECT p.id AS src_id, p.name, p.default_code,
         (SELECT COALESCE(MAX(dst_id), 0) FROM t) + ROW_NUMBER() OVER (ORDER BY p.id) AS id
  FROM product p JOIN m ON m.src_id = p.id
)
SELECT src_id, id, id - (SELECT COALESCE(MAX(dst_id), 0) FROM t)
       + (SELECT MAX(dst_id) FROM id_map_later WHERE model = 'product.product') AS variant_id, name, default_code, FALSE AS active FROM n
"""

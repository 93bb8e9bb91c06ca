"""One run that migrates partners, products, orders and the ledger, each after the records that it refers to.

Every step reads the crosswalk as the steps before it left it, so a record refers to those created a moment ago like
to those of an earlier run. The crosswalk of the last step makes a rerun create nothing.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordbridge.operators import crosswalk as X
from recordbridge.operators.joins import bounded_broadcast
from recordbridge.plans.migration import persist
from recordbridge.plans.operations import crosswalk, records
from recordbridge.session import run_dir
from recordbridge.sources.crosswalk_io import extend_crosswalk, read_crosswalk_table
from recordbridge.sources.snapshot import read_table


@dataclass(frozen=True)
class Step:
    """A model to migrate: its table, the model that each reference column names, its owner, and whether it is a line of that owner."""

    model: str
    table: str
    references: dict[str, str] = field(default_factory=dict)
    owner: str | None = None
    is_line: bool = False


#: In the order of creation. Tax links of order lines are a table of their own in the new version, which their repair fills.
STEPS = (
    Step("res.partner", "partner", {"parent_id": "res.partner"}, "parent_id"),
    Step("product.template", "product"),
    Step("sale.order", "sale_order", {"partner_id": "res.partner", "user_id": "res.users"}, "partner_id"),
    Step("sale.order.line", "sale_order_line", {"order_id": "sale.order", "product_id": "product.template"}, "order_id", True),
    Step("account.move", "account_move", {"partner_id": "res.partner", "invoice_user_id": "res.users"}, "partner_id"),
    Step("account.move.line", "move_line", {"move_id": "account.move", "account_id": "account.account", "partner_id": "res.partner"}, "move_id", True),
)
#: Models that usually have few records, whose crosswalk each task can hold.
_SMALL = ("res.users", "account.account", "product.template")


def _judged(step: Step, rows: DataFrame, before: DataFrame, heads: DataFrame | None, unfit: DataFrame | None) -> DataFrame:
    """``rows`` with ``src_id``, ``mapped_id``, ``outcome`` and ``reason``.

    ``before`` is the crosswalk at the start of the run, ``heads`` has the outcomes of the records whose lines these are, and
    ``unfit (src_id)`` the records with a line that cannot be migrated.
    """
    mine = X.entries(before, step.model).withColumnRenamed("dst_id", "mapped_id")
    rows = rows.withColumnRenamed("id", "src_id").join(mine, "src_id", "left")
    skipped, reason = F.col("mapped_id").isNotNull(), F.lit(None).cast("string")
    if step.is_line:
        head = X.entries(before, step.references[step.owner]).select(F.col("src_id").alias(step.owner), F.lit(True).alias("head_mapped"))
        known = heads.select(F.col("src_id").alias(step.owner), F.col("outcome").alias("head_outcome"))
        rows = rows.join(head, step.owner, "left").join(known, step.owner, "left")
        skipped = skipped | F.col("head_mapped").isNotNull()
        reason = F.when(F.col("head_outcome").isNull(), "its record does not exist").when(F.col("head_outcome") == "rejected", "its record is rejected")
    elif unfit is not None:
        rows = rows.join(unfit.withColumn("unfit", F.lit(True)), "src_id", "left")
        reason = F.when(F.col("unfit"), "a line is on an account without a counterpart")
    outcome = F.when(skipped, "skipped").when(reason.isNotNull(), "rejected").otherwise("created")
    return rows.withColumns({"outcome": outcome, "reason": F.when(~skipped, reason)}).drop("head_mapped", "head_outcome", "unfit")


def _by_model(xw: DataFrame, path: str) -> DataFrame:
    """The part of the crosswalk that the steps look up, stored by model so that each lookup reads only its own model."""
    models = {s.model for s in STEPS}.union(*[s.references.values() for s in STEPS])
    xw.select(*X.XW_COLUMNS).where(F.col("model").isin(*sorted(models))).write.partitionBy("model").parquet(path)
    return read_crosswalk_table(xw.sparkSession, path)


def _lookup(xw: DataFrame, model: str) -> DataFrame:
    """``(src_id, dst_id)`` of one model, for a join without a shuffle where there are few."""
    found = X.entries(xw, model)
    return bounded_broadcast(found) if model in _SMALL else found


def _remapped(step: Step, rows: DataFrame, columns: list[str], xw: DataFrame) -> DataFrame:
    """``rows`` with the new id that each reference in ``columns`` leads to, as ``{column}_dst``."""
    for column in columns:
        rows = X.remap_foreign_key(rows, column, _lookup(xw, step.references[column]), out_col=f"{column}_dst")
    return rows


def _created(step: Step, source: DataFrame, created: DataFrame, xw: DataFrame) -> DataFrame:
    """The new version's rows: ``source`` rows whose outcome is in ``created``, with their new id and references.

    Whole rows are moved only here. A row's id and references settle its outcome, so they find it even where an id repeats.
    """
    created = _remapped(step, created, [c for c in step.references if f"{c}_dst" not in created.columns], xw)
    key = F.struct(F.col("src_id").alias("id"), *step.references)
    found = created.select(key.alias("key"), F.col("dst_id").alias("new_id"), *[f"{c}_dst" for c in step.references]).dropDuplicates(["key"])
    values = [F.col(f"{c}_dst" if c in step.references else c).alias(c) for c in source.columns if c not in ("id", "tax_ids")]
    return source.withColumn("key", F.struct("id", *step.references)).join(found, "key").select(F.col("new_id").alias("id"), *values)


def migrate_all(tables: dict[str, DataFrame], xw: DataFrame, last_ids: dict[str, int], path: str) -> tuple[DataFrame, DataFrame]:
    """Migrate ``tables``, by the table names of ``STEPS``; return one outcome per source row and the extended crosswalk.

    New ids follow the highest one of the model in ``xw`` or in ``last_ids``, in ascending order of the source ids. A reference
    without a counterpart becomes null. A move with a line on an unmapped account is rejected with all its lines. Under ``path`` are
    written: each model's outcomes (ids and references only) and created rows, the crosswalk's additions, rejected rows with their reason, and counts.
    """
    now, outcomes = xw, {}
    before = known = _by_model(xw, f"{path}/known")
    accounts = X.entries(before, "account.account").select(F.col("src_id").alias("account_id"))
    unfit = tables["move_line"].join(bounded_broadcast(accounts), "account_id", "left_anti")
    unfit = unfit.where("move_id is not null").select(F.col("move_id").alias("src_id")).distinct()
    for step in STEPS:
        name = step.model.replace(".", "_")
        heads = outcomes.get(step.references[step.owner]) if step.is_line else None
        keys = tables[step.table].select("id", *step.references)
        judged = _judged(step, keys, before, heads, unfit if step.table == "account_move" else None)
        shown = [c for c in step.references if c in (step.owner, "product_id")]
        # References to other models have their new ids already, and lines are still dealt by their owner here.
        judged = persist(_remapped(step, judged, [c for c in shown if step.references[c] != step.model], known), f"{path}/judged/{name}")
        first = max(X.next_id(before.where(F.col("model") == step.model)), last_ids.get(step.model, 0) + 1)
        made = persist(X.allocate_ids(judged.where("outcome = 'created'").select("src_id"), first, "src_id", "dst_id"), f"{path}/made/{name}")
        added = made.select(F.lit(step.model).alias("model"), "src_id", "dst_id")
        now, known = extend_crosswalk(now, added, f"{path}/crosswalk/{name}"), known.unionByName(added)
        new = made.groupBy("src_id").agg(F.max("dst_id").alias("dst_id"))
        rows = judged.where("outcome <> 'created'").withColumn("dst_id", F.col("mapped_id"))
        rows = rows.unionByName(judged.where("outcome = 'created'").join(new, "src_id", "left")).drop("mapped_id")
        rows = _remapped(step, rows, [c for c in shown if step.references[c] == step.model], known)
        outcomes[step.model] = rows = persist(rows, f"{path}/outcomes/{name}")
        _created(step, tables[step.table], rows.where("outcome = 'created'"), known).write.parquet(f"{path}/created/{name}")

    none = F.lit(None).cast("bigint")
    result = reduce(DataFrame.unionByName, [
        outcomes[s.model].select(
            F.lit(s.model).alias("model"), "src_id", "outcome", "dst_id", (F.col(f"{s.owner}_dst") if s.owner else none).alias("owner_dst_id"),
            (F.col("product_id_dst") if "product_id" in s.references else none).alias("product_dst_id"), "reason",
        ) for s in STEPS
    ])
    result.where("outcome = 'rejected'").select("model", "src_id", "reason").write.parquet(f"{path}/rejected")
    result.groupBy("model", "outcome").count().write.parquet(f"{path}/counts")
    return result.drop("reason"), now


def migrate_database(spark: SparkSession, folder: str) -> DataFrame:
    """``(model, src_id, outcome, dst_id, owner_dst_id, product_dst_id)`` of every partner, product, order, move and their lines."""
    there = {
        "account.move": read_table(spark, folder, "target_account_move"), "account.move.line": read_table(spark, folder, "target_move_line"),
        "sale.order.line": records(spark, folder, "target_sale_order_line"),
    }
    last_ids = {model: X.next_id(rows, "id") - 1 for model, rows in there.items()}
    tables = {s.table: read_table(spark, folder, s.table) for s in STEPS}
    return migrate_all(tables, crosswalk(spark, folder), last_ids, run_dir(spark, "migrate_database"))[0]


MIGRATE_DATABASE_SQL = """
WITH xw AS (SELECT model, src_id, MAX(dst_id) AS dst_id FROM (FROM id_map UNION ALL FROM id_map_later) GROUP BY model, src_id),
unfit AS (SELECT DISTINCT l.move_id FROM move_line l LEFT JOIN xw a ON a.model = 'account.account' AND a.src_id = l.account_id WHERE a.src_id IS NULL),
moves AS (SELECT m.id, u.move_id IS NOT NULL AS bad FROM account_move m LEFT JOIN unfit u ON u.move_id = m.id),
rows AS (
  SELECT 'res.partner' AS model, id AS src_id, 'res.partner' AS owner_model, parent_id AS owner, NULL::BIGINT AS product, FALSE AS line, FALSE AS bad FROM partner
  UNION ALL SELECT 'product.template', id, NULL, NULL, NULL, FALSE, FALSE FROM product
  UNION ALL SELECT 'sale.order', id, 'res.partner', partner_id, NULL, FALSE, FALSE FROM sale_order
  UNION ALL SELECT 'sale.order.line', l.id, 'sale.order', l.order_id, l.product_id, TRUE, o.id IS NULL FROM sale_order_line l LEFT JOIN sale_order o ON o.id = l.order_id
  UNION ALL SELECT 'account.move', a.id, 'res.partner', a.partner_id, NULL, FALSE, m.bad FROM account_move a JOIN moves m ON m.id = a.id
  UNION ALL SELECT 'account.move.line', l.id, 'account.move', l.move_id, NULL, TRUE, COALESCE(m.bad, TRUE) FROM move_line l LEFT JOIN moves m ON m.id = l.move_id
), judged AS (
  SELECT r.*, x.dst_id AS mapped, CASE WHEN x.src_id IS NOT NULL OR (r.line AND h.src_id IS NOT NULL) THEN 'skipped' WHEN r.bad THEN 'rejected' ELSE 'created' END AS outcome
  FROM rows r LEFT JOIN xw x ON x.model = r.model AND x.src_id = r.src_id LEFT JOIN xw h ON h.model = r.owner_model AND h.src_id = r.owner
), last AS (
  SELECT model, MAX(dst_id) AS id FROM (
    SELECT model, dst_id FROM xw UNION ALL SELECT 'account.move', id FROM target_account_move UNION ALL SELECT 'account.move.line', id FROM target_move_line
    UNION ALL SELECT 'sale.order.line', id FROM further_record WHERE kind = 'target_sale_order_line') GROUP BY model
), made AS (
  SELECT j.model, j.src_id, COALESCE(l.id, 0) + ROW_NUMBER() OVER (PARTITION BY j.model ORDER BY j.src_id) AS dst_id
  FROM judged j LEFT JOIN last l ON l.model = j.model WHERE j.outcome = 'created'
), later AS (FROM xw UNION ALL FROM made)
SELECT j.model, j.src_id, j.outcome, CAST(COALESCE(j.mapped, m.dst_id) AS BIGINT) AS dst_id, CAST(o.dst_id AS BIGINT) AS owner_dst_id, CAST(p.dst_id AS BIGINT) AS product_dst_id
FROM judged j LEFT JOIN made m ON m.model = j.model AND m.src_id = j.src_id LEFT JOIN later o ON o.model = j.owner_model AND o.src_id = j.owner
LEFT JOIN later p ON p.model = 'product.template' AND p.src_id = j.product
"""

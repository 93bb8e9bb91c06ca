"""Migration jobs: copy source rows into the target id space.

``migrate_table`` is the general job: rows already in the crosswalk are
skipped, rows failing a rule are rejected with a reason, the rest get
consecutive new ids in source-id order. References are rewritten through
the crosswalk (self-references also through the ids just allocated), so a
hierarchy of any depth migrates in one pass. Every source row gets exactly
one outcome, and a rerun against the extended crosswalk creates nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordbridge.operators.crosswalk import allocate_ids, entries, next_id, remap_foreign_key
from recordbridge.operators.joins import bounded_broadcast


@dataclass
class Migration:
    """Result of a migration job.

    ``rows``: every source row with ``src_id``, ``outcome`` ('created',
    'skipped', 'rejected'), ``reason``, ``dst_id`` and the remapped columns.
    ``created``: the new target rows (``id`` is the new id).
    ``new_entries``: crosswalk rows ``(model, src_id, dst_id)`` for created rows.
    """

    rows: DataFrame
    created: DataFrame
    new_entries: DataFrame


@dataclass(frozen=True)
class Reference:
    """A foreign key to rewrite: target model and the policy for an id that does not map."""

    model: str
    on_missing: str = "null"
    default: int | None = None
    out_col: str | None = None


def migrate_table(
    src: DataFrame,
    xw: DataFrame,
    model: str,
    references: Mapping[str, Reference] | None = None,
    transforms: Mapping[str, Column] | None = None,
    rules: Sequence[tuple[str, Column]] = (),
    where: Column | None = None,
    start: int | None = None,
    id_col: str = "id",
) -> Migration:
    """Migrate ``src`` rows of ``model`` against crosswalk ``xw``.

    ``rules`` are ``(reason, bad)`` pairs; the first true ``bad`` rejects an
    unmapped row. ``start`` defaults to ``max(dst_id) + 1`` of the model's
    entries (1 when none). ``transforms`` replace or add columns on the
    migrated rows.
    """
    references = dict(references or {})
    if where is not None:
        src = src.filter(where)
    mine = entries(xw, model)
    if start is None:
        start = next_id(mine)
    base = src.withColumnRenamed(id_col, "src_id").join(
        mine.withColumnRenamed("dst_id", "_existing"), "src_id", "left"
    )
    reason = F.lit(None).cast("string")
    for label, bad in reversed(list(rules)):
        reason = F.when(F.coalesce(bad, F.lit(False)), F.lit(label)).otherwise(reason)
    base = base.withColumn("reason", F.when(F.col("_existing").isNull(), reason))

    skipped = base.filter(F.col("_existing").isNotNull()).select(
        "*", F.lit("skipped").alias("outcome"), F.col("_existing").alias("dst_id")
    )
    rejected = base.filter(F.col("_existing").isNull() & F.col("reason").isNotNull()).select(
        "*", F.lit("rejected").alias("outcome"), F.lit(None).cast("bigint").alias("dst_id")
    )
    fresh = base.filter(F.col("_existing").isNull() & F.col("reason").isNull())
    created = allocate_ids(fresh, start, order_col="src_id", out_col="dst_id").select(
        "*", F.lit("created").alias("outcome")
    )
    created = created.select(*skipped.columns)
    rows = skipped.unionByName(rejected).unionByName(created).drop("_existing")

    new_entries = created.select(F.lit(model).alias("model"), "src_id", "dst_id")
    for column, ref in references.items():
        lookup = entries(xw, ref.model)
        if ref.model == model:
            lookup = lookup.unionByName(new_entries.select("src_id", "dst_id"))
        rows = remap_foreign_key(rows, column, lookup, ref.on_missing, ref.default, ref.out_col)
    if transforms:
        rows = rows.withColumns(dict(transforms))
    created_rows = rows.filter(F.col("outcome") == "created")
    target_cols = [c for c in rows.columns if c not in ("src_id", "outcome", "reason", "dst_id")]
    created_rows = created_rows.select(F.col("dst_id").alias(id_col), *target_cols)
    return Migration(rows=rows, created=created_rows, new_entries=new_entries)


@dataclass
class LinedMigration:
    """Outcomes of records that migrate with their lines, or not at all.

    ``moves`` and ``lines`` hold the source columns, ``src_id``, ``outcome`` ('created' or 'rejected'), ``dst_id`` and the new references;
    ``moves`` also has the ``reason``.
    """

    moves: DataFrame
    lines: DataFrame


def migrate_with_lines(
    moves: DataFrame, lines: DataFrame, xw: DataFrame, first_line_id: int, store: Callable[[DataFrame, str], DataFrame]
) -> LinedMigration:
    """Migrate the ``moves`` that have no ``account.move`` entry, each with all its ``lines`` or not at all.

    One line on an account without an entry rejects its move, and so every line of it. The others get consecutive ids,
    moves after the highest mapped one and lines from ``first_line_id`` on, in order of their source ids. A partner without an entry
    becomes null. ``store(df, name)`` writes a table and reads it back, which keeps the new ids fixed.
    """
    mapped = entries(xw, "account.move")
    todo = moves.withColumnRenamed("id", "src_id").join(mapped.select("src_id"), "src_id", "left_anti")
    partners = entries(xw, "res.partner")
    own = lines.withColumnsRenamed({"id": "src_id", "move_id": "move_src_id"})
    own = own.join(todo.select(F.col("src_id").alias("move_src_id")), "move_src_id", "left_semi")
    own = remap_foreign_key(own, "account_id", bounded_broadcast(entries(xw, "account.account")), out_col="account_dst_id")
    own = store(remap_foreign_key(own, "partner_id", partners, out_col="partner_dst_id"), "lines_to_do")

    unfit = own.groupBy(F.col("move_src_id").alias("src_id")).agg(F.count_if(F.col("account_dst_id").isNull()).alias("unfit")).where("unfit > 0")
    checked = remap_foreign_key(todo, "partner_id", partners, out_col="partner_dst_id").join(unfit, "src_id", "left")
    reason = F.when(F.col("unfit").isNotNull(), F.concat(F.col("unfit"), F.lit(" lines on accounts without a counterpart")))
    checked = checked.withColumn("reason", reason).drop("unfit")
    no_id = F.lit(None).cast("bigint")
    outcome = lambda df, name: df.withColumn("outcome", F.lit(name))
    created = allocate_ids(checked.where("reason is null"), next_id(mapped), "src_id", "dst_id")
    done = store(outcome(created, "created").unionByName(outcome(checked.where("reason is not null").withColumn("dst_id", no_id), "rejected")), "moves_done")

    lost = done.where("outcome = 'rejected'").select(F.col("src_id").alias("move_src_id"))
    fit = own.join(lost, "move_src_id", "left_anti").join(done.select(F.col("src_id").alias("move_src_id"), F.col("dst_id").alias("move_dst_id")), "move_src_id")
    fit = outcome(allocate_ids(fit, first_line_id, "src_id", "dst_id"), "created")
    unfit = outcome(own.join(lost, "move_src_id", "left_semi").withColumns({"move_dst_id": no_id, "dst_id": no_id}), "rejected")
    return LinedMigration(done, store(fit.unionByName(unfit), "lines_done"))


def dedupe_exact(df: DataFrame) -> DataFrame:
    """Rows equal in every column collapse to one."""
    return df.dropDuplicates()


def migrate_messages(
    messages: DataFrame,
    xw: DataFrame,
    start_id: int,
    default_subtype: int = 1,
) -> Migration:
    """Chatter of mapped records, remapped; new ids from ``start_id`` in source-id order.

    Exact copies count once. A message survives only when its ``(model,
    res_id)`` maps. Authors map through res.partner and creators through
    res.users, keeping the source id when unmapped; a NULL subtype takes
    ``default_subtype`` and a NULL ``create_date`` falls back to ``date``.
    """
    msgs = dedupe_exact(messages)
    records = xw.groupBy("model", "src_id").agg(F.max("dst_id").alias("_res_dst"))
    kept = msgs.join(
        records.withColumnRenamed("model", "_rm").withColumnRenamed("src_id", "_rs"),
        (F.col("model") == F.col("_rm")) & (F.col("res_id") == F.col("_rs")),
    ).drop("_rm", "_rs")
    numbered = allocate_ids(kept.withColumnRenamed("id", "src_id"), start_id, "src_id", "dst_id")
    out = remap_foreign_key(numbered, "author_id", entries(xw, "res.partner"), on_missing="keep")
    out = remap_foreign_key(out, "create_uid", entries(xw, "res.users"), on_missing="keep")
    out = out.select(
        "src_id", "dst_id", "model", F.col("_res_dst").alias("res_id"), "author_id", "create_uid",
        F.coalesce(F.col("subtype_id"), F.lit(default_subtype)).cast("bigint").alias("subtype_id"),
        "date",
        F.coalesce(F.col("create_date"), F.col("date")).alias("create_date"),
        "body", "message_type",
    )
    created = out.select(F.col("dst_id").alias("id"), *[c for c in out.columns if c not in ("src_id", "dst_id")])
    new_entries = out.select(F.lit("mail.message").alias("model"), "src_id", "dst_id")
    return Migration(rows=out, created=created, new_entries=new_entries)

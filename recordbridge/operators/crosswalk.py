"""Crosswalk (ID map) operators: build, apply, invert, extend.

A crosswalk is a DataFrame ``(model, src_id, dst_id)``. Lookups against it
are equi-joins on ``src_id``. The per-model entry set is reduced with an
aggregate on ``src_id``, which leaves it hash-partitioned on the join key,
so the following join reuses that partitioning instead of shuffling again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordbridge.operators.ranking import row_number_in_group

XW_COLUMNS = ["model", "src_id", "dst_id"]


def entries(xw: DataFrame, model: str) -> DataFrame:
    """``(src_id, dst_id)`` of one model, one row per ``src_id`` (copies collapse)."""
    return (
        xw.filter(F.col("model") == model)
        .groupBy("src_id")
        .agg(F.max("dst_id").alias("dst_id"))
    )


def next_id(xw_entries: DataFrame, column: str = "dst_id") -> int:
    """``max(column) + 1`` over the entries, 1 when there are none (one scalar)."""
    top = xw_entries.agg(F.max(column)).first()[0]
    return 1 if top is None else int(top) + 1


def allocate_ids(
    rows: DataFrame,
    start: int,
    order_col: str = "src_id",
    out_col: str = "new_id",
    partitions: int | None = None,
) -> DataFrame:
    """Consecutive ids ``start, start+1, ...`` in ascending ``order_col``.

    No single-partition window: rows are range-partitioned on the order
    column and sorted within partitions; each row gets its partition index
    and position. That tagged set is checkpointed to shared storage, so the
    range bounds chosen by sampling are fixed and lost executors replay
    from the checkpoint. Per-partition counts (one row per partition, a
    proven bound) turn into offsets with a tiny window and are broadcast
    back. ``order_col`` must be unique for the numbering to be total.
    """
    spark = rows.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = (
        rows.repartitionByRange(n, F.col(order_col))
        .sortWithinPartitions(order_col)
        .withColumn("_part", F.spark_partition_id())
        .withColumn(
            "_pos",
            F.monotonically_increasing_id() - F.shiftleft(F.col("_part").cast("bigint"), 33),
        )
    )
    tagged = tagged.checkpoint(eager=True)
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (
            F.coalesce(
                F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                F.lit(0),
            )
        ).alias("_offset"),
    )
    out = tagged.join(F.broadcast(offsets), "_part")
    return out.withColumn(out_col, (F.lit(start) + F.col("_offset") + F.col("_pos")).cast("bigint")).drop(
        "_part", "_pos", "_offset"
    )


def match_by_key(
    src: DataFrame,
    dst: DataFrame,
    keys: Sequence[str | Column],
    src_id: str = "id",
    dst_id: str = "id",
) -> DataFrame:
    """Crosswalk pairs ``(src_id, dst_id)`` by equal key; the highest target id wins.

    The target side is first reduced to one row per key, so a key repeated
    many times on the target never multiplies source rows. Rows with a NULL
    key part never match.
    """
    key_names = [f"_k{i}" for i in range(len(keys))]

    def keyed(df: DataFrame, id_col: str) -> DataFrame:
        cols = [(F.col(k) if isinstance(k, str) else k).alias(n) for k, n in zip(keys, key_names)]
        out = df.select(F.col(id_col).alias("_id"), *cols)
        for n in key_names:
            out = out.filter(F.col(n).isNotNull())
        return out

    target = keyed(dst, dst_id).groupBy(*key_names).agg(F.max("_id").alias("dst_id"))
    return keyed(src, src_id).join(target, key_names).select(F.col("_id").alias("src_id"), "dst_id")


def match_cascade(
    src: DataFrame,
    dst: DataFrame,
    existing: DataFrame,
    rules: Sequence[tuple[str, Column | str]],
    src_id: str = "id",
    dst_id: str = "id",
) -> DataFrame:
    """Map each source row by the first rule that succeeds.

    ``existing`` holds ``(src_id, dst_id)`` already mapped ('existing');
    each rule ``(label, key)`` is a K1 match on that key, tried in order.
    Every rule is one join against a target reduced to one row per key,
    so the cascade is a chain of left joins and a ``coalesce``.
    """
    out = src.select(F.col(src_id).alias("src_id")).join(
        existing.select("src_id", F.col("dst_id").alias("_m0")), "src_id", "left"
    )
    labels = ["existing"]
    for i, (label, key) in enumerate(rules, start=1):
        pairs = match_by_key(src, dst, [key], src_id, dst_id)
        out = out.join(pairs.withColumnRenamed("dst_id", f"_m{i}"), "src_id", "left")
        labels.append(label)
    picked = F.coalesce(*[F.col(f"_m{i}") for i in range(len(labels))])
    how = F.lit("none")
    for i in reversed(range(len(labels))):
        how = F.when(F.col(f"_m{i}").isNotNull(), F.lit(labels[i])).otherwise(how)
    return out.select("src_id", picked.alias("dst_id"), how.alias("matched_by"))


def remap_foreign_key(
    df: DataFrame,
    column: str,
    xw_entries: DataFrame,
    on_missing: str = "null",
    default: int | None = None,
    out_col: str | None = None,
) -> DataFrame:
    """Rewrite ``column`` through ``(src_id, dst_id)`` entries.

    ``on_missing``: 'null' sets NULL, 'keep' keeps the old id, 'default'
    uses ``default``, 'drop' removes the row. NULL stays NULL (dropped only
    under 'drop'). The result lands in ``out_col`` (default: ``column``).
    """
    out_col = out_col or column
    lookup = xw_entries.select(F.col("src_id").alias("_fk_src"), F.col("dst_id").alias("_fk_dst"))
    joined = df.join(lookup, F.col(column) == F.col("_fk_src"), "left")
    mapped = F.col("_fk_dst")
    if on_missing == "null":
        value = mapped
    elif on_missing == "keep":
        value = F.coalesce(mapped, F.col(column))
    elif on_missing == "default":
        value = F.when(F.col(column).isNull(), F.lit(None)).otherwise(F.coalesce(mapped, F.lit(default)))
    elif on_missing == "drop":
        joined = joined.filter(F.col("_fk_dst").isNotNull())
        value = mapped
    else:
        raise ValueError(f"unknown on_missing policy {on_missing!r}")
    return joined.withColumn(out_col, value.cast("bigint")).drop("_fk_src", "_fk_dst")


def remap_polymorphic(
    df: DataFrame, model_col: str, id_col: str, xw: DataFrame, out_col: str
) -> DataFrame:
    """Rewrite a ``(model, id)`` reference through the crosswalk of each row's model."""
    lookup = (
        xw.groupBy("model", "src_id")
        .agg(F.max("dst_id").alias("_pm_dst"))
        .withColumnRenamed("model", "_pm_model")
        .withColumnRenamed("src_id", "_pm_src")
    )
    cond = (F.col(model_col) == F.col("_pm_model")) & (F.col(id_col) == F.col("_pm_src"))
    return (
        df.join(lookup, cond, "left")
        .withColumn(out_col, F.col("_pm_dst"))
        .drop("_pm_model", "_pm_src", "_pm_dst")
    )


def remap_many_to_many(df: DataFrame, id_col: str, column: str, xw_entries: DataFrame) -> DataFrame:
    """Map an ``array<bigint>`` reference, dropping unmapped members.

    Returns ``(id_col, mapped, replaced)`` where ``mapped`` is the sorted
    distinct set of mapped ids and ``replaced`` tells whether the target set
    would be replaced (only when something is left). Members are exploded
    and joined, then regrouped per owner; owners without members come back
    through a left join with an empty set.
    """
    members = df.select(id_col, F.explode(column).alias("_member"))
    lookup = xw_entries.select(F.col("src_id").alias("_member"), F.col("dst_id").alias("_mapped"))
    mapped = (
        members.join(lookup, "_member")
        .groupBy(id_col)
        .agg(F.sort_array(F.collect_set("_mapped")).alias("_set"))
    )
    out = df.select(id_col).join(mapped, id_col, "left")
    result = F.coalesce(F.col("_set"), F.array().cast("array<bigint>"))
    return out.select(id_col, result.alias("mapped"), (F.size(result) > 0).alias("replaced"))


def invert_crosswalk(xw: DataFrame) -> DataFrame:
    """Target-to-source lookup ``(model, dst_id, src_id)``; the highest source id wins."""
    return xw.groupBy("model", "dst_id").agg(F.max("src_id").alias("src_id"))


def match_by_position(
    src_lines: DataFrame, dst_lines: DataFrame, parent_xw: DataFrame, parent_col: str = "move_id"
) -> DataFrame:
    """Pair the n-th source line with the n-th target line of the mapped parent, by id.

    Positions are running counts within each parent over range-partitioned
    lines (``ranking.row_number_in_group``), so a parent with a huge number
    of lines is numbered by many tasks. Source lines of unmapped parents
    are dropped first. Returns ``(src_id, dst_id, parent_col, position)``.
    """
    parents = parent_xw.select(F.col("src_id").alias(parent_col), F.col("dst_id").alias("_dst_parent"))
    src = row_number_in_group(
        src_lines.select(F.col("id").alias("src_id"), parent_col).join(parents.select(parent_col), parent_col, "left_semi"),
        [parent_col], ["src_id"], "position",
    ).join(parents, parent_col)
    dst = row_number_in_group(
        dst_lines.select(F.col("id").alias("dst_id"), F.col(parent_col).alias("_dst_parent")),
        ["_dst_parent"], ["dst_id"], "position",
    )
    return src.join(dst, ["_dst_parent", "position"]).select(
        "src_id", "dst_id", parent_col, F.col("position").cast("bigint")
    )


def derive_group_crosswalk(src_edges: DataFrame, dst_edges: DataFrame, line_xw: DataFrame) -> DataFrame:
    """Map group ids through edges whose mapped (debit, credit) pair exists in the target.

    An edge is a settlement ``(id, debit_move_id, credit_move_id,
    full_reconcile_id)``. Both endpoints are mapped through the line
    crosswalk; the target edge with the same pair, the one with the highest id
    of several, supplies the target group. Per source group the highest source
    edge id decides. Returns ``(src_group_id, dst_group_id)``.
    """
    lx = line_xw.select("src_id", "dst_id")
    mapped = (
        src_edges.filter(F.col("full_reconcile_id").isNotNull())
        .join(lx.withColumnRenamed("src_id", "debit_move_id").withColumnRenamed("dst_id", "_d"), "debit_move_id")
        .join(lx.withColumnRenamed("src_id", "credit_move_id").withColumnRenamed("dst_id", "_c"), "credit_move_id")
        .select("id", F.col("full_reconcile_id").alias("src_group"), "_d", "_c")
    )
    target = (
        dst_edges.filter(F.col("full_reconcile_id").isNotNull())
        .groupBy(F.col("debit_move_id").alias("_d"), F.col("credit_move_id").alias("_c"))
        .agg(F.max_by("full_reconcile_id", "id").alias("dst_group"))
    )
    return (
        mapped.join(target, ["_d", "_c"])
        .groupBy(F.col("src_group").alias("src_group_id"))
        .agg(F.max_by("dst_group", "id").alias("dst_group_id"))
    )


def redirect_crosswalk(xw_entries: DataFrame, merges: DataFrame) -> DataFrame:
    """Point entries at a deleted row to its survivor.

    ``merges`` holds ``(loser, survivor)`` in target ids. Returns
    ``(src_id, dst_id, redirected)``.
    """
    m = merges.groupBy(F.col("loser").alias("dst_id")).agg(F.min("survivor").alias("_survivor"))
    out = xw_entries.join(m, "dst_id", "left")
    return out.select(
        "src_id",
        F.coalesce(F.col("_survivor"), F.col("dst_id")).alias("dst_id"),
        (F.col("_survivor").isNotNull() & (F.col("_survivor") != F.col("dst_id"))).alias("redirected"),
    )


def upsert_crosswalk(xw: DataFrame, pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Add or overwrite mappings; returns ``(new crosswalk, counts per model)``.

    One full outer join on ``(model, src_id)`` classifies every key as
    added, overwritten, unchanged or untouched; counts per model come from
    the same joined rows. Pairs repeating a key collapse to the highest
    ``dst_id``.
    """
    old = xw.groupBy("model", "src_id").agg(F.max("dst_id").alias("_old"))
    new = pairs.groupBy("model", "src_id").agg(F.max("dst_id").alias("_new"))
    joined = old.join(new, ["model", "src_id"], "full")
    merged = joined.select(
        "model", "src_id", F.coalesce(F.col("_new"), F.col("_old")).alias("dst_id"),
        (F.col("_old").isNull()).alias("_added"),
        (F.col("_old").isNotNull() & F.col("_new").isNotNull() & (F.col("_old") != F.col("_new"))).alias("_over"),
    )
    counts = merged.groupBy("model").agg(
        F.count_if("_added").alias("added"),
        F.count_if("_over").alias("overwritten"),
        F.count(F.lit(1)).alias("entries"),
    )
    return merged.select(*XW_COLUMNS), counts


def sync_links(src_links: DataFrame, dst_links: DataFrame, owner_xw: DataFrame, value_xw: DataFrame) -> DataFrame:
    """``(owner, value, action)`` rows that make target links equal the mapped source links.

    Links are ``(owner, value)`` pairs, for example an order line and a
    tax. The expected target links are the source links with both ends
    mapped; only owners that map take part. ``add`` rows are expected but
    absent, ``remove`` rows are present on a mapped owner but not expected.
    One full outer join on the pair decides both.
    """
    owners = owner_xw.select(F.col("src_id").alias("owner"), F.col("dst_id").alias("_o"))
    values = value_xw.select(F.col("src_id").alias("value"), F.col("dst_id").alias("_v"))
    expected = (
        src_links.join(owners, "owner").join(values, "value")
        .select(F.col("_o").alias("owner"), F.col("_v").alias("value"))
        .distinct()
        .withColumn("_want", F.lit(True))
    )
    scope = owner_xw.select(F.col("dst_id").alias("owner")).distinct()
    present = dst_links.join(scope, "owner", "left_semi").select("owner", "value").distinct().withColumn("_have", F.lit(True))
    both = expected.join(present, ["owner", "value"], "full")
    action = F.when(F.col("_have").isNull(), F.lit("add")).when(F.col("_want").isNull(), F.lit("remove"))
    return both.select("owner", "value", action.alias("action")).filter(F.col("action").isNotNull())

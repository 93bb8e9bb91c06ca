"""Running totals within groups that stay spread over many tasks when one group is huge.

A plain window ``partitionBy(group).orderBy(...)`` sorts each group in one
task, so a group holding a third of all rows is handled by one core.
``running_sum`` first counts the rows of each group (a partial/final
aggregate). Groups up to ``hot_rows`` rows use the plain window, which is
then proven to hold a bounded group per task. Larger groups are
range-partitioned on (group, order): each is cut into consecutive slices
held by different partitions, each partition sums its slice locally, and
per-partition totals (at most one row per partition and group) become
offsets through a small window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordbridge.operators.joins import bounded_broadcast
from recordbridge.session import shared_dir

# Groups above this many rows are cut into slices instead of sorted in one task.
HOT_GROUP_ROWS = 1_000_000


def _same(columns: Sequence[str], left: DataFrame, right: DataFrame) -> Column:
    cond = None
    for c in columns:
        part = left[c].eqNullSafe(right[c])
        cond = part if cond is None else cond & part
    return cond


def running_sum(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    value: Column,
    out_col: str,
    partitions: int | None = None,
    hot_rows: int = HOT_GROUP_ROWS,
) -> DataFrame:
    """``df`` with ``out_col``: the sum of ``value`` over the rows of its group up to and including itself.

    Rows are ordered by ``order_cols`` within each group; rows with equal
    order keys are summed in an arbitrary order among themselves. Group
    keys may be NULL (NULL is a group of its own).
    """
    group_cols, order_cols = list(group_cols), list(order_cols)
    tagged = df.withColumn("_value", value)
    sizes = tagged.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_size"))
    hot = sizes.filter(F.col("_size") > hot_rows).select(*group_cols)
    upto_here = Window.partitionBy(*group_cols).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    if hot.limit(1).count() == 0:
        return tagged.withColumn(out_col, F.sum("_value").over(upto_here)).drop("_value")
    keys = bounded_broadcast(hot)
    cond = _same(group_cols, tagged, keys)
    cold = tagged.join(keys, cond, "left_anti")
    big = tagged.join(keys, cond, "left_semi")
    cold = cold.withColumn(out_col, F.sum("_value").over(upto_here)).drop("_value")
    return cold.unionByName(_sliced_running_sum(big, group_cols, order_cols, out_col, partitions))


def _sliced_running_sum(
    tagged: DataFrame, group_cols: list[str], order_cols: list[str], out_col: str, partitions: int | None
) -> DataFrame:
    """Running sums of ``_value`` for large groups, range-partitioned into slices.

    The sliced rows are checkpointed to the shared work folder, so the
    slice bounds chosen by sampling are fixed and a lost executor replays
    from the checkpoint.
    """
    spark = tagged.sparkSession
    shared_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sliced = (
        tagged.repartitionByRange(n, *group_cols, *order_cols)
        .withColumn("_part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    upto_here = Window.partitionBy("_part", *group_cols).orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local = sliced.withColumn("_local", F.sum("_value").over(upto_here))
    per_part = sliced.groupBy(*group_cols, "_part").agg(F.sum("_value").alias("_part_sum"))
    before = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(
        *[F.col(c).alias(f"_o_{c}") for c in group_cols],
        F.col("_part").alias("_o_part"),
        F.coalesce(F.sum("_part_sum").over(before), F.lit(0)).alias("_offset"),
    )
    renamed = offsets.select(*[F.col(f"_o_{c}").alias(c) for c in group_cols], F.col("_o_part").alias("_part"), "_offset")
    cond = _same([*group_cols, "_part"], local, renamed)
    joined = local.join(renamed, cond).select(local["*"], renamed["_offset"])
    return joined.withColumn(out_col, F.col("_offset") + F.col("_local")).drop("_value", "_part", "_local", "_offset")


def row_number_in_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    out_col: str,
    partitions: int | None = None,
    hot_rows: int = HOT_GROUP_ROWS,
) -> DataFrame:
    """``df`` with ``out_col``: 1, 2, ... within each group in ``order_cols`` order (a total order is needed)."""
    return running_sum(df, group_cols, order_cols, F.lit(1).cast("long"), out_col, partitions, hot_rows)

"""Comparing sets of links on both sides, and references with the rows they name."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def link_changes(expected: DataFrame, present: DataFrame) -> DataFrame:
    """Rows that turn the links ``present`` into ``expected``, with ``action`` 'add' or 'remove'; both have the same columns.

    Every link is counted on both sides in one aggregate: no join, and repeated links are combined before they are shuffled. Links
    with a null in any column take no part.
    """
    side = lambda df, wanted, there: df.dropna().select("*", F.lit(wanted).alias("wanted"), F.lit(there).alias("there"))
    counted = side(expected, 1, 0).unionByName(side(present, 0, 1)).groupBy(*expected.columns).agg(F.max("wanted").alias("wanted"), F.max("there").alias("there"))
    return counted.where("wanted <> there").select(*expected.columns, F.when(F.col("wanted") == 1, "add").otherwise("remove").alias("action"))


def reference_integrity(references: list[tuple[str, DataFrame, bool]], targets: dict[str, DataFrame], to: dict[str, str]) -> DataFrame:
    """``(reference, rows, empty, broken, status)`` for each of ``references (name, values, required)``.

    ``values`` has one column, the ids referred to; ``to`` names the table in ``targets``, whose one column has the ids that exist. Equal
    ids of a reference are combined first, so one that most rows share is a single row afterwards. Then one join serves all references. A
    null is empty, and broken only where the reference is required. Each reference has a row, also over an empty table.
    """
    stacked = reduce(DataFrame.unionAll, [
        df.toDF("id").select(F.lit(name).alias("reference"), F.lit(to[name]).alias("target"), "id") for name, df, _ in references
    ])
    uses = stacked.groupBy("reference", "target", "id").agg(F.count("*").alias("uses"))
    ids = reduce(DataFrame.unionAll, [df.toDF("id").select(F.lit(name).alias("target"), "id") for name, df in targets.items()]).distinct()
    found = uses.join(ids.withColumn("exists", F.lit(True)), ["target", "id"], "left")
    lost = F.col("id").isNotNull() & F.col("exists").isNull()
    total = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("uses"))), F.lit(0))
    counts = found.groupBy("reference").agg(F.sum("uses").alias("rows"), total(F.col("id").isNull()).alias("empty"), total(lost).alias("lost"))
    names = found.sparkSession.createDataFrame([(name, required) for name, _, required in references], "reference string, required boolean")
    zero = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    broken = F.col("lost") + F.when(F.col("required"), F.col("empty")).otherwise(0)
    counted = F.broadcast(names).join(counts, "reference", "left").select("reference", "required", *map(zero, ("rows", "empty", "lost")))
    return counted.select("reference", "rows", "empty", broken.alias("broken"), F.when(broken == 0, "ok").otherwise("fail").alias("status"))

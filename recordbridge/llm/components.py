"""Connected components of a link table, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordbridge.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links (a, b)``; nodes of one component share their root.

    Each round maps a node to the smallest node next to it (or itself) and
    joins the links to those; links inside a merged node vanish. With nodes that
    are hashes, and so in random order, the links shrink by a steady factor each
    round, whatever the shape of the components. Links are never collected.
    """
    links = stored(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a <> b").distinct(), "links")
    roots = None
    while not links.isEmpty():
        both = links.select(F.col("a").alias("node"), F.col("b").alias("near")).unionAll(links.select("b", "a"))
        step = stored(both.groupBy("node").agg(F.least(F.first("node"), F.min("near")).alias("root")), "merges")
        left, right = step.toDF("a", "to_a"), step.toDF("b", "to_b")
        links = stored(
            links.join(left, "a").join(right, "b").where("to_a <> to_b")
            .select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct(),
            "links",
        )
        if roots is None:
            roots = step
        else:
            later = step.toDF("root", "next")
            roots = stored(roots.join(later, "root", "left").select("node", F.coalesce("next", "root").alias("root")), "roots")
    return roots if roots is not None else links.toDF("node", "root")

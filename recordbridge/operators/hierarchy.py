"""Levels of a hierarchy of any depth, and its circles, by pointer doubling.

Every row points at its parent. In each round a row takes over where its pointer's row points, so pointers reach twice as far
each time and a chain of a million rows is done after twenty rounds. Rows whose pointers never leave the
hierarchy hang on a circle; those on the circle itself are the ones that other such rows still point at after so many rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordbridge.session import shared_dir


def hierarchy_levels(rows: DataFrame, parent: str) -> DataFrame:
    """``(id, level, root_id, status)`` for each row, whose ``parent`` column refers to another row's ``id``.

    A row without a parent, or whose parent is no row, is a root: level 0. Below it levels count up and ``root_id`` stays;
    both have status 'ok'. A row that is its own ancestor has status 'cycle' and one below such a circle 'blocked', with neither level nor root.
    Rows with a null ``id`` cannot be anyone's parent and keep it. Each round is checkpointed.
    """
    shared_dir(rows.sparkSession)
    own = rows.select("id", F.col(parent).alias("up"))
    known = rows.select(F.col("id").alias("up"), F.lit(True).alias("there")).where("up is not null").distinct()
    # ``up`` is null once the root is reached; ``steps`` counts the way to ``far``, the row that the pointer stands for.
    start = own.join(known, "up", "left").select("id", F.when(F.col("there"), F.col("up")).alias("up"))
    start = start.select("id", "up", F.coalesce("up", "id").alias("far"), F.col("up").isNotNull().cast("long").alias("steps")).checkpoint()
    total = start.where("up is not null").count()
    now, open_rows, reach = start, total, 1
    while open_rows and reach <= total:
        step = now.select(F.col("id").alias("up"), F.col("up").alias("next"), F.col("far").alias("next_far"), F.col("steps").alias("more")).where("up is not null")
        moved = now.where("up is not null").join(step, "up").select("id", F.col("next").alias("up"), F.col("next_far").alias("far"), (F.col("steps") + F.col("more")).alias("steps"))
        now = now.where("up is null").unionAll(moved).checkpoint()
        open_rows, reach = now.where("up is not null").count(), reach * 2
    # All pointers that are left have gone further than any chain is long, so they stand on circles, and on every row of each.
    circles = now.where("up is not null").select(F.col("up").alias("id")).distinct().withColumn("turns", F.lit(True))
    found = now.join(circles, "id", "left")
    status = F.when(F.col("up").isNull(), "ok").when(F.col("turns"), "cycle").otherwise("blocked")
    ok = F.col("up").isNull()
    return found.select("id", F.when(ok, F.col("steps")).alias("level"), F.when(ok, F.col("far")).alias("root_id"), status.alias("status"))

"""Best matches of many query vectors among many vectors, shard by shard.

Vectors are dealt out to shards and queries to blocks of bounded size. Each pair of a shard
and a block is one task's work for a search function, and the shards' answers are merged per
query. Equal vectors are one candidate that carries its smallest ids, which is all that a
list of the best ``k`` can show of them; equal queries are searched once.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from recordbridge.llm.storage import stored

#: Vectors in a shard and queries in a block, about.
SHARD_ROWS = 8192
BLOCK_ROWS = 4096
#: Parts that the answers for equal queries are spread over.
ANSWER_PARTS = 8

#: ``search(queries, vectors, ids, k)``: for each query the positions and scores of its best ``k`` vectors, best
#: first, ties to smaller ids.
Search = Callable[[np.ndarray, np.ndarray, np.ndarray, int], list[tuple[np.ndarray, np.ndarray]]]


def finite(vector: Column) -> Column:
    """Vectors that can be compared: not null, not empty, and without null, NaN or infinite components."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False)) & (F.size(vector) > 0)


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores, ties to smaller ids."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        kept = np.flatnonzero(scores >= least)
    else:
        kept = np.arange(len(scores))
    return kept[np.lexsort((ids[kept], -scores[kept]))[:k]]


def nearest(vectors: DataFrame, is_query: Column, k: int, search: Search) -> DataFrame:
    """``(query_id, rank, vec_id, score)`` for ``vectors (vec_id, vector)``; ``is_query`` marks the queries among them.

    A query's own id is no candidate. Repeated rows count once; rows without an id take no part. Vectors
    of different lengths are never compared. With fewer than ``k`` candidates all are returned.
    """
    rows = vectors.where("vec_id is not null").select("vec_id", "vector", is_query.alias("asks")).distinct()
    rows = stored(rows, "vectors")
    first = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    groups = rows.withColumn("place", first).where(F.col("place") <= k + 1).groupBy("vector").agg(F.array_sort(F.collect_list("vec_id")).alias("ids"))
    groups = stored(groups.withColumn("code", F.monotonically_increasing_id()), "distinct-vectors")
    asked = stored(rows.where("asks").join(groups.select("vector", "code"), "vector").select("vec_id", "code"), "queries")
    queries = stored(groups.join(asked.select("code").distinct(), "code").select("code", "vector"), "query-vectors")

    shards, blocks = -(-groups.count() // SHARD_ROWS) or 1, -(-queries.count() // BLOCK_ROWS) or 1
    of = lambda n: F.pmod(F.xxhash64("code"), F.lit(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    length = F.size("vector").alias("length")
    right = groups.select(length, of(shards).alias("shard"), each(blocks).alias("block"), "code", "vector", F.col("ids")[0].alias("first_id"))
    left = queries.select(length, each(shards).alias("shard"), of(blocks).alias("block"), "code", "vector")
    cell = ["length", "shard", "block"]

    def found(asking: pd.DataFrame, there: pd.DataFrame) -> pd.DataFrame:
        if not len(asking) or not len(there):
            return pd.DataFrame({"code": [], "match": [], "score": []}).astype({"code": "int64", "match": "int64"})
        answers = search(np.stack(asking["vector"]), np.stack(there["vector"]), there["first_id"].to_numpy(), k + 1)
        codes = there["code"].to_numpy()
        return pd.DataFrame({
            "code": np.repeat(asking["code"].to_numpy(), [len(a) for a, _ in answers]),
            "match": codes[np.concatenate([a for a, _ in answers])], "score": np.concatenate([s for _, s in answers]),
        })

    kind = vectors.schema["vector"].dataType.elementType.simpleString()
    matches = left.groupBy(cell).cogroup(right.groupBy(cell)).applyInPandas(found, f"code long, match long, score {kind}")
    order = Window.partitionBy("code").orderBy(F.desc("score"), "first_id")
    named = matches.join(groups.select(F.col("code").alias("match"), "ids", F.col("ids")[0].alias("first_id")), "match")
    merged = named.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k + 1)
    listed = merged.select("code", "score", F.explode("ids").alias("vec_id"))
    order = Window.partitionBy("code").orderBy(F.desc("score"), "vec_id")
    listed = listed.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k + 1)

    answers = listed.groupBy("code").agg(F.array_sort(F.collect_list(F.struct("place", "vec_id", "score"))).alias("answers"))
    answers = answers.withColumn("part", each(ANSWER_PARTS))
    asked = asked.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(ANSWER_PARTS)).cast("int")).withColumnRenamed("vec_id", "query_id")
    own = asked.join(answers, ["code", "part"]).withColumn("answers", F.slice(F.filter("answers", lambda a: a.vec_id != F.col("query_id")), 1, k))
    return own.select("query_id", F.posexplode("answers").alias("rank", "match")).select(
        "query_id", (F.col("rank") + 1).alias("rank"), "match.vec_id", "match.score"
    )

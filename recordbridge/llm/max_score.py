"""Exact top-k search by integer inner product with MaxScore.

A query's components are its terms and a shard's columns their posting lists. A term's bound is
the most that it can add to any vector's score in the shard. The weakest terms, whose
bounds together stay below the score already reached by ``k`` vectors, are not essential: a vector
gets into the result only if the others lift it. So only the essential lists are traversed
in full, for several queries at once, and the rest are probed for the vectors that can still compete.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordbridge.llm.nearest import best, finite, nearest

#: Terms and heads of their lists that give a first idea of the score to beat.
STRONGEST = 8
HEADS = 32
#: Queries whose essential lists are traversed together.
TOGETHER = 32
#: So many times ``k`` vectors, the first by their essential terms, are scored in full to raise the score to beat.
LEADERS = 2


def _kth(scores: np.ndarray, k: int) -> float:
    """The score that ``k`` of these vectors reach."""
    return np.partition(scores, len(scores) - k)[len(scores) - k] if len(scores) >= k else -np.inf


def max_score_search(queries: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """The ``k`` vectors with the highest integer inner product for each query; exact, ties to smaller ids."""
    most = np.abs(queries).max(0).astype(float) @ np.abs(vectors).max(0).astype(float)
    kind = np.float32 if most < 2**24 else np.float64 if most < 2**53 else np.int64  # each holds such sums exactly
    rows, terms = vectors.astype(kind), queries.astype(kind)
    lists = np.ascontiguousarray(rows.T)
    top, low = rows.max(0), rows.min(0)
    heads = np.argsort(lists, axis=1, kind="stable")
    size = min(HEADS, len(rows))
    answers = []
    for at in range(0, len(terms), TOGETHER):
        some = terms[at : at + TOGETHER]
        bounds = np.maximum(some * top, some * low)
        weak_first = np.argsort(bounds, axis=1, kind="stable")
        essential, left, least = some.copy(), [], []
        for i, (q, order) in enumerate(zip(some, weak_first)):
            seen = np.unique(np.concatenate([heads[t, -size:] if q[t] > 0 else heads[t, :size] for t in order[::-1][:STRONGEST]]))
            beat = _kth(rows[seen] @ q, k)
            sums = np.cumsum(bounds[i, order])
            weak = int(np.searchsorted(np.maximum.accumulate(sums), beat)) if beat > -np.inf else 0
            essential[i, order[:weak]] = 0
            left.append(sums[weak - 1] if weak else 0)
            least.append(beat)
        for q, partial, more, beat in zip(some, essential @ lists, left, least):
            leaders = np.argpartition(partial, len(partial) - LEADERS * k)[-LEADERS * k :] if len(partial) > LEADERS * k else slice(None)
            alive = np.flatnonzero(partial + more >= max(beat, _kth(rows[leaders] @ q, k)))
            scores = rows[alive] @ q
            chosen = best(scores, ids[alive], k)
            answers.append((alive[chosen], scores[chosen].astype(np.int64)))
    return answers


def embedding_top_k(spark: SparkSession, folder: str, k: int = 20, scale: int = 64, every: int = 20) -> DataFrame:
    """Exact best matches among a snapshot's embeddings: ``query_id, rank, vec_id, score``.

    Components become ``floor(scale * x)``. Queries are the vectors whose id is divisible by ``every``.
    """
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
    whole = F.transform("vector", lambda x: F.floor(x * scale))
    return nearest(rows.where(finite(F.col("vector"))).select("vec_id", whole.alias("vector")), F.col("vec_id") % every == 0, k, max_score_search)

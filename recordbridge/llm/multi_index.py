"""Approximate nearest neighbours by multi-index hashing of learned binary codes.

A rotation learned from a sample turns vectors into codes of up to 64 bits whose Hamming distance
follows the angle between the vectors. Each shard indexes the codes by their substrings. If two
codes differ in at most ``r`` bits, then some of their ``m`` substrings differ in at most ``r // m``;
so probing all substrings that near finds every code within ``r``. The vectors found are ranked by
their exact inner products.

Inner products also depend on length. An added component brings all vectors to one length first,
so that the nearest by angle are the largest products.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordbridge.llm.nearest import best, finite, nearest

#: Vectors that the rotation and the radius are learned from; every vector is indexed.
SAMPLE_ROWS = 8192
#: Share of the sample's true neighbours that the radius has to cover.
COVERED = 0.98
SUBSTRING_BITS = 8


@dataclass
class BinaryCodes:
    length: float
    mean: np.ndarray
    rotation: np.ndarray  # (components + 1, bits)
    radius: int

    def codes(self, vectors: np.ndarray, query: bool = False) -> np.ndarray:
        """Bits packed into the substrings, one byte each."""
        gap = 0 if query else np.sqrt(np.maximum(self.length**2 - (vectors**2).sum(1), 0))
        wide = np.column_stack([vectors, np.broadcast_to(gap, len(vectors))])
        return np.packbits((wide - self.mean) @ self.rotation > 0, axis=1)


def learn_codes(sample: np.ndarray, k: int, seed: int = 11, rounds: int = 30, covered: float = COVERED) -> BinaryCodes:
    """Iterative quantization: rotate the principal components so that their signs lose least."""
    rng = np.random.default_rng(seed)
    length = float(np.sqrt((sample**2).sum(1).max()))
    wide = np.column_stack([sample, np.sqrt(np.maximum(length**2 - (sample**2).sum(1), 0))])
    mean = wide.mean(0)
    bits = min(64, sample.shape[1])
    axes = np.linalg.eigh(np.cov((wide - mean).T))[1][:, ::-1][:, :bits]
    flat = (wide - mean) @ axes
    turn = np.linalg.qr(rng.normal(size=(bits, bits)))[0]
    for _ in range(rounds):
        u, _, v = np.linalg.svd(np.sign(flat @ turn).T @ flat)
        turn = (u @ v).T
    model = BinaryCodes(length, mean, axes @ turn, bits)
    asking = sample[rng.permutation(len(sample))[:500]]
    near = np.argsort(-(asking @ sample.T), axis=1)[:, 1 : k + 1]
    away = np.bitwise_count(model.codes(asking, True)[:, None, :] ^ model.codes(sample)[near]).sum(-1)
    model.radius = int(np.quantile(away, covered, method="higher")) if away.size else bits
    return model


def _whole(codes: np.ndarray) -> np.ndarray:
    """Each code as one number, so that a distance takes one step and not one for each substring."""
    return np.pad(codes, ((0, 0), (0, 8 - codes.shape[1]))).view(np.uint64)[:, 0]


def multi_index_search(models: dict[int, BinaryCodes]):
    """A search function for ``nearest``; vectors of a length without a model are all compared."""
    values = np.arange(256, dtype=np.uint8)

    def search(queries: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        model = models.get(vectors.shape[1])
        if model is None:
            return [(at := best(s, ids, k), s[at]) for s in (vectors @ q for q in queries)]
        codes = model.codes(vectors)
        parts = codes.shape[1]
        order = np.argsort(codes.T, axis=1, kind="stable").ravel()  # for each substring, the vectors by its value
        counts = np.concatenate([np.bincount(column, minlength=256) for column in codes.T])
        whole = _whole(codes)
        answers = []
        asking = model.codes(queries, True)
        for q, code, number in zip(queries, asking, _whole(asking)):
            radius = model.radius
            while True:
                hit = np.zeros(len(vectors), bool)
                probed = np.bitwise_count(values ^ code[:, None]) <= radius // parts
                hit[order[np.repeat(probed.ravel(), counts)]] = True
                near = np.flatnonzero(hit)
                near = near[np.bitwise_count(whole[near] ^ number) <= radius]
                if len(near) >= min(k, len(vectors)):
                    break
                radius += parts  # too few in reach: look further, in the end at all
            scores = vectors[near] @ q
            chosen = best(scores, ids[near], k)
            answers.append((near[chosen], scores[chosen]))
        return answers

    return search


def embedding_neighbours(spark: SparkSession, folder: str, k: int = 20, every: int = 20) -> DataFrame:
    """Near neighbours among a snapshot's embeddings by inner product: ``query_id, rank, vec_id, score``.

    Queries are the vectors whose id is divisible by ``every``. Zero vectors take no part.
    """
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
    rows = rows.where(finite(F.col("vector")) & F.exists("vector", lambda x: x != 0))
    drawn = rows.where("vec_id is not null").select("vec_id").distinct().orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS)
    sample = [r.vector for r in rows.join(F.broadcast(drawn), "vec_id").select("vector").collect()]
    by_length = {n: np.unique([v for v in sample if len(v) == n], axis=0) for n in {len(v) for v in sample}}
    models = {n: learn_codes(v, k) for n, v in by_length.items() if len(v) > 4 * k}
    return nearest(rows, F.col("vec_id") % every == 0, k, multi_index_search(models))

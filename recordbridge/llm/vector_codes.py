"""Compression of vectors to a few small codes by product quantization in whole numbers.

Vectors are cut into consecutive parts and each part is replaced by the number of the nearest entry in the
codebook of its position. Lloyd's rounds improve the codebooks: assign all parts, then move each entry to the
mean of its parts. A part whose entry did not move keeps its stored distance and is compared only with the entries
that did; the others are compared with all. Both give the same answer, also for ties, which go to the lower number.

All arithmetic is exact, so results do not depend on how Spark deals out the rows. Each round reads one
table of vectors with their codes and distances and writes the next; two folders take turns. The codebooks,
whose size the parameters bound, are all that reaches the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordbridge.llm.nearest import finite
from recordbridge.operators.joins import bounded_broadcast
from recordbridge.session import run_dir

#: Vectors are scaled by this factor and rounded down.
SCALE = 4096
#: Components must stay below this after scaling, so that squared distances fit in 64 bits.
LARGEST = 2**27
#: Numbers that a task compares at once.
BLOCK_NUMBERS = 1 << 21

FARTHEST = np.iinfo(np.int64).max
_STATE = "codes array<int>, distances array<long>, sums array<long>"


@dataclass
class Codebooks:
    """``entries[k, bounds[p]:bounds[p + 1]]`` is entry ``k`` of part ``p``."""

    entries: np.ndarray
    bounds: list[int]

    def parts(self) -> Iterator[tuple[int, slice]]:
        return enumerate(slice(a, b) for a, b in zip(self.bounds, self.bounds[1:]))

    def sha256(self) -> str:
        """Digest of all components, by part, entry and position, written in decimal and joined by commas."""
        numbers = np.concatenate([self.entries[:, at].ravel() for _, at in self.parts()])
        return hashlib.sha256(",".join(map(str, numbers.tolist())).encode()).hexdigest()


def _matrix(column: pa.Array, dtype: type = np.int64) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(dtype).reshape(len(column), -1)


def _lists(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], pa.array(matrix.ravel()))


def _compare(rows: np.ndarray, book: np.ndarray, which: np.ndarray, code: np.ndarray, distance: np.ndarray) -> None:
    """Take the nearest of the entries ``which`` where it beats the current one; ties go to the lower number."""
    for k in which.tolist():
        new = ((rows - book[k]) ** 2).sum(1)
        better = (new < distance) | ((new == distance) & (k < code))
        code[better], distance[better] = k, new[better]


def _assign(batches: Iterator[pa.RecordBatch], books: Codebooks, before: Codebooks | None) -> Iterator[pa.RecordBatch]:
    width, n_entries = books.entries.shape[1], len(books.entries)
    for whole in batches:
        for at in range(0, len(whole), step := max(1, BLOCK_NUMBERS // width)):
            batch = whole.slice(at, step)
            vectors = _matrix(batch.column("vector"))
            if before is None:
                codes = np.full((len(batch), len(books.bounds) - 1), n_entries)
                distances = np.full(codes.shape, FARTHEST)
            else:
                codes, distances = _matrix(batch.column("codes")), _matrix(batch.column("distances"))
            sums, uses = np.zeros((n_entries, width), np.int64), np.zeros((codes.shape[1], n_entries), np.int64)
            for p, part in books.parts():
                rows, book, code, distance = vectors[:, part], books.entries[:, part], codes[:, p].copy(), distances[:, p].copy()
                moved = np.ones(n_entries + 1, bool)
                if before is not None:
                    moved[:-1] = (book != before.entries[:, part]).any(1)
                again = moved[code]
                code[again], distance[again] = n_entries, FARTHEST
                for chosen, which in ((again, np.arange(n_entries)), (~again, np.flatnonzero(moved[:-1]))):
                    near, far = code[chosen], distance[chosen]
                    _compare(rows[chosen], book, which, near, far)
                    code[chosen], distance[chosen] = near, far
                codes[:, p], distances[:, p] = code, distance
                uses[p] = np.bincount(code, minlength=n_entries)
                for k in np.flatnonzero(uses[p]).tolist():
                    sums[k, part] = rows[code == k].sum(0)
            totals = np.concatenate([sums.ravel(), uses.ravel()])
            first_row_only = np.minimum(np.arange(len(batch) + 1), 1).astype(np.int32) * len(totals)
            columns = {c: batch.column(c) for c in ("row", "vector")}
            columns |= {"codes": _lists(codes.astype(np.int32)), "distances": _lists(distances)}
            columns["sums"] = pa.ListArray.from_arrays(first_row_only, pa.array(totals))
            yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))


def _moved(books: Codebooks, assigned: DataFrame) -> Codebooks:
    """Each entry at the mean of its parts, rounded down; unused entries stay."""
    totals = assigned.select(F.posexplode("sums").alias("place", "value")).groupBy("place").agg(F.sum("value")).collect()
    found = np.array([v for _, v in sorted(map(tuple, totals))], np.int64)
    sums, uses = found[: books.entries.size].reshape(books.entries.shape), found[books.entries.size :].reshape(-1, len(books.entries))
    entries = books.entries.copy()
    for p, part in books.parts():
        used = uses[p] > 0
        entries[used, part] = sums[used, part] // uses[p][used, None]
    return Codebooks(entries, books.bounds)


def compress(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6) -> tuple[DataFrame, Codebooks]:
    """Codes of ``vectors (vec_id, vector, ...)`` with whole-number vectors, and the codebooks they refer to.

    The first table has all columns but ``vector``, in the struct ``row``, with ``codes``, one per part, and ``distances``, the squared distance
    of each part to its entry. The codebooks start as the vectors of the smallest ids; fewer rows than ``entries`` give fewer
    entries. Left out are vectors that are null, empty, hold nulls or numbers of ``LARGEST`` or more, or differ in length from
    the most common one. A length that ``parts`` does not divide makes the first parts one longer. Repeated rows each count; rows without an id
    come last in order. An empty table gives an empty one.
    """
    spark = vectors.sparkSession
    base = run_dir(spark, "vector-codes")
    sound = F.coalesce(F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < LARGEST)), F.lit(False)) & (F.size("vector") > 0)
    others = F.struct(*[c for c in vectors.columns if c != "vector"]).alias("row")
    vectors.where(sound).select(others, F.col("vector").cast("array<int>").alias("vector")).write.parquet(f"{base}/vectors")
    rows = spark.read.parquet(f"{base}/vectors")
    length = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    if length is None:
        nothing = {"codes": F.lit(None).cast("array<int>"), "distances": F.lit(None).cast("array<long>")}
        return rows.select("row").withColumns(nothing), Codebooks(np.zeros((0, parts), np.int64), list(range(parts + 1)))
    width = length["length"]
    rows = rows.where(F.size("vector") == width)
    first = rows.select("vector", "row.vec_id").orderBy(F.asc_nulls_last("vec_id"), "vector").limit(entries).collect()
    sizes = [width // parts + (p < width % parts) for p in range(parts)]
    books, before = Codebooks(np.array([r.vector for r in first], np.int64), np.cumsum([0, *sizes]).tolist()), None
    schema = f"row {rows.schema['row'].dataType.simpleString()}, vector array<int>, {_STATE}"
    for turn in range(rounds + 1):
        path = f"{base}/{'even' if turn % 2 == 0 else 'odd'}"
        step = rows.mapInArrow(lambda b, now=books, old=before: _assign(b, now, old), schema)
        step.write.mode("overwrite").parquet(path)  # replaces the table of two rounds ago
        rows = spark.read.parquet(path)
        if turn < rounds:
            books, before = _moved(books, rows), books
    return rows.select("row", "codes", "distances"), books


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of a snapshot's embeddings: ``vec_id, code, error, label_error, codebooks_sha256``.

    ``code`` has two hex digits for each part. ``error`` is the squared distance between a vector and what its code stands for;
    ``label_error`` sums it over the vectors of the same label.
    """
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").where(finite(F.col("embedding")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    coded, books = compress(rows.select("vec_id", "label", whole.alias("vector")))
    digits = F.array_join(F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "")
    error = F.aggregate("distances", F.lit(0).cast("long"), lambda a, b: a + b)
    coded = coded.select("row.vec_id", "row.label", digits.alias("code"), error.alias("error"))
    of_label = bounded_broadcast(coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")))
    return coded.join(of_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(books.sha256()).alias("codebooks_sha256")
    )

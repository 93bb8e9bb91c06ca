"""Near-duplicate documents by bottom-k sketches.

One hash function is applied to every 5-word shingle of a whole text; the ``k``
smallest values form the text's sketch. Inverted lists of retained values bring
together texts that overlap, the sketch of the union estimates their similarity,
and the full shingle sets decide.

Texts with equal shingle sets form one class first, so exact copies cost one
comparison however many they are. In each list every class meets the list's most
central class only, the one whose values are the most shared. That links most near copies of a text.
Classes of one list that are still in different components then meet each other: in a short list pair by
pair, in a long one in blocks, where the sets of two blocks are compared at once and only links come out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from recordbridge.llm.components import components
from recordbridge.llm.storage import stored
from recordbridge.llm.text import give_back_memory, mix, shingle_sets

#: Words in a shingle.
SHINGLE_WORDS = 5
#: Least Jaccard similarity of linked texts, in hundredths.
SIMILARITY = 75
#: Values kept of each text.
SKETCH = 32
#: Share of the kept values that linked texts have in common at least. Each text may leave out so many of its most
#: frequent values, less one, and still meets the other in a list. In simulated pairs at 0.75, also where one text holds all of
#: the other, one in 30,000 has fewer.
COMMON = 0.45
#: Pairs whose estimated similarity is lower are not compared in full; about one in four million pairs at 0.75 is estimated so low.
ESTIMATE = 0.34
#: Longest list whose classes meet pair by pair, and classes in a block of a longer one.
SHORT_LIST = 48
BLOCK_CLASSES = 1024

_SIGNED = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("text_key", T.LongType()),
    T.StructField("n_shingles", T.LongType()),
    T.StructField("node", T.BinaryType()),
    T.StructField("sketch", T.ArrayType(T.LongType())),
])


def _sign(batches: Iterator[pa.RecordBatch], words: int, keep: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, nodes, sketches = [], [], []
        for found in shingle_sets(batch.column("text"), words):
            bits = found.view(np.uint64)
            sizes.append(len(found))
            pair = np.array([mix(bits ^ np.uint64(0x5851F42D4C957F2D)).sum(), np.bitwise_xor.reduce(mix(~bits))], np.uint64)
            nodes.append(pair.tobytes() if len(found) else None)
            sketches.append(found[:keep])
        values = np.concatenate(sketches) if sketches else np.zeros(0, np.int64)
        offsets = np.cumsum([0, *map(len, sketches)]).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("text_key"), pa.array(sizes, pa.int64()), pa.array(nodes, pa.binary()), pa.ListArray.from_arrays(offsets, values)],
            names=[f.name for f in _SIGNED],
        )


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    tool = zstandard.ZstdCompressor(level=1)
    for batch in batches:
        packed = pa.array([tool.compress(x.as_buffer()) for x in batch.column("text")], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_key"), packed], names=["doc_id", "text_key", "packed"])
        give_back_memory()


def _confirm(batches: Iterator[pa.RecordBatch], words: int, hundredths: int) -> Iterator[pa.RecordBatch]:
    tool = zstandard.ZstdDecompressor()
    for batch in batches:
        for row in range(0, len(batch), 256):
            part = batch.slice(row, 256)
            sides = [shingle_sets(pa.array([tool.decompress(x.as_buffer()) for x in part.column(c)], pa.binary()), words) for c in ("text_a", "text_b")]
            linked = []
            for x, y in zip(*sides):
                both = len(np.intersect1d(x, y, assume_unique=True))
                linked.append(100 * both >= hundredths * (len(x) + len(y) - both))
            yield pa.RecordBatch.from_arrays([part.column("a"), part.column("b")], names=["a", "b"]).filter(pa.array(linked, pa.bool_()))


def _compare_block(rows: pd.DataFrame, words: int, hundredths: int) -> pd.DataFrame:
    """Links between classes of two blocks of one list, except pairs that also meet in a list of a smaller value."""
    part, side = pd.factorize(rows["part"])[0], rows["side"].to_numpy()
    open_ = np.triu(part[:, None] != part, 1)
    if side.min() != side.max():
        open_ &= side[:, None] != side
    value = rows["value"].iloc[0]
    open_ &= _overlaps([v[v < value] for v in rows["values"]]) == 0
    kept = np.flatnonzero(open_.any(0) | open_.any(1))
    if len(kept):
        tool = zstandard.ZstdDecompressor()
        texts = pa.array([tool.decompress(x) for x in rows["packed"].iloc[kept]], pa.binary())
        sets = list(shingle_sets(texts, words))
        both, size = _overlaps(sets), np.array([len(s) for s in sets])
        linked = open_[np.ix_(kept, kept)] & (100 * both >= hundredths * (size[:, None] + size - both))
        a, b = (kept[x] for x in np.nonzero(linked))
    else:
        a = b = kept
    nodes = rows["node"].to_numpy()
    return pd.DataFrame({"a": nodes[a], "b": nodes[b]})


def _overlaps(sets: list[np.ndarray], columns: int = 4096) -> np.ndarray:
    """Number of common elements of each two sets of distinct numbers."""
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = uses > 1
    row, column = row[shared[column]], (np.cumsum(shared) - 1)[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for at in range(0, int(shared.sum()), columns):
        lo, hi = np.searchsorted(column, [at, at + columns])
        held = np.zeros((len(sets), min(columns, int(shared.sum()) - at)), np.float32)
        held[row[lo:hi], column[lo:hi] - at] = 1
        common += held @ held.T
    np.fill_diagonal(common, [len(s) for s in sets])
    return common


def _estimate(a: Column, b: Column, keep: int) -> Column:
    union = F.slice(F.array_sort(F.array_union(a, b)), 1, keep)
    return F.size(F.array_intersect(union, F.array_intersect(a, b))) / F.size(union)


def near_duplicates(
    docs: DataFrame, words: int = SHINGLE_WORDS, hundredths: int = SIMILARITY, keep: int = SKETCH, common: float = COMMON, least: float = ESTIMATE
) -> DataFrame:
    """``(doc_id, text_key, n_shingles, component_id, stays)`` for each row of ``docs (doc_id, text)``.

    ``component_id`` is the smallest ``doc_id`` that links reach. ``stays`` marks the row to keep of each
    component, the one with that id. A null text counts as empty; texts without words have no shingles and
    stand alone. Repeated rows are kept and linked with each other; they are marked alike. Rows without a ``doc_id``
    take part in links but never name a component, unless all its rows lack one (null then). ``text_key`` is ``xxhash64`` of the
    text and tells apart rows that share a ``doc_id``. Other columns are ignored.
    """
    plain = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    plain = plain.select("doc_id", F.xxhash64("text").alias("text_key"), F.encode("text", "UTF-8").alias("text"))
    signed = stored(plain.mapInArrow(lambda b: _sign(b, words, keep), _SIGNED), "sketches")
    nodes = signed.where("node is not null").groupBy("node").agg(
        F.min(F.struct("doc_id", "text_key")).alias("text_of"), F.first("sketch").alias("sketch")
    )
    nodes = stored(nodes, "sketch-classes")

    values = nodes.select("node", F.size("sketch").alias("size"), F.explode("sketch").alias("value"))
    shared = stored(values.groupBy("value").agg(F.count("*").alias("uses")).where("uses > 1"), "shared-values")
    order = Window.partitionBy("node").orderBy(F.desc("uses"), "value")
    lists = values.join(shared, "value").withColumn("frequent", F.row_number().over(order))
    lists = lists.withColumn("central", F.sum("uses").over(Window.partitionBy("node")))
    lists = stored(lists.where(F.col("frequent") >= F.ceil(F.col("size") * common)).select("value", "node", "central"), "value-lists")

    members = lists.select("node").distinct().join(nodes, "node")
    texts = plain.mapInArrow(_pack, "doc_id long, text_key long, packed binary").join(
        members.select("node", "text_of.*").withColumnsRenamed({"doc_id": "of_id", "text_key": "of_key"}),
        F.col("doc_id").eqNullSafe(F.col("of_id")) & (F.col("text_key") == F.col("of_key")),
    )
    texts = stored(texts.groupBy("node").agg(F.first("packed").alias("packed")), "class-texts")

    def confirmed(pairs: DataFrame) -> DataFrame:
        sketches = nodes.select("node", "sketch")
        likely = pairs.distinct().join(sketches.toDF("a", "sketch_a"), "a").join(sketches.toDF("b", "sketch_b"), "b")
        likely = likely.where(_estimate(F.col("sketch_a"), F.col("sketch_b"), keep) >= least).select("a", "b")
        whole = likely.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b").select("a", "b", "text_a", "text_b")
        return stored(whole.mapInArrow(lambda b: _confirm(b, words, hundredths), "a binary, b binary"), "confirmed-links")

    centres = lists.groupBy("value").agg(F.max_by("node", F.struct("central", "node")).alias("a"), F.count("*").alias("members"))
    centres = stored(centres.where("members > 1"), "list-centres")
    first = confirmed(lists.join(centres, "value").where("a <> node").select(F.least("a", "node").alias("a"), F.greatest("a", "node").alias("b")))
    roots = components(first)

    placed = lists.join(roots, "node", "left").select("value", "node", F.coalesce("root", "node").alias("part"))
    split = placed.groupBy("value").agg(F.count("*").alias("members"), F.min("part").alias("one"), F.max("part").alias("other"))
    split = stored(split.where("one <> other").select("value", "members"), "split-lists")
    placed = stored(placed.join(split, "value"), "placed-lists")

    short = placed.where(F.col("members") <= SHORT_LIST)
    met = short.toDF("value", "a", "part_a", "n").join(short.toDF("value", "b", "part_b", "m"), "value")
    met = met.where("part_a <> part_b and a < b").select("a", "b")

    long = placed.where(F.col("members") > SHORT_LIST).withColumn("blocks", F.ceil(F.col("members") / BLOCK_CLASSES).cast("int"))
    long = long.withColumn("side", F.pmod(F.xxhash64("node"), "blocks").cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    own = lists.join(long.select("node").distinct(), "node").groupBy("node").agg(F.collect_list("value").alias("values"))
    cells = long.withColumn("low", F.least("side", "other")).withColumn("high", F.greatest("side", "other")).join(own, "node").join(texts, "node")
    cells = cells.select("value", "low", "high", "side", "node", "part", "values", "packed").groupBy("value", "low", "high")
    apart = cells.applyInPandas(lambda rows: _compare_block(rows, words, hundredths), "a binary, b binary")
    roots = components(first.unionAll(confirmed(met)).unionAll(apart))

    head = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")).alias("head")
    heads = signed.where("node is not null").groupBy("node").agg(head)
    placed = heads.join(roots, "node", "left").select("node", F.coalesce("root", "node").alias("root"), "head.*")
    named = stored(placed.join(placed.groupBy("root").agg(head), "root").select("node", "head"), "named-classes")
    alone = F.col("node").isNull()
    return signed.join(named, "node", "left").select(
        "doc_id", "text_key", "n_shingles", F.when(alone, F.col("doc_id")).otherwise(F.col("head.doc_id")).alias("component_id"),
        (alone | F.col("doc_id").eqNullSafe(F.col("head.doc_id")) & (F.col("text_key") == F.col("head.text_key"))).alias("stays"),
    )


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate components of a snapshot's documents: ``doc_id, n_shingles, component_id, kept``."""
    found = near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))

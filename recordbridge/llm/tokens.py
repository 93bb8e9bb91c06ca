"""Byte-level BPE token ids of whole texts, and texts back from ids.

A text is cut into pre-tokens by the vocabulary's split pattern. The distinct
pre-tokens of the whole collection are brought together by one shuffle and each
is encoded once; the ids are joined back to where the pre-token occurs and put in
order of position.

Positions travel in packed form. Texts are gathered in blocks; a block lists its
distinct pre-tokens and the number of the pre-token at each position of its texts.
Only those lists take part in the shuffle of words, split by the hash of the word,
so a word that occurs in every text is sent once per block.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordbridge.llm.splitting import pieces_of
from recordbridge.llm.text import BLOCK_BYTES, give_back_memory, word_hashes

#: Bytes of text in a block; a longer single text forms a block of its own.
BLOCK_CHARS = 12_000_000
#: Parts that all words are split into by hash. A task holds one part's distinct words at a time, so raise it with the collection.
WORD_PARTS = 1024

_SEPARATOR = b"\xff"  # UTF-8 never uses it
#: Matches any text as a whole. Words are cut already and need no second search for the split pattern.
_WHOLE = "(?s).+"

# A block's rows are its texts, in one row whose part is null, and its words, one row per part.
_PACKED = T.StructType([
    T.StructField("block", T.LongType()),
    T.StructField("part", T.IntegerType()),
    T.StructField("doc_ids", T.ArrayType(T.LongType())),
    T.StructField("counts", T.BinaryType()),
    T.StructField("numbers", T.BinaryType()),
    T.StructField("words", T.BinaryType()),
])


@cache
def _compressor() -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(level=3)


@cache
def _decompressor() -> zstandard.ZstdDecompressor:
    return zstandard.ZstdDecompressor()


def squeeze(values: np.ndarray) -> bytes:
    """Compress 32-bit numbers, byte plane by byte plane."""
    return _compressor().compress(np.ascontiguousarray(values.astype(np.uint32, copy=False).view(np.uint8).reshape(-1, 4).T).reshape(-1))


def unsqueeze(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(_decompressor().decompress(packed), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).reshape(-1).view(np.uint32)


def read_ranks(spark: SparkSession, path: str) -> DataFrame:
    """``(id, bytes)`` from a rank file: base64 of a token's bytes, a space and its id on each line."""
    parts = F.split("value", " ")
    return spark.read.text(path).where("value <> ''").select(parts[1].cast("int").alias("id"), F.unbase64(parts[0]).alias("bytes"))


def _block(block: int, doc_ids: list[int | None], counts: list[np.ndarray], pieces: list[pa.DictionaryArray], word_parts: int) -> pa.RecordBatch:
    """One block's rows, from its texts' ids, the number of words in each text, and all words in order."""
    encoded = pa.chunked_array(pieces).unify_dictionaries().chunks
    numbers, words = np.concatenate([e.indices.to_numpy() for e in encoded]), encoded[-1].dictionary
    # Frequent words get small numbers, which pack best.
    by_use = np.argsort(-np.bincount(numbers, minlength=len(words)), kind="stable")
    rank = np.empty(len(words), np.uint32)
    rank[by_use] = np.arange(len(words), dtype=np.uint32)
    words = words.take(pa.array(by_use))
    ends = np.frombuffer(words.buffers()[1], np.int32)[: len(words) + 1].astype(np.int64) if len(words) else np.zeros(1, np.int64)
    data = np.frombuffer(words.buffers()[2], np.uint8) if len(words) else np.zeros(0, np.uint8)
    part = (word_hashes(data, ends[:-1], ends[1:]) % np.uint64(word_parts)).astype(np.int32)
    order = np.argsort(part, kind="stable")
    filled, starts = np.unique(part[order], return_index=True)
    lists = pa.ListArray.from_arrays(pa.array(np.append(starts, len(order)), pa.int32()), words.take(pa.array(order)))
    m = len(filled)
    return pa.RecordBatch.from_arrays([
        pa.array([block] * (m + 1), pa.int64()),
        pa.array([None, *filled.tolist()], pa.int32()),
        pa.array([doc_ids] + [None] * m, pa.list_(pa.int64())),
        pa.array([squeeze(np.concatenate(counts))] + [None] * m, pa.binary()),
        pa.array([squeeze(rank[numbers])] + [squeeze(g) for g in np.split(order, starts[1:])[:m]], pa.binary()),
        pa.array([None] + [_compressor().compress(w.as_buffer()) for w in pc.binary_join(lists, _SEPARATOR)], pa.binary()),
    ], names=[f.name for f in _PACKED])


def _pack(batches: Iterator[pa.RecordBatch], pattern: str, block_chars: int, word_parts: int) -> Iterator[pa.RecordBatch]:
    block = TaskContext.get().partitionId() << 32
    doc_ids, counts, pieces, size = [], [], [], 0
    for batch in batches:
        texts = pc.fill_null(batch.column("text").cast(pa.binary()), b"")
        for row, end, found, per_text in pieces_of(texts, pattern, min(BLOCK_BYTES, block_chars)):
            doc_ids += batch.column("doc_id")[row:end].to_pylist()
            counts.append(per_text)
            pieces.append(found.dictionary_encode())  # the words themselves would hold the whole batch in memory
            size += pc.sum(pc.binary_length(found)).as_py() or 0
            if size >= block_chars:
                yield _block(block, doc_ids, counts, pieces, word_parts)
                block, doc_ids, counts, pieces, size = block + 1, [], [], [], 0
                give_back_memory()
    if doc_ids:
        yield _block(block, doc_ids, counts, pieces, word_parts)
    del doc_ids, counts, pieces
    give_back_memory()


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows that hold words. In Python, so that Spark shuffles the packed texts once for both uses."""
    for batch in batches:
        yield batch.filter(batch.column("part").is_valid())


class _EncodedWords(dict):
    """The packed ids of each word; a word is encoded when it is first looked up."""

    def __init__(self, encoding: tiktoken.Encoding):
        self.encoding = encoding

    def __missing__(self, word: bytes) -> bytes:
        ids = self[word] = array("I", self.encoding.encode_ordinary(word.decode())).tobytes()
        return ids


def _encode(batches: Iterator[pa.RecordBatch], pattern: str, ranks: dict[bytes, int]) -> Iterator[pa.RecordBatch]:
    """Ids of the words in rows sorted by part. All uses of a word lie in one part, so each distinct word is encoded once."""
    encoded, here = _EncodedWords(tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})), None
    for batch in batches:
        found = []
        for part, words in zip(batch.column("part").to_pylist(), batch.column("words").to_pylist()):
            if part != here:
                encoded.clear()
                here = part
            found.append([encoded[w] for w in _decompressor().decompress(words).split(_SEPARATOR)])
        sizes = pa.array([squeeze(np.array([len(x) // 4 for x in f])) for f in found], pa.binary())
        ids = pa.array([squeeze(np.frombuffer(b"".join(f), np.uint32)) for f in found], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column("block"), batch.column("numbers"), sizes, ids], names=["block", "numbers", "sizes", "ids"])
    encoded.clear()
    give_back_memory()


def _joined(values: pa.Array, chosen: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Binary rows; row ``i`` joins the ``values`` that ``chosen`` numbers from ``bounds[i]`` up to ``bounds[i + 1]``."""
    if not len(chosen):
        return pa.array([b""] * (len(bounds) - 1), pa.binary())
    found = values.take(pa.array(chosen))
    ends = np.frombuffer(found.buffers()[1], np.int32)[bounds]
    return pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(ends), found.buffers()[2]])


def _ends(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def _assemble(texts: pa.Table, words: pa.Table) -> pa.Table:
    """The ids of a block's texts, from its texts and its encoded words."""
    texts = texts.filter(texts["part"].is_null())
    none = [np.zeros(0, np.uint32)]
    numbers, sizes, ids = (np.concatenate([unsqueeze(x) for x in words[c].to_pylist()] or none) for c in ("numbers", "sizes", "ids"))
    at = np.empty(len(numbers), np.int32)
    at[numbers] = np.arange(len(numbers), dtype=np.int32)
    values = pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer((_ends(sizes) * 4).astype(np.int32)), pa.py_buffer(ids)])
    row = texts.slice(0, 1).to_pylist()[0]
    found = _joined(values, at[unsqueeze(row["numbers"])], _ends(unsqueeze(row["counts"])))
    give_back_memory()
    return pa.table({"doc_id": pa.array(row["doc_ids"], pa.int64()), "ids": found})


def encode(docs: DataFrame, ranks: DataFrame, pattern: str, block_chars: int = BLOCK_CHARS, word_parts: int = WORD_PARTS) -> DataFrame:
    """``(doc_id, ids)`` for each row of ``docs (doc_id, text)``; ``ids`` are packed little-endian int32.

    ``ranks (id, bytes)`` is the vocabulary, whose file bounds its size. A null
    text counts as empty and has no ids. Repeated rows stay; other columns are
    ignored; no text is cut, and no string is read as a special token.
    """
    vocabulary = {bytes(r.bytes): r.id for r in ranks.select("id", "bytes").collect()}
    packed = docs.select("doc_id", "text").mapInArrow(lambda b: _pack(b, pattern, block_chars, word_parts), _PACKED).repartition("block")
    ids = packed.mapInArrow(_words, _PACKED).repartition("part").sortWithinPartitions("part").mapInArrow(
        lambda b: _encode(b, _WHOLE, vocabulary), "block long, numbers binary, sizes binary, ids binary"
    )
    return packed.groupBy("block").cogroup(ids.groupBy("block")).applyInArrow(_assemble, "doc_id long, ids binary")


def _flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All ids of a column of packed ids, and where each row's ids start and the last ones end."""
    width = np.int64 if pa.types.is_large_binary(column.type) else np.int32
    ends = np.frombuffer(column.buffers()[1], width)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    ids = np.frombuffer(data, np.uint8)[ends[0] : ends[-1]].view(np.int32) if ends[-1] > ends[0] else np.zeros(0, np.int32)
    return ids, ((ends - ends[0]) // 4).astype(np.int32)


def decode(ids: DataFrame, ranks: DataFrame) -> DataFrame:
    """Add ``decoded``, the bytes that packed ``ids`` stand for. An id that ``ranks (id, bytes)`` lacks stands for nothing.

    Every task joins its ids with the whole token-byte table, whose size the vocabulary file bounds.
    """
    found = {r.id: bytes(r.bytes) for r in ranks.select("id", "bytes").collect()}
    table = pa.array([found.get(i, b"") for i in range(max(found, default=-1) + 1)], pa.binary())

    @F.arrow_udf("binary")
    def joined(column: pa.Array) -> pa.Array:
        return _joined(table, *_flat(column))

    return ids.withColumn("decoded", joined("ids"))


#: Rows whose ids are written out as text at once.
_ROWS = 256


def ids_text_sha256(ids: Column) -> Column:
    """SHA-256, in hex, of packed ids written in decimal and joined by commas."""

    @F.arrow_udf("string")
    def digest(column: pa.Array) -> pa.Array:
        found = []
        for row in range(0, len(column), _ROWS):
            values, bounds = _flat(column[row : row + _ROWS])
            texts = pc.binary_join(pa.ListArray.from_arrays(pa.array(bounds), pa.array(values).cast(pa.string())), ",")
            found += [hashlib.sha256(t.as_buffer() or b"").hexdigest() for t in texts]
        return pa.array(found, pa.string())

    return digest(ids)

"""Token ids of whole texts in raw binary files, with an index that finds a document by its id.

A collection is one folder:

* ``ids-*.bin`` are the shards: nothing but token ids, little-endian, 2 bytes each (4 for a vocabulary over 65,536),
  document after document in ascending order of ``doc_id``. A trainer can map them into memory as they are.
* ``index-*.bin`` hold a minimal perfect hash of a part of the keys and, in each key's slot, a fingerprint, the
  shard, where the document starts in it and how many ids it has. A key costs 22 bytes, and a look-up the same few steps however
  many documents there are.
* ``shards`` and ``keys`` are Parquet tables: the shards with the number of ids before them, and the keys themselves, which
  only reading the whole collection needs.

Documents are dealt out by ranges of ``doc_id``; each task encodes its texts and writes one shard as they come. Files have
names of their own for each attempt, and only those of finished tasks are listed, so a task that is lost or runs twice does no harm.
Files are written through pyarrow, which knows local, HDFS, S3 and Google paths.
"""

from __future__ import annotations

import functools
import os
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from recordbridge.llm.perfect_hash import PerfectHash, fingerprints, key_words
from recordbridge.llm.storage import stored
from recordbridge.session import run_dir

#: Bytes of text in a shard, at most on average. Small collections get smaller shards, so that all cores have work.
SHARD_BYTES = 1 << 28
SMALL_SHARD_BYTES = 1 << 20
#: Keys in a part of the index, about.
PART_KEYS = 1 << 16
#: Encoded words that a Python worker remembers; beyond that it starts afresh, which costs time only.
REMEMBERED = 500_000
#: Marks that end a word without being part of it.
SENTENCE_MARKS = {b".", b",", b";", b":", b"!", b"?"}
#: Bytes of ids in one batch of results.
BATCH_BYTES = 1 << 23

_SLOT = np.dtype([("mark", "<u4"), ("shard", "<u4"), ("start", "<u8"), ("size", "<u4")])
_WRITTEN = "shard int, file string, doc_id long, copy long, start long, size long"


class _Numbers(dict):
    """Numbers words in the order in which they come."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


class WordEncoder:
    """Encodes texts word by word, each new word once.

    This fits vocabularies that drop white space, never join what it parts, and encode a sentence mark apart from the letter before
    it. Words are cut at ASCII white space and written in lower case when the vocabulary ignores case.
    """

    def __init__(self, vocabulary: str, remembered: int = REMEMBERED):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.folds = self.tokenizer.encode("A").ids == self.tokenizer.encode("a").ids
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        self.ends_word = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.ends_word[[i for token, i in self.tokenizer.get_vocab().items() if suffix and token.endswith(suffix)]] = True
        self.remembered = remembered
        self._forget()

    def _forget(self) -> None:
        # Word n has the ids from starts[n] on, sizes[n] of them.
        self.known, self.ids = _Numbers(), np.zeros(0, self.dtype)
        self.starts = self.sizes = np.zeros(0, np.int64)

    def _ids_of(self, numbers: np.ndarray) -> np.ndarray:
        n = self.sizes[numbers]
        ends = np.cumsum(n)
        return self.ids[np.repeat(self.starts[numbers] - ends + n, n) + np.arange(ends[-1] if len(n) else 0)]

    def _add(self, numbers: list[int], ids: np.ndarray, sizes: np.ndarray) -> None:
        self.starts[numbers], self.sizes[numbers] = len(self.ids) + np.cumsum(sizes) - sizes, sizes
        self.ids = np.concatenate([self.ids, ids])

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, and how many each has."""
        found = self.tokenizer.encode(words, is_pretokenized=True, add_special_tokens=False)
        return np.array(found.ids, self.dtype), np.bincount(np.array(found.word_ids, np.int64), minlength=len(words))

    def _encode_letters(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The same for words of plain letters, in one text if the vocabulary marks where words end."""
        ids = np.array(self.tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, self.dtype)
        ends = np.flatnonzero(self.ends_word[ids])
        return (ids, np.diff(ends, prepend=-1)) if len(ends) == len(words) else self._encode_words(words)

    def _learn(self) -> None:
        known, done = self.known, len(self.starts)
        marked, letters, others = [], [], []
        for n, w in enumerate(list(known)[done:], done):
            (letters if w.isalpha() else marked if w[-1:] in SENTENCE_MARKS and w[-2:-1].isalpha() else others).append((n, w))
        known_before = len(known)
        halves = np.array([(known[w[:-1]], known[w[-1:]]) for _, w in marked], np.int64).reshape(-1, 2)
        for n, w in enumerate(list(known)[known_before:], known_before):
            (letters if w.isalpha() else others).append((n, w))
        self.starts, self.sizes = (np.append(x, np.zeros(len(known) - done, np.int64)) for x in (self.starts, self.sizes))
        for words, encoded in ((letters, self._encode_letters), (others, self._encode_words)):
            for at in range(0, len(words), 10_000):
                some = words[at : at + 10_000]
                self._add([n for n, _ in some], *encoded([w.decode() for _, w in some]))
        self._add([n for n, _ in marked], self._ids_of(halves.ravel()), self.sizes[halves].sum(1))

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        if len(self.known) > self.remembered:
            self._forget()
        number = self.known.__getitem__
        numbers = [np.fromiter(map(number, (t.lower() if self.folds else t).split()), np.int64) for t in texts]
        self._learn()
        return [self._ids_of(n) for n in numbers]


#: One encoder for each Python worker, which Spark uses for many tasks.
_encoder = functools.lru_cache(1)(WordEncoder)


def _text_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[bytes]]]:
    """Ids and texts, some megabytes at a time."""
    for batch in batches:
        ids, texts, size, at = batch.column("doc_id"), [], 0, 0
        for row, text in enumerate(batch.column("text").cast(pa.binary())):
            texts.append(text.as_py() or b"")
            size += len(texts[-1])
            if size >= BATCH_BYTES or row == len(batch) - 1:
                yield ids[at : row + 1], texts
                texts, size, at = [], 0, row + 1


def _copies(ids: pa.Array, last: tuple[object, int]) -> tuple[np.ndarray, tuple[object, int]]:
    """How many rows with the same id stand before each row of sorted ``ids``; ``last`` is the id and count at the end of the previous rows."""
    values, gone = ids.fill_null(0).to_numpy(zero_copy_only=False), ids.is_null().to_numpy(zero_copy_only=False)
    place = np.arange(len(values))
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (gone[1:] != gone[:-1])
    copies = place - np.maximum.accumulate(np.where(new, place, 0))
    if last[1] and last[0] == ids[0].as_py():
        copies[: np.argmax(np.append(new[1:], True)) + 1] += last[1]
    return copies, (ids[-1].as_py(), int(copies[-1]) + 1)


def _write(batches: Iterator[pa.RecordBatch], folder: str, vocabulary: str, end: int | None) -> Iterator[pa.RecordBatch]:
    shard, at, last = TaskContext.get().partitionId(), 0, (None, 0)
    files, root = fs.FileSystem.from_uri(folder)
    name = f"ids-{shard:07d}-{uuid.uuid4().hex[:12]}.bin"
    encoder, out = _encoder(vocabulary), None
    for ids, texts in _text_parts(batches):
        out = out or files.open_output_stream(f"{root}/{name}")
        sizes = []
        for found in encoder.encode(texts):
            found = found if end is None else np.append(found, encoder.dtype.type(end))
            out.write(found.tobytes())
            sizes.append(len(found))
        copies, last = _copies(ids, last)
        starts = at + np.cumsum(sizes) - sizes
        at += sum(sizes)
        columns = [pa.array([shard] * len(ids), pa.int32()), pa.array([name] * len(ids)), ids, *map(pa.array, (copies, starts, np.array(sizes, np.int64)))]
        yield pa.RecordBatch.from_arrays(columns, names=["shard", "file", "doc_id", "copy", "start", "size"])
    if out:
        out.close()


def _keys(table: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    ids = table.column("doc_id")
    plain = lambda column: column.to_numpy(zero_copy_only=False)
    return key_words(plain(ids.fill_null(0)), plain(ids.is_null()), plain(table.column("copy")))


def _write_part(entries: pa.Table, folder: str) -> pa.Table:
    entries = entries.combine_chunks()
    key = _keys(entries)
    found = PerfectHash.build(key)
    slots = np.zeros(len(entries), _SLOT)
    at = found.slots(key)
    for column, values in {"mark": fingerprints(key), **{c: entries.column(c).to_numpy() for c in ("shard", "start", "size")}}.items():
        slots[column][at] = values
    part, name = entries.column("part")[0].as_py(), f"index-{uuid.uuid4().hex[:12]}.bin"
    files, root = fs.FileSystem.from_uri(folder)
    with files.open_output_stream(f"{root}/{name}") as out:
        for block in (np.array([len(found.sizes)], "<i8"), found.sizes.astype("<i8"), found.words.astype("<u8"), slots):
            out.write(block.tobytes())
    return pa.table({"part": pa.array([part], pa.int32()), "file": [name]})


class IndexPart:
    """One file of the index."""

    def __init__(self, folder: str, name: str):
        files, root = fs.FileSystem.from_uri(folder)
        with files.open_input_file(f"{root}/{name}") as source:
            raw = source.read()
        levels = int(np.frombuffer(raw, "<i8", 1)[0])
        sizes = np.frombuffer(raw, "<i8", levels, 8)
        self.hash = PerfectHash(sizes, np.frombuffer(raw, "<u8", int(sizes.sum()), 8 + 8 * levels))
        self.slots = np.frombuffer(raw, _SLOT, offset=8 + 8 * levels + 8 * int(sizes.sum()))

    def find(self, key: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """For each key whether it is there, and its slot's content."""
        at = self.hash.slots(key)
        if not len(self.slots):
            return np.zeros(len(at), bool), np.zeros(len(at), _SLOT)
        found = self.slots[at]
        return (at >= 0) & (found["mark"] == fingerprints(key)), found


def _part_of(doc_id: int | None, copy: int, parts: int) -> int:
    """What Spark's ``pmod(xxhash64(doc_id, copy), parts)`` gives."""
    state = 42
    for value in (doc_id, copy):
        state = state if value is None else xxhash.xxh64_intdigest(value.to_bytes(8, "little", signed=True), state)
    return (state - (1 << 64) * (state >> 63)) % parts


@dataclass
class TokenFiles:
    """A written collection. ``shards (shard, file, before, ids)``, ``parts (part, file)`` and ``keys (doc_id, copy)`` are its tables."""

    folder: str
    width: int
    shards: DataFrame
    parts: DataFrame
    keys: DataFrame

    @functools.cached_property
    def _names(self) -> tuple[dict[int, str], dict[int, str]]:
        """Names of the index's files and of the shards, for look-ups by hand."""
        return dict(self.parts.select("part", "file").collect()), dict(self.shards.select("shard", "file").collect())

    def get(self, doc_id: int | None, copy: int = 0) -> np.ndarray | None:
        """Ids of one document, or None; ``copy`` counts documents with the same id. Reads one part of the index and the document."""
        parts, shards = self._names
        if not parts:
            return None
        part = IndexPart(self.folder, parts[_part_of(doc_id, copy, len(parts))])
        known, at = part.find(key_words(np.array([doc_id or 0]), np.array([doc_id is None]), np.array([copy])))
        if not known[0]:
            return None
        files, root = fs.FileSystem.from_uri(self.folder)
        with files.open_input_file(f"{root}/{shards[int(at['shard'][0])]}") as source:
            return np.frombuffer(source.read_at(int(at["size"][0]) * self.width, int(at["start"][0]) * self.width), f"<u{self.width}")

    def read(self, keys: DataFrame) -> DataFrame:
        """``(doc_id, copy, start, ids)`` for each of ``keys (doc_id, copy)`` that the index knows.

        ``start`` counts the ids of all documents before it in the collection; ``ids`` are packed little-endian int32. Keys go to the
        parts of the index first, then to the shards, each of which one task reads in order.
        """
        folder, width = self.folder, self.width
        n = max(1, self.parts.count())
        asked = keys.select("doc_id", "copy", F.pmod(F.xxhash64("doc_id", "copy"), F.lit(n)).cast("int").alias("part"))
        asked = asked.join(self.parts, "part").repartition("part").sortWithinPartitions("part")

        def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            name = part = None
            for batch in batches:
                names = batch.column("file").to_pylist()
                edges = [0, *(i for i in range(1, len(names)) if names[i] != names[i - 1]), len(names)]
                for a, b in zip(edges, edges[1:]):
                    if a == b:
                        continue
                    if names[a] != name:
                        name, part = names[a], IndexPart(folder, names[a])
                    rows = batch.slice(a, b - a)
                    known, at = part.find(_keys(rows))
                    columns = [rows.column("doc_id"), rows.column("copy"), *(pa.array(at[c].astype(np.int64)) for c in ("shard", "start", "size"))]
                    yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "copy", "shard", "start", "size"]).filter(pa.array(known))

        def load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            files, root = fs.FileSystem.from_uri(folder)
            name = source = None
            for batch in batches:
                found, size, done = [], 0, 0
                for row, (file, start, count) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("file", "start", "size")))):
                    if file != name:
                        if source:
                            source.close()
                        name, source = file, files.open_input_file(f"{root}/{file}")
                    found.append(np.frombuffer(source.read_at(count * width, start * width), f"<u{width}").astype("<i4").tobytes())
                    size += len(found[-1])
                    if size >= BATCH_BYTES or row == len(batch) - 1:
                        rows = batch.slice(done, len(found))
                        starts = pa.array(rows.column("start").to_numpy() + rows.column("before").to_numpy())
                        columns = [rows.column("doc_id"), rows.column("copy"), starts, pa.array(found, pa.binary())]
                        yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "copy", "start", "ids"])
                        found, size, done = [], 0, row + 1
            if source:
                source.close()

        located = asked.mapInArrow(locate, "doc_id long, copy long, shard long, start long, size long")
        placed = located.join(self.shards.select("shard", "file", "before"), "shard").repartition("shard").sortWithinPartitions("shard", "start")
        return placed.mapInArrow(load, "doc_id long, copy long, start long, ids binary")


def write_token_files(docs: DataFrame, folder: str, vocabulary: str, end: int | None = None) -> TokenFiles:
    """Encode ``docs (doc_id, text)`` into the empty ``folder``, which all executors share.

    ``vocabulary`` is the text of a ``tokenizers`` file; ``end`` is an id to put after each document. No text is cut. A null text
    counts as empty. Rows without an id come first; rows with the same id follow each other, told apart by ``copy``. Other columns are
    ignored, and an empty table gives a collection without shards.
    """
    spark = docs.sparkSession
    plain = docs.select("doc_id", "text")
    size = plain.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    cores = spark.sparkContext.defaultParallelism
    n = max(1, -(-size // SHARD_BYTES), min(2 * cores, size // SMALL_SHARD_BYTES))
    ordered = plain.withColumn("row", F.monotonically_increasing_id()).repartitionByRange(n, "doc_id", "row").sortWithinPartitions("doc_id", "row")
    written = stored(ordered.select("doc_id", "text").mapInArrow(lambda b: _write(b, folder, vocabulary, end), _WRITTEN), "token-entries")

    ends = written.groupBy("shard", "file").agg(
        F.sum("size").alias("ids"), F.count("*").alias("docs"), F.min(F.struct("start", "copy", "doc_id")).alias("first"),
        F.max(F.struct("start", "copy", "doc_id")).alias("last"),
    ).orderBy("shard").collect()  # one row for each shard
    rows, before, run = [], 0, (None, 0)
    for s in ends:  # an id's documents may go on in the next shard
        carried = run[1] if run[0] == s["first"].doc_id else 0
        run = (s["last"].doc_id, s["last"].copy + 1 + (carried if s["last"].copy + 1 == s.docs else 0))
        rows.append((s.shard, s.file, before, s.ids, s["first"].doc_id, carried))
        before += s.ids
    table = spark.createDataFrame(rows, "shard int, file string, before long, ids long, first long, carried long")
    table.write.parquet(f"{folder}/shards")
    shards = spark.read.parquet(f"{folder}/shards")

    copy = F.col("copy") + F.when(F.col("doc_id").eqNullSafe(F.col("first")), F.col("carried")).otherwise(0)
    entries = written.drop("file").join(F.broadcast(shards.select("shard", "first", "carried")), "shard")
    entries = entries.select("doc_id", copy.alias("copy"), F.col("shard").cast("long"), "start", "size")
    entries.select("doc_id", "copy").write.parquet(f"{folder}/keys")
    n = max(1, -(-sum(s.docs for s in ends) // PART_KEYS))
    dealt = entries.withColumn("part", F.pmod(F.xxhash64("doc_id", "copy"), F.lit(n)).cast("int"))
    dealt.groupBy("part").applyInArrow(lambda t: _write_part(t, folder), "part int, file string").write.parquet(f"{folder}/parts")
    width = 2 if Tokenizer.from_str(vocabulary).get_vocab_size() <= 1 << 16 else 4
    return TokenFiles(folder, width, shards, spark.read.parquet(f"{folder}/parts"), spark.read.parquet(f"{folder}/keys"))


#: Vocabulary file, in the folder that the environment variable TOKENIZER_DIR names.
VOCABULARY_FILE = "word_bpe_49k.json"
#: Put after each document.
END_ID = 2


def document_token_files(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Write a snapshot's documents as token files and read them back: ``doc_id, start, n_tokens, ids_crc32``.

    ``vocabulary`` is the path of a ``tokenizers`` file that the driver can open.
    """
    with open(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), encoding="utf-8") as source:
        text = source.read()
    files = write_token_files(spark.read.parquet(f"{folder}/documents.parquet"), run_dir(spark, "token-files"), text, END_ID)
    return files.read(files.keys).select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))

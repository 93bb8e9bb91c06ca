"""Removal of long passages that also occur elsewhere, by seed and extend.

A window is a run of ``window`` words. Its anchor is the smallest hash among its seeds, the runs of
``seed`` words in it, as in winnowing: equal windows have equal anchors, and neighbouring windows mostly
share one. Anchors that occur once in the collection cannot lie in a repeated window, which rules
out most of the text at the cost of one number per some fifteen words.

Texts that share an anchor are brought together there. Around each occurrence the match is extended
both ways, as far as windows with this anchor reach, by comparing the windows' hashes; what
repeats is put together again per text into maximal repeats.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from recordbridge.llm.storage import stored
from recordbridge.llm.text import sequence_hashes, text_blocks, word_bounds, word_hashes

#: Words in a window, and in a seed.
WINDOW_WORDS = 35
SEED_WORDS = 8
#: Occurrences of anchors that are compared at once.
COMPARED_ROWS = 20_000


def window_anchors(words: np.ndarray, window: int, seed: int) -> np.ndarray:
    """The anchor of the window that starts at each word."""
    least, width, wanted = sequence_hashes(words, seed), 1, window - seed + 1
    while width * 2 <= wanted:
        least, width = np.minimum(least[: len(least) - width], least[width:]), width * 2
    if width < wanted:
        least = np.minimum(least[: len(least) - (wanted - width)], least[wanted - width :])
    return least


def anchor_runs(anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First window and number of windows of each run with one anchor."""
    starts = np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1])) if len(anchors) else np.zeros(0, np.int64)
    return starts, np.diff(np.append(starts, len(anchors)))


def _texts(column: pa.Array) -> Iterator[np.ndarray]:
    """The word hashes of each text."""
    for _, _, data, offsets in text_blocks(column):
        starts, ends, first = word_bounds(data, offsets)
        hashes = word_hashes(data, starts, ends)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            yield hashes[a:b]


def _anchors(batches: Iterator[pa.RecordBatch], window: int, seed: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for words in _texts(batch.column("text")):
            if len(words) < window:
                found.append(np.zeros(0, np.int64))
                continue
            anchors = window_anchors(words, window, seed)
            values = anchors[anchor_runs(anchors)[0]]
            # A seed that the text holds twice may repeat a window within one run, as in "no no no"; it counts twice.
            seeds = np.sort(sequence_hashes(words, seed))
            found.append(np.concatenate([values, np.intersect1d(values, seeds[1:][seeds[1:] == seeds[:-1]])]).view(np.int64))
        offsets = np.cumsum([0, *map(len, found)]).astype(np.int32)
        values = pa.ListArray.from_arrays(offsets, np.concatenate(found) if found else np.zeros(0, np.int64))
        yield pa.RecordBatch.from_arrays([batch.column("text_key"), values], names=["text_key", "anchors"])


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    tool = zstandard.ZstdCompressor(level=1)
    for batch in batches:
        packed = pa.array([tool.compress(x.as_buffer()) for x in batch.column("text")], pa.binary())
        kept = [n for n in batch.schema.names if n != "text"]
        yield pa.RecordBatch.from_arrays([*[batch.column(n) for n in kept], packed], names=[*kept, "packed"])


def _unpacked(column: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """Packed texts in parts that fit into memory, with the row where each part starts."""
    tool = zstandard.ZstdDecompressor()
    for row in range(0, len(column), 512):
        yield row, pa.array([tool.decompress(x.as_buffer()) for x in column.slice(row, 512)], pa.binary())


def _extensions(batches: Iterator[pa.RecordBatch], window: int, seed: int) -> Iterator[pa.RecordBatch]:
    """For each occurrence of a shared anchor the hashes of its windows."""
    for batch in batches:
        shared, keys = batch.column("shared"), batch.column("text_key")
        for row, texts in _unpacked(batch.column("packed")):
            rows = {"anchor": [], "text_key": [], "start": [], "windows": []}
            for i, words in enumerate(_texts(texts), row):
                anchors = window_anchors(words, window, seed)
                starts, sizes = anchor_runs(anchors)
                hit = np.isin(anchors[starts].view(np.int64), np.array(shared[i].values))
                hashes = sequence_hashes(words, window)
                rows["anchor"].append(anchors[starts[hit]].view(np.int64))
                rows["start"].append(starts[hit].astype(np.int32))
                rows["text_key"].append(np.full(hit.sum(), keys[i].as_py(), np.int64))
                rows["windows"] += [hashes[a : a + n].tobytes() for a, n in zip(starts[hit].tolist(), sizes[hit].tolist())]
            flat = [pa.array(np.concatenate(rows[c])) for c in ("anchor", "text_key", "start")]
            yield pa.RecordBatch.from_arrays([*flat, pa.array(rows["windows"], pa.binary())], names=list(rows))


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of repeated windows, from rows sorted by anchor; an anchor's rows are compared together."""

    def compare(rows: pa.Table) -> pa.RecordBatch:
        sizes = np.array([len(x.as_buffer()) // 8 for x in rows["windows"]], np.int64)
        hashes = np.frombuffer(b"".join(rows["windows"].to_pylist()), np.uint64)
        _, at, counts = np.unique(hashes, return_inverse=True, return_counts=True)
        row = np.repeat(np.arange(len(sizes)), sizes)
        start = np.repeat(rows["start"].to_numpy() - np.cumsum(sizes) + sizes, sizes) + np.arange(len(hashes))
        again = np.flatnonzero(counts[at] > 1)
        new = np.append(True, (np.diff(again) > 1) | (np.diff(row[again]) > 0))[: len(again)]
        first = np.flatnonzero(new)
        length = np.diff(np.append(first, len(again)))
        columns = [pa.array(rows["text_key"].to_numpy()[row[again[first]]]), pa.array(start[again[first]].astype(np.int32)), pa.array(length.astype(np.int32))]
        return pa.RecordBatch.from_arrays(columns, names=["text_key", "start", "windows"])

    waiting = []
    for batch in batches:
        waiting.append(batch)
        anchors = batch.column("anchor").to_numpy()
        if sum(map(len, waiting)) >= COMPARED_ROWS and anchors[0] != anchors[-1]:
            cut = int(np.searchsorted(anchors, anchors[-1]))
            yield compare(pa.Table.from_batches([*waiting[:-1], batch.slice(0, cut)]))
            waiting = [batch.slice(cut)]
    if waiting:
        yield compare(pa.Table.from_batches(waiting))


def _cut(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Each text without the words that repeated windows cover."""
    for batch in batches:
        rows = {"doc_id": batch.column("doc_id"), "n_words": [], "n_removed": [], "kept": []}
        for row, texts in _unpacked(batch.column("packed")):
            for i, text in enumerate(texts, row):
                words = text.as_py().split()
                change = np.zeros(len(words) + 1, np.int64)
                for r in batch.column("repeats")[i].as_py() or ():
                    change[r["start"]] += 1
                    change[r["start"] + r["windows"] + window - 1] -= 1
                gone = np.cumsum(change[:-1]) > 0
                rows["n_words"].append(len(words))
                rows["n_removed"].append(int(gone.sum()))
                rows["kept"].append(b" ".join([w for w, g in zip(words, gone.tolist()) if not g] if gone.any() else words))
        rows |= {"n_words": pa.array(rows["n_words"], pa.int64()), "n_removed": pa.array(rows["n_removed"], pa.int64()), "kept": pa.array(rows["kept"], pa.binary())}
        yield pa.RecordBatch.from_arrays(list(rows.values()), names=list(rows))


def remove_repeats(docs: DataFrame, window: int = WINDOW_WORDS, seed: int = SEED_WORDS) -> DataFrame:
    """``(doc_id, n_words, n_removed, kept)`` for each row of ``docs (doc_id, text)``.

    A word goes when a window over it starts anywhere else too, in the same text or another, so the first
    occurrence goes like the others. ``kept`` holds the remaining words, joined by spaces, as UTF-8. A null
    text counts as empty; repeated rows are repeats of each other; other columns are ignored.
    """
    plain = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    plain = plain.select("doc_id", F.xxhash64("text").alias("text_key"), F.encode("text", "UTF-8").alias("text"))
    anchors = stored(plain.select("text_key", "text").mapInArrow(lambda b: _anchors(b, window, seed), "text_key long, anchors array<long>"), "anchors")
    uses = anchors.select("text_key", F.explode("anchors").alias("anchor"))
    shared = stored(uses.groupBy("anchor").count().where("count > 1").select("anchor"), "shared-anchors")
    by_text = stored(uses.join(shared, "anchor").groupBy("text_key").agg(F.collect_set("anchor").alias("shared")), "shared-by-text")

    # Two copies of a text show as well as a thousand that all of it repeats.
    packed = plain.mapInArrow(_pack, "doc_id long, text_key long, packed binary")
    copy = F.row_number().over(Window.partitionBy("text_key").orderBy("doc_id"))
    copies = packed.withColumn("copy", copy).where("copy <= 2").join(by_text, "text_key").select("text_key", "packed", "shared")
    around = copies.mapInArrow(lambda b: _extensions(b, window, seed), "anchor long, text_key long, start int, windows binary")
    repeats = around.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_repeats, "text_key long, start int, windows int")
    repeats = stored(repeats.groupBy("text_key").agg(F.collect_set(F.struct("start", "windows")).alias("repeats")), "repeats")
    return packed.join(repeats, "text_key", "left").select("doc_id", "packed", "repeats").mapInArrow(
        lambda b: _cut(b, window), "doc_id long, n_words long, n_removed long, kept binary"
    )


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document of a snapshot that repeated passages cover: ``doc_id, n_words, n_removed, kept_sha256``."""
    found = remove_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))

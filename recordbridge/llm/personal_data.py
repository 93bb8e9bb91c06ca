"""Personal data in whole texts: fixed patterns first, then bootstrapped from context.

E-mail addresses, IP addresses, payment cards and phone numbers of the usual forms are found
directly. They are the seeds: the words that stand before them are lexical patterns, linked in a
graph with everything of similar shape that stands behind the same words. Spark scores the
patterns by how many known instances they lead to, and the instances by their patterns, in a few
rounds. What patterns of high confidence lead to is added as personal data, although its form alone would not show it.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordbridge.llm.storage import stored
from recordbridge.llm.text import give_back_memory

#: Kinds in the order of reports; spans carry a kind's place in this list.
KINDS = ("email", "ip", "card", "phone")
#: Rounds of scoring, distinct seeds a pattern needs, and the confidence from which it is followed.
ROUNDS = 3
SEEDS = 5
CONFIDENCE = 0.6
#: Texts that a task holds as Python objects at once.
ROWS = 256

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
# Looser forms that only context can confirm.
_NUMBER_RUN = re.compile(r"[0-9().\x20/-]{7,}")
_NUMBER_START = re.compile(r"(?<!\w)[0-9(]")
_SPELLED = re.compile(r"[A-Za-z0-9._%+-]{1,64}\x20?(?:@|[\[(]at[\])])\x20?[A-Za-z0-9-]{1,64}(?:\x20?(?:\.|[\[(]dot[\])])\x20?[A-Za-z0-9-]{1,64})*", re.I)
_WORD = re.compile(r"[^\W\d_]+")

_FOUND = "row long, doc_id long, text_key long, base array<struct<kind:int,start:int,end:int>>, mentions array<struct<kind:int,start:int,end:int,seed:boolean,name:string,before:array<string>>>"
_SPAN = pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32())])
_MENTION = pa.struct([*_SPAN, ("seed", pa.bool_()), ("name", pa.string()), ("before", pa.list_(pa.string()))])


def luhn(digits: str) -> bool:
    """Check digit of payment cards."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right. Starts from each ``@``, so long runs of letters cost no more than their length."""
    done = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def fixed_spans(text: str) -> list[tuple[int, int, int]]:
    """``(kind, start, end)`` of all data of the usual forms, by kind and start; offsets count code points."""
    found = [(0, *span) for span in emails(text)] if "@" in text else []
    if _DIGIT.search(text):
        digits = lambda m: re.sub("[^0-9]", "", m[0])
        found += [(1, *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split("."))]
        found += [(2, *m.span()) for m in _CARD.finditer(text) if 13 <= len(d := digits(m)) <= 19 and luhn(d)]
        if "+" in text:
            found += [(3, *m.span()) for m in _PHONE.finditer(text) if 9 <= len(digits(m)) <= 15]
    return found


def numbers(text: str) -> Iterator[tuple[int, int]]:
    """Runs of digits and the marks between them, from a digit or bracket to a digit, not within a word. Each run is read once."""
    for run in _NUMBER_RUN.finditer(text):
        first = _NUMBER_START.search(text, *run.span())
        end = run.end()
        if text[end - 1].isdigit() and (text[end : end + 1].isalnum() or text[end : end + 1] == "_"):
            end = run.start() + len(run[0].rstrip("0123456789"))
        end = run.start() + len(text[run.start() : end].rstrip("(). /-"))
        if first and end - first.start() >= 7:
            yield first.start(), end


def _looser(text: str, found: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, int]]:
    """Spans of similar shape that the fixed patterns leave out."""
    spans = [(0, *m.span()) for m in _SPELLED.finditer(text)] if "@" in text or re.search(r"[\[(]at[\])]", text, re.I) else []
    if _DIGIT.search(text):
        for start, end in numbers(text):
            n = sum(c.isdigit() for c in text[start:end])
            if n >= 7:
                spans.append((1 if text.count(".", start, end) == 3 and n <= 12 else 3 if n <= 12 else 2, start, end))
    taken = sorted((a, b) for _, a, b in found)
    reach = [0, *accumulate((b for _, b in taken), max)]  # the furthest end of the first n taken spans
    for kind, start, end in spans:
        if reach[bisect_left(taken, (end,))] <= start:
            yield kind, start, end


def _mention(text: str, span: tuple[int, int, int], seed: bool) -> dict:
    kind, start, end = span
    words = _WORD.findall(text[max(0, start - 80) : start].lower())[-2:]
    before = [words[-1], " ".join(words)] if len(words) == 2 else words
    name = re.sub(r"[^\w@]", "", text[start:end].lower())
    return {"kind": kind, "start": start, "end": end, "seed": seed, "name": name, "before": before}


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(0, len(batch), ROWS):
            part, base, mentions = batch.slice(row, ROWS), [], []
            for text in part.column("text"):
                text = text.as_py()
                found = fixed_spans(text)
                base.append([dict(zip(("kind", "start", "end"), s)) for s in found])
                mentions.append([_mention(text, s, True) for s in found] + [_mention(text, s, False) for s in _looser(text, found)])
            columns = [part.column(c) for c in ("row", "doc_id", "text_key")]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(base, pa.list_(_SPAN)), pa.array(mentions, pa.list_(_MENTION))], names=["row", "doc_id", "text_key", "base", "mentions"])
        give_back_memory()


def _confirmed(mentions: DataFrame) -> DataFrame:
    """``(kind, name)`` of instances that no fixed pattern knows but trusted contexts lead to."""
    links = stored(mentions.select("kind", "name", "seed", F.explode("before").alias("pattern")).distinct(), "pattern-links")
    names = links.groupBy("kind", "name").agg(F.max(F.col("seed").cast("double")).alias("belief"))
    for _ in range(ROUNDS):
        scored = links.join(names, ["kind", "name"]).groupBy("kind", "pattern").agg(
            (F.sum("belief") / (F.count("*") + 1)).alias("confidence"), F.count_if("seed").alias("seeds")
        )
        trusted = stored(scored.where((F.col("seeds") >= SEEDS) & (F.col("confidence") >= CONFIDENCE)).drop("seeds"), "patterns")
        reached = links.join(trusted, ["kind", "pattern"], "left").groupBy("kind", "name")
        belief = F.when(F.max("seed"), 1.0).otherwise(F.coalesce(F.max("confidence"), F.lit(0.0)))
        names = stored(reached.agg(belief.alias("belief"), F.max("seed").alias("known")), "instances")
    return names.where("not known and belief > 0").select("kind", "name")


def personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id, text_key, base, spans`` for each row of ``docs (doc_id, text)``.

    ``base`` are the spans of the fixed patterns and ``spans`` those and the ones that context adds, both
    as ``(kind, start, end)`` by kind and start. ``text_key`` is ``xxhash64`` of the text. A null text counts as empty and
    has no spans; repeated rows stay; other columns are ignored.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = stored(rows.withColumn("text_key", F.xxhash64("text")).mapInArrow(_scan, _FOUND), "mentions")
    mentions = stored(found.select("row", F.inline("mentions")), "mention-rows")
    added = mentions.where("not seed").join(_confirmed(mentions), ["kind", "name"])
    added = added.groupBy("row").agg(F.collect_list(F.struct("kind", "start", "end")).alias("added"))
    spans = F.array_sort(F.concat("base", F.coalesce("added", F.array().cast("array<struct<kind:int,start:int,end:int>>"))))
    return found.drop("mentions").join(added, "row", "left").select("doc_id", "text_key", "base", spans.alias("spans"))


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(kinds, s.kind + 1), s.start, s.end)), ",")


def _mask(texts: pa.Array, found: pa.Array) -> pa.Array:
    finished = [pa.array([], pa.string())]
    for row in range(0, len(texts), ROWS):
        out = []
        for text, spans in zip(texts[row : row + ROWS].to_pylist(), found[row : row + ROWS].to_pylist()):
            parts, done = [], 0
            for s in sorted(spans or [], key=lambda s: (s["start"], -s["end"])):
                if s["start"] >= done:
                    parts += [text[done : s["start"]], f"[{KINDS[s['kind']].upper()}]"]
                done = max(done, s["end"])
            out.append(text if text is None or not parts else "".join(parts) + text[done:])
        finished.append(pa.array(out, pa.string()))
    result = pa.concat_arrays(finished)
    del finished
    give_back_memory()
    return result


def masked(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets, such as ``[EMAIL]``; of overlapping spans, the first stands for all."""
    return F.arrow_udf(_mask, "string")(text, spans)


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document of a snapshot, counted by kind and as spans.

    The counts and ``base_sha256`` cover the fixed patterns; ``spans`` lists all.
    """
    found = personal_data(spark.read.parquet(f"{folder}/documents.parquet"))
    kinds = F.transform("base", lambda s: s.kind)
    counts = [(F.size("base") - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{name}") for k, name in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(spans_text(F.col("base")), 256).alias("base_sha256"), spans_text(F.col("spans")).alias("spans"))

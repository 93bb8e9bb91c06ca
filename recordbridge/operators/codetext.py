"""Code-text analysis over a table of snippets ``(id, text)``.

* ``scan_rules``: one row per rule match with rule, severity and line.
* ``quality_score``: a 0-100 score from substring tests less penalties per finding.
* ``jaccard_join``: pairs whose lower-cased word sets reach a Jaccard threshold;
  ``jaccard_self_join`` finds near copies within one table, reporting texts
  with identical word sets (``copy_groups``) as one group with its size.
* ``shared_identifier_join``: pairs that share a function or assigned name;
  ``shared_identifier_counts`` counts them per text and name without pairs.
* ``rank_patterns`` and ``corpus_insights``: frequency and score statistics.

Rule matching keeps Python ``re`` semantics (look-aheads span lines), so it
runs in a vectorized pandas UDF over whole texts; everything after the
matches, including line numbers and scores, is built-in expressions.
"""

from __future__ import annotations

import bisect
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField, StructType

# Default rules: name, pattern (Python regex), severity.
DEFAULT_RULES = (
    ("division_by_zero", r"\/\s*0(?![.\d])", "high"),
    ("no_exception_handling", r"open\s*\([^)]*\)(?![^{]*except)", "medium"),
    ("eval_usage", r"\beval\s*\(", "critical"),
    ("bare_except", r"except\s*:", "medium"),
)

# A literal every match of each default pattern contains (pattern, literal).
REQUIRED_LITERALS = {
    r"\/\s*0(?![.\d])": "/",
    r"open\s*\([^)]*\)(?![^{]*except)": "open",
    r"\beval\s*\(": "eval",
    r"except\s*:": "except",
}

_LINE_BREAK = re.compile("\n")

# Penalty per finding by severity.
SEVERITY_PENALTY = {"critical": 30.0, "high": 15.0, "medium": 5.0}

_MATCH = ArrayType(
    StructType(
        [
            StructField("rule", StringType()),
            StructField("severity", StringType()),
            StructField("line", LongType()),
            StructField("match", StringType()),
        ]
    )
)


def _matcher(rules: Sequence[tuple[str, str, str]]):
    compiled = [(name, re.compile(pattern), severity) for name, pattern, severity in rules]

    @F.pandas_udf(_MATCH)
    def find(texts: pd.Series) -> pd.Series:
        out = []
        for text in texts:
            if text is None:
                out.append([])
                continue
            found = []
            breaks = None
            for name, rx, severity in compiled:
                for m in rx.finditer(text):
                    if breaks is None:
                        # Offsets of the line breaks, found once per text that has a match.
                        breaks = [b.start() for b in _LINE_BREAK.finditer(text)]
                    found.append((name, severity, bisect.bisect_left(breaks, m.start()) + 1, m.group()))
            out.append(found)
        return pd.Series(out)

    return find


def scan_rules(docs: DataFrame, rules: Sequence[tuple[str, str, str]] = DEFAULT_RULES, text_col: str = "text") -> DataFrame:
    """``(id, rule, severity, line, match)``: one row per match of each rule in each text.

    When every rule has a literal that all its matches contain
    (``REQUIRED_LITERALS``), texts holding none of them are dropped by a
    JVM-side ``contains`` before any text is sent to Python.
    """
    t = F.col(text_col)
    literals = [REQUIRED_LITERALS.get(pattern) for _, pattern, _ in rules]
    if rules and all(literals):
        maybe = None
        for literal in literals:
            maybe = t.contains(literal) if maybe is None else maybe | t.contains(literal)
        docs = docs.filter(maybe)
    found = docs.select("id", _matcher(rules)(t).alias("_m"))
    return found.select("id", F.inline("_m"))


def quality_score(
    docs: DataFrame,
    findings: DataFrame | None = None,
    text_col: str = "text",
    syntax_valid_col: str | None = None,
) -> DataFrame:
    """``(id, readability, performance, safety, score)`` per text.

    ``score = clamp(50 + 0.6 * readability + 0.3 * performance + safety, 0, 100)``.
    Readability and performance are sums of substring tests; safety is the
    penalty per finding of ``scan_rules`` (computed when not given), plus a
    critical penalty when ``syntax_valid_col`` is false.
    """
    t = F.col(text_col)
    readability = (
        F.when(t.contains('"""') | t.contains("'''"), 15.0).otherwise(0.0)
        + F.when(t.contains("def ") & t.contains("(") & t.contains(":") & t.contains("->"), 10.0).otherwise(0.0)
        + F.when(t.contains("\n"), 5.0).otherwise(0.0)
        + F.when(t.contains("# "), 5.0).otherwise(0.0)
    )
    lower = F.lower(t)
    performance = (
        F.when(t.contains("@functools.lru_cache"), -5.0).otherwise(0.0)
        + F.when(lower.contains("recursion") | lower.contains("recursive"), -10.0).otherwise(0.0)
        + F.when(t.contains("for _ in range("), 10.0).otherwise(0.0)
        + F.when(t.contains("a, b = b, a"), 5.0).otherwise(0.0)
    )
    if findings is None:
        findings = scan_rules(docs, text_col=text_col)
    penalty = F.lit(0.0)
    for severity, points in SEVERITY_PENALTY.items():
        penalty = F.when(F.col("severity") == severity, F.lit(points)).otherwise(penalty)
    per_doc = findings.groupBy("id").agg(F.sum(penalty).alias("_penalty"))
    scored = docs.join(per_doc, "id", "left")
    safety = -F.coalesce(F.col("_penalty"), F.lit(0.0))
    if syntax_valid_col is not None:
        safety = safety - F.when(~F.col(syntax_valid_col), F.lit(SEVERITY_PENALTY["critical"])).otherwise(0.0)
    out = scored.select("id", readability.alias("readability"), performance.alias("performance"), safety.alias("safety"))
    total = F.lit(50.0) + F.col("readability") * 0.6 + F.col("performance") * 0.3 + F.col("safety")
    return out.withColumn("score", F.least(F.lit(100.0), F.greatest(F.lit(0.0), total)))


# A word is a run of Unicode letters, numbers and underscores (Python's ``\w``).
NON_WORD = r"[^\p{L}\p{N}_]+"

#: Distinct word sets in a block. A task holds two blocks at a time.
BLOCK_SETS = 8192
#: 64-bit numbers that stand for a set's words in the first comparison; their bits must stay countable in one byte.
MASK_WORDS = 3
#: Similar pairs that a task gathers before it hands them on.
PAIRS_AT_ONCE = 100_000


def word_sets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``(id, words)``: the distinct lower-cased words of each text, sorted."""
    words = F.array_remove(F.split(F.lower(F.col(text_col)), NON_WORD), "")
    return docs.select("id", F.array_sort(F.array_distinct(words)).alias("words"))


def copy_groups(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``(id, set_id, words)``: texts with the same word set share ``set_id``, the lowest id among them.

    Texts with no words are left out; they are similar to nothing.
    """
    return copy_groups_of(word_sets(docs, text_col))


def copy_groups_of(sets: DataFrame) -> DataFrame:
    """``copy_groups`` over word sets ``(id, words)`` already built by ``word_sets``.

    Texts are grouped on two independent hashes of their sorted word set,
    so the aggregate keys on two numbers; it also keeps the smallest and
    largest word array of each group, and a group whose two differ (a hash
    collision) is split back into single texts, which keeps the grouping
    exact.
    """
    ws = sets.filter(F.size("words") > 0).withColumn("_h1", F.xxhash64("words")).withColumn("_h2", F.hash("words"))
    stats = ws.groupBy("_h1", "_h2").agg(
        F.min("id").alias("_rep"), (F.min("words") == F.max("words")).alias("_same")
    )
    set_id = F.when(F.col("_same"), F.col("_rep")).otherwise(F.col("id"))
    return ws.join(stats, ["_h1", "_h2"]).select("id", set_id.alias("set_id"), "words")


def _similar_rows(table: pa.Table, threshold: float) -> Iterator[pa.RecordBatch]:
    """Pairs of similar sets between the blocks ``low`` and ``high`` that ``table`` holds, or within one block.

    Each word has one of up to 64 * MASK_WORDS bits. The bits that only one of two sets has count words that the other
    lacks, which leaves few pairs to compare word by word.
    """
    table = table.take(pc.sort_indices(pc.list_value_length(table["words"]))).combine_chunks()
    ids, words, block = table["set_id"].combine_chunks(), table["words"].combine_chunks(), table["block"].to_numpy()
    size = pc.list_value_length(words).to_numpy().astype(np.int64)
    start = np.cumsum(size) - size
    numbered = words.flatten().dictionary_encode()
    code = numbered.indices.to_numpy()
    masks = np.zeros((min(MASK_WORDS, -(-len(numbered.dictionary) // 64)), len(size)), np.uint64)
    bit = code % (64 * len(masks))
    np.bitwise_or.at(masks, (bit // 64, np.repeat(np.arange(len(size)), size)), np.uint64(1) << (bit % 64).astype(np.uint64))

    low, high = table["low"][0].as_py(), table["high"][0].as_py()
    left, right = np.flatnonzero(block == low), np.flatnonzero(block == high)
    lacking, sizes = ~masks[:, right], size[right]
    # Similar sets a and b share at least threshold / (1 + threshold) * (|a| + |b|) words, so their sizes are close.
    begin = np.searchsorted(sizes, threshold * size[left] - 1e-6)
    end = np.searchsorted(sizes, size[left] / threshold + 1e-6)
    if low == high:
        begin = np.maximum(begin, np.arange(len(left)) + 1)
    held = np.zeros(len(numbered.dictionary), np.uint8)
    found, rows, of_size = [], 0, 0
    for a, i, j in zip(left.tolist(), begin.tolist(), end.tolist()):
        if size[a] != of_size:
            of_size = size[a]
            # How many words of a set of this size each set on the right may lack.
            spare = np.clip((of_size - threshold * sizes) / (1 + threshold) + 1e-6, 0, 255).astype(np.uint8)
        only_left = np.bitwise_count(lacking[0, i:j] & masks[0, a])
        for k in range(1, len(masks)):
            only_left += np.bitwise_count(lacking[k, i:j] & masks[k, a])
        b = right[i + np.flatnonzero(only_left <= spare[i:j])]
        if not len(b):
            continue
        ends = np.cumsum(size[b])
        tokens = np.arange(ends[-1]) + np.repeat(start[b] + size[b] - ends, size[b])
        own = code[start[a] : start[a] + size[a]]
        held[own] = 1
        common = np.add.reduceat(held[code[tokens]], ends - size[b], dtype=np.int64)
        held[own] = 0
        similarity = common / (size[a] + size[b] - common)
        similar = similarity >= threshold
        found.append((np.full(similar.sum(), a), b[similar], similarity[similar]))
        rows += len(found[-1][0])
        if rows >= PAIRS_AT_ONCE:
            yield _pairs(ids, found)
            found, rows = [], 0
    if rows:
        yield _pairs(ids, found)


def _pairs(ids: pa.Array, found: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    a, b, similarity = (np.concatenate(x) for x in zip(*found))
    return pa.RecordBatch.from_arrays([ids.take(pa.array(a)), ids.take(pa.array(b)), pa.array(similarity)], names=["left_set", "right_set", "similarity"])


def _similar_sets(sets: DataFrame, threshold: float, same_side: bool) -> DataFrame:
    """``(left_set, right_set, similarity)`` for distinct sets reaching ``threshold``.

    ``sets`` holds ``(side, set_id, words)``, one row per distinct set and
    side. They are dealt into blocks of about ``BLOCK_SETS``, and each task
    compares two blocks at a time. Only sets and similar pairs are moved,
    never candidates, so words that most sets share cost no more than rare
    ones, and a task's memory is bounded by two blocks. With ``same_side``
    each unordered pair appears once, ``left_set < right_set``.
    """
    blocks = max(1, -(-sets.count() // BLOCK_SETS))
    # Blocks of the right side are numbered after those of the left side.
    is_left = F.lit(same_side) | (F.col("side") == "l")
    block = F.pmod(F.xxhash64("set_id"), F.lit(blocks)).cast("int") + F.when(is_left, 0).otherwise(blocks)
    others = F.lit(0) if same_side else F.when(is_left, blocks).otherwise(0)
    dealt = sets.select("set_id", "words", block.alias("block"), F.explode(F.sequence(others, others + blocks - 1)).alias("other"))
    dealt = dealt.select("set_id", "words", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _similar_rows(pa.Table.from_batches(batches), threshold)

    kind = sets.schema["set_id"].dataType
    schema = StructType([StructField("left_set", kind), StructField("right_set", kind), StructField("similarity", DoubleType())])
    tasks = blocks * (blocks + 1) // 2 if same_side else blocks * blocks
    pairs = dealt.repartition(tasks, "low", "high").groupBy("low", "high").applyInArrow(compare, schema)
    if not same_side:
        return pairs
    ordered = pairs.select(F.least("left_set", "right_set").alias("left_set"), F.greatest("left_set", "right_set").alias("right_set"), "similarity")
    return ordered.where("left_set < right_set")


def _check_threshold(threshold: float) -> None:
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be in (0, 1]")


def jaccard_join(left: DataFrame, right: DataFrame, threshold: float = 0.7, text_col: str = "text") -> DataFrame:
    """``(left_id, right_id, similarity)`` for every pair whose word sets have Jaccard >= ``threshold``.

    Texts with identical word sets are first collapsed to one set per side,
    the sets are compared block by block (see ``_similar_sets``),
    and each similar set pair is expanded back to its texts. Texts with no
    words never match. The result holds every qualifying pair, so its size
    is that of the answer; ``jaccard_self_join`` reports copies as counts.
    """
    _check_threshold(threshold)
    lg = copy_groups(left, text_col)
    rg = copy_groups(right, text_col)
    sets = (
        lg.filter(F.col("id") == F.col("set_id")).select(F.lit("l").alias("side"), "set_id", "words")
        .unionByName(rg.filter(F.col("id") == F.col("set_id")).select(F.lit("r").alias("side"), "set_id", "words"))
    )
    pairs = _similar_sets(sets, threshold, same_side=False)
    lm = lg.select(F.col("id").alias("left_id"), F.col("set_id").alias("left_set"))
    rm = rg.select(F.col("id").alias("right_id"), F.col("set_id").alias("right_set"))
    return pairs.join(lm, "left_set").join(rm, "right_set").select("left_id", "right_id", "similarity")


def jaccard_self_join(docs: DataFrame, threshold: float = 0.7, text_col: str = "text") -> DataFrame:
    """Near copies within one table: ``(left_id, right_id, similarity, left_copies, right_copies)``.

    Ids stand for their copy group: texts with the same word set are one
    group named by its lowest id, and ``*_copies`` counts its texts. A row
    with ``left_id < right_id`` pairs two groups whose Jaccard similarity
    reaches ``threshold``; a row with ``left_id = right_id`` and similarity
    1.0 reports a group of two or more texts. Every qualifying pair of texts
    is thus stated once, without listing all pairs inside a large group;
    ``copy_groups`` maps each text to its group.
    """
    return similar_copy_groups(copy_groups(docs, text_col), threshold)


def similar_copy_groups(groups: DataFrame, threshold: float = 0.7) -> DataFrame:
    """``jaccard_self_join`` over copy groups ``(id, set_id, words)`` already built by ``copy_groups``.

    A job that stores the groups once reads them back here, so the words
    of each text are extracted a single time.
    """
    _check_threshold(threshold)
    counted = groups.groupBy("set_id").agg(F.count(F.lit(1)).alias("copies"))
    sets = groups.filter(F.col("id") == F.col("set_id")).select("set_id", "words").join(counted, "set_id")
    # The copies travel with the set, so that pairs need no join.
    pairs = _similar_sets(sets.select(F.lit("s").alias("side"), F.struct("set_id", "copies").alias("set_id"), "words"), threshold, same_side=True)
    between = pairs.where("left_set.set_id < right_set.set_id").select(
        F.col("left_set.set_id").alias("left_id"), F.col("right_set.set_id").alias("right_id"), "similarity",
        F.col("left_set.copies").alias("left_copies"), F.col("right_set.copies").alias("right_copies"),
    )
    within = counted.filter(F.col("copies") > 1).select(
        F.col("set_id").alias("left_id"), F.col("set_id").alias("right_id"), F.lit(1.0).alias("similarity"),
        F.col("copies").alias("left_copies"), F.col("copies").alias("right_copies"),
    )
    return between.unionByName(within)


def identifiers(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``(id, kind, name)``: function names (``def name(``) and assigned names (``name =``) of each text.

    Both kinds come from one projection per text (tagged, concatenated and
    de-duplicated arrays), so each text is read once and no union or
    shuffle is needed.
    """
    t = F.col(text_col)

    def tagged(kind: str, pattern: str) -> F.Column:
        found = F.regexp_extract_all(t, F.lit(pattern), 1)
        return F.transform(found, lambda n: F.struct(F.lit(kind).alias("kind"), n.alias("name")))

    both = F.array_distinct(F.concat(tagged("function", r"(?U)def\s+(\w+)\s*\("), tagged("assigned", r"(?U)\b(\w+)\s*=")))
    return docs.select("id", F.inline(both))


def shared_identifier_join(
    docs: DataFrame,
    history: DataFrame,
    doc_scores: DataFrame,
    max_gap: float = 10.0,
    suggest_gap: float = 5.0,
    text_col: str = "text",
    exclude_same_id: bool = False,
) -> DataFrame:
    """History rows sharing a function or assigned name with a text, scored at most ``max_gap`` lower.

    ``history`` holds ``(id, text, score)``; ``doc_scores`` ``(id, score)``.
    Returns ``(doc_id, history_id, suggestion)`` per qualifying pair, one
    row per suggestion ('no_exception_handling' when the history text has
    ``try:`` and ``except:``, 'file_handling' when it has ``open(`` and
    ``with``) for pairs within ``suggest_gap``, else one row with NULL.
    Pairs come from an equi-join on ``(kind, name)`` restricted to the
    score band, then de-duplicated. With ``exclude_same_id`` a text is not
    paired with the history row of the same id (history and texts are one
    table).
    """
    d = identifiers(docs, text_col).join(doc_scores.select("id", F.col("score").alias("_ds")), "id").select(
        F.col("id").alias("doc_id"), "kind", "name", "_ds"
    )
    h = identifiers(history, text_col).join(history.select("id", F.col("score").alias("_hs")), "id").select(
        F.col("id").alias("history_id"), "kind", "name", "_hs"
    )
    band = F.col("_hs") >= F.col("_ds") - F.lit(max_gap)
    if exclude_same_id:
        band = band & (F.col("history_id") != F.col("doc_id"))
    pairs = (
        d.join(h, ["kind", "name"])
        .filter(band)
        .groupBy("doc_id", "history_id")
        .agg(F.max("_ds").alias("_ds"), F.max("_hs").alias("_hs"))
    )
    ht = history.select(F.col("id").alias("history_id"), F.col(text_col).alias("_ht"))
    tagged = pairs.join(ht, "history_id")
    close = F.col("_hs") >= F.col("_ds") - F.lit(suggest_gap)
    tags = F.filter(
        F.array(
            F.when(F.col("_ht").contains("try:") & F.col("_ht").contains("except:"), F.lit("no_exception_handling")),
            F.when(F.col("_ht").contains("open(") & F.col("_ht").contains("with"), F.lit("file_handling")),
        ),
        lambda x: x.isNotNull(),
    )
    tags = F.when(close & (F.size(tags) > 0), tags).otherwise(F.array(F.lit(None).cast("string")))
    return tagged.select("doc_id", "history_id", F.explode(tags).alias("suggestion"))


def shared_identifier_counts(
    docs: DataFrame,
    history: DataFrame,
    doc_scores: DataFrame,
    max_gap: float = 10.0,
    suggest_gap: float = 5.0,
    text_col: str = "text",
    exclude_same_id: bool = False,
) -> DataFrame:
    """Per text and shared name, how many history texts share it within the score gap, without listing pairs.

    Returns ``(doc_id, kind, name, similar, no_exception_handling,
    file_handling)``: ``similar`` counts history texts that have the name
    and score at most ``max_gap`` below the text; the other two count those
    at most ``suggest_gap`` below whose text has ``try:`` and ``except:``,
    or ``open(`` and ``with``. Rows with ``similar = 0`` are left out.

    History is first aggregated per ``(kind, name, score)``. Scores take
    few distinct values (multiples of 0.5 between 0 and 100 for
    ``quality_score``), so each text-name row meets a bounded number of
    score buckets, and a name shared by a third of all texts costs a
    linear join instead of all pairs among them. With ``exclude_same_id``
    a text's own history row is subtracted from its counts.
    """
    ht = F.col(text_col)
    exc = (ht.contains("try:") & ht.contains("except:")).cast("long")
    fil = (ht.contains("open(") & ht.contains("with")).cast("long")
    h = identifiers(history, text_col).join(
        history.select("id", F.col("score").alias("_hs"), exc.alias("_exc"), fil.alias("_fil")), "id"
    )
    buckets = h.groupBy("kind", "name", "_hs").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("_exc").alias("_ne"), F.sum("_fil").alias("_nf")
    )
    d = identifiers(docs, text_col).join(doc_scores.select("id", F.col("score").alias("_ds")), "id").select(
        F.col("id").alias("doc_id"), "kind", "name", "_ds"
    )
    close = F.col("_hs") >= F.col("_ds") - F.lit(suggest_gap)
    counts = (
        d.join(buckets, ["kind", "name"])
        .filter(F.col("_hs") >= F.col("_ds") - F.lit(max_gap))
        .groupBy("doc_id", "kind", "name")
        .agg(
            F.sum("_n").alias("similar"),
            F.sum(F.when(close, F.col("_ne")).otherwise(0)).alias("no_exception_handling"),
            F.sum(F.when(close, F.col("_nf")).otherwise(0)).alias("file_handling"),
        )
    )
    if exclude_same_id:
        # A text's own history row always falls inside both gaps when its history score is its own score.
        own = h.join(doc_scores.select("id", F.col("score").alias("_ds")), "id").filter(
            F.col("_hs") >= F.col("_ds") - F.lit(max_gap)
        ).select(
            F.col("id").alias("doc_id"), "kind", "name", F.lit(1).alias("_o"),
            F.when(F.col("_hs") >= F.col("_ds") - F.lit(suggest_gap), F.col("_exc")).otherwise(0).alias("_oe"),
            F.when(F.col("_hs") >= F.col("_ds") - F.lit(suggest_gap), F.col("_fil")).otherwise(0).alias("_of"),
        )
        counts = counts.join(own, ["doc_id", "kind", "name"], "left").select(
            "doc_id", "kind", "name",
            (F.col("similar") - F.coalesce(F.col("_o"), F.lit(0))).alias("similar"),
            (F.col("no_exception_handling") - F.coalesce(F.col("_oe"), F.lit(0))).alias("no_exception_handling"),
            (F.col("file_handling") - F.coalesce(F.col("_of"), F.lit(0))).alias("file_handling"),
        )
    return counts.filter(F.col("similar") > 0).select(
        "doc_id", "kind", "name",
        F.col("similar").cast("long").alias("similar"),
        F.col("no_exception_handling").cast("long").alias("no_exception_handling"),
        F.col("file_handling").cast("long").alias("file_handling"),
    )


def rank_patterns(patterns: DataFrame, types: Sequence[str] | None = None, n: int = 10) -> DataFrame:
    """The ``n`` most frequent ``(pattern_type, pattern_code)`` pairs, then by best score."""
    p = patterns if not types else patterns.filter(F.col("pattern_type").isin(*types))
    agg = p.groupBy("pattern_type", "pattern_code").agg(
        F.count(F.lit(1)).alias("frequency"), F.max("quality_score").alias("score")
    )
    return agg.orderBy(F.col("frequency").desc(), F.col("score").desc(), "pattern_type", "pattern_code").limit(n)


def corpus_insights(history: DataFrame, patterns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(totals, per_type)``: count and mean/min/max score of the history, and count and mean per pattern type."""
    totals = history.agg(
        F.count(F.lit(1)).alias("total_contexts"),
        F.avg("quality_score").alias("avg_quality"),
        F.max("quality_score").alias("max_quality"),
        F.min("quality_score").alias("min_quality"),
    )
    per_type = patterns.groupBy("pattern_type").agg(
        F.count(F.lit(1)).alias("count"), F.avg("quality_score").alias("avg_score")
    ).orderBy(F.col("count").desc(), "pattern_type")
    return totals, per_type

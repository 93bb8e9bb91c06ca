"""Text operators against plain Python versions on small odd tables."""

import hashlib
import os
import random
import re
import time
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
import zstandard
from pyspark.sql import functions as F

from recordbridge.llm.near_duplicates import _compare_block, near_duplicates
from recordbridge.llm.personal_data import KINDS, emails, fixed_spans, masked, numbers, personal_data
from recordbridge.llm.repeated_passages import remove_repeats
from recordbridge.llm.splitting import pieces_of
from recordbridge.llm.tokenizing import PATTERN, RANK_FILE, rank_path
from recordbridge.llm.toxicity import beginnings
from recordbridge.llm.tokens import _encode, _pack, decode, encode, ids_text_sha256, read_ranks


def test_near_duplicates_match_all_pairs(docs):
    rows = [(r.doc_id, r.text or "") for r in docs.select("doc_id", "text").collect()]
    sets = []
    for _, text in rows:
        w = text.encode().lower().split()
        sets.append({tuple(w[i : i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} if w else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    named = lambda g: min((rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None), default=None)
    want = Counter((rows[i][0], len(sets[i]), named(group[i])) for i in range(len(rows)))
    found = near_duplicates(docs).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in found) == want
    assert len({(r.doc_id, r.text_key) for r in found if r.stays and r.n_shingles}) == len({g for g, s in zip(group, sets) if s})


def test_long_lists_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr("recordbridge.llm.near_duplicates.SHORT_LIST", 2)
    monkeypatch.setattr("recordbridge.llm.near_duplicates.BLOCK_CLASSES", 4)
    rng = random.Random(1)
    base = [f"w{i}" for i in range(100)]
    texts = [[w if rng.random() > 0.01 * (k % 12) else f"x{rng.random()}" for w in base] for k in range(40)]
    sets = [{tuple(w[i : i + 5]) for i in range(96)} for w in texts]
    group = list(range(40))
    for i in range(40):
        for j in range(i):
            if 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    found = near_duplicates(spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(texts)], "doc_id long, text string"))
    assert {r.doc_id: r.component_id for r in found.collect()} == dict(enumerate(group))


def test_repeats_match_all_windows(docs):
    rows = [(r.doc_id, (r.text or "").encode().split()) for r in docs.select("doc_id", "text").collect()]
    seen = Counter(tuple(w[i : i + 35]) for _, w in rows for i in range(len(w) - 34))
    want = Counter()
    for doc_id, w in rows:
        gone = set()
        for i in range(len(w) - 34):
            if seen[tuple(w[i : i + 35])] > 1:
                gone |= set(range(i, i + 35))
        want[doc_id, len(w), len(gone), b" ".join(x for i, x in enumerate(w) if i not in gone)] += 1
    assert Counter((r.doc_id, r.n_words, r.n_removed, bytes(r.kept)) for r in remove_repeats(docs).collect()) == want


def test_packing_lets_go_of_texts(monkeypatch):
    monkeypatch.setattr("recordbridge.llm.tokens.TaskContext", SimpleNamespace(get=lambda: SimpleNamespace(partitionId=lambda: 0)))
    held, size = [], 1_000_000

    def batches():
        for i in range(8):
            yield pa.record_batch({"doc_id": pa.array([i]), "text": pa.array([" ".join(["x" * 99] * (size // 100))])})
            held.append(pa.total_allocated_bytes())

    assert len(list(_pack(batches(), PATTERN, 100 * size, 4))) == 1
    assert held[-1] - held[0] < size


def test_tokens_match_the_library_and_decode(spark, docs):
    from tiktoken.load import load_tiktoken_bpe

    ranks = load_tiktoken_bpe(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    library = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    table = read_ranks(spark, rank_path())
    found = decode(encode(docs, table, PATTERN, block_chars=500), table).collect()
    got = Counter((r.doc_id, tuple(np.frombuffer(r.ids, np.int32).tolist()), bytes(r.decoded).decode()) for r in found)
    assert got == Counter((r.doc_id, tuple(library.encode_ordinary(r.text or "")), r.text or "") for r in docs.select("doc_id", "text").collect())


def test_emails_equal_the_plain_pattern():
    plain = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    rng = random.Random(2)
    for _ in range(3000):
        text = "".join(rng.choice("a@.-1% ") for _ in range(25))
        assert list(emails(text)) == [m.span() for m in plain.finditer(text)], text


def test_fixed_spans():
    # Made-up data: a test card number, documentation addresses.
    text = "x a.b@example.org 192.0.2.7 999.1.1.1 card 4111 1111 1111 1111 or +1 (202) 555-0101 or 4111111111111112"
    assert [text[a:b] for _, a, b in fixed_spans(text)] == ["a.b@example.org", "192.0.2.7", "4111 1111 1111 1111", "+1 (202) 555-0101"]
    assert fixed_spans("") == []


def test_context_finds_unusual_forms(spark):
    # Invented sentences: after "reach me", even an address with spaces is an address.
    rows = [(i, f"number {i} said reach me user{i}@mail.example.com today") for i in range(30)]
    rows += [(90, "she said reach me someone (at) mail.example.com now"), (91, "seen at noon (at) random.place twice"), (92, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r for r in personal_data(docs).collect()}
    assert [tuple(s) for s in found[90].spans] == [(0, 18, 47)] and found[90].base == []
    assert found[91].spans == [] and found[92].spans == []
    joined = personal_data(docs).join(docs, "doc_id").select("doc_id", masked(F.col("text"), F.col("spans")).alias("text"))
    shown = {r.doc_id: r.text for r in joined.collect()}
    assert shown[90] == f"she said reach me [{KINDS[0].upper()}] now" and shown[92] is None


@pytest.mark.parametrize("job", [near_duplicates, remove_repeats, personal_data])
def test_empty_tables(job, no_docs):
    assert job(no_docs).collect() == []


def test_each_distinct_word_is_encoded_once(monkeypatch):
    encoded = Counter()

    class Counting:
        def __init__(self, *args, **kwargs):
            pass

        def encode_ordinary(self, word):
            encoded[word] += 1
            return [1]

    monkeypatch.setattr("recordbridge.llm.tokens.tiktoken.Encoding", Counting)
    words = [zstandard.compress(b"\xff".join(w)) for w in ([b"a", b"b"], [b"b", b"a"], [b"c"])]
    row = {"block": [0, 1, 0], "part": [1, 1, 2], "numbers": [b"", b"", b""], "words": words}
    assert sum(len(b) for b in _encode(iter([pa.RecordBatch.from_pydict(row)]), PATTERN, {})) == 3
    assert encoded == {"a": 1, "b": 1, "c": 1}


@pytest.mark.parametrize("chars", ["'streveldm 1.  \n\t", "'sl é　中́½!\U0001f600 \n\x1c\x85\xa0'"])
def test_pieces_equal_the_pattern_without_searching(monkeypatch, chars):
    rng = random.Random(4)
    texts = ["".join(rng.choice(chars) for _ in range(rng.randint(0, 14))) for _ in range(4000)]
    column = pa.array([t.encode() for t in texts], pa.binary())
    searched = list(pieces_of(column, f"(?:{PATTERN})", 100))
    monkeypatch.setattr("recordbridge.llm.splitting._by_search", None)
    cut = list(pieces_of(column, PATTERN, 100))
    assert [(a, b, p.to_pylist(), c.tolist()) for a, b, p, c in cut] == [(a, b, p.to_pylist(), c.tolist()) for a, b, p, c in searched]


def test_words_are_encoded_as_they_were_cut(spark):
    ranks = spark.createDataFrame([(i, t) for i, t in enumerate([b"x", b"a", b"b", b"ab"])], "id int, bytes binary")
    docs = spark.createDataFrame([(1, "xab"), (2, "ab")], "doc_id long, text string")
    found = {r.doc_id: np.frombuffer(r.ids, np.int32).tolist() for r in encode(docs, ranks, "(?<=x)ab|.").collect()}
    assert found == {1: [0, 3], 2: [1, 2]}


def test_tokens_of_an_empty_table(spark, no_docs):
    assert encode(no_docs, read_ranks(spark, rank_path()), PATTERN).collect() == []


def test_numbers_against_their_pattern():
    pattern = re.compile(r"(?<!\w)[0-9(][0-9().\x20/-]{5,}[0-9](?!\w)")
    rng = random.Random(1)
    for _ in range(20_000):
        text = "".join(rng.choice("0123456789()..  /-a_é") for _ in range(rng.randint(5, 40)))
        assert list(numbers(text)) == [m.span() for m in pattern.finditer(text)], text


def test_long_runs_take_linear_time():
    start = time.perf_counter()
    for text in ("1" + "(" * 1_000_000, "(1" * 500_000):
        list(numbers(text))
    assert time.perf_counter() - start < 5


def test_beginnings_in_text_without_spaces():
    text = "今日は良い天気".encode()
    found = set(beginnings(np.frombuffer(text, np.uint8), np.array([0, len(text)]))[1].tolist())
    assert found == set(range(0, len(text), 3))


def test_digest_of_packed_ids(spark):
    ids = [[], [7], [50_000, 0, 12]]
    rows = spark.createDataFrame([(i, np.array(x, "<i4").tobytes()) for i, x in enumerate(ids)], "doc_id long, ids binary")
    found = {r.doc_id: r.digest for r in rows.select("doc_id", ids_text_sha256(F.col("ids")).alias("digest")).collect()}
    assert found == {i: hashlib.sha256(",".join(map(str, x)).encode()).hexdigest() for i, x in enumerate(ids)}

"""Code-text jobs over the snapshot's texts, checked against plain Python over the same rows."""

import re

import pyarrow.parquet as pq
import pytest
from helpers import assert_same_rows, data_dir

from recordbridge.operators import codetext as C
from recordbridge.plans import codetext as plans
from test_codetext import brute_self_jaccard, expand_self_join, py_scan, py_score

FOLDERS = ["sf0.001", "odd"]


def read_texts(folder):
    t = pq.read_table(f"{data_dir(folder)}/further_record.parquet", columns=["id", "text"], filters=[("kind", "=", "code_history")])
    return [(r["id"], r["text"]) for r in t.to_pylist()]


@pytest.mark.parametrize("folder", FOLDERS)
def test_scan_and_score_over_whole_texts(spark, folder):
    docs = read_texts(folder)
    found = sorted(tuple(r) for r in plans.scan_rules(spark, data_dir(folder)).collect())
    assert found == sorted((i, *m) for i, t in docs if t is not None for m in py_scan(t))
    scores = {r.doc_id: r.score for r in plans.quality_score(spark, data_dir(folder)).collect()}
    # A missing text scores as an empty one.
    want = {i: py_score(t or "", py_scan(t or "")) for i, t in docs}
    assert scores == pytest.approx(want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_jaccard_join_over_whole_texts(spark, folder):
    docs = read_texts(folder)
    rows = plans.jaccard_join(spark, data_dir(folder)).collect()
    groups = [(r.id, r.set_id) for r in C.copy_groups(plans.texts(spark, data_dir(folder))).collect()]
    assert expand_self_join(rows, groups) == brute_self_jaccard(docs, plans.SIMILARITY_THRESHOLD)


def brute_shared_counts(docs):
    """``(doc_id, kind, name, similar, no_exception_handling, file_handling)`` by comparing every pair."""
    scores = {i: py_score(t, py_scan(t)) for i, t in docs.items()}

    def names(t):
        return {("function", n) for n in re.findall(r"def\s+(\w+)\s*\(", t)} | {("assigned", n) for n in re.findall(r"\b(\w+)\s*=", t)}

    named = {i: names(t) for i, t in docs.items()}
    out = {}
    for a in docs:
        for b, tb in docs.items():
            if a == b or scores[b] < scores[a] - 10:
                continue
            close = scores[b] >= scores[a] - 5
            for key in named[a] & named[b]:
                c = out.setdefault((a, *key), [0, 0, 0])
                c[0] += 1
                c[1] += int(close and "try:" in tb and "except:" in tb)
                c[2] += int(close and "open(" in tb and "with" in tb)
    return {(*k, *v) for k, v in out.items()}


@pytest.mark.parametrize("folder", FOLDERS)
def test_shared_identifier_join_over_texts(spark, folder):
    docs = {i: t or "" for i, t in read_texts(folder)}
    got = {tuple(r) for r in plans.shared_identifier_join(spark, data_dir(folder)).collect()}
    assert got == brute_shared_counts(docs)


def test_shared_identifier_counts_on_snippets(spark):
    # Made-up snippets: a name shared by many texts, suggestions, and a text too far below in score.
    snippets = {i: "x = 1\ntry:\n    pass\nexcept:\n    pass\n" for i in range(1, 6)}
    snippets.update({10: "x = 2\nwith open('f') as fh:\n    pass\n", 11: 'def f(x) -> int:\n    """D."""\n    y = x\n',
                     12: "y = eval(z)\nx = 3\n", 13: "", 14: None})
    df = spark.createDataFrame(list(snippets.items()), "id bigint, text string")
    scores = C.quality_score(df).select("id", "score")
    history = df.join(scores, "id")
    got = {tuple(r) for r in C.shared_identifier_counts(df, history, scores, exclude_same_id=True).collect()}
    assert got == brute_shared_counts({i: t or "" for i, t in snippets.items()})
    pairs = {(r.doc_id, r.history_id) for r in C.shared_identifier_join(df, history, scores, exclude_same_id=True).collect()}
    similar = {r[0]: 0 for r in got}
    for r in got:
        if r[1] == "assigned" and r[2] == "x":
            similar[r[0]] = r[3]
    assert all(sum(1 for a, _ in pairs if a == d) >= n for d, n in similar.items())


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_patterns_and_insights_match_sql(spark, scale):
    folder = data_dir(scale)
    assert assert_same_rows(plans.rank_patterns(spark, folder), folder, plans.RANK_PATTERNS_SQL) > 0
    assert assert_same_rows(plans.corpus_insights(spark, folder), folder, plans.CORPUS_INSIGHTS_SQL) > 1

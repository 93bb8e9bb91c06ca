import random
import re

import pytest

from recordbridge.operators import codetext as C

# Made-up code snippets for the tests.
SNIPPETS = [
    (1, 'def f(x) -> int:\n    """Doc."""\n    return x / 0\n'),
    (2, "try:\n    data = open('a.txt').read()\nexcept:\n    pass\n"),
    (3, "value = eval(text)  # risky\nfor _ in range(3):\n    a, b = b, a\n"),
    (4, "x = 1 / 0.5\ny = 2/0\n"),
    (5, ""),
]


def py_scan(text):
    out = []
    for name, pattern, severity in C.DEFAULT_RULES:
        for m in re.finditer(pattern, text):
            out.append((name, severity, text[: m.start()].count("\n") + 1, m.group()))
    return out


def py_score(text, findings):
    r = 0.0
    if '"""' in text or "'''" in text:
        r += 15
    if "def " in text and "(" in text and ":" in text and "->" in text:
        r += 10
    if len(text.split("\n")) > 1:
        r += 5
    if "# " in text:
        r += 5
    p = 0.0
    if "@functools.lru_cache" in text:
        p -= 5
    if "recursion" in text.lower() or "recursive" in text.lower():
        p -= 10
    if "for _ in range(" in text:
        p += 10
    if "a, b = b, a" in text:
        p += 5
    s = -sum(C.SEVERITY_PENALTY[f[1]] for f in findings)
    return max(0.0, min(100.0, 50 + r * 0.6 + p * 0.3 + s))


@pytest.fixture
def docs(spark):
    return spark.createDataFrame(SNIPPETS, "id bigint, text string")


def test_scan_rules_matches_python_re(spark, docs):
    got = sorted(tuple(r) for r in C.scan_rules(docs).collect())
    want = sorted((i, *m) for i, t in SNIPPETS for m in py_scan(t))
    assert got == want
    assert ("eval_usage", "critical", 1) in [(r[1], r[2], r[3]) for r in got]


def test_quality_score_matches_python(spark, docs):
    got = {r.id: r.score for r in C.quality_score(docs).collect()}
    want = {i: py_score(t, py_scan(t)) for i, t in SNIPPETS}
    assert got == pytest.approx(want)


def brute_jaccard(left, right, t):
    words = lambda s: set(re.findall(r"\b(\w+)\b", s.lower()))
    out = set()
    for i, a in left:
        for j, b in right:
            wa, wb = words(a), words(b)
            if wa or wb:
                sim = len(wa & wb) / len(wa | wb)
                if wa and wb and sim >= t:
                    out.add((i, j, round(sim, 9)))
    return out


@pytest.mark.parametrize("threshold", [0.3, 0.5, 0.7, 1.0])
def test_jaccard_join_equals_brute_force(spark, threshold):
    rnd = random.Random(3)
    vocab = [f"w{k}" for k in range(12)] + ["Đồng", "đồng"]
    def text():
        return " ".join(rnd.choice(vocab) for _ in range(rnd.randint(0, 8)))
    left = [(i, text()) for i in range(40)]
    right = [(100 + i, text()) for i in range(40)]
    ldf = spark.createDataFrame(left, "id bigint, text string")
    rdf = spark.createDataFrame(right, "id bigint, text string")
    got = {(r.left_id, r.right_id, round(r.similarity, 9)) for r in C.jaccard_join(ldf, rdf, threshold).collect()}
    assert got == brute_jaccard(left, right, threshold)


def test_shared_identifier_join(spark, docs):
    history = spark.createDataFrame(
        [(10, "with open('f') as fh:\n    data = fh.read()", 60.0), (11, "def f(y):\n    try:\n        pass\n    except:\n        pass", 40.0),
         (12, "value = 3", 20.0)],
        "id bigint, text string, score double",
    )
    scores = spark.createDataFrame([(1, 50.0), (2, 52.0), (3, 48.0)], "id bigint, score double")
    got = sorted((r.doc_id, r.history_id, r.suggestion) for r in C.shared_identifier_join(docs, history, scores).collect())
    # Doc 3 shares "value" with history 12, but 20 is more than 10 below 48.
    assert got == [(1, 11, None), (2, 10, "file_handling")]


def test_rank_patterns_and_insights(spark):
    patterns = spark.createDataFrame(
        [("loop", "for", 70.0), ("loop", "for", 90.0), ("swap", "a,b", 50.0), ("loop", "while", 95.0), ("io", "with", 80.0)],
        "pattern_type string, pattern_code string, quality_score double",
    )
    top = [tuple(r) for r in C.rank_patterns(patterns, ["loop", "swap"], n=2).collect()]
    assert top == [("loop", "for", 2, 90.0), ("loop", "while", 1, 95.0)]
    history = spark.createDataFrame([(1, 10.0), (2, 30.0)], "id bigint, quality_score double")
    totals, per_type = C.corpus_insights(history, patterns)
    assert tuple(totals.first()) == (2, 20.0, 30.0, 10.0)
    assert [tuple(r) for r in per_type.collect()][0] == ("loop", 3, pytest.approx(85.0))


def expand_self_join(rows, groups):
    """Every unordered pair of texts stated by ``jaccard_self_join`` rows."""
    members = {}
    for doc_id, set_id in groups:
        members.setdefault(set_id, []).append(doc_id)
    out = set()
    for r in rows:
        if r.left_id == r.right_id:
            ids = sorted(members[r.left_id])
            assert r.left_copies == r.right_copies == len(ids) > 1
            out |= {(a, b, 1.0) for k, a in enumerate(ids) for b in ids[k + 1:]}
        else:
            assert r.left_id < r.right_id
            assert (r.left_copies, r.right_copies) == (len(members[r.left_id]), len(members[r.right_id]))
            for a in members[r.left_id]:
                for b in members[r.right_id]:
                    out.add((min(a, b), max(a, b), round(r.similarity, 9)))
    return out


def brute_self_jaccard(docs, t):
    sets = [(i, set(re.findall(r"\b(\w+)\b", (s or "").lower()))) for i, s in docs]
    out = set()
    for k, (i, wa) in enumerate(sets):
        for j, wb in sets[k + 1:]:
            if wa and wb:
                sim = len(wa & wb) / len(wa | wb)
                if sim >= t:
                    out.add((min(i, j), max(i, j), round(sim, 9)))
    return out


@pytest.mark.parametrize("threshold", [0.4, 0.7, 1.0])
def test_jaccard_self_join_equals_brute_force(spark, threshold):
    rnd = random.Random(11)
    vocab = [f"w{k}" for k in range(10)] + ["Đồng", "đồng", "x_1"]
    docs = []
    for i in range(60):
        roll = rnd.random()
        if roll < 0.15 and docs:
            # A copy of an earlier text, sometimes with its words shuffled and upper-cased.
            words = (docs[rnd.randrange(len(docs))][1] or "").split()
            rnd.shuffle(words)
            docs.append((i, " ".join(w.upper() if rnd.random() < 0.3 else w for w in words)))
        elif roll < 0.2:
            docs.append((i, None if roll < 0.17 else ""))
        else:
            docs.append((i, " ".join(rnd.choice(vocab) for _ in range(rnd.randint(1, 7)))))
    df = spark.createDataFrame(docs, "id bigint, text string")
    rows = C.jaccard_self_join(df, threshold).collect()
    groups = [(r.id, r.set_id) for r in C.copy_groups(df).collect()]
    assert expand_self_join(rows, groups) == brute_self_jaccard(docs, threshold)


def test_jaccard_self_join_reports_a_large_copy_group_once(spark):
    docs = [(i, "alpha beta gamma") for i in range(50)] + [(100, "alpha beta gamma delta")]
    rows = C.jaccard_self_join(spark.createDataFrame(docs, "id bigint, text string"), 0.7).collect()
    got = sorted((r.left_id, r.right_id, round(r.similarity, 6), r.left_copies, r.right_copies) for r in rows)
    assert got == [(0, 0, 1.0, 50, 50), (0, 100, 0.75, 50, 1)]


def test_required_literals_hold_for_default_rules():
    # Every match of a default rule contains its literal, so texts without any literal can be skipped.
    samples = ["x = 1 / 0", "y=2/ 0\n", "open('a')", "open (b)\nexcept:", "eval(s)", " eval (s)", "except :", "except:"]
    for _, pattern, _ in C.DEFAULT_RULES:
        literal = C.REQUIRED_LITERALS[pattern]
        for text in samples:
            for m in re.finditer(pattern, text):
                assert literal in m.group()


def test_scan_rules_with_a_rule_lacking_a_literal(spark, docs):
    rules = list(C.DEFAULT_RULES) + [("todo", r"TODO|FIXME", "medium")]
    extra = spark.createDataFrame([(9, "plain text FIXME here")], "id bigint, text string")
    got = sorted(tuple(r) for r in C.scan_rules(docs.unionByName(extra), rules).collect())
    assert (9, "todo", "medium", 1, "FIXME") in got


def test_jaccard_self_join_on_random_word_sets(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    words = st.sampled_from(["a", "b", "c", "d", "e", "f", "g", "h", "Ä", "ä", "x_1", "42"])
    texts = st.lists(st.lists(words, min_size=0, max_size=9).map(" ".join), min_size=2, max_size=25)

    @settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
    @given(texts, st.sampled_from([0.3, 0.5, 0.6, 0.75, 0.9, 1.0]))
    def check(batch, threshold):
        docs = list(enumerate(batch))
        df = spark.createDataFrame(docs, "id bigint, text string")
        rows = C.jaccard_self_join(df, threshold).collect()
        groups = [(r.id, r.set_id) for r in C.copy_groups(df).collect()]
        assert expand_self_join(rows, groups) == brute_self_jaccard(docs, threshold)

    check()


@pytest.mark.parametrize("vocabulary", [13, 400])
def test_word_sets_in_several_blocks_equal_brute_force(spark, monkeypatch, vocabulary):
    monkeypatch.setattr(C, "BLOCK_SETS", 25)
    monkeypatch.setattr(C, "PAIRS_AT_ONCE", 10)
    rnd = random.Random(5)
    docs = []
    for i in range(120):
        # Half of the texts are earlier ones with a word more or less.
        words = docs[rnd.randrange(i)][1].split() if i % 2 else rnd.sample(range(vocabulary), rnd.randint(1, 9))
        docs.append((i, " ".join(map(str, [*words[rnd.randint(0, 1) :], rnd.randrange(vocabulary)]))))
    df = spark.createDataFrame(docs, "id bigint, text string")
    groups = [(r.id, r.set_id) for r in C.copy_groups(df).collect()]
    assert expand_self_join(C.jaccard_self_join(df, 0.7).collect(), groups) == brute_self_jaccard(docs, 0.7)
    left, right = docs[:70], docs[50:]
    found = C.jaccard_join(df.where("id < 70"), df.where("id >= 50"), 0.7).collect()
    assert {(r.left_id, r.right_id, round(r.similarity, 9)) for r in found} == brute_jaccard(left, right, 0.7)


def test_similar_sets_are_found_without_candidate_rows(spark):
    """Sets made of few words nearly all share their rarest ones; a join on words would make a row of almost every pair."""
    rnd = random.Random(7)
    sets = [("s", i, rnd.sample("abcdefghijklmnopqrst", 8)) for i in range(300)]
    found = C._similar_sets(spark.createDataFrame(sets, "side string, set_id bigint, words array<string>"), 0.7, same_side=True)
    assert "Join" not in found._jdf.queryExecution().optimizedPlan().toString()
    want = {(i, j) for _, i, a in sets for _, j, b in sets[i + 1 :] if len({*a} & {*b}) >= 0.7 * len({*a, *b})}
    assert {(r.left_set, r.right_set) for r in found.collect()} == want

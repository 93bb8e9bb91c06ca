"""Mixing, classifiers, URL rules, vector search and the whole pipeline on small made-up tables."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from recordbridge.llm.max_score import max_score_search
from recordbridge.llm.mixing import mix_sources, plan_mix, repeating_weights, word_count
from recordbridge.llm.multi_index import learn_codes, multi_index_search
from recordbridge.llm.nearest import finite, nearest
from recordbridge.llm.quality import fit_quality, quality_score
from recordbridge.llm.toxicity import fit_toxicity, toxicity_score
from recordbridge.llm.urls import PAGE_RULES, judge_urls


def test_mix_reaches_targets(spark):
    rng = random.Random(3)
    rows = [(i, rng.choice(["a", "b", "é", None]), rng.randint(0, 900)) for i in range(4000)]
    docs = spark.createDataFrame([*rows, rows[0]], "doc_id long, source string, size long")
    plan = plan_mix(docs, repeating_weights(docs, [3, 1, 2]))
    mixed = mix_sources(docs, plan).toPandas()
    assert mixed["copies"].max() <= 2 and len(mixed) == 4001
    total = mixed["size"].sum()
    taken = (mixed["copies"] * mixed["size"]).groupby(mixed["source"], dropna=False).sum()
    target = mixed.groupby("source", dropna=False)["target"].first()
    assert abs(target.sum() - 1.5 * total) < 1e-3 * total
    assert (abs(taken - target) < 20).all()
    again = mix_sources(docs.repartition(7), plan_mix(docs.repartition(5), repeating_weights(docs, [3, 1, 2]))).toPandas()
    order = ["doc_id", "size"]
    assert mixed.sort_values(order)["copies"].tolist() == again.sort_values(order)["copies"].tolist()


def test_mix_goes_on_after_a_long_document(spark):
    # Made-up sizes: one document is as long as all others together.
    docs = spark.createDataFrame([(0, "a", 500_000), *((i, "a", 400) for i in range(1, 1251))], "doc_id long, source string, size long")
    for seed in range(4):
        mixed = mix_sources(docs, plan_mix(docs, repeating_weights(docs, [1]), share=0.45, seed=seed), seed).toPandas()
        assert abs((mixed["copies"] * mixed["size"]).sum() - 450_000) <= 200


def test_mix_of_empty_texts(spark, no_docs, docs):
    sizes = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    assert sizes.where("doc_id in (12, 13)").agg(F.sum("size")).first()[0] == 0
    for table in (sizes.where("size = 0"), no_docs.select("doc_id", "source", F.lit(0).cast("long").alias("size"))):
        mixed = mix_sources(table, plan_mix(table, repeating_weights(table, [1])))
        assert mixed.where("copies > 0").count() == 0


def labelled(spark, mark):
    """Made-up sentences; those of label 1 hold ``mark``."""
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 7)))
    rows = [(i, " ".join([mark if i % 4 == 0 and k % 9 == 4 else word() for k in range(40)]), int(i % 4 == 0)) for i in range(900)]
    return spark.createDataFrame(rows, "doc_id long, text string, label int")


def test_quality_and_toxicity_on_unseen_texts(spark, docs):
    table = labelled(spark, "zzqz").cache()
    known = table.where("doc_id % 3 <> 1").select("doc_id", "label")
    unseen = table.where("doc_id % 3 = 1")
    quality = quality_score(F.col("text"), fit_quality(table, known))
    toxicity = toxicity_score(F.col("text"), fit_toxicity(table, known))
    right = unseen.select(F.avg(((quality >= 0.5).cast("int") == F.col("label")).cast("int")), F.avg(((toxicity >= 0.7).cast("int") == F.col("label")).cast("int")))
    assert min(right.first()) > 0.97
    odd = docs.select(quality.alias("q"), toxicity.alias("t")).toPandas()
    assert odd.notna().all().all() and ((odd >= 0) & (odd <= 1)).all().all()


def test_classifiers_without_labels(docs):
    none = docs.select("doc_id", F.lit(1).alias("label")).limit(0)
    assert fit_quality(docs, none) == 0.5 and fit_toxicity(docs, none) == 0.0
    assert docs.select(quality_score(F.col("text"), 0.5).alias("s")).where("s = 0.5").count() == docs.count()


def test_url_rules(spark):
    urls = {
        "https://A.Example.com/en/1?x": ("a.example.com", "/en/1", "example.com/en/", "block"),
        "http://www.example.com/en/2#top": ("www.example.com", "/en/2", "www.example.com/en/", "allow"),
        "http://x.example.com": ("x.example.com", "", None, "allow"), "https://n.net/es/": ("n.net", "/es/", "net/es/", "block"),
        "nothing": ("", "", None, "allow"), None: ("", "", None, "allow"), "http://mycom/": ("mycom", "/", None, "allow"),
    }
    rows = spark.createDataFrame([(i, u, "h") for i, u in enumerate(urls)], "page_id long, url string, host string")
    many = spark.createDataFrame([(100 + i, f"http://shop.com/item/{i}", "h") for i in range(40)], rows.schema)
    found = {r.page_id: tuple(r)[1:] for r in judge_urls(rows.unionAll(many), PAGE_RULES).collect()}
    assert [found[i] for i in range(len(urls))] == list(urls.values())
    assert judge_urls(rows.limit(0), PAGE_RULES).count() == 0


def test_templates_learn_from_rules(spark):
    rows = [(i, f"http://h{i % 5}.example.com/{'en' if i % 2 else 'de'}/{i}") for i in range(200)]
    rows += [(1000 + i, f"http://free.org/{'en' if i % 2 else 'de'}/{i}") for i in range(20)]
    found = judge_urls(spark.createDataFrame(rows, "page_id long, url string"), PAGE_RULES).where("page_id >= 1000")
    assert {(r.path.split("/")[1], r.verdict) for r in found.collect()} == {("en", "block"), ("de", "allow")}


@pytest.mark.parametrize("whole", [True, False])
def test_nearest_against_all_pairs(spark, whole):
    rng = np.random.default_rng(6)
    x = rng.normal(size=(700, 16))
    x = np.floor(x * 3) if whole else x
    x[100:160] = x[100]  # one vector many times
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(5, x[5].tolist()), (900, None), (901, []), (902, [None] * 16), (903, [float("nan")] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<double>").where(finite(F.col("vector")))
    if whole:
        table = table.select("vec_id", F.transform("vector", lambda v: v.cast("long")).alias("vector"))
    search = max_score_search if whole else multi_index_search({16: learn_codes(x, 5)})
    found = nearest(table, F.col("vec_id") % 20 == 0, 5, search).toPandas().sort_values(["query_id", "rank"])
    hits = 0
    for q in range(0, 700, 20):
        others = np.flatnonzero(np.arange(700) != q)
        want = others[np.lexsort((others, -(x[others] @ x[q])))[:5]].tolist()
        got = found[found.query_id == q]["vec_id"].tolist()
        assert len(got) == 5 and (not whole or got == want)
        hits += len(set(got) & set(want))
    assert hits >= 0.9 * 35 * 5


@pytest.mark.parametrize("scale", [3, 3000, 1 << 28])
def test_max_score_equals_all_products(scale):
    # Sums at these scales need single precision, double precision and whole numbers.
    rng = np.random.default_rng(8)
    x = np.floor(rng.normal(size=(500, 12)) * scale).astype(np.int64)
    x[40:90], x[90:95] = x[40], 0  # one vector many times, and vectors of zeros
    ids = rng.permutation(500)
    for rows in (500, 30, 3):
        for q, (at, scores) in zip(x[:100], max_score_search(x[:100], x[:rows], ids[:rows], 7), strict=True):
            products = x[:rows] @ q
            want = np.lexsort((ids[:rows], -products))[:7]
            assert at.tolist() == want.tolist() and scores.tolist() == products[want].tolist()


@pytest.mark.parametrize("size", [5, 12, 64, 70])
def test_multi_index_finds_all_within_radius(size):
    # Codes of one substring, of two with unused bits, and of eight.
    rng = np.random.default_rng(9)
    x = rng.normal(size=(600, size))
    x[40:60] = x[40]
    model, ids = learn_codes(x, 5), np.arange(600)
    codes, asking = model.codes(x), model.codes(x[:50], True)
    for q, code, (at, _) in zip(x[:50], asking, multi_index_search({size: model})(x[:50], x, ids, 6), strict=True):
        away = np.bitwise_count(codes ^ code).sum(1)
        radius = model.radius
        while (away <= radius).sum() < 6:
            radius += codes.shape[1]
        near = np.flatnonzero(away <= radius)
        assert at.tolist() == near[np.lexsort((near, -(x[near] @ q)))[:6]].tolist()


def test_pipeline_on_odd_rows(spark, docs, tmp_path):
    import corpus_pipeline

    names = ["doc_id", "text", "lang", "source", "n_chars"]
    docs.select(*names).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, i % 2, 0) for i in range(12)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    table = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[1:4]:
        table = stage(spark, table, str(tmp_path))
        assert table.columns == names
    assert {"doc_id", "ids"} <= set(corpus_pipeline.run(spark, str(tmp_path)).columns)


def test_token_ids_need_one_python_worker_per_task(spark, docs):
    import corpus_pipeline

    plan = corpus_pipeline.tokenize(spark, docs, "")._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall("ArrowEvalPython|MapInArrow|FlatMapCoGroupsInArrow", plan)) == 1

import pytest
from helpers import assert_same_rows, data_dir

from recordbridge.operators import audit as A
from recordbridge.plans import audit as P

CASES = [
    ("count_parity", P.count_parity, P.COUNT_PARITY_SQL),
    ("totals_parity", P.totals_parity, P.TOTALS_PARITY_SQL),
    ("field_diff", P.field_diff, P.FIELD_DIFF_SQL),
    ("orphan_check", P.orphan_check, P.ORPHAN_CHECK_SQL),
    ("distribution_diff", P.distribution_diff, P.DISTRIBUTION_DIFF_SQL),
    ("placeholder_share", P.placeholder_share, P.PLACEHOLDER_SHARE_SQL),
    ("completeness", P.completeness, P.COMPLETENESS_SQL),
    ("schema_diff", P.schema_diff, P.SCHEMA_DIFF_SQL),
    ("compare_sets", P.compare_sets, P.COMPARE_SETS_SQL),
    ("mapping_coverage", P.mapping_coverage, P.MAPPING_COVERAGE_SQL),
    ("value_profile", P.value_profile, P.VALUE_PROFILE_SQL),
    ("link_distribution", P.link_distribution, P.LINK_DISTRIBUTION_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_audit_job_matches_sql(spark, scale, name, job, sql):
    folder = data_dir(scale)
    assert_same_rows(job(spark, folder), folder, sql)


def test_schema_diff_kinds(spark):
    src = A.catalog(spark, {"a": spark.range(1).selectExpr("id", "'x' as s", "1 as k").schema, "only_src": spark.range(1).schema})
    dst = A.catalog(spark, {"a": spark.range(1).selectExpr("id", "2.0 as k", "true as n").schema, "only_dst": spark.range(1).schema})
    got = sorted(tuple(r) for r in A.schema_diff(src, dst).collect())
    assert got == sorted([
        ("table_only_source", "only_src", None), ("table_only_target", "only_dst", None),
        ("removed", "a", "s"), ("retyped", "a", "k"), ("added", "a", "n"),
    ])


def test_pct_status_edges(spark):
    df = spark.createDataFrame([(0.0, 0.0), (0.0, 5.0), (100.0, 100.005), (100.0, 100.5), (100.0, 150.0)], "s double, t double")
    from pyspark.sql import functions as F
    pct, status = A.pct_status(F.col("s"), F.col("t"))
    got = [(r[0] is None, r[1]) for r in df.select(pct, status).collect()]
    assert got == [(False, "ok"), (True, "fail"), (False, "ok"), (False, "warn"), (False, "fail")]


def test_scorecard_leaves_info_out(spark):
    df = spark.createDataFrame([("ok",), ("warn",), ("info",), ("ok",), ("fail",)], "status string")
    assert tuple(A.scorecard(df).first()) == (2, 1, 1)


def test_migration_audit_and_scorecard(spark):
    folder = data_dir("sf0.001")
    checks = P.migration_audit(spark, folder)
    assert checks.columns == ["check", "subject", "status", "detail"]
    statuses = [r.status for r in checks.collect()]
    assert set(statuses) <= {"ok", "warn", "fail", "info"}
    card = P.scorecard(spark, folder).first()
    assert (card.ok, card.warn, card.fail) == tuple(statuses.count(g) for g in ("ok", "warn", "fail"))


def test_spot_check_named_and_sampled(spark):
    from pyspark.sql import functions as F
    folder = data_dir("sf0.001")
    sampled = P.spot_check(spark, folder)
    assert set(sampled.columns) == {"id", "column", "expected", "actual", "match"}
    name = spark.read.parquet(f"{folder}/account_move.parquet").filter(F.col("name") != "/").first().name
    named = P.spot_check(spark, folder, [name])
    assert named.select("column").distinct().count() in (0, len(P.SPOT_CHECK_COLUMNS))


def test_spot_check_tolerance(spark):
    from decimal import Decimal as D
    e = spark.createDataFrame([(1, D("10.00"), "a"), (2, D("5.00"), "b"), (3, D("1.00"), "c")], "id bigint, amt decimal(18,2), s string")
    a = spark.createDataFrame([(1, D("10.01"), "a"), (2, D("5.02"), "x")], "id bigint, amt decimal(18,2), s string")
    got = sorted((r.id, r.column, r.match) for r in A.spot_check(e, a, "id", ["amt", "s"]).collect())
    assert got == [(1, "amt", True), (1, "s", True), (2, "amt", False), (2, "s", False), (3, "amt", False), (3, "s", False)]


def test_spot_check_tolerance_on_large_amounts(spark):
    from decimal import Decimal as D
    schema = "id bigint, amt decimal(18,2)"
    e = spark.createDataFrame([(1, D("123456789.01")), (2, D("123456789.02"))], schema)
    a = spark.createDataFrame([(1, D("123456789.00")), (2, D("123456789.00"))], schema)
    assert sorted((r.id, r.match) for r in A.spot_check(e, a, "id", ["amt"]).collect()) == [(1, True), (2, False)]


def test_sample_does_not_depend_on_partitions(spark):
    rows = spark.range(3000).selectExpr("id", "if(id < 5, 9, id % 3) as kind")
    samples = [sorted(tuple(r) for r in A.stable_sample(rows.repartition(n), "kind", "id", 50).collect()) for n in (1, 7)]
    assert samples[0] == samples[1] and len(samples[0]) == 155

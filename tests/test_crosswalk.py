import pytest
from helpers import assert_same_rows, data_dir

from recordbridge.operators import crosswalk as X
from recordbridge.plans import crosswalk as P
from recordbridge.sources.snapshot import read_table

CASES = [
    ("remap_foreign_key", P.remap_foreign_key, P.REMAP_FOREIGN_KEY_SQL),
    ("remap_polymorphic", P.remap_polymorphic, P.REMAP_POLYMORPHIC_SQL),
    ("remap_many_to_many", P.remap_many_to_many, P.REMAP_MANY_TO_MANY_SQL),
    ("invert_crosswalk", P.invert_crosswalk, P.INVERT_CROSSWALK_SQL),
    ("match_by_position", P.match_by_position, P.MATCH_BY_POSITION_SQL),
    ("derive_group_crosswalk", P.derive_group_crosswalk, P.DERIVE_GROUP_CROSSWALK_SQL),
    ("retry_rejected", P.retry_rejected, P.RETRY_REJECTED_SQL),
    ("find_duplicates", P.find_duplicates, P.FIND_DUPLICATES_SQL),
    ("count_references", P.count_references, P.COUNT_REFERENCES_SQL),
    ("redirect_crosswalk", P.redirect_crosswalk, P.REDIRECT_CROSSWALK_SQL),
    ("mapping_report", P.mapping_report, P.MAPPING_REPORT_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_crosswalk_job_matches_sql(spark, scale, name, job, sql):
    folder = data_dir(scale)
    assert_same_rows(job(spark, folder), folder, sql)


def test_remap_policies(spark):
    df = spark.createDataFrame([(1, 10), (2, 11), (3, None)], "id bigint, ref bigint")
    xw = spark.createDataFrame([(10, 100)], "src_id bigint, dst_id bigint")

    def run(policy, **kw):
        return sorted(tuple(r) for r in X.remap_foreign_key(df, "ref", xw, policy, **kw).collect())

    assert run("null") == [(1, 100), (2, None), (3, None)]
    assert run("keep") == [(1, 100), (2, 11), (3, None)]
    assert run("default", default=7) == [(1, 100), (2, 7), (3, None)]
    assert run("drop") == [(1, 100)]


def test_mapping_report_covers_every_model(spark):
    folder = data_dir("sf0.001")
    crosswalk = spark.read.parquet(f"{folder}/id_map.parquet")
    report = P.mapping_report(spark, folder)
    assert {tuple(r) for r in report.groupBy("model").count().collect()} == {tuple(r) for r in crosswalk.groupBy("model").count().collect()}
    assert report.filter("src_label is not null").select("model").distinct().count() == 8

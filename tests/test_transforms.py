import glob
import json
import os

import pytest
from helpers import assert_same_rows, data_dir
from pyspark.sql import functions as F
from recordbridge.operators import transforms as O
from recordbridge.plans import transforms as P
from recordbridge.sources import crosswalk_io as io
from recordbridge.sources.snapshot import SchemaMismatch, read_table, scan_snapshot

CASES = [
    ("scan_snapshot", P.scan_snapshot, P.SCAN_SNAPSHOT_SQL),
    ("search_records", P.search_records, P.SEARCH_RECORDS_SQL),
    ("filter_related", P.filter_related, P.FILTER_RELATED_SQL),
    ("filter_period", P.filter_period, P.FILTER_PERIOD_SQL),
    ("recode_values", P.recode_values, P.RECODE_VALUES_SQL),
    ("split_product_type", P.split_product_type, P.SPLIT_PRODUCT_TYPE_SQL),
    ("convert_units", P.convert_units, P.CONVERT_UNITS_SQL),
    ("sanitize_identifier", P.sanitize_identifier, P.SANITIZE_IDENTIFIER_SQL),
    ("fill_defaults", P.fill_defaults, P.FILL_DEFAULTS_SQL),
    ("dedupe_chatter_export", P.dedupe_chatter_export, P.DEDUPE_CHATTER_EXPORT_SQL),
    ("delete_matching", P.delete_matching, P.DELETE_MATCHING_SQL),
    ("write_crosswalk", P.write_crosswalk, P.WRITE_CROSSWALK_SQL),
    ("write_model_reports", P.write_model_reports, P.WRITE_MODEL_REPORTS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_transform_matches_sql(spark, scale, name, job, sql):
    folder = data_dir(scale)
    assert_same_rows(job(spark, folder), folder, sql)


def test_scan_snapshot_rejects_retyped_column(spark, tmp_path):
    df = spark.createDataFrame([(1, "A", "x", True)], "id int, default_code string, name string, active boolean")
    df.write.parquet(str(tmp_path / "product.parquet"))
    with pytest.raises(SchemaMismatch):
        scan_snapshot(spark, str(tmp_path), "product", ["id", "default_code", "name", "active"])
    with pytest.raises(SchemaMismatch):
        scan_snapshot(spark, data_dir("sf0.001"), "product", ["id", "no_such_column"])


def test_decode_remote_distinguishes_false_from_text(spark):
    df = spark.createDataFrame(
        [('{"p": [7, "Acme"], "n": "false", "b": false}',), ('{"p": false, "n": false, "b": true}',)], "j string"
    )
    out = O.normalize_records(df, "j", {"p": "many2one", "n": "char", "b": "boolean"}).collect()
    assert [tuple(r) for r in out] == [(7, "false", False), (None, None, True)]


def test_dedupe_quarantines_differing_copies(spark):
    df = spark.createDataFrame(
        [(1, "a", None), (1, "a", None), (2, "b", 1), (2, "c", 1), (3, None, None)], "id long, x string, y long"
    )
    res = O.dedupe_export(df)
    assert sorted(tuple(r) for r in res.rows.collect()) == [(1, "a", None), (3, None, None)]
    assert [r["id"] for r in res.quarantined.collect()] == [2]


def test_crosswalk_json_round_trip_and_rejects(spark, tmp_path):
    folder = data_dir("sf0.001")
    xw = read_table(spark, folder, "id_map")
    io.write_crosswalk_json(xw, str(tmp_path / "xw"), chunk=50)
    back = io.read_crosswalk_json(spark, str(tmp_path / "xw"))
    assert back.entries.exceptAll(xw).count() == 0 and xw.exceptAll(back.entries).count() == 0
    assert back.rejected.count() == 0
    bad = spark.createDataFrame([('{"m": {"1": 2, "x1": 3, " 4": 5, "99999999999999999999": 6}}',)], ["value"])
    parsed = io.parse_crosswalk_json(bad)
    assert [tuple(r) for r in parsed.entries.collect()] == [("m", 1, 2)]
    assert parsed.rejected.count() == 3


def test_model_reports_files(spark, tmp_path):
    folder = data_dir("sf0.001")
    xw = read_table(spark, folder, "id_map")
    io.write_model_reports(xw, str(tmp_path / "csv"))
    total = 0
    for model_dir in glob.glob(str(tmp_path / "csv" / "model=*")):
        ids = []
        assert len(glob.glob(os.path.join(model_dir, "*.csv"))) == 1
        for part in sorted(glob.glob(os.path.join(model_dir, "*.csv"))):
            with open(part, "rb") as fh:
                raw = fh.read()
            assert not raw.startswith(b"\xef\xbb\xbf")
            lines = raw.decode().splitlines()
            assert lines[0] == "src_id,dst_id"
            ids += [int(x.split(",")[0]) for x in lines[1:]]
        assert ids == sorted(ids)
        total += len(ids)
    assert total == xw.count()


def test_export_json_round_trip(spark):
    folder = data_dir("sf0.001")
    out = P.export_json(spark, folder)
    moves = read_table(spark, folder, "account_move")
    assert out.count() == moves.count()
    parsed = out.select(F.from_json("json", moves.schema).alias("r")).select("r.*")
    assert parsed.exceptAll(moves).count() == 0 and moves.exceptAll(parsed).count() == 0
    sample = json.loads(out.first()["json"])
    assert set(sample) == set(moves.columns)


def test_search_without_a_limit_keeps_the_order(spark):
    from pyspark.sql import functions as F
    from recordbridge.operators.transforms import search_records

    rows = spark.range(5000).select("id", F.xxhash64("id").alias("key")).repartition(8)
    found = search_records(rows, F.col("id") >= 0, ["id"], [("key", "desc")], limit=0).collect()
    assert [r.id for r in found] == [r.id for r in sorted(rows.collect(), key=lambda r: -r.key)]
    assert {r.total for r in found} == {5000}

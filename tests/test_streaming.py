import datetime as dt

from recordbridge.streaming.chatter import run_chatter_counts

SCHEMA = "id bigint, model string, date timestamp_ntz"


def test_restart_counts_each_id_once(spark, tmp_path):
    src, ckpt, out = str(tmp_path / "in"), str(tmp_path / "ckpt"), str(tmp_path / "out")
    d1, d2 = dt.datetime(2024, 1, 1, 23, 59), dt.datetime(2024, 1, 2, 0, 1)
    first = spark.createDataFrame([(1, "sale.order", d1), (2, "sale.order", d1), (2, "sale.order", d1)], SCHEMA)
    first.write.mode("append").parquet(src)
    got = run_chatter_counts(spark, src, first.schema, ckpt, out)
    assert sorted(tuple(r) for r in got.collect()) == [("sale.order", d1.date(), 2)]
    # A resend of id 2 plus a new message on the next day and one years older.
    old = dt.datetime(2019, 5, 5)
    second = spark.createDataFrame([(2, "sale.order", d1), (3, "sale.order", d2), (4, "res.partner", old)], SCHEMA)
    second.write.mode("append").parquet(src)
    got = run_chatter_counts(spark, src, first.schema, ckpt, out)
    assert sorted(tuple(r) for r in got.collect()) == [
        ("res.partner", old.date(), 1), ("sale.order", d1.date(), 2), ("sale.order", d2.date(), 1),
    ]
    # Running again with nothing new leaves the result as it is.
    again = run_chatter_counts(spark, src, first.schema, ckpt, out)
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in got.collect())

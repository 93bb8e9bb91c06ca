import pytest
from helpers import assert_same_rows, data_dir
from pyspark.sql import functions as F

from recordbridge.plans import database as P
from recordbridge.plans.migration import persist
from recordbridge.plans.operations import crosswalk
from recordbridge.sources.snapshot import read_table


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_outcomes_match_sql(spark, scale):
    assert_same_rows(P.migrate_database(spark, data_dir(scale)), data_dir(scale), P.MIGRATE_DATABASE_SQL)


def test_rerun_creates_nothing(spark, tmp_path):
    folder = data_dir("sf0.001")
    tables = {s.table: read_table(spark, folder, s.table) for s in P.STEPS}
    first, xw = P.migrate_all(tables, crosswalk(spark, folder), {}, f"{tmp_path}/first")
    again, _ = P.migrate_all(tables, xw, {}, f"{tmp_path}/again")
    assert first.where("outcome = 'created'").count() and not again.where("outcome = 'created'").count()
    assert again.where("outcome = 'rejected'").count() == first.where("outcome = 'rejected'").count()
    lines = spark.read.parquet(f"{tmp_path}/first/created/sale_order_line")
    orders = spark.read.parquet(f"{tmp_path}/first/created/sale_order").select("id")
    assert lines.join(orders.withColumnRenamed("id", "order_id"), "order_id", "left_anti").isEmpty()


def test_only_created_rows_are_written_whole(spark, tmp_path):
    folder = data_dir("sf0.001")
    tables = {s.table: read_table(spark, folder, s.table) for s in P.STEPS}
    # An order without an id, and the same order twice.
    orders = tables["sale_order"]
    odd = orders.limit(1).withColumn("id", F.lit(None).cast("bigint")).unionByName(orders.orderBy(F.desc("id")).limit(1))
    tables["sale_order"] = persist(orders.unionByName(odd), f"{tmp_path}/orders")
    P.migrate_all(tables, crosswalk(spark, folder), {}, f"{tmp_path}/run")
    for step in P.STEPS:
        name = step.model.replace(".", "_")
        outcomes = spark.read.parquet(f"{tmp_path}/run/outcomes/{name}")
        created = spark.read.parquet(f"{tmp_path}/run/created/{name}")
        assert set(outcomes.columns) & set(tables[step.table].columns) == set(step.references)
        assert created.columns == [c for c in tables[step.table].columns if c != "tax_ids"]
        if step.table != "sale_order_line":  # lines of the repeated order have an outcome for each copy of it
            assert created.count() == outcomes.where("outcome = 'created'").count()
    made = spark.read.parquet(f"{tmp_path}/run/created/sale_order").select("name", "amount_total")
    ids = spark.read.parquet(f"{tmp_path}/run/outcomes/sale_order").where("outcome = 'created'").select(F.col("src_id").alias("id")).distinct()
    source = tables["sale_order"].alias("o").join(ids.alias("i"), F.col("o.id").eqNullSafe(F.col("i.id"))).select("name", "amount_total")
    assert sorted(map(str, made.collect())) == sorted(map(str, source.collect()))


def test_source_crosswalk_is_read_once(spark, tmp_path, monkeypatch):
    folder, looked_up, entries = data_dir("sf0.001"), set(), P.X.entries
    xw = crosswalk(spark, folder)
    monkeypatch.setattr(P.X, "entries", lambda found, model: looked_up.update(found.inputFiles()) or entries(found, model))
    _, later = P.migrate_all({s.table: read_table(spark, folder, s.table) for s in P.STEPS}, xw, {}, f"{tmp_path}/run")
    assert looked_up and not looked_up & set(xw.inputFiles())
    assert later.select(*xw.columns).join(xw, xw.columns, "left_semi").count() == xw.count()


def test_odd_keys(spark, tmp_path):
    table = lambda rows, names: spark.createDataFrame(rows, ", ".join(f"{n} long" for n in names.split()))
    tables = {
        "partner": table([(1, None), (2, 1), (3, 2), (3, 9), (None, 3)], "id parent_id"),
        "product": table([(1,), (2,)], "id"),
        "sale_order": table([(1, 1, None), (2, 3, 5), (2, 3, 5), (3, None, None), (4, 8, 5)], "id partner_id user_id"),
        "sale_order_line": table([(1, 1, 1), (2, 2, 2), (3, None, 1), (4, 7, None), (5, 3, 2), (5, 1, 2)], "id order_id product_id"),
        "account_move": table([], "id partner_id invoice_user_id"),
        "move_line": table([(1, 1, 1, 1), (None, None, None, None)], "id move_id account_id partner_id"),
    }
    # Partner 1 is there twice, partner 2 without a new id; partner 8 has a mapping, but no row.
    known = [("res.partner", 1, 10), ("res.partner", 1, 11), ("res.partner", 2, None), ("res.partner", 8, 18), ("res.partner", None, 5), ("sale.order", 1, 4), (None, 1, 99)]
    xw = spark.createDataFrame(known, "model string, src_id long, dst_id long")
    found, later = P.migrate_all(tables, xw, {}, f"{tmp_path}/run")
    rows = lambda model: sorted((tuple(r)[1:] for r in found.where(F.col("model") == model).collect()), key=str)
    assert rows("res.partner") == [
        (1, "skipped", 11, None, None), (2, "created", 20, 11, None), (3, "created", 22, 20, None), (3, "created", 22, None, None), (None, "created", None, 22, None),
    ]
    assert rows("sale.order") == [
        (1, "skipped", 4, 11, None), (2, "created", 6, 22, None), (2, "created", 6, 22, None), (3, "created", 7, None, None), (4, "created", 8, 18, None),
    ]
    assert rows("sale.order.line") == [
        (1, "skipped", None, 4, 1), (2, "created", 2, 6, 2), (2, "created", 2, 6, 2), (3, "rejected", None, None, 1), (4, "rejected", None, None, None),
        (5, "created", 3, 7, 2), (5, "skipped", None, 4, 2),
    ]
    assert rows("account.move.line") == [(1, "rejected", None, None, None), (None, "rejected", None, None, None)]
    assert later.count() == 20

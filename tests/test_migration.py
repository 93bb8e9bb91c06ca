import pytest
from helpers import assert_same_rows, data_dir
from pyspark.sql import functions as F

from recordbridge.operators import crosswalk as X
from recordbridge.plans import migration as P
from recordbridge.sources.snapshot import read_table

CASES = [
    ("migrate_partners", P.migrate_partners, P.MIGRATE_PARTNERS_SQL),
    ("allocate_ids", P.allocate_partner_ids, P.ALLOCATE_IDS_SQL),
    ("migrate_orders", P.migrate_orders, P.MIGRATE_ORDERS_SQL),
    ("migrate_invoices", P.migrate_invoices, P.MIGRATE_INVOICES_SQL),
    ("migrate_messages", P.migrate_messages, P.MIGRATE_MESSAGES_SQL),
    ("resume_partner_migration", P.resume_partner_migration, P.MIGRATE_PARTNERS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_migration_matches_sql(spark, scale, name, job, sql):
    folder = data_dir(scale)
    assert_same_rows(job(spark, folder), folder, sql)


def test_rerun_creates_nothing(spark):
    folder = data_dir("sf0.001")
    partners = read_table(spark, folder, "partner")
    xw = read_table(spark, folder, "id_map")
    first = P.migrate_partner_rows(partners, xw)
    extended = xw.unionByName(first.new_entries)
    again = P.migrate_partner_rows(partners, extended)
    counts = {r["outcome"]: r["count"] for r in again.rows.groupBy("outcome").count().collect()}
    assert counts == {"skipped": partners.count()}
    before = first.rows.select("src_id", "dst_id")
    after = again.rows.select("src_id", "dst_id")
    assert before.exceptAll(after).count() == 0 and after.exceptAll(before).count() == 0


@pytest.mark.parametrize("stop_id", [0, 17, 300, 10**9])
def test_resume_any_stop_gives_same_rows(spark, stop_id):
    folder = data_dir("sf0.001")
    whole = P.migrate_partners(spark, folder)
    resumed = P.resume_partner_migration(spark, folder, stop_id=stop_id)
    assert whole.exceptAll(resumed).count() == 0 and resumed.exceptAll(whole).count() == 0


def test_allocate_ids_independent_of_partitioning(spark):
    rows = spark.range(0, 5000, 3).withColumnRenamed("id", "src_id")
    a = X.allocate_ids(rows, 100, partitions=1).orderBy("src_id").collect()
    b = X.allocate_ids(rows.repartition(13), 100, partitions=7).orderBy("src_id").collect()
    assert a == b
    assert [r["new_id"] for r in a] == list(range(100, 100 + len(a)))


def test_new_ids_never_collide(spark):
    folder = data_dir("sf0.001")
    xw = read_table(spark, folder, "id_map").filter(F.col("model") == "res.partner")
    new = P.allocate_partner_ids(spark, folder)
    assert new.join(xw, new["new_id"] == xw["dst_id"]).count() == 0


def test_messages_of_any_mapped_model_migrate(spark):
    from recordbridge.operators.migrate import migrate_messages

    schema = "id bigint, model string, res_id bigint, author_id bigint, create_uid bigint, subtype_id bigint, date timestamp, create_date timestamp, body string, message_type string"
    messages = spark.createDataFrame([(1, "stock.picking", 7, None, None, None, None, None, "x", "comment"), (2, "stock.picking", 8, None, None, None, None, None, "y", "comment")], schema)
    xw = spark.createDataFrame([("stock.picking", 7, 70)], "model string, src_id bigint, dst_id bigint")
    assert [(r.src_id, r.res_id) for r in migrate_messages(messages, xw, 1).rows.collect()] == [(1, 70)]


@pytest.mark.parametrize("merge_files", [1, 256])
def test_extended_crosswalk_reads_as_one_table(spark, tmp_path, merge_files):
    from recordbridge.sources.crosswalk_io import extend_crosswalk, read_crosswalk_files

    xw = read_table(spark, data_dir("sf0.001"), "id_map")
    whole, entries = xw, []
    for run in range(3):
        entries.append(spark.createDataFrame([("res.partner", 10**9 + run, run)], xw.schema))
        whole = extend_crosswalk(whole, entries[-1], f"{tmp_path}/{run}", merge_files)
    assert (set(xw.inputFiles()) <= set(whole.inputFiles())) == (merge_files > 1)
    want = xw.unionAll(entries[0]).unionAll(entries[1]).unionAll(entries[2])
    again = read_crosswalk_files(spark, f"{tmp_path}/2")
    assert again.exceptAll(want).count() == 0 and want.exceptAll(again).count() == 0


def test_moves_migrate_whole_or_not_at_all(spark):
    folder = data_dir("sf0.01")
    rows = P.migrate_invoices(spark, folder)
    assert rows.groupBy("move_src_id").agg(F.countDistinct("outcome").alias("n")).where("n > 1").count() == 0
    moves = read_table(spark, folder, "account_move")
    line_ids = read_table(spark, folder, "move_line").join(rows.select(F.col("move_src_id").alias("move_id")).distinct(), "move_id", "left_semi")
    assert line_ids.count() == rows.count()
    # A second run against the extended crosswalk creates nothing that was created before.
    xw = read_table(spark, folder, "id_map")
    made = rows.where("outcome = 'created'")
    added = made.select(F.lit("account.move").alias("model"), F.col("move_src_id").alias("src_id"), F.col("move_dst_id").alias("dst_id")).distinct()
    again = P.migrate_with_lines(moves, read_table(spark, folder, "move_line"), xw.unionByName(added), 1, lambda df, name: df)
    assert again.lines.where("outcome = 'created'").count() == 0

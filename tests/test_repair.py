import random
from decimal import Decimal as D

from helpers import data_dir
from pyspark.sql import functions as F

from recordbridge.operators import settlements as S
from recordbridge.plans import repair as P
from recordbridge.sources.snapshot import read_table


LINE = "dst_move long, code string, line_id long, debit decimal(18,2), credit decimal(18,2), balance decimal(18,2)"


def test_lines_match_in_id_order(spark):
    line = lambda i, amount: (1, "a", i, D(amount), D(0), D(amount))
    sources = spark.createDataFrame([line(1, "10"), line(2, "20"), line(3, "5")], LINE)
    targets = spark.createDataFrame([line(11, "20"), line(12, "7"), line(13, "9"), line(14, "3"), line(15, "0")], LINE)
    got = sorted((r.dst_line_id, r.src_line_id, r.action, r.debit) for r in S.pair_lines(sources, targets).collect())
    assert got == [(11, 2, "matched", 20), (12, 1, "copied", 10), (13, 3, "copied", 5), (14, None, "zeroed", 0), (15, None, "kept", 0)]


def test_pairs_on_random_groups(spark):
    rng = random.Random(8)
    draw = lambda first: [(m, rng.choice(["a", "b"]), first + i, D(rng.randint(0, 4)), D(0), D(0)) for i, m in enumerate(rng.choices(range(12), k=200))]
    sources, targets = draw(0), draw(1000) + [(3, None, 5000, D(1), D(0), D(1))]
    want, free = {}, {s[2]: s for s in sources}
    for t in sorted(targets, key=lambda t: t[2]):
        fits = sorted((s[3] != t[3], s[2]) for s in free.values() if s[:2] == t[:2])
        if fits:
            want[t[2]] = (fits[0][1], "copied" if fits[0][0] else "matched")
            del free[fits[0][1]]
    want |= {t[2]: (None, "zeroed" if t[3] else "kept") for t in targets if t[2] not in want}
    found = S.pair_lines(spark.createDataFrame(sources, LINE), spark.createDataFrame(targets, LINE)).collect()
    assert {r.dst_line_id: (r.src_line_id, r.action) for r in found} == want


def test_match_ledger_lines_covers_unmapped_target_lines(spark):
    folder = data_dir("sf0.001")
    out = P.match_ledger_lines(spark, folder)
    assert out.count() == out.select("dst_line_id").distinct().count()
    used = out.filter(F.col("src_line_id").isNotNull())
    assert used.count() == used.select("src_line_id").distinct().count()


def test_missing_settlements_classes_every_settlement(spark):
    folder = data_dir("odd")
    out = P.missing_settlements(spark, folder)
    assert out.count() == read_table(spark, folder, "partial_reconcile").count()
    assert set(r.status for r in out.select("status").distinct().collect()) <= {"unmappable", "present", "missing"}
    missing = out.filter(F.col("status") == "missing")
    assert missing.filter(F.col("new_id").isNull()).count() == 0
    assert missing.select("new_id").distinct().count() == missing.count()


def test_settled_pairs_are_not_inserted_again(spark):
    folder = data_dir("sf0.01")
    out = P.missing_settlements(spark, folder)
    pairs = read_table(spark, folder, "target_partial_reconcile").select(F.col("debit_move_id").alias("dst_debit"), F.col("credit_move_id").alias("dst_credit"))
    known = out.where("status <> 'unmappable'").join(pairs.distinct(), ["dst_debit", "dst_credit"], "left_semi")
    assert known.count() > 50 and known.where("status <> 'present'").count() == 0
    assert out.where("status = 'present'").count() == known.count()
    assert P.rebuild_settlements(spark, folder).join(pairs.toDF("debit_move_id", "credit_move_id"), ["debit_move_id", "credit_move_id"]).count() == 0


def test_close_groups_one_per_invoice(spark):
    rebuilt = spark.createDataFrame(
        [(100, 200, 100), (100, 201, 100), (300, 301, 301)], "dst_debit bigint, dst_credit bigint, invoice_line bigint"
    )
    groups, updates = S.close_groups(rebuilt, 50)
    assert sorted(tuple(r) for r in groups.collect()) == [(50, 100), (51, 301)]
    got = sorted((r.id, r.full_reconcile_id, r.reconciled) for r in updates.collect())
    assert got == [(100, 50, True), (200, 50, True), (201, 50, True), (300, 51, True), (301, 51, True)]


def test_repair_end_to_end(spark):
    folder = data_dir("sf0.001")
    out = P.repair_migrated_ledger(spark, folder)
    target = read_table(spark, folder, "target_move_line")
    assert out.count() == target.count() == out.select("id").distinct().count()
    # Every line with a non-zero residual is not reconciled.
    assert out.filter((F.col("amount_residual") != 0) & F.col("reconciled")).count() == 0


def test_part_paid_invoices_stay_open(spark):
    folder = data_dir("sf0.01")
    moves = read_table(spark, folder, "account_move").where("payment_state = 'partial'").select(F.col("id").alias("move_id"))
    lines = read_table(spark, folder, "move_line").where("amount_residual <> 0 and not reconciled").join(moves, "move_id", "left_semi")
    mapped = read_table(spark, folder, "id_map").where("model = 'account.move.line'").select(F.col("src_id").alias("line"), F.col("dst_id").alias("dst"))
    open_lines = lines.join(mapped, F.col("id") == F.col("line")).select("dst")
    repaired = P.repair_migrated_ledger(spark, folder).join(open_lines, F.col("id") == F.col("dst"))
    assert repaired.count() > 20
    assert repaired.where("reconciled or amount_residual = 0").count() == 0

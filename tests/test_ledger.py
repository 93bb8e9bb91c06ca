from decimal import Decimal as D

import pytest

from recordbridge.operators import ledger as L
from recordbridge.sources import sinks
from recordbridge.sources.snapshot import read_table


def test_residual_cases(spark):
    accounts = spark.createDataFrame([(1, "receivable"), (2, "other")], "id bigint, internal_type string")
    lines = spark.createDataFrame(
        [(10, 1, D(100), D(100)), (11, 1, D(-50), D(0)), (12, 1, D(0), D(5)), (13, 2, D(70), D(70)), (14, 1, D(30), D(30))],
        "id bigint, account_id bigint, balance decimal(18,2), amount_residual decimal(18,2)",
    )
    # The settlement of line 10 appears twice and counts twice.
    settle = spark.createDataFrame(
        [(10, 11, D(20)), (10, 11, D(20)), (14, 99, D(30))], "debit_move_id bigint, credit_move_id bigint, amount decimal(18,2)"
    )
    got = {r.id: (float(r.residual), r.patched) for r in L.recompute_residuals(lines, accounts, settle).collect()}
    assert got == {10: (60.0, True), 11: (-10.0, True), 12: (0.0, True), 14: (0.0, True)}


def test_patch_twice_is_same_and_conflict_fails(spark):
    t = spark.createDataFrame([(1, 5), (2, 6)], "id bigint, v int")
    p = spark.createDataFrame([(1, 9), (1, 9), (7, 1)], "id bigint, v int")
    once = sinks.apply_patch(t, p, ["id"], ["v"])
    twice = sinks.apply_patch(once, p, ["id"], ["v"])
    assert sorted(once.collect()) == sorted(twice.collect()) == [(1, 9), (2, 6)]
    with pytest.raises(sinks.ConflictingPatch):
        sinks.apply_patch(t, spark.createDataFrame([(1, 9), (1, 8)], "id bigint, v int"), ["id"], ["v"])


def test_line_tax_half_even(spark):
    lines = spark.createDataFrame([(1, D('0.25'), [1]), (2, D('0.35'), [1, 1]), (3, D('10.00'), [])], "id bigint, price_subtotal decimal(18,2), tax_ids array<bigint>")
    taxes = spark.createDataFrame([(1, D('10.0'))], "id bigint, amount decimal(18,4)")
    got = {r.id: (float(r.price_tax), float(r.price_total)) for r in L.recompute_line_tax(lines, taxes).collect()}
    # 0.025 rounds to 0.02 and 0.035 to 0.04 under half-even.
    assert got == {1: (0.02, 0.27), 2: (0.04, 0.39), 3: (0.0, 10.0)}

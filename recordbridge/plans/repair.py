"""Settlement repair jobs and the end-to-end repair of the migrated ledger.

Settlements that the target already has (``target_partial_reconcile``) are
never created again. Every job writes what it would
load into the target (new settlements, groups, line patches) to a fresh
run folder and returns its per-row result read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordbridge.operators import crosswalk as X
from recordbridge.operators import ledger as L
from recordbridge.operators import settlements as S
from recordbridge.plans.crosswalk import derive_group_crosswalk
from recordbridge.plans.ledger import find_unmapped_paid_invoices
from recordbridge.plans.migration import persist
from recordbridge.session import run_dir
from recordbridge.sources import sinks
from recordbridge.sources.snapshot import read_table


def _start_after(df: DataFrame, column: str) -> int:
    top = df.agg(F.max(column)).first()[0]
    return 1 if top is None else int(top) + 1


def missing_settlements(spark: SparkSession, folder: str) -> DataFrame:
    """Class every source settlement as unmappable, present or missing; insert the missing ones."""
    settle = read_table(spark, folder, "partial_reconcile")
    target = read_table(spark, folder, "target_partial_reconcile")
    line_xw = X.entries(read_table(spark, folder, "id_map"), "account.move.line")
    path = run_dir(spark, "missing_settlements")
    classed = persist(S.map_settlements(settle, line_xw, S.settled_pairs(target)), f"{path}/classified")
    missing = classed.filter(F.col("status") == "missing").select("src_id", "dst_debit", "dst_credit", "amount", "max_date")
    inserted = persist(S.new_settlements(missing, _start_after(target, "id")), f"{path}/inserted")
    return classed.join(inserted.select("src_id", F.col("id").alias("new_id")), "src_id", "left").select(
        "src_id", "status", "dst_debit", "dst_credit", "new_id"
    )


def match_ledger_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Unmapped non-control target lines of posted invoices matched to unmapped source lines of the same invoice and code."""
    accounts = read_table(spark, folder, "account_account")
    return S.match_ledger_lines(
        read_table(spark, folder, "move_line"),
        read_table(spark, folder, "target_move_line"),
        accounts,
        read_table(spark, folder, "id_map"),
        L.posted_invoices(read_table(spark, folder, "account_move")),
        skip_account_ids=L.control_account_ids(accounts),
    )


def _aligned(spark: SparkSession, folder: str) -> DataFrame:
    return L.align_control_lines(
        read_table(spark, folder, "move_line"),
        read_table(spark, folder, "target_move_line"),
        read_table(spark, folder, "account_account"),
        read_table(spark, folder, "id_map"),
        read_table(spark, folder, "account_move"),
    )


def _rebuilt(spark: SparkSession, folder: str, aligned: DataFrame) -> DataFrame:
    """Settlements of paid invoices whose control line has no mapping; all others are carried by the crosswalk or stay open."""
    lost = find_unmapped_paid_invoices(spark, folder).select(F.col("line_id").alias("src_line_id"))
    return S.rebuild_settlements(
        read_table(spark, folder, "partial_reconcile"),
        aligned.join(lost, "src_line_id", "left_semi"),
        X.entries(read_table(spark, folder, "id_map"), "account.move.line"),
        S.settled_pairs(read_table(spark, folder, "target_partial_reconcile")),
    )


def rebuild_settlements(spark: SparkSession, folder: str) -> DataFrame:
    """Settlements of paid invoices re-created between their aligned control lines and mapped payment lines."""
    path = run_dir(spark, "rebuild_settlements")
    aligned = persist(_aligned(spark, folder), f"{path}/aligned")
    start = _start_after(read_table(spark, folder, "target_partial_reconcile"), "id")
    rebuilt = S.new_settlements(_rebuilt(spark, folder, aligned), start)
    return persist(rebuilt, f"{path}/settlements")


def close_settlement_groups(spark: SparkSession, folder: str) -> DataFrame:
    """One new settlement group per repaired invoice; its lines become reconciled with residual 0."""
    path = run_dir(spark, "close_settlement_groups")
    aligned = persist(_aligned(spark, folder), f"{path}/aligned")
    rebuilt = persist(_rebuilt(spark, folder, aligned), f"{path}/rebuilt")
    groups_of = [read_table(spark, folder, t).select("full_reconcile_id") for t in ("target_move_line", "target_partial_reconcile")]
    start = _start_after(groups_of[0].unionAll(groups_of[1]), "full_reconcile_id")
    groups, updates = S.close_groups(rebuilt, start)
    persist(groups, f"{path}/groups")
    return persist(updates, f"{path}/line_updates")


def propagate_settlement_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Mapped target lines take the target group of their source line's group."""
    path = run_dir(spark, "propagate_settlement_groups")
    group_xw = persist(derive_group_crosswalk(spark, folder), f"{path}/group_crosswalk")
    out = S.propagate_groups(
        read_table(spark, folder, "move_line"),
        read_table(spark, folder, "target_move_line"),
        X.entries(read_table(spark, folder, "id_map"), "account.move.line"),
        group_xw.toDF("src_id", "dst_id"),
    )
    return persist(out, f"{path}/lines")


REPAIRED_COLUMNS = [
    "id", "move_id", "account_id", "debit", "credit", "balance", "amount_residual", "reconciled", "full_reconcile_id",
]


def repair_migrated_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """The migrated ledger repaired end to end; writes every stage and returns the repaired lines.

    1. control lines aligned with the source and other unmapped lines matched
       by move and account code; their amounts patched;
    2. target settlements: those that exist, the mapped source settlements that are missing, and the ones
       rebuilt for paid invoices whose control line lost its mapping;
    3. residuals recomputed from those settlements on target control lines;
    4. reconciled flags derived from residuals and settlements;
    5. settlement groups propagated from the source, new groups closed for
       repaired invoices;
    6. payment states of the target moves from their control residuals.
    Each stage is written to the run folder and read back, so a lost
    executor replays from the last stage, not from the snapshot.
    """
    path = run_dir(spark, "repair_migrated_ledger")
    xw = read_table(spark, folder, "id_map")
    accounts = read_table(spark, folder, "account_account")
    target = read_table(spark, folder, "target_move_line")
    settle = read_table(spark, folder, "partial_reconcile")
    line_xw = X.entries(xw, "account.move.line")

    # 1. amounts
    aligned = persist(_aligned(spark, folder), f"{path}/aligned")
    matched = persist(match_ledger_lines(spark, folder), f"{path}/matched")
    amount_patch = aligned.filter("copied").select(F.col("dst_line_id").alias("id"), "debit", "credit", "balance").unionByName(
        matched.filter(F.col("action").isin("copied", "zeroed")).select(F.col("dst_line_id").alias("id"), "debit", "credit", "balance")
    )
    lines = persist(sinks.apply_patch(target, amount_patch, ["id"], ["debit", "credit", "balance"]), f"{path}/lines_amounts")

    # 2. settlements in the target id space
    existing = read_table(spark, folder, "target_partial_reconcile")
    classed = S.map_settlements(settle, line_xw, S.settled_pairs(existing))
    added = classed.filter(F.col("status") == "missing").select("src_id", "dst_debit", "dst_credit", "amount", "max_date")
    rebuilt = persist(_rebuilt(spark, folder, aligned), f"{path}/rebuilt")
    extra = rebuilt.join(added.select("src_id"), "src_id", "left_anti").select(added.columns)
    new_settle = persist(S.new_settlements(added.unionByName(extra), _start_after(existing, "id")), f"{path}/new_settlements")
    ends = ["debit_move_id", "credit_move_id", "amount"]
    target_settle = existing.select(ends).unionByName(new_settle.select(ends))

    # 3. residuals on target control accounts
    target_accounts = L.target_control_account_ids(accounts, xw).select(
        F.col("account_id").alias("id"), F.lit("receivable").alias("internal_type")
    )
    # Stages 3 to 5 store only their narrow patches; the lines in between are
    # the stored amounts with those patches applied, and the whole ledger is
    # written once more at the end.
    residuals = L.recompute_residuals(lines, target_accounts, target_settle)
    residual_patch = persist(L.residual_patch(residuals), f"{path}/residual_patch")
    lines = sinks.apply_patch(lines, residual_patch, ["id"], ["amount_residual"], validate=False)

    # 4. reconciled flags
    flags = persist(L.derive_reconciled_flag(lines, target_settle), f"{path}/flags")
    lines = sinks.apply_patch(lines, flags, ["id"], ["reconciled"], validate=False)

    # 5. settlement groups
    group_xw = persist(derive_group_crosswalk(spark, folder), f"{path}/group_crosswalk")
    propagated = S.propagate_groups(read_table(spark, folder, "move_line"), lines, line_xw, group_xw.toDF("src_id", "dst_id"))
    group_patch = persist(propagated.filter("changed").drop("changed"), f"{path}/group_patch")
    lines = sinks.apply_patch(lines, group_patch, ["id"], ["full_reconcile_id"], validate=False)
    groups_of = [df.select("full_reconcile_id") for df in (target, existing, group_patch)]
    start = _start_after(groups_of[0].unionAll(groups_of[1]).unionAll(groups_of[2]), "full_reconcile_id")
    new_groups, closed = S.close_groups(rebuilt, start)
    persist(new_groups, f"{path}/new_groups")
    lines = persist(
        sinks.apply_patch(lines, closed, ["id"], ["full_reconcile_id", "amount_residual", "reconciled"], validate=False),
        f"{path}/lines_repaired",
    )

    # 6. payment states of target moves: control residuals against the source move total
    move_xw = X.entries(xw, "account.move")
    totals = read_table(spark, folder, "account_move").select(
        F.col("id").alias("src_id"), "state", "move_type", "amount_total", "payment_state"
    ).join(move_xw, "src_id")
    target_moves = totals.select(F.col("dst_id").alias("id"), "state", "move_type", "amount_total", "payment_state")
    states = L.derive_payment_state(target_moves, lines, target_accounts)
    persist(states, f"{path}/payment_states")
    return lines.select(*REPAIRED_COLUMNS)

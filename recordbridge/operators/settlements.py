"""Settlement repair on the migrated ledger.

Settlements pair a debit line with a credit line. After a migration some
pairs are missing in the target, some target lines lost their amounts and
settlement groups. The operators here classify and re-create settlements,
match unmapped target lines to source lines, and rebuild settlement groups.

Everything is joins and aggregates keyed by line or move id; only the matching of an invoice's lines, where each choice
depends on those before it, runs line by line.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordbridge.operators import crosswalk as X

MONEY = "decimal(18,2)"


def settled_pairs(settlements: DataFrame) -> DataFrame:
    """``(dst_debit, dst_credit)`` of every line pair that is settled in the target; a pair settled in steps counts once."""
    return settlements.select(F.col("debit_move_id").alias("dst_debit"), F.col("credit_move_id").alias("dst_credit")).distinct()


def map_settlements(settlements: DataFrame, line_xw: DataFrame, present: DataFrame) -> DataFrame:
    """Each source settlement with its mapped line pair and a status.

    'unmappable' when an end has no line mapping, 'present' when the mapped
    pair is already settled in the target, else 'missing'. ``present`` holds
    the target's ``settled_pairs``.
    """
    lx = line_xw.select("src_id", "dst_id")
    mapped = settlements.join(
        lx.select(F.col("src_id").alias("debit_move_id"), F.col("dst_id").alias("dst_debit")), "debit_move_id", "left"
    ).join(lx.select(F.col("src_id").alias("credit_move_id"), F.col("dst_id").alias("dst_credit")), "credit_move_id", "left")
    joined = mapped.join(present.withColumn("_present", F.lit(True)), ["dst_debit", "dst_credit"], "left")
    status = (
        F.when(F.col("dst_debit").isNull() | F.col("dst_credit").isNull(), F.lit("unmappable"))
        .when(F.col("_present"), F.lit("present"))
        .otherwise(F.lit("missing"))
    )
    return joined.select(
        F.col("id").alias("src_id"), "debit_move_id", "credit_move_id", "dst_debit", "dst_credit", "amount", "max_date",
        status.alias("status"),
    )


def new_settlements(candidates: DataFrame, start: int) -> DataFrame:
    """Give candidate settlements ``(src_id, dst_debit, dst_credit, amount, max_date)`` new ids from ``start``."""
    numbered = X.allocate_ids(candidates, start, order_col="src_id", out_col="id")
    return numbered.select(
        "id", F.col("dst_debit").alias("debit_move_id"), F.col("dst_credit").alias("credit_move_id"), "amount", "max_date", "src_id"
    )


def rebuild_settlements(
    settlements: DataFrame, aligned: DataFrame, line_xw: DataFrame, present: DataFrame
) -> DataFrame:
    """Target settlements between aligned control lines and mapped counterpart lines.

    ``aligned`` holds ``(src_line_id, dst_line_id)`` control-line pairs. A
    source settlement touching an aligned source control line is re-created
    with that end on the aligned target line and the other end through the
    line crosswalk; pairs already settled in the target (``present``) and pairs whose
    other end does not map are skipped. Returns ``(src_id, dst_debit,
    dst_credit, amount, max_date, invoice_line)``.
    """
    a = aligned.select(F.col("src_line_id").alias("_a_src"), F.col("dst_line_id").alias("_a_dst"))
    lx = line_xw.select(F.col("src_id").alias("_o_src"), F.col("dst_id").alias("_o_dst"))
    on_debit = (
        settlements.join(a, F.col("debit_move_id") == F.col("_a_src"))
        .join(lx, F.col("credit_move_id") == F.col("_o_src"))
        .select(F.col("id").alias("src_id"), F.col("_a_dst").alias("dst_debit"), F.col("_o_dst").alias("dst_credit"),
                "amount", "max_date", F.col("_a_dst").alias("invoice_line"))
    )
    on_credit = (
        settlements.join(a, F.col("credit_move_id") == F.col("_a_src"))
        .join(lx, F.col("debit_move_id") == F.col("_o_src"))
        .select(F.col("id").alias("src_id"), F.col("_o_dst").alias("dst_debit"), F.col("_a_dst").alias("dst_credit"),
                "amount", "max_date", F.col("_a_dst").alias("invoice_line"))
    )
    # With both ends aligned, the settlement belongs to the invoice with the smaller line id.
    first = F.min(F.struct("invoice_line", "dst_debit", "dst_credit", "amount", "max_date")).alias("first")
    both = on_debit.unionByName(on_credit).groupBy("src_id").agg(first).select(
        "src_id", "first.dst_debit", "first.dst_credit", "first.amount", "first.max_date", "first.invoice_line"
    )
    return both.join(present, ["dst_debit", "dst_credit"], "left_anti").select(
        "src_id", "dst_debit", "dst_credit", "amount", "max_date", "invoice_line"
    )


def close_groups(rebuilt: DataFrame, start: int) -> tuple[DataFrame, DataFrame]:
    """One new settlement group per repaired invoice line.

    ``rebuilt`` holds ``(dst_debit, dst_credit, invoice_line)``. Returns
    ``(groups, line_updates)``: groups ``(group_id, invoice_line)``, and per
    touched line ``(id, full_reconcile_id, amount_residual, reconciled)``
    with residual 0 and reconciled true. A line in several groups takes the
    lowest group id.
    """
    invoices = rebuilt.select(F.col("invoice_line").alias("src_id")).distinct()
    groups = X.allocate_ids(invoices, start, order_col="src_id", out_col="group_id").select(
        "group_id", F.col("src_id").alias("invoice_line")
    )
    with_group = rebuilt.join(groups, "invoice_line")
    members = with_group.select(F.col("dst_debit").alias("id"), "group_id").unionByName(
        with_group.select(F.col("dst_credit").alias("id"), "group_id")
    )
    updates = members.groupBy("id").agg(F.min("group_id").alias("full_reconcile_id")).select(
        "id", "full_reconcile_id", F.lit(0).cast(MONEY).alias("amount_residual"), F.lit(True).alias("reconciled")
    )
    return groups, updates


def propagate_groups(src_lines: DataFrame, dst_lines: DataFrame, line_xw: DataFrame, group_xw: DataFrame) -> DataFrame:
    """``(id, full_reconcile_id, changed)`` per target line from its mapped source line's group.

    A mapped line whose source group maps takes the mapped group; every
    other target line keeps its value.
    """
    src = (
        line_xw.join(src_lines.select(F.col("id").alias("src_id"), F.col("full_reconcile_id").alias("_sg")), "src_id")
        .filter(F.col("_sg").isNotNull())
        .join(group_xw.select(F.col("src_id").alias("_sg"), F.col("dst_id").alias("_tg")), "_sg")
        .groupBy(F.col("dst_id").alias("id"))
        .agg(F.max_by("_tg", "src_id").alias("_tg"))
    )
    joined = dst_lines.select("id", "full_reconcile_id").join(src, "id", "left")
    value = F.coalesce(F.col("_tg"), F.col("full_reconcile_id"))
    return joined.select(
        "id", value.alias("full_reconcile_id"), (~value.eqNullSafe(F.col("full_reconcile_id"))).alias("changed")
    )


class _Pool:
    """Unused source lines of one invoice and account code, in order of their ids and by their amounts."""

    def __init__(self) -> None:
        self.lines, self.used, self.first, self.by_amount = [], [], 0, {}

    def add(self, line: tuple, amounts: tuple) -> None:
        self.by_amount.setdefault(amounts, deque()).append(len(self.lines))
        self.lines.append(line)
        self.used.append(False)

    def take(self, amounts: tuple) -> tuple[str, tuple | None]:
        """The first unused line with these amounts, else the first unused one at all."""
        equal = self.by_amount.get(amounts, ())
        while equal and self.used[equal[0]]:
            equal.popleft()
        while self.first < len(self.lines) and self.used[self.first]:
            self.first += 1
        at = equal[0] if equal else self.first
        if at == len(self.lines):
            return "zeroed", None
        self.used[at] = True
        return "matched" if equal else "copied", self.lines[at]


def _match_in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Match lines that come by move, code, side and id, source lines first. Amounts are in cents."""
    group, pool = None, _Pool()
    for batch in batches:
        found = []
        for move, code, side, line, *amounts in zip(*(c.to_pylist() for c in batch.columns)):
            if (move, code) != group:
                group, pool = (move, code), _Pool()
            if side == "s":
                pool.add((line, *amounts), tuple(amounts[:2]))
                continue
            action, source = ("zeroed", None) if code is None else pool.take(tuple(amounts[:2]))
            if action == "zeroed" and not amounts[0] and not amounts[1]:
                action = "kept"
            taken = source[1:] if action == "copied" else [0, 0, 0] if action == "zeroed" else amounts
            found.append((line, source and source[0], action, *taken))
        columns = list(zip(*found)) or [()] * 6
        types = [pa.int64(), pa.int64(), pa.string(), *[pa.int64()] * 3]
        names = ["dst_line_id", "src_line_id", "action", "debit", "credit", "balance"]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)


def pair_lines(sources: DataFrame, targets: DataFrame) -> DataFrame:
    """Match target lines with source lines of the same ``dst_move`` and ``code``, each used once, in order of the target ids.

    Both sides hold ``(dst_move, code, line_id, debit, credit, balance)``. A target line takes the first unused source line
    with the same debit and credit ('matched'); if there is none, the first unused one, with its amounts
    ('copied'). When all are used it is set to 0 ('zeroed', or 'kept' when it is 0 already), as are lines without a code.

    Each choice depends on those before it, so the lines of one move and code are handled by one task, as a stream that keeps
    only the source lines in memory.
    """
    cents = lambda c: (F.col(c) * 100).cast("long").alias(c)
    side = lambda df, name: df.select("dst_move", "code", F.lit(name).alias("side"), "line_id", *map(cents, ("debit", "credit", "balance")))
    lines = side(sources, "s").unionByName(side(targets, "t")).repartition("dst_move", "code")
    lines = lines.sortWithinPartitions("dst_move", "code", "side", "line_id")
    schema = "dst_line_id long, src_line_id long, action string, debit long, credit long, balance long"
    money = [(F.col(c).cast("decimal(20,0)") / 100).cast(MONEY).alias(c) for c in ("debit", "credit", "balance")]
    return lines.mapInArrow(_match_in_order, schema).select("dst_line_id", "src_line_id", "action", *money)


def match_ledger_lines(
    src_lines: DataFrame,
    dst_lines: DataFrame,
    accounts: DataFrame,
    xw: DataFrame,
    invoices: DataFrame,
    skip_account_ids: DataFrame | None = None,
) -> DataFrame:
    """Match unmapped target lines of mapped ``invoices (move_id)`` to unmapped source lines by account code.

    Lines in ``skip_account_ids`` (``account_id`` of the source side, e.g.
    control accounts) are left out on both sides. The target account's
    code is that of the source account it maps from. Returns one row per
    unmapped target line with the action taken and the resulting amounts.
    """
    line_xw = X.entries(xw, "account.move.line")
    move_xw = X.entries(xw, "account.move").join(invoices.select(F.col("move_id").alias("src_id")), "src_id", "left_semi")
    acct_xw = X.entries(xw, "account.account")
    codes = accounts.select(F.col("id").alias("account_id"), "code")
    dst_codes = acct_xw.join(codes.withColumnRenamed("account_id", "src_id"), "src_id").groupBy(
        F.col("dst_id").alias("account_id")
    ).agg(F.min("code").alias("code"))
    src = src_lines.join(line_xw.select(F.col("src_id").alias("id")), "id", "left_anti")
    dst = dst_lines.join(line_xw.select(F.col("dst_id").alias("id")).distinct(), "id", "left_anti")
    if skip_account_ids is not None:
        src = src.join(skip_account_ids, "account_id", "left_anti")
        skip_dst = acct_xw.join(skip_account_ids.withColumnRenamed("account_id", "src_id"), "src_id").select(
            F.col("dst_id").alias("account_id")
        )
        dst = dst.join(skip_dst, "account_id", "left_anti")
    amounts = ["debit", "credit", "balance"]
    moves = move_xw.select(F.col("src_id").alias("move_id"), F.col("dst_id").alias("dst_move"))
    sources = src.join(moves, "move_id").join(codes, "account_id").select("dst_move", "code", F.col("id").alias("line_id"), *amounts)
    mapped = dst.join(moves.select(F.col("dst_move").alias("move_id")).distinct(), "move_id", "left_semi")
    targets = mapped.join(dst_codes, "account_id", "left").select(F.col("move_id").alias("dst_move"), "code", F.col("id").alias("line_id"), *amounts)
    return pair_lines(sources, targets)

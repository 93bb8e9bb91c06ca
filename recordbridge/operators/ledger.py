"""Ledger repair: residuals, reconciled flags, payment states, control-line alignment.

A control line is a ledger line on a receivable or payable account. The
chart of accounts is a small, fixed dimension, so the set of control
account ids joins through a size-checked broadcast and the ledger itself
is never shuffled for it.

Settlements (``partial_reconcile``) touch two lines each. Both ends are
folded into one ``(line_id, ds, cs)`` aggregate with a union and one
partial/final hash aggregate, so the ledger joins them once, on its key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recordbridge.operators import crosswalk as X
from recordbridge.operators.joins import bounded_broadcast

MONEY = "decimal(18,2)"
CONTROL_TYPES = ("receivable", "payable")
INVOICE_TYPES = ("out_invoice", "in_invoice", "out_refund", "in_refund")
TOLERANCE = 0.01


def control_account_ids(accounts: DataFrame) -> DataFrame:
    """``(account_id)`` of receivable and payable accounts."""
    return accounts.filter(F.col("internal_type").isin(*CONTROL_TYPES)).select(F.col("id").alias("account_id"))


def control_lines(lines: DataFrame, accounts: DataFrame) -> DataFrame:
    """Lines on a control account; the account ids are broadcast after a size check."""
    return lines.join(bounded_broadcast(control_account_ids(accounts)), "account_id", "left_semi")


def settled_amounts(settlements: DataFrame) -> DataFrame:
    """``(line_id, ds, cs)``: settled amount where the line is the debit / credit end.

    Every settlement row counts, so a repeated row counts each time.
    """
    debit_side = settlements.select(
        F.col("debit_move_id").alias("line_id"), F.col("amount").alias("_d"), F.lit(0).cast(MONEY).alias("_c")
    )
    credit_side = settlements.select(
        F.col("credit_move_id").alias("line_id"), F.lit(0).cast(MONEY).alias("_d"), F.col("amount").alias("_c")
    )
    return (
        debit_side.unionByName(credit_side)
        .filter(F.col("line_id").isNotNull())
        .groupBy("line_id")
        .agg(F.sum("_d").cast(MONEY).alias("ds"), F.sum("_c").cast(MONEY).alias("cs"))
    )


def settled_line_ids(settlements: DataFrame) -> DataFrame:
    """``(line_id)`` of every line that is an end of some settlement, once each."""
    ends = settlements.select(F.col("debit_move_id").alias("line_id")).unionByName(
        settlements.select(F.col("credit_move_id").alias("line_id"))
    )
    return ends.filter(F.col("line_id").isNotNull()).distinct()


def recompute_residuals(lines: DataFrame, accounts: DataFrame, settlements: DataFrame) -> DataFrame:
    """``(id, residual, patched, amount_residual)`` for every control line.

    The residual is what is left of the balance after its settlements:
    ``balance - ds`` on a debit balance, ``balance + cs`` on a credit
    balance, 0 on a zero balance. ``patched`` marks residuals that differ
    from the stored one by more than the tolerance.
    """
    ctrl = control_lines(lines, accounts).select("id", "balance", "amount_residual")
    joined = ctrl.join(settled_amounts(settlements).withColumnRenamed("line_id", "id"), "id", "left")
    ds = F.coalesce(F.col("ds"), F.lit(0))
    cs = F.coalesce(F.col("cs"), F.lit(0))
    residual = (
        F.when(F.col("balance") > 0, F.col("balance") - ds)
        .when(F.col("balance") < 0, F.col("balance") + cs)
        .otherwise(F.lit(0))
        .cast(MONEY)
    )
    out = joined.select("id", residual.alias("residual"), "amount_residual")
    return out.withColumn("patched", F.abs(F.col("residual") - F.col("amount_residual")) > F.lit(TOLERANCE))


def residual_patch(recomputed: DataFrame) -> DataFrame:
    """``(id, amount_residual)`` for the patched lines only."""
    return recomputed.filter("patched").select("id", F.col("residual").alias("amount_residual"))


def derive_reconciled_flag(lines: DataFrame, settlements: DataFrame) -> DataFrame:
    """``(id, reconciled)``: true at zero residual when settled, false at non-zero, else as stored."""
    hit = settled_line_ids(settlements).withColumnRenamed("line_id", "id").withColumn("_settled", F.lit(True))
    joined = lines.select("id", "amount_residual", "reconciled").join(hit, "id", "left")
    flag = (
        F.when((F.col("amount_residual") == 0) & F.col("_settled").isNotNull(), F.lit(True))
        .when(F.col("amount_residual") != 0, F.lit(False))
        .otherwise(F.col("reconciled"))
    )
    return joined.select("id", flag.alias("reconciled"))


def control_residual_per_move(lines: DataFrame, accounts: DataFrame) -> DataFrame:
    """``(move_id, residual)``: summed absolute residual of each move's control lines."""
    return (
        control_lines(lines, accounts)
        .groupBy("move_id")
        .agg(F.sum(F.abs(F.col("amount_residual"))).cast(MONEY).alias("residual"))
    )


def derive_payment_state(moves: DataFrame, lines: DataFrame, accounts: DataFrame) -> DataFrame:
    """``(id, residual, payment_state, changed)`` for posted invoices and refunds.

    'paid' at zero residual, 'partial' below the total, else 'not_paid'.
    Moves without a control line are left out (inner join).
    """
    docs = moves.filter((F.col("state") == "posted") & F.col("move_type").isin(*INVOICE_TYPES)).select(
        "id", "amount_total", F.col("payment_state").alias("_stored")
    )
    per_move = control_residual_per_move(lines, accounts).withColumnRenamed("move_id", "id")
    joined = docs.join(per_move, "id")
    state = (
        F.when(F.col("residual") == 0, F.lit("paid"))
        .when(F.col("residual") < F.col("amount_total"), F.lit("partial"))
        .otherwise(F.lit("not_paid"))
    )
    return joined.select(
        "id", "residual", state.alias("payment_state"), (~state.eqNullSafe(F.col("_stored"))).alias("changed")
    )


def find_unmapped_paid_invoices(
    moves: DataFrame, lines: DataFrame, accounts: DataFrame, xw: DataFrame
) -> DataFrame:
    """Control lines of posted, paid invoices whose move maps but whose line does not."""
    paid = moves.filter(
        (F.col("state") == "posted")
        & F.col("move_type").isin("out_invoice", "in_invoice")
        & F.col("payment_state").isin("paid", "in_payment")
    ).select(F.col("id").alias("move_id"))
    move_xw = X.entries(xw, "account.move").select(F.col("src_id").alias("move_id"), F.col("dst_id").alias("move_dst_id"))
    line_xw = X.entries(xw, "account.move.line").select(F.col("src_id").alias("line_id"))
    ctrl = control_lines(lines, accounts).select(F.col("id").alias("line_id"), "move_id")
    return (
        ctrl.join(paid, "move_id", "left_semi")
        .join(move_xw, "move_id")
        .join(line_xw, "line_id", "left_anti")
        .select("line_id", "move_id", "move_dst_id")
    )


def target_control_account_ids(accounts: DataFrame, xw: DataFrame) -> DataFrame:
    """Target account ids whose account.account entry maps from a control account."""
    src = control_account_ids(accounts).withColumnRenamed("account_id", "src_id")
    return X.entries(xw, "account.account").join(src, "src_id").select(F.col("dst_id").alias("account_id"))


def _lowest_per_move(lines: DataFrame) -> DataFrame:
    """The lowest-id line of every move: ``min_by`` in one aggregate, no window sort."""
    return lines.groupBy("move_id").agg(
        F.min("id").alias("id"),
        F.min_by("debit", "id").alias("debit"),
        F.min_by("credit", "id").alias("credit"),
        F.min_by("balance", "id").alias("balance"),
    )


def posted_invoices(moves: DataFrame) -> DataFrame:
    """``(move_id)`` of posted invoices, bills and refunds; payments and other entries are left out."""
    return moves.filter((F.col("state") == "posted") & F.col("move_type").isin(*INVOICE_TYPES)).select(F.col("id").alias("move_id"))


def align_control_lines(
    src_lines: DataFrame, dst_lines: DataFrame, accounts: DataFrame, xw: DataFrame, moves: DataFrame
) -> DataFrame:
    """Pair the lowest-id control line of each mapped posted invoice on both sides.

    ``copied`` marks pairs whose debit or credit differ by more than the
    tolerance; those take the source amounts, the rest keep the target's. Of
    several invoices that map to one target move, the highest id counts.
    """
    src_ctrl = control_lines(src_lines, accounts).join(posted_invoices(moves), "move_id", "left_semi")
    dst_accounts = bounded_broadcast(target_control_account_ids(accounts, xw))
    dst_ctrl = dst_lines.join(dst_accounts, "account_id", "left_semi")
    move_xw = X.entries(xw, "account.move").select(F.col("src_id").alias("move_id"), F.col("dst_id").alias("_dst_move"))
    s = _lowest_per_move(src_ctrl).join(move_xw, "move_id")
    s = s.groupBy("_dst_move").agg(F.max_by(F.struct("id", "debit", "credit", "balance"), "move_id").alias("s")).select("_dst_move", "s.*")
    t = _lowest_per_move(dst_ctrl).select(
        F.col("move_id").alias("_dst_move"),
        F.col("id").alias("dst_line_id"),
        F.col("debit").alias("_td"),
        F.col("credit").alias("_tc"),
        F.col("balance").alias("_tb"),
    )
    pair = s.join(t, "_dst_move")
    copied = (F.abs(F.col("debit") - F.col("_td")) > F.lit(TOLERANCE)) | (
        F.abs(F.col("credit") - F.col("_tc")) > F.lit(TOLERANCE)
    )
    return pair.select(
        "dst_line_id",
        F.col("id").alias("src_line_id"),
        F.when(copied, F.col("debit")).otherwise(F.col("_td")).alias("debit"),
        F.when(copied, F.col("credit")).otherwise(F.col("_tc")).alias("credit"),
        F.when(copied, F.col("balance")).otherwise(F.col("_tb")).alias("balance"),
        copied.alias("copied"),
    )


def open_balances(lines: DataFrame, accounts: DataFrame) -> DataFrame:
    """``(account_id, code, open, lines)`` per control account with a non-zero open sum."""
    ctrl_accounts = accounts.filter(F.col("internal_type").isin(*CONTROL_TYPES)).select(
        F.col("id").alias("account_id"), "code"
    )
    per_account = (
        lines.filter(F.col("parent_state") == "posted")
        .join(bounded_broadcast(ctrl_accounts.select("account_id")), "account_id", "left_semi")
        .groupBy("account_id")
        .agg(
            F.sum("amount_residual").cast(MONEY).alias("open"),
            F.count_if(F.col("amount_residual") != 0).alias("lines"),
        )
        .filter(F.col("open") != 0)
    )
    return per_account.join(bounded_broadcast(ctrl_accounts), "account_id").select("account_id", "code", "open", "lines")


def recompute_line_tax(order_lines: DataFrame, taxes: DataFrame) -> DataFrame:
    """``(id, price_tax, price_total)`` from the subtotal and the summed rate of linked taxes.

    Each line's distinct tax ids are exploded, joined to the (small,
    broadcast) tax table, and summed back per line; lines without known
    taxes come back through a left join with rate 0. Rounding is half-even.
    """
    rates = bounded_broadcast(taxes.select(F.col("id").alias("_tax"), F.col("amount").alias("_rate")))
    members = order_lines.select("id", F.explode(F.array_distinct("tax_ids")).alias("_tax"))
    per_line = members.join(rates, "_tax").groupBy("id").agg(F.sum("_rate").alias("rate"))
    joined = order_lines.select("id", "price_subtotal").join(per_line, "id", "left")
    rate = F.coalesce(F.col("rate"), F.lit(0))
    tax = F.bround(F.col("price_subtotal") * rate / F.lit(100), 2).cast(MONEY)
    return joined.select("id", tax.alias("price_tax"), (F.col("price_subtotal") + tax).cast(MONEY).alias("price_total"))


def rollup_header_totals(orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """``(id, amount_untaxed, amount_tax, amount_total)`` summed from lines; 0 without lines."""
    per_order = order_lines.groupBy(F.col("order_id").alias("id")).agg(
        F.sum("price_subtotal").alias("_u"), F.sum(F.coalesce(F.col("price_tax"), F.lit(0))).alias("_t")
    )
    joined = orders.select("id").join(per_order, "id", "left")
    u = F.coalesce(F.col("_u"), F.lit(0)).cast(MONEY)
    t = F.coalesce(F.col("_t"), F.lit(0)).cast(MONEY)
    return joined.select("id", u.alias("amount_untaxed"), t.alias("amount_tax"), (u + t).cast(MONEY).alias("amount_total"))


def restore_columns(
    src_lines: DataFrame, dst_lines: DataFrame, line_xw: DataFrame, columns: tuple[str, ...] = ("debit", "credit", "balance")
) -> DataFrame:
    """Target lines with ``columns`` copied from their mapped source line (NULL as 0).

    Returns ``(id, *columns, restored)``; ``restored`` tells whether any value changed.
    """
    src = line_xw.join(src_lines.select(F.col("id").alias("src_id"), *columns), "src_id").select(
        F.col("dst_id").alias("id"), F.col("src_id").alias("_sid"), *[F.coalesce(F.col(c), F.lit(0)).cast(MONEY).alias(f"_s_{c}") for c in columns]
    )
    # Several sources may map to one target line; the highest source id decides.
    src = src.groupBy("id").agg(*[F.max_by(f"_s_{c}", "_sid").alias(f"_s_{c}") for c in columns])
    joined = dst_lines.select("id", *columns).join(src, "id", "left")
    hit = F.col(f"_s_{columns[0]}").isNotNull()
    changed = None
    for c in columns:
        diff = ~F.col(c).eqNullSafe(F.col(f"_s_{c}"))
        changed = diff if changed is None else changed | diff
    return joined.select(
        "id",
        *[F.when(hit, F.col(f"_s_{c}")).otherwise(F.col(c)).alias(c) for c in columns],
        (hit & changed).alias("restored"),
    )


def restore_audit_fields(src_lines: DataFrame, dst_lines: DataFrame, line_xw: DataFrame) -> DataFrame:
    """``(id, create_date)``: the mapped source creation time, else the target's, cut to seconds."""
    src = (
        line_xw.join(src_lines.select(F.col("id").alias("src_id"), F.col("create_date").alias("_src_cd")), "src_id")
        .filter(F.col("_src_cd").isNotNull())
        .groupBy(F.col("dst_id").alias("id"))
        .agg(F.max_by("_src_cd", "src_id").alias("_src_cd"))
    )
    joined = dst_lines.select("id", "create_date").join(src, "id", "left")
    value = F.coalesce(F.col("_src_cd"), F.col("create_date"))
    return joined.select("id", F.date_trunc("second", value).cast("timestamp_ntz").alias("create_date"))


def fill_missing_references(
    src_lines: DataFrame, dst_lines: DataFrame, line_xw: DataFrame, ref_xw: DataFrame, column: str = "partner_id"
) -> DataFrame:
    """``(id, column, filled)``: set the remapped source reference only where the target has none."""
    src = line_xw.join(src_lines.select(F.col("id").alias("src_id"), F.col(column).alias("_ref")), "src_id")
    src = X.remap_foreign_key(src, "_ref", ref_xw, on_missing="null")
    src = src.groupBy(F.col("dst_id").alias("id")).agg(F.max_by("_ref", "src_id").alias("_mapped"))
    joined = dst_lines.select("id", column).join(src, "id", "left")
    filled = F.col(column).isNull() & F.col("_mapped").isNotNull()
    return joined.select(
        "id", F.coalesce(F.col(column), F.col("_mapped")).alias(column), filled.alias("filled")
    )

"""Taxes of migrated order lines, derived again from the old version."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordbridge.operators.joins import bounded_broadcast

MONEY = "decimal(18,2)"


def target_rates(taxes: DataFrame, tax_xw: DataFrame) -> DataFrame:
    """``(tax_id, new_tax, rate)``: each mapped tax with its counterpart and rate; of taxes merged into one, the highest id gives the rate."""
    mapped = tax_xw.join(taxes.select(F.col("id").alias("src_id"), F.col("amount").alias("rate")), "src_id")
    rates = mapped.groupBy("dst_id").agg(F.max_by("rate", "src_id").alias("rate"))
    return mapped.drop("rate").join(rates, "dst_id").select(F.col("src_id").alias("tax_id"), F.col("dst_id").alias("new_tax"), "rate")


def repair_line_taxes(lines: DataFrame, target_lines: DataFrame, links: DataFrame, taxes: DataFrame, line_xw: DataFrame, tax_xw: DataFrame) -> DataFrame:
    """``(line_id, order_id, taxes, untaxed, tax, relinked)`` for every target line that has a source line.

    Its taxes become the counterparts of the source line's, each once; the tax is the source's subtotal times their rates, rounded half to
    even. ``relinked`` marks lines whose ``links (line_id, tax_id)`` are others now.
    """
    rates = bounded_broadcast(target_rates(taxes, tax_xw))
    mapped = lines.select(F.col("id").alias("src_id"), "price_subtotal", "tax_ids").join(line_xw, "src_id")
    source = mapped.groupBy(F.col("dst_id").alias("line_id")).agg(F.max_by(F.struct("price_subtotal", "tax_ids"), "src_id").alias("s")).select("line_id", "s.*")
    own = source.join(target_lines.select(F.col("id").alias("line_id"), "order_id"), "line_id")
    of_line = own.select("line_id", F.explode("tax_ids").alias("tax_id")).join(rates, "tax_id").select("line_id", "new_tax", "rate").distinct()
    of_line = of_line.groupBy("line_id").agg(F.sort_array(F.collect_list("new_tax")).alias("taxes"), F.sum("rate").alias("rate"))
    now = links.dropna().groupBy("line_id").agg(F.sort_array(F.collect_set("tax_id")).alias("linked"))
    joined = own.join(of_line, "line_id", "left").join(now, "line_id", "left")
    none = F.array().cast("array<bigint>")
    taxed = F.coalesce("taxes", none)
    tax = F.bround(F.col("price_subtotal") * F.coalesce("rate", F.lit(0)) / 100, 2).cast(MONEY)
    return joined.select("line_id", "order_id", taxed.alias("taxes"), F.col("price_subtotal").alias("untaxed"), tax.alias("tax"), (taxed != F.coalesce("linked", none)).alias("relinked"))


def order_totals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Totals of ``orders (order_id)`` over their repaired lines; 0 without lines."""
    sums = lines.groupBy("order_id").agg(
        F.count("*").alias("lines"), F.count_if("relinked").alias("relinked"), F.sum("untaxed").alias("untaxed"), F.sum("tax").alias("tax")
    )
    money = lambda c: F.coalesce(c, F.lit(0)).cast(MONEY)
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("lines", "relinked")]
    untaxed, tax = money(F.col("untaxed")), money(F.col("tax"))
    return orders.join(sums, "order_id", "left").select(
        "order_id", *counts, untaxed.alias("amount_untaxed"), tax.alias("amount_tax"), (untaxed + tax).cast(MONEY).alias("amount_total")
    )

"""Audit checks: source against target after a migration.

Every check returns a small DataFrame of results, graded 'ok', 'warn',
'fail' or 'info'. Counts and sums are single aggregates (partial on the
map side, so a hot key never lands in one task); comparisons that need
both sides join already-aggregated results, never raw rows of both.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from recordbridge.functions.text import is_unfilled
from recordbridge.operators import crosswalk as X
from recordbridge.operators.joins import bounded_broadcast

MONEY = "decimal(18,2)"
GRADES = ("ok", "warn", "fail")


def count_parity(source: DataFrame, target: DataFrame, xw: DataFrame, model: str) -> DataFrame:
    """One row: source, target and mapped counts of ``model``, graded.

    'info' when nothing is mapped, 'ok' when the target holds at least the
    mapped rows, else 'warn'. The three counts are separate global
    aggregates joined as one-row frames.
    """
    src = source.agg(F.count(F.lit(1)).alias("source_count"))
    dst = target.agg(F.count(F.lit(1)).alias("target_count"))
    mapped = xw.filter(F.col("model") == model).agg(F.count(F.lit(1)).alias("mapped_count"))
    status = (
        F.when(F.col("mapped_count") == 0, F.lit("info"))
        .when(F.col("target_count") >= F.col("mapped_count"), F.lit("ok"))
        .otherwise(F.lit("warn"))
    )
    return src.crossJoin(dst).crossJoin(mapped).select(
        F.lit(model).alias("model"), "source_count", "target_count", "mapped_count", status.alias("status")
    )


def pct_status(source: Column, target: Column, ok_below: float = 0.01, warn_below: float = 1.0) -> tuple[Column, Column]:
    """``(pct, status)`` for a percent difference of target against source.

    Both 0 is 'ok' with pct 0; a zero source against a non-zero target is
    'fail' with pct NULL.
    """
    s, t = source.cast("double"), target.cast("double")
    pct = F.when(s == 0, F.when(t == 0, F.lit(0.0))).otherwise(F.abs(t - s) / F.abs(s) * F.lit(100.0))
    status = (
        F.when((s == 0) & (t == 0), F.lit("ok"))
        .when(s == 0, F.lit("fail"))
        .when(pct < ok_below, F.lit("ok"))
        .when(pct < warn_below, F.lit("warn"))
        .otherwise(F.lit("fail"))
    )
    return pct, status


def totals_parity(
    src_lines: DataFrame, dst_lines: DataFrame, xw: DataFrame, measures: Sequence[str] = ("debit", "credit")
) -> DataFrame:
    """One row per measure: summed source lines of mapped moves against all target lines."""
    moves = X.entries(xw, "account.move").select(F.col("src_id").alias("move_id"))
    src = src_lines.join(moves, "move_id", "left_semi").agg(
        *[F.coalesce(F.sum(m), F.lit(0)).cast(MONEY).alias(f"s_{m}") for m in measures]
    )
    dst = dst_lines.agg(*[F.coalesce(F.sum(m), F.lit(0)).cast(MONEY).alias(f"t_{m}") for m in measures])
    both = src.crossJoin(dst)
    rows = F.explode(
        F.array(
            *[
                F.struct(F.lit(m).alias("measure"), F.col(f"s_{m}").alias("source_sum"), F.col(f"t_{m}").alias("target_sum"))
                for m in measures
            ]
        )
    )
    out = both.select(rows.alias("r")).select("r.*")
    pct, status = pct_status(F.col("source_sum"), F.col("target_sum"))
    return out.select("measure", "source_sum", "target_sum", pct.alias("pct"), status.alias("status"))


def field_diff(
    src_lines: DataFrame,
    dst_lines: DataFrame,
    line_xw: DataFrame,
    fields: Sequence[str],
    ref_fields: dict[str, DataFrame] | None = None,
) -> DataFrame:
    """Checked, mismatched and missing counts per field for mapped source lines.

    Plain ``fields`` compare typed values with NULL equal to NULL.
    ``ref_fields`` maps a reference column to its crosswalk entries; such a
    field is checked only where the source value maps, against the mapping.
    Mapped lines whose target is absent count as missing, not checked.
    One pass: the mapped pairs are joined once and every field is a
    conditional count in the same aggregate.
    """
    ref_fields = ref_fields or {}
    cols = list(fields) + list(ref_fields)
    src = line_xw.select("src_id", "dst_id").join(
        src_lines.select(F.col("id").alias("src_id"), *[F.col(c).alias(f"_s_{c}") for c in cols]), "src_id"
    )
    for c, entries in ref_fields.items():
        src = X.remap_foreign_key(src, f"_s_{c}", entries, on_missing="null", out_col=f"_s_{c}")
    dst = dst_lines.select(F.col("id").alias("dst_id"), *[F.col(c).alias(f"_t_{c}") for c in cols]).withColumn(
        "_present", F.lit(True)
    )
    joined = src.join(dst, "dst_id", "left")
    present = F.col("_present").isNotNull()
    aggs = [F.count_if(~present).alias("_missing")]
    for c in cols:
        checkable = present if c not in ref_fields else present & F.col(f"_s_{c}").isNotNull()
        aggs.append(F.count_if(checkable).alias(f"_c_{c}"))
        aggs.append(F.count_if(checkable & ~F.col(f"_s_{c}").eqNullSafe(F.col(f"_t_{c}"))).alias(f"_m_{c}"))
    totals = joined.agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("field"),
                    F.col(f"_c_{c}").alias("checked"),
                    F.col(f"_m_{c}").alias("mismatched"),
                    F.col("_missing").alias("missing"),
                )
                for c in cols
            ]
        )
    )
    return totals.select(rows.alias("r")).select("r.*")


def orphan_check(messages: DataFrame, owners: dict[str, DataFrame], model_col: str = "model", ref_col: str = "res_id") -> DataFrame:
    """Rows and broken references per model of a polymorphic reference.

    ``owners`` maps a model name to the table its ids live in. The owner
    ids of all models are unioned into one ``(model, id)`` set, so the
    messages join it once on both columns.
    """
    ids = None
    for model, table in owners.items():
        part = table.select(F.lit(model).alias("_om"), F.col("id").alias("_oid")).distinct()
        ids = part if ids is None else ids.unionByName(part)
    ids = ids.withColumn("_ok", F.lit(True))
    cond = (F.col(model_col) == F.col("_om")) & (F.col(ref_col) == F.col("_oid"))
    joined = messages.select(model_col, ref_col).join(ids, cond, "left")
    return joined.groupBy(model_col).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("_ok").isNull()).alias("broken")
    ).withColumnRenamed(model_col, "model")


def distribution_diff(source_values: DataFrame, target_values: DataFrame, column: str) -> DataFrame:
    """Counts per value on both sides (absent as 0), 'ok' when equal else 'warn'.

    Each side is aggregated first; the full outer join then matches one
    row per value, with NULL as a value of its own (null-safe key).
    """
    s = source_values.groupBy(column).agg(F.count(F.lit(1)).alias("source_count"))
    t = target_values.groupBy(column).agg(F.count(F.lit(1)).alias("target_count")).withColumnRenamed(column, "_tv")
    joined = s.join(t, s[column].eqNullSafe(t["_tv"]), "full")
    sc = F.coalesce(F.col("source_count"), F.lit(0))
    tc = F.coalesce(F.col("target_count"), F.lit(0))
    return joined.select(
        F.coalesce(F.col(column), F.col("_tv")).alias(column),
        sc.alias("source_count"),
        tc.alias("target_count"),
        F.when(sc == tc, F.lit("ok")).otherwise(F.lit("warn")).alias("status"),
    )


def placeholder_share(name: str, rows: DataFrame, matches: Column, limit: float) -> DataFrame:
    """One row ``(check, rows, matches, share, status)``: share of rows matching a placeholder."""
    agg = rows.agg(F.count(F.lit(1)).alias("rows"), F.count_if(matches).alias("matches"))
    share = F.coalesce(F.try_divide(F.col("matches").cast("double"), F.col("rows").cast("double")), F.lit(0.0))
    return agg.select(
        F.lit(name).alias("check"),
        "rows",
        "matches",
        share.alias("share"),
        F.when(share <= F.lit(limit), F.lit("ok")).otherwise(F.lit("fail")).alias("status"),
    )


def completeness(df: DataFrame, group: str, columns: Sequence[str]) -> DataFrame:
    """Total and filled values per ``(group, column)``; NULL, blank and '/' are unfilled."""
    per_group = df.groupBy(group).agg(
        F.count(F.lit(1)).alias("_total"), *[F.count_if(~is_unfilled(c)).alias(f"_f_{c}") for c in columns]
    )
    rows = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"_f_{c}").alias("filled")) for c in columns])
    )
    return per_group.select(group, "_total", rows.alias("r")).select(
        group, F.col("r.column").alias("column"), F.col("_total").alias("total"), F.col("r.filled").alias("filled")
    )


def catalog(spark, tables: dict[str, StructType]) -> DataFrame:
    """``(table_name, column_name, data_type)`` rows from table schemas (footer metadata only)."""
    rows = [(t, f.name, f.dataType.simpleString()) for t, schema in tables.items() for f in schema.fields]
    return spark.createDataFrame(rows, "table_name string, column_name string, data_type string")


def schema_diff(source: DataFrame, target: DataFrame) -> DataFrame:
    """Differences between two catalogs: one-sided tables, added, removed and retyped columns."""
    s_tables = source.select("table_name").distinct()
    t_tables = target.select("table_name").distinct()
    only_s = s_tables.join(t_tables, "table_name", "left_anti").select(
        F.lit("table_only_source").alias("kind"), "table_name", F.lit(None).cast("string").alias("column_name")
    )
    only_t = t_tables.join(s_tables, "table_name", "left_anti").select(
        F.lit("table_only_target").alias("kind"), "table_name", F.lit(None).cast("string").alias("column_name")
    )
    shared = s_tables.join(t_tables, "table_name")
    s_cols = source.join(shared, "table_name", "left_semi").withColumnRenamed("data_type", "_st")
    t_cols = target.join(shared, "table_name", "left_semi").withColumnRenamed("data_type", "_tt")
    cols = s_cols.join(t_cols, ["table_name", "column_name"], "full")
    kind = (
        F.when(F.col("_st").isNull(), F.lit("added"))
        .when(F.col("_tt").isNull(), F.lit("removed"))
        .when(F.col("_st") != F.col("_tt"), F.lit("retyped"))
    )
    changed = cols.select(kind.alias("kind"), "table_name", "column_name").filter(F.col("kind").isNotNull())
    return only_s.unionByName(only_t).unionByName(changed)


def compare_sets(left: Column, left_df: DataFrame, right: Column, right_df: DataFrame) -> DataFrame:
    """``(name, found)`` for each distinct trimmed non-blank left value."""
    lv = left_df.select(F.trim(left).alias("name")).filter(F.col("name") != "").distinct()
    rv = right_df.select(F.trim(right).alias("name")).filter(F.col("name").isNotNull()).distinct()
    rv = rv.withColumn("found", F.lit(True))
    return lv.join(rv, "name", "left").select("name", F.coalesce(F.col("found"), F.lit(False)).alias("found"))


def mapping_coverage(refs: DataFrame, column: str, entries: DataFrame) -> DataFrame:
    """Distinct ids and rows of a reference column with and without a crosswalk entry."""
    per_id = (
        refs.filter(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("src_id"))
        .agg(F.count(F.lit(1)).alias("_rows"))
        .join(entries.select("src_id").withColumn("_m", F.lit(True)), "src_id", "left")
    )
    mapped = F.col("_m").isNotNull()
    return per_id.agg(
        F.count_if(mapped).alias("distinct_mapped"),
        F.count_if(~mapped).alias("distinct_unmapped"),
        F.coalesce(F.sum(F.when(mapped, F.col("_rows"))), F.lit(0)).cast("bigint").alias("rows_mapped"),
        F.coalesce(F.sum(F.when(~mapped, F.col("_rows"))), F.lit(0)).cast("bigint").alias("rows_unmapped"),
    )


def value_profile(moves: DataFrame) -> DataFrame:
    """Moves, summed total and residual per ``(move_type, payment_state)``, largest first."""
    return (
        moves.groupBy("move_type", F.coalesce(F.col("payment_state"), F.lit("")).alias("payment_state"))
        .agg(
            F.count(F.lit(1)).alias("moves"),
            F.sum("amount_total").cast(MONEY).alias("total"),
            F.sum("amount_residual").cast(MONEY).alias("residual"),
        )
        .orderBy(F.col("moves").desc(), "move_type", "payment_state")
    )


def link_distribution(order_lines: DataFrame, taxes: DataFrame) -> DataFrame:
    """Lines per linked tax (each line once per tax), plus one row for lines without taxes."""
    per_tax = (
        order_lines.select(F.explode(F.array_distinct("tax_ids")).alias("tax_id"))
        .groupBy("tax_id")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    names = bounded_broadcast(taxes.select(F.col("id").alias("tax_id"), "name"))
    linked = per_tax.join(names, "tax_id", "left").select("tax_id", "name", "lines")
    empty = order_lines.agg(F.count_if(F.size("tax_ids") == 0).alias("lines")).select(
        F.lit(None).cast("bigint").alias("tax_id"), F.lit(None).cast("string").alias("name"), "lines"
    )
    return linked.unionByName(empty)


def stable_sample(rows: DataFrame, group: str, key: str, n: int) -> DataFrame:
    """``n`` rows of each group, or all if there are fewer: those whose ``key`` has the lowest hash.

    The same rows come out however the table is partitioned. Each task drops all but its own ``n`` lowest of a group
    before anything is shuffled.
    """
    order = Window.partitionBy(group).orderBy(F.xxhash64(key), key)
    return rows.withColumn("_place", F.row_number().over(order)).where(F.col("_place") <= n).drop("_place")


def spot_check(
    expected: DataFrame, actual: DataFrame, key: str, columns: Sequence[str], tolerance: float = 0.01
) -> DataFrame:
    """Per key and column: expected and actual values and whether they agree within ``tolerance``.

    Numeric columns agree within the tolerance, exactly where both sides are
    decimals or integers; others by null-safe equality. A key absent from ``actual`` is a mismatch with NULL actual.
    """
    e = expected.select(key, *[F.col(c).alias(f"_e_{c}") for c in columns])
    a = actual.select(key, *[F.col(c).alias(f"_a_{c}") for c in columns]).withColumn("_present", F.lit(True))
    joined = e.join(a, key, "left")
    kinds = {c: {df.schema[c].dataType.typeName() for df in (expected, actual)} for c in columns}
    exact = {"decimal", "long", "integer"}
    most = F.lit(str(tolerance)).cast("decimal(18,6)")
    parts = []
    for c in columns:
        ev, av = F.col(f"_e_{c}"), F.col(f"_a_{c}")
        if kinds[c] <= exact:
            same = (ev.isNull() & av.isNull()) | (F.abs(ev - av) <= most)
        elif kinds[c] <= exact | {"double", "float"}:
            same = (ev.isNull() & av.isNull()) | (F.abs(ev.cast("double") - av.cast("double")) <= F.lit(tolerance))
        else:
            same = ev.eqNullSafe(av)
        parts.append(
            F.struct(
                F.lit(c).alias("column"),
                ev.cast("string").alias("expected"),
                av.cast("string").alias("actual"),
                (F.col("_present").isNotNull() & F.coalesce(same, F.lit(False))).alias("match"),
            )
        )
    return joined.select(key, F.explode(F.array(*parts)).alias("r")).select(key, "r.*")


def scorecard(results: DataFrame, status_col: str = "status") -> DataFrame:
    """One row: ok, warn and fail totals over check results; 'info' is left out."""
    return results.agg(*[F.count_if(F.col(status_col) == g).alias(g) for g in GRADES])


CHECK_COLUMNS = ["check", "subject", "status", "detail"]


def as_checks(results: DataFrame, check: str, subject: Column, status: Column, detail: Column) -> DataFrame:
    """Any check's result rows in the common ``(check, subject, status, detail)`` form."""
    return results.select(
        F.lit(check).alias("check"),
        subject.cast("string").alias("subject"),
        status.alias("status"),
        detail.alias("detail"),
    )


def orphan_status(broken: Column) -> Column:
    """'ok' when no reference is broken, else 'warn'."""
    return F.when(broken == 0, F.lit("ok")).otherwise(F.lit("warn"))


def audit_parity(
    src: DataFrame, dst: DataFrame, xw_entries: DataFrame, user_entries: DataFrame, column: str = "create_uid"
) -> DataFrame:
    """One row: mapped rows whose target ``column`` equals the mapped source value, graded.

    ``info`` when no mapped row has a source value, ``ok`` when all match,
    else ``warn``.
    """
    s = xw_entries.join(src.select(F.col("id").alias("src_id"), F.col(column).alias("_sv")), "src_id")
    s = s.join(user_entries.select(F.col("src_id").alias("_sv"), F.col("dst_id").alias("_mv")), "_sv", "left")
    t = dst.select(F.col("id").alias("dst_id"), F.col(column).alias("_tv"))
    joined = s.join(t, "dst_id")
    agg = joined.agg(
        F.count_if(F.col("_sv").isNotNull()).alias("checked"),
        F.count_if(F.col("_mv").isNotNull() & (F.col("_mv") == F.col("_tv"))).alias("matched"),
    )
    status = (
        F.when(F.col("checked") == 0, F.lit("info"))
        .when(F.col("matched") == F.col("checked"), F.lit("ok"))
        .otherwise(F.lit("warn"))
    )
    return agg.select(F.lit(column).alias("column"), "checked", "matched", status.alias("status"))

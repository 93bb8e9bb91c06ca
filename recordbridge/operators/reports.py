"""Business reports over sales, accounting, stock, HR, CRM and manufacturing tables.

Each report is one filtered scan plus a partial/final hash aggregate;
dimension tables join through a size-checked broadcast. Grand totals come
from ``rollup``/``groupingSets`` or from a window over the already tiny
aggregate, never from a second pass over the data. Percentages round to one
place and are 0 when their denominator is 0.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordbridge.functions.periods import in_period
from recordbridge.operators import crosswalk as X
from recordbridge.operators.joins import bounded_broadcast
from recordbridge.operators.ranking import running_sum

MONEY = "decimal(18,2)"
QTY = "decimal(18,4)"
CONFIRMED_ORDER_STATES = ("sale", "done")
AGING_BUCKETS = ("current", "1_30", "31_60", "61_90", "over_90")


def money_sum(column: str | Column) -> Column:
    """Sum of a money column, 0 over no rows, as ``decimal(18,2)``."""
    c = F.col(column) if isinstance(column, str) else column
    return F.coalesce(F.sum(c), F.lit(0)).cast(MONEY)


def pct(numerator: Column, denominator: Column) -> Column:
    """``round(n / d * 100, 1)`` as a double, 0 when ``d`` is 0 or NULL."""
    ratio = F.try_divide(numerator.cast("double") * F.lit(100.0), denominator.cast("double"))
    return F.coalesce(F.round(ratio, 1), F.lit(0.0))


def with_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """``df`` with the columns of a one-row aggregate attached, by a broadcast join on a constant key."""
    one = F.lit(1).alias("_one")
    return df.select("*", one).join(F.broadcast(one_row.select("*", one)), "_one").drop("_one")


def month_of(column: str | Column) -> Column:
    """First day of the month, for ``date:month`` grouping."""
    c = F.col(column) if isinstance(column, str) else column
    return F.trunc(c, "month")


# ---------------------------------------------------------------- sales


def group_summary(
    df: DataFrame,
    by: list[Column],
    measures: dict[str, Column],
    where: Column | None = None,
    order: list[Column] | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Count and sums by zero or more keys (all keys are used)."""
    if where is not None:
        df = df.filter(where)
    aggs = [F.count(F.lit(1)).alias("count")] + [c.alias(n) for n, c in measures.items()]
    out = df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)
    if order:
        out = out.orderBy(*order)
    if limit:
        out = out.limit(limit)
    return out


def confirmed_orders(orders: DataFrame, period: str | None, as_of: str | dt.date | None) -> DataFrame:
    cond = F.col("state").isin(*CONFIRMED_ORDER_STATES)
    if period is not None:
        cond = cond & in_period(F.col("date_order"), period, as_of)
    return orders.filter(cond)


def revenue_summary(
    orders: DataFrame, period: str, as_of: str | dt.date, by: str = "warehouse_id"
) -> DataFrame:
    """Confirmed orders in the period per ``by`` value: count, revenue, rounded average."""
    return (
        confirmed_orders(orders, period, as_of)
        .groupBy(by)
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("amount_total").alias("_rev"))
        .select(
            by,
            "orders",
            F.col("_rev").cast(MONEY).alias("revenue"),
            F.round(F.col("_rev") / F.col("orders"), 0).cast(MONEY).alias("average"),
        )
    )


def top_products(
    orders: DataFrame,
    lines: DataFrame,
    period: str,
    as_of: str | dt.date,
    sort_by: str = "subtotal",
    n: int = 10,
) -> DataFrame:
    """The ``n`` products with the highest subtotal (or quantity) on confirmed orders."""
    kept = confirmed_orders(orders, period, as_of).select(F.col("id").alias("order_id"))
    per_product = (
        lines.filter(F.col("product_id").isNotNull())
        .join(kept, "order_id", "left_semi")
        .groupBy("product_id")
        .agg(
            F.sum("price_subtotal").cast(MONEY).alias("subtotal"),
            F.sum("product_uom_qty").cast(QTY).alias("quantity"),
        )
    )
    ranking = Window.orderBy(F.col(sort_by).desc(), F.col("product_id").asc())
    top = per_product.orderBy(F.col(sort_by).desc(), F.col("product_id").asc()).limit(n)
    return top.select(
        F.row_number().over(ranking).cast("bigint").alias("rank"), "product_id", "subtotal", "quantity"
    )


def recent_orders(
    orders: DataFrame, period: str, as_of: str | dt.date, state: str | None = None, n: int = 20
) -> DataFrame:
    """The ``n`` newest orders in the period, optionally in one state; ties by higher id."""
    cond = in_period(F.col("date_order"), period, as_of)
    if state is not None:
        cond = cond & (F.col("state") == state)
    order = [F.col("date_order").desc(), F.col("id").desc()]
    top = orders.filter(cond).orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("rank"),
        "id", "name", "date_order", "amount_total",
    )


# ---------------------------------------------------------------- accounting


def receivables_aging(moves: DataFrame, as_of: str | dt.date, move_type: str = "out_invoice") -> DataFrame:
    """Open invoice residuals per overdue bucket; all five buckets present.

    ``move_type`` picks customer invoices (receivables, the default) or
    vendor bills (``in_invoice``, payables). One pass with conditional
    aggregates, then ``stack`` turns the single row into five; no join to a
    bucket list is needed.
    """
    as_of_date = F.lit(dt.date.fromisoformat(str(as_of)))
    days = F.datediff(as_of_date, F.col("invoice_date_due"))
    bucket = (
        F.when(F.col("invoice_date_due").isNull() | (days <= 0), "current")
        .when(days <= 30, "1_30")
        .when(days <= 60, "31_60")
        .when(days <= 90, "61_90")
        .otherwise("over_90")
    )
    open_invoices = moves.filter(
        (F.col("state") == "posted")
        & (F.col("move_type") == move_type)
        & F.col("payment_state").isin("not_paid", "partial")
    ).select(bucket.alias("bucket"), "amount_residual")
    aggs = []
    for i, name in enumerate(AGING_BUCKETS):
        hit = F.col("bucket") == name
        aggs.append(F.count_if(hit).alias(f"n{i}"))
        aggs.append(money_sum(F.when(hit, F.col("amount_residual"))).alias(f"r{i}"))
    stacked = ", ".join(f"'{name}', n{i}, r{i}" for i, name in enumerate(AGING_BUCKETS))
    return open_invoices.agg(*aggs).select(
        F.expr(f"stack({len(AGING_BUCKETS)}, {stacked}) as (bucket, invoices, residual)")
    )


def receivables_detail(moves: DataFrame, as_of: str | dt.date, n: int = 20, move_type: str = "out_invoice") -> DataFrame:
    """The ``n`` open invoices with the largest residual (ties by id), with days overdue."""
    as_of_date = F.lit(dt.date.fromisoformat(str(as_of)))
    return (
        moves.filter(
            (F.col("state") == "posted")
            & (F.col("move_type") == move_type)
            & F.col("payment_state").isin("not_paid", "partial")
        )
        .select(
            "id", "name", "partner_id", "invoice_date_due", "amount_residual",
            F.datediff(as_of_date, F.col("invoice_date_due")).alias("days_overdue"),
        )
        .orderBy(F.col("amount_residual").desc(), F.col("id"))
        .limit(n)
    )


def _posted_lines_with_accounts(
    lines: DataFrame, accounts: DataFrame, period: str, as_of: str | dt.date
) -> DataFrame:
    acc = bounded_broadcast(
        accounts.select(
            F.col("id").alias("account_id"), "code", F.col("name").alias("account_name"), "internal_group"
        )
    )
    posted = lines.filter(
        (F.col("parent_state") == "posted") & in_period(F.col("date"), period, as_of, is_date=True)
    ).select("account_id", "balance")
    return posted.join(acc, "account_id")


def profit_and_loss(
    lines: DataFrame, accounts: DataFrame, period: str, as_of: str | dt.date
) -> DataFrame:
    """Revenue, COGS (632*), income tax (821*), other expenses, profits and margins.

    One scan of the ledger, one broadcast join to the chart of accounts and a
    single conditional aggregate.
    """
    joined = _posted_lines_with_accounts(lines, accounts, period, as_of)
    is_cogs = F.col("code").startswith("632")
    is_tax = F.col("code").startswith("821")
    is_income = F.col("internal_group") == "income"
    is_opex = (F.col("internal_group") == "expense") & ~is_cogs & ~is_tax
    sums = joined.agg(
        F.abs(money_sum(F.when(is_income, F.col("balance")))).alias("revenue"),
        money_sum(F.when(is_cogs, F.col("balance"))).alias("cogs"),
        money_sum(F.when(is_opex, F.col("balance"))).alias("opex"),
        money_sum(F.when(is_tax, F.col("balance"))).alias("tax"),
    )
    gross = (F.col("revenue") - F.col("cogs")).cast(MONEY)
    with_profit = sums.withColumn("gross", gross)
    with_profit = with_profit.withColumn("pretax", (F.col("gross") - F.col("opex")).cast(MONEY))
    with_profit = with_profit.withColumn("net", (F.col("pretax") - F.col("tax")).cast(MONEY))
    return with_profit.select(
        "revenue", "cogs", "opex", "tax", "gross", "pretax", "net",
        pct(F.col("gross"), F.col("revenue")).alias("gross_margin"),
        pct(F.col("net"), F.col("revenue")).alias("net_margin"),
    )


def account_breakdown(
    lines: DataFrame, accounts: DataFrame, period: str, as_of: str | dt.date, where: Column
) -> DataFrame:
    """Posted balance per account meeting ``where`` (a condition on account columns)."""
    joined = _posted_lines_with_accounts(lines, accounts, period, as_of).filter(where)
    per_account = joined.groupBy("account_id", "code", "account_name").agg(
        F.sum("balance").cast(MONEY).alias("amount")
    )
    total = per_account.agg(F.sum("amount").cast(MONEY).alias("total"))
    return with_scalars(per_account, total).select(
        "account_id", "code", F.col("account_name").alias("name"), "amount", "total"
    )


def expense_breakdown(
    lines: DataFrame, accounts: DataFrame, period: str, as_of: str | dt.date
) -> DataFrame:
    """Posted balance per expense or income-tax (821*) account, total on every row.

    The grand total is a window over the per-account aggregate, which has at
    most one row per account, so the single-partition window is tiny.
    """
    where = (F.col("internal_group") == "expense") | F.col("code").startswith("821")
    return account_breakdown(lines, accounts, period, as_of, where)


def open_receivables(moves: DataFrame) -> DataFrame:
    return moves.filter(
        (F.col("state") == "posted")
        & (F.col("move_type") == "out_invoice")
        & F.col("payment_state").isin("not_paid", "partial")
    )


# ---------------------------------------------------------------- stock


def inventory_summary(quants: DataFrame, warehouses: DataFrame, name: str | None = None) -> DataFrame:
    """Quantity and value of positive stock per warehouse, optional name substring filter."""
    wh = warehouses.select(F.col("id").alias("warehouse_id"), F.col("name").alias("warehouse"))
    if name:
        wh = wh.filter(F.lower(F.col("warehouse")).contains(name.lower()))
    wh = bounded_broadcast(wh)
    return (
        quants.filter(F.col("quantity") > 0)
        .join(wh, "warehouse_id")
        .groupBy("warehouse_id", "warehouse")
        .agg(
            F.sum("quantity").cast(QTY).alias("quantity"),
            F.sum("value").cast(MONEY).alias("value"),
            F.count(F.lit(1)).alias("quants"),
        )
    )


def low_stock_alerts(orderpoints: DataFrame, n: int = 20) -> DataFrame:
    """Reorder rules with something to order, largest quantity first (ties by id)."""
    return (
        orderpoints.filter(F.col("qty_to_order") > 0)
        .orderBy(F.col("qty_to_order").desc(), F.col("id"))
        .limit(n)
    )


def stock_valuation(quants: DataFrame) -> DataFrame:
    """Positive stock value per product category, largest first, plus a total row.

    ``rollup`` produces the per-category rows and the grand total in one
    aggregate; the total row has a NULL category and ``is_total`` set.
    """
    agg = (
        quants.filter(F.col("quantity") > 0)
        .rollup("product_categ_id")
        .agg(
            F.sum("quantity").cast(QTY).alias("quantity"),
            F.sum("value").cast(MONEY).alias("value"),
            F.grouping_id().alias("_g"),
        )
    )
    return agg.select(
        "product_categ_id", "quantity", "value", (F.col("_g") == 1).alias("is_total")
    ).orderBy(F.col("is_total"), F.col("value").desc(), F.col("product_categ_id"))


# ---------------------------------------------------------------- HR and CRM


def headcount(employees: DataFrame) -> DataFrame:
    """Active employees by department, by work location and in total (grouping sets)."""
    active = employees.filter(F.col("active"))
    agg = active.groupBy(
        F.col("department_id"), F.col("work_location_id")
    ).agg(F.count(F.lit(1)).alias("employees"))
    # Two small grouping sets over the per-(department, location) counts plus
    # a grand total; each input row lands in exactly one set.
    by_dept = agg.groupBy("department_id").agg(F.sum("employees").alias("employees"))
    by_loc = agg.groupBy("work_location_id").agg(F.sum("employees").alias("employees"))
    total = agg.agg(F.sum("employees").alias("employees"))
    return (
        by_dept.select(F.lit("department").alias("dimension"), F.col("department_id").alias("key"), "employees")
        .unionByName(by_loc.select(F.lit("location").alias("dimension"), F.col("work_location_id").alias("key"), "employees"))
        .unionByName(total.select(F.lit("total").alias("dimension"), F.lit(None).cast("bigint").alias("key"), "employees"))
        .select("dimension", "key", F.coalesce(F.col("employees"), F.lit(0)).cast("bigint").alias("employees"))
    )


def payroll_summary(payslips: DataFrame, period: str, as_of: str | dt.date) -> DataFrame:
    """Net wage and count of done payslips per department, with a total row."""
    done = payslips.filter(
        (F.col("state") == "done") & in_period(F.col("date_from"), period, as_of, is_date=True)
    )
    return done.rollup("department_id").agg(
        F.count(F.lit(1)).alias("payslips"),
        money_sum("net_wage").alias("net_wage"),
        (F.grouping_id() == 1).alias("is_total"),
    )


def leave_summary(leaves: DataFrame, period: str, as_of: str | dt.date) -> DataFrame:
    """Days of validated leave per leave type, with a total row."""
    ok = leaves.filter((F.col("state") == "validate") & in_period(F.col("date_from"), period, as_of))
    return ok.rollup("holiday_status_id").agg(
        F.count(F.lit(1)).alias("leaves"),
        F.coalesce(F.sum("number_of_days"), F.lit(0)).cast(QTY).alias("days"),
        (F.grouping_id() == 1).alias("is_total"),
    )


def crm_pipeline(leads: DataFrame, stages: DataFrame, include_archived: bool = False) -> DataFrame:
    """Active opportunities per stage: count and expected revenue; win rate on every row.

    Win rate is won opportunities over all opportunities (archived ones
    included only when asked), computed once and attached by a window over
    the per-stage aggregate.
    """
    opps = leads.filter(F.col("type") == "opportunity")
    if not include_archived:
        opps = opps.filter(F.col("active"))
    st = bounded_broadcast(stages.select(F.col("id").alias("stage_id"), F.col("name").alias("stage"), "is_won"))
    joined = opps.join(st, "stage_id", "left")
    per_stage = joined.groupBy("stage_id", "stage").agg(
        F.count_if(F.col("active")).alias("opportunities"),
        money_sum(F.when(F.col("active"), F.col("expected_revenue"))).alias("expected_revenue"),
        F.count_if(F.coalesce(F.col("is_won"), F.lit(False))).alias("_won"),
        F.count(F.lit(1)).alias("_all"),
    )
    overall = per_stage.agg(F.sum("_won").alias("_won_all"), F.sum("_all").alias("_all_all"))
    return with_scalars(per_stage, overall).select(
        "stage_id", "stage", "opportunities", "expected_revenue",
        pct(F.col("_won_all"), F.col("_all_all")).alias("win_rate"),
    )


# ---------------------------------------------------------------- manufacturing


def production_analysis(
    productions: DataFrame, period: str, as_of: str | dt.date, by: str | None = "product_id"
) -> DataFrame:
    """Planned and produced quantity by product, state or month of ``date_finished``.

    Ungrouped, one row with completion percent and per-state counts.
    """
    rows = productions.filter(in_period(F.col("date_finished"), period, as_of))
    aggs = [
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("product_qty"), F.lit(0)).cast(QTY).alias("planned"),
        F.coalesce(F.sum("qty_produced"), F.lit(0)).cast(QTY).alias("produced"),
    ]
    if by == "month":
        return rows.groupBy(month_of("date_finished").alias("month")).agg(*aggs)
    if by is not None:
        return rows.groupBy(by).agg(*aggs)
    states = ("draft", "confirmed", "progress", "to_close", "done", "cancel")
    out = rows.agg(*aggs, *[F.count_if(F.col("state") == s).alias(f"state_{s}") for s in states])
    return out.withColumn("completion", pct(F.col("produced"), F.col("planned")))


def material_consumption(
    moves: DataFrame, period: str, as_of: str | dt.date, by: str | None = "product_id", n: int = 50
) -> DataFrame:
    """Done component moves of manufacturing orders: quantity and count per product or order.

    With ``by=None`` it lists the latest ``n`` moves instead.
    """
    rows = moves.filter(
        F.col("raw_material_production_id").isNotNull()
        & (F.col("state") == "done")
        & in_period(F.col("date"), period, as_of)
    )
    if by is None:
        return rows.orderBy(F.col("date").desc(), F.col("id").desc()).limit(n)
    return rows.groupBy(by).agg(
        F.coalesce(F.sum("quantity_done"), F.lit(0)).cast(QTY).alias("quantity"),
        F.count(F.lit(1)).alias("moves"),
    )


def bom_overview(
    boms: DataFrame, lines: DataFrame, products: DataFrame, name: str | None = None, n: int = 10, components: DataFrame | None = None
) -> DataFrame:
    """The ``n`` highest-id BOMs whose product name matches, each with its components.

    ``components (id, name)`` names the component variants; without it ``products`` does.
    Only ``n`` BOM ids survive the first step, so the component join and the
    per-BOM ``collect_list`` handle ``n`` small groups.
    """
    prod = products.select(F.col("id").alias("product_tmpl_id"), F.col("name").alias("product"))
    picked = boms.join(prod, "product_tmpl_id", "left")
    if name:
        picked = picked.filter(F.lower(F.col("product")).contains(name.lower()))
    picked = picked.orderBy(F.col("id").desc()).limit(n)
    comp_names = (products if components is None else components).select(F.col("id").alias("product_id"), F.col("name").alias("component"))
    comps = (
        lines.join(picked.select(F.col("id").alias("bom_id")), "bom_id", "left_semi")
        .join(comp_names, "product_id", "left")
        .groupBy("bom_id")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("id", "product_id", "component", "product_qty", "product_uom_id"))
            ).alias("components")
        )
    )
    return picked.join(comps, picked["id"] == comps["bom_id"], "left").select(
        picked["id"].alias("bom_id"), "product_tmpl_id", "product", picked["product_qty"],
        F.coalesce(F.col("components"), F.array().cast(comps.schema["components"].dataType)).alias("components"),
    )


def production_efficiency(productions: DataFrame, period: str, as_of: str | dt.date) -> DataFrame:
    """Count, planned and produced per state, plus a total row with overall completion.

    Cancelled orders count like any other state.
    """
    rows = productions.filter(in_period(F.col("date_finished"), period, as_of))
    agg = rows.rollup("state").agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("product_qty"), F.lit(0)).cast(QTY).alias("planned"),
        F.coalesce(F.sum("qty_produced"), F.lit(0)).cast(QTY).alias("produced"),
        (F.grouping_id() == 1).alias("is_total"),
    )
    return agg.withColumn("completion", pct(F.col("produced"), F.col("planned")))


def kpi_dashboard(
    orders: DataFrame | None,
    moves: DataFrame | None,
    period: str,
    as_of: str | dt.date,
    quants: DataFrame | None = None,
    employees: DataFrame | None = None,
    leads: DataFrame | None = None,
    orderpoints: DataFrame | None = None,
) -> DataFrame:
    """Headline figures in one row; a KPI whose table is absent is omitted.

    Each KPI is a one-row global aggregate; they are combined by a cross
    join of one-row DataFrames, which never multiplies rows.
    """
    parts: list[DataFrame] = []
    if orders is not None:
        parts.append(
            confirmed_orders(orders, period, as_of).agg(
                money_sum("amount_total").alias("revenue"), F.count(F.lit(1)).alias("orders")
            ).select(
                "revenue", "orders",
                F.coalesce(F.round(F.try_divide(F.col("revenue"), F.col("orders")), 0), F.lit(0)).cast(MONEY).alias("average"),
            )
        )
    if moves is not None:
        parts.append(open_receivables(moves).agg(money_sum("amount_residual").alias("receivables")))
    if quants is not None:
        parts.append(quants.filter(F.col("quantity") > 0).agg(money_sum("value").alias("stock_value")))
    if employees is not None:
        parts.append(employees.filter(F.col("active")).agg(F.count(F.lit(1)).alias("headcount")))
    if leads is not None:
        parts.append(
            leads.filter((F.col("type") == "opportunity") & F.col("active")).agg(
                F.count(F.lit(1)).alias("opportunities")
            )
        )
    if orderpoints is not None:
        parts.append(orderpoints.filter(F.col("qty_to_order") > 0).agg(F.count(F.lit(1)).alias("low_stock")))
    if not parts:
        raise ValueError("kpi_dashboard needs at least one table")
    out = parts[0]
    for p in parts[1:]:
        out = out.crossJoin(p)
    return out


# ---------------------------------------------------------------- breakdowns and statements


def revenue_breakdown(orders: DataFrame, lines: DataFrame, products: DataFrame, period: str, as_of: str | dt.date) -> DataFrame:
    """Revenue, orders and average of confirmed orders per product category, per month and in total.

    Categories sum the lines' subtotals and count each order once per category; months and the total sum the orders'
    totals. Lines are summed per order and product before they meet the categories, so a product that sells in most orders sends few rows.
    """
    confirmed = confirmed_orders(orders, period, as_of).select("id", "date_order", "amount_total")
    sold = lines.select(F.col("order_id").alias("id"), "product_id", "price_subtotal").join(confirmed.select("id"), "id", "left_semi")
    sold = sold.groupBy("id", "product_id").agg(F.sum("price_subtotal").alias("revenue"))
    of_category = products.select(F.col("id").alias("product_id"), "categ_id")
    per_order = sold.join(of_category, "product_id", "left").groupBy("id", "categ_id").agg(F.sum("revenue").alias("revenue"))
    counted = lambda df, *by: df.groupBy(*by).agg(F.count(F.lit(1)).alias("orders"), F.sum("revenue").alias("revenue"))
    months = counted(confirmed.select(month_of("date_order").alias("month"), F.col("amount_total").alias("revenue")), "month")
    total = months.agg(F.coalesce(F.sum("orders"), F.lit(0)).alias("orders"), F.sum("revenue").alias("revenue"))
    levels = [("category", counted(per_order, "categ_id")), ("month", months), ("total", total)]
    out = None
    for level, df in levels:
        key = lambda c, kind: (F.col(c) if c in df.columns else F.lit(None)).cast(kind).alias(c)
        revenue = F.coalesce("revenue", F.lit(0))
        average = F.when(F.col("orders") > 0, F.bround(revenue / F.col("orders"), 0)).otherwise(0)
        part = df.select(
            F.lit(level).alias("level"), key("categ_id", "bigint"), key("month", "date"), F.col("orders").cast("bigint").alias("orders"),
            revenue.cast(MONEY).alias("revenue"), average.cast(MONEY).alias("average"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def profit_and_loss_by_account(lines: DataFrame, accounts: DataFrame, period: str, as_of: str | dt.date) -> DataFrame:
    """Posted balance of every income and expense account in the period, with its section of the profit and loss."""
    code, group = F.col("code"), F.col("internal_group")
    section = (
        F.when(code.startswith("632"), "cogs").when(code.startswith("821"), "tax").when(group == "income", "revenue").when(group == "expense", "opex")
    )
    joined = _posted_lines_with_accounts(lines, accounts, period, as_of).withColumn("section", section).where("section is not null")
    sums = joined.groupBy("account_id", "code", F.col("account_name").alias("name"), "section").agg(money_sum(F.col("balance")).alias("balance"))
    amount = F.when(F.col("section") == "revenue", F.abs("balance")).otherwise(F.col("balance"))
    return sums.withColumn("amount", amount.cast(MONEY))


def customer_statements(lines: DataFrame, accounts: DataFrame) -> DataFrame:
    """Every posted receivable line with what its partner owes after it, by date and id.

    A partner with a large share of all lines is summed in slices by several tasks (``ranking.running_sum``).
    """
    receivable = accounts.where("internal_type = 'receivable'").select(F.col("id").alias("account_id"))
    own = lines.where("parent_state = 'posted'").join(bounded_broadcast(receivable), "account_id", "left_semi")
    own = own.select(F.col("id").alias("line_id"), "partner_id", "date", F.col("balance").alias("amount"))
    summed = running_sum(own, ["partner_id"], ["date", "line_id"], F.col("amount"), "running_balance")
    return summed.withColumn("running_balance", F.col("running_balance").cast("decimal(28,2)"))


def ledger_bridge(lines: DataFrame, target_lines: DataFrame, xw: DataFrame) -> DataFrame:
    """Old and new posted balance of each target account, and what explains the difference.

    ``not_migrated`` is missing because the move was not migrated, ``changed`` comes from other amounts or accounts in migrated moves and
    ``added`` from moves that only the new version has. Lines are summed per move and account before the moves are looked up.
    """
    moves = X.entries(xw, "account.move")
    per_move = lambda df: df.where("parent_state = 'posted'").groupBy("move_id", "account_id").agg(F.sum("balance").alias("balance"))
    known = lambda ids: ids.toDF("move_id").distinct().withColumn("known", F.lit(True))
    old = per_move(lines).join(known(moves.select("src_id")), "move_id", "left")
    old = X.remap_foreign_key(old, "account_id", bounded_broadcast(X.entries(xw, "account.account")))
    new = per_move(target_lines).join(known(moves.select("dst_id")), "move_id", "left")
    sides = old.select("account_id", "balance", "known", F.lit(True).alias("old")).unionByName(new.select("account_id", "balance", "known", F.lit(False).alias("old")))
    total = lambda value: F.coalesce(F.sum(value), F.lit(0)).cast("decimal(28,2)")
    was, is_known, amount = F.col("old"), F.col("known").isNotNull(), F.col("balance")
    return sides.groupBy("account_id").agg(
        total(F.when(was, amount)).alias("old_balance"),
        total(F.when(~was, amount)).alias("new_balance"),
        total(F.when(was & ~is_known, -amount)).alias("not_migrated"),
        total(F.when(is_known, F.when(was, -amount).otherwise(amount))).alias("changed"),
        total(F.when(~was & ~is_known, amount)).alias("added"),
    )

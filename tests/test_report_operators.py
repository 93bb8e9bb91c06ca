"""Stock, HR, CRM and manufacturing reports on small made-up rows, checked against hand-computed results."""

import datetime as dt
from decimal import Decimal

import pytest

from recordbridge.operators import reports as R

AS_OF = "2025-06-15"
IN = dt.datetime(2025, 6, 3, 9, 0)
OUT = dt.datetime(2025, 5, 30, 9, 0)


def rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=lambda t: tuple((v is None, str(v)) for v in t))


def test_stock_reports(spark):
    # Made-up stock for the test: one negative and one zero quant that must not count.
    quants = spark.createDataFrame(
        [(1, 1, 7, Decimal("5.0000"), Decimal("50.00")), (2, 1, 7, Decimal("-2.0000"), Decimal("-20.00")),
         (3, 2, 8, Decimal("3.0000"), Decimal("90.00")), (4, 3, 7, Decimal("0.0000"), Decimal("0.00")),
         (5, 2, 7, Decimal("1.0000"), Decimal("10.00"))],
        "id bigint, warehouse_id bigint, product_categ_id bigint, quantity decimal(18,4), value decimal(18,2)",
    )
    warehouses = spark.createDataFrame([(1, "Main Hanoi"), (2, "Saigon Depot"), (3, "Empty")], "id bigint, name string")
    inv = R.inventory_summary(quants, warehouses)
    assert rows(inv, "warehouse", "quantity", "value", "quants") == [
        ("Main Hanoi", Decimal("5.0000"), Decimal("50.00"), 1), ("Saigon Depot", Decimal("4.0000"), Decimal("100.00"), 2),
    ]
    assert rows(R.inventory_summary(quants, warehouses, "saigon"), "warehouse") == [("Saigon Depot",)]
    val = [(r.product_categ_id, r.value, r.is_total) for r in R.stock_valuation(quants).collect()]
    assert val == [(8, Decimal("90.00"), False), (7, Decimal("60.00"), False), (None, Decimal("150.00"), True)]
    points = spark.createDataFrame([(1, 5.0), (2, 0.0), (3, 9.0), (4, 5.0), (5, -1.0)], "id bigint, qty_to_order double")
    assert [r.id for r in R.low_stock_alerts(points, n=3).collect()] == [3, 1, 4]


def test_hr_reports(spark):
    employees = spark.createDataFrame(
        [(1, 10, 100, True), (2, 10, 101, True), (3, 11, 100, True), (4, 11, None, True), (5, 10, 100, False)],
        "id bigint, department_id bigint, work_location_id bigint, active boolean",
    )
    got = rows(R.headcount(employees), "dimension", "key", "employees")
    assert got == [
        ("department", 10, 2), ("department", 11, 2), ("location", 100, 2), ("location", 101, 1), ("location", None, 1),
        ("total", None, 4),
    ]
    payslips = spark.createDataFrame(
        [(1, 10, "done", dt.date(2025, 6, 1), Decimal("100.00")), (2, 10, "draft", dt.date(2025, 6, 1), Decimal("50.00")),
         (3, 11, "done", dt.date(2025, 6, 10), Decimal("70.00")), (4, 11, "done", dt.date(2025, 5, 31), Decimal("90.00"))],
        "id bigint, department_id bigint, state string, date_from date, net_wage decimal(18,2)",
    )
    pay = rows(R.payroll_summary(payslips, "this_month", AS_OF), "department_id", "payslips", "net_wage", "is_total")
    assert pay == [(10, 1, Decimal("100.00"), False), (11, 1, Decimal("70.00"), False), (None, 2, Decimal("170.00"), True)]
    leaves = spark.createDataFrame(
        [(1, 5, "validate", IN, 2.0), (2, 5, "confirm", IN, 1.0), (3, 6, "validate", IN, 0.5), (4, 6, "validate", OUT, 3.0)],
        "id bigint, holiday_status_id bigint, state string, date_from timestamp_ntz, number_of_days double",
    )
    lv = rows(R.leave_summary(leaves, "this_month", AS_OF), "holiday_status_id", "leaves", "days", "is_total")
    assert lv == [(5, 1, Decimal("2.0000"), False), (6, 1, Decimal("0.5000"), False), (None, 2, Decimal("2.5000"), True)]


def test_crm_pipeline(spark):
    leads = spark.createDataFrame(
        [(1, "opportunity", 1, True, Decimal("100.00")), (2, "opportunity", 2, True, Decimal("50.00")),
         (3, "opportunity", 2, True, None), (4, "lead", 1, True, Decimal("999.00")), (5, "opportunity", 1, False, Decimal("70.00"))],
        "id bigint, type string, stage_id bigint, active boolean, expected_revenue decimal(18,2)",
    )
    stages = spark.createDataFrame([(1, "New", False), (2, "Won", True)], "id bigint, name string, is_won boolean")
    got = rows(R.crm_pipeline(leads, stages), "stage", "opportunities", "expected_revenue", "win_rate")
    # Two of three active opportunities are in a won stage: 66.7%.
    assert got == [("New", 1, Decimal("100.00"), 66.7), ("Won", 2, Decimal("50.00"), 66.7)]


def test_manufacturing_reports(spark):
    productions = spark.createDataFrame(
        [(1, 7, "done", IN, Decimal("10.0000"), Decimal("10.0000")), (2, 7, "progress", IN, Decimal("5.0000"), Decimal("2.0000")),
         (3, 8, "cancel", IN, Decimal("4.0000"), Decimal("0.0000")), (4, 8, "done", OUT, Decimal("9.0000"), Decimal("9.0000"))],
        "id bigint, product_id bigint, state string, date_finished timestamp_ntz, product_qty decimal(18,4), qty_produced decimal(18,4)",
    )
    by_product = rows(R.production_analysis(productions, "this_month", AS_OF), "product_id", "orders", "planned", "produced")
    assert by_product == [(7, 2, Decimal("15.0000"), Decimal("12.0000")), (8, 1, Decimal("4.0000"), Decimal("0.0000"))]
    overall = R.production_analysis(productions, "this_month", AS_OF, by=None).first()
    assert (overall.orders, overall.state_done, overall.state_cancel, overall.completion) == (3, 1, 1, 63.2)
    eff = rows(R.production_efficiency(productions, "this_month", AS_OF), "state", "orders", "is_total", "completion")
    assert eff == [("cancel", 1, False, 0.0), ("done", 1, False, 100.0), ("progress", 1, False, 40.0), (None, 3, True, 63.2)]
    moves = spark.createDataFrame(
        [(1, 11, 1, "done", IN, 2.0), (2, 11, 2, "done", IN, 3.0), (3, 12, None, "done", IN, 5.0), (4, 11, 1, "draft", IN, 7.0)],
        "id bigint, product_id bigint, raw_material_production_id bigint, state string, date timestamp_ntz, quantity_done double",
    )
    used = rows(R.material_consumption(moves, "this_month", AS_OF), "product_id", "quantity", "moves")
    assert used == [(11, Decimal("5.0000"), 2)]
    assert [r.id for r in R.material_consumption(moves, "this_month", AS_OF, by=None).collect()] == [2, 1]


def test_bom_overview(spark):
    products = spark.createDataFrame([(7, "Table"), (8, "Chair"), (20, "Leg"), (21, "Top")], "id bigint, name string")
    boms = spark.createDataFrame([(1, 7, 1.0), (2, 8, 1.0), (3, 7, 2.0)], "id bigint, product_tmpl_id bigint, product_qty double")
    lines = spark.createDataFrame(
        [(10, 1, 20, 4.0, 1), (11, 1, 21, 1.0, 1), (12, 3, 20, 8.0, 1)],
        "id bigint, bom_id bigint, product_id bigint, product_qty double, product_uom_id bigint",
    )
    got = R.bom_overview(boms, lines, products, name="table", n=10).collect()
    assert [(r.bom_id, r.product, [(c.id, c.component) for c in r.components]) for r in sorted(got, key=lambda r: r.bom_id)] == [
        (1, "Table", [(10, "Leg"), (11, "Top")]), (3, "Table", [(12, "Leg")]),
    ]
    assert [r.bom_id for r in R.bom_overview(boms, lines, products, n=1).collect()] == [3]

import pytest
from helpers import assert_same_rows, data_dir

from recordbridge.plans import reports as P

CASES = [
    ("receivables_aging", P.receivables_aging, P.RECEIVABLES_AGING_SQL),
    ("group_summary", P.group_summary, P.GROUP_SUMMARY_SQL),
    ("revenue_summary", P.revenue_summary, P.REVENUE_SUMMARY_SQL),
    ("top_products", P.top_products, P.TOP_PRODUCTS_SQL),
    ("recent_orders", P.recent_orders, P.RECENT_ORDERS_SQL),
    ("profit_and_loss", P.profit_and_loss, P.PROFIT_AND_LOSS_SQL),
    ("expense_breakdown", P.expense_breakdown, P.EXPENSE_BREAKDOWN_SQL),
    ("kpi_dashboard", P.kpi_dashboard, P.KPI_DASHBOARD_SQL),
    ("payables_aging", P.payables_aging, P.PAYABLES_AGING_SQL),
    ("revenue_breakdown", P.revenue_breakdown, P.REVENUE_BREAKDOWN_SQL),
    ("profit_and_loss_by_account", P.profit_and_loss_by_account, P.PROFIT_AND_LOSS_BY_ACCOUNT_SQL),
    ("customer_statements", P.customer_statements, P.CUSTOMER_STATEMENTS_SQL),
    ("ledger_bridge", P.ledger_bridge, P.LEDGER_BRIDGE_SQL),
    ("receivables_detail", P.receivables_detail, P.RECEIVABLES_DETAIL_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, scale, name, job, sql):
    folder = data_dir(scale)
    assert_same_rows(job(spark, folder), folder, sql)


def test_aging_buckets_sum_to_total(spark):
    from pyspark.sql import functions as F

    folder = data_dir("sf0.01")
    aging = P.receivables_aging(spark, folder)
    assert aging.count() == 5
    moves = spark.read.parquet(f"{folder}/account_move.parquet")
    total = (
        moves.filter("state = 'posted' and move_type = 'out_invoice' and payment_state in ('not_paid','partial')")
        .agg(F.sum("amount_residual"), F.count("*"))
        .first()
    )
    summed = aging.agg(F.sum("residual"), F.sum("invoices")).first()
    assert summed[0] == total[0] and summed[1] == total[1]


def test_bridge_explains_the_whole_difference(spark):
    found = P.ledger_bridge(spark, data_dir("sf0.01"))
    assert found.count() > 5 and found.where("new_balance <> old_balance + not_migrated + changed + added").count() == 0

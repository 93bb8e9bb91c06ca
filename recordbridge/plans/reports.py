"""Report jobs over a snapshot folder, each with the SQL that states its result.

Every job takes ``(spark, folder)``; the folder holds one Parquet file per
table. The ``*_SQL`` constants compute the same result in plain SQL over
views named like the tables and serve as executable specifications.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordbridge.operators import reports as R
from recordbridge.sources.snapshot import read_table

AS_OF = "2025-12-31"
PERIOD = "this_year"


def _aging_sql(move_type: str) -> str:
    return f"""
WITH open_inv AS (
  SELECT amount_residual,
         CASE WHEN invoice_date_due IS NULL OR DATE '2025-12-31' - invoice_date_due <= 0 THEN 'current'
              WHEN DATE '2025-12-31' - invoice_date_due <= 30 THEN '1_30'
              WHEN DATE '2025-12-31' - invoice_date_due <= 60 THEN '31_60'
              WHEN DATE '2025-12-31' - invoice_date_due <= 90 THEN '61_90'
              ELSE 'over_90' END AS bucket
  FROM account_move
  WHERE state = 'posted' AND move_type = '{move_type}' AND payment_state IN ('not_paid', 'partial')
), buckets(bucket) AS (VALUES ('current'), ('1_30'), ('31_60'), ('61_90'), ('over_90'))
SELECT b.bucket, CAST(COUNT(o.bucket) AS BIGINT) AS invoices,
       CAST(COALESCE(SUM(o.amount_residual), 0) AS DECIMAL(18,2)) AS residual
FROM buckets b LEFT JOIN open_inv o ON o.bucket = b.bucket
GROUP BY b.bucket
"""


def receivables_aging(spark: SparkSession, folder: str) -> DataFrame:
    return R.receivables_aging(read_table(spark, folder, "account_move"), AS_OF)


RECEIVABLES_AGING_SQL = _aging_sql("out_invoice")


def payables_aging(spark: SparkSession, folder: str) -> DataFrame:
    """Open vendor bill residuals per overdue bucket, as of the report date."""
    return R.receivables_aging(read_table(spark, folder, "account_move"), AS_OF, move_type="in_invoice")


PAYABLES_AGING_SQL = _aging_sql("in_invoice")

RECEIVABLES_DETAIL_ROWS = 20


def receivables_detail(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty open customer invoices with the largest residual, with days overdue."""
    return R.receivables_detail(read_table(spark, folder, "account_move"), AS_OF, RECEIVABLES_DETAIL_ROWS)


RECEIVABLES_DETAIL_SQL = f"""
SELECT id, name, partner_id, invoice_date_due, amount_residual,
       CAST(DATE '2025-12-31' - invoice_date_due AS INTEGER) AS days_overdue
FROM account_move
WHERE state = 'posted' AND move_type = 'out_invoice' AND payment_state IN ('not_paid', 'partial')
ORDER BY amount_residual DESC, id LIMIT {RECEIVABLES_DETAIL_ROWS}
"""


def group_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Confirmed orders per month of ``date_order``: count and summed total."""
    orders = read_table(spark, folder, "sale_order")
    out = R.group_summary(
        orders,
        by=[R.month_of("date_order").alias("month")],
        measures={"amount_total": R.money_sum("amount_total")},
        where=F.col("state").isin(*R.CONFIRMED_ORDER_STATES),
    )
    return out.select("month", F.col("count").alias("orders"), "amount_total")


GROUP_SUMMARY_SQL = """
SELECT CAST(date_trunc('month', date_order) AS DATE) AS month, CAST(COUNT(*) AS BIGINT) AS orders,
       CAST(SUM(amount_total) AS DECIMAL(18,2)) AS amount_total
FROM sale_order WHERE state IN ('sale', 'done') GROUP BY 1
"""


def revenue_summary(spark: SparkSession, folder: str) -> DataFrame:
    return R.revenue_summary(read_table(spark, folder, "sale_order"), PERIOD, AS_OF)


REVENUE_SUMMARY_SQL = """
SELECT warehouse_id, CAST(COUNT(*) AS BIGINT) AS orders,
       CAST(SUM(amount_total) AS DECIMAL(18,2)) AS revenue,
       CAST(ROUND(SUM(amount_total) / COUNT(*), 0) AS DECIMAL(18,2)) AS average
FROM sale_order
WHERE state IN ('sale', 'done') AND date_order >= TIMESTAMP '2025-01-01' AND date_order < TIMESTAMP '2026-01-01'
GROUP BY warehouse_id
"""


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    return R.top_products(
        read_table(spark, folder, "sale_order"), read_table(spark, folder, "sale_order_line"), PERIOD, AS_OF
    )


TOP_PRODUCTS_SQL = """
WITH per AS (
  SELECT l.product_id, CAST(SUM(l.price_subtotal) AS DECIMAL(18,2)) AS subtotal,
         CAST(SUM(l.product_uom_qty) AS DECIMAL(18,4)) AS quantity
  FROM sale_order_line l
  WHERE l.product_id IS NOT NULL AND l.order_id IN (
    SELECT id FROM sale_order WHERE state IN ('sale', 'done')
      AND date_order >= TIMESTAMP '2025-01-01' AND date_order < TIMESTAMP '2026-01-01')
  GROUP BY l.product_id
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY subtotal DESC, product_id) AS BIGINT) AS rank, product_id, subtotal, quantity
FROM per ORDER BY subtotal DESC, product_id LIMIT 10
"""


def recent_orders(spark: SparkSession, folder: str) -> DataFrame:
    return R.recent_orders(read_table(spark, folder, "sale_order"), PERIOD, AS_OF, state="sale")


RECENT_ORDERS_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY date_order DESC, id DESC) AS BIGINT) AS rank, id, name, date_order, amount_total
FROM sale_order
WHERE state = 'sale' AND date_order >= TIMESTAMP '2025-01-01' AND date_order < TIMESTAMP '2026-01-01'
ORDER BY date_order DESC, id DESC LIMIT 20
"""


def profit_and_loss(spark: SparkSession, folder: str) -> DataFrame:
    return R.profit_and_loss(
        read_table(spark, folder, "move_line"), read_table(spark, folder, "account_account"), PERIOD, AS_OF
    )


PROFIT_AND_LOSS_SQL = """
WITH s AS (
  SELECT CAST(ABS(COALESCE(SUM(CASE WHEN a.internal_group = 'income' THEN l.balance END), 0)) AS DECIMAL(18,2)) AS revenue,
         CAST(COALESCE(SUM(CASE WHEN a.code LIKE '632%' THEN l.balance END), 0) AS DECIMAL(18,2)) AS cogs,
         CAST(COALESCE(SUM(CASE WHEN a.internal_group = 'expense' AND a.code NOT LIKE '632%' AND a.code NOT LIKE '821%'
                                THEN l.balance END), 0) AS DECIMAL(18,2)) AS opex,
         CAST(COALESCE(SUM(CASE WHEN a.code LIKE '821%' THEN l.balance END), 0) AS DECIMAL(18,2)) AS tax
  FROM move_line l JOIN account_account a ON a.id = l.account_id
  WHERE l.parent_state = 'posted' AND l.date >= DATE '2025-01-01' AND l.date < DATE '2026-01-01'
), p AS (
  SELECT *, revenue - cogs AS gross, revenue - cogs - opex AS pretax, revenue - cogs - opex - tax AS net FROM s
)
SELECT revenue, cogs, opex, tax, CAST(gross AS DECIMAL(18,2)) AS gross, CAST(pretax AS DECIMAL(18,2)) AS pretax,
       CAST(net AS DECIMAL(18,2)) AS net,
       CASE WHEN revenue = 0 THEN 0.0 ELSE ROUND(CAST(gross AS DOUBLE) * 100.0 / CAST(revenue AS DOUBLE), 1) END AS gross_margin,
       CASE WHEN revenue = 0 THEN 0.0 ELSE ROUND(CAST(net AS DOUBLE) * 100.0 / CAST(revenue AS DOUBLE), 1) END AS net_margin
FROM p
"""


def expense_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    return R.expense_breakdown(
        read_table(spark, folder, "move_line"), read_table(spark, folder, "account_account"), PERIOD, AS_OF
    )


EXPENSE_BREAKDOWN_SQL = """
WITH per AS (
  SELECT a.id AS account_id, a.code, a.name, CAST(SUM(l.balance) AS DECIMAL(18,2)) AS amount
  FROM move_line l JOIN account_account a ON a.id = l.account_id
  WHERE l.parent_state = 'posted' AND l.date >= DATE '2025-01-01' AND l.date < DATE '2026-01-01'
    AND (a.internal_group = 'expense' OR a.code LIKE '821%')
  GROUP BY a.id, a.code, a.name
)
SELECT account_id, code, name, amount, CAST(SUM(amount) OVER () AS DECIMAL(18,2)) AS total FROM per
"""


def kpi_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    return R.kpi_dashboard(
        read_table(spark, folder, "sale_order"), read_table(spark, folder, "account_move"), PERIOD, AS_OF
    )


KPI_DASHBOARD_SQL = """
WITH o AS (
  SELECT CAST(COALESCE(SUM(amount_total), 0) AS DECIMAL(18,2)) AS revenue, CAST(COUNT(*) AS BIGINT) AS orders
  FROM sale_order WHERE state IN ('sale', 'done')
    AND date_order >= TIMESTAMP '2025-01-01' AND date_order < TIMESTAMP '2026-01-01'
), r AS (
  SELECT CAST(COALESCE(SUM(amount_residual), 0) AS DECIMAL(18,2)) AS receivables FROM account_move
  WHERE state = 'posted' AND move_type = 'out_invoice' AND payment_state IN ('not_paid', 'partial')
)
SELECT revenue, orders,
       CAST(CASE WHEN orders = 0 THEN 0 ELSE ROUND(revenue / orders, 0) END AS DECIMAL(18,2)) AS average,
       receivables
FROM o, r
"""


def revenue_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    return R.revenue_breakdown(
        read_table(spark, folder, "sale_order"), read_table(spark, folder, "sale_order_line"), read_table(spark, folder, "product"), PERIOD, AS_OF
    )


REVENUE_BREAKDOWN_SQL = """
WITH o AS (
  SELECT id, CAST(date_trunc('month', date_order) AS DATE) AS month, amount_total FROM sale_order
  WHERE state IN ('sale', 'done') AND date_order >= TIMESTAMP '2025-01-01' AND date_order < TIMESTAMP '2026-01-01'
), levels AS (
  SELECT 'category' AS level, p.categ_id, CAST(NULL AS DATE) AS month, COUNT(DISTINCT o.id) AS orders, SUM(l.price_subtotal) AS revenue
  FROM sale_order_line l JOIN o ON o.id = l.order_id LEFT JOIN product p ON p.id = l.product_id GROUP BY p.categ_id
  UNION ALL SELECT 'month', NULL, month, COUNT(*), SUM(amount_total) FROM o GROUP BY month
  UNION ALL SELECT 'total', NULL, NULL, COUNT(*), COALESCE(SUM(amount_total), 0) FROM o
)
SELECT level, categ_id, month, orders, CAST(revenue AS DECIMAL(18,2)) AS revenue,
       CAST(CASE WHEN orders = 0 THEN 0 ELSE round_even(revenue / orders, 0) END AS DECIMAL(18,2)) AS average
FROM levels
"""


def profit_and_loss_by_account(spark: SparkSession, folder: str) -> DataFrame:
    return R.profit_and_loss_by_account(read_table(spark, folder, "move_line"), read_table(spark, folder, "account_account"), PERIOD, AS_OF)


PROFIT_AND_LOSS_BY_ACCOUNT_SQL = """
WITH a AS (
  SELECT *, CASE WHEN code LIKE '632%' THEN 'cogs' WHEN code LIKE '821%' THEN 'tax' WHEN internal_group = 'income' THEN 'revenue'
                 WHEN internal_group = 'expense' THEN 'opex' END AS section
  FROM account_account
)
SELECT a.id AS account_id, a.code, a.name, a.section, CAST(SUM(l.balance) AS DECIMAL(18,2)) AS balance,
       CAST(CASE WHEN a.section = 'revenue' THEN ABS(SUM(l.balance)) ELSE SUM(l.balance) END AS DECIMAL(18,2)) AS amount
FROM move_line l JOIN a ON a.id = l.account_id
WHERE a.section IS NOT NULL AND l.parent_state = 'posted' AND l.date >= DATE '2025-01-01' AND l.date < DATE '2026-01-01'
GROUP BY a.id, a.code, a.name, a.section
"""


def customer_statements(spark: SparkSession, folder: str) -> DataFrame:
    return R.customer_statements(read_table(spark, folder, "move_line"), read_table(spark, folder, "account_account"))


CUSTOMER_STATEMENTS_SQL = """
SELECT l.id AS line_id, l.partner_id, l.date, l.balance AS amount,
       CAST(SUM(l.balance) OVER (PARTITION BY l.partner_id ORDER BY l.date NULLS FIRST, l.id) AS DECIMAL(28,2)) AS running_balance
FROM move_line l JOIN account_account a ON a.id = l.account_id
WHERE a.internal_type = 'receivable' AND l.parent_state = 'posted'
"""


def ledger_bridge(spark: SparkSession, folder: str) -> DataFrame:
    return R.ledger_bridge(read_table(spark, folder, "move_line"), read_table(spark, folder, "target_move_line"), read_table(spark, folder, "id_map"))


LEDGER_BRIDGE_SQL = """
WITH ax AS (SELECT src_id, MAX(dst_id) AS dst_id FROM id_map WHERE model = 'account.account' GROUP BY src_id),
mx AS (SELECT src_id, MAX(dst_id) AS dst_id FROM id_map WHERE model = 'account.move' GROUP BY src_id),
lines AS (
  SELECT ax.dst_id AS account_id, l.balance, TRUE AS old, l.move_id IN (SELECT src_id FROM mx) AS known
  FROM move_line l LEFT JOIN ax ON ax.src_id = l.account_id WHERE l.parent_state = 'posted'
  UNION ALL SELECT account_id, balance, FALSE, move_id IN (SELECT dst_id FROM mx) FROM target_move_line WHERE parent_state = 'posted'
)
SELECT account_id, CAST(COALESCE(SUM(balance) FILTER (WHERE old), 0) AS DECIMAL(28,2)) AS old_balance,
       CAST(COALESCE(SUM(balance) FILTER (WHERE NOT old), 0) AS DECIMAL(28,2)) AS new_balance,
       CAST(COALESCE(-SUM(balance) FILTER (WHERE old AND NOT known), 0) AS DECIMAL(28,2)) AS not_migrated,
       CAST(COALESCE(SUM(CASE WHEN old THEN -balance ELSE balance END) FILTER (WHERE known), 0) AS DECIMAL(28,2)) AS changed,
       CAST(COALESCE(SUM(balance) FILTER (WHERE NOT old AND NOT known), 0) AS DECIMAL(28,2)) AS added
FROM lines GROUP BY account_id
"""

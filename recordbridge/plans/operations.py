"""Stock, staff, sales-lead and manufacturing reports, and the migration of their records.

These models share one wide table, ``further_record``: ``kind`` names the model, and a row fills the
columns of its kind. The crosswalk of these models is ``id_map_later``, next to ``id_map``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordbridge.operators import crosswalk as X
from recordbridge.operators import migrate_more as M
from recordbridge.operators import reports as R
from recordbridge.operators.records import get_or_create as get_or_create_rows
from recordbridge.plans.migration import persist
from recordbridge.session import run_dir
from recordbridge.sources.snapshot import read_table

#: Reporting date and period of the registered reports.
AS_OF = "2025-12-31"
PERIOD = "this_year"


def records(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    """All records of one kind; the filter and the columns used later reach the Parquet scan."""
    return read_table(spark, folder, "further_record").where(F.col("kind") == kind).drop("kind")


def crosswalk(spark: SparkSession, folder: str) -> DataFrame:
    """The crosswalk of all models."""
    return read_table(spark, folder, "id_map").unionByName(read_table(spark, folder, "id_map_later"))


# ---------------------------------------------------------------- reports


def inventory_summary(spark: SparkSession, folder: str, name: str | None = None) -> DataFrame:
    """Positive stock per warehouse, optionally of warehouses whose name holds ``name``."""
    return R.inventory_summary(records(spark, folder, "stock_quant"), records(spark, folder, "stock_warehouse"), name)


INVENTORY_SUMMARY_SQL = """
SELECT w.id AS warehouse_id, w.name AS warehouse, CAST(SUM(q.quantity) AS DECIMAL(18,4)) AS quantity,
       CAST(SUM(q.value) AS DECIMAL(18,2)) AS value, COUNT(*) AS quants
FROM further_record q JOIN further_record w ON w.kind = 'stock_warehouse' AND w.id = q.warehouse_id
WHERE q.kind = 'stock_quant' AND q.quantity > 0 GROUP BY ALL
"""


def low_stock_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty reorder rules with the most to order."""
    rules = records(spark, folder, "stock_warehouse_orderpoint")
    columns = ["id", "product_id", "warehouse_id", "product_min_qty", "product_max_qty", "qty_on_hand", "qty_to_order"]
    return R.low_stock_alerts(rules.select(*columns))


def stock_valuation(spark: SparkSession, folder: str) -> DataFrame:
    """Value of positive stock per product category, with a total."""
    variants = records(spark, folder, "product_product").select(F.col("id").alias("product_id"), "product_tmpl_id")
    templates = read_table(spark, folder, "product").select(F.col("id").alias("product_tmpl_id"), F.col("categ_id").alias("product_categ_id"))
    quants = records(spark, folder, "stock_quant").select("product_id", "quantity", "value")
    return R.stock_valuation(quants.join(variants, "product_id", "left").join(templates, "product_tmpl_id", "left"))


def headcount(spark: SparkSession, folder: str) -> DataFrame:
    """Active employees by department, by location and in total."""
    return R.headcount(records(spark, folder, "hr_employee"))


def payroll_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Net wages of the year's done payslips per department and in total."""
    return R.payroll_summary(records(spark, folder, "hr_payslip").withColumn("date_from", F.to_date("date_from")), PERIOD, AS_OF)


PAYROLL_SUMMARY_SQL = f"""
SELECT department_id, COUNT(*) AS payslips, CAST(COALESCE(SUM(net_wage), 0) AS DECIMAL(18,2)) AS net_wage, GROUPING(department_id) = 1 AS is_total
FROM further_record
WHERE kind = 'hr_payslip' AND state = 'done' AND date_from >= date_trunc('year', DATE '{AS_OF}') AND date_from <= DATE '{AS_OF}'
GROUP BY ROLLUP (department_id)
"""


def leave_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Days of the year's validated leave per leave type and in total."""
    return R.leave_summary(records(spark, folder, "hr_leave"), PERIOD, AS_OF)


def crm_opportunities(spark: SparkSession, folder: str) -> DataFrame:
    """Active opportunities and their expected revenue per stage, with the win rate."""
    leads = records(spark, folder, "crm_lead").select("id", "type", "active", "stage_id", "expected_revenue")
    return R.crm_pipeline(leads, records(spark, folder, "crm_stage"))


def production_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Planned and produced quantity of the year's manufacturing orders per product."""
    return R.production_analysis(records(spark, folder, "mrp_production"), PERIOD, AS_OF)


def material_consumption(spark: SparkSession, folder: str) -> DataFrame:
    """Components that the year's manufacturing orders took, per product."""
    return R.material_consumption(records(spark, folder, "stock_move"), PERIOD, AS_OF)


def bom_overview(spark: SparkSession, folder: str, name: str | None = None) -> DataFrame:
    """The ten latest bills of materials, optionally of products whose name holds ``name``, with components."""
    templates = read_table(spark, folder, "product").select(F.col("id").alias("product_tmpl_id"), "name")
    variants = records(spark, folder, "product_product").select("id", "product_tmpl_id").join(templates, "product_tmpl_id", "left")
    boms, lines = records(spark, folder, "mrp_bom"), records(spark, folder, "mrp_bom_line")
    return R.bom_overview(boms, lines, templates.withColumnRenamed("product_tmpl_id", "id"), name, components=variants.select("id", "name"))


def production_efficiency(spark: SparkSession, folder: str) -> DataFrame:
    """Number, planned and produced quantity of the year's manufacturing orders per state, with completion."""
    return R.production_efficiency(records(spark, folder, "mrp_production"), PERIOD, AS_OF)


# ---------------------------------------------------------------- migration


def migrate_attachments(spark: SparkSession, folder: str) -> DataFrame:
    """Outcome of each binary attachment; created rows and crosswalk entries are written to the run folder."""
    columns = ["id", "name", "type", "datas", "mimetype", "res_model", "res_id"]
    path = run_dir(spark, "migrate_attachments")
    moved = M.migrate_attachments(records(spark, folder, "ir_attachment").select(*columns), crosswalk(spark, folder))
    rows = persist(moved.rows, f"{path}/rows")
    made = rows.where("outcome = 'created'")
    persist(made.select(F.lit("ir.attachment").alias("model"), "src_id", "dst_id"), f"{path}/crosswalk")
    return rows.drop("datas")


def migrate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Outcome of each stock document; its lines are written to the run folder."""
    path = run_dir(spark, "migrate_documents")
    heads = records(spark, folder, "stock_picking").select(
        "id", "name", "state", "picking_type_id", "partner_id", "location_id", "location_dest_id", "scheduled_date", "date_done", "origin"
    )
    lines = records(spark, folder, "stock_move").where("picking_id is not null").select(
        "id", "picking_id", "product_id", "product_uom_qty", "quantity_done", "location_id", "location_dest_id", "state", "date"
    )
    documents, moves = M.migrate_documents(heads, lines, crosswalk(spark, folder))
    persist(moves.rows, f"{path}/lines")
    return persist(documents.rows, f"{path}/documents")


def migrate_change_history(spark: SparkSession, folder: str) -> DataFrame:
    """Tracked values whose message and field both map, with new ids."""
    values = records(spark, folder, "mail_tracking_value").select(
        "id", "mail_message_id", "field_id", "old_value_char", "new_value_char", "old_value_integer", "new_value_integer", "create_uid"
    )
    xw = crosswalk(spark, folder)
    return M.migrate_change_history(values, X.entries(xw, "mail.message"), X.entries(xw, "ir.model.fields"), 1)


#: Groups that moved to another module between the versions.
RENAMED_GROUPS = {
    "sale.group_delivery_invoice_address": "account.group_delivery_invoice_address",
    "product.group_discount_per_so_line": "sale.group_discount_per_so_line",
}
#: Groups without a counterpart in the new version.
REMOVED_GROUPS = (
    "account.group_show_line_subtotals_tax_included",
    "base.group_private_addresses",
    "hr_attendance.group_hr_attendance",
    "hr_attendance.group_hr_attendance_kiosk",
    "hr_attendance.group_hr_attendance_use_pin",
    "hr_contract.group_hr_contract_manager",
    "product.group_stock_packaging",
    "website.group_website_publisher",
)


def migrate_memberships(spark: SparkSession, folder: str) -> DataFrame:
    """Which group memberships are added in the target, and why others are not."""
    members = lambda kind: records(spark, folder, kind).select(F.col("user_id").alias("uid"), F.col("group_id").alias("gid"))
    users = lambda kind: records(spark, folder, kind).select("id", F.lower(F.trim("login")).alias("login"), "active")
    groups = lambda kind: records(spark, folder, kind).select("id", F.col("external_id").alias("xml_id"))
    return M.migrate_memberships(
        members("res_groups_users"), users("res_users"), groups("res_groups"),
        users("target_res_users"), groups("target_res_groups"), members("target_res_groups_users"), RENAMED_GROUPS, REMOVED_GROUPS,
    )


def get_or_create(spark: SparkSession, folder: str) -> DataFrame:
    """The target bank of every bank name, whatever its case and outer spaces; missing banks are created once per name and written."""
    name = F.lower(F.trim("name"))
    banks = lambda kind: records(spark, folder, kind).where("trim(name) <> ''").select("id", name.alias("name"), "bic")
    there = banks("target_res_bank")
    top = records(spark, folder, "target_res_bank").agg(F.max("id")).first()[0] or 0
    mapping, created = get_or_create_rows(banks("res_bank"), there, ["name"], ["bic"], "id", top + 1)
    path = run_dir(spark, "get_or_create")
    created = persist(created, f"{path}/banks")
    found = mapping.join(created.select(F.col("id").alias("dst_id"), "bic"), "dst_id", "left")
    return persist(found.select("name", "dst_id", "created", "bic"), f"{path}/mapping")


GET_OR_CREATE_SQL = """
WITH b AS (SELECT kind, id, lower(trim(name)) AS name, bic FROM further_record WHERE kind IN ('res_bank', 'target_res_bank') AND trim(name) <> ''),
t AS (SELECT name, MAX(id) AS dst_id FROM b WHERE kind = 'target_res_bank' GROUP BY name),
s AS (SELECT name, MIN(id) AS first FROM b WHERE kind = 'res_bank' GROUP BY name)
SELECT s.name, t.dst_id, FALSE AS created, CAST(NULL AS VARCHAR) AS bic FROM s JOIN t USING (name)
UNION ALL
SELECT s.name, (SELECT COALESCE(MAX(id), 0) FROM further_record WHERE kind = 'target_res_bank') + ROW_NUMBER() OVER (ORDER BY s.first), TRUE,
       (SELECT MAX(b.bic) FROM b WHERE b.kind = 'res_bank' AND b.id = s.first)
FROM s WHERE s.name NOT IN (SELECT name FROM t)
"""


def restore_workflow_state(spark: SparkSession, folder: str) -> DataFrame:
    """States and completion dates for migrated stock documents; those of their lines are written to the run folder."""
    path, xw = run_dir(spark, "restore_workflow_state"), crosswalk(spark, folder)
    kind = lambda name: records(spark, folder, name)
    documents, moves = M.restore_workflow_state(
        kind("stock_picking"), kind("target_stock_picking"), X.entries(xw, "stock.picking"),
        kind("stock_move"), kind("target_stock_move"), X.entries(xw, "stock.move"),
    )
    persist(moves, f"{path}/lines")
    return persist(documents, f"{path}/documents")

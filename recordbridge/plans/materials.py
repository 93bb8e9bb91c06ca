"""Materials that open manufacturing orders still need, with the stock on hand."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordbridge.operators.materials import required_materials
from recordbridge.plans.operations import records
from recordbridge.sources.snapshot import read_table

#: States of manufacturing orders that still take material.
OPEN_STATES = ("confirmed", "progress", "to_close")
#: The unit of weight that is converted, and how many of the smaller unit it holds: kilograms to grams.
KILOGRAM, GRAMS = 12, 1000


def _factor(unit: str) -> Column:
    return F.when(F.col(unit) == KILOGRAM, GRAMS).otherwise(1)


def material_requirements(spark: SparkSession, folder: str) -> DataFrame:
    """``(product_id, required, on_hand)`` per raw material of the open manufacturing orders; weights are in grams."""
    lines = records(spark, folder, "mrp_bom_line").where("product_id is not null and product_qty > 0").select(
        F.col("bom_id").alias("bill_id"), "product_id", (F.col("product_qty").cast("double") * _factor("product_uom_id")).alias("amount")
    )
    bills = records(spark, folder, "mrp_bom").where("active and product_qty > 0").select(
        F.col("id").alias("bill_id"), "product_tmpl_id", (F.col("product_qty").cast("double") * _factor("product_uom_id")).alias("output")
    ).join(lines.select("bill_id"), "bill_id", "left_semi")
    recipes = lines.join(bills, "bill_id").select("bill_id", "product_id", (F.col("amount") / F.col("output")).alias("per_unit"))

    units = read_table(spark, folder, "product").select(F.col("id").alias("product_tmpl_id"), "uom_id")
    latest = bills.groupBy("product_tmpl_id").agg(F.max("bill_id").alias("own_bill"))
    variants = records(spark, folder, "product_product").select(F.col("id").alias("product_id"), "product_tmpl_id")
    variants = variants.join(units, "product_tmpl_id", "left").join(latest, "product_tmpl_id", "left").select("product_id", "own_bill", _factor("uom_id").alias("factor"))

    open_orders = records(spark, folder, "mrp_production").where(F.col("state").isin(*OPEN_STATES)).select(
        "product_id", "bom_id", (F.col("product_qty") - F.coalesce("qty_produced", F.lit(0))).cast("double").alias("left")
    ).where("left > 0")
    known = bills.select(F.col("bill_id").alias("bom_id"), F.col("bill_id").alias("named_bill"))
    orders = open_orders.join(known, "bom_id", "left").join(variants, "product_id", "left").select(
        F.coalesce("named_bill", "own_bill").alias("bill_id"), (F.col("left") * F.coalesce("factor", F.lit(1))).alias("quantity")
    )
    needed = required_materials(orders, variants.where("own_bill is not null").select("product_id", F.col("own_bill").alias("bill_id")), recipes)

    stock = records(spark, folder, "stock_quant").where("warehouse_id is not null").groupBy("product_id").agg(F.sum("quantity").alias("stock"))
    on_hand = F.coalesce(F.col("stock") * F.coalesce("factor", F.lit(1)), F.lit(0)).cast("decimal(38,4)")
    return needed.join(stock, "product_id", "left").join(variants, "product_id", "left").select("product_id", "required", on_hand.alias("on_hand"))


MATERIAL_REQUIREMENTS_SQL = """
WITH RECURSIVE lines AS (
  SELECT bom_id, product_id, product_qty::DOUBLE * CASE WHEN product_uom_id = 12 THEN 1000 ELSE 1 END AS amount
  FROM further_record WHERE kind = 'mrp_bom_line' AND product_id IS NOT NULL AND product_qty > 0
), bills AS (
  SELECT id, product_tmpl_id, product_qty::DOUBLE * CASE WHEN product_uom_id = 12 THEN 1000 ELSE 1 END AS output
  FROM further_record WHERE kind = 'mrp_bom' AND active AND product_qty > 0 AND id IN (SELECT bom_id FROM lines)
), variants AS (
  SELECT v.id, MAX(b.id) AS bill, MAX(CASE WHEN p.uom_id = 12 THEN 1000 ELSE 1 END) AS factor
  FROM further_record v LEFT JOIN product p ON p.id = v.product_tmpl_id LEFT JOIN bills b ON b.product_tmpl_id = v.product_tmpl_id
  WHERE v.kind = 'product_product' GROUP BY v.id
), recipes AS (SELECT b.id AS bill, l.product_id, l.amount / b.output AS per_unit FROM bills b JOIN lines l ON l.bom_id = b.id
), parts AS (SELECT v.id AS src, r.product_id AS dst, r.per_unit FROM variants v JOIN recipes r USING (bill)
), reach AS (SELECT src, dst FROM parts UNION SELECT r.src, p.dst FROM reach r JOIN parts p ON p.src = r.dst
), made AS (SELECT * FROM parts WHERE src NOT IN (SELECT src FROM reach WHERE src = dst)
), orders AS (
  SELECT COALESCE(b.id, v.bill) AS bill, (o.product_qty - COALESCE(o.qty_produced, 0))::DOUBLE * COALESCE(v.factor, 1) AS quantity
  FROM further_record o LEFT JOIN bills b ON b.id = o.bom_id LEFT JOIN variants v ON v.id = o.product_id
  WHERE o.kind = 'mrp_production' AND o.state IN ('confirmed', 'progress', 'to_close') AND o.product_qty > COALESCE(o.qty_produced, 0)
), needs AS (
  SELECT r.product_id, o.quantity * r.per_unit AS quantity FROM orders o JOIN recipes r USING (bill)
  UNION ALL SELECT m.dst, n.quantity * m.per_unit FROM needs n JOIN made m ON m.src = n.product_id
), stock AS (SELECT product_id, SUM(quantity) AS quantity FROM further_record WHERE kind = 'stock_quant' AND warehouse_id IS NOT NULL GROUP BY product_id)
SELECT n.product_id, SUM(n.quantity) AS required, CAST(COALESCE(MAX(s.quantity * COALESCE(v.factor, 1)), 0) AS DECIMAL(38,4)) AS on_hand
FROM needs n LEFT JOIN stock s USING (product_id) LEFT JOIN variants v ON v.id = n.product_id
WHERE n.product_id NOT IN (SELECT src FROM made) GROUP BY n.product_id
"""

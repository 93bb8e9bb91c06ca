"""Raw materials behind manufacturing orders, through bills of materials of any depth.

Needs go down the bills level by level: a round combines the needs for each product and replaces those that can be made by
their components. A product that contains itself could never be finished, so it counts as a material; ``on_circles`` finds these first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordbridge.session import shared_dir


def _within(edges: DataFrame) -> DataFrame:
    """Drop edges until each starts where another one ends and ends where another one starts."""
    edges, size = edges.checkpoint(), -1
    while size != (size := edges.count()) and size:
        ends, starts = edges.select(F.col("dst").alias("src")).distinct(), edges.select(F.col("src").alias("dst")).distinct()
        edges = edges.join(ends, "src", "left_semi").join(starts, "dst", "left_semi").select("src", "dst").checkpoint()
    return edges


def on_circles(edges: DataFrame) -> DataFrame:
    """The distinct ``id`` of every node from which the directed ``edges (src, dst)`` lead back to it.

    Works on edges only, never on pairs of nodes that reach each other. Each node takes the highest id that leads to it as its colour; a circle has
    one colour. The nodes from which their colour's own node can be reached are on a circle with it. They are taken out
    and the rest is searched again. Every step is checkpointed.
    """
    shared_dir(edges.sparkSession)
    edges = edges.select("src", "dst").where("src is not null and dst is not null").distinct()
    found = edges.where("src = dst").select(F.col("src").alias("id"))
    rest = _within(edges.where("src <> dst"))
    while not rest.isEmpty():
        colours, changes = rest.select(F.col("src").alias("id"), F.col("src").alias("colour")).distinct(), 1
        while changes:
            offers = rest.join(colours.withColumnRenamed("id", "src"), "src").groupBy(F.col("dst").alias("id")).agg(F.max("colour").alias("offer"))
            colours = colours.join(offers, "id").select("id", F.greatest("colour", "offer").alias("colour"), (F.col("offer") > F.col("colour")).alias("new")).checkpoint()
            changes = colours.where("new").count()
            colours = colours.drop("new")
        same = rest.join(colours.withColumnRenamed("id", "src"), "src").join(colours.withColumnRenamed("id", "dst"), ["dst", "colour"]).checkpoint()
        back, size = same.where("dst = colour").select(F.col("src").alias("id")).distinct().checkpoint(), -1
        while size != (size := back.count()):
            back = back.union(same.join(back.withColumnRenamed("id", "dst"), "dst").select("src")).distinct().checkpoint()
        found = found.union(back)
        gone = back.union(colours.where("id = colour").select("id")).distinct()
        left = same.join(gone.withColumnRenamed("id", "src"), "src", "left_anti").join(gone.withColumnRenamed("id", "dst"), "dst", "left_anti")
        rest = _within(left.select("src", "dst"))
    return found.distinct()


def required_materials(orders: DataFrame, own_bills: DataFrame, recipes: DataFrame) -> DataFrame:
    """``(product_id, required)``: what ``orders (bill_id, quantity)`` take of each material.

    ``recipes (bill_id, product_id, per_unit)`` has the components of one unit of a bill's product, ``own_bills (product_id, bill_id)``
    the bill by which a component is made, if any. A component without one is a material, as is one that contains itself. Orders
    without a known bill take nothing. Repeated rows add up.
    """
    shared_dir(orders.sparkSession)
    parts = own_bills.withColumnRenamed("product_id", "src").join(recipes.withColumnRenamed("product_id", "dst"), "bill_id").select("src", "dst", "per_unit").checkpoint()
    parts = parts.join(on_circles(parts).withColumnRenamed("id", "src"), "src", "left_anti").checkpoint()
    made = parts.select(F.col("src").alias("product_id")).distinct()
    total = lambda needs: needs.groupBy("product_id").agg(F.sum("quantity").alias("quantity")).checkpoint()
    needs = total(orders.join(recipes, "bill_id").select("product_id", (F.col("quantity") * F.col("per_unit")).alias("quantity")))
    materials = needs.join(made, "product_id", "left_anti")
    while not needs.isEmpty():
        taken = needs.withColumnRenamed("product_id", "src").join(parts, "src")
        needs = total(taken.select(F.col("dst").alias("product_id"), (F.col("quantity") * F.col("per_unit")).alias("quantity")))
        materials = materials.union(needs.join(made, "product_id", "left_anti"))
    return materials.groupBy("product_id").agg(F.sum("quantity").alias("required"))

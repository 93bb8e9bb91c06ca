"""Row-level transforms: search with paging, related filters, type splits, unit
conversion, record decoding, defaults and export de-duplication."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordbridge.functions.text import decode_remote
from recordbridge.operators.joins import bounded_broadcast

Triple = tuple[str, str, Any]


def domain_predicate(domain: Sequence[Triple]) -> Column:
    """AND of ``(field, op, value)`` triples as one Column.

    Operators: ``=``, ``!=``, ``>``, ``>=``, ``<``, ``<=``, ``in``, ``not in``,
    ``ilike`` (case-insensitive substring), ``like`` (case-sensitive
    substring) and ``=like`` (SQL pattern). A NULL field never matches.
    """
    cond = F.lit(True)
    for field, op, value in domain:
        c = F.col(field)
        if op == "=":
            part = c == F.lit(value)
        elif op == "!=":
            part = c != F.lit(value)
        elif op == ">":
            part = c > F.lit(value)
        elif op == ">=":
            part = c >= F.lit(value)
        elif op == "<":
            part = c < F.lit(value)
        elif op == "<=":
            part = c <= F.lit(value)
        elif op == "in":
            part = c.isin(list(value))
        elif op == "not in":
            part = ~c.isin(list(value))
        elif op == "ilike":
            part = F.lower(c).contains(F.lower(F.lit(value)))
        elif op == "like":
            part = c.contains(F.lit(value))
        elif op == "=like":
            part = c.like(value)
        else:
            raise ValueError(f"unsupported operator {op!r}")
        cond = cond & F.coalesce(part, F.lit(False))
    return cond


def order_columns(order: Sequence[tuple[str, str]]) -> list[Column]:
    """``[(field, 'asc'|'desc')]`` to sort columns; NULLs sort last either way."""
    cols = []
    for field, direction in order:
        cols.append(F.col(field).desc_nulls_last() if direction == "desc" else F.col(field).asc_nulls_last())
    return cols


def search_records(
    df: DataFrame,
    where: Column,
    columns: Sequence[str],
    order: Sequence[tuple[str, str]],
    limit: int = 80,
    offset: int = 0,
) -> DataFrame:
    """Matching rows in order, from ``offset`` to ``offset + limit`` (0 means all).

    ``total`` is the match count before paging; it is one global aggregate
    attached to every row by a one-row cross join, so no window gathers the
    matches into a single partition. A bounded page is a top-k sort.
    """
    matches = df.filter(where)
    total = matches.agg(F.count(F.lit(1)).alias("total"))
    # The total is one row; it rides along on a constant key of a broadcast hash join. Sorting comes last: a join keeps no order.
    one = F.lit(1).alias("_one")
    page = matches.select("*", one).join(F.broadcast(total.select("*", one)), "_one").orderBy(*order_columns(order))
    if offset:
        page = page.offset(offset)
    if limit:
        page = page.limit(limit)
    return page.select(*columns, "total")


def filter_related(df: DataFrame, fk: str, related: DataFrame, where: Column, related_id: str = "id") -> DataFrame:
    """Rows whose ``fk`` points at a ``related`` row meeting ``where`` (left semi join)."""
    keys = related.filter(where).select(F.col(related_id).alias("_rel_id"))
    keys = bounded_broadcast(keys)
    return df.join(keys, F.col(fk) == F.col("_rel_id"), "left_semi")


def normalize_records(df: DataFrame, json_col: str, fields: Mapping[str, str]) -> DataFrame:
    """Decode JSON records field by field according to the declared kinds."""
    return df.select(*[decode_remote(json_col, name, kind).alias(name) for name, kind in fields.items()])


def split_product_type(df: DataFrame, column: str = "detailed_type") -> DataFrame:
    """'product' becomes 'consu' + storable; 'service' stays; anything else is 'consu'."""
    c = F.col(column)
    return df.withColumns(
        {
            "type": F.when(c == "service", F.lit("service")).otherwise(F.lit("consu")),
            "is_storable": F.coalesce(c == "product", F.lit(False)),
        }
    )


def convert_units(
    lines: DataFrame,
    products: DataFrame,
    from_unit: int,
    to_unit: int,
    factor: int | float,
    qty_col: str = "product_uom_qty",
) -> DataFrame:
    """Lines of products in ``from_unit`` get ``round(qty * factor, 2)`` and ``to_unit``.

    Other lines keep their quantity and take their product's unit; lines
    without a product keep their quantity with a NULL unit. Rounding is
    half away from zero.
    """
    qty_type = lines.schema[qty_col].dataType.simpleString()
    units = products.select(F.col("id").alias("_pid"), F.col("uom_id").alias("_uom"))
    joined = lines.join(units, F.col("product_id") == F.col("_pid"), "left")
    hit = F.coalesce(F.col("_uom") == F.lit(from_unit), F.lit(False))
    return joined.withColumns(
        {
            qty_col: F.when(hit, F.round(F.col(qty_col) * F.lit(factor), 2)).otherwise(F.col(qty_col)).cast(qty_type),
            "uom_id": F.when(hit, F.lit(to_unit)).otherwise(F.col("_uom")).cast("bigint"),
        }
    ).drop("_pid", "_uom")


def fill_defaults(df: DataFrame, rules: Mapping[str, Column | Any]) -> DataFrame:
    """Replace NULL in each column by another column or a constant."""
    return df.withColumns(
        {c: F.coalesce(F.col(c), v if isinstance(v, Column) else F.lit(v)) for c, v in rules.items()}
    )


@dataclass
class Deduplicated:
    rows: DataFrame
    quarantined: DataFrame


def dedupe_export(df: DataFrame, key: str = "id") -> Deduplicated:
    """Collapse exact copies; keys whose copies differ go to quarantine.

    One aggregate per key takes the smallest and largest whole row. They are
    equal exactly when every copy is the same row (NULL equal to NULL), and
    both are map-side combinable, so a key repeated millions of times is
    reduced before the shuffle.
    """
    cols = [c for c in df.columns]
    per_key = df.groupBy(key).agg(
        F.min(F.struct(*cols)).alias("_lo"), F.max(F.struct(*cols)).alias("_hi"), F.count(F.lit(1)).alias("copies")
    )
    same = F.col("_lo").eqNullSafe(F.col("_hi"))
    rows = per_key.filter(same).select("_lo.*")
    quarantined = per_key.filter(~same).select(key, "copies")
    return Deduplicated(rows, quarantined)

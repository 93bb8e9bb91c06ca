"""Values that the migration overwrote, restored from the old version."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordbridge.operators import crosswalk as X
from recordbridge.operators.joins import bounded_broadcast
from recordbridge.operators.ledger import INVOICE_TYPES

#: The administrator, who keeps this id and stands in for users without a counterpart.
ADMINISTRATOR = 2


def latest_sources(rows: DataFrame, xw_entries: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """``(dst_id, columns)`` of the source row of each target id; of several, the one with the highest id counts for all columns."""
    mapped = rows.join(xw_entries.withColumnRenamed("src_id", "id"), "id").select("id", "dst_id", *[c.alias(n) for n, c in columns.items()])
    return mapped.groupBy("dst_id").agg(F.max_by(F.struct(*columns), "id").alias("s")).select("dst_id", "s.*")


def with_users(rows: DataFrame, users: DataFrame, column: str, default: bool) -> DataFrame:
    """Map a user column; unmapped users become the administrator, and so do nulls with ``default``."""
    known = users.select(F.col("src_id").alias("_user"), F.col("dst_id").alias("_mapped"))
    mapped = rows.join(bounded_broadcast(known), F.col(column) == F.col("_user"), "left")
    value = F.coalesce(F.col("_mapped"), F.lit(ADMINISTRATOR)).cast("bigint")
    return mapped.withColumn(column, value if default else F.when(F.col(column).isNotNull(), value)).drop("_user", "_mapped")


def restore_invoice_headers(moves: DataFrame, target: DataFrame, xw: DataFrame) -> DataFrame:
    """``(id, name, invoice_user_id, changed)`` of every target move, with name and salesperson of its source.

    Only invoices, bills and refunds that have a name give it on; a source without a salesperson leaves the target's.
    """
    name = F.regexp_replace("name", r"^\s+|\s+$", "")
    named = F.col("move_type").isin(*INVOICE_TYPES) & ~name.isin("", "/")
    source = latest_sources(moves, X.entries(xw, "account.move"), {"new_name": F.when(named, name), "new_user": F.col("invoice_user_id")})
    source = with_users(source, X.entries(xw, "res.users"), "new_user", default=False)
    joined = target.select("id", "name", "invoice_user_id").join(source.withColumnRenamed("dst_id", "id"), "id", "left")
    values = {"name": F.coalesce("new_name", "name"), "invoice_user_id": F.coalesce("new_user", "invoice_user_id")}
    same = F.lit(True)
    for column, value in values.items():
        same = same & value.eqNullSafe(F.col(column))
    return joined.select("id", *[v.alias(c) for c, v in values.items()], (~same).alias("changed"))


def restore_authorship(rows: DataFrame, model: str, xw: DataFrame) -> DataFrame:
    """``(model, id, create_uid, write_uid, create_date, write_date)`` of each target record of ``model`` that has a source.

    Dates are cut to whole seconds. A user column that ``rows`` lacks is null, which leaves the target's value.
    """
    seconds = lambda c: F.date_trunc("second", F.col(c)).cast("timestamp_ntz")
    users = [c for c in ("create_uid", "write_uid") if c in rows.columns]
    columns = {**{c: F.col(c) for c in users}, **{c: seconds(c) for c in ("create_date", "write_date")}}
    found = latest_sources(rows, X.entries(xw, model), columns)
    for column in users:
        found = with_users(found, X.entries(xw, "res.users"), column, default=True)
    user = lambda c: (F.col(c) if c in users else F.lit(None).cast("bigint")).alias(c)
    return found.select(F.lit(model).alias("model"), F.col("dst_id").alias("id"), user("create_uid"), user("write_uid"), "create_date", "write_date")

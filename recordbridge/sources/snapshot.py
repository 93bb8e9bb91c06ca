"""Reading snapshot tables.

A snapshot is a folder of Parquet tables, one per model. Scans name their
columns so Catalyst prunes the rest at the Parquet reader, and filters
written as Column expressions reach the reader as pushed filters.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordbridge.schemas import DECLARED


class SchemaMismatch(ValueError):
    """A chosen column is missing or has another type than declared."""


def table_path(location: str, name: str) -> str:
    return f"{location.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """The whole table ``name`` of the snapshot at ``location``."""
    return spark.read.parquet(table_path(location, name))


def check_columns(df: DataFrame, declared: dict[str, str], columns: Iterable[str]) -> None:
    """Fail when a chosen column is absent or typed differently from ``declared``."""
    actual = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    problems = []
    for column in columns:
        want = declared.get(column)
        have = actual.get(column)
        if have is None:
            problems.append(f"{column}: missing")
        elif want is not None and have != want:
            problems.append(f"{column}: {have}, declared {want}")
    if problems:
        raise SchemaMismatch("; ".join(problems))


def scan_snapshot(
    spark: SparkSession,
    location: str,
    model: str,
    columns: list[str],
    include_archived: bool = False,
    declared: dict[str, str] | None = None,
) -> DataFrame:
    """Chosen columns of one model, active rows only unless ``include_archived``.

    The schema check runs on the Parquet footer before any data is read,
    so a missing or retyped column fails the job up front.
    """
    df = read_table(spark, location, model)
    check_columns(df, declared if declared is not None else DECLARED.get(model, {}), columns)
    if not include_archived:
        if "active" not in df.columns:
            raise SchemaMismatch("active: missing, needed to hide archived rows")
        df = df.filter(F.col("active"))
    return df.select(*columns)


def scan_after(df: DataFrame, last_id: int | None, id_col: str = "id") -> DataFrame:
    """Rows after a checkpointed id; the bound is pushed down to the scan."""
    if last_id is None:
        return df
    return df.filter(F.col(id_col) > F.lit(last_id))


def scan_where(df: DataFrame, where: Column | None) -> DataFrame:
    return df if where is None else df.filter(where)

"""Keyed writes expressed as joins: patch, insert-if-absent, delete, JSON export.

There is no row-level update format here, so every write produces a new
snapshot of the table: the result of the join is written to a new folder
and the old one is left as it was.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class ConflictingPatch(ValueError):
    """A patch holds one key more than once with different values."""


def check_patch(patch: DataFrame, key: Sequence[str], columns: Sequence[str]) -> None:
    """Fail when a key appears with different values (exact copies are fine)."""
    distinct_values = patch.select(*key, *columns).distinct()
    clash = distinct_values.groupBy(*key).count().filter(F.col("count") > 1).limit(1).collect()
    if clash:
        raise ConflictingPatch(f"patch has conflicting rows for key {clash[0].asDict()}")


def apply_patch(
    target: DataFrame, patch: DataFrame, key: Sequence[str], columns: Sequence[str], validate: bool = True
) -> DataFrame:
    """Patched cells take the patch value; other rows and cells keep theirs.

    Patch keys absent from the target are ignored. Applying the same patch
    twice gives the same table.
    """
    key = list(key)
    if validate:
        check_patch(patch, key, columns)
    p = patch.select(*key, *[F.col(c).alias(f"_p_{c}") for c in columns]).dropDuplicates(key)
    p = p.withColumn("_hit", F.lit(True))
    joined = target.join(p, key, "left")
    out = joined.withColumns(
        {c: F.when(F.col("_hit"), F.col(f"_p_{c}")).otherwise(F.col(c)) for c in columns}
    )
    return out.select(*target.columns)


def insert_missing(target: DataFrame, rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Target rows plus the rows whose key is absent, each new key once.

    Adds a boolean ``inserted``. Existing rows keep their values.
    """
    key = list(key)
    fresh = rows.dropDuplicates(key).join(target.select(*key).distinct(), key, "left_anti")
    return target.withColumn("inserted", F.lit(False)).unionByName(
        fresh.select(*target.columns).withColumn("inserted", F.lit(True))
    )


def delete_matching(target: DataFrame, keys: DataFrame, key: Sequence[str]) -> DataFrame:
    """Rows whose key is not among ``keys``; NULL key parts never match."""
    key = list(key)
    k = keys.select(*key)
    for c in key:
        k = k.filter(F.col(c).isNotNull())
    return target.join(k.distinct(), key, "left_anti")


def json_lines(df: DataFrame, key: str = "id") -> DataFrame:
    """``(key, json)``: every column as JSON; dates ISO, timestamps without zone,
    decimals with their scale, nulls as JSON null."""
    return df.select(
        F.col(key),
        F.to_json(
            F.struct(*[F.col(c) for c in df.columns]),
            {"ignoreNullFields": "false", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"},
        ).alias("json"),
    )


def export_json(df: DataFrame, path: str, key: str = "id") -> DataFrame:
    """Write one JSON object per row (JSON lines) and return ``(key, json)``."""
    out = json_lines(df, key)
    out.select("json").write.mode("overwrite").text(path)
    return out

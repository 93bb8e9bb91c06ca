"""Join helpers shared by the operators.

``bounded_broadcast`` marks a side for broadcast only after proving it
holds at most ``max_rows`` rows. The check reads at most ``max_rows + 1``
rows, so it stays cheap even when the side turns out to be large; a side
over the bound is returned unchanged and Catalyst/AQE pick a shuffle join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Default bound for dimension tables (charts of accounts, taxes, stages, ...).
DIMENSION_ROWS = 100_000


def bounded_broadcast(df: DataFrame, max_rows: int = DIMENSION_ROWS) -> DataFrame:
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def null_safe_key(columns: list[str], left: DataFrame, right: DataFrame) -> Column:
    cond = None
    for c in columns:
        part = left[c].eqNullSafe(right[c])
        cond = part if cond is None else cond & part
    return cond

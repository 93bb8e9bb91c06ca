"""Intermediate tables in the session's shared folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from recordbridge.session import run_dir

#: Bytes that Spark hands to a Python worker at once. Whole texts are large, and both sides hold a batch several times over.
BATCH_BYTES = 8 << 20
_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Lower the session's batch size for one action, then put it back."""
    before = spark.conf.get(_SETTING)
    spark.conf.set(_SETTING, BATCH_BYTES)
    try:
        yield
    finally:
        spark.conf.set(_SETTING, before)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to shared storage and read it back.

    Cuts the lineage: when an executor is lost, later steps read these files
    again instead of repeating the work that made them.
    """
    spark = df.sparkSession
    path = f"{run_dir(spark, label)}/rows"
    with small_batches(spark):
        df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)

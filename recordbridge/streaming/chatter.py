"""Chatter counts as a stream: messages per model and day, each message id counted once.

Messages arrive as Parquet files in a folder. The stream drops repeated
message ids with Spark's stateful de-duplication (copies of a message are
identical, so the id decides), then keeps a running count per model and
calendar day. There is no watermark: messages may arrive years after
their date and must still count, so no row is ever dropped as late. The
per-id state lives in the state store under the checkpoint; for large
inputs use the RocksDB state store provider so it spills to disk.

Each micro-batch rewrites the whole (small) result table: one row per
model and day. A restart from the same checkpoint resumes after the last
committed batch and never counts a message twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

RESULT_COLUMNS = ["model", "day", "messages"]


def daily_counts(messages: DataFrame) -> DataFrame:
    """Distinct message ids per ``(model, day)``; works on a stream or a table."""
    return (
        messages.select("id", "model", F.to_date("date").alias("day"))
        .dropDuplicates(["id"])
        .groupBy("model", "day")
        .agg(F.count(F.lit(1)).alias("messages"))
    )


def run_chatter_counts(
    spark: SparkSession,
    source: str,
    schema: StructType,
    checkpoint: str,
    result: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Process every file now in ``source`` and return the result table.

    Runs with an ``availableNow`` trigger, so it stops once it has caught
    up; a later call with the same ``checkpoint`` picks up only new files.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    counts = daily_counts(reader.parquet(source))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.select(*RESULT_COLUMNS).write.mode("overwrite").parquet(result)

    query = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return spark.read.parquet(result)

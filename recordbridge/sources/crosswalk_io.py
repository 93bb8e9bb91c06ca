"""Persisting and loading crosswalks and per-model reports.

The table form is Parquet partitioned by ``model``, so a lookup for one
model prunes every other partition. The JSON form is JSON lines: each line
is one object ``{model: {src_id_string: dst_id}}``. A model's entries are
split into chunks of at most ``chunk`` source ids (by id range), so no
single task ever builds one object for an unbounded model; a reader merges
all objects of a model. A small model is one line.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordbridge.operators.crosswalk import XW_COLUMNS

DEFAULT_CHUNK = 100_000
_INTEGER_KEY = r"^-?[0-9]+$"


def write_crosswalk_table(xw: DataFrame, path: str) -> None:
    """Crosswalk as Parquet partitioned by model."""
    xw.select(*XW_COLUMNS).write.mode("overwrite").partitionBy("model").parquet(path)


def read_crosswalk_table(spark: SparkSession, path: str) -> DataFrame:
    # The schema is given so that a crosswalk written with no entries reads back empty.
    return spark.read.schema("src_id bigint, dst_id bigint, model string").parquet(path).select(*XW_COLUMNS)


#: Files of a crosswalk from which on the next addition merges them.
MERGE_FILES = 256
_SCHEMA = "model string, src_id bigint, dst_id bigint"


def extend_crosswalk(xw: DataFrame, entries: DataFrame, path: str, merge_files: int = MERGE_FILES) -> DataFrame:
    """Add ``entries`` to the stored crosswalk ``xw`` and return the whole, as it is read from storage.

    Only the additions are written. A list of the valid files, kept in ``{path}/files``, makes them one table with the files that
    were there before, so a run does not copy what earlier runs wrote; ``read_crosswalk_files`` opens it again. Once there are
    ``merge_files`` files, or when ``xw`` is not read from plain files, all entries are written anew.
    """
    spark = xw.sparkSession
    before = xw.select(*XW_COLUMNS).inputFiles()
    entries = entries.select(F.col("model").cast("string"), F.col("src_id").cast("bigint"), F.col("dst_id").cast("bigint"))
    if before and len(before) < merge_files:
        entries.write.parquet(f"{path}/added")
        files = [*before, *spark.read.schema(_SCHEMA).parquet(f"{path}/added").inputFiles()]
    else:
        xw.select(*XW_COLUMNS).unionByName(entries).write.parquet(f"{path}/merged")
        files = spark.read.schema(_SCHEMA).parquet(f"{path}/merged").inputFiles()
    spark.createDataFrame([(f,) for f in files], "file string").coalesce(1).write.parquet(f"{path}/files")
    return read_crosswalk_files(spark, path)


def read_crosswalk_files(spark: SparkSession, path: str) -> DataFrame:
    """The crosswalk that ``extend_crosswalk`` left at ``path``."""
    files = [r.file for r in spark.read.parquet(f"{path}/files").collect()]
    return spark.read.schema(_SCHEMA).parquet(*files)


def write_crosswalk_json(xw: DataFrame, path: str, chunk: int = DEFAULT_CHUNK) -> None:
    """Nested JSON lines ``{model: {"src": dst}}``, one object per model chunk.

    Repeated copies of an entry are written once. A chunk holds at most
    ``chunk`` consecutive source ids, so no object grows with the table.
    """
    grouped = xw.dropDuplicates(["model", "src_id"]).groupBy("model", F.floor(F.col("src_id") / F.lit(chunk)).alias("_chunk")).agg(
        F.map_from_entries(
            F.collect_list(F.struct(F.col("src_id").cast("string"), F.col("dst_id")))
        ).alias("_m")
    )
    grouped.select(F.to_json(F.create_map(F.col("model"), F.col("_m"))).alias("value")).write.mode(
        "overwrite"
    ).text(path)


@dataclass
class LoadedCrosswalk:
    entries: DataFrame
    rejected: DataFrame


def parse_crosswalk_json(lines: DataFrame, column: str = "value") -> LoadedCrosswalk:
    """Explode nested JSON objects into ``(model, src_id, dst_id)``.

    Keys must be decimal integers that fit in 64 bits; any other key goes
    to ``rejected`` with its model, raw key and value.
    """
    parsed = lines.select(
        F.explode(F.from_json(F.col(column), "map<string,map<string,bigint>>")).alias("model", "_m")
    ).select("model", F.explode("_m").alias("_key", "dst_id"))
    typed = parsed.withColumn(
        "src_id", F.when(F.col("_key").rlike(_INTEGER_KEY), F.expr("try_cast(_key as bigint)"))
    )
    good = typed.filter(F.col("src_id").isNotNull()).select(*XW_COLUMNS)
    bad = typed.filter(F.col("src_id").isNull()).select("model", F.col("_key").alias("key"), "dst_id")
    return LoadedCrosswalk(good, bad)


def read_crosswalk_json(spark: SparkSession, path: str) -> LoadedCrosswalk:
    return parse_crosswalk_json(spark.read.text(path))


def write_model_reports(xw: DataFrame, path: str) -> DataFrame:
    """One CSV file per model (in ``model=<name>``), header ``src_id,dst_id``, ascending src_id.

    A model's rows are sorted and written by one task, since they make one file; the sort spills to disk. No
    byte-order mark is written. Returns ``(model, rows, targets)``.
    """
    ordered = xw.repartition("model").sortWithinPartitions("model", "src_id")
    ordered.select("model", "src_id", "dst_id").write.mode("overwrite").partitionBy("model").option(
        "header", True
    ).csv(path)
    return xw.groupBy("model").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("dst_id").alias("targets")
    )

"""Jobs that score a snapshot's documents with classifiers learnt from its labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordbridge.llm.quality import fit_quality, quality_score
from recordbridge.llm.toxicity import fit_toxicity, toxicity_score


def held_out(doc_id: Column) -> Column:
    """Documents whose labels are kept for measuring: a third, by the CRC-32 of the id as text."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def read_labels(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    """``(doc_id, label)`` of the rows that may be learnt from."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", F.col(kind).alias("label"))
    return labels.where(~held_out(F.col("doc_id")))


def _result(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document: ``doc_id, held_out, score, predicted`` (1 from 0.5)."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return _result(docs, quality_score(F.col("text"), fit_quality(docs, read_labels(spark, folder, "quality"))), 0.5)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document: ``doc_id, held_out, score, predicted`` (1 from 0.7)."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    seen = docs.where(~held_out(F.col("doc_id")))
    return _result(docs, toxicity_score(F.col("text"), fit_toxicity(seen, read_labels(spark, folder, "toxic"))), 0.7)

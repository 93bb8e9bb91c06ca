"""From raw documents to a tokenized training mix, in five stages.

Each stage takes ``(spark, docs, folder)`` and returns a table that is written and read again before the
next one starts. All but the last keep the columns of ``documents``: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from recordbridge.llm.classifiers import read_labels
from recordbridge.llm.mixing import mix_sources, plan_mix, repeating_weights, word_count
from recordbridge.llm.near_duplicates import near_duplicates
from recordbridge.llm.personal_data import masked, personal_data
from recordbridge.llm.quality import fit_quality, quality_score
from recordbridge.llm.storage import stored
from recordbridge.llm.tokenizing import PATTERN, rank_path
from recordbridge.llm.tokens import decode, encode, read_ranks


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier scores below one half."""
    model = fit_quality(docs, read_labels(spark, folder, "quality"))
    return docs.where(quality_score(F.col("text"), model) >= 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates; documents without words all stay."""
    found = near_duplicates(docs).where("stays").select(F.col("doc_id").alias("of"), F.col("text_key").alias("key"), "n_shingles").distinct()
    keyed = docs.select(F.struct("*").alias("doc"), "doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_key"))
    kept = keyed.join(found, F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("text_key") == F.col("key")))
    copy = F.row_number().over(Window.partitionBy("of", "key").orderBy("n_shingles"))
    return kept.withColumn("copy", copy).where("copy = 1 or n_shingles = 0").select("doc.*")


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put a placeholder where personal data stands in a text."""
    found = personal_data(docs).where(F.size("spans") > 0).select(F.col("doc_id").alias("of"), F.col("text_key").alias("key"), "spans")
    found = found.dropDuplicates(["of", "key"])
    keyed = docs.select(F.struct("*").alias("doc"), "doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_key"))
    joined = keyed.join(found, F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("text_key") == F.col("key")), "left")
    text = masked(F.col("doc.text"), F.col("spans"))
    changed = {"text": text, "n_chars": F.length(text).cast("long")}
    return joined.select(*[changed.get(c, F.col("doc")[c]).alias(c) for c in docs.columns])


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that the sources' words come near their target weights."""
    sized = docs.select(F.struct("*").alias("doc"), "doc_id", "source", word_count(F.col("text")).alias("size"))
    sizes = stored(sized.drop("doc"), "document-sizes")
    mixed = mix_sources(sized, plan_mix(sizes, repeating_weights(sizes, [3, 1, 2])))
    return mixed.select("doc", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))).select("doc.*")


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every text as packed int32, and the digest of the text that they decode to."""
    ranks = read_ranks(spark, rank_path())
    # Stored in between, so that a task never needs a Python worker for each of the two at once.
    ids = decode(stored(encode(docs, ranks, PATTERN), "token-ids"), ranks)
    return ids.select("doc_id", "ids", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicates", drop_near_duplicates),
    ("personal data", mask_personal_data),
    ("mixing", mix_to_weights),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to a snapshot's documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs

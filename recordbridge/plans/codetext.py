"""Code-text analysis jobs over the code snippets of a snapshot folder.

The texts are the ``code_history`` records, read whole.
Each job applies one operator of ``recordbridge.operators.codetext`` to all
of them:

* ``scan_rules``: every rule match with its line number;
* ``quality_score``: the 0-100 score of every text;
* ``jaccard_join``: near copies, grouped by identical word sets;
* ``shared_identifier_join``: per text and shared function or assigned
  name, how many other texts scored at most 10 points lower share it, and
  how many of those suggest exception or file handling;
* ``rank_patterns``: the most frequent of the learned patterns (``code_patterns``);
* ``corpus_insights``: statistics of the scores that the history holds, overall and per pattern type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordbridge.operators import codetext as C
from recordbridge.plans.operations import records
from recordbridge.session import run_dir

SIMILARITY_THRESHOLD = 0.7
TOP_PATTERNS = 10


def texts(spark: SparkSession, folder: str) -> DataFrame:
    """``(id, text)`` of every snippet in the snapshot."""
    return records(spark, folder, "code_history").select("id", "text")


def scan_rules(spark: SparkSession, folder: str) -> DataFrame:
    """``(doc_id, rule, severity, line, match)``: one row per rule match."""
    return C.scan_rules(texts(spark, folder)).withColumnRenamed("id", "doc_id")


def quality_score(spark: SparkSession, folder: str) -> DataFrame:
    """``(doc_id, readability, performance, safety, score)`` per text."""
    return C.quality_score(texts(spark, folder)).withColumnRenamed("id", "doc_id")


def jaccard_join(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of texts whose word sets reach Jaccard 0.7 (see ``jaccard_self_join``).

    The word set of each text is written once to a fresh folder under the
    shared work folder and read back, so the words are extracted once and
    a lost executor replays from those files, not from the texts.
    """
    path = f"{run_dir(spark, 'jaccard_join')}/word_sets"
    C.word_sets(texts(spark, folder)).write.parquet(path)
    groups = C.copy_groups_of(spark.read.parquet(path))
    return C.similar_copy_groups(groups, SIMILARITY_THRESHOLD)


def shared_identifier_join(spark: SparkSession, folder: str) -> DataFrame:
    """Per text and shared name: how many other texts share it within the score gap, and their suggestions.

    ``(doc_id, kind, name, similar, no_exception_handling, file_handling)``,
    counted over score buckets (see ``shared_identifier_counts``), so a
    name that most texts share never turns into all pairs among them.
    """
    docs = texts(spark, folder)
    scores = C.quality_score(docs).select("id", "score")
    history = docs.join(scores, "id")
    return C.shared_identifier_counts(docs, history, scores, exclude_same_id=True)


def patterns(spark: SparkSession, folder: str) -> DataFrame:
    """``(pattern_type, pattern_code, quality_score)`` of every pattern learnt so far."""
    return records(spark, folder, "code_patterns").select("pattern_type", F.col("code").alias("pattern_code"), F.col("score").alias("quality_score"))


def rank_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most frequent ``(pattern_type, pattern_code)`` pairs, then by best score."""
    return C.rank_patterns(patterns(spark, folder), n=TOP_PATTERNS)


def corpus_insights(spark: SparkSession, folder: str) -> DataFrame:
    """``(scope, pattern_type, count, avg_score, min_score, max_score)``.

    One row with scope ``all`` over the whole history, then one row per
    pattern type (scope ``pattern_type``) with its count and mean score.
    """
    history = records(spark, folder, "code_history").select(F.col("score").alias("quality_score"))
    totals, per_type = C.corpus_insights(history, patterns(spark, folder))
    overall = totals.select(
        F.lit("all").alias("scope"),
        F.lit(None).cast("string").alias("pattern_type"),
        F.col("total_contexts").alias("count"),
        F.col("avg_quality").alias("avg_score"),
        F.col("min_quality").alias("min_score"),
        F.col("max_quality").alias("max_score"),
    )
    by_type = per_type.select(
        F.lit("pattern_type").alias("scope"),
        "pattern_type",
        "count",
        "avg_score",
        F.lit(None).cast("double").alias("min_score"),
        F.lit(None).cast("double").alias("max_score"),
    )
    return overall.unionByName(by_type)


RANK_PATTERNS_SQL = f"""
SELECT pattern_type, code AS pattern_code, COUNT(*) AS frequency, MAX(score) AS score FROM further_record WHERE kind = 'code_patterns'
GROUP BY ALL ORDER BY frequency DESC, score DESC NULLS LAST, pattern_type NULLS FIRST, pattern_code NULLS FIRST LIMIT {TOP_PATTERNS}
"""

CORPUS_INSIGHTS_SQL = """
SELECT 'all' AS scope, CAST(NULL AS VARCHAR) AS pattern_type, COUNT(*) AS count, AVG(score) AS avg_score, MIN(score) AS min_score, MAX(score) AS max_score
FROM further_record WHERE kind = 'code_history'
UNION ALL SELECT 'pattern_type', pattern_type, COUNT(*), AVG(score), NULL, NULL FROM further_record WHERE kind = 'code_patterns' GROUP BY pattern_type
"""

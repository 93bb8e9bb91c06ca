"""Mixing sources to target weights by Pareto order sampling.

Each source gets a share of the wanted words by weight, but no more than its
texts may be repeated. Every document is first taken as many whole times as its
source's target surely asks for. The rest of the target is drawn from the source's
documents in Pareto order: random odds divided by inclusion odds, smallest first,
where inclusion odds rise with a document's length. A document longer than the words
still needed is left out and the next ones are tried, so the sample's size is fixed although
chances differ; long documents tend to come first, and short ones close the gap.

Where the words get near the target is found by sums over narrow ranges of the order, and only
documents from there on are tried one by one, never a whole source in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from recordbridge.llm.storage import stored
from recordbridge.operators.joins import bounded_broadcast

#: The order is a whole number, so that every run and machine sees the same; one e-fold of the odds is 2**30.
ORDER_SCALE = 2.0**30
#: Bits of the order within a range; an e-fold has 256 ranges.
RANGE_BITS = 22
#: Documents are tried one by one in batches of so many times the words still needed, or of so many documents if that is more.
BATCH_GAPS = 4
BATCH_DOCS = 200

_STEPS = "array<struct<after: bigint, until: bigint, most: double>>"


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, share: float, most: float) -> DataFrame:
    """Add ``target`` to ``sizes (source, source_size, weight)``.

    The targets sum to ``share`` of all sizes and stand in proportion to the weights,
    except where a target would pass ``most`` times its source's size: it stops there and the
    rest is shared anew by weight. Sources are taken in order of the level at which they fill up,
    which tells directly which of them are full in the end.
    """
    everything = Window.partitionBy()
    until = Window.orderBy("full_at", "source").rowsBetween(Window.unboundedPreceding, -1)
    before = lambda c: F.coalesce(F.sum(c).over(until), F.lit(0.0))
    filled = (
        sizes.withColumn("most", F.col("source_size") * float(most))
        .withColumn("full_at", F.col("most") / F.col("weight"))
        .withColumn("wanted", F.sum("source_size").over(everything) * float(share))
        .withColumn("full", F.col("full_at") * (F.sum("weight").over(everything) - before("weight")) <= F.col("wanted") - before("most"))
    )
    left = F.col("wanted") - F.sum(F.when(F.col("full"), F.col("most")).otherwise(0)).over(everything)
    open_weight = F.sum(F.when(~F.col("full"), F.col("weight")).otherwise(0)).over(everything)
    target = F.when(F.col("full"), F.col("most")).otherwise(F.try_divide(left * F.col("weight"), open_weight))
    return filled.select("source", "source_size", "weight", target.alias("target"))


def _same(a: str, b: str) -> Column:
    return F.col(a).eqNullSafe(F.col(b))


def _placed(docs: DataFrame, plan: DataFrame, seed: int) -> DataFrame:
    """Join each document to its source's row of ``plan`` and give it its place in the Pareto order.

    The place is the logarithm of random odds over inclusion odds; documents without words have none.
    """
    random = (F.shiftrightunsigned(F.xxhash64("doc_id", "size", F.lit(seed)), 11) + F.lit(0.5)) / F.lit(2.0**53)
    chance = F.log(F.col("part") / (1 - F.col("part"))) + F.log(F.try_divide("size", "mean_size"))
    place = F.when((F.col("size") > 0) & (F.col("need") > 0), F.floor((F.log(random / (1 - random)) - chance) * ORDER_SCALE))
    placed = docs.join(bounded_broadcast(plan), _same("source", "of")).withColumn("place", place)
    return placed.withColumn("range", F.shiftright("place", RANGE_BITS))


def plan_mix(docs: DataFrame, weights: DataFrame, share: float = 1.5, most: float = 2.0, seed: int = 17) -> DataFrame:
    """One row per source that says which documents of ``docs (doc_id, source, size)`` the mix takes, and how often.

    ``weights (source, weight)`` has a positive weight for every source, null included. ``docs`` is read
    several times; it should be a stored table.
    """
    totals = docs.groupBy("source").agg(F.sum("size").alias("source_size"), F.avg(F.when(F.col("size") > 0, F.col("size"))).alias("mean_size"))
    sizes = totals.join(weights.withColumnRenamed("source", "of"), _same("source", "of")).drop("of")
    plan = source_targets(sizes, share, most).withColumnRenamed("source", "of").join(totals.drop("source_size"), _same("of", "source"))
    plan = plan.withColumn("whole", F.floor(F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)) + 1e-12))
    plan = plan.withColumn("need", F.greatest(F.col("target") - F.col("whole") * F.col("source_size"), F.lit(0.0)))
    part = F.greatest(F.least(F.try_divide("need", "source_size"), F.lit(1 - 1e-9)), F.lit(1e-9))
    plan = stored(plan.select("of", "source_size", "target", "mean_size", "whole", "need", part.alias("part")), "source-plan")

    placed = _placed(docs, plan, seed).where("place is not null").select("of", "need", "size", "place", "range")
    running = Window.partitionBy("of").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    before = lambda c: F.coalesce(F.sum(c).over(running), F.lit(0))
    ranges = placed.groupBy("of", "need", "range").agg(F.sum("size").alias("words")).withColumn("before", before("words"))
    last = ranges.where("before <= need and before + words > need").select("of", F.col("range").alias("last_range"), (F.col("need") - F.col("before")).alias("gap"))
    last = stored(last, "last-ranges")

    # From that range on, documents are tried in order, until none is left that fits.
    tries = [last.select("of", (F.shiftleft("last_range", RANGE_BITS) - 1).alias("after"), "gap", F.array().cast(_STEPS).alias("steps"))]
    while not tries[-1].isEmpty():
        at = tries[-1].select(F.col("of").alias("at"), "after", "gap")
        fits = placed.join(bounded_broadcast(at), _same("of", "at")).where("place > after and size <= gap")
        ranges = fits.groupBy("of", "gap", "range").agg(F.sum("size").alias("words"), F.count("*").alias("docs"))
        near = (before("words") <= BATCH_GAPS * F.col("gap")) | (before("docs") < BATCH_DOCS)
        near = ranges.withColumn("near", near).where("near").groupBy(F.col("of").alias("in")).agg(F.max("range").alias("until"))
        batch = fits.join(bounded_broadcast(near), _same("of", "in")).where("range <= until")
        tries.append(stored(_fill(batch), "filled-gaps"))
    steps = reduce(DataFrame.unionByName, tries).groupBy(F.col("of").alias("at")).agg(F.flatten(F.collect_list("steps")).alias("steps"), F.min("gap").alias("gap"))
    cut = last.select("of", "last_range").join(steps, _same("of", "at")).drop("at")
    plan = stored(plan.join(cut.withColumnRenamed("of", "at"), _same("of", "at"), "left").drop("at"), "source-cuts")

    left = _placed(docs, plan, seed).where("place is not null and gap is not null").where(~_drawn())
    off = F.abs(F.col("gap") - F.col("size"))
    extra = left.where(off < F.col("gap")).groupBy("of").agg(F.min_by("place", F.struct(off, F.col("place"))).alias("extra"))
    return stored(plan.join(extra.withColumnRenamed("of", "at"), _same("of", "at"), "left").drop("at"), "mix-plan")


def _fill(batch: DataFrame) -> DataFrame:
    """Try the documents of ``batch (of, place, size, after, gap)`` in order and take each that fits the gap left by those before.

    ``steps`` says which ones were taken: those with a place above ``after`` up to ``until`` and at most ``most`` words.
    """
    units = batch.groupBy("of", "after", "gap", "place").agg(F.max("size").alias("size"), F.sum("size").alias("words"))
    tried = units.groupBy("of", "after", "gap").agg(F.array_sort(F.collect_list(F.struct("place", "size", "words"))).alias("docs"))
    step = lambda s, until: F.array(F.struct(s["after"].alias("after"), until.alias("until"), s["most"].alias("most")))
    start = F.struct("after", F.col("gap").alias("most"), "gap", F.array().cast(_STEPS).alias("steps"))

    def each(s: Column, doc: Column) -> Column:
        fits = doc["words"] <= s["gap"]
        split = ~fits & (doc["size"] <= s["most"])
        return F.struct(
            F.when(split, doc["place"]).otherwise(s["after"]).alias("after"),
            F.when(split, s["gap"]).otherwise(s["most"]).alias("most"),
            F.when(fits, s["gap"] - doc["words"]).otherwise(s["gap"]).alias("gap"),
            F.when(split, F.concat(s["steps"], step(s, doc["place"] - 1))).otherwise(s["steps"]).alias("steps"),
        )

    end = F.element_at("docs", -1)["place"]
    filled = tried.select("of", end.alias("end"), F.aggregate("docs", start, each).alias("s"))
    return filled.select("of", F.col("end").alias("after"), "s.gap", F.concat("s.steps", step(F.col("s"), F.col("end"))).alias("steps"))


def _drawn() -> Column:
    """Documents before the last range and those taken from there on; a source without a last range is drawn in full."""
    before = F.col("last_range").isNull() | (F.col("range") < F.col("last_range"))
    taken = lambda s: (F.col("place") > s["after"]) & (F.col("place") <= s["until"]) & (F.col("size") <= s["most"])
    return before | F.coalesce(F.exists("steps", taken), F.lit(False))


def mix_sources(docs: DataFrame, plan: DataFrame, seed: int = 17) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` to ``docs (doc_id, source, size, ...)`` by a plan of ``plan_mix``.

    The words taken from a source, ``copies * size`` summed, come close to its target: when no document fits into the
    gap any more, the one that comes nearest to it is added if that helps. The choice depends on ids, sizes and ``seed`` only, so reruns
    agree, and repeated rows are taken alike. A document without words adds nothing; it is taken
    only as often as its whole source is. Further columns pass through.
    """
    drawn = F.col("place").isNotNull() & (_drawn() | F.coalesce(F.col("place") == F.col("extra"), F.lit(False)))
    names = [F.col(c) for c in docs.columns]
    return _placed(docs, plan, seed).select(*names, "source_size", "target", (F.col("whole") + drawn.cast("long")).alias("copies"))


def repeating_weights(docs: DataFrame, weights: list[float]) -> DataFrame:
    """``(source, weight)``: the sources by code point, null last, with ``weights`` repeating in that order."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place - 1) % len(weights) + 1)
    return docs.select("source").distinct().select("source", weight.alias("weight"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all documents: ``doc_id, size, source_size, target, taken``.

    Sources weigh 3, 1, 2 and so on, and share one and a half times all words, each at most twice its own.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    docs = stored(docs, "document-sizes")
    mixed = mix_sources(docs, plan_mix(docs, repeating_weights(docs, [3, 1, 2])))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))

"""URL filter: configured host and path rules, and a tree of path templates for the rest.

Pages that a rule allows or blocks are the labelled examples. Each host's paths are
generalised first: a path segment stays as it is where it is common at its depth on
that host or on all hosts, and becomes a wildcard otherwise. Templates under one parent whose blocked
share does not differ from their siblings' are merged. A template is rejected when its
blocked share, smoothed towards the same template on all hosts and towards all
pages, passes one half.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordbridge.llm.storage import stored
from recordbridge.operators.joins import bounded_broadcast

#: A segment is kept when it has this share of a host's pages at its depth, and at least COMMON_PAGES of them.
COMMON_SHARE = 0.05
COMMON_PAGES = 3
#: Branches merge when their blocked shares differ by less than this many standard errors.
SIMILAR = 2.0
#: Pages that the wider level counts for when a share is smoothed.
SMOOTHING = 2.0


@dataclass(frozen=True)
class Rule:
    """``verdict`` for a host and its subdomains, where the path starts with ``path``."""

    host: str
    path: str
    verdict: str


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z in lower case; else empty."""
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(F.regexp_extract(url, "://([^/?#]*)", 1), letters, letters.lower()), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """``(rule, verdict)`` of the longest rule that fits, or null. The list is configuration, not data."""
    fits = F.lit(None)
    for r in sorted(rules, key=lambda r: len(r.host) + len(r.path)):
        here = ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
        fits = F.when(here, F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(fits)
    return fits


def _templates(pages: DataFrame) -> DataFrame:
    """Add ``template``: the path's segments with a wildcard for each one that varies on its host."""
    segments = F.slice(F.split("path", "/"), 2, F.greatest(F.size(F.split("path", "/")) - 1, F.lit(0)))
    pages = pages.withColumn("segments", segments)
    uses = pages.select("host", F.posexplode("segments").alias("depth", "segment")).groupBy("host", "depth", "segment").count()
    uses = stored(uses, "segments")
    totals = uses.groupBy("host", "depth").agg(F.sum("count").alias("pages"))
    common = uses.where(F.col("count") >= COMMON_PAGES).join(totals, ["host", "depth"]).where(F.col("count") >= COMMON_SHARE * F.col("pages"))
    # At most 1 / COMMON_SHARE segments are common at any depth, so this is a short list for each host.
    kept = stored(common.groupBy("host").agg(F.collect_list(F.concat_ws("/", "depth", "segment")).alias("common")), "common-segments")
    everywhere = uses.groupBy("depth", "segment").agg(F.sum("count").alias("count")).where(F.col("count") >= max(COMMON_PAGES, COMMON_SHARE * pages.count()))
    # A share of all pages, so there are at most (mean depth / COMMON_SHARE) of these.
    general = [f"{r.depth}/{r.segment}" for r in everywhere.select("depth", "segment").collect()]
    general = F.array(*map(F.lit, general)).cast("array<string>")
    known = pages.join(bounded_broadcast(kept), "host", "left").withColumn("common", F.concat(F.coalesce("common", F.array().cast("array<string>")), general))
    named = F.transform("segments", lambda s, i: F.when(F.array_contains("common", F.concat_ws("/", i.cast("string"), s)), s).otherwise("*"))
    return known.select(*[c for c in pages.columns if c != "segments"], F.concat_ws("/", named).alias("template"))


def _rejected(pages: DataFrame) -> DataFrame:
    """``(host, template, rejected)`` from the blocked shares of pages that a rule decided."""
    blocked = F.count_if(F.col("fit.verdict") == "block").alias("blocked")
    leaves = stored(pages.groupBy("host", "template").agg(F.count("fit").alias("known"), blocked), "templates")
    leaves = leaves.withColumn("parent", F.regexp_replace("template", r"[^*/]+((/\*)*)$", "*$1"))
    branch = leaves.groupBy("host", "parent").agg(F.sum("known").alias("all"), F.sum("blocked").alias("bad"))
    compared = leaves.join(branch, ["host", "parent"])
    share = F.try_divide("bad", "all")
    error = F.sqrt(F.try_divide(F.greatest(share * (1 - share), F.lit(1e-9)), F.col("known")))
    compared = compared.withColumn("similar", (F.col("known") == 0) | (F.abs(F.try_divide("blocked", "known") - share) < SIMILAR * error))
    merged = compared.where("similar").groupBy("host", "parent").agg(F.sum("known").alias("known_m"), F.sum("blocked").alias("blocked_m"))
    compared = compared.join(merged, ["host", "parent"], "left")
    own = lambda c: F.when(F.col("similar"), F.col(c + "_m")).otherwise(F.col(c))

    anywhere = leaves.groupBy("template").agg(F.sum("known").alias("known_t"), F.sum("blocked").alias("blocked_t"))
    total = leaves.agg(F.coalesce(F.try_divide(F.sum("blocked"), F.sum("known")), F.lit(0.0)).alias("prior")).first()["prior"]
    smooth = lambda bad, n, towards: (bad + SMOOTHING * towards) / (n + SMOOTHING)
    wide = smooth(F.col("blocked_t"), F.col("known_t"), F.lit(float(total)))
    chance = smooth(own("blocked"), own("known"), wide)
    return compared.join(anywhere, "template").select("host", "template", (chance > 0.5).alias("rejected"))


def judge_urls(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for each row of ``pages (page_id, url)``.

    ``rule`` is null where no rule fits; the templates decide then. A null url, or one without
    ``://``, has an empty host and path and is judged with its like. Without any labelled
    page everything else is allowed. Repeated rows stay; other columns are ignored.
    """
    parts = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    parts = parts.withColumn("fit", matching_rule(F.col("host"), F.col("path"), rules))
    parts = stored(_templates(parts), "page-templates")
    verdicts = stored(_rejected(parts), "template-verdicts")
    judged = parts.join(bounded_broadcast(verdicts), ["host", "template"])
    method = F.when(F.col("rejected"), "block").otherwise("allow")
    return judged.select("page_id", "host", "path", "fit.rule", F.coalesce("fit.verdict", method).alias("verdict"))


#: Rules for the snapshot's pages.
PAGE_RULES = [
    Rule("com", "/", "allow"),
    Rule("example.com", "/en/", "block"),
    Rule("www.example.com", "/en/", "allow"),
    Rule("net", "/es/", "block"),
    Rule("net", "/fr/", "block"),
]


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge the url of every page of a snapshot."""
    return judge_urls(spark.read.parquet(f"{folder}/pages.parquet"), PAGE_RULES)

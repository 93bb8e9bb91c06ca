"""Record repairs over a snapshot folder: message attribution and document names."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordbridge.operators import crosswalk as X
from recordbridge.operators import ledger as L
from recordbridge.operators import records as R
from recordbridge.operators.joins import bounded_broadcast
from recordbridge.plans.migration import persist
from recordbridge.session import run_dir
from recordbridge.sources.snapshot import read_table

ADMIN_UID = 2
IMPORT_CUTOFF = dt.datetime(2025, 1, 1)
CHATTER_OWNERS = {"sale.order": "sale_order", "account.move": "account_move", "res.partner": "partner"}


def reattribute_messages(spark: SparkSession, folder: str, cutoff: dt.datetime = IMPORT_CUTOFF) -> DataFrame:
    """Administrator messages created from ``cutoff`` on take their record's creator and creation time.

    All creators are given as users of the new version; those without a counterpart become the administrator.
    """
    users = bounded_broadcast(X.entries(read_table(spark, folder, "id_map"), "res.users"))

    def renamed(table: str) -> DataFrame:
        rows = read_table(spark, folder, table)
        return X.remap_foreign_key(rows, "create_uid", users, "default", ADMIN_UID) if "create_uid" in rows.columns else rows

    owners = {model: renamed(table) for model, table in CHATTER_OWNERS.items()}
    # The administrator's messages are picked by their source id, before unmapped users become the administrator.
    messages = read_table(spark, folder, "mail_message")
    found = R.reattribute_messages(messages, owners, ADMIN_UID, F.lit(cutoff).cast("timestamp_ntz"))
    others = X.remap_foreign_key(found.where("not reattributed"), "create_uid", users, "default", ADMIN_UID)
    return found.where("reattributed").unionByName(others)


def proposed_names(targets: DataFrame, moves: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """``(id, proposed)``: the source move's name for each unnamed target invoice, bill or refund.

    Of several source moves the one with the highest id counts; without a name there, there is no proposal.
    """
    unnamed = targets.filter(
        F.col("move_type").isin(*L.INVOICE_TYPES) & (F.col("name").isNull() | F.col("name").isin("/", ""))
    ).select("id")
    entries = crosswalk.filter(F.col("model") == "account.move").select("src_id", F.col("dst_id").alias("id"))
    sources = entries.join(unnamed, "id", "left_semi").join(moves.select(F.col("id").alias("src_id"), "name"), "src_id")
    named = sources.groupBy("id").agg(F.max_by("name", "src_id").alias("proposed"))
    return named.filter(F.col("proposed").isNotNull() & ~F.col("proposed").isin("/", ""))


def resolve_name_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Unnamed target invoices, bills and refunds get their source move's name, made unique within the journal.

    Writes the named moves to the run folder, and apart from them those whose name still clashes.
    """
    targets = read_table(spark, folder, "target_account_move").select("id", "journal_id", "move_type", "name")
    path = run_dir(spark, "resolve_name_conflicts")
    proposals = proposed_names(targets, read_table(spark, folder, "account_move"), read_table(spark, folder, "id_map"))
    named = persist(R.resolve_names(targets, persist(proposals, f"{path}/proposals")), f"{path}/named")
    named.filter("unresolved").write.parquet(f"{path}/still_clashing")
    return named

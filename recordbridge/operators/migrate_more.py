"""More migration jobs: attachments, stock documents, backfilled products, change history,
followers, group memberships and workflow states.

All of them are compositions of ``migrate_table``, crosswalk joins and
aggregates. None needs per-row Python.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordbridge.operators.crosswalk import allocate_ids, entries, next_id, remap_foreign_key
from recordbridge.operators.migrate import Migration, Reference, migrate_table


def migrate_attachments(attachments: DataFrame, xw: DataFrame, start: int | None = None) -> Migration:
    """Binary attachments: mapped ones are skipped, empty ones rejected, an unmapped owner becomes NULL.

    ``attachments`` holds ``(id, res_model, res_id, type, datas, ...)``;
    only ``type = 'binary'`` rows take part. The owner reference is
    rewritten through the crosswalk of each row's ``res_model``.
    """
    binary = attachments.filter(F.col("type") == "binary")
    result = migrate_table(
        binary,
        xw,
        "ir.attachment",
        rules=[("empty", F.col("datas").isNull() | (F.length("datas") == 0))],
        start=start,
    )
    owners = xw.groupBy("model", "src_id").agg(F.max("dst_id").alias("_owner"))
    cond = (F.col("res_model") == F.col("_om")) & (F.col("res_id") == F.col("_os"))
    lookup = owners.select(F.col("model").alias("_om"), F.col("src_id").alias("_os"), "_owner")
    rows = result.rows.join(lookup, cond, "left").withColumn("res_id", F.col("_owner")).drop("_om", "_os", "_owner")
    created = rows.filter(F.col("outcome") == "created").select(
        F.col("dst_id").alias("id"), *[c for c in rows.columns if c not in ("src_id", "outcome", "reason", "dst_id")]
    )
    return Migration(rows=rows, created=created, new_entries=result.new_entries)


def migrate_documents(
    headers: DataFrame,
    lines: DataFrame,
    xw: DataFrame,
    header_model: str = "stock.picking",
    line_model: str = "stock.move",
    required: Mapping[str, str] | None = None,
) -> tuple[Migration, Migration]:
    """Stock documents and their lines.

    A header is rejected when a required reference (``column -> model``,
    default picking type and locations) does not map. Lines of unmapped
    products are dropped; headers left with no line are rejected too.
    Lines without a location inherit their header's. Returns the header
    and line migrations.
    """
    required = dict(
        required
        or {
            "picking_type_id": "stock.picking.type",
            "location_id": "stock.location",
            "location_dest_id": "stock.location",
        }
    )
    products = entries(xw, "product.product").select(F.col("src_id").alias("product_id"), F.col("dst_id").alias("_prod"))
    kept_lines = lines.join(products, "product_id").drop("_prod")
    with_lines = headers.join(kept_lines.select(F.col("picking_id").alias("id")).distinct(), "id", "left_semi")
    flagged = headers.join(with_lines.select("id", F.lit(True).alias("_has_lines")), "id", "left")
    mapped_checks = flagged
    rules = []
    for column, model in required.items():
        look = entries(xw, model).select(F.col("src_id").alias(f"_rq_{column}"), F.lit(True).alias(f"_ok_{column}"))
        mapped_checks = mapped_checks.join(look, F.col(column) == F.col(f"_rq_{column}"), "left").drop(f"_rq_{column}")
        rules.append((f"unmapped {column}", F.col(f"_ok_{column}").isNull()))
    rules.append(("no lines", F.col("_has_lines").isNull()))
    refs = {c: Reference(m) for c, m in required.items()}
    header_result = migrate_table(mapped_checks, xw, header_model, references=refs, rules=rules)
    drop_cols = ["_has_lines"] + [f"_ok_{c}" for c in required]
    header_result.rows = header_result.rows.drop(*drop_cols)
    header_result.created = header_result.created.drop(*drop_cols)

    header_xw = entries(xw, header_model).unionByName(header_result.new_entries.select("src_id", "dst_id"))
    parents = headers.select(
        F.col("id").alias("picking_id"), F.col("location_id").alias("_h_loc"), F.col("location_dest_id").alias("_h_dest")
    )
    inherited = kept_lines.join(parents, "picking_id", "left").withColumns(
        {
            "location_id": F.coalesce(F.col("location_id"), F.col("_h_loc")),
            "location_dest_id": F.coalesce(F.col("location_dest_id"), F.col("_h_dest")),
        }
    ).drop("_h_loc", "_h_dest")
    live = header_result.rows.filter(F.col("outcome") != "rejected").select(F.col("src_id").alias("picking_id"))
    inherited = inherited.join(live, "picking_id", "left_semi")
    line_result = migrate_table(inherited, xw, line_model)
    line_result.rows = remap_foreign_key(line_result.rows, "picking_id", header_xw, "null")
    line_result.rows = remap_foreign_key(line_result.rows, "product_id", entries(xw, "product.product"), "null")
    for column in ("location_id", "location_dest_id"):
        if column in required:
            line_result.rows = remap_foreign_key(line_result.rows, column, entries(xw, required[column]), "null")
    line_result.created = line_result.rows.filter(F.col("outcome") == "created").select(
        F.col("dst_id").alias("id"),
        *[c for c in line_result.rows.columns if c not in ("src_id", "outcome", "reason", "dst_id")],
    )
    return header_result, line_result


def backfill_referenced(
    lines: DataFrame,
    products: DataFrame,
    xw: DataFrame,
    column: str = "product_id",
    template_model: str = "product.template",
    variant_model: str = "product.product",
    exists_model: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Create products that migrated lines reference but the target lacks, as archived rows.

    A referenced product is missing when it has no entry of
    ``exists_model`` (the variant model unless given). Returns
    ``(created, new_entries)``: one archived template per missing product,
    with ids after the largest mapped template and variant ids, and
    crosswalk entries for both models. When the crosswalk holds no variant
    entries, variant ids follow the template numbering.
    """
    variants = entries(xw, variant_model)
    known = entries(xw, exists_model or variant_model)
    missing = (
        lines.select(F.col(column).alias("src_id"))
        .filter(F.col("src_id").isNotNull())
        .distinct()
        .join(known.select("src_id"), "src_id", "left_anti")
    )
    rows = products.withColumnRenamed("id", "src_id").join(missing, "src_id", "left_semi")
    templates = entries(xw, template_model)
    t_start = next_id(templates)
    v_top = variants.agg(F.max("dst_id")).first()[0]
    v_start = t_start if v_top is None else int(v_top) + 1
    numbered = allocate_ids(rows, 0, "src_id", "_n")
    created = numbered.withColumns(
        {"id": F.col("_n") + F.lit(t_start), "variant_id": F.col("_n") + F.lit(v_start), "active": F.lit(False)}
    ).drop("_n")
    new_entries = created.select(F.lit(template_model).alias("model"), "src_id", F.col("id").alias("dst_id")).unionByName(
        created.select(F.lit(variant_model).alias("model"), "src_id", F.col("variant_id").alias("dst_id"))
    )
    return created.drop("src_id"), new_entries


def migrate_change_history(
    values: DataFrame, message_xw: DataFrame, field_xw: DataFrame, start: int
) -> DataFrame:
    """Tracked old/new value rows whose message and field both map, with new ids in source order."""
    kept = values.join(
        message_xw.select(F.col("src_id").alias("mail_message_id"), F.col("dst_id").alias("_msg")), "mail_message_id"
    ).join(field_xw.select(F.col("src_id").alias("field_id"), F.col("dst_id").alias("_fld")), "field_id")
    numbered = allocate_ids(kept.withColumnRenamed("id", "src_id"), start, "src_id", "dst_id")
    return numbered.withColumn("mail_message_id", F.col("_msg")).withColumn("field_id", F.col("_fld")).drop("_msg", "_fld")


def migrate_followers(followers: DataFrame, xw: DataFrame, models: Sequence[str]) -> DataFrame:
    """Followers of ``models`` remapped, one row per ``(res_model, res_id, partner_id)``.

    Rows whose record or partner does not map are left out. The result
    replaces the followers of those models in the target.
    """
    records = xw.filter(F.col("model").isin(*models)).groupBy("model", "src_id").agg(F.max("dst_id").alias("_rec"))
    partners = entries(xw, "res.partner").select(F.col("src_id").alias("partner_id"), F.col("dst_id").alias("_par"))
    cond = (F.col("res_model") == F.col("_rm")) & (F.col("res_id") == F.col("_rs"))
    mapped = (
        followers.filter(F.col("res_model").isin(*models))
        .join(records.select(F.col("model").alias("_rm"), F.col("src_id").alias("_rs"), "_rec"), cond)
        .join(partners, "partner_id")
        .select("res_model", F.col("_rec").alias("res_id"), F.col("_par").alias("partner_id"))
    )
    return mapped.dropDuplicates(["res_model", "res_id", "partner_id"])


MEMBERSHIP_REASONS = ("no user", "removed", "no group", "existing")


def migrate_memberships(
    src_members: DataFrame,
    src_users: DataFrame,
    src_groups: DataFrame,
    dst_users: DataFrame,
    dst_groups: DataFrame,
    dst_members: DataFrame,
    renames: Mapping[str, str] | None = None,
    removed: Sequence[str] = (),
) -> DataFrame:
    """Source group memberships matched to the target by user login and group external id.

    ``*_members`` hold ``(uid, gid)``; users ``(id, login, active)``;
    groups ``(id, xml_id)``. Group ids are renamed by ``renames`` first.
    Each membership gets ``outcome`` 'added' or 'skipped' and a reason in
    this order: no active target user, group removed, no target group,
    membership already there. Only additions are made.
    """
    renames = dict(renames or {})
    xml = F.col("xml_id")
    for old, new in renames.items():
        xml = F.when(F.col("xml_id") == old, F.lit(new)).otherwise(xml)
    s = (
        src_members.join(src_users.select(F.col("id").alias("uid"), "login"), "uid", "left")
        .join(src_groups.select(F.col("id").alias("gid"), xml.alias("xml_id")), "gid", "left")
    )
    tu = dst_users.filter(F.col("active")).groupBy("login").agg(F.min("id").alias("dst_uid"))
    tg = dst_groups.groupBy("xml_id").agg(F.min("id").alias("dst_gid"))
    have = dst_members.select(F.col("uid").alias("dst_uid"), F.col("gid").alias("dst_gid"), F.lit(True).alias("_have"))
    joined = s.join(tu, "login", "left").join(tg, "xml_id", "left").join(have, ["dst_uid", "dst_gid"], "left")
    reason = (
        F.when(F.col("dst_uid").isNull(), F.lit("no user"))
        .when(F.col("xml_id").isin(*removed) if removed else F.lit(False), F.lit("removed"))
        .when(F.col("dst_gid").isNull(), F.lit("no group"))
        .when(F.col("_have").isNotNull(), F.lit("existing"))
    )
    return joined.select(
        "uid", "gid", "login", "xml_id", "dst_uid", "dst_gid",
        F.when(reason.isNull(), F.lit("added")).otherwise(F.lit("skipped")).alias("outcome"),
        reason.alias("reason"),
    ).dropDuplicates(["uid", "gid"])


def restore_workflow_state(
    src_docs: DataFrame, dst_docs: DataFrame, doc_xw: DataFrame, src_moves: DataFrame, dst_moves: DataFrame, move_xw: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Copy non-draft states from source documents and moves onto their migrated rows.

    Done documents also get their completion date. Done moves with a
    positive done quantity get that quantity and their date. Where the source
    has nothing to give, the target keeps its own value. Returns
    ``(document_patch, move_patch)`` keyed by target id.
    """
    done = (F.col("state") == "done") & (F.col("quantity_done") > 0)
    here = lambda df, *columns: df.select("id", *[F.col(c).alias(f"_{c}") for c in columns])
    d = doc_xw.join(
        src_docs.filter(F.col("state") != "draft").select(F.col("id").alias("src_id"), "state", "date_done"), "src_id"
    ).select(
        F.col("dst_id").alias("id"), "state", F.when(F.col("state") == "done", F.col("date_done")).alias("date_done")
    ).join(here(dst_docs, "date_done"), "id").select("id", "state", F.coalesce("date_done", "_date_done").alias("date_done"))
    m = move_xw.join(
        src_moves.filter(F.col("state") != "draft").select(F.col("id").alias("src_id"), "state", "quantity_done", "date"),
        "src_id",
    ).select(
        F.col("dst_id").alias("id"),
        "state",
        F.when(done, F.col("quantity_done")).alias("quantity"),
        F.when(done, F.col("date")).alias("date"),
        F.coalesce(done, F.lit(False)).alias("picked"),
    ).join(here(dst_moves, "quantity", "date"), "id").select(
        "id", "state", F.coalesce("quantity", "_quantity").alias("quantity"), F.coalesce("date", "_date").alias("date"), "picked"
    )
    return d, m

"""Record-level repairs: message attribution, document names, dimension get-or-create.

* ``reattribute_messages``: messages an import wrote as the administrator
  take the creator and creation time of the record they belong to.
* ``resolve_names``: unnamed documents get their proposed name; a clash
  inside the journal gives refunds ``-R`` and other documents the first
  free numeric suffix ``-2``, ``-3``, ... in id order.
* ``get_or_create``: reuse a target dimension row by key, else create one
  row per distinct key from the first source row.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordbridge.operators import crosswalk as X
from recordbridge.operators.ranking import row_number_in_group, running_sum

REFUND_TYPES = ("out_refund", "in_refund")


def reattribute_messages(
    messages: DataFrame,
    owners: Mapping[str, DataFrame],
    admin_uid: int,
    cutoff: Column,
) -> DataFrame:
    """``(id, create_uid, create_date, reattributed)`` per message.

    A message by ``admin_uid`` created at or after ``cutoff`` takes the
    ``create_uid`` and ``create_date`` of its record; ``owners`` maps a
    model name to its table, which must have ``id`` and ``create_date`` and
    may have ``create_uid``; messages of records without a known creator are left
    as they are. Other messages keep their values. The owner rows of all models are unioned into one
    ``(model, id)`` lookup, joined once.
    """
    parts = []
    for model, table in owners.items():
        creator = F.col("create_uid") if "create_uid" in table.columns else F.lit(None).cast("bigint")
        parts.append(
            table.select(
                F.lit(model).alias("_om"), F.col("id").alias("_oid"), creator.alias("_ouid"), F.col("create_date").alias("_ocd")
            )
        )
    lookup = parts[0]
    for p in parts[1:]:
        lookup = lookup.unionByName(p)
    picked = (F.col("create_uid") == F.lit(admin_uid)) & (F.col("create_date") >= cutoff)
    cond = (F.col("model") == F.col("_om")) & (F.col("res_id") == F.col("_oid"))
    joined = messages.select("id", "model", "res_id", "create_uid", "create_date").join(lookup, cond, "left")
    hit = picked & F.col("_ouid").isNotNull()
    return joined.select(
        "id",
        F.when(hit, F.coalesce(F.col("_ouid"), F.col("create_uid"))).otherwise(F.col("create_uid")).alias("create_uid"),
        F.when(hit, F.coalesce(F.col("_ocd"), F.col("create_date"))).otherwise(F.col("create_date")).alias("create_date"),
        F.coalesce(hit, F.lit(False)).alias("reattributed"),
    )


#: A name that a clash can produce: another name followed by ``-R`` or a number from 2 on.
_SUFFIXED = r"(?s)^(.*)-(R|[2-9]|[1-9][0-9]{1,8})\z"
#: All such endings of a name.
_SUFFIXES = r"(-(R|[2-9]|[1-9][0-9]{1,8}))+\z"


def resolve_names(documents: DataFrame, proposals: DataFrame, group_col: str = "journal_id") -> DataFrame:
    """``(id, name, clash, unresolved)`` for each document with a proposed name.

    ``documents`` holds ``(id, group_col, move_type, name)``; named rows are
    the names already taken in their journal (documents without a journal
    share one). ``proposals`` holds ``(id, proposed)``. Documents are named in
    id order: each takes its proposal if that is free; otherwise refunds take
    ``name-R``, others the first free one of ``name-2``, ``name-3``, ...
    ``clash`` tells that the proposal was taken, ``unresolved`` that a
    refund's ``-R`` name was taken too.

    A proposal can only meet names made from another one where one of the two
    is the other with a suffix. Such documents are named one by one; all
    others are ranked per proposal, spread over many tasks.
    """
    group = [group_col, "base"]
    documents = documents.withColumn(group_col, F.coalesce(F.col(group_col).cast("string"), F.lit("")))
    taken = documents.filter(F.col("name").isNotNull() & ~F.col("name").isin("/", "")).select(group_col, "name").distinct()
    taken = taken.withColumn("parent", F.regexp_extract("name", _SUFFIXED, 1)).withColumn("suffix", F.regexp_extract("name", _SUFFIXED, 2))
    rows = documents.select("id", group_col, "move_type").join(proposals, "id").select(
        "id", group_col, "move_type", F.col("proposed").alias("base")
    )
    bases = rows.select(*group).distinct()
    parents = bases.filter(F.col("base").rlike(_SUFFIXED)).withColumn("parent", F.regexp_extract("base", _SUFFIXED, 1))
    pairs = parents.join(bases.withColumnRenamed("base", "parent"), [group_col, "parent"])
    linked = pairs.select(group_col, F.explode(F.array("base", "parent")).alias("base")).distinct()
    ranked = _names_by_rank(rows.join(linked, group, "left_anti"), taken, group)
    return ranked.unionByName(_names_one_by_one(rows.join(linked, group, "left_semi"), taken, linked, group))


def _names_by_rank(rows: DataFrame, taken: DataFrame, group: list[str]) -> DataFrame:
    """Names where proposals do not meet each other.

    The n-th free suffix is found from the taken ones with a running count
    over a sort, not by trying numbers one by one.
    """
    keys = rows.select(*group).distinct()
    base_taken = taken.select(group[0], F.col("name").alias("base")).withColumn("_base_taken", F.lit(True))
    suffixed = taken.filter(F.col("suffix") != "").select(group[0], F.col("parent").alias("base"), "suffix")
    suffixed = suffixed.join(keys, group, "left_semi")
    refund_taken = suffixed.filter(F.col("suffix") == "R").select(*group).withColumn("_refund_taken", F.lit(True))
    numbers = suffixed.filter(F.col("suffix") != "R").select(*group, F.col("suffix").cast("bigint").alias("k"))

    # Ranks within (journal, base) use range-partitioned running counts, so a
    # base shared by very many documents is spread over many tasks.
    is_refund = F.coalesce(F.col("move_type").isin(*REFUND_TYPES), F.lit(False))
    firsts = rows.groupBy(*group).agg(F.min("id").alias("_first_id")).join(base_taken, group, "left").join(refund_taken, group, "left")
    takes_base = (F.col("id") == F.col("_first_id")) & F.col("_base_taken").isNull()
    ranked = rows.join(firsts, group).withColumn("_takes_base", takes_base)
    first_refunds = ranked.filter(~F.col("_takes_base") & is_refund & F.col("_refund_taken").isNull()).groupBy(*group).agg(
        F.min("id").alias("id")
    ).select("id", F.lit(True).alias("_takes_refund"))
    others = row_number_in_group(ranked.filter(~F.col("_takes_base") & ~is_refund).select(*group, "id"), group, ["id"], "r")
    # Free suffix number r is r + 1 + #{taken k whose gap (k - rank_k - 1) is below r}.
    gaps = row_number_in_group(numbers, group, ["k"], "_j").select(
        *group, (F.col("k") - F.col("_j") - 1).alias("_v"), F.lit(1).alias("_is_gap"), F.lit(None).cast("bigint").alias("id")
    )
    asks = others.select(*group, F.col("r").alias("_v"), F.lit(0).alias("_is_gap"), "id")
    running = running_sum(asks.unionByName(gaps), group, ["_v", "_is_gap"], F.col("_is_gap"), "_below")
    numbered = running.filter(F.col("_is_gap") == 0).select(
        "id", (F.col("_v") + 1 + F.col("_below")).alias("_suffix")
    )
    out = ranked.join(numbered, "id", "left").join(first_refunds, "id", "left")
    name = (
        F.when(F.col("_takes_base"), F.col("base"))
        .when(is_refund, F.concat(F.col("base"), F.lit("-R")))
        .otherwise(F.concat(F.col("base"), F.lit("-"), F.col("_suffix").cast("string")))
    )
    clash = ~F.col("_takes_base")
    return out.select("id", name.alias("name"), clash.alias("clash"), (clash & is_refund & F.col("_takes_refund").isNull()).alias("unresolved"))


def _names_one_by_one(rows: DataFrame, taken: DataFrame, linked: DataFrame, group: list[str]) -> DataFrame:
    """Names where proposals meet each other: one pass in id order per family of names.

    A family is a journal's names that are equal without their suffixes. Its
    taken names come first; Spark sorts, so only the names of one family are held.
    """
    near = taken.select(group[0], "name", F.explode(F.array("name", "parent")).alias("base")).join(linked, group, "left_semi")
    known = near.select(group[0], F.lit(None).cast("bigint").alias("id"), F.lit(None).cast("string").alias("move_type"), F.col("name").alias("base"))
    both = known.distinct().unionByName(rows.select(group[0], "id", "move_type", "base"))
    both = both.select(F.col(group[0]).alias("journal"), F.regexp_replace("base", _SUFFIXES, "").alias("family"), "id", "move_type", "base")

    def name_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        family, names, following = None, set(), {}
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                if family != (row["journal"], row["family"]):
                    family, names, following = (row["journal"], row["family"]), set(), {}
                base = name = row["base"]
                if row["id"] is not None:
                    clash, unresolved = base in names, False
                    if clash and row["move_type"] in REFUND_TYPES:
                        name = f"{base}-R"
                        unresolved = name in names
                    elif clash:
                        k = following.get(base, 2)
                        while f"{base}-{k}" in names:
                            k += 1
                        name, following[base] = f"{base}-{k}", k + 1
                    out.append((row["id"], name, clash, unresolved))
                names.add(name)
            columns = list(zip(*out)) or [()] * 4
            types = [pa.int64(), pa.string(), pa.bool_(), pa.bool_()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["id", "name", "clash", "unresolved"])

    ordered = both.repartition("journal", "family").sortWithinPartitions("journal", "family", "id")
    return ordered.mapInArrow(name_all, "id bigint, name string, clash boolean, unresolved boolean")


def get_or_create(
    source: DataFrame,
    target: DataFrame,
    key: Sequence[str],
    values: Sequence[str],
    order_col: str,
    start: int,
    target_id: str = "id",
) -> tuple[DataFrame, DataFrame]:
    """Map each source key to a target row, creating one row per missing key.

    Returns ``(mapping, created)``: ``mapping`` is ``(*key, dst_id,
    created)`` for every distinct non-null source key; ``created`` holds the
    new target rows, with ``values`` taken from the first source row of the
    key in ``order_col`` order and ids from ``start``. Existing target rows
    are reduced to the highest id per key.
    """
    key = list(key)
    src = source
    for c in key:
        src = src.filter(F.col(c).isNotNull())
    firsts = src.groupBy(*key).agg(
        F.min(order_col).alias("_first"),
        *[F.min_by(F.col(v), F.col(order_col)).alias(v) for v in values],
    )
    existing = target.groupBy(*key).agg(F.max(target_id).alias("dst_id"))
    joined = firsts.join(existing, key, "left")
    todo = joined.filter(F.col("dst_id").isNull()).drop("dst_id")
    created = X.allocate_ids(todo.withColumnRenamed("_first", "src_id"), start, "src_id", "dst_id")
    created = created.select(F.col("dst_id").alias(target_id), *key, *values)
    mapping = (
        joined.filter(F.col("dst_id").isNotNull())
        .select(*key, "dst_id", F.lit(False).alias("created"))
        .unionByName(created.select(*key, F.col(target_id).alias("dst_id"), F.lit(True).alias("created")))
    )
    return mapping, created

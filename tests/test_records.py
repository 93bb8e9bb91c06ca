import datetime as dt
import random

import pytest
from helpers import data_dir, duck_rows
from pyspark.sql import functions as F

from recordbridge.operators import records as R
from recordbridge.plans import records as P


def brute_force_names(named, unnamed):
    """Names assigned one by one in id order, checking the journal each time."""
    taken = {(j, n) for j, n in named}
    out = {}
    for i, j, move_type, base in sorted(unnamed):
        if (j, base) not in taken:
            name = base
        elif move_type in R.REFUND_TYPES:
            name = base + "-R"
        else:
            k = 2
            while (j, f"{base}-{k}") in taken:
                k += 1
            name = f"{base}-{k}"
        taken.add((j, name))
        out[i] = name
    return out


def test_resolve_names_matches_one_by_one(spark):
    rnd = random.Random(7)
    named = [(1, "A"), (1, "A-2"), (1, "A-4"), (2, "A"), (1, "B-3"), (1, "C-R")]
    unnamed = []
    for i in range(100, 160):
        unnamed.append((i, rnd.choice([1, 2]), rnd.choice(["out_invoice", "out_refund"]), rnd.choice(["A", "B", "C", "D"])))
    docs = spark.createDataFrame(
        [(10 + n, j, "out_invoice", name) for n, (j, name) in enumerate(named)] + [(i, j, t, "/") for i, j, t, _ in unnamed],
        "id bigint, journal_id bigint, move_type string, name string",
    )
    props = spark.createDataFrame([(i, b) for i, _, _, b in unnamed], "id bigint, proposed string")
    got = {r.id: r.name for r in R.resolve_names(docs, props).collect()}
    # Non-refunds never clash with each other or with existing names.
    want = brute_force_names(named, unnamed)
    assert got == want


def test_resolve_names_with_one_crowded_base(spark):
    rnd = random.Random(13)
    # One base proposed for 400 documents, with scattered suffixes already taken.
    named = [(1, "A")] + [(1, f"A-{k}") for k in sorted(rnd.sample(range(2, 500), 120))] + [(1, "A-R")]
    unnamed = [(i, 1, rnd.choice(["out_invoice", "out_invoice", "out_refund"]), "A") for i in range(1000, 1400)]
    docs = spark.createDataFrame(
        [(10 + n, j, "out_invoice", name) for n, (j, name) in enumerate(named)] + [(i, j, t, "/") for i, j, t, _ in unnamed],
        "id bigint, journal_id bigint, move_type string, name string",
    )
    props = spark.createDataFrame([(i, b) for i, _, _, b in unnamed], "id bigint, proposed string")
    got = {r.id: r.name for r in R.resolve_names(docs, props).collect()}
    want = brute_force_names(named, [u for u in unnamed if u[2] != "out_refund"])
    assert {i: n for i, n in got.items() if i in want} == want
    assert all(got[i] == "A-R" for i, _, t, _ in unnamed if t == "out_refund")


def test_resolve_name_conflicts_job(spark):
    out = P.resolve_name_conflicts(spark, data_dir("sf0.001"))
    rows = out.collect()
    assert len(rows) == len({r.id for r in rows})
    assert all(r.name and r.name != "/" for r in rows)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_unnamed_target_moves_take_their_source_names(spark, scale):
    folder = data_dir(scale)
    _, moves = duck_rows(folder, """
        WITH s AS (SELECT m.dst_id, arg_max(a.name, a.id) AS name FROM id_map m JOIN account_move a ON a.id = m.src_id
                   WHERE m.model = 'account.move' GROUP BY m.dst_id)
        SELECT t.id, t.journal_id, t.move_type, t.name, s.name FROM target_account_move t LEFT JOIN s ON s.dst_id = t.id
    """)
    free = (None, "", "/")
    named = [(j, n) for _, j, _, n, _ in moves if n not in free]
    types = ("out_invoice", "in_invoice", "out_refund", "in_refund")
    want = brute_force_names(named, [(i, j, t, s) for i, j, t, n, s in moves if n in free and s not in free and t in types])
    assert {r.id: r.name for r in P.resolve_name_conflicts(spark, folder).collect()} == want
    assert want


def test_proposals_that_meet_each_other(spark):
    rnd = random.Random(5)
    named = [(1, "A-02"), (1, "A-3"), (1, "B"), (None, "A")]
    names = ["A", "A-2", "A-2-2", "A-R", "B", "B-3", "C-4"]
    unnamed = [(i, rnd.choice([1, None]), rnd.choice(["out_invoice", "in_refund"]), rnd.choice(names)) for i in range(100, 180)]
    docs = spark.createDataFrame(
        [(10 + n, j, "out_invoice", name) for n, (j, name) in enumerate(named)] + [(i, j, t, None) for i, j, t, _ in unnamed],
        "id bigint, journal_id bigint, move_type string, name string",
    )
    props = spark.createDataFrame([(i, b) for i, _, _, b in unnamed], "id bigint, proposed string")
    got = {r.id: r for r in R.resolve_names(docs, props).collect()}
    assert {i: r.name for i, r in got.items()} == brute_force_names(named, [(i, j, t, b) for i, j, t, b in unnamed])
    taken = set(named)
    for i, j, _, base in unnamed:
        assert got[i].clash == ((j, base) in taken)
        assert got[i].unresolved == ((j, got[i].name) in taken)
        taken.add((j, got[i].name))


def test_reattribute_messages(spark):
    msgs = spark.createDataFrame(
        [(1, "account.move", 5, 2, dt.datetime(2025, 3, 1)), (2, "account.move", 5, 7, dt.datetime(2025, 3, 1)),
         (3, "sale.order", 9, 2, dt.datetime(2025, 3, 1)), (4, "account.move", 5, 2, dt.datetime(2024, 3, 1)),
         (5, "account.move", 99, 2, dt.datetime(2025, 3, 1))],
        "id bigint, model string, res_id bigint, create_uid bigint, create_date timestamp_ntz",
    )
    moves = spark.createDataFrame([(5, 11, dt.datetime(2021, 1, 1))], "id bigint, create_uid bigint, create_date timestamp_ntz")
    orders = spark.createDataFrame([(9, dt.datetime(2022, 2, 2))], "id bigint, create_date timestamp_ntz")
    out = R.reattribute_messages(msgs, {"account.move": moves, "sale.order": orders}, 2, F.lit(dt.datetime(2025, 1, 1)))
    got = sorted(tuple(r) for r in out.collect())
    assert got == [
        (1, 11, dt.datetime(2021, 1, 1), True), (2, 7, dt.datetime(2025, 3, 1), False),
        (3, 2, dt.datetime(2025, 3, 1), False), (4, 2, dt.datetime(2024, 3, 1), False),
        (5, 2, dt.datetime(2025, 3, 1), False),
    ]


def test_reattribute_messages_job(spark):
    folder = data_dir("odd")
    out = P.reattribute_messages(spark, folder)
    assert out.count() == spark.read.parquet(f"{folder}/mail_message.parquet").count()


def test_get_or_create(spark):
    src = spark.createDataFrame([(1, "x", "first"), (2, "y", "a"), (3, "y", "b"), (4, None, "n"), (5, "z", "c")],
                                "id bigint, code string, label string")
    dim = spark.createDataFrame([(100, "x", "old"), (101, "x", "old2")], "id bigint, code string, label string")
    mapping, created = R.get_or_create(src, dim, ["code"], ["label"], "id", 500)
    assert sorted(tuple(r) for r in mapping.collect()) == [("x", 101, False), ("y", 500, True), ("z", 501, True)]
    assert sorted(tuple(r) for r in created.collect()) == [(500, "y", "a"), (501, "z", "c")]


def test_creators_are_users_of_the_new_version(spark):
    from recordbridge.plans import records as P
    from recordbridge.sources.snapshot import read_table

    folder = data_dir("sf0.001")
    found = P.reattribute_messages(spark, folder)
    users = {r.dst_id for r in read_table(spark, folder, "id_map").where("model = 'res.users'").collect()} | {P.ADMIN_UID}
    assert {r.create_uid for r in found.select("create_uid").distinct().collect()} <= users | {None}
    assert found.where("reattributed").count() > 0 and found.count() == read_table(spark, folder, "mail_message").count()

import datetime as dt

from pyspark.sql import functions as F

from recordbridge.operators import audit as A
from recordbridge.operators import crosswalk as X
from recordbridge.operators import migrate_more as M

XW = "model string, src_id bigint, dst_id bigint"


def rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_migrate_attachments(spark):
    # Made-up attachments: one mapped already, one empty, one with an unmapped owner, one to create.
    att = spark.createDataFrame(
        [(1, "res.partner", 10, "binary", b"x"), (2, "res.partner", 10, "binary", b""),
         (3, "res.partner", 99, "binary", b"y"), (4, "sale.order", 5, "binary", b"z"), (5, "res.partner", 10, "url", None)],
        "id bigint, res_model string, res_id bigint, type string, datas binary",
    )
    xw = spark.createDataFrame([("ir.attachment", 1, 500), ("res.partner", 10, 110), ("sale.order", 5, 105)], XW)
    out = M.migrate_attachments(att, xw)
    assert rows(out.rows, "src_id", "outcome", "reason", "dst_id", "res_id") == [
        (1, "skipped", None, 500, 110), (2, "rejected", "empty", None, 110),
        (3, "created", None, 501, None), (4, "created", None, 502, 105),
    ]


def test_migrate_documents(spark):
    headers = spark.createDataFrame(
        [(1, 7, 20, 21), (2, 8, 20, 21), (3, 7, 20, 21)],
        "id bigint, picking_type_id bigint, location_id bigint, location_dest_id bigint",
    )
    lines = spark.createDataFrame(
        [(11, 1, 100, None, None), (12, 1, 101, 20, 21), (13, 2, 100, None, None), (14, 3, 101, None, None)],
        "id bigint, picking_id bigint, product_id bigint, location_id bigint, location_dest_id bigint",
    )
    xw = spark.createDataFrame(
        [("stock.picking.type", 7, 70), ("stock.location", 20, 200), ("stock.location", 21, 210), ("product.product", 100, 1000)], XW
    )
    heads, moves = M.migrate_documents(headers, lines, xw)
    assert rows(heads.rows, "src_id", "outcome", "reason") == [
        (1, "created", None), (2, "rejected", "unmapped picking_type_id"), (3, "rejected", "no lines"),
    ]
    assert rows(moves.rows, "src_id", "outcome", "picking_id", "product_id", "location_id", "location_dest_id") == [
        (11, "created", 1, 1000, 200, 210),
    ]


def test_backfill_referenced(spark):
    lines = spark.createDataFrame([(1, 5), (2, 6), (3, 6), (4, None)], "id bigint, product_id bigint")
    products = spark.createDataFrame([(5, "a"), (6, "b")], "id bigint, name string")
    xw = spark.createDataFrame([("product.product", 5, 50), ("product.template", 5, 40)], XW)
    created, new = M.backfill_referenced(lines, products, xw)
    assert rows(created, "id", "variant_id", "name", "active") == [(41, 51, "b", False)]
    assert rows(new, "model", "src_id", "dst_id") == [("product.product", 6, 51), ("product.template", 6, 41)]


def test_change_history_and_followers(spark):
    values = spark.createDataFrame([(1, 10, 100, "a", "b"), (2, 11, 100, "c", "d"), (3, 10, 101, "e", "f")],
                                   "id bigint, mail_message_id bigint, field_id bigint, old_value string, new_value string")
    msg = spark.createDataFrame([(10, 1000)], "src_id bigint, dst_id bigint")
    fld = spark.createDataFrame([(100, 900)], "src_id bigint, dst_id bigint")
    out = M.migrate_change_history(values, msg, fld, 1)
    assert rows(out, "src_id", "dst_id", "mail_message_id", "field_id") == [(1, 1, 1000, 900)]
    followers = spark.createDataFrame(
        [("sale.order", 1, 7), ("sale.order", 2, 7), ("sale.order", 1, 8), ("account.move", 1, 7), ("sale.order", 3, 7)],
        "res_model string, res_id bigint, partner_id bigint",
    )
    xw = spark.createDataFrame([("sale.order", 1, 10), ("sale.order", 2, 10), ("res.partner", 7, 70), ("res.partner", 8, 70)], XW)
    assert rows(M.migrate_followers(followers, xw, ["sale.order"]), "res_model", "res_id", "partner_id") == [("sale.order", 10, 70)]


def test_memberships(spark):
    src_members = spark.createDataFrame([(1, 10), (1, 11), (2, 10), (3, 12), (1, 13)], "uid bigint, gid bigint")
    src_users = spark.createDataFrame([(1, "ann", True), (2, "bob", True), (3, "cy", True)], "id bigint, login string, active boolean")
    src_groups = spark.createDataFrame([(10, "base.user"), (11, "old.x"), (12, "gone"), (13, "nowhere")], "id bigint, xml_id string")
    dst_users = spark.createDataFrame([(101, "ann", True), (103, "cy", True)], "id bigint, login string, active boolean")
    dst_groups = spark.createDataFrame([(510, "base.user"), (511, "new.x")], "id bigint, xml_id string")
    dst_members = spark.createDataFrame([(101, 510)], "uid bigint, gid bigint")
    out = M.migrate_memberships(src_members, src_users, src_groups, dst_users, dst_groups, dst_members,
                                renames={"old.x": "new.x"}, removed=["gone"])
    assert rows(out, "uid", "gid", "outcome", "reason") == [
        (1, 10, "skipped", "existing"), (1, 11, "added", None), (1, 13, "skipped", "no group"),
        (2, 10, "skipped", "no user"), (3, 12, "skipped", "removed"),
    ]


def test_restore_workflow_state(spark):
    t = dt.datetime(2024, 5, 1)
    docs = spark.createDataFrame([(1, "done", t), (2, "draft", None), (3, "assigned", None)], "id bigint, state string, date_done timestamp")
    moves = spark.createDataFrame([(11, "done", 9.0, 5.0, t), (12, "done", 3.0, 0.0, t), (13, "draft", 1.0, None, t)],
                                  "id bigint, state string, product_uom_qty double, quantity_done double, date timestamp")
    dxw = spark.createDataFrame([(1, 101), (2, 102), (3, 103)], "src_id bigint, dst_id bigint")
    mxw = spark.createDataFrame([(11, 111), (12, 112), (13, 113)], "src_id bigint, dst_id bigint")
    there = dt.datetime(2023, 1, 1)
    dst_docs = spark.createDataFrame([(101, None), (102, None), (103, there)], "id bigint, date_done timestamp")
    dst_moves = spark.createDataFrame([(111, None, None), (112, 4.0, there), (113, None, None)], "id bigint, quantity double, date timestamp")
    d, m = M.restore_workflow_state(docs, dst_docs, dxw, moves, dst_moves, mxw)
    assert rows(d, "id", "state", "date_done") == [(101, "done", t), (103, "assigned", there)]
    assert rows(m, "id", "state", "quantity", "picked") == [(111, "done", 5.0, True), (112, "done", 4.0, False)]


def test_sync_links(spark):
    src = spark.createDataFrame([(1, 5), (1, 6), (2, 5), (3, 5)], "owner bigint, value bigint")
    dst = spark.createDataFrame([(10, 50), (10, 70), (20, 70), (99, 70)], "owner bigint, value bigint")
    oxw = spark.createDataFrame([(1, 10), (2, 20)], "src_id bigint, dst_id bigint")
    vxw = spark.createDataFrame([(5, 50), (6, 60)], "src_id bigint, dst_id bigint")
    assert rows(X.sync_links(src, dst, oxw, vxw), "owner", "value", "action") == [
        (10, 60, "add"), (10, 70, "remove"), (20, 50, "add"), (20, 70, "remove"),
    ]


def test_audit_parity(spark):
    src = spark.createDataFrame([(1, 2), (2, 5), (3, None)], "id bigint, create_uid bigint")
    dst = spark.createDataFrame([(11, 2), (12, 9), (13, 1)], "id bigint, create_uid bigint")
    xw = spark.createDataFrame([(1, 11), (2, 12), (3, 13)], "src_id bigint, dst_id bigint")
    users = spark.createDataFrame([(2, 2), (5, 6)], "src_id bigint, dst_id bigint")
    assert tuple(A.audit_parity(src, dst, xw, users).first()) == ("create_uid", 2, 1, "warn")

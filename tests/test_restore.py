import pytest
from helpers import assert_same_rows, data_dir

from recordbridge.operators.links import link_changes
from recordbridge.plans import restore as P

CASES = [
    ("sync_product_taxes", P.sync_product_taxes, P.SYNC_PRODUCT_TAXES_SQL),
    ("repair_order_taxes", P.repair_order_taxes, P.REPAIR_ORDER_TAXES_SQL),
    ("restore_invoice_headers", P.restore_invoice_headers, P.RESTORE_INVOICE_HEADERS_SQL),
    ("restore_authorship", P.restore_authorship, P.RESTORE_AUTHORSHIP_SQL),
    ("reference_integrity", P.reference_integrity, P.REFERENCE_INTEGRITY_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, scale, name, job, sql):
    assert assert_same_rows(job(spark, data_dir(scale)), data_dir(scale), sql) > 0


def test_link_changes_once_and_twice(spark):
    links = lambda *rows: spark.createDataFrame(list(rows), "owner long, value long")
    want, have = links((1, 1), (1, 1), (1, 2), (2, None), (3, 3)), links((1, 2), (4, 4), (4, 4), (None, 1))
    changes = {tuple(r) for r in link_changes(want, have).collect()}
    assert changes == {(1, 1, "add"), (3, 3, "add"), (4, 4, "remove")}
    assert link_changes(want, want).count() == 0

import pytest
from helpers import assert_same_rows, data_dir

from recordbridge.plans import operations as P


@pytest.mark.parametrize("job, sql", [(P.inventory_summary, P.INVENTORY_SUMMARY_SQL), (P.payroll_summary, P.PAYROLL_SUMMARY_SQL), (P.get_or_create, P.GET_OR_CREATE_SQL)])
@pytest.mark.parametrize("scale", ["sf0.01", "sf0.001"])
def test_matches_sql(spark, job, sql, scale):
    assert assert_same_rows(job(spark, data_dir(scale)), data_dir(scale), sql) > 0


@pytest.mark.parametrize("job", [
    P.low_stock_alerts, P.stock_valuation, P.headcount, P.leave_summary, P.crm_opportunities, P.production_analysis,
    P.material_consumption, P.bom_overview, P.production_efficiency,
])
def test_reports_on_odd_rows(spark, job):
    assert job(spark, data_dir("odd")).count() > 0


def test_stock_documents_need_their_type_and_locations(spark):
    rows = P.migrate_documents(spark, data_dir("sf0.01"))
    assert rows.where("outcome = 'created' and (picking_type_id is null or location_id is null)").count() == 0
    assert {"created", "skipped", "rejected"} >= {r.outcome for r in rows.select("outcome").distinct().collect()}


def test_changes_and_memberships(spark):
    folder = data_dir("sf0.01")
    changes = P.migrate_change_history(spark, folder)
    assert changes.count() == changes.select("dst_id").distinct().count() > 0
    members = P.migrate_memberships(spark, folder)
    assert members.where("outcome = 'added' and (dst_uid is null or dst_gid is null)").count() == 0


def test_no_attachment_is_created_empty(spark):
    rows = P.migrate_attachments(spark, data_dir("sf0.01"))
    assert rows.where("reason = 'empty' and outcome <> 'rejected'").count() == 0
    assert P.restore_workflow_state(spark, data_dir("sf0.01")).where("state = 'draft'").count() == 0


def test_removed_groups_have_their_reason(spark):
    found = P.migrate_memberships(spark, data_dir("sf0.01"))
    assert found.where("xml_id = 'base.group_private_addresses' and reason not in ('removed', 'no user')").count() == 0
    assert found.where("reason = 'removed'").count() > 0

"""Each job against its reference SQL in DuckDB, on the small tables and the odd copy
(nulls, repeated rows and repeated keys)."""

import os

import pytest

from ledgerlens import jobs
from ledgerlens.operators import audits_sql, calendar_sql, chart_sql
from ledgerlens.sources import ledger_sql
from tests.compare import assert_same

CASES = {
    "ledger_ingest": ledger_sql.LEDGER_INGEST_SQL,
    "posting_validation": ledger_sql.POSTING_VALIDATION_SQL,
    "ledger_scan": ledger_sql.LEDGER_SCAN_SQL,
    "finance_book_filter": ledger_sql.FINANCE_BOOK_FILTER_SQL,
    "cost_center_project_filter": ledger_sql.COST_CENTER_PROJECT_FILTER_SQL,
    "dimension_filter": ledger_sql.DIMENSION_FILTER_SQL,
    "period_assignment": ledger_sql.PERIOD_ASSIGNMENT_SQL,
    "voucher_balance_check": audits_sql.VOUCHER_BALANCE_CHECK_SQL,
    "cancelled_voucher_audit": audits_sql.CANCELLED_VOUCHER_AUDIT_SQL,
    "late_postings": audits_sql.LATE_POSTINGS_SQL,
    "trial_balance": audits_sql.TRIAL_BALANCE_SQL,
    "daily_account_balances": audits_sql.DAILY_ACCOUNT_BALANCES_SQL,
    "fiscal_year_closing_status": audits_sql.FISCAL_YEAR_CLOSING_STATUS_SQL,
    "account_tree": chart_sql.ACCOUNT_TREE_SQL,
    "account_scan": chart_sql.ACCOUNT_SCAN_SQL,
    "chart_validation": chart_sql.CHART_VALIDATION_SQL,
    "schedule_map": chart_sql.SCHEDULE_MAP_SQL,
    "schedule_tag_cleanup": chart_sql.SCHEDULE_TAG_CLEANUP_SQL,
    "schedule_tag_audit": chart_sql.SCHEDULE_TAG_AUDIT_SQL,
    "schedule_subtrees": chart_sql.SCHEDULE_SUBTREES_SQL,
    "company_tree": chart_sql.COMPANY_TREE_SQL,
    "fiscal_periods": calendar_sql.FISCAL_PERIODS_SQL,
    "date_range_periods": calendar_sql.DATE_RANGE_PERIODS_SQL,
    "fiscal_year_validation": calendar_sql.FISCAL_YEAR_VALIDATION_SQL,
}


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, name, folder_name):
    from tests.conftest import data_root
    folder = os.path.join(data_root(), folder_name)
    assert_same(getattr(jobs, name)(spark, folder), folder, CASES[name])

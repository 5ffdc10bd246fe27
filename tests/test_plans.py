"""Physical plans: what reaches the scan, where the shuffles are, no Python in the hot path."""

import uuid

from ledgerlens.operators.balances import compute_balances, request_lines, bucket_totals
from ledgerlens.operators.calendar import period_cuts, request_periods
from ledgerlens.session import checkpoint_dir
from ledgerlens.sources import ledger
from ledgerlens.sources.tables import read_tables
from ledgerlens.spec import default_request


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_ledger_aggregation_plan(spark, sf_small):
    t = read_tables(spark, sf_small)
    req = default_request()
    periods = request_periods(t.companies, t.fiscal_years, req)
    plan = _plan(bucket_totals(request_lines(t, req), period_cuts(periods)))
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
    # Only the needed ledger columns are read.
    scan = [line for line in plan.splitlines() if "gl_postings" in line][0]
    assert "remarks" not in scan and "party" not in scan


def test_reports_prune_the_clean_table(spark, sf_small):
    t = read_tables(spark, sf_small)
    root = f"{checkpoint_dir(spark).rstrip('/')}/tests/plan/{uuid.uuid4().hex}"
    ledger.ingest(t, root + "/clean", root + "/quarantine")
    tc = read_tables(spark, sf_small, clean_path=root + "/clean")
    req = default_request()
    periods = request_periods(tc.companies, tc.fiscal_years, req)
    last = periods.agg({"to_date": "max"}).first()[0]
    lines = request_lines(tc.up_to(last), req)
    plan = _plan(bucket_totals(lines, period_cuts(periods)))
    assert "PartitionFilters: [isnotnull(posting_year" in plan
    assert "LessThanOrEqual(posting_date" in plan
    # Partial aggregation happens before the only exchange of ledger rows.
    assert plan.count("HashAggregate") >= 2
    b = compute_balances(tc, req)
    b_raw = compute_balances(t, req)
    from tests.compare import rows_of
    assert rows_of(b.leaf) == rows_of(b_raw.leaf)

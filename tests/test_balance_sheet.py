from ledgerlens import jobs
from ledgerlens.plans.statement_sql import BALANCE_SHEET_SQL
from tests.compare import assert_same


def test_balance_sheet_matches_sql(spark, sf_mid):
    assert_same(jobs.balance_sheet(spark, sf_mid), sf_mid, BALANCE_SHEET_SQL)

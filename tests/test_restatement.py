"""Statements as filed: worked by hand, and against a ledger cut off at the filing."""

import datetime as dt

from pyspark.sql import functions as F

from ledgerlens.plans import statement as st
from ledgerlens.plans.restatement import balance_sheet_restatement
from ledgerlens.sources.tables import read_tables
from ledgerlens.spec import ReportRequest
from tests.builders import account, calendar_years, company, posting, tables

CO = "Restated Co."


def test_late_cancelled_and_corrected_lines(spark):
    """2023 is filed at the end of 2024-03-30."""
    chart = [account(CO, "1 Assets", None, "Asset", True), account(CO, "11 Cash", "1 Assets", "Asset", False),
             account(CO, "2 Loans", None, "Liability", False)]

    def line(debit, seen, **extra):
        return posting(CO, "11 Cash", "2023-05-01", debit=debit, modified=dt.datetime.fromisoformat(seen), **extra)

    cancelled, corrected = line(100, "2023-05-01"), line(20, "2023-05-01")
    gl = [cancelled, cancelled | {"is_cancelled": True, "modified": dt.datetime(2024, 6, 1)},
          corrected, dict(corrected), corrected | line(25, "2024-03-31", entry_id=corrected["entry_id"]),
          line(3, "2024-03-30T23:59:59"), line(4, "2024-03-31"), line(1000, "2023-05-01", finance_book="Tax")]
    t = tables(spark, gl, chart, [company(CO)], calendar_years(CO, 2023, 2024))
    found = balance_sheet_restatement(t, ReportRequest(first_year=2023, last_year=2023)).collect()
    got = {(r.row_kind, r.account): (r.filed, r.current, r.change) for r in found}
    changed, nothing = (123, 32, -91), (0, 0, 0)
    assert got == {("account", "1 Assets"): changed, ("account", "11 Cash"): changed, ("account", "2 Loans"): nothing,
                   ("section_total", None): got["section_total", None], ("provisional", None): changed,
                   ("total_credit", None): changed}
    assert len(found) == 7


def test_equals_the_ledger_cut_off_at_the_filing(spark, odd_dir):
    t, request = read_tables(spark, odd_dir), ReportRequest(first_year=2022, last_year=2022)
    columns = ["company", "period_idx", "row_kind", "root_type", "account"]
    found = balance_sheet_restatement(t, request).cache()
    for end in (dt.date(2022, 12, 31), dt.date(2023, 6, 30)):
        years = t.years().where((F.year("year_start_date") == 2022) & (F.col("year_end_date") == F.lit(end)))
        filing = F.lit(dt.datetime.combine(end, dt.time()) + dt.timedelta(days=91)).cast("timestamp_ntz")
        cut = st.statement(t.with_(gl=t.gl.where(F.col("modified") < filing)), request)
        want = cut.join(years.select("company").distinct(), "company", "left_semi").select(*columns, "amount")
        got = found.join(years.select("company").distinct(), "company", "left_semi").select(*columns, "filed")
        assert got.count() == want.count() > 0 and got.exceptAll(want).count() == 0
    today = st.statement(t, request).select(*columns, "amount")
    assert found.select(*columns, "current").exceptAll(today).count() == 0
    assert found.where("change <> 0").count() > 0

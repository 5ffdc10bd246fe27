"""Ready-to-run jobs: each takes a session and a ledger folder and returns a DataFrame.

The folder holds the input tables as ``{name}.parquet``. Unless a docstring says
otherwise a job uses the default request: every company, its fiscal years
starting in 2021 to 2023 as three yearly periods, accumulated values, and clean
lines without a finance book or in the company's default book.

Jobs that write (ingest, merges, exports, streams) write under a fresh folder
inside the session's shared checkpoint folder and return what they wrote, read
back.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerlens.functions.bounded import broadcast_if_bounded
from ledgerlens.operators import audits, calendar, chart, closing, companies, currency, filters
from ledgerlens.operators import master, requests, summary
from ledgerlens.operators.balances import (compute_balances, hierarchy_rollup as _rollup,
                                           opening_rollup, request_lines,
                                           section_totals as _sections)
from ledgerlens.plans import (ageing, consolidation, dimensions, income, queue, reconciliation, restatement,
                              schedules, statement as st, views, vouchers, year_end)
from ledgerlens.session import checkpoint_dir
from ledgerlens.sources import export, ledger, repair
from ledgerlens.sources.tables import Tables, read_tables
from ledgerlens.spec import default_request
from ledgerlens.streaming import ledger_stream
from ledgerlens.streaming.deliveries import Deliveries

LEDGER_FROM = dt.date(2018, 1, 1)
LEDGER_TO = dt.date(2025, 12, 31)
DATE_RANGE = dict(period_start=dt.date(2021, 4, 1), period_end=dt.date(2023, 9, 30),
                  first_year=None, last_year=None)
TAGS_INSTANT = dt.datetime(2023, 12, 31, 23, 59, 59, 999999)
PRESENTATION_CURRENCY = "USD"
REQUESTED_BOOK = "Tax Book"
COST_CENTERS = ("Main - HPH", "Sales - HPH")
PROJECTS = ("PROJ-HPH-0001", "PROJ-HPH-0002")
BRANCHES = ("Lakeside", "Harbor Point")


def _tables(spark: SparkSession, folder: str) -> Tables:
    return read_tables(spark, folder)


def _scratch(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a writing job, inside the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/ledgerlens/{name}/{uuid.uuid4().hex}"


def _long(spark, folder, **changes):
    t = _tables(spark, folder)
    return st.statement(t, default_request(**changes)), t


def _sheet_view(long: DataFrame, cols: list[str]) -> DataFrame:
    return long.select(*cols)


STMT_COLS = ["company", "period_idx", "row_kind", "root_type", "account", "account_name",
             "indent", "amount"]


# ---------------------------------------------------------------- ingest and ledger lines

def ledger_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Write the clean ledger and the quarantine; return the clean ledger read back."""
    t = _tables(spark, folder)
    root = _scratch(spark, "ledger_ingest")
    ledger.ingest(t, f"{root}/clean", f"{root}/quarantine")
    return ledger.read_clean(spark, f"{root}/clean")


def posting_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Write the quarantine (current non-cancelled lines that cannot be reported, with the
    first failed check) and return it read back."""
    found = ledger.quarantine(_tables(spark, folder))
    path = _scratch(spark, "posting_validation")
    found.write.mode("overwrite").parquet(path)
    return spark.read.schema(found.schema).parquet(path)


def quarantine_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Write quarantined lines whose account differs from one in the chart only by case or white
    space as clean ones; return what was found for every line with an unknown account."""
    path = _scratch(spark, "quarantine_repair")
    repair.repair_quarantine(_tables(spark, folder), path)
    return spark.read.parquet(f"{path}/repairs")


def ledger_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Clean lines up to each company's report end, no lower bound, default-book filter."""
    t = _tables(spark, folder)
    req = default_request()
    periods = calendar.request_periods(t.companies, t.fiscal_years, req, t.years())
    end = periods.groupBy("company").agg(F.max("to_date").alias("_end"))
    lines = request_lines(t, req, extra=("entry_id",))
    return (lines.join(broadcast_if_bounded(end), "company")
            .where(F.col("posting_date") <= F.col("_end"))
            .select("entry_id", "company", "account", "posting_date", "debit", "credit"))


def finance_book_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Clean lines without a book, in Tax Book, or in the company's default book."""
    t = _tables(spark, folder)
    lines = ledger.clean_lines(t, ["entry_id", "company", "finance_book"])
    return (filters.finance_book_filter(lines, t.companies, REQUESTED_BOOK, True)
            .select("entry_id", "company", "finance_book"))


def cost_center_project_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Clean lines in the listed cost centres and projects."""
    t = _tables(spark, folder)
    lines = ledger.clean_lines(t, ["entry_id", "company", "cost_center", "project"])
    return (filters.cost_center_project_filter(lines, COST_CENTERS, PROJECTS)
            .select("entry_id", "company", "cost_center", "project"))


def dimension_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Clean lines of the listed branches."""
    t = _tables(spark, folder)
    lines = ledger.clean_lines(t, ["entry_id", "company", "branch"])
    return filters.dimension_filter(lines, {"branch": BRANCHES}).select(
        "entry_id", "company", "branch")


def period_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Clean lines placed in the date-range periods or brought-forward buckets."""
    t = _tables(spark, folder)
    req = default_request(**DATE_RANGE)
    periods = calendar.date_range_periods(t.companies, t.fiscal_years, req, t.years())
    lines = request_lines(t, req, extra=("entry_id",))
    return calendar.period_assignment(lines, periods).select(
        "entry_id", "company", "posting_date", "period_idx")


def voucher_balance_check(spark: SparkSession, folder: str) -> DataFrame:
    """Vouchers whose current lines do not balance."""
    t = _tables(spark, folder)
    live = ledger.live_lines(t, ["company", "voucher_no", "debit", "credit"])
    return audits.voucher_balance_check(live)


def cancelled_voucher_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Cancelled vouchers and whether their reversals net them to zero."""
    t = _tables(spark, folder)
    cur = ledger.current_versions(t.gl, ["company", "voucher_no", "debit", "credit",
                                         "is_cancelled", "modified"])
    return audits.cancelled_voucher_audit(cur)


def late_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Clean lines written after the end of the fiscal year they post into."""
    t = _tables(spark, folder)
    clean = ledger.clean_lines(t, ["entry_id", "company", "account", "posting_date",
                                   "created_at"])
    years = t.years()
    return audits.late_postings(clean, years)


def trial_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Opening, debits, credits and closing per account and fiscal year, every book."""
    t = _tables(spark, folder)
    clean = ledger.clean_lines(t, ["company", "account", "posting_date"])
    years = t.years()
    accounts = (t.nodes().where(~F.col("is_group"))
                .join(t.companies.select("company"), "company", "left_semi")
                .select("company", "account"))
    return audits.trial_balance(clean, years, accounts, LEDGER_FROM, LEDGER_TO)


def daily_account_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Running balance of every account on the days it moves, every book."""
    t = _tables(spark, folder)
    return audits.daily_account_balances(
        ledger.clean_lines(t, ["company", "account", "posting_date"]))


def fiscal_year_closing_status(spark: SparkSession, folder: str) -> DataFrame:
    """Which fiscal years were closed by a period closing voucher, and their profit."""
    t = _tables(spark, folder)
    clean = ledger.clean_lines(t, ["company", "account", "posting_date", "voucher_type"])
    years = t.years()
    return audits.fiscal_year_closing_status(clean, t.nodes(), years,
                                             LEDGER_FROM, LEDGER_TO)


def ledger_profile_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate per-company, per-year profile of the clean ledger."""
    t = _tables(spark, folder)
    clean = ledger.clean_lines(t, ["company", "posting_date", "voucher_no", "party"])
    return audits.ledger_profile_approx(clean)


# ---------------------------------------------------------------- master data

def account_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Ancestor pairs with distances and depth across all charts."""
    return chart.account_tree(_tables(spark, folder).chart)


def account_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Asset, liability and equity accounts with their natural side."""
    return chart.account_scan(_tables(spark, folder).chart)


def chart_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Missing parents, cycles, unreachable accounts and inconsistent root types."""
    return chart.chart_validation(_tables(spark, folder).chart)


def schedule_map(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored schedule tag, across all companies."""
    return chart.schedule_map(_tables(spark, folder).chart)


def schedule_tag_cleanup(spark: SparkSession, folder: str) -> DataFrame:
    """Tags cleared where they cannot apply."""
    return chart.schedule_tag_cleanup(_tables(spark, folder).chart)


def schedule_tag_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Tags outside SCHED 1 to SCHED 23 and tags on non-groups."""
    return chart.schedule_tag_audit(_tables(spark, folder).chart)


def schedule_subtrees(spark: SparkSession, folder: str) -> DataFrame:
    """Each non-group sheet account's nearest tagged non-root ancestor group."""
    t = _tables(spark, folder)
    return chart.schedule_subtrees(t.chart, t.nodes())


def company_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Every company with each ancestor in its group."""
    return companies.company_tree(_tables(spark, folder).companies)


def account_master_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Write the chart with every accepted edit applied; return it read back."""
    t = _tables(spark, folder)
    root = _scratch(spark, "account_master_merge")
    master.write_current_chart(t.chart, t.edits, f"{root}/chart", f"{root}/rejected")
    return spark.read.parquet(f"{root}/chart").select(*master.CHART_COLUMNS)


def account_tags_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Schedule tags as they stood at the end of 2023."""
    t = _tables(spark, folder)
    return master.account_tags_as_of(t.chart, t.edits, TAGS_INSTANT)


def fiscal_year_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated, overlapping, missing and backwards fiscal years per company."""
    t = _tables(spark, folder)
    return audits.fiscal_year_validation(
        calendar.company_fiscal_year_rows(t.companies, t.fiscal_years))


def fiscal_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Quarterly periods over fiscal years starting in 2021 to 2023."""
    t = _tables(spark, folder)
    return calendar.fiscal_year_periods(t.companies, t.fiscal_years,
                                        default_request(periodicity="Quarterly"))


def date_range_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly periods from 2021-04-01 to 2023-09-30."""
    t = _tables(spark, folder)
    return calendar.date_range_periods(t.companies, t.fiscal_years,
                                       default_request(**DATE_RANGE))


def report_request_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Queued report requests checked, with their parsed level."""
    t = _tables(spark, folder)
    return requests.report_request_validation(t.requests, t.companies, t.fiscal_years, t.rates)


def report_currency(spark: SparkSession, folder: str) -> DataFrame:
    """Each queued request's reporting currency."""
    t = _tables(spark, folder)
    return currency.report_currency(t.requests, t.companies)


def exchange_rate_asof(spark: SparkSession, folder: str) -> DataFrame:
    """Daily as-of rate per currency pair over 2018 to 2025."""
    return currency.exchange_rate_asof(_tables(spark, folder).rates, LEDGER_FROM, LEDGER_TO)


# ---------------------------------------------------------------- balances

def _balances(spark, folder, **changes):
    t = _tables(spark, folder)
    return compute_balances(t, default_request(**changes)), t


def period_movements(spark: SparkSession, folder: str) -> DataFrame:
    """Signed movement per account inside each period."""
    b, _ = _balances(spark, folder, accumulated_values=False)
    return b.leaf.select("company", "account", "period_idx",
                         F.col("amount").alias("movement"))


def accumulated_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Closing balance per account and period."""
    b, _ = _balances(spark, folder)
    return b.leaf.select("company", "account", "period_idx", F.col("amount").alias("balance"))


def hierarchy_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Every sheet account's amount, groups summing their descendants."""
    b, _ = _balances(spark, folder)
    return _rollup(b)


def section_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Accumulated total per company, root type and period."""
    b, _ = _balances(spark, folder)
    return _sections(b)


def opening_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Balance brought into the first reported fiscal year, per account."""
    b, _ = _balances(spark, folder)
    return opening_rollup(b)


def provisional_profit_loss(spark: SparkSession, folder: str) -> DataFrame:
    """A - (L + E) per company and period."""
    b, _ = _balances(spark, folder)
    return closing.provisional_lines(_sections(b))


def total_credit(spark: SparkSession, folder: str) -> DataFrame:
    """Profit + L + E per company and period."""
    b, _ = _balances(spark, folder)
    return closing.total_credit(_sections(b))


def opening_balance_check(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the previous financial year was closed, per company."""
    b, _ = _balances(spark, folder)
    return closing.opening_balance_check(st.opening_sections(b), _tables(spark, folder).companies)


def profit_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Balancing profit against income minus expense, per company and period."""
    b, _ = _balances(spark, folder)
    return reconciliation.profit_reconciliation(b, closing.provisional_profit_loss(_sections(b)))


# ---------------------------------------------------------------- statements

def balance_sheet(spark: SparkSession, folder: str) -> DataFrame:
    """Multi-period balance sheet of every company."""
    long, _ = _long(spark, folder)
    return st.sheet(long)


def balance_sheet_periodic(spark: SparkSession, folder: str) -> DataFrame:
    """Balance sheet with each period showing only its own movements."""
    long, _ = _long(spark, folder, accumulated_values=False)
    return st.sheet(long)


def balance_sheet_date_range(spark: SparkSession, folder: str) -> DataFrame:
    """Balance sheet over yearly periods cut from 2021-04-01 to 2023-09-30."""
    long, _ = _long(spark, folder, **DATE_RANGE)
    return st.sheet(long)


def statement_union(spark: SparkSession, folder: str) -> DataFrame:
    """Sections and closing lines assembled, with warn_if_negative."""
    long, _ = _long(spark, folder)
    return views.statement_union(long)


def statement_order(spark: SparkSession, folder: str) -> DataFrame:
    """Display order of each company's balance sheet lines."""
    long, _ = _long(spark, folder)
    return views.statement_order(long)


def row_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Each balance sheet line summed over its periods."""
    long, _ = _long(spark, folder)
    return views.row_totals(long)


def unclosed_year_adjustment(spark: SparkSession, folder: str) -> DataFrame:
    """Unclosed-year profit split into its own line, for companies whose opening
    balances do not net to zero."""
    long, _ = _long(spark, folder, split_unclosed=True)
    affected = long.where(F.col("row_kind") == "unclosed").select("company").distinct()
    return (long.where(F.col("row_kind").isin("unclosed", "provisional"))
            .join(affected, "company", "left_semi")
            .select("company", "row_kind", "period_idx", "account_name", "amount", "total"))


def period_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Wide balance sheet: three periods side by side, and the amounts of any later ones."""
    t = _tables(spark, folder)
    b = compute_balances(t, default_request())
    long = st.statement(t, default_request(), balances=b)
    return views.period_pivot(long, b.periods)


def growth_view(spark: SparkSession, folder: str) -> DataFrame:
    """Percent change of each line on its previous period."""
    long, _ = _long(spark, folder)
    return views.growth_view(long)


def latest_period(spark: SparkSession, folder: str) -> DataFrame:
    """The last period of each company's balance sheet."""
    long, _ = _long(spark, folder)
    return summary.latest_period(long).select(
        "company", "period_idx", "row_kind", "root_type", "account", "amount")


def level_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Balance sheet cut to two account levels."""
    long, _ = _long(spark, folder)
    return filters.level_filter(long, 2).select(*STMT_COLS)


def zero_row_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Balance sheet without accounts that are zero throughout."""
    t = _tables(spark, folder)
    b = compute_balances(t, default_request())
    long = st.statement(t, default_request(), balances=b)
    return filters.zero_row_filter(long, b.closure).select(*STMT_COLS)


def drop_root_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Balance sheet without root group rows."""
    long, _ = _long(spark, folder)
    return filters.drop_root_groups(long).select(*STMT_COLS)


def relabel(spark: SparkSession, folder: str) -> DataFrame:
    """Section totals renamed to the statutory wording."""
    t = _tables(spark, folder)
    long = st.statement(t, default_request(), rename=False)
    return filters.relabel(long).select("company", "period_idx", "row_kind", "root_type",
                                        "account", "account_name")


def mask_root_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Balance sheet with root amounts blanked for display."""
    long, _ = _long(spark, folder)
    return filters.mask_root_amounts(long).select(
        "company", "period_idx", "row_kind", "root_type", "account", "indent", "amount", "total")


def statutory_view(spark: SparkSession, folder: str) -> DataFrame:
    """Filing layout: three levels, no zero rows, no section totals, roots blanked."""
    t = _tables(spark, folder)
    b = compute_balances(t, default_request())
    long = st.statement(t, default_request(), balances=b)
    return st.sheet(views.statutory_view(long, b.closure))


def statement_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write the balance sheets partitioned by company; return them read back."""
    sheet = balance_sheet(spark, folder)
    path = _scratch(spark, "statement_export")
    export.write_statements(sheet, path)
    return export.read_statements(spark, path, sheet.schema)


def currency_translation(spark: SparkSession, folder: str) -> DataFrame:
    """Balance sheets restated in USD at each company's rate on its report end."""
    t = _tables(spark, folder)
    req = default_request(presentation_currency=PRESENTATION_CURRENCY)
    periods = calendar.request_periods(t.companies, t.fiscal_years, req, t.years())
    ends = periods.groupBy("company").agg(F.max("to_date").alias("as_of"))
    rates = currency.company_rates(t.companies, t.rates, PRESENTATION_CURRENCY, ends)
    currency.require_rates(rates)
    long = st.statement(t, req, rate=rates)
    return long.select("company", "period_idx", "row_kind", "root_type", "account", "amount",
                       "currency")


# ---------------------------------------------------------------- schedules

def schedule_join(spark: SparkSession, folder: str) -> DataFrame:
    """Balance sheet rows with their stored schedule tag."""
    long, _ = _long(spark, folder)
    return views.with_schedule(long).select("company", "period_idx", "row_kind", "root_type",
                                            "account", "is_group", "schedule")


def _sched_inputs(spark, folder):
    t = _tables(spark, folder)
    b = compute_balances(t, default_request())
    long = st.statement(t, default_request(), balances=b)
    return t, b, long


def balance_sheet_schedule(spark: SparkSession, folder: str) -> DataFrame:
    """Balance sheet by schedule, members taken from each tagged group's subtree."""
    t, b, long = _sched_inputs(spark, folder)
    return schedules.balance_sheet_schedule(long, b.sheet_nodes, t.chart)


def balance_sheet_schedule_sequential(spark: SparkSession, folder: str) -> DataFrame:
    """Balance sheet by schedule with sequential (display-order) membership."""
    long, _ = _long(spark, folder)
    return schedules.balance_sheet_schedule_sequential(long)


def schedule_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Sequential schedule membership of each statement line."""
    long, _ = _long(spark, folder)
    return schedules.schedule_segments(long)


def schedule_subtotals(spark: SparkSession, folder: str) -> DataFrame:
    """Each schedule block's member total per period."""
    t, b, long = _sched_inputs(spark, folder)
    return schedules.schedule_subtotals(long, b.sheet_nodes, t.chart, b.periods)


def schedule_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Schedule blocks laid out as header, members and Total, in display order."""
    t, b, long = _sched_inputs(spark, folder)
    return schedules.schedule_layout(long, b.sheet_nodes, t.chart)


# ---------------------------------------------------------------- summaries

def _summary_inputs(spark, folder, accumulated=True):
    b, t = _balances(spark, folder, accumulated_values=accumulated)
    sections = _sections(b)
    return b, sections, closing.provisional_profit_loss(sections)


def report_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Headline figures per company for the last period."""
    b, sections, profit = _summary_inputs(spark, folder)
    return summary.report_summary(sections, profit, b.periods, b.currency)


def report_summary_periodic(spark: SparkSession, folder: str) -> DataFrame:
    """Headline figures summed over periods when values are not accumulated."""
    b, sections, profit = _summary_inputs(spark, folder, accumulated=False)
    return summary.report_summary_with_primitive(sections, profit, b.periods, accumulated=False)


def primitive_summary(spark: SparkSession, folder: str) -> DataFrame:
    """A - L + E of the last period per company."""
    b, sections, profit = _summary_inputs(spark, folder)
    return summary.primitive_summary(sections, profit, b.periods)


def chart_series(spark: SparkSession, folder: str) -> DataFrame:
    """Assets, liabilities and equity series by period."""
    b, sections, _ = _summary_inputs(spark, folder)
    return summary.chart_series(sections, accumulated=True)


def consolidated_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Group companies' figures including all their subsidiaries, in the group currency."""
    return consolidation.consolidated_summary(_tables(spark, folder), default_request())


def consolidated_balance_sheet(spark: SparkSession, folder: str) -> DataFrame:
    """Balance sheet of each company group, its members' accounts merged by number."""
    return consolidation.consolidated_balance_sheet(_tables(spark, folder), default_request())


def party_ageing(spark: SparkSession, folder: str) -> DataFrame:
    """Open balance of every customer and supplier at each period end, by age."""
    return ageing.party_ageing(_tables(spark, folder), default_request())


def balance_sheet_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Every balance sheet line as known 90 days after the period end, and today."""
    return restatement.balance_sheet_restatement(_tables(spark, folder), default_request())


def balance_sheet_by_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Balance sheets by branch, cost centre and project, with subtotals for every combination."""
    return dimensions.balance_sheet_by_dimension(_tables(spark, folder), default_request())


# ---------------------------------------------------------------- income, cash and tax

def income_statement(spark: SparkSession, folder: str) -> DataFrame:
    """Income and expense of every company by fiscal year, with section totals and net profit."""
    return income.income_statement(_tables(spark, folder), default_request())


def income_statement_check(spark: SparkSession, folder: str) -> DataFrame:
    """Income and expense beside the balance sheet's profit, and the lines that explain a difference."""
    return income.income_statement_check(_tables(spark, folder), default_request())


def cash_flow_statement(spark: SparkSession, folder: str) -> DataFrame:
    """Opening cash, receipts and payments by the account on the other side, and closing cash."""
    return vouchers.cash_flow_statement(_tables(spark, folder), default_request())


def sales_purchase_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Quarterly sales and purchases of every customer and supplier, with the tax charged."""
    return vouchers.sales_purchase_summary(_tables(spark, folder), default_request(periodicity="Quarterly"))


def year_end_closing_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Entries that move each ended fiscal year's profit or loss to retained earnings."""
    return year_end.closing_entries(_tables(spark, folder), LEDGER_FROM, LEDGER_TO)


# ---------------------------------------------------------------- queued requests

def queued_balance_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """The statement of every queued request that passes its checks, from one pass over the ledger."""
    return queue.queued_statements(queue.run_queue(_tables(spark, folder)))


def queued_report_results(spark: SparkSession, folder: str) -> DataFrame:
    """Write the statements and replies of all queued requests; return the replies read back."""
    path = _scratch(spark, "queued_reports")
    queue.answer_queue(_tables(spark, folder), path)
    return spark.read.parquet(f"{path}/replies").select(*queue.REPLY_COLUMNS)


# ---------------------------------------------------------------- merges and streams

def _yearly_deliveries(gl: DataFrame) -> Iterator[tuple[int, DataFrame]]:
    """The postings as delivered in each year, by ``modified``."""
    first, last = gl.agg(F.year(F.min("modified")), F.year(F.max("modified"))).first()
    for year in range(first, last + 1) if first else []:
        # A range of modified reaches the scan; a year computed from it wouldn't.
        yield year, gl.where((F.col("modified") >= F.lit(f"{year}-01-01").cast("timestamp_ntz"))
                             & (F.col("modified") < F.lit(f"{year + 1}-01-01").cast("timestamp_ntz")))


def ledger_upsert_merge(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Take the postings in one delivery for each year they were modified in; return the
    current version of every line.

    With ``root``, deliveries are kept there, and a later run adds only those that are missing.
    """
    merged = Deliveries(spark, root or _scratch(spark, "ledger_upsert_merge"))
    for year, delivery in _yearly_deliveries(_tables(spark, folder).gl):
        merged.add(delivery, year)
    return merged.current().select(*ledger.GL_COLUMNS)


def daily_balance_table(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Keep daily sums per account and finance book current over yearly deliveries of postings;
    return the stored table.

    With ``root``, the table is kept there; reports read it through ``DailySumsSink.with_daily_sums``.
    """
    t = _tables(spark, folder)
    sink = ledger_stream.DailySumsSink(t, root or _scratch(spark, "daily_balance_table"))
    for year, delivery in _yearly_deliveries(t.gl):
        sink(delivery, year)
    return sink.read_daily(spark).select("company", "account", "finance_book", "posting_date", "debit", "credit", "lines")


def _posting_files(folder: str) -> str:
    """Every delivered posting file of the folder, as a stream source glob."""
    return f"{folder.rstrip('/')}/gl_postings*.parquet"


def stream_ledger_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the postings into the clean ledger; return the clean table."""
    t = _tables(spark, folder)
    root = _scratch(spark, "stream_ledger_ingest")
    sink = ledger_stream.LedgerSink(t, root)
    ledger_stream.run_stream(spark, _posting_files(folder), sink,
                             f"{root}/_checkpoint")
    return sink.read_clean(spark)


def stream_account_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the postings into yearly totals per account; return the totals."""
    t = _tables(spark, folder)
    root = _scratch(spark, "stream_account_balances")
    sink = ledger_stream.DailySumsSink(t, root)
    ledger_stream.run_stream(spark, _posting_files(folder), sink,
                             f"{root}/_checkpoint")
    return sink.read_totals(spark)

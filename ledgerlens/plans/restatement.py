"""Statements as they were known when filed, beside today's.

Every version of a posting line holds from its ``modified`` time until the next version of the same
line. A filing therefore counts the versions that held at its moment. All filings and today's figures
come from one pass over the versions: each is tested against its company's few periods and summed by
account before anything else is shuffled.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Window, functions as F

from ledgerlens.functions.bounded import broadcast_if_bounded, materialize
from ledgerlens.functions.money import MONEY, amount, natural_sign, zero
from ledgerlens.operators.balances import Balances
from ledgerlens.operators.calendar import request_periods
from ledgerlens.operators.chart import BALANCE_SHEET_ROOTS, closure_from_nodes
from ledgerlens.operators.filters import finance_book_filter
from ledgerlens.plans import statement as st
from ledgerlens.sources.ledger import with_reason
from ledgerlens.sources.tables import Tables
from ledgerlens.spec import ReportRequest

FILED_AFTER_DAYS = 90


def held_versions(gl: DataFrame) -> DataFrame:
    """All versions of posting lines with ``replaced``, when the next one of the line came (NULL: never).

    Of versions that repeat, all but one are replaced at once and so never hold.
    """
    columns = ["entry_id", "company", "account", "posting_date", "debit", "credit", "finance_book", "is_cancelled",
               "modified"]
    line = Window.partitionBy("entry_id").orderBy("modified")
    return gl.select(*columns).withColumn("replaced", F.lead("modified").over(line))


def account_amounts(tables: Tables, request: ReportRequest, periods: DataFrame, filed_after_days: int) -> DataFrame:
    """Debit less credit per company, account and period, as filed and as known today.

    A period is filed at the end of the given day after its own end.
    """
    versions = with_reason(held_versions(tables.gl).where(~F.col("is_cancelled")), tables).where("reason IS NULL")
    lines = finance_book_filter(versions, tables.companies, request.finance_book, request.include_default_book_entries)
    filing = F.date_add("to_date", filed_after_days + 1).cast("timestamp_ntz")
    known = periods.select("company", "period_idx", "from_date", "to_date", filing.alias("filing"))
    inside = F.col("posting_date") <= F.col("to_date")
    if not request.accumulated_values:
        inside &= F.col("posting_date") >= F.col("from_date")
    net = amount("debit") - amount("credit")
    filed = (F.col("modified") < F.col("filing")) & (F.col("replaced").isNull() | (F.col("replaced") >= F.col("filing")))
    return (lines.join(broadcast_if_bounded(known), "company").where(inside)
            .groupBy("company", "account", "period_idx")
            .agg(F.sum(F.when(filed, net)).cast(MONEY).alias("filed"),
                 F.sum(F.when(F.col("replaced").isNull(), net)).cast(MONEY).alias("current")))


def balance_sheet_restatement(tables: Tables, request: ReportRequest,
                              filed_after_days: int = FILED_AFTER_DAYS) -> DataFrame:
    """Every balance sheet line as filed, as known today, and the change between.

    Charts of accounts, companies and fiscal years are today's in both. Columns: company,
    period_idx, row_kind, root_type, account, filed, current, change.
    """
    periods = materialize(request_periods(tables.companies, tables.fiscal_years, request, tables.years()))
    nodes = tables.nodes()
    sheet_nodes = nodes.where(F.col("root_type").isin(*BALANCE_SHEET_ROOTS)).join(
        periods.select("company").distinct(), "company", "left_semi")
    sums = account_amounts(tables, request, periods, filed_after_days)
    signed = materialize(
        sheet_nodes.where(~F.col("is_group")).select("company", "account", "root_type")
        .join(periods.select("company", "period_idx"), "company")
        .join(sums, ["company", "account", "period_idx"], "left")
        .select("company", "account", "period_idx", *[
            (F.coalesce(c, zero()) * natural_sign("root_type")).cast(MONEY).alias(c) for c in ("filed", "current")]))
    currency = tables.companies.select("company", F.col("default_currency").alias("currency"))
    today = Balances(periods, nodes, sheet_nodes, closure_from_nodes(nodes), signed, currency)

    def lines(name: str) -> DataFrame:
        known = replace(today, leaf=signed.select("company", "account", "period_idx", F.col(name).alias("amount")))
        return st.statement(tables, request, balances=known)

    filed = lines("filed").select("company", "period_idx", "row_order", F.col("amount").alias("filed"))
    return (lines("current").withColumnRenamed("amount", "current")
            .join(filed, ["company", "period_idx", "row_order"])
            .select("company", "period_idx", "row_kind", "root_type", "account", "filed", "current",
                    (F.col("current") - F.col("filed")).cast(MONEY).alias("change")))

"""Group figures: each group company with all companies below it, in its currency.

Members are measured as of each group period end: their lines are bucketed
against those dates, so the ledger is still aggregated once, to members x
sections x dates rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ledgerlens.functions.bounded import materialize
from ledgerlens.functions.money import MONEY, money_sum, natural_sign, translated as in_currency, zero
from ledgerlens.operators.balances import bucket_totals, request_lines, section_totals_at
from ledgerlens.operators.calendar import bucket_bounds, date_cuts, request_periods
from ledgerlens.operators.chart import BALANCE_SHEET_ROOTS
from ledgerlens.operators.closing import PROVISIONAL_LABEL, TOTAL_CREDIT_LABEL, provisional_profit_loss
from ledgerlens.operators.companies import company_tree
from ledgerlens.operators.currency import rate_as_of, require_rates
from ledgerlens.operators.filters import relabel
from ledgerlens.sources.tables import Tables
from ledgerlens.spec import ReportRequest


def section_totals_as_of(tables: Tables, request: ReportRequest, as_of: DataFrame) -> DataFrame:
    """Section totals of companies at given dates, over the request's lines.

    ``as_of``: company, as_of. Columns: company, as_of, root_type, amount.
    """
    return section_totals_at(request_lines(tables, request), tables.nodes(), as_of)


def rated_members(tables: Tables, request: ReportRequest) -> tuple[DataFrame, DataFrame]:
    """Each group company's periods, and its members at each period end with their exchange rates.

    Members are the group company and all companies below it. One without a rate is an error, since
    its amounts would be missing from the sums. Columns: group_company, to_currency, period_idx,
    as_of; and beside these company, from_currency and rate.
    """
    groups = tables.companies.where(F.col("is_group")).select(
        F.col("company").alias("group_company"), F.col("default_currency").alias("to_currency"))
    periods = (request_periods(tables.companies, tables.fiscal_years, request, tables.years())
               .select(F.col("company").alias("group_company"), "period_idx", F.col("to_date").alias("as_of")))
    group_periods = materialize(groups.join(periods, "group_company"))
    tree = company_tree(tables.companies).select(F.col("ancestor_company").alias("group_company"), "company")
    members = (group_periods.join(tree, "group_company")
               .join(tables.companies.select("company", F.col("default_currency").alias("from_currency")), "company"))
    rated = materialize(rate_as_of(members, tables.rates))
    require_rates(rated)
    return group_periods, rated


def consolidated_summary(tables: Tables, request: ReportRequest) -> DataFrame:
    """A, L, E and profit per group company and period, summed over the group's members
    (itself included), each member's section totals translated into the group's
    currency and rounded half up to 2 places. No intercompany elimination.

    Columns: group_company, period_idx, asset, liability, equity, profit.
    """
    group_periods, rated = rated_members(tables, request)
    totals = section_totals_as_of(tables, request, rated.select("company", "as_of"))
    translated = (rated.join(totals, ["company", "as_of"])
                  .withColumn("amount", in_currency(F.col("amount"), F.col("rate"))))

    def pick(rt):
        return F.sum(F.when(F.col("root_type") == rt, F.col("amount")))
    sums = translated.groupBy("group_company", "period_idx").agg(
        pick("Asset").alias("_a"), pick("Liability").alias("_l"), pick("Equity").alias("_e"))
    out = group_periods.join(sums, ["group_company", "period_idx"], "left")
    a, l, e = (F.coalesce(c, zero()).cast(MONEY) for c in ("_a", "_l", "_e"))
    return out.select("group_company", "period_idx", a.alias("asset"), l.alias("liability"),
                      e.alias("equity"), (a - l - e).cast(MONEY).alias("profit"))


def account_totals_as_of(tables: Tables, request: ReportRequest, as_of: DataFrame) -> DataFrame:
    """Debit less credit of every account with lines up to given dates, over the request's lines.

    ``as_of``: company, as_of. Columns: company, as_of, account, net.
    """
    dates = materialize(as_of.select("company", "as_of").distinct())
    cuts = date_cuts(dates.select("company", F.date_add("as_of", 1).alias("cut_date")))
    ends = bucket_bounds(cuts).select("company", "bucket", F.date_sub("hi", 1).alias("end"))
    return (bucket_totals(request_lines(tables, request), cuts).join(ends, ["company", "bucket"])
            .join(dates, "company").where("end <= as_of").groupBy("company", "as_of", "account")
            .agg(money_sum(F.col("debit") - F.col("credit")).alias("net")))


def consolidated_balance_sheet(tables: Tables, request: ReportRequest) -> DataFrame:
    """One balance sheet per company group: its members' accounts merged by account number.

    A line sums the non-group accounts that carry its number or lie below one that does, each once,
    translated into the group's currency and rounded half up to 2 places. ``members`` counts the
    companies that have the number; on totals and closing lines, all of the group. No intercompany
    elimination. Columns: group_company, period_idx, row_kind, root_type, account_number,
    account_name, members, currency, amount.
    """
    group_periods, rated = rated_members(tables, request)
    key = ["group_company", "period_idx"]
    nodes = tables.nodes().where(F.col("root_type").isin(*BALANCE_SHEET_ROOTS)).select(
        "company", "account", "account_name", "root_type", "is_group", "path")
    numbers = tables.chart.select("company", "account", "account_number")
    totals = account_totals_as_of(tables, request, rated)
    leaves = materialize(
        rated.join(nodes.where(~F.col("is_group")).drop("account_name"), "company")
        .join(totals, ["company", "as_of", "account"], "left")
        .withColumn("amount", in_currency(F.coalesce("net", zero()) * natural_sign("root_type"), F.col("rate")))
        .select(*key, "company", "root_type", "account", "path", "amount"))

    above = leaves.select(*key, "company", "root_type", F.col("account").alias("leaf"), "amount",
                          F.explode("path").alias("account")).join(numbers, ["company", "account"])
    sums = (above.select(*key, "company", "root_type", "leaf", "account_number", "amount").distinct()
            .groupBy(*key, "root_type", "account_number").agg(money_sum("amount").alias("amount")))
    accounts = (rated.select(*key, "company").join(nodes.join(numbers, ["company", "account"]), "company")
                .groupBy(*key, "root_type", "account_number")
                .agg(F.min("account_name").alias("account_name"), F.count_distinct("company").alias("members"))
                .join(sums, [*key, "root_type", "account_number"], "left")
                .withColumns({"row_kind": F.lit("account"), "amount": F.coalesce("amount", zero())}))

    present = accounts.select(*key, "root_type").distinct()
    sections = materialize(present.join(leaves.groupBy(*key, "root_type").agg(money_sum("amount").alias("amount")),
                                        [*key, "root_type"], "left").withColumn("amount", F.coalesce("amount", zero())))
    side = F.when(F.col("root_type") == "Asset", "Debit").otherwise("Credit")
    labelled = relabel(sections.withColumns({
        "row_kind": F.lit("section_total"),
        "account_name": F.concat(F.lit("Total "), "root_type", F.lit(" ("), side, F.lit(")"))}))
    profit = provisional_profit_loss(sections.withColumnRenamed("group_company", "company")).withColumnRenamed(
        "company", "group_company")
    closing = profit.select(*key, F.lit("provisional").alias("row_kind"), F.col("profit").alias("amount"),
                            F.when(F.col("has_value"), PROVISIONAL_LABEL).alias("account_name")).unionByName(
        profit.select(*key, F.lit("total_credit").alias("row_kind"), (F.col("profit") + F.col("_le")).alias("amount"),
                      F.lit(TOTAL_CREDIT_LABEL).alias("account_name")))
    everyone = rated.groupBy(*key).agg(F.count_distinct("company").alias("members"))
    summed = labelled.unionByName(closing, allowMissingColumns=True).join(everyone, key)
    return (accounts.unionByName(summed, allowMissingColumns=True)
            .join(group_periods.select(*key, F.col("to_currency").alias("currency")), key)
            .select(*key, "row_kind", "root_type", "account_number", "account_name", F.col("members").cast("int"),
                    "currency", F.col("amount").cast(MONEY).alias("amount")))

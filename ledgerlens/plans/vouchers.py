"""Reports that look at the vouchers behind the balances: cash flows, and sales and purchases for tax filings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from ledgerlens.functions.bounded import broadcast_if_bounded, materialize
from ledgerlens.functions.money import MONEY, money_sum, zero
from ledgerlens.operators.balances import placed_lines
from ledgerlens.operators.calendar import periods_with_buckets
from ledgerlens.sources.tables import Tables
from ledgerlens.spec import ReportRequest

CASH_TYPES = ("Bank", "Cash")
PARTY_TYPES = ("Receivable", "Payable")
INVOICES = ("Sales Invoice", "Purchase Invoice")


def _with_account_type(lines: DataFrame, tables: Tables) -> DataFrame:
    types = tables.chart.select("company", "account", "account_type").dropDuplicates(["company", "account"])
    return lines.join(broadcast_if_bounded(types), ["company", "account"], "left")


def cash_flow_statement(tables: Tables, request: ReportRequest) -> DataFrame:
    """Opening cash, flows by the account on the other side, closing cash, and what no flow explains.

    A flow is what vouchers with a cash line put on another account, so money moved between cash
    accounts is none. A voucher is the lines of one number and day.
    """
    lines, periods, bounds = placed_lines(tables, request, ("voucher_no",))
    voucher = Window.partitionBy("company", "voucher_no", "posting_date")
    marked = _with_account_type(lines, tables).withColumn(
        "cash", F.coalesce(F.col("account_type").isin(*CASH_TYPES), F.lit(False))).withColumn(
        "beside_cash", F.max("cash").over(voucher))
    # Accounts x buckets rows, from the one pass over the ledger.
    sums = materialize(marked.where("cash OR beside_cash").groupBy("company", "account", "cash", "bucket").agg(
        money_sum(F.col("debit") - F.col("credit")).alias("net")))
    keys = ["company", "period_idx"]
    inside = periods_with_buckets(periods, bounds, accumulated=False)
    until = periods_with_buckets(periods, bounds, accumulated=True)
    before = periods.select("company", "period_idx", "from_date").join(bounds, "company").where(
        "hi <= from_date").select(*keys, "bucket")
    cash = sums.where("cash")
    flows = (sums.where("NOT cash").join(inside, ["company", "bucket"]).groupBy(*keys, "account")
             .agg(money_sum(-F.col("net")).alias("amount")))
    balances = periods.select(*keys)
    for name, buckets in ("opening", before), ("closing", until):
        balances = balances.join(cash.join(buckets, ["company", "bucket"]).groupBy(*keys).agg(
            F.sum("net").alias(name)), keys, "left").withColumn(name, F.coalesce(name, zero()).cast(MONEY))
    explained = flows.groupBy(*keys).agg(F.sum("amount").alias("flows"))
    balances = balances.join(explained, keys, "left").withColumn(
        "unexplained", F.col("closing") - F.col("opening") - F.coalesce("flows", zero()))
    none = F.lit(None).cast("string")
    totals = balances.select(*keys, F.inline(F.array(*[
        F.struct(F.lit(kind).alias("row_kind"), none.alias("root_type"), none.alias("account"), none.alias("account_name"),
                 F.col(kind).cast(MONEY).alias("amount")) for kind in ("opening", "closing", "unexplained")])))
    named = flows.join(tables.nodes().select("company", "account", "root_type", "account_name"), ["company", "account"])
    return totals.unionByName(named.withColumn("row_kind", F.lit("flow")))


def sales_purchase_summary(tables: Tables, request: ReportRequest) -> DataFrame:
    """Invoiced amounts and their tax for every customer and supplier in each period of ``request``.

    An invoice is the lines of one type, number and day. It belongs to the one party that its lines
    name, or to none (NULL) if they name several.
    """
    lines, periods, bounds = placed_lines(tables, request, ("voucher_type", "voucher_no", "party"))
    kind = F.when(F.col("account_type").isin(*PARTY_TYPES), "gross").when(
        F.col("account_type") == "Tax", "tax").otherwise("taxable")
    invoices = (_with_account_type(lines.where(F.col("voucher_type").isin(*INVOICES)), tables)
                .withColumn("kind", kind).withColumn("net", F.col("debit") - F.col("credit"))
                .groupBy("company", "bucket", "voucher_type", "voucher_no", "posting_date")
                .agg(F.min("party").alias("party"), F.max("party").alias("last_party"),
                     *[F.sum(F.when(F.col("kind") == k, F.col("net"))).alias(k) for k in ("taxable", "tax", "gross")])
                .withColumn("party", F.when(F.col("party") == F.col("last_party"), F.col("party"))))
    sums = invoices.groupBy("company", "bucket", "voucher_type", "party").agg(
        F.count(F.lit(1)).alias("invoices"), *[F.sum(k).alias(k) for k in ("taxable", "tax", "gross")])
    sale = F.when(F.col("voucher_type") == INVOICES[0], 1).otherwise(-1)
    return (sums.join(periods_with_buckets(periods, bounds, accumulated=False), ["company", "bucket"])
            .groupBy("company", "period_idx", "voucher_type", "party")
            .agg(*[F.coalesce(F.sum(F.col(k) * sale * side), zero()).cast(MONEY).alias(k)
                   for k, side in (("taxable", -1), ("tax", -1), ("gross", 1))], F.sum("invoices").alias("invoices")))

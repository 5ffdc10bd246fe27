"""Testing the balancing profit line against income minus expense."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ledgerlens.functions.money import MONEY, zero
from ledgerlens.operators.balances import Balances
from ledgerlens.operators.chart import PROFIT_AND_LOSS_ROOTS


def profit_reconciliation(b: Balances, profit: DataFrame) -> DataFrame:
    """profit, income less expense over the same lines and periods, and their difference.

    The difference is 0 when every included voucher balances and no line was
    quarantined. Columns: company, period_idx, profit, income_less_expense, difference.
    """
    pl = (b.movements.where(F.col("root_type").isin(*PROFIT_AND_LOSS_ROOTS))
          .join(b.bucket_periods, ["company", "bucket"])
          .groupBy("company", "period_idx")
          .agg(F.sum(F.col("credit") - F.col("debit")).alias("_ile")))
    out = profit.join(pl, ["company", "period_idx"], "left")
    ile = F.coalesce("_ile", zero()).cast(MONEY)
    return out.select("company", "period_idx", "profit", ile.alias("income_less_expense"),
                      (F.col("profit") - ile).cast(MONEY).alias("difference"))

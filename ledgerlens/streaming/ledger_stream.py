"""Streams of ledger postings: the clean ledger, daily sums and yearly account totals kept current.

``foreachBatch`` runs over a checkpointed file stream of postings, and a micro-batch is one delivery.
Its lines are stored with the result of their checks on arrival, so a later version takes out exactly
what the line counted for, even if the chart of accounts has changed in between.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerlens.functions.bounded import materialize
from ledgerlens.functions.money import MONEY, amount, money_sum
from ledgerlens.functions.versions import latest, latest_of_few, split_by_keys
from ledgerlens.operators.calendar import containing_year
from ledgerlens.sources.ledger import CLEAN_COLUMNS, with_reason
from ledgerlens.sources.schemas import GL_POSTINGS
from ledgerlens.sources.tables import Tables
from ledgerlens.streaming.deliveries import POSTING_TYPES, Deliveries

FILES_PER_BATCH = 256
CHECKED_TYPES = POSTING_TYPES | {"reason": "string"}
DAY = ["company", "account", "finance_book", "posting_date"]
SUM_TYPES = {**{c: POSTING_TYPES[c] for c in DAY}, "debit": MONEY.simpleString(), "credit": MONEY.simpleString(),
             "lines": "bigint"}


def posting_stream(spark: SparkSession, path: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Postings as a stream read with the declared schema.

    ``path`` is a folder of delivered posting files or a glob matching them.
    """
    return spark.readStream.schema(GL_POSTINGS).option("maxFilesPerTrigger", files_per_batch).parquet(path)


def _counting(lines: DataFrame) -> DataFrame:
    """The lines that count: neither cancelled nor refused. NULL amounts are 0."""
    return lines.where(~F.col("is_cancelled") & F.col("reason").isNull()).withColumns(
        {"debit": amount("debit"), "credit": amount("credit")})


class LedgerSink:
    """foreachBatch handler that stores postings, checked on arrival, and reads ledgers from them."""

    def __init__(self, tables: Tables, root: str):
        self.tables = tables
        self.root = root.rstrip("/")

    def deliveries(self, spark: SparkSession) -> Deliveries:
        return Deliveries(spark, f"{self.root}/lines", CHECKED_TYPES)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.deliveries(batch.sparkSession).add(with_reason(batch, self.tables), batch_id)

    def read_clean(self, spark: SparkSession) -> DataFrame:
        """The clean ledger after the last batch. Reports run on it as ``tables.with_(clean=...)``."""
        net = (F.col("debit") - F.col("credit")).cast("decimal(19,2)")
        return _counting(self.deliveries(spark).current()).withColumn("net", net).select(*CLEAN_COLUMNS)

    def read_quarantine(self, spark: SparkSession) -> DataFrame:
        """Current lines that were refused: entry_id, company, account, reason."""
        return self.deliveries(spark).current().where(~F.col("is_cancelled") & F.col("reason").isNotNull()).select(
            "entry_id", "company", "account", "reason")


class DailySumsSink(LedgerSink):
    """Keeps a stored table of daily sums per account and finance book beside the lines.

    A delivery adds what its lines count for, less what the versions they replace did. Reports made from
    ``with_daily_sums`` then read accounts times days, whatever the number of postings.
    """

    def changes(self, spark: SparkSession) -> Deliveries:
        return Deliveries(spark, f"{self.root}/daily", SUM_TYPES)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch_id in self.changes(spark).numbers():
            return
        super().__call__(batch, batch_id)
        lines, columns = self.deliveries(spark), ["entry_id", *DAY, "debit", "credit", "is_cancelled", "reason", "modified"]
        new = lines.read().where(F.col("delivery") == batch_id).select(*columns)
        if lines.numbers()[0] < batch_id:
            # Ids alone are shuffled to find the delivered lines that have other versions; whole lines only for those.
            earlier = lines.read(batch_id).select(*columns)
            ids = new.select("entry_id", F.lit(True).alias("new")).unionAll(earlier.select("entry_id", F.lit(False)))
            again = materialize(ids.repartition("entry_id").groupBy("entry_id").agg(
                F.count(F.lit(1)).alias("n"), F.max("new").alias("new")).where("new AND n > 1").select("entry_id"))
            several, single = split_by_keys(new, again)
            old = materialize(latest(split_by_keys(earlier, again)[0]))
            signed = _counting(single.unionByName(latest(old.unionByName(several)))).withColumn("sign", F.lit(1)).unionByName(
                _counting(old).withColumn("sign", F.lit(-1)))
        else:
            signed = _counting(latest_of_few(new)).withColumn("sign", F.lit(1))
        change = signed.groupBy(*DAY).agg(
            *[money_sum(F.col(c) * F.col("sign")).alias(c) for c in ("debit", "credit")],
            F.sum("sign").cast("bigint").alias("lines"))
        self.changes(spark).add(change.where("debit <> 0 OR credit <> 0 OR lines <> 0"), batch_id)

    def read_daily(self, spark: SparkSession) -> DataFrame:
        """Debit, credit and number of clean lines per company, account, finance book and day that has any."""
        return (self.changes(spark).read().distinct().groupBy(*DAY)
                .agg(money_sum("debit").alias("debit"), money_sum("credit").alias("credit"), F.sum("lines").alias("lines"))
                .where("lines > 0"))

    def read_totals(self, spark: SparkSession) -> DataFrame:
        """Debit, credit and net per company, account and fiscal year after the last batch."""
        debit, credit = money_sum("debit"), money_sum("credit")
        return (containing_year(self.read_daily(spark), self.tables.years()).where(F.col("fiscal_year").isNotNull())
                .groupBy("company", "account", "fiscal_year")
                .agg(debit.alias("debit_total"), credit.alias("credit_total"), (debit - credit).cast(MONEY).alias("net"),
                     F.sum("lines").alias("lines")))

    def with_daily_sums(self, spark: SparkSession) -> Tables:
        """Tables whose reports read the daily sums in place of the ledger."""
        net = (F.col("debit") - F.col("credit")).cast(MONEY)
        return self.tables.with_(clean=self.read_daily(spark).withColumn("net", net))


def run_stream(spark: SparkSession, source: str, sink: LedgerSink, checkpoint: str,
               files_per_batch: int = FILES_PER_BATCH) -> None:
    """Run the stream over everything available now, then stop."""
    query = (posting_stream(spark, source, files_per_batch).writeStream
             .foreachBatch(sink).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()

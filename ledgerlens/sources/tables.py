"""Reading the input tables of one ledger folder with their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.sources.schemas import TABLE_SCHEMAS


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``{folder}/{name}.parquet`` with the table's declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Tables:
    """The ledger and its master data, as lazy DataFrames."""

    gl: DataFrame
    chart: DataFrame
    companies: DataFrame
    fiscal_years: DataFrame
    rates: DataFrame | None = None
    edits: DataFrame | None = None
    requests: DataFrame | None = None
    clean: DataFrame | None = None
    _memo: dict = field(default_factory=dict, compare=False, repr=False)
    _last: object = field(default=None, compare=False, repr=False)

    def with_(self, **changes) -> "Tables":
        return replace(self, _memo={}, **changes)

    def up_to(self, last_date) -> "Tables":
        """The same tables with clean lines bounded by ``last_date`` (sharing the memo)."""
        return replace(self, _memo=self._memo, _last=last_date)

    def clean_until(self) -> DataFrame:
        """Clean lines, pruned to the posting years and dates up to the set bound."""
        from pyspark.sql import functions as F
        df = self.clean
        if self._last is not None and "posting_year" in df.columns:
            df = df.where((F.col("posting_year") <= self._last.year) &
                          (F.col("posting_date") <= F.lit(self._last)))
        return df

    def nodes(self) -> DataFrame:
        """Reachable accounts of the chart (see ``account_nodes``), computed once and
        materialised: many parts of a plan read them, and the recursive walk should
        run once per job."""
        if "nodes" not in self._memo:
            from ledgerlens.functions.bounded import materialize
            from ledgerlens.operators.chart import account_nodes
            self._memo["nodes"] = materialize(account_nodes(self.chart))
        return self._memo["nodes"]

    def years(self) -> DataFrame:
        """Each company's fiscal years (see ``company_fiscal_years``).

        Kept lazy: the plan is a few small aggregates, cheaper to run inside each
        consumer than to write out; the periods built from it are materialised.
        """
        if "years" not in self._memo:
            from ledgerlens.operators.calendar import company_fiscal_years
            self._memo["years"] = company_fiscal_years(self.companies, self.fiscal_years)
        return self._memo["years"]

    def account_status(self) -> DataFrame:
        """Every chart account with reachable and is_group flags, materialised once."""
        if "status" not in self._memo:
            from ledgerlens.functions.bounded import materialize
            from ledgerlens.sources.ledger import account_status
            self._memo["status"] = materialize(account_status(self.chart, self.nodes()))
        return self._memo["status"]


def read_tables(spark: SparkSession, folder: str, clean_path: str | None = None) -> Tables:
    """All tables of a ledger folder. Nothing is read until an action runs.

    With ``clean_path`` (a clean ledger written by ``ledger.ingest``), reports read the
    clean lines from there, pruned by company and posting year, instead of resolving
    versions of the raw feed again.
    """
    def load(name):
        return read_table(spark, folder, name)

    clean = None
    if clean_path:
        from ledgerlens.sources.ledger import read_clean
        clean = read_clean(spark, clean_path, with_year=True)
    return Tables(
        gl=load("gl_postings"), chart=load("chart_accounts"), companies=load("companies"),
        fiscal_years=load("fiscal_years"), rates=load("exchange_rates"),
        edits=load("account_edits"), requests=load("report_requests"), clean=clean)

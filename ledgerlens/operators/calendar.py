"""Fiscal years, reporting periods and the interval buckets that postings fall into.

Postings are never range-joined to periods. Each company gets one small sorted
array of cut dates; a posting's bucket is the number of cuts on or before its
date, a per-row expression after a broadcast equi-join on company. Aggregating
by bucket shrinks the ledger to accounts x buckets rows, and every period,
opening balance or as-of date is a sum over whole buckets.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window, functions as F

from ledgerlens.functions.bounded import broadcast_if_bounded
from ledgerlens.spec import ReportRequest

SHARED = "__shared__"


def company_fiscal_years(companies: DataFrame, fiscal_years: DataFrame) -> DataFrame:
    """Each company's fiscal years: its own non-disabled rows, else the shared rows.

    Shared rows have a NULL company and apply to every company with no non-disabled
    row of its own. Repeated rows count once.
    Columns: company, fiscal_year, year_start_date, year_end_date.
    """
    cols = ["fiscal_year", "year_start_date", "year_end_date"]
    active = fiscal_years.where(~F.coalesce(F.col("disabled"), F.lit(False)))
    own = (active.where(F.col("company").isNotNull())
           .select("company", *cols).distinct())
    names = companies.select("company").distinct()
    own = own.join(names, "company", "left_semi")
    shared = (active.where(F.col("company").isNull()).select(*cols).distinct()
              .withColumn("_scope", F.lit(SHARED)))
    without_own = (names.join(own.select("company").distinct(), "company", "left_anti")
                   .withColumn("_scope", F.lit(SHARED)))
    # Every company without years of its own receives each shared year; both sides
    # are dimension tables (companies x a calendar of years).
    inherited = without_own.join(shared, "_scope").drop("_scope")
    return own.unionByName(inherited.select("company", *cols))


def company_fiscal_year_rows(companies: DataFrame, fiscal_years: DataFrame) -> DataFrame:
    """Like ``company_fiscal_years`` but before de-duplication: adds ``copies``, the
    number of identical rows behind each year."""
    cols = ["fiscal_year", "year_start_date", "year_end_date"]
    active = fiscal_years.where(~F.coalesce(F.col("disabled"), F.lit(False)))
    counted = active.groupBy("company", *cols).agg(F.count(F.lit(1)).alias("copies"))
    names = companies.select("company").distinct()
    own = counted.where(F.col("company").isNotNull()).join(names, "company", "left_semi")
    shared = (counted.where(F.col("company").isNull()).drop("company")
              .withColumn("_scope", F.lit(SHARED)))
    without_own = (names.join(own.select("company").distinct(), "company", "left_anti")
                   .withColumn("_scope", F.lit(SHARED)))
    inherited = without_own.join(shared, "_scope").drop("_scope")
    return own.unionByName(inherited.select("company", *cols, "copies"))


def _with_year_start(periods: DataFrame, years: DataFrame) -> DataFrame:
    """Attach the start of the fiscal year containing each period's from_date."""
    y = years.select(F.col("company").alias("_c"), F.col("year_start_date").alias("_ys"),
                     F.col("year_end_date").alias("_ye"))
    joined = periods.join(
        y, (periods.company == y._c) & (periods.from_date >= y._ys) & (periods.from_date <= y._ye),
        "left")
    # A date inside two overlapping years takes the one starting earlier.
    return (joined.groupBy(*periods.columns).agg(F.min("_ys").alias("year_start_date")))


def _key(to_date_col):
    return F.concat(F.lit("p"), F.date_format(to_date_col, "yyyyMMdd"))


def fiscal_year_periods(companies: DataFrame, fiscal_years: DataFrame,
                        request: ReportRequest, years: DataFrame | None = None) -> DataFrame:
    """Reporting periods over a fiscal-year range.

    Yearly periods are the fiscal years themselves, keyed by their names. Shorter
    periods step from the first year's start by whole months (day kept, clipped to
    the month end), the last one ending at the last year's end.
    Columns: company, period_idx, period_key, from_date, to_date, year_start_date.
    """
    years = years if years is not None else company_fiscal_years(companies, fiscal_years)
    chosen = years.where(F.year("year_start_date").between(request.first_year, request.last_year))
    if request.periodicity == "Yearly":
        w = Window.partitionBy("company").orderBy("year_start_date", "year_end_date", "fiscal_year")
        return chosen.select(
            "company",
            F.row_number().over(w).cast("int").alias("period_idx"),
            F.col("fiscal_year").alias("period_key"),
            F.col("year_start_date").alias("from_date"),
            F.col("year_end_date").alias("to_date"),
            F.col("year_start_date"))
    span = chosen.groupBy("company").agg(
        F.min("year_start_date").alias("_first"), F.max("year_end_date").alias("_last"))
    periods = step_periods(span, F.col("_first"), F.col("_last"), F.lit(request.months))
    return _with_year_start(periods, years).select(
        "company", "period_idx", "period_key", "from_date", "to_date", "year_start_date")


def step_periods(frame: DataFrame, first: Column, last: Column, months: Column) -> DataFrame:
    """Periods of ``months`` months from ``first`` to ``last``, each row of ``frame`` one company."""
    count = F.ceil(F.months_between(F.date_add(last, 1), first) / months).cast("int")
    stepped = frame.select(
        "company", first.alias("_first"), last.alias("_last"), months.alias("_months"),
        F.posexplode(F.sequence(F.lit(0), F.greatest(count - 1, F.lit(0)))).alias("_i", "_n"))
    start = F.add_months(F.col("_first"), F.col("_n") * F.col("_months"))
    next_start = F.add_months(F.col("_first"), (F.col("_n") + 1) * F.col("_months"))
    out = stepped.select(
        "company",
        (F.col("_n") + 1).cast("int").alias("period_idx"),
        start.alias("from_date"),
        F.least(F.date_sub(next_start, 1), F.col("_last")).alias("to_date"))
    out = out.where(F.col("from_date") <= F.col("to_date"))
    return out.withColumn("period_key", _key(F.col("to_date")))


def date_range_periods(companies: DataFrame, fiscal_years: DataFrame,
                       request: ReportRequest, years: DataFrame | None = None) -> DataFrame:
    """Periods cut from a date range, the same for every company.

    Columns: company, period_idx, period_key, from_date, to_date, year_start_date,
    first_year_start (the fiscal-year start of period 1, on every row).
    """
    years = years if years is not None else company_fiscal_years(companies, fiscal_years)
    frame = companies.select("company").distinct()
    periods = step_periods(frame, F.lit(request.period_start), F.lit(request.period_end),
                           F.lit(request.months))
    periods = _with_year_start(periods, years)
    w = Window.partitionBy("company")
    first = F.first(F.when(F.col("period_idx") == 1, F.col("year_start_date")), ignorenulls=True)
    return periods.select(
        "company", "period_idx", "period_key", "from_date", "to_date", "year_start_date",
        first.over(w).alias("first_year_start"))


def request_periods(companies: DataFrame, fiscal_years: DataFrame,
                    request: ReportRequest, years: DataFrame | None = None) -> DataFrame:
    """The periods of a request; ``year_start_date`` of period 1 bounds the opening balance."""
    if request.by_date_range:
        return date_range_periods(companies, fiscal_years, request, years).drop(
            "first_year_start")
    return fiscal_year_periods(companies, fiscal_years, request, years)


# ---------------------------------------------------------------- buckets

def period_cuts(periods: DataFrame) -> DataFrame:
    """Sorted cut dates per company: every period start, every day after a period end,
    and the fiscal-year start of period 1. Columns: company, cuts array<date>."""
    first_year = F.min(F.when(F.col("period_idx") == 1, F.col("year_start_date")))
    return (periods.groupBy("company")
            .agg(F.collect_set("from_date").alias("_f"),
                 F.collect_set(F.date_add("to_date", 1)).alias("_t"),
                 first_year.alias("_y"))
            .select("company", F.array_sort(F.array_distinct(F.filter(
                F.concat("_f", "_t", F.array("_y")), lambda d: d.isNotNull()))).alias("cuts")))


def date_cuts(dates: DataFrame, date_col: str = "cut_date") -> DataFrame:
    """Cut arrays from arbitrary (company, date) rows."""
    return (dates.groupBy("company")
            .agg(F.array_sort(F.collect_set(date_col)).alias("cuts")))


def assign_bucket(lines: DataFrame, cuts: DataFrame, date_col: str = "posting_date",
                  keep_after_last: bool = False) -> DataFrame:
    """Add ``bucket``: the number of the company's cuts on or before the line's date.

    Bucket 0 lies before the first cut; bucket b covers [cuts[b-1], cuts[b]).
    Lines on or after the last cut are dropped unless ``keep_after_last``.
    Lines of companies without cuts are dropped. ``cuts`` has one row per company
    and is broadcast.
    """
    d = F.col(date_col)
    out = (lines.join(broadcast_if_bounded(cuts), "company")
           .withColumn("bucket", F.size(F.filter("cuts", lambda c: c <= d)).cast("int")))
    if not keep_after_last:
        out = out.where(F.col("bucket") < F.size("cuts"))
    return out.drop("cuts")


def bucket_bounds(cuts: DataFrame) -> DataFrame:
    """Date bounds of each bucket: company, bucket, lo (inclusive, NULL for bucket 0),
    hi (exclusive)."""
    exploded = cuts.select("company", F.posexplode("cuts").alias("bucket", "hi"))
    w = Window.partitionBy("company").orderBy("bucket")
    return exploded.select("company", F.col("bucket").cast("int"),
                           F.lag("hi").over(w).alias("lo"), "hi")


def periods_with_buckets(periods: DataFrame, bounds: DataFrame, accumulated: bool) -> DataFrame:
    """Which buckets make up each period's amount.

    Accumulated: every bucket ending by the period end (balances brought forward
    included). Periodic: only the buckets inside the period.
    Columns: company, period_idx, bucket.
    """
    p = periods.select("company", "period_idx", "from_date", "to_date")
    cond = (p.company == bounds.company) & (bounds.hi <= F.date_add(p.to_date, 1))
    if not accumulated:
        cond = cond & bounds.lo.isNotNull() & (bounds.lo >= p.from_date)
    return p.join(bounds, cond).select(p.company, p.period_idx, bounds.bucket)


def opening_buckets(periods: DataFrame, bounds: DataFrame) -> DataFrame:
    """Buckets before the fiscal-year start of period 1. Columns: company, bucket."""
    first = (periods.where(F.col("period_idx") == 1)
             .select("company", F.coalesce("year_start_date", "from_date").alias("_ys")))
    return (first.join(bounds, (first.company == bounds.company) & (bounds.hi <= first._ys))
            .select(first.company, bounds.bucket))


def interval_years(years: DataFrame, bounds: DataFrame) -> DataFrame:
    """Map fiscal years onto buckets: company, fiscal_year, bucket, inside (bool).

    ``inside`` marks buckets within the year; the others end before its start.
    """
    y = years.select("company", "fiscal_year", "year_start_date", "year_end_date")
    before = bounds.hi <= y.year_start_date
    inside = bounds.lo.isNotNull() & (bounds.lo >= y.year_start_date) & \
        (bounds.hi <= F.date_add(y.year_end_date, 1))
    return (y.join(bounds, (y.company == bounds.company) & (before | inside))
            .select(y.company, y.fiscal_year, bounds.bucket, inside.alias("inside")))


def year_cuts(years: DataFrame) -> DataFrame:
    """Cuts at every fiscal-year start and every day after a year end."""
    starts = years.select("company", F.col("year_start_date").alias("cut_date"))
    ends = years.select("company", F.date_add("year_end_date", 1).alias("cut_date"))
    return date_cuts(starts.unionByName(ends))


def years_overlapping(years: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    return years.where((F.col("year_end_date") >= F.lit(first)) &
                       (F.col("year_start_date") <= F.lit(last)))


def containing_year(lines: DataFrame, years: DataFrame, date_col: str = "posting_date") -> DataFrame:
    """Attach the fiscal year containing each line's date (the earliest-starting one
    when years overlap): adds fiscal_year, year_start_date, year_end_date.
    Lines dated in no year get NULLs. ``years`` is collected per company into one
    sorted array and broadcast, so this is a map-side lookup.
    """
    per_company = years.groupBy("company").agg(F.array_sort(F.collect_list(F.struct(
        "year_start_date", "year_end_date", "fiscal_year"))).alias("_years"))
    d = F.col(date_col)
    hit = F.filter("_years", lambda y: (y["year_start_date"] <= d) & (d <= y["year_end_date"]))
    out = lines.join(broadcast_if_bounded(per_company), "company", "left").withColumn(
        "_y", F.when(F.size(hit) > 0, F.element_at(hit, 1)))
    return (out.withColumn("fiscal_year", F.col("_y.fiscal_year"))
            .withColumn("year_start_date", F.col("_y.year_start_date"))
            .withColumn("year_end_date", F.col("_y.year_end_date"))
            .drop("_y", "_years"))


def period_assignment(lines: DataFrame, periods: DataFrame) -> DataFrame:
    """Put each line in a period, or in a brought-forward bucket.

    ``periods`` carries first_year_start (see ``date_range_periods``). period_idx is
    -1 before the first fiscal-year start, 0 from there to the day before period 1,
    i inside period i; lines after the last period get no row. The per-company
    bounds are one small array, broadcast, so this is a map-side lookup.
    """
    bounds = periods.groupBy("company").agg(
        F.array_sort(F.collect_list("from_date")).alias("_starts"),
        F.max("to_date").alias("_end"),
        F.first("first_year_start", ignorenulls=True).alias("_fys"))
    d = F.col("posting_date")
    idx = (F.when(F.col("_fys").isNotNull() & (d < F.col("_fys")), F.lit(-1))
           .otherwise(F.size(F.filter("_starts", lambda s: s <= d))))
    return (lines.join(broadcast_if_bounded(bounds), "company")
            .where(d <= F.col("_end"))
            .withColumn("period_idx", idx.cast("int"))
            .drop("_starts", "_end", "_fys"))

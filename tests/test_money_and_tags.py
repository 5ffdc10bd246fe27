"""Figures worked out by hand where rounding twice, or a loose match, gives another result."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlens.functions.money import percent_change, translated
from ledgerlens.operators.audits import fiscal_year_validation
from ledgerlens.operators.closing import opening_balance_check
from ledgerlens.plans.views import statutory_view


def test_translation_rounds_once(spark):
    df = spark.sql("SELECT 102.32BD a, 0.017543BD r UNION ALL SELECT -0.5BD, 0.01BD UNION ALL SELECT 1BD, 1.005BD")
    got = df.select(translated(F.col("a").cast("decimal(28,2)"), F.col("r"))).collect()
    assert sorted(r[0] for r in got) == [Decimal("-0.01"), Decimal("1.01"), Decimal("1.79")]


def test_growth_rounds_once(spark):
    rows = [("101.74", "101.37", "0.36"), ("0.00", "50.00", "-100.00"), ("5.00", "0.00", None),
            ("-3.00", "-2.00", "-50.00"), ("100.01", "200.00", "-50.00"), ("2.00", None, None)]
    df = spark.createDataFrame(rows, "now string, before string, want string").select(
        percent_change(F.col("now").cast("decimal(28,2)"), F.col("before").cast("decimal(28,2)")).alias("got"), "want")
    assert all((None if r.want is None else Decimal(r.want)) == r.got for r in df.collect())


def test_a_backwards_year_overlaps_nothing(spark):
    day = dt.date
    years = [("C", "a", day(2020, 1, 1), day(2020, 12, 31), 1), ("C", "b", day(2020, 6, 1), day(2020, 1, 1), 1),
             ("C", "c", day(2021, 1, 1), day(2021, 12, 31), 1)]
    df = spark.createDataFrame(years, "company string, fiscal_year string, year_start_date date, year_end_date date, copies int")
    assert [tuple(r) for r in fiscal_year_validation(df).collect()] == [("C", "b", "bad_range")]


def test_every_company_has_an_opening_check(spark):
    sections = spark.sql("SELECT 'A' company, 'Asset' root_type, CAST(5 AS decimal(28,2)) opening")
    companies = spark.createDataFrame([("A",), ("B",)], "company string")
    got = {r.company: (r.difference, r.message is None) for r in opening_balance_check(sections, companies).collect()}
    assert got == {"A": (Decimal("5.00"), False), "B": (Decimal("0.00"), True)}


def test_amounts_below_the_cut_keep_a_zero_group(spark):
    """Group g sums +100 and -100 two levels below the cut; group z has nothing."""
    tree = {"r": (0, 0), "g": (2, 0), "x": (3, 100), "y": (3, -100), "z": (2, 0)}
    long = spark.createDataFrame([("C", "account", a, i, v, v) for a, (i, v) in tree.items()],
                                 "company string, row_kind string, account string, indent int, amount int, total int")
    pairs = [(a, a) for a in tree] + [("r", a) for a in "gxyz"] + [("g", "x"), ("g", "y")]
    closure = spark.createDataFrame([("C", a, d) for a, d in pairs], "company string, ancestor string, descendant string")
    assert sorted((r.account, r.amount) for r in statutory_view(long, closure).collect()) == [("g", 0), ("r", None)]

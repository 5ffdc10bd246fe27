"""Laws that hold for any ledger: roll-ups add up, balances accumulate, order of rows
and partitioning do not matter, and a balanced ledger's profit is income less expense."""

from decimal import Decimal

from hypothesis import given, settings, strategies as hs
from pyspark.sql import functions as F

from ledgerlens.operators import closing
from ledgerlens.operators.balances import compute_balances, hierarchy_rollup, section_totals
from ledgerlens.operators.chart import schedule_subtrees
from ledgerlens.plans import reconciliation
from ledgerlens.sources.tables import read_tables
from ledgerlens.spec import default_request
from tests.builders import account, calendar_years, company, posting, tables
from tests.compare import rows_of


def test_groups_equal_the_sum_of_their_children(spark, odd_dir):
    t = read_tables(spark, odd_dir)
    b = compute_balances(t, default_request())
    amounts = {(r["company"], r["account"], r["period_idx"]): r["amount"]
               for r in hierarchy_rollup(b).collect()}
    children = {}
    for n in b.sheet_nodes.select("company", "account", "parent_account").collect():
        if n["parent_account"] is not None:
            children.setdefault((n["company"], n["parent_account"]), []).append(n["account"])
    groups = b.sheet_nodes.where("is_group").select("company", "account").collect()
    for g in groups:
        for p in (1, 2, 3):
            kids = children.get((g["company"], g["account"]), [])
            want = sum((amounts[(g["company"], k, p)] for k in kids), Decimal("0.00"))
            assert amounts[(g["company"], g["account"], p)] == want


def test_accumulated_is_opening_plus_running_movements(spark, odd_dir):
    t = read_tables(spark, odd_dir)
    acc = compute_balances(t, default_request())
    per = compute_balances(t, default_request(accumulated_values=False))
    opening = {(r["company"], r["account"]): r["opening"] for r in acc.opening.collect()}
    moves = {(r["company"], r["account"], r["period_idx"]): r["amount"] for r in per.leaf.collect()}
    # The law needs periods that follow each other; the odd copy has a company with
    # two fiscal years on the same dates, whose periods overlap.
    spans = {}
    for p in acc.periods.collect():
        spans.setdefault(p["company"], []).append((p["period_idx"], p["from_date"], p["to_date"]))
    contiguous = {c for c, ps in spans.items()
                  if all(b[1] > a[2] for a, b in zip(sorted(ps), sorted(ps)[1:]))}
    assert contiguous
    for r in acc.leaf.where(F.col("company").isin(*contiguous)).collect():
        run = sum((moves[(r["company"], r["account"], p)] for p in range(1, r["period_idx"] + 1)),
                  Decimal("0.00"))
        assert r["amount"] == opening[(r["company"], r["account"])] + run


def test_partitioning_and_row_order_change_nothing(spark, sf_small):
    t = read_tables(spark, sf_small)
    shuffled = t.with_(gl=t.gl.repartition(5).orderBy(F.rand(7)))
    a = section_totals(compute_balances(t, default_request()))
    b = section_totals(compute_balances(shuffled, default_request()))
    assert rows_of(a) == rows_of(b)


def test_each_leaf_joins_at_most_one_block(spark, odd_dir):
    t = read_tables(spark, odd_dir)
    members = schedule_subtrees(t.chart, t.nodes())
    assert members.count() == members.select("company", "account").distinct().count()


CO = "Random Ledger Co."
ACCOUNTS = [("1100 Cash", "Asset"), ("1200 Stock", "Asset"), ("2100 Loans", "Liability"),
            ("3100 Capital", "Equity"), ("4100 Sales", "Income"), ("5100 Costs", "Expense")]


def _random_tables(spark, vouchers):
    chart = [account(CO, "1000 Assets", None, "Asset", True),
             account(CO, "2000 Liabilities", None, "Liability", True),
             account(CO, "3000 Equity", None, "Equity", True),
             account(CO, "4000 Income", None, "Income", True),
             account(CO, "5000 Expenses", None, "Expense", True)]
    roots = {"Asset": "1000 Assets", "Liability": "2000 Liabilities", "Equity": "3000 Equity",
             "Income": "4000 Income", "Expense": "5000 Expenses"}
    chart += [account(CO, a, roots[rt], rt, False) for a, rt in ACCOUNTS]
    gl = []
    for debit_i, credit_i, cents, year in vouchers:
        amount = Decimal(cents) / 100
        day = f"{year}-06-15"
        gl.append(posting(CO, ACCOUNTS[debit_i][0], day, debit=amount))
        gl.append(posting(CO, ACCOUNTS[credit_i][0], day, credit=amount))
    return tables(spark, gl, chart, [company(CO)], calendar_years(CO, 2019, 2024))


voucher = hs.tuples(hs.integers(0, 5), hs.integers(0, 5), hs.integers(1, 10_000_000),
                    hs.integers(2019, 2024))


@settings(max_examples=3, deadline=None)
@given(hs.lists(voucher, min_size=1, max_size=25))
def test_balanced_ledgers_profit_is_income_less_expense(spark, vouchers):
    t = _random_tables(spark, vouchers)
    b = compute_balances(t, default_request())
    profit = closing.provisional_profit_loss(section_totals(b))
    diffs = [r["difference"] for r in reconciliation.profit_reconciliation(b, profit).collect()]
    assert diffs and all(d == 0 for d in diffs)

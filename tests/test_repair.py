"""Quarantined lines with misspelt accounts, worked by hand, and the laws on a whole ledger."""

import uuid

from ledgerlens.session import checkpoint_dir
from ledgerlens.sources import ledger
from ledgerlens.sources.repair import account_repairs, repair_quarantine
from ledgerlens.sources.tables import read_tables
from tests.builders import account, calendar_years, company, posting, tables

CO, OTHER = "Repair Co.", "Other Co."


def test_hand_worked(spark):
    chart = [account(CO, "1 Assets", None, "Asset", True), account(CO, "11 Petty Cash", "1 Assets", "Asset", False),
             account(CO, "12 Café", "1 Assets", "Asset", False), account(CO, "13 Twin", "1 Assets", "Asset", False),
             account(CO, "13 TWIN", "1 Assets", "Asset", False), account(CO, "19 Lost", "18 Gone", "Asset", False),
             account(OTHER, "21 Away", None, "Asset", False)]
    cases = {"11\u00a0petty  CASH ": (1, "11 Petty Cash", True), "\u2003 12 CAFÉ\t": (1, "12 Café", True),
             "12 Cafe": (0, None, False), "13 twin": (2, None, False), "1 ASSETS": (1, "1 Assets", False),
             "19 LOST": (1, "19 Lost", False), "21 away": (0, None, False), "11 Petty-Cash": (0, None, False)}
    gl = [posting(CO, name, "2024-01-01", debit=5) for name in cases]
    gl += [posting(CO, "11 PETTY CASH", "2024-01-01", debit=0), posting(CO, "11 Petty Cash", "2024-01-01", debit=5)]
    t = tables(spark, gl, chart, [company(CO), company(OTHER)], calendar_years(None, 2024, 2024))
    found = {r.account: (r.matches, r.proposed_account, r.repaired) for r in account_repairs(t).collect()}
    assert found == cases | {"11 PETTY CASH": (1, "11 Petty Cash", False)}


def test_every_line_is_clean_repaired_or_quarantined(spark, odd_dir):
    t = read_tables(spark, odd_dir)
    path = f"{checkpoint_dir(spark)}/repair-{uuid.uuid4().hex}"
    repair_quarantine(t, path)
    clean, repaired, left = ledger.clean_lines(t), spark.read.parquet(f"{path}/clean"), spark.read.parquet(f"{path}/quarantine")
    assert repaired.columns == clean.columns and repaired.count() > 0
    ids = clean.select("entry_id").unionAll(repaired.select("entry_id")).unionAll(left.select("entry_id"))
    assert ids.count() == ids.distinct().count() == ledger.live_lines(t).count()
    # With the repaired lines' accounts as proposed, the ledger's own checks find nothing wrong.
    again = ledger.with_reason(repaired.drop("net"), t)
    assert again.where("reason IS NOT NULL").count() == 0

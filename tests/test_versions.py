"""Current versions of lines: the same as by comparing all rows, at the cost of the few that repeat."""

import datetime as dt
import uuid

from ledgerlens.functions.versions import latest, latest_of_few
from ledgerlens.session import checkpoint_dir
from ledgerlens.sources.ledger import current_versions
from ledgerlens.sources.schemas import GL_POSTINGS
from ledgerlens.streaming import ledger_stream
from ledgerlens.streaming.deliveries import Deliveries
from tests.builders import account, calendar_years, company, frame, posting, tables

CHART = [account("A", "1000 Assets", None, "Asset", True), account("A", "1100 Cash", "1000 Assets", "Asset", False)]
LINES = [posting("A", "1100 Cash", "2023-05-01", debit=k + 1, entry_id=k) for k in range(300, 0, -1)]
CHANGED = dict(LINES[0], remarks="changed", modified=dt.datetime(2024, 1, 1))


def _sink(spark, kind):
    t = tables(spark, [], CHART, [company("A")], calendar_years("A", 2022, 2024))
    return kind(t, f"{checkpoint_dir(spark).rstrip('/')}/tests/versions/{uuid.uuid4().hex}")


def test_same_rows_as_comparing_all(spark):
    """Repeated, copied and missing keys, and rows that don't say when they were modified."""
    rows = spark.createDataFrame(
        [(1, 1, "old"), (1, 2, "new"), (2, 5, "copy"), (2, 5, "copy"), (3, None, "undated"), (None, 1, "a"), (None, 2, "b"), (4, 4, "one")],
        "entry_id long, modified int, text string")
    assert sorted(latest_of_few(rows).collect(), key=str) == sorted(latest(rows).collect(), key=str)


def test_daily_sums_compare_only_lines_with_several_versions(spark, monkeypatch):
    compared = []

    def counted(rows):
        compared.append(rows.count())
        return latest(rows)

    monkeypatch.setattr(ledger_stream, "latest", counted)
    sink = _sink(spark, ledger_stream.DailySumsSink)
    sink(frame(spark, GL_POSTINGS, LINES[:200]), 0)
    sink(frame(spark, GL_POSTINGS, [CHANGED, *LINES[200:]]), 1)
    assert [(r["debit"], r["lines"]) for r in sink.read_daily(spark).collect()] == [(sum(range(2, 302)), 300)]
    assert compared and max(compared) < 10


def test_streamed_lines_with_one_version_stay_in_place(spark):
    """Only the changed line is moved to be compared; the others come back in stored order."""
    sink = _sink(spark, ledger_stream.LedgerSink)
    sink(frame(spark, GL_POSTINGS, [*LINES, CHANGED]).coalesce(1), 0)
    found = [(r["entry_id"], r["remarks"]) for r in sink.read_clean(spark).collect()]
    assert found == [(k, None) for k in range(299, 0, -1)] + [(300, "changed")]


def test_ingested_lines_with_one_version_stay_in_place(spark):
    found = current_versions(frame(spark, GL_POSTINGS, [*LINES, CHANGED]).coalesce(1)).collect()
    assert [r["entry_id"] for r in found] == [*range(299, 0, -1), 300]


def test_merged_lines_with_one_version_stay_in_place(spark):
    merged = Deliveries(spark, f"{checkpoint_dir(spark).rstrip('/')}/tests/versions/{uuid.uuid4().hex}")
    merged.add(frame(spark, GL_POSTINGS, [*LINES, CHANGED]).coalesce(1), 0)
    assert [r["entry_id"] for r in merged.current().collect()] == [*range(299, 0, -1), 300]

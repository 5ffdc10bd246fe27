"""Upserts, streams and exports: laws that hold for any batching, replay or restart."""

import datetime as dt
import os
import shutil
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from ledgerlens import jobs
from ledgerlens.operators import audits
from ledgerlens.plans import statement as st
from ledgerlens.sources import export, ledger
from ledgerlens.sources.ledger_sql import LEDGER_INGEST_SQL
from ledgerlens.sources.schemas import GL_POSTINGS
from ledgerlens.sources.tables import read_tables
from ledgerlens.session import checkpoint_dir
from ledgerlens.spec import default_request
from ledgerlens.streaming import ledger_stream
from ledgerlens.streaming.ledger_stream_sql import (LEDGER_UPSERT_MERGE_SQL,
                                                    STREAM_ACCOUNT_BALANCES_SQL)
from ledgerlens.streaming.deliveries import Deliveries
from tests.builders import account, calendar_years, company, frame, posting, tables
from tests.compare import assert_same, rows_of


def _root(spark, name):
    return f"{checkpoint_dir(spark).rstrip('/')}/tests/{name}/{uuid.uuid4().hex}"


def test_upsert_any_split_and_replay(spark, sf_small):
    gl = read_tables(spark, sf_small).gl
    merged = Deliveries(spark, _root(spark, "upsert"))
    # Deliveries cut by entry_id, so that lines and their later versions arrive in any order.
    parts = [gl.where(F.col("modified") < "2022-01-01"), gl.where(F.col("entry_id") % 3 == 1), gl]
    for i, part in enumerate(parts):
        merged.add(part, i)
    merged.add(parts[1], 1)  # a replay of a complete delivery is skipped
    assert merged.read().where("delivery = 1").count() == parts[1].count()
    assert_same(merged.current().select(*ledger.GL_COLUMNS), sf_small, LEDGER_UPSERT_MERGE_SQL)


def _split_source(spark, sf_small, pieces):
    """Write the postings as ``pieces`` files in modified order."""
    out = tempfile.mkdtemp(prefix="postings-")
    t = read_tables(spark, sf_small)
    t.gl.repartitionByRange(pieces, "modified").write.mode("overwrite").parquet(out + "/all")
    return sorted(os.path.join(out, "all", f) for f in os.listdir(out + "/all")
                  if f.endswith(".parquet"))


def _feed(files, folder):
    os.makedirs(folder, exist_ok=True)
    for f in files:
        shutil.copy(f, folder)


def test_stream_ingest_survives_restart(spark, sf_small):
    t = read_tables(spark, sf_small)
    files = _split_source(spark, sf_small, 4)
    source = tempfile.mkdtemp(prefix="stream-src-")
    root = _root(spark, "stream_ingest")
    sink = ledger_stream.LedgerSink(t, root)
    _feed(files[:2], source)
    ledger_stream.run_stream(spark, source, sink, root + "/_checkpoint", files_per_batch=1)
    _feed(files[2:], source)
    ledger_stream.run_stream(spark, source, sink, root + "/_checkpoint", files_per_batch=1)
    clean = sink.read_clean(spark)
    assert_same(clean, sf_small, LEDGER_INGEST_SQL)
    assert sink.read_quarantine(spark).count() == ledger.quarantine(t).count()


def test_stream_balances_no_double_count(spark, sf_small):
    t = read_tables(spark, sf_small)
    files = _split_source(spark, sf_small, 3)
    source = tempfile.mkdtemp(prefix="stream-src-")
    root = _root(spark, "stream_balances")
    sink = ledger_stream.DailySumsSink(t, root)
    _feed(files[:1], source)
    ledger_stream.run_stream(spark, source, sink, root + "/_checkpoint", files_per_batch=1)
    # A replayed batch (same id) changes nothing.
    sink(spark.read.parquet(files[0]), 0)
    _feed(files[1:], source)
    ledger_stream.run_stream(spark, source, sink, root + "/_checkpoint", files_per_batch=1)
    got = sink.read_totals(spark)
    assert_same(got, sf_small, STREAM_ACCOUNT_BALANCES_SQL)


def test_export_round_trip_and_partial_overwrite(spark, sf_small):
    sheet = jobs.balance_sheet(spark, sf_small)
    path = _root(spark, "export")
    export.write_statements(sheet, path)
    back = export.read_statements(spark, path, sheet.schema)
    assert rows_of(back) == rows_of(sheet)
    assert back.schema == sheet.schema
    one = sheet.select("company").orderBy("company").first()["company"]
    bumped = sheet.where(F.col("company") == one).withColumn(
        "amount", (F.col("amount") + 1).cast("decimal(28,2)"))
    export.write_statements(bumped, path)
    again = export.read_statements(spark, path, sheet.schema)
    assert rows_of(again.where(F.col("company") != one)) == rows_of(sheet.where(F.col("company") != one))
    assert rows_of(again.where(F.col("company") == one)) == rows_of(bumped)


def test_profile_within_stated_error(spark, sf_mid):
    t = read_tables(spark, sf_mid)
    clean = ledger.clean_lines(t).withColumn("posting_year", F.year("posting_date"))
    approx = {(r["company"], r["posting_year"]): r for r in audits.ledger_profile_approx(clean).collect()}
    exact = (clean.groupBy("company", "posting_year")
             .agg(F.count("*").alias("lines"), F.countDistinct("voucher_no").alias("vouchers"),
                  F.countDistinct("party").alias("parties")).collect())
    amounts = {}
    for r in clean.select("company", "posting_year", (F.col("debit") + F.col("credit")).alias("a")).collect():
        amounts.setdefault((r["company"], r["posting_year"]), []).append(float(r["a"]))
    for e in exact:
        key = (e["company"], e["posting_year"])
        a = approx[key]
        assert a["lines"] == e["lines"]
        for col in ("vouchers", "parties"):
            assert abs(a[col] - e[col]) <= max(0.05 * e[col], 0.5)
        ordered = sorted(amounts[key])
        n = len(ordered)
        for q, col in ((0.5, "amount_p50"), (0.99, "amount_p99")):
            ranks = [i + 1 for i, v in enumerate(ordered) if v == a[col]]
            assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_rerun_writes_the_same_ingest(spark, sf_small):
    t = read_tables(spark, sf_small)
    root = _root(spark, "ingest")
    ledger.ingest(t, root + "/clean", root + "/quarantine")
    first = rows_of(ledger.read_clean(spark, root + "/clean"))
    ledger.ingest(t, root + "/clean", root + "/quarantine")
    assert rows_of(ledger.read_clean(spark, root + "/clean")) == first
    assert sum(first.values()) == ledger.clean_lines(t).count()


def _later(line, **changes):
    """The next version of a line."""
    return line | {"modified": line["modified"] + dt.timedelta(days=1)} | changes


def _one_company(spark, chart):
    return tables(spark, [], chart, [company("0100")], calendar_years("0100", 2024, 2024))


CHART = [account("0100", "1 Assets", None, "Asset", True), account("0100", "11 Cash", "1 Assets", "Asset", False)]


def test_cancelled_and_corrected_lines_move_between_tables(spark):
    cancelled = posting("0100", "11 Cash", "2024-03-01", debit=5, entry_id=1)
    corrected = posting("0100", "19 Unknown", "2024-03-01", debit=7, entry_id=2)
    sink = ledger_stream.LedgerSink(_one_company(spark, CHART), _root(spark, "moved"))
    sink(frame(spark, GL_POSTINGS, [cancelled, corrected]), 0)
    assert [r.entry_id for r in sink.read_clean(spark).collect()] == [1]
    assert [tuple(r) for r in sink.read_quarantine(spark).collect()] == [(2, "0100", "19 Unknown", "unknown_account")]
    sink(frame(spark, GL_POSTINGS, [_later(cancelled, is_cancelled=True), _later(corrected, account="11 Cash")]), 1)
    assert [(r.entry_id, r.company) for r in sink.read_clean(spark).collect()] == [(2, "0100")]
    assert sink.read_quarantine(spark).count() == 0


def test_a_stop_midway_loses_nothing(spark):
    """Some files of the second delivery are there, without the mark that it is complete."""
    line, other = (posting("0100", "11 Cash", "2024-03-01", debit=d, entry_id=d) for d in (5, 6))
    root = _root(spark, "stopped")
    merged = Deliveries(spark, root)
    merged.add(frame(spark, GL_POSTINGS, [line]), 0)
    second = frame(spark, GL_POSTINGS, [_later(line, remarks="new"), other])
    second.limit(1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{root}/delivery=1")
    assert [(r.entry_id, r.remarks) for r in merged.current().collect()] == [(5, None)]
    merged.add(second, 1)
    assert sorted((r.entry_id, r.remarks or "") for r in merged.current().collect()) == [(5, "new"), (6, "")]


def test_sums_take_out_what_a_line_counted_for(spark):
    """The account is gone from the chart when its line is cancelled."""
    first, second = (posting("0100", "11 Cash", "2024-03-01", debit=d, entry_id=d) for d in (5, 6))
    root = _root(spark, "retracted")
    before = ledger_stream.DailySumsSink(_one_company(spark, CHART), root)
    before(frame(spark, GL_POSTINGS, [first, second]), 0)
    assert [(r.account, r.fiscal_year, r.net, r.lines) for r in before.read_totals(spark).collect()] == [
        ("11 Cash", "2024", 11, 2)]
    after = ledger_stream.DailySumsSink(_one_company(spark, CHART[:1]), root)
    after(frame(spark, GL_POSTINGS, [_later(first, is_cancelled=True)]), 1)
    assert [(r.net, r.lines) for r in after.read_totals(spark).collect()] == [(6, 1)]
    assert [(r.debit, r.lines) for r in after.read_daily(spark).collect()] == [(6, 1)]


def test_merge_goes_on_at_a_given_place(spark, sf_small):
    root = _root(spark, "kept")
    merged = rows_of(jobs.ledger_upsert_merge(spark, sf_small, root))
    stored = Deliveries(spark, root).read().count()
    assert rows_of(jobs.ledger_upsert_merge(spark, sf_small, root)) == merged
    assert Deliveries(spark, root).read().count() == stored


def test_daily_sums_serve_the_balance_sheet(spark, odd_dir):
    """Any split, with replays, gives the same table; the balance sheet made from it reads no postings."""
    t, root = read_tables(spark, odd_dir), _root(spark, "daily")
    sink = ledger_stream.DailySumsSink(t, root)
    days = [dt.datetime(2000, 1, 1), dt.datetime(2021, 5, 5), dt.datetime(2023, 2, 1), dt.datetime(2100, 1, 1)]
    for k, (start, end) in enumerate(zip(days, days[1:])):
        part = t.gl.where((F.col("modified") >= F.lit(start)) & (F.col("modified") < F.lit(end)))
        sink(part, k)
        sink(part, k)
    clean = ledger.clean_lines(t).groupBy("company", "account", "finance_book", "posting_date").agg(
        F.sum("debit").alias("debit"), F.sum("credit").alias("credit"), F.count("*").alias("lines"))
    assert rows_of(sink.read_daily(spark)) == rows_of(clean)
    served = st.statement(sink.with_daily_sums(spark).with_(gl=None), default_request())
    assert rows_of(st.sheet(served)) == rows_of(jobs.balance_sheet(spark, odd_dir))

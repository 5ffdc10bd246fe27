"""ledgerlens: multi-company financial statements on Spark.

A general ledger and a chart of accounts go in; balance sheets, supporting
schedules, summaries and ledger audits come out as lazy DataFrames. Every
operator is a DataFrame-to-DataFrame function built from Spark's own joins,
aggregates and windows, with exact decimal arithmetic.
"""

from ledgerlens.spec import ReportRequest, default_request

__all__ = ["ReportRequest", "default_request"]

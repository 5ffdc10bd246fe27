"""Broadcast only behind a size check."""

import uuid

from pyspark.sql import DataFrame, functions as F

from ledgerlens.session import checkpoint_dir

FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Dimension tables (companies, fiscal years, charts of accounts, per-company period
# arrays) stay far below these bounds even for thousands of companies.
BROADCAST_ROWS = 1_000_000
BROADCAST_BYTES = 64 << 20


def broadcast_if_bounded(df: DataFrame, max_rows: int = BROADCAST_ROWS, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Hint a broadcast when ``df`` has at most ``max_rows`` rows and ``max_bytes`` bytes as text.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap on a large side;
    beyond a bound the join is left to the planner, which shuffles both sides.
    """
    rows, size = df.limit(max_rows + 1).agg(
        F.count(F.lit(1)), F.sum(F.octet_length(F.to_json(F.struct("*"))).cast("long"))).first()
    return F.broadcast(df) if rows <= max_rows and (size or 0) <= max_bytes else df


def materialize(df: DataFrame) -> DataFrame:
    """Write a derived frame as Parquet under the shared checkpoint folder and read it back.

    Used for results that many branches or steps reuse (the account closure, per-account
    bucket sums, the long statement). The lineage is cut, so the work behind them runs
    once, its shuffle files are freed as soon as it is written, and the result survives
    the loss of an executor. Read back from files, the frame has a known size: the planner
    broadcasts it only when it is under ``spark.sql.autoBroadcastJoinThreshold`` and
    shuffles it otherwise. The files are deleted when the session's JVM ends.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/ledgerlens-frames/{uuid.uuid4().hex}"
    before = spark.conf.get(FREE_SHUFFLES)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.select("*").write.parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return spark.read.schema(df.schema).parquet(path)

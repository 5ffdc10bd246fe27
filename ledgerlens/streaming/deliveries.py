"""Deliveries of ledger lines, each kept as it came in an ordinary Parquet partition with its number.

Nothing is merged when a delivery arrives. The current version of a line is the one with the greatest
``modified`` among all deliveries, found when someone asks. A delivery counts once Spark has marked
its partition complete. One that was stopped midway is simply written again: rows that are there twice
are copies, and copies of a version change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerlens.functions.versions import latest_of_few
from ledgerlens.sources.schemas import GL_POSTINGS

POSTING_TYPES = {f.name: f.dataType.simpleString() for f in GL_POSTINGS}


class Deliveries:
    """Numbered deliveries of rows under ``root``; ``types`` has their columns."""

    def __init__(self, spark: SparkSession, root: str, types: dict[str, str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.types = types or POSTING_TYPES

    def numbers(self) -> list[int]:
        """The complete deliveries."""
        marks = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/delivery=*/_SUCCESS")
        found = marks.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(marks)
        return sorted(int(f.getPath().getParent().getName().split("=")[1]) for f in found or [])

    def add(self, rows: DataFrame, number: int) -> None:
        """Write a delivery; one that is already complete changes nothing."""
        if number not in self.numbers():
            rows.select(*self.types).write.mode("append").parquet(f"{self.root}/delivery={int(number)}")

    def read(self, before: int | None = None) -> DataFrame:
        """The rows of all complete deliveries, or of those numbered lower than ``before``, with ``delivery``."""
        schema = ", ".join(f"{c} {t}" for c, t in (self.types | {"delivery": "bigint"}).items())
        wanted = [n for n in self.numbers() if before is None or n < before]
        if not wanted:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.root).where(F.col("delivery").isin(wanted))

    def current(self) -> DataFrame:
        """The current version of every line."""
        return latest_of_few(self.read().select(*self.types))

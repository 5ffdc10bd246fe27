"""Writing finished statements, in place of a print template."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, types as T


def write_statements(stmt: DataFrame, path: str) -> None:
    """Write statements to Parquet, one partition per company.

    Dynamic partition overwrite replaces only the companies present in ``stmt``, so
    re-issuing one company's statement leaves the others untouched.
    """
    (stmt.hint("rebalance", "company").sortWithinPartitions("company", "period_idx")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("company").parquet(path))


def read_statements(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read statements back with their declared schema and column order."""
    cols = [f.name for f in schema.fields]
    return spark.read.schema(schema).parquet(path).select(*cols)

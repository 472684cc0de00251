"""Named Parquet tables stored side by side in one folder (``<dir>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one named table; projections and filters applied later are pushed
    into the Parquet scan by Catalyst."""
    return spark.read.parquet(table_path(tables_dir, name))

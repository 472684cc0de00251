"""Stored tables in partitions, any of which can be replaced without harm to the others.

``<table>/rows/version=V/`` holds what one load wrote, and ``<table>/live/N`` lists
which version of each partition counts. A load writes its rows, then a new list
under a passing name, and renames that list at last. Stopped anywhere before, it
leaves the table as it was; rows that no list names are never read. Superseded
versions stay, so that running readers can finish; delete them when none is left.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _files(spark: SparkSession, path: str) -> tuple:
    """Hadoop's file system of a path, and the path as it wants it."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place


def path_exists(spark: SparkSession, path: str) -> bool:
    files, place = _files(spark, path)
    return files.exists(place)


def _latest(spark: SparkSession, table: str) -> int:
    """The number of the newest list; 0 if the table was never loaded."""
    files, place = _files(spark, f"{table}/live")
    names = [f.getPath().getName() for f in files.listStatus(place)] if files.exists(place) else []
    return max((int(n) for n in names if n.isdigit()), default=0)


def _live(spark: SparkSession, table: str) -> DataFrame | None:
    """One small row for each partition: its value and version."""
    newest = _latest(spark, table)
    return spark.read.parquet(f"{table}/live/{newest}") if newest else None


def read_stored(spark: SparkSession, table: str, schema: StructType | str, only: DataFrame | None = None) -> DataFrame:
    """The table's rows; none if it was never loaded. ``schema`` ends with the column it is partitioned by.

    With ``only`` (one column), just the partitions that it names are read.
    """
    live = _live(spark, table)
    if live and only:
        live = live.join(only.toDF("_only"), live[live.columns[0]].eqNullSafe(F.col("_only")), "left_semi")
    versions = [r[0] for r in live.select("version").distinct().collect()] if live else []
    if not versions:
        return spark.createDataFrame([], schema)
    by = live.columns[0]
    columns = spark.createDataFrame([], schema).schema
    # Only folders that count are listed: superseded ones add up with every load.
    rows = (spark.read.schema(StructType([*columns, *spark.createDataFrame([], "version string").schema]))
            .option("basePath", f"{table}/rows").parquet(*[f"{table}/rows/version={v}" for v in versions]))
    counts = live.select(F.col(by).alias("_part"), F.col("version").alias("_version"))
    return (rows.join(F.broadcast(counts), (F.col("version") == F.col("_version")) & F.col(by).eqNullSafe(F.col("_part")), "left_semi")
            .select(*columns.names))


def replace_partitions(spark: SparkSession, table: str, rows: DataFrame, replaced: DataFrame, by: str) -> None:
    """Put ``rows`` in the place of all partitions that ``replaced`` (one column) names or ``rows`` have."""
    version, newest = uuid.uuid4().hex, _latest(spark, table)
    rows.write.partitionBy(by).parquet(f"{table}/rows/version={version}")
    written = spark.read.schema(rows.schema).parquet(f"{table}/rows/version={version}").select(by).distinct()
    live = written.withColumn("version", F.lit(version))
    if newest:
        gone = replaced.toDF(by).unionByName(written).distinct().withColumnRenamed(by, "_gone")
        old = _live(spark, table)
        live = old.join(gone, old[by].eqNullSafe(gone["_gone"]), "left_anti").unionByName(live)
    live.coalesce(1).write.parquet(f"{table}/live/{newest + 1}-{version}")
    commit(spark, table, f"{newest + 1}-{version}", str(newest + 1))


def commit(spark: SparkSession, table: str, draft: str, name: str) -> None:
    """Make a written list the newest one; fails if another load came first."""
    files, source = _files(spark, f"{table}/live/{draft}")
    _, target = _files(spark, f"{table}/live/{name}")
    if files.exists(target) or not files.rename(source, target):
        raise RuntimeError(f"{table} was loaded by another job at the same time; load again")


def replace_by_key(spark: SparkSession, table: str, rows: DataFrame, keys: DataFrame, by: str) -> None:
    """Replace every row of ``table`` whose key occurs in ``keys`` (one column) by ``rows``; only partitions
    that hold a replaced or a new row are written."""
    rows = rows.checkpoint()
    key, keys = keys.columns[0], keys.distinct()
    stored = read_stored(spark, table, rows.schema)
    touched = stored.join(keys, key, "left_semi").select(by).unionByName(rows.select(by)).distinct().checkpoint()
    kept = (stored.join(touched.withColumnRenamed(by, "_touched"), F.col(by).eqNullSafe(F.col("_touched")), "left_semi")
            .join(keys, key, "left_anti"))
    replace_partitions(spark, table, kept.select(*rows.columns).unionByName(rows), touched, by)

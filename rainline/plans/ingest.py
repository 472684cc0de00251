"""Loading trip files into a typed table partitioned by pickup date.

A load names the files it carries. Their old rows, on whatever dates, and their
old rejects are replaced by the new ones: every date that the files touched,
before or now, is written anew with the rows of other files. The new dates count
all at once (see :mod:`rainline.plans.stored`), so a stopped load changes nothing
and can be run again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainline.operators.keyed import dedupe_positions
from rainline.plans.stored import read_stored, replace_by_key, replace_partitions
from rainline.session import checkpoint_root, configure, scratch_dir
from rainline.sources.lines import load_lines
from rainline.sources.tables import table_path
from rainline.sources.trips import TRIP_FIELDS, TRIP_TABLE_COLUMNS, parse_trip_lines


def dated_trips(parsed: DataFrame) -> DataFrame:
    return (parsed.filter(F.col("reject_reason").isNull()).select(*TRIP_TABLE_COLUMNS, "raw")
            .withColumn("pickup_date", F.to_date("pickup_datetime")))


def trip_table(spark: SparkSession, table: str) -> DataFrame:
    """The loaded trips."""
    fields = ", ".join(f"{name} {kind}" for name, kind in TRIP_FIELDS)
    return read_stored(spark, table, f"{fields}, source_file string, line_no bigint, raw string, pickup_date date")


def load_trip_files(spark: SparkSession, lines: DataFrame, table: str, rejects: str) -> None:
    """Load one batch of trip lines (``source_file, line_no, raw``)."""
    configure(spark)
    checkpoint_root(spark)
    parsed = parse_trip_lines(lines)
    trips = dedupe_positions(dated_trips(parsed))
    bad = dedupe_positions(parsed.filter(F.col("reject_reason").isNotNull())
                           .select("source_file", "line_no", "raw", F.col("reject_reason").alias("reason")))
    # A file is replaced even if none of its lines is accepted now.
    replace_by_key(spark, table, trips, lines.select("source_file"), "pickup_date")
    replace_partitions(spark, rejects, bad.select("line_no", "raw", "reason", "source_file"), lines.select("source_file"), "source_file")


def ingest_trip_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load ``trip_lines`` into a fresh table, then load its first half of
    files again, and return the table: the reload leaves it unchanged."""
    configure(spark)
    work = scratch_dir(spark, f"ingest-{uuid.uuid4().hex[:8]}")
    table, rejects = f"{work}/trips", f"{work}/rejects"
    lines = load_lines(spark, table_path(tables_dir, "trip_lines"))
    load_trip_files(spark, lines, table, rejects)
    files = sorted(r[0] for r in lines.select("source_file").distinct().collect())
    again = files[: max(1, len(files) // 2)]
    load_trip_files(spark, lines.filter(F.col("source_file").isin(again)), table, rejects)
    return trip_table(spark, table)

"""Whole enrichment runs: trip and weather lines in, ordered text lines out.

Each run writes into ``<out>/<run_id>``, ``run_id`` being the epoch
milliseconds at which the run began; the writer refuses an existing folder, so
earlier runs are never touched. Rejected lines go to ``<out>/<run_id>.rejects``
(Parquet, with reasons). A line is the trimmed trip line, a TAB, a comma and
the rain value.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainline.functions.text import double_text, strip_ctl
from rainline.operators import enrich
from rainline.operators.joins import checked_broadcast
from rainline.operators.normalize import split_rejects
from rainline.operators.ordering import minute_order, number_rows
from rainline.plans.stored import path_exists
from rainline.session import configure, scratch_dir
from rainline.sources.lines import load_lines
from rainline.sources.tables import table_path
from rainline.sources.trips import read_trips
from rainline.sources.weather import read_weather

DEFAULT_ZONE = "America/New_York"

__all__ = ["load_lines", "run_enrichment", "enriched_lines", "write_lines"]


def enriched_lines(trip_lines: DataFrame, weather_lines: DataFrame, zone: str | None = None) -> DataFrame:
    """Trips with rain and their output ``line``.

    Without ``zone`` pickups are read as UTC and matched to UTC minutes; with a
    zone they stay wall-clock and observations are moved into the zone.
    """
    trips = read_trips(trip_lines).select("source_file", "line_no", "pickup_datetime", "raw")
    obs = read_weather(weather_lines)
    if zone is None:
        minutes, _ = checked_broadcast(enrich.minute_table(obs))
        joined = enrich.enrich_by_minute(trips, minutes)
    else:
        minutes, _ = checked_broadcast(enrich.local_minute_table(obs, zone))
        joined = enrich.enrich_by_local_minute(trips, minutes).drop("minute_text")
    line = F.concat(strip_ctl("raw"), F.lit("\t,"), double_text("rain"))
    return joined.select("source_file", "line_no", "pickup_datetime", "rain", "matched", line.alias("line"))


def new_run_id() -> int:
    return int(time.time() * 1000)


def write_lines(lines: DataFrame, path: str) -> str:
    """Write ``line`` as plain text files without header into a new folder."""
    lines.select("line").write.mode("errorifexists").text(path)
    return path


def run_enrichment(spark: SparkSession, trips_path: str, weather_path: str, out: str,
                   zone: str | None = None, run_id: int | None = None) -> tuple[str, DataFrame]:
    """Run the whole job; returns the run folder and its ``position, line`` rows.

    Lines are ordered by UTC pickup minute (or, with ``zone``, by the compact
    text key of the wall-clock minute), then input position, and numbered from
    1. The ordered rows are written partition by partition, so the part files
    read in name order give that order.
    """
    configure(spark)
    run_id = run_id if run_id is not None else new_run_id()
    path = f"{out.rstrip('/')}/{run_id}"
    if path_exists(spark, path):
        raise FileExistsError(f"run folder {path} exists already")
    trip_lines, weather_lines = load_lines(spark, trips_path), load_lines(spark, weather_path)
    split_rejects(trip_lines, weather_lines).write.mode("errorifexists").parquet(f"{path}.rejects")
    lines = enriched_lines(trip_lines, weather_lines, zone)
    numbered = number_rows(lines, minute_order("text" if zone else "epoch"))
    write_lines(numbered, path)
    return path, numbered.select("position", "line")


def run_enrichment_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The UTC run over the landed line tables, into a fresh work folder."""
    _, rows = run_enrichment(spark, table_path(tables_dir, "trip_lines"), table_path(tables_dir, "weather_lines"),
                             scratch_dir(spark, "runs"))
    return rows


def run_enrichment_local_table(spark: SparkSession, tables_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """The wall-clock run in ``zone`` over the landed line tables."""
    _, rows = run_enrichment(spark, table_path(tables_dir, "trip_lines"), table_path(tables_dir, "weather_lines"),
                             scratch_dir(spark, "runs"), zone=zone)
    return rows


def write_enriched_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write enriched trip lines as text into a new folder and read them back."""
    configure(spark)
    trip_lines = load_lines(spark, table_path(tables_dir, "trip_lines"))
    weather_lines = load_lines(spark, table_path(tables_dir, "weather_lines"))
    path = write_lines(enriched_lines(trip_lines, weather_lines), scratch_dir(spark, "enriched-text"))
    return spark.read.option("lineSep", "\n").text(path).select(F.col("value").alias("line"))


def write_run(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write the enriched lines into ``<out>/<run_id>``; one row describing the run."""
    configure(spark)
    out = out or scratch_dir(spark, "runs")
    run_id = new_run_id()
    path = f"{out.rstrip('/')}/{run_id}"
    trip_lines = load_lines(spark, table_path(tables_dir, "trip_lines"))
    weather_lines = load_lines(spark, table_path(tables_dir, "weather_lines"))
    write_lines(enriched_lines(trip_lines, weather_lines), path)
    rows = spark.read.option("lineSep", "\n").text(path).select(F.count(F.lit(1))).scalar()
    return spark.range(1).select(F.lit(run_id).cast("bigint").alias("run_id"), F.lit(path).alias("path"),
                                 rows.alias("rows"))

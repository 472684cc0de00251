"""Loading the shared inputs of the trip and weather jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rainline.operators.enrich import local_minute_table, minute_table
from rainline.operators.joins import checked_broadcast
from rainline.session import checkpoint_root, configure
from rainline.sources.lines import read_line_table
from rainline.sources.tables import read_table, table_path
from rainline.sources.trips import TRIP_TABLE_COLUMNS, read_trips
from rainline.sources.weather import read_weather


def taxi_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return read_table(spark, tables_dir, "taxi_trips").select(*TRIP_TABLE_COLUMNS)


def trip_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return read_line_table(spark, table_path(tables_dir, "trip_lines"))


def weather_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return read_line_table(spark, table_path(tables_dir, "weather_lines"))


def observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_weather(weather_lines(spark, tables_dir))


def trips_from_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_trips(trip_lines(spark, tables_dir))


def written(minutes: DataFrame) -> DataFrame:
    """A small table computed once, in ``spark.checkpoint.dir``, for the count and the join that follow.

    Every query writes its own, so files that arrive later are seen.
    """
    checkpoint_root(minutes.sparkSession)
    return minutes.checkpoint()


def checked_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The UTC minute table, broadcast when its counted size allows."""
    minutes, _ = checked_broadcast(written(minute_table(observations(spark, tables_dir))))
    return minutes


def checked_local_minutes(spark: SparkSession, tables_dir: str, zone: str) -> DataFrame:
    minutes, _ = checked_broadcast(written(local_minute_table(observations(spark, tables_dir), zone)))
    return minutes

"""Tables kept current as files arrive: the one-row-per-minute rain table and
the enriched trip table.

Both are partitioned by date. A merge reads the dates it touches, combines them
with the new rows and writes them as a new version, which then counts for all
these dates at once (see :mod:`rainline.plans.stored`). A stopped merge changes
nothing; repeating a merge gives the same table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainline.operators import enrich
from rainline.operators.joins import checked_broadcast
from rainline.operators.keyed import dedupe_positions, last_per_key
from rainline.plans.stored import read_stored, replace_by_key, replace_partitions
from rainline.session import checkpoint_root, configure, scratch_dir
from rainline.sources.lines import load_lines
from rainline.sources.tables import read_table, table_path
from rainline.sources.trips import TRIP_FIELDS, TRIP_TABLE_COLUMNS
from rainline.sources.weather import read_weather, weather_rejects

#: Stored minute table.
MINUTE_SCHEMA = "minute timestamp, precip double, source_file string, line_no bigint, obs_date date"
MINUTE_COLUMNS = ["minute", "precip", "source_file", "line_no"]
ENRICHED_COLUMNS = TRIP_TABLE_COLUMNS + ["rain", "matched"]
#: Stored table of enriched trips.
ENRICHED_SCHEMA = (", ".join(f"{name} {kind}" for name, kind in TRIP_FIELDS)
                   + ", source_file string, line_no bigint, rain double, matched boolean, pickup_date date")


def merge_weather_minutes(spark: SparkSession, weather_lines: DataFrame, table: str,
                          rejects: str | None = None) -> None:
    """Merge observation lines into the stored minute table: new minutes are
    inserted, and a stored minute is replaced when the new observation is
    later by input position. Merging the same lines again changes nothing."""
    configure(spark)
    if rejects:
        replace_partitions(spark, rejects, weather_rejects(weather_lines).select("line_no", "raw", "reason", "source_file"),
                           weather_lines.select("source_file"), "source_file")
    checkpoint_root(spark)
    new = (enrich.minute_table(read_weather(weather_lines)).select(*MINUTE_COLUMNS)
           .withColumn("obs_date", F.to_date("minute")).checkpoint())
    touched = new.select("obs_date").distinct()
    old = read_stored(spark, table, MINUTE_SCHEMA, touched).select(*new.columns)
    merged = last_per_key(old.unionByName(new), ["minute", "obs_date"], ["source_file", "line_no"], ["precip", "source_file", "line_no"])
    replace_partitions(spark, table, merged, touched, "obs_date")


def weather_files(weather_lines: DataFrame) -> list[str]:
    """File names in ascending order (one small row per file)."""
    return sorted(r[0] for r in weather_lines.select("source_file").distinct().collect())


def upsert_weather_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the weather files one by one, in ascending name order, into a new
    stored minute table and return the final table."""
    configure(spark)
    work = scratch_dir(spark, f"weather-minutes-{uuid.uuid4().hex[:8]}")
    # Written in the order of files, so that each merge reads little more than its own file.
    (load_lines(spark, table_path(tables_dir, "weather_lines")).repartitionByRange("source_file", "line_no")
     .sortWithinPartitions("source_file", "line_no").write.parquet(f"{work}/lines"))
    lines = spark.read.parquet(f"{work}/lines")
    for name in weather_files(lines):
        merge_weather_minutes(spark, lines.filter(F.col("source_file") == name), f"{work}/minutes",
                              f"{work}/rejects")
    return read_stored(spark, f"{work}/minutes", MINUTE_SCHEMA).select(*MINUTE_COLUMNS)


def enrich_rows(spark: SparkSession, trips: DataFrame, minutes_table: str) -> DataFrame:
    minutes, _ = checked_broadcast(read_stored(spark, minutes_table, MINUTE_SCHEMA).select("minute", "precip"))
    return enrich.enrich_by_minute(trips.select(*TRIP_TABLE_COLUMNS), minutes)


def merge_trip_files(spark: SparkSession, trips: DataFrame, work: str) -> None:
    """Enrich arriving typed trip rows against the current minute table and
    replace the rows of their files in the enriched table."""
    rows = enrich_rows(spark, dedupe_positions(trips), f"{work}/minutes")
    replace_by_key(spark, f"{work}/enriched", rows.withColumn("pickup_date", F.to_date("pickup_datetime")),
                   trips.select("source_file"), "pickup_date")


def merge_weather_correction(spark: SparkSession, weather_lines: DataFrame, work: str) -> None:
    """Merge arriving weather lines, then enrich the trips of their dates again
    where a stored trip's rain is no longer that of its minute.

    What is stale is found by comparing stored and current rain, not from what
    this merge changed, so merging again after a stop still finds it.
    """
    minutes_table, enriched_table = f"{work}/minutes", f"{work}/enriched"
    merge_weather_minutes(spark, weather_lines, minutes_table)
    dates = read_weather(weather_lines).select(F.to_date("observed_at").alias("pickup_date")).distinct()
    stored = read_stored(spark, enriched_table, ENRICHED_SCHEMA).join(dates, "pickup_date", "left_semi")
    current = enrich_rows(spark, stored, minutes_table).select(*ENRICHED_COLUMNS)
    place = ["source_file", "line_no", "pickup_datetime", "rain", "matched"]
    stale = (current.select(*place).join(stored.select(*place), place, "left_anti")
             .select(F.to_date("pickup_datetime").alias("pickup_date")).distinct())
    rows = current.withColumn("pickup_date", F.to_date("pickup_datetime")).join(stale, "pickup_date", "left_semi")
    replace_partitions(spark, enriched_table, rows, stale, "pickup_date")


def arrival_batches(names: list[str], batches: int) -> list[list[str]]:
    size = max(1, -(-len(names) // batches))
    return [names[i:i + size] for i in range(0, len(names), size)]


def merge_enriched_trips(spark: SparkSession, tables_dir: str, batches: int = 2) -> DataFrame:
    """Interleave arrivals of weather files and trip files (the first trip
    batch arriving twice), merging each into the stored tables, and return the
    final enriched table, which equals a full rebuild."""
    configure(spark)
    work = scratch_dir(spark, f"enriched-{uuid.uuid4().hex[:8]}")
    trips = read_table(spark, tables_dir, "taxi_trips").select(*TRIP_TABLE_COLUMNS)
    weather = load_lines(spark, table_path(tables_dir, "weather_lines"))
    trip_names = sorted(r[0] for r in trips.select("source_file").distinct().collect())
    t_batches, w_batches = arrival_batches(trip_names, batches), arrival_batches(weather_files(weather), batches)
    arrivals: list[tuple[str, list[str]]] = []
    for i in range(max(len(t_batches), len(w_batches))):
        if i < len(w_batches):
            arrivals.append(("weather", w_batches[i]))
        if i < len(t_batches):
            arrivals.append(("trips", t_batches[i]))
    if t_batches:
        arrivals.append(("trips", t_batches[0]))
    for kind, names in arrivals:
        if kind == "trips":
            merge_trip_files(spark, trips.filter(F.col("source_file").isin(names)), work)
        else:
            merge_weather_correction(spark, weather.filter(F.col("source_file").isin(names)), work)
    return read_stored(spark, f"{work}/enriched", ENRICHED_SCHEMA).select(*ENRICHED_COLUMNS)

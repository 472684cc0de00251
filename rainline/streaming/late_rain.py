"""Trips and rain observations joined while both arrive as streams.

Both streams are merged and grouped by minute. A minute's state holds its trips
and its last observation by input position, whichever came first, so weather
that is days late still reaches its trips. Each batch writes the minutes that
changed; a trip's latest version counts. State older than the lateness bound is
dropped, and a stopped run goes on from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainline.functions.amounts import scale_with_default
from rainline.plans.stored import path_exists
from rainline.session import configure, scratch_dir
from rainline.sources.trips import parse_trip_lines
from rainline.sources.weather import parse_weather_lines
from rainline.streaming.jobs import DEFAULT_LATENESS, batch_writer, latest_per_key, run_until_drained, stream_table

#: Portions of a minute's trips, each with its own state and a copy of the minute's observation.
PORTIONS = 8
TRIP = ["source_file", "line_no", "raw", "pickup_datetime"]
_CHANGES = "source_file string, line_no bigint, raw string, pickup_datetime timestamp_ntz, rain double, matched boolean, batch_id bigint"


def join_streams(trips: DataFrame, observations: DataFrame, lateness: str = DEFAULT_LATENESS) -> DataFrame:
    """Parsed trips (``pickup_datetime``, ``raw``) and observations joined by minute; every change gives the minute's trips anew.

    ``lateness`` is how far a row's time may lie behind the latest time seen in
    either stream. Each stream has its own watermark and the lower one counts, so
    a wrong stamp far ahead in one stream drops no rows. A minute with very many
    trips is kept in portions.
    """
    of_trip = F.pmod(F.xxhash64("source_file", "line_no"), F.lit(PORTIONS))
    arrived = trips.select(F.date_trunc("minute", F.col("pickup_datetime").cast("timestamp")).alias("minute"),
                           of_trip.alias("portion"), F.struct(*TRIP).alias("trip"), F.lit(None).alias("seen"))
    every_portion = F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(PORTIONS - 1).cast("bigint")))
    rain = observations.select(F.date_trunc("minute", "observed_at").alias("minute"), every_portion.alias("portion"),
                               F.lit(None).alias("trip"), F.struct("source_file", "line_no", "precip").alias("seen"))
    minutes = (arrived.withWatermark("minute", lateness).unionByName(rain.withWatermark("minute", lateness))
               .groupBy("minute", "portion")
               .agg(F.collect_set("trip").alias("trips"), F.max("seen").alias("seen")))
    return minutes.select(F.explode("trips").alias("trip"), "seen").select(
        "trip.*", F.coalesce(scale_with_default("seen.precip"), F.lit(0.0)).alias("rain"), F.col("seen").isNotNull().alias("matched"))


def stream_join_trips_weather(spark: SparkSession, tables_dir: str, lateness: str = DEFAULT_LATENESS, work: str | None = None) -> DataFrame:
    """Drain both line tables as streams and return every trip once with its minute's rain.

    ``work`` keeps the changes, the rejected lines of both streams and the
    progress; a call with the same folder goes on where the last one stopped.
    """
    configure(spark)
    work = work or scratch_dir(spark, "stream-join")
    parsed = {}
    for name, parse in (("trip_lines", parse_trip_lines), ("weather_lines", parse_weather_lines)):
        lines = stream_table(spark, tables_dir, name).select("source_file", "line_no", F.col("line").alias("raw"))
        parsed[name] = parse(lines)
        rejects = parsed[name].where("reject_reason is not null").select("source_file", "line_no", "raw", "reject_reason")
        run_until_drained(rejects.writeStream.format("parquet").option("path", f"{work}/rejects/{name}"), f"{work}/rejects-{name}")
    accepted = {name: rows.where("reject_reason is null") for name, rows in parsed.items()}
    joined = join_streams(accepted["trip_lines"], accepted["weather_lines"], lateness)
    run_until_drained(joined.writeStream.outputMode("update").foreachBatch(batch_writer(f"{work}/changes")), f"{work}/progress")
    if not path_exists(spark, f"{work}/changes"):
        return spark.createDataFrame([], _CHANGES).drop("batch_id")
    changes = spark.read.schema(_CHANGES).parquet(f"{work}/changes")
    return latest_per_key(changes, ["source_file", "line_no"], ["raw", "pickup_datetime", "rain", "matched"])

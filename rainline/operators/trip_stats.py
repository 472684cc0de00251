"""Reports over typed and enriched trips and over observations.

All of them are aggregations that Spark combines map-side (partial
aggregation), so a cab or minute holding a large share of rows is collapsed
inside each task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rainline.functions.amounts import scale_with_default
from rainline.functions.time import floor_minute_ntz, minute_ms, minute_text
from rainline.operators.keyed import dedupe_positions, last_per_key

QUANTILES = [0.5, 0.9, 0.99]


def _hour_ntz(col: str) -> F.Column:
    return F.date_trunc("hour", F.col(col).cast("timestamp")).cast("timestamp_ntz")


def rainy_trips(enriched: DataFrame) -> DataFrame:
    return (enriched.filter(F.col("rain") > 0)
            .select("source_file", "line_no", "medallion", "pickup_datetime", "rain"))


def match_coverage_daily(enriched: DataFrame) -> DataFrame:
    return (enriched.filter(F.col("pickup_datetime").isNotNull())
            .groupBy(F.to_date("pickup_datetime").alias("pickup_date"))
            .agg(F.count(F.lit(1)).alias("trips"), F.count_if("matched").alias("matched"),
                 F.count_if(F.col("rain") > 0).alias("rainy"), F.sum("rain").alias("rain_sum")))


def hourly_rain_demand(enriched: DataFrame) -> DataFrame:
    rainy = F.col("rain") > 0
    return (enriched.filter(F.col("pickup_datetime").isNotNull())
            .groupBy(_hour_ntz("pickup_datetime").alias("hour"))
            .agg(F.count(F.lit(1)).alias("trips"), F.count_if(rainy).alias("rainy_trips"),
                 F.avg(F.when(rainy, F.col("trip_distance"))).alias("avg_distance_rainy"),
                 F.avg(F.when(~rainy, F.col("trip_distance"))).alias("avg_distance_dry")))


def medallion_daily_summary(enriched: DataFrame) -> DataFrame:
    return (enriched.filter(F.col("pickup_datetime").isNotNull())
            .groupBy("medallion", F.to_date("pickup_datetime").alias("pickup_date"))
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.sum(F.col("passenger_count").cast("bigint")).alias("passengers"),
                 F.sum("trip_distance").alias("distance"),
                 F.count_if(F.col("rain") > 0).alias("rainy_trips")))


def observation_minutes_without_trips(minutes: DataFrame, trips: DataFrame) -> DataFrame:
    """Observed minutes in which no trip started: an anti-join against the
    distinct pickup minutes (deduplicated map-side, at most one row per minute)."""
    trip_minutes = (trips.select(minute_ms("pickup_datetime").alias("_minute_ms"))
                    .filter(F.col("_minute_ms").isNotNull()).distinct())
    keyed = minutes.withColumn("_minute_ms", F.unix_millis("minute"))
    return keyed.join(trip_minutes, "_minute_ms", "left_anti").select("minute", "precip")


def zone_variant_diff(trips: DataFrame, minutes: DataFrame, local_minutes: DataFrame) -> DataFrame:
    """Trips whose rain or match differs between the UTC-minute join and the
    wall-clock join. Both minute tables are joined to the same trip rows in one
    pass, so trips are never paired up again afterwards."""
    key = minute_ms("pickup_datetime")
    utc = minutes.select(F.unix_millis("minute").alias("_k"), F.col("precip").alias("_p_utc"))
    local = local_minutes.select(F.unix_millis(F.col("local_minute").cast("timestamp")).alias("_k"),
                                 F.col("precip").alias("_p_local"))
    base = trips.select("source_file", "line_no", "pickup_datetime", key.alias("_k"))
    joined = base.join(utc, "_k", "left").join(local, "_k", "left")
    out = joined.select(
        "source_file", "line_no", "pickup_datetime",
        F.coalesce(F.col("_p_utc") * 10.0, F.lit(0.0)).alias("rain_utc"),
        F.col("_p_utc").isNotNull().alias("matched_utc"),
        F.coalesce(F.col("_p_local") * 10.0, F.lit(0.0)).alias("rain_local"),
        F.col("_p_local").isNotNull().alias("matched_local"))
    return out.filter((F.col("rain_utc") != F.col("rain_local"))
                      | (F.col("matched_utc") != F.col("matched_local")))


def trips_per_minute(trips: DataFrame) -> DataFrame:
    return (trips.filter(F.col("pickup_datetime").isNotNull())
            .groupBy(floor_minute_ntz("pickup_datetime").alias("minute"))
            .agg(F.count(F.lit(1)).alias("trips")))


def minute_text_collisions(trips: DataFrame) -> DataFrame:
    per_minute = trips_per_minute(trips).withColumn("minute_text", minute_text("minute"))
    return (per_minute.groupBy("minute_text")
            .agg(F.count(F.lit(1)).alias("minutes"), F.min("minute").alias("first"),
                 F.max("minute").alias("last"), F.sum("trips").alias("trips"))
            .filter(F.col("minutes") >= 2))


def trip_sanity_flags(trips: DataFrame) -> DataFrame:
    """One row per trip and broken rule; a rule with a NULL input is not broken."""
    pickup = F.unix_micros(F.col("pickup_datetime").cast("timestamp"))
    dropoff = F.unix_micros(F.col("dropoff_datetime").cast("timestamp"))
    elapsed = (dropoff - pickup) / 1_000_000
    checks = F.array(
        F.when(F.col("dropoff_datetime") < F.col("pickup_datetime"), F.lit("dropoff_before_pickup")),
        F.when(F.abs(F.col("trip_time_in_secs") - elapsed) > 60, F.lit("time_mismatch")),
        F.when((F.col("pickup_longitude") == 0.0) & (F.col("pickup_latitude") == 0.0), F.lit("no_gps")),
        F.when(~F.col("passenger_count").between(1, 6), F.lit("bad_passengers")))
    failed = F.filter(checks, lambda c: c.isNotNull())
    return trips.select("source_file", "line_no", "medallion", F.explode(failed).alias("check"))


def dedupe_trips(trips: DataFrame) -> DataFrame:
    return dedupe_positions(trips)


def trip_line_duplicates(lines: DataFrame) -> DataFrame:
    return (lines.filter(F.col("raw") != "")
            .groupBy(F.col("raw").alias("line"))
            .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct("source_file").alias("files"))
            .filter(F.col("copies") >= 2))


def weather_feed_coverage(observations: DataFrame) -> DataFrame:
    minute = F.date_trunc("minute", "observed_at")
    return (observations.filter(F.col("observed_at").isNotNull())
            .groupBy("source_file", F.to_date("observed_at").alias("obs_date"))
            .agg(F.count(F.lit(1)).alias("observations"), F.count_distinct(minute).alias("minutes"),
                 F.count_distinct(F.when(F.col("precip") > 0, minute)).alias("rainy_minutes")))


def weather_rain_spells(observations: DataFrame) -> DataFrame:
    """Longest runs of rainy minutes of each feed, one minute after another, with their total rain.

    In a run, minutes and their row numbers grow alike, so their difference
    names it. The window holds a feed's rainy minutes, not its observations.
    """
    minutes = last_per_key(observations.withColumn("minute", F.date_trunc("minute", "observed_at")),
                           ["source_file", "minute"], ["line_no"], ["precip"])
    in_feed = Window.partitionBy("source_file").orderBy("minute")
    spell = F.unix_seconds("minute") / 60 - F.row_number().over(in_feed)
    return (minutes.filter(F.col("precip") > 0).withColumn("_spell", spell.cast("bigint"))
            .groupBy("source_file", "_spell")
            .agg(F.min("minute").alias("start_minute"), F.max("minute").alias("end_minute"),
                 F.count(F.lit(1)).alias("minutes"), F.sum(scale_with_default("precip")).alias("rain"))
            .drop("_spell"))


def weather_minute_conflicts(observations: DataFrame) -> DataFrame:
    position = F.struct("source_file", "line_no")
    return (observations.groupBy(F.date_trunc("minute", "observed_at").alias("minute"))
            .agg(F.count(F.lit(1)).alias("observations"), F.count_distinct("precip").alias("amounts"),
                 F.min("precip").alias("low"), F.max("precip").alias("high"),
                 F.max_by("precip", position).alias("kept"))
            .filter(F.col("amounts") >= 2))


def approx_distinct_medallions_daily(trips: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct cabs per pickup day; sketches are
    merged across tasks, so no day's cab ids are ever gathered."""
    return (trips.filter(F.col("pickup_datetime").isNotNull())
            .groupBy(F.to_date("pickup_datetime").alias("pickup_date"))
            .agg(F.approx_count_distinct("medallion", rsd).alias("cabs")))


def approx_trip_distance_quantiles(trips: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Quantile sketch of trip distance per vendor (rank error about 1/accuracy)."""
    q = F.percentile_approx("trip_distance", F.array(*[F.lit(x) for x in QUANTILES]), accuracy)
    per_vendor = trips.groupBy("vendor_id").agg(q.alias("_d"))
    qs = F.array(*[F.lit(x) for x in QUANTILES])
    zipped = F.arrays_zip(qs.alias("q"), F.coalesce(F.col("_d"), F.array_repeat(F.lit(None).cast("double"), len(QUANTILES))).alias("distance"))
    return per_vendor.select("vendor_id", F.inline(zipped))


def hot_medallions(trips: DataFrame, share: float = 0.01) -> DataFrame:
    """Cabs with at least ``share`` of all trips. Counts are exact: per-cab
    counts are combined map-side, so even a cab with a third of all trips
    shuffles one row per task; the threshold is a scalar subquery."""
    total = trips.select(F.count(F.lit(1))).scalar()
    return (trips.groupBy("medallion").agg(F.count(F.lit(1)).alias("trips"))
            .filter(F.col("trips") >= F.lit(share) * total))



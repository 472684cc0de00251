"""Trip and weather queries over the landed tables.

Each function takes ``(spark, tables_dir)`` and returns a DataFrame; nothing is
collected. Joins against the minute table broadcast it only after counting it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainline.functions.amounts import scale_with_default as scale
from rainline.functions.time import floor_minute_ntz, instant_to_wall_clock, minute_ms, minute_text
from rainline.operators import (enrich, normalize, overlaps, places, rain_effect, rainfall, routes, shifts, storms,
                                trip_stats)
from rainline.operators.joins import checked_broadcast
from rainline.operators.ordering import order_by_minute as number_in_minute_order
from rainline.plans import inputs
from rainline.session import scratch_dir
from rainline.sources.tables import read_table
from rainline.sources.trips import TRIP_COLUMNS, TRIP_FIELDS, TRIP_TABLE_COLUMNS, parse_trip_lines
from rainline.sources.weather import parse_weather_lines

DEFAULT_ZONE = "America/New_York"


def read_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip lines parsed into the 14 typed fields, keeping ``raw``."""
    return inputs.trips_from_lines(spark, tables_dir)


def read_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observation lines parsed into an instant and an amount."""
    return inputs.observations(spark, tables_dir)


def split_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every trip and weather line that cannot be read, with its reason."""
    return normalize.split_rejects(inputs.trip_lines(spark, tables_dir), inputs.weather_lines(spark, tables_dir))


def trip_reject_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per input and file: lines, accepted lines and rejects by reason."""
    trips = parse_trip_lines(inputs.trip_lines(spark, tables_dir)).withColumn("source", F.lit("trips"))
    weather = parse_weather_lines(inputs.weather_lines(spark, tables_dir)).withColumn("source", F.lit("weather"))
    cols = ["source", "source_file", "reject_reason"]
    both = trips.select(*cols).unionByName(weather.select(*cols))
    reason = F.col("reject_reason")
    return both.groupBy("source", "source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(reason.isNull()).alias("accepted"),
        F.count_if(reason == "too_few_fields").alias("too_few_fields"),
        F.count_if(reason == "bad_time").alias("bad_time"),
        F.count_if(reason == "bad_amount").alias("bad_amount"))


def normalize_local_time(spark: SparkSession, tables_dir: str, zone: str = "UTC") -> DataFrame:
    return normalize.normalize_local_time(inputs.trip_lines(spark, tables_dir), zone)


def normalize_zoned_time(spark: SparkSession, tables_dir: str, date_order: str = "mdy",
                         lenient: bool = False) -> DataFrame:
    return normalize.normalize_zoned_time(inputs.weather_lines(spark, tables_dir), date_order, lenient)


def normalize_decimal_comma(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalize.normalize_decimal_comma(inputs.weather_lines(spark, tables_dir))


def scale_with_default(spark: SparkSession, tables_dir: str, factor: float = 10.0,
                       default: float = 0.0) -> DataFrame:
    amounts = normalize.normalize_decimal_comma(inputs.weather_lines(spark, tables_dir))
    return amounts.select("source_file", "line_no", "precip",
                          scale("precip", factor, default).alias("rain"))


def minute_key_epoch(spark: SparkSession, tables_dir: str) -> DataFrame:
    trips = inputs.taxi_trips(spark, tables_dir)
    return trips.select("source_file", "line_no", "pickup_datetime",
                        floor_minute_ntz("pickup_datetime").alias("minute"),
                        minute_ms("pickup_datetime").alias("minute_ms"))


def minute_key_calendar(spark: SparkSession, tables_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    obs = inputs.observations(spark, tables_dir)
    local = floor_minute_ntz(instant_to_wall_clock("observed_at", zone))
    return (obs.select("source_file", "line_no", "observed_at", local.alias("local_minute"))
            .withColumn("minute_text", minute_text("local_minute")))


def last_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One observation per UTC minute: the last by input position."""
    return enrich.minute_table(inputs.observations(spark, tables_dir)).select(
        "minute", "precip", "source_file", "line_no", "observations")


def enriched_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrich.enrich_by_minute(inputs.taxi_trips(spark, tables_dir),
                                   inputs.checked_minutes(spark, tables_dir))


def enrich_by_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship: every trip with the rain observed in its UTC pickup minute."""
    return enriched_trips(spark, tables_dir)


def enrich_by_local_minute(spark: SparkSession, tables_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    return enrich.enrich_by_local_minute(inputs.taxi_trips(spark, tables_dir),
                                         inputs.checked_local_minutes(spark, tables_dir, zone))


def enrich_one_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrich.enrich_one_per_minute(inputs.taxi_trips(spark, tables_dir),
                                        inputs.checked_minutes(spark, tables_dir))


def enrich_asof_observation(spark: SparkSession, tables_dir: str,
                            lookback: dt.timedelta = dt.timedelta(minutes=60)) -> DataFrame:
    minutes = inputs.written(enrich.minute_table(inputs.observations(spark, tables_dir)))
    _, fits = checked_broadcast(enrich.asof_minute_table(minutes, lookback))
    return enrich.enrich_asof_observation(inputs.taxi_trips(spark, tables_dir), minutes, lookback,
                                          broadcast=fits)


def order_by_minute(spark: SparkSession, tables_dir: str, key: str = "epoch") -> DataFrame:
    cols = ["source_file", "line_no", "pickup_datetime", "rain"]
    return number_in_minute_order(enriched_trips(spark, tables_dir), key, cols)


def rainy_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trip_stats.rainy_trips(enriched_trips(spark, tables_dir))


def match_coverage_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trip_stats.match_coverage_daily(enriched_trips(spark, tables_dir))


def hourly_rain_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trip_stats.hourly_rain_demand(enriched_trips(spark, tables_dir))


def medallion_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trip_stats.medallion_daily_summary(enriched_trips(spark, tables_dir))


def observation_minutes_without_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    minutes = enrich.minute_table(inputs.observations(spark, tables_dir))
    return trip_stats.observation_minutes_without_trips(minutes, inputs.taxi_trips(spark, tables_dir))


def zone_variant_diff(spark: SparkSession, tables_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    return trip_stats.zone_variant_diff(inputs.taxi_trips(spark, tables_dir),
                                        inputs.checked_minutes(spark, tables_dir),
                                        inputs.checked_local_minutes(spark, tables_dir, zone))


def trips_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trip_stats.trips_per_minute(inputs.taxi_trips(spark, tables_dir))


def minute_text_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trip_stats.minute_text_collisions(inputs.taxi_trips(spark, tables_dir))


def trip_sanity_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trip_stats.trip_sanity_flags(inputs.taxi_trips(spark, tables_dir))


def dedupe_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trip_stats.dedupe_trips(inputs.taxi_trips(spark, tables_dir))


def trip_line_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trip_stats.trip_line_duplicates(inputs.trip_lines(spark, tables_dir))


def weather_feed_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trip_stats.weather_feed_coverage(inputs.observations(spark, tables_dir))


def weather_rain_spells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each feed measured rain without a break, and how much."""
    return trip_stats.weather_rain_spells(inputs.observations(spark, tables_dir))


def enrich_by_place(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every trip with the rain at the station nearest to its pickup."""
    stations = inputs.written(places.station_minutes(inputs.observations(spark, tables_dir),
                                                     read_table(spark, tables_dir, "weather_feeds")))
    _, fits = checked_broadcast(stations)
    return places.enrich_by_place(inputs.taxi_trips(spark, tables_dir), stations, fits)


def trip_rain_exposure_by_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where in the city trips start in the rain."""
    return places.rain_exposure_by_zone(enrich_by_place(spark, tables_dir))


def weather_minute_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trip_stats.weather_minute_conflicts(inputs.observations(spark, tables_dir))


def approx_distinct_medallions_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trip_stats.approx_distinct_medallions_daily(inputs.taxi_trips(spark, tables_dir))


def approx_trip_distance_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trip_stats.approx_trip_distance_quantiles(inputs.taxi_trips(spark, tables_dir))


def approx_hot_medallions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trip_stats.hot_medallions(inputs.taxi_trips(spark, tables_dir))


def driver_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each driver worked without a pause of over six hours, and what the shift brought."""
    return shifts.driver_shifts(inputs.taxi_trips(spark, tables_dir))


def cab_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips of a cab that was on another trip at the time: copied meters or wrong clocks."""
    return overlaps.cab_overlaps(inputs.taxi_trips(spark, tables_dir))


def rain_demand_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where in town rain brings more trips, and how many."""
    return rain_effect.rain_demand_effect(inputs.taxi_trips(spark, tables_dir), inputs.observations(spark, tables_dir))


def heaviest_rain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each station's most rain within any 5, 15 and 60 minutes."""
    return rainfall.heaviest_rain(inputs.observations(spark, tables_dir), read_table(spark, tables_dir, "weather_feeds"))


def weather_storms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings of neighbouring stations joined into storms."""
    return storms.weather_storms(places.station_minutes(inputs.observations(spark, tables_dir),
                                                        read_table(spark, tables_dir, "weather_feeds")))


def frequent_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store a small summary of each day's routes, and merge them into the routes with most trips."""
    folder = scratch_dir(spark, "route-summaries")
    summaries = routes.daily_route_summaries(inputs.taxi_trips(spark, tables_dir))
    summaries.repartition("pickup_date").write.partitionBy("pickup_date").parquet(folder)
    return routes.frequent_routes(spark.read.schema(summaries.schema).parquet(folder))


# Reference SQL (DuckDB dialect) stating what the queries above return, over
# views named after the tables. Tests compare the Spark results with them.

#: Observations parsed from ``weather_lines`` (CTE ``obs``) and the
#: last-wins UTC minute table (CTE ``minutes``).
WEATHER_MINUTES_CTE = r"""
WITH wl AS (
  SELECT source_file, line_no, line,
         string_split(regexp_replace(regexp_replace(replace(line, '"', ''), '[\x00-\x20]+$', ''),
                                     ',+$', ''), ',') AS f
  FROM weather_lines),
wp AS (
  SELECT *, len(f) - 1 AS n_amount,
         regexp_extract(f[1], '^([0-9]{1,2})-([0-9]{1,2})-([0-9]{4}) ([0-9]{1,2}):([0-9]{2}) (GMT|UTC|EST)$',
                        ['mo', 'd', 'y', 'h', 'mi', 'z']) AS s
  FROM wl),
wt AS (
  SELECT *,
         try_strptime(s.y || '-' || s.mo || '-' || s.d || ' ' || s.h || ':' || s.mi, '%Y-%m-%d %H:%M')
           + CASE WHEN s.z = 'EST' THEN INTERVAL 5 HOUR ELSE INTERVAL 0 HOUR END AS observed_at,
         CASE WHEN n_amount = 0 THEN '0'
              WHEN n_amount = 1 THEN f[2]
              WHEN n_amount = 2 THEN f[2] || '.' || f[3]
              ELSE '0' END AS amount_text
  FROM wp),
wr AS (
  SELECT *, regexp_replace(amount_text, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS amount_clean
  FROM wt),
wrej AS (
  SELECT source_file, line_no, line, observed_at, amount_clean,
         CASE WHEN observed_at IS NULL THEN 'bad_time'
              WHEN NOT regexp_matches(amount_clean, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$') THEN 'bad_amount'
         END AS reason
  FROM wr),
obs AS (
  SELECT source_file, line_no, line AS raw, observed_at, CAST(amount_clean AS DOUBLE) AS precip
  FROM wrej WHERE reason IS NULL),
minutes AS (
  SELECT date_trunc('minute', observed_at) AS minute,
         arg_max(precip, (source_file, line_no)) AS precip,
         arg_max(source_file, (source_file, line_no)) AS source_file,
         arg_max(line_no, (source_file, line_no)) AS line_no,
         count(*) AS observations
  FROM obs GROUP BY 1)
"""

READ_WEATHER_SQL = WEATHER_MINUTES_CTE + """
SELECT source_file, line_no, observed_at, precip, raw FROM obs
"""

LAST_PER_KEY_SQL = WEATHER_MINUTES_CTE + """
SELECT minute, precip, source_file, line_no, observations FROM minutes
"""

ENRICHED_CTE = WEATHER_MINUTES_CTE + """,
enriched AS (
  SELECT t.*, CASE WHEN m.minute IS NOT NULL THEN m.precip * 10.0 ELSE 0.0 END AS rain,
         m.minute IS NOT NULL AS matched
  FROM taxi_trips t LEFT JOIN minutes m ON date_trunc('minute', t.pickup_datetime) = m.minute)
"""

ENRICH_BY_MINUTE_SQL = ENRICHED_CTE + """
SELECT * FROM enriched
"""

RAINY_TRIPS_SQL = ENRICHED_CTE + """
SELECT source_file, line_no, medallion, pickup_datetime, rain FROM enriched WHERE rain > 0
"""

MATCH_COVERAGE_DAILY_SQL = ENRICHED_CTE + """
SELECT CAST(pickup_datetime AS DATE) AS pickup_date, count(*) AS trips, count(*) FILTER (WHERE matched) AS matched,
       count(*) FILTER (WHERE rain > 0) AS rainy, sum(rain) AS rain_sum
FROM enriched WHERE pickup_datetime IS NOT NULL GROUP BY 1
"""

HOURLY_RAIN_DEMAND_SQL = ENRICHED_CTE + """
SELECT date_trunc('hour', pickup_datetime) AS hour, count(*) AS trips, count(*) FILTER (WHERE rain > 0) AS rainy_trips,
       avg(trip_distance) FILTER (WHERE rain > 0) AS avg_distance_rainy,
       avg(trip_distance) FILTER (WHERE NOT rain > 0) AS avg_distance_dry
FROM enriched WHERE pickup_datetime IS NOT NULL GROUP BY 1
"""

MEDALLION_DAILY_SUMMARY_SQL = ENRICHED_CTE + """
SELECT medallion, CAST(pickup_datetime AS DATE) AS pickup_date, count(*) AS trips,
       sum(passenger_count) AS passengers, sum(trip_distance) AS distance,
       count(*) FILTER (WHERE rain > 0) AS rainy_trips
FROM enriched WHERE pickup_datetime IS NOT NULL GROUP BY 1, 2
"""

OBSERVATION_MINUTES_WITHOUT_TRIPS_SQL = WEATHER_MINUTES_CTE + """
SELECT minute, precip FROM minutes m
WHERE NOT EXISTS (SELECT 1 FROM taxi_trips t WHERE date_trunc('minute', t.pickup_datetime) = m.minute)
"""

WEATHER_MINUTE_CONFLICTS_SQL = WEATHER_MINUTES_CTE + """
SELECT date_trunc('minute', o.observed_at) AS minute, count(*) AS observations, count(DISTINCT o.precip) AS amounts,
       min(o.precip) AS low, max(o.precip) AS high, arg_max(o.precip, (o.source_file, o.line_no)) AS kept
FROM obs o GROUP BY 1 HAVING count(DISTINCT o.precip) >= 2
"""

WEATHER_FEED_COVERAGE_SQL = WEATHER_MINUTES_CTE + """
SELECT source_file, CAST(observed_at AS DATE) AS obs_date, count(*) AS observations,
       count(DISTINCT date_trunc('minute', observed_at)) AS minutes,
       count(DISTINCT date_trunc('minute', observed_at)) FILTER (WHERE precip > 0) AS rainy_minutes
FROM obs GROUP BY 1, 2
"""

TRIPS_PER_MINUTE_SQL = """
SELECT date_trunc('minute', pickup_datetime) AS minute, count(*) AS trips
FROM taxi_trips WHERE pickup_datetime IS NOT NULL GROUP BY 1
"""

MINUTE_KEY_EPOCH_SQL = """
SELECT source_file, line_no, pickup_datetime, date_trunc('minute', pickup_datetime) AS minute,
       epoch_ms(date_trunc('minute', pickup_datetime)) AS minute_ms
FROM taxi_trips
"""

MINUTE_TEXT_COLLISIONS_SQL = """
WITH m AS (
  SELECT date_trunc('minute', pickup_datetime) AS minute, count(*) AS trips
  FROM taxi_trips WHERE pickup_datetime IS NOT NULL GROUP BY 1)
SELECT CAST(year(minute) AS VARCHAR) || CAST(month(minute) - 1 AS VARCHAR) || CAST(day(minute) AS VARCHAR)
       || CAST(hour(minute) AS VARCHAR) || CAST(minute(minute) AS VARCHAR) AS minute_text,
       count(*) AS minutes, min(minute) AS first, max(minute) AS last, sum(trips) AS trips
FROM m GROUP BY 1 HAVING count(*) >= 2
"""

TRIP_SANITY_FLAGS_SQL = """
SELECT source_file, line_no, medallion, 'dropoff_before_pickup' AS "check" FROM taxi_trips
  WHERE dropoff_datetime < pickup_datetime
UNION ALL
SELECT source_file, line_no, medallion, 'time_mismatch' FROM taxi_trips
  WHERE abs(trip_time_in_secs - (epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) / 1e6) > 60
UNION ALL
SELECT source_file, line_no, medallion, 'no_gps' FROM taxi_trips
  WHERE pickup_longitude = 0.0 AND pickup_latitude = 0.0
UNION ALL
SELECT source_file, line_no, medallion, 'bad_passengers' FROM taxi_trips
  WHERE passenger_count NOT BETWEEN 1 AND 6
"""

DEDUPE_TRIPS_SQL = """
SELECT DISTINCT * FROM taxi_trips
"""

TRIP_LINE_DUPLICATES_SQL = """
SELECT line, count(*) AS copies, count(DISTINCT source_file) AS files
FROM trip_lines WHERE line <> '' GROUP BY line HAVING count(*) >= 2
"""

#: Trip lines split into fields (CTE ``tl``) with their reject reason.
TRIP_LINES_CTE = r"""
WITH tl AS (
  SELECT source_file, line_no, line,
         string_split(regexp_replace(regexp_replace(line, '\r$', ''), ',+$', ''), ',') AS f
  FROM trip_lines),
tr AS (
  SELECT *, CASE WHEN len(f) < 6 THEN 'too_few_fields'
                 WHEN NOT regexp_matches(f[6], '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
                      OR try_strptime(f[6], '%Y-%m-%d %H:%M:%S') IS NULL THEN 'bad_time' END AS reason
  FROM tl)
"""

SPLIT_REJECTS_SQL = WEATHER_MINUTES_CTE + "," + TRIP_LINES_CTE.replace("WITH tl AS", "tl AS", 1) + """
SELECT 'trips' AS source, source_file, line_no, line AS raw, reason FROM tr WHERE reason IS NOT NULL
UNION ALL
SELECT 'weather', source_file, line_no, line, reason FROM wrej WHERE reason IS NOT NULL
"""

LOCAL_MINUTES_CTE = WEATHER_MINUTES_CTE + """,
local_obs AS (
  SELECT *, date_trunc('minute', timezone('America/New_York', observed_at::TIMESTAMPTZ)) AS local_minute FROM obs),
local_minutes AS (
  SELECT local_minute, arg_max(precip, (source_file, line_no)) AS precip FROM local_obs GROUP BY 1)
"""

ENRICH_BY_LOCAL_MINUTE_SQL = LOCAL_MINUTES_CTE + """
SELECT t.*,
       CASE WHEN t.pickup_datetime IS NULL THEN NULL ELSE
         CAST(year(t.pickup_datetime) AS VARCHAR) || CAST(month(t.pickup_datetime) - 1 AS VARCHAR)
         || CAST(day(t.pickup_datetime) AS VARCHAR) || CAST(hour(t.pickup_datetime) AS VARCHAR)
         || CAST(minute(t.pickup_datetime) AS VARCHAR) END AS minute_text,
       CASE WHEN m.local_minute IS NOT NULL THEN m.precip * 10.0 ELSE 0.0 END AS rain,
       m.local_minute IS NOT NULL AS matched
FROM taxi_trips t LEFT JOIN local_minutes m ON date_trunc('minute', t.pickup_datetime) = m.local_minute
"""

ZONE_VARIANT_DIFF_SQL = LOCAL_MINUTES_CTE + """,
both_joins AS (
  SELECT t.source_file, t.line_no, t.pickup_datetime,
         coalesce(u.precip * 10.0, 0.0) AS rain_utc, u.minute IS NOT NULL AS matched_utc,
         coalesce(l.precip * 10.0, 0.0) AS rain_local, l.local_minute IS NOT NULL AS matched_local
  FROM taxi_trips t
  LEFT JOIN minutes u ON date_trunc('minute', t.pickup_datetime) = u.minute
  LEFT JOIN local_minutes l ON date_trunc('minute', t.pickup_datetime) = l.local_minute)
SELECT * FROM both_joins WHERE rain_utc <> rain_local OR matched_utc <> matched_local
"""

MINUTE_KEY_CALENDAR_SQL = LOCAL_MINUTES_CTE + """
SELECT source_file, line_no, observed_at, local_minute,
       CAST(year(local_minute) AS VARCHAR) || CAST(month(local_minute) - 1 AS VARCHAR)
       || CAST(day(local_minute) AS VARCHAR) || CAST(hour(local_minute) AS VARCHAR)
       || CAST(minute(local_minute) AS VARCHAR) AS minute_text
FROM local_obs
"""

ENRICH_ONE_PER_MINUTE_SQL = WEATHER_MINUTES_CTE + """,
last_trip AS (
  SELECT date_trunc('minute', pickup_datetime) AS minute, arg_max(t, (source_file, line_no)) AS t
  FROM taxi_trips t WHERE pickup_datetime IS NOT NULL GROUP BY 1)
SELECT unnest(l.t), l.minute, CASE WHEN m.minute IS NOT NULL THEN m.precip * 10.0 ELSE 0.0 END AS rain,
       m.minute IS NOT NULL AS matched
FROM last_trip l LEFT JOIN minutes m ON l.minute = m.minute
"""

ORDER_BY_MINUTE_SQL = ENRICHED_CTE + """
SELECT row_number() OVER (ORDER BY date_trunc('minute', pickup_datetime) NULLS LAST, source_file, line_no) AS position,
       source_file, line_no, pickup_datetime, rain
FROM enriched
"""

ENRICH_ASOF_OBSERVATION_SQL = WEATHER_MINUTES_CTE + """
SELECT t.source_file, t.line_no, t.medallion, t.pickup_datetime,
       CASE WHEN m.minute >= t.pickup_datetime - INTERVAL 60 MINUTE THEN m.minute END AS observed_at,
       CASE WHEN m.minute >= t.pickup_datetime - INTERVAL 60 MINUTE THEN m.precip * 10.0 ELSE 0.0 END AS rain
FROM taxi_trips t ASOF LEFT JOIN minutes m ON t.pickup_datetime >= m.minute
"""


def _trim_ctl(x: str) -> str:
    return rf"regexp_replace({x}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def _typed_field(i: int, kind: str) -> str:
    f = f"f[{i}]"
    if kind == "int":
        return f"CASE WHEN regexp_matches({_trim_ctl(f)}, '^[+-]?[0-9]+$') THEN TRY_CAST({_trim_ctl(f)} AS INTEGER) END"
    if kind == "double":
        return (f"CASE WHEN regexp_matches({_trim_ctl(f)}, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$') "
                f"THEN CAST({_trim_ctl(f)} AS DOUBLE) END")
    if kind == "timestamp_ntz":
        return (f"CASE WHEN regexp_matches({f}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}$') "
                f"THEN try_strptime({f}, '%Y-%m-%d %H:%M:%S') END")
    return f


READ_TRIPS_SQL = TRIP_LINES_CTE + "SELECT " + ", ".join(
    f"{_typed_field(i + 1, kind)} AS {name}" for i, (name, kind) in enumerate(TRIP_FIELDS)) + """,
  source_file, line_no, line AS raw
FROM tr WHERE reason IS NULL
"""

TRIP_REJECT_REPORT_SQL = WEATHER_MINUTES_CTE + "," + TRIP_LINES_CTE.replace("WITH tl AS", "tl AS", 1) + """,
both_inputs AS (
  SELECT 'trips' AS source, source_file, reason FROM tr
  UNION ALL SELECT 'weather', source_file, reason FROM wrej)
SELECT source, source_file, count(*) AS lines, count(*) FILTER (WHERE reason IS NULL) AS accepted,
       count(*) FILTER (WHERE reason = 'too_few_fields') AS too_few_fields,
       count(*) FILTER (WHERE reason = 'bad_time') AS bad_time,
       count(*) FILTER (WHERE reason = 'bad_amount') AS bad_amount
FROM both_inputs GROUP BY 1, 2
"""

_AMOUNT_SQL = f"""
CASE WHEN len(f) - 1 = 0 THEN 0.0
     WHEN len(f) - 1 = 1 THEN CASE WHEN regexp_matches({_trim_ctl('f[2]')}, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$')
                                   THEN CAST({_trim_ctl('f[2]')} AS DOUBLE) END
     WHEN len(f) - 1 = 2 THEN CASE WHEN regexp_matches({_trim_ctl("f[2] || '.' || f[3]")},
                                                       '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$')
                                   THEN CAST({_trim_ctl("f[2] || '.' || f[3]")} AS DOUBLE) END
     ELSE 0.0 END"""

NORMALIZE_DECIMAL_COMMA_SQL = WEATHER_MINUTES_CTE + f"""
SELECT source_file, line_no, array_to_string(f[2:], ',') AS amount_text, {_AMOUNT_SQL} AS precip FROM wl
"""

SCALE_WITH_DEFAULT_SQL = WEATHER_MINUTES_CTE + f"""
SELECT source_file, line_no, {_AMOUNT_SQL} AS precip, coalesce(({_AMOUNT_SQL}) * 10.0, 0.0) AS rain FROM wl
"""

NORMALIZE_ZONED_TIME_SQL = r"""
WITH s AS (SELECT source_file, line_no, split_part(replace(line, '"', ''), ',', 1) AS stamp_text FROM weather_lines),
p AS (
  SELECT *, regexp_extract(stamp_text, '^([0-9]{1,2})-([0-9]{1,2})-([0-9]{4}) ([0-9]{1,2}):([0-9]{2}) (GMT|UTC|EST)$',
                           ['mo', 'd', 'y', 'h', 'mi', 'z']) AS g FROM s)
SELECT source_file, line_no, stamp_text,
       try_strptime(g.y || '-' || g.mo || '-' || g.d || ' ' || g.h || ':' || g.mi, '%Y-%m-%d %H:%M')
         + CASE WHEN g.z = 'EST' THEN INTERVAL 5 HOUR ELSE INTERVAL 0 HOUR END AS observed_at
FROM p
"""

NORMALIZE_LOCAL_TIME_SQL = TRIP_LINES_CTE + f"""
SELECT source_file, line_no, f[6] AS pickup_text, {_typed_field(6, 'timestamp_ntz')} AS pickup_local,
       {_typed_field(6, 'timestamp_ntz')} AS pickup_utc
FROM tl WHERE len(f) >= 6
"""

DRIVER_SHIFTS_SQL = """
WITH t AS (
  SELECT DISTINCT ON (source_file, line_no) * FROM taxi_trips
  WHERE hack_license IS NOT NULL AND pickup_datetime IS NOT NULL),
g AS (
  SELECT *, coalesce(pickup_datetime - lag(pickup_datetime) OVER w > INTERVAL 6 HOUR, true) AS begins
  FROM t WINDOW w AS (PARTITION BY hack_license ORDER BY pickup_datetime)),
s AS (
  SELECT *, sum(begins::INT) OVER (PARTITION BY hack_license ORDER BY pickup_datetime) AS shift FROM g)
SELECT hack_license, min(pickup_datetime) AS first_pickup, max(pickup_datetime) AS last_pickup, count(*) AS trips,
       count(DISTINCT medallion) AS cabs, sum(trip_distance) AS distance, sum(trip_time_in_secs) AS busy_seconds
FROM s GROUP BY hack_license, shift
"""

#: Every route with at least 0.095 % of all trips; summaries may also leave out the rarest of these.
FREQUENT_ROUTES_SQL = """
WITH t AS (
  SELECT DISTINCT ON (source_file, line_no) * FROM taxi_trips
  WHERE pickup_datetime IS NOT NULL
    AND pickup_latitude BETWEEN -90 AND 90 AND pickup_longitude BETWEEN -180 AND 180
    AND NOT (pickup_latitude = 0 AND pickup_longitude = 0)
    AND dropoff_latitude BETWEEN -90 AND 90 AND dropoff_longitude BETWEEN -180 AND 180
    AND NOT (dropoff_latitude = 0 AND dropoff_longitude = 0))
SELECT floor(pickup_latitude * 50)::BIGINT, floor(pickup_longitude * 50)::BIGINT,
       floor(dropoff_latitude * 50)::BIGINT, floor(dropoff_longitude * 50)::BIGINT, count(*)
FROM t GROUP BY ALL HAVING count(*) >= 0.00095 * (SELECT count(*) FROM t)
"""

HEAVIEST_RAIN_SQL = WEATHER_MINUTES_CTE + """,
sm AS (
  SELECT station, date_trunc('minute', observed_at) AS minute, arg_max(precip, (o.source_file, line_no)) * 10.0 AS rain
  FROM obs o JOIN weather_feeds USING (source_file) GROUP BY ALL HAVING arg_max(precip, (o.source_file, line_no)) > 0),
sums AS (
  SELECT a.station, w.width, a.minute, sum(b.rain) AS rain
  FROM sm a CROSS JOIN (VALUES (5), (15), (60)) w(width)
  JOIN sm b ON b.station = a.station AND b.minute >= a.minute AND b.minute < a.minute + to_minutes(w.width)
  GROUP BY ALL)
SELECT station, width, max(rain) AS rain, arg_max(minute, (rain, -epoch(minute))) AS start_minute FROM sums GROUP BY ALL
"""

CAB_OVERLAPS_SQL = """
WITH t AS (
  SELECT DISTINCT ON (source_file, line_no) source_file, line_no, medallion, pickup_datetime, dropoff_datetime
  FROM taxi_trips WHERE pickup_datetime < dropoff_datetime)
SELECT a.*, count(*) AS overlaps
FROM t a JOIN t b ON a.medallion = b.medallion AND a.pickup_datetime < b.dropoff_datetime
  AND b.pickup_datetime < a.dropoff_datetime AND (a.source_file, a.line_no) <> (b.source_file, b.line_no)
GROUP BY ALL
"""

RAIN_DEMAND_EFFECT_SQL = WEATHER_MINUTES_CTE + """,
t AS (
  SELECT DISTINCT ON (source_file, line_no) date_trunc('hour', pickup_datetime) AS hour,
         floor(pickup_latitude * 100)::BIGINT AS lat_cell, floor(pickup_longitude * 100)::BIGINT AS lon_cell
  FROM taxi_trips
  WHERE pickup_datetime IS NOT NULL AND pickup_latitude BETWEEN -90 AND 90 AND pickup_longitude BETWEEN -180 AND 180
    AND NOT (pickup_latitude = 0 AND pickup_longitude = 0)),
r AS (
  SELECT date_trunc('hour', observed_at) AS hour, 10 * avg(precip) AS r FROM obs GROUP BY 1
  HAVING hour BETWEEN (SELECT min(hour) FROM t) AND (SELECT max(hour) FROM t)),
x AS (SELECT hour, r - avg(r) OVER (PARTITION BY dayofweek(hour), hour(hour)) AS x FROM r)
SELECT lat_cell, lon_cell, count(*) AS trips, round(sum(x) / (SELECT sum(x * x) FROM x), 6) AS effect
FROM t JOIN x USING (hour) GROUP BY ALL
"""

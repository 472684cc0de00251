"""Give each trip the rain observed in its pickup minute.

The minute table holds one row per minute with an observation (the last one by
input position). Its size is bounded by the time span covered, not by the
number of trips or observations, which is what makes broadcasting it safe once
counted. Trips are then joined on the BIGINT epoch-millisecond minute key: with
a broadcast minute table the trip side is never shuffled.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rainline.functions.amounts import scale_with_default
from rainline.functions.time import floor_minute_ntz, instant_to_wall_clock, minute_ms, minute_text
from rainline.operators.joins import apply_broadcast
from rainline.operators.keyed import last_per_key
from rainline.sources.trips import TRIP_TABLE_COLUMNS

POSITION = ["source_file", "line_no"]


def minute_table(observations: DataFrame) -> DataFrame:
    """One row per UTC minute holding an observation: the last observation by
    input position (greatest ``source_file``, then ``line_no``), and the number
    of observations in the minute.

    Columns: ``minute TIMESTAMP, precip, source_file, line_no, observations``.
    """
    obs = observations.withColumn("minute", F.date_trunc("minute", "observed_at"))
    return last_per_key(obs, ["minute"], POSITION, ["precip", "source_file", "line_no"],
                        count_as="observations")


def local_minute_table(observations: DataFrame, zone: str) -> DataFrame:
    """One row per wall-clock minute in ``zone``: observations are moved into the
    zone and floored, then the last by input position wins. In the repeated
    hour after clocks go back two instants share a local minute and compete."""
    local = floor_minute_ntz(instant_to_wall_clock("observed_at", zone))
    obs = observations.withColumn("local_minute", local)
    return last_per_key(obs, ["local_minute"], POSITION, ["precip", "source_file", "line_no"],
                        count_as="observations")


def _rain_side(minutes: DataFrame, minute_col: str, broadcast: bool | None) -> DataFrame:
    side = minutes.select(F.unix_millis(F.col(minute_col).cast("timestamp")).alias("_minute_ms"),
                          F.col("precip").alias("_precip"), F.lit(True).alias("_matched"))
    return apply_broadcast(side, broadcast)


def _with_rain(joined: DataFrame, columns: list[str], factor: float, default: float) -> DataFrame:
    rain = F.when(F.col("_matched"), scale_with_default("_precip", factor, default)).otherwise(F.lit(float(default)))
    return joined.select(*columns, rain.alias("rain"),
                         F.coalesce(F.col("_matched"), F.lit(False)).alias("matched"))


def enrich_by_minute(trips: DataFrame, minutes: DataFrame, factor: float = 10.0, default: float = 0.0,
                     pickup_col: str = "pickup_datetime", broadcast: bool | None = None) -> DataFrame:
    """Left join of every trip to the minute table on the pickup's UTC minute.

    ``rain`` is ``factor`` times the minute's precip when matched, else
    ``default``; ``matched`` tells a measured 0.0 from no observation. Trips
    with a NULL pickup get ``default`` and ``False``. The row count always
    equals the trip count, and filtering on ``matched`` gives the semi and anti
    joins.
    """
    keyed = trips.withColumn("_minute_ms", minute_ms(pickup_col))
    joined = keyed.join(_rain_side(minutes, "minute", broadcast), "_minute_ms", "left")
    return _with_rain(joined, trips.columns, factor, default)


def enrich_by_local_minute(trips: DataFrame, local_minutes: DataFrame, factor: float = 10.0,
                           default: float = 0.0, pickup_col: str = "pickup_datetime",
                           broadcast: bool | None = None) -> DataFrame:
    """The same left join on wall-clock minutes: pickup times stay as written and
    the observations were moved into a zone by :func:`local_minute_table`.
    Adds ``minute_text``, the pickup minute's compact text key."""
    keyed = trips.withColumn("_minute_ms", minute_ms(pickup_col))
    joined = keyed.join(_rain_side(local_minutes, "local_minute", broadcast), "_minute_ms", "left")
    joined = joined.withColumn("minute_text", minute_text(floor_minute_ntz(pickup_col)))
    return _with_rain(joined, trips.columns + ["minute_text"], factor, default)


def enrich_one_per_minute(trips: DataFrame, minutes: DataFrame, factor: float = 10.0, default: float = 0.0,
                          columns: list[str] | None = None, broadcast: bool | None = None) -> DataFrame:
    """The collapsing variant: only the last trip of each pickup minute (by input
    position) is kept and paired with the minute's observation. Trips without a
    pickup are left out; one row per distinct pickup minute."""
    columns = columns or TRIP_TABLE_COLUMNS
    with_minute = (trips.filter(F.col("pickup_datetime").isNotNull())
                   .withColumn("minute", floor_minute_ntz("pickup_datetime")))
    last_trips = last_per_key(with_minute, ["minute"], POSITION, columns)
    keyed = last_trips.withColumn("_minute_ms", minute_ms("minute"))
    joined = keyed.join(_rain_side(minutes, "minute", broadcast), "_minute_ms", "left")
    return _with_rain(joined, columns + ["minute"], factor, default)


def asof_minute_table(minutes: DataFrame, lookback: dt.timedelta) -> DataFrame:
    """For every minute ``m`` that some observation can serve, the observation
    minute ``j <= m`` closest before it, with ``m - j`` no more than the
    look-back (rounded up to whole minutes).

    Observation stamps are whole minutes, so within a minute every observation
    precedes any pickup in it and the minute table's last-wins row is the
    latest. Each observation minute serves the minutes up to the next
    observation minute, so the ranges do not overlap and the result has at most
    one row per minute of the span. The next observation minute comes from a
    window partitioned by day plus a one-row-per-day carry for the first
    minute of the next non-empty day.
    """
    reach = -(-int(lookback.total_seconds()) // 60)
    m = minutes.select(F.unix_millis("minute").alias("j_ms"), F.col("minute").alias("observed_at"),
                       "precip", "source_file", "line_no")
    m = m.withColumn("_day", F.floor(F.col("j_ms") / 86_400_000).cast("bigint"))
    in_day = Window.partitionBy("_day").orderBy("j_ms")
    m = m.withColumn("_next", F.lead("j_ms").over(in_day))
    first_of_day = m.groupBy("_day").agg(F.min("j_ms").alias("_first"))
    next_day_first = first_of_day.withColumn(
        "_next_day_first", F.lead("_first").over(Window.orderBy("_day"))).select("_day", "_next_day_first")
    m = m.join(F.broadcast(next_day_first), "_day", "left")
    nxt = F.coalesce(F.col("_next"), F.col("_next_day_first"))
    last_served = F.least(F.col("j_ms") + F.lit(reach * 60_000),
                          F.coalesce(nxt - 60_000, F.col("j_ms") + F.lit(reach * 60_000)))
    served = F.explode(F.sequence(F.col("j_ms"), last_served, F.lit(60_000).cast("bigint")))
    return m.select(served.alias("_minute_ms"), "observed_at", "precip", "source_file", "line_no")


def enrich_asof_observation(trips: DataFrame, minutes: DataFrame, lookback: dt.timedelta = dt.timedelta(minutes=60),
                            factor: float = 10.0, default: float = 0.0, columns: list[str] | None = None,
                            broadcast: bool | None = None) -> DataFrame:
    """Give each trip the latest observation at or before its pickup and no more
    than ``lookback`` earlier (ties by greatest input position). ``observed_at``
    is NULL and ``rain`` the default without one; NULL pickups get the same.

    An equi-join on the pickup minute against :func:`asof_minute_table`, so no
    trip is paired with more than one candidate.
    """
    columns = columns or ["source_file", "line_no", "medallion", "pickup_datetime"]
    side = asof_minute_table(minutes, lookback).withColumnRenamed("source_file", "_obs_file") \
        .withColumnRenamed("line_no", "_obs_line")
    side = apply_broadcast(side, broadcast)
    keyed = trips.select(*columns).withColumn("_minute_ms", minute_ms("pickup_datetime"))
    joined = keyed.join(side, "_minute_ms", "left")
    pickup = F.col("pickup_datetime").cast("timestamp")
    lb = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(lookback.total_seconds()).cast("decimal(18,6)"))
    ok = F.col("observed_at").isNotNull() & (F.col("observed_at") <= pickup) & (F.col("observed_at") >= pickup - lb)
    return joined.select(*columns, F.when(ok, F.col("observed_at")).alias("observed_at"),
                         F.when(ok, scale_with_default("precip", factor, default))
                         .otherwise(F.lit(float(default))).alias("rain"))

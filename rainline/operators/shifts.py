"""Working shifts: a driver's trips, split where the driver paused for long."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainline.operators.gaps import number_runs, time_cell
from rainline.operators.keyed import dedupe_positions


def driver_shifts(trips: DataFrame, pause: dt.timedelta = dt.timedelta(hours=6)) -> DataFrame:
    """One row per shift of a ``hack_license``: its first and last pickup, trips, cabs, distance and busy seconds.

    A trip starts a shift if the driver's previous pickup lies more than
    ``pause`` back. Trips without a driver or pickup are left out, copies of a
    line count once, and sums ignore NULL.

    Trips are summed by driver, cab and stretch of time in every task before a
    driver's stretches are put in order, so a licence that carries a large part
    of all trips is spread like any other.
    """
    length = pause // dt.timedelta(microseconds=1)
    if length <= 0:
        raise ValueError("pause must be positive")
    known = dedupe_positions(trips.where(F.col("hack_license").isNotNull() & F.col("pickup_datetime").isNotNull()))
    at = F.unix_micros(F.col("pickup_datetime").cast("timestamp"))
    sums = [F.sum(c).alias(c) for c in ("trips", "distance", "busy_seconds")]
    span = [F.min("first").alias("first"), F.max("last").alias("last")]
    by_cab = known.groupBy("hack_license", time_cell(at, length).alias("cell"), "medallion").agg(
        F.min(at).alias("first"), F.max(at).alias("last"), F.count("*").alias("trips"),
        F.sum("trip_distance").alias("distance"), F.sum("trip_time_in_secs").alias("busy_seconds"))
    runs = number_runs(by_cab.groupBy("hack_license", "cell").agg(*span), ["hack_license"], length)
    shifts = (by_cab.join(runs, ["hack_license", "cell"]).groupBy("hack_license", "run", "medallion").agg(*span, *sums)
              .groupBy("hack_license", "run").agg(*span, F.count("medallion").alias("cabs"), *sums))
    clock = lambda c: F.timestamp_micros(F.col(c)).cast("timestamp_ntz")
    return shifts.select("hack_license", clock("first").alias("first_pickup"), clock("last").alias("last_pickup"),
                         "trips", "cabs", "distance", "busy_seconds")

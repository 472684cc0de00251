"""Frequent routes from small daily summaries.

A day's summary holds the exact number of trips on every route with at least
``1 / DETAIL`` of the day's trips, so at most ``DETAIL`` routes. What it leaves
out of any route is less than that share of the day. Adding the summaries of any
days keeps this bound: a route's sum is at most ``1 / DETAIL`` of all their trips
too small, and never too large.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainline.operators.keyed import dedupe_positions
from rainline.operators.places import valid_position

#: Routes in a day's summary at most; its inverse, 0.005 %, is the greatest error.
DETAIL = 20_000
#: Cells in a degree of latitude or longitude.
CELLS = 50
ROUTE = ["pickup_lat_cell", "pickup_lon_cell", "dropoff_lat_cell", "dropoff_lon_cell"]


def daily_route_summaries(trips: DataFrame) -> DataFrame:
    """``pickup_date``, the route's four cells and its ``trips``; a row without cells holds all trips of the day.

    Trips need a pickup time and valid positions, and copies of a line count
    once. Trips are counted by route in every task first.
    """
    known = dedupe_positions(trips.where(
        F.col("pickup_datetime").isNotNull() & valid_position("pickup_latitude", "pickup_longitude")
        & valid_position("dropoff_latitude", "dropoff_longitude")))
    cells = [F.floor(F.col(c) * CELLS).cast("bigint").alias(name) for c, name in zip(
        ("pickup_latitude", "pickup_longitude", "dropoff_latitude", "dropoff_longitude"), ROUTE)]
    routes = known.groupBy(F.to_date("pickup_datetime").alias("pickup_date"), *cells).agg(F.count("*").alias("trips"))
    days = routes.groupBy("pickup_date").agg(F.sum("trips").alias("day_trips"))
    kept = routes.join(days, "pickup_date").where(F.col("trips") * DETAIL >= F.col("day_trips")).drop("day_trips")
    return kept.unionByName(days.withColumnRenamed("day_trips", "trips"), allowMissingColumns=True)


def frequent_routes(summaries: DataFrame, days: Iterable[dt.date] | None = None, share: float = 0.001) -> DataFrame:
    """Routes with at least ``share`` of the trips of the given days (all, if None), from their summaries alone.

    No such route is missing; others come out only if they reach ``share`` less
    the summaries' greatest error. ``trips`` is too small by at most that error.
    """
    chosen = summaries if days is None else summaries.where(F.col("pickup_date").isin(list(days)))
    merged = chosen.groupBy(*ROUTE).agg(F.sum("trips").alias("trips"))
    all_trips = merged.where(F.col(ROUTE[0]).isNull()).select("trips").scalar()
    return merged.where(F.col(ROUTE[0]).isNotNull() & (F.col("trips") >= all_trips * (share - 1 / DETAIL)))

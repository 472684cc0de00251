"""Storms: rain readings that lie close together in time and place, directly or through others."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainline.functions.amounts import scale_with_default
from rainline.operators.components import connected_groups
from rainline.operators.gaps import number_runs, time_cell

EARTH_KM = 6371.0
PLACE = ["latitude", "longitude"]
#: Minutes in which showers look for their neighbours.
SEARCH_MINUTES = 360


def weather_storms(stations: DataFrame, distance: float = 10.0, gap: dt.timedelta = dt.timedelta(minutes=30)) -> DataFrame:
    """One row per storm: first and last minute, its first station, stations, readings and total rain.

    ``stations`` are :func:`rainline.operators.places.station_minutes`. Readings
    with rain are linked if they lie at most ``distance`` km and ``gap`` apart.
    Of several stations in the first minute the least is named.

    Readings at one place are first joined into showers without a longer gap.
    Two showers at places within the distance hold linked readings exactly if
    neither starts more than the gap after the other ends, so only showers are
    compared, and only with those of neighbouring places at about the same time.
    """
    minutes = gap // dt.timedelta(minutes=1)
    if minutes <= 0:
        raise ValueError("gap must be a minute at least")
    at = F.floor(F.unix_seconds("minute") / 60)
    readings = stations.where("precip > 0").select("station", at.alias("at"), *PLACE, scale_with_default("precip").alias("rain"),
                                                   time_cell(at, minutes).alias("cell")).checkpoint()
    cells = readings.groupBy(*PLACE, "cell").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    runs = number_runs(cells, PLACE, minutes)
    showers = (cells.join(runs, [*PLACE, "cell"]).groupBy(*PLACE, "run").agg(F.max("last").alias("last"))
               .select(F.struct("run", *PLACE).alias("shower"), *PLACE, F.col("run").alias("first"),
                       (F.col("last") + minutes).alias("until"))).checkpoint()

    near = neighbours(showers.select(*PLACE).distinct(), distance)
    searched = F.explode(F.sequence(F.floor(F.col("first") / SEARCH_MINUTES), F.floor(F.col("until") / SEARCH_MINUTES)))
    timed = showers.withColumn("span", searched)
    other = timed.select(F.struct(*PLACE).alias("there"), "span", F.col("shower").alias("b"),
                         F.col("first").alias("b_first"), F.col("until").alias("b_until"))
    meet = (F.col("first") <= F.col("b_until")) & (F.col("b_first") <= F.col("until"))
    once = F.col("span") == F.floor(F.greatest("first", "b_first") / SEARCH_MINUTES)
    links = (timed.join(near, PLACE).join(other, ["there", "span"]).where(meet & once)
             .select(F.col("shower").alias("a"), "b"))

    roots = connected_groups(links)
    placed = (readings.join(runs, [*PLACE, "cell"]).withColumn("node", F.struct("run", *PLACE))
              .join(roots, "node", "left").withColumn("storm", F.coalesce("root", "node")))
    by_station = placed.groupBy("storm", "station").agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.count("*").alias("readings"), F.sum("rain").alias("rain"))
    storms = by_station.groupBy("storm").agg(
        F.min(F.struct("first", "station")).alias("start"), F.max("last").alias("last"), F.count("*").alias("stations"),
        F.sum("readings").alias("readings"), F.sum("rain").alias("rain"))
    clock = lambda c: F.timestamp_seconds(F.col(c) * 60)
    return storms.select(clock("start.first").alias("start_minute"), F.col("start.station").alias("start_station"),
                         clock("last").alias("end_minute"), "stations", "readings", "rain")


def neighbours(places: DataFrame, distance: float) -> DataFrame:
    """Every place with each other place ``there`` at most ``distance`` km away, each pair once.

    Places are points on a globe in a grid of cubes as wide as the distance, so
    neighbours lie in the same or touching cubes, at the poles and the date line too.
    """
    lat, lon = F.radians("latitude"), F.radians("longitude")
    axes = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    cubes = places.select("*", *[F.floor(v * EARTH_KM / distance).alias(k) for k, v in axes.items()])
    around = cubes
    for axis in axes:
        around = around.withColumn(axis, F.explode(F.array(*[F.col(axis) + step for step in (-1, 0, 1)])))
    there = around.select(F.struct(*PLACE).alias("there"), *axes)
    return (cubes.join(there, list(axes)).where(F.struct(*PLACE) < F.col("there"))
            .where(great_circle(F.col("latitude"), F.col("longitude"), F.col("there.latitude"), F.col("there.longitude")) <= distance)
            .select(*PLACE, "there"))


def great_circle(lat: Column, lon: Column, lat2: Column, lon2: Column) -> Column:
    """Kilometres between two positions in degrees."""
    north, east = (F.sin(F.radians(b - a) / 2) for a, b in ((lat, lat2), (lon, lon2)))
    half = north * north + F.cos(F.radians(lat)) * F.cos(F.radians(lat2)) * east * east
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))

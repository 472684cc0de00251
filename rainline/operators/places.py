"""Rain by place: each trip gets the rain of the nearest station that reported in its pickup minute.

Observations are gathered by minute, at most one for each station, so a trip
meets only the stations of its own minute and no pairs of trips and stations
are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainline.functions.amounts import scale_with_default
from rainline.functions.time import minute_ms
from rainline.operators.keyed import dedupe_positions, last_per_key

#: Cells in a degree of latitude or longitude.
CELLS = 100


def valid_position(latitude: str, longitude: str) -> Column:
    """Whether both coordinates are on the globe and not the (0, 0) of an unknown place."""
    lat, lon = F.col(latitude), F.col(longitude)
    return F.coalesce(lat.between(-90, 90) & lon.between(-180, 180) & ~((lat == 0) & (lon == 0)), F.lit(False))


def station_minutes(observations: DataFrame, feeds: DataFrame) -> DataFrame:
    """The last observation of each station and UTC minute, by input position, with the place it was made at."""
    # A feed is listed once; should it be repeated, the least row counts.
    places = (feeds.filter(valid_position("latitude", "longitude") & F.col("station").isNotNull())
              .groupBy("source_file").agg(F.min(F.struct("station", "latitude", "longitude")).alias("_place"))
              .select("source_file", "_place.*"))
    placed = observations.join(places, "source_file").withColumn("minute", F.date_trunc("minute", "observed_at"))
    return last_per_key(placed, ["station", "minute"], ["source_file", "line_no"], ["precip", "latitude", "longitude"])


def enrich_by_place(trips: DataFrame, stations: DataFrame, broadcast: bool = False) -> DataFrame:
    """Every trip with ``station``, ``rain`` and ``matched`` from the nearest of :func:`station_minutes`.

    At equal distance the least station serves. Trips without a valid pickup
    position or an observation in their minute get NULL, 0.0 and ``False``.
    """
    seen = F.struct("station", "latitude", "longitude", "precip")
    minutes = (stations.groupBy(F.unix_millis("minute").alias("_minute_ms"))
               .agg(F.collect_list(seen).alias("_stations")))
    joined = trips.withColumn("_minute_ms", minute_ms("pickup_datetime")).join(
        F.broadcast(minutes) if broadcast else minutes, "_minute_ms", "left")
    lat, lon = F.radians("pickup_latitude"), F.radians("pickup_longitude")

    def distance(s: Column) -> Column:
        """Grows with the great-circle distance (the haversine of its angle)."""
        north, east = F.sin((F.radians(s["latitude"]) - lat) / 2), F.sin((F.radians(s["longitude"]) - lon) / 2)
        return north * north + F.cos(lat) * F.cos(F.radians(s["latitude"])) * east * east

    by_distance = F.transform("_stations", lambda s: F.struct(
        distance(s).alias("distance"), s["station"].alias("station"), s["precip"].alias("precip")))
    nearest = F.when(valid_position("pickup_latitude", "pickup_longitude"), F.array_min(by_distance))
    return (joined.withColumn("_nearest", nearest)
            .select(*trips.columns, F.col("_nearest.station").alias("station"),
                    scale_with_default("_nearest.precip").alias("rain"), F.col("_nearest").isNotNull().alias("matched")))


def rain_exposure_by_zone(enriched: DataFrame) -> DataFrame:
    """Trips, trips in rain and their shares for each cell of 0.01 by 0.01 degrees with a pickup.

    A file loaded twice counts once.
    """
    cell = lambda c: F.floor(F.col(c) * CELLS).cast("bigint")
    trips = dedupe_positions(enriched.filter(F.col("pickup_datetime").isNotNull()
                                             & valid_position("pickup_latitude", "pickup_longitude")))
    zones = (trips.groupBy(cell("pickup_latitude").alias("lat_cell"), cell("pickup_longitude").alias("lon_cell"))
             .agg(F.count(F.lit(1)).alias("trips"), F.count_if("matched").alias("matched"),
                  F.count_if(F.col("rain") > 0).alias("rainy_trips")))
    city = zones.select(F.sum("rainy_trips")).scalar()
    return zones.select("*", (F.col("rainy_trips") / F.col("trips")).alias("rainy_share"),
                        F.when(city != 0, F.col("rainy_trips") / city).alias("city_share"))

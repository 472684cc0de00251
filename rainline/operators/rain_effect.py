"""How strongly rain moves the demand for taxis in each part of town."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rainline.operators.joins import checked_broadcast
from rainline.operators.keyed import dedupe_positions
from rainline.operators.places import CELLS, valid_position
from rainline.session import checkpoint_root


def unusual_rain(observations: DataFrame) -> DataFrame:
    """``hour`` (whole hours since 1970) and ``excess``: its mean rain less that of the same weekday and time of day.

    Only hours with an observation are listed, one row each, so the table grows
    with the time covered and not with the trips.
    """
    hours = (observations.groupBy(F.floor(F.unix_seconds("observed_at") / 3600).alias("hour"))
             .agg((F.avg("precip") * 10).alias("rain")))
    usual = F.avg("rain").over(Window.partitionBy(F.pmod("hour", F.lit(168))))
    excess = F.col("rain") - usual
    # Equal means may differ in their last digits when they are added up in another order.
    return hours.select("hour", F.when(F.abs(excess) > F.abs("rain") * 1e-12, excess).otherwise(0.0).alias("excess"))


def rain_demand_effect(trips: DataFrame, observations: DataFrame) -> DataFrame:
    """``trips`` and ``effect``, the additional trips an hour per unit of rain, for each cell of 0.01 by 0.01 degrees.

    Counted are the hours with an observation from the first trip to the last.
    The effect is the slope of a cell's trips on the hour's unusual rain, hours
    without trips included; NULL if it always rained as usual. Copies of a line
    count once, and trips without a pickup time or valid position are left out.

    Trips are added up by cell and hour before they meet the rain, and hours
    without trips add nothing to a slope, so none are made up.
    """
    checkpoint_root(trips.sparkSession)
    cell = lambda c: F.floor(F.col(c) * CELLS).cast("bigint")
    known = dedupe_positions(trips.where(F.col("pickup_datetime").isNotNull() & valid_position("pickup_latitude", "pickup_longitude")))
    counts = (known.groupBy(cell("pickup_latitude").alias("lat_cell"), cell("pickup_longitude").alias("lon_cell"),
                            F.floor(F.unix_seconds(F.col("pickup_datetime").cast("timestamp")) / 3600).alias("hour"))
              .agg(F.count("*").alias("trips")).checkpoint())
    span = counts.agg(F.min("hour").alias("first"), F.max("hour").alias("last")).first()
    seen = observations.withColumn("_hour", F.floor(F.unix_seconds("observed_at") / 3600)).where(
        F.col("_hour").between(F.lit(span["first"]), F.lit(span["last"])))
    hours = unusual_rain(seen).checkpoint()
    spread = hours.agg(F.sum(F.col("excess") * F.col("excess"))).first()[0]
    slope = F.sum(F.col("excess") * F.col("trips")) / F.lit(spread) if spread else F.lit(None).cast("double")
    return (counts.join(checked_broadcast(hours)[0], "hour").groupBy("lat_cell", "lon_cell")
            .agg(F.sum("trips").alias("trips"), F.round(slope, 6).alias("effect")))

"""Trips that a cab can't have made, because it was on another trip at the time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainline.operators.keyed import dedupe_positions
from rainline.operators.running import running_sums
from rainline.session import checkpoint_root

#: Microseconds whose starts and ends are added up together.
_DAY = 86_400_000_000


def cab_overlaps(trips: DataFrame) -> DataFrame:
    """Every trip that overlaps others of the same ``medallion``, with their number in ``overlaps``.

    A trip lasts from its pickup up to, not including, its dropoff. Trips
    without a cab or either time, or that end no later than they start, are left
    out, and copies of a line count once.

    No trips are paired. A trip overlaps those that started before it ended, but
    for those that had ended by its start and itself; both numbers come from
    running sums over the cab's starts and ends. So a cab with very many trips
    costs no more than as many cabs with few.
    """
    checkpoint_root(trips.sparkSession)
    at = lambda c: F.unix_micros(F.col(c).cast("timestamp"))
    ran = (dedupe_positions(trips.where(F.col("medallion").isNotNull() & (F.col("pickup_datetime") < F.col("dropoff_datetime"))))
           .select("source_file", "line_no", "medallion", "pickup_datetime", "dropoff_datetime").checkpoint())
    event = lambda time, starts: F.struct(at(time).alias("at"), F.lit(starts).alias("starting"), F.lit(1 - starts).alias("ended"))
    events = (ran.select("medallion", F.inline(F.array(event("pickup_datetime", 1), event("dropoff_datetime", 0))))
              .groupBy("medallion", "at").agg(F.sum("starting").alias("starting"), F.sum("ended").alias("ended"))
              .withColumn("started", F.col("starting")))
    sums = running_sums(events, ["medallion"], "at", ["started", "ended"], _DAY).checkpoint()
    by_start = sums.select("medallion", F.col("at").alias("_start"), "ended")
    by_end = sums.select("medallion", F.col("at").alias("_end"), (F.col("started") - F.col("starting")).alias("started"))
    return (ran.withColumns({"_start": at("pickup_datetime"), "_end": at("dropoff_datetime")})
            .join(by_start, ["medallion", "_start"]).join(by_end, ["medallion", "_end"])
            .withColumn("overlaps", F.col("started") - F.col("ended") - 1).where("overlaps > 0")
            .select(*ran.columns, "overlaps"))

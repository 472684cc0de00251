"""The heaviest rain of each station within short stretches of time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rainline.functions.amounts import scale_with_default
from rainline.operators.keyed import last_per_key

_DAY = 24 * 60


def heaviest_rain(observations: DataFrame, feeds: DataFrame, widths: Sequence[int] = (5, 15, 60)) -> DataFrame:
    """For each station and width the most rain within so many minutes in a row, and where that stretch starts.

    The last observation of a station's minute counts; a minute without one is
    dry. Widths are at most a day. Rain is summed by station and day; the first
    minutes of a day are also handed to the day before, so a stretch may cross
    midnight.
    """
    if not all(0 < w <= _DAY for w in widths):
        raise ValueError("widths must be from 1 minute to a day")
    stations = feeds.where(F.col("station").isNotNull()).groupBy("source_file").agg(F.min("station").alias("station"))
    minute = F.floor(F.unix_seconds("observed_at") / 60)
    seen = last_per_key(observations.join(stations, "source_file").withColumn("minute", minute), ["station", "minute"],
                        ["source_file", "line_no"], ["precip"])
    day = F.floor(F.col("minute") / _DAY)
    days = F.array(F.struct(day.alias("day"), F.lit(True).alias("own")),
                   F.when(F.pmod("minute", F.lit(_DAY)) < max(widths) - 1, F.struct((day - 1).alias("day"), F.lit(False).alias("own"))))
    rainy = seen.where("precip > 0").select("station", "minute", scale_with_default("precip").alias("rain"),
                                            F.inline(F.array_compact(days)))
    ahead = lambda w: Window.partitionBy("station", "day").orderBy("minute").rangeBetween(0, w - 1)
    sums = F.array(*[F.struct(F.lit(w).alias("width"), F.sum("rain").over(ahead(w)).alias("rain")) for w in widths])
    return (rainy.select("station", "minute", "own", sums.alias("sums")).where("own").select("station", "minute", F.inline("sums"))
            .groupBy("station", "width").agg(F.max(F.struct("rain", (-F.col("minute")).alias("minute"))).alias("most"))
            .select("station", "width", "most.rain", F.timestamp_seconds(-F.col("most.minute") * 60).alias("start_minute")))

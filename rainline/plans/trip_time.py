"""How long taxi trips take, learned from the time of day, places, distance and rain.

:func:`train` fits a model on past trips and saves it; :func:`estimate` loads a
saved model and applies it to any trips, under way or to come.
"""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rainline.operators.enrich import enrich_by_minute
from rainline.operators.keyed import dedupe_positions
from rainline.operators.places import valid_position
from rainline.plans import inputs
from rainline.session import checkpoint_root, scratch_dir

log = logging.getLogger(__name__)

_HOUR = 3600
#: Numbers that the places of a trip are dealt to; places far apart may share one.
_PLACES = 100
#: Features that stand for themselves, one weight for each of their values.
_STEPS = ["of_week", "distance_step", "direct_step", "from_place", "to_place", "rain_step"]
_AMOUNTS = ["distance_log", "direct_log"]


def with_features(trips: DataFrame) -> DataFrame:
    """Add the model's features to trips with ``rain``; all are finite, whatever a trip's columns hold.

    Distances, as driven and as the crow flies, count by their logarithm and by
    steps of about a fifth of their length, step 0 being an unknown distance.
    """
    hour = F.floor(F.unix_seconds(F.col("pickup_datetime").cast("timestamp")) / _HOUR)
    lat, lon = F.radians("pickup_latitude"), F.radians("pickup_longitude")
    north, east = F.radians("dropoff_latitude") - lat, (F.radians("dropoff_longitude") - lon) * F.cos(lat)
    known = {side: valid_position(f"{side}_latitude", f"{side}_longitude") for side in ("pickup", "dropoff")}
    direct = F.when(known["pickup"] & known["dropoff"], F.sqrt(north * north + east * east) * 6371)

    def logarithm(length: Column) -> Column:
        """Of lengths from 0.06 to 1000; others are unknown or count as the nearest."""
        return F.when((length > 0) & ~F.isnan(length), F.log2(F.least(F.greatest(length, F.lit(0.0625)), F.lit(1000.0))))

    def place(side: str) -> Column:
        cell = lambda c: F.floor(F.col(f"{side}_{c}") * 50)
        return F.when(known[side], F.pmod(F.hash(cell("latitude"), cell("longitude")), F.lit(_PLACES)) + 1)

    found = trips.withColumns({
        "of_week": F.pmod(hour, F.lit(168)), "distance_log": logarithm(F.col("trip_distance")), "direct_log": logarithm(direct),
        "from_place": place("pickup"), "to_place": place("dropoff"),
        "rain_step": F.when(F.col("rain") > 0, F.least(F.ceil(F.log2(F.col("rain") + 1)), F.lit(8)))})
    found = found.withColumns({"distance_step": F.floor(F.col("distance_log") * 4) + 17, "direct_step": F.floor(F.col("direct_log") * 4) + 17})
    return found.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in _STEPS + _AMOUNTS})


def train(trips: DataFrame, folder: str) -> None:
    """Fit a ridge regression of the logarithm of ``trip_time_in_secs`` on the trips' features and save it in ``folder``.

    The logarithm makes effects multiply, as those of distance and traffic do,
    and keeps a few very long times from moving all estimates. One pass over the
    trips adds up what the fit needs, so its result doesn't depend on their order.
    """
    encode = OneHotEncoder(inputCols=_STEPS, outputCols=[f"{c}_is" for c in _STEPS], dropLast=False, handleInvalid="keep")
    gather = VectorAssembler(inputCols=[f"{c}_is" for c in _STEPS] + _AMOUNTS, outputCol="features")
    fit = LinearRegression(labelCol="time_log", regParam=0.001, solver="normal")
    timed = with_features(trips.withColumn("time_log", F.log("trip_time_in_secs")))
    Pipeline(stages=[encode, gather, fit]).fit(timed).write().save(folder)


def estimate(trips: DataFrame, folder: str) -> DataFrame:
    """``trips`` with ``predicted`` seconds from the model saved in ``folder``."""
    found = PipelineModel.load(folder).transform(with_features(trips))
    return found.select(*trips.columns, F.exp("prediction").alias("predicted"))


def estimate_last_days(trips: DataFrame, minutes: DataFrame, folder: str, days: int = 7) -> DataFrame:
    """Learn from all but the last ``days`` days how long trips take and estimate those of these days.

    ``minutes`` is the rain of each minute. Leaves the model in
    ``<folder>/model`` and the estimates' median absolute error, beside that of
    always saying the median, in ``<folder>/error``. The days end with the hour
    of the latest pickup. Trips without a pickup are left out and copies of a
    line count once; with no earlier trips to learn from, estimates are NULL.
    """
    checkpoint_root(trips.sparkSession)
    known = enrich_by_minute(dedupe_positions(trips.where("pickup_datetime is not null")), minutes).checkpoint()
    hour = F.floor(F.unix_seconds(F.col("pickup_datetime").cast("timestamp")) / _HOUR)
    last = known.agg(F.max(hour)).first()[0]
    tested = hour > F.lit(last) - 24 * days
    past, test = known.where(~tested & (F.col("trip_time_in_secs") > 0)), known.where(tested)
    median = past.agg(F.percentile_approx("trip_time_in_secs", 0.5)).first()[0]
    if median is None:
        found = test.withColumn("predicted", F.lit(None).cast("double"))
    else:
        train(past, f"{folder}/model")
        found = estimate(test, f"{folder}/model")
        off = lambda guess: F.percentile_approx(F.abs(F.col("trip_time_in_secs") - guess), 0.5)
        error = found.where("trip_time_in_secs > 0").agg(off(F.col("predicted")).alias("median_absolute_error"),
                                                         off(F.lit(median)).alias("error_of_median"))
        error.write.json(f"{folder}/error")
        log.info("median absolute error and that of the median: %s", trips.sparkSession.read.json(f"{folder}/error").first())
    return found.select("source_file", "line_no", "pickup_datetime", "trip_time_in_secs", "predicted")


def predict_trip_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate how long the last week's trips took from the weeks before."""
    return estimate_last_days(inputs.taxi_trips(spark, tables_dir), inputs.checked_minutes(spark, tables_dir),
                              scratch_dir(spark, "trip-time"))

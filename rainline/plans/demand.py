"""Hourly taxi demand, learned from the time of day, the weekday and rain.

:func:`train` fits a model on past hours and saves it; :func:`forecast` loads a
saved model and applies it to any hours, known or to come.
"""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainline.operators.keyed import dedupe_positions
from rainline.plans import inputs
from rainline.session import checkpoint_root, scratch_dir

log = logging.getLogger(__name__)

_HOUR = 3600


def hourly_demand(trips: DataFrame, observations: DataFrame, days: int) -> DataFrame:
    """``hour`` (whole hours since 1970), ``trips``, ``wet_minutes`` and ``test`` for every hour of the trips' span.

    The last ``days`` days up to the latest pickup's hour are for testing,
    whether or not they hold trips; all hours from the first pickup's on before
    them are for training. ``wet_minutes`` are those in which rain was measured;
    how long it rains says more about demand than how much.
    """
    hour = lambda c: F.floor(F.unix_seconds(F.col(c).cast("timestamp")) / _HOUR).alias("hour")
    counts = (dedupe_positions(trips.where("pickup_datetime is not null")).groupBy(hour("pickup_datetime"))
              .agg(F.count("*").alias("trips")).checkpoint())
    first, last = counts.agg(F.min("hour"), F.max("hour")).first()
    spark = trips.sparkSession
    tested = 0 if last is None else last + 1 - 24 * days
    hours = spark.range(0) if last is None else spark.range(min(first, tested), last + 1)
    rain = (observations.where("precip > 0").groupBy(hour("observed_at"))
            .agg(F.count_distinct(F.date_trunc("minute", "observed_at")).alias("wet_minutes")))
    return (hours.withColumnRenamed("id", "hour").join(counts, "hour", "left").join(rain, "hour", "left")
            .select("hour", F.coalesce("trips", F.lit(0)).alias("trips"), F.coalesce("wet_minutes", F.lit(0)).alias("wet_minutes"),
                    (F.col("hour") >= tested).alias("test")))


def with_features(hours: DataFrame) -> DataFrame:
    """Hour of the day, weekday (from Monday), the hour at weekends, and whether, how long and the root of how long it rained."""
    weekday = F.pmod(F.floor(F.col("hour") / 24) + 3, F.lit(7))
    of_day = F.pmod("hour", F.lit(24))
    return hours.select("*", of_day.cast("double").alias("of_day"), weekday.cast("double").alias("weekday"),
                        F.when(weekday >= 5, of_day + 1).otherwise(0).cast("double").alias("of_weekend"),
                        (F.col("wet_minutes") > 0).cast("double").alias("wet"), F.sqrt("wet_minutes").alias("root_minutes"))


def train(hours: DataFrame, folder: str) -> None:
    """Fit a ridge regression of ``trips`` on the hours' features and save it in ``folder``."""
    encode = OneHotEncoder(inputCols=["of_day", "weekday", "of_weekend"], outputCols=["h", "d", "w"], dropLast=False,
                           handleInvalid="keep")
    gather = VectorAssembler(inputCols=["h", "d", "w", "wet", "wet_minutes", "root_minutes"], outputCol="features")
    fit = LinearRegression(labelCol="trips", regParam=0.1, solver="normal")
    Pipeline(stages=[encode, gather, fit]).fit(with_features(hours)).write().save(folder)


def forecast(hours: DataFrame, folder: str) -> DataFrame:
    """``hours`` with ``predicted`` trips, never below 0, from the model saved in ``folder``."""
    found = PipelineModel.load(folder).transform(with_features(hours))
    return found.select(*hours.columns, F.greatest(F.col("prediction"), F.lit(0.0)).alias("predicted"))


def forecast_last_days(trips: DataFrame, observations: DataFrame, folder: str, days: int = 7) -> DataFrame:
    """Learn demand from all but the last ``days`` days and forecast these.

    Leaves the model in ``<folder>/model`` and the forecast's mean absolute
    error, beside that of always saying the mean, in ``<folder>/error``. With no
    earlier hours to learn from, forecasts are NULL; no trips give no rows.
    """
    checkpoint_root(trips.sparkSession)
    hours = hourly_demand(trips, observations, days).checkpoint()
    past, test = hours.where("not test"), hours.where("test")
    mean = past.agg(F.avg("trips")).first()[0]
    if mean is None:
        found = test.withColumn("predicted", F.lit(None).cast("double"))
    else:
        train(past, f"{folder}/model")
        found = forecast(test, f"{folder}/model")
        error = found.agg(F.avg(F.abs(F.col("trips") - F.col("predicted"))).alias("mean_absolute_error"),
                          F.avg(F.abs(F.col("trips") - mean)).alias("error_of_mean"))
        error.write.json(f"{folder}/error")
        log.info("mean absolute error and that of the mean: %s", trips.sparkSession.read.json(f"{folder}/error").first())
    return found.select(F.timestamp_seconds(F.col("hour") * _HOUR).cast("timestamp_ntz").alias("hour"), "trips", "predicted")


def forecast_hourly_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast the last week's trips an hour from the weeks before."""
    return forecast_last_days(inputs.taxi_trips(spark, tables_dir), inputs.observations(spark, tables_dir),
                              scratch_dir(spark, "demand"))

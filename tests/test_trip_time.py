"""Estimated trip times and overlapping trips; all trips are made up here."""

import datetime as dt
import math
import random
import statistics
from collections import Counter

from pyspark.sql import functions as F

from rainline.operators.overlaps import cab_overlaps
from rainline.plans import trip_time
from rainline.session import scratch_dir

START = dt.datetime(2024, 11, 1)
TRIPS = ("source_file string, line_no bigint, pickup_datetime timestamp_ntz, trip_time_in_secs int, trip_distance double,"
         "pickup_latitude double, pickup_longitude double, dropoff_latitude double, dropoff_longitude double")
MINUTES = "minute timestamp, precip double"


def test_estimates_follow_distance_and_ignore_times_of_tested_trips(spark):
    rng = random.Random(4)
    rows = []
    for n in range(10_000):
        miles = rng.expovariate(0.3)
        rows.append(("f", n, START + dt.timedelta(minutes=rng.randrange(28 * 1440)), int(60 + 200 * miles * rng.uniform(0.7, 1.4)), miles,
                     None, None, None, None))
    odd = [math.nan, math.inf, -math.inf, -1.0, 0.0, 1e300, None]
    last = START + dt.timedelta(days=28, minutes=-1)
    rows += [("odd", n, last, None, x, x, x, y, y) for n, (x, y) in enumerate((x, y) for x in odd for y in odd)]
    rows += [rows[0], ("f", -1, None, 60, 1.0, None, None, None, None)]
    trips = spark.createDataFrame(rows, TRIPS)
    rain = spark.createDataFrame([(last.replace(tzinfo=dt.timezone.utc), 1e300)], MINUTES)
    folder = scratch_dir(spark, "test-trip-time")
    found = {(r.source_file, r.line_no): r for r in trip_time.estimate_last_days(trips, rain, folder).collect()}
    week = START + dt.timedelta(days=21)
    assert found.keys() == {r[:2] for r in rows if r[2] and r[2] >= week}
    assert all(math.isfinite(r.predicted) and r.predicted >= 0 for r in found.values())

    timed = [r for r in found.values() if r.trip_time_in_secs]
    usual = statistics.median(r[3] for r in rows[:10_000] if r[2] < week)
    off = statistics.median(abs(r.trip_time_in_secs - r.predicted) for r in timed)
    assert off <= 0.8 * statistics.median(abs(r.trip_time_in_secs - usual) for r in timed)
    reported = spark.read.json(f"{folder}/error").first()
    assert math.isclose(reported.median_absolute_error, off, rel_tol=0.01)

    changed = trips.withColumn("trip_time_in_secs", F.when(F.col("pickup_datetime") >= F.lit(week), 7).otherwise(F.col("trip_time_in_secs")))
    again = trip_time.estimate_last_days(changed, rain, scratch_dir(spark, "test-trip-time")).collect()
    assert all(math.isclose(found[r.source_file, r.line_no].predicted, r.predicted, rel_tol=1e-6) for r in again)

    saved = trip_time.estimate(trips.where("line_no = 5").withColumn("rain", F.lit(0.0)), f"{folder}/model").first()
    assert saved.predicted > 0
    untaught = trip_time.estimate_last_days(trips.where("source_file = 'odd'"), rain, scratch_dir(spark, "test-trip-time")).collect()
    assert len(untaught) == 49 and all(r.predicted is None for r in untaught)
    assert trip_time.estimate_last_days(trips.limit(0), rain, scratch_dir(spark, "test-trip-time")).count() == 0


def test_overlaps_equal_comparing_every_pair(spark):
    rng = random.Random(5)
    at = lambda n: START + dt.timedelta(minutes=n)
    rows = [(f"f{n % 2}", n, rng.choice(["a", "a", "b", None]), at(s := rng.randrange(5000)), at(s + rng.randrange(-1, 40))) for n in range(600)]
    # Trips that meet end to end, that are equal, and that last for days.
    rows += [("g", n, "c", at(10 * n), at(10 * n + 10)) for n in range(5)]
    rows += [("g", 10 + n, "d", at(0), at(10)) for n in range(3)] + [("g", 20, "b", at(-5000), at(9000)), ("g", 21, "b", at(3), None)]
    trips = spark.createDataFrame(rows + rows[:40], "source_file string, line_no bigint, medallion string,"
                                                    "pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz")
    ran = [r for r in rows if r[2] and r[4] and r[3] < r[4]]
    want = Counter({r: sum(o is not r and o[2] == r[2] and o[3] < r[4] and r[3] < o[4] for o in ran) for r in ran})
    assert {tuple(r)[:5]: r.overlaps for r in cab_overlaps(trips).collect()} == {r: n for r, n in want.items() if n}
    assert cab_overlaps(trips.limit(0)).count() == 0

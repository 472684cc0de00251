"""Trips and weather as two streams: stops and late weather don't change the result. Lines are made up here."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from rainline.session import scratch_dir
from rainline.streaming.late_rain import stream_join_trips_weather

LINES = "source_file string, line_no bigint, line string"


@pytest.mark.parametrize("weather_first", [True, False])
def test_weather_reaches_its_trips_in_any_order(spark, weather_first):
    rng = random.Random(5)
    start = dt.datetime(2024, 11, 1, 23, 50)
    at = lambda n: start + dt.timedelta(minutes=n)
    trips = [("t", n, f"M,D,CMT,1,N,{at(rng.randrange(40)):%Y-%m-%d %H:%M:%S},,1") for n in range(60)]
    weather = [("w", n, f'{(t := at(rng.randrange(40))).month}-{t.day}-{t.year} {t.hour}:{t:%M} GMT,"0,{rng.randrange(10)}"')
               for n in range(50)]
    last = {}
    for _, _, line in weather:
        stamp, amount = line.split(" GMT,")
        last[dt.datetime.strptime(stamp, "%m-%d-%Y %H:%M")] = float(amount.strip('"').replace(",", ".")) * 10
    folder, work = scratch_dir(spark, "test-tables"), scratch_dir(spark, "test-stream")

    def land(name: str, rows: list[tuple]) -> None:
        spark.createDataFrame(rows, LINES).coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")

    first, second = (weather[:30], trips[30:] + trips[:3]) if weather_first else (weather[30:], trips[:30])
    land("trip_lines", [r for r in trips if r not in second] + [("t", 99, "no trip")])
    land("weather_lines", first + [("w", 99, "n/a,0")])
    assert stream_join_trips_weather(spark, folder, work=work).count() == len([r for r in trips if r not in second])
    land("weather_lines", [r for r in weather if r not in first])
    land("trip_lines", second)
    found = stream_join_trips_weather(spark, folder, work=work).collect()
    assert len(found) == 60
    for r in found:
        minute = r.pickup_datetime.replace(second=0)
        assert (r.rain, r.matched) == (last.get(minute, 0.0), minute in last)
    rejects = {name: spark.read.parquet(f"{work}/rejects/{name}").select("line_no", "reject_reason").collect()
               for name in ("trip_lines", "weather_lines")}
    assert {n: [tuple(r) for r in rows] for n, rows in rejects.items()} == {
        "trip_lines": [(99, "too_few_fields")], "weather_lines": [(99, "bad_time")]}


def test_old_state_is_dropped(spark):
    folder, work = scratch_dir(spark, "test-tables"), scratch_dir(spark, "test-stream")
    rows = {"trip_lines": [("t", n, f"M,D,CMT,1,N,2024-11-{n:02d} 08:00:00,,1") for n in (1, 2, 9)],
            "weather_lines": [("w", 1, "11-9-2024 8:00 GMT,1")]}
    for name, lines in rows.items():
        for line in lines:
            spark.createDataFrame([line], LINES).coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")
    assert stream_join_trips_weather(spark, folder, "1 day", work).where(F.col("matched")).count() == 1
    states = spark.read.format("statestore").load(f"{work}/progress").collect()
    assert {r.key.minute.day for r in states} == {9}


def test_a_weather_stamp_far_ahead_loses_no_trips(spark):
    folder, work = scratch_dir(spark, "test-tables"), scratch_dir(spark, "test-stream")
    rows = {"trip_lines": [("t", n, f"M,D,CMT,1,N,2024-11-{n:02d} 08:00:00,,1") for n in range(1, 5)],
            "weather_lines": [("w", 1, "12-31-2024 8:00 GMT,1"), ("w", 2, "11-4-2024 8:00 GMT,2")]}
    for name, lines in rows.items():
        for line in lines:
            spark.createDataFrame([line], LINES).coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")
    found = stream_join_trips_weather(spark, folder, work=work).collect()
    assert sorted((r.line_no, r.rain, r.matched) for r in found) == [
        (1, 0.0, False), (2, 0.0, False), (3, 0.0, False), (4, 20.0, True)]

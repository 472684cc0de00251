"""Streams over many small files: few batches, the same result. All lines are made up here."""

from pyspark.sql import functions as F

from rainline.session import scratch_dir
from rainline.streaming import jobs as streams
from rainline.streaming.late_rain import stream_join_trips_weather

FILES = 12
LINES = "source_file string, line_no bigint, line string"


def landed(spark, rows: list[tuple], schema: str, name: str) -> str:
    """A new folder with a table of ``FILES`` part files."""
    folder = scratch_dir(spark, "test-batches")
    table = spark.createDataFrame(rows, schema).repartition(FILES)
    table.write.parquet(f"{folder}/{name}.parquet")
    assert len(spark.read.parquet(f"{folder}/{name}.parquet").inputFiles()) > streams.MOST_BATCHES
    return folder


def batches(spark, work: str) -> int:
    return spark.read.parquet(f"{work}/changes").agg(F.count_distinct("batch_id")).first()[0]


def test_task_times_take_few_batches(spark):
    lines = [("job", 2 * n + end, f'MapAttempt TASKID="task_{n}" {("START", "FINISH")[end]}_TIME="{n + end}000" .')
             for n in range(24) for end in (0, 1)]
    folder = landed(spark, lines, "job_id string, line_no bigint, line string", "history_lines")
    found = streams.stream_task_times(spark, folder, f"{folder}/run").collect()
    assert sorted((r.start_s, r.finish_s) for r in found) == [(n, n + 1) for n in range(24)]
    assert batches(spark, f"{folder}/run") <= streams.MOST_BATCHES


def test_minute_counts_take_few_batches(spark):
    stamps = [(f"2013-01-01 10:{n % 6:02d}:30",) for n in range(48)]
    folder = landed(spark, stamps, "pickup_datetime string", "trips")
    path = f"{folder}/taxi_trips.parquet"
    (spark.read.parquet(f"{folder}/trips.parquet").select(F.col("pickup_datetime").cast("timestamp_ntz"))
     .repartition(FILES).write.parquet(path))
    found = streams.stream_trips_per_minute(spark, folder, work=f"{folder}/run").collect()
    assert sorted((r.window_start.minute, r.trips) for r in found) == [(n, 8) for n in range(6)]
    assert batches(spark, f"{folder}/run") <= streams.MOST_BATCHES


def test_joined_streams_take_few_batches(spark):
    trips = [("t", n, f"M,D,CMT,1,N,2024-11-01 10:{n % 6:02d}:05,,1") for n in range(48)]
    folder = landed(spark, trips, LINES, "trip_lines")
    weather = [("w", n, f'11-1-2024 10:{n % 3:02d} GMT,"0,{n % 3 + 1}"') for n in range(48)]
    spark.createDataFrame(weather, LINES).repartition(FILES).write.parquet(f"{folder}/weather_lines.parquet")
    found = stream_join_trips_weather(spark, folder, work=f"{folder}/run").collect()
    assert sorted((r.line_no, r.rain, r.matched) for r in found) == [
        (n, float(n % 6 + 1) if n % 6 < 3 else 0.0, n % 6 < 3) for n in range(48)]
    assert batches(spark, f"{folder}/run") <= streams.MOST_BATCHES


def test_the_minute_table_takes_few_merges(spark):
    weather = [("w", n, f"11-1-2024 10:{n % 6:02d} GMT,{n}") for n in range(48)]
    folder = landed(spark, weather, LINES, "weather_lines")
    found = streams.stream_weather_minutes(spark, folder, f"{folder}/run").collect()
    assert sorted((r.minute.minute, r.precip, r.line_no) for r in found) == [(n, 42.0 + n, 42 + n) for n in range(6)]
    merges = spark.read.parquet(f"{folder}/run/minutes/rows").agg(F.count_distinct("version")).first()[0]
    assert merges <= streams.MOST_BATCHES

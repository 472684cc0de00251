"""Whole jobs: runs, loads, merges and streams against their batch definitions."""

import os
import subprocess
import sys

from pyspark.sql import functions as F

from rainline.plans import incremental, ingest, runs, trip_reports
from rainline.streaming import jobs as streams
from tests.compare import spark_rows


def test_run_enrichment_orders_and_numbers_lines(spark, sf001, tmp_path):
    out = str(tmp_path / "runs")
    trips_path, weather_path = f"{sf001}/trip_lines.parquet", f"{sf001}/weather_lines.parquet"
    path, rows = runs.run_enrichment(spark, trips_path, weather_path, out, run_id=1)
    got = rows.orderBy("position").collect()
    assert [r.position for r in got] == list(range(1, len(got) + 1))
    written = [line for name in sorted(os.listdir(path)) if name.startswith("part-")
               for line in open(os.path.join(path, name), encoding="utf-8").read().split("\n") if line != ""]
    assert written == [r.line for r in got]
    trips = trip_reports.read_trips(spark, sf001)
    assert len(got) == trips.count()
    assert all("\t," in r.line for r in got)
    # A second run gets its own folder; the first one is left as it was.
    before = sorted(os.listdir(path))
    path2, _ = runs.run_enrichment(spark, trips_path, weather_path, out, run_id=2)
    assert path2 != path and sorted(os.listdir(path)) == before


def test_run_folder_is_never_overwritten(spark, sf001, tmp_path):
    out = str(tmp_path / "runs")
    runs.run_enrichment(spark, f"{sf001}/trip_lines.parquet", f"{sf001}/weather_lines.parquet", out, run_id=5)
    try:
        runs.run_enrichment(spark, f"{sf001}/trip_lines.parquet", f"{sf001}/weather_lines.parquet", out, run_id=5)
    except Exception:
        pass
    else:
        raise AssertionError("an existing run folder was written again")


def test_local_run_equals_utc_run_in_utc(spark, sf001, tmp_path):
    a = runs.run_enrichment(spark, f"{sf001}/trip_lines.parquet", f"{sf001}/weather_lines.parquet",
                            str(tmp_path / "a"), run_id=1)[1]
    b = runs.run_enrichment(spark, f"{sf001}/trip_lines.parquet", f"{sf001}/weather_lines.parquet",
                            str(tmp_path / "b"), zone="UTC", run_id=1)[1]
    assert spark_rows(a.select("line")) == spark_rows(b.select("line"))


def test_ingest_reload_leaves_table_unchanged(spark, sf001, tmp_path):
    lines = runs.load_lines(spark, f"{sf001}/trip_lines.parquet")
    table, rejects = str(tmp_path / "t"), str(tmp_path / "r")
    ingest.load_trip_files(spark, lines, table, rejects)
    first = spark_rows(ingest.trip_table(spark, table))
    names = sorted(r[0] for r in lines.select("source_file").distinct().collect())
    ingest.load_trip_files(spark, lines.filter(F.col("source_file").isin(names[::2])), table, rejects)
    assert spark_rows(ingest.trip_table(spark, table)) == first
    expected = trip_reports.read_trips(spark, sf001).dropDuplicates(["source_file", "line_no"]).count()
    assert sum(first.values()) == expected


def test_upsert_equals_last_per_key(spark, sf001):
    got = incremental.upsert_weather_minutes(spark, sf001)
    want = trip_reports.last_per_key(spark, sf001).drop("observations")
    assert spark_rows(got) == spark_rows(want.select(*got.columns))


def test_merge_equals_full_rebuild(spark, sf001):
    got = incremental.merge_enriched_trips(spark, sf001)
    want = trip_reports.enrich_by_minute(spark, sf001).dropDuplicates(["source_file", "line_no"])
    assert spark_rows(got) == spark_rows(want.select(*got.columns))


def test_streams_equal_batch_results(spark, sf001):
    assert spark_rows(streams.stream_trips_per_minute(spark, sf001)) == spark_rows(
        trip_reports.trips_per_minute(spark, sf001).select(
            F.col("minute").alias("window_start"), (F.col("minute") + F.expr("INTERVAL 1 MINUTE")).alias("e"),
            "trips"))
    from rainline.plans import history_reports
    assert spark_rows(streams.stream_task_times(spark, sf001)) == spark_rows(history_reports.task_times(spark, sf001))
    minutes = streams.stream_weather_minutes(spark, sf001)
    assert spark_rows(minutes) == spark_rows(trip_reports.last_per_key(spark, sf001).select(*minutes.columns))
    enriched = streams.stream_enrich_trips(spark, sf001)
    assert enriched.count() == trip_reports.read_trips(spark, sf001).count()


def test_cli_arguments(tmp_path):
    env = dict(os.environ)
    env["PYTHONPATH"] = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    bad = subprocess.run([sys.executable, "-m", "rainline", "enrich", "a", "b"], env=env, capture_output=True)
    assert bad.returncode == 2
    none = subprocess.run([sys.executable, "-m", "rainline"], env=env, capture_output=True)
    assert none.returncode == 2
    missing = subprocess.run([sys.executable, "-m", "rainline", "enrich", str(tmp_path / "no-trips"),
                              str(tmp_path / "no-weather"), str(tmp_path / "out")], env=env, capture_output=True,
                             timeout=300)
    assert missing.returncode != 0

"""Stored tables after reloads and stops, streams that go on, and rain as text; all rows are made up here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rainline.functions.text import double_text
from rainline.plans import incremental, ingest, stored, trip_reports
from rainline.session import scratch_dir
from rainline.sources.lines import scan_lines
from rainline.sources.trips import TRIP_FIELDS
from rainline.streaming import jobs as streams

LINES = "source_file string, line_no bigint, raw string"


def trip(when: str) -> str:
    return f"cab,driver,VTS,1,,{when},2013-01-01 10:10:00,1,600,2.5,-73.9,40.7,-73.9,40.8"


def test_rain_is_written_in_plain_digits(spark):
    values = [1e21, 1e22, 1e-20, -1.25e-5, 12345678.5, 1.5e7, 0.0, 8.100000000000001, 1e7]
    texts = [r[0] for r in spark.createDataFrame([(v,) for v in values], "v double").select(double_text("v")).collect()]
    assert [float(t) for t in texts] == values
    assert not any("E" in t for t in texts)
    assert texts[0] == "1" + "0" * 21 + ".0" and texts[3] == "-0.0000125"


def test_reload_moves_and_removes_trips(spark):
    work = scratch_dir(spark, "test-reload")
    table, rejects = f"{work}/trips", f"{work}/rejects"

    def load(*rows):
        lines = spark.createDataFrame(list(rows), LINES)
        ingest.load_trip_files(spark, lines, table, rejects)
        schema = ingest.dated_trips(ingest.parse_trip_lines(lines)).schema
        return {(r["source_file"], str(r["pickup_date"])) for r in stored.read_stored(spark, table, schema).collect()}

    assert load(("a", 1, "header only")) == set()
    assert load(("a", 1, trip("2013-01-01 10:00:00")), ("b", 1, trip("2013-01-03 10:00:00"))) == {
        ("a", "2013-01-01"), ("b", "2013-01-03")}
    assert load(("a", 1, trip("2013-01-02 10:00:00"))) == {("a", "2013-01-02"), ("b", "2013-01-03")}
    rejected = lambda: [tuple(r) for r in stored.read_stored(spark, rejects, "reason string, source_file string").collect()]
    assert rejected() == []
    assert load(("a", 1, "nothing readable now")) == {("b", "2013-01-03")}
    assert rejected() == [("too_few_fields", "a")]


@pytest.mark.parametrize("commits", [0, 1])
def test_a_stopped_load_changes_nothing(spark, monkeypatch, commits):
    """Stops before the trips are committed, and between these and the rejects."""
    work = scratch_dir(spark, "test-stopped")
    day = trip("2013-01-01 10:00:00")
    load = lambda *rows: ingest.load_trip_files(spark, spark.createDataFrame(list(rows), LINES), f"{work}/trips", f"{work}/rejects")
    files = lambda: sorted(r[0] for r in stored.read_stored(spark, f"{work}/trips", "source_file string, pickup_date date")
                           .select("source_file").collect())
    load(("a", 1, day), ("b", 1, day))
    done, commit = [], stored.commit

    def stop(*args):
        if len(done) == commits:
            raise RuntimeError("stopped")
        done.append(commit(*args))

    with monkeypatch.context() as patch:
        patch.setattr(stored, "commit", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            load(("a", 1, day), ("a", 2, day))
    assert files() == (["a", "b"] if commits == 0 else ["a", "a", "b"])
    load(("a", 1, day), ("a", 2, day))
    assert files() == ["a", "a", "b"]


def test_correction_after_a_stop_reaches_the_trips(spark):
    work = scratch_dir(spark, "test-stop")
    parsed = ingest.parse_trip_lines(spark.createDataFrame([("a", 1, trip("2013-01-01 10:00:30"))], LINES))
    weather = spark.createDataFrame([("w", 1, '1-1-2013 10:00 GMT,"3,0"')], LINES)
    incremental.merge_trip_files(spark, parsed.select(*incremental.TRIP_TABLE_COLUMNS), work)
    incremental.merge_weather_minutes(spark, weather, f"{work}/minutes")  # stopped before the trips were touched
    incremental.merge_weather_correction(spark, weather, work)
    found = stored.read_stored(spark, f"{work}/enriched", incremental.ENRICHED_SCHEMA).collect()
    assert [(r["rain"], r["matched"]) for r in found] == [(30.0, True)]


def test_stream_reads_part_files_and_goes_on(spark):
    work = scratch_dir(spark, "test-stream")
    stamps = [f"2013-01-01 10:0{i % 3}:00" for i in range(9)]
    rows = spark.createDataFrame([(s,) for s in stamps], "t string").select(F.col("t").cast("timestamp_ntz").alias("pickup_datetime"))
    path, total = f"{work}/taxi_trips.parquet", lambda df: df.agg(F.sum("trips")).first()[0]
    rows.repartition(3).write.parquet(path)
    assert total(streams.stream_trips_per_minute(spark, work, work=f"{work}/run")) == 9
    rows.limit(4).write.mode("append").parquet(path)
    assert total(streams.stream_trips_per_minute(spark, work, work=f"{work}/run")) == 13


def test_file_names_with_blanks_stay_plain(spark, tmp_path):
    folder = tmp_path / "two words"
    folder.mkdir()
    for name in ("a b.csv", "c+d%20.csv"):
        (folder / name).write_text("one\ntwo\n")
    found = scan_lines(spark, str(folder)).collect()
    assert sorted((r.source_file, r.line_no, r.raw) for r in found) == [
        (name, n, raw) for name in ("a b.csv", "c+d%20.csv") for n, raw in ((1, "one"), (2, "two"))]


def test_late_files_are_seen_in_one_session(spark):
    folder = scratch_dir(spark, "test-late")
    schema = "source_file string, line_no bigint, line string"
    trips = [("t", 1, dt.datetime(2024, 11, 1, 10, 0, 5))]
    columns = [f"cast(null as {kind}) {name}" for name, kind in TRIP_FIELDS if name != "pickup_datetime"]
    spark.createDataFrame(trips, "source_file string, line_no bigint, pickup_datetime timestamp_ntz").selectExpr(
        "*", *columns).write.parquet(f"{folder}/taxi_trips.parquet")
    rain = lambda: trip_reports.enrich_by_minute(spark, folder).first()["rain"]
    for n, amount in enumerate((1, 2)):
        spark.createDataFrame([("w", n, f"11-1-2024 10:00 GMT,{amount}")], schema).write.mode("append").parquet(f"{folder}/weather_lines.parquet")
        assert rain() == 10.0 * amount


def test_a_stream_without_observations_gives_an_empty_table(spark):
    folder = scratch_dir(spark, "test-bad-weather")
    spark.createDataFrame([("w", 1, "n/a")], "source_file string, line_no bigint, line string").write.parquet(f"{folder}/weather_lines.parquet")
    assert streams.stream_weather_minutes(spark, folder).count() == 0


def test_reading_a_stored_table_does_not_grow_with_its_loads(spark):
    table, status = f"{scratch_dir(spark, 'test-loads')}/days", spark.sparkContext.statusTracker()
    days = spark.range(40).select("id", F.date_add(F.lit("2024-11-01").cast("date"), F.col("id").cast("int")).alias("day")).coalesce(1)

    def tasks_after_load(n: int) -> int:
        stored.replace_partitions(spark, table, days, days.select("day"), "day")
        spark.sparkContext.setJobGroup(f"{table}-{n}", "read a stored table")
        try:
            rows = stored.read_stored(spark, table, "id bigint, day date")
        finally:
            spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        assert rows.count() == 40
        stages = [s for job in status.getJobIdsForGroup(f"{table}-{n}") for s in status.getJobInfo(job).stageIds]
        return sum(status.getStageInfo(s).numTasks for s in stages)

    counts = [tasks_after_load(n) for n in range(3)]
    assert counts[0] > 0 and len(set(counts)) == 1

"""Written runs and reports against plain Python over the same tables."""

import os
from collections import Counter
from datetime import datetime, timedelta, timezone
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F

from rainline.functions.text import double_text
from rainline.plans import history_report, history_reports, runs, trip_reports
from tests.compare import assert_same, duck

BLANKS = "".join(map(chr, range(33)))


def expected_lines(spark, tables, zone):
    """Every trip's pickup, position and line, with the rain of the last observation in its minute of ``zone``."""
    seen = trip_reports.read_weather(spark, tables).select("source_file", "line_no", F.unix_seconds("observed_at").alias("at"), "precip")
    rain = {}
    for r in sorted(seen.collect(), key=lambda r: r[:2]):
        at = datetime.fromtimestamp(r["at"], timezone.utc).astimezone(zone).replace(tzinfo=None, second=0)
        rain[at] = 10 * r.precip
    trips = trip_reports.read_trips(spark, tables).select("pickup_datetime", "source_file", "line_no", "raw").collect()
    return [(t.pickup_datetime, t.source_file, t.line_no, f"{t.raw.strip(BLANKS)}\t,{rain.get(t.pickup_datetime.replace(second=0), 0.0)!r}")
            for t in trips]


def test_enriched_text_and_runs_hold_every_trip(spark, sf001, tmp_path, monkeypatch):
    want = Counter(line for *_, line in expected_lines(spark, sf001, timezone.utc))
    assert any(not line.endswith(",0.0") for line in want)
    assert Counter(r.line for r in runs.write_enriched_text(spark, sf001).collect()) == want
    out = str(tmp_path / "runs")
    run = runs.write_run(spark, sf001, out).first()
    assert run.path == f"{out}/{run.run_id}" and run.rows == sum(want.values())
    assert Counter(r.value for r in spark.read.text(run.path).collect()) == want
    before = {name: open(os.path.join(run.path, name), "rb").read() for name in os.listdir(run.path)}
    monkeypatch.setattr(runs, "new_run_id", lambda: run.run_id)
    with pytest.raises(Exception, match="(?i)exists"):
        runs.write_run(spark, sf001, out)
    assert {name: open(os.path.join(run.path, name), "rb").read() for name in os.listdir(run.path)} == before


def test_local_run_uses_wall_clock_minutes_and_their_text_order(spark, sf001):
    def text_order(row):
        at, source_file, line_no, _ = row
        return f"{at.year}{at.month - 1}{at.day}{at.hour}{at.minute}", source_file, line_no

    want = [line for *_, line in sorted(expected_lines(spark, sf001, ZoneInfo("America/New_York")), key=text_order)]
    got = runs.run_enrichment_local_table(spark, sf001).collect()
    assert [r.line for r in sorted(got, key=lambda r: r.position)] == want
    assert want != [line for *_, line in sorted(expected_lines(spark, sf001, timezone.utc), key=text_order)]


def test_rain_is_written_in_its_shortest_form(spark):
    values = [2e23, 1e23, 2.0**-44, 1.5e-5, 8.100000000000001, 1e7, 12345678.9, -2e23, 0.0, 1.7976931348623157e308]
    found = [r.t for r in spark.createDataFrame([(v,) for v in values], "v double").select("v", double_text("v").alias("t")).collect()]
    assert [float(t) for t in found] == values
    digits = lambda t: len(t.replace("-", "").replace(".", "").strip("0"))
    assert [digits(t) for t in found] == [digits(repr(v).split("e")[0]) for v in values]
    assert found[0] == "2" + "0" * 23 + ".0"


def test_history_report_writes_both_reports(spark, sf001, tmp_path):
    lines = history_reports.lines(spark, sf001)
    con = duck(sf001)
    timeline = history_report.history_report(spark, lines, str(tmp_path / "report"))
    assert_same(timeline, con, history_reports.PHASE_TIMELINE_SQL)
    written = spark.read.parquet(str(tmp_path / "report" / "reduce_report"))
    assert_same(written.select("job_id", "task_id", "output_bytes", "shuffle_finish", "reduce_finish"), con, history_reports.REDUCE_SUMMARY_SQL)

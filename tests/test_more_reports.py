"""Estimates against exact values, and log reports against plain Python."""

import zlib
from collections import Counter, defaultdict

from rainline.operators import history
from rainline.plans import sort_jobs, trip_reports
from tests.test_history import LOG


def test_estimates_stay_near_exact_values(spark, sf001):
    cabs, distances, trips = defaultdict(set), defaultdict(list), Counter()
    for r in spark.read.parquet(f"{sf001}/taxi_trips.parquet").select("medallion", "vendor_id", "pickup_datetime", "trip_distance").collect():
        trips[r.medallion] += 1
        if r.pickup_datetime:
            cabs[r.pickup_datetime.date()].add(r.medallion)
        if r.trip_distance is not None:
            distances[r.vendor_id].append(r.trip_distance)
    found = {r.pickup_date: r.cabs for r in trip_reports.approx_distinct_medallions_daily(spark, sf001).collect() if r.pickup_date}
    exact = {day: len(c - {None}) for day, c in cabs.items()}
    assert found.keys() == exact.keys()
    assert all(abs(found[d] - n) <= max(1, 0.05 * n) for d, n in exact.items())
    for r in trip_reports.approx_trip_distance_quantiles(spark, sf001).collect():
        own = distances[r.vendor_id]
        below, upto = (sum(f(x) for x in own) / len(own) for f in (lambda x: x < r.distance, lambda x: x <= r.distance))
        assert below - 0.01 <= r.q <= upto + 0.01
    hot = {r.medallion: r.trips for r in trip_reports.approx_hot_medallions(spark, sf001).collect()}
    assert hot == {m: n for m, n in trips.items() if n >= 0.01 * sum(trips.values())}


def test_checksum_of_sorted_runs(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/sorted_runs.parquet").select("key", "value").collect()
    found = sort_jobs.sorted_runs_checksum(spark, sf001).first()
    assert (found["rows"], int(found["checksum"])) == (len(rows), sum(zlib.crc32(bytes(k) + bytes(v)) for k, v in rows))


def test_peaks_totals_and_durations(spark):
    # A made-up log: the one of the other log tests with counters and job lines added.
    more = [("j1", 8, 'Task TASKID="r_1" TASK_TYPE="REDUCE" COUNTERS="Rows:5,Rows:6,Bad:x"'),
            ("j1", 9, 'Job JOBID="j1" SUBMIT_TIME="99000"'),
            ("j1", 10, 'Job JOBID="j1" FINISH_TIME="108500" JOB_STATUS="SUCCESS"')]
    events = history.history_events(spark.createDataFrame(LOG + more, "job_id string, line_no bigint, line string"))
    tasks = history.task_times(events)
    peaks = {r.job_id: tuple(r)[1:] for r in history.job_peak_concurrency(history.phase_timeline(tasks)).collect()}
    assert peaks["j1"] == (2, 1, 1, 2)
    totals = {r.counter: (r.total, r.tasks) for r in history.job_counter_totals(events).collect() if r.job_id == "j1"}
    assert totals["Rows"] == (15, 2)
    job = {r.job_id: r for r in history.job_durations(events, tasks).collect()}["j1"]
    assert (job.submit_ms, job.finish_ms, job.status, job.seconds, job.maps, job.reduces) == (99000, 108500, "SUCCESS", 9.5, 2, 1)


def test_one_large_job_is_counted_second_by_second(spark):
    # Made-up attempts: 3000 maps of one job, each running for 1 to 7 seconds.
    spans = [(n % 97, n % 97 + 1 + n % 7) for n in range(3000)]
    log = [("big", n, f'MapAttempt TASKID="m{n}" START_TIME="{a * 1000}"') for n, (a, _) in enumerate(spans)]
    log += [("big", 3000 + n, f'MapAttempt TASKID="m{n}" FINISH_TIME="{b * 1000}"') for n, (_, b) in enumerate(spans)]
    tasks = history.task_times(history.history_events(spark.createDataFrame(log, "job_id string, line_no bigint, line string")))
    want = Counter(second for a, b in spans for second in range(a, b))
    assert {r.time: r.maps for r in history.phase_timeline(tasks).collect()} == dict(want)


def test_reports_of_a_log_without_tasks(spark):
    tasks = history.task_times(history.history_events(spark.createDataFrame([("j", 1, "Meta")], "job_id string, line_no bigint, line string")))
    assert history.phase_timeline(tasks).count() == 0
    assert history.job_span(tasks).count() == 0

"""Task-log operators: reference SQL on the landed tables and a hand-written log."""

import pytest

from rainline.operators import history as h
from rainline.plans import history_reports as hr
from rainline.plans.history_report import write_per_job
from rainline.session import scratch_dir
from tests.compare import assert_same, duck

CASES = [
    (hr.task_times, hr.TASK_TIMES_SQL),
    (hr.job_span, hr.JOB_SPAN_SQL),
    (hr.phase_timeline, hr.PHASE_TIMELINE_SQL),
    (hr.reduce_output_bytes, hr.REDUCE_OUTPUT_BYTES_SQL),
    (hr.unfinished_tasks, hr.UNFINISHED_TASKS_SQL),
    (hr.task_attempt_retries, hr.TASK_ATTEMPT_RETRIES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_reference_sql(spark, request, which, query, sql):
    tables = request.getfixturevalue(which)
    assert_same(query(spark, tables), duck(tables), sql)


# A small made-up log of one job with two maps and one reduce, plus a second
# job holding a retried map, a repeated attribute, a map end line carrying both
# start and finish, a line without a space and a reduce without phase times.
LOG = [
    ("j1", 1, 'MapAttempt TASKID="m_0" START_TIME="100000"'),
    ("j1", 2, 'MapAttempt TASKID="m_1" START_TIME="101900"'),
    ("j1", 3, 'MapAttempt TASKID="m_0" FINISH_TIME="102000"'),
    ("j1", 4, 'ReduceAttempt TASKID="r_0" START_TIME="102000"'),
    ("j1", 5, 'MapAttempt TASKID="m_1" FINISH_TIME="103500"'),
    ("j1", 6, 'ReduceAttempt TASKID="r_0" SHUFFLE_FINISHED="104000" SORT_FINISHED="105000" FINISH_TIME="107000"'),
    ("j1", 7, 'Task TASKID="r_0" TASK_TYPE="REDUCE" COUNTERS="Rows:9,File Systems.HDFS bytes written:4096"'),
    ("j2", 1, 'MapAttempt TASKID="m_0" TASK_ATTEMPT_ID="a0" START_TIME="5000" START_TIME="6000"'),
    ("j2", 2, 'MapAttempt TASKID="m_0" TASK_ATTEMPT_ID="a0" TASK_STATUS="FAILED" FINISH_TIME="7000"'),
    ("j2", 3, 'MapAttempt TASKID="m_0" TASK_ATTEMPT_ID="a1" START_TIME="8000" FINISH_TIME="9000"'),
    ("j2", 4, "Meta"),
    ("j2", 5, 'MapAttempt TASKID="m_0" TASK_ATTEMPT_ID="a1" FINISH_TIME="11000"'),
    ("j2", 6, 'ReduceAttempt TASKID="r_0" START_TIME="9000"'),
    ("j2", 7, 'ReduceAttempt TASKID="r_0" FINISH_TIME="12000"'),
]


@pytest.fixture(scope="module")
def log(spark):
    return spark.createDataFrame(LOG, "job_id string, line_no bigint, line string")


def test_hand_written_log(spark, log):
    events = h.history_events(log)
    tasks = h.task_times(events)
    got = {(r.job_id, r.task_id): (r.start_s, r.shuffle_s, r.sort_s, r.finish_s) for r in tasks.collect()}
    assert got[("j1", "m_0")] == (100, None, None, 102)
    assert got[("j1", "r_0")] == (102, 104, 105, 107)
    # The later START_TIME of a repeated attribute wins; a line with both start
    # and finish is a start line; the last finish line wins.
    assert got[("j2", "m_0")] == (8, None, None, 11)
    assert got[("j2", "r_0")] == (9, None, None, 12)
    span = {r.job_id: (r.start_s, r.end_s) for r in h.job_span(tasks).collect()}
    assert span["j1"] == (100, 107)
    summary = h.reduce_summary(h.task_times(events, output=True)).collect()
    assert [(r.task_id, r.output_bytes, r.shuffle_finish, r.reduce_finish) for r in summary] == [("r_0", 4096, 4, 7)]
    timeline = [tuple(r) for r in h.phase_timeline(tasks).filter("job_id = 'j1'").orderBy("time").collect()]
    assert [t[1:] for t in timeline] == [
        (0, 1, 0, 0, 0), (1, 2, 0, 0, 0), (2, 1, 1, 0, 0), (3, 0, 1, 0, 0),
        (4, 0, 0, 1, 0), (5, 0, 0, 0, 1), (6, 0, 0, 0, 1)]
    # A reduce without phase times adds nothing to shuffle, merge or reduce.
    j2 = h.phase_timeline(tasks).filter("job_id = 'j2'").collect()
    assert sum(r.shuffle + r.merge + r.reduce for r in j2) == 0
    assert sum(r.maps for r in j2) == 11 - 8


def test_timeline_sums_equal_phase_seconds(spark, log):
    tasks = h.task_times(h.history_events(log))
    sums = h.phase_timeline(tasks).groupBy("job_id").agg({"maps": "sum", "shuffle": "sum"}).collect()
    phase = {r.job_id: r for r in h.job_phase_seconds(tasks).collect()}
    for r in sums:
        if r.job_id == "j1":
            assert r["sum(maps)"] == phase["j1"].map_s
            assert r["sum(shuffle)"] == phase["j1"].shuffle_s


def test_retries_and_malformed(spark, log):
    events = h.history_events(log)
    retries = {(r.job_id, r.task_id): (r.attempts, r.failed) for r in h.task_attempt_retries(events).collect()}
    assert retries[("j2", "m_0")] == (2, 1)
    assert retries[("j1", "m_0")] == (0, 0)
    bad = [(r.job_id, r.line_no, r.reason) for r in h.history_malformed_lines(log).collect()]
    assert bad == [("j2", 4, "no_space")]
    top = h.longest_tasks(h.task_times(events), 2).filter("job_id = 'j1'").orderBy("rank").collect()
    assert [(r.rank, r.task_id, r.seconds) for r in top] == [(1, "r_0", 5), (2, "m_0", 2)]


MORE = [
    (hr.job_phase_seconds, hr.JOB_PHASE_SECONDS_SQL),
    (hr.longest_tasks_top10, hr.LONGEST_TASKS_TOP10_SQL),
    (hr.reduce_output_spread, hr.REDUCE_OUTPUT_SPREAD_SQL),
    (hr.reduce_summary, hr.REDUCE_SUMMARY_SQL),
]


@pytest.mark.parametrize("query,sql", MORE, ids=[q.__name__ for q, _ in MORE])
def test_job_reports_match_reference_sql(spark, sf001, query, sql):
    assert_same(query(spark, sf001), duck(sf001), sql)


def test_a_large_job_is_written_as_several_files_in_order(spark):
    path = scratch_dir(spark, "test-report")
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(coalesce)
    spark.conf.set(coalesce, "false")
    try:
        write_per_job(spark.range(5000).selectExpr("if(id < 10, 'small', 'large') job_id", "id time"), path, ["time"])
    finally:
        spark.conf.set(coalesce, before)
    rows = spark.read.parquet(path).selectExpr("job_id", "time", "_metadata.file_name file", "_metadata.row_index row").collect()
    large = sorted((r for r in rows if r.job_id == "large"), key=lambda r: (r.file, r.row))
    assert [r.time for r in large] == list(range(10, 5000)) and len({r.file for r in large}) > 1
    assert sorted(r.time for r in rows if r.job_id == "small") == list(range(10))

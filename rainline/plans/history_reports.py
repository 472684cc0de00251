"""Task-log queries over the ``history_lines`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rainline.operators import history as h
from rainline.operators import hosts, lanes
from rainline.plans.inputs import written
from rainline.session import configure
from rainline.sources.tables import read_table


def lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return read_table(spark, tables_dir, "history_lines").select("job_id", "line_no", "line")


def events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return h.history_events(lines(spark, tables_dir))


def tasks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return h.task_times(events(spark, tables_dir))


def history_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events(spark, tables_dir)


def task_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tasks(spark, tables_dir)


def reduce_output_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return h.reduce_output_bytes(events(spark, tables_dir))


def job_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    return h.job_span(tasks(spark, tables_dir))


def reduce_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return h.reduce_summary(written(h.task_times(events(spark, tables_dir), output=True)))


def phase_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return h.phase_timeline(written(tasks(spark, tables_dir)))


def job_phase_seconds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return h.job_phase_seconds(written(tasks(spark, tables_dir)))


def job_peak_concurrency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return h.job_peak_concurrency(h.phase_timeline(written(tasks(spark, tables_dir))))


def host_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which machines fail more often or run slower than others on the same jobs."""
    return hosts.host_health(events(spark, tables_dir))


def task_lanes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A lane for every task, to draw each job as a chart of task slots."""
    return lanes.task_lanes(written(tasks(spark, tables_dir)))


def reduce_output_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    return h.reduce_output_spread(h.reduce_output_bytes(events(spark, tables_dir)))


def task_attempt_retries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return h.task_attempt_retries(events(spark, tables_dir))


def job_counter_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return h.job_counter_totals(events(spark, tables_dir))


def job_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    ev = events(spark, tables_dir)
    return h.job_durations(ev, h.task_times(ev))


def history_malformed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return h.history_malformed_lines(lines(spark, tables_dir))


def unfinished_tasks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return h.unfinished_tasks(tasks(spark, tables_dir))


def longest_tasks_top10(spark: SparkSession, tables_dir: str) -> DataFrame:
    return h.longest_tasks(tasks(spark, tables_dir), 10)


# Reference SQL (DuckDB dialect) over a ``history_lines`` view. Attribute
# lookups take the last occurrence of a name in a line.

def _attr(name: str) -> str:
    pos = f"list_position(list_reverse(names), '{name}')"
    return f"CASE WHEN {pos} IS NULL THEN NULL ELSE vals[len(names) + 1 - {pos}] END"


def _secs(value: str) -> str:
    return (f"CASE WHEN regexp_matches({value}, '^[+-]?[0-9]+$') "
            f"THEN CAST(floor(CAST({value} AS HUGEINT) / 1000) AS BIGINT) END")


HISTORY_EVENTS_CTE = r"""
WITH ev AS (
  SELECT job_id, line_no, split_part(line, ' ', 1) AS event, substr(line, strpos(line, ' ') + 1) AS rest
  FROM history_lines WHERE strpos(line, ' ') > 0),
kv AS (
  SELECT job_id, line_no, event,
         regexp_extract_all(rest, '([^=]+)="([^"]*)" *', 1) AS names,
         regexp_extract_all(rest, '([^=]+)="([^"]*)" *', 2) AS vals
  FROM ev)
"""

TASK_TIMES_CTE = HISTORY_EVENTS_CTE + f""",
att AS (
  SELECT job_id, line_no, CASE event WHEN 'MapAttempt' THEN 'map' ELSE 'reduce' END AS kind,
         {_attr('TASKID')} AS task_id, {_attr('START_TIME')} AS st, {_attr('FINISH_TIME')} AS ft,
         {_attr('SHUFFLE_FINISHED')} AS sh, {_attr('SORT_FINISHED')} AS so,
         list_contains(names, 'START_TIME') AS is_start, list_contains(names, 'FINISH_TIME') AS has_finish
  FROM kv WHERE event IN ('MapAttempt', 'ReduceAttempt')),
grp AS (
  SELECT job_id, task_id, kind,
         arg_max_null(st, line_no) FILTER (WHERE is_start) AS st,
         arg_max_null(ft, line_no) FILTER (WHERE NOT is_start AND has_finish) AS ft,
         arg_max_null(sh, line_no) FILTER (WHERE NOT is_start AND has_finish) AS sh,
         arg_max_null(so, line_no) FILTER (WHERE NOT is_start AND has_finish) AS so
  FROM att WHERE task_id IS NOT NULL GROUP BY job_id, task_id, kind),
tt AS (
  SELECT job_id, task_id, kind, {_secs('st')} AS start_s,
         CASE WHEN kind = 'reduce' THEN {_secs('sh')} END AS shuffle_s,
         CASE WHEN kind = 'reduce' THEN {_secs('so')} END AS sort_s,
         {_secs('ft')} AS finish_s
  FROM grp)
"""

TASK_TIMES_SQL = TASK_TIMES_CTE + """
SELECT * FROM tt
"""

JOB_SPAN_SQL = TASK_TIMES_CTE + """
SELECT job_id, min(start_s) AS start_s, max(finish_s) AS end_s FROM tt GROUP BY job_id
HAVING min(start_s) IS NOT NULL OR max(finish_s) IS NOT NULL
"""

PHASE_TIMELINE_SQL = TASK_TIMES_CTE + """,
span AS (
  SELECT job_id, min(start_s) AS lo, max(finish_s) AS hi FROM tt GROUP BY job_id
  HAVING min(start_s) IS NOT NULL AND max(finish_s) IS NOT NULL AND max(finish_s) > min(start_s)),
secs AS (SELECT job_id, lo, unnest(range(lo, hi)) AS t FROM span)
SELECT s.job_id, s.t - s.lo AS time,
       count(tt.task_id) FILTER (WHERE tt.kind = 'map' AND tt.start_s <= s.t AND s.t < tt.finish_s) AS maps,
       count(tt.task_id) FILTER (WHERE tt.kind = 'reduce' AND tt.start_s <= s.t AND s.t < tt.shuffle_s) AS shuffle,
       count(tt.task_id) FILTER (WHERE tt.kind = 'reduce' AND tt.shuffle_s <= s.t AND s.t < tt.sort_s) AS merge,
       count(tt.task_id) FILTER (WHERE tt.kind = 'reduce' AND tt.sort_s <= s.t AND s.t < tt.finish_s) AS reduce
FROM secs s LEFT JOIN tt ON tt.job_id = s.job_id
GROUP BY s.job_id, s.t, s.lo
"""

REDUCE_OUTPUT_BYTES_SQL = HISTORY_EVENTS_CTE + f""",
tl AS (
  SELECT job_id, line_no, {_attr('TASKID')} AS task_id, {_attr('COUNTERS')} AS counters
  FROM kv WHERE event = 'Task' AND {_attr('TASK_TYPE')} = 'REDUCE'
    AND list_contains(names, 'COUNTERS') AND list_contains(names, 'TASKID')),
last AS (SELECT job_id, task_id, arg_max(counters, line_no) AS counters FROM tl GROUP BY job_id, task_id),
items AS (
  SELECT job_id, task_id, regexp_extract_all(counters, '([^:]+):([^,]*),?', 1) AS cn,
         regexp_extract_all(counters, '([^:]+):([^,]*),?', 2) AS cv FROM last),
picked AS (
  SELECT job_id, task_id,
         cv[len(cn) + 1 - list_position(list_reverse(cn), 'File Systems.HDFS bytes written')] AS v
  FROM items WHERE list_contains(cn, 'File Systems.HDFS bytes written'))
SELECT job_id, task_id, CAST(v AS BIGINT) AS output_bytes FROM picked
WHERE regexp_matches(v, '^[+-]?[0-9]+$') AND TRY_CAST(v AS BIGINT) IS NOT NULL
"""

REDUCE_SUMMARY_SQL = TASK_TIMES_CTE + ",\n" + REDUCE_OUTPUT_BYTES_SQL.removeprefix(HISTORY_EVENTS_CTE).lstrip(",\n").replace(
    "SELECT job_id, task_id, CAST(v AS BIGINT)", ", ob AS (SELECT job_id, task_id, CAST(v AS BIGINT)") + """)
SELECT ob.job_id, ob.task_id, output_bytes, shuffle_s - s.lo AS shuffle_finish, finish_s - s.lo AS reduce_finish
FROM ob JOIN (SELECT job_id, min(start_s) AS lo FROM tt GROUP BY job_id HAVING lo IS NOT NULL) s USING (job_id)
LEFT JOIN tt ON tt.job_id = ob.job_id AND tt.task_id = ob.task_id AND tt.kind = 'reduce'
"""

UNFINISHED_TASKS_SQL = TASK_TIMES_CTE + """
SELECT job_id, task_id, kind, start_s FROM tt WHERE start_s IS NOT NULL AND finish_s IS NULL
"""

TASK_ATTEMPT_RETRIES_SQL = HISTORY_EVENTS_CTE + f""",
att AS (
  SELECT job_id, {_attr('TASKID')} AS task_id, {_attr('TASK_ATTEMPT_ID')} AS a, {_attr('TASK_STATUS')} AS s
  FROM kv WHERE event IN ('MapAttempt', 'ReduceAttempt') AND list_contains(names, 'TASKID'))
SELECT job_id, task_id, count(DISTINCT a) AS attempts, count(DISTINCT a) FILTER (WHERE s = 'FAILED') AS failed
FROM att GROUP BY job_id, task_id
"""

JOB_PHASE_SECONDS_SQL = TASK_TIMES_CTE + """
SELECT job_id,
  coalesce(sum(finish_s - start_s) FILTER (WHERE kind = 'map' AND finish_s > start_s), 0) AS map_s,
  coalesce(sum(shuffle_s - start_s) FILTER (WHERE kind = 'reduce' AND shuffle_s > start_s), 0) AS shuffle_s,
  coalesce(sum(sort_s - shuffle_s) FILTER (WHERE kind = 'reduce' AND sort_s > shuffle_s), 0) AS merge_s,
  coalesce(sum(finish_s - sort_s) FILTER (WHERE kind = 'reduce' AND finish_s > sort_s), 0) AS reduce_s
FROM tt GROUP BY job_id
"""

LONGEST_TASKS_TOP10_SQL = TASK_TIMES_CTE + """
SELECT * FROM (
  SELECT job_id, row_number() OVER (PARTITION BY job_id ORDER BY finish_s - start_s DESC, kind, task_id) AS rank,
         task_id, kind, finish_s - start_s AS seconds
  FROM tt WHERE start_s IS NOT NULL AND finish_s IS NOT NULL AND finish_s >= start_s)
WHERE rank <= 10
"""

REDUCE_OUTPUT_SPREAD_SQL = REDUCE_OUTPUT_BYTES_SQL.replace(
    "SELECT job_id, task_id, CAST(v AS BIGINT) AS output_bytes FROM picked",
    "SELECT job_id, count(*) AS reduces, min(CAST(v AS BIGINT)) AS min_bytes, max(CAST(v AS BIGINT)) AS max_bytes,"
    " sum(CAST(v AS HUGEINT)) AS total_bytes,"
    " CASE WHEN avg(CAST(v AS BIGINT)) <> 0 THEN max(CAST(v AS BIGINT)) / avg(CAST(v AS BIGINT)) END AS spread"
    " FROM picked") + " GROUP BY job_id"

def _last_pair(name: str) -> str:
    """The last ``NAME="value"`` pair of a line, in DuckDB's SQL."""
    return f"""CASE WHEN line LIKE '% {name}="%' THEN regexp_extract(line, '.* {name}="([^"]*)"', 1) END"""


HOST_HEALTH_SQL = f"""
WITH e AS (
  SELECT job_id, line_no, split_part(line, ' ', 1) AS event, {_last_pair("TASK_ATTEMPT_ID")} AS attempt,
         {_last_pair("HOSTNAME")} AS host, {_last_pair("TASK_STATUS")} AS status,
         {_last_pair("START_TIME")} AS s, {_last_pair("FINISH_TIME")} AS f
  FROM history_lines WHERE line LIKE 'MapAttempt %' OR line LIKE 'ReduceAttempt %'),
t AS (
  SELECT job_id, event, attempt, arg_max(host, line_no) AS host, arg_max(status, line_no) AS status,
         try_cast(arg_max(f, line_no) AS BIGINT) - try_cast(arg_max(s, line_no) AS BIGINT) AS duration
  FROM e WHERE attempt IS NOT NULL GROUP BY ALL),
d AS (
  SELECT job_id, event, host, status, CASE WHEN status = 'SUCCESS' AND duration > 0 THEN duration END AS duration
  FROM t WHERE host IS NOT NULL),
m AS (
  SELECT *, duration / median(duration) OVER (PARTITION BY job_id, event) AS slowness FROM d)
SELECT host, count(*) AS attempts, count(*) FILTER (WHERE status = 'FAILED') AS failed, count(duration) AS timed,
       avg(slowness) AS slowness
FROM m GROUP BY host
"""

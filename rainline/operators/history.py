"""Task-log analytics over job-history lines of many jobs.

Input lines are ``job_id, line_no, line``; every result is keyed by ``job_id``
so one pass covers any number of logs. A line is an event word, a space and
``NAME="value"`` pairs. Times are epoch milliseconds; task times are floored to
whole seconds.

Nothing here walks a job's seconds one task at a time: the per-second phase
counts come from a boundary sweep (+1 where an interval opens, -1 where it
closes, then a running sum), so the work grows with the number of tasks plus
the length of the job, not with their product.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rainline.functions.text import INTEGER_RE, col
from rainline.operators.running import running_sums

#: ``NAME="value"`` pairs, each followed by any blanks.
PAIR_RE = r'([^=]+)="([^"]*)" *'
#: ``name:value`` items of a counter list, each followed by an optional comma.
COUNTER_RE = r"([^:]+):([^,]*),?"
#: The counter holding the bytes a reduce task wrote.
BYTES_WRITTEN = "File Systems.HDFS bytes written"

ATTEMPT_KINDS = {"MapAttempt": "map", "ReduceAttempt": "reduce"}
TIME_ATTRS = ["START_TIME", "FINISH_TIME", "SHUFFLE_FINISHED", "SORT_FINISHED"]


def attr(name: str) -> Column:
    return F.try_element_at(F.col("attrs"), F.lit(name))


def has(name: str) -> Column:
    return F.map_contains_key(F.col("attrs"), F.lit(name))


def whole_number(c: str | Column) -> Column:
    """BIGINT from text that is exactly a whole number, else NULL."""
    s = col(c)
    return F.when(s.rlike(INTEGER_RE), s.try_cast("bigint"))


def ms_to_s(c: str | Column) -> Column:
    """Epoch milliseconds (text) to whole seconds, rounded down; NULL when the
    text is not a whole number."""
    ms = whole_number(c)
    return F.floor(ms.cast("decimal(20,0)") / F.lit(1000)).cast("bigint")


def with_attrs(lines: DataFrame, text: Column) -> DataFrame:
    """Add ``attrs``, the ``MAP<STRING,STRING>`` of the pairs in ``text``; a later repeat of a name wins.

    Names and values are columns before the map is built from them, so that
    each line is searched once and not again for every pair.
    """
    names, values = (F.reverse(F.regexp_extract_all(text, F.lit(PAIR_RE), i)) for i in (1, 2))
    found = lines.select("*", F.explode(F.array(F.struct(names.alias("k"), values.alias("v")))).alias("_pairs"))
    entries = F.arrays_zip(F.col("_pairs.k").alias("k"), F.col("_pairs.v").alias("v"))
    last_of_each = F.filter(entries, lambda e, i: F.array_position(F.col("_pairs.k"), e["k"]) == i + 1)
    return found.withColumn("attrs", F.map_from_entries(last_of_each)).drop("_pairs")


def history_events(lines: DataFrame) -> DataFrame:
    """``job_id, line_no, event, attrs`` for every line holding a space."""
    parts = F.split(F.col("line"), " ", 2)
    return (with_attrs(lines.filter((F.instr("line", " ") > 0) & F.col("job_id").isNotNull()), F.get(parts, 1))
            .select("job_id", "line_no", F.get(parts, 0).alias("event"), "attrs"))


def task_times(events: DataFrame, output: bool = False) -> DataFrame:
    """Per job, task and kind: start, shuffle, sort and finish seconds.

    A line with ``START_TIME`` is a start line (even with ``FINISH_TIME``); a
    line with only ``FINISH_TIME`` is a finish line. The start comes from the
    last start line and the other times from the last finish line; missing or
    non-numeric values are NULL. One aggregation, combined map-side.

    With ``output`` the same pass adds the ``output_bytes`` of
    :func:`reduce_output_bytes`. Reduces that only a ``Task`` line tells of are
    then listed too, without times.
    """
    attempt = F.col("event").isin(*ATTEMPT_KINDS)
    kind = F.when(F.col("event") == "MapAttempt", F.lit("map")).otherwise(F.lit("reduce"))
    lines = events.filter(attempt | _tells_output() if output else attempt)
    attempts = lines.select("job_id", "line_no", attr("TASKID").alias("task_id"), kind.alias("kind"),
                            (attempt & has("START_TIME")).alias("_is_start"),
                            (attempt & ~has("START_TIME") & has("FINISH_TIME")).alias("_is_finish"),
                            attr("START_TIME").alias("_start"),
                            F.struct(attr("FINISH_TIME").alias("f"), attr("SHUFFLE_FINISHED").alias("sh"),
                                     attr("SORT_FINISHED").alias("so")).alias("_end"),
                            *([F.when(~attempt, attr("COUNTERS")).alias("_counters")] if output else []))
    # Lines without TASKID form the NULL task group, dropped after the
    # aggregation by a count rather than a key predicate, so the filter is not
    # pushed below the attribute parsing and evaluated twice.
    last_counters = F.max_by("_counters", F.when(F.col("_counters").isNotNull(), F.col("line_no")))
    grouped = attempts.groupBy("job_id", "task_id", "kind").agg(
        F.count("task_id").alias("_lines"),
        F.max_by("_start", F.when(F.col("_is_start"), F.col("line_no"))).alias("_start"),
        F.max_by("_end", F.when(F.col("_is_finish"), F.col("line_no"))).alias("_end"),
        *([last_counters.alias("_counters")] if output else []))
    reduce_only = F.col("kind") == "reduce"
    return grouped.filter(F.col("_lines") > 0).select(
        "job_id", "task_id", "kind", ms_to_s("_start").alias("start_s"),
        F.when(reduce_only, ms_to_s("_end.sh")).alias("shuffle_s"),
        F.when(reduce_only, ms_to_s("_end.so")).alias("sort_s"),
        ms_to_s("_end.f").alias("finish_s"),
        *([bytes_written("_counters").alias("output_bytes")] if output else []))


def counters(text: Column) -> Column:
    """``ARRAY<STRUCT<pos, name, value>>`` of a counter list, in list order."""
    names = F.regexp_extract_all(text, F.lit(COUNTER_RE), 1)
    values = F.regexp_extract_all(text, F.lit(COUNTER_RE), 2)
    return F.arrays_zip(names.alias("name"), values.alias("value"))


def last_task_lines(events: DataFrame, required: list[str]) -> DataFrame:
    """Per job and ``TASKID``, the last ``Task`` line (by line_no) having
    every attribute in ``required``."""
    cond = F.col("event") == "Task"
    for name in ["TASKID", *required]:
        cond = cond & has(name)
    tasks = events.filter(cond).select("job_id", "line_no", attr("TASKID").alias("task_id"), "attrs")
    last = tasks.groupBy("job_id", "task_id").agg(F.max_by("attrs", "line_no").alias("attrs"))
    return last


def bytes_written(text: str) -> Column:
    """The last bytes-written counter of a list, NULL if there is none or it is no whole number."""
    written = F.filter(counters(F.col(text)), lambda c: c["name"] == BYTES_WRITTEN)
    return whole_number(F.try_element_at(written, F.lit(-1))["value"])


def _tells_output() -> Column:
    """Whether a line has the counters of a reduce."""
    return (F.col("event") == "Task") & (attr("TASK_TYPE") == "REDUCE") & has("COUNTERS")


def reduce_output_bytes(events: DataFrame) -> DataFrame:
    """Bytes each reduce task wrote: from the task's last ``Task`` line with
    ``TASK_TYPE="REDUCE"`` and ``COUNTERS``, the last bytes-written counter."""
    last = last_task_lines(events.filter(_tells_output()), ["COUNTERS"])
    return (last.select("job_id", "task_id", attr("COUNTERS").alias("_counters"))
            .select("job_id", "task_id", bytes_written("_counters").alias("output_bytes"))
            .filter(F.col("output_bytes").isNotNull()))


def job_span(tasks: DataFrame) -> DataFrame:
    """First start second and last finish second of each job."""
    return (tasks.groupBy("job_id").agg(F.min("start_s").alias("start_s"), F.max("finish_s").alias("end_s"))
            .filter(F.col("start_s").isNotNull() | F.col("end_s").isNotNull()))


def reduce_summary(tasks: DataFrame) -> DataFrame:
    """Each reduce's output bytes and its shuffle and finish seconds relative to
    its job's start, in ascending task id order (as text).

    ``tasks`` are :func:`task_times` with ``output``; they are read twice, so
    callers write them first."""
    span = job_span(tasks).filter(F.col("start_s").isNotNull()).select("job_id", F.col("start_s").alias("_job_start"))
    out = (tasks.filter((F.col("kind") == "reduce") & F.col("output_bytes").isNotNull()).join(span, "job_id")
           .select("job_id", "task_id", "output_bytes",
                   (F.col("shuffle_s") - F.col("_job_start")).alias("shuffle_finish"),
                   (F.col("finish_s") - F.col("_job_start")).alias("reduce_finish")))
    return out.orderBy("job_id", "task_id")


PHASES = [("maps", "map", "start_s", "finish_s"), ("shuffle", "reduce", "start_s", "shuffle_s"),
          ("merge", "reduce", "shuffle_s", "sort_s"), ("reduce", "reduce", "sort_s", "finish_s")]


def phase_intervals(tasks: DataFrame) -> DataFrame:
    """``job_id, task_id, phase, begin_s, end_s`` for every non-empty phase
    interval ``[begin, end)`` whose bounds are both known (one pass over tasks)."""
    structs = [F.when(F.col("kind") == kind, F.struct(F.lit(phase).alias("phase"), F.col(begin).alias("begin_s"),
                                                      F.col(end).alias("end_s")))
               for phase, kind, begin, end in PHASES]
    iv = tasks.select("job_id", "task_id", F.explode(F.array(*structs)).alias("_iv"))
    return (iv.select("job_id", "task_id", "_iv.*")
            .filter(F.col("begin_s").isNotNull() & F.col("end_s").isNotNull()
                    & (F.col("end_s") > F.col("begin_s"))))


def phase_timeline(tasks: DataFrame) -> DataFrame:
    """Tasks running in each phase for every second of each job's span.

    Every interval contributes +1 at its (clamped) start and -1 at its
    (clamped) end; seconds of the span without a boundary come from a spine of
    the span's seconds; a running sum per job gives the counts, zeros included.
    Marks are combined by job and second in each task first, and the seconds are
    added up hour by hour, so neither many tasks nor a long job fill one task.
    """
    span = (job_span(tasks).filter(F.col("start_s").isNotNull() & F.col("end_s").isNotNull()
                                   & (F.col("end_s") > F.col("start_s")))
            .select("job_id", F.col("start_s").alias("_lo"), F.col("end_s").alias("_hi")))
    iv = phase_intervals(tasks).join(span, "job_id")
    lo, hi = F.col("_lo"), F.col("_hi")
    names = [p[0] for p in PHASES]

    def at(c: str) -> Column:
        return F.least(F.greatest(F.col(c), lo), hi) - lo

    def step(time: Column, sign: int) -> Column:
        return F.struct(time.alias("time"),
                        *[F.when(F.col("phase") == n, F.lit(sign)).otherwise(F.lit(0)).alias(n) for n in names])

    deltas = iv.select("job_id", (hi - lo).alias("_len"),
                       F.inline(F.array(step(at("begin_s"), 1), step(at("end_s"), -1))))
    marks = deltas.filter(F.col("time") < F.col("_len")).drop("_len")
    zero = [F.lit(0).alias(n) for n in names]
    # Hours first: no row holds an array of all seconds of a long job.
    hour, last = F.col("_hour"), hi - lo - 1
    hours = span.select("*", F.explode(F.sequence(F.lit(0).cast("bigint"), last, F.lit(3600).cast("bigint"))).alias("_hour"))
    spine = hours.select("job_id", F.explode(F.sequence(hour, F.least(hour + 3599, last))).alias("time"), *zero)
    per_second = marks.unionByName(spine).groupBy("job_id", "time").agg(*[F.sum(n).alias(n) for n in names])
    return (running_sums(per_second, ["job_id"], "time", names, block=3600)
            .select("job_id", "time", *[F.col(n).cast("bigint").alias(n) for n in names]))


def job_phase_seconds(tasks: DataFrame) -> DataFrame:
    """Task-seconds each job spent in each phase."""
    iv = phase_intervals(tasks).withColumn("_len", F.col("end_s") - F.col("begin_s"))
    sums = iv.groupBy("job_id").agg(*[F.sum(F.when(F.col("phase") == n, F.col("_len"))).alias(n)
                                      for n, *_ in PHASES])
    jobs = tasks.select("job_id").distinct()
    out = jobs.join(sums, "job_id", "left")
    return out.select("job_id", *[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(a)
                                  for n, a in zip([p[0] for p in PHASES], ["map_s", "shuffle_s", "merge_s", "reduce_s"])])


def job_peak_concurrency(timeline: DataFrame) -> DataFrame:
    """Peak running maps and reduces per job and the first second each occurs."""
    reduces = F.col("shuffle") + F.col("merge") + F.col("reduce")
    agg = timeline.groupBy("job_id").agg(
        F.max(F.struct(F.col("maps"), (-F.col("time")).alias("t"))).alias("_m"),
        F.max(F.struct(reduces.alias("r"), (-F.col("time")).alias("t"))).alias("_r"))
    return agg.select("job_id", F.col("_m.maps").alias("peak_maps"), (-F.col("_m.t")).alias("peak_maps_time"),
                      F.col("_r.r").alias("peak_reduces"), (-F.col("_r.t")).alias("peak_reduces_time"))


def reduce_output_spread(output_bytes: DataFrame) -> DataFrame:
    """How evenly each job's output bytes spread over its reduce tasks."""
    agg = output_bytes.groupBy("job_id").agg(
        F.count(F.lit(1)).alias("reduces"), F.min("output_bytes").alias("min_bytes"),
        F.max("output_bytes").alias("max_bytes"),
        F.sum(F.col("output_bytes").cast("decimal(38,0)")).alias("total_bytes"))
    mean = F.col("total_bytes").cast("double") / F.col("reduces")
    return agg.withColumn("spread", F.when(mean != 0, F.col("max_bytes") / mean))


def task_attempt_retries(events: DataFrame) -> DataFrame:
    """Attempts and failed attempts per task."""
    attempts = events.filter(F.col("event").isin(*ATTEMPT_KINDS) & has("TASKID")).select(
        "job_id", attr("TASKID").alias("task_id"), attr("TASK_ATTEMPT_ID").alias("_a"),
        attr("TASK_STATUS").alias("_s"))
    return attempts.groupBy("job_id", "task_id").agg(
        F.count_distinct("_a").alias("attempts"),
        F.count_distinct(F.when(F.col("_s") == "FAILED", F.col("_a"))).alias("failed"))


def job_counter_totals(events: DataFrame) -> DataFrame:
    """Every counter summed over each job's tasks, by task type."""
    last = last_task_lines(events, ["TASK_TYPE", "COUNTERS"])
    items = last.select("job_id", "task_id", F.try_element_at("attrs", F.lit("TASK_TYPE")).alias("task_type"),
                        F.posexplode(counters(F.try_element_at("attrs", F.lit("COUNTERS")))).alias("pos", "c"))
    per_task = items.groupBy("job_id", "task_id", "task_type", F.col("c.name").alias("counter")).agg(
        F.max_by("c.value", "pos").alias("_v"))
    value = F.when(F.col("_v").rlike(INTEGER_RE), F.col("_v").try_cast("decimal(38,0)"))
    return per_task.groupBy("job_id", "task_type", "counter").agg(
        F.sum(value).alias("total"), F.count(value).alias("tasks"))


def job_durations(events: DataFrame, tasks: DataFrame) -> DataFrame:
    """Submit and finish time, status, seconds and task counts per job."""
    jobs = events.filter(F.col("event") == "Job")

    def last_with(name: str) -> Column:
        return F.max_by(attr(name), F.when(has(name), F.col("line_no")))

    agg = jobs.groupBy("job_id").agg(last_with("SUBMIT_TIME").alias("_sub"), last_with("FINISH_TIME").alias("_fin"),
                                     last_with("JOB_STATUS").alias("status"))
    counts = tasks.groupBy("job_id").agg(
        F.count_distinct(F.when(F.col("kind") == "map", F.col("task_id"))).alias("maps"),
        F.count_distinct(F.when(F.col("kind") == "reduce", F.col("task_id"))).alias("reduces"))
    out = agg.join(counts, "job_id", "left")
    sub, fin = whole_number("_sub"), whole_number("_fin")
    return out.select("job_id", sub.alias("submit_ms"), fin.alias("finish_ms"), "status",
                      ((fin - sub) / 1000.0).alias("seconds"),
                      F.coalesce("maps", F.lit(0)).alias("maps"), F.coalesce("reduces", F.lit(0)).alias("reduces"))


def history_malformed_lines(lines: DataFrame) -> DataFrame:
    """Lines the history jobs cannot use: ``no_space``, ``bad_time`` (an attempt
    time that is not a whole number) or ``no_task`` (an attempt without TASKID)."""
    parts = F.split(F.col("line"), " ", 2)
    events = (with_attrs(lines, F.when(F.instr("line", " ") > 0, F.get(parts, 1)))
              .select("job_id", "line_no", "line", F.get(parts, 0).alias("event"), "attrs"))
    is_attempt = F.col("event").isin(*ATTEMPT_KINDS)
    bad_time = F.lit(False)
    for name in TIME_ATTRS:
        bad_time = bad_time | (has(name) & ~F.coalesce(attr(name).rlike(INTEGER_RE), F.lit(False)))
    reason = (F.when(F.instr("line", " ") == 0, F.lit("no_space"))
              .when(is_attempt & bad_time, F.lit("bad_time"))
              .when(is_attempt & ~has("TASKID"), F.lit("no_task")))
    return (events.select("job_id", "line_no", "line", reason.alias("reason"))
            .filter(F.col("reason").isNotNull()))


def unfinished_tasks(tasks: DataFrame) -> DataFrame:
    return (tasks.filter(F.col("start_s").isNotNull() & F.col("finish_s").isNull())
            .select("job_id", "task_id", "kind", "start_s"))


def longest_tasks(tasks: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` longest-running tasks of each job (ties by kind, then task id).

    A ``row_number`` filter, which Spark plans as a window group limit: each
    task keeps only its own top ``k`` per job before the shuffle, so a job with
    many tasks never sends them all to one task.
    """
    done = (tasks.filter(F.col("start_s").isNotNull() & F.col("finish_s").isNotNull()
                         & (F.col("finish_s") >= F.col("start_s")))
            .select("job_id", "task_id", "kind", (F.col("finish_s") - F.col("start_s")).alias("seconds")))
    w = Window.partitionBy("job_id").orderBy(F.col("seconds").desc(), F.col("kind"), F.col("task_id"))
    return (done.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("job_id", "rank", "task_id", "kind", "seconds"))

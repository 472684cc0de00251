"""Health of the machines that ran a log's tasks, and exact medians of groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainline.operators.history import ATTEMPT_KINDS, attr, has, whole_number
from rainline.operators.ordering import number_rows


def group_medians(rows: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """The exact median of ``value`` in every group of ``keys``, as ``median``; keys and values are never NULL.

    All rows are sorted together and numbered, so a group may span many tasks;
    only the rows at its one or two middle numbers are looked up.
    """
    keys = list(keys)
    numbered = number_rows(rows.select(*keys, value), [F.col(c) for c in (*keys, value)])
    first, n = F.min("position"), F.count("*")
    middle = numbered.groupBy(*keys).agg(F.array_distinct(F.array(
        first + F.floor((n - 1) / 2), first + F.floor(n / 2))).alias("middle"))
    return (numbered.join(middle.select(F.explode("middle").alias("position")), "position")
            .groupBy(*keys).agg(F.avg(value).alias("median")))


def task_attempts(events: DataFrame) -> DataFrame:
    """One row per attempt that named its host: ``job_id, event, host, status, seconds`` between start and finish.

    Each attribute comes from the attempt's last line that has it. ``duration``
    (milliseconds) is NULL unless the attempt succeeded and finished after it
    started.
    """
    last = lambda name: F.max_by(attr(name), F.when(has(name), F.col("line_no")))
    attempts = (events.where(F.col("event").isin(*ATTEMPT_KINDS)).withColumn("attempt", attr("TASK_ATTEMPT_ID"))
                .groupBy("job_id", "event", "attempt").agg(
                    last("HOSTNAME").alias("host"), last("TASK_STATUS").alias("status"),
                    last("START_TIME").alias("start"), last("FINISH_TIME").alias("finish")))
    duration = whole_number("finish") - whole_number("start")
    return attempts.where(F.col("attempt").isNotNull() & F.col("host").isNotNull()).select(
        "job_id", "event", "host", "status", F.when((F.col("status") == "SUCCESS") & (duration > 0), duration).alias("duration"))


def host_health(events: DataFrame) -> DataFrame:
    """Attempts, failures and slowness of every host.

    An attempt's slowness is its duration as a multiple of the median of its
    job's attempts of the same kind; a host's is the mean over its successful
    attempts. Attempts are summed by host and job before they meet the medians.
    """
    attempts = task_attempts(events)
    timed = attempts.where("duration is not null")
    by_job = attempts.groupBy("host", "job_id", "event").agg(
        F.count("*").alias("attempts"), F.count_if(F.col("status") == "FAILED").alias("failed"),
        F.count("duration").alias("timed"), F.sum("duration").alias("duration"))
    found = by_job.join(group_medians(timed, ["job_id", "event"], "duration"), ["job_id", "event"], "left")
    return found.groupBy("host").agg(
        F.sum("attempts").alias("attempts"), F.sum("failed").alias("failed"), F.sum("timed").alias("timed"),
        (F.sum(F.col("duration") / F.col("median")) / F.nullif(F.sum("timed"), F.lit(0))).alias("slowness"))

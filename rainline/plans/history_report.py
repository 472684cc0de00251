"""The job-history report: per job, a reduce report and a per-second phase
timeline, written as ordered files per job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rainline.operators import history as h
from rainline.plans.history_reports import lines
from rainline.plans.inputs import written
from rainline.session import scratch_dir


def write_per_job(df: DataFrame, path: str, order: list[str]) -> None:
    """One folder per job, whose files in order of their names hold its rows in ``order``; a large job gets several."""
    (df.repartitionByRange("job_id", *order).sortWithinPartitions("job_id", *order)
     .write.mode("errorifexists").partitionBy("job_id").parquet(path))


def history_report(spark: SparkSession, history_lines: DataFrame, out: str) -> DataFrame:
    """Write ``<out>/reduce_report`` and ``<out>/timeline``; return the timeline.

    Lines without a space are skipped and incomplete tasks leave gaps."""
    tasks = written(h.task_times(h.history_events(history_lines), output=True))
    write_per_job(h.reduce_summary(tasks), f"{out}/reduce_report", ["task_id"])
    timeline = h.phase_timeline(tasks)
    write_per_job(timeline, f"{out}/timeline", ["time"])
    # The schema is named because a log without tasks leaves no file to learn it from.
    return spark.read.schema(timeline.schema).parquet(f"{out}/timeline").select("job_id", "time", "maps", "shuffle", "merge", "reduce")


def job_history_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history_report(spark, lines(spark, tables_dir), scratch_dir(spark, "history-report"))

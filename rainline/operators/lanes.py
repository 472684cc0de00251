"""Lanes for the tasks of a job, as in a chart of task slots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainline.operators.ordering import number_rows
from rainline.operators.running import running_sums

#: Seconds whose running tasks are added up together.
BLOCK_SECONDS = 3600


def task_lanes(tasks: DataFrame) -> DataFrame:
    """Give every task a ``lane`` in which it runs alone, for each job and kind with as few lanes as possible.

    Lanes wait in a line: first all of them, then each again when its task
    finishes. The k-th task to start takes the k-th lane of that line, which is
    free by then because no more tasks than lanes ever run at once. So a task
    continues the lane of one earlier task, and the lane's number is found by
    following these steps back, twice as far in every round. No task has to go
    through a job's tasks one after another. Tasks without both times, or that
    end in the second they started, get no lane.
    """
    group = ["job_id", "kind"]
    ran = tasks.where("start_s < finish_s").select(*group, "task_id", "start_s", "finish_s")
    steps = ran.select(*group, F.inline(F.array(
        F.struct(F.col("start_s").alias("second"), F.lit(1).alias("running")),
        F.struct(F.col("finish_s").alias("second"), F.lit(-1).alias("running")))))
    changes = steps.groupBy(*group, "second").agg(F.sum("running").alias("running"))
    lanes = (running_sums(changes, group, "second", ["running"], BLOCK_SECONDS)
             .groupBy(*group).agg(F.max("running").alias("lanes")))

    def ranked(by: str, name: str) -> DataFrame:
        """The tasks' places in their job by start or finish, from 1."""
        numbered = number_rows(ran, [F.col(c) for c in (*group, by, "task_id")])
        first = numbered.groupBy(*group).agg(F.min("position").alias("first"))
        return numbered.join(first, group).withColumn(name, F.col("position") - F.col("first") + 1).drop("position", "first")

    started = ranked("start_s", "started").join(lanes, group)
    finished = ranked("finish_s", "finished").select(*group, "task_id", "finished")
    # ``back`` is the start number of the task whose lane is continued; the first in each lane know their number.
    before = started.select(*group, "task_id", F.col("started").alias("back")).join(finished, [*group, "task_id"]).drop("task_id")
    chain = (started.withColumn("finished", F.col("started") - F.col("lanes"))
             .join(before, [*group, "finished"], "left")
             .select(*ran.columns, "started", F.coalesce("back", "started").alias("back"), F.col("back").isNull().alias("known"))
             .checkpoint())
    while not chain.where("not known").isEmpty():
        further = chain.select(*group, F.col("started").alias("back"), F.col("back").alias("next"), F.col("known").alias("ends"))
        chain = (chain.join(further, [*group, "back"])
                 .select(*ran.columns, "started", F.col("next").alias("back"), (F.col("known") | F.col("ends")).alias("known"))
                 .checkpoint())
    return chain.select("job_id", "task_id", "kind", "start_s", "finish_s", F.col("back").alias("lane"))

"""Runs of rows in time, split where nothing happened for long."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def time_cell(at: Column, pause: int) -> Column:
    """The start of the stretch of ``pause`` units that holds ``at``; rows in one stretch are never a pause apart."""
    return at - F.pmod(at, F.lit(pause))


def number_runs(cells: DataFrame, keys: Sequence[str], pause: int) -> DataFrame:
    """Give every ``cell`` of the ``keys`` its ``run``: the first time of the run that it belongs to.

    ``cells`` has one row for each of the keys and :func:`time_cell`, with the
    ``first`` and ``last`` time in it. A run ends where the next time lies more
    than ``pause`` later. Since rows are summed up by cell before, a key with
    very many rows has no more than one row a pause to be put in order.
    """
    order = Window.partitionBy(*keys).orderBy("cell")
    begins = F.coalesce(F.col("first") - F.lag("last").over(order) > pause, F.lit(True))
    return (cells.withColumn("_begin", F.when(begins, F.col("first")))
            .select(*keys, "cell", F.last("_begin", ignorenulls=True).over(
                order.rowsBetween(Window.unboundedPreceding, 0)).alias("run")))

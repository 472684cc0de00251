"""Running sums that no single task has to add up alone."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_sums(rows: DataFrame, keys: Sequence[str], at: str, values: Sequence[str], block: int) -> DataFrame:
    """Replace ``values`` by their sums over all rows of the same ``keys`` up to and including ``at``.

    ``keys`` are never NULL, and ``at`` is a whole number, at most one row each
    for every key. Rows are summed in blocks of ``block`` consecutive numbers;
    what lies before a block comes from one total for each earlier block.
    """
    keys = list(keys)
    blocked = rows.withColumn("_block", F.floor(F.col(at) / block))
    earlier = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    before = (blocked.groupBy(*keys, "_block").agg(*[F.sum(v).alias(v) for v in values])
              .select(*keys, "_block", *[F.coalesce(F.sum(v).over(earlier), F.lit(0)).alias(f"_before_{v}") for v in values]))
    within = Window.partitionBy(*keys, "_block").orderBy(at).rowsBetween(Window.unboundedPreceding, 0)
    sums = {v: F.col(f"_before_{v}") + F.sum(v).over(within) for v in values}
    return blocked.join(before, [*keys, "_block"]).withColumns(sums).select(*rows.columns)

"""Keep-one-row-per-key operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def last_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str],
                 values: Sequence[str], count_as: str | None = None) -> DataFrame:
    """One row per ``keys``: the ``values`` of the row with the greatest
    ``order_by`` (compared left to right). Later rows overwrite earlier ones;
    nothing is summed or averaged. With ``count_as`` the number of rows per key
    is added.

    Runs as one aggregation with map-side partial aggregation, so a key that
    holds many rows is collapsed inside each task before the shuffle.
    """
    order = F.struct(*[F.col(c) for c in order_by])
    aggs = [F.max_by(F.struct(*[F.col(c) for c in values]), order).alias("_last")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = df.groupBy(*keys).agg(*aggs)
    return out.select(*keys, *[F.col(f"_last.{c}").alias(c) for c in values],
                      *([count_as] if count_as else []))


def dedupe_positions(df: DataFrame, position: Sequence[str] = ("source_file", "line_no")) -> DataFrame:
    """One row per input position. Rows that share a position are copies of one
    line (a file loaded twice), so any copy serves; copies are dropped inside
    each task before the shuffle."""
    return df.dropDuplicates(list(position))

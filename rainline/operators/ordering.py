"""Global ordering and numbering without a single-task window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainline.functions.time import floor_minute_ntz, minute_ms, minute_text
from rainline.session import checkpoint_root

_PART_SHIFT = 33  # monotonically_increasing_id keeps the partition index above bit 33


def number_rows(df: DataFrame, order_by: Sequence[Column], position_col: str = "position") -> DataFrame:
    """Sort ``df`` globally and number its rows from 1 in that order.

    The sort is Spark's range-partitioned sort; a per-row id is the last sort
    key, so even many identical rows are spread over partitions. The sorted
    rows are checkpointed into ``spark.checkpoint.dir`` (sorted once, lineage
    cut), each partition's row count is gathered (one small row per partition),
    and a row's position is the rows in earlier partitions plus its index in
    its own. No step gathers the data into one task.
    """
    checkpoint_root(df.sparkSession)
    ordered = (df.orderBy(*order_by, F.monotonically_increasing_id())
               .withColumn("_pid", F.spark_partition_id())
               .withColumn("_idx", F.monotonically_increasing_id()
                           - F.shiftleft(F.spark_partition_id().cast("bigint"), _PART_SHIFT)))
    ordered = ordered.checkpoint(eager=True)
    counts = ordered.groupBy("_pid").agg((F.max("_idx") + 1).alias("_n"))
    spark = df.sparkSession
    rows = sorted((r["_pid"], r["_n"]) for r in counts.collect())
    offsets, total = [], 0
    for pid, n in rows:
        offsets.append((pid, total))
        total += n
    offset_df = spark.createDataFrame(offsets or [(0, 0)], "_pid int, _offset bigint")
    numbered = ordered.join(F.broadcast(offset_df), "_pid")
    return numbered.select((F.col("_offset") + F.col("_idx") + 1).alias(position_col),
                           *[c for c in df.columns])


def minute_order(key: str = "epoch", pickup_col: str = "pickup_datetime") -> list[Column]:
    """Sort keys of the minute order: ascending UTC pickup minute (``epoch``) or
    ascending compact text key compared as text (``text``), NULL pickups last,
    then input position."""
    if key == "epoch":
        first = minute_ms(pickup_col).asc_nulls_last()
    elif key == "text":
        first = minute_text(floor_minute_ntz(pickup_col)).asc_nulls_last()
    else:
        raise ValueError("key must be 'epoch' or 'text'")
    return [first, F.col("source_file").asc_nulls_last(), F.col("line_no").asc_nulls_last()]


def order_by_minute(enriched: DataFrame, key: str = "epoch", columns: Sequence[str] | None = None) -> DataFrame:
    """Number enriched trips in minute order (see :func:`minute_order`)."""
    columns = list(columns or enriched.columns)
    return number_rows(enriched.select(*columns), minute_order(key))

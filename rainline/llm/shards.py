"""Contiguous shards of near equal byte size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rainline.session import scratch_dir

_PART_SHIFT = 33  # monotonically_increasing_id keeps the partition index above bit 33


def text_bytes(text: Column) -> Column:
    """UTF-8 bytes of a text; 0 for NULL."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint")


def shard_by_bytes(docs: DataFrame, shards: int, size: Column, order_by: str = "doc_id") -> DataFrame:
    """Cut the rows, in ``order_by`` order, into ``shards`` runs of near equal total ``size``.

    Adds ``size``, ``shard`` (from 0) and ``slot`` (place in the shard, gapless
    from 0); input columns of these names are replaced. A row belongs to the
    shard whose equal share of all bytes holds the row's middle byte, so a
    shard's size is off by less than one row at either end. A row larger than
    a share leaves neighbouring shards small or empty. NULL keys come first,
    ties are ordered by their columns' hash, and repeated rows may be split
    between shards. No rows give no rows.

    The rows are sorted once and written below ``spark.checkpoint.dir``. The
    prefix sums then need one total for each partition, and row-wise sums only
    in the partitions that hold a cut; no row moves a second time.
    """
    path = scratch_dir(docs.sparkSession, "byte-shards")
    tie = F.xxhash64(*[F.col(f"doc.{c}").cast("string") if t.startswith(("map", "variant")) else F.col(f"doc.{c}")
                       for c, t in docs.dtypes])
    (docs.select(F.struct("*").alias("doc"), size.cast("bigint").alias("size"))
     .orderBy(F.col(f"doc.{order_by}").asc_nulls_first(), tie, F.monotonically_increasing_id())
     .withColumn("row", F.monotonically_increasing_id())
     .write.parquet(path))
    rows = docs.sparkSession.read.parquet(path).withColumns({
        "part": F.shiftright("row", _PART_SHIFT), "idx": F.col("row").bitwiseAND((1 << _PART_SHIFT) - 1)})

    # One row for each partition: what lies before it, and the shards of its first and last row.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    parts = (rows.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("n"))
             .withColumns({"bytes_before": F.coalesce(F.sum("bytes").over(before), F.lit(0)),
                           "rows_before": F.coalesce(F.sum("n").over(before), F.lit(0)),
                           "total": F.sum("bytes").over(every)})
             .withColumns({"first_shard": _shard(F.col("bytes_before"), F.lit(0), shards),
                           "last_shard": _shard(F.col("bytes_before") + F.col("bytes"), F.lit(0), shards)}))
    parts = parts.checkpoint()

    within = Window.partitionBy("part").orderBy("idx").rowsBetween(Window.unboundedPreceding, -1)
    cut = (rows.select("part", "idx", "size")
           .join(F.broadcast(parts.where("first_shard < last_shard")), "part")
           .withColumn("start", F.col("bytes_before") + F.coalesce(F.sum("size").over(within), F.lit(0)))
           .select("part", "idx", "rows_before", _shard(F.col("start"), F.col("size"), shards).alias("shard")))
    whole = (parts.where("first_shard = last_shard")
             .select("part", F.lit(0).cast("bigint").alias("idx"), "rows_before", F.col("first_shard").alias("shard")))
    # For each partition the runs it holds: shard, first index, and the shard's first row among all rows.
    runs = (cut.unionByName(whole).groupBy("part", "shard").agg(F.min("idx").alias("idx"), F.first("rows_before").alias("rows_before"))
            .withColumn("first_row", F.min(F.col("rows_before") + F.col("idx")).over(Window.partitionBy("shard")))
            .groupBy("part", "rows_before")
            .agg(F.sort_array(F.collect_list(F.struct("idx", "shard", "first_row"))).alias("runs")))
    placed = rows.join(F.broadcast(runs), "part").withColumn(
        "run", F.element_at(F.filter("runs", lambda r: r["idx"] <= F.col("idx")), -1))
    kept = [F.col(f"doc.{c}") for c in docs.columns if c not in ("size", "shard", "slot")]
    return placed.select(*kept, "size", F.col("run.shard").cast("int").alias("shard"),
                         (F.col("rows_before") + F.col("idx") - F.col("run.first_row")).alias("slot"))


def _shard(start: Column, size: Column, shards: int) -> Column:
    """The shard of the middle byte of a row, from exact whole-number arithmetic."""
    middle = (2 * start + size).cast("decimal(38,0)") * shards
    return F.least(F.floor(middle / (2 * F.greatest(F.col("total"), F.lit(1)))), F.lit(shards - 1)).cast("bigint")

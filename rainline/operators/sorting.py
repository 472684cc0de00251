"""Total-order sort of 100-byte records and its verification.

Records are ``key BINARY`` (10 bytes) and ``value BINARY`` (90 bytes). Keys
compare as unsigned bytes, left to right, which is Spark's binary ordering.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rainline.functions.checksum import crc_sum

_PART_SHIFT = 33
#: Rows per ordering check bucket; bounds the rows any one window task sorts.
CHECK_BUCKET_ROWS = 1 << 20


def generate_records(spark: SparkSession, rows: int, partitions: int, seed: int = 0) -> DataFrame:
    """``rows`` records whose bytes depend only on ``row_id`` and ``seed``.

    ``spark.range`` hands each task a contiguous row range. The key is the first
    10 bytes of an MD5 digest (spread over all byte values); the value is the
    row id as 32 hex digits, two blanks, 54 filler characters and CR LF.
    """
    ids = spark.range(0, rows, 1, partitions).withColumnRenamed("id", "row_id")
    tag = F.concat_ws(":", F.lit(str(seed)), F.col("row_id").cast("string"))
    key = F.unhex(F.substring(F.md5(tag), 1, 20))
    filler = F.substring(F.repeat(F.upper(F.substring(F.md5(F.concat(F.lit("f"), tag)), 1, 4)), 14), 1, 54)
    value = F.concat(F.lpad(F.upper(F.hex("row_id")), 32, "0"), F.lit("  "), filler, F.lit("\r\n"))
    return ids.select("row_id", key.alias("key"), value.cast("binary").alias("value"))


def total_order_sort(records: DataFrame, partitions: int, key: str = "key", row_id: str = "row_id") -> DataFrame:
    """Range-partition on sampled boundaries into ``partitions`` parts and
    sort each part, so the parts in order are globally sorted. Adds ``part``
    and ``part_row`` (0-based row within the part); writing the result gives
    one file per part. Boundaries are of key and ``row_id``, so that the copies
    of a frequent key are spread over several parts."""
    ordered = records.repartitionByRange(partitions, key, row_id).sortWithinPartitions(key)
    part = F.spark_partition_id()
    return ordered.select("*", part.alias("part"),
                          (F.monotonically_increasing_id()
                           - F.shiftleft(part.cast("bigint"), _PART_SHIFT)).alias("part_row"))


def table_checksum(records: DataFrame, key: str = "key", value: str = "value") -> DataFrame:
    """Row count and the exact sum of CRC-32s of key+value; independent of
    order and partitioning, combined map-side."""
    return records.agg(F.count(F.lit(1)).alias("rows"), crc_sum(key, value).alias("checksum"))


def validate_sorted(rows: DataFrame, file_col: str = "file_name", index_col: str = "row_index",
                    key: str = "key", bucket_rows: int = CHECK_BUCKET_ROWS) -> DataFrame:
    """Every out-of-order key of a folder said to be sorted.

    ``within``: a key below the previous row's key in the same file. ``across``:
    a file's first key below the previous file's last key. Equal keys are fine.

    Rows are checked against their predecessor inside buckets of
    ``bucket_rows`` consecutive row indexes, so one huge file is spread over
    many tasks; each bucket's first row is then checked against the previous
    bucket's last row, and each file's first row against the previous file's
    last row, using one small summary row per bucket and per file.
    """
    d = rows.select(F.col(file_col).alias("file_name"), F.col(index_col).alias("row_index"), F.col(key).alias("key"))
    d = d.withColumn("_b", F.floor(F.col("row_index") / F.lit(bucket_rows)).cast("bigint"))
    in_bucket = Window.partitionBy("file_name", "_b").orderBy("row_index")
    within = (d.withColumn("prev_key", F.lag("key").over(in_bucket))
              .filter(F.col("key") < F.col("prev_key"))
              .select(F.lit("within").alias("kind"), "file_name", "row_index", "key", "prev_key"))
    row = F.struct("row_index", "key")
    buckets = d.groupBy("file_name", "_b").agg(F.min_by(row, F.col("row_index")).alias("first"),
                                               F.max_by(row, F.col("row_index")).alias("last"))
    prev_bucket = buckets.withColumn("_prev", F.lag("last").over(Window.partitionBy("file_name").orderBy("_b")))
    bucket_edges = (prev_bucket.filter(F.col("first.key") < F.col("_prev.key"))
                    .select(F.lit("within").alias("kind"), "file_name", F.col("first.row_index").alias("row_index"),
                            F.col("first.key").alias("key"), F.col("_prev.key").alias("prev_key")))
    files = buckets.groupBy("file_name").agg(F.min_by("first", "_b").alias("first"),
                                             F.max_by("last", "_b").alias("last"))
    prev_file = files.withColumn("_prev", F.lag("last").over(Window.orderBy("file_name")))
    across = (prev_file.filter(F.col("first.key") < F.col("_prev.key"))
              .select(F.lit("across").alias("kind"), "file_name", F.col("first.row_index").alias("row_index"),
                      F.col("first.key").alias("key"), F.col("_prev.key").alias("prev_key")))
    return within.unionByName(bucket_edges).unionByName(across)


def sort_key_duplicates(records: DataFrame) -> DataFrame:
    """Keys held by two or more records, with the copy count and least row id."""
    return (records.groupBy("key").agg(F.count(F.lit(1)).alias("copies"), F.min("row_id").alias("first_row_id"))
            .filter(F.col("copies") >= 2))

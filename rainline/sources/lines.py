"""Line inputs: folders of text files, or line tables already landed in Parquet.

Both forms give ``source_file STRING, line_no BIGINT, raw STRING``: the file a
line came from, its 1-based line number in that file, and its text unchanged.
``(source_file, line_no)`` is the line's input position, which decides
"last wins" rules downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def scan_lines(spark: SparkSession, path: str, line_sep: str = "\n",
               root: str | None = None, path_glob: str | None = None) -> DataFrame:
    """Read a file, folder or glob of text files as numbered lines.

    ``line_sep`` is this input's line separator; with the default ``"\\n"`` a
    carriage return before it stays part of the line, so nothing about the
    text is changed. ``source_file`` is the file's path relative to ``root``
    (by default the folder ``path``) and ``line_no`` counts from 1 in each file.
    Partition columns of ``key=value`` folders are kept.

    Files may be split over several tasks. Line numbers come from counting the
    lines of each split (one small row per split) and adding the counts of the
    file's earlier splits, so no file is ever gathered into one task.
    """
    reader = spark.read.option("lineSep", line_sep)
    if path_glob:
        reader = reader.option("pathGlobFilter", path_glob)
    text = reader.text(path)
    partition_cols = [c for c in text.columns if c != "value"]
    scanned = text.select(
        F.col("value").alias("raw"), *partition_cols,
        # The path comes encoded as in a URL, where a plus sign would stand for a blank.
        F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))).alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_seq"))
    blocks = (scanned.groupBy("_file", "_block")
              .agg(F.count(F.lit(1)).alias("_n"), F.min("_seq").alias("_first_seq")))
    earlier = Window.partitionBy("_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    numbered = scanned.join(blocks.select("_file", "_block", "_first_seq", "_before"),
                            ["_file", "_block"])
    base = (root or path).rstrip("/")
    if "://" not in base and not base.startswith("file:"):
        base = base if base.startswith("/") else f"/{base}"
    prefix = base.split("://", 1)[-1].removeprefix("file:") + "/"
    file_no_scheme = F.regexp_replace("_file", r"^[a-zA-Z][a-zA-Z0-9+.-]*:/*", "/")
    source_file = F.when(F.startswith(file_no_scheme, F.lit(prefix)),
                         F.substring(file_no_scheme, len(prefix) + 1, 1 << 30)).otherwise(F.col("_file"))
    return numbered.select(
        source_file.alias("source_file"),
        (F.col("_before") + F.col("_seq") - F.col("_first_seq") + 1).alias("line_no"),
        "raw", *partition_cols)


def read_line_table(spark: SparkSession, path: str, line_col: str = "line") -> DataFrame:
    """Read a landed line table (``source_file, line_no, line``) in Parquet."""
    return (spark.read.parquet(path)
            .select("source_file", "line_no", F.col(line_col).alias("raw")))


def load_lines(spark: SparkSession, path: str, line_sep: str = "\n") -> DataFrame:
    """Lines from ``path``: a Parquet line table when the path ends in
    ``.parquet``, otherwise a folder or glob of text files."""
    if path.rstrip("/").endswith(".parquet"):
        return read_line_table(spark, path)
    return scan_lines(spark, path, line_sep=line_sep)

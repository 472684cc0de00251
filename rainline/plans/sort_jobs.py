"""Sort benchmark jobs: generate, sort into ordered files, validate, checksum.

Sorted parts are written as Parquet files, one per part, into a new folder;
validation reads those files back, using each file's name for its part and the
Parquet row index for the row order, so it checks what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainline.operators import sorting
from rainline.session import configure, scratch_dir
from rainline.sources.tables import read_table

DEFAULT_PARTS = 8


def write_sorted(records: DataFrame, out: str, partitions: int) -> str:
    """Sort ``records`` into ``partitions`` ordered files under ``out``."""
    sorted_parts = sorting.total_order_sort(records.select("row_id", "key", "value"), partitions)
    sorted_parts.drop("part", "part_row").write.mode("errorifexists").parquet(out)
    return out


def read_sorted(spark: SparkSession, path: str) -> DataFrame:
    """Rows of a sorted folder with ``file_name``, ``part`` (from the file name)
    and ``row_index`` (row within the file)."""
    df = spark.read.parquet(path)
    name = F.col("_metadata.file_name")
    return df.select("*", name.alias("file_name"),
                     F.regexp_extract(name, r"^part-([0-9]+)", 1).cast("int").alias("part"),
                     F.col("_metadata.row_index").alias("row_index"))


def sort_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return read_table(spark, tables_dir, "sort_records").select("row_id", "key", "value")


def total_order_sort(spark: SparkSession, tables_dir: str, partitions: int = DEFAULT_PARTS) -> DataFrame:
    """Sort ``sort_records`` into ordered part files and return every row with
    its ``part`` and ``part_row`` as read back from the files."""
    out = write_sorted(sort_records(spark, tables_dir), scratch_dir(spark, "total_order_sort"), partitions)
    back = read_sorted(spark, out)
    return back.select("row_id", "key", "value", "part", F.col("row_index").alias("part_row"))


def table_checksum(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sorting.table_checksum(sort_records(spark, tables_dir))


def validate_sorted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys out of order in ``sorted_runs``; the checksum of its rows is written beside as ``checksum``."""
    configure(spark)
    rows = read_table(spark, tables_dir, "sorted_runs")
    sorting.table_checksum(rows).write.parquet(f"{scratch_dir(spark, 'validate_sorted')}/checksum")
    return sorting.validate_sorted(rows)


def sorted_runs_checksum(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return sorting.table_checksum(read_table(spark, tables_dir, "sorted_runs"))


def sort_key_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sorting.sort_key_duplicates(sort_records(spark, tables_dir))


def sort_and_validate(spark: SparkSession, records: DataFrame, partitions: int, work: str) -> DataFrame:
    """Sort ``records`` into ``partitions`` files, validate them and compare
    checksums; writes the violations and a one-row report under ``work``."""
    input_sum = sorting.table_checksum(records)
    sorted_path = write_sorted(records, f"{work}/sorted", partitions)
    back = read_sorted(spark, sorted_path)
    violations = sorting.validate_sorted(back)
    violations.write.mode("errorifexists").parquet(f"{work}/violations")
    found = spark.read.parquet(f"{work}/violations").select(F.count(F.lit(1))).scalar()
    output_sum = sorting.table_checksum(back).select("checksum").scalar()
    report = input_sum.select(F.col("rows").cast("bigint"), F.col("checksum").alias("input_checksum"),
                              output_sum.alias("output_checksum"), found.cast("bigint").alias("violations"))
    report.write.mode("errorifexists").parquet(f"{work}/report")
    return spark.read.parquet(f"{work}/report")


def sort_validate_records(spark: SparkSession, tables_dir: str, partitions: int = DEFAULT_PARTS) -> DataFrame:
    work = scratch_dir(spark, "sort_validate_records")
    return sort_and_validate(spark, sort_records(spark, tables_dir), partitions, work)


def generate_records(spark: SparkSession, tables_dir: str, rows: int | None = None,
                     partitions: int = DEFAULT_PARTS, seed: int = 0) -> DataFrame:
    """Generated records; the default row count is that of ``sort_records``."""
    n = rows if rows is not None else sort_records(spark, tables_dir).count()
    return sorting.generate_records(spark, n, partitions, seed)


def sort_benchmark(spark: SparkSession, tables_dir: str, rows: int | None = None,
                   partitions: int = DEFAULT_PARTS, seed: int = 0) -> DataFrame:
    """Generate records as files, sort them into ordered files, validate them
    and compare checksums."""
    work = scratch_dir(spark, "sort_benchmark")
    generated = generate_records(spark, tables_dir, rows, partitions, seed)
    generated.write.mode("errorifexists").parquet(f"{work}/input")
    records = spark.read.parquet(f"{work}/input")
    return sort_and_validate(spark, records, partitions, work)

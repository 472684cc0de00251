"""Example jobs over the shared tables: word statistics of ``documents``, page
views of ``events`` and a secondary sort of ``taxi_trips``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rainline.operators import examples
from rainline.session import configure, scratch_dir
from rainline.sources.tables import read_table


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return read_table(spark, tables_dir, "documents").select("text")


def word_mean_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    return examples.word_mean_length(documents(spark, tables_dir))


def word_median_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    return examples.word_median_length(documents(spark, tables_dir))


def word_length_stddev(spark: SparkSession, tables_dir: str) -> DataFrame:
    return examples.word_length_stddev(documents(spark, tables_dir))


def page_view_counts(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Count views per page, write the counts as a table and read them back."""
    configure(spark)
    out = out or scratch_dir(spark, "page-views")
    counts = examples.page_view_counts(read_table(spark, tables_dir, "events").select("event_type", "props"))
    counts.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def secondary_sort_example(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each cab's trips numbered in ascending pickup time."""
    configure(spark)
    trips = read_table(spark, tables_dir, "taxi_trips").select("medallion", "pickup_datetime", "source_file",
                                                                "line_no")
    return examples.secondary_sort(trips, "medallion", "pickup_datetime", ["source_file", "line_no"])


WORD_LENGTHS_CTE = r"""
WITH w AS (SELECT unnest(regexp_split_to_array(text, '[ \t\n\r\f]+')) AS w FROM documents),
l AS (SELECT length(w) AS n FROM w WHERE w <> '')
"""

WORD_MEAN_LENGTH_SQL = WORD_LENGTHS_CTE + "SELECT avg(n) AS mean_length, count(*) AS words FROM l"
WORD_MEDIAN_LENGTH_SQL = WORD_LENGTHS_CTE + "SELECT median(n) AS median_length, count(*) AS words FROM l"
WORD_LENGTH_STDDEV_SQL = WORD_LENGTHS_CTE + "SELECT stddev_pop(n) AS stddev_length, count(*) AS words FROM l"
PAGE_VIEW_COUNTS_SQL = """
SELECT json_extract_string(props, '$.k') AS page, count(*) AS views FROM events
WHERE event_type = 'view' GROUP BY 1
"""
SECONDARY_SORT_EXAMPLE_SQL = """
SELECT medallion, row_number() OVER (PARTITION BY medallion ORDER BY pickup_datetime NULLS LAST,
       source_file, line_no) AS seq, pickup_datetime, source_file, line_no
FROM taxi_trips
"""

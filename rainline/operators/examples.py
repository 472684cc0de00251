"""Smaller batch jobs: word-length statistics, page-view counts and a
secondary sort.

Word statistics are computed from a histogram of word lengths: lengths are
counted map-side per task, so only one small row per distinct length and task
is shuffled, and mean, median and standard deviation are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rainline.operators.ordering import number_rows

#: Word separators: blank, tab, line feed, carriage return and form feed.
WORD_SEPARATORS = "[ \t\n\r\f]+"


def word_length_histogram(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``length, words``: how many words have each length in characters."""
    words = docs.select(F.explode(F.split(F.col(text_col), WORD_SEPARATORS)).alias("w")).filter(F.col("w") != "")
    return words.groupBy(F.length("w").alias("length")).agg(F.count(F.lit(1)).alias("words"))


def word_mean_length(docs: DataFrame, text_col: str = "text") -> DataFrame:
    h = word_length_histogram(docs, text_col)
    return h.agg((F.sum(F.col("length") * F.col("words")) / F.sum("words")).alias("mean_length"),
                 F.sum("words").alias("words"))


def word_length_stddev(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Population standard deviation of word length."""
    h = word_length_histogram(docs, text_col)
    n, s1 = F.sum("words"), F.sum(F.col("length") * F.col("words"))
    s2 = F.sum(F.col("length") * F.col("length") * F.col("words"))
    mean = s1 / n
    return h.agg(F.sqrt(F.greatest(s2 / n - mean * mean, F.lit(0.0))).alias("stddev_length"), n.alias("words"))


def word_median_length(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Median word length: the middle length, or the mean of the two middle
    lengths for an even count. The running count is taken over the histogram
    (one row per distinct length), never over the words."""
    h = word_length_histogram(docs, text_col)
    w = Window.orderBy("length").rowsBetween(Window.unboundedPreceding, 0)
    cum = h.withColumn("_upto", F.sum("words").over(w)).withColumn("_total", F.sum("words").over(Window.partitionBy()))
    lo_rank = F.floor((F.col("_total") + 1) / 2)
    hi_rank = F.floor(F.col("_total") / 2) + 1
    lo = F.min(F.when(F.col("_upto") >= lo_rank, F.col("length")))
    hi = F.min(F.when(F.col("_upto") >= hi_rank, F.col("length")))
    return cum.agg(((lo + hi) / 2.0).alias("median_length"), F.max("_total").alias("words"))


def page_view_counts(events: DataFrame) -> DataFrame:
    """Views per page: ``view`` events grouped by the page id held in the ``k``
    field of ``props``."""
    views = events.filter(F.col("event_type") == "view")
    page = F.get_json_object("props", "$.k")
    return views.groupBy(page.alias("page")).agg(F.count(F.lit(1)).alias("views"))


def secondary_sort(df: DataFrame, first: str, second: str, tie_break: list[str]) -> DataFrame:
    """Rows grouped by ``first`` with each group's rows numbered (``seq``) in
    ascending ``second`` (NULLs last), then ``tie_break``.

    A global range-partitioned sort numbers every row; a group's numbers start
    after its first row's global position (one small row per group), so a group
    holding a large share of rows is still spread over many tasks.
    """
    order = [F.col(first).asc_nulls_last(), F.col(second).asc_nulls_last(),
             *[F.col(c).asc_nulls_last() for c in tie_break]]
    numbered = number_rows(df, order, "_pos")
    starts = numbered.groupBy(first).agg(F.min("_pos").alias("_start"))
    out = numbered.join(starts, numbered[first].eqNullSafe(starts[first]), "inner").drop(starts[first])
    return out.select(first, (F.col("_pos") - F.col("_start") + 1).alias("seq"), second, *tie_break)

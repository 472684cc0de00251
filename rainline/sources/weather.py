"""Rain observation lines: ``M-d-yyyy H:mm ZONE,<amount with a decimal comma>``.

The CSV reader is deliberately not used: with a two-column schema it would read
an unquoted ``0,07`` as 0 and skip blank lines. Lines are cleaned and split
with string functions instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainline.functions.amounts import amount_fields, decimal_comma_amount
from rainline.functions.text import rstrip_ctl, split_fields
from rainline.functions.time import parse_zoned_stamp


def observation_fields(raw: Column) -> Column:
    """Fields of an observation line: quotes removed, trailing characters at or
    below U+0020 removed, split on commas, trailing empty fields dropped."""
    return split_fields(rstrip_ctl(F.translate(raw, '"', "")))


def parse_weather_lines(lines: DataFrame, date_order: str = "mdy") -> DataFrame:
    """Every line with ``observed_at``, ``precip`` and ``reject_reason``
    (``bad_time`` when the stamp fails, else ``bad_amount``, else NULL)."""
    fields = observation_fields(F.col("raw"))
    # A generator's output: filters on the fields stay above it, so each line is split once.
    parsed = lines.select("*", F.explode(F.array(fields)).alias("_f"))
    observed_at = parse_zoned_stamp(F.get(F.col("_f"), 0), date_order=date_order)
    precip = decimal_comma_amount(amount_fields(F.col("_f")))
    out = parsed.select("*", observed_at.alias("observed_at"), precip.alias("precip"))
    reason = (F.when(F.col("observed_at").isNull(), F.lit("bad_time"))
              .when(F.col("precip").isNull(), F.lit("bad_amount")))
    return out.withColumn("reject_reason", reason).drop("_f")


def read_weather(lines: DataFrame, date_order: str = "mdy") -> DataFrame:
    """Observations: ``source_file, line_no, observed_at, precip, raw``."""
    parsed = parse_weather_lines(lines, date_order)
    return (parsed.filter(F.col("reject_reason").isNull())
            .select("source_file", "line_no", "observed_at", "precip", "raw"))


def weather_rejects(lines: DataFrame) -> DataFrame:
    """Observation lines that cannot be read, with their reason."""
    parsed = parse_weather_lines(lines)
    return (parsed.filter(F.col("reject_reason").isNotNull())
            .select("source_file", "line_no", "raw", F.col("reject_reason").alias("reason")))

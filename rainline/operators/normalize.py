"""Column normalisation over whole line tables, and the reject split."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainline.functions.amounts import amount_fields, decimal_comma_amount
from rainline.functions.text import drop_trailing_cr, split_fields
from rainline.functions.time import parse_local_stamp, parse_zoned_stamp, wall_clock_to_instant
from rainline.sources.trips import MIN_FIELDS, PICKUP_INDEX, parse_trip_lines
from rainline.sources.weather import observation_fields, parse_weather_lines


def normalize_local_time(lines: DataFrame, zone: str = "UTC") -> DataFrame:
    """Pickup text of trip lines with at least six fields as a wall-clock time
    (``pickup_local``) and as the instant clocks in ``zone`` showed it
    (``pickup_utc``, the earlier one in a repeated hour)."""
    fields = split_fields(drop_trailing_cr(F.col("raw")))
    with_fields = lines.withColumn("_f", fields).filter(F.size("_f") >= MIN_FIELDS)
    text = F.get(F.col("_f"), PICKUP_INDEX)
    out = with_fields.select("source_file", "line_no", text.alias("pickup_text"),
                             parse_local_stamp(text).alias("pickup_local"))
    return out.withColumn("pickup_utc", wall_clock_to_instant("pickup_local", zone))


def normalize_zoned_time(lines: DataFrame, date_order: str = "mdy", lenient: bool = False) -> DataFrame:
    """Observation stamps (text before the first comma, quotes removed) as
    instants; NULL where the text is not a valid stamp."""
    stamp = F.substring_index(F.translate(F.col("raw"), '"', ""), ",", 1)
    return lines.select("source_file", "line_no", stamp.alias("stamp_text"),
                        parse_zoned_stamp(stamp, date_order, lenient).alias("observed_at"))


def normalize_decimal_comma(lines: DataFrame) -> DataFrame:
    """The amount of each observation line, read with a decimal comma.

    ``amount_text`` is the fields after the stamp joined by commas; ``precip``
    is NULL when a used field is not a finite decimal."""
    amounts = amount_fields(observation_fields(F.col("raw")))
    return lines.select("source_file", "line_no", F.array_join(amounts, ",").alias("amount_text"),
                        decimal_comma_amount(amounts).alias("precip"))


def split_rejects(trip_lines: DataFrame, weather_lines: DataFrame) -> DataFrame:
    """Rejected trip and weather lines with ``source`` and ``reason``. Accepted
    rows plus rejected rows equal each input's row count."""
    trips = (parse_trip_lines(trip_lines).filter(F.col("reject_reason").isNotNull())
             .select(F.lit("trips").alias("source"), "source_file", "line_no", "raw",
                     F.col("reject_reason").alias("reason")))
    weather = (parse_weather_lines(weather_lines).filter(F.col("reject_reason").isNotNull())
               .select(F.lit("weather").alias("source"), "source_file", "line_no", "raw",
                       F.col("reject_reason").alias("reason")))
    return trips.unionByName(weather)



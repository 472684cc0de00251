"""Trip lines: headerless, unquoted, comma-separated, 14 fields."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainline.functions.text import drop_trailing_cr, parse_decimal, parse_int, split_fields
from rainline.functions.time import parse_local_stamp

#: The 14 trip fields in file order, with their Spark types.
TRIP_FIELDS: list[tuple[str, str]] = [
    ("medallion", "string"), ("hack_license", "string"), ("vendor_id", "string"),
    ("rate_code", "int"), ("store_and_fwd_flag", "string"),
    ("pickup_datetime", "timestamp_ntz"), ("dropoff_datetime", "timestamp_ntz"),
    ("passenger_count", "int"), ("trip_time_in_secs", "int"), ("trip_distance", "double"),
    ("pickup_longitude", "double"), ("pickup_latitude", "double"),
    ("dropoff_longitude", "double"), ("dropoff_latitude", "double"),
]
TRIP_COLUMNS = [name for name, _ in TRIP_FIELDS]
#: Typed trip table columns: the 14 fields and the input position.
TRIP_TABLE_COLUMNS = TRIP_COLUMNS + ["source_file", "line_no"]

PICKUP_INDEX = 5
MIN_FIELDS = 6


def _typed(field: Column, kind: str) -> Column:
    if kind == "int":
        return parse_int(field)
    if kind == "double":
        return parse_decimal(field)
    if kind == "timestamp_ntz":
        return parse_local_stamp(field)
    return field


def parse_trip_lines(lines: DataFrame) -> DataFrame:
    """Every line with its typed fields and ``reject_reason``.

    ``reject_reason`` is ``too_few_fields`` (under six fields once trailing
    empty fields are dropped), ``bad_time`` (sixth field not exactly
    ``yyyy-MM-dd HH:mm:ss`` naming a real time) or NULL for a trip. Other bad
    fields become NULL and the trip is kept. A trailing carriage return is not
    part of any field; ``raw`` keeps the line as stored.
    """
    fields = split_fields(drop_trailing_cr(F.col("raw")))
    # A generator's output: filters on the fields stay above it, so each line is split once.
    parsed = lines.select("*", F.explode(F.array(fields)).alias("_f"))
    typed = [_typed(F.get(F.col("_f"), i), kind).cast(kind).alias(name)
             for i, (name, kind) in enumerate(TRIP_FIELDS)]
    out = parsed.select("*", *typed)
    reason = (F.when(F.size("_f") < MIN_FIELDS, F.lit("too_few_fields"))
              .when(F.col("pickup_datetime").isNull(), F.lit("bad_time")))
    return out.withColumn("reject_reason", reason).drop("_f")


def read_trips(lines: DataFrame) -> DataFrame:
    """The trip table from trip lines: 14 typed fields, position and ``raw``.

    Lines that are not trips are left out here and reported by
    :func:`trip_rejects`; repeated lines are kept.
    """
    parsed = parse_trip_lines(lines)
    return (parsed.filter(F.col("reject_reason").isNull())
            .select(*TRIP_COLUMNS, "source_file", "line_no", "raw"))


def trip_rejects(lines: DataFrame) -> DataFrame:
    """Trip lines that cannot be read, with their reason."""
    parsed = parse_trip_lines(lines)
    return (parsed.filter(F.col("reject_reason").isNotNull())
            .select("source_file", "line_no", "raw", F.col("reject_reason").alias("reason")))

"""Hand-computed cases for parsing, minute keys and the minute joins.

All rows are made up for the tests.
"""

import datetime as dt

import pytest

from rainline.functions.text import double_text
from rainline.operators import enrich
from rainline.operators.normalize import normalize_decimal_comma, normalize_zoned_time
from rainline.sources.trips import parse_trip_lines, read_trips
from rainline.sources.weather import parse_weather_lines, read_weather

TRIP = "AAAA,BBBB,CMT,1,N,{pickup},2024-11-01 10:30:00,1,300,.70,-73.9,40.7,-73.9,40.7"


def lines(spark, texts, name="f.csv"):
    rows = [(name, i + 1, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "source_file string, line_no bigint, raw string")


def weather(spark, texts, name="w.csv"):
    return read_weather(lines(spark, texts, name))


def trips(spark, pickups):
    return read_trips(lines(spark, [TRIP.format(pickup=p) for p in pickups]))


@pytest.mark.parametrize("amount,expected", [
    ("", 0.0), ("0", 0.0), ('"0,03"', 0.03), ('"0,1"', 0.1), ("0,07", 0.07), ("5,", 5.0),
    ("1,2,3", 0.0), ("T", None), ("NaN", None), ('"0,25" ', 0.25)])
def test_decimal_comma(spark, amount, expected):
    out = normalize_decimal_comma(lines(spark, [f"11-1-2024 10:00 GMT,{amount}"])).collect()[0]
    assert out.precip == expected


def test_weather_rejects_and_zones(spark):
    texts = ["11-1-2024 10:00 GMT,T", "", "DATE,PRECIP", "n/a,\"0,5\"", "11-1-2024 10:00 EST,\"0,5\"",
             "11-1-2024 10:00 UTC,1", "11-31-2024 10:00 GMT,1"]
    parsed = {r.line_no: (r.reject_reason, r.observed_at) for r in parse_weather_lines(lines(spark, texts)).collect()}
    assert parsed[1][0] == "bad_amount" and parsed[2][0] == "bad_time" and parsed[3][0] == "bad_time"
    assert parsed[4][0] == "bad_time" and parsed[7][0] == "bad_time"
    assert parsed[5] == (None, dt.datetime(2024, 11, 1, 15, 0))
    assert parsed[6] == (None, dt.datetime(2024, 11, 1, 10, 0))


def test_day_first_and_lenient(spark):
    df = lines(spark, ["1-6-2013 5:51 GMT,", "1-30-2013 20:51 GMT,"])
    mdy = {r.line_no: r.observed_at for r in normalize_zoned_time(df).collect()}
    dmy = {r.line_no: r.observed_at for r in normalize_zoned_time(df, "dmy").collect()}
    lenient = {r.line_no: r.observed_at for r in normalize_zoned_time(df, "dmy", True).collect()}
    assert mdy[1] == dt.datetime(2013, 1, 6, 5, 51) and dmy[1] == dt.datetime(2013, 6, 1, 5, 51)
    assert mdy[2] == dt.datetime(2013, 1, 30, 20, 51) and dmy[2] is None
    assert lenient[2] == dt.datetime(2015, 6, 1, 20, 51)


def test_trip_line_rules(spark):
    texts = [TRIP.format(pickup="2024-11-01 10:00:05") + "\r", "a,b,c,d,e", "", TRIP.format(pickup="n/a"),
             TRIP.format(pickup="2024-11-31 10:00:00"), TRIP.format(pickup="2024-11-01 10:00:00.000"),
             TRIP.format(pickup="2024-11-01 10:00:00").replace("CMT", "C~T") + ",,", TRIP.format(
                 pickup="2024-11-01 10:00:00") + ",extra"]
    parsed = {r.line_no: r for r in parse_trip_lines(lines(spark, texts)).collect()}
    assert parsed[1].reject_reason is None and parsed[1].raw.endswith("\r")
    assert parsed[1].dropoff_latitude == 40.7 and parsed[1].trip_distance == 0.7
    assert parsed[2].reject_reason == "too_few_fields" and parsed[3].reject_reason == "too_few_fields"
    assert [parsed[i].reject_reason for i in (4, 5, 6)] == ["bad_time"] * 3
    assert parsed[7].reject_reason is None and parsed[7].vendor_id == "C~T"
    assert parsed[8].reject_reason is None and parsed[8].dropoff_latitude == 40.7


def test_minute_join_truth_table(spark):
    obs = weather(spark, ['11-1-2024 10:00 GMT,"0,25"', "11-1-2024 11:00 GMT,", "11-1-2024 12:00 GMT,\"0,1\"",
                          "11-1-2024 12:00 GMT,\"0,2\"", "11-1-2024 13:00 GMT,\"0,81\""])
    minutes = enrich.minute_table(obs)
    t = trips(spark, ["2024-11-01 10:00:05", "2024-11-01 10:00:59", "2024-11-01 10:01:00",
                      "2024-11-01 11:00:30", "2024-11-01 12:00:00", "2024-11-01 13:00:00"])
    out = {r.line_no: (r.rain, r.matched) for r in enrich.enrich_by_minute(t, minutes).collect()}
    assert out == {1: (2.5, True), 2: (2.5, True), 3: (0.0, False), 4: (0.0, True), 5: (2.0, True),
                   6: (8.100000000000001, True)}
    text = enrich.enrich_by_minute(t, minutes).select(double_text("rain").alias("r")).collect()
    assert "8.100000000000001" in {r.r for r in text}
    one = enrich.enrich_one_per_minute(t, minutes).filter("minute = '2024-11-01 10:00:00'").collect()
    assert [(r.line_no, r.rain) for r in one] == [(2, 2.5)]


def test_local_minute_join(spark):
    obs = weather(spark, ["1-1-2013 15:11 GMT,\"0,03\""])
    t = trips(spark, ["2013-01-01 10:11:20", "2013-01-01 15:11:20"])
    local = enrich.enrich_by_local_minute(t, enrich.local_minute_table(obs, "America/New_York"))
    got = {r.line_no: (r.rain, r.minute_text) for r in local.collect()}
    assert got[1] == (0.3, "2013011011") and got[2][0] == 0.0
    utc = enrich.enrich_by_minute(t, enrich.minute_table(obs))
    assert {r.line_no: r.rain for r in utc.collect()} == {1: 0.0, 2: 0.3}


def test_asof_lookback(spark):
    obs = weather(spark, ["11-1-2024 9:31 GMT,\"0,5\"", "11-1-2024 10:20 GMT,1", "11-1-2024 10:20 GMT,2"])
    t = trips(spark, ["2024-11-01 10:30:15", "2024-11-01 10:19:59", "2024-11-01 09:30:00", "2024-11-01 11:20:00",
                      "2024-11-01 11:20:01"])
    out = {r.line_no: (r.observed_at, r.rain)
           for r in enrich.enrich_asof_observation(t, enrich.minute_table(obs), dt.timedelta(minutes=60)).collect()}
    assert out[1] == (dt.datetime(2024, 11, 1, 10, 20), 20.0)
    assert out[2] == (dt.datetime(2024, 11, 1, 9, 31), 5.0)
    assert out[3] == (None, 0.0)
    assert out[4] == (dt.datetime(2024, 11, 1, 10, 20), 20.0)
    assert out[5] == (None, 0.0)


def test_empty_weather_gives_every_trip(spark):
    t = trips(spark, ["2024-11-01 10:00:05", "2024-11-01 10:00:06"])
    minutes = enrich.minute_table(weather(spark, ["DATE,PRECIP"]))
    out = enrich.enrich_by_minute(t, minutes).collect()
    assert len(out) == 2 and all(r.rain == 0.0 and not r.matched for r in out)


def test_double_text_plain_forms(spark):
    df = spark.createDataFrame([(0.0,), (2.5,), (0.0005,), (12345678.0,)], "v double")
    assert [r.t for r in df.select(double_text("v").alias("t")).collect()] == ["0.0", "2.5", "0.0005", "12345678.0"]


def test_long_numerals_and_second_sixty(spark):
    from pyspark.sql import functions as F

    from rainline.functions.text import parse_decimal
    from rainline.functions.time import parse_local_stamp
    rows = [("0" * 320 + "1.5", "2024-11-01 10:00:59"), ("9" * 320, "2024-11-01 10:00:60"), ("." + "3" * 320, "2024-11-31 10:00:00")]
    found = (spark.createDataFrame(rows, "amount string, stamp string")
             .select(parse_decimal("amount"), parse_local_stamp(F.col("stamp")).isNotNull()).collect())
    assert [tuple(r) for r in found] == [(1.5, True), (None, False), (1 / 3, False)]

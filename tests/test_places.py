"""Rain by place and rain spells; all rows are made up here."""

import datetime as dt
import math
import random

from rainline.operators import places, trip_stats
from rainline.plans import trip_reports

OBSERVATIONS = "source_file string, line_no bigint, observed_at timestamp, precip double"
TRIPS = "source_file string, line_no bigint, pickup_datetime timestamp_ntz, pickup_latitude double, pickup_longitude double"


def at(minute: int, second: int = 0) -> dt.datetime:
    return dt.datetime(2024, 11, 1, 23, 55, second) + dt.timedelta(minutes=minute)


def utc(minute: int, second: int = 0) -> dt.datetime:
    return at(minute, second).replace(tzinfo=dt.timezone.utc)


def test_rain_spells(spark):
    rows = [("a", 1, utc(3), 0.1), ("a", 2, utc(4), 0.2), ("a", 3, utc(5), 0.3), ("a", 4, utc(6), 0.0), ("a", 5, utc(7), 0.5),
            ("a", 6, utc(9), 0.5), ("a", 7, utc(9), 0.0), ("a", 7, utc(9), 0.0), ("b", 1, utc(8), 1.0), ("b", 2, utc(8, 30), 2.0)]
    found = trip_stats.weather_rain_spells(spark.createDataFrame(rows, OBSERVATIONS))
    start = "cast(start_minute as timestamp_ntz)"
    end = "cast(end_minute as timestamp_ntz)"
    got = sorted(tuple(r) for r in found.selectExpr("source_file", start, end, "minutes", "round(rain, 9)").collect())
    assert got == [("a", at(3), at(5), 3, 6.0), ("a", at(7), at(7), 1, 5.0), ("b", at(8), at(8), 1, 20.0)]
    assert trip_stats.weather_rain_spells(spark.createDataFrame([], OBSERVATIONS)).count() == 0


def angle(a, b, c, d):
    a, b, c, d = map(math.radians, (a, b, c, d))
    return math.acos(min(1, math.sin(a) * math.sin(c) + math.cos(a) * math.cos(c) * math.cos(b - d)))


def test_nearest_station_and_zones(spark):
    rng = random.Random(3)
    feeds = [(f"f{i}", f"s{i % 5}", 40 + rng.random(), -74 + rng.random()) for i in range(8)]
    feeds += [("f8", "s8", None, None), ("f9", "s9", 0.0, 0.0), ("unused", "s1", 40.5, -73.5)]
    seen = [(f"f{rng.randrange(10)}", n, utc(rng.randrange(6), rng.randrange(60)), rng.choice([0.0, 0.1, 1.25])) for n in range(60)]
    trips = [("t", n, at(rng.randrange(8), 5), 40 + rng.random(), -74 + rng.random()) for n in range(80)]
    trips += [("t", 80, None, 40.5, -73.5), ("t", 81, at(1), 0.0, 0.0), ("t", 82, at(1), None, -73.5), ("t", 83, at(1), 95.0, 0.0), trips[0]]
    place = {f: (s, lat, lon) for f, s, lat, lon in feeds if lat}
    last = {}
    for f, n, when, precip in sorted(seen, key=lambda r: r[:2]):
        if f in place:
            last[(when.replace(second=0, tzinfo=None), place[f][0])] = (*place[f][1:], precip)
    want = []
    for f, n, when, lat, lon in trips:
        near = [(angle(lat, lon, *v[:2]), s, v[2]) for (m, s), v in last.items()
                if when and lat and lat < 90 and m == when.replace(second=0)]
        want.append((n, *((min(near)[1], min(near)[2] * 10.0, True) if near else (None, 0.0, False))))
    stations = places.station_minutes(spark.createDataFrame(seen, OBSERVATIONS),
                                      spark.createDataFrame(feeds, "source_file string, station string, latitude double, longitude double"))
    for broadcast in (True, False):
        found = places.enrich_by_place(spark.createDataFrame(trips, TRIPS), stations, broadcast)
        assert sorted(map(tuple, found.select("line_no", "station", "rain", "matched").collect()), key=str) == sorted(want, key=str)
    zones = places.rain_exposure_by_zone(found).collect()
    assert sum(z.trips for z in zones) == 80
    assert sum(z.rainy_trips for z in zones) == sum(w[2] > 0 for w in want[:80])
    assert abs(sum(z.city_share for z in zones) - 1) < 1e-9
    cells = {(math.floor(t[3] * 100), math.floor(t[4] * 100)) for t in trips[:80]}
    assert {(z.lat_cell, z.lon_cell) for z in zones} == cells


def test_reports_read_the_tables(spark, odd_dir, sf001):
    for tables in (odd_dir, sf001):
        assert trip_reports.enrich_by_place(spark, tables).count() == trip_reports.enrich_by_minute(spark, tables).count()
        assert trip_reports.trip_rain_exposure_by_zone(spark, tables).count() > 0
        assert trip_reports.weather_rain_spells(spark, tables).count() > 0

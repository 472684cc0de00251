"""Shifts, storms, lanes, sliding rain, routes, medians and forecasts against plain loops; all rows are made up here."""

import datetime as dt
import itertools
import math
import random
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from rainline.operators import hosts, lanes, places, rainfall, routes, shifts, storms
from rainline.operators.running import running_sums
from rainline.plans import demand
from rainline.session import scratch_dir

START = dt.datetime(2024, 11, 1, 20)
OBSERVATIONS = "source_file string, line_no bigint, observed_at timestamp, precip double"
FEEDS = "source_file string, station string, latitude double, longitude double"


def minute(n: int) -> dt.datetime:
    return START + dt.timedelta(minutes=n)


def utc(n: int) -> dt.datetime:
    return minute(n).replace(tzinfo=dt.timezone.utc)


def test_shifts_end_at_long_pauses(spark):
    rng = random.Random(1)
    hour = dt.timedelta(hours=1)
    rows = [("f", n, rng.choice("abcd"), rng.choice(["x", "y"]), START + rng.randrange(900) * hour, rng.choice([None, 1.5]), 60)
            for n in range(300)]
    rows += [("g", 1, "z", "x", START, None, None), ("g", 2, "z", "y", START + 6 * hour, None, None),
             ("g", 3, "z", "x", START + 12 * hour + dt.timedelta(microseconds=1), None, None),
             ("g", 4, None, "x", START, 1.0, 1), ("g", 5, "z", "x", None, 1.0, 1), rows[0]]
    trips = spark.createDataFrame(rows, "source_file string, line_no bigint, hack_license string, medallion string,"
                                        "pickup_datetime timestamp_ntz, trip_distance double, trip_time_in_secs int")
    want = Counter()
    known = {r[:2]: r for r in rows if r[2] and r[4]}.values()
    for driver in {r[2] for r in known}:
        shift = []
        for trip in [*sorted((r for r in known if r[2] == driver), key=lambda r: r[4]), None]:
            if shift and (trip is None or trip[4] - shift[-1][4] > 6 * hour):
                total = lambda i: sum(r[i] for r in shift if r[i] is not None) if any(r[i] is not None for r in shift) else None
                want[driver, shift[0][4], shift[-1][4], len(shift), len({r[3] for r in shift}), total(5), total(6)] += 1
                shift = []
            shift.append(trip)
    assert Counter(map(tuple, shifts.driver_shifts(trips).collect())) == want
    assert shifts.driver_shifts(trips.limit(0)).count() == 0
    with pytest.raises(ValueError):
        shifts.driver_shifts(trips, dt.timedelta(0))


def test_storms_equal_linking_every_pair(spark):
    rng = random.Random(7)
    feeds = [(f"f{i}", f"s{i % 9}", 40 + rng.random() / 3, -74 + rng.random() / 3) for i in range(12)]
    feeds += [("f12", "date line", 10.0, 179.99), ("f13", "beyond it", 10.0, -179.99), ("f14", "no place", None, None)]
    seen = [(f"f{rng.randrange(15)}", n, utc(rng.randrange(3000)), rng.choice([0.0, 0.1, 0.2])) for n in range(400)]
    seen += [("f12", 900, utc(4000), 1.0), ("f13", 901, utc(4030), 1.0), ("f12", 902, utc(4061), 1.0)]
    stations = places.station_minutes(spark.createDataFrame(seen, OBSERVATIONS), spark.createDataFrame(feeds, FEEDS))
    wet = [r.asDict() for r in stations.where("precip > 0").withColumn("minute", F.col("minute").cast("timestamp_ntz")).collect()]

    def apart(a, b):
        la, lb = math.radians(a["latitude"]), math.radians(b["latitude"])
        turn = math.radians(a["longitude"] - b["longitude"])
        return 6371 * math.acos(min(1, math.sin(la) * math.sin(lb) + math.cos(la) * math.cos(lb) * math.cos(turn)))

    group = list(range(len(wet)))
    for i, j in itertools.combinations(range(len(wet)), 2):
        if abs(wet[i]["minute"] - wet[j]["minute"]) <= dt.timedelta(minutes=30) and apart(wet[i], wet[j]) <= 10:
            old, new = group[i], group[j]
            group = [new if g == old else g for g in group]
    members = defaultdict(list)
    for g, reading in zip(group, wet):
        members[g].append(reading)
    want = sorted((min((r["minute"], r["station"]) for r in m), max(r["minute"] for r in m), len({r["station"] for r in m}), len(m),
                   round(sum(10 * r["precip"] for r in m), 6)) for m in members.values())
    found = storms.weather_storms(stations).withColumns({c: F.col(c).cast("timestamp_ntz") for c in ("start_minute", "end_minute")})
    assert sorted(((r[0], r[1]), *r[2:5], round(r.rain, 6)) for r in found.collect()) == want
    assert any(n[2] > 1 for n in want) and storms.weather_storms(stations.limit(0)).count() == 0


def test_every_task_runs_alone_in_its_lane(spark):
    rng = random.Random(3)
    rows = [(f"j{rng.randrange(3)}", f"t{n}", rng.choice(["map", "reduce"]), s := rng.randrange(9000), s + rng.randrange(300)) for n in range(300)]
    rows += [("long", f"t{n}", "map", n * 10, n * 10 + 10) for n in range(40)] + [("j0", "open", "map", 5, None), ("j0", "none", "map", None, 5)]
    found = lanes.task_lanes(spark.createDataFrame(rows, "job_id string, task_id string, kind string, start_s bigint, finish_s bigint")).collect()
    ran = [r for r in rows if None not in r and r[3] < r[4]]
    assert Counter(tuple(r)[:5] for r in found) == Counter(ran)
    by_job = defaultdict(list)
    for r in found:
        by_job[r.job_id, r.kind].append(r)
    for tasks in by_job.values():
        peak = max(sum(t.start_s <= s.start_s < t.finish_s for t in tasks) for s in tasks)
        assert {t.lane for t in tasks} == set(range(1, peak + 1))
        taken = Counter((t.lane, second) for t in tasks for second in range(t.start_s, t.finish_s))
        assert max(taken.values()) == 1


def test_heaviest_rain_crosses_midnight(spark):
    rng = random.Random(9)
    seen = [(f"f{rng.randrange(3)}", n, utc(200 + rng.randrange(80)), rng.choice([0.0, 0.25, 0.5, 4.0])) for n in range(150)]
    feeds = [("f0", "a", None, None), ("f1", "a", 1.0, 1.0), ("f2", "b", 0.0, 0.0), ("unused", "c", 1.0, 1.0)]
    station, last = {"f0": "a", "f1": "a", "f2": "b"}, {}
    for f, n, at, precip in sorted(seen):
        last[station[f], at] = precip
    found = rainfall.heaviest_rain(spark.createDataFrame(seen, OBSERVATIONS), spark.createDataFrame(feeds, FEEDS), [1, 5, 60])
    rows = found.withColumn("start_minute", F.col("start_minute").cast("timestamp_ntz")).collect()
    within = lambda s, at, w: sum(10 * p for (t, m), p in last.items() if t == s and 0 <= (m - at).total_seconds() < 60 * w)
    assert {(r.station, r.width, r.rain) for r in rows} == {
        (s, w, max(within(s, at, w) for t, at in last if t == s)) for s in "ab" for w in (1, 5, 60)}
    for r in rows:
        start = r.start_minute.replace(tzinfo=dt.timezone.utc)
        assert within(r.station, start, r.width) == r.rain and last[r.station, start] > 0


def test_route_summaries_keep_their_bound(spark, monkeypatch):
    monkeypatch.setattr(routes, "DETAIL", 100)
    rng = random.Random(2)
    cell = lambda: min(int(rng.expovariate(0.12)), 60)
    trips = [("f", n, dt.datetime(2024, 11, 1 + n % 3, 12), (cell() + 0.5) / 50, 1.0, 2.0, (cell() + 0.5) / -50) for n in range(20_000)]
    columns = ["pickup_latitude", "pickup_longitude", "dropoff_latitude", "dropoff_longitude"]
    table = spark.createDataFrame(trips + trips[:50] + [("f", -1, None, 1.0, 1.0, 1.0, 1.0), ("f", -2, START, 0.0, 0.0, 1.0, 1.0)],
                                  "source_file string, line_no bigint, pickup_datetime timestamp_ntz," + ",".join(f"{c} double" for c in columns))
    summaries = routes.daily_route_summaries(table).checkpoint()
    assert summaries.groupBy("pickup_date").count().agg(F.max("count")).first()[0] <= 101
    for days in (None, [dt.date(2024, 11, 1)], [dt.date(2024, 11, 2), dt.date(2024, 11, 3)]):
        exact = Counter(tuple(math.floor(x * 50) for x in t[3:]) for t in trips if not days or t[2].date() in days)
        n, found = sum(exact.values()), {tuple(r)[:4]: r.trips for r in routes.frequent_routes(summaries, days, share=0.02).collect()}
        assert {r for r, c in exact.items() if c >= 0.02 * n} <= set(found)
        assert all(exact[r] >= 0.01 * n and exact[r] - 0.01 * n <= c <= exact[r] for r, c in found.items()) and found


def test_medians_of_even_and_odd_groups(spark):
    rng = random.Random(6)
    groups = {g: [rng.randrange(50) for _ in range(n)] for g, n in (("one", 1), ("two", 2), ("odd", 301), ("even", 300))}
    table = spark.createDataFrame([(g, v) for g, vs in groups.items() for v in vs], "g string, v bigint").repartition(6)
    found = {r["g"]: r["median"] for r in hosts.group_medians(table, ["g"], "v").collect()}
    assert found == {g: statistics.median(vs) for g, vs in groups.items()}


def test_running_sums_cross_blocks(spark):
    rows = [("a", n * 7 - 30, n, 1) for n in range(40)] + [("b", 5, 2, 3)]
    found = running_sums(spark.createDataFrame(rows, "k string, at bigint, v bigint, w bigint"), ["k"], "at", ["v", "w"], 20).collect()
    assert Counter(map(tuple, found)) == Counter([("a", n * 7 - 30, n * (n + 1) // 2, n + 1) for n in range(40)] + [("b", 5, 2, 3)])


def test_forecast_follows_the_day_and_ignores_what_it_forecasts(spark):
    rng = random.Random(8)
    trips = []
    for n in range(10_000):
        hour = rng.choices(range(24), [1 + 5 * (7 < h < 20) for h in range(24)])[0]
        trips.append(("f", n, dt.datetime(2024, 11, 1 + rng.randrange(28), hour, rng.randrange(60))))
    trips += [("f", -1, dt.datetime(2024, 11, 28, 23, 59)), trips[0], ("f", -2, None)]
    table = spark.createDataFrame(trips, "source_file string, line_no bigint, pickup_datetime timestamp_ntz")
    dry = spark.createDataFrame([], OBSERVATIONS)
    folder = scratch_dir(spark, "test-demand")
    found = demand.forecast_last_days(table, dry, folder).collect()
    last_week = Counter(t[2].replace(minute=0) for t in trips[:10_001] if t[2] >= dt.datetime(2024, 11, 22))
    assert {r.hour: r.trips for r in found if r.trips} == last_week and len(found) == 168
    error = spark.read.json(f"{folder}/error").first()
    assert error.mean_absolute_error <= 0.8 * error.error_of_mean
    assert math.isclose(error.mean_absolute_error, statistics.mean(abs(r.trips - r.predicted) for r in found))
    fewer = table.where("pickup_datetime < '2024-11-22' or line_no % 3 = 0 or line_no = -1")
    again = {r.hour: r.predicted for r in demand.forecast_last_days(fewer, dry, scratch_dir(spark, "test-demand")).collect()}
    assert all(math.isclose(again[r.hour], r.predicted) for r in found)
    short = demand.forecast_last_days(table.where("line_no < 0"), dry, scratch_dir(spark, "test-demand")).collect()
    assert len(short) == 168 and all(r.predicted is None for r in short)
    assert demand.forecast_last_days(table.limit(0), dry, scratch_dir(spark, "test-demand")).count() == 0

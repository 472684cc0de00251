"""Trip and weather queries against their reference SQL on the landed tables."""

import pytest

from rainline.plans import history_reports as hr
from rainline.plans import trip_reports as tr
from tests.compare import assert_same, duck

CASES = [
    (tr.read_weather, tr.READ_WEATHER_SQL),
    (tr.last_per_key, tr.LAST_PER_KEY_SQL),
    (tr.enrich_by_minute, tr.ENRICH_BY_MINUTE_SQL),
    (tr.rainy_trips, tr.RAINY_TRIPS_SQL),
    (tr.match_coverage_daily, tr.MATCH_COVERAGE_DAILY_SQL),
    (tr.hourly_rain_demand, tr.HOURLY_RAIN_DEMAND_SQL),
    (tr.medallion_daily_summary, tr.MEDALLION_DAILY_SUMMARY_SQL),
    (tr.observation_minutes_without_trips, tr.OBSERVATION_MINUTES_WITHOUT_TRIPS_SQL),
    (tr.weather_minute_conflicts, tr.WEATHER_MINUTE_CONFLICTS_SQL),
    (tr.weather_feed_coverage, tr.WEATHER_FEED_COVERAGE_SQL),
    (tr.trips_per_minute, tr.TRIPS_PER_MINUTE_SQL),
    (tr.minute_key_epoch, tr.MINUTE_KEY_EPOCH_SQL),
    (tr.minute_text_collisions, tr.MINUTE_TEXT_COLLISIONS_SQL),
    (tr.trip_sanity_flags, tr.TRIP_SANITY_FLAGS_SQL),
    (tr.dedupe_trips, tr.DEDUPE_TRIPS_SQL),
    (tr.trip_line_duplicates, tr.TRIP_LINE_DUPLICATES_SQL),
    (tr.split_rejects, tr.SPLIT_REJECTS_SQL),
    (tr.driver_shifts, tr.DRIVER_SHIFTS_SQL),
    (tr.frequent_routes, tr.FREQUENT_ROUTES_SQL),
    (tr.heaviest_rain, tr.HEAVIEST_RAIN_SQL),
    (tr.cab_overlaps, tr.CAB_OVERLAPS_SQL),
    (tr.rain_demand_effect, tr.RAIN_DEMAND_EFFECT_SQL),
    (hr.host_health, hr.HOST_HEALTH_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_reference_sql(spark, request, which, query, sql):
    tables = request.getfixturevalue(which)
    assert_same(query(spark, tables), duck(tables), sql)


MORE = [
    (tr.enrich_by_local_minute, tr.ENRICH_BY_LOCAL_MINUTE_SQL),
    (tr.zone_variant_diff, tr.ZONE_VARIANT_DIFF_SQL),
    (tr.minute_key_calendar, tr.MINUTE_KEY_CALENDAR_SQL),
    (tr.enrich_one_per_minute, tr.ENRICH_ONE_PER_MINUTE_SQL),
    (tr.order_by_minute, tr.ORDER_BY_MINUTE_SQL),
    (tr.enrich_asof_observation, tr.ENRICH_ASOF_OBSERVATION_SQL),
]


@pytest.mark.parametrize("query,sql", MORE, ids=[q.__name__ for q, _ in MORE])
def test_zone_order_and_asof_match_reference_sql(spark, sf001, query, sql):
    assert_same(query(spark, sf001), duck(sf001), sql)


PARSERS = [
    (tr.read_trips, tr.READ_TRIPS_SQL),
    (tr.trip_reject_report, tr.TRIP_REJECT_REPORT_SQL),
    (tr.normalize_decimal_comma, tr.NORMALIZE_DECIMAL_COMMA_SQL),
    (tr.scale_with_default, tr.SCALE_WITH_DEFAULT_SQL),
    (tr.normalize_zoned_time, tr.NORMALIZE_ZONED_TIME_SQL),
    (tr.normalize_local_time, tr.NORMALIZE_LOCAL_TIME_SQL),
]


@pytest.mark.parametrize("query,sql", PARSERS, ids=[q.__name__ for q, _ in PARSERS])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_parsers_match_reference_sql(spark, request, which, query, sql):
    tables = request.getfixturevalue(which)
    assert_same(query(spark, tables), duck(tables), sql)

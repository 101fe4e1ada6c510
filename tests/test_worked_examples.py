"""Boundary tests for named queries, using small synthetic inputs and hand-calculated results."""

import math

import pytest
from pytest import approx

from skygauge.functions.clock import DAY, HOUR
from skygauge.plans.catalog import named_queries
from tests.helpers import (
    parse_ts,
    box,
    make_condition,
    make_reading,
    collect_sorted_rows,
    write_tables,
)

START = parse_ts("2017-01-01")
MINUTE = HOUR / 60
CLEAR_SKY = "sky is clear"
# Four stations a tenth of a degree apart on the equator, in one country at UTC+05:30.
NETWORK_TABLES = {
    "stations": [(city, 0.0, n / 10) for n, city in enumerate("ABCD")],
    "places": [(1, 0.0, 0.0, "Land")],
    "zones": [(1, "Asia/Kolkata", [box(-1, -1, 1, 1)])],
}


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query_name, *columns, **tables):
        data_dir = write_tables(tmp_path, NETWORK_TABLES | tables)
        return collect_sorted_rows(
            named_queries()[query_name](spark, data_dir), *columns
        )

    return run_query


def make_time_series(city, values, step=HOUR, start=START):
    return [
        make_reading(city, start + n * step, v)
        for n, v in enumerate(values)
        if v is not None
    ]


def day(offset):
    return (START + offset * DAY).date()


def test_heat_wave_threshold_is_nearest_rank_p90_of_daily_highs(run):
    # The threshold is the 27th value in both series: three of 30 days exceed it, but only two of 29.
    rows = make_time_series("A", range(270, 300), DAY) + make_time_series(
        "B", range(270, 299), DAY
    )
    assert run("heat_waves", readings=rows) == [("A", day(27), day(29), 3, 299, 296)]


def test_degree_days_use_daily_midpoint_and_reset_each_year(run):
    rows = make_time_series("A", [280.15, 281, 290.15])
    rows += [
        make_reading("A", "2017-02-01", 294.15),
        make_reading("A", "2016-12-31", 290.15),
    ]
    assert run("degree_days", readings=rows) == [
        approx(("A", 2016, 12, 1, 1, 0, 1, 0)),
        approx(("A", 2017, 1, 1, 6, 0, 6, 0)),
        approx(("A", 2017, 2, 1, 0, 3, 6, 3)),
    ]


def test_anomaly_baseline_weights_days_equally_across_years(run):
    rows = [
        make_reading("A", "2016-01-05", 280),
        *make_time_series("A", [283, 284, 285]),
        *make_time_series("B", [290]),
    ]
    assert run("daily_anomalies", "city", "anomaly", "z_score", readings=rows) == [
        approx(("A", -2, -math.sqrt(0.5))),
        approx(("A", 2, math.sqrt(0.5))),
        ("B", 0, None),
    ]


def test_daily_extremes_split_at_local_midnight_and_use_earliest_max(run):
    rows = make_time_series(
        "A", [290, 280, 290, 300], MINUTE, parse_ts("2017-01-01 18:27")
    )
    assert run(
        "local_daily_extremes", "local_day", "readings", "max_at", readings=rows
    ) == [
        (day(0), 3, parse_ts("2017-01-01 23:57")),
        (day(1), 1, parse_ts("2017-01-02 00:00")),
    ]


def test_matchup_tie_at_sixty_minutes_selects_earlier_reading(run):
    reports = [
        (1, 7, START + HOUR, 0.0, 0.0, 285.0),
        (2, 7, START + 181 * MINUTE, 0.0, 0.0, 285.0),
    ]
    reports += [(3, 7, START, 0.0, 0.1, 285.0), (4, 7, START, 0.0, -0.23, 285.0)]
    tables = {
        "mobile_reports": reports,
        "readings": make_time_series("A", [280, None, 290]),
    }
    assert run("mobile_station_matchups", **tables) == [(1, "A", 0, START, 280, 285)]


@pytest.mark.parametrize("shared_days", [30, 29])
def test_imputation_requires_thirty_overlapping_days(run, shared_days):
    donor_values = range(270, 271 + shared_days)
    target_values = [
        None if value == 280 else 2 * value - 290 for value in donor_values
    ]
    actual = run(
        "impute_from_neighbour",
        readings=make_time_series("A", target_values, DAY)
        + make_time_series("C", donor_values, DAY),
    )
    assert actual == [("A", day(10), "C", approx(270))] * (shared_days == 30)


def test_new_warmer_station_does_not_bias_adjusted_series(run):
    rows = make_time_series("A", [280, 280], 31 * DAY) + make_time_series(
        "B", [None, 290], 31 * DAY
    )
    january, february = run(
        "adjusted_country_series", "raw_value", "adjusted_value", readings=rows
    )
    assert (january[0], february[0]) == (280, 285)
    assert january[1] == approx(february[1]) == approx(850 / 3)


def test_rollups_pool_readings_and_diurnal_profiles_weight_cities_equally(run):
    rows = make_time_series("A", [280, 280, 280], MINUTE) + make_time_series("B", [288])
    rollup = run(
        "stats_rollup", "area", "period", "avg_value", "std_value", readings=rows
    )
    area_stats = [("A", 280, 0), ("B", 288, None), ("Land", 282, 4), ("world", 282, 4)]
    periods = ("2017", "2017-01", "all")
    assert rollup == [
        (area, period, *stats) for area, *stats in area_stats for period in periods
    ]
    assert run("diurnal_profile", readings=rows) == [
        ("temperature", "Land", 1, 5, 2, 284)
    ]


def test_percentiles_use_nearest_rank_method(run):
    rows = make_time_series("A", range(281, 301)) + make_time_series(
        "A", range(281, 302), start=parse_ts("2017-02-01")
    )
    assert run(
        "monthly_percentiles", "readings", "p05", "p50", "p95", readings=rows
    ) == [
        (20, 281, 290, 299),
        (21, 282, 291, 300),
    ]


def test_condition_share_denominator_includes_conditions_outside_top_five(run):
    rows = [
        make_condition("A", START, description)
        for description in [" Rain ", "rain", "É", *"edcba", " ", None]
    ]
    assert run(
        "country_condition_mix", "position", "description", "share", conditions=rows
    ) == [
        (1, "rain", 0.25),
        *((n, description, 0.125) for n, description in enumerate("abcd", 2)),
    ]


def test_top_readings_are_deduplicated_and_limited_to_twenty(run):
    rows = (
        2 * make_time_series("B", [330, 330, 330.5])
        + make_time_series("A", [330])
        + make_time_series("C", range(280, 300))
    )
    actual = run("top_readings", "position", "city", "ts_utc", readings=rows)
    assert actual[:3] == [(1, "A", START), (2, "B", START), (3, "B", START + HOUR)]
    assert actual[19:] == [(20, "C", START + 3 * HOUR)]


def test_country_counts_include_stations_without_time_zone(run):
    stations = [
        *NETWORK_TABLES["stations"],
        ("Offshore", 5.0, 5.0),
        ("Far", 50.0, 50.0),
    ]
    places = [*NETWORK_TABLES["places"], (2, 50.0, 50.0, "Landing")]
    assert run("distinct_countries", stations=stations, places=places) == [
        ("Land", 5, 1, ["Asia/Kolkata"]),
        ("Landing", 1, 1, []),
    ]


def test_asof_join_matches_backward_with_inclusive_three_hour_tolerance(run):
    rows = [make_reading("A", START + n * MINUTE, 280) for n in (-1, 0, 180, 181)]
    conditions = [
        make_condition("A", START, description) for description in ("mist", "fog")
    ]
    conditions.append(make_condition("A", START + HOUR, ""))
    actual = run(
        "temperature_with_sky",
        "ts_utc",
        "description",
        readings=rows,
        conditions=conditions,
    )
    assert [description for _, description in actual] == [None, "fog", "fog", None]


def test_utc_offsets_follow_dst_and_truncate_hours_toward_zero(run):
    zones = [*NETWORK_TABLES["zones"], (2, "America/St_Johns", [box(9, 9, 11, 11)])]
    samples = [
        (START, 0.0),
        (parse_ts("2017-03-12 05:29"), 10.0),
        (parse_ts("2017-03-12 05:30"), 10.0),
    ]
    reports = [
        (n, 7, ts, coord, coord, None)
        for n, (ts, coord) in enumerate([*samples, (START, 50.0)])
    ]
    actual = run("utc_offset", zones=zones, mobile_reports=reports)
    assert [row[2:] for row in actual] == [(330, 5), (-210, -3), (-150, -2)]


def test_both_clear_day_rules_at_threshold_boundaries(run):
    daily_hour_counts = [(3, 4), (14, 24), (18, 24), (13, 18), (17, 23)]
    rows = [
        make_condition(
            "A",
            START + n * DAY + hour * HOUR,
            CLEAR_SKY if hour < clear_hours else None,
        )
        for n, (clear_hours, total_hours) in enumerate(daily_hour_counts)
        for hour in range(total_hours)
    ]
    assert run("clear_rules_compared", conditions=rows) == [
        ("A", 2017, 1, 5, 2, 3, 1, True)
    ]


def test_yearly_summary_includes_years_present_in_only_one_table(run):
    conditions = [
        make_condition("A", "2016-05-01", description)
        for description in (CLEAR_SKY, "Sky is clear", None)
    ]
    rows = make_time_series("A", [280, 290, 400]) + make_time_series("Unlisted", [280])
    assert run("sql_views", readings=rows, conditions=conditions) == [
        ("A", 2016, 0, None, 3, 1),
        ("A", 2017, 2, 285, 0, 0),
    ]

"""Tests for seasonal temperature ranges (swings): reading filters and city rankings."""

import json

import pytest

from skygauge.sinks.reports import write_swing_chart
from skygauge.weather import swing
from tests.helpers import (
    LARGE_DATA_SETTINGS,
    parse_ts,
    make_reading,
    collect_sorted_rows,
    settings,
    table,
)

STATIONS_SCHEMA = "city string, country string, tz string"
# Each city's seasonal temperature range in 2016 and 2017.
SWINGS = {
    "A": (None, 30),
    "B": (10, 25),
    "C": (30, 20),
    "D": (20, 15),
    "E": (5, 10),
    "F": (40, None),
}


def make_seasonal_readings(ranges_by_city):
    return [
        make_reading(city, f"{year}-{month}-15 13:00", value)
        for city, yearly_ranges in ranges_by_city.items()
        for year, seasonal_range in zip((2016, 2017), yearly_ranges)
        for month, value in (
            ("02", 270),
            ("07", None if seasonal_range is None else 270 + seasonal_range),
        )
        if value is not None
    ]


def make_single_country_tables(spark, ranges_by_city):
    stations_df = spark.createDataFrame(
        [(city, "Land", "UTC") for city in ranges_by_city], STATIONS_SCHEMA
    )
    return table(spark, "readings", make_seasonal_readings(ranges_by_city)), stations_df


@pytest.mark.usefixtures("either_scale")
def test_ranking_excludes_new_cities_but_previous_rank_counts_dropped_cities(spark):
    ranking_df = swing.build_ranking(*make_single_country_tables(spark, SWINGS))
    expected = [("B", 1, 25, 4), ("C", 2, 20, 2), ("D", 3, 15, 3), ("E", 4, 10, 5)]
    assert collect_sorted_rows(ranking_df.drop("country")) == expected
    assert (
        collect_sorted_rows(swing.filter_top_ranks(ranking_df).drop("country"))
        == expected[:3]
    )


def test_rank_history_includes_new_cities(spark):
    history_df = swing.rank_history(*make_single_country_tables(spark, SWINGS)).filter(
        "year = 2017"
    )
    assert collect_sorted_rows(history_df, "city", "rank", "prev_rank")[:2] == [
        ("A", 1, None),
        ("B", 2, 4),
    ]


def test_ranking_uses_absolute_range_and_breaks_ties_by_city(spark):
    ranking_df = swing.build_ranking(
        *make_single_country_tables(spark, {"North": (8, 8), "Below": (-8, -8)})
    )
    assert collect_sorted_rows(ranking_df, "rank", "city", "swing") == [
        (1, "Below", 8),
        (2, "North", 8),
    ]


def test_ranking_is_per_country_and_excludes_cities_without_time_zone(spark):
    stations = [
        ("Ardenport", "Belmar", "UTC"),
        ("Cliff", "Arden", "UTC"),
        ("Buoy", "Arden", None),
    ]
    ranges_by_city = dict.fromkeys(["Ardenport", "Cliff", "Buoy", "Unlisted"], (5, 6))
    ranking_df = swing.build_ranking(
        table(spark, "readings", make_seasonal_readings(ranges_by_city)),
        spark.createDataFrame(stations, STATIONS_SCHEMA),
    )
    assert collect_sorted_rows(ranking_df, "country", "city", "rank") == [
        ("Arden", "Cliff", 1),
        ("Belmar", "Ardenport", 1),
    ]


def test_season_and_afternoon_filters_use_local_time(spark):
    stations = [("West", "X", "Pacific/Honolulu"), ("East", "X", "Pacific/Kiritimati")]
    included = [("West", "2017-10-01 01:59:59")]
    included += [("East", "2016-12-31 22:00"), ("East", "2017-05-31 22:00")]
    excluded = [
        ("West", ts)
        for ts in ("2017-10-01 02:00", "2017-01-01 01:00", "2017-07-01 13:00")
    ]
    excluded += [("East", "2016-12-31 21:59:59"), ("East", "2017-09-30 22:00")]
    readings_df = table(
        spark,
        "readings",
        [make_reading(city, ts, 290) for city, ts in included + excluded],
    )
    filtered_df = swing.filter_season_afternoons(
        readings_df, spark.createDataFrame(stations, STATIONS_SCHEMA), [2017]
    )
    assert collect_sorted_rows(filtered_df, "city", "ts_utc") == sorted(
        (city, parse_ts(ts)) for city, ts in included
    )


def test_years_seasons_and_hours_are_configurable(spark):
    values = {"2010-05": 275, "2010-12": 282, "2014-05": 279, "2014-12": 286}
    rows = [
        make_reading("A", f"{month}-31 09:00", value) for month, value in values.items()
    ]
    ranking_df = swing.build_ranking(
        table(spark, "readings", rows),
        spark.createDataFrame([("A", "Land", "UTC")], STATIONS_SCHEMA),
        year=2014,
        previous_year=2010,
        seasons=swing.Seasons(summer=[12], winter=[5], hours=(9, 9)),
    )
    assert collect_sorted_rows(ranking_df) == [("Land", "A", 1, 7.0, 1)]


def test_rank_order_is_preserved_across_output_files(spark, tmp_path):
    columns = [
        "'Land' AS country",
        "string(id) AS city",
        "40 - id AS rank",
        "1D AS swing",
    ]
    with settings(spark, LARGE_DATA_SETTINGS):
        write_swing_chart(
            spark.range(40).selectExpr(*columns, "1 AS prev_rank"), f"{tmp_path}/out"
        )
    files = sorted(tmp_path.glob("out/country=Land/*.json"))
    ids = [
        json.loads(line)["ID"]
        for file in files
        for line in file.read_text().splitlines()
    ]
    assert len(files) > 1 and ids == [f"Land ; {n}" for n in reversed(range(40))]

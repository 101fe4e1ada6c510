"""Test country statistics and daily series against hand-computed results."""

from datetime import date

import pytest

from skygauge.weather import statistics
from tests.helpers import make_reading, collect_sorted_rows, table


@pytest.fixture(scope="module")
def stations(spark):
    rows = [("A", "Land", "Asia/Tokyo"), ("B", "Land", None)]
    return spark.createDataFrame(rows, "city string, country string, tz string")


@pytest.fixture(scope="module")
def values(spark):
    rows = [
        make_reading("A", "2017-06-01 20:00", 280),
        make_reading("A", "2017-06-01 10:00", 282),
    ]
    rows += [
        make_reading("B", "2017-06-02", 290),
        make_reading("Unlisted", "2017-06-02", 300),
    ]
    return table(spark, "readings", [*rows, make_reading("A", "2016-06-30", 277)])


def test_country_stats_aggregate_readings_rather_than_city_means(values, stations):
    assert collect_sorted_rows(statistics.country_monthly_stats(values, stations)) == [
        ("temperature", "Land", 2016, 6, 277, 277, 277, None),
        ("temperature", "Land", 2017, 6, 280, 290, 284, pytest.approx(28**0.5)),
    ]


def test_year_over_year_uses_only_cities_present_in_both_years(values, stations):
    assert collect_sorted_rows(statistics.year_over_year(values, stations)) == [
        ("temperature", "Land", 2017, 6, 1, 281, 277, 4)
    ]


def test_daily_series_groups_by_utc_or_local_date(values, stations):
    def collect_series(**options):
        daily_df = statistics.daily_series(values, stations, **options)
        return collect_sorted_rows(
            daily_df.filter("city = 'A' AND year(day) = 2017"), "day", "series"
        )

    assert collect_series() == [(date(2017, 6, 1), [282, 280])]
    assert collect_series(local_days=True) == [
        (date(2017, 6, 1), [282]),
        (date(2017, 6, 2), [280]),
    ]

"""Test that approximate queries stay within their error bounds."""

import numpy as np
import pytest

from skygauge.plans import locations, statistics
from tests.helpers import haversine_km, run_sql


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def join_with_exact(result, exact, join_keys):
    joined = result.toPandas().merge(
        exact, on=join_keys, how="outer", validate="1:1", indicator=True
    )
    assert set(joined["_merge"]) == {"both"}
    return joined


def test_quantiles_are_observed_values_within_one_percent_rank_error(spark, data_dir):
    exact = run_sql(
        """SELECT metric, country, period, list(value ORDER BY value) AS sorted
        FROM (SELECT *, unnest([strftime(ts_utc, '%Y-%m'), 'all']) AS period FROM plausible)
        JOIN station_countries USING (city) GROUP BY ALL""",
        data_dir,
    )
    result = statistics.approx_monthly_quantiles(spark, data_dir)
    for row in join_with_exact(
        result, exact, ["metric", "country", "period"]
    ).itertuples():
        n = len(row.sorted)
        assert row.readings == n
        assert row.p05 <= row.p50 <= row.p95
        for quantile, estimate in ((0.05, row.p05), (0.5, row.p50), (0.95, row.p95)):
            ranks = np.flatnonzero(row.sorted == estimate) + 1
            assert np.abs(ranks - quantile * n).min() <= 0.01 * n + 1


def test_platform_counts_are_within_five_percent(spark, data_dir):
    exact = run_sql(
        """SELECT (floor(lat / 10) * 10)::INT AS lat_cell, (floor(lon / 10) * 10)::INT AS lon_cell,
               period, count(DISTINCT platform_id) AS exact
        FROM (SELECT *, unnest([strftime(ts_utc, '%Y-%m'), 'all']) AS period FROM reports)
        WHERE placed AND ts_utc IS NOT NULL GROUP BY ALL""",
        data_dir,
    )
    result = locations.approx_active_platforms(spark, data_dir)
    joined = join_with_exact(result, exact, ["lat_cell", "lon_cell", "period"])
    assert (
        (joined["platforms"] - joined["exact"]).abs() <= 0.05 * joined["exact"]
    ).all()


def test_reverse_geocode_distance_is_within_tolerance_of_nearest_place(spark, data_dir):
    exact = run_sql(
        """SELECT report_id, lat, lon, distance_km AS least
        FROM reports JOIN report_places USING (report_id)""",
        data_dir,
    )
    places = run_sql("SELECT * FROM places", data_dir).set_index("place_id")
    result = locations.approx_reverse_geocode(spark, data_dir)
    for row in join_with_exact(result, exact, ["report_id"]).itertuples():
        lat, lon, country = places.loc[row.place_id]
        assert row.country == country
        expected_km = haversine_km((row.lat, row.lon), (lat, lon))
        assert row.distance_km == pytest.approx(expected_km, abs=1e-6)
        assert row.distance_km <= 1.05 * row.least + 2

"""Test fitted models against NumPy references, synthetic signals and held-out data."""

import math
import random
import statistics
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from skygauge.functions.clock import DAY, HOUR, timestamp_literal
from skygauge.models import (
    climate_clusters,
    forecast,
    homogenization,
    patterns,
    seasonal_cycle,
    sky_classifier,
)
from skygauge.operators.clipping import sigma_clip
from skygauge.sources.inputs import InputTables
from skygauge.weather.readings import filter_temperatures
from tests.helpers import (
    parse_ts,
    make_condition,
    make_reading,
    collect_sorted_rows,
    run_sql,
    table,
)

HOURLY_MEAN_SQL = """SELECT city, date_trunc('hour', ts_utc) AS hour_start, avg(value) AS mean
            FROM temperatures GROUP BY ALL"""


@pytest.fixture(scope="module")
def sample(spark, sample_dir):
    return InputTables(spark, sample_dir)


def reference_sigma_clip(values):
    retained, iterations = values, 0
    while True:
        mean = statistics.mean(retained)
        stddev = statistics.stdev(retained) if len(retained) > 1 else None
        inliers = [
            value for value in retained if abs(value - mean) <= 3 * (stddev or 0) + 1e-9
        ]
        if inliers == retained:
            return len(retained), len(values) - len(retained), iterations, mean, stddev
        retained, iterations = inliers, iterations + 1


@pytest.mark.parametrize("values_per_task_group", [0, 5, 1000])
def test_single_task_and_multi_pass_sigma_clip_match_reference(
    spark, values_per_task_group
):
    rng = random.Random(0)
    groups = {
        "constant": [0.1] * 30,
        "layers": [0.0, 1.0] * 20 + [10.0**n for n in range(1, 6)],
        "noisy": [rng.gauss(0, 1) ** 3 for _ in range(200)],
        "one spike": [5.0] * 20 + [6.0],
        "single": [7.0],
    }
    rows = [(name, value) for name, values in groups.items() for value in values]
    result_df = sigma_clip(
        spark.createDataFrame(rows, "name string, value double"),
        ["name"],
        3,
        values_per_task_group,
    )
    assert collect_sorted_rows(result_df) == [
        pytest.approx((name, *reference_sigma_clip(values)), abs=1e-9)
        for name, values in groups.items()
    ]


def test_seasonal_cycle_matches_least_squares_fit(sample, sample_dir):
    daily = run_sql(
        "SELECT *, day - DATE '1970-01-01' AS d FROM daily_temperatures", sample_dir
    )
    expected = []
    for city, days in daily.groupby("city"):
        if days["day"].dt.month.nunique() >= 9:
            x = 2 * np.pi * days["d"] / 365.25
            design = np.column_stack([np.ones(len(x)), np.cos(x), np.sin(x)])
            coeffs, [rss], *_ = np.linalg.lstsq(design, days["mean"])
            row = (
                city,
                len(x),
                *coeffs,
                2 * math.hypot(*coeffs[1:]),
                math.sqrt(rss / len(x)),
            )
            expected.append(pytest.approx(row, abs=1e-8))
    assert expected
    assert (
        collect_sorted_rows(
            seasonal_cycle.fit_seasonal_cycles(filter_temperatures(sample.readings))
        )
        == expected
    )


def assert_good_clustering(result_df, num_clusters):
    profiles = result_df.toPandas()
    features = profiles[list(climate_clusters.QUARTERS)]
    centroids = features.groupby(profiles["climate_type"]).mean()
    assert list(centroids.index) == list(range(1, num_clusters + 1))
    assert centroids.sum(axis=1).is_monotonic_increasing
    sq_distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_sq_distances = sq_distances[
        np.arange(len(profiles)), profiles["climate_type"] - 1
    ]
    assert (assigned_sq_distances <= sq_distances.min(axis=1) + 1e-9).all()
    by_temperature = profiles.assign(total=features.sum(axis=1)).sort_values(
        ["total", "city"]
    )
    ordered = by_temperature[features.columns]
    quartile_means = ordered.groupby(
        4 * np.arange(len(profiles)) // len(profiles)
    ).transform("mean")
    assert (
        assigned_sq_distances.sum()
        <= ((ordered - quartile_means) ** 2).to_numpy().sum() + 1e-9
    )


def test_climate_clustering_on_sample_data(sample):
    assert_good_clustering(
        climate_clusters.cluster_climate_types(filter_temperatures(sample.readings)), 4
    )


@pytest.mark.parametrize(
    "levels",
    [[280.1], [280.1] * 7 + [290], [280.1] * 17 + [281, 290, 300], [250, 260, 270]],
)
def test_no_empty_climate_clusters_given_enough_distinct_profiles(spark, levels):
    rows = [
        make_reading(f"City {n}", f"2017-{month}-01", level)
        for n, level in enumerate(levels)
        for month in ("01", "04", "07", "10")
    ]
    rows.append(make_reading("Only winter", "2017-01-01", 230))
    result_df = climate_clusters.cluster_climate_types(table(spark, "readings", rows))
    assert result_df.count() == len(levels)
    assert_good_clustering(result_df, min(4, len(set(levels))))


def test_forecast_outperforms_naive_baselines(sample, sample_dir):
    expected = run_sql(
        f"""WITH h AS ({HOURLY_MEAN_SQL})
        SELECT h.city, h.hour_start, h.mean, a.mean AS latest, b.mean AS yesterday FROM h
        JOIN h a ON a.city = h.city AND a.hour_start = h.hour_start - INTERVAL 6 HOUR
        JOIN h b ON b.city = h.city AND b.hour_start = h.hour_start - INTERVAL 24 HOUR
        WHERE h.hour_start >= '2017-06-01'""",
        sample_dir,
    )
    result = forecast.forecast(filter_temperatures(sample.readings)).toPandas()
    joined = result.merge(expected, on=["city", "hour_start"])
    assert len(joined) == len(result) == len(expected) > 1000
    np.testing.assert_allclose(joined["actual"], joined["mean"])
    errors = joined[["predicted", "latest", "yesterday"]].sub(joined["actual"], axis=0)
    mae = errors.abs().mean(skipna=False)
    assert mae["predicted"] < 0.9 * min(mae["latest"], mae["yesterday"])


def test_forecast_has_no_data_leakage_within_six_hour_horizon(spark):
    rng = random.Random(1)
    hours = [parse_ts("2017-05-01") + n * HOUR for n in range(32 * 24)]
    rows = [make_reading("A", ts, 280 + ts.hour / 2 + rng.random()) for ts in hours]
    # The first held-out hour is the most prone to leakage, as it directly follows the training data.
    target_ts = parse_ts("2017-06-01")
    cutoff_idx = hours.index(target_ts - 6 * HOUR) + 1
    perturbed_rows = rows[:cutoff_idx] + [
        make_reading("A", ts, 300) for ts in hours[cutoff_idx:]
    ]
    original_forecast, perturbed_forecast = (
        collect_sorted_rows(
            forecast.forecast(table(spark, "readings", dataset)),
            "hour_start",
            "predicted",
        )[0]
        for dataset in (rows, perturbed_rows)
    )
    assert original_forecast == (
        target_ts,
        pytest.approx(perturbed_forecast[1], abs=1e-9),
    )


@pytest.mark.parametrize("first_day", ["2017-06-01", "2017-05-20"])
def test_constant_or_untrained_forecast_predicts_previous_day_value(spark, first_day):
    rows = [
        make_reading("A", parse_ts(first_day) + n * HOUR, 280) for n in range(15 * 24)
    ]
    predictions_df = (
        forecast.forecast(table(spark, "readings", rows)).select("predicted").distinct()
    )
    assert collect_sorted_rows(predictions_df) == [(280,)]


def test_forecast_fits_on_twenty_hours_and_warns_without_training_data(spark, caplog):
    def compute_errors(first_hour):
        rows = [
            make_reading("A", parse_ts(first_hour) + n * HOUR, 270 + n / 10)
            for n in range(120)
        ]
        predictions = forecast.forecast(table(spark, "readings", rows)).collect()
        return [row.actual - row.predicted for row in predictions]

    assert max(map(abs, compute_errors("2017-05-29 23:00"))) < 0.01
    assert "no hours to train on" not in caplog.text
    assert min(compute_errors("2017-06-01")) == pytest.approx(2.4)
    assert "no hours to train on" in caplog.text


def test_sky_classifier_outperforms_base_rate_without_label_leakage(sample, sample_dir):
    def predict_probabilities(conditions_df):
        predictions = sky_classifier.predict_clear_sky_probability(
            sample.readings, conditions_df
        ).toPandas()
        return predictions.sort_values(["city", "hour_start"], ignore_index=True)

    hours = run_sql(
        """SELECT * FROM (
            SELECT city, date_trunc('hour', ts_utc) AS hour_start FROM plausible
            GROUP BY ALL HAVING count(DISTINCT metric) = 3
        ) LEFT JOIN (
            SELECT city, date_trunc('hour', ts_utc) AS hour_start,
                   (avg((description = 'sky is clear')::INT) > 0.5)::DOUBLE AS label
            FROM conditions WHERE description <> '' GROUP BY ALL
        ) USING (city, hour_start)""",
        sample_dir,
    ).sort_values(["city", "hour_start"])
    is_held_out = hours["hour_start"] >= "2017-06-01"
    labels = hours["label"][is_held_out].to_numpy()
    base_rate = hours["label"][~is_held_out].mean()

    result = predict_probabilities(sample.conditions)
    np.testing.assert_array_equal(result["is_clear"].astype(float), labels)
    assert result["probability"].between(0, 1).all()
    brier_score = np.nanmean((result["probability"] - labels) ** 2)
    assert brier_score < 0.7 * np.nanmean((base_rate - labels) ** 2)
    unlabelled_result = predict_probabilities(
        sample.conditions.where(F.col("ts_utc") < timestamp_literal("2017-06-01"))
    )
    np.testing.assert_allclose(
        unlabelled_result["probability"], result["probability"], atol=1e-9
    )


@pytest.mark.parametrize(
    ("skies", "expected"), [([], 0.5), (["sky is clear"], 1), (["fog"], 0)]
)
def test_sky_classifier_handles_single_class_or_no_labels(spark, skies, expected):
    values = {"temperature": 280, "humidity": 50, "pressure": 1000}
    days = ("2017-01-01", "2017-07-01")
    rows = [
        make_reading("A", day, value, metric)
        for day in days
        for metric, value in values.items()
    ]
    conditions_df = table(
        spark, "conditions", [make_condition("A", "2017-01-01", sky) for sky in skies]
    )
    result_df = sky_classifier.predict_clear_sky_probability(
        table(spark, "readings", rows), conditions_df
    )
    assert collect_sorted_rows(result_df) == [
        ("A", parse_ts("2017-07-01"), None, expected)
    ]


def test_anomaly_patterns_match_leading_singular_vectors(sample, sample_dir):
    anomalies = run_sql(
        """SELECT city, day, mean - avg(mean) OVER (PARTITION BY city, month(day)) AS anomaly
        FROM daily_temperatures SEMI JOIN stations USING (city)""",
        sample_dir,
    )
    matrix = anomalies.pivot(index="city", columns="day", values="anomaly").fillna(0)
    u, sigma, vt = np.linalg.svd(matrix, full_matrices=False)
    result = patterns.anomaly_patterns(
        filter_temperatures(sample.readings), sample.stations
    ).toPandas()
    assert set(result["pattern"]) == {1, 2, 3}
    for n, (_, rows) in enumerate(result.groupby("pattern")):
        loadings = rows[rows["kind"] == "station"].sort_values("city")["value"]
        scores = rows[rows["kind"] == "day"].sort_values("day")["value"]
        sign = np.sign(u[np.abs(u[:, n]).argmax(), n])
        np.testing.assert_allclose(loadings, sign * u[:, n], atol=1e-6)
        np.testing.assert_allclose(scores, sign * sigma[n] * vt[n], atol=1e-5)
        np.testing.assert_allclose(
            rows["explained_share"], sigma[n] ** 2 / (sigma**2).sum()
        )


@pytest.mark.parametrize("days", [3, 200])
def test_single_station_yields_single_pattern(spark, days):
    rows = [
        make_reading("A", parse_ts("2017-01-01") + n * DAY, 280 + n % 3)
        for n in range(days)
    ]
    stations_df = table(spark, "stations", [("A", 0.0, 0.0)])
    result_df = patterns.anomaly_patterns(table(spark, "readings", rows), stations_df)
    assert collect_sorted_rows(
        result_df.where("kind = 'station'"), "pattern", "value", "explained_share"
    ) == [pytest.approx((1, 1, 1))]


@pytest.fixture(scope="module")
def shifted_network(spark):
    """Simulate stations with shared weather and distinct climates; four have sensor level shifts."""
    rng = np.random.default_rng(2)
    times = pd.date_range("2016-01-01", "2017-12-31", freq="12h")
    sensor_offsets = {
        ("Station 0", "temperature"): 3.0 * (times >= "2016-09-01"),
        ("Station 1", "temperature"): -4.0
        * ((times >= "2017-03-01") & (times < "2017-05-01")),
        ("Station 3", "humidity"): 12.0 * (times >= "2017-01-10"),
        ("Station 4", "pressure"): -5.0 * (times >= "2016-04-20"),
    }
    stations = [(f"Station {n}", 45.0, 0.1 * n) for n in range(8)] + [
        ("Remote", -45.0, 0.0)
    ]
    rows = []
    for metric, baseline in {
        "temperature": 280,
        "humidity": 50,
        "pressure": 1000,
    }.items():
        weather = rng.normal(0, 3, len(times))
        for n, (city, *_) in enumerate(stations):
            seasonality = (5 + n) * np.cos(2 * np.pi * times.dayofyear / 365.25)
            values = baseline + n + seasonality + times.hour / 3 + weather
            values += rng.normal(0, 0.7, len(times)) + sensor_offsets.get(
                (city, metric), 0
            )
            rows += [
                make_reading(city, ts, v, metric)
                for ts, v in zip(times.to_pydatetime(), values)
            ]
    readings = table(spark, "readings", rows)
    stations = table(spark, "stations", stations)
    return readings, homogenization.sensor_histories(readings, stations)


def test_detects_injected_level_shifts_without_flagging_neighbours(shifted_network):
    actual = collect_sorted_rows(
        homogenization.level_shifts(shifted_network[1]).drop("score")
    )
    expected = [
        ("Station 0", "temperature", date(2016, 9, 1), 3),
        ("Station 1", "temperature", date(2017, 3, 1), -4),
        ("Station 1", "temperature", date(2017, 5, 1), 4),
        ("Station 3", "humidity", date(2017, 1, 10), 12),
        ("Station 4", "pressure", date(2016, 4, 20), -5),
    ]
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    for (*_, day, shift), (*_, expected_day, expected_shift) in zip(actual, expected):
        assert abs(day - expected_day) <= 2 * DAY
        assert shift == pytest.approx(expected_shift, abs=0.3)


def test_homogenize_adjusts_historical_readings_to_current_level(shifted_network):
    result = homogenization.homogenize(*shifted_network).toPandas()
    assert len(result) == shifted_network[0].count()
    assert (result["checked"] == (result["city"] != "Remote")).all()
    assert (result["checked"] == result["adjustment"].notna()).all()
    corrected = result["value"] + result["adjustment"].fillna(0)
    np.testing.assert_allclose(result["homogenized"], corrected)
    adjustment = result.set_index(["city", "metric", "ts_utc"])["adjustment"]
    expected = {
        ("Station 0", "temperature", "2016-02-01"): 3,
        ("Station 0", "temperature", "2017-02-01"): 0,
        ("Station 1", "temperature", "2016-02-01"): 0,
        ("Station 1", "temperature", "2017-04-01"): 4,
        ("Station 2", "temperature", "2016-02-01"): 0,
        ("Station 3", "humidity", "2016-02-01"): 12,
        ("Station 4", "pressure", "2016-02-01"): -5,
    }
    actual = {key: adjustment[key[0], key[1], parse_ts(key[2])] for key in expected}
    assert actual == pytest.approx(expected, abs=0.3)


@pytest.mark.parametrize("turns", [1, -1])
@pytest.mark.parametrize(
    ("days", "starts"),
    [(730, range(60, 660, 60)), (230, [70, 150]), (110, [50]), (730, [])],
)
def test_detects_all_steps_across_step_counts_and_series_lengths(days, starts, turns):
    day = np.arange(days)
    values = np.random.default_rng(days).normal(0, 0.2, days)
    for n, start in enumerate(starts):
        values += 5 * turns**n * (day >= start)
    model = homogenization._StepRegression(
        day * seasonal_cycle.RADIANS_PER_DAY, values, min_days=30
    )
    assert model.significant_steps(min_shift=1.5, min_score=5)[0] == list(starts)


def test_step_regression_from_segment_sums_matches_least_squares():
    day = np.arange(200)
    phase = day * seasonal_cycle.RADIANS_PER_DAY
    values = np.random.default_rng(1).normal(size=200)

    def fit_ols(*starts):
        design = np.column_stack(
            [np.cos(phase), np.sin(phase), *(day >= n for n in (0, *starts))]
        )
        coeffs, (rss,), *_ = np.linalg.lstsq(design, values)
        return coeffs[3:], np.diag(np.linalg.inv(design.T @ design))[3:], rss

    model = homogenization._StepRegression(phase, values, min_days=30)
    assert np.allclose(model._fit([40, 120])[1:], fit_ols(40, 120)[:2])
    candidate_starts = [*range(70, 91), *range(150, 171)]
    gains = {n: fit_ols(40, 120)[2] - fit_ols(40, 120, n)[2] for n in candidate_starts}
    best_start = max(gains, key=gains.get)
    assert model._best_step([40, 120]) == (best_start, pytest.approx(gains[best_start]))

"""Fitted models and iterative statistics."""

from pyspark.sql import DataFrame, SparkSession

from skygauge.functions.clock import year_and_month
from skygauge.models import (
    climate_clusters,
    country_series,
    forecast,
    homogenization,
    imputation,
    patterns,
    seasonal_cycle,
    sky_classifier,
)
from skygauge.operators.clipping import sigma_clip
from skygauge.sources.inputs import InputTables
from skygauge.weather.readings import SERIES_KEYS, filter_plausible, filter_temperatures


def sigma_clipped_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly station statistics after iteratively removing all three-sigma outliers."""
    readings = filter_plausible(InputTables(spark, data_dir).readings).select(
        "*", *year_and_month("ts_utc")
    )
    return sigma_clip(readings, [*SERIES_KEYS, "year", "month"])


def adjusted_country_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly country temperatures, adjusted for station openings and closures."""
    inputs = InputTables(spark, data_dir)
    stations = inputs.stations_with_country
    return country_series.adjusted_series(
        filter_temperatures(inputs.readings), stations
    )


def seasonal_cycle_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each city's annual temperature cycle and its amplitude."""
    return seasonal_cycle.fit_seasonal_cycles(
        filter_temperatures(InputTables(spark, data_dir).readings)
    )


def impute_from_neighbour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each station's missing daily temperatures from its nearest neighbour."""
    inputs = InputTables(spark, data_dir)
    return imputation.impute_from_neighbour(
        filter_temperatures(inputs.readings), inputs.stations
    )


def climate_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster cities into four climate types by their quarterly temperatures."""
    return climate_clusters.cluster_climate_types(
        filter_temperatures(InputTables(spark, data_dir).readings)
    )


def forecast_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate six-hour temperature forecasts for the held-out months."""
    return forecast.forecast(filter_temperatures(InputTables(spark, data_dir).readings))


def clear_sky_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the clear-sky probability for each held-out hour from the three measurements."""
    inputs = InputTables(spark, data_dir)
    return sky_classifier.predict_clear_sky_probability(
        inputs.readings, inputs.conditions
    )


def anomaly_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the three leading spatial patterns of daily anomalies and their daily scores."""
    inputs = InputTables(spark, data_dir)
    return patterns.anomaly_patterns(
        filter_temperatures(inputs.readings), inputs.stations
    )


def level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the date and magnitude of each sensor's level shifts relative to its neighbours."""
    inputs = InputTables(spark, data_dir)
    histories = homogenization.sensor_histories(
        filter_plausible(inputs.readings), inputs.stations
    )
    return homogenization.level_shifts(histories)


def homogenize_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct each plausible reading for later level shifts, or flag it as unchecked."""
    inputs = InputTables(spark, data_dir)
    readings = filter_plausible(inputs.readings)
    histories = homogenization.sensor_histories(readings, inputs.stations)
    return homogenization.homogenize(readings, histories)

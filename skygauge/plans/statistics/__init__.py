"""Plans that aggregate and list live readings."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skygauge.functions.clock import timestamp_literal
from skygauge.session import materialize, new_scratch_path
from skygauge.sources.inputs import InputTables
from skygauge.weather import statistics, swing, views
from skygauge.weather.readings import (
    filter_finite,
    filter_plausible,
    filter_temperatures,
)


def monthly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics of plausible readings per metric, country and month."""
    return statistics.country_monthly_summaries(
        *_load_readings_and_stations(spark, data_dir)
    )


def stats_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up statistics to city, country and global level by month, year and all time."""
    return statistics.rollup(*_load_readings_and_stations(spark, data_dir))


def monthly_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median and tail percentiles per metric, country and month."""
    return statistics.monthly_percentiles(*_load_readings_and_stations(spark, data_dir))


def approx_monthly_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the median and tail quantiles per metric and country, by month and overall."""
    return statistics.approximate_quantiles(
        *_load_readings_and_stations(spark, data_dir)
    )


def year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each country-month with the prior year, using cities that reported in both."""
    return statistics.year_over_year(*_load_readings_and_stations(spark, data_dir))


def diurnal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the diurnal profile per country and month, by local hour."""
    tables = InputTables(spark, data_dir)
    stations = tables.enriched_stations
    return statistics.diurnal_profile(filter_plausible(tables.readings), stations)


def swing_rank_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cities by seasonal range for each year of live data, including newly ranked cities."""
    tables = InputTables(spark, data_dir)
    stations = tables.enriched_stations
    return swing.rank_history(filter_temperatures(tables.readings), stations)


def daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each station's values into an ordered array per day."""
    tables = InputTables(spark, data_dir)
    return statistics.daily_series(
        filter_finite(tables.readings), tables.stations_with_country
    )


def top_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 highest plausible readings per metric."""
    return statistics.top_values(
        filter_plausible(InputTables(spark, data_dir).readings)
    )


def sql_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a yearly station summary with SQL over the weather views."""
    tables = InputTables(spark, data_dir)
    return views.yearly_station_summary(
        tables.readings, tables.conditions, tables.stations
    )


def _load_readings_and_stations(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    tables = InputTables(spark, data_dir)
    return filter_plausible(tables.readings), tables.stations_with_country

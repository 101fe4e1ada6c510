"""Temperature indicators for cities and regions."""

from pyspark.sql import DataFrame, SparkSession

from skygauge.sources.inputs import InputTables
from skygauge.weather import climate
from skygauge.weather.readings import filter_temperatures


def local_daily_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's low, high, mean and time of the high per local calendar day."""
    inputs = InputTables(spark, data_dir)
    stations = inputs.stations_with_zone
    return climate.local_daily_extremes(filter_temperatures(inputs.readings), stations)


def daily_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each day's temperature deviation from the city's monthly normal."""
    return climate.daily_anomalies(
        filter_temperatures(InputTables(spark, data_dir).readings)
    )


def heat_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of at least three consecutive days that are unusually hot for the city."""
    return climate.heat_waves(
        filter_temperatures(InputTables(spark, data_dir).readings)
    )


def degree_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute heating and cooling degree days per city and month, with running totals."""
    return climate.degree_days(
        filter_temperatures(InputTables(spark, data_dir).readings)
    )


def rolling_day_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing 24-hour low, high and mean per city at each reading timestamp."""
    return climate.rolling_day_stats(
        filter_temperatures(InputTables(spark, data_dir).readings)
    )

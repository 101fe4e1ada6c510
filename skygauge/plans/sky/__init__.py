"""Plans that analyze live sky conditions."""

from pyspark.sql import DataFrame, SparkSession
from skygauge.session import new_scratch_path
from skygauge.sources.inputs import InputTables
from skygauge.weather import clear_sky, descriptions


def clear_rules_compared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clear days per city and month under both rules, and show where they disagree."""
    return clear_sky.compare_rules(InputTables(spark, data_dir).conditions)


def clear_spring_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the number of clear-spring cities depends on the two thresholds."""
    return clear_sky.sweep_thresholds(InputTables(spark, data_dir).conditions)


def clear_seasons_local(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three-month seasons in which a city is consistently clear during local daytime."""
    tables = InputTables(spark, data_dir)
    return clear_sky.find_local_clear_seasons(
        tables.conditions, tables.stations_with_zone
    )


def clear_day_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each city's longest streak of consecutive clear days."""
    return clear_sky.find_longest_streaks(InputTables(spark, data_dir).conditions)


def sky_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's transition probabilities between clear and cloudy days."""
    return clear_sky.transitions(InputTables(spark, data_dir).conditions)


def country_condition_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent sky descriptions per country and month, with their shares."""
    tables = InputTables(spark, data_dir)
    return descriptions.top_conditions(tables.conditions, tables.stations_with_country)


def temperature_with_sky(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each temperature reading to the latest sky description for its city."""
    tables = InputTables(spark, data_dir)
    return descriptions.temperature_with_sky(tables.readings, tables.conditions)

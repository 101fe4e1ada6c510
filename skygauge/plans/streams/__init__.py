"""Plans that run each streaming job until all available input is processed."""

from pyspark.sql import DataFrame, SparkSession

from skygauge.session import new_scratch_path
from skygauge.sources.inputs import InputTables
from skygauge.streaming import deliveries, mobile, reports, telemetry
from skygauge.streaming.catalog import delivered_readings


def stream_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest feed files as they arrive and count the stored rows per city, metric and month."""
    live_table = delivered_readings(
        InputTables(spark, data_dir), new_scratch_path(spark)
    )
    return deliveries.summarize_monthly_volumes(live_table.catch_up())


def stream_country_monthly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the monthly country statistics."""
    tables = InputTables(spark, data_dir)
    readings = tables.stream("readings")
    stations = tables.stations_with_country
    return reports.monthly_stats(readings, stations, new_scratch_path(spark)).catch_up()


def stream_clear_spring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each city's progress toward the clear-spring criteria."""
    conditions = InputTables(spark, data_dir).stream("conditions")
    return reports.clear_spring_standings(
        conditions, new_scratch_path(spark)
    ).catch_up()


def stream_swing_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the three largest seasonal ranges per country and year."""
    tables = InputTables(spark, data_dir)
    readings = tables.stream("readings")
    stations = tables.enriched_stations
    return reports.swing_leaders(readings, stations, new_scratch_path(spark)).catch_up()


def stream_drop_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stream of plausible readings."""
    readings = InputTables(spark, data_dir).stream("readings")
    return telemetry.distinct_measurements(readings, new_scratch_path(spark)).catch_up()


def stream_latest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the latest plausible value per city and metric."""
    readings = InputTables(spark, data_dir).stream("readings")
    return telemetry.latest_readings(readings, new_scratch_path(spark)).catch_up()


def stream_daily_with_deadline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily summaries that are finalized six hours after midnight UTC."""
    readings = InputTables(spark, data_dir).stream("readings")
    return telemetry.daily_summaries(readings, new_scratch_path(spark)).catch_up()


def stream_temperature_sky_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join temperature readings to sky descriptions with a matching event time."""
    tables = InputTables(spark, data_dir)
    readings = tables.stream("readings")
    conditions = tables.stream("conditions")
    return telemetry.temperature_sky_pairs(
        readings, conditions, new_scratch_path(spark)
    ).catch_up()


def stream_frost_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize freezing readings into frost spells per city."""
    readings = InputTables(spark, data_dir).stream("readings")
    return telemetry.frost_spells(readings, new_scratch_path(spark)).catch_up()


def stream_locate_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reverse geocode incoming mobile reports and aggregate temperatures per country and day."""
    tables = InputTables(spark, data_dir)
    mobile_reports = tables.stream("mobile_reports")
    return mobile.country_days(
        mobile_reports, tables.places, new_scratch_path(spark)
    ).catch_up()

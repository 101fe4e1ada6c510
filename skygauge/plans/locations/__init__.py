"""Geospatial queries for stations and mobile platforms."""

from pyspark.sql import DataFrame, SparkSession

from skygauge.jobs import station_table
from skygauge.session import new_scratch_path
from skygauge.sources.inputs import InputTables
from skygauge.weather import mobile, stations
from skygauge.weather.readings import filter_finite


def scan_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each line of the raw station files as current, superseded or bad."""
    return stations.scan_stations(InputTables(spark, data_dir).station_lines)


def enrich_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each station with the country and time zone of its coordinates."""
    inputs = InputTables(spark, data_dir)
    return stations.with_country_and_time_zone(
        inputs.stations, inputs.places, inputs.zones
    )


def upsert_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the amendment files into the station table and return the result."""
    inputs = InputTables(spark, data_dir)
    return station_table.upsert_stations(
        inputs.stations,
        inputs.station_lines,
        inputs.places,
        inputs.zones,
        new_scratch_path(spark),
    )


def distinct_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the countries covered by the network, with their stations and time zones."""
    return stations.country_coverage(enrich_stations(spark, data_dir))


def nearest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each station's five nearest neighbours."""
    return stations.nearest_stations(InputTables(spark, data_dir).stations)


def station_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations into sites by single-linkage clustering with a 50 km threshold."""
    return stations.station_clusters(InputTables(spark, data_dir).stations)


def to_local_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the station's local time to each finite reading."""
    inputs = InputTables(spark, data_dir)
    readings = filter_finite(inputs.readings).select(
        "city", "metric", "ts_utc", "value"
    )
    return stations.with_local_time(readings, inputs.stations_with_zone)


def reverse_geocode_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest place and its country for each mobile report."""
    inputs = InputTables(spark, data_dir)
    return mobile.reverse_geocode(inputs.mobile_reports, inputs.places)


def approx_reverse_geocode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each mobile report to a place at most 5% plus 2 km farther than the nearest one."""
    inputs = InputTables(spark, data_dir)
    return mobile.approximate_reverse_geocode(inputs.mobile_reports, inputs.places)


def lookup_timezone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the time-zone polygon that contains each mobile report."""
    inputs = InputTables(spark, data_dir)
    return mobile.lookup_time_zones(inputs.mobile_reports, inputs.zones)


def utc_offset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the UTC offset for each mobile report's location and timestamp."""
    inputs = InputTables(spark, data_dir)
    return mobile.lookup_utc_offsets(inputs.mobile_reports, inputs.zones)


def approx_active_platforms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct platforms in each ten-degree cell, by month and overall."""
    return mobile.estimate_active_platforms(InputTables(spark, data_dir).mobile_reports)


def mobile_station_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match mobile reports to the nearest station's closest reading in time, for calibration."""
    inputs = InputTables(spark, data_dir)
    return mobile.match_reports_to_stations(
        inputs.mobile_reports, inputs.stations, inputs.readings
    )

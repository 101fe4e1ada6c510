"""Geolocation and analysis of ship and vehicle reports, each of which has its own coordinates.

Rows that share a ``report_id`` are duplicates, and all results count each report once.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skygauge.functions.clock import month_label, utc_offset_minutes, year_and_month
from skygauge.functions.columns import div, explode_values
from skygauge.functions.plausibility import LIMITS, TEMPERATURE
from skygauge.functions.sphere import is_valid_position
from skygauge.operators.gazetteer import Gazetteer
from skygauge.operators.joins import LookupTable
from skygauge.operators.nearest import nearest_join
from skygauge.operators.polygons import TimeZoneIndex
from skygauge.operators.series import asof_join
from skygauge.session import materialize
from skygauge.weather.readings import (
    get_latest_versions,
    filter_temperatures,
    filter_timestamped,
)

_PLACE_COLUMNS = ("report_id", "place_id", "country", "distance_km")
# 2**14 HyperLogLog registers give a standard error below 1%.
_SKETCH_BITS = 14


def _deduplicate_reports(reports: DataFrame, *columns: str) -> DataFrame:
    return reports.select("report_id", "lat", "lon", *columns).dropDuplicates(
        ["report_id"]
    )


def filter_valid_reports(reports: DataFrame) -> DataFrame:
    """Keep rows with a timestamp, a valid position and a plausible temperature."""
    low, high, _ = LIMITS[TEMPERATURE]
    return filter_timestamped(reports).filter(
        is_valid_position() & F.col("temperature").between(low, high)
    )


def reverse_geocode(reports: DataFrame, places: DataFrame) -> DataFrame:
    """Return each report's nearest place, country and distance, or nulls for invalid positions."""
    located = Gazetteer(places).locate(
        _deduplicate_reports(reports.filter(is_valid_position())), "report_id"
    )
    invalid_ids = reports.filter(~is_valid_position()).select("report_id").distinct()
    return located.select(*_PLACE_COLUMNS).unionByName(
        invalid_ids, allowMissingColumns=True
    )


def approximate_reverse_geocode(
    reports: DataFrame, places: DataFrame, tolerance_km: float = 2.0
) -> DataFrame:
    """Match each valid position to a place at most ``tolerance_km`` farther than the nearest."""
    positions = _deduplicate_reports(reports.filter(is_valid_position()))
    return (
        Gazetteer(places)
        .locate_nearly(positions, "report_id", tolerance_km)
        .select(*_PLACE_COLUMNS)
    )


def lookup_time_zones(reports: DataFrame, zones: DataFrame) -> DataFrame:
    """Return each report's lowest containing ``polygon_id``, its time zone and the match count."""
    located = TimeZoneIndex(zones).locate(_deduplicate_reports(reports), "report_id")
    return located.select("report_id", "polygon_id", "tz", "matches")


def lookup_utc_offsets(reports: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the UTC offset at the position and timestamp of each report inside a time zone."""
    positions = _deduplicate_reports(
        filter_timestamped(reports).filter(is_valid_position()), "ts_utc"
    )
    return (
        TimeZoneIndex(zones)
        .locate(positions, "report_id")
        .filter(F.col("matches") > 0)
        .select(
            "report_id",
            "tz",
            utc_offset_minutes("ts_utc", "tz").alias("offset_minutes"),
        )
        .withColumn("offset_hours", div("offset_minutes", 60).cast("int"))
    )


def estimate_active_platforms(reports: DataFrame, cell_degrees: int = 10) -> DataFrame:
    """Estimate distinct platforms per grid cell, by month and overall, by merging HLL sketches."""

    def floor_to_grid(coordinate: str) -> Column:
        degrees = F.floor(coordinate)
        return (
            (degrees - F.pmod(degrees, cell_degrees))
            .cast("int")
            .alias(f"{coordinate}_cell")
        )

    return (
        filter_timestamped(reports)
        .filter(is_valid_position())
        .groupBy(floor_to_grid("lat"), floor_to_grid("lon"), *year_and_month("ts_utc"))
        .agg(F.hll_sketch_agg("platform_id", _SKETCH_BITS).alias("sketch"))
        .withColumn("period", explode_values([month_label(), "all"]))
        .groupBy("lat_cell", "lon_cell", "period")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("platforms"))
    )


def match_reports_to_stations(
    reports: DataFrame,
    stations: DataFrame,
    readings: DataFrame,
    *,
    max_km: float = 25.0,
    max_lag: timedelta = timedelta(hours=1),
) -> DataFrame:
    """Join each report to its nearest station's temperature reading that is closest in time."""
    valid_reports = _deduplicate_reports(
        filter_valid_reports(reports), "ts_utc", "temperature"
    )
    station_coords = stations.select("city", "lat", "lon")
    matched_reports = materialize(
        nearest_join(valid_reports, "report_id", station_coords, "city", max_km=max_km)
    )
    matched_cities = LookupTable(matched_reports.select("city").distinct())
    station_readings = matched_cities.join(
        filter_temperatures(readings), ["city"], spread_by="ts_utc"
    )
    latest_readings = get_latest_versions(station_readings, ["city"])
    return (
        asof_join(
            matched_reports, latest_readings, ["city"], back=max_lag, ahead=max_lag
        )
        .filter(F.col("match").isNotNull())
        .select(
            "report_id",
            "city",
            "distance_km",
            F.col("match.ts_utc").alias("station_ts"),
            F.col("match.value").alias("station_value"),
            F.col("temperature").alias("mobile_value"),
        )
    )

"""Parse the station list, geolocate stations and join them to observations."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skygauge import findings
from skygauge.functions import parsing
from skygauge.functions.clock import local_time
from skygauge.functions.columns import evaluate_once
from skygauge.functions.sphere import is_valid_position
from skygauge.operators.gazetteer import Gazetteer
from skygauge.operators.joins import LookupTable
from skygauge.operators.linkage import single_linkage_clusters
from skygauge.operators.nearest import nearest_join
from skygauge.operators.polygons import TimeZoneIndex
from skygauge.operators.ranking import top_k
from skygauge.session import materialize


def parse_station_lines(station_lines: DataFrame) -> DataFrame:
    """Parse lines into ``city``, ``lat`` and ``lon``, or set ``fault`` if they are invalid.

    The first line of each file is skipped as its header.
    """
    header_lookup = LookupTable(
        station_lines.groupBy("file_id").agg(F.min("line_no").alias("header_no"))
    )
    name, lat, lon = (F.get(parsing.split_fields("line"), index) for index in range(3))
    entry = F.struct(
        F.trim(name).alias("city"),
        parsing.parse_finite_number(lat).alias("lat"),
        parsing.parse_finite_number(lon).alias("lon"),
    )
    error_reason = F.when(F.col("entry.city") == "", "bad_name").when(
        ~is_valid_position("entry.lat", "entry.lon"), "bad_coordinate"
    )
    return (
        header_lookup.join(station_lines, ["file_id"], spread_by="line_no")
        .filter(F.col("line_no") != F.col("header_no"))
        .withColumn("entry", evaluate_once(entry))
        .withColumn("fault", error_reason)
        .withColumn("entry", F.when(F.col("fault").isNull(), F.col("entry")))
        .select(*station_lines.columns, "entry.*", "fault")
    )


def get_latest_entries(parsed: DataFrame) -> DataFrame:
    """Return the latest valid entry per city, by ``file_id`` and then ``line_no``."""
    latest = F.max(F.struct("file_id", "line_no", "lat", "lon")).alias("last")
    return (
        parsed.filter(F.col("fault").isNull())
        .groupBy("city")
        .agg(latest)
        .select("city", "last.*")
    )


def scan_stations(station_lines: DataFrame, *, strict: bool = False) -> DataFrame:
    """Assign each line a ``status``: current, superseded, bad_name or bad_coordinate.

    In ``strict`` mode, raise on an invalid line or a duplicate station name.
    """
    parsed = parse_station_lines(station_lines)
    line_keys = ["file_id", "line_no"]
    current = get_latest_entries(parsed).select(
        *line_keys, F.lit("current").alias("status")
    )
    status = F.coalesce("fault", "status", F.lit("superseded")).alias("status")
    scanned = parsed.join(current, line_keys, "left").select(
        *line_keys, "city", "lat", "lon", status
    )
    if strict:
        scanned = materialize(scanned)
        rejected = scanned.filter(F.col("status") != "current")
        findings.report_findings(rejected, "bad or repeated station lines", strict=True)
    return scanned


def get_current_stations(
    station_lines: DataFrame, *, strict: bool = False
) -> DataFrame:
    """Build the current ``stations`` table from raw station file lines."""
    scanned = scan_stations(station_lines, strict=strict)
    return scanned.filter(F.col("status") == "current").select("city", "lat", "lon")


def with_country(stations: DataFrame, places: DataFrame | Gazetteer) -> DataFrame:
    """Add the nearest place's ``country``, unless the column already exists."""
    if "country" in stations.columns:
        return stations
    gazetteer = places if isinstance(places, Gazetteer) else Gazetteer(places)
    return gazetteer.locate(stations, "city").select(*stations.columns, "country")


def with_time_zone(stations: DataFrame, zones: DataFrame | TimeZoneIndex) -> DataFrame:
    """Add the containing polygon's ``tz`` (null if unmatched), unless the column already exists."""
    if "tz" in stations.columns:
        return stations
    zone_index = zones if isinstance(zones, TimeZoneIndex) else TimeZoneIndex(zones)
    return zone_index.locate(stations, "city").select(*stations.columns, "tz")


def with_country_and_time_zone(
    stations: DataFrame, places: DataFrame | Gazetteer, zones: DataFrame | TimeZoneIndex
) -> DataFrame:
    """Add both ``country`` and ``tz``."""
    located = with_country(with_time_zone(stations, zones), places)
    return located.select(*stations.drop("country", "tz").columns, "country", "tz")


def join_country(summaries: DataFrame, stations: DataFrame) -> DataFrame:
    """Join ``country`` to city-level aggregates, dropping cities with no station or country."""
    return summaries.join(_known(stations, "country"), "city")


def join_stations(df: DataFrame, stations: DataFrame, *columns: str) -> DataFrame:
    """Join station ``columns`` to individual observations, which may be heavily skewed by city."""
    return LookupTable(stations.select("city", *columns)).join(
        df, ["city"], spread_by="ts_utc"
    )


def with_local_time(df: DataFrame, stations: DataFrame) -> DataFrame:
    """Add ``tz`` and ``ts_local`` to observations; both are null for stations with no time zone."""
    return join_stations(df, stations, "tz").withColumn(
        "ts_local", local_time("ts_utc", "tz")
    )


def localize_observations(df: DataFrame, stations: DataFrame) -> DataFrame:
    """Add ``tz`` and ``ts_local``, dropping observations from stations with no time zone."""
    with_tz = join_stations(df, _known(stations, "tz"), "tz")
    return with_tz.withColumn("ts_local", evaluate_once(local_time("ts_utc", "tz")))


def _known(stations: DataFrame, column: str) -> DataFrame:
    return stations.select("city", column).filter(F.col(column).isNotNull())


def country_coverage(stations: DataFrame) -> DataFrame:
    """Return the station count, null ``tz`` count and distinct time zones per country."""
    return stations.groupBy("country").agg(
        F.count("*").alias("stations"),
        F.count_if(F.col("tz").isNull()).alias("unzoned"),
        F.sort_array(F.collect_set("tz")).alias("time_zones"),
    )


def nearest_stations(
    stations: DataFrame, k: int = 5, max_km: float = math.inf
) -> DataFrame:
    """Find each station's ``k`` nearest neighbours within ``max_km``, breaking ties by name."""
    station_coords = stations.select("city", "lat", "lon")
    candidates = station_coords.withColumnRenamed("city", "neighbour")
    # Request k + 1 neighbours because the results usually include a self-match.
    matches = nearest_join(
        station_coords, "city", candidates, "neighbour", k=k + 1, max_km=max_km
    )
    neighbours = matches.filter(F.col("neighbour") != F.col("city"))
    return top_k(neighbours, ["city"], ["position"], k, "position").select(
        "city", "position", "neighbour", "distance_km"
    )


def station_clusters(stations: DataFrame, link_km: float = 50.0) -> DataFrame:
    """Group stations by single-linkage clustering with a distance threshold of ``link_km``."""
    return single_linkage_clusters(stations, "city", link_km)

"""Maintains the station table by upserting records from amendment files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skygauge.operators.gazetteer import Gazetteer
from skygauge.operators.polygons import TimeZoneIndex
from skygauge.session import materialize
from skygauge.sinks.table import StoredTable
from skygauge.weather.stations import with_country_and_time_zone, parse_station_lines

_COLUMNS = ("city", "lat", "lon", "country", "tz")
_AMENDMENT_TYPE = "struct<file: string, version: bigint, line_no: bigint>"


def upsert_stations(
    stations: DataFrame,
    station_lines: DataFrame,
    places: DataFrame,
    zones: DataFrame,
    base_dir: str,
) -> DataFrame:
    """Upsert amendments into ``<base_dir>/stations`` and return the updated table.

    The table is initialized from ``stations``, and ``change`` compares each row to that baseline.
    Each row records the amendment line that last updated it, so stale or replayed files are no-ops
    and only amended stations are geocoded again. Amendments from CSV files are ordered by file
    name, then modification time; amendments from a table are ordered by file id.
    """
    spark = stations.sparkSession
    gazetteer = Gazetteer(places)
    tz_index = TimeZoneIndex(zones)
    table = StoredTable(spark, f"{base_dir}/stations")
    position = F.struct("lat", "lon")
    if not table.exists():
        lineage = {"listed_at": position, "set_by": F.lit(None).cast(_AMENDMENT_TYPE)}
        table.replace(
            with_country_and_time_zone(stations, gazetteer, tz_index)
            .select(*_COLUMNS)
            .withColumns(lineage)
        )

    if "file" in station_lines.columns:
        file_name = F.col("file")
        order_cols = [F.col("file"), F.col("modified_at")]
    else:
        file_name = F.col("file_id").cast("string")
        order_cols = [F.lit(""), F.col("file_id")]
    parsed = parse_station_lines(station_lines)
    invalid = parsed.dropna(subset="fault").select(
        file_name.alias("file"), "line_no", "line", "fault"
    )
    StoredTable(spark, f"{base_dir}/stations_quarantine").insert_new(
        invalid, invalid.columns
    )

    amendment = (
        F.struct(*order_cols, "line_no").cast(_AMENDMENT_TYPE).alias("amendment")
    )
    updates = (
        parsed.filter(F.col("fault").isNull())
        .groupBy("city")
        .agg(F.max(F.struct(amendment, "lat", "lon")).alias("last"))
        .select("city", "last.*")
        .join(table.read().select("city", "listed_at", "set_by"), "city", "left")
        .filter("set_by IS NULL OR amendment > set_by")
        .select("city", "lat", "lon", "listed_at", F.col("amendment").alias("set_by"))
    )
    geocoded_updates = materialize(
        with_country_and_time_zone(updates, gazetteer, tz_index)
    )
    if not geocoded_updates.isEmpty():
        table.upsert(geocoded_updates, ["city"])

    change_type = (
        F.when(F.col("listed_at").isNull(), "inserted")
        .when(F.col("listed_at") != position, "moved")
        .otherwise("unchanged")
    )
    return table.read().select(*_COLUMNS, change_type.alias("change"))

"""Schemas and readers for the input tables."""

import posixpath

from pyspark.sql import DataFrame, SparkSession

from skygauge.filesystem import escape_glob
from skygauge.functions.columns import div

SCHEMAS = {
    "stations": "city string, lat double, lon double",
    "station_lines": "file_id bigint, line_no bigint, line string",
    "feed_lines": (
        "file_id bigint, line_no bigint, network string, metric string,"
        " delivered_at timestamp_ntz, line string"
    ),
    "readings": (
        "city string, ts_utc timestamp_ntz, metric string, value double, received_at timestamp_ntz"
    ),
    "conditions": (
        "city string, ts_utc timestamp_ntz, description string, received_at timestamp_ntz"
    ),
    "mobile_reports": (
        "report_id bigint, platform_id bigint, ts_utc timestamp_ntz,"
        " lat double, lon double, temperature double"
    ),
    "places": "place_id bigint, lat double, lon double, country string",
    "zones": "polygon_id bigint, tz string, rings array<array<struct<lon:double,lat:double>>>",
}

_LINES_PER_BLOCK = 256


def read_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Read the Parquet file or folder at ``path`` with the schema of table ``name``."""
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def stream_table(
    spark: SparkSession, name: str, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files as they arrive at ``path``, with the schema of table ``name``."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source rejects a path to a single file, but accepts a glob that matches one.
    parent, basename = posixpath.split(escape_glob(path.rstrip("/")))
    return reader.parquet(posixpath.join(parent, f"{{{basename}}}"))


def repartition_feed_lines(
    scan: DataFrame, non_empty_splits: int | None = None
) -> DataFrame:
    """Repartition a ``feed_lines`` scan if its splits would occupy at most half the cores.

    Compressed lines explode into so many cells that even a single split is worth repartitioning.
    Splits inside a large row group are empty, so pass the number of ``non_empty_splits`` if known.
    """
    parallelism = scan.sparkSession.sparkContext.defaultParallelism
    if 2 * (non_empty_splits or scan.rdd.getNumPartitions()) > parallelism:
        return scan
    return scan.repartition(parallelism, "file_id", div("line_no", _LINES_PER_BLOCK))

"""Ingestion and auditing of the wide-format CSV deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skygauge.jobs import ingest
from skygauge.session import new_scratch_path
from skygauge.sources.inputs import InputTables
from skygauge.weather import feed_audit
from skygauge.weather.feed import Feed, parse_file_headers, header_columns


def feed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each column of each file to its city, normalizing padding and underscores."""
    columns = header_columns(
        parse_file_headers(InputTables(spark, data_dir).feed_lines)
    )
    return columns.select("file_id", "network", "metric", "position", "city")


def unpivot_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the numeric files to one row per finite value, without further validation."""
    readings = Feed(InputTables(spark, data_dir).feed_lines).numbers()
    return readings.select("city", "ts_utc", "metric", "value")


def unpivot_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the sky-description files to one row per cell, including empty cells."""
    return Feed(InputTables(spark, data_dir).feed_lines).descriptions()


def repair_decimal_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw and repaired values for cells made plausible by restoring a decimal point."""
    cells = Feed(InputTables(spark, data_dir).feed_lines).graded_cells()
    repaired_cells = cells.filter(F.col("grade") == "repaired")
    return repaired_cells.select(
        "file_id", "line_no", "city", "ts_utc", "metric", "cell", "value"
    )


def ingest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the numeric files and load them into a long-format table partitioned by month."""
    return ingest.ingest_readings(
        InputTables(spark, data_dir).deliveries, new_scratch_path(spark)
    )


def ingest_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sky-description files into a long-format table partitioned by month."""
    return ingest.ingest_conditions(
        InputTables(spark, data_dir).deliveries, new_scratch_path(spark)
    )


def audit_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's headers, malformed lines, ragged lines and duplicate hours."""
    return feed_audit.audit_files(Feed(InputTables(spark, data_dir).feed_lines))


def audit_feed_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count empty, unparseable, valid, repairable and rejected cells per sender, metric and city."""
    return feed_audit.audit_cells(Feed(InputTables(spark, data_dir).feed_lines))


def missing_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stations that have no column in a metric's files."""
    inputs = InputTables(spark, data_dir)
    return feed_audit.find_missing_stations(
        inputs.stations, parse_file_headers(inputs.feed_lines)
    )


def unlisted_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find city names whose data is dropped from reports because no station matches."""
    inputs = InputTables(spark, data_dir)
    return feed_audit.find_unlisted_cities(inputs.stations, **inputs.city_mentions)


def header_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the columns added, removed or reordered in each delivery."""
    return feed_audit.detect_header_changes(
        parse_file_headers(InputTables(spark, data_dir).feed_lines)
    )


def subtract_archived_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return live readings that are not yet in the delivered files."""
    inputs = InputTables(spark, data_dir)
    return feed_audit.find_unarchived_readings(inputs.readings, Feed(inputs.feed_lines))

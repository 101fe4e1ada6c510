"""Data quality checks for wide feed files: structure, cell values and station coverage."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skygauge import findings
from skygauge.functions import parsing
from skygauge.functions.columns import explode_values
from skygauge.functions.plausibility import ALL_METRICS
from skygauge.operators.joins import anti_join
from skygauge.operators.ranking import number_rows
from skygauge.session import materialize
from skygauge.weather.feed import QUALITY_GRADES, Feed, header_columns
from skygauge.weather.readings import filter_finite


def audit_files(feed: Feed, *, strict: bool = False) -> DataFrame:
    """Count each file's city columns, lines by type, ragged lines and duplicate timestamps.

    In ``strict`` mode, raise if a file has no header or contains a malformed or ragged line.
    """
    is_header = parsing.is_header("line")
    is_data = F.col("ts_utc").isNotNull()
    city_count = F.zeroifnull(F.array_size("cities"))
    field_count_diff = parsing.field_count("line") - 1 - city_count
    predicates = {
        "header_lines": is_header,
        "data_lines": is_data,
        "bad_lines": ~is_header & ~is_data,
        "short_lines": is_data & (field_count_diff < 0),
        "long_lines": is_data & (field_count_diff > 0),
    }
    audit = (
        feed.lines()
        .groupBy("file_id", city_count.alias("cities"), "ts_utc")
        .agg(
            *[
                F.count_if(predicate).alias(name)
                for name, predicate in predicates.items()
            ]
        )
        .groupBy("file_id", "cities")
        .agg(
            *[F.sum(name).alias(name) for name in predicates],
            (F.sum("data_lines") - F.count("ts_utc")).alias("repeated_times"),
            F.min("ts_utc").alias("first_ts"),
            F.max("ts_utc").alias("last_ts"),
        )
    )
    if strict:
        audit = materialize(audit)
        error_count = F.col("bad_lines") + F.col("short_lines") + F.col("long_lines")
        malformed = audit.filter((F.col("header_lines") == 0) | (error_count > 0))
        findings.report_findings(malformed, "malformed files", strict=True)
    return audit


def audit_cells(feed: Feed) -> DataFrame:
    """Count numeric cells by quality grade per network, metric and city."""
    return (
        feed.graded_cells()
        .groupBy("network", "metric", "city")
        .agg(
            *[
                F.count_if(F.col("grade") == grade).alias(f"{grade}_cells")
                for grade in QUALITY_GRADES
            ]
        )
    )


def find_missing_stations(
    stations: DataFrame,
    headers: DataFrame,
    metrics: Sequence[str] = ALL_METRICS,
    *,
    strict: bool = False,
) -> DataFrame:
    """Find ``metric`` and station pairs with no column in any file; raise on any if ``strict``."""
    expected = stations.select(explode_values(metrics).alias("metric"), "city")
    missing = anti_join(expected, header_columns(headers), ["metric", "city"])
    if strict:
        findings.report_findings(missing, "stations without a column", strict=True)
    return missing


def find_unlisted_cities(stations: DataFrame, **sources: DataFrame) -> DataFrame:
    """Count rows per named source for each ``city`` missing from ``stations``."""
    counts = [
        df.groupBy(F.lit(name).alias("source"), "city").agg(
            F.count("*").alias("occurrences")
        )
        for name, df in sources.items()
    ]
    unlisted = reduce(DataFrame.unionByName, counts).join(stations, "city", "left_anti")
    return unlisted.select("source", "city", "occurrences")


def detect_header_changes(headers: DataFrame) -> DataFrame:
    """Detect columns added, removed or moved since the previous file per network and metric."""
    series_keys = ["network", "metric"]
    files = number_rows(headers, series_keys, ["delivered_at", "file_id"], "turn")
    previous_files = files.select(
        *series_keys,
        (F.col("turn") + 1).alias("turn"),
        F.col("file_id").alias("previous_file_id"),
        F.col("cities").alias("previous_cities"),
    )
    old_pos = F.col("old_position")
    new_pos = F.col("new_position")
    change = (
        F.when(old_pos.isNull(), "added")
        .when(new_pos.isNull(), "removed")
        .otherwise("moved")
    )
    pair_keys = ["file_id", "previous_file_id"]
    return (
        files.join(previous_files, [*series_keys, "turn"])
        .filter(F.col("cities") != F.col("previous_cities"))
        .select(
            *pair_keys,
            F.posexplode(F.array("previous_cities", "cities")).alias(
                "is_new", "cities"
            ),
        )
        .transform(header_columns)
        .groupBy(*pair_keys, "city")
        .agg(
            F.max(F.when(F.col("is_new") == 0, F.col("position"))).alias(
                "old_position"
            ),
            F.max(F.when(F.col("is_new") == 1, F.col("position"))).alias(
                "new_position"
            ),
        )
        .filter(~old_pos.eqNullSafe(new_pos))
        .select(
            "file_id",
            "city",
            "previous_file_id",
            change.alias("change"),
            old_pos,
            new_pos,
        )
    )


def find_unarchived_readings(readings: DataFrame, feed: Feed) -> DataFrame:
    """Return finite live readings with no matching numeric feed cell, preserving duplicates."""
    return anti_join(
        filter_finite(readings), feed.numbers(), ["city", "metric"], time="ts_utc"
    )

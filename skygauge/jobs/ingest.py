"""Ingest raw wide-format files into typed long-format tables, quarantining invalid records.

Loads are incremental. A rerun, even after an interruption, processes only files not yet loaded.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skygauge.functions.plausibility import DESCRIPTION, NUMERIC_METRICS
from skygauge.jobs.ledger import new_batches
from skygauge.session import (
    SMALL_SPLIT_SETTINGS,
    CONCURRENT_WRITER_SETTINGS,
    default_settings,
)
from skygauge.sinks.table import BY_MONTH, BatchId, StoredTable
from skygauge.sources.deliveries import DeliverySource
from skygauge.weather.clear_sky import is_clear
from skygauge.weather.feed import Feed, cell_description, with_quality_grades

_READING_COLUMNS = ("city", "ts_utc", "metric", "value", "repaired")
_CONDITION_COLUMNS = ("city", "ts_utc", "description", "is_clear")
_QUARANTINE_COLUMNS = ("file_id", "line_no", "metric", "city", "text", "reason")
# Keep partitions small: they are sized by input lines, and each line explodes into many cells.
_SMALL_PARTITION_CONF = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "4m"}


class LongTable:
    """A month-partitioned ``table`` of valid cells and a ``quarantine`` table of rejected rows."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = StoredTable(spark, path, BY_MONTH)
        self.quarantine = StoredTable(spark, f"{path}_quarantine")

    def load(
        self, validated_df: DataFrame, columns: Sequence[str], batch_id: BatchId
    ) -> None:
        """Write ``columns`` and ``file_id`` for rows with a null ``reason``; quarantine the rest.

        Rows are computed and staged in a single write, then each table commits its own files.
        There is no shuffle, so the input should be clustered by month, as :class:`Feed` output is.
        """
        if self.table.holds(batch_id):
            return
        is_valid = F.col("reason").isNull()
        partition_cols = {
            "usable": is_valid,
            "year": F.when(is_valid, F.year("ts_utc")).otherwise(0),
            "month": F.when(is_valid, F.month("ts_utc")).otherwise(0),
        }
        error_cols = {"line_no": F.col("line_no"), "text": F.col("cell")}
        df = validated_df.withColumns(
            partition_cols | {k: F.when(~is_valid, v) for k, v in error_cols.items()}
        )
        df = df.select(
            *dict.fromkeys([*columns, *_QUARANTINE_COLUMNS, *partition_cols])
        )
        staging_path = f"{self.table.path}/write={uuid.uuid4().hex}"
        with default_settings(
            df.sparkSession,
            SMALL_SPLIT_SETTINGS | _SMALL_PARTITION_CONF | CONCURRENT_WRITER_SETTINGS,
        ):
            df.write.partitionBy(*partition_cols).save(staging_path, "parquet")
        quarantine_schema = df.select(*_QUARANTINE_COLUMNS).schema
        self.quarantine.adopt(
            f"{staging_path}/usable=false/year=0/month=0", quarantine_schema, batch_id
        )
        table_schema = df.select(*columns, "file_id", *BY_MONTH).schema
        self.table.adopt(f"{staging_path}/usable=true", table_schema, batch_id)


def ingest_readings(deliveries: DeliverySource, output_dir: str) -> DataFrame:
    """Load in-range or repairable values into ``<output_dir>/readings`` and return the table."""
    target = LongTable(deliveries.spark, f"{output_dir}/readings")
    for batch_id, feed in new_batches(deliveries, target.table):
        target.load(
            validate_numeric_cells(feed, repair=True), _READING_COLUMNS, batch_id
        )
    return target.table.read().drop("file_id")


def ingest_conditions(deliveries: DeliverySource, output_dir: str) -> DataFrame:
    """Load weather descriptions into ``<output_dir>/conditions`` and return the table.

    Empty cells are included.
    """
    target = LongTable(deliveries.spark, f"{output_dir}/conditions")
    for batch_id, feed in new_batches(deliveries, target.table):
        cells_df = feed.cells_and_bad_lines([DESCRIPTION]).withColumnRenamed(
            "fault", "reason"
        )
        conditions_df = cells_df.select("*", cell_description()).withColumn(
            "is_clear", is_clear()
        )
        target.load(conditions_df, _CONDITION_COLUMNS, batch_id)
    return target.table.read().drop("file_id")


def validate_numeric_cells(feed: Feed, *, repair: bool) -> DataFrame:
    """Return non-empty numeric cells and malformed lines with a ``value`` or reject ``reason``."""
    grade = F.col("grade")
    reason = F.when(grade == "junk", "not_a_number").when(
        grade == "rejected", "out_of_range"
    )
    return (
        with_quality_grades(feed.cells_and_bad_lines(NUMERIC_METRICS), repair=repair)
        .filter(F.col("fault").isNotNull() | (F.trim("cell") != ""))
        .withColumns(
            {"reason": F.coalesce("fault", reason), "repaired": grade == "repaired"}
        )
    )

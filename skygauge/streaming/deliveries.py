"""Streaming ingestion of wide-format CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skygauge.functions import parsing
from skygauge.jobs.ingest import LongTable, validate_numeric_cells
from skygauge.operators.joins import LookupTable
from skygauge.operators.ranking import top_k
from skygauge.session import materialize
from skygauge.sinks.table import BY_MONTH, BatchId, StoredTable
from skygauge.sources import csv_files
from skygauge.sources.deliveries import FeedTable
from skygauge.sources.tables import read_table, stream_table
from skygauge.streaming.live_table import LiveTable
from skygauge.weather.feed import Feed

_READING_COLUMNS = ("city", "metric", "ts_utc", "value")
_COLUMNS = (*_READING_COLUMNS, "file_id", *BY_MONTH)


def watch_csv_folder(
    spark: SparkSession,
    landing_folder: str,
    folder: str,
    files_per_batch: int | None = None,
    manifest: DataFrame | None = None,
) -> LiveTable:
    """Append plausible numeric readings from each new file to ``<folder>/delivered_readings``.

    Files must be moved into ``landing_folder`` fully written, each under a new name. Invalid
    records go to a quarantine table, and files with an unknown metric trigger a warning.
    """
    target = LongTable(spark, f"{folder}/delivered_readings")

    def process_batch(text: DataFrame, batch_id: BatchId) -> None:
        csv_files.warn_of_unknown_metrics(csv_files.list_batch_files(text, manifest))
        feed = Feed(csv_files.feed_lines(text, manifest))
        target.load(
            validate_numeric_cells(feed, repair=False), _READING_COLUMNS, batch_id
        )

    stream = csv_files.stream_feed_text(spark, landing_folder, files_per_batch)
    return LiveTable(stream, process_batch, target.table, _COLUMNS)


def watch_feed_lines(
    spark: SparkSession, path: str, folder: str, files_per_batch: int | None = None
) -> LiveTable:
    """Ingest readings like :func:`watch_csv_folder`, but from a Parquet ``feed_lines`` table.

    A file's lines may span micro-batches. When a file first appears, its header is looked up in
    the whole source table and saved to ``delivered_headers``. Lines without a header are buffered
    in ``headless_lines`` until it arrives.
    """
    target = LongTable(spark, f"{folder}/delivered_readings")
    headers = StoredTable(spark, f"{folder}/delivered_headers")
    buffer_table = StoredTable(spark, f"{folder}/headless_lines")

    def process_batch(lines: DataFrame, batch_id: BatchId) -> None:
        files = materialize(lines.select("file_id").distinct())
        if not headers.holds(batch_id):
            new_files = headers.unseen(files, ["file_id"])
            source_lines = FeedTable(read_table(spark, "feed_lines", path)).lines(
                new_files
            )
            header_lines = source_lines.filter(parsing.is_header("line"))
            first_headers = top_k(
                header_lines, ["file_id"], ["line_no"], 1, "position"
            ).drop("position")
            headers.append(
                first_headers.join(new_files, "file_id", "left_semi"), batch_id
            )
        known_headers = materialize(headers.read().join(files, "file_id", "left_semi"))
        pending = (
            lines.unionByName(buffer_table.read()) if buffer_table.exists() else lines
        )
        validated = validate_numeric_cells(
            Feed(pending.unionByName(known_headers)), repair=False
        )
        target.load(
            validated.filter(~F.col("reason").eqNullSafe("no_header")),
            _READING_COLUMNS,
            batch_id,
        )

        header_lookup = LookupTable(
            known_headers.select("file_id", F.lit(True).alias("has_header"))
        )
        flagged = header_lookup.join(
            pending, ["file_id"], spread_by="line_no", how="left"
        )
        buffer_table.replace(
            flagged.filter(F.col("has_header").isNull()).select(lines.columns), batch_id
        )

    stream = stream_table(spark, "feed_lines", path, files_per_batch)
    return LiveTable(stream, process_batch, target.table, _COLUMNS)


def summarize_monthly_volumes(readings: DataFrame) -> DataFrame:
    """Compute the reading count, distinct file count and mean value per city, metric and month."""
    return readings.groupBy("city", "metric", *BY_MONTH).agg(
        F.count("*").alias("readings"),
        F.count_distinct("file_id").alias("files"),
        F.avg("value").alias("avg_value"),
    )

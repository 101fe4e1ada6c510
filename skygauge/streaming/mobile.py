"""Streaming daily temperature statistics per country from mobile platform reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skygauge.functions.clock import year_and_month
from skygauge.functions.summaries import weighted_mean
from skygauge.operators.gazetteer import Gazetteer
from skygauge.session import materialize
from skygauge.sinks.table import BY_MONTH, BatchId, StoredTable
from skygauge.streaming.live_table import LiveTable
from skygauge.weather.mobile import filter_valid_reports


def country_days(reports: DataFrame, places: DataFrame, folder: str) -> LiveTable:
    """Maintain daily report counts and mean temperatures per country in ``<folder>/country_days``.

    Processed IDs are tracked in ``counted_reports``, so duplicates are dropped however late.
    """
    spark = reports.sparkSession
    gazetteer = Gazetteer(places)
    daily_stats = StoredTable(spark, f"{folder}/country_days", ["year"])
    processed_ids = StoredTable(spark, f"{folder}/counted_reports", BY_MONTH)

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        geocoded = materialize(
            gazetteer.locate(processed_ids.unseen(batch_df, ["report_id"]), "report_id")
        )
        partial_stats = geocoded.select(
            "country",
            F.to_date("ts_utc").alias("day"),
            "year",
            F.lit(1).cast("long").alias("reports"),
            F.col("temperature").alias("avg_temperature"),
        )
        # Write the IDs last, so that a replay after a failure still treats these reports as new.
        daily_stats.merge(
            partial_stats, ["country", "day"], _merge_daily_stats, batch_id
        )
        processed_ids.append(geocoded.select("report_id", *BY_MONTH), batch_id)

    stream = (
        filter_valid_reports(reports)
        .select("*", *year_and_month("ts_utc"))
        .drop("platform_id")
    )
    return LiveTable(
        stream,
        process_batch,
        daily_stats,
        ["country", "day", "reports", "avg_temperature"],
    )


def _merge_daily_stats(days: DataFrame) -> DataFrame:
    return days.groupBy("country", "day", "year").agg(
        F.sum("reports").alias("reports"),
        weighted_mean("avg_temperature", "reports").alias("avg_temperature"),
    )

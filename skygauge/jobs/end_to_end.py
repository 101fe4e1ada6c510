"""Resumable end-to-end pipeline: ingestion, station enrichment, reports and export."""

from collections.abc import Callable

from pyspark.sql import functions as F

from skygauge.functions.plausibility import TEMPERATURE
from skygauge.jobs import documents, ingest
from skygauge.sinks import reports
from skygauge.sinks.publish import is_published, publish
from skygauge.sinks.table import StoredTable
from skygauge.sources.inputs import InputTables
from skygauge.weather import clear_sky, statistics, swing


def run_all(inputs: InputTables, output_dir: str, run_id: str) -> str:
    """Run all incomplete stages under ``<output_dir>/<run_id>`` and return the export directory.

    A stage is complete once its directory is published there; output from failed attempts stays
    elsewhere. Unlike the standalone report jobs, these reports read the cleaned tables, so they
    include repaired values and exclude out-of-range ones.
    """
    spark = inputs.spark

    def run_stage(name: str, write: Callable[[str], object]) -> str:
        path = f"{output_dir}/{run_id}/{name}"
        if not is_published(spark, path):
            publish(spark, path, write)
        return path

    readings_path = run_stage(
        "readings", lambda path: ingest.ingest_readings(inputs.deliveries, path)
    )
    conditions_path = run_stage(
        "conditions", lambda path: ingest.ingest_conditions(inputs.deliveries, path)
    )
    stations_path = run_stage(
        "stations", lambda path: inputs.enriched_stations.write.parquet(path)
    )
    readings = StoredTable(spark, f"{readings_path}/readings").read()
    conditions = StoredTable(spark, f"{conditions_path}/conditions").read()
    stations = spark.read.parquet(stations_path)

    def write_clear_spring(path: str) -> None:
        spring_conditions_df = conditions.filter(
            F.col("month").isin(*clear_sky.SPRING_MONTHS)
        )
        clear_spring_df = clear_sky.find_clear_springs(
            spring_conditions_df, clear_sky.is_clear_by_share()
        )
        reports.write_clear_spring(
            clear_sky.collect_cities_per_year(clear_spring_df), path
        )

    def write_monthly_stats(path: str) -> None:
        reports.write_monthly_stats(
            statistics.country_monthly_stats(readings, stations), path
        )

    def write_seasonal_range_ranking(path: str) -> None:
        temperatures = readings.filter(F.col("metric") == TEMPERATURE)
        reports.write_swing_chart(swing.build_ranking(temperatures, stations), path)

    writers = (write_clear_spring, write_monthly_stats, write_seasonal_range_ranking)
    report_paths = {
        name: run_stage(name, write) for name, write in zip(reports.REPORTS, writers)
    }
    return run_stage(
        "documents",
        lambda path: documents.export_documents(spark, path, **report_paths),
    )

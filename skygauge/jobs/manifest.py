"""Load arbitrarily named wide-format CSV files using a manifest, and record each file's status."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skygauge import findings
from skygauge.functions.plausibility import ALL_METRICS
from skygauge.jobs import ledger
from skygauge.jobs.ingest import ingest_conditions, ingest_readings
from skygauge.sinks.table import StoredTable
from skygauge.sources.deliveries import FeedFolder


def load_by_manifest(input_dir: str, manifest: DataFrame, output_dir: str) -> DataFrame:
    """Ingest the files in ``input_dir`` and return the audit table ``<output_dir>/file_accounts``.

    ``manifest`` maps each ``file``, a path relative to ``input_dir``, to its ``metric``. Every file
    in the manifest or the directory gets a ``status``: ``missing`` (absent or zero bytes),
    ``not_in_manifest``, ``no_header``, ``unknown_metric`` or ``loaded``. Per-file statistics are
    computed from the stored tables.
    """
    spark = manifest.sparkSession
    deliveries = FeedFolder(spark, input_dir, manifest).snapshot(ledger.FILES_PER_BATCH)
    ingest_readings(deliveries, output_dir)
    ingest_conditions(deliveries, output_dir)

    readings = StoredTable(spark, f"{output_dir}/readings").read()
    conditions = StoredTable(spark, f"{output_dir}/conditions").read()
    file_stats = readings.unionByName(conditions, allowMissingColumns=True).groupBy(
        "file_id"
    )
    file_stats = file_stats.agg(
        F.count("*").alias("stored_rows"),
        F.count_distinct("city").alias("cities"),
        F.avg("value").alias("avg_value"),
    )
    files_with_header = deliveries.headers().select(
        "file_id", F.lit(True).alias("has_header")
    )
    manifest_entries = manifest.select(
        "file", "metric", F.lit(True).alias("is_named")
    ).distinct()
    status = (
        F.when(F.col("file_id").isNull(), "missing")
        .when(F.col("is_named").isNull(), "not_in_manifest")
        .when(F.col("has_header").isNull(), "no_header")
        .when(F.col("metric").isin(*ALL_METRICS), "loaded")
        .otherwise("unknown_metric")
    )
    audit_table = StoredTable(spark, f"{output_dir}/file_accounts")
    audit_table.replace(
        manifest_entries.join(deliveries.files().drop("metric"), "file", "full")
        .join(files_with_header, "file_id", "left")
        .join(file_stats, "file_id", "left")
        .select(
            "file",
            "metric",
            status.alias("status"),
            "stored_rows",
            "cities",
            "avg_value",
        )
        .fillna(0, ["stored_rows", "cities"])
    )
    skipped_files = (
        audit_table.read().filter(F.col("status") != "loaded").select("file", "status")
    )
    findings.report_findings(
        skipped_files,
        f"files left unloaded are listed in {audit_table.path}",
        strict=False,
    )
    return audit_table.read()

"""Export stored reports as JSON collections for import into a document database."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skygauge.filesystem import escape_glob
from skygauge.sinks import reports
from skygauge.sinks.publish import publish

# Collection names and schemas for the clear-spring, monthly-statistics and seasonal-range reports.
COLLECTIONS = {
    "query1": "_id string, year string, cities array<string>",
    "query2": "_id string, ID string, value map<string, double>",
    "query3": "_id string, ID string, value struct<_1: double, _2: bigint>",
}


def export_documents(
    spark: SparkSession,
    export_dir: str,
    *,
    clear_spring: str,
    monthly_stats: str,
    swing_chart: str,
) -> None:
    """Overwrite the collections in ``export_dir`` with the reports stored at the three paths.

    ``<export_dir>/<collection>`` then contains only the current documents, as JSON Lines. They keep
    their stored structure and gain a deterministic ``_id`` derived from their key.
    """
    clear_spring_df = reports.read_report(
        spark, clear_spring, reports.CLEAR_SPRING_SCHEMA
    )
    stats_df = reports.read_report(spark, monthly_stats, reports.MONTHLY_STATS_SCHEMA)
    ranking_df = reports.read_report(spark, swing_chart, reports.SWING_CHART_SCHEMA)
    collection_dfs = (
        clear_spring_df.select(F.col("year").alias("_id"), "year", "cities"),
        stats_df.select(F.concat_ws(":", "metric", "ID").alias("_id"), "ID", "value"),
        ranking_df.select(F.col("ID").alias("_id"), "ID", "value"),
    )
    for name, documents in zip(COLLECTIONS, collection_dfs):
        publish(spark, f"{export_dir}/{name}", documents.write.json)


def read_documents(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read, flatten and union all collections. Columns missing from a collection are null."""
    value = F.col("value")
    projections = (
        ["cities"],
        [value[name].alias(f"{name}_value") for name in ("min", "max", "avg", "std")],
        [value["_1"].alias("swing"), value["_2"].cast("int").alias("prev_position")],
    )
    flattened_dfs = [
        reports.read_report(spark, escape_glob(f"{export_dir}/{name}"), schema).select(
            F.lit(name).alias("collection"), F.col("_id").alias("doc_id"), *columns
        )
        for (name, schema), columns in zip(COLLECTIONS.items(), projections)
    ]
    return reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), flattened_dfs
    )

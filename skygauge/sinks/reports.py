"""Read and write the three reports as JSON Lines. Output directories must not already exist."""

import time
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skygauge.functions.clock import month_label, year_label

CLEAR_SPRING = "clear_spring"
MONTHLY_STATS = "monthly_stats"
SWING_CHART = "swing_chart"
REPORTS = (CLEAR_SPRING, MONTHLY_STATS, SWING_CHART)

CLEAR_SPRING_SCHEMA = "year string, cities array<string>"
MONTHLY_STATS_SCHEMA = "ID string, value map<string, double>, metric string"
SWING_CHART_SCHEMA = "ID string, value struct<_1: double, _2: bigint>, country string"


def new_run_stamp() -> str:
    """Return the current time in epoch milliseconds, as a string."""
    return str(time.time_ns() // 1_000_000)


@dataclass(frozen=True)
class ReportRun:
    """Output location of a single run. All of its reports share the same ``stamp``."""

    folder: str
    stamp: str = field(default_factory=new_run_stamp)

    def path(self, report_name: str) -> str:
        """Return this run's output path for ``report_name``."""
        return f"{self.folder}/{report_name}/{self.stamp}"


def read_report(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a report using one of the schemas above, failing on malformed records."""
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)


def write_clear_spring(cities_by_year: DataFrame, path: str) -> None:
    """Write a single file with one record per year, sorted by year."""
    output_df = cities_by_year.select(year_label().alias("year"), "cities")
    output_df.repartition(1).sortWithinPartitions("year").write.json(path)


def write_city_years(city_years: DataFrame, path: str) -> None:
    """Write one record per city and year."""
    city_years.select("city", year_label().alias("year")).write.json(path)


def write_monthly_stats(stats: DataFrame, path: str) -> None:
    """Write one file per metric, sorted by ``ID``, with the statistics as a map in ``value``."""
    stat_names = ("avg", "max", "min", "std")
    value = F.map_from_arrays(
        F.lit(list(stat_names)), F.array(*[f"{name}_value" for name in stat_names])
    )
    key = F.concat_ws(" ", "country", month_label())
    _write_per_metric(
        stats.select("metric", key.alias("ID"), value.alias("value")), ["ID"], path
    )


def write_rounded_monthly_stats(stats: DataFrame, path: str) -> None:
    """Write one file of flat records per metric, sorted by country, year and month."""
    output_df = stats.select(
        "metric",
        "country",
        year_label().alias("year"),
        F.format_string("%02d", "month").alias("month"),
        *[
            F.col(f"{name}_value").alias(f"my_{name}")
            for name in ("min", "max", "avg", "std")
        ],
    )
    _write_per_metric(output_df, ["country", "year", "month"], path)


def _write_per_metric(df: DataFrame, sort_cols: list[str], path: str) -> None:
    # Each file has only one record per country and month, regardless of input volume.
    sorted_df = df.repartition("metric").sortWithinPartitions("metric", *sort_cols)
    sorted_df.write.partitionBy("metric").json(path)


def write_swing_chart(ranking: DataFrame, path: str) -> None:
    """Write the ranking partitioned by country, in rank order across files sorted by name.

    ``value`` holds the seasonal range and the zero-based previous rank. Partition values are
    URL-encoded because some file systems do not support accented characters.
    """
    zero_based_prev_rank = (F.col("prev_rank") - 1).cast("long")
    (
        ranking.withColumn("ID", F.concat_ws(" ; ", "country", "city"))
        .withColumn(
            "value",
            F.struct(F.col("swing").alias("_1"), zero_based_prev_rank.alias("_2")),
        )
        .withColumn("country", F.url_encode("country"))
        .orderBy("country", "rank")
        .select("ID", "value", "country")
        .write.partitionBy("country")
        .json(path)
    )

"""Temperature indicators per city: daily summaries, anomalies, heat waves and frost.

``temperatures`` holds plausible readings with ``city``, ``ts_utc`` and ``value`` columns. Windows
partitioned only by city run on daily aggregates, so partition size is bounded by the date range.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skygauge.functions.clock import DAY, local_time, year_and_month
from skygauge.operators.ranking import nearest_rank
from skygauge.operators.series import day_runs, merge_spells, trailing_summary
from skygauge.weather.readings import daily_means, daily_ranges
from skygauge.weather.stations import localize_observations

FREEZING_POINT = 273.15
DEGREE_DAY_BASE = 291.15
MAX_FROST_GAP = timedelta(hours=3)

_MIN_DEVIATION = 1e-6


def local_daily_extremes(temperatures: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute the min, max, mean and earliest time of the max per station and local day."""
    first_max_ts = F.min(F.struct(-F.col("value"), "ts_utc"))["ts_utc"]
    return (
        localize_observations(temperatures, stations)
        .groupBy("city", F.to_date("ts_local").alias("local_day"), "tz")
        .agg(
            F.count("*").alias("readings"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.avg("value").alias("avg_value"),
            local_time(first_max_ts, "tz").alias("max_at"),
        )
        .drop("tz")
    )


def daily_anomalies(temperatures: DataFrame) -> DataFrame:
    """Compute daily anomalies and z-scores against the city's ``normal`` for that month of year."""
    month_window = Window.partitionBy("city", F.month("day"))
    anomaly = F.col("value") - F.col("normal")
    stddev = F.col("deviation")
    return (
        daily_means(temperatures)
        .withColumns(
            {
                "normal": F.avg("value").over(month_window),
                "deviation": F.stddev_samp("value").over(month_window),
            }
        )
        .select(
            "city",
            "day",
            F.col("value").alias("avg_value"),
            "normal",
            anomaly.alias("anomaly"),
            F.when(stddev >= _MIN_DEVIATION, anomaly / stddev).alias("z_score"),
        )
    )


def heat_waves(
    temperatures: DataFrame, percentile: int = 90, min_days: int = 3
) -> DataFrame:
    """Find runs of ``min_days`` or more with highs above the city's daily-high ``percentile``."""
    city_window = Window.partitionBy("city")
    is_threshold = F.col("position") == nearest_rank(percentile, F.col("all_days"))
    hot_days = (
        daily_ranges(temperatures)
        .withColumn("position", F.row_number().over(city_window.orderBy("high")))
        .withColumn("all_days", F.count("*").over(city_window))
        .withColumn(
            "threshold", F.max(F.when(is_threshold, F.col("high"))).over(city_window)
        )
        .filter(F.col("high") > F.col("threshold"))
    )
    agg_exprs = [F.max("high").alias("peak"), F.max("threshold").alias("threshold")]
    return day_runs(hot_days, ["city"], *agg_exprs).filter(F.col("days") >= min_days)


def degree_days(temperatures: DataFrame, base: float = DEGREE_DAY_BASE) -> DataFrame:
    """Compute heating and cooling degree days per city and month, with year-to-date totals."""
    excess = (F.col("low") + F.col("high")) / 2 - base
    ytd_window = Window.partitionBy("city", "year").orderBy("month")
    return (
        daily_ranges(temperatures)
        .groupBy("city", *year_and_month("day"))
        .agg(
            F.count("*").cast("int").alias("days"),
            F.sum(F.greatest(-excess, F.lit(0.0))).alias("heating"),
            F.sum(F.greatest(excess, F.lit(0.0))).alias("cooling"),
        )
        .withColumns(
            {f"{n}_to_date": F.sum(n).over(ytd_window) for n in ("heating", "cooling")}
        )
    )


def rolling_day_stats(temperatures: DataFrame) -> DataFrame:
    """Compute the trailing 24-hour min, max and mean per city at each reading timestamp."""
    return trailing_summary(temperatures, ["city"], "value", DAY)


def to_single_reading_frost_spells(temperatures: DataFrame) -> DataFrame:
    """Convert each below-freezing reading into a single-reading frost spell."""
    return temperatures.filter(F.col("value") < FREEZING_POINT).select(
        "city",
        F.col("ts_utc").alias("first_ts"),
        F.col("ts_utc").alias("last_ts"),
        F.lit(1).cast("long").alias("readings"),
        F.col("value").alias("min_value"),
    )


def merge_frost_spells(
    spells: DataFrame, max_gap: timedelta = MAX_FROST_GAP
) -> DataFrame:
    """Merge each city's frost spells that are at most ``max_gap`` apart."""
    agg_exprs = [
        F.sum("readings").alias("readings"),
        F.min("min_value").alias("min_value"),
    ]
    return merge_spells(spells, ["city"], max_gap, *agg_exprs)

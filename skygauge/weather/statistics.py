"""Weather statistics by country and month.

``values`` holds readings or numeric feed values, already validated as the caller requires, with
columns ``city``, ``metric``, ``ts_utc`` and ``value``. ``stations`` needs a ``country`` column.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skygauge.functions.clock import month_label, year_and_month, year_label
from skygauge.functions.columns import explode_values, round_to_two_decimals
from skygauge.functions.summaries import (
    STATISTICS,
    pooled_summary_aggregates,
    summary_aggregates,
)
from skygauge.operators.joins import LookupTable
from skygauge.operators.ranking import exact_percentiles, percentile_column_name, top_k
from skygauge.weather.readings import SERIES_KEYS, monthly_means
from skygauge.weather.stations import localize_observations, join_country, join_stations

COUNTRY_MONTH_KEYS = ("metric", "country", "year", "month")
DEFAULT_PERCENTILES = (5, 50, 95)


def city_monthly_summaries(values: DataFrame) -> DataFrame:
    """Compute the count, min, max, mean and standard deviation per city, metric and UTC month."""
    return values.groupBy(*SERIES_KEYS, *year_and_month("ts_utc")).agg(
        *summary_aggregates()
    )


def country_monthly_summaries(values: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute monthly summaries per country, pooled over all values rather than city means."""
    city_summaries = join_country(city_monthly_summaries(values), stations)
    return city_summaries.groupBy(*COUNTRY_MONTH_KEYS).agg(*pooled_summary_aggregates())


def country_monthly_stats(values: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute the min, max, mean and sample standard deviation per metric, country and month."""
    return country_monthly_summaries(values, stations).drop("readings")


def round_stats(stats: DataFrame) -> DataFrame:
    """Round the summary statistics to two decimals for publication.

    Floating-point summation error is removed first, so an exact halfway mean always rounds up.
    """
    return stats.withColumns(
        {name: round_to_two_decimals(F.round(name, 9)) for name in STATISTICS}
    )


def rollup(values: DataFrame, stations: DataFrame) -> DataFrame:
    """Roll up statistics to city, country and world level, by month, by year and overall."""
    areas = {
        "city": F.col("city"),
        "country": F.col("country"),
        "world": F.lit("world"),
    }
    levels = [
        F.struct(F.lit(level).alias("area_level"), area.alias("area"))
        for level, area in areas.items()
    ]
    return (
        join_country(city_monthly_summaries(values), stations)
        .withColumn("period", explode_values([month_label(), year_label(), "all"]))
        .select("*", F.inline(F.array(*levels)))
        .groupBy("metric", "area_level", "area", "period")
        .agg(*pooled_summary_aggregates())
    )


def monthly_percentiles(
    values: DataFrame,
    stations: DataFrame,
    percentiles: Sequence[int] = DEFAULT_PERCENTILES,
) -> DataFrame:
    """Compute exact percentiles per metric, country and month, without interpolation."""
    histogram = (
        join_stations(values, stations, "country")
        .groupBy("metric", "country", *year_and_month("ts_utc"), "value")
        .agg(F.count("*").alias("readings"))
    )
    return exact_percentiles(
        histogram, COUNTRY_MONTH_KEYS, "value", "readings", percentiles
    )


def approximate_quantiles(
    values: DataFrame,
    stations: DataFrame,
    percentiles: Sequence[int] = DEFAULT_PERCENTILES,
    sketch_size: int = 1000,
) -> DataFrame:
    """Estimate percentiles per metric and country, by month and overall (by merging sketches).

    KLL sketches return observed values, with a rank error of about 0.2% at the default size.
    """
    estimates = [
        F.kll_sketch_get_quantile_double("sketch", F.lit(p / 100)).alias(
            percentile_column_name(p)
        )
        for p in percentiles
    ]
    return (
        join_stations(values, stations, "country")
        .groupBy("country", *year_and_month("ts_utc"), "metric")
        .agg(F.kll_sketch_agg_double("value", sketch_size).alias("sketch"))
        .withColumn("period", explode_values([month_label(), "all"]))
        .groupBy("metric", "country", "period")
        .agg(F.kll_merge_agg_double("sketch", sketch_size).alias("sketch"))
        .select("*", F.kll_sketch_get_n_double("sketch").alias("readings"), *estimates)
        .drop("sketch")
    )


def year_over_year(values: DataFrame, stations: DataFrame) -> DataFrame:
    """Compare each country-month with the previous year, using cities that reported in both."""
    window = Window.partitionBy(*SERIES_KEYS, "month").orderBy("year")
    prev_mean = F.when(
        F.lag("year").over(window) == F.col("year") - 1, F.lag("value").over(window)
    )
    paired = monthly_means(values, SERIES_KEYS).withColumn("prev_value", prev_mean)
    return (
        join_country(paired.filter(F.col("prev_value").isNotNull()), stations)
        .groupBy(*COUNTRY_MONTH_KEYS)
        .agg(
            F.count("*").alias("cities"),
            F.avg("value").alias("avg_value"),
            F.avg("prev_value").alias("prev_value"),
        )
        .withColumn("change", F.col("avg_value") - F.col("prev_value"))
    )


def diurnal_profile(values: DataFrame, stations: DataFrame) -> DataFrame:
    """Average each metric by country, month and local hour, weighting all cities equally."""
    time_keys = [
        F.month("ts_local").alias("month"),
        F.hour("ts_local").alias("local_hour"),
    ]
    means = (
        localize_observations(values, stations)
        .groupBy(*SERIES_KEYS, *time_keys)
        .avg("value")
    )
    return (
        join_country(means, stations)
        .groupBy("metric", "country", "month", "local_hour")
        .agg(F.count("*").alias("cities"), F.avg("avg(value)").alias("avg_value"))
    )


def daily_series(
    values: DataFrame, stations: DataFrame, *, local_days: bool = False
) -> DataFrame:
    """Collect values into a time-ordered array per station, metric and UTC or local day."""
    day = F.to_date("ts_local" if local_days else "ts_utc").alias("day")
    observations = localize_observations(values, stations) if local_days else values
    sorted_readings = F.sort_array(F.collect_list(F.struct("ts_utc", "value")))
    daily = observations.groupBy(*SERIES_KEYS, day).agg(
        sorted_readings["value"].alias("series"),
        F.min("ts_utc").alias("first_ts"),
        F.max("ts_utc").alias("last_ts"),
    )
    columns = [*SERIES_KEYS, "day", "country", "series", "first_ts", "last_ts"]
    return join_country(daily, stations).select(columns)


def top_values(values: DataFrame, n: int = 20) -> DataFrame:
    """Return the top ``n`` distinct measurements per metric, breaking ties by time, then city.

    Rows below a metric's n-th largest value cannot qualify, so they are dropped before the shuffle.
    """
    distinct_values = values.select("metric", "value").distinct()
    largest_values = top_k(
        distinct_values, ["metric"], [F.desc("value")], n, "position"
    )
    thresholds = LookupTable(
        largest_values.groupBy("metric").agg(F.min("value").alias("floor"))
    )
    candidates = (
        thresholds.join(values, ["metric"], spread_by="ts_utc")
        .filter(F.col("value") >= F.col("floor"))
        .select("metric", "city", "ts_utc", "value")
        .distinct()
    )
    ranked = top_k(
        candidates, ["metric"], [F.desc("value"), "ts_utc", "city"], n, "position"
    )
    return ranked.select("metric", "position", "city", "ts_utc", "value")

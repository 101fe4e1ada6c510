"""Streaming versions of the three reports. Late data is never dropped.

Streaming state, if any, is one small aggregate per group, so no watermark is needed.
Stations are geocoded once, at job setup.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skygauge.functions.clock import year_and_month, year_month_and_day
from skygauge.functions.summaries import summary_aggregates
from skygauge.session import materialize
from skygauge.sinks.table import BY_DAY, BatchId, StoredTable
from skygauge.streaming.live_table import LiveTable
from skygauge.weather import clear_sky, swing
from skygauge.weather.readings import filter_plausible, filter_temperatures
from skygauge.weather.stations import join_stations
from skygauge.weather.statistics import COUNTRY_MONTH_KEYS

_BY_YEAR = ("year",)
_SPRING_COLUMNS = dict(
    zip(("march_days", "april_days", "may_days"), clear_sky.SPRING_MONTHS)
)


def monthly_stats(readings: DataFrame, stations: DataFrame, folder: str) -> LiveTable:
    """Maintain statistics per metric, country and month in ``<folder>/live_monthly_stats``."""
    table = StoredTable(readings.sparkSession, f"{folder}/live_monthly_stats", _BY_YEAR)
    stats = (
        join_stations(filter_plausible(readings), stations, "country")
        .groupBy("metric", "country", *year_and_month("ts_utc"))
        .agg(*summary_aggregates())
    )

    def process_batch(updated_stats: DataFrame, batch_id: BatchId) -> None:
        table.upsert(updated_stats, COUNTRY_MONTH_KEYS, batch_id)

    return LiveTable(stats, process_batch, table, stats.columns, is_aggregated=True)


def clear_spring_standings(
    conditions: DataFrame, folder: str, min_days: int = clear_sky.MIN_CLEAR_DAYS
) -> LiveTable:
    """Maintain clear-day counts per city and spring month in ``<folder>/spring_standings``.

    Days are classified by their share of clear observations. Each batch is merged into the stored
    counts for the affected days. Only days whose classification changes, in either direction,
    affect the standings, so a late row can also reduce a clear-day count.
    """
    spark = conditions.sparkSession
    daily_counts = StoredTable(spark, f"{folder}/spring_days", BY_DAY)
    standings = StoredTable(spark, f"{folder}/spring_standings", _BY_YEAR)
    city_year_keys = ["city", "year"]
    city_day_keys = ["city", *BY_DAY]

    def sum_daily_counts(counts: DataFrame) -> DataFrame:
        return counts.groupBy(city_day_keys).agg(
            *(F.sum(name).alias(name) for name in ("observations", "clear"))
        )

    def to_clear_day_deltas(counts: DataFrame, sign: int) -> DataFrame:
        delta_columns = (
            (
                sign
                * (clear_sky.is_clear_by_share() & (F.col("month") == month)).cast(
                    "int"
                )
            ).alias(name)
            for name, month in _SPRING_COLUMNS.items()
        )
        return counts.select(
            *city_year_keys, *delta_columns, F.lit(False).alias("qualifies")
        )

    def aggregate_standings(counts: DataFrame) -> DataFrame:
        sums = [F.sum(name).cast("int").alias(name) for name in _SPRING_COLUMNS]
        qualifies = F.least(*_SPRING_COLUMNS) >= min_days
        return (
            counts.groupBy(city_year_keys).agg(*sums).withColumn("qualifies", qualifies)
        )

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        columns = ["city", "observations", "clear", *year_month_and_day("day")]
        batch_counts = materialize(
            clear_sky.count_daily_observations(batch_df).select(columns)
        )
        # Deltas for stored days that are not in the batch cancel out. Write the daily counts
        # last, so that a replay after a failure still reads their previous values.
        previous_counts = daily_counts.rows_near(batch_counts, city_day_keys)
        deltas = to_clear_day_deltas(
            sum_daily_counts(batch_counts.unionByName(previous_counts)), 1
        ).union(to_clear_day_deltas(previous_counts, -1))
        standings.merge(deltas, city_year_keys, aggregate_standings, batch_id)
        daily_counts.merge(batch_counts, city_day_keys, sum_daily_counts, batch_id)

    columns = [*city_year_keys, *_SPRING_COLUMNS, "qualifies"]
    return LiveTable(
        clear_sky.filter_months(conditions), process_batch, standings, columns
    )


def swing_leaders(
    readings: DataFrame, stations: DataFrame, folder: str, k: int = swing.DEFAULT_TOP_K
) -> LiveTable:
    """Maintain the top ``k`` seasonal swings per country and year in ``<folder>/swing_leaders``.

    Swings are also stored for all cities, because a top-ranked swing can decrease and another city
    can then enter the top ``k``.
    """
    spark = readings.sparkSession
    stations = materialize(stations)
    swings = StoredTable(spark, f"{folder}/city_swings", _BY_YEAR)
    leaders = StoredTable(spark, f"{folder}/swing_leaders", _BY_YEAR)
    group_keys = ["country", "year"]

    def process_batch(updated_means: DataFrame, batch_id: BatchId) -> None:
        updated_swings = swing.compute_swings(updated_means, stations)
        swings.upsert(updated_swings, ["city", "year"], batch_id)
        affected_groups = updated_swings.select(group_keys).distinct()
        candidates = swings.rows_near(updated_swings, group_keys).join(
            affected_groups, group_keys, "left_semi"
        )
        leaders.upsert(swing.top_k_swings(candidates, k), group_keys, batch_id)

    means = swing.seasonal_means(
        swing.filter_season_afternoons(filter_temperatures(readings), stations)
    )
    columns = [*group_keys, "rank", "city", "swing"]
    return LiveTable(means, process_batch, leaders, columns, is_aggregated=True)

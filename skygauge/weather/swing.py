"""Seasonal swing: the absolute difference between a city's summer and winter afternoon means.

``temperatures`` has columns ``city``, ``ts_utc`` and ``value``. ``stations`` needs ``country``
and ``tz`` columns; cities without a station or a time zone are excluded.
"""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skygauge.functions.clock import DAY, timestamp_literal
from skygauge.operators.joins import LookupTable
from skygauge.operators.ranking import number_rows, top_k
from skygauge.session import materialize
from skygauge.weather.stations import localize_observations, join_country

# Defaults for the ranking: the years to compare and the number of top cities per country.
CHART_YEAR = 2017
PREVIOUS_YEAR = 2016
DEFAULT_TOP_K = 3


@dataclass(frozen=True)
class Seasons:
    """Summer and winter months and the inclusive range of afternoon hours, in local time."""

    summer: Sequence[int] = (6, 7, 8, 9)
    winter: Sequence[int] = (1, 2, 3, 4)
    hours: tuple[int, int] = (12, 15)

    @property
    def months(self) -> list[int]:
        """The sorted union of the summer and winter months."""
        return sorted({*self.summer, *self.winter})


DEFAULT_SEASONS = Seasons()


def prefilter_seasons(
    df: DataFrame, years: Sequence[int], seasons: Seasons = DEFAULT_SEASONS
) -> DataFrame:
    """Keep rows whose UTC timestamp could fall within a season of ``years`` in some time zone.

    Catalyst cannot derive this predicate from a filter on local time. It drops the other rows
    before the unpivot and time zone conversion, and can be pushed down to Parquet.
    """
    month_starts = {date(year, month, 1) for year in years for month in seasons.months}
    month_ends = {(start + 31 * DAY).replace(day=1) for start in month_starts}
    ts = F.col("ts_utc")
    range_predicates = [
        (ts >= timestamp_literal(start - DAY)) & (ts < timestamp_literal(end + DAY))
        for start, end in zip(
            sorted(month_starts - month_ends), sorted(month_ends - month_starts)
        )
    ]
    return df.filter(reduce(operator.or_, range_predicates))


def filter_season_afternoons(
    temperatures: DataFrame,
    stations: DataFrame,
    years: Sequence[int] | None = None,
    seasons: Seasons = DEFAULT_SEASONS,
) -> DataFrame:
    """Keep local afternoon temperatures in either season, optionally limited to ``years``."""
    ts_local = F.col("ts_local")
    predicate = F.hour(ts_local).between(*seasons.hours) & F.month(ts_local).isin(
        seasons.months
    )
    if years is not None:
        temperatures = prefilter_seasons(temperatures, years, seasons)
        predicate &= F.year(ts_local).isin(*years)
    return localize_observations(temperatures, stations).filter(predicate)


def seasonal_means(
    afternoons: DataFrame, seasons: Seasons = DEFAULT_SEASONS
) -> DataFrame:
    """Compute ``summer_mean`` and ``winter_mean`` per city and local year; null if no readings."""

    def mean_for_months(months: Sequence[int]) -> Column:
        return F.avg(F.when(F.month("ts_local").isin(*months), F.col("value")))

    return afternoons.groupBy("city", F.year("ts_local").alias("year")).agg(
        mean_for_months(seasons.summer).alias("summer_mean"),
        mean_for_months(seasons.winter).alias("winter_mean"),
    )


def compute_swings(means: DataFrame, stations: DataFrame) -> DataFrame:
    """Add ``country`` and ``swing``, dropping city-years that lack either seasonal mean."""
    swing = F.abs(F.col("summer_mean") - F.col("winter_mean"))
    return join_country(means.filter(swing.isNotNull()), stations).withColumn(
        "swing", swing
    )


def _swing_sort_order() -> list[Column]:
    # Round so that equal swings tie regardless of floating-point summation order.
    return [-F.round("swing", 10), F.col("city")]


def rank_swings(city_swings: DataFrame) -> DataFrame:
    """Add each city's ``rank`` within its country and year, by descending swing, then name."""
    ranked = number_rows(city_swings, ["country", "year"], _swing_sort_order(), "rank")
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def top_k_swings(city_swings: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return the top ``k`` ranks of :func:`rank_swings` without a full sort."""
    top_cities = top_k(city_swings, ["country", "year"], _swing_sort_order(), k, "rank")
    return top_cities.select("country", "year", "rank", "city", "swing")


def build_ranking(
    temperatures: DataFrame,
    stations: DataFrame,
    *,
    year: int = CHART_YEAR,
    previous_year: int = PREVIOUS_YEAR,
    seasons: Seasons = DEFAULT_SEASONS,
) -> DataFrame:
    """Rank each country's cities by swing in ``year``, and add their rank in ``previous_year``.

    ``prev_rank`` covers every city with a swing in ``previous_year``, even if it has none in
    ``year``. ``rank`` covers only cities with a swing in both years.
    """
    city_window = Window.partitionBy("city")
    is_previous_year = F.col("year") == previous_year
    candidates = (
        _compute_swings_for_both_years(
            temperatures, stations, year, previous_year, seasons
        )
        .withColumn("has_previous", F.bool_or(is_previous_year).over(city_window))
        .filter("has_previous")
        .select("country", "city", "year", "swing")
    )
    return (
        rank_swings(candidates)
        .withColumn(
            "prev_rank",
            F.max(F.when(is_previous_year, F.col("rank"))).over(city_window),
        )
        .filter(~is_previous_year)
        .select("country", "city", "rank", "swing", "prev_rank")
    )


def build_top_k_ranking(
    temperatures: DataFrame,
    stations: DataFrame,
    k: int = DEFAULT_TOP_K,
    *,
    year: int = CHART_YEAR,
    previous_year: int = PREVIOUS_YEAR,
    seasons: Seasons = DEFAULT_SEASONS,
) -> DataFrame:
    """Return each country's top ``k`` rows of :func:`build_ranking` without ranking every city.

    A city's ``prev_rank`` is the number of cities that sort at or before it in ``previous_year``.
    """
    swings = _compute_swings_for_both_years(
        temperatures, stations, year, previous_year, seasons
    )
    prev_sort_key = F.when(
        F.col("year") == previous_year, F.struct(*_swing_sort_order())
    )
    cities = materialize(
        swings.groupBy("country", "city").agg(
            F.max(F.when(F.col("year") == year, F.col("swing"))).alias("swing"),
            F.max(prev_sort_key).alias("standing"),
        )
    )
    candidates = cities.filter("swing IS NOT NULL AND standing IS NOT NULL")
    top_cities = LookupTable(
        top_k(candidates, ["country"], _swing_sort_order(), k, "rank")
    )
    prev_keys = cities.select("country", F.col("standing").alias("rival"))
    return (
        top_cities.join(
            prev_keys, ["country"], spread_by="rival", where=F.expr("rival <= standing")
        )
        .groupBy("country", "city", "rank", "swing")
        .agg(F.count("*").cast("int").alias("prev_rank"))
    )


def _compute_swings_for_both_years(
    temperatures: DataFrame,
    stations: DataFrame,
    year: int,
    previous_year: int,
    seasons: Seasons,
) -> DataFrame:
    if year == previous_year:
        raise ValueError("the chart compares two different years")
    afternoons = filter_season_afternoons(
        temperatures, stations, (previous_year, year), seasons
    )
    return compute_swings(seasonal_means(afternoons, seasons), stations)


def filter_top_ranks(ranking: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Keep the top ``k`` cities in each country."""
    return ranking.filter(F.col("rank") <= k)


def rank_history(
    temperatures: DataFrame, stations: DataFrame, seasons: Seasons = DEFAULT_SEASONS
) -> DataFrame:
    """Rank cities for every year and add their prior-year rank, keeping cities that have none."""
    afternoons = filter_season_afternoons(temperatures, stations, seasons=seasons)
    prev_year_window = Window.partitionBy("city").orderBy("year").rangeBetween(-1, -1)
    return rank_swings(
        compute_swings(seasonal_means(afternoons, seasons), stations)
    ).select(
        "city",
        "year",
        "country",
        "summer_mean",
        "winter_mean",
        "swing",
        "rank",
        F.max("rank").over(prev_year_window).alias("prev_rank"),
    )

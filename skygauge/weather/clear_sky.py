"""Clear-day classification and the monthly, seasonal and streak aggregates built on it.

``conditions`` has ``city``, ``ts_utc`` and ``description`` columns. Rows are not deduplicated, and
a null description counts as not clear.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skygauge.functions.clock import year_and_month
from skygauge.functions.columns import explode_values
from skygauge.operators.series import day_runs
from skygauge.weather.readings import filter_timestamped
from skygauge.weather.stations import localize_observations

# Default criteria for a clear spring.
CLEAR_LABEL = "sky is clear"
SPRING_MONTHS = (3, 4, 5)
MIN_CLEAR_SHARE = 0.75
MIN_CLEAR_HOURS = 14
MIN_CLEAR_DAYS = 15


def is_clear(label: str = CLEAR_LABEL) -> Column:
    """Return a null-safe predicate that ``description`` equals ``label``."""
    return F.col("description").eqNullSafe(label)


def is_clear_by_share(min_share: float = MIN_CLEAR_SHARE) -> Column:
    """Return a predicate for days where at least ``min_share`` of the observations are clear."""
    return F.col("clear") / F.col("observations") >= min_share


def is_clear_by_hours(min_hours: int = MIN_CLEAR_HOURS) -> Column:
    """Return a predicate for days with at least ``min_hours`` clear observations."""
    return F.col("clear") >= min_hours


def filter_months(df: DataFrame, months: Sequence[int] = SPRING_MONTHS) -> DataFrame:
    """Keep rows whose UTC month is in ``months``, regardless of year."""
    return df.filter(F.month("ts_utc").isin(*months))


def count_daily_observations(
    conditions: DataFrame, label: str = CLEAR_LABEL, time: str = "ts_utc"
) -> DataFrame:
    """Count total ``observations`` and ``clear`` observations per city and ``day``."""
    by_city_day = filter_timestamped(conditions).groupBy(
        "city", F.to_date(time).alias("day")
    )
    return by_city_day.agg(
        F.count("*").alias("observations"), F.count_if(is_clear(label)).alias("clear")
    )


def count_clear_days_per_month(daily_counts: DataFrame, rule: Column) -> DataFrame:
    """Count ``clear_days`` per city, year and month from :func:`count_daily_observations`."""
    by_city_month = daily_counts.groupBy("city", *year_and_month("day"))
    return by_city_month.agg(F.count_if(rule).cast("int").alias("clear_days"))


def find_clear_springs(
    conditions: DataFrame,
    rule: Column,
    *,
    months: Sequence[int] = SPRING_MONTHS,
    min_days: int = MIN_CLEAR_DAYS,
    label: str = CLEAR_LABEL,
) -> DataFrame:
    """Find ``city`` and ``year`` pairs with ``min_days`` or more clear days in each given month."""
    return (
        count_clear_days_per_month(
            count_daily_observations(filter_months(conditions, months), label), rule
        )
        .filter(F.col("clear_days") >= min_days)
        .groupBy("city", "year")
        .count()
        .filter(F.col("count") == len(set(months)))
        .select("city", "year")
    )


def collect_cities_per_year(city_years: DataFrame) -> DataFrame:
    """Collect a sorted ``cities`` array for each year in the input."""
    return city_years.groupBy("year").agg(
        F.sort_array(F.collect_list("city")).alias("cities")
    )


def compare_rules(conditions: DataFrame, min_days: int = MIN_CLEAR_DAYS) -> DataFrame:
    """Count clear days per city-month under both rules and flag agreement on ``min_days``."""
    predicates = {
        "days": F.lit(True),
        "by_share": is_clear_by_share(),
        "by_hours": is_clear_by_hours(),
        "by_both": is_clear_by_share() & is_clear_by_hours(),
    }
    rules_agree = (F.col("by_share") >= min_days) == (F.col("by_hours") >= min_days)
    return (
        count_daily_observations(conditions)
        .groupBy("city", *year_and_month("day"))
        .agg(
            *[
                F.count_if(rule).cast("int").alias(name)
                for name, rule in predicates.items()
            ]
        )
        .withColumn("rules_agree", rules_agree)
    )


def sweep_thresholds(
    conditions: DataFrame,
    percent_thresholds: Sequence[int] = (50, 60, 75, 90),
    day_thresholds: Sequence[int] = (10, 15, 20, 25),
    months: Sequence[int] = SPRING_MONTHS,
) -> DataFrame:
    """Count cities with a clear spring per year for every combination of thresholds."""
    is_clear_day = 100 * F.col("clear") >= F.col("min_percent") * F.col("observations")
    monthly_counts = [
        F.count_if(is_clear_day & (F.col("month") == month)) for month in months
    ]
    return (
        count_daily_observations(filter_months(conditions, months))
        .select("*", *year_and_month("day"))
        .withColumn("min_percent", explode_values(percent_thresholds))
        .groupBy("city", "year", "min_percent")
        .agg(F.array_min(F.array(*monthly_counts)).alias("worst_month"))
        .withColumn("min_days", explode_values(day_thresholds))
        .groupBy("year", "min_percent", "min_days")
        .agg(F.count_if(F.col("worst_month") >= F.col("min_days")).alias("cities"))
    )


def find_local_clear_seasons(
    conditions: DataFrame,
    stations: DataFrame,
    *,
    hour_range: tuple[int, int] = (8, 17),
    num_months: int = 3,
    min_days: int = MIN_CLEAR_DAYS,
) -> DataFrame:
    """Find every span of ``num_months`` consecutive months with ``min_days`` clear days each.

    Days are classified in local time, using only observations within the inclusive ``hour_range``.
    """
    daytime = localize_observations(filter_timestamped(conditions), stations).filter(
        F.hour("ts_local").between(*hour_range)
    )
    window = Window.partitionBy("city").orderBy("season_start")
    return (
        count_clear_days_per_month(
            count_daily_observations(daytime, time="ts_local"), is_clear_by_share()
        )
        .filter(F.col("clear_days") >= min_days)
        .withColumn("season_start", F.make_date("year", "month", F.lit(1)))
        .select(
            "city",
            "season_start",
            F.sum("clear_days")
            .over(window.rowsBetween(0, num_months - 1))
            .alias("total"),
            F.lead("season_start", num_months - 1).over(window).alias("last_month"),
        )
        .filter(F.col("last_month") == F.add_months("season_start", num_months - 1))
        .select("city", "season_start", F.col("total").cast("int").alias("clear_days"))
    )


def find_longest_streaks(conditions: DataFrame) -> DataFrame:
    """Return each city's longest clear-day streak (earliest on ties) and its streak count."""
    streaks = day_runs(
        count_daily_observations(conditions).filter(is_clear_by_share()), ["city"]
    )
    streak = F.struct("first_day", "last_day", "days")
    longest = F.min_by(streak, F.struct(-F.col("days"), "first_day"))
    return (
        streaks.groupBy("city")
        .agg(longest.alias("longest"), F.count("*").cast("int").alias("streaks"))
        .select("city", "longest.*", "streaks")
    )


def transitions(conditions: DataFrame) -> DataFrame:
    """Compute each city's day-to-day transition probabilities between clear and cloudy."""
    window = Window.partitionBy("city").orderBy("day")
    day_pairs = (
        count_daily_observations(conditions)
        .withColumn("from_clear", is_clear_by_share())
        .withColumn("to_clear", F.lead("from_clear").over(window))
        .withColumn("next_day", F.lead("day").over(window))
        .filter(F.col("next_day") == F.date_add("day", 1))
    )

    def build_entry(from_clear: bool, to_clear: bool) -> Column:
        is_from_state = F.col("from_clear") == from_clear
        pair_count = F.count_if(is_from_state & (F.col("to_clear") == to_clear))
        return F.struct(
            F.lit(from_clear).alias("from_clear"),
            F.lit(to_clear).alias("to_clear"),
            pair_count.alias("pairs"),
            F.try_divide(pair_count, F.count_if(is_from_state)).alias("probability"),
        )

    matrix = F.array(*[build_entry(a, b) for a in (False, True) for b in (False, True)])
    return (
        day_pairs.groupBy("city")
        .agg(matrix.alias("matrix"))
        .select("city", F.inline("matrix"))
    )

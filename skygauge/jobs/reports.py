"""Build the three reports from raw wide-format files. Each is written for its ``run`` and returned.

Values are used as delivered, with no range checks, repairs or deduplication of repeated hours.
Stations excluded from a report are listed alongside it, and fail the job in ``strict`` mode.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skygauge import findings
from skygauge.functions.plausibility import NUMERIC_METRICS, TEMPERATURE
from skygauge.session import materialize
from skygauge.sinks import reports
from skygauge.sinks.reports import CLEAR_SPRING, MONTHLY_STATS, SWING_CHART, ReportRun
from skygauge.weather import clear_sky, statistics, swing
from skygauge.weather.feed import Feed
from skygauge.weather.feed_audit import find_missing_stations


def clear_spring_by_share(
    feed: Feed, run: ReportRun, min_share: float = clear_sky.MIN_CLEAR_SHARE, **options
) -> DataFrame:
    """Report clear-spring cities by year. Pass ``options`` to ``clear_sky.find_clear_springs``."""
    clear_spring_df = clear_sky.find_clear_springs(
        feed.descriptions(), clear_sky.is_clear_by_share(min_share), **options
    )
    cities_by_year_df = materialize(clear_sky.collect_cities_per_year(clear_spring_df))
    reports.write_clear_spring(cities_by_year_df, run.path(CLEAR_SPRING))
    return cities_by_year_df


def clear_spring_by_hours(
    feed: Feed, run: ReportRun, min_hours: int = clear_sky.MIN_CLEAR_HOURS, **options
) -> DataFrame:
    """Report clear-spring city-year pairs. Pass ``options`` to ``clear_sky.find_clear_springs``."""
    clear_spring_df = clear_sky.find_clear_springs(
        feed.descriptions(), clear_sky.is_clear_by_hours(min_hours), **options
    )
    clear_spring_df = materialize(clear_spring_df)
    reports.write_city_years(clear_spring_df, run.path(f"{CLEAR_SPRING}_by_hours"))
    return clear_spring_df


def monthly_stats(
    feed: Feed,
    stations: DataFrame,
    run: ReportRun,
    *,
    rounded: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Report statistics per metric, country and month, optionally ``rounded`` to two decimals."""
    report_name = f"{MONTHLY_STATS}_rounded" if rounded else MONTHLY_STATS
    _report_excluded_stations(
        _find_stations_missing_columns(feed, stations, NUMERIC_METRICS),
        run,
        report_name,
        strict,
    )
    stats_df = materialize(statistics.country_monthly_stats(feed.numbers(), stations))
    if rounded:
        stats_df = statistics.round_stats(stats_df)
        reports.write_rounded_monthly_stats(stats_df, run.path(report_name))
    else:
        reports.write_monthly_stats(stats_df, run.path(report_name))
    return stats_df


def seasonal_range_ranking(
    feed: Feed, stations: DataFrame, run: ReportRun, *, strict: bool = False, **options
) -> DataFrame:
    """Rank each country's cities by seasonal range. Pass ``options`` to ``swing.build_ranking``."""
    _report_excluded_stations(
        _find_stations_missing_range_inputs(feed, stations), run, SWING_CHART, strict
    )
    ranking_df = materialize(
        swing.build_ranking(feed.numbers([TEMPERATURE]), stations, **options)
    )
    reports.write_swing_chart(ranking_df, run.path(SWING_CHART))
    return ranking_df


def swing_leaders(
    feed: Feed, stations: DataFrame, run: ReportRun, *, strict: bool = False, **options
) -> DataFrame:
    """Return each country's top-k cities by seasonal range without writing the ranking.

    ``options`` are passed to ``swing.build_top_k_ranking``.
    """
    _report_excluded_stations(
        _find_stations_missing_range_inputs(feed, stations),
        run,
        "swing_leaders",
        strict,
    )
    return swing.build_top_k_ranking(feed.numbers([TEMPERATURE]), stations, **options)


def _find_stations_missing_range_inputs(feed: Feed, stations: DataFrame) -> DataFrame:
    missing_tz_df = stations.filter(F.col("tz").isNull()).select(
        "city", F.lit("time zone").alias("lacks")
    )
    return _find_stations_missing_columns(feed, stations, [TEMPERATURE]).unionByName(
        missing_tz_df
    )


def _find_stations_missing_columns(
    feed: Feed, stations: DataFrame, metrics: Sequence[str]
) -> DataFrame:
    missing_df = find_missing_stations(stations, feed.headers(metrics), metrics)
    return missing_df.select(
        "city", F.concat("metric", F.lit(" column")).alias("lacks")
    )


def _report_excluded_stations(
    stations: DataFrame, run: ReportRun, report_name: str, strict: bool
) -> None:
    path = run.path(f"{report_name}_left_out")
    stations.write.json(path)
    excluded_df = stations.sparkSession.read.schema(stations.schema).json(path)
    findings.report_findings(
        excluded_df,
        f"stations left out of {report_name} are listed in {path}",
        strict=strict,
    )

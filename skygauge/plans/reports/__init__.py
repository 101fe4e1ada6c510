"""Plans that build the three reports from raw files, plus their intermediate steps and export."""

from pyspark.sql import Column, DataFrame, SparkSession

from skygauge.functions.plausibility import TEMPERATURE
from skygauge.jobs import documents, end_to_end, reports
from skygauge.session import new_scratch_path
from skygauge.sinks.reports import REPORTS, ReportRun
from skygauge.sources.inputs import InputTables
from skygauge.weather import clear_sky, swing
from skygauge.weather.feed import Feed


def clear_spring_by_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """List, per year, the cities with 15 days of at least 75% clear sky in every spring month."""
    feed = Feed(InputTables(spark, data_dir).feed_lines)
    return reports.clear_spring_by_share(feed, _create_scratch_run(spark))


def clear_spring_by_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the city-years with 15 days of at least 14 clear hours in every spring month."""
    feed = Feed(InputTables(spark, data_dir).feed_lines)
    return reports.clear_spring_by_hours(feed, _create_scratch_run(spark))


def country_monthly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the min, max, mean and standard deviation per metric, country and month."""
    tables = InputTables(spark, data_dir)
    feed = Feed(tables.feed_lines)
    stations = tables.stations_with_country
    return reports.monthly_stats(feed, stations, _create_scratch_run(spark))


def country_monthly_stats_decimal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly country statistics, rounded to two decimal places."""
    tables = InputTables(spark, data_dir)
    feed = Feed(tables.feed_lines)
    stations = tables.stations_with_country
    return reports.monthly_stats(
        feed, stations, _create_scratch_run(spark), rounded=True
    )


def swing_full_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each country's cities by 2017 seasonal temperature range, with their 2016 ranks."""
    tables = InputTables(spark, data_dir)
    return reports.seasonal_range_ranking(
        Feed(tables.feed_lines), tables.enriched_stations, _create_scratch_run(spark)
    )


def swing_top_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's top three cities by 2017 seasonal range, with their 2016 ranks."""
    tables = InputTables(spark, data_dir)
    return reports.swing_leaders(
        Feed(tables.feed_lines), tables.enriched_stations, _create_scratch_run(spark)
    )


def export_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the three reports and export them as document collections with stable IDs."""
    tables = InputTables(spark, data_dir)
    run = _create_scratch_run(spark)
    feed = Feed(tables.feed_lines)
    export_path = f"{run.folder}/documents"
    reports.clear_spring_by_share(feed, run)
    reports.monthly_stats(feed, tables.enriched_stations, run)
    reports.seasonal_range_ranking(feed, tables.enriched_stations, run)
    documents.export_documents(
        spark, export_path, **{name: run.path(name) for name in REPORTS}
    )
    return documents.read_documents(spark, export_path)


def run_all_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and clean raw files, geocode stations, build the reports and export the documents."""
    run = _create_scratch_run(spark)
    export_path = end_to_end.run_all(
        InputTables(spark, data_dir), run.folder, run.stamp
    )
    return documents.read_documents(spark, export_path)


def clear_days_by_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each city-day in the feed as clear if at least 75% of its observations are clear."""
    return _flag_clear_days(InputTables(spark, data_dir), clear_sky.is_clear_by_share())


def clear_days_by_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each city-day in the feed as clear if at least 14 of its observations are clear."""
    return _flag_clear_days(InputTables(spark, data_dir), clear_sky.is_clear_by_hours())


def clear_days_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clear days for each city and month in the feed, using the 75% rule."""
    daily_counts = clear_sky.count_daily_observations(
        Feed(InputTables(spark, data_dir).feed_lines).descriptions()
    )
    return clear_sky.count_clear_days_per_month(
        daily_counts, clear_sky.is_clear_by_share()
    )


def season_afternoons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed temperatures used by the seasonal range ranking, with local timestamps."""
    tables = InputTables(spark, data_dir)
    return _load_season_afternoons(tables, tables.enriched_stations).select(
        "city", "ts_utc", "ts_local", "value"
    )


def seasonal_swing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the summer mean, winter mean and seasonal range for each entry in the ranking."""
    tables = InputTables(spark, data_dir)
    stations = tables.enriched_stations
    return swing.compute_swings(
        swing.seasonal_means(_load_season_afternoons(tables, stations)), stations
    )


def _create_scratch_run(spark: SparkSession) -> ReportRun:
    return ReportRun(new_scratch_path(spark))


def _flag_clear_days(tables: InputTables, rule: Column) -> DataFrame:
    return clear_sky.count_daily_observations(
        Feed(tables.feed_lines).descriptions()
    ).withColumn("is_clear", rule)


def _load_season_afternoons(tables: InputTables, stations: DataFrame) -> DataFrame:
    temperatures = Feed(tables.feed_lines).numbers([TEMPERATURE])
    return swing.filter_season_afternoons(
        temperatures, stations, (swing.PREVIOUS_YEAR, swing.CHART_YEAR)
    )

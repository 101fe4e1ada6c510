"""Registry of streaming jobs by name, each built from input tables and an output folder."""

from collections.abc import Callable

from skygauge.sources.inputs import InputTables
from skygauge.streaming import deliveries, mobile, reports, telemetry
from skygauge.streaming.live_table import LiveTable


def delivered_readings(data: InputTables, folder: str) -> LiveTable:
    """Load deliveries from a folder of CSV files or from a Parquet table of their lines."""
    source_args = data.spark, data.path("feed_lines"), folder, data.files_per_batch
    if data.is_parquet("feed_lines"):
        return deliveries.watch_feed_lines(*source_args)
    return deliveries.watch_csv_folder(*source_args, data.manifest)


LIVE_TABLES: dict[str, Callable[[InputTables, str], LiveTable]] = {
    "feed-files": delivered_readings,
    "monthly-stats": lambda data, folder: reports.monthly_stats(
        data.stream("readings"), data.stations_with_country, folder
    ),
    "clear-spring": lambda data, folder: reports.clear_spring_standings(
        data.stream("conditions"), folder
    ),
    "swing-leaders": lambda data, folder: reports.swing_leaders(
        data.stream("readings"), data.enriched_stations, folder
    ),
    "measurements": lambda data, folder: telemetry.distinct_measurements(
        data.stream("readings"), folder
    ),
    "latest-readings": lambda data, folder: telemetry.latest_readings(
        data.stream("readings"), folder
    ),
    "daily-summaries": lambda data, folder: telemetry.daily_summaries(
        data.stream("readings"), folder
    ),
    "temperature-sky": lambda data, folder: telemetry.temperature_sky_pairs(
        data.stream("readings"), data.stream("conditions"), folder
    ),
    "frost-spells": lambda data, folder: telemetry.frost_spells(
        data.stream("readings"), folder
    ),
    "country-days": lambda data, folder: mobile.country_days(
        data.stream("mobile_reports"), data.places, folder
    ),
}

"""Tables updated incrementally from streaming readings and sky descriptions.

Duplicates and late rows can arrive months later, so a watermark cannot bound streaming state.
These queries are stateless: each micro-batch is merged into the affected table partitions.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skygauge.functions.clock import (
    DAY,
    timestamp_literal,
    time_bucket,
    year_and_month,
    year_month_and_day,
)
from skygauge.functions.columns import div
from skygauge.functions.summaries import weighted_mean
from skygauge.operators.joins import deal_out
from skygauge.session import (
    COPARTITIONED_JOIN_SETTINGS,
    default_settings,
    materialize,
    materialize_to_parquet,
)
from skygauge.sinks.table import BY_DAY, BY_MONTH, BatchId, StoredTable
from skygauge.streaming.live_table import LiveTable
from skygauge.weather import climate
from skygauge.weather.descriptions import filter_with_description
from skygauge.weather.readings import SERIES_KEYS, filter_plausible, filter_temperatures

_SLOTS_PER_BLOCK = 16


def distinct_measurements(readings: DataFrame, folder: str) -> LiveTable:
    """Write deduplicated plausible readings to ``<folder>/measurements``."""
    table = StoredTable(readings.sparkSession, f"{folder}/measurements", BY_DAY)
    columns = [*SERIES_KEYS, "ts_utc", "value"]

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        table.insert_new(batch_df, batch_df.columns, batch_id)

    stream = filter_plausible(readings).select(*columns, *year_month_and_day("ts_utc"))
    return LiveTable(stream, process_batch, table, columns)


def latest_readings(readings: DataFrame, folder: str) -> LiveTable:
    """Maintain the latest plausible value per city and metric in ``<folder>/latest_readings``.

    A late-arriving older reading never replaces a newer one, but a correction to the latest does.
    """
    table = StoredTable(readings.sparkSession, f"{folder}/latest_readings")
    columns = [*SERIES_KEYS, "ts_utc", "value", "received_at"]

    def get_latest_per_series(df: DataFrame) -> DataFrame:
        latest = F.max(F.struct("ts_utc", "received_at", "value")).alias("latest")
        return df.groupBy(*SERIES_KEYS).agg(latest).select(*SERIES_KEYS, "latest.*")

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        table.merge(batch_df, SERIES_KEYS, get_latest_per_series, batch_id)

    return LiveTable(
        filter_plausible(readings).select(columns), process_batch, table, columns
    )


def daily_summaries(
    readings: DataFrame, folder: str, grace: timedelta = timedelta(hours=6)
) -> LiveTable:
    """Maintain statistics per series and UTC day in ``<folder>/daily_summaries``.

    A day closes ``grace`` after midnight. Later rows are counted and written to ``late_readings``.
    Lateness is based on ``received_at``, so a replay or backfill produces the same summaries.
    """
    spark = readings.sparkSession
    summaries = StoredTable(spark, f"{folder}/daily_summaries", BY_MONTH)
    late_readings = StoredTable(spark, f"{folder}/late_readings")
    day = F.to_date("ts_utc")
    is_late = F.col("received_at") >= day.cast("timestamp_ntz") + (DAY + grace)
    stat_columns = ("min_value", "max_value", "avg_value")

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        late_readings.append(batch_df.filter(is_late), batch_id)
        partial_stats = batch_df.select(
            *SERIES_KEYS,
            day.alias("day"),
            *year_and_month("ts_utc"),
            (~is_late).cast("long").alias("on_time_rows"),
            is_late.cast("long").alias("late_rows"),
            *[F.when(~is_late, F.col("value")).alias(name) for name in stat_columns],
        )
        summaries.merge(
            partial_stats, [*SERIES_KEYS, "day"], _merge_daily_summaries, batch_id
        )

    columns = [*SERIES_KEYS, "day", "on_time_rows", "late_rows", *stat_columns]
    return LiveTable(filter_plausible(readings), process_batch, summaries, columns)


def _merge_daily_summaries(days: DataFrame) -> DataFrame:
    return days.groupBy(*SERIES_KEYS, "day", *BY_MONTH).agg(
        F.sum("on_time_rows").alias("on_time_rows"),
        F.sum("late_rows").alias("late_rows"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
        weighted_mean("avg_value", "on_time_rows").alias("avg_value"),
    )


def frost_spells(
    readings: DataFrame, folder: str, max_gap: timedelta = climate.MAX_FROST_GAP
) -> LiveTable:
    """Sessionize freezing readings per city into ``<folder>/frost_spells``, including open spells.

    Spells are partitioned by end date. Each batch merges only the stored spells within ``max_gap``
    of its time range for that city, and rewrites only the affected partitions.
    """
    table = StoredTable(readings.sparkSession, f"{folder}/frost_spells", BY_DAY)
    stream = climate.to_single_reading_frost_spells(filter_temperatures(readings))

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        spells = materialize(climate.merge_frost_spells(batch_df, max_gap))
        affected_partitions = set()
        if not table.is_empty() and not spells.isEmpty():
            candidates = materialize(_read_candidate_spells(table, spells, max_gap))
            affected_partitions = set(
                map(tuple, candidates.select(*BY_DAY).distinct().collect())
            )
            unchanged = table.read(affected_partitions).join(
                candidates, ["city", "first_ts"], "left_anti"
            )
            merged = climate.merge_frost_spells(
                spells.unionByName(candidates.drop(*BY_DAY)), max_gap
            )
            spells = merged.unionByName(unchanged.drop(*BY_DAY))
        table.replace(
            spells.select("*", *year_month_and_day("last_ts")),
            batch_id,
            affected_partitions,
        )

    return LiveTable(stream, process_batch, table, stream.columns)


def _read_candidate_spells(
    table: StoredTable, new_spells: DataFrame, max_gap: timedelta
) -> DataFrame:
    """Read the stored spells that could merge with ``new_spells``.

    Earlier partitions are pruned, and Parquet predicate pushdown skips spells that start later.
    """
    city_bounds = new_spells.groupBy("city").agg(
        (F.min("first_ts") - max_gap).alias("since"),
        (F.max("last_ts") + max_gap).alias("until"),
    )
    since, until = city_bounds.agg(F.min("since"), F.max("until")).first()
    partitions = {
        day for day in table.partitions() if day >= (since.year, since.month, since.day)
    }
    stored = table.read(partitions).filter(
        F.col("first_ts") <= timestamp_literal(until)
    )
    candidates = stored.join(city_bounds, "city").filter(
        "last_ts >= since AND first_ts <= until"
    )
    return candidates.select(stored.columns)


def temperature_sky_pairs(
    readings: DataFrame, conditions: DataFrame, folder: str, max_wait: timedelta = DAY
) -> LiveTable:
    """Join temperatures and descriptions on city and timestamp into ``<folder>/temperature_sky``.

    Two rows match if they were received at most ``max_wait`` apart, regardless of processing order.
    Both sides of the join are buffered in the table ``temperature_sky_halves``.
    """
    spark = readings.sparkSession
    pairs = StoredTable(spark, f"{folder}/temperature_sky", BY_DAY)
    buffer_table = StoredTable(spark, f"{folder}/temperature_sky_halves", BY_DAY)
    join_keys = ["city", "ts_utc"]
    pair_columns = [*join_keys, "temperature", "description"]
    received_at = F.col("received_at")

    def aggregate_arrival_intervals(df: DataFrame) -> DataFrame:
        # Collapse duplicates into received_at intervals no longer than max_wait. If two such
        # intervals are within max_wait of each other, so is a pair of their endpoints.
        grouped = df.groupBy(
            *pair_columns, time_bucket(received_at, max_wait).alias("slot"), *BY_DAY
        )
        return grouped.agg(
            F.min(received_at).alias("earliest"), F.max(received_at).alias("latest")
        )

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        if pairs.holds(batch_id):
            return
        incoming = batch_df.select("*", *year_month_and_day("ts_utc"))
        extent = buffer_table.measure(incoming, join_keys)
        existing_partitions = buffer_table.partitions() & set(extent.rows)
        estimated_rows = extent.rows.total() + (
            buffer_table.read(existing_partitions).count() if existing_partitions else 0
        )
        buffer_table.append_reduced(
            incoming, join_keys, aggregate_arrival_intervals, batch_id, extent
        )
        matches = _pairs(
            buffer_table.rows_near(incoming, join_keys, extent),
            estimated_rows,
            max_wait,
        )
        with default_settings(spark, COPARTITIONED_JOIN_SETTINGS):
            matches = materialize_to_parquet(matches.select(pair_columns))
        pairs.insert_new(
            matches.select(*pair_columns, *year_month_and_day("ts_utc")),
            pair_columns,
            batch_id,
        )

    temperatures = (
        filter_temperatures(readings)
        .withColumnRenamed("value", "temperature")
        .drop("metric")
    )
    stream = temperatures.unionByName(
        filter_with_description(conditions), allowMissingColumns=True
    )
    return LiveTable(stream, process_batch, pairs, pair_columns)


def _pairs(intervals: DataFrame, estimated_rows: int, max_wait: timedelta) -> DataFrame:
    """Range-join temperature and description intervals that are within ``max_wait`` of each other.

    Only intervals in or adjacent to the same bin of slots are compared, which limits join fan-out
    from resent rows. ``estimated_rows``, an upper bound on the input size, sets the parallelism.
    """

    def prepare_join_side(column: str, bin_id: Column) -> DataFrame:
        interval = F.struct("earliest", "latest").alias(f"{column}_span")
        side_df = deal_out(
            intervals.filter(F.col(column).isNotNull()), ["ts_utc"], estimated_rows
        )
        return side_df.select(
            "ts_utc", "city", column, interval, bin_id.alias("stretch")
        )

    prev_slot_bin, slot_bin, next_slot_bin = (
        div(F.col("slot") + offset, _SLOTS_PER_BLOCK) for offset in (-1, 0, 1)
    )
    temperature_span = F.col("temperature_span")
    description_span = F.col("description_span")
    descriptions = prepare_join_side(
        "description", F.explode(F.sequence(prev_slot_bin, next_slot_bin))
    )
    return (
        prepare_join_side("temperature", slot_bin)
        .join(descriptions.hint("merge"), ["ts_utc", "city", "stretch"])
        .filter(temperature_span["earliest"] <= description_span["latest"] + max_wait)
        .filter(description_span["earliest"] <= temperature_span["latest"] + max_wait)
    )

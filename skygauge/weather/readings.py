"""Shared filters and aggregations of live readings for downstream analyses."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skygauge.functions.clock import DAY, HOUR, hour_start, time_bucket, year_and_month
from skygauge.functions.columns import div, is_finite
from skygauge.functions.plausibility import LIMITS, TEMPERATURE, is_plausible
from skygauge.operators.joins import deal_out
from skygauge.operators.series import moments_by_block

SERIES_KEYS = ("city", "metric")

_PERIOD = 28 * DAY
_READINGS_PER_BATCH = 500_000


def filter_timestamped(df: DataFrame) -> DataFrame:
    """Keep rows with a non-null ``ts_utc``."""
    return df.filter(F.col("ts_utc").isNotNull())


def filter_finite(readings: DataFrame) -> DataFrame:
    """Keep timestamped readings with a finite value."""
    return filter_timestamped(readings).filter(is_finite("value"))


def filter_plausible(readings: DataFrame) -> DataFrame:
    """Keep timestamped readings within their metric's plausible range."""
    return filter_timestamped(readings).filter(is_plausible())


def filter_temperatures(readings: DataFrame) -> DataFrame:
    """Keep timestamped temperature readings within the plausible range."""
    low, high, _ = LIMITS[TEMPERATURE]
    is_valid_temperature = (F.col("metric") == TEMPERATURE) & F.col("value").between(
        low, high
    )
    return filter_timestamped(readings).filter(is_valid_temperature)


def get_latest_versions(
    readings: DataFrame, keys: Sequence[str] = SERIES_KEYS, *, by_block: bool = False
) -> DataFrame:
    """Deduplicate to the last received ``value`` per series and timestamp (greatest on ties).

    ``by_block`` partitions the result with :func:`moments_by_block`, ready for run detection.
    """
    latest_value = F.max(F.struct("received_at", "value"))["value"]
    if by_block:
        # Shuffle data compresses better with the keys together and the two timestamps adjacent.
        grouped = moments_by_block(
            readings.select(*keys, "ts_utc", "received_at", "value"), keys
        )
    else:
        grouped = readings.groupBy("ts_utc", *keys)
    return grouped.agg(latest_value.alias("value"))


def hourly_means(readings: DataFrame, keys: Sequence[str] = ("city",)) -> DataFrame:
    """Compute the mean ``value`` per key and ``hour_start``."""
    grouped = readings.groupBy(*keys, hour_start("ts_utc").alias("hour_start"))
    return grouped.agg(F.avg("value").alias("value"))


def collect_hourly_series(
    readings: DataFrame, keys: Sequence[str] = ("city",)
) -> DataFrame:
    """Collect the :func:`hourly_means` into one row per key and four-week ``period``.

    ``times`` holds each hour's :func:`time_bucket` in ascending order, and ``values`` its mean.
    Rows with a null timestamp or value are dropped. Each task aggregates incrementally, so memory
    use scales with the number of hours rather than the number of readings.
    """
    hours_per_period = _PERIOD // HOUR

    def merge_partials(partials: list[pa.Table]) -> pa.Table:
        combined = pa.concat_tables(partials, promote_options="default")
        grouped = combined.group_by([*keys, "hour"], use_threads=False)
        totals = grouped.aggregate([("value", "sum"), ("count", "sum")])
        return totals.rename_columns({"value_sum": "value", "count_sum": "count"})

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partials = []
        for batch in batches:
            partials.append(
                pa.table(batch.append_column("count", pa.repeat(1, len(batch))))
            )
            if sum(map(len, partials)) > 2 * max(len(partials[0]), _READINGS_PER_BATCH):
                partials = [merge_partials(partials)]
        if partials:
            hourly = merge_partials(partials).sort_by("hour")
            hourly = hourly.append_column(
                "period", pc.divide(hourly["hour"], hours_per_period)
            )
            hourly = hourly.append_column(
                "mean", pc.divide(hourly["value"], hourly["count"])
            )
            series = hourly.group_by([*keys, "period"], use_threads=False)
            series = series.aggregate([("hour", "list"), ("mean", "list")])
            yield from series.rename_columns(
                [*keys, "period", "times", "values"]
            ).to_batches()

    non_null = readings.dropna(subset=["ts_utc", "value"])
    projected = non_null.select(
        *keys, time_bucket("ts_utc", HOUR).alias("hour"), F.col("value").cast("double")
    )
    partitioned = deal_out(
        projected, [*keys, div("hour", hours_per_period)], per_task=_READINGS_PER_BATCH
    )
    key_ddl = projected.select(*keys).schema.toNullable().toDDL()
    return partitioned.mapInArrow(
        aggregate_partition,
        f"{key_ddl}, period long, times array<long>, values array<double>",
    )


def daily_means(readings: DataFrame, keys: Sequence[str] = ("city",)) -> DataFrame:
    """Compute the mean ``value`` per key and UTC ``day``."""
    grouped = readings.groupBy(*keys, F.to_date("ts_utc").alias("day"))
    return grouped.agg(F.avg("value").alias("value"))


def monthly_means(readings: DataFrame, keys: Sequence[str] = ("city",)) -> DataFrame:
    """Compute the mean ``value`` per key, UTC ``year`` and ``month``."""
    return readings.groupBy(*keys, *year_and_month("ts_utc")).agg(
        F.avg("value").alias("value")
    )


def daily_ranges(readings: DataFrame) -> DataFrame:
    """Compute the ``low`` and ``high`` per city and UTC ``day``."""
    grouped = readings.groupBy("city", F.to_date("ts_utc").alias("day"))
    return grouped.agg(F.min("value").alias("low"), F.max("value").alias("high"))

"""Aggregate sky descriptions and join them to numeric readings."""

import string
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skygauge.functions.clock import hour_start, year_and_month
from skygauge.functions.plausibility import NUMERIC_METRICS
from skygauge.operators.ranking import top_k
from skygauge.operators.series import asof_join
from skygauge.weather.readings import (
    filter_plausible,
    filter_temperatures,
    filter_timestamped,
)
from skygauge.weather.stations import join_stations


def filter_with_description(conditions: DataFrame) -> DataFrame:
    """Keep timestamped rows whose description is neither null nor empty."""
    return filter_timestamped(conditions).filter(F.col("description") != "")


def top_conditions(conditions: DataFrame, stations: DataFrame, k: int = 5) -> DataFrame:
    """Return the ``k`` most frequent descriptions per country and month.

    Descriptions are normalized by trimming spaces and lowercasing ASCII letters.
    """
    group_keys = ["country", "year", "month"]
    normalized = F.translate(
        F.trim("description"), string.ascii_uppercase, string.ascii_lowercase
    )
    counts = (
        join_stations(filter_with_description(conditions), stations, "country")
        .groupBy("country", *year_and_month("ts_utc"), "description")
        .count()
        .groupBy(*group_keys, normalized.alias("description"))
        .agg(F.sum("count").alias("occurrences"))
        .filter(F.col("description") != "")
    )
    totals = counts.groupBy(group_keys).agg(F.sum("occurrences").alias("total"))
    ranked = top_k(
        counts, group_keys, [F.desc("occurrences"), "description"], k, "position"
    )
    share = (F.col("occurrences") / F.col("total")).alias("share")
    return ranked.join(totals, group_keys).select(
        *group_keys, "position", "description", "occurrences", share
    )


def temperature_with_sky(
    readings: DataFrame, conditions: DataFrame, max_age: timedelta = timedelta(hours=3)
) -> DataFrame:
    """As-of join each temperature to its city's latest description, looking back ``max_age``.

    Ties on timestamp are broken by latest ``received_at``, then by description in ascending order.
    """
    negated_delay = F.col("ts_utc") - F.col("received_at")
    latest = F.min(F.struct(negated_delay, "description"))["description"]
    descriptions = (
        filter_with_description(conditions)
        .groupBy("ts_utc", "city")
        .agg(latest.alias("description"))
    )
    temperatures = filter_temperatures(readings).select(
        "city", "ts_utc", F.col("value").alias("temperature")
    )
    return asof_join(temperatures, descriptions, ["city"], back=max_age).select(
        *temperatures.columns,
        F.col("match.ts_utc").alias("sky_ts"),
        "match.description"
    )


def hourly_measurements(readings: DataFrame) -> DataFrame:
    """Pivot plausible readings to one row per city and ``hour_start``, averaging each metric."""
    means = [
        F.avg(F.when(F.col("metric") == metric, F.col("value"))).alias(metric)
        for metric in NUMERIC_METRICS
    ]
    return (
        filter_plausible(readings)
        .groupBy("city", hour_start("ts_utc").alias("hour_start"))
        .agg(*means)
    )


def hourly_weather(readings: DataFrame, conditions: DataFrame) -> DataFrame:
    """Full outer join :func:`hourly_measurements` with each hour's most frequent description."""
    description = F.col("description")
    sort_key = F.when(description != "", F.struct(-F.col("count"), description))
    descriptions = (
        filter_timestamped(conditions)
        .groupBy(hour_start("ts_utc").alias("hour_start"), "city", description)
        .count()
        .groupBy("hour_start", "city")
        .agg(F.min(sort_key)["description"].alias("description"))
    )
    joined = hourly_measurements(readings).join(
        descriptions, ["hour_start", "city"], "full"
    )
    return joined.select("city", "hour_start", *NUMERIC_METRICS, "description")

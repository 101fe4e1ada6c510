"""Logistic regression for hourly clear-sky probability from temperature, humidity and pressure."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skygauge.functions.clock import hour_start, timestamp_literal
from skygauge.models.forecast import HELD_OUT_FROM
from skygauge.models.linear import clamp, fit_linear
from skygauge.session import materialize
from skygauge.weather.clear_sky import is_clear
from skygauge.weather.descriptions import filter_with_description, hourly_measurements

_FEATURES = (
    "humidity",
    "temperature",
    "humidity_excess",
    "temperature_excess",
    "pressure_excess",
)
_MAX_ABS_DEVIATION = {"humidity": 50.0, "temperature": 30.0, "pressure": 30.0}


def predict_clear_sky_probability(
    readings: DataFrame, conditions: DataFrame, *, held_out_from: date = HELD_OUT_FROM
) -> DataFrame:
    """Predict the clear-sky ``probability`` for each held-out hour with all three measurements.

    The ``is_clear`` label is a majority vote of the hour's descriptions, or null if there are none.
    Training uses only hours before ``held_out_from``; if none are labelled, the probability is 0.5.
    """
    labels = filter_with_description(conditions).groupBy(
        "city", hour_start("ts_utc").alias("hour_start")
    )
    labels = labels.agg((2 * F.count_if(is_clear()) > F.count("*")).alias("is_clear"))
    measurements = hourly_measurements(readings).dropna()
    features_df = materialize(
        _with_centred_features(
            measurements.join(labels, ["city", "hour_start"], "left")
        )
    )

    is_held_out = F.col("hour_start") >= timestamp_literal(held_out_from)
    training_df = features_df.filter(~is_held_out & F.col("is_clear").isNotNull())
    log_odds = F.lit(0.0)
    if not training_df.isEmpty():
        estimator = LogisticRegression(family="binomial", regParam=1e-3, tol=1e-4)
        labelled_df = training_df.withColumn("label", F.col("is_clear").cast("double"))
        log_odds = fit_linear(estimator, labelled_df, _FEATURES)
    probability = (1 / (1 + F.exp(-log_odds))).alias("probability")
    return features_df.filter(is_held_out).select(
        "city", "hour_start", "is_clear", probability
    )


def _with_centred_features(hourly_df: DataFrame) -> DataFrame:
    """Add each metric's clamped deviation from the city's running mean to remove altitude bias."""
    cumulative_window = Window.partitionBy("city").orderBy("hour_start")
    return hourly_df.withColumns(
        {
            f"{metric}_excess": clamp(
                F.col(metric) - F.avg(metric).over(cumulative_window), limit
            )
            for metric, limit in _MAX_ABS_DEVIATION.items()
        }
    )

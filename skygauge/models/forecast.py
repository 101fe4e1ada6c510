"""Short-range hourly temperature forecasting with a single linear model for all cities."""

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skygauge import findings
from skygauge.functions.clock import HOUR, timestamp_literal, time_bucket
from skygauge.models.linear import clamp, fit_linear
from skygauge.session import materialize
from skygauge.weather.readings import hourly_means

HELD_OUT_FROM = date(2017, 6, 1)

_FEATURES = ("latest", "latest_plus_usual_change", "usual", "trend", "earlier_trend")
_BASELINE_DAYS = 14
_MAX_CHANGE = 15.0


def forecast(
    temperatures: DataFrame, *, held_out_from: date = HELD_OUT_FROM, lead_hours: int = 6
) -> DataFrame:
    """Forecast held-out hourly means ``lead_hours`` ahead, returning ``actual`` and ``predicted``.

    An hour is scored only if its city also has means ``lead_hours`` and 24 hours earlier. The model
    predicts the change from the same hour on the previous day. With no training data, it logs a
    warning and predicts zero change.
    """
    if not 1 <= lead_hours <= 24:
        raise ValueError("lead_hours must be from 1 to 24")
    examples = materialize(_build_features(hourly_means(temperatures), lead_hours))
    holdout_start = timestamp_literal(held_out_from)
    # End the training period when the first forecast is issued to avoid data leakage.
    training = examples.filter(F.col("hour_start") <= holdout_start - lead_hours * HOUR)
    if training.isEmpty():
        findings.log.warning(
            "no hours to train on; the forecast repeats the day before"
        )
        predicted_change = F.lit(0.0)
    else:
        predicted_change = fit_linear(
            LinearRegression(regParam=1e-3, solver="normal"), training, _FEATURES
        )
    return examples.filter(F.col("hour_start") >= holdout_start).select(
        "city",
        "hour_start",
        "actual",
        (F.col("yesterday") + predicted_change).alias("predicted"),
    )


def _build_features(hourly: DataFrame, lead_hours: int) -> DataFrame:
    """Build each hour's label and features known ``lead_hours`` earlier, as day-over-day changes."""
    city_window = Window.partitionBy("city").orderBy("hour")
    same_hour_window = Window.partitionBy("city", F.col("hour") % 24).orderBy("hour")
    baseline_window = same_hour_window.rangeBetween(-24 * _BASELINE_DAYS, -24)
    value = F.col("value")
    latest = F.col("known")
    yesterday = F.col("yesterday")

    def lag_by_hours(hours: int) -> Column:
        return F.max(value).over(city_window.rangeBetween(-hours, -hours))

    changes = {
        "label": value - yesterday,
        "latest": latest - yesterday,
        "latest_plus_usual_change": latest
        + F.avg(value - latest).over(baseline_window)
        - yesterday,
        "usual": F.avg(value).over(baseline_window) - yesterday,
        "trend": F.col("trend"),
        "earlier_trend": F.col("earlier_trend"),
    }
    return (
        hourly.withColumn("hour", time_bucket("hour_start", HOUR))
        .withColumns(
            {
                "known": lag_by_hours(lead_hours),
                "yesterday": lag_by_hours(24),
                "trend": lag_by_hours(lead_hours) - lag_by_hours(lead_hours + 24),
                "earlier_trend": lag_by_hours(2 * lead_hours)
                - lag_by_hours(2 * lead_hours + 24),
            }
        )
        .withColumns(
            {name: clamp(change, _MAX_CHANGE) for name, change in changes.items()}
        )
        .filter(latest.isNotNull() & yesterday.isNotNull())
        .select("city", "hour_start", value.alias("actual"), "yesterday", *changes)
    )

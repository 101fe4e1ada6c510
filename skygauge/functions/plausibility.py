"""Metric names, their plausible ranges, and repair of missing decimal points."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

TEMPERATURE = "temperature"
HUMIDITY = "humidity"
PRESSURE = "pressure"
DESCRIPTION = "weather_description"


class Limits(NamedTuple):
    """A metric's inclusive bounds and expected number of digits before the decimal point."""

    low: float
    high: float
    integer_digits: int


# Plausible ranges, in kelvin, percent and hPa respectively.
LIMITS = {
    TEMPERATURE: Limits(low=220.0, high=330.0, integer_digits=3),
    HUMIDITY: Limits(low=0.0, high=100.0, integer_digits=3),
    PRESSURE: Limits(low=0.0, high=1100.0, integer_digits=4),
}

NUMERIC_METRICS = tuple(LIMITS)
ALL_METRICS = (*NUMERIC_METRICS, DESCRIPTION)


def metric_limit(field: str) -> Column:
    """Look up a :class:`Limits` field for each row's ``metric``; null for an unknown metric."""
    cases = (
        f"WHEN '{name}' THEN {getattr(limits, field)}"
        for name, limits in LIMITS.items()
    )
    return F.expr(f"CASE metric {' '.join(cases)} END")


def is_plausible(value_col: str = "value") -> Column:
    """Return whether a value is in range for its ``metric``. Supports Parquet filter pushdown."""
    predicates = (
        f"metric = '{name}' AND {value_col} >= {limits.low}D AND {value_col} <= {limits.high}D"
        for name, limits in LIMITS.items()
    )
    return F.expr(" OR ".join(predicates))


def restore_decimal_point(text_col: str) -> Column:
    """Insert a missing decimal point into an all-digit value: temperature 284590 becomes 284.59."""
    digits = F.trim(text_col)
    decimal_text = F.overlay(digits, F.lit("."), metric_limit("integer_digits") + 1, 0)
    return F.when(digits.rlike(r"^\d+\z"), decimal_text.try_cast("double"))

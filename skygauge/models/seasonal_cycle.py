"""Fit each city's annual temperature cycle by least-squares harmonic regression."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skygauge.weather.readings import daily_means

RADIANS_PER_DAY = 2 * math.pi / 365.25
MIN_MONTHS = 9


def with_annual_harmonic(
    series: DataFrame,
    min_months: int = MIN_MONTHS,
    keys: Sequence[str] = ("city",),
    weight: Column | None = None,
) -> DataFrame:
    """Add the terms of ``value = level + cos_term cos(x) + sin_term sin(x) + residual``.

    ``series`` holds hourly or daily means with their ``day``. Cities with data in fewer than
    ``min_months`` months of the year are dropped because their fit would be unreliable. The
    optional ``weight`` is the number of observations each row's mean represents.
    """
    window = Window.partitionBy(*keys)
    phase = F.unix_date("day") * RADIANS_PER_DAY
    terms = {"c": F.cos(phase), "s": F.sin(phase), "v": F.col("value")}

    def mean(term: Column) -> Column:
        if weight is None:
            return F.avg(term).over(window)
        return F.sum(term * weight).over(window) / F.sum(weight).over(window)

    def covariance(a: Column, b: Column) -> Column:
        return (
            F.covar_pop(a, b).over(window)
            if weight is None
            else mean(a * b) - mean(a) * mean(b)
        )

    moments = {name: mean(term) for name, term in terms.items()}
    moments |= {
        a + b: covariance(terms[a], terms[b]) for a, b in ("cc", "cs", "ss", "cv", "sv")
    }
    moments["months"] = F.collect_set(F.month("day")).over(window)
    moments_struct = F.struct(*[moment.alias(name) for name, moment in moments.items()])

    m = F.col("moments")
    determinant = m["cc"] * m["ss"] - m["cs"] ** 2

    def evaluate_harmonic(cos: Column, sin: Column) -> Column:
        return F.col("cos_term") * cos + F.col("sin_term") * sin

    return (
        series.withColumn("moments", moments_struct)
        .filter(F.size(m["months"]) >= min_months)
        .withColumn(
            "cos_term", F.try_divide(m["cv"] * m["ss"] - m["sv"] * m["cs"], determinant)
        )
        .withColumn(
            "sin_term", F.try_divide(m["sv"] * m["cc"] - m["cv"] * m["cs"], determinant)
        )
        .withColumn("level", m["v"] - evaluate_harmonic(m["c"], m["s"]))
        .withColumn(
            "residual",
            F.col("value") - F.col("level") - evaluate_harmonic(terms["c"], terms["s"]),
        )
        .drop("moments")
    )


def fit_seasonal_cycles(
    temperatures: DataFrame, min_months: int = MIN_MONTHS
) -> DataFrame:
    """Fit an annual harmonic to each city's daily means; ``swing`` is peak-to-peak amplitude."""
    return (
        with_annual_harmonic(daily_means(temperatures), min_months)
        .groupBy("city")
        .agg(
            F.count("*").cast("int").alias("days"),
            *[F.first(name).alias(name) for name in ("level", "cos_term", "sin_term")],
            F.first(2 * F.hypot("cos_term", "sin_term")).alias("swing"),
            F.sqrt(F.avg(F.col("residual") ** 2)).alias("rmse"),
        )
    )

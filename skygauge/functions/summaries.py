"""Mergeable summary statistics: count, minimum, maximum, mean and standard deviation.

Large tables are pre-aggregated per city. Country and yearly rollups and incremental updates are
then computed from those summaries, without rescanning the source rows.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

STATISTICS = ("min_value", "max_value", "avg_value", "std_value")


def weighted_mean(value_col: str, weight_col: str) -> Column:
    """Return a weighted mean aggregate; null if the weights sum to zero."""
    return F.expr(f"try_divide(sum({weight_col} * {value_col}), sum({weight_col}))")


def summary_aggregates(value_col: str = "value") -> list[Column]:
    """Return count, min, max, mean and sample stddev aggregates. Stddev is null for one value."""
    return [
        F.expr(f"count({value_col}) AS readings"),
        F.expr(f"min({value_col}) AS min_value"),
        F.expr(f"max({value_col}) AS max_value"),
        F.expr(f"avg({value_col}) AS avg_value"),
        F.expr(f"stddev_samp({value_col}) AS std_value"),
    ]


def pooled_summary_aggregates() -> list[Column]:
    """Return aggregates that merge :func:`summary_aggregates` results into overall statistics."""
    mean = "sum(readings * avg_value) / sum(readings)"
    ss_within = "sum((readings - 1) * coalesce(std_value * std_value, 0))"
    # Between-group sum of squares: sum(readings * (avg_value - mean) ** 2). Spark centres
    # covariances as it accumulates them, which avoids the catastrophic cancellation that raw sums
    # of squares suffer when the means are nearly equal.
    ss_between = (
        "count(*) * (covar_pop(readings * avg_value, avg_value)"
        f" - {mean} * covar_pop(readings, avg_value))"
    )
    variance = f"try_divide({ss_within} + greatest({ss_between}, 0), sum(readings) - 1)"
    return [
        F.expr("sum(readings) AS readings"),
        F.expr("min(min_value) AS min_value"),
        F.expr("max(max_value) AS max_value"),
        F.expr(f"{mean} AS avg_value"),
        F.expr(f"sqrt({variance}) AS std_value"),
    ]

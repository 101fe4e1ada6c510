"""Sigma clipping: per-group statistics after iterative outlier removal."""

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skygauge.functions.summaries import pooled_summary_aggregates, summary_aggregates
from skygauge.operators.joins import LookupTable
from skygauge.session import materialize, register_module_by_value

register_module_by_value(__name__)

VALUES_PER_TASK_GROUP = 20_000

# Prevents floating-point error from clipping values in a constant group.
_TOLERANCE = 1e-9


def sigma_clip(
    df: DataFrame,
    keys: Sequence[str],
    sigmas: float = 3.0,
    values_per_task_group: int = VALUES_PER_TASK_GROUP,
) -> DataFrame:
    """Iteratively remove each ``value`` over ``sigmas`` standard deviations from its group mean.

    Returns ``kept``, ``removed``, ``rounds`` (iterations that removed values), ``avg_value`` and
    ``std_value``. Duplicate values are aggregated into counts. A low-cardinality group is
    clipped within one task; the others take one distributed aggregation per iteration.
    """
    if sigmas < 1:
        raise ValueError("fewer than one deviation could remove all values of a group")
    keys = list(keys)
    histogram = df.groupBy(*keys, "value").agg(*summary_aggregates())
    # The approximate count only selects the strategy; both strategies give exact results.
    group_sizes = df.groupBy(keys).agg(
        F.approx_count_distinct("value", 0.1).alias("distinct"),
        F.count("*").alias("total"),
    )
    large_groups = LookupTable(
        group_sizes.where(F.col("distinct") > values_per_task_group).drop("distinct")
    )
    if large_groups.table.isEmpty():
        return _clip_in_tasks(histogram, keys, sigmas)
    with_totals = large_groups.join(histogram, keys, spread_by="value", how="left")
    is_large = F.col("total").isNotNull()
    return _clip_in_tasks(with_totals.where(~is_large), keys, sigmas).unionByName(
        _clip_distributed(with_totals.where(is_large), keys, sigmas)
    )


def _clip_in_tasks(histogram: DataFrame, keys: list[str], sigmas: float) -> DataFrame:
    @F.pandas_udf(
        "kept bigint, removed bigint, rounds int, avg_value double, std_value double"
    )
    def clip(values: pd.Series, counts: pd.Series) -> pd.DataFrame:
        return _clip_histograms(values, counts, sigmas)

    bins = F.sort_array(F.collect_list(F.struct("value", "readings"))).alias("bars")
    groups = histogram.groupBy(keys).agg(bins)
    clipped = groups.withColumn("clipped", clip("bars.value", "bars.readings"))
    return clipped.select(*keys, "clipped.*")


def _clip_histograms(
    value_lists: pd.Series, count_lists: pd.Series, sigmas: float
) -> pd.DataFrame:
    group_ids = np.repeat(np.arange(len(value_lists)), value_lists.map(len))
    values = np.concatenate(value_lists.to_list())
    counts = np.concatenate(count_lists.to_list())
    n_total = np.bincount(group_ids, counts)
    iterations = np.zeros(len(value_lists), dtype=np.int32)
    while True:
        n_inliers = np.bincount(group_ids, counts)
        mean = np.bincount(group_ids, counts * values) / n_inliers
        abs_deviation = np.abs(values - mean[group_ids])
        stddev = np.sqrt(
            np.bincount(group_ids, counts * abs_deviation**2)
            / np.maximum(n_inliers - 1, 1)
        )
        is_outlier = (counts > 0) & (
            abs_deviation > sigmas * stddev[group_ids] + _TOLERANCE
        )
        if not is_outlier.any():
            break
        counts[is_outlier] = 0
        iterations[np.unique(group_ids[is_outlier])] += 1
    return pd.DataFrame(
        {
            "kept": n_inliers.astype(np.int64),
            "removed": (n_total - n_inliers).astype(np.int64),
            "rounds": iterations,
            "avg_value": mean,
            "std_value": np.where(n_inliers > 1, stddev, np.nan),
        }
    )


def _clip_distributed(
    histogram: DataFrame, keys: list[str], sigmas: float
) -> DataFrame:
    mean = F.col("avg_value")
    max_deviation = sigmas * F.zeroifnull("std_value") + _TOLERANCE
    has_converged = (
        F.greatest(F.col("max_value") - mean, mean - F.col("min_value"))
        <= max_deviation
    )
    results = []
    while True:
        group_stats = materialize(
            histogram.groupBy(*keys, "total").agg(*pooled_summary_aggregates())
        )
        results.append(
            group_stats.where(has_converged).select(
                *keys,
                F.col("readings").alias("kept"),
                (F.col("total") - F.col("readings")).alias("removed"),
                F.lit(len(results)).alias("rounds"),
                "avg_value",
                "std_value",
            )
        )
        thresholds = group_stats.where(~has_converged).select(
            *keys, mean.alias("mean"), max_deviation.alias("allowed")
        )
        if thresholds.isEmpty():
            return reduce(DataFrame.unionByName, results)
        histogram = materialize(
            LookupTable(thresholds)
            .join(histogram, keys, spread_by="value")
            .where(F.abs(F.col("value") - F.col("mean")) <= F.col("allowed"))
            .drop("mean", "allowed")
        )

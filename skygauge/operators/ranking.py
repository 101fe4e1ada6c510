"""Ranks, running totals and percentiles within groups of any size."""

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skygauge.functions.columns import ColumnOrName, div
from skygauge.session import materialize


def top_k(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    k: int,
    output_col: str,
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1 in ``output_col``.

    Spark limits each group to ``k`` rows per task before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(output_col, row_number).filter(F.col(output_col) <= k)


def running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    weight: ColumnOrName,
    output_col: str,
) -> DataFrame:
    """Add the cumulative sum of an integer ``weight`` within each group. Keys must be non-null.

    A plain window would sort a whole group in one task. Instead, rows are range-partitioned by
    sort order, summed within each partition, and offset by the totals of the preceding partitions.
    """
    partitioned_df = df.repartitionByRange(*keys, *order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    # Range boundaries are sampled, so materialize to ensure both uses see the same partitions.
    partitioned_df = materialize(partitioned_df)
    range_keys = [*keys, "_range"]
    offsets = _offsets(
        partitioned_df.groupBy(range_keys).agg(F.sum(weight).alias("_total")), keys
    )
    running_window = (
        Window.partitionBy(range_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    total = F.col("_offset") + F.sum(weight).over(running_window)
    return partitioned_df.join(offsets, range_keys).select(
        *df.columns, total.alias(output_col)
    )


def _offsets(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the weight preceding each range of a group, from per-partition group totals."""
    if keys:
        cumulative_total = F.sum("_total").over(
            Window.partitionBy(*keys).orderBy("_range")
        )
        return totals.select(
            *keys, "_range", (cumulative_total - F.col("_total")).alias("_offset")
        )
    totals_by_range = dict(sorted(totals.collect()))
    offsets = list(
        zip(totals_by_range, itertools.accumulate(totals_by_range.values(), initial=0))
    )
    return totals.sparkSession.createDataFrame(offsets, "_range int, _offset bigint")


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    output_col: str,
) -> DataFrame:
    """Add a 1-based row number within each group, for groups of any size."""
    return running_total(df, keys, order_by, F.lit(1), output_col)


def nearest_rank(percent: int, count: Column) -> Column:
    """Return the 1-based rank of a percentile among ``count`` sorted values, rounded up."""
    return F.greatest(div(percent * count + 99, 100), F.lit(1))


def percentile_column_name(percent: int) -> str:
    """Return the column name for a percentile, such as ``p05``."""
    return f"p{percent:02d}"


def exact_percentiles(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    count_col: str,
    percents: Sequence[int],
) -> DataFrame:
    """Compute each group's total count and percentiles from one row per distinct value.

    No interpolation is applied: each percentile is the value at its :func:`nearest_rank`.
    """
    cumulative_df = running_total(histogram, keys, [value_col], count_col, "_reached")
    totals = cumulative_df.groupBy(*keys).agg(F.sum(count_col).alias("_all"))
    percentiles = [
        F.min(
            F.when(
                F.col("_reached") >= nearest_rank(p, F.col("_all")), F.col(value_col)
            )
        ).alias(percentile_column_name(p))
        for p in percents
    ]
    return (
        cumulative_df.join(totals, list(keys))
        .groupBy(*keys)
        .agg(F.sum(count_col).alias(count_col), *percentiles)
    )


def exact_medians(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute the ``median`` of groups of any size, averaging the middle two for even counts."""
    ranked_df = number_rows(df.select(*keys, value_col), keys, [value_col], "_position")
    count = F.count("*")
    middle_ranks = F.array(div(count + 1, 2), div(count + 2, 2)).alias("_middle")
    middle_ranks_df = (
        df.groupBy(*keys)
        .agg(middle_ranks)
        .withColumn("_position", F.explode("_middle"))
    )
    middle_values_df = ranked_df.join(middle_ranks_df, [*keys, "_position"])
    return middle_values_df.groupBy(*keys).agg(F.avg(value_col).alias("median"))

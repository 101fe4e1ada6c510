"""Cluster cities by their seasonal temperature profiles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skygauge.functions.columns import div
from skygauge.operators.kmeans import k_means
from skygauge.operators.ranking import number_rows
from skygauge.session import materialize
from skygauge.weather.readings import daily_means

QUARTERS = ("q1", "q2", "q3", "q4")


def quarterly_profiles(temperatures: DataFrame) -> DataFrame:
    """Average each city's daily means by calendar quarter, dropping cities missing a quarter."""
    means = [
        F.avg(F.when(F.quarter("day") == quarter, F.col("value"))).alias(name)
        for quarter, name in enumerate(QUARTERS, start=1)
    ]
    return daily_means(temperatures).groupBy("city").agg(*means).dropna()


def cluster_climate_types(temperatures: DataFrame, k: int = 4) -> DataFrame:
    """Assign each profile a ``climate_type``, numbered from 1 for the coldest of ``k`` clusters.

    K-means is initialized with equal-sized groups of cities ranked by temperature, so results are
    deterministic.
    """
    profiles = quarterly_profiles(temperatures).withColumn(
        "warmth", sum(map(F.col, QUARTERS))
    )
    ranked_profiles = materialize(
        number_rows(profiles, [], ["warmth", "city"], "position")
    )
    initial_cluster = div(k * (F.col("position") - 1), max(ranked_profiles.count(), 1))
    cluster = k_means(ranked_profiles, QUARTERS, initial_cluster, k)
    return ranked_profiles.select("city", *QUARTERS, cluster.alias("climate_type"))

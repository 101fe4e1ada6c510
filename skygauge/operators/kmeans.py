"""Deterministic k-means from a given initial cluster assignment."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

Centroid = tuple[float, ...]


def k_means(
    df: DataFrame,
    features: Sequence[str],
    initial_cluster: Column,
    k: int,
    tolerance: float = 0.001,
) -> Column:
    """Return an expression for each row's cluster, numbered from 1 by ascending centroid sum.

    Runs Lloyd's algorithm from ``initial_cluster`` until the fraction of rows that would change
    cluster is at most ``tolerance``. Unlike MLlib, it uses no random initialization and leaves no
    cluster empty as long as there are ``k`` distinct rows. Each iteration scans ``df`` once and
    collects at most ``k * k`` aggregates.
    """
    cluster = initial_cluster
    centroids = _compute_centroids(
        df.groupBy(initial_cluster.alias("cluster")), features
    )
    while centroids:
        centroids = _reseed_empty_clusters(df, features, centroids, k)
        nearest = _nearest_centroid(features, centroids)["cluster"]
        groups = df.groupBy(nearest.alias("cluster"))
        stats = groups.agg(
            F.count("*").alias("rows"),
            F.count_if(nearest != cluster).alias("moved"),
            F.array(*[F.avg(name) for name in features]).alias("centre"),
        ).collect()
        has_converged = sum(row.moved for row in stats) <= tolerance * sum(
            row.rows for row in stats
        )
        # A cluster that just became empty or was just reseeded needs another iteration.
        if (
            has_converged
            and len(stats) == len(centroids)
            and all(row.moved < row.rows for row in stats)
        ):
            break
        cluster, centroids = nearest, {row.cluster: tuple(row.centre) for row in stats}
    sorted_labels = sorted(
        centroids, key=lambda label: (sum(centroids[label]), centroids[label])
    )
    return F.array_position(F.lit(sorted_labels).cast("array<bigint>"), cluster).cast(
        "int"
    )


def _compute_centroids(
    groups: GroupedData, features: Sequence[str]
) -> dict[int, Centroid]:
    means = groups.agg(F.array(*[F.avg(name) for name in features]).alias("centre"))
    return {row.cluster: tuple(row.centre) for row in means.collect()}


def _nearest_centroid(
    features: Sequence[str], centroids: dict[int, Centroid]
) -> Column:
    """Return a struct of the squared ``distance`` to the nearest centroid and its ``cluster``."""
    candidates = [
        F.struct(
            sum(
                (F.col(name) - coord) ** 2 for name, coord in zip(features, centroid)
            ).alias("distance"),
            F.lit(label).alias("cluster"),
        )
        for label, centroid in centroids.items()
    ]
    return F.array_min(F.array(*candidates))


def _reseed_empty_clusters(
    df: DataFrame, features: Sequence[str], centroids: dict[int, Centroid], k: int
) -> dict[int, Centroid]:
    """Reseed each empty cluster at the farthest row, unless all rows coincide with a centroid."""
    centroids = dict(centroids)
    for label in sorted(set(range(k)) - set(centroids)):
        distance = _nearest_centroid(features, centroids)["distance"]
        squared_distance, *farthest_point = df.agg(
            F.max(F.struct(distance, *features))
        ).first()[0]
        if squared_distance < 1e-18:
            break
        centroids[label] = tuple(farthest_point)
    return centroids

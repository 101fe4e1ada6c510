"""The leading spatial patterns of daily temperature anomalies (empirical orthogonal functions)."""

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skygauge.session import materialize
from skygauge.weather.climate import daily_anomalies

_SCHEMA = "pattern int, kind string, city string, day date, value double, explained_share double"
_NEGLIGIBLE_VARIANCE = 1e-12


def anomaly_patterns(
    temperatures: DataFrame, stations: DataFrame, count: int = 3
) -> DataFrame:
    """Return the top ``count`` station anomaly patterns, ranked by explained variance.

    Rows of kind ``station`` hold a pattern's loading at a ``city``; their squares sum to 1, and the
    largest in magnitude is positive. Rows of kind ``day`` hold its score on a ``day``, in kelvin.
    Loading times score, summed over the patterns, approximates a station's anomaly against its
    monthly normal. Missing days are treated as zero anomaly.

    The stations-by-days matrix stays distributed by station. Only vectors with one entry per
    calendar day are collected to the driver or broadcast.
    """
    spark = temperatures.sparkSession
    anomalies = daily_anomalies(temperatures).select("city", "day", "anomaly")
    anomalies = materialize(anomalies.join(stations, "city", "left_semi"))
    daily_totals = sorted(
        anomalies.groupBy("day").agg(F.sum(F.col("anomaly") ** 2)).collect()
    )
    days = [day for day, _ in daily_totals]
    total_sum_squares = sum(sum_squares for _, sum_squares in daily_totals)
    if total_sum_squares < _NEGLIGIBLE_VARIANCE:
        return spark.createDataFrame([], _SCHEMA)

    svd = _build_station_matrix(anomalies, days).computeSVD(
        min(count, len(days)), rCond=1e-6
    )
    singular_vectors = spark.createDataFrame(
        [
            (pattern_id, day, float(weight), float(singular_value))
            for pattern_id, (singular_value, vector) in enumerate(
                zip(svd.s, svd.V.toArray().T), start=1
            )
            for day, weight in zip(days, np.asarray(vector))
        ],
        "pattern int, day date, weight double, scale double",
    )
    loadings = (
        anomalies.join(F.broadcast(singular_vectors), "day")
        .groupBy("pattern", "scale", "city")
        .agg(
            (F.sum(F.col("anomaly") * F.col("weight")) / F.col("scale")).alias("value")
        )
    )
    largest_loading = F.max_by("value", F.struct(F.round(F.abs("value"), 9), "city"))
    signs = loadings.groupBy("pattern").agg(F.signum(largest_loading).alias("sign"))
    scores = singular_vectors.withColumn(
        "value", F.col("weight") * F.col("scale")
    ).drop("weight")
    return (
        loadings.unionByName(scores, allowMissingColumns=True)
        .join(F.broadcast(signs), "pattern")
        .select(
            "pattern",
            F.when(F.col("day").isNull(), "station").otherwise("day").alias("kind"),
            "city",
            "day",
            (F.col("value") * F.col("sign")).alias("value"),
            (F.col("scale") ** 2 / total_sum_squares).alias("explained_share"),
        )
    )


def _build_station_matrix(anomalies: DataFrame, days: list) -> RowMatrix:
    """Build a matrix with one row per station and one column per day, zero-filling missing days."""
    day_indices = anomalies.sparkSession.createDataFrame(
        list(enumerate(days)), "column int, day date"
    )
    entries = F.sort_array(F.collect_list(F.struct("column", "anomaly"))).alias(
        "entries"
    )

    def with_leading_zeros(entry, index):
        previous_column = F.coalesce(F.get("entries", index - 1)["column"], F.lit(-1))
        zeros = F.array_repeat(F.lit(0.0), entry["column"] - previous_column - 1)
        return F.concat(zeros, F.array(entry["anomaly"]))

    trailing_zeros = F.array_repeat(
        F.lit(0.0), len(days) - 1 - F.element_at("entries", -1)["column"]
    )
    dense_row = F.concat(
        F.flatten(F.transform("entries", with_leading_zeros)), trailing_zeros
    )
    sparse_rows = (
        anomalies.join(F.broadcast(day_indices), "day").groupBy("city").agg(entries)
    )
    vectors = MLUtils.convertVectorColumnsFromML(
        sparse_rows.select(array_to_vector(dense_row).alias("row"))
    )
    return RowMatrix(materialize(vectors), numCols=len(days))

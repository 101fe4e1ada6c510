"""Fuzzy matching of unmatched city names to known stations."""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skygauge.operators.spelling import edit_distance_join
from skygauge.session import materialize


def normalize_city_name(city: str) -> Column:
    """Replace underscores with spaces, lowercase ASCII letters and trim the name."""
    return F.trim(
        F.translate(city, f"_{string.ascii_uppercase}", f" {string.ascii_lowercase}")
    )


def resolve_names(unmatched_cities: DataFrame, stations: DataFrame) -> DataFrame:
    """Match each ``city`` to the closest stations by edit distance between normalized names.

    The maximum distance is two. ``candidates`` counts the closest stations, and ``station`` is the
    first of them by name. ``status`` is ``unknown`` for no candidates, ``ambiguous`` for several,
    ``matched`` for a single candidate at distance zero, and ``suggested`` otherwise.
    """
    names = unmatched_cities.groupBy("city").agg(
        F.sum("occurrences").alias("occurrences")
    )
    names = materialize(names.withColumn("name", normalize_city_name("city")))
    targets = stations.groupBy(normalize_city_name("city").alias("target")).agg(
        F.min("city").alias("station"), F.count("*").alias("candidates")
    )
    best_matches = (
        edit_distance_join(names, targets)
        .join(targets, "target")
        .groupBy("name", "distance")
        .agg(F.min("station").alias("station"), F.sum("candidates").alias("candidates"))
        .withColumn("least", F.min("distance").over(Window.partitionBy("name")))
        .filter("distance = least")
    )
    candidate_count = F.zeroifnull("candidates")
    status = (
        F.when(candidate_count == 0, "unknown")
        .when(candidate_count > 1, "ambiguous")
        .when(F.col("distance") == 0, "matched")
        .otherwise("suggested")
    )
    return names.join(best_matches, "name", "left").select(
        *["city", "occurrences", "station", "distance"],
        candidate_count.alias("candidates"),
        status.alias("status"),
    )

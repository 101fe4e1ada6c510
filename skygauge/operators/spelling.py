"""Fuzzy join of names within an edit distance of two, without comparing all pairs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skygauge.functions.columns import div

MAX_EDIT_DISTANCE = 2

# Targets up to this length are indexed by deletion variants, longer ones by their three segments.
_SHORT_NAME_LENGTH = 24


def edit_distance_join(names: DataFrame, targets: DataFrame) -> DataFrame:
    """Return distinct (``name``, ``target``, ``distance``) rows within :data:`MAX_EDIT_DISTANCE`.

    Matching strings become equal after deleting up to two characters from each. These deletion
    variants are selective blocking keys, but long strings have too many of them. Long targets are
    split into three segments instead: two edits leave at least one segment intact, shifted by at
    most two positions, and long segments are selective enough.
    """
    name_length = F.length("name")
    name_keys = F.concat(
        F.when(
            name_length <= _SHORT_NAME_LENGTH + MAX_EDIT_DISTANCE,
            _deletion_hashes(F.col("name")),
        ).otherwise(F.array()),
        F.when(
            name_length > _SHORT_NAME_LENGTH - MAX_EDIT_DISTANCE,
            _shifted_segment_hashes(F.col("name")),
        ).otherwise(F.array()),
    )
    target = F.col("target")
    target_length = F.length("target")
    target_keys = F.when(
        target_length <= _SHORT_NAME_LENGTH, _deletion_hashes(target)
    ).otherwise(_segment_hashes(target, target_length, F.lit(0)))

    def explode_blocking_keys(df: DataFrame, column: str, keys: Column) -> DataFrame:
        return (
            df.select(column)
            .distinct()
            .withColumn("key", F.explode(F.array_distinct(keys)))
        )

    return (
        explode_blocking_keys(names, "name", name_keys)
        .join(
            explode_blocking_keys(targets, "target", target_keys).hint("merge"), "key"
        )
        .select("name", "target")
        .distinct()
        .withColumn("distance", F.levenshtein("name", "target", MAX_EDIT_DISTANCE))
        .filter(F.col("distance") >= 0)
    )


def _deletion_hashes(text: Column) -> Column:
    def deletion_variants(word: Column) -> Column:
        positions = F.sequence(F.lit(1), F.length(word) + 1)
        return F.transform(
            positions, lambda position: F.overlay(word, F.lit(""), position, 1)
        )

    return F.transform(
        F.flatten(F.transform(deletion_variants(text), deletion_variants)),
        lambda s: F.xxhash64(s),
    )


def _segment_hashes(text: Column, target_length: Column, shift: Column) -> Column:
    bounds = [div(n * target_length, 3).cast("int") for n in range(4)]
    segments = [
        F.substr(text, start + shift + 1, end - start)
        for start, end in zip(bounds, bounds[1:])
    ]
    return F.array(
        *(
            F.xxhash64(target_length, F.lit(n), segment)
            for n, segment in enumerate(segments)
        )
    )


def _shifted_segment_hashes(text: Column) -> Column:
    offsets = F.sequence(F.lit(-MAX_EDIT_DISTANCE), F.lit(MAX_EDIT_DISTANCE))

    def hash_segments(length_delta: Column) -> Column:
        return F.flatten(
            F.transform(
                offsets,
                lambda shift: _segment_hashes(
                    text, F.length(text) + length_delta, shift
                ),
            )
        )

    return F.flatten(F.transform(offsets, hash_segments))

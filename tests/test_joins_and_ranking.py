"""Test that lookup joins and rankings return the same rows whether or not the input fits in one task."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from skygauge.operators import ranking
from skygauge.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    LookupTable,
    fits_broadcast,
    materialize_with_size,
    salt_count,
    anti_join,
)
from tests.helpers import LARGE_DATA_SETTINGS, collect_sorted_rows, settings
from tests.work import work_done


@pytest.mark.usefixtures("either_scale")
def test_lookup_join_has_standard_join_semantics(spark):
    rows = [("A", 1), ("A", 1), ("A", 5), ("B", 2), (None, 3)]
    df = spark.createDataFrame(rows, "k string, n int")
    lookup = LookupTable(
        spark.createDataFrame([("A", 2), ("C", 9)], "k string, most int")
    )
    assert collect_sorted_rows(lookup.join(df, ["k"], spread_by="n")) == [
        ("A", 1, 2),
        ("A", 1, 2),
        ("A", 5, 2),
    ]
    joined_df = lookup.join(
        df, ["k"], spread_by="n", how="left", where=F.expr("n <= most")
    )
    assert collect_sorted_rows(joined_df, "n", "most") == [
        (1, 2),
        (1, 2),
        (2, None),
        (3, None),
        (5, None),
    ]


@pytest.mark.parametrize("n_keys", [0, 1, 700])
def test_size_is_measured_during_materialization(spark, n_keys):
    keys_df = (
        spark.range(1000)
        .groupBy("id")
        .count()
        .filter(F.col("id") * F.col("count") < n_keys)
    )
    materialized_df, size_bytes = materialize_with_size(
        keys_df.selectExpr("id", "array('é', 'ab') AS names")
    )
    assert (materialized_df.count(), size_bytes) == (n_keys, 44 * n_keys)


def test_large_lookup_join_distributes_hot_key_across_partitions(spark):
    with settings(spark, LARGE_DATA_SETTINGS):
        skewed_df = spark.range(8000).selectExpr("id div 1000000 AS k", "id")
        joined_df = LookupTable(spark.range(3).toDF("k")).join(
            skewed_df, ["k"], spread_by="id"
        )
        rows_per_partition = Counter(
            row[0] for row in joined_df.select(F.spark_partition_id()).collect()
        )
    assert rows_per_partition.total() == 8000
    assert max(rows_per_partition.values()) < 8000 / 3


def test_salt_count_scales_with_partitions_up_to_replication_limit():
    megabyte = 1024 * 1024
    assert [salt_count(n, 40 * megabyte) for n in (8, 200, 20_000)] == [16, 200, 20_000]
    assert salt_count(20_000, 6400 * megabyte) == 200


def test_broadcast_check_counts_bytes_inside_arrays(spark):
    small_df, large_df = (
        spark.createDataFrame([(["x" * n] * 10,)], "a array<string>") for n in (1, 500)
    )
    with settings(spark, {BROADCAST_LIMIT_SETTING: "1000"}):
        assert fits_broadcast(small_df)
        assert not fits_broadcast(large_df)


def test_anti_join_removes_all_matches_and_keeps_unmatched_duplicates(spark):
    df = spark.createDataFrame([("h",), ("h",), ("r",), ("r",)], "line string")
    excluded_df = spark.createDataFrame([("h",)], "line string")
    assert collect_sorted_rows(anti_join(df, excluded_df, ["line"])) == [("r",), ("r",)]


@pytest.fixture(scope="module")
def scores():
    rng = random.Random(1)
    return [(rng.choice("AAAAABC"), rng.randrange(20), n) for n in range(600)]


def reference_rank(scores):
    group_counts = Counter()
    for group, score, n in sorted(scores, key=lambda row: (-row[1], row[2])):
        group_counts[group] += 1
        yield group, score, n, group_counts[group]


@pytest.mark.usefixtures("either_scale")
def test_row_numbers_and_top_k_match_reference_ranking(spark, scores):
    df = spark.createDataFrame(scores, "group string, score int, n int")
    order_by = [F.desc("score"), "n"]
    expected = sorted(reference_rank(scores))
    assert (
        collect_sorted_rows(ranking.number_rows(df, ["group"], order_by, "rank"))
        == expected
    )
    assert collect_sorted_rows(ranking.top_k(df, ["group"], order_by, 3, "rank")) == [
        row for row in expected if row[3] <= 3
    ]


@pytest.mark.usefixtures("either_scale")
def test_exact_percentiles_use_nearest_rank(spark):
    bins = [("many", float(v), 1) for v in range(1, 22)] + [("one", 7.0, 1)]
    bins += [("heavy", 1.0, 5), ("heavy", 2.0, 90), ("heavy", 3.0, 5)]
    histogram_df = spark.createDataFrame(bins, "group string, value double, n bigint")
    result_df = ranking.exact_percentiles(
        histogram_df, ["group"], "value", "n", [5, 50, 95]
    )
    assert collect_sorted_rows(result_df) == [
        ("heavy", 100, 1, 2, 2),
        ("many", 21, 2, 11, 20),
        ("one", 1, 7, 7, 7),
    ]


def test_large_lookup_join_replicates_lookup_rows_only_for_hot_keys(spark):
    skewed_df = spark.range(4000).selectExpr("greatest(id - 2000, 0) AS k", "id")
    with settings(spark, LARGE_DATA_SETTINGS), work_done(spark) as spark_metrics:
        joined_df = LookupTable(spark.range(2000).toDF("k")).join(
            skewed_df, ["k"], spread_by="id"
        )
        assert collect_sorted_rows(joined_df) == collect_sorted_rows(skewed_df)
    assert spark_metrics["shuffled"] < 2 * (4000 + 2000)

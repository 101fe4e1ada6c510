"""Test spatial joins and graph operators against brute-force reference implementations."""

import itertools
import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from skygauge.operators import nearest
from skygauge.operators.components import connected_components
from skygauge.operators.gazetteer import Gazetteer
from skygauge.operators.linkage import single_linkage_clusters
from skygauge.operators.nearest import distance_join, nearest_join
from skygauge.operators.polygons import TimeZoneIndex
from tests.helpers import (
    LARGE_DATA_SETTINGS,
    box,
    haversine_km,
    collect_sorted_rows,
    settings,
    table,
)

EDGE_CASE_COORDS = [
    (90.0, 0.0),
    (90.0, 120.0),
    (-90.0, 5.0),
    (0.0, 0.0),
    (10.0, 180.0),
    (10.0, -180.0),
]
EDGE_CASE_COORDS += [(-16.8, 179.9), (-16.8, -179.9), (89.9, 10.0), (89.9, -170.0)]


def generate_skewed_coords(seed, count):
    """Return edge-case coordinates plus a random mix of global, regional, local and identical ones."""
    rng = random.Random(seed)

    def jitter(lat, lon, spread):
        return lat + rng.uniform(-spread, spread), lon + 2 * rng.uniform(
            -spread, spread
        )

    areas = [(0, 0, 90), (45, 10, 4), (45, 10, 0.05), (45.2, 10.3, 0)]
    return EDGE_CASE_COORDS + [jitter(*rng.choice(areas)) for _ in range(count)]


def make_points(spark, coords, id_col):
    return spark.createDataFrame(
        [(n, *coord) for n, coord in enumerate(coords)],
        f"{id_col} bigint, lat double, lon double",
    )


def rank_by_distance(point, targets):
    return sorted(
        (round(haversine_km(point, target), 7), n) for n, target in enumerate(targets)
    )


def reference_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


@pytest.mark.usefixtures("either_scale")
@pytest.mark.parametrize(("k", "max_km"), [(4, math.inf), (1, 25.0)])
def test_nearest_join(spark, k, max_km):
    points = generate_skewed_coords(1, 150)
    targets = generate_skewed_coords(2, 500)
    result_df = nearest_join(
        make_points(spark, points, "p"),
        "p",
        make_points(spark, targets, "t"),
        "t",
        k=k,
        max_km=max_km,
    )
    expected = [
        (p, rank, t, pytest.approx(km, abs=1e-6))
        for p, point in enumerate(points)
        for rank, (km, t) in enumerate(rank_by_distance(point, targets)[:k], start=1)
        if km <= max_km
    ]
    assert (
        collect_sorted_rows(result_df, "p", "position", "t", "distance_km") == expected
    )


def test_nearest_join_returns_all_targets_when_fewer_than_k(spark):
    points = [(0.0, 0.0)]
    targets = [(0.0, 180.0), (5.0, 5.0)]
    result_df = nearest_join(
        make_points(spark, points, "p"), "p", make_points(spark, targets, "t"), "t", k=5
    )
    assert collect_sorted_rows(result_df, "position", "t") == [(1, 1), (2, 0)]


def test_nearest_join_distributes_skewed_points_across_partitions(spark, monkeypatch):
    points = generate_skewed_coords(7, 3000) + [(1.0, 2.0)] * 1500
    targets = [(1.0, 2.1), (1.0, 1.9)] * 15
    find_candidates = nearest._candidates
    captured_dfs = []

    def capture_candidates(*args):
        captured_dfs.append(find_candidates(*args))
        return captured_dfs[0]

    monkeypatch.setattr(nearest, "_candidates", capture_candidates)
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        result_df = nearest_join(
            make_points(spark, points, "p"),
            "p",
            make_points(spark, targets, "t"),
            "t",
            k=20,
        )
        hot_key_df = (
            captured_dfs[0]
            .withColumn("task", F.spark_partition_id())
            .filter("lat = 1 AND lon = 2")
        )
        rows_per_partition = Counter(
            row.task for row in hot_key_df.select("task").collect()
        )
        assert max(rows_per_partition.values()) < rows_per_partition.total() / 2
        assert collect_sorted_rows(result_df.filter("position = 20"), "p", "t") == [
            (p, rank_by_distance(point, targets)[19][1])
            for p, point in enumerate(points)
        ]


@pytest.mark.usefixtures("either_scale")
def test_distance_join(spark):
    points = generate_skewed_coords(8, 80)
    targets = generate_skewed_coords(9, 120)
    result_df = distance_join(
        make_points(spark, points, "p"), make_points(spark, targets, "t"), 100.0
    )
    assert collect_sorted_rows(result_df, "p", "t") == [
        (p, t)
        for (p, point), (t, target) in itertools.product(
            enumerate(points), enumerate(targets)
        )
        if haversine_km(point, target) <= 100
    ]


def make_gazetteer(spark, coords):
    return Gazetteer(
        table(
            spark,
            "places",
            [(n, *coord, f"land {n}") for n, coord in enumerate(coords)],
        )
    )


@pytest.mark.usefixtures("either_scale")
def test_gazetteer_finds_nearest_place_and_breaks_ties_by_lowest_id(spark):
    points = [*generate_skewed_coords(3, 200), (-40.0, -100.0)]
    places = [*generate_skewed_coords(4, 400), (-40.0, -99.0), (-40.0, -101.0)]
    result_df = make_gazetteer(spark, places).locate(
        make_points(spark, points, "p"), "p"
    )
    nearest_places = [rank_by_distance(point, places)[0] for point in points]
    assert collect_sorted_rows(
        result_df, "p", "place_id", "country", "distance_km"
    ) == [
        (p, n, f"land {n}", pytest.approx(km, abs=1e-6))
        for p, (km, n) in enumerate(nearest_places)
    ]


@pytest.mark.parametrize("extra_km", [2.0, 100.0])
def test_approximate_search_stays_within_tolerance_at_any_scale(spark, extra_km):
    points = generate_skewed_coords(5, 300)
    places = generate_skewed_coords(6, 900)

    def search(points_df):
        result_df = make_gazetteer(spark, places).locate_nearly(
            points_df, "p", extra_km
        )
        return collect_sorted_rows(result_df, "p", "place_id", "distance_km")

    actual = search(make_points(spark, points, "p"))
    assert len(actual) == len(points)
    for p, place_id, km in actual:
        assert km == pytest.approx(haversine_km(points[p], places[place_id]), abs=1e-6)
        assert km <= rank_by_distance(points[p], places)[0][0] + extra_km
    with settings(spark, LARGE_DATA_SETTINGS):
        assert search(make_points(spark, points, "p").repartition(3)) == actual


@pytest.mark.parametrize(
    ("places", "country"), [([], None), ([(0.0, 180.0)], "land 0")]
)
def test_gazetteer_handles_zero_or_one_place(spark, places, country):
    result_df = make_gazetteer(spark, places).locate(
        make_points(spark, [(0.0, 0.0)], "p"), "p"
    )
    assert collect_sorted_rows(result_df, "country") == [(country,)]


@pytest.mark.usefixtures("either_scale")
def test_point_in_polygon_handles_boundaries_holes_and_overlaps(spark):
    zones = [
        (7, "West", [box(0, 0, 40, 40), box(10, 10, 20, 20)]),
        (8, "East", [box(40, 0, 180, 40)]),
        (3, "Enclave", [box(30, 30, 35, 35)]),
        (9, "Beyond", [box(-180, 0, -170, 90)]),
    ]
    cases = {
        (5.0, 5.0): ("West", 1),
        (15.0, 5.0): ("West", 1),
        (15.0, 15.0): (None, 0),
        (32.0, 32.0): ("Enclave", 2),
        (5.0, 40.0): ("East", 1),
        (0.0, 5.0): ("West", 1),
        (40.0, 5.0): (None, 0),
        (5.0, 180.0): (None, 0),
        (5.0, -180.0): ("Beyond", 1),
        (90.0, -175.0): (None, 0),
        (math.nan, 5.0): (None, 0),
        (5.0, -math.inf): (None, 0),
        (None, 5.0): (None, 0),
    }
    result_df = TimeZoneIndex(table(spark, "zones", zones)).locate(
        make_points(spark, cases, "p"), "p"
    )
    assert [
        row[1:] for row in collect_sorted_rows(result_df, "p", "tz", "matches")
    ] == list(cases.values())


@pytest.mark.parametrize("tiles", [(1.0, 30.0), (0.25, 2.0)])
def test_point_in_concave_polygon_matches_winding_number(spark, tiles):
    rng = random.Random(7)
    polar_vertices = [(rng.uniform(5, 60), n * math.pi / 45) for n in range(90)]
    ring = [
        (radius * math.cos(angle), radius * math.sin(angle))
        for radius, angle in polar_vertices
    ]
    ring.append(ring[0])
    points = [(rng.uniform(-65, 65), rng.uniform(-65, 65)) for _ in range(500)]

    def winding_number(lat, lon):
        angles = [math.atan2(y - lat, x - lon) for x, y in ring]
        angle_deltas = [
            math.remainder(b - a, math.tau) for a, b in itertools.pairwise(angles)
        ]
        return round(sum(angle_deltas) / math.tau)

    zone_index = TimeZoneIndex(table(spark, "zones", [(1, "Star", [ring])]), *tiles)
    result_df = zone_index.locate(make_points(spark, points, "p"), "p")
    assert collect_sorted_rows(result_df, "p", "matches") == [
        (p, winding_number(*point)) for p, point in enumerate(points)
    ]


@pytest.mark.usefixtures("either_scale")
def test_connected_components_on_permuted_path_star_and_disjoint_pairs(spark):
    ids = list(range(400))
    random.Random(8).shuffle(ids)
    edges = list(itertools.pairwise(ids[:120])) + [
        (ids[120], leaf) for leaf in ids[121:300]
    ]
    edges += list(zip(ids[300:350], ids[350:])) + [(ids[0], ids[0]), (ids[1], ids[0])]
    result_df = connected_components(
        spark.createDataFrame(edges, "src bigint, dst bigint")
    )
    assert collect_sorted_rows(result_df) == sorted(
        reference_connected_components(ids, edges).items()
    )


def test_connected_components_with_string_ids_and_small_chunks(spark):
    node_ids = [f"{letter}{n:02d}" for letter in "Zaé" for n in range(20)]
    edges_df = spark.createDataFrame(
        list(itertools.pairwise(node_ids)), "src string, dst string"
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}):
        actual = collect_sorted_rows(connected_components(edges_df, edges_per_chunk=10))
    assert actual == [(node_id, "Z00") for node_id in node_ids]


def test_single_linkage_merges_transitively_and_separates_unlinked_dense_cells(spark):
    rng = random.Random(9)

    def sample_segment(lat, lon):
        offsets = [rng.uniform(0, 0.1) for _ in range(90)]
        return [(lat + offset, lon - offset) for offset in offsets]

    # Parallel segments with bounding boxes within 50 km: one pair just in range, one just outside.
    points = (
        sample_segment(0, 30)
        + sample_segment(0.315, 30.315)
        + sample_segment(0, 60)
        + sample_segment(0.32, 60.32)
    )
    points += generate_skewed_coords(10, 150) + [(-30.0, 0.5 * n) for n in range(40)]
    edges = [
        (a, b)
        for a, b in itertools.combinations(range(len(points)), 2)
        if haversine_km(points[a], points[b]) <= 50
    ]
    labels = reference_connected_components(range(len(points)), edges)
    assert labels[0] == labels[90] and labels[180] != labels[270]
    cluster_sizes = Counter(labels.values())
    with settings(spark, LARGE_DATA_SETTINGS):
        actual = collect_sorted_rows(
            single_linkage_clusters(make_points(spark, points, "p"), "p", 50.0)
        )
    assert actual == [
        (p, cluster, cluster_sizes[cluster]) for p, cluster in labels.items()
    ]

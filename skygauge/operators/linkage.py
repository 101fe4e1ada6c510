"""Single-linkage clustering of points on the sphere."""

import itertools
import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skygauge.functions.columns import explode_values
from skygauge.functions.sphere import AXES, chord_distance, km_to_chord, unit_vector
from skygauge.operators.components import connected_components
from skygauge.operators.grid import (
    Grid,
    union_cell_pairs,
    max_chord_distance,
    min_chord_distance,
)
from skygauge.session import materialize

_COMPARISONS_PER_PAIR = 1024


def single_linkage_clusters(
    points: DataFrame, point_id: str, link_km: float
) -> DataFrame:
    """Return each ``point_id`` with its ``cluster`` and ``cluster_size``.

    Points at most ``link_km`` apart are linked. Each cluster is a connected component, labelled
    with its minimum id. Grid cells are small enough that all points in a cell are linked, so the
    graph uses cells as nodes, and a single linked pair of points is enough to connect two cells.
    """
    if link_km <= 0:
        raise ValueError("link_km must be positive")
    link_chord = km_to_chord(link_km)
    grid = Grid(side=0.999 * link_chord / math.sqrt(len(AXES)))
    indexed_points = points.select(point_id, unit_vector().alias("at")).withColumn(
        "home", grid.cell(0)
    )
    cells = materialize(
        indexed_points.groupBy("home").agg(
            F.min(point_id).alias("node"), F.count("*").alias("points")
        )
    )
    positions = materialize(indexed_points.select("at").distinct())
    edges = (
        _find_linked_cells(grid, positions, link_chord)
        .join(
            cells.select(F.col("home").alias("a_home"), F.col("node").alias("src")),
            "a_home",
        )
        .join(
            cells.select(F.col("home").alias("b_home"), F.col("node").alias("dst")),
            "b_home",
        )
    )
    clusters = cells.join(connected_components(edges), "node", "left").select(
        "home", "points", F.coalesce("component", "node").alias("cluster")
    )
    cluster_sizes = clusters.groupBy("cluster").agg(
        F.sum("points").alias("cluster_size")
    )
    return indexed_points.join(clusters.join(cluster_sizes, "cluster"), "home").select(
        point_id, "cluster", "cluster_size"
    )


def _find_linked_cells(
    grid: Grid, positions: DataFrame, link_chord: float
) -> DataFrame:
    """Return the level-0 cell pairs (``a_home``, ``b_home``) connected by at least one link."""
    pair_keys = ["a_home", "b_home"]
    is_fully_linked = max_chord_distance() <= link_chord
    is_dense = F.expr(f"a.points > {_COMPARISONS_PER_PAIR} / b.points")
    pairs = _find_neighbouring_cells(grid, positions)
    linked_pairs, candidate_pairs = [], []
    for level in itertools.count():
        pairs = materialize(pairs.filter(min_chord_distance() <= link_chord))
        linked_pairs.append(pairs.filter(is_fully_linked).select(pair_keys))
        unresolved_pairs = pairs.join(
            linked_pairs[-1].distinct(), pair_keys, "left_anti"
        )
        sparse_pairs, dense_pairs = grid.sort_out(unresolved_pairs, level, is_dense)
        candidate_pairs.append(sparse_pairs)
        if not dense_pairs.size:
            break
        pairs = grid.split(dense_pairs, positions, positions)

    b_positions = grid.members(positions, candidate_pairs, "b").selectExpr(
        "b_cell AS cell", "at AS other"
    )
    is_linked = (F.col("b_cell") == F.col("cell")) & (
        chord_distance("at", "other") <= link_chord
    )
    confirmed_pairs = (
        union_cell_pairs(candidate_pairs)
        .join(grid.members(positions, candidate_pairs, "a"), "a_cell")
        .join(b_positions, is_linked, "left_semi")
    )
    return reduce(
        DataFrame.unionByName, linked_pairs, confirmed_pairs.select(pair_keys)
    ).distinct()


def _find_neighbouring_cells(grid: Grid, positions: DataFrame) -> DataFrame:
    """Return each unordered pair of non-empty level-0 cells close enough to be linked."""
    boxes = grid.boxes(positions, 0).select("box")
    cell_offsets = boxes.toDF("a")
    for axis in AXES:
        cell_offsets = cell_offsets.withColumn(
            f"step_{axis}", explode_values(range(-2, 3))
        )
    neighbour_coords = [
        (F.col(f"a.cell.{axis}") + F.col(f"step_{axis}")).alias(axis) for axis in AXES
    ]
    return (
        cell_offsets.select(
            "a",
            F.col("a.cell").alias("a_home"),
            F.struct("a.cell.level", *neighbour_coords).alias("b_home"),
        )
        .filter(F.col("a_home") < F.col("b_home"))
        .join(
            boxes.select(F.col("box").alias("b"), F.col("box.cell").alias("b_home")),
            "b_home",
        )
    )

"""Exact nearest-neighbour and distance joins on the sphere, for two tables of any size."""

import itertools
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skygauge.functions.columns import explode_values
from skygauge.functions.sphere import (
    AXES,
    CHORD_TIE_TOLERANCE,
    chord_distance,
    chord_to_km,
    km_to_chord,
    unit_vector,
)
from skygauge.operators.grid import (
    CellPairs,
    Grid,
    union_cell_pairs,
    max_chord_distance,
    min_chord_distance,
)
from skygauge.operators.joins import LookupTable, shuffle_partitions
from skygauge.operators.ranking import top_k
from skygauge.session import materialize

# Level 0 is a single cube enclosing the globe, so level 1 has at most 64 cells.
_GRID = Grid(side=2.001)
# A point cell is split while both its total comparisons and its candidates per point are too high.
_COMPARISONS_PER_CELL = 4096
_EXTRA_CANDIDATES = 32


def nearest_join(
    points: DataFrame,
    point_id: str,
    targets: DataFrame,
    target_id: str,
    *,
    k: int = 1,
    max_km: float = math.inf,
) -> DataFrame:
    """Join each point to its ``k`` nearest targets within ``max_km``.

    Ties are broken by lowest ``target_id``. Both tables must have valid ``lat`` and ``lon`` and a
    unique id. The result has the columns of ``points``, the non-coordinate columns of ``targets``,
    ``distance_km`` and the 1-based rank ``position``.
    """
    query_points = materialize(points.withColumn("at", unit_vector()))
    # Among targets with identical coordinates, only the first k can appear in any result.
    eligible_targets = top_k(targets, ["lat", "lon"], [target_id], k, "position")
    eligible_targets = materialize(
        eligible_targets.withColumn("at", unit_vector()).drop("lat", "lon", "position")
    )

    levels = _find_candidate_cell_pairs(
        query_points, eligible_targets, k, km_to_chord(max_km)
    )
    candidates = (
        _candidates(query_points, point_id, eligible_targets, levels)
        .withColumn("chord", chord_distance("at", "target_at"))
        .filter(F.col("chord") <= F.col("reach") + CHORD_TIE_TOLERANCE)
        .withColumn("distance_km", chord_to_km("chord"))
        .filter(F.col("distance_km") <= max_km)
    )
    order_by = [F.rint(F.col("chord") / CHORD_TIE_TOLERANCE), target_id]
    return top_k(candidates, [point_id], order_by, k, "position").select(
        *points.columns, *targets.drop("lat", "lon").columns, "distance_km", "position"
    )


def distance_join(points: DataFrame, targets: DataFrame, max_km: float) -> DataFrame:
    """Join each point to every target within ``max_km`` and add their ``distance_km``.

    Both tables must have valid ``lat`` and ``lon``, which are dropped from the result, and no other
    columns in common. Positions are bucketed into cubic cells as wide as the search radius, so
    each point is compared only with targets in its own or an adjacent cell.
    """
    cell_width = km_to_chord(max_km) + CHORD_TIE_TOLERANCE

    def cell_key(vector_col: str, offsets: tuple[int, ...]) -> Column:
        return F.array(
            *(
                F.floor(F.col(vector_col)[axis] / cell_width) + n
                for axis, n in zip(AXES, offsets)
            )
        )

    neighbour_cells = explode_values(
        cell_key("at", offsets) for offsets in itertools.product((-1, 0, 1), repeat=3)
    )
    query_points = points.withColumns(
        {"at": unit_vector(), "row": F.xxhash64(*points.columns)}
    )
    target_points = targets.withColumn("target_at", unit_vector()).drop("lat", "lon")
    return (
        LookupTable(target_points.withColumn("cube", cell_key("target_at", (0, 0, 0))))
        .join(
            query_points.drop("lat", "lon").withColumn("cube", neighbour_cells),
            ["cube"],
            spread_by="row",
        )
        .withColumn("chord", chord_distance("at", "target_at"))
        .withColumn("distance_km", chord_to_km("chord"))
        .filter(F.col("distance_km") <= max_km)
        .drop("at", "target_at", "cube", "row", "chord")
    )


def _candidates(
    points: DataFrame, point_id: str, targets: DataFrame, levels: list[CellPairs]
) -> DataFrame:
    """Join each point to the candidate targets for its cell.

    Splitting cells cannot separate points with identical coordinates, so hot cells are salted.
    """
    max_salts = 4 * shuffle_partitions(points.sparkSession)
    required_salts = F.ceil(
        F.col("a.points") * F.col("candidates") / _COMPARISONS_PER_CELL
    )
    num_salts = F.least(required_salts, "a.points", F.lit(max_salts))
    pairs = union_cell_pairs(
        level._replace(rows=level.rows.withColumn("salts", num_salts))
        for level in levels
    )
    salted_targets = (
        pairs.join(_GRID.members(targets, levels, "b"), "b_cell")
        .withColumnRenamed("at", "target_at")
        .withColumn("salt", F.explode(F.sequence(F.lit(0), F.col("salts") - 1)))
    )
    hot_cells = LookupTable(
        pairs.filter("salts > 1").select("a_cell", "salts").distinct()
    )
    return (
        hot_cells.join(
            _GRID.members(points, levels, "a"),
            ["a_cell"],
            spread_by=point_id,
            how="left",
        )
        .withColumn("salt", F.pmod(F.xxhash64(point_id), F.coalesce("salts", F.lit(1))))
        .join(salted_targets.hint("merge"), ["a_cell", "salt"])
    )


def _find_candidate_cell_pairs(
    points: DataFrame, targets: DataFrame, k: int, search_radius: float
) -> list[CellPairs]:
    """Partition points into cells ``a``, paired with the cells ``b`` holding their nearest targets."""
    pairs = (
        _GRID.boxes(points, 1)
        .withColumnRenamed("box", "a")
        .join(_GRID.boxes(targets, 1).withColumnRenamed("box", "b"), "parent")
        .select("a", "b", F.lit(search_radius).alias("reach"))
    )
    is_dense = F.expr(
        f"candidates > {4 * k + _EXTRA_CANDIDATES}"
        f" AND candidates > {_COMPARISONS_PER_CELL} / a.points"
    )
    candidate_pairs = []
    for level in itertools.count(1):
        sparse_pairs, dense_pairs = _GRID.sort_out(
            materialize(_prune_cell_pairs(pairs, k)), level, is_dense
        )
        candidate_pairs.append(sparse_pairs)
        if not dense_pairs.size:
            break
        pairs = _GRID.split(dense_pairs, points, targets)
    return candidate_pairs


def _prune_cell_pairs(pairs: DataFrame, k: int) -> DataFrame:
    """Tighten each point cell's search radius and drop the target cells outside it.

    ``reach`` shrinks to the smallest radius guaranteed to contain ``k`` targets, and
    ``candidates`` counts the targets that remain for the cell.
    """
    is_within_radius = min_chord_distance() <= F.col("reach") + CHORD_TIE_TOLERANCE
    cell_window = Window.partitionBy("point_cell")
    cumulative_targets = F.sum("b.points").over(cell_window.orderBy("farthest"))
    kth_distance_bound = F.min(F.when(F.col("covered") >= k, F.col("farthest"))).over(
        cell_window
    )
    return (
        pairs.filter(is_within_radius)
        .withColumns({"point_cell": F.col("a.cell"), "farthest": max_chord_distance()})
        .withColumn("covered", cumulative_targets)
        .withColumn("reach", F.least("reach", kth_distance_bound))
        .filter(is_within_radius)
        .select(
            "a", "b", "reach", F.sum("b.points").over(cell_window).alias("candidates")
        )
    )

"""A hierarchical grid of cubic cells over the globe, for density-adaptive spatial joins.

A search maintains a table of candidate cell pairs ``a`` and ``b``. It prunes pairs using the
bounding boxes of their points, and subdivides only the dense pairs into the next level. Points
are compared only within the remaining sparse pairs. Each point has a unit vector in ``at``.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skygauge.functions.sphere import AXES, CHORD_TIE_TOLERANCE, vector_norm
from skygauge.operators.joins import broadcast_limit

_SUBDIVISIONS_PER_AXIS = 4
_CELL_BYTES = 64


class CellPairs(NamedTuple):
    """Pairs of bounding boxes ``a`` and ``b`` at one grid ``level``; ``size`` is the row count."""

    rows: DataFrame
    level: int
    size: int


@dataclass(frozen=True)
class Grid:
    """A cubic grid with edge length ``side`` at level 0, divided by four at each finer level."""

    side: float

    def cell(self, level: int) -> Column:
        """Return the cell containing each point at the given level."""
        scale = f"{self.side!r}D * {_SUBDIVISIONS_PER_AXIS**level!r}D"
        indexes = ", ".join(
            f"floor((at.{axis} + 1) / {scale}) AS {axis}" for axis in AXES
        )
        return F.expr(f"struct({level} AS level, {indexes})")

    def boxes(self, points: DataFrame, level: int) -> DataFrame:
        """Return each occupied cell's ``parent`` and bounding ``box``, with count and extent."""
        extent = ", ".join(
            f"{agg}(at.{axis}) AS {agg}_{axis}"
            for agg in ("min", "max")
            for axis in AXES
        )
        cells = points.groupBy(
            self.cell(level - 1).alias("parent"), self.cell(level).alias("cell")
        )
        cell_stats = cells.agg(
            F.expr(f"struct(count(*) AS points, {extent}) AS extent")
        )
        return cell_stats.selectExpr("parent", "struct(cell, extent.*) AS box")

    def sort_out(
        self, pairs: DataFrame, level: int, is_dense: Column
    ) -> list[CellPairs]:
        """Split pairs into sparse and dense. Cells no wider than the tie tolerance are sparse."""
        is_dense &= F.lit(
            self.side / _SUBDIVISIONS_PER_AXIS**level > CHORD_TIE_TOLERANCE
        )
        predicates = [~is_dense, is_dense]
        sizes = pairs.agg(*map(F.count_if, predicates)).first()
        return [
            CellPairs(pairs.filter(predicate), level, size)
            for predicate, size in zip(predicates, sizes)
        ]

    def split(
        self, pairs: CellPairs, a_points: DataFrame, b_points: DataFrame
    ) -> DataFrame:
        """Subdivide each pair into the pairs of its occupied child cells at the next level."""
        children = pairs.rows
        for side, points in (("a", a_points), ("b", b_points)):
            boxes = self.boxes(self.members(points, [pairs], side), pairs.level + 1)
            parents = children.selectExpr(
                f"* EXCEPT ({side})", f"{side}.cell AS parent"
            )
            children = parents.join(boxes.toDF("parent", side), "parent").drop("parent")
        return children

    def members(
        self, points: DataFrame, levels: Iterable[CellPairs], side: str
    ) -> DataFrame:
        """Return the points once per level, with ``<side>_cell`` as the join key to the pairs.

        On levels with few pairs, a broadcast semi join drops unmatched points before any shuffle.
        """
        join_key = f"{side}_cell"

        def assign_cells(pairs: CellPairs) -> DataFrame:
            keyed_points = points.withColumn(join_key, self.cell(pairs.level))
            if not pairs.size:
                return keyed_points.limit(0)
            if pairs.size * _CELL_BYTES >= broadcast_limit(points.sparkSession):
                return keyed_points
            candidate_cells = pairs.rows.selectExpr(f"{side}.cell AS {join_key}")
            return keyed_points.join(
                F.broadcast(candidate_cells), join_key, "left_semi"
            )

        return reduce(DataFrame.unionByName, map(assign_cells, levels))


def union_cell_pairs(levels: Iterable[CellPairs]) -> DataFrame:
    """Union the pairs of several levels, replacing their boxes with ``a_cell`` and ``b_cell``."""
    all_pairs = reduce(DataFrame.unionByName, [pairs.rows for pairs in levels])
    return all_pairs.selectExpr(
        "* EXCEPT (a, b)", "a.cell AS a_cell", "b.cell AS b_cell"
    )


def min_chord_distance() -> Column:
    """Return a lower bound on the chord distance between points in boxes ``a`` and ``b``."""
    return vector_norm(
        "greatest(a.min_{axis} - b.max_{axis}, b.min_{axis} - a.max_{axis}, 0)"
    )


def max_chord_distance() -> Column:
    """Return an upper bound on the chord distance between points in boxes ``a`` and ``b``."""
    return vector_norm(
        "greatest(a.max_{axis} - b.min_{axis}, b.max_{axis} - a.min_{axis})"
    )

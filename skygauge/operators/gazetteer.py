"""Reverse geocoding: match each point to the nearest place in a gazetteer."""

import math
from types import SimpleNamespace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skygauge.functions.sphere import (
    AXES,
    EARTH_RADIUS_KM,
    CHORD_TIE_TOLERANCE,
    chord_distance,
    chord_to_km,
    unit_vector,
)
from skygauge.operators.joins import LookupTable, fits_broadcast
from skygauge.operators.nearest import nearest_join
from skygauge.session import register_module_by_value

register_module_by_value(__name__)

# Numerical error of near-zero angles computed from dot products, in radians.
_ANGLE_TOLERANCE = 1e-7


class Gazetteer:
    """A table of ``place_id``, ``lat``, ``lon`` and ``country``, prepared for repeated lookups.

    If the places fit within the broadcast limit, they are indexed and broadcast so that lookups
    need no shuffle. Larger gazetteers fall back to :func:`nearest_join`.
    """

    def __init__(self, places: DataFrame):
        self._places = places.select("place_id", "lat", "lon", "country")
        self._blocks = None
        vectors = places.select("place_id", "country", unit_vector().alias("at"))
        vectors = vectors.select("place_id", "country", "at.*")
        if fits_broadcast(vectors):
            places_pdf = vectors.toArrow().to_pandas()
            if len(places_pdf):
                self._blocks = places.sparkSession.sparkContext.broadcast(
                    _build_block_index(places_pdf)
                )

    def locate(self, points: DataFrame, point_id: str) -> DataFrame:
        """Add the nearest place's ``place_id``, ``country`` and ``distance_km``.

        Points must have valid coordinates and a unique ``point_id``. Ties are broken by the lowest
        ``place_id``. The new columns are null only if the gazetteer is empty.
        """
        if self._blocks is None:
            query_points = points.select(point_id, "lat", "lon")
            matches = nearest_join(query_points, point_id, self._places, "place_id")
            return points.join(matches.drop("lat", "lon", "position"), point_id, "left")
        broadcast_index = self._blocks

        @F.pandas_udf("place_id bigint, country string, chord double")
        def nearest_place(vectors: pd.DataFrame) -> pd.DataFrame:
            return _find_nearest_places(broadcast_index.value, vectors.to_numpy())

        # Mark the UDF nondeterministic so a downstream filter does not evaluate it again.
        matches = points.withColumn(
            "place", nearest_place.asNondeterministic()(unit_vector())
        )
        return matches.select(
            *points.columns,
            "place.place_id",
            "place.country",
            chord_to_km("place.chord").alias("distance_km"),
        )

    def locate_nearly(
        self, points: DataFrame, point_id: str, extra_km: float
    ) -> DataFrame:
        """Approximate :meth:`locate`, with a place at most ``extra_km`` farther than the nearest.

        Points snap to grid nodes within half that distance, and each node is looked up only once.
        """
        step = math.degrees(extra_km / 2 / EARTH_RADIUS_KM)
        snapped = [
            (F.rint(F.col(axis) / step) * step).alias(axis) for axis in ("lat", "lon")
        ]
        snapped = points.withColumn("node", F.struct(*snapped))
        nodes = self.locate(
            snapped.select("node").distinct().select("node", "node.*"), "node"
        )
        place_vectors = LookupTable(
            self._places.select("place_id", unit_vector().alias("place_at"))
        )
        node_matches = place_vectors.join(
            nodes, ["place_id"], spread_by="node", how="left"
        )
        return (
            LookupTable(node_matches.select("node", "place_id", "country", "place_at"))
            .join(snapped.withColumn("at", unit_vector()), ["node"], spread_by=point_id)
            .withColumn("chord", chord_distance("at", "place_at"))
            .withColumn(
                "distance_km", F.when(F.col("chord").isNotNull(), chord_to_km("chord"))
            )
            .select(*points.columns, "place_id", "country", "distance_km")
        )


def _build_block_index(places: pd.DataFrame) -> SimpleNamespace:
    """Partition places into compact blocks with bounding circles, so searches can prune blocks."""
    places = places.sort_values("place_id", ignore_index=True)
    vectors = places[list(AXES)].to_numpy()

    def split_block(indices: np.ndarray) -> list[np.ndarray]:
        widest_axis = np.ptp(vectors[indices], axis=0).argmax()
        sorted_indices = indices[
            np.argsort(vectors[indices, widest_axis], kind="stable")
        ]
        return [np.sort(half) for half in np.array_split(sorted_indices, 2)]

    members = [np.arange(len(places))]
    while len(members[0]) > 1 + math.isqrt(len(places)):
        members = [half for indices in members for half in split_block(indices)]
    block_vectors = [vectors[indices] for indices in members]
    centres = np.array(
        [block[(block @ block.mean(axis=0)).argmax()] for block in block_vectors]
    )
    radii = np.array(
        [
            _angular_distances(block, centre).max()
            for block, centre in zip(block_vectors, centres)
        ]
    )
    return SimpleNamespace(
        labels=places[["place_id", "country"]],
        members=members,
        spots=block_vectors,
        centres=centres,
        radii=radii,
    )


def _find_nearest_places(blocks: SimpleNamespace, points: np.ndarray) -> pd.DataFrame:
    """Search the block with the nearest centre, then any block that could hold a closer place."""
    best_rows = np.zeros(len(points), dtype=int)
    best_chords = np.full(len(points), np.inf)

    def search_blocks(search_mask: np.ndarray) -> None:
        for block in np.flatnonzero(search_mask.any(axis=1)):
            query_idx = np.flatnonzero(search_mask[block])
            deltas = points[query_idx, None, :] - blocks.spots[block]
            distances = np.sqrt(np.einsum("ijk,ijk->ij", deltas, deltas))
            nearest_idx = np.rint(distances / CHORD_TIE_TOLERANCE).argmin(axis=1)
            rows = blocks.members[block][nearest_idx]
            chords = distances[np.arange(len(query_idx)), nearest_idx]
            quantized = np.rint(chords / CHORD_TIE_TOLERANCE)
            best_quantized = np.rint(best_chords[query_idx] / CHORD_TIE_TOLERANCE)
            is_better = (quantized < best_quantized) | (
                (quantized == best_quantized) & (rows < best_rows[query_idx])
            )
            best_rows[query_idx[is_better]], best_chords[query_idx[is_better]] = (
                rows[is_better],
                chords[is_better],
            )

    centre_angles = _angular_distances(blocks.centres, points.T)
    is_nearest_block = np.arange(len(centre_angles))[:, None] == centre_angles.argmin(
        axis=0
    )
    search_blocks(is_nearest_block)
    best_angles = 2 * np.arcsin(np.minimum(best_chords / 2, 1))
    lower_bounds = np.maximum(
        centre_angles - blocks.radii[:, None] - _ANGLE_TOLERANCE, 0
    )
    search_blocks(~is_nearest_block & (lower_bounds <= best_angles))
    return (
        blocks.labels.take(best_rows).reset_index(drop=True).assign(chord=best_chords)
    )


def _angular_distances(vectors: np.ndarray, other_vectors: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(vectors @ other_vectors, -1, 1))

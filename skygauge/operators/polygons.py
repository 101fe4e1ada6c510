"""Point-in-polygon join against time-zone polygons."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skygauge.functions.sphere import is_valid_position
from skygauge.operators.joins import LookupTable

# Edges are oriented from south (x0, y0) to north (x1, y1) regardless of the ring's winding order,
# so polygons that share a border compute exactly the same intersections with it.
_RAY_CROSSES_EDGE_SQL = """
    y0 <= lat AND lat < y1 AND x0 + try_divide((lat - y0) * (x1 - x0), y1 - y0) > lon
"""


class TimeZoneIndex:
    """A reusable spatial index over a table of ``polygon_id``, ``tz`` and ``rings``.

    Uses ray casting: a polygon contains a point if an odd number of its edges cross the point's
    latitude strictly east of it, so holes are excluded. An edge includes its southern endpoint but
    not its northern one. Edges are indexed by the tiles from which an eastward ray can hit them,
    and a point is tested only against the edges indexed for its tile. Use a smaller
    ``tile_height`` for more detailed borders.
    """

    def __init__(
        self, zones: DataFrame, tile_height: float = 1.0, tile_width: float = 30.0
    ):
        self._tile_height = tile_height
        self._tile_width = tile_width
        self._edges = LookupTable(self._file_edges(zones))

    def locate(self, points: DataFrame, point_id: str) -> DataFrame:
        """Add the lowest containing ``polygon_id``, its ``tz`` and the polygon count ``matches``.

        ``point_id`` must be unique. Points with invalid coordinates match no polygon.
        """
        tile_keys = {"tile_row": self._row("lat"), "tile_column": self._column("lon")}
        tiled_points = points.withColumns(
            {n: F.when(is_valid_position(), F.expr(e)) for n, e in tile_keys.items()}
        )
        containing_zone = F.expr("if(crossings % 2 = 1, struct(polygon_id, tz), NULL)")
        crosses_edge = F.expr(_RAY_CROSSES_EDGE_SQL)
        return (
            self._edges.join(
                tiled_points,
                list(tile_keys),
                spread_by=point_id,
                how="left",
                where=crosses_edge,
            )
            .groupBy(*points.columns, "polygon_id", "tz")
            .agg(F.count("polygon_id").alias("crossings"))
            .groupBy(*points.columns)
            .agg(
                F.min(containing_zone).alias("zone"),
                F.count(containing_zone).cast("int").alias("matches"),
            )
            .select(*points.columns, "zone.polygon_id", "zone.tz", "matches")
        )

    def _row(self, lat: str) -> str:
        return f"int(floor({lat} / {self._tile_height!r}D))"

    def _column(self, lon: str) -> str:
        return f"int(floor({lon} / {self._tile_width!r}D))"

    def _file_edges(self, zones: DataFrame) -> DataFrame:
        ring = F.col("ring")
        edges = F.arrays_zip(ring.alias("a"), F.slice(ring, 2, F.size(ring)).alias("b"))
        tile_rows = f"sequence({self._row('y0')}, {self._row('y1')})"
        # Rays starting west of a closed ring cross it an even number of times, so skip those tiles.
        tile_columns = (
            f"sequence({self._column('west')}, {self._column('greatest(x0, x1)')})"
        )
        return (
            zones.selectExpr("polygon_id", "tz", "explode(rings) AS ring")
            .selectExpr("*", "array_min(ring.lon) AS west")
            .select("polygon_id", "tz", "west", F.inline(edges))
            .filter("a.lat <> b.lat")
            .selectExpr(
                "* EXCEPT (a, b)",
                "if(a.lat < b.lat, a.lon, b.lon) AS x0",
                "least(a.lat, b.lat) AS y0",
                "if(a.lat < b.lat, b.lon, a.lon) AS x1",
                "greatest(a.lat, b.lat) AS y1",
            )
            .selectExpr("*", f"explode({tile_rows}) AS tile_row")
            .selectExpr("* EXCEPT (west)", f"explode({tile_columns}) AS tile_column")
        )

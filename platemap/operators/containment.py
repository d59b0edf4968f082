"""Point-in-polygon filters and joins.

An *area* is a parsed WKT geometry: ``polygons``, ``edges``, ``is_box`` and its bounding box. Areas
are joined to points with grid cells as the join key. Large areas use a coarse grid and the rest a
fine one, so a single join can handle both street-scale and continent-scale areas.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from platemap.checkpoints import materialize_for_join
from platemap.functions import shapes
from platemap.functions.businesses import COORDINATE_COLUMNS
from platemap.functions.shapes import BOUNDS
from platemap.functions.sql import array, double, aliased, string, sum_columns
from platemap.operators.skew import balanced_join
from platemap.tasks import repartition_for_parallelism

# Cell side lengths in degrees. Powers of two keep cell boundaries exact in floating point.
_FINE_SIDE = double(2**-6)
_COARSE_SIDE = double(2**-1)
_MAX_FINE_CELLS_ACROSS = 64
_CELL_COLUMNS = ("grid_x", "grid_y", "side")

AREA_COLUMNS = {
    **shapes.bounds("flatten(flatten(polygons))"),
    "edges": shapes.polygon_edges("polygons"),
    "is_box": shapes.is_rectangle("edges"),
}


@dataclass(frozen=True)
class Area:
    """SQL expressions describing an area, defaulting to the columns added by ``parse_areas``."""

    xmin: str = "xmin"
    xmax: str = "xmax"
    ymin: str = "ymin"
    ymax: str = "ymax"
    edges: str = "edges"
    is_box: str = "is_box"

    @classmethod
    def from_wkt(cls, spark: SparkSession, wkt: str) -> "Area":
        """Parse one area into SQL literals, so that its bounds are pushed down to the scan."""
        parsed = (
            spark.sql(f"SELECT * FROM VALUES ({string(wkt)}) AS viewport(wkt)")
            .selectExpr(f"get({shapes.usable_polygons('wkt')}, 0) AS polygons")
            .selectExpr(*aliased(AREA_COLUMNS))
            .first()
        )
        if parsed.edges is None:
            raise ValueError(f"not a usable POLYGON or MULTIPOLYGON: {wkt!r}")
        edge_literals = (
            {name: double(value) for name, value in edge.asDict().items()}
            for edge in parsed.edges
        )
        edges = array(f"struct({', '.join(aliased(edge))})" for edge in edge_literals)
        return cls(
            *(double(parsed[name]) for name in BOUNDS), edges, str(parsed.is_box)
        )

    def bounds(self) -> tuple[str, str, str, str]:
        """Return ``(xmin, xmax, ymin, ymax)``."""
        return self.xmin, self.xmax, self.ymin, self.ymax

    def box_holds(self) -> str:
        """Return a SQL predicate for points in the bounding box, including its boundary."""
        return self._within_bounds("<=")

    def holds(self) -> str:
        """Return a SQL predicate for points inside the polygons, excluding boundaries and holes."""
        return f"{self._within_bounds('<')} AND ({self.is_box} OR {shapes.contains_point(self.edges)})"

    def _within_bounds(self, operator: str) -> str:
        return (
            f"{self.xmin} {operator} longitude AND longitude {operator} {self.xmax}"
            f" AND {self.ymin} {operator} latitude AND latitude {operator} {self.ymax}"
        )


def parse_areas(rows: DataFrame, wkt: str, keep_unusable: bool = False) -> DataFrame:
    """Parse ``wkt`` into area columns. Invalid rows are dropped, or get nulls if ``keep_unusable``."""
    explode = "explode_outer" if keep_unusable else "explode"
    parsed = rows.selectExpr(
        "*", f"{explode}({shapes.usable_polygons(wkt)}) AS polygons"
    )
    return parsed.selectExpr("*", *aliased(AREA_COLUMNS))


def points_in_areas(
    areas: DataFrame,
    keep_columns: Sequence[str],
    points: DataFrame,
    bounds_only: bool = False,
) -> DataFrame:
    """Join each area to the points it contains, returning its ``keep_columns`` and all point columns.

    With ``bounds_only``, match against the area's bounding box, including its boundary.
    """
    pairs = _join_cover(
        _with_grid_cells(repartition_for_parallelism(points)),
        _build_cell_cover(areas, keep_columns, bounds_only),
        _CELL_COLUMNS,
    )
    return pairs.filter(_containment_predicate(bounds_only)).select(
        *keep_columns, *points.columns
    )


def sum_by_area(
    areas: DataFrame,
    key: str,
    points: DataFrame,
    measures: Sequence[str],
    bounds_only: bool = False,
) -> DataFrame:
    """Sum ``measures`` over the points in each area. Areas with no points are omitted.

    Fully contained cells use pre-aggregated totals, so cost scales with perimeter rather than area.
    """
    point_rows = _with_grid_cells(points).selectExpr(
        *_CELL_COLUMNS, "false AS whole", *COORDINATE_COLUMNS, *measures
    )
    cell_totals = (
        point_rows.groupBy(*_CELL_COLUMNS)
        .agg(*sum_columns(measures))
        .selectExpr("*", "true AS whole")
    )
    contributions = point_rows.unionByName(cell_totals, allowMissingColumns=True)
    return (
        _join_cover(
            contributions,
            _build_cell_cover(areas, [key], bounds_only),
            [*_CELL_COLUMNS, "whole"],
        )
        .filter(_containment_predicate(bounds_only))
        .groupBy(key)
        .agg(*sum_columns(measures))
    )


def _join_cover(
    points: DataFrame, cover: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Join points to a cell cover.

    A large cover is joined per grid resolution, since the few large areas rarely need a shuffle.
    """
    cover, is_small = materialize_for_join(cover)
    if is_small:
        return points.join(cover, list(join_keys))
    fine, coarse = (
        balanced_join(
            points.filter(f"side = {cell_size}"),
            cover.filter(f"side = {cell_size}"),
            join_keys,
        )
        for cell_size in (_FINE_SIDE, _COARSE_SIDE)
    )
    return fine.union(coarse)


def _containment_predicate(bounds_only: bool) -> str:
    return f"whole OR ({Area().box_holds() if bounds_only else Area().holds()})"


def _with_grid_cells(points: DataFrame) -> DataFrame:
    exploded = points.selectExpr(
        "*", f"explode(array({_FINE_SIDE}, {_COARSE_SIDE})) AS side"
    )
    return exploded.selectExpr(
        "*", "floor(longitude / side) AS grid_x", "floor(latitude / side) AS grid_y"
    )


def _build_cell_cover(
    areas: DataFrame, keep_columns: Sequence[str], bounds_only: bool
) -> DataFrame:
    """Return one row per area and covering grid cell, with ``whole`` marking fully contained cells."""
    fits_fine_grid = (
        f"greatest(xmax - xmin, ymax - ymin) <= {_MAX_FINE_CELLS_ACROSS} * {_FINE_SIDE}"
    )
    cells = areas.selectExpr(
        "*", f"IF({fits_fine_grid}, {_FINE_SIDE}, {_COARSE_SIDE}) AS side"
    )
    for axis in "xy":
        cell_range = f"sequence(floor({axis}min / side), floor({axis}max / side))"
        cells = cells.selectExpr("*", f"explode({cell_range}) AS grid_{axis}")

    west = "grid_x * side"
    east = "(grid_x + 1) * side"
    south = "grid_y * side"
    north = "(grid_y + 1) * side"
    columns = list(dict.fromkeys([*keep_columns, *_CELL_COLUMNS, *BOUNDS]))
    if bounds_only:
        is_contained = (
            f"xmin <= {west} AND {east} <= xmax AND ymin <= {south} AND {north} <= ymax"
        )
        return cells.selectExpr(*columns, f"{is_contained} AS whole")

    # Ray casting only needs edges that overlap the cell's y range and are not entirely west of it.
    edge_filter = (
        f"e.y1 <= {north} AND e.y2 >= {south} AND greatest(e.x1, e.x2) >= {west}"
    )
    return (
        cells.selectExpr(
            *columns, "is_box", f"filter(edges, e -> {edge_filter}) AS edges"
        )
        .selectExpr("*", f"forall(edges, e -> least(e.x1, e.x2) > {east}) AS whole")
        .filter(f"NOT whole OR is_box OR {shapes.contains_point('edges', west, south)}")
    )

"""Score hexagons as candidate sites for a new store."""

import math
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from platemap.functions import features, shapes
from platemap.functions.businesses import (
    DEFAULT_CHAIN,
    HAS_VALID_POINT,
    LOW_RATED,
    COORDINATE_COLUMNS,
    in_chain,
)
from platemap.functions.features import (
    COUNTS,
    FEATURES,
    MEAN_BAR_RATING,
    FEATURE_MEASURES,
)
from platemap.functions.geodesy import (
    ground_distance,
    mercator_x,
    mercator_y,
    is_projectable,
)
from platemap.functions.hexagons import (
    CELL_COLUMNS,
    FittedGrid,
    HexGrid,
    NumberedGrid,
    cells_along,
    nominal_area_km2,
)
from platemap.functions.scorecard import GRADE, ABOVE_SCORE_THRESHOLD, Scorecard
from platemap.functions.sql import array, double, exprs, aliased, sum_columns
from platemap.operators.containment import Area, points_in_areas
from platemap.operators.neighbours import aggregate_by_position
from platemap.operators.ranking import ntile_from_rank, with_rank
from platemap.plans.viewports import ViewportRequests

SITE_RADIUS_M = 200

# Hexagons with fewer businesses have too little data to score.
BUSY_CELL_CONDITION = "total_cnt > 5"

PROJECTED_EXTENT = {
    "x0": f"min({mercator_x()})",
    "x1": f"max({mercator_x()})",
    "y0": f"min({mercator_y()})",
}


def grid_bounding_box(area: Area) -> Area:
    """Return the site grid's bounding box, with the lower corner floored to whole degrees."""
    return replace(area, xmin=f"floor({area.xmin})", ymin=f"floor({area.ymin})")


def grid_column_count_expr(bbox: Area, radius: str) -> str:
    """Return SQL for the grid's column count, derived from the box's south-to-north height."""
    return cells_along(
        ground_distance(bbox.xmin, bbox.ymin, bbox.xmin, bbox.ymax), radius
    )


def model_input_exprs(radius: str) -> dict[str, str]:
    """Return SQL for a cell's business count and eight features, from totals and nominal area."""
    return {
        "n_businesses": "int(total_cnt)",
        **features.density_features(nominal_area_km2(radius)),
        "avg_bar": MEAN_BAR_RATING,
    }


def site_layer_exprs(grid: NumberedGrid, radius: str) -> dict[str, str]:
    """Return the expressions that project scored cells to the map's site layer."""
    return {
        "id": grid.cell_id(),
        "shape": shapes.ring_wkt(grid.ring()),
        "site_score": GRADE,
        **{name: f"int({name})" for name in FEATURES},
        "radius": radius,
        **grid.centre(),
    }


def with_scores(cells: DataFrame, model: Scorecard) -> DataFrame:
    """Add ``raw_score`` and, for scores above the threshold, the ``site_score`` grade."""
    return (
        model.with_pieces(cells)
        .selectExpr(*cells.columns, f"{model.raw_score()} AS raw_score")
        .selectExpr("*", f"{GRADE} AS site_score")
    )


class SiteGrid:
    """A hexagonal grid over the geocoded businesses around a WKT viewport.

    By default the grid is fitted to the businesses' extent, and ``radius`` determines only the
    cell count and nominal area. With ``true_to_ground`` it covers only the viewport's bounds,
    and ``radius`` is each cell's actual ground radius.
    """

    def __init__(
        self,
        establishments: DataFrame,
        viewport: str,
        radius: int = SITE_RADIUS_M,
        true_to_ground: bool = False,
    ):
        if radius <= 0:
            raise ValueError(f"the radius must be positive, not {radius}")
        area = Area.from_wkt(establishments.sparkSession, viewport)
        self._box = area if true_to_ground else grid_bounding_box(area)
        self.businesses = establishments.filter(
            f"{HAS_VALID_POINT} AND {is_projectable()} AND {self._box.box_holds()}"
        )
        self._extent = None
        if not true_to_ground:
            extent = self.businesses.selectExpr(*aliased(PROJECTED_EXTENT)).first()
            self._extent = [double(bound or 0) for bound in extent]
        self.radius = str(radius)
        self.hexagons = self.hexagons_for(self.radius)

    def hexagons_for(self, radius: str) -> NumberedGrid:
        """Build a grid over the same businesses with the given radius."""
        bbox = self._box
        if self._extent is None:
            return HexGrid.true_to_ground(
                bbox.xmin, bbox.ymin, bbox.ymax, radius
            ).reaching(bbox.xmax)
        return FittedGrid.spanning(*self._extent, grid_column_count_expr(bbox, radius))

    def assigned(self) -> DataFrame:
        """Return the businesses with their ``cell_row``, ``cell_col`` and ``cell_id``."""
        binned = _assign_cells(self.businesses, self.hexagons)
        return binned.selectExpr("*", f"{self.hexagons.cell_id()} AS cell_id")

    def busy_cells(self, **extra_measures: str) -> DataFrame:
        """Return model inputs and any extra measures for cells with enough businesses to score."""
        aggregates = features.sum_measures({**FEATURE_MEASURES, **extra_measures})
        totals = self.assigned().groupBy("cell_id", *CELL_COLUMNS).agg(*aggregates)
        return _select_busy_cell_features(
            totals, ["cell_id", *CELL_COLUMNS, *extra_measures], self.radius
        )

    def promising_cells(self, model: Scorecard) -> DataFrame:
        """Return the busy cells that score above the threshold, with their centres."""
        candidates = with_scores(self.busy_cells(), model).filter(ABOVE_SCORE_THRESHOLD)
        return candidates.selectExpr("*", *aliased(self.hexagons.centre()))


def hex_site_scores(
    establishments: DataFrame,
    viewport: str,
    radius: int,
    model: Scorecard,
    true_to_ground: bool = False,
) -> DataFrame:
    """Return grade, features and outline for above-threshold hexagons around a WKT viewport."""
    grid = SiteGrid(establishments, viewport, radius, true_to_ground)
    return grid.promising_cells(model).selectExpr(
        *aliased(site_layer_exprs(grid.hexagons, grid.radius))
    )


def hex_cell_features(grid: SiteGrid) -> DataFrame:
    """Return the site model's input features for each busy hexagon."""
    count_exprs = (f"int({name}) AS {name}" for name in COUNTS)
    return grid.busy_cells().selectExpr(
        "cell_id", "n_businesses", *count_exprs, "avg_bar"
    )


def hex_cell_shapes(grid: SiteGrid) -> DataFrame:
    """Return the centre, outline, bounds and true ground area of each non-empty hexagon."""
    return (
        grid.assigned()
        .select("cell_id", *CELL_COLUMNS)
        .distinct()
        .selectExpr(
            "cell_id",
            *aliased(grid.hexagons.centre()),
            f"{grid.hexagons.ring()} AS ring",
        )
        .selectExpr("* EXCEPT (ring)", *aliased(shapes.ring_summary("ring")))
    )


def scorecard_terms(grid: SiteGrid, model: Scorecard) -> DataFrame:
    """Return the model segment and score contribution for each busy hexagon and feature."""
    terms = array(
        f"struct('{name}' AS feature, double({name}) AS feature_value,"
        f" {model.segment_id(name)} AS segment_id, {model.term(name)} AS term)"
        for name in FEATURES
    )
    return (
        model.with_pieces(grid.busy_cells())
        .selectExpr("*", f"{model.raw_score()} AS raw_score")
        .selectExpr("cell_id", f"inline({terms})", "raw_score")
    )


def hex_zoom_levels(
    grid: SiteGrid, model: Scorecard, radii: Sequence[int] = (100, 200, 400, 800)
) -> DataFrame:
    """Score busy hexagons at several radii in a single pass over the businesses."""
    hexagons = grid.hexagons_for("radius")
    businesses_by_radius = grid.businesses.selectExpr(
        "*", f"explode({array(radii)}) AS radius"
    )
    totals = (
        _assign_cells(businesses_by_radius, hexagons)
        .groupBy("radius", *exprs(f"{hexagons.cell_id()} AS cell_id"))
        .agg(*features.sum_measures())
    )
    return with_scores(
        _select_busy_cell_features(totals, ["radius", "cell_id"], "radius"), model
    ).drop(*FEATURES)


def viewport_site_scores(
    establishments: DataFrame, viewports: DataFrame, model: Scorecard
) -> DataFrame:
    """Return the above-threshold hexagons in each viewport's bounds, using its ground radius."""
    requests = ViewportRequests(
        viewports.filter("radius > 0"), ["view_extent", "radius"]
    )
    request_grid = HexGrid.true_to_ground("xmin", "ymin", "ymax", "radius")
    areas = requests.areas.filter(
        f"{is_projectable('ymin')} AND {is_projectable('ymax')}"
    )
    grid_columns = {
        "x0": request_grid.x0,
        "y0": request_grid.y0,
        "width": request_grid.width,
    }
    areas = areas.selectExpr("*", *aliased(grid_columns))
    positions = aggregate_by_position(
        establishments.filter(HAS_VALID_POINT), FEATURE_MEASURES
    ).select(*COORDINATE_COLUMNS, *FEATURE_MEASURES)
    positions_in_bounds = points_in_areas(
        areas, ["request_id", "radius", *grid_columns], positions, bounds_only=True
    )
    totals = (
        _assign_cells(positions_in_bounds, HexGrid("x0", "y0", "width"))
        .groupBy("request_id", "radius", *CELL_COLUMNS)
        .agg(*sum_columns(FEATURE_MEASURES))
    )
    scored = with_scores(
        _select_busy_cell_features(totals, ["request_id", *CELL_COLUMNS], "radius"),
        model,
    )
    return requests.reply_with_all(scored.filter(ABOVE_SCORE_THRESHOLD).drop(*FEATURES))


def catchment_input_exprs(radius: float) -> dict[str, str]:
    """Return the expressions that derive model inputs from a circular catchment's features."""
    area_km2 = double(math.pi * (radius / 1000) ** 2)
    return {**features.density_features(area_km2), "avg_bar": "avg_rating_bar"}


def store_site_scores(
    profiles: DataFrame, radius: float, model: Scorecard
) -> DataFrame:
    """Apply the site model to the catchment profiles of existing stores."""
    inputs = profiles.selectExpr("id", *aliased(catchment_input_exprs(radius)))
    return with_scores(inputs, model).drop(*FEATURES)


def scorecard_lift(
    grid: SiteGrid, model: Scorecard, chain: str = DEFAULT_CHAIN
) -> DataFrame:
    """Compute existing-store hit rate and lift by grade; below-threshold cells get grade 0."""
    grade_counts = (
        with_scores(grid.busy_cells(stores=features.indicator(in_chain(chain))), model)
        .groupBy(*exprs("int(coalesce(site_score, 0)) AS grade"))
        .agg(*exprs("count(*) AS n_cells", "count_if(stores > 0) AS n_hits"))
    )
    # Unpartitioned windows are safe here because there is only one row per grade.
    return grade_counts.selectExpr(
        "*",
        "n_hits / n_cells AS hit_rate",
        "try_divide(n_hits / n_cells, sum(n_hits) OVER () / sum(n_cells) OVER ()) AS lift",
        "try_divide(sum(n_hits) OVER (ORDER BY grade DESC), sum(n_hits) OVER ()) AS captured",
    )


def cell_density_classes(grid: SiteGrid, num_classes: int = 5) -> DataFrame:
    """Bin the hexagons containing low-rated businesses into equal-count density classes."""
    cells = (
        grid.assigned()
        .filter(LOW_RATED)
        .groupBy("cell_id")
        .agg(*exprs("int(count(*)) n_low"))
    )
    return with_rank(cells, ["n_low", "cell_id"]).selectExpr(
        *cells.columns,
        f"n_low / {nominal_area_km2(grid.radius)} AS low_per_km2",
        f"{ntile_from_rank(num_classes)} AS bin_num",
    )


def approx_density_breaks(
    grid: SiteGrid, percentiles: Sequence[int] = (20, 40, 60, 80)
) -> DataFrame:
    """Estimate legend breaks for each busy-cell density using mergeable quantile sketches."""
    probabilities = array(double(percentile / 100) for percentile in percentiles)
    percentile_exprs = (
        f"approx_percentile({name}, {probabilities}) AS {name}" for name in COUNTS
    )
    return (
        hex_cell_features(grid)
        .selectExpr("count(*) AS n_cells", *percentile_exprs)
        .unpivot("n_cells", list(COUNTS), "feature", "breaks")
        .selectExpr("*", "posexplode(breaks) AS (nth, break_value)")
        .selectExpr(
            "feature", f"{array(percentiles)}[nth] AS pct", "n_cells", "break_value"
        )
    )


def _assign_cells(points: DataFrame, grid: HexGrid) -> DataFrame:
    return points.selectExpr("*", *aliased(grid.cell_columns())).select(
        *points.columns, *CELL_COLUMNS
    )


def _select_busy_cell_features(
    totals: DataFrame, passthrough_columns: Sequence[str], radius: str
) -> DataFrame:
    return totals.filter(BUSY_CELL_CONDITION).selectExpr(
        *passthrough_columns, *aliased(model_input_exprs(radius))
    )

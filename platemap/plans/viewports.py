"""Geometry and business statistics for the log of viewports requested by map users."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from platemap.checkpoints import materialize
from platemap.functions import features, shapes
from platemap.functions.businesses import HAS_VALID_POINT, COORDINATE_COLUMNS
from platemap.functions.geodesy import (
    METRES_PER_DEGREE,
    ground_distance,
    coordinates_in_range,
)
from platemap.functions.hexagons import cells_along, nominal_area_km2
from platemap.functions.sql import double, exprs, aliased
from platemap.operators.containment import parse_areas, points_in_areas, sum_by_area
from platemap.operators.drawing import buffer_areas
from platemap.operators.neighbours import aggregate_by_position
from platemap.operators.skew import balanced_join, lookup_join
from platemap.tasks import repartition_for_parallelism, estimate_task_count

MARGIN_M = 50


class ViewportRequests:
    """The valid requests in a viewport log, deduplicated so that each is computed once.

    ``areas`` contains the ``key_columns``, the parsed extent and a ``request_id``.
    """

    def __init__(
        self, viewports: DataFrame, key_columns: Sequence[str] = ("view_extent",)
    ):
        self._asked = list(key_columns)
        self._log = viewports.select("viewport_id", *key_columns)
        distinct_requests = self._log.groupBy(*key_columns).agg(
            *exprs("min(viewport_id) AS request_id", "count(*) AS weight")
        )
        distinct_requests = distinct_requests.repartition(
            estimate_task_count(viewports.sparkSession, self._log.count())
        )
        self._weights = materialize(
            parse_areas(distinct_requests, "view_extent", keep_unusable=True)
        )
        self.areas = self._weights.filter("polygons IS NOT NULL").drop("weight")

    def envelope_holds(self) -> str:
        """Return a SQL filter for the envelope of all areas, using literals to allow pushdown."""
        bbox = self.areas.selectExpr(
            "min(xmin)", "max(xmax)", "min(ymin)", "max(ymax)"
        ).first()
        if bbox[0] is None:
            return "false"
        west, east, south, north = map(double, bbox)
        return f"longitude BETWEEN {west} AND {east} AND latitude BETWEEN {south} AND {north}"

    def reply(self, answers: DataFrame) -> DataFrame:
        """Join each valid viewport to its area and its request's single result row, or nulls."""
        area_results = self.areas.join(answers, "request_id", "left")
        return lookup_join(self._log, area_results, self._asked, weights=self._weights)

    def reply_with_all(self, answers: DataFrame) -> DataFrame:
        """Fan out each row of ``answers`` to every viewport that made the matching request."""
        requests = self.areas.select("request_id", *self._asked)
        viewport_requests = lookup_join(
            self._log, requests, self._asked, weights=self._weights
        )
        viewport_requests = viewport_requests.select("viewport_id", "request_id")
        return balanced_join(viewport_requests, answers, ["request_id"]).drop(
            "request_id"
        )


def buffered_bounds_exprs(margin: float) -> list[str]:
    """Return select expressions for the four bounds, expanded by ``margin`` degrees."""
    sign = {"min": "-", "max": "+"}
    return [
        f"{name} {sign[name[1:]]} {double(margin)} AS {name}" for name in shapes.BOUNDS
    ]


def viewport_envelopes(viewports: DataFrame) -> DataFrame:
    """Return each viewport's validity and, if valid, its part counts, bounds and ground area."""
    return parse_areas(viewports, "view_extent", keep_unusable=True).selectExpr(
        "viewport_id",
        "polygons IS NOT NULL AS usable",
        "array_size(polygons) AS n_polygons",
        "array_size(flatten(polygons)) AS n_rings",
        *shapes.BOUNDS,
        f"{shapes.polygons_area_km2('polygons')} AS area_km2",
    )


def viewport_grid_sizes(viewports: DataFrame) -> DataFrame:
    """Return each viewport's site grid size, with the lower corner floored to whole degrees."""
    return parse_areas(viewports.filter("radius > 0"), "view_extent").selectExpr(
        "viewport_id",
        "int(floor(xmin)) AS x0",
        "int(floor(ymin)) AS y0",
        f"{ground_distance('x0', 'y0', 'xmax', 'y0')} AS width_m",
        f"{ground_distance('x0', 'y0', 'x0', 'ymax')} AS height_m",
        f"int({cells_along('width_m', 'radius')}) AS x_cells",
        f"int({cells_along('height_m', 'radius')}) AS y_cells",
        f"{nominal_area_km2('radius')} AS cell_km2",
    )


def buffered_viewports(viewports: DataFrame, margin_m: float = MARGIN_M) -> DataFrame:
    """Buffer each valid viewport in planar lon/lat coordinates and compute the added area."""
    margin = margin_m / METRES_PER_DEGREE
    requests = ViewportRequests(viewports)
    return requests.reply(
        buffer_areas(requests.areas, "request_id", margin)
    ).selectExpr("viewport_id", "shape", *buffered_bounds_exprs(margin), "added_km2")


def businesses_in_viewports(
    establishments: DataFrame, viewports: DataFrame
) -> DataFrame:
    """Spatially join each valid viewport to the geocoded businesses inside its polygons."""
    points = establishments.filter(HAS_VALID_POINT).select("id", *COORDINATE_COLUMNS)
    areas = parse_areas(repartition_for_parallelism(viewports), "view_extent")
    return points_in_areas(areas, ["viewport_id"], points).select("viewport_id", "id")


def viewport_box_counts(establishments: DataFrame, viewports: DataFrame) -> DataFrame:
    """Count the businesses in each valid viewport's bounding box, and how many have a point."""
    measures = {"n_in_box": "1", "n_located": features.indicator("pt IS NOT NULL")}
    return _aggregate_by_bounding_box(establishments, viewports, measures)


def viewport_box_ratings(
    establishments: DataFrame, viewports: DataFrame | ViewportRequests
) -> DataFrame:
    """Return the row count, point count and rating sum for each valid viewport's bounding box.

    To query the same log repeatedly, pass its ``ViewportRequests`` so that it is parsed only once.
    """
    has_point = features.indicator("pt IS NOT NULL")
    rating = "coalesce(ratingvalue, 0)"
    measures = {"n_rows": "1", "n_located": has_point, "rating_sum": rating}
    return _aggregate_by_bounding_box(establishments, viewports, measures)


def viewport_profiles(establishments: DataFrame, viewports: DataFrame) -> DataFrame:
    """Compute business features and low-rating density for each valid viewport."""
    area_km2 = shapes.polygons_area_km2("polygons")
    return _aggregate_by_viewport(
        establishments.filter(HAS_VALID_POINT), viewports, features.FEATURE_MEASURES
    ).selectExpr(
        "viewport_id",
        *aliased(features.count_features()),
        f"try_divide(coalesce(nb_lt_3, 0), greatest({area_km2}, 0D)) AS low_per_km2",
    )


def _aggregate_by_bounding_box(
    establishments: DataFrame,
    viewports: DataFrame | ViewportRequests,
    measures: Mapping[str, str],
) -> DataFrame:
    totals = _aggregate_by_viewport(
        establishments.filter(coordinates_in_range()),
        viewports,
        measures,
        bounds_only=True,
    )
    return totals.selectExpr(
        "viewport_id", *(f"coalesce({name}, 0) {name}" for name in measures)
    )


def _aggregate_by_viewport(
    businesses: DataFrame,
    viewports: DataFrame | ViewportRequests,
    measures: Mapping[str, str],
    bounds_only=False,
) -> DataFrame:
    requests = (
        viewports
        if isinstance(viewports, ViewportRequests)
        else ViewportRequests(viewports)
    )
    positions = aggregate_by_position(businesses, measures)
    totals = sum_by_area(
        requests.areas, "request_id", positions, list(measures), bounds_only
    )
    return requests.reply(totals)

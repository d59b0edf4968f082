"""Detect hotspots of low-rated businesses with DBSCAN."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from platemap.checkpoints import materialize, materialize_with_count
from platemap.functions.businesses import (
    DEFAULT_CHAIN,
    HAS_VALID_POINT,
    LOW_RATED,
    COORDINATE_COLUMNS,
    in_chain,
)
from platemap.functions.features import indicator
from platemap.functions.geodesy import METRES_PER_DEGREE
from platemap.functions.shapes import BOUNDS
from platemap.functions.spaces import SPHERE, PLANE, Neighbourhood
from platemap.functions.sql import array, exprs, aliased, sum_columns
from platemap.operators import outlines
from platemap.operators.containment import Area, points_in_areas
from platemap.operators.dbscan import (
    to_weighted_points,
    dbscan,
    assign_candidate_regions,
)
from platemap.operators.drawing import outlines_to_wkt
from platemap.operators.nearest import nearest_candidates
from platemap.operators.neighbours import aggregate_by_position, sum_neighbour_measures
from platemap.operators.ranking import ntile_from_rank, with_rank
from platemap.operators.skew import balanced_join, lookup_join
from platemap.plans.viewports import MARGIN_M, ViewportRequests, buffered_bounds_exprs
from platemap.tasks import run_concurrently, repartition_for_parallelism

DENSITY_CLASSES = 5

_CLUSTER_KEY = ["cluster_key"]
_MARGIN_DEGREES = MARGIN_M / METRES_PER_DEGREE


@dataclass(frozen=True)
class DbscanParams:
    """DBSCAN parameters: a core point has at least ``min_pts`` points within ``eps`` planar degrees."""

    eps: float = 0.00225
    min_pts: int = 20

    def cluster(
        self, weighted_points: DataFrame, scope: Sequence[str] = ()
    ) -> DataFrame:
        """Run ``dbscan`` with these parameters."""
        return dbscan(
            weighted_points, Neighbourhood(PLANE, self.eps), self.min_pts, scope
        )


DEFAULT_DBSCAN_PARAMS = DbscanParams()


def select_low_rated_points(
    establishments: DataFrame, viewport_wkt: str | None = None
) -> DataFrame:
    """Return the id and coordinates of geocoded businesses rated 3 or less, within the viewport if given."""
    points = establishments.filter(f"{HAS_VALID_POINT} AND {LOW_RATED}").select(
        "id", *COORDINATE_COLUMNS
    )
    if viewport_wkt is None:
        return points
    return points.filter(Area.from_wkt(points.sparkSession, viewport_wkt).holds())


def hygiene_hotspots(
    establishments: DataFrame,
    viewport_wkt: str,
    params: DbscanParams = DEFAULT_DBSCAN_PARAMS,
) -> DataFrame:
    """Return the hotspots in a viewport, with their outline, area, count, density and density class.

    Area and density are computed from the unbuffered outline; the shape is buffered for display.
    """
    return _summarise_hotspots(
        to_weighted_points(select_low_rated_points(establishments, viewport_wkt)),
        params,
    )


def viewport_hotspots(
    establishments: DataFrame,
    viewports: DataFrame,
    params: DbscanParams = DEFAULT_DBSCAN_PARAMS,
) -> DataFrame:
    """Return the hotspots of every viewport, clustering each independently in a single job."""
    requests = ViewportRequests(viewports)
    hotspots = requested_hotspots(establishments, requests, params)
    return requests.reply_with_all(hotspots.drop(*BOUNDS))


def requested_hotspots(
    establishments: DataFrame,
    requests: ViewportRequests,
    params: DbscanParams = DEFAULT_DBSCAN_PARAMS,
) -> DataFrame:
    """Return the ``hygiene_hotspots`` rows for the extent of each ``request_id``.

    A ``view`` is the subset of a candidate region (``patch``) visible to a request. Requests that
    cover an entire region share one view, so it is clustered and converted to WKT only once.
    """
    weighted_points = to_weighted_points(select_low_rated_points(establishments))
    region_points = materialize(
        assign_candidate_regions(weighted_points, params.eps, params.min_pts)
    )
    visible_points = materialize(
        points_in_areas(requests.areas, ["request_id"], region_points)
    )
    request_region_key = ["request_id", "patch"]
    region_coverage = materialize(
        visible_points.groupBy(*request_region_key)
        .agg(*exprs("count(*) AS n_shown"))
        .join(
            region_points.groupBy("patch").agg(*exprs("count(*) AS n_places")), "patch"
        )
        .selectExpr(
            *request_region_key,
            "n_shown = n_places AS whole",
            "monotonically_increasing_id() AS own",
        )
    )
    shared_views = (
        region_coverage.filter("whole")
        .groupBy("patch")
        .agg(*exprs("min(own) AS shared"))
    )
    views = region_coverage.join(shared_views, "patch", "left").selectExpr(
        "*", "IF(whole, shared, own) AS view"
    )
    views = materialize(views.select(*request_region_key, "own", "view"))
    view_points = lookup_join(
        visible_points, views.filter("view = own").drop("own"), request_region_key
    )
    view_points = materialize(view_points.select("view", *weighted_points.columns))
    return _summarise_hotspots(view_points, params, views.select("request_id", "view"))


def dbscan_labels(
    points: DataFrame, params: DbscanParams = DEFAULT_DBSCAN_PARAMS
) -> DataFrame:
    """Label each point with its ``role`` and ``cluster_id`` (from 1 by smallest core id; 0 is noise)."""
    clustered = params.cluster(to_weighted_points(points))
    cluster_ids = _assign_cluster_ids(_aggregate_clusters(clustered)).select(
        "cluster_key", "cluster_id"
    )
    labelled = lookup_join(clustered, cluster_ids, _CLUSTER_KEY, "left")
    return lookup_join(
        points, labelled, COORDINATE_COLUMNS, weights=clustered
    ).selectExpr(
        "id",
        "coalesce(cluster_id, 0) AS cluster_id",
        "IF(is_core, 'core', IF(cluster_key IS NULL, 'noise', 'border')) AS role",
    )


def approx_hotspots(
    points: DataFrame,
    params: DbscanParams = DEFAULT_DBSCAN_PARAMS,
    tolerance: float = 0.2,
) -> DataFrame:
    """Compute approximate clusters for previews, snapping points to a grid to bound their density.

    Points within ``eps`` are always neighbours; points beyond ``eps * (1 + tolerance)`` never are.
    """
    snapped = points.selectExpr(
        "id", *aliased(PLANE.snapped(params.eps * tolerance / 4))
    )
    clustered = replace(params, eps=params.eps * (1 + tolerance / 2)).cluster(
        to_weighted_points(snapped)
    )
    labelled = lookup_join(snapped, clustered, COORDINATE_COLUMNS, weights=clustered)
    return labelled.selectExpr("id", "is_core", "cluster_key AS cluster_id")


def ground_distance_hotspots(
    points: DataFrame,
    distance_m: float = 250,
    min_pts: int = DEFAULT_DBSCAN_PARAMS.min_pts,
) -> DataFrame:
    """Cluster by ground distance in metres, so results are comparable across latitudes."""
    clusters = _aggregate_clusters(
        dbscan(to_weighted_points(points), Neighbourhood(SPHERE, distance_m), min_pts)
    )
    return _assign_cluster_ids(clusters).selectExpr(
        "cluster_id", "cluster_key AS first_core_id", "n_core", "cnt", *BOUNDS
    )


def hotspot_outlines(
    points: DataFrame, params: DbscanParams = DEFAULT_DBSCAN_PARAMS
) -> DataFrame:
    """Return each cluster's unbuffered outline as WKT, with its area and bounds."""
    clustered = params.cluster(to_weighted_points(points))
    edges = _compute_boundary_edges(clustered, params)
    return (
        _assign_cluster_ids(_aggregate_clusters(clustered).drop(*BOUNDS))
        .join(outlines.outline_measures(edges, _CLUSTER_KEY), _CLUSTER_KEY, "left")
        .join(outlines_to_wkt(edges, _CLUSTER_KEY), _CLUSTER_KEY, "left")
        .selectExpr(
            "cluster_id",
            "n_positions",
            "coalesce(surface_km, 0) AS surface_km",
            "shape",
            *BOUNDS,
        )
    )


def hotspot_exposure(
    establishments: DataFrame,
    viewport_wkt: str,
    params: DbscanParams = DEFAULT_DBSCAN_PARAMS,
    chain: str = DEFAULT_CHAIN,
) -> DataFrame:
    """Count all businesses within each hotspot's buffered outline and compute the low-rated share."""
    count_exprs = {
        "n_businesses": "1",
        "n_rated": indicator("ratingvalue IS NOT NULL"),
        "n_low": indicator(LOW_RATED),
        "n_stores": indicator(in_chain(chain)),
    }
    clustered = params.cluster(
        to_weighted_points(select_low_rated_points(establishments, viewport_wkt))
    )
    position_counts = aggregate_by_position(
        establishments.filter(HAS_VALID_POINT), count_exprs
    )
    covered = outlines.find_covered_points(
        _compute_boundary_edges(clustered, params),
        position_counts,
        _MARGIN_DEGREES,
        _CLUSTER_KEY,
    )
    return (
        _assign_cluster_ids(_aggregate_clusters(clustered))
        .join(
            covered.groupBy(*_CLUSTER_KEY).agg(*sum_columns(count_exprs)),
            _CLUSTER_KEY,
            "left",
        )
        .selectExpr(
            "cluster_id",
            *(f"int(coalesce({name}, 0)) AS {name}" for name in count_exprs),
            "try_divide(n_low, n_rated) AS low_share",
        )
    )


def hotspot_changes(
    old_points: DataFrame,
    new_points: DataFrame,
    params: DbscanParams = DEFAULT_DBSCAN_PARAMS,
) -> DataFrame:
    """Count the points in each old-to-new cluster transition; 0 means no cluster."""

    def get_cluster_members(points: DataFrame, cluster_col: str) -> DataFrame:
        labels = dbscan_labels(points, params).filter("cluster_id > 0")
        return labels.selectExpr("id", f"cluster_id AS {cluster_col}")

    old_members, new_members = run_concurrently(
        old_points.sparkSession,
        lambda: get_cluster_members(old_points, "old_cluster"),
        lambda: get_cluster_members(new_points, "new_cluster"),
    )
    return (
        old_members.join(new_members, "id", "full")
        .fillna(0)
        .groupBy("old_cluster", "new_cluster")
        .agg(*exprs("count(*) AS n_businesses"))
    )


def hotspot_parameter_sweep(
    points: DataFrame,
    eps_microdeg: Sequence[int] = (1500, 2250, 3000),
    min_pts: Sequence[int] = (10, 20, 40),
) -> DataFrame:
    """Count clusters and core, border and noise points for every parameter combination in one job.

    A single join at the largest ``eps`` provides the neighbour counts for all combinations.
    """
    param_cols = ["eps_microdeg", "min_pts"]
    eps_values = sorted(set(eps_microdeg))
    param_grid = ", ".join(f"({eps}, {n})" for eps in eps_values for n in min_pts)
    explode_grid_expr = f"inline(array({param_grid})) AS (eps_microdeg, min_pts)"
    weighted_points = to_weighted_points(points)
    max_eps = eps_values[-1] / 1e6
    ring_neighbourhood = Neighbourhood(
        PLANE, max_eps, rings=tuple(eps / 1e6 for eps in eps_values)
    )
    counts_by_eps_expr = array(
        f"sum(IF(ring <= {ring}, other_weight, 0))" for ring in range(len(eps_values))
    )
    neighbour_count_expr = (
        f"within[array_position({array(eps_values)}, eps_microdeg) - 1]"
    )
    replicated_points = materialize(
        sum_neighbour_measures(
            repartition_for_parallelism(weighted_points),
            weighted_points,
            ring_neighbourhood,
            ["weight"],
        )
        .groupBy(*weighted_points.columns)
        .agg(*exprs(f"{counts_by_eps_expr} AS within"))
        .selectExpr("*", explode_grid_expr)
        .selectExpr(
            *weighted_points.columns, *param_cols, f"{neighbour_count_expr} AS n_within"
        )
    )
    per_row_neighbourhood = Neighbourhood(
        PLANE, max_eps, own_distance="(eps_microdeg / 1e6)"
    )
    weighted_points = dbscan(
        replicated_points,
        per_row_neighbourhood,
        "min_pts",
        param_cols,
        counted="n_within",
    )
    cluster_counts = weighted_points.groupBy(*param_cols, *_CLUSTER_KEY).agg(
        *exprs("sum(weight) AS members", "sum(IF(is_core, weight, 0)) AS cores")
    )
    sweep_stats = cluster_counts.groupBy(*param_cols).agg(
        *exprs(
            "count(cluster_key) AS n_clusters",
            "sum(cores) AS n_core",
            "sum(members - cores) FILTER (WHERE cluster_key IS NOT NULL) AS n_border",
            "sum(members) FILTER (WHERE cluster_key IS NULL) AS n_noise",
            "max(members) FILTER (WHERE cluster_key IS NOT NULL) AS largest",
        )
    )
    param_combinations = points.sparkSession.sql(f"SELECT {explode_grid_expr}")
    return param_combinations.join(sweep_stats, param_cols, "left").fillna(0)


def core_distances(
    points: DataFrame,
    min_pts: int = DEFAULT_DBSCAN_PARAMS.min_pts,
    max_eps: float = 0.009,
) -> DataFrame:
    """Return the smallest ``eps`` that makes each point a core point, or null beyond ``max_eps`` degrees."""
    weighted_points = aggregate_by_position(points)
    distance_window = "OVER (PARTITION BY longitude, latitude ORDER BY straight)"
    distances = (
        nearest_candidates(
            weighted_points.select(*COORDINATE_COLUMNS),
            weighted_points,
            PLANE,
            min_pts,
            max_eps,
        )
        .selectExpr(
            *COORDINATE_COLUMNS,
            "straight",
            "other_weight",
            f"row_number() {distance_window} AS place",
        )
        .filter(f"place <= {min_pts}")
        .selectExpr("*", f"sum(other_weight) {distance_window} AS reached")
        .filter(f"reached >= {min_pts}")
        .groupBy(*COORDINATE_COLUMNS)
        .agg(*exprs("min(straight) AS core_distance"))
    )
    matched = lookup_join(
        points, distances, COORDINATE_COLUMNS, "left", weights=weighted_points
    )
    return matched.select("id", "core_distance")


def _aggregate_clusters(clustered: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    return (
        clustered.filter("cluster_key IS NOT NULL")
        .groupBy(*scope, *_CLUSTER_KEY)
        .agg(
            *exprs(
                "int(sum(weight)) AS cnt",
                "int(sum(IF(is_core, weight, 0))) AS n_core",
                "int(count(*)) AS n_positions",
                "min(longitude) AS xmin",
                "max(longitude) AS xmax",
                "min(latitude) AS ymin",
                "max(latitude) AS ymax",
            )
        )
    )


def _assign_cluster_ids(
    clusters: DataFrame, scope: Sequence[str] = (), row_count: int | None = None
) -> DataFrame:
    ranked = with_rank(clusters, _CLUSTER_KEY, scope, row_count)
    return ranked.selectExpr(*clusters.columns, "rank AS cluster_id")


def _compute_boundary_edges(
    clustered: DataFrame, params: DbscanParams, scope: Sequence[str] = ()
) -> DataFrame:
    members = clustered.filter("cluster_key IS NOT NULL")
    return materialize(
        outlines.boundary_edges(members, params.eps, [*scope, *_CLUSTER_KEY])
    )


def _summarise_hotspots(
    weighted_points: DataFrame, params: DbscanParams, views: DataFrame | None = None
) -> DataFrame:
    """Cluster the points and summarise each hotspot, per ``request_id`` if ``views`` is given."""
    scope, request_cols = ([], []) if views is None else (["view"], ["request_id"])
    cluster_cols = [*scope, *_CLUSTER_KEY]
    weighted_points = params.cluster(weighted_points, scope)
    edges = _compute_boundary_edges(weighted_points, params, scope)
    cluster_stats, row_count = materialize_with_count(
        _aggregate_clusters(weighted_points, scope)
        .select(*cluster_cols, "cnt")
        .join(outlines.outline_measures(edges, cluster_cols), cluster_cols, "left")
        .selectExpr(
            "*",
            "try_divide(cnt, surface_km) AS kpi_per_km2",
            "round(kpi_per_km2, 6) AS level",
            "kpi_per_km2 IS NOT NULL AS has_area",
        )
    )
    if views is not None:
        cluster_stats, row_count = materialize_with_count(
            balanced_join(cluster_stats, views, scope)
        )
    clusters_with_ids = _assign_cluster_ids(cluster_stats, request_cols, row_count)
    return (
        with_rank(
            clusters_with_ids,
            ["level", "cluster_id"],
            [*request_cols, "has_area"],
            row_count,
        )
        .join(
            outlines_to_wkt(edges, cluster_cols, _MARGIN_DEGREES), cluster_cols, "left"
        )
        .selectExpr(
            *request_cols,
            "cluster_id AS id",
            f"IF(has_area, {ntile_from_rank(DENSITY_CLASSES)}, NULL) AS bin_num",
            "kpi_per_km2",
            "shape",
            "coalesce(surface_km, 0) AS surface_km",
            "cnt",
            *buffered_bounds_exprs(_MARGIN_DEGREES),
        )
    )

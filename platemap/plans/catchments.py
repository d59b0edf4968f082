"""Catchment and neighbourhood analysis for chain stores and other businesses."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from platemap.checkpoints import materialize
from platemap.functions import features, shapes
from platemap.functions.businesses import (
    DEFAULT_CHAIN,
    HAS_VALID_POINT,
    LOW_RATED,
    COORDINATE_COLUMNS,
    in_chain,
)
from platemap.functions.features import FEATURE_MEASURES, indicator
from platemap.functions.geodesy import mercator_x, mercator_y, is_projectable
from platemap.functions.spaces import SPHERE, PAIR_DISTANCE_M, PLANE, Neighbourhood
from platemap.functions.sql import array, double, exprs, aliased, sum_columns
from platemap.functions.text import normalize_name
from platemap.operators.containment import Area, parse_areas, points_in_areas
from platemap.operators.neighbours import (
    aggregate_by_position,
    prune_targets,
    sum_neighbour_measures,
    pairs_within,
)
from platemap.operators.skew import lookup_join
from platemap.tasks import run_concurrently, repartition_for_parallelism

CATCHMENT_RADIUS_M = 200

# A catchment is also limited to this many degrees of longitude and of latitude from its store.
BAND_DEGREES = 0.005

CIRCLE_SIDES = 32


def chain_stores(establishments: DataFrame, chain: str = DEFAULT_CHAIN) -> DataFrame:
    """Return the geocoded businesses whose name starts with the chain name."""
    return establishments.filter(f"{HAS_VALID_POINT} AND {in_chain(chain)}")


def aggregate_neighbours(
    probes: DataFrame,
    keep_cols: Sequence[str],
    targets: DataFrame,
    neighbourhood: Neighbourhood,
    measures: Mapping[str, str] = FEATURE_MEASURES,
) -> DataFrame:
    """Return each probe's ``keep_cols`` with the sums of its neighbours' measures.

    ``probes`` must be a subset of ``targets``. Both are aggregated by position before the distance
    join, and each probe's own measures are then subtracted from the totals for its position.
    """
    keys = (
        [*COORDINATE_COLUMNS, neighbourhood.own_distance]
        if neighbourhood.own_distance
        else COORDINATE_COLUMNS
    )
    if probes is targets:
        target_positions = probe_positions = aggregate_by_position(targets, measures)
    else:
        target_positions, probe_positions = run_concurrently(
            targets.sparkSession,
            lambda: aggregate_by_position(
                prune_targets(targets, probes, neighbourhood), measures
            ),
            lambda: aggregate_by_position(probes, keys=keys),
        )
    totals = sum_neighbour_measures(
        repartition_for_parallelism(probe_positions.select(*keys)),
        target_positions,
        neighbourhood,
        list(measures),
    )
    probe_measures = probes.selectExpr(
        *dict.fromkeys(["id", *keep_cols, *keys]), *aliased(measures)
    )
    return lookup_join(
        probe_measures, totals, keys, weights=probe_positions
    ).selectExpr(*keep_cols, *(f"other_{name} - {name} AS {name}" for name in measures))


def circle_ring_expr(radius: str, true_to_ground: bool = False) -> str:
    """Build SQL for a ring around a point, in Web Mercator metres unless ``true_to_ground``."""
    if true_to_ground:
        radius = f"{radius} / cos(radians(latitude))"
    return shapes.regular_ring(mercator_x(), mercator_y(), radius, CIRCLE_SIDES)


def catchment_profile(
    establishments: DataFrame,
    viewport: str,
    radius: float = CATCHMENT_RADIUS_M,
    chain: str = DEFAULT_CHAIN,
    true_to_ground: bool = False,
) -> DataFrame:
    """Return the features and catchment circle of each store in a WKT viewport that has neighbours.

    By default large radii are clipped to ``BAND_DEGREES``, and the circle is drawn in Web Mercator
    metres. With ``true_to_ground``, both the catchment and its shape use the full ground radius.
    """
    area = Area.from_wkt(establishments.sparkSession, viewport)
    stores = chain_stores(establishments, chain).filter(area.holds())
    neighbourhood = Neighbourhood(
        SPHERE, radius, band=None if true_to_ground else BAND_DEGREES
    )
    shape = shapes.ring_wkt(circle_ring_expr(double(radius), true_to_ground))
    nearby = establishments.filter(
        f"{HAS_VALID_POINT} AND {neighbourhood.around(*area.bounds())}"
    )
    return (
        aggregate_neighbours(stores, ["id", *COORDINATE_COLUMNS], nearby, neighbourhood)
        .filter("total_cnt > 0")
        .selectExpr("id", *aliased(features.count_features()), f"{shape} AS shape")
    )


def catchment_circles(
    stores: DataFrame, radius: float = CATCHMENT_RADIUS_M, true_to_ground: bool = False
) -> DataFrame:
    """Return each store's catchment circle as WKT, with its bounding box and ground area."""
    return (
        stores.filter(is_projectable())
        .selectExpr("id", f"{circle_ring_expr(double(radius), true_to_ground)} AS ring")
        .selectExpr("id", *aliased(shapes.ring_summary("ring")))
    )


def viewport_catchments(
    establishments: DataFrame, viewports: DataFrame, chain: str = DEFAULT_CHAIN
) -> DataFrame:
    """Compute catchment features for the stores in each viewport, using that viewport's radius."""
    stores = chain_stores(establishments, chain).select(
        "id", *COORDINATE_COLUMNS, "businesstype", "ratingvalue"
    )
    areas = parse_areas(
        repartition_for_parallelism(viewports.filter("radius >= 0")), "view_extent"
    )
    viewport_stores = materialize(
        points_in_areas(areas, ["viewport_id", "radius"], stores)
    )
    neighbourhood = Neighbourhood(
        SPHERE, math.inf, own_distance="radius", band=BAND_DEGREES
    )
    return (
        aggregate_neighbours(
            viewport_stores,
            ["viewport_id", "id"],
            establishments.filter(HAS_VALID_POINT),
            neighbourhood,
        )
        .filter("total_cnt > 0")
        .selectExpr("viewport_id", "id", *aliased(features.count_features()))
    )


def catchment_rings(
    establishments: DataFrame,
    radii: Sequence[int] = (100, 200, 500, 1000),
    chain: str = DEFAULT_CHAIN,
) -> DataFrame:
    """Compute features per store and distinct distance ring, with one join at the largest radius."""
    radii = sorted(set(radii))
    neighbourhood = Neighbourhood(SPHERE, radii[-1], rings=tuple(radii[:-1]))
    stores = chain_stores(establishments, chain).selectExpr(
        "id", *COORDINATE_COLUMNS, *aliased(FEATURE_MEASURES)
    )
    store_positions = aggregate_by_position(stores)
    sum_cols = [f"other_{name}" for name in FEATURE_MEASURES]
    target_positions = aggregate_by_position(
        prune_targets(
            establishments.filter(HAS_VALID_POINT), store_positions, neighbourhood
        ),
        FEATURE_MEASURES,
    )
    non_empty_rings = sum_neighbour_measures(
        repartition_for_parallelism(store_positions.select(*COORDINATE_COLUMNS)),
        target_positions,
        neighbourhood,
        list(FEATURE_MEASURES),
    )
    all_rings = store_positions.selectExpr(
        *COORDINATE_COLUMNS, f"explode(sequence(0, {len(radii) - 1})) AS ring"
    )
    totals = all_rings.unionByName(non_empty_rings, allowMissingColumns=True).fillna(0)
    totals = totals.groupBy(*COORDINATE_COLUMNS, "ring").agg(*sum_columns(sum_cols))
    rings = lookup_join(
        stores, totals, COORDINATE_COLUMNS, weights=store_positions
    ).selectExpr(
        "id",
        f"{array(radii)}[ring] AS outer_m",
        *(
            f"other_{name} - IF(ring = 0, {name}, 0) AS {name}"
            for name in FEATURE_MEASURES
        ),
    )
    cumulative_count = (
        "int(sum(total_cnt) OVER (PARTITION BY id ORDER BY outer_m)) AS within_cnt"
    )
    return rings.selectExpr(
        "id", "outer_m", *aliased(features.count_features())
    ).selectExpr("*", cumulative_count)


def neighbourhood_features(
    establishments: DataFrame,
    radius: float = CATCHMENT_RADIUS_M,
    chain: str = DEFAULT_CHAIN,
) -> DataFrame:
    """Compute catchment features and an ``is_chain`` flag for every geocoded business."""
    geocoded = establishments.filter(HAS_VALID_POINT).selectExpr(
        "*", f"{in_chain(chain)} AS is_chain"
    )
    neighbour_totals = aggregate_neighbours(
        geocoded, ["id", "is_chain"], geocoded, Neighbourhood(SPHERE, radius)
    )
    return neighbour_totals.selectExpr(
        "id", "is_chain", *aliased(features.count_features())
    )


def feed_features(establishments: DataFrame) -> DataFrame:
    """Aggregate features per feed, including businesses without valid coordinates."""
    totals = establishments.groupBy("url").agg(*features.sum_measures())
    return totals.selectExpr("url", *aliased(features.count_features()))


def chain_comparison(
    establishments: DataFrame, radius: float = CATCHMENT_RADIUS_M, min_outlets: int = 10
) -> DataFrame:
    """Average neighbour counts and ratings per normalized name with at least ``min_outlets``."""
    measures = {
        "businesses": "1",
        "rated": indicator("ratingvalue IS NOT NULL"),
        "ratings": "coalesce(ratingvalue, 0)",
    }
    geocoded = establishments.filter(HAS_VALID_POINT).selectExpr(
        "*", f"{normalize_name('businessname')} name_key"
    )
    return (
        aggregate_neighbours(
            geocoded,
            ["name_key", "ratingvalue"],
            geocoded,
            Neighbourhood(SPHERE, radius),
            measures,
        )
        .groupBy("name_key")
        .agg(
            *exprs(
                "count(*) AS n_outlets",
                "avg(businesses) AS avg_neighbours",
                "avg(ratingvalue) AS avg_rating",
                "try_divide(sum(ratings), sum(rated)) AS avg_neighbour_rating",
            )
        )
        .filter(f"name_key != '' AND n_outlets >= {min_outlets}")
    )


def approx_neighbour_counts(
    establishments: DataFrame, radius: float = 1000, tolerance: float = 0.1
) -> DataFrame:
    """Estimate the total and low-rated neighbour counts for every geocoded business.

    Coordinates are snapped to a grid, which bounds the cost regardless of density. Each estimate
    lies between the exact counts for ``radius * (1 - tolerance)`` and ``radius * (1 + tolerance)``.
    """
    snapped = establishments.filter(HAS_VALID_POINT).selectExpr(
        "id", "ratingvalue", *aliased(SPHERE.snapped(radius * tolerance / 2))
    )
    measures = {"n_nearby": "1", "n_low": indicator(LOW_RATED)}
    return aggregate_neighbours(
        snapped, ["id"], snapped, Neighbourhood(SPHERE, radius), measures
    )


def band_pairs(
    stores: DataFrame, establishments: DataFrame, band: float = BAND_DEGREES
) -> DataFrame:
    """Pair each store with other businesses within ``band`` degrees of longitude and latitude."""
    return _pairs(
        stores, establishments, Neighbourhood(PLANE, 2 * band, band=band)
    ).drop("distance_m")


def radius_pairs(
    stores: DataFrame, establishments: DataFrame, radius: float = 500
) -> DataFrame:
    """Pair each store with other businesses within ``radius`` metres, including the distance."""
    return _pairs(stores, establishments, Neighbourhood(SPHERE, radius))


def _pairs(
    stores: DataFrame, establishments: DataFrame, neighbourhood: Neighbourhood
) -> DataFrame:
    geocoded = establishments.filter(HAS_VALID_POINT)
    return (
        pairs_within(
            stores.select("id", *COORDINATE_COLUMNS),
            geocoded.select("id", *COORDINATE_COLUMNS),
            neighbourhood,
        )
        .filter("id != other_id")
        .selectExpr(
            "id AS store_id", "other_id AS id", f"{PAIR_DISTANCE_M} AS distance_m"
        )
    )

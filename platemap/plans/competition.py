"""Spatial analysis of a chain's stores relative to each other, competitors and other businesses."""

import math

from pyspark.sql import DataFrame

from platemap.checkpoints import materialize
from platemap.functions.businesses import (
    DEFAULT_CHAIN,
    HAS_VALID_POINT,
    COORDINATE_COLUMNS,
    in_chain,
)
from platemap.functions.features import SANDWICH_SHOP, of_type
from platemap.functions.spaces import SPHERE, PAIR_DISTANCE_M, Neighbourhood
from platemap.functions.sql import exprs, sum_columns
from platemap.operators.dbscan import to_weighted_points, dbscan
from platemap.operators.nearest import nearest_candidates
from platemap.operators.neighbours import (
    with_other_prefix,
    aggregate_by_position,
    with_grid_cell,
    prune_targets,
    sum_neighbour_measures,
    pairs_within,
)
from platemap.operators.ranking import with_rank
from platemap.operators.skew import balanced_join, lookup_join
from platemap.plans.catchments import CATCHMENT_RADIUS_M, chain_stores
from platemap.tasks import repartition_for_parallelism

# Number of 64-bit words per bitmap. Each bitmap encodes one block of positions.
_BITMAP_WORDS = 8
_BLOCK = ("tile", "plane", "block")


def nearest_chain_store(
    establishments: DataFrame, chain: str = DEFAULT_CHAIN
) -> DataFrame:
    """Find the nearest chain store for each geocoded non-chain business, with no distance limit."""
    businesses = _non_chain_businesses(establishments, chain).select(
        "id", *COORDINATE_COLUMNS
    )
    positions = aggregate_by_position(businesses)
    nearest = _find_k_nearest(
        positions, chain_stores(establishments, chain), 1, math.inf
    )
    matched = lookup_join(
        businesses, nearest, COORDINATE_COLUMNS, "left", weights=positions
    )
    return matched.selectExpr("id", "other_id AS store_id", "distance_m")


def nearest_rivals(
    establishments: DataFrame,
    k: int = 5,
    radius: float = 1000,
    rival_type: str = SANDWICH_SHOP,
    chain: str = DEFAULT_CHAIN,
) -> DataFrame:
    """Rank each store's ``k`` nearest competitors of ``rival_type`` within ``radius``."""
    stores = chain_stores(establishments, chain).select("id", *COORDINATE_COLUMNS)
    positions = aggregate_by_position(stores)
    competitors = _non_chain_businesses(establishments, chain).filter(
        of_type(rival_type)
    )
    nearest = _find_k_nearest(positions, competitors, k, radius)
    return lookup_join(
        stores, nearest, COORDINATE_COLUMNS, weights=positions
    ).selectExpr(
        "id AS store_id", "place", "other_id AS rival_id", "ratingvalue", "distance_m"
    )


def catchment_overlap(
    establishments: DataFrame,
    radius: float = CATCHMENT_RADIUS_M,
    chain: str = DEFAULT_CHAIN,
) -> DataFrame:
    """Compute the Jaccard similarity of each pair of store catchments that share businesses.

    A single spatial join of stores to businesses builds a few bitmaps per store position. The
    intersection size of two catchments is the popcount of the bitwise AND of their bitmaps;
    pairing a position with itself gives its catchment size.
    """
    stores = materialize(
        chain_stores(establishments, chain).select("id", *COORDINATE_COLUMNS)
    )
    store_positions = to_weighted_points(stores).withColumnRenamed("id", "spot")
    bitmaps = _build_neighbour_bitmaps(
        store_positions.drop("weight"),
        _non_chain_businesses(establishments, chain),
        Neighbourhood(SPHERE, radius),
    )
    popcount_expr = " + ".join(
        f"bit_count(bits{n} & other_bits{n})" for n in range(_BITMAP_WORDS)
    )
    intersections = materialize(
        balanced_join(
            repartition_for_parallelism(bitmaps),
            with_other_prefix(bitmaps, *_BLOCK),
            _BLOCK,
        )
        .filter("spot <= other_spot")
        .selectExpr(
            "spot",
            "other_spot",
            f"shiftleft(bigint({popcount_expr}), plane) AS n_shared",
        )
        .filter("n_shared > 0")
        .groupBy("spot", "other_spot")
        .agg(*sum_columns(["n_shared"]))
    )

    catchment_sizes = intersections.filter("spot = other_spot").join(
        store_positions, "spot"
    )
    stores_with_size = lookup_join(
        stores, catchment_sizes, COORDINATE_COLUMNS, weights=store_positions
    )
    stores_with_size = materialize(
        stores_with_size.selectExpr("spot", "struct(id, n_shared AS n) AS store")
    )
    with_first_store = balanced_join(intersections, stores_with_size, ["spot"])
    return (
        balanced_join(
            with_first_store,
            stores_with_size.toDF("other_spot", "second"),
            ["other_spot"],
        )
        .filter("store.id < second.id OR spot != other_spot")
        .selectExpr(
            "least(store, second) AS a", "greatest(store, second) AS b", "n_shared"
        )
        .selectExpr(
            "a.id AS store_a",
            "b.id AS store_b",
            "int(a.n) AS n_a",
            "int(b.n) AS n_b",
            "int(n_shared) AS n_shared",
            "n_shared / (a.n + b.n - n_shared) AS overlap",
        )
    )


def store_networks(
    stores: DataFrame, link_distance_m: float = 2 * CATCHMENT_RADIUS_M
) -> DataFrame:
    """Group stores into connected components, linking stores whose catchments intersect."""
    stores = stores.select("id", *COORDINATE_COLUMNS)
    neighbourhood = Neighbourhood(SPHERE, link_distance_m)
    positions = dbscan(to_weighted_points(stores), neighbourhood, min_pts=1)
    network_sizes = positions.groupBy("cluster_key").agg(
        *exprs("sum(weight) AS n_stores")
    )
    neighbour_counts = sum_neighbour_measures(
        positions.select(*COORDINATE_COLUMNS, "cluster_key"),
        positions,
        neighbourhood,
        ["weight"],
    )
    position_stats = lookup_join(
        materialize(neighbour_counts), network_sizes, ["cluster_key"]
    )
    return lookup_join(
        stores, position_stats, COORDINATE_COLUMNS, weights=positions
    ).selectExpr(
        "id",
        "cluster_key AS network_id",
        "int(n_stores) AS n_stores",
        "int(other_weight - 1) AS n_links",
    )


def _non_chain_businesses(establishments: DataFrame, chain: str) -> DataFrame:
    return establishments.filter(f"{HAS_VALID_POINT} AND NOT {in_chain(chain)}")


def _build_neighbour_bitmaps(
    store_positions: DataFrame, businesses: DataFrame, neighbourhood: Neighbourhood
) -> DataFrame:
    """Build a bitmap of neighbouring business positions per store position (``spot``) and block.

    Business counts are bit-sliced: a position appears in one ``plane`` for each set bit of its
    count, so all bits in a plane have the same weight.
    """
    business_positions = aggregate_by_position(
        prune_targets(
            businesses.select(*COORDINATE_COLUMNS), store_positions, neighbourhood
        )
    )
    bit_planes = (
        with_grid_cell(business_positions, neighbourhood)
        .selectExpr("*", "explode(sequence(0, length(bin(weight)) - 1)) AS plane")
        .filter("getbit(weight, plane) = 1")
        .selectExpr(*COORDINATE_COLUMNS, "cell AS tile", "plane")
    )
    ranked = materialize(
        with_rank(bit_planes, COORDINATE_COLUMNS, ["tile", "plane"]).drop("group_size")
    )
    word_index = f"other_rank DIV 64 % {_BITMAP_WORDS}"
    bit_mask = "shiftleft(1L, int(other_rank % 64))"
    block_key_exprs = (
        "other_tile tile",
        "other_plane plane",
        f"other_rank DIV {64 * _BITMAP_WORDS} block",
    )
    word_exprs = (
        f"bit_or(IF({word_index} = {n}, {bit_mask}, 0L)) AS bits{n}"
        for n in range(_BITMAP_WORDS)
    )
    neighbour_pairs = pairs_within(
        repartition_for_parallelism(store_positions), ranked, neighbourhood
    )
    return materialize(
        neighbour_pairs.groupBy("spot", *exprs(*block_key_exprs)).agg(
            *exprs(*word_exprs)
        )
    )


def _find_k_nearest(
    positions: DataFrame, targets: DataFrame, k: int, radius: float
) -> DataFrame:
    """Find each position's ``k`` nearest targets, ordered by distance in whole mm, then by id."""

    def top_k_per_position(df: DataFrame, order_by: str) -> DataFrame:
        rank_expr = f"row_number() OVER (PARTITION BY longitude, latitude ORDER BY {order_by}) AS place"
        return df.selectExpr("*", rank_expr).filter(f"place <= {k}")

    # Ties are broken by id, so only the k smallest target ids at each position can be selected.
    eligible = top_k_per_position(
        targets.selectExpr("id", *COORDINATE_COLUMNS, "ratingvalue", "1 AS weight"),
        "id",
    )
    eligible = materialize(eligible.drop("place"))
    candidates = (
        nearest_candidates(
            positions.select(*COORDINATE_COLUMNS), eligible, SPHERE, k, radius
        )
        .withColumnRenamed("other_ratingvalue", "ratingvalue")
        .selectExpr(
            *COORDINATE_COLUMNS,
            "other_id",
            "ratingvalue",
            f"{PAIR_DISTANCE_M} AS distance_m",
        )
    )
    return top_k_per_position(candidates, "floor(distance_m * 1000 + 0.5D), other_id")

"""Test salted, distance, nearest-neighbour and point-in-polygon joins against brute force."""

import math

import numpy as np
import pytest

from platemap.functions.spaces import SPHERE, PLANE, Neighbourhood
from platemap.operators import skew
from platemap.operators.containment import (
    Area,
    parse_areas,
    points_in_areas,
    sum_by_area,
)
from platemap.operators.nearest import nearest_candidates
from platemap.operators.neighbours import sum_neighbour_measures, pairs_within
from platemap.plans.catchments import catchment_rings
from platemap.plans.competition import catchment_overlap
from platemap.schemas import ESTABLISHMENTS
from tests import brute_force
from tests.building import POINTS_SCHEMA, make_business, make_df
from tests.comparing import assert_same_rows


def make_skewed_positions():
    """Generate points in and around a dense centre, across the antimeridian and near the North Pole."""
    rng = np.random.default_rng(7)
    positions = np.concatenate(
        [
            rng.normal((0, 52), 4e-4, (250, 2)),
            rng.normal((0, 52), 4e-3, (150, 2)),
            rng.normal((180, -60), 2e-3, (60, 2)),
            rng.uniform((-180, 89.995), (180, 90), (60, 2)),
        ]
    )
    positions[:, 0] = (positions[:, 0] + 180) % 360 - 180
    return positions


def make_points_df(spark, positions):
    return make_df(
        spark,
        POINTS_SCHEMA,
        [(n, *coords) for n, coords in enumerate(np.asarray(positions).tolist())],
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_join_with_hot_key_matches_builtin_join(spark, as_if_huge, how):
    df = spark.range(1200).selectExpr(
        "id", "elt(id % 3 + 1, 'hot', NULL, string(id % 7)) AS k"
    )
    lookup_df = make_df(
        spark,
        {"k": "string", "v": "int"},
        [("hot", 1), ("hot", 2), ("3", 3), (None, 4)],
    )
    joined = skew.lookup_join(df, lookup_df, ["k"], how)
    assert_same_rows(joined.collect(), df.join(lookup_df, "k", how).collect())


def test_balanced_join_distributes_two_sided_hot_key_across_partitions(
    spark, as_if_huge
):
    left, right = (
        spark.range(300).selectExpr(f"id {alias}", "IF(id < 200, 0, id) k")
        for alias in "ab"
    )
    pairs = skew.balanced_join(left, right, ["k"]).selectExpr(
        "*", "spark_partition_id() AS task"
    )
    pairs = pairs.toPandas()
    assert len(pairs) == len(pairs.drop_duplicates(["a", "b"])) == 200 * 200 + 100
    assert pairs["task"].value_counts().max() < len(pairs) / 2


def test_salts_all_hot_keys_regardless_of_count(spark, as_if_huge, monkeypatch):
    monkeypatch.setattr(skew, "HOT_ROWS", 3)
    df = spark.range(60_000).selectExpr("id", "id DIV 2 AS k")
    assert (
        skew.find_hot_keys(df, df, ["k"]).where("left_salts * right_salts > 1").count()
        == 30_000
    )


@pytest.mark.parametrize("radius", [0, 200, 3e7])
def test_pairs_within_returns_each_pair_exactly_once(spark, as_if_huge, radius):
    positions = make_skewed_positions()[::2]
    points = make_points_df(spark, positions)
    pairs = pairs_within(points, points, Neighbourhood(SPHERE, radius)).select(
        "id", "other_id"
    )
    expected = np.argwhere(brute_force.ground_distances(positions, positions) <= radius)
    assert sorted(map(list, pairs.collect())) == expected.tolist()


@pytest.mark.parametrize("band", [None, 0.001])
def test_neighbour_sums_are_exact_in_dense_cells(spark, as_if_huge, band):
    positions = make_skewed_positions()
    points = make_points_df(spark, positions)
    ids = np.arange(len(positions))
    neighbourhood = Neighbourhood(
        SPHERE, 200, own_distance="(100 + id % 2 * 100)", band=band
    )
    is_neighbour = (
        brute_force.ground_distances(positions, positions)
        <= (100 + ids % 2 * 100)[:, None]
    )
    is_neighbour &= (abs(positions[:, None] - positions) <= (band or math.inf)).all(
        axis=2
    )
    totals = sum_neighbour_measures(points, points, neighbourhood, ["id"]).select(
        "id", "other_id"
    )
    assert dict(totals.collect()) == dict(enumerate(is_neighbour @ ids))


@pytest.mark.parametrize(
    "space, measure, k, limit",
    [
        (SPHERE, brute_force.ground_distances, 1, math.inf),
        (PLANE, brute_force.flat_distances, 7, 0.01),
    ],
)
def test_nearest_candidates_include_k_nearest_neighbours(
    spark, as_if_huge, space, measure, k, limit
):
    targets = make_skewed_positions()[:400]
    probes = np.concatenate(
        [make_skewed_positions()[::3] * 0.999999, [(180, -52), (0, -90)]]
    )
    weighted_targets = make_points_df(spark, targets).selectExpr("*", "1 AS weight")
    candidates = nearest_candidates(
        make_points_df(spark, probes), weighted_targets, space, k, limit
    )
    pairs = [tuple(row) for row in candidates.select("id", "other_id").collect()]
    distances = measure(probes, targets)
    search_radii = np.minimum(np.sort(distances)[:, [k - 1]], limit)
    assert set(map(tuple, np.argwhere(distances <= search_radii).tolist())) <= set(
        pairs
    )
    assert len(pairs) == len(set(pairs)) < distances.size / 2


def test_single_neighbour_search_avoids_replicating_all_probes_to_every_grid(
    spark, monkeypatch
):
    input_counts = []

    def lookup_join_spy(df, *args):
        input_counts.append(df.count())
        return skew.lookup_join(df, *args)

    monkeypatch.setattr("platemap.operators.nearest.lookup_join", lookup_join_spy)
    probes, targets = np.split(
        np.random.default_rng(5).normal((0, 52), 0.05, (3600, 2)), [3000]
    )
    weighted_targets = make_points_df(spark, targets).selectExpr("*", "1 AS weight")
    candidates = nearest_candidates(
        make_points_df(spark, probes), weighted_targets, SPHERE, 1, math.inf
    )
    pairs = {tuple(row) for row in candidates.select("id", "other_id").collect()}
    assert (
        set(enumerate(brute_force.ground_distances(probes, targets).argmin(axis=1)))
        <= pairs
    )
    assert sum(input_counts) < len(probes)


@pytest.mark.parametrize("k", [1, 3])
def test_nearest_candidates_avoid_cross_join_with_distant_cluster(spark, as_if_huge, k):
    rng = np.random.default_rng(8)
    probes, targets = (
        rng.normal(centre, 1e-3, (500, 2)) for centre in [(10, -30), (0.3, 52.2)]
    )
    weighted_targets = make_points_df(spark, targets).selectExpr("*", "1 AS weight")
    candidates = nearest_candidates(
        make_points_df(spark, probes), weighted_targets, SPHERE, k, math.inf
    )
    pairs = [tuple(row) for row in candidates.select("id", "other_id").collect()]
    nearest = np.argsort(brute_force.ground_distances(probes, targets))[:, :k].tolist()
    assert {
        (probe, target) for probe, row in enumerate(nearest) for target in row
    } <= set(pairs)
    assert len(pairs) == len(set(pairs)) < 500 * 500 / 5


def test_containment_excludes_edges_vertices_and_holes(spark):
    area = Area.from_wkt(
        spark, "polygon((0 0, 4 0, 0 4, 0 0), (1 .2, 2 .2, 2 .8, 1 .8, 1 .2))"
    )
    positions = [
        (1, 1),
        (0.5, 0.2),
        (3, 3),
        (2, 2),
        (0, 0),
        (1, 0),
        (1.5, 0.5),
        (1.5, 0.8),
    ]
    assert [
        row.id for row in make_points_df(spark, positions).where(area.holds()).collect()
    ] == [0, 1]


@pytest.mark.parametrize(
    "wkt", ["POINT(1 1)", "POLYGON((0 0, 1 0, 1 1, 0 1))", "') OR true --"]
)
def test_rejects_invalid_viewport_wkt(spark, wkt):
    with pytest.raises(ValueError, match="not a usable"):
        Area.from_wkt(spark, wkt)


def test_area_join_and_sums_match_brute_force_across_polygon_sizes(spark, as_if_huge):
    base_ring = np.array(
        [(-1, -1), (1, -0.9), (0.1, 0.05), (1, 1), (-1.1, 1), (-1, -1)]
    )
    rings = [base_ring * scale + (0, 52) for scale in (0.001, 0.2, 30)]
    wkts = [f"POLYGON(({', '.join(f'{x} {y}' for x, y in ring)}))" for ring in rings]
    areas = parse_areas(
        make_df(spark, {"area": "int", "wkt": "string"}, enumerate(wkts)), "wkt"
    )
    rng = np.random.default_rng(3)
    positions = np.concatenate(
        [rng.normal((0, 52), scale, (200, 2)) for scale in (1e-3, 0.1, 9)]
    )
    points = make_points_df(spark, positions)
    is_inside = np.array(
        [brute_force.points_in_rings([ring], positions) for ring in rings]
    )

    pairs = points_in_areas(areas, ["area"], points).select("area", "id")
    assert sorted(map(list, pairs.collect())) == np.argwhere(is_inside).tolist()
    totals = sum_by_area(areas, "area", points, ["id"])
    assert dict(totals.collect()) == dict(
        enumerate(is_inside @ np.arange(len(positions)))
    )


def make_equator_businesses(spark, store_offsets, other_offsets):
    """Build businesses at offsets in metres east of (0, 0), with IDs from 1 and stores first."""
    named_offsets = [(offset, "Tavo X") for offset in store_offsets] + [
        (offset, None) for offset in other_offsets
    ]
    rows = [
        make_business(n, offset / 111_195.08, 0.0, name)
        for n, (offset, name) in enumerate(named_offsets, start=1)
    ]
    return make_df(spark, ESTABLISHMENTS, rows)


def make_skewed_businesses(spark):
    """Build one to five businesses per skewed position, making every ninth business a store."""
    positions = make_skewed_positions()
    positions = np.repeat(positions, np.arange(len(positions)) % 5 + 1, axis=0)
    is_store = np.arange(len(positions)) % 9 == 0
    rows = [
        make_business(n, *coords, "Tavo X" * (n % 9 == 0))
        for n, coords in enumerate(positions.tolist())
    ]
    distances = brute_force.ground_distances(positions[is_store], positions)
    return make_df(spark, ESTABLISHMENTS, rows), is_store, distances


def test_catchment_overlap_matches_known_values(spark):
    businesses = make_equator_businesses(
        spark, [0, 0, 300, 690], [-150, 150, 150, 150, 450, 880]
    )
    expected = [(1, 2, 4, 4, 4, 1.0), (1, 3, 4, 4, 3, 0.6), (2, 3, 4, 4, 3, 0.6)]
    assert_same_rows(catchment_overlap(businesses).collect(), expected)


def test_catchment_overlap_matches_brute_force_on_skewed_data(spark, as_if_huge):
    businesses, is_store, distances = make_skewed_businesses(spark)
    catchments = (distances[:, ~is_store] <= 200).astype(int)
    overlap_counts = (catchments @ catchments.T).tolist()
    expected = [
        (9 * a, 9 * b, overlap_counts[a][a], overlap_counts[b][b], overlap_counts[a][b])
        for a, b in np.argwhere(np.triu(overlap_counts, 1)).tolist()
    ]
    assert_same_rows(catchment_overlap(businesses).drop("overlap").collect(), expected)


def test_catchment_rings_match_known_values(spark):
    rings = catchment_rings(
        make_equator_businesses(spark, [0], [0, -99, 201, 499, -999, 1001])
    )
    expected = [(100, 2, 2), (200, 0, 2), (500, 2, 4), (1000, 1, 5)]
    assert_same_rows(
        rings.select("outer_m", "total_cnt", "within_cnt").collect(), expected
    )


def test_catchment_rings_match_brute_force_on_skewed_data(spark, as_if_huge):
    businesses, _, distances = make_skewed_businesses(spark)
    expected = [
        (9 * store_index, radius, count - 1)
        for radius in (100, 200, 500, 1000)
        for store_index, count in enumerate((distances <= radius).sum(axis=1).tolist())
    ]
    rings = catchment_rings(businesses).select("id", "outer_m", "within_cnt")
    assert_same_rows(rings.collect(), expected)

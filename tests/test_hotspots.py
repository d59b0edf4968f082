"""Test DBSCAN clusters and their outlines against brute-force reference implementations."""

import numpy as np
import pytest

from platemap import tasks
from platemap.checkpoints import materialize
from platemap.functions.spaces import SPHERE, PLANE, Neighbourhood
from platemap.operators import outlines
from platemap.operators.dbscan import to_weighted_points, dbscan
from platemap.operators.drawing import outlines_to_wkt
from platemap.plans import hotspots
from platemap.schemas import ESTABLISHMENTS, VIEWPORTS
from tests import brute_force
from tests.building import POINTS_SCHEMA, make_business, make_df
from tests.comparing import assert_same_rows


def get_cluster_labels(spark, positions, neighbourhood, min_pts):
    rows = [
        (n, *coords)
        for n, coords in enumerate(np.asarray(positions, dtype=float).tolist())
    ]
    clustered_points = dbscan(
        to_weighted_points(make_df(spark, POINTS_SCHEMA, rows)), neighbourhood, min_pts
    ).collect()
    labels = {
        (row.longitude, row.latitude): (row.is_core, row.cluster_key)
        for row in clustered_points
    }
    return [labels[row[1:]] for row in rows]


def test_shared_border_point_joins_first_cluster_without_merging_clusters(spark):
    positions = [(x, 0) for x in (0, 0.25, 0.5, 1, 2, 3, 3.5, 3.75, 4, 9)]
    labels = get_cluster_labels(spark, positions, Neighbourhood(PLANE, 1), 4)
    assert labels == [(True, 0)] * 4 + [(False, 0)] + [(True, 5)] * 4 + [(False, None)]


@pytest.mark.parametrize(
    "reach, measure",
    [
        (Neighbourhood(PLANE, 0.002), brute_force.flat_distances),
        (Neighbourhood(SPHERE, 222), brute_force.ground_distances),
    ],
)
def test_dbscan_matches_brute_force_on_dense_cells(spark, as_if_huge, reach, measure):
    rng = np.random.default_rng(11)
    dense_line = np.linspace(0, 0.002, 40)[:, None] + rng.normal(0, 1e-5, (40, 2))
    line_beyond_eps = dense_line + (0.00295, 0)
    line_at_eps = dense_line - (0.00283, 0)
    scattered = rng.uniform(-0.012, 0.012, (120, 2)) + (0, 0.0155)
    positions = np.concatenate(
        [dense_line, line_beyond_eps, line_at_eps, scattered, scattered[:9]]
    )
    positions = rng.permutation(positions)
    expected = brute_force.dbscan(measure(positions, positions) <= reach.distance, 5)
    assert get_cluster_labels(spark, positions, reach, 5) == expected


def test_outline_matches_brute_force_alpha_shape(spark, as_if_huge):
    rng = np.random.default_rng(2)
    alpha = 0.002
    margin = 0.0004
    angle = rng.uniform(0, 2 * np.pi, 70)
    radius = rng.uniform(0.003, 0.005, 70)
    ring_points = np.column_stack([radius * np.cos(angle), radius * np.sin(angle)])
    isolated_cluster = rng.normal((0.012, 0), 3e-4, (20, 2))
    outliers = [(0, 0.0085), (0, 0.012)]
    positions = np.concatenate([ring_points, isolated_cluster, outliers]) + (3, 50)
    triangles = list(brute_force.alpha_triangles(positions, alpha))
    expected_area = sum(
        abs(brute_force.signed_area_km2(triangle)) for triangle in triangles
    )

    members = make_df(
        spark, POINTS_SCHEMA, [(1, *coords) for coords in positions.tolist()]
    )
    members = members.withColumnRenamed("id", "g")
    edges = materialize(outlines.boundary_edges(members, alpha, ["g"]))
    assert outlines.outline_measures(edges, ["g"]).first().surface_km == pytest.approx(
        expected_area
    )

    wkt = outlines_to_wkt(edges, ["g"]).first().shape
    ring_areas = [
        brute_force.signed_area_km2(ring) for ring in brute_force.parse_rings(wkt)
    ]
    assert wkt.startswith("MULTIPOLYGON") and np.sign(ring_areas).tolist() == [1, 1, -1]
    assert sum(ring_areas) == pytest.approx(expected_area)

    query_positions = rng.uniform((2.993, 49.993), (3.014, 50.007), (1500, 2))
    query_points = make_df(
        spark,
        POINTS_SCHEMA,
        [(n, *coords) for n, coords in enumerate(query_positions.tolist())],
    )
    covered = outlines.find_covered_points(edges, query_points, margin, ["g"]).collect()
    within_margin = brute_force.distance_to_region(triangles, query_positions) <= margin
    assert sorted(row.id for row in covered) == np.flatnonzero(within_margin).tolist()


def test_approx_hotspots_stay_within_distance_tolerance(spark):
    positions = np.random.default_rng(4).uniform(0, 0.024, (600, 2))
    points = make_df(
        spark,
        POINTS_SCHEMA,
        [(n, *coords) for n, coords in enumerate(positions.tolist())],
    )
    result = hotspots.approx_hotspots(points).orderBy("id").toPandas()
    is_core = result["is_core"].to_numpy()
    labels = result["cluster_id"].to_numpy()
    distances = brute_force.flat_distances(positions, positions)
    within_eps = distances <= 0.00225
    within_tolerance = distances <= 0.0027
    same_cluster = labels == labels[:, None]

    assert (
        is_core[within_eps.sum(axis=1) >= 20].all()
        and not is_core[within_tolerance.sum(axis=1) < 20].any()
    )
    assert same_cluster[within_eps & is_core & is_core[:, None]].all()
    components = brute_force.connected_component_labels(
        within_tolerance & same_cluster & is_core & is_core[:, None]
    )
    assert is_core.any() and (components == labels)[is_core].all()
    assert not np.isnan(labels[(within_eps & is_core).any(axis=1)]).any()
    assert (
        (within_tolerance & same_cluster & is_core).any(axis=1)[~np.isnan(labels)].all()
    )


def make_collinear_points(spark, rows):
    """Build points on the equator from (id, longitude in thousandths of a degree) pairs."""
    return make_df(
        spark, POINTS_SCHEMA, [(point_id, x / 1000, 0.0) for point_id, x in rows]
    )


def test_parameter_sweep_matches_known_values(spark):
    points = make_collinear_points(spark, enumerate([0, 1, 2, 4, 5, 5, 20]))
    sweep = hotspots.hotspot_parameter_sweep(
        points, eps_microdeg=(2500, 1500), min_pts=(3, 4)
    )
    expected = [
        (1500, 3, 2, 4, 2, 1, 3),
        (1500, 4, 0, 0, 0, 7, 0),
        (2500, 3, 1, 6, 0, 1, 6),
        (2500, 4, 1, 2, 4, 1, 6),
    ]
    assert_same_rows(sweep.collect(), expected)


def test_parameter_sweep_matches_brute_force_on_skewed_data(spark, as_if_huge):
    positions = np.random.default_rng(3).standard_t(2, (400, 2)) / 1000
    points = make_df(
        spark,
        POINTS_SCHEMA,
        [(n, *coords) for n, coords in enumerate(positions.tolist())],
    )
    for eps, min_pts, *metrics in hotspots.hotspot_parameter_sweep(
        points, min_pts=(4, 40)
    ).collect():
        within_eps = brute_force.flat_distances(positions, positions) <= eps / 1e6
        is_core, labels = zip(*brute_force.dbscan(within_eps, min_pts))
        sizes = [labels.count(label) for label in set(labels) - {None}]
        noise_count = labels.count(None)
        assert metrics == [
            len(sizes),
            sum(is_core),
            sum(sizes) - sum(is_core),
            noise_count,
            max(sizes),
        ]


def test_hotspot_changes_report_cluster_split_and_added_point(spark):
    old_points = make_collinear_points(spark, enumerate(range(7)))
    new_points = make_collinear_points(
        spark, [(0, 0), (1, 1), (2, 2), (4, 4), (5, 5), (6, 6), (9, 7)]
    )
    changes = hotspots.hotspot_changes(
        old_points, new_points, hotspots.DbscanParams(0.0015, 3)
    )
    assert_same_rows(changes.collect(), [(1, 1, 3), (1, 2, 3), (1, 0, 1), (0, 2, 1)])


def test_viewport_clusters_and_outlines_use_only_visible_points(spark):
    corners = [(0, 0), (0.001, 0), (0, 0.001), (0.0012, 0.0011)]
    rows = [
        make_business(n, float(x), float(y), rating=1)
        for n, (x, y) in enumerate(corners)
    ]
    extents = [
        f"POLYGON((-1 -1, {x} -1, {x} 1, -1 1, -1 -1))" for x in (1, 0.0011, 0.0005)
    ]
    viewports = make_df(
        spark, VIEWPORTS, [(n, None, extents[n % 3], None) for n in range(4)]
    )
    params = hotspots.DbscanParams(min_pts=3)
    result = hotspots.viewport_hotspots(
        make_df(spark, ESTABLISHMENTS, rows), viewports, params
    ).collect()
    sizes = sorted((row.viewport_id, row.id, row.cnt) for row in result)
    assert sizes == [(0, 1, 4), (1, 1, 3), (3, 1, 4)]
    for row in result:
        ring = np.array(corners)[[0, 1, 3, 2, 0] if row.cnt == 4 else [0, 1, 2, 0]]
        brute_force.assert_buffered_by(row.shape, [ring], 50 / 111_195.08)
        assert row.surface_km == pytest.approx(brute_force.signed_area_km2(ring))


def test_cluster_contained_in_multiple_viewports_is_computed_once(spark, monkeypatch):
    input_counts = []

    def dbscan_spy(points, *args):
        input_counts.append(points.count())
        return dbscan(points, *args)

    monkeypatch.setattr(hotspots, "dbscan", dbscan_spy)
    corners = [(0, 0), (0.001, 0), (0, 0.001), (0.0012, 0.0011)]
    positions = [*((x + 0.5, y) for x, y in corners), *corners, (0.2, 0.2)]
    rows = [
        make_business(n, float(x), float(y), rating=1)
        for n, (x, y) in enumerate(positions)
    ]
    extents = [
        f"POLYGON((-1 -1, {x} -1, {x} 1, -1 1, -1 -1))" for x in (0.3, 0.5011, 1, 2)
    ]
    viewports = make_df(
        spark, VIEWPORTS, [(n, None, extent, None) for n, extent in enumerate(extents)]
    )
    params = hotspots.DbscanParams(min_pts=3)
    result = hotspots.viewport_hotspots(
        make_df(spark, ESTABLISHMENTS, rows), viewports, params
    )
    expected = [
        (0, 1, 4),
        (1, 1, 3),
        (1, 2, 4),
        (2, 1, 4),
        (2, 2, 4),
        (3, 1, 4),
        (3, 2, 4),
    ]
    assert_same_rows(result.select("viewport_id", "id", "cnt").collect(), expected)
    assert input_counts == [4 + 4 + 3]


def test_buffers_long_outline_and_scales_partitions_with_edge_count(spark, monkeypatch):
    monkeypatch.setattr(tasks, "_COSTLY_ROWS_PER_TASK", 5000)
    lower_boundary = np.array([(n / 1000, n % 2 / 5000) for n in range(20_000)])
    ring = np.concatenate(
        [lower_boundary, lower_boundary[::-1] + (0, 0.001), lower_boundary[:1]]
    )
    schema = dict.fromkeys(["x1", "y1", "x2", "y2"], "double")
    edges = make_df(
        spark, schema, np.hstack([ring[:-1], ring[1:]]).tolist()
    ).selectExpr("*", "1 g")
    edges = materialize(edges)
    shapes = outlines_to_wkt(edges, ["g"], margin=0.0005)
    assert shapes.rdd.getNumPartitions() == 8
    (buffered_ring,) = brute_force.parse_rings(shapes.first().shape)
    distances = brute_force.distance_to_region(
        [ring], buffered_ring[:: len(buffered_ring) // 40]
    )
    assert distances == pytest.approx(0.0005, rel=0.01)

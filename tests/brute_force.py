"""Brute-force reference implementations of the geometry algorithms, used as test oracles."""

import itertools
import re

import numpy as np

EARTH_RADIUS_M = 6_371_008.8


def ground_distances(a, b):
    """Return pairwise great-circle distances in metres between two (longitude, latitude) arrays."""
    (lon_a, lat_a), (lon_b, lat_b) = (
        np.radians(a).T[:, :, None],
        np.radians(b).T[:, None, :],
    )
    lon_term = np.cos(lat_a) * np.cos(lat_b) * np.sin((lon_b - lon_a) / 2) ** 2
    haversine = np.minimum(np.sin((lat_b - lat_a) / 2) ** 2 + lon_term, 1)
    return 2 * EARTH_RADIUS_M * np.arcsin(np.sqrt(haversine))


def flat_distances(a, b):
    """Return pairwise Euclidean distances in degrees."""
    return np.sqrt(((np.asarray(a)[:, None] - np.asarray(b)[None]) ** 2).sum(axis=2))


def connected_component_labels(adjacency):
    """Label each node with its smallest reachable node, given a symmetric adjacency matrix."""
    labels = np.arange(len(adjacency))
    while True:
        new_labels = np.minimum(
            labels, np.where(adjacency, labels, len(labels)).min(axis=1)
        )
        if (new_labels == labels).all():
            return labels
        labels = new_labels


def dbscan(adjacency, min_pts):
    """Return each point's core flag and cluster label (smallest core index, or None for noise)."""
    is_core = adjacency.sum(axis=1) >= min_pts
    labels = connected_component_labels(adjacency & is_core & is_core[:, None])
    return [
        (bool(c), min(labels[row & is_core].tolist(), default=None))
        for c, row in zip(is_core, adjacency)
    ]


def alpha_triangles(points, alpha):
    """Yield the Delaunay triangles with a circumradius of at most ``alpha``."""
    for a, b, c in itertools.combinations(points, 3):
        sides = np.array([b - a, c - a])
        if abs(sides).max() <= 2 * alpha:
            centre = np.linalg.solve(2 * sides, (sides**2).sum(axis=1))
            radius = np.hypot(*centre)
            if radius <= alpha and np.hypot(*(points - a - centre).T).min() > radius * (
                1 - 1e-9
            ):
                yield np.array([a, b, c, a])


def parse_rings(wkt):
    """Parse a WKT polygon or multipolygon into its closed rings."""
    ring_texts = re.findall(r"\(\s*([^()\s][^()]*)\)", wkt)
    return [
        np.array([vertex.split() for vertex in text.split(",")], dtype=float)
        for text in ring_texts
    ]


def signed_area_km2(ring):
    """Return the spherical area of a closed ring, positive if it is counter-clockwise."""
    lon = np.radians(ring[:, 0])
    sin_lat = np.sin(np.radians(ring[:, 1]))
    sin_lat = sin_lat - sin_lat[0]
    return float(
        -(np.diff(lon) * (sin_lat[1:] + sin_lat[:-1])).sum() * EARTH_RADIUS_M**2 / 2e6
    )


def _edges(rings):
    return np.concatenate([r[:-1] for r in rings]), np.concatenate(
        [r[1:] for r in rings]
    )


def _cross(u, v):
    return u[..., 0] * v[..., 1] - u[..., 1] * v[..., 0]


def points_in_rings(rings, points):
    """Return a mask of the points inside the rings, using the even-odd rule."""
    a, b = _edges(rings)
    y = points[:, None, 1]
    on_left = _cross(b - a, points[:, None] - a) > 0
    crossings = ((a[:, 1] > y) != (b[:, 1] > y)) & (on_left == (b[:, 1] > a[:, 1]))
    return crossings.sum(axis=1) % 2 == 1


def distance_to_region(rings, points):
    """Return each point's distance to the nearest edge, or 0 if it is inside the rings."""
    a, b = _edges(rings)
    direction, offset = b - a, points[:, None] - a
    projection = (offset * direction).sum(axis=2) / np.maximum(
        (direction**2).sum(axis=1), 1e-300
    )
    edge_distances = np.linalg.norm(
        offset - projection.clip(0, 1)[..., None] * direction, axis=2
    ).min(axis=1)
    return np.where(points_in_rings(rings, points), 0, edge_distances)


def rings_cross(rings):
    """Return whether any two edges properly intersect."""
    a, b = _edges(rings)
    straddles = _cross(b - a, a[:, None] - a) * _cross(b - a, b[:, None] - a) < 0
    return bool((straddles & straddles.T).any())


def assert_buffered_by(wkt, rings, margin):
    """Assert ``wkt`` has closed, non-crossing rings and buffers ``rings`` by ``margin`` +/- 1%."""
    buffered = parse_rings(wkt)
    assert all((ring[0] == ring[-1]).all() for ring in buffered) and not rings_cross(
        buffered
    )
    a, b = _edges(buffered)
    boundary_points = np.concatenate([a, (a + b) / 2])
    assert np.allclose(
        distance_to_region(rings, boundary_points), margin, rtol=0.01, atol=0
    )
    rng = np.random.default_rng(1)
    samples = rng.uniform(a.min(axis=0) - margin, a.max(axis=0) + margin, (400, 2))
    samples = np.concatenate(
        [samples, *(r + rng.normal(0, margin, r.shape) for r in rings), *rings]
    )
    distances = distance_to_region(rings, samples)
    covered = points_in_rings(buffered, samples)
    assert (
        covered[distances < 0.99 * margin].all()
        and not covered[distances > 1.01 * margin].any()
    )

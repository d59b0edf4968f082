"""Geometry operations on plain arrays, and conversion to and from WKT.

A *ring* is a closed array of ``struct<x, y>`` in degrees, longitude first. A *polygon* is an
array of rings: the exterior followed by any holes. *Polygons* (a multipolygon) is an array of those.
"""

import math

from platemap.functions.geodesy import (
    edge_area_km2,
    coordinates_in_range,
    mercator_y_to_latitude,
    mercator_x_to_longitude,
)
from platemap.functions.sql import double, string
from platemap.functions.text import DECIMAL

MAX_WKT_LENGTH = 400
BOUNDS = ("xmin", "xmax", "ymin", "ymax")

# Rounded corners are approximated by chords that stay within 0.25% of the buffer distance.
ARC_STEP = math.pi / 24

# Matches 2D POLYGON and MULTIPOLYGON WKT whose rings have four or more vertices.
_VERTEX = rf"\s*{DECIMAL}\s+{DECIMAL}\s*"
_RING = rf"\s*\({_VERTEX}(?:,{_VERTEX}){{3,}}\)\s*"
_POLYGON = rf"\s*\({_RING}(?:,{_RING})*\)\s*"
_WKT = rf"(?i)\A\s*(?:POLYGON{_POLYGON}|MULTIPOLYGON\s*\({_POLYGON}(?:,{_POLYGON})*\)\s*)\z"


def usable_polygons(wkt: str) -> str:
    """Parse ``wkt`` into an array of one multipolygon, or an empty array if it is invalid.

    Valid WKT is well-formed, within the length limit, and has closed rings with in-range
    coordinates. ``explode`` thus parses and filters in one step; a separate filter would parse again.
    """
    polygon_separator = string(r"\)\s*\)\s*,")
    ring_pattern = string(r"\(\s*([-+.\d][^()]*)")
    vertex_pattern = string(r"(\S+)\s+(\S+)")
    x, y = (
        f"double(regexp_extract(vertex, {vertex_pattern}, {group}))" for group in (1, 2)
    )
    ring = f"transform(split(ring, ','), vertex -> struct({x} AS x, {y} AS y))"
    polygon = f"transform(regexp_extract_all(part, {ring_pattern}), ring -> {ring})"
    parsed = (
        f"CASE WHEN length({wkt}) <= {MAX_WKT_LENGTH} AND {wkt} RLIKE {string(_WKT)}"
        f" THEN transform(split({wkt}, {polygon_separator}), part -> {polygon}) END"
    )
    is_valid_ring = f"ring[0] = element_at(ring, -1) AND forall(ring, p -> {coordinates_in_range('p.x', 'p.y')})"
    return f"filter(array({parsed}), parts -> forall(flatten(parts), ring -> {is_valid_ring}))"


def bounds(vertices: str) -> dict[str, str]:
    """Return the ``xmin``, ``xmax``, ``ymin`` and ``ymax`` columns for an array of vertices."""
    return {name: f"array_{name[1:]}({vertices}.{name[0]})" for name in BOUNDS}


def wkt_bounds(wkt: str) -> dict[str, str]:
    """Extract the ``bounds`` of valid WKT without a full parse, so literals are constant-folded."""
    vertex_pattern = string(r"([-+.\d][^\s(),]*)\s+([^\s(),]+)")
    coordinates = {
        axis: f"try_cast(regexp_extract_all({wkt}, {vertex_pattern}, {group}) AS array<double>)"
        for group, axis in enumerate("xy", start=1)
    }
    return {name: f"array_{name[1:]}({coordinates[name[0]]})" for name in BOUNDS}


def ring_area_km2(ring: str) -> str:
    """Compute the spherical area of a ring, regardless of winding order."""
    edge_coords = (
        f"{ring}[{index}].{axis}" for index in ("i - 1", "i") for axis in "xy"
    )
    edge_area = edge_area_km2(*edge_coords, base_latitude=f"{ring}[0].y")
    return f"abs(aggregate(sequence(1, size({ring}) - 1), 0D, (area, i) -> area + {edge_area}))"


def polygons_area_km2(polygons: str) -> str:
    """Compute the total spherical area of the exterior rings minus their holes."""
    signed_areas = (
        f"transform(part, (ring, n) -> IF(n = 0, 1, -1) * {ring_area_km2('ring')})"
    )
    return f"aggregate(flatten(transform({polygons}, part -> {signed_areas})), 0D, (a, b) -> a + b)"


def polygon_edges(polygons: str) -> str:
    """Return all edges as ``struct<x1, y1, x2, y2>``, lower end first to ignore winding order."""

    def make_edge(lower: str, upper: str) -> str:
        return f"struct({lower}.x AS x1, {lower}.y AS y1, {upper}.x AS x2, {upper}.y AS y2)"

    a, b = "ring[i - 1]", "ring[i]"
    upward_edge = f"IF({a}.y <= {b}.y, {make_edge(a, b)}, {make_edge(b, a)})"
    ring_edges = f"transform(sequence(1, size(ring) - 1), i -> {upward_edge})"
    return f"flatten(transform(flatten({polygons}), ring -> {ring_edges}))"


def is_rectangle(edges: str) -> str:
    """Check whether the edges form an axis-aligned rectangle."""
    vertical_xs = (
        f"array_distinct(filter({edges}, e -> e.x1 = e.x2 AND e.y1 != e.y2).x1)"
    )
    horizontal_ys = (
        f"array_distinct(filter({edges}, e -> e.y1 = e.y2 AND e.x1 != e.x2).y1)"
    )
    return (
        f"(size({edges}) = 4 AND size({vertical_xs}) = 2 AND size({horizontal_ys}) = 2)"
    )


def contains_point(edges: str, x: str = "longitude", y: str = "latitude") -> str:
    """Build a point-in-polygon test using the even-odd rule; boundary points are outside."""
    cross_product = f"((e.x2 - e.x1) * ({y} - e.y1) - (e.y2 - e.y1) * ({x} - e.x1))"
    parity_update = (
        f"CASE WHEN {y} < e.y1 OR {y} > e.y2 THEN inside"
        f" WHEN {cross_product} > 0 THEN inside != ({y} < e.y2)"
        f" WHEN {cross_product} < 0 OR {x} < least(e.x1, e.x2) OR {x} > greatest(e.x1, e.x2) THEN inside"
        " END"
    )
    return f"coalesce(aggregate({edges}, false, (inside, e) -> {parity_update}), false)"


def ring_corners(ring: str) -> str:
    """Return each corner's ``x``, ``y``, incoming ``heading`` and counter-clockwise ``turn``."""
    previous = f"{ring}[pmod(i - 1, size({ring}) - 1)]"
    in_x, in_y = (f"(p.{axis} - {previous}.{axis})" for axis in "xy")
    out_x, out_y = (f"({ring}[i + 1].{axis} - p.{axis})" for axis in "xy")
    turn = f"atan2({in_x} * {out_y} - {in_y} * {out_x}, {in_x} * {out_x} + {in_y} * {out_y})"
    corner = (
        f"struct(p.x AS x, p.y AS y, atan2({in_y}, {in_x}) AS heading, {turn} AS turn)"
    )
    return f"transform(slice({ring}, 1, size({ring}) - 1), (p, i) -> {corner})"


def is_convex(corners: str) -> str:
    """Check that all corners turn the same way, none reverses, and they total one revolution."""
    total_turn = f"aggregate({corners}, 0D, (total, c) -> total + c.turn)"
    same_direction = (
        f"forall({corners}, c -> c.turn * {corners}[0].turn > 0 AND abs(c.turn) < pi())"
    )
    return f"({same_direction} AND abs({total_turn}) < 3 * pi())"


def buffer_convex_ring(corners: str, distance: float) -> str:
    """Buffer a convex ring by ``distance`` with round joins; the result is counter-clockwise."""
    steps = f"ceil(abs(c.turn) / {double(ARC_STEP)})"
    normal_angle = f"c.heading - signum(c.turn) * pi() / 2 + c.turn * step / {steps}"
    x, y = (
        f"c.{axis} + {double(distance)} * {fn}({normal_angle})"
        for axis, fn in (("x", "cos"), ("y", "sin"))
    )
    arc = f"transform(sequence(0, {steps}), step -> struct({x} AS x, {y} AS y))"
    closed_ring = "array_append(path, path[0])"
    ccw_ring = f"IF({corners}[0].turn > 0, {closed_ring}, reverse({closed_ring}))"
    return f"transform(array(flatten(transform({corners}, c -> {arc}))), path -> {ccw_ring})[0]"


def regular_ring(
    x: str, y: str, radius: str, sides: int, start_degrees: float = 0
) -> str:
    """Build a regular counter-clockwise ring in Web Mercator metres and convert it to degrees."""
    start_angle = double(math.radians(start_degrees))
    step = double(2 * math.pi / sides)
    angle = f"{start_angle} + corner % {sides} * {step}"
    longitude = mercator_x_to_longitude(f"{x} + {radius} * cos({angle})")
    latitude = mercator_y_to_latitude(f"{y} + {radius} * sin({angle})")
    return f"transform(sequence(0, {sides}), corner -> struct({longitude} AS x, {latitude} AS y))"


def ring_wkt(ring: str) -> str:
    """Format a ring as a WKT ``POLYGON``."""
    vertices = f"array_join(transform({ring}, p -> concat(p.x, ' ', p.y)), ', ')"
    return f"concat('POLYGON((', {vertices}, '))')"


def ring_summary(ring: str) -> dict[str, str]:
    """Return the map layer columns for a ring: WKT, bounds and spherical area."""
    return {"shape": ring_wkt(ring), **bounds(ring), "area_km2": ring_area_km2(ring)}


def point_wkt(x: str, y: str) -> str:
    """Format a point as WKT with coordinates that round-trip exactly."""
    return f"concat('POINT(', {x}, ' ', {y}, ')')"

"""Distances, areas and the Web Mercator projection, on a spherical Earth."""

from platemap.functions.sql import double

EARTH_RADIUS_M = 6_371_008.8
MERCATOR_RADIUS_M = 6_378_137.0
METRES_PER_DEGREE = 111_195.08

# Spatial reference ids: planar degrees (used for stored points) and Web Mercator metres.
FLAT_DEGREES_SRID = 1000004326
MERCATOR_SRID = 3857


def coordinates_in_range(
    longitude: str = "longitude", latitude: str = "latitude"
) -> str:
    """Check whether the coordinates are in range; false for NaN, and never true for null."""
    return f"({longitude} BETWEEN -180 AND 180 AND {latitude} BETWEEN -90 AND 90)"


def ground_distance(lon_a: str, lat_a: str, lon_b: str, lat_b: str) -> str:
    """Compute the great-circle distance in metres using the haversine formula."""
    haversine = (
        f"pow(sin(radians({lat_b} - {lat_a}) / 2), 2)"
        f" + cos(radians({lat_a})) * cos(radians({lat_b}))"
        f" * pow(sin(radians({lon_b} - {lon_a}) / 2), 2)"
    )
    return f"({double(2 * EARTH_RADIUS_M)} * asin(sqrt(least({haversine}, 1D))))"


def edge_area_km2(x1: str, y1: str, x2: str, y2: str, base_latitude: str) -> str:
    """Compute an edge's contribution to the area on its left (Chamberlain and Duquette, 2007).

    ``base_latitude`` cancels out over closed rings; a nearby value keeps small areas precise.
    """
    heights = (
        f"sin(radians({y1})) + sin(radians({y2})) - 2 * sin(radians({base_latitude}))"
    )
    return f"(radians({x1} - {x2}) * ({heights}) * {double(EARTH_RADIUS_M**2 / 2e6)})"


def is_projectable(latitude: str = "latitude") -> str:
    """Check whether Web Mercator is defined at this latitude; it is undefined at the poles."""
    return f"({latitude} > -90 AND {latitude} < 90)"


def mercator_x(longitude: str = "longitude") -> str:
    """Convert a longitude to a Web Mercator easting in metres."""
    return f"({double(MERCATOR_RADIUS_M)} * radians({longitude}))"


def mercator_y(latitude: str = "latitude") -> str:
    """Convert a latitude to a Web Mercator northing in metres."""
    return (
        f"({double(MERCATOR_RADIUS_M)} * ln(tan(pi() / 4 + radians({latitude}) / 2)))"
    )


def mercator_x_to_longitude(x: str) -> str:
    """Convert a Web Mercator easting to a longitude, without wrapping at the antimeridian."""
    return f"degrees(({x}) / {double(MERCATOR_RADIUS_M)})"


def mercator_y_to_latitude(y: str) -> str:
    """Convert a Web Mercator northing to a latitude."""
    return f"degrees(2 * atan(exp(({y}) / {double(MERCATOR_RADIUS_M)})) - pi() / 2)"

"""Build WKT geometry columns. Coordinates are passed to Python workers as flat Arrow buffers.

A geometry whose intersections cannot be resolved becomes null instead of failing the job.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platemap.functions import shapes
from platemap.functions.sql import exprs
from platemap.operators import rings
from platemap.tasks import estimate_task_count


def outlines_to_wkt(
    edges: DataFrame, group_keys: Sequence[str], margin: float = 0
) -> DataFrame:
    """Convert materialized outline edges to one WKT ``shape`` per group, buffered by ``margin`` degrees.

    A task collects only an outline's edges, which have to fit in its single output row anyway.
    """

    @F.arrow_udf("string")
    def to_wkt_udf(outlines: pa.Array) -> pa.Array:
        wkts = [
            _try_draw(rings.outline_wkt, outline, margin)
            for outline in _to_complex_points(outlines)
        ]
        return pa.array(wkts, pa.string())

    grouped_edges = (
        edges.repartition(
            estimate_task_count(edges.sparkSession, edges.count()), *group_keys
        )
        .groupBy(*group_keys)
        .agg(
            *exprs("flatten(sort_array(collect_list(array(x1, y1, x2, y2)))) AS edges")
        )
    )
    return grouped_edges.select(*group_keys, to_wkt_udf("edges").alias("shape"))


def buffer_areas(areas: DataFrame, key: str, margin: float) -> DataFrame:
    """Buffer ``polygons`` by ``margin``, returning ``key``, the WKT ``shape`` and ``added_km2``.

    Most viewports are a single convex ring, which cannot self-intersect when buffered, so they are
    handled with SQL expressions. Only the remaining geometries need a Python UDF.
    """
    exterior_ring = "polygons[0][0]"
    with_corners = areas.selectExpr(
        key, "polygons", f"{shapes.ring_corners(exterior_ring)} AS corners"
    )
    is_convex = f"(size(flatten(polygons)) = 1 AND {shapes.is_convex('corners')})"
    added_area = (
        f"{shapes.ring_area_km2('ring')} - {shapes.ring_area_km2(exterior_ring)}"
    )
    convex_areas = (
        with_corners.filter(is_convex)
        .selectExpr("*", f"{shapes.buffer_convex_ring('corners', margin)} AS ring")
        .selectExpr(
            key, f"{shapes.ring_wkt('ring')} AS shape", f"{added_area} AS added_km2"
        )
    )
    non_convex_areas = with_corners.filter(f"NOT {is_convex}").withColumn(
        "grown", _buffer_rings("flatten(polygons)", margin)
    )
    return convex_areas.union(non_convex_areas.select(key, "grown.*"))


def _buffer_rings(closed_rings: str, margin: float) -> Column:
    """Buffer the even-odd interior of closed rings, returning a ``shape`` and ``added_km2`` struct."""

    @F.arrow_udf("shape string, added_km2 double")
    def buffer_udf(areas: pa.Array) -> pa.Array:
        open_rings = (ring[:-1] for ring in _to_complex_points(areas.flatten()))
        buffered = [
            _try_draw(
                rings.grown_area, [next(open_rings) for _ in range(ring_count)], margin
            )
            for ring_count in areas.value_lengths().to_pylist()
        ]
        return pa.array(
            buffered, pa.struct({"shape": pa.string(), "added_km2": pa.float64()})
        )

    flat_coordinates = f"transform({closed_rings}, ring -> flatten(transform(ring, p -> array(p.x, p.y))))"
    return buffer_udf(F.expr(flat_coordinates))


def _to_complex_points(coordinates: pa.ListArray) -> list[np.ndarray]:
    """Convert lists of interleaved x and y values to complex arrays that share one buffer."""
    end_offsets = np.cumsum(coordinates.value_lengths().to_numpy()) // 2
    return np.split(coordinates.flatten().to_numpy().view(complex), end_offsets)[:-1]


def _try_draw[T](
    build_fn: Callable[..., T], geometry: object, margin: float
) -> T | None:
    try:
        return build_fn(geometry, margin)
    except ArithmeticError:
        return None

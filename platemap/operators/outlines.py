"""Concave outlines (alpha shapes; Edelsbrunner et al., 1983) of groups of points.

An outline is the union of the Delaunay triangles whose circumradius is at most ``alpha``. It is
computed without triangulating and without collecting a group into one task. A disc of radius
``alpha`` is pivoted around each point, and every neighbour blocks an arc of directions. A *gap* is
an unblocked angular interval; the neighbour that ends it is the next vertex of the outline.

Outlines are stored as tables of directed edges ``(x1, y1, x2, y2)`` with the interior on the left.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from platemap.checkpoints import materialize
from platemap.functions.businesses import COORDINATE_COLUMNS
from platemap.functions.geodesy import edge_area_km2
from platemap.functions.spaces import PLANE, Neighbourhood
from platemap.functions.sql import double, exprs, squared
from platemap.operators.neighbours import with_grid_cell, pairs_within_by_cell
from platemap.operators.skew import balanced_join
from platemap.tasks import repartition_for_parallelism, estimate_task_count

# Unless the input is small, neighbours are processed in growing batches, starting with a small
# random sample. Most points are fully blocked early and drop out of the later joins.
ONE_WAVE_PAIRS = 2_000_000
FIRST_WAVE_PER_CELL = 32
BATCH_GROWTH_FACTOR = 8

# Rows per point when estimating the task count, since a task sorts all arcs around its points.
_ROWS_PER_POSITION = 8


def boundary_edges(
    points: DataFrame, alpha: float, group_cols: Sequence[str]
) -> DataFrame:
    """Return each group's outline edges. ``points`` must be distinct and materialized."""
    neighbourhood = Neighbourhood(PLANE, 2 * alpha)
    points = points.select(*group_cols, *COORDINATE_COLUMNS)
    cell_counts = (
        with_grid_cell(points, neighbourhood, group_cols).groupBy("cell").count()
    )
    stats = cell_counts.selectExpr("sum(count)", "max(count)", "sum(pow(count, 2))")
    num_points, max_per_cell, num_pairs = stats.first()
    num_partitions = estimate_task_count(
        points.sparkSession, _ROWS_PER_POSITION * (num_points or 0)
    )
    extra_batches = 0
    if num_points and num_pairs > ONE_WAVE_PAIRS and max_per_cell > FIRST_WAVE_PER_CELL:
        extra_batches = math.ceil(
            math.log(max_per_cell / FIRST_WAVE_PER_CELL, BATCH_GROWTH_FACTOR)
        )

    gaps = points.selectExpr(
        "*",
        "-pi() AS gap_from",
        "pi() AS gap_to",
        "double(NULL) AS x2",
        "double(NULL) AS y2",
    )
    hash_bucket = (
        f"pmod(xxhash64(longitude, latitude), {BATCH_GROWTH_FACTOR**extra_batches})"
    )
    for batch in range(extra_batches + 1):
        bucket_end = BATCH_GROWTH_FACTOR**batch
        batch_points = points.filter(
            f"{hash_bucket} >= {bucket_end // BATCH_GROWTH_FACTOR} AND {hash_bucket} < {bucket_end}"
        )
        gaps = with_grid_cell(
            materialize(gaps) if batch else gaps, neighbourhood, group_cols
        )
        gaps = gaps.repartition(num_partitions, "cell")
        pairs = pairs_within_by_cell(
            gaps,
            batch_points,
            neighbourhood,
            group_cols,
            num_partitions,
            may_crowd=extra_batches > 1,
        )
        gaps = _subtract_blocked_arcs(gaps, pairs, alpha, group_cols)

    # Drop edges found in both directions, as they have no triangle on either side.
    endpoints = "struct(longitude AS x, latitude AS y), struct(x2 AS x, y2 AS y)"
    return (
        gaps.filter("x2 IS NOT NULL")
        .groupBy(*group_cols, *exprs(f"least({endpoints})", f"greatest({endpoints})"))
        .agg(
            *exprs("count(*) AS sides", "min(longitude) AS x1", "min(latitude) AS y1"),
            *exprs("min(x2) AS x2", "min(y2) AS y2"),
        )
        .filter("sides = 1")
        .select(*group_cols, "x1", "y1", "x2", "y2")
    )


def _subtract_blocked_arcs(
    gaps: DataFrame, pairs: DataFrame, alpha: float, group_cols: Sequence[str]
) -> DataFrame:
    """Return the gaps that remain after subtracting the arcs blocked by the paired neighbours."""
    gap_keys = [*COORDINATE_COLUMNS, "cell", *group_cols, "gap_from"]
    dx = "other_longitude - longitude"
    dy = "other_latitude - latitude"
    arcs = (
        pairs.filter(f"{dx} != 0 OR {dy} != 0")
        .selectExpr(
            "*",
            f"atan2({dy}, {dx}) AS bearing",
            f"acos(least(sqrt({squared(dx)} + {squared(dy)}) / {double(2 * alpha)}, 1D)) AS half",
        )
        .selectExpr(
            "*",
            "explode(array(bearing, bearing - IF(bearing > 0, 2, -2) * pi())) AS mid",
        )
        .filter("mid - half <= gap_to AND mid + half >= gap_from")
        .selectExpr(
            *gap_keys,
            "mid - half AS arc_from",
            "mid + half AS arc_to",
            "other_longitude AS x2",
            "other_latitude AS y2",
        )
    )
    sentinel_arcs = gaps.selectExpr(
        *gap_keys, "gap_to AS arc_from", "double('inf') AS arc_to", "x2", "y2"
    )
    blocked_until = (
        f"max(arc_to) OVER (PARTITION BY {', '.join(gap_keys)}"
        " ORDER BY arc_from, arc_to ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    return (
        arcs.unionByName(sentinel_arcs)
        .selectExpr(
            *group_cols,
            *COORDINATE_COLUMNS,
            f"greatest(gap_from, {blocked_until}) AS gap_from",
            "arc_from AS gap_to",
            "x2",
            "y2",
        )
        .filter("gap_from < gap_to")
    )


def outline_measures(edges: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute each outline's ground area (``surface_km``) and bounding box."""
    area = edge_area_km2("x1", "y1", "x2", "y2", base_latitude="0D")
    return edges.groupBy(*group_cols).agg(
        *exprs(f"double(sum(CAST({area} AS decimal(28, 20)))) AS surface_km"),
        *exprs(
            "min(x1) AS xmin", "max(x1) AS xmax", "min(y1) AS ymin", "max(y1) AS ymax"
        ),
    )


def find_covered_points(
    edges: DataFrame, points: DataFrame, margin: float, group_cols: Sequence[str]
) -> DataFrame:
    """Return the distinct points inside or within ``margin`` of each outline, with its group keys.

    The interior is filled with scanlines less than ``2 * margin`` apart. A point is then covered if
    and only if it is within ``margin`` of an edge or scanline, which a grid join can test.
    """
    segments = edges.unionByName(_build_scanlines(edges, 1.5 * margin, group_cols))
    cell_size = double(8 * margin)
    padding = double(1.001 * margin)
    for axis in "xy":
        first_cell = f"floor((least({axis}1, {axis}2) - {padding}) / {cell_size})"
        last_cell = f"floor((greatest({axis}1, {axis}2) + {padding}) / {cell_size})"
        segments = segments.selectExpr(
            "*", f"explode(sequence({first_cell}, {last_cell})) AS grid_{axis}"
        )
    point_cells = repartition_for_parallelism(points).selectExpr(
        "*",
        f"floor(longitude / {cell_size}) AS grid_x",
        f"floor(latitude / {cell_size}) AS grid_y",
    )
    dot_product = "(longitude - x1) * (x2 - x1) + (latitude - y1) * (y2 - y1)"
    fraction = f"try_divide({dot_product}, {squared('x2 - x1')} + {squared('y2 - y1')})"
    fraction = f"greatest(0D, least(1D, {fraction}))"
    dx = f"longitude - x1 - {fraction} * (x2 - x1)"
    dy = f"latitude - y1 - {fraction} * (y2 - y1)"
    return (
        balanced_join(point_cells, segments, ["grid_x", "grid_y"])
        .filter(f"pow({dx}, 2) + pow({dy}, 2) <= {double(margin * margin)}")
        .select(*group_cols, *points.columns)
        .distinct()
    )


def _build_scanlines(
    edges: DataFrame, spacing: float, group_cols: Sequence[str]
) -> DataFrame:
    """Build horizontal segments across each outline's interior, ``spacing`` degrees apart."""
    step = double(spacing)
    line_indices = (
        f"sequence(floor(least(y1, y2) / {step}), ceil(greatest(y1, y2) / {step}))"
    )
    scanline_window = f"OVER (PARTITION BY {', '.join(group_cols)}, line ORDER BY x)"
    return (
        edges.selectExpr("*", f"explode({line_indices}) AS line")
        .selectExpr("*", f"line * {step} AS y")
        .filter("(y1 <= y) != (y2 <= y)")
        .selectExpr(
            *group_cols, "line", "y", "x1 + (y - y1) / (y2 - y1) * (x2 - x1) AS x"
        )
        .selectExpr(
            "*",
            f"row_number() {scanline_window} AS nth",
            f"lead(x) {scanline_window} AS next_x",
        )
        .filter("nth % 2 = 1 AND next_x IS NOT NULL")
        .selectExpr(*group_cols, "x AS x1", "y AS y1", "next_x AS x2", "y AS y2")
    )

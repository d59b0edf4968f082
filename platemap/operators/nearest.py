"""Exact k-nearest-neighbour search that handles skewed point density.

Targets are counted on a multi-resolution grid pyramid. The smallest cell around a probe that
contains ``k`` targets gives an upper bound on its search distance, and the probe is joined at the
grid level that fits that bound: metres in a dense centre, hundreds of kilometres for an outlier.

When ``k`` is 1, the previous and next targets on a Z-order curve usually give a tighter bound,
and avoid replicating the probe for every grid level.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platemap.checkpoints import materialize, materialize_for_join
from platemap.functions.businesses import COORDINATE_COLUMNS
from platemap.functions.spaces import MetricSpace
from platemap.functions.sql import array, double, exprs, aliased
from platemap.operators.neighbours import (
    MAX_SPLITS,
    SPLIT_FACTOR,
    with_other_prefix,
    promote_boxes_to_cells,
)
from platemap.operators.skew import (
    find_hot_keys,
    lookup_join,
    find_quadratic_keys,
    salted_join,
)
from platemap.tasks import repartition_for_parallelism, estimate_task_count

_GRID_SCALE_FACTOR = 3
_FINEST_DEGREES, _COARSEST_DEGREES = 1e-5, 405

# Stop refining at the first grid level where no cell has more than k plus this many targets.
_SPARE_TARGETS = 32

# Pad distance bounds by about two millimetres so that all ties after rounding are included.
_TOLERANCE_DEGREES = 2e-8

# Subdividing a cell adds several stages, so only do it above this many tasks' worth of pairs.
_SPLIT_THRESHOLD_TASKS = 16

# Number of Z-order range partitions per task's worth of probes.
_RANGES_PER_TASK = 4

_CELL_COLUMNS = ["cell", "side"]


def nearest_candidates(
    probes: DataFrame,
    targets: DataFrame,
    space: MetricSpace,
    k: int,
    max_distance: float,
) -> DataFrame:
    """Return pairs that include each distinct probe's ``k`` nearest targets within ``max_distance``.

    Each target row counts as ``weight`` targets. The result has the probe's columns, the target's
    columns prefixed with ``other_``, and ``straight``, the Euclidean distance on the space's axes.
    A few more distant targets may be included, so the caller must rank the candidates with its own
    tie-breaking rule. ``max_distance`` may be infinite.
    """
    targets = targets.selectExpr("*", *aliased(space.axes()))
    grid_levels = _grid_levels(space, max_distance)
    cell_stats = _summarise_targets(
        _with_grid_cells(targets, space, grid_levels), space, _CELL_COLUMNS
    )
    pyramid = materialize(cell_stats.filter(f"held >= {k}"))
    min_dense_size = (
        pyramid.filter(f"n_targets > {k + _SPARE_TARGETS}")
        .selectExpr("min(side)")
        .first()[0]
    )
    cell_sizes = list(grid_levels)
    cell_sizes = (
        cell_sizes[max(cell_sizes.index(min_dense_size) - 1, 0) :]
        if min_dense_size
        else cell_sizes[-1:]
    )

    max_bound = (
        space.straight(double(max_distance))
        if math.isfinite(max_distance)
        else double(max_distance)
    )
    cell_size_cases = " ".join(
        f"WHEN bound <= {space.straight(double(grid_levels[size]))} THEN {double(size)}"
        for size in cell_sizes
    )
    pruned_pyramid = pyramid.filter(f"side >= {double(cell_sizes[0])}")
    bounded_probes = materialize(
        _with_distance_bound(probes, targets, pruned_pyramid, space, cell_sizes, k)
        .withColumn("bound", F.expr(f"least(bound, {max_bound})"))
        .selectExpr(
            "*", f"CASE {cell_size_cases} ELSE {double(cell_sizes[-1])} END AS side"
        )
    )
    neighbour_cells = space.cells_around("side", bound="bound")
    probe_cells = repartition_for_parallelism(bounded_probes).selectExpr(
        "*", f"explode({neighbour_cells}) AS cell"
    )
    pair_dfs = _join_cell_targets(
        probe_cells, _with_grid_cells(targets, space, cell_sizes), space, k
    )
    return (
        reduce(DataFrame.unionByName, pair_dfs)
        .selectExpr(
            "*", f"sqrt({space.length_squared('other_{axis} - {axis}')}) AS straight"
        )
        .filter("straight <= bound")
        .drop(*_CELL_COLUMNS, "bound")
    )


def _with_distance_bound(
    probes: DataFrame,
    targets: DataFrame,
    pyramid: DataFrame,
    space: MetricSpace,
    cell_sizes: Sequence[float],
    k: int,
) -> DataFrame:
    """Add axis columns and ``bound``, a radius containing ``k`` targets (null if unknown)."""

    def with_pyramid_bound(df: DataFrame) -> DataFrame:
        joined = lookup_join(
            _with_grid_cells(df, space, cell_sizes), pyramid, _CELL_COLUMNS, "left"
        )
        return joined.groupBy(*df.columns).agg(
            *exprs(f"min({_knn_distance_bound(space, k)}) AS bound")
        )

    if k > 1:
        return with_pyramid_bound(
            repartition_for_parallelism(probes).selectExpr("*", *aliased(space.axes()))
        )
    z_order_bounds = materialize(
        _with_z_order_bound(probes, targets.filter("weight >= 1"), space)
    )
    fallback_bounds = with_pyramid_bound(
        z_order_bounds.filter("bound IS NULL").drop("bound")
    )
    return z_order_bounds.filter("bound IS NOT NULL").unionByName(fallback_bounds)


def _with_z_order_bound(
    probes: DataFrame, targets: DataFrame, space: MetricSpace
) -> DataFrame:
    """Add axis columns and ``bound``, the distance to the nearer adjacent target in Z-order.

    The bound is null unless the probe's range partition has targets both before and after it.
    """
    num_partitions = _RANGES_PER_TASK * estimate_task_count(
        probes.sparkSession, probes.count()
    )
    flagged_targets = targets.selectExpr(*COORDINATE_COLUMNS, "true AS is_target")
    partitioned = (
        _with_z_order(probes.unionByName(flagged_targets, allowMissingColumns=True))
        .repartitionByRange(num_partitions, "z")
        .selectExpr("*", "spark_partition_id() AS stretch")
        .repartitionById(num_partitions, "stretch")
        .selectExpr("*", *aliased(space.axes()))
    )
    last_target = f"last(IF(is_target, struct({', '.join(space.axes())}), NULL), true)"
    adjacent_targets = {
        name: f"{last_target} OVER (PARTITION BY stretch ORDER BY {order} ROWS UNBOUNDED PRECEDING)"
        for name, order in (("behind", "z"), ("ahead", "z DESC"))
    }
    squared_distances = ", ".join(
        space.length_squared(f"{name}.{{axis}} - {{axis}}") for name in adjacent_targets
    )
    min_distance = f"sqrt(least({squared_distances})) + {double(_TOLERANCE_DEGREES * space.units_per_degree)}"
    bound = f"IF(behind IS NULL OR ahead IS NULL, NULL, {min_distance}) AS bound"
    probes_with_adjacent = partitioned.selectExpr(
        "*", *aliased(adjacent_targets)
    ).filter("is_target IS NULL")
    return probes_with_adjacent.selectExpr(*probes.columns, *space.axes(), bound)


def _with_z_order(df: DataFrame) -> DataFrame:
    """Add ``z``, a Morton code that interleaves 30 bits each of longitude and latitude."""
    bit_cols = [f"{name}_bits" for name in COORDINATE_COLUMNS]
    scaled = (
        f"floor(({name} + 180) / 360 * {1 << 30}) & {(1 << 30) - 1}"
        for name in COORDINATE_COLUMNS
    )
    bits_df = df.withColumns(dict(zip(bit_cols, exprs(*scaled))))
    for shift in (16, 8, 4, 2, 1):
        mask = ((1 << 64) - 1) // ((1 << shift) + 1)
        spread_bits = (
            f"({name} | shiftleft({name}, {shift})) & {mask}L" for name in bit_cols
        )
        bits_df = bits_df.withColumns(dict(zip(bit_cols, exprs(*spread_bits))))
    return bits_df.selectExpr(
        *df.columns, f"{bit_cols[0]} | shiftleft({bit_cols[1]}, 1) AS z"
    )


def _grid_levels(space: MetricSpace, max_distance: float) -> dict[float, float]:
    """Map each grid level's cell size to its maximum search distance, finest level first."""
    unit = space.units_per_degree
    distances = [
        min(max_distance + 2 * _TOLERANCE_DEGREES * unit, _COARSEST_DEGREES * unit)
    ]
    while distances[-1] / _GRID_SCALE_FACTOR > _FINEST_DEGREES * unit:
        distances.append(distances[-1] / _GRID_SCALE_FACTOR)
    return {space.cell_side(distance): distance for distance in reversed(distances)}


def _with_grid_cells(
    df: DataFrame, space: MetricSpace, cell_sizes: Iterable[float]
) -> DataFrame:
    exploded = df.selectExpr("*", f"explode({array(map(double, cell_sizes))}) AS side")
    return exploded.selectExpr("*", f"{space.cell('side')} AS cell")


def _summarise_targets(
    targets: DataFrame, space: MetricSpace, keys: Sequence[str]
) -> DataFrame:
    """Compute each group's count, total weight, bounding box and highest-weight target."""
    agg_exprs = [
        "count(*) AS n_targets",
        "sum(weight) AS held",
        "max(weight) AS top_weight",
    ]
    for axis in space.axes():
        agg_exprs += [f"min({axis}) AS low_{axis}", f"max({axis}) AS high_{axis}"]
        agg_exprs += [f"max_by({axis}, weight) AS top_{axis}"]
    return targets.groupBy(*keys).agg(*exprs(*agg_exprs))


def _knn_distance_bound(space: MetricSpace, k: int) -> str:
    """Build SQL for a search radius containing ``k`` of a summarised group's targets, or null."""
    top_distance_sq = space.length_squared("{axis} - top_{axis}")
    max_distance_sq = space.length_squared(
        "greatest({axis} - low_{axis}, high_{axis} - {axis})"
    )
    cases = f"WHEN top_weight >= {k} THEN {top_distance_sq} WHEN held >= {k} THEN {max_distance_sq}"
    return f"sqrt(CASE {cases} END) + {double(_TOLERANCE_DEGREES * space.units_per_degree)}"


def _join_cell_targets(
    probes: DataFrame, targets: DataFrame, space: MetricSpace, k: int
) -> Iterator[DataFrame]:
    """Join probes to targets by grid cell, yielding partial results to be unioned.

    When many distant probes search the same dense cell, the cell is subdivided into boxes. The
    boxes tighten each probe's distance bound, and those outside the new bound are pruned.
    """
    hot_keys = find_hot_keys(probes, targets, _CELL_COLUMNS)
    for _ in range(MAX_SPLITS):
        dense_cells = find_quadratic_keys(hot_keys, _SPLIT_THRESHOLD_TASKS)
        if dense_cells is None:
            break
        sparse_probes, sparse_targets = (
            df.join(dense_cells, _CELL_COLUMNS, "anti") for df in (probes, targets)
        )
        yield salted_join(
            sparse_probes,
            with_other_prefix(sparse_targets, *_CELL_COLUMNS),
            _CELL_COLUMNS,
            hot_keys,
        )

        probes, targets = (
            df.join(dense_cells, _CELL_COLUMNS, "semi") for df in (probes, targets)
        )
        targets = materialize(_assign_boxes(targets, space))
        box_pairs = salted_join(
            probes,
            _summarise_targets(targets, space, [*_CELL_COLUMNS, "box"]),
            _CELL_COLUMNS,
            dense_cells,
        )
        min_bound = f"min({_knn_distance_bound(space, k)}) OVER (PARTITION BY {', '.join(COORDINATE_COLUMNS)})"
        min_distance_sq = space.length_squared(
            "greatest(low_{axis} - {axis}, {axis} - high_{axis}, 0D)"
        )
        tightened = box_pairs.withColumn("bound", F.expr(f"least(bound, {min_bound})"))
        candidates = promote_boxes_to_cells(
            tightened.filter(f"sqrt({min_distance_sq}) <= bound")
        )
        probes, targets = materialize(
            candidates.select(*probes.columns)
        ), promote_boxes_to_cells(targets)
        hot_keys = find_hot_keys(probes, targets, _CELL_COLUMNS)
    yield salted_join(
        probes, with_other_prefix(targets, *_CELL_COLUMNS), _CELL_COLUMNS, hot_keys
    )


def _assign_boxes(targets: DataFrame, space: MetricSpace) -> DataFrame:
    """Add ``box``, the key of a sub-cell sized from the actual extent of the cell's targets."""
    span = f"greatest({', '.join(f'max({axis}) - min({axis})' for axis in space.axes())}) AS span"
    box_index = array(
        f"floor(try_divide({axis}, span / {SPLIT_FACTOR}))" for axis in space.axes()
    )
    spans, _ = materialize_for_join(targets.groupBy(*_CELL_COLUMNS).agg(*exprs(span)))
    return targets.join(spans, _CELL_COLUMNS).selectExpr(
        *targets.columns, f"xxhash64(cell, {box_index}) box"
    )

"""Distance joins and aggregations over neighbouring points.

*Probes* are the query points and *targets* are the points searched. Both have ``longitude`` and
``latitude`` columns and are equi-joined on grid cell. Both are read more than once, so pass table
scans or materialized DataFrames.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from platemap.checkpoints import materialize, materialize_for_join
from platemap.functions.businesses import COORDINATE_COLUMNS
from platemap.functions.features import sum_measures
from platemap.functions.spaces import Neighbourhood
from platemap.functions.sql import double, exprs, aliased, sum_columns
from platemap.operators.skew import find_hot_keys, find_quadratic_keys, salted_join

# Number of subdivisions per axis for a dense cell, and the maximum subdivision depth.
SPLIT_FACTOR = 4
MAX_SPLITS = 8

# Rows sorted per point in a cell-partitioned join: one as a probe and four as a target.
ROWS_PER_PLACE = 5


def aggregate_by_position(
    df: DataFrame,
    measures: Mapping[str, str] | None = None,
    keys: Sequence[str] = COORDINATE_COLUMNS,
) -> DataFrame:
    """Materialize one row per position, with its row count as ``weight`` and its summed measures.

    This keeps downstream cost independent of how many businesses share a position.
    """
    return materialize(
        df.groupBy(*keys).agg(*sum_measures({"weight": "1", **(measures or {})}))
    )


def with_other_prefix(df: DataFrame, *exclude: str) -> DataFrame:
    """Prefix all columns not in ``exclude`` with ``other_``, for the right side of a join."""
    return df.toDF(
        *(name if name in exclude else f"other_{name}" for name in df.columns)
    )


def promote_boxes_to_cells(df: DataFrame) -> DataFrame:
    """Replace ``cell`` with ``box`` to move to the next subdivision level."""
    return df.drop("cell").withColumnRenamed("box", "cell")


def pairs_within(
    probes: DataFrame,
    targets: DataFrame,
    neighbourhood: Neighbourhood,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Join each probe to every target in its neighbourhood, including self-matches.

    Target columns are prefixed with ``other_``. Rows must also match on the numeric ``group_cols``.
    Probes are replicated to neighbouring cells, so they should be the smaller side.
    """
    probe_cells = _explode_neighbour_cells(probes, neighbourhood, group_cols)
    target_cells = with_grid_cell(targets, neighbourhood, group_cols)
    return _join_neighbours(
        probe_cells, target_cells, neighbourhood, group_cols, may_crowd=True
    ).drop("cell")


def pairs_within_by_cell(
    probes: DataFrame,
    targets: DataFrame,
    neighbourhood: Neighbourhood,
    group_cols: Sequence[str],
    num_partitions: int,
    may_crowd: bool,
) -> DataFrame:
    """Like ``pairs_within``, but replicate the targets; probes must come from ``with_grid_cell``.

    If the probes are already in ``num_partitions`` partitions by ``cell``, the pairs can be grouped
    or windowed by ``cell`` without a shuffle. Pass ``may_crowd=False`` to skip skew detection when
    it is known that there are no hot cells.
    """
    replicated_targets = (
        _explode_neighbour_cells(targets, neighbourhood, group_cols)
        .repartition(num_partitions, "cell")
        .hint("merge")
    )
    return _join_neighbours(
        probes, replicated_targets, neighbourhood, group_cols, may_crowd
    )


def with_grid_cell(
    df: DataFrame, neighbourhood: Neighbourhood, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add the space's axis columns and ``cell``, the key of the grid cell containing each row."""
    cell = neighbourhood.space.cell(double(neighbourhood.cell_side()), group_cols)
    return df.selectExpr("*", *aliased(neighbourhood.space.axes()), f"{cell} AS cell")


def prune_targets(
    targets: DataFrame, probes: DataFrame, neighbourhood: Neighbourhood
) -> DataFrame:
    """Drop targets outside the probed cells, if those cells are few enough to broadcast."""
    probed_cells, can_broadcast = materialize_for_join(
        _explode_neighbour_cells(probes, neighbourhood).select("cell").distinct()
    )
    if not can_broadcast:
        return targets
    return (
        with_grid_cell(targets, neighbourhood)
        .join(probed_cells, "cell", "semi")
        .select(*targets.columns)
    )


def sum_neighbour_measures(
    probes: DataFrame,
    targets: DataFrame,
    neighbourhood: Neighbourhood,
    measures: Sequence[str],
) -> DataFrame:
    """Return each distinct probe with exact sums of its neighbours' measures as ``other_`` columns.

    Probes without neighbours are omitted. Dense cells are subdivided into boxes to avoid a pairwise
    join. A box fully inside the neighbourhood contributes its pre-aggregated totals; only boxes
    that cross the boundary are expanded, and subdivided again if they are still dense.

    If the neighbourhood has rings, return one row per probe and non-empty ``ring``.
    """
    sum_cols = [f"other_{name}" for name in measures]

    def select_contributions(joined: DataFrame, condition: str, ring: str) -> DataFrame:
        return joined.filter(condition).selectExpr(
            *probes.columns, f"{ring} AS ring", *sum_cols
        )

    def join_points(
        probe_cells: DataFrame, target_cells: DataFrame, hot_keys: DataFrame | None
    ) -> DataFrame:
        return select_contributions(
            salted_join(probe_cells, target_cells, ["cell"], hot_keys),
            neighbourhood.holds(),
            neighbourhood.ring(),
        )

    probe_cells = _explode_neighbour_cells(probes, neighbourhood)
    target_cells = with_other_prefix(
        with_grid_cell(targets.select(*COORDINATE_COLUMNS, *measures), neighbourhood),
        "cell",
    )
    cell_size = neighbourhood.cell_side() * neighbourhood.space.units_per_degree
    contributions = []
    hot_keys = find_hot_keys(probe_cells, target_cells, ["cell"])
    for _ in range(MAX_SPLITS):
        dense_cells = find_quadratic_keys(hot_keys)
        if dense_cells is None:
            break
        sparse_probes, sparse_targets = (
            df.join(dense_cells, "cell", "anti") for df in (probe_cells, target_cells)
        )
        contributions.append(join_points(sparse_probes, sparse_targets, hot_keys))

        cell_size /= SPLIT_FACTOR
        target_cells, boxes = _subdivide_cells(
            target_cells.join(dense_cells, "cell", "semi"),
            neighbourhood,
            cell_size,
            sum_cols,
        )
        box_pairs = salted_join(
            probe_cells.join(dense_cells, "cell", "semi"), boxes, ["cell"], dense_cells
        )
        contributions.append(
            select_contributions(
                box_pairs, neighbourhood.covers_box(), neighbourhood.ring_of_box()
            )
        )

        boundary_pairs = box_pairs.filter(
            f"{neighbourhood.touches_box()} AND NOT {neighbourhood.covers_box()}"
        )
        probe_cells = materialize(
            promote_boxes_to_cells(boundary_pairs).select(*probe_cells.columns)
        )
        target_cells = promote_boxes_to_cells(target_cells)
        hot_keys = find_hot_keys(probe_cells, target_cells, ["cell"])
    contributions.append(join_points(probe_cells, target_cells, hot_keys))

    keys = [*probes.columns, "ring"] if neighbourhood.rings else probes.columns
    return (
        reduce(DataFrame.union, contributions)
        .groupBy(*keys)
        .agg(*sum_columns(sum_cols))
    )


def _explode_neighbour_cells(
    df: DataFrame, neighbourhood: Neighbourhood, group_cols: Sequence[str] = ()
) -> DataFrame:
    axes = aliased(neighbourhood.space.axes())
    cells = neighbourhood.space.cells_around(
        double(neighbourhood.cell_side()), group_cols
    )
    return df.selectExpr("*", *axes).selectExpr("*", f"explode({cells}) AS cell")


def _join_neighbours(
    probes: DataFrame,
    targets: DataFrame,
    neighbourhood: Neighbourhood,
    group_cols: Sequence[str],
    may_crowd: bool,
) -> DataFrame:
    targets = with_other_prefix(targets, "cell")
    hot_keys = find_hot_keys(probes, targets, ["cell"]) if may_crowd else None
    # Compare by subtraction: an equality would become an extra join key and undo cell partitioning.
    predicates = [
        neighbourhood.holds(),
        *(f"{name} - other_{name} = 0" for name in group_cols),
    ]
    return salted_join(probes, targets, ["cell"], hot_keys).filter(
        " AND ".join(predicates)
    )


def _subdivide_cells(
    targets: DataFrame,
    neighbourhood: Neighbourhood,
    box_size: float,
    sum_cols: Sequence[str],
) -> tuple[DataFrame, DataFrame]:
    """Return the targets with a ``box`` sub-cell key, and the bounds and totals of each box."""
    box_index = ", ".join(
        f"floor(other_{axis} / {double(box_size)})"
        for axis in neighbourhood.space.axes()
    )
    targets = materialize(
        targets.selectExpr("*", f"xxhash64(cell, {box_index}) AS box")
    )
    extent = [
        f"{agg_func}(other_{name}) AS {prefix}_{name}"
        for name in (*neighbourhood.space.axes(), *COORDINATE_COLUMNS)
        for agg_func, prefix in (("min", "low"), ("max", "high"))
    ]
    return targets, targets.groupBy("cell", "box").agg(
        *exprs(*extent), *sum_columns(sum_cols)
    )

"""Exact DBSCAN clustering (Ester et al., 1996) using joins and graph contraction.

Space is divided into *blocks* small enough that all points in a block are neighbours (Gan and Tao,
2015). A block's core points form one node of the cluster graph, identified by their smallest id.
Points in *dense* blocks (the ``packed`` column) are core without a neighbour count, and pairs of
dense blocks are compared by bounding box to avoid comparing every pair of points.
"""

import math
from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame

from platemap.checkpoints import materialize, materialize_with_count
from platemap.functions.businesses import COORDINATE_COLUMNS
from platemap.functions.spaces import PLANE, Neighbourhood
from platemap.functions.sql import array, double, exprs, squared, sum_columns
from platemap.operators.graphs import connected_components
from platemap.operators.neighbours import (
    MAX_SPLITS,
    ROWS_PER_PLACE,
    SPLIT_FACTOR,
    with_other_prefix,
    with_grid_cell,
    pairs_within_by_cell,
    pairs_within,
)
from platemap.operators.skew import lookup_join
from platemap.tasks import estimate_task_count

PACKED_POSITIONS = 64


def to_weighted_points(points: DataFrame) -> DataFrame:
    """Materialize one row per distinct position, with its smallest ``id`` and row count (``weight``)."""
    return materialize(
        points.groupBy(*COORDINATE_COLUMNS).agg(
            *exprs("min(id) AS id", "count(*) AS weight")
        )
    )


def assign_candidate_regions(points: DataFrame, eps: float, min_pts: int) -> DataFrame:
    """Return the points that could belong to a planar cluster, with their region id in ``patch``.

    A region connects cells that could contain a core point with their adjacent cells. Regions can
    therefore be clustered independently, for any subset of the points.
    """
    cell_size = double(PLANE.cell_side(eps) / 2)
    gridded = points.selectExpr(
        "*",
        f"floor(longitude / {cell_size}) AS grid_x",
        f"floor(latitude / {cell_size}) AS grid_y",
    )
    cell_expr = "xxhash64(grid_x, grid_y) AS cell"
    offsets = (-1, 0, 1)
    neighbour_cells = array(
        f"xxhash64(grid_x + {dx}, grid_y + {dy})" for dx in offsets for dy in offsets
    )
    edges = (
        gridded.groupBy("grid_x", "grid_y")
        .agg(*sum_columns(["weight"]))
        .selectExpr("*", cell_expr, f"explode({neighbour_cells}) AS a")
        .groupBy("a")
        .agg(
            *sum_columns(["weight"]),
            *exprs("collect_list(cell) AS cells", "min(grid_y) AS locality"),
        )
        .filter(f"weight >= {min_pts} AND array_contains(cells, a)")
        .selectExpr("a", "explode(cells) AS b", "locality")
    )
    regions = connected_components(edges).toDF("cell", "patch")
    return lookup_join(
        gridded.selectExpr(*points.columns, cell_expr), regions, ["cell"]
    ).drop("cell")


def dbscan(
    points: DataFrame,
    neighbourhood: Neighbourhood,
    min_pts: int | str,
    scope: Sequence[str] = (),
    counted: str | None = None,
) -> DataFrame:
    """Run DBSCAN independently within each ``scope`` group.

    ``points`` must be materialized and have the columns returned by ``to_weighted_points``.
    ``min_pts`` and ``neighbourhood.own_distance`` may be expressions over the scope columns.
    ``counted`` names a column with each point's precomputed neighbourhood weight, which saves a join.

    Returns the points with ``is_core`` and ``cluster_key``: the smallest core id in the cluster, or
    null for noise. A border point is assigned the smallest cluster key among its core neighbours,
    so the result does not depend on row order.
    """
    num_partitions = estimate_task_count(
        points.sparkSession, ROWS_PER_PLACE * points.count()
    )
    sparse_points, dense_points = _split_dense_blocks(
        points, neighbourhood, min_pts, scope
    )

    def find_neighbours(probes: DataFrame, targets: DataFrame) -> DataFrame:
        probes = with_grid_cell(probes, neighbourhood, scope).repartition(
            num_partitions, "cell"
        )
        return pairs_within_by_cell(
            probes,
            targets,
            neighbourhood,
            scope,
            num_partitions,
            may_crowd=dense_points is not None,
        )

    # Core points in the same block share a graph node. Every other point is its own node.
    partition_keys = ", ".join(["cell", *scope, _block_key(neighbourhood)])
    node_expr = f"IF(is_core, min(IF(is_core, id, NULL)) OVER (PARTITION BY {partition_keys}), id)"
    if counted:
        classified = with_grid_cell(sparse_points, neighbourhood, scope)
        classified = classified.selectExpr(
            "cell", *points.columns, f"{counted} >= {min_pts} AS is_core"
        )
    else:
        by_point = find_neighbours(sparse_points, points).groupBy(
            "cell", *points.columns
        )
        classified = by_point.agg(*exprs(f"sum(other_weight) >= {min_pts} AS is_core"))
    classified = classified.selectExpr(
        "* EXCEPT (cell)", f"{node_expr} AS node", "false AS packed"
    )
    if dense_points is not None:
        classified = classified.unionByName(
            dense_points.selectExpr("*", "true AS is_core", "true AS packed")
        )
    classified = materialize(classified)

    adjacency = materialize(
        find_neighbours(classified.filter("NOT packed"), classified.filter("is_core"))
        .filter("NOT is_core OR other_packed OR node < other_node")
        .groupBy("cell", *scope, "is_core", *exprs("node AS a", "other_node AS b"))
        .agg(*exprs(f"min({neighbourhood.locality()}) AS locality"))
    )
    edges = adjacency.filter("is_core").drop("cell", "is_core")
    if dense_points is not None:
        edges = edges.unionByName(
            _dense_block_edges(dense_points, neighbourhood, scope)
        )
    components = connected_components(edges, scope)
    return materialize(
        _assign_cluster_labels(
            classified, adjacency.filter("NOT is_core"), components, scope
        )
    )


def _assign_cluster_labels(
    points: DataFrame,
    border_edges: DataFrame,
    components: DataFrame,
    scope: Sequence[str],
) -> DataFrame:
    """Assign each point its cluster key. A core node with no edges forms its own cluster."""
    border_labels = (
        border_edges.join(
            components.withColumnRenamed("node", "b"), [*scope, "b"], "left"
        )
        .groupBy(*scope, *exprs("a AS node"))
        .agg(*exprs("min(coalesce(component, b)) AS component"))
    )
    return lookup_join(
        points, components.unionByName(border_labels), [*scope, "node"], "left"
    ).selectExpr(
        *scope,
        *COORDINATE_COLUMNS,
        "weight",
        "is_core",
        "coalesce(component, IF(is_core, node, NULL)) AS cluster_key",
    )


def _block_key(neighbourhood: Neighbourhood, depth: int = 0) -> str:
    """Return a SQL expression for a point's block, or its sub-block after ``depth`` subdivisions."""
    axes = neighbourhood.space.axes().values()
    block_size = f"({neighbourhood.straight()} * {double(0.999 / math.sqrt(len(axes)) / SPLIT_FACTOR**depth)})"
    return array(f"floor({axis} / {block_size})" for axis in axes)


def _split_dense_blocks(
    points: DataFrame,
    neighbourhood: Neighbourhood,
    min_pts: int | str,
    scope: Sequence[str],
) -> tuple[DataFrame, DataFrame | None]:
    """Return the points in sparse blocks, and those in dense blocks with their ``node`` (or None)."""
    keys = [*scope, "block"]
    keyed_points = points.selectExpr("*", f"{_block_key(neighbourhood)} AS block")
    dense_blocks, count = materialize_with_count(
        keyed_points.groupBy(*keys)
        .agg(*exprs("count(*) AS weight", "min(id) AS node"))
        .filter(f"weight >= greatest({PACKED_POSITIONS}, {min_pts})")
    )
    if not count:
        return points, None
    joined = lookup_join(
        keyed_points, dense_blocks.drop("weight"), keys, "left", weights=dense_blocks
    )
    joined = materialize(joined.drop("block"))
    return joined.filter("node IS NULL").drop("node"), joined.filter("node IS NOT NULL")


def _dense_block_edges(
    dense_points: DataFrame, neighbourhood: Neighbourhood, scope: Sequence[str]
) -> DataFrame:
    """Find the graph edges between dense blocks.

    Two boxes are linked if their representative points are neighbours, and pruned if their bounds
    are farther apart than the radius. Remaining pairs are subdivided and retested, down to single
    points.
    """
    pair_keys = [*scope, "node", "other_node"]
    representatives = dense_points.filter("id = node").selectExpr(
        *scope, *COORDINATE_COLUMNS, "node", "0L AS parent"
    )
    search_neighbourhood = replace(
        neighbourhood, distance=3 * neighbourhood.distance, own_distance=None
    )
    candidates, count = materialize_with_count(
        pairs_within(representatives, representatives, search_neighbourhood, scope)
        .filter("node < other_node")
        .selectExpr(
            *pair_keys,
            "parent",
            "other_parent",
            f"{neighbourhood.locality()} AS locality",
        )
    )
    gap_squared = neighbourhood.space.length_squared(
        "greatest(low_{axis} - other_high_{axis}, other_low_{axis} - high_{axis}, 0D)"
    )
    edges = [candidates.select(*pair_keys, "locality").limit(0)]
    parent_key = "0L"
    for box_key in [
        *(
            f"xxhash64({_block_key(neighbourhood, depth)})"
            for depth in range(1, MAX_SPLITS)
        ),
        "id",
    ]:
        if not count:
            break
        boxes = _summarise_boxes(
            dense_points, neighbourhood, scope, parent_key, box_key
        )
        box_pairs = materialize(
            candidates.join(boxes, [*scope, "node", "parent"])
            .join(
                with_other_prefix(boxes, *scope), [*scope, "other_node", "other_parent"]
            )
            .filter(f"{gap_squared} <= {squared(neighbourhood.straight())}")
            .selectExpr(
                *pair_keys,
                "locality",
                "box",
                "other_box",
                f"{neighbourhood.holds()} AS linked",
            )
        )
        edges.append(
            box_pairs.filter("linked").select(*pair_keys, "locality").distinct()
        )
        candidates, count = materialize_with_count(
            lookup_join(
                box_pairs, edges[-1].select(*pair_keys), pair_keys, "anti"
            ).selectExpr(
                *pair_keys, "locality", "box AS parent", "other_box AS other_parent"
            )
        )
        parent_key = box_key
    return reduce(DataFrame.union, edges).toDF(*scope, "a", "b", "locality")


def _summarise_boxes(
    dense_points: DataFrame,
    neighbourhood: Neighbourhood,
    scope: Sequence[str],
    parent_key: str,
    box_key: str,
) -> DataFrame:
    """Compute the bounds and a representative point for each box within its parent."""
    agg_exprs = []
    for axis, value in neighbourhood.space.axes().items():
        agg_exprs += [f"min({value}) AS low_{axis}", f"max({value}) AS high_{axis}"]
        agg_exprs += [f"min_by({value}, id) AS {axis}"]
    keys = exprs(*scope, "node", f"{parent_key} AS parent", f"{box_key} AS box")
    return dense_points.groupBy(*keys).agg(*exprs(*agg_exprs))

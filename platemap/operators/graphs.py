"""Connected components and greedy independent set selection on spatial proximity graphs.

Edges are range-partitioned by a ``locality`` sort key into partitions of bounded size. Each task
resolves as much as it can locally, so a chain of any length takes at most one pass per partition
it crosses, rather than one per edge.
"""

import math
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from platemap.checkpoints import materialize, materialize_with_count
from platemap.functions.sql import exprs
from platemap.operators.skew import lookup_join

EDGES_PER_TASK = 500_000


def connected_components(edges: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Label each ``node`` that has an edge with its ``component``, the smallest node connected to it.

    ``edges`` has the endpoints ``a`` and ``b``, ``locality``, and ``scope`` columns that identify
    independent graphs. Each partition is contracted separately. Where partitions give a node
    different roots, those roots are linked and the much smaller graph is solved recursively.
    """
    edges, edge_count = materialize_with_count(
        edges.select(*scope, "a", "b", "locality")
    )
    schema = edges.toDF(*scope, "node", "root", "locality").schema
    local_roots = _partition_by_range(
        edges, edge_count, *scope, "locality", "a", "b"
    ).mapInPandas(lambda batches: _contract_partition(batches, scope), schema)
    local_roots = materialize(local_roots)
    if edge_count <= EDGES_PER_TASK:
        return local_roots.selectExpr(*scope, "node", "root AS component")

    min_roots = local_roots.groupBy(*scope, "node").agg(
        *exprs("min(root) AS least_root")
    )
    root_edges = (
        local_roots.join(min_roots, [*scope, "node"])
        .where("root != least_root")
        .groupBy(*scope, *exprs("root AS a", "least_root AS b"))
        .agg(*exprs("min(locality) AS locality"))
    )
    root_components = connected_components(root_edges, scope).withColumnRenamed(
        "node", "least_root"
    )
    return materialize(
        lookup_join(
            min_roots, root_components, [*scope, "least_root"], "left"
        ).selectExpr(*scope, "node", "coalesce(component, least_root) AS component")
    )


def blocked_nodes(conflicts: DataFrame) -> DataFrame:
    """Return the ``node`` values excluded by greedy selection in priority order.

    Each row of ``conflicts`` excludes ``node`` if the higher-priority ``rival`` is selected.
    ``locality`` must depend only on the node, so that all of its conflicts are in one partition.
    """
    pending, pending_count = materialize_with_count(
        conflicts.select("node", "rival", "locality")
    )
    blocked = [pending.select("node").limit(0)]
    while pending_count:
        unresolved = pending.selectExpr(
            "node AS rival", "false AS rival_picked"
        ).distinct()
        with_status = pending.join(unresolved, "rival", "left").fillna(
            {"rival_picked": True}
        )
        partitioned = _partition_by_range(
            with_status, pending_count, "locality", "node"
        )
        resolved = materialize(
            partitioned.mapInPandas(
                _resolve_partition_conflicts, "node bigint, picked boolean"
            )
        )
        blocked.append(resolved.where("NOT picked").select("node"))
        pending, pending_count = materialize_with_count(
            pending.join(resolved, "node", "anti").join(
                blocked[-1].toDF("rival"), "rival", "anti"
            )
        )
    return reduce(DataFrame.union, blocked)


def _partition_by_range(
    edges: DataFrame, edge_count: int, *sort_keys: str
) -> DataFrame:
    num_partitions = math.ceil(edge_count / EDGES_PER_TASK)
    return (
        edges.repartitionByRange(num_partitions, *sort_keys)
        if num_partitions > 1
        else edges.coalesce(1)
    )


def _contract_partition(
    batches: Iterator[pd.DataFrame], scope: Sequence[str]
) -> Iterator[pd.DataFrame]:
    """Run union-find on a partition: link each root to its smallest neighbour, then compress paths."""
    frames = list(batches)
    if not frames:
        return
    edges = pd.concat(frames)
    endpoints = pd.concat([edges.assign(node=edges[column]) for column in "ab"])
    by_node = endpoints.groupby([*scope, "node"], sort=True)
    nodes = by_node["locality"].min().reset_index()
    a, b = np.split(by_node.ngroup().to_numpy(), 2)
    parent = np.arange(len(nodes))
    while (a != b).any():
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while (parent[parent] != parent).any():
            parent = parent[parent]
        a, b = parent[a], parent[b]
    yield nodes.assign(root=nodes["node"].to_numpy()[parent])


def _resolve_partition_conflicts(
    batches: Iterator[pd.DataFrame],
) -> Iterator[pd.DataFrame]:
    """Propagate selection decisions within a partition.

    A node is blocked if any predecessor (``rival``) is selected, and selected once all are blocked.
    """
    successors, in_degree, decisions = {}, {}, {}
    for batch in batches:
        for node, predecessor, is_selected in zip(
            batch["node"], batch["rival"], batch["rival_picked"]
        ):
            successors.setdefault(predecessor, []).append(node)
            in_degree[node] = in_degree.get(node, 0) + 1
            if is_selected:
                decisions[node] = False
    worklist = list(decisions)
    while worklist:
        predecessor = worklist.pop()
        for node in successors.get(predecessor, ()):
            in_degree[node] -= 1
            if node not in decisions and (
                decisions[predecessor] or not in_degree[node]
            ):
                decisions[node] = not decisions[predecessor]
                worklist.append(node)
    if decisions:
        yield pd.DataFrame(
            {"node": list(decisions), "picked": list(decisions.values())}
        )

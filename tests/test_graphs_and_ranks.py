"""Test connected components, greedy selection, ranks and medians across multiple partitions."""

import statistics

import numpy as np
import pytest

from platemap.operators.graphs import blocked_nodes, connected_components
from platemap.operators.ranking import ntile_from_rank, exact_medians, with_rank
from tests import brute_force
from tests.building import make_df
from tests.comparing import assert_same_rows


def test_connected_components_span_partitions_and_isolate_scopes(spark, as_if_huge):
    rng = np.random.default_rng(5)
    path_nodes = rng.permutation(200).tolist()
    graphs = [
        list(zip(path_nodes, path_nodes[1:])),
        rng.integers(0, 200, (110, 2)).tolist(),
    ]
    edges, expected = [], []
    for scope, pairs in enumerate(graphs):
        edges += [(scope, a, b, locality) for locality, (a, b) in enumerate(pairs)]
        adjacency = np.zeros((200, 200), dtype=bool)
        adjacency[tuple(np.transpose(pairs))] = True
        labels = brute_force.connected_component_labels(
            adjacency | adjacency.T
        ).tolist()
        expected += [(scope, node, labels[node]) for node in np.unique(pairs).tolist()]
    schema = dict.fromkeys(["scope", "a", "b", "locality"], "bigint")
    components = connected_components(make_df(spark, schema, edges), ["scope"])
    assert_same_rows(components.collect(), expected)


def test_greedy_selection_resolves_chained_conflicts(spark, as_if_huge):
    conflicts = [
        (node, node - offset, node) for offset in (1, 2) for node in range(offset, 100)
    ]
    schema = dict.fromkeys(["node", "rival", "locality"], "bigint")
    blocked = blocked_nodes(make_df(spark, schema, conflicts)).collect()
    assert sorted(row.node for row in blocked) == [
        node for node in range(100) if node % 3
    ]


def test_rank_and_ntile_match_window_functions(spark, as_if_huge):
    df = spark.range(300).selectExpr(
        "id", "IF(id < 45, int(sqrt(2 * id)), 99) g", "id % 4 AS v"
    )
    ranked = with_rank(df, ["v", "id"], ["g"]).selectExpr(
        "id", "rank", ntile_from_rank(5)
    )
    window = "OVER (PARTITION BY g ORDER BY v, id)"
    expected = df.selectExpr("id", f"row_number() {window}", f"ntile(5) {window}")
    assert_same_rows(ranked.collect(), expected.collect())


def test_exact_medians_handle_odd_even_and_single_row_groups(spark, as_if_huge):
    groups = {
        "one": [4.0],
        "even": [1.0, 9.0, 2.0, 3.0],
        "ties": [5.0] * 200 + [0.0] * 199,
    }
    values = [(name, value) for name, members in groups.items() for value in members]
    schema = {"id": "int", "g": "string", "v": "double"}
    df = make_df(spark, schema, [(n, *pair) for n, pair in enumerate(values)])
    medians = dict(exact_medians(df, ["v"], "g", "id").collect())
    assert medians == pytest.approx(
        {name: statistics.median(v) for name, v in groups.items()}
    )

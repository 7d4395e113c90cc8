import random

import numpy as np
import pytest

from tests.support import assert_same_rows, connect_duckdb, collect_rows
from wiredesk.operators.graph import connected_components, page_rank
from wiredesk.plans.companies import ticker_centrality
from wiredesk.plans.companies_sql import TICKER_CO_MENTIONS
from wiredesk.session import MAX_TASK_EDGES, overridden


def expected_components(edges):
    groups = []
    for edge in map(set, edges):
        overlapping = [group for group in groups if group & edge]
        groups = [group for group in groups if not group & edge] + [
            edge.union(*overlapping)
        ]
    return sorted(sorted(group) for group in groups if len(group) > 1)


def expected_pagerank(nodes, edges, damping=0.85):
    num_nodes = len(nodes)
    node_index = {node: n for n, node in enumerate(nodes)}
    weights = np.zeros((num_nodes, num_nodes))
    for a, b, weight in edges:
        weights[node_index[a], node_index[b]] = weights[
            node_index[b], node_index[a]
        ] = weight
    degrees = (weights > 0).sum(axis=0)
    weights[:, degrees == 0] = 1
    transition_matrix = weights / weights.sum(axis=0)
    scores = np.linalg.solve(
        np.eye(num_nodes) - damping * transition_matrix,
        np.full(num_nodes, 1 - damping) / num_nodes,
    )
    return list(zip(nodes, degrees.tolist(), scores.tolist()))


_rng = random.Random(3)
GRAPHS = {
    "chain": [(n, n + 1) for n in range(300)],
    "stars": [(0, n) for n in range(200)] + [(n, 999) for n in range(500, 700)],
    "scattered": [(_rng.randrange(400), _rng.randrange(400)) for _ in range(220)] * 2,
    "dense": [(a, b) for a in range(20) for b in range(a)],
    "empty": [],
}


@pytest.mark.parametrize("task_edges", [40, 10_000])
@pytest.mark.parametrize("shape", GRAPHS)
def test_connected_components_match_set_merging_reference(spark, shape, task_edges):
    edges = [(f"é{a}", f"é{b}") for a, b in GRAPHS[shape]]
    with overridden(spark, {MAX_TASK_EDGES.key: str(task_edges)}):
        actual = collect_rows(
            connected_components(spark.createDataFrame(edges, "a string, b string"))
        )
    nodes_by_root = {}
    for node, root in actual:
        nodes_by_root.setdefault(root, []).append(node)
    assert sorted(nodes_by_root.values()) == expected_components(edges)


@pytest.mark.parametrize("task_edges", [2, 10_000])
def test_page_rank_matches_exact_solution(spark, task_edges):
    nodes = list("abcdefg")
    edges = [("a", "b", 5), ("b", "c", 1), ("a", "c", 2), ("c", "d", 1), ("e", "f", 9)]
    with overridden(spark, {MAX_TASK_EDGES.key: str(task_edges)}):
        result_df = page_rank(
            spark.createDataFrame(zip(nodes), "node string"),
            spark.createDataFrame(edges, "a string, b string, weight bigint"),
            damping=0.3,
        )
    assert_same_rows(result_df.collect(), expected_pagerank(nodes, edges, damping=0.3))


def test_ticker_centrality_matches_page_rank_over_co_mentions(spark, any_dir):
    with connect_duckdb(any_dir) as connection:
        edges = [row[:3] for row in connection.sql(TICKER_CO_MENTIONS).fetchall()]
        symbols = [row[0] for row in connection.sql("FROM ticker_symbols").fetchall()]
    assert_same_rows(
        ticker_centrality(spark, any_dir).collect(), expected_pagerank(symbols, edges)
    )

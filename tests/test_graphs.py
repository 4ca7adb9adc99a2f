"""Tests for the graph operators against sequential reference implementations."""

import random
from collections import Counter

import pytest

from platepick.operators.components import connected_components
from platepick.operators.core import bipartite_core
from tests.support import assert_rows_equal, create_dataframe


@pytest.mark.parametrize("task_edges", [0, 40, 100_000])
def test_connected_components_of_chain_star_and_random_graphs(spark, task_edges):
    rng = random.Random(1)
    edges = [(f"chain{i}", f"chain{i + 1}") for i in range(200)]
    edges += [("star", f"ray{i}") for i in range(200)]
    edges += [tuple(map(str, rng.sample(range(200), 2))) for _ in range(90)]
    component_by_node = {node: {node} for edge in edges for node in edge}
    for source, target in edges:
        merged = component_by_node[source] | component_by_node[target]
        component_by_node.update(dict.fromkeys(merged, merged))
    edges_df = create_dataframe(
        spark, "source string, target string", [*edges, *edges[:5], ("loop", "loop")]
    )
    assert_rows_equal(
        connected_components(edges_df, task_edges),
        [(node, min(members)) for node, members in component_by_node.items()],
    )


def _reference_k_core(edges: set[tuple], k: int) -> list[tuple]:
    while True:
        left_degrees, right_degrees = Counter(left for left, _ in edges), Counter(
            right for _, right in edges
        )
        remaining_edges = {
            (left, right)
            for left, right in edges
            if min(left_degrees[left], right_degrees[right]) >= k
        }
        if remaining_edges == edges:
            return [
                (left, right, left_degrees[left], right_degrees[right])
                for left, right in edges
            ]
        edges = remaining_edges


@pytest.mark.parametrize("k", [2, 3, 50])
def test_k_core_handles_cascading_pruning_of_long_chain(spark, k):
    rng = random.Random(2)
    edges = {(str(rng.randrange(60)), str(rng.randrange(60))) for _ in range(260)}
    edges |= {(str(i), str(i + offset)) for i in range(59, 500) for offset in (0, 1)}
    core_df = bipartite_core(
        create_dataframe(spark, "a string, b string", edges), ["a", "b"], k
    )
    assert_rows_equal(
        core_df.select("a", "b", "a_degree", "b_degree"), _reference_k_core(edges, k)
    )

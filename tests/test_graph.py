"""Test graph algorithms against Python reference implementations on adversarial topologies."""

import random
from collections import defaultdict, deque
from itertools import pairwise
from unittest.mock import patch

import pytest

from closeout.operators import graph
from tests.support import make_df


def make_chain(prefix, length):
    return list(pairwise(f"{prefix}{n}" for n in range(length)))


def make_cycle(prefix, length):
    return [*make_chain(prefix, length), (f"{prefix}{length - 1}", f"{prefix}0")]


def make_random_graph(prefix, num_nodes, max_edges):
    rng = random.Random(num_nodes)
    return list(
        {
            tuple(f"{prefix}{n}" for n in rng.sample(range(num_nodes), 2))
            for _ in range(max_edges)
        }
    )


SHORTCUT_EDGES = [(f"l{n}", f"l{n + step}") for n in range(14) for step in (1, 2, 3)]
HUB_EDGES = [
    edge
    for n in range(30)
    for edge in [(f"in{n}", "hub"), ("hub", f"out{n}"), (f"out{n}", "end")]
]
CYCLIC_EDGES = [
    *make_cycle("odd", 7),
    *make_cycle("even", 8),
    ("even3", "exit"),
    ("tail", "odd0"),
    ("odd1", "even0"),
    *make_cycle("shut", 3),
]
BRANCHING_EDGES = [
    *SHORTCUT_EDGES,
    *HUB_EDGES,
    *CYCLIC_EDGES,
    *make_random_graph("t", 40, 60),
]


def compute_distances(edges, start):
    adjacency = defaultdict(list)
    for src, dst in edges:
        adjacency[src].append(dst)
    distances, queue = {start: 0}, deque([start])
    while queue:
        node = queue.popleft()
        for neighbour in adjacency[node]:
            if neighbour not in distances:
                distances[neighbour] = distances[node] + 1
                queue.append(neighbour)
    return distances


def reference_shortest_paths(edges):
    non_sinks = {src for src, _ in edges}
    for src in non_sinks:
        sink_paths = [
            (src, dst, length)
            for dst, length in compute_distances(edges, src).items()
            if dst not in non_sinks
        ]
        yield from sink_paths or [(src, None, None)]


def reference_longest_paths(edges):
    """Compute longest path lengths by iteratively removing sinks. Nodes that can reach a cycle get None."""
    lengths = dict.fromkeys(src for src, _ in edges)
    for layer in range(1, len(lengths) + 1):
        non_sinks = {src for src, _ in edges}
        edges = [(src, dst) for src, dst in edges if dst in non_sinks]
        lengths |= dict.fromkeys(non_sinks - {src for src, _ in edges}, layer)
    return lengths.items()


def assert_paths_match_reference(spark, edges):
    edges_df = make_df(spark, "src string, dst string", edges)
    assert sorted(
        map(tuple, graph.shortest_paths_to_sinks(edges_df).collect())
    ) == sorted(reference_shortest_paths(edges))
    assert sorted(
        map(tuple, graph.longest_paths_to_sinks(edges_df).collect())
    ) == sorted(reference_longest_paths(edges))


@pytest.fixture
def writes(monkeypatch):
    """Record the row count of each scratch table the algorithms materialize."""
    row_counts = []
    original_materialize = graph.materialize

    def materialize_and_count(df, **totals):
        materialized = original_materialize(df, **totals, written="count(*)")
        row_counts.append(materialized.totals["written"])
        assert len(row_counts) < 60, "the algorithm does not converge"
        return materialized

    monkeypatch.setattr(graph, "materialize", materialize_and_count)
    return row_counts


def test_path_search_converges_in_few_iterations_on_long_chain(spark, writes):
    with patch.object(graph, "_extend", wraps=graph._extend) as extend_spy:
        assert_paths_match_reference(spark, [*make_chain("c", 1000), *BRANCHING_EDGES])
    assert extend_spy.call_count <= 2 * 12
    # Each iteration materializes two tables: its paths and the nodes touched by incomplete paths.
    assert len(writes) <= 2 * (extend_spy.call_count + 2)


def test_paths_stay_exact_when_doubling_exceeds_budget(spark, monkeypatch, writes):
    monkeypatch.setattr(graph, "MIN_PATH_BUDGET", 1)
    monkeypatch.setattr(graph, "PATHS_PER_EDGE", 1)
    assert_paths_match_reference(spark, BRANCHING_EDGES)
    assert max(writes) < 30 * 30


def test_connected_components_converge_in_few_iterations_on_long_chains_and_large_stars(
    spark, writes
):
    edges = [
        *make_chain("c", 1000),
        *((f"leaf{n}", "star") for n in range(3000)),
        *BRANCHING_EDGES,
        ("x", "y"),
        ("y", "x"),
    ]
    nodes_by_component = defaultdict(list)
    for row in graph.connected_components(
        make_df(spark, "src string, dst string", edges)
    ).collect():
        nodes_by_component[row.component].append(row.node)
    undirected_edges = edges + [(dst, src) for src, dst in edges]
    for component, nodes in nodes_by_component.items():
        assert sorted(nodes) == sorted(compute_distances(undirected_edges, component))
    assert sum(map(len, nodes_by_component.values())) == len(
        {src for src, _ in undirected_edges}
    )
    assert len(writes) <= 2 * 9

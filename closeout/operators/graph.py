"""Graph algorithms over a DataFrame of distinct ``(src, dst)`` edges without self-loops.

Connected components and path search both take a number of iterations logarithmic in the length of
the longest chain, and their input shrinks as nodes are resolved. Each iteration is materialized to
scratch storage, so losing an executor recomputes at most part of one iteration.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from closeout.operators.joins import (
    HotKeys,
    fits_broadcast,
    lookup_join,
    many_to_many_join,
)
from closeout.sources.scratch import materialize

# An iteration may hold this many open paths per edge, or MIN_PATH_BUDGET in total if that is larger.
PATHS_PER_EDGE = 4
MIN_PATH_BUDGET = 1_000_000
# Cap on path length, which grows without bound in a cycle. No valid path is this long.
_ENDLESS = 2**31 - 2


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every node, where ``component`` is a representative node.

    Uses randomized contraction (cf. Bögeholz, Brand and Todor, "In-database connected component
    analysis", 2020). Each node maps to its lowest-ranked neighbour, then to that node's lowest-ranked
    neighbour if it ranks lower still. Nodes that map to the same target are merged. One iteration
    collapses a star of any size and reduces a chain to a third of its length.
    """
    merges, edges = [], materialize(edges).rows
    for seed in count():
        node_mapping = materialize(_merge_neighbours(edges, seed)).rows
        merges.append(node_mapping)
        # A star's edges become identical once one endpoint is remapped, so add a tag to salt the join on.
        tagged = edges.selectExpr("src", "dst", "hash(src, dst) AS tag")
        contracted = _remap_nodes(
            _remap_nodes(tagged, node_mapping, "src"),
            node_mapping,
            "dst",
            HotKeys(edges, "dst"),
        )
        undirected = contracted.selectExpr(
            "least(src, dst) AS src", "greatest(src, dst) AS dst"
        )
        edges, totals = materialize(
            undirected.filter("src <> dst").distinct(), edges="count(*)"
        )
        if not totals["edges"]:
            return _compose_merges(merges)


def _merge_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    def build_rank_expr(column: str) -> str:
        return f"struct(xxhash64({seed}, {column}) AS hash, {column} AS node)"

    # Apply the null filter the join would infer, so both uses of min_neighbours share a shuffle.
    adjacency = edges.selectExpr(
        "stack(2, src, dst, dst, src) AS (node, neighbour)"
    ).filter("node IS NOT NULL")
    min_neighbours = adjacency.groupBy("node").agg(
        expr(f"min({build_rank_expr('neighbour')}).node AS component")
    )
    lower_ranked = min_neighbours.filter(
        f"{build_rank_expr('component')} < {build_rank_expr('node')}"
    )
    return _remap_nodes(min_neighbours, lower_ranked, hot=HotKeys(adjacency, "node"))


def _compose_merges(merges: list[DataFrame]) -> DataFrame:
    """Compose the node mappings, broadcasting small ones and joining large ones from last to first."""
    first, *remaining = merges
    if not all(map(fits_broadcast, remaining)):
        remaining = [materialize(_compose_merges(remaining)).rows]
    return reduce(_remap_nodes, remaining, first)


def _remap_nodes(
    rows: DataFrame,
    merges: DataFrame,
    column: str = "component",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Replace each node in ``column`` with its component from ``merges``, leaving unmapped nodes unchanged."""
    lookup = merges.selectExpr(f"node AS {column}", "component AS next")
    joined = lookup_join(
        rows, lookup, column, "left", spread=", ".join(rows.columns), hot=hot
    )
    return joined.withColumn(column, expr(f"coalesce(next, {column})")).drop("next")


def shortest_paths_to_sinks(edges: DataFrame) -> DataFrame:
    """Return ``(src, dst, length)`` for the shortest path from each node to each reachable sink.

    A node whose paths all end in cycles gets one row with null ``dst`` and ``length``.
    """
    paths_by_iteration = []
    for iteration in _iterate_path_doubling(_initial_paths(edges), "min"):
        paths_by_iteration.append(iteration.paths)
        if not iteration.improved:
            break
    shortest_paths = (
        _union_completed_paths(paths_by_iteration)
        .groupBy("src", "dst")
        .agg(expr("min(length) AS length"))
    )
    if not iteration.unsettled:
        return shortest_paths
    nodes_without_sink = (
        iteration.paths.groupBy("src").agg(expr("every(open) AS stuck")).filter("stuck")
    )
    return shortest_paths.unionByName(
        nodes_without_sink.select("src"), allowMissingColumns=True
    )


def longest_paths_to_sinks(edges: DataFrame) -> DataFrame:
    """Return ``(src, length)`` for each non-sink node's longest path. ``length`` is null if it reaches a cycle."""
    # The destination sink is irrelevant here, so treat all sinks as a single node.
    initial_paths = _initial_paths(edges).selectExpr(
        "src", "IF(open, dst, NULL) AS dst", "open", "length"
    )
    paths_by_iteration, prev_unsettled = [], None
    for iteration in _iterate_path_doubling(initial_paths.distinct(), "max"):
        paths_by_iteration.append(iteration.paths)
        # Each iteration settles at least one node until only nodes that reach a cycle remain.
        if iteration.unsettled == prev_unsettled:
            break
        prev_unsettled = iteration.unsettled
    paths = _union_completed_paths(paths_by_iteration).union(
        iteration.paths.filter("open")
    )
    return paths.groupBy("src").agg(expr("IF(any(open), NULL, max(length)) AS length"))


class _PathIteration(NamedTuple):
    """State after one iteration. A path is ``open``, and its ``src`` unsettled, while its ``dst`` is not a sink."""

    paths: DataFrame
    improved: int
    unsettled: int


def _initial_paths(edges: DataFrame) -> DataFrame:
    non_sinks = (
        edges.selectExpr("src AS dst").distinct().selectExpr("dst", "true AS leads_on")
    )
    flagged_edges = lookup_join(edges, non_sinks, "dst", "left", spread="src")
    return flagged_edges.selectExpr(
        "src", "dst", "leads_on IS NOT NULL AS open", "1L AS length"
    )


def _union_completed_paths(paths_by_iteration: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, paths_by_iteration).filter("NOT open")


def _iterate_path_doubling(paths: DataFrame, best: str) -> Iterator[_PathIteration]:
    """Extend each open path with the paths from its destination, doubling its reach, until none is open.

    Doubling through branching nodes multiplies the open paths. If that would exceed the budget, paths
    ending at high fan-out nodes are deferred and extended only with those nodes' completed paths.
    This takes more iterations but gives the same result.
    """
    materialized = materialize(
        paths, improved="count_if(NOT open)", open="count_if(open)", size="count(*)"
    )
    budget = max(MIN_PATH_BUDGET, PATHS_PER_EDGE * materialized.totals["size"])
    while True:
        paths = materialized.rows.select("src", "dst", "open", "length")
        if not materialized.totals["open"]:
            yield _PathIteration(paths, materialized.totals["improved"], 0)
            return
        endpoints = paths.filter("open").selectExpr(
            "stack(2, src, true, dst, false) AS (node, leaves)"
        )
        degrees = endpoints.groupBy("node").agg(
            expr("count_if(leaves) AS leaving"),
            expr("count_if(NOT leaves) AS arriving"),
        )
        active_nodes, totals = materialize(
            degrees,
            unsettled="count_if(leaving > 0)",
            doubled="sum(double(leaving) * arriving)",
        )
        yield _PathIteration(
            paths, materialized.totals["improved"], totals["unsettled"]
        )

        max_fanout = max(1, budget // materialized.totals["open"])
        high_fanout_nodes = (
            active_nodes.filter(f"leaving > {max_fanout}")
            if totals["doubled"] > budget
            else None
        )
        materialized = materialize(
            _extend(paths, active_nodes, high_fanout_nodes, best),
            improved="count_if(improved)",
            open="count_if(open)",
        )


def _extend(
    paths: DataFrame, live: DataFrame, crowded: DataFrame | None, best: str
) -> DataFrame:
    open_paths = paths.filter("open")
    completed_paths = paths.filter("NOT open")

    def filter_by_endpoint(
        rows: DataFrame, endpoint: str, nodes: DataFrame, how: str = "left_semi"
    ) -> DataFrame:
        return lookup_join(
            rows,
            nodes.selectExpr(f"node AS {endpoint}"),
            endpoint,
            how,
            spread="src, dst",
        )

    # Completed paths from nodes where no open path starts or ends are final and are not carried forward.
    retained = filter_by_endpoint(completed_paths, "src", live)
    suffixes = paths
    if crowded is not None:
        retained = retained.unionByName(filter_by_endpoint(open_paths, "dst", crowded))
        suffixes = completed_paths.unionByName(
            filter_by_endpoint(open_paths, "src", crowded, "left_anti")
        )
    prefixes = open_paths.selectExpr("src", "dst AS via", "length AS so_far")
    extended = many_to_many_join(
        prefixes, suffixes.withColumnRenamed("src", "via"), "via"
    ).selectExpr("src", "dst", "open", f"least(so_far + length, {_ENDLESS}) AS length")
    candidates = extended.unionByName(
        retained.selectExpr("*", "length AS known"), allowMissingColumns=True
    )
    return candidates.groupBy("src", "dst", "open").agg(
        expr(f"{best}(length) AS length"),
        expr(f"NOT open AND NOT {best}(length) <=> {best}(known) AS improved"),
    )

"""Graph analysis of the account map: chains, splits, merges and cycles of renumberings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from closeout.functions.decision_table import DecisionTable
from closeout.operators import graph
from closeout.operators.joins import lookup_join
from closeout.operators.migration import IS_OPEN, get_distinct_account_pairs
from closeout.sources.scratch import materialize


def get_renumbering_edges(account_map: DataFrame) -> DataFrame:
    """Return the distinct renumberings as ``(src, dst)`` edges, excluding self-loops."""
    return (
        get_distinct_account_pairs(account_map)
        .filter("legacy_acct <> new_acct")
        .toDF("src", "dst")
    )


def resolve_successors(account_map: DataFrame) -> DataFrame:
    """Resolve each legacy number to its final account numbers, with the minimum hop count to each.

    A number whose paths all end in cycles gets one row with null ``final_acct`` and ``hops``.
    """
    paths = graph.shortest_paths_to_sinks(get_renumbering_edges(account_map))
    return paths.selectExpr(
        "src AS legacy_acct", "dst AS final_acct", "int(length) AS hops"
    )


def find_previously_migrated(
    account_map: DataFrame, customer_accounts: DataFrame, feed: DataFrame
) -> DataFrame:
    """Return the legacy numbers with a path to another number that is already in the master or the feed.

    Edges into a known number are redirected to a sink node for that number, so each path stops at
    the first known number it reaches.
    """
    known_numbers = (
        customer_accounts.select("account_number")
        .union(feed.select("new_acct"))
        .toDF("dst")
        .distinct()
    )
    flagged_edges = lookup_join(
        get_renumbering_edges(account_map),
        known_numbers.selectExpr("dst", "true AS known"),
        "dst",
        "left",
        spread="src",
    )
    paths = graph.shortest_paths_to_sinks(
        flagged_edges.selectExpr(
            "'>' || src AS src", "IF(known, '=', '>') || dst AS dst"
        )
    )
    paths_to_known = paths.filter(
        "startswith(dst, '=') AND substr(dst, 2) <> substr(src, 2)"
    )
    return paths_to_known.selectExpr("substr(src, 2) AS legacy_acct").distinct()


_UNRESOLVED_MAPPING_RULES = DecisionTable(
    ["event_code", "event_type", "message"],
    (
        "legacy_acct IS NULL OR new_acct IS NULL",
        "INCOMPLETE_MAPPING",
        "INFO",
        "Skipped: a number is missing",
    ),
    (
        "legacy_acct = new_acct",
        "SELF_MAPPING",
        "INFO",
        "Skipped: the number is mapped to itself",
    ),
    (
        "loops",
        "ONLY_LOOPS",
        "WARN",
        "Skipped: every renumbering from the new number runs into a loop",
    ),
)


def build_unresolved_mapping_events(
    account_map: DataFrame, successors: DataFrame
) -> DataFrame:
    """Build a migration log event for each map row that leads to no successor from ``resolve_successors``."""
    unresolved = successors.filter("final_acct IS NULL").selectExpr(
        "legacy_acct AS new_acct", "true AS loops"
    )
    labeled = _UNRESOLVED_MAPPING_RULES.label(
        lookup_join(account_map, unresolved, "new_acct", "left")
    )
    return labeled.filter("event_code IS NOT NULL").select(
        "legacy_acct", "new_acct", *_UNRESOLVED_MAPPING_RULES.outputs
    )


def migration_waves(account_map: DataFrame) -> DataFrame:
    """Assign each legacy number to the earliest migration wave after all of its predecessors.

    A number in a cycle, or downstream of one, cannot be migrated and is flagged as ``blocked``.
    """
    edges = get_renumbering_edges(account_map)
    upstream_paths = graph.longest_paths_to_sinks(edges.toDF("dst", "src"))
    depths = upstream_paths.selectExpr("src", "length", "length IS NULL AS endless")
    return (
        edges.select("src")
        .distinct()
        .join(depths, "src", "left")
        .selectExpr(
            "src AS legacy_acct",
            "IF(endless, NULL, int(coalesce(length, 0) + 1)) AS wave",
            "coalesce(endless, false) AS blocked",
        )
    )


def migration_families(
    account_map: DataFrame, customer_accounts: DataFrame
) -> DataFrame:
    """Assign each mapped number to a family: its connected component, identified by the smallest number."""
    active_counts = (
        customer_accounts.filter(IS_OPEN)
        .groupBy(expr("account_number AS node"))
        .count()
    )
    components = graph.connected_components(get_renumbering_edges(account_map))
    members = materialize(components.join(active_counts, "node", "left")).rows
    families = members.groupBy("component").agg(
        expr("min(node) AS family_id"),
        expr("count(*) AS family_numbers"),
        expr("coalesce(sum(count), 0) AS family_active_rows"),
    )
    return lookup_join(members, families, "component", spread="node").selectExpr(
        "node AS acct_number", "family_id", "family_numbers", "family_active_rows"
    )

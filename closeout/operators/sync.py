"""Sync a foreign key column with a master table by setting it to the join key on matched rows."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from closeout.functions.sql_text import quoted
from closeout.operators.joins import HotKeys, lookup_join, prefilter, sparse_join
from closeout.operators.updates import update_where


@dataclass(frozen=True)
class SyncMapping:
    """Column mapping for a sync: the target's ``column`` is set to ``key`` where ``key`` matches a ``source_key``."""

    key: str = "customer_number"
    column: str = "acct"
    source_key: str = "acct_number"

    @property
    def is_stale(self) -> str:
        """SQL predicate for rows that would be updated if matched."""
        return f"NOT {self.column} <=> {self.key}"


ACCOUNT_SYNC_MAPPING = SyncMapping()
# Default ``set_aside`` predicate, which excludes no keys from the sync.
ALWAYS_FALSE = "false"


def sync_preview(
    target: DataFrame, source: DataFrame, link: SyncMapping = ACCOUNT_SYNC_MAPPING
) -> DataFrame:
    """Return the key, old value and new value of each row that a sync would update."""
    source_keys = _get_source_keys(target, source, link).distinct()
    stale_rows = target.filter(link.is_stale).select(link.key, link.column)
    return lookup_join(stale_rows, source_keys, link.key, "left_semi").selectExpr(
        link.key,
        f"{link.column} AS old_{link.column}",
        f"{link.key} AS new_{link.column}",
    )


def plan_sync(
    target: DataFrame, source: DataFrame, link: SyncMapping = ACCOUNT_SYNC_MAPPING
) -> DataFrame:
    """Return each target key's ``matched`` flag, row count (``copies``), and expected and actual update counts.

    The expected count is what joining the before and after tables on the key would report: the
    row pairs whose old and new values differ. Duplicate keys fan out in that join, inflating it
    above the actual count. The pair count is derived from value frequencies, so the pairs are
    never materialized.
    """
    value_counts = target.groupBy(link.key, link.column).agg(
        expr("CAST(count(*) AS DECIMAL(18)) AS n")
    )
    unioned = value_counts.selectExpr(
        link.key, "n", f"{link.is_stale} AS stale"
    ).unionByName(_get_source_keys(target, source, link), allowMissingColumns=True)
    grouped_by_key = unioned.filter(f"{link.key} IS NOT NULL").groupBy(link.key)
    key_counts = grouped_by_key.agg(
        expr("any(n IS NULL) AS matched"),
        expr("sum(bigint(n)) AS copies"),
        expr("sum(IF(stale, bigint(n), 0)) AS stale_rows"),
        expr("sum(n * n) AS equal_pairs"),
    )
    row_count_sql = "CAST(copies AS DECIMAL(18))"
    return key_counts.filter("copies > 0").selectExpr(
        link.key,
        "matched",
        "copies",
        f"IF(matched, {row_count_sql} * stale_rows, {row_count_sql} * copies - equal_pairs) AS expected_updates",
        "IF(matched, stale_rows, 0) AS actual_updates",
    )


def apply_sync(
    target: DataFrame,
    plan: DataFrame,
    link: SyncMapping = ACCOUNT_SYNC_MAPPING,
    exclude_condition: str = ALWAYS_FALSE,
) -> DataFrame:
    """Return the full target table after a sync, leaving keys that match ``exclude_condition`` unchanged.

    ``outcome`` is UPDATED, SET_ASIDE or null. Only rows with an updated or excluded key are shuffled. With no
    exclusion condition, only the updated rows are shuffled.
    """
    key_flags = plan.filter(f"actual_updates > 0 OR {exclude_condition}")
    key_flags = key_flags.selectExpr(
        f"{link.key} AS _key", f"{exclude_condition} AS set_aside"
    )
    needs_lookup = link.is_stale if exclude_condition == ALWAYS_FALSE else "true"
    keyed_target = target.selectExpr(
        "*", f"IF({needs_lookup}, {link.key}, NULL) AS _key"
    )
    with_outcomes = sparse_join(
        keyed_target, key_flags, "_key", "left", hot=HotKeys(keyed_target, "_key")
    ).selectExpr(
        *map(quoted, target.columns),
        f"CASE WHEN set_aside THEN 'SET_ASIDE' WHEN NOT set_aside AND {link.is_stale} THEN 'UPDATED' END AS outcome",
    )
    return update_where(
        with_outcomes, "outcome = 'UPDATED'", {link.column: col(link.key)}
    )


def fill_missing_outcomes(
    synced: DataFrame, plan: DataFrame, link: SyncMapping = ACCOUNT_SYNC_MAPPING
) -> DataFrame:
    """Fill null outcomes from ``apply_sync`` with UNCHANGED for matched keys and NO_MATCH otherwise.

    This joins every row, so prune the input to the columns that the report needs first.
    """
    joined = lookup_join(
        synced, plan.filter("matched").select(link.key, "matched"), link.key, "left"
    )
    with_outcomes = joined.withColumn(
        "outcome", expr("coalesce(outcome, IF(matched, 'UNCHANGED', 'NO_MATCH'))")
    )
    return with_outcomes.select(*map(quoted, synced.columns))


def _get_source_keys(
    target: DataFrame, source: DataFrame, link: SyncMapping
) -> DataFrame:
    return prefilter(
        source.selectExpr(f"{link.source_key} AS {link.key}"), link.key, target
    )

"""Account migration: close legacy accounts and open their successors under new numbers.

The master table here is ``customer_accounts``. It has no row id, and a row is active while its
``close_date`` is null. All decisions use the pre-run snapshot of the master, so mappings are not
followed transitively; ``lineage`` handles chains.

When building the new master, only rows with mapped numbers are shuffled. The rest go directly from
the scan to the writer.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from closeout.functions.codes import normalize_code
from closeout.functions.sql_text import timestamp_literal, quoted
from closeout.operators.joins import (
    HotKeys,
    fits_broadcast,
    lookup_join,
    many_to_many_join,
    prefilter,
    split_by_bloom_filter,
    sparse_join,
)
from closeout.operators.updates import update_where
from closeout.sources.scratch import materialize

IS_OPEN = "close_date IS NULL"


def get_distinct_account_pairs(account_map: DataFrame) -> DataFrame:
    """Return the distinct ``(legacy_acct, new_acct)`` pairs in which neither number is null."""
    return account_map.select("legacy_acct", "new_acct").dropna().distinct()


def classify_mappings(
    customer_accounts: DataFrame, account_map: DataFrame, feed: DataFrame
) -> DataFrame:
    """Return one row per pair whose legacy number is in the master, with that number's row counts.

    If any target of a legacy number is already in the feed or the master, the number is treated as
    previously migrated and none of its targets are created.
    """
    mapped_numbers = account_map.selectExpr(
        "explode(array(legacy_acct, new_acct)) AS account_number"
    )
    accounts = prefilter(customer_accounts, "account_number", mapped_numbers)
    existing_numbers = (
        accounts.selectExpr("account_number AS new_acct", "true AS from_master")
        .union(feed.selectExpr("new_acct", "false"))
        .groupBy("new_acct")
        .agg(
            expr("any(NOT from_master) AS in_feed"),
            expr("any(from_master) AS in_master"),
        )
    )
    pairs = get_distinct_account_pairs(account_map)
    hot_keys = HotKeys(account_map, "new_acct")
    flagged = lookup_join(
        pairs, existing_numbers, "new_acct", "left", spread="legacy_acct", hot=hot_keys
    )
    targets = materialize(flagged.fillna(False)).rows
    existing_targets = targets.filter("in_feed OR in_master")
    account_flags = accounts.selectExpr(
        "account_number AS legacy_acct",
        f"{IS_OPEN} AS is_open",
        f"{normalize_code('account_type')} = 'MAIN' AS is_main",
    )
    # Union in the existing targets by legacy number; they are the only rows with a null is_open.
    legacy_stats = (
        account_flags.unionByName(
            existing_targets.select("legacy_acct"), allowMissingColumns=True
        )
        .groupBy("legacy_acct")
        .agg(
            expr("count(is_open) AS legacy_rows"),
            expr("count(is_open) = count(*) AS needs_creation"),
            expr("count_if(is_open) AS legacy_active_count"),
            expr("count_if(is_main AND NOT is_open) AS closed_mains"),
            expr("count_if(NOT is_main AND is_open) AS active_subs"),
        )
        .filter("legacy_rows > 0")
    )
    return lookup_join(
        targets, legacy_stats.drop("legacy_rows"), "legacy_acct", spread="new_acct"
    )


def rows_to_close(accounts: DataFrame, mappings: DataFrame) -> DataFrame:
    """Return each active row of a mapped legacy number once, whether or not a successor is created."""
    return lookup_join(
        accounts.filter(IS_OPEN),
        _get_legacy_numbers(mappings),
        "account_number",
        "left_semi",
    )


def rows_to_insert(
    accounts: DataFrame, mappings: DataFrame, run_time: datetime
) -> DataFrame:
    """Return a newly opened copy of each active legacy row for every mapping that needs creation."""
    to_create = mappings.filter("needs_creation").selectExpr(
        "legacy_acct AS account_number", "new_acct"
    )
    copies = many_to_many_join(accounts.filter(IS_OPEN), to_create, "account_number")
    open_updates = {
        "account_number": "new_acct",
        "open_date": timestamp_literal(run_time),
        "status": "'OPEN'",
    }
    return copies.withColumns(
        {name: expr(value) for name, value in open_updates.items()}
    ).drop("new_acct")


def apply_migration(
    accounts: DataFrame, mappings: DataFrame, run_time: datetime
) -> DataFrame:
    """Return the migrated master with ``prev_status`` and ``row_action`` (CLOSED, KEPT or INSERTED)."""
    flagged = (
        _flag_rows_to_close(accounts, mappings)
        .drop("is_mapped")
        .withColumn("prev_status", col("status"))
    )
    close_updates = {
        "close_date": expr(timestamp_literal(run_time)),
        "status": lit("CLOSED"),
    }
    candidates = (
        accounts
        if fits_broadcast(mappings)
        else split_by_bloom_filter(
            accounts, "account_number", _get_legacy_numbers(mappings)
        )[0]
    )
    inserts = rows_to_insert(candidates, mappings, run_time).selectExpr(
        "*", "'INSERTED' AS row_action"
    )
    return update_where(flagged, "row_action = 'CLOSED'", close_updates).unionByName(
        inserts, allowMissingColumns=True
    )


def check_row_counts(mappings: DataFrame) -> DataFrame:
    """Add each mapping's target insert count and whether it matches the active legacy row count."""
    by_target = mappings.filter("needs_creation").groupBy("new_acct")
    insert_counts = by_target.agg(expr("sum(legacy_active_count) AS to_insert_count"))
    with_counts = lookup_join(
        mappings, insert_counts, "new_acct", "left", spread="legacy_acct"
    )
    return with_counts.fillna(0, "to_insert_count").selectExpr(
        "*", "legacy_active_count = to_insert_count AS counts_match"
    )


_COUNTS_MESSAGE_SQL = (
    "legacy_active_count || ' active legacy rows, ' || to_insert_count || ' new rows'"
)
# Log events per mapping, as (event code, event type, SQL condition, SQL message).
_EVENT_RULES = (
    (
        "MAIN_CLOSED_SUB_OPEN",
        "WARN",
        "needs_creation AND closed_mains > 0 AND active_subs > 0",
        "'A main is closed while a sub is open; review this account'",
    ),
    (
        "NOTHING_ACTIVE",
        "INFO",
        "needs_creation AND legacy_active_count = 0",
        "'The legacy number has no active row to carry over'",
    ),
    (
        "COUNTS_VERIFIED",
        "INFO",
        "counts_match",
        f"'Counts agree: ' || {_COUNTS_MESSAGE_SQL}",
    ),
    (
        "COUNT_MISMATCH",
        "WARN",
        "NOT counts_match",
        f"'Counts differ: ' || {_COUNTS_MESSAGE_SQL}",
    ),
    (
        "MISMATCH_AFTER_COMMIT",
        "WARN",
        "NOT counts_match",
        f"'Committed with ' || {_COUNTS_MESSAGE_SQL}",
    ),
)


def migration_log(
    checked_mappings: DataFrame, accounts: DataFrame, account_map: DataFrame
) -> DataFrame:
    """Build log events from ``check_row_counts`` output, plus one per map row with an unknown legacy number."""
    stack_args = ", ".join(
        f"'{code}', '{event_type}', {message}, {condition}"
        for code, event_type, condition, message in _EVENT_RULES
    )
    events = checked_mappings.selectExpr(
        "legacy_acct",
        "new_acct",
        f"stack({len(_EVENT_RULES)}, {stack_args}) AS (event_code, event_type, message, happened)",
    )
    known_numbers = _get_known_numbers(accounts, account_map)
    skipped = lookup_join(
        account_map, known_numbers, "legacy_acct", "left_anti"
    ).selectExpr(
        "legacy_acct",
        "new_acct",
        "'LEGACY_NOT_FOUND' AS event_code",
        "'INFO' AS event_type",
        "'Skipped: the master has no row with the legacy number' AS message",
    )
    return events.filter("happened").drop("happened").unionByName(skipped)


# Maps column names to JSON keys in the audit's before and after states.
_STATE_JSON_KEYS = {
    "account_number": "AccountNumber",
    "account_type": "AccountType",
    "customer_name": "CustomerName",
    "address": "Address",
    "open_date": "OpenDate",
    "close_date": "CloseDate",
    "status": "Status",
}


def migration_audit(migrated: DataFrame) -> DataFrame:
    """Build an audit record, with JSON before and after states, for each row ``apply_migration`` closed or inserted."""
    was_closed = "row_action = 'CLOSED'"
    return migrated.filter("row_action <> 'KEPT'").selectExpr(
        f"IF({was_closed}, 'CLOSE_LEGACY', 'INSERT_NEW') AS action_type",
        f"IF({was_closed}, account_number, NULL) AS legacy_account",
        "account_number AS new_account",
        "account_type",
        f"IF({was_closed}, {_state_json_sql(close_date='NULL', status='prev_status')}, NULL) AS before_state",
        f"{_state_json_sql()} AS after_state",
    )


def _state_json_sql(**overrides: str) -> str:
    values = {name: overrides.get(name, name) for name in _STATE_JSON_KEYS}
    for name in ("open_date", "close_date"):
        # The JSON writer's default format would truncate timestamps to milliseconds.
        values[name] = f"replace(CAST({values[name]} AS STRING), ' ', 'T')"
    fields = ", ".join(
        f"{values[name]} AS {key}" for name, key in _STATE_JSON_KEYS.items()
    )
    return f"to_json(struct({fields}), map('ignoreNullFields', 'true'))"


def close_and_open(
    accounts: DataFrame, account_map: DataFrame, feed: DataFrame, run_time: datetime
) -> DataFrame:
    """Return the master after the simple migration, with ``row_action`` (CLOSED, KEPT, OPENED or BACKFILLED).

    Active mapped rows get a close date. A stub row is inserted for each missing successor of a known
    legacy number, then for each feed number that is still missing. ``is_mapped`` flags all rows of
    mapped numbers, whether closed in this run or earlier.
    """
    pairs = account_map.select("legacy_acct", "new_acct").dropna()
    known_numbers = _get_known_numbers(accounts, account_map)
    targets = lookup_join(pairs, known_numbers, "legacy_acct", "left_semi")
    candidates = pairs.selectExpr("new_acct AS account_number").union(
        feed.select("new_acct")
    )
    numbers_by_source = (
        prefilter(accounts, "account_number", candidates)
        .selectExpr("account_number", "true AS in_master", "false AS is_target")
        .union(targets.selectExpr("new_acct", "false", "true"))
        .union(feed.selectExpr("new_acct", "false", "false"))
    )
    missing_numbers = (
        numbers_by_source.dropna()
        .groupBy("account_number")
        .agg(expr("any(in_master) AS in_master"), expr("any(is_target) AS is_target"))
        .filter("NOT in_master")
    )
    inserts = missing_numbers.selectExpr(
        "account_number",
        f"{timestamp_literal(run_time)} AS open_date",
        "IF(is_target, 'OPENED', 'BACKFILLED') AS row_action",
    )
    close_updates = {"close_date": expr(timestamp_literal(run_time))}
    existing_rows = update_where(
        _flag_rows_to_close(accounts, pairs), "row_action = 'CLOSED'", close_updates
    )
    return existing_rows.unionByName(inserts, allowMissingColumns=True)


def build_close_and_open_audit(master: DataFrame) -> DataFrame:
    """Build an audit record, with the action and before and after dates, for each mapped ``close_and_open`` row."""
    return master.filter("is_mapped").selectExpr(
        "account_number",
        "IF(row_action = 'CLOSED', 'CLOSE OLD ACCOUNT', 'NO ACTION') AS action_taken",
        "open_date AS open_date_before",
        "IF(row_action = 'CLOSED', NULL, close_date) AS close_date_before",
        "open_date AS open_date_after",
        "close_date AS close_date_after",
        "CAST(NULL AS STRING) AS error_message",
    )


def summarize_successors(mappings: DataFrame) -> DataFrame:
    """Return the successor count and smallest successor for each legacy number (as ``acct``).

    Successors are the number's existing targets or, if it has none, all targets that the migration
    creates. Self-mappings are excluded.
    """
    successor_mappings = mappings.filter(
        "(needs_creation OR in_feed OR in_master) AND new_acct <> legacy_acct"
    )
    return successor_mappings.groupBy(expr("legacy_acct AS acct")).agg(
        expr("count(*) AS successor_count"), expr("min(new_acct) AS successor")
    )


def repoint_customers(customers: DataFrame, successors: DataFrame) -> DataFrame:
    """Update each customer's ``acct`` to its only successor; splits are left unchanged and marked AMBIGUOUS.

    ``successors`` comes from ``summarize_successors``. Adds ``old_acct``, ``successor_count`` and ``outcome``.
    """
    classified = sparse_join(
        customers, successors, "acct", "left", hot=HotKeys(customers, "acct")
    ).selectExpr(
        *map(quoted, customers.columns),
        "acct AS old_acct",
        "coalesce(successor_count, 0) AS successor_count",
        """CASE WHEN successor_count = 1 THEN 'REPOINTED' WHEN successor_count > 1 THEN 'AMBIGUOUS'
                ELSE 'NOT_MIGRATED' END AS outcome""",
        "successor",
    )
    return update_where(
        classified, "outcome = 'REPOINTED'", {"acct": col("successor")}
    ).drop("successor")


def _get_known_numbers(accounts: DataFrame, account_map: DataFrame) -> DataFrame:
    account_numbers = accounts.selectExpr("account_number AS legacy_acct")
    return prefilter(account_numbers, "legacy_acct", account_map).distinct()


def _get_legacy_numbers(mappings: DataFrame) -> DataFrame:
    return mappings.selectExpr("legacy_acct AS account_number").distinct()


def _flag_rows_to_close(accounts: DataFrame, mappings: DataFrame) -> DataFrame:
    mapped_numbers = _get_legacy_numbers(mappings).selectExpr("*", "true AS is_mapped")
    return sparse_join(
        accounts,
        mapped_numbers,
        "account_number",
        "left",
        hot=HotKeys(accounts, "account_number"),
    ).selectExpr(
        *map(quoted, accounts.columns),
        "is_mapped",
        f"IF(is_mapped AND {IS_OPEN}, 'CLOSED', 'KEPT') AS row_action",
    )

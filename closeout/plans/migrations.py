"""Jobs that migrate accounts to new account numbers and propagate the changes to customer records."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from closeout.operators import lineage, migration
from closeout.operators.joins import lookup_join, prefilter
from closeout.plans.runs import Attempt, Expect, job
from closeout.sources.scratch import materialize
from closeout.sources.warehouse import RUN_METADATA_COLUMN

_LOG = "legacy_acct string, new_acct string, event_code string, event_type string, message string"
_AUDIT = (
    "account_number string, action_taken string, open_date_before timestamp_ntz,"
    " close_date_before timestamp_ntz, open_date_after timestamp_ntz,"
    " close_date_after timestamp_ntz, error_message string"
)


@job
def migrate_accounts(
    run: Attempt,
    customer_accounts: DataFrame,
    account_map: DataFrame,
    feed: DataFrame,
    follow_chains: bool = False,
) -> None:
    """Close mapped legacy rows in ``customer_accounts`` and insert copies under the new account numbers.

    Overwrites ``migration_plan`` and appends to ``migration_audit`` and ``migration_log``. Mappings
    with row count mismatches are logged as warnings and don't fail the run.

    With ``follow_chains``, mappings are resolved transitively to their final account numbers, so no account
    is opened under a number that is itself being replaced. Accounts whose mappings lead only to cycles are
    left unchanged. An account whose chain passes through an existing account number is treated as already
    migrated: it is closed and no new account is opened.
    """
    error_fields = {"event_code": "RUN_FAILED", "event_type": "ERROR"}
    run.log_errors_to(
        "migration_log", _LOG, lambda message: error_fields | {"message": message}
    )
    if follow_chains:
        account_map, mappings, unresolved_events = _resolve_mapping_chains(
            customer_accounts, account_map, feed
        )
    else:
        mappings = migration.classify_mappings(customer_accounts, account_map, feed)
        unresolved_events = None
    plan_write = run.replace(
        "migration_plan",
        mappings,
        to_insert="coalesce(sum(IF(needs_creation, legacy_active_count, 0)), 0)",
    )
    master_write = run.replace_master(
        "customer_accounts",
        migration.apply_migration(customer_accounts, plan_write.rows, run.time),
        ["row_action", "prev_status"],
        Expect(
            "rows inserted",
            f"count_if({RUN_METADATA_COLUMN}.row_action = 'INSERTED')",
            plan_write.totals["to_insert"],
        ),
        source=customer_accounts,
    )
    log = migration.migration_log(
        migration.check_row_counts(plan_write.rows), customer_accounts, account_map
    )
    run.append(
        "migration_log",
        log if unresolved_events is None else log.unionByName(unresolved_events),
    )
    run.append("migration_audit", migration.migration_audit(master_write.rows))


def _resolve_mapping_chains(
    customer_accounts: DataFrame, account_map: DataFrame, feed: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the legacy-to-final account map, its classified mappings, and log events for unresolved mappings."""
    successors = materialize(lineage.resolve_successors(account_map)).rows
    final_map = successors.dropna().selectExpr("legacy_acct", "final_acct AS new_acct")
    already_migrated = materialize(
        lineage.find_previously_migrated(account_map, customer_accounts, feed)
    ).rows
    mappings = migration.classify_mappings(customer_accounts, final_map, feed)
    flagged = lookup_join(
        mappings,
        already_migrated.selectExpr("*", "true AS moved"),
        "legacy_acct",
        "left",
        spread="new_acct",
    )
    adjusted_mappings = flagged.withColumn(
        "needs_creation", expr("needs_creation AND moved IS NULL")
    ).drop("moved")
    return (
        final_map,
        adjusted_mappings,
        lineage.build_unresolved_mapping_events(account_map, successors),
    )


@job
def close_and_open(
    run: Attempt, customer_accounts: DataFrame, account_map: DataFrame, feed: DataFrame
) -> None:
    """Close mapped ``customer_accounts`` rows, insert minimal successor rows, and append to ``close_open_audit``."""
    error_fields = {"action_taken": "ERROR"}
    run.log_errors_to(
        "close_open_audit",
        _AUDIT,
        lambda message: error_fields | {"error_message": message},
    )
    updated_accounts = migration.close_and_open(
        customer_accounts, account_map, feed, run.time
    )
    master_write = run.replace_master(
        "customer_accounts",
        updated_accounts,
        ["row_action", "is_mapped"],
        source=customer_accounts,
    )
    run.append(
        "close_open_audit", migration.build_close_and_open_audit(master_write.rows)
    )


@job
def repoint_customers(
    run: Attempt,
    customers: DataFrame,
    customer_accounts: DataFrame,
    account_map: DataFrame,
    feed: DataFrame,
) -> None:
    """Update account references in ``customer_records`` to their successors, skipping one-to-many mappings."""
    mappings = migration.classify_mappings(customer_accounts, account_map, feed)
    successors = materialize(migration.summarize_successors(mappings)).rows
    reference_counts = prefilter(customers, "acct", successors).groupBy("acct").count()
    update_counts = reference_counts.join(
        successors.filter("successor_count = 1"), "acct"
    )
    (expected_updates,) = update_counts.selectExpr("coalesce(sum(count), 0)").first()
    run.replace_master(
        "customer_records",
        migration.repoint_customers(customers, successors),
        ["old_acct", "successor_count", "outcome"],
        Expect(
            "rows updated",
            f"count_if(NOT acct <=> {RUN_METADATA_COLUMN}.old_acct)",
            expected_updates,
        ),
        source=customers,
    )

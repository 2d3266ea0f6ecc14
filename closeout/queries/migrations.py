"""Queries for account migrations, renumbering lineage and customer account link syncs."""

from pyspark.sql import DataFrame, SparkSession

from closeout.operators import lineage, migration, sync
from closeout.operators.joins import prefilter
from closeout.plans import migrations, syncs
from closeout.queries.settings import (
    RUN_STAMP_COLUMNS,
    RUN_TIME,
    create_run,
    read,
    read_for_update,
)
from closeout.sources.scratch import materialize

_INPUTS = ("customer_accounts", "account_map", "migrated_feed")
_ACCOUNT = (
    "account_number",
    "account_type",
    "customer_name",
    "address",
    "open_date",
    "close_date",
    "status",
)


def classify_mappings(spark: SparkSession, folder: str) -> DataFrame:
    """Flag whether each mapping's target is already migrated, exists in the master table, or must be created."""
    mappings = migration.classify_mappings(*read(spark, folder, *_INPUTS))
    return mappings.select(
        "legacy_acct", "new_acct", "in_feed", "in_master", "needs_creation"
    )


def migration_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rows a migration would close and the rows it would insert."""
    accounts, account_map, feed = read(spark, folder, *_INPUTS)
    classified = migration.classify_mappings(accounts, account_map, feed)
    mappings = materialize(
        classified.select("legacy_acct", "new_acct", "needs_creation")
    ).rows
    accounts = prefilter(
        accounts, "account_number", mappings.selectExpr("legacy_acct AS account_number")
    )
    closes = migration.rows_to_close(accounts, mappings)
    inserts = migration.rows_to_insert(accounts, mappings, RUN_TIME)
    return closes.selectExpr("'TO_CLOSE' AS change_set", *_ACCOUNT).union(
        inserts.selectExpr("'TO_INSERT'", *_ACCOUNT)
    )


def migration_count_check(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each mapping's active legacy row count with the number of rows to insert for its target."""
    mappings = materialize(
        migration.classify_mappings(*read(spark, folder, *_INPUTS))
    ).rows
    return migration.check_row_counts(mappings).select(
        "legacy_acct",
        "new_acct",
        "legacy_active_count",
        "to_insert_count",
        "counts_match",
    )


def migrate_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Run a migration and return the master table with the action applied to each row."""
    result = migrations.migrate_accounts(
        create_run(spark), *read_for_update(spark, folder, *_INPUTS)
    )
    return result.annotated("customer_accounts").select(*_ACCOUNT, "row_action")


def migrate_to_final_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Migrate each account number directly to its final successors and return the master table."""
    inputs = read_for_update(spark, folder, *_INPUTS)
    result = migrations.migrate_accounts(create_run(spark), *inputs, follow_chains=True)
    return result.annotated("customer_accounts").select(*_ACCOUNT, "row_action")


def migration_log(spark: SparkSession, folder: str) -> DataFrame:
    """Return the event log of a committed migration."""
    result = migrations.migrate_accounts(
        create_run(spark), *read_for_update(spark, folder, *_INPUTS)
    )
    return result.table("migration_log").drop(*RUN_STAMP_COLUMNS)


def migration_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return the audited before and after states of a committed migration."""
    result = migrations.migrate_accounts(
        create_run(spark), *read_for_update(spark, folder, *_INPUTS)
    )
    return result.table("migration_audit").drop(*RUN_STAMP_COLUMNS)


def close_and_open(spark: SparkSession, folder: str) -> DataFrame:
    """Close mapped accounts, open minimal successor records, and return the master's account numbers and dates."""
    result = migrations.close_and_open(
        create_run(spark), *read_for_update(spark, folder, *_INPUTS)
    )
    master = result.annotated("customer_accounts")
    return master.select("account_number", "open_date", "close_date", "row_action")


def close_and_open_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return the audit rows written by a close-and-open run."""
    result = migrations.close_and_open(
        create_run(spark), *read_for_update(spark, folder, *_INPUTS)
    )
    return result.table("close_open_audit").drop("error_message", *RUN_STAMP_COLUMNS)


def repoint_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's account link before and after propagating a migration."""
    inputs = read_for_update(spark, folder, "customer_records", *_INPUTS)
    customers = migrations.repoint_customers(create_run(spark), *inputs).annotated(
        "customer_records"
    )
    return customers.selectExpr(
        "customer_number", "old_acct", "acct AS new_acct", "successor_count", "outcome"
    )


def resolve_successors(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each legacy account number to its final successors by following renumbering chains."""
    return lineage.resolve_successors(*read(spark, folder, "account_map"))


def migration_waves(spark: SparkSession, folder: str) -> DataFrame:
    """Return the migration wave for each legacy account number."""
    return lineage.migration_waves(*read(spark, folder, "account_map"))


def migration_families(spark: SparkSession, folder: str) -> DataFrame:
    """Return the families (connected components) of account numbers that must be migrated and reconciled together."""
    return lineage.migration_families(
        *read(spark, folder, "account_map", "customer_accounts")
    )


def sync_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Return the customer rows whose account link a sync would update."""
    return sync.sync_preview(*read(spark, folder, "customer_records", "accounts"))


def sync_validated(spark: SparkSession, folder: str) -> DataFrame:
    """Return a sync's expected and actual update counts, and whether it committed."""
    inputs = read_for_update(spark, folder, "customer_records", "accounts")
    counts = (
        syncs.sync_validated(create_run(spark), *inputs)
        .table("sync_counts")
        .drop(*RUN_STAMP_COLUMNS)
    )
    cast_expr = "coalesce(try_cast(expected_update_count AS BIGINT), raise_error('The count exceeds a bigint'))"
    return counts.selectExpr(
        f"{cast_expr} AS expected_update_count", *counts.columns[1:]
    )


def sync_retry(spark: SparkSession, folder: str) -> DataFrame:
    """Return the customer table after a sync that excludes duplicate customer numbers."""
    inputs = read_for_update(spark, folder, "customer_records", "accounts")
    result = syncs.sync_retry(create_run(spark), *inputs)
    customers = result.annotated("customer_records").select(
        "customer_number", "acct", "status", "modify_date", "outcome"
    )
    return sync.fill_missing_outcomes(customers, result.table("sync_plan"))

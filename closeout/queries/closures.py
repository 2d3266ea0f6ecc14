"""Account closure queries. Each query runs a job and returns one of the tables it published."""

from pyspark.sql import DataFrame, SparkSession

from closeout.operators.tracking import EMPTY_LIST_CODE
from closeout.plans import (
    group_closures,
    request_files,
    tracked_closures,
    whole_run_closures,
)
from closeout.queries.settings import (
    RUN_STAMP_COLUMNS,
    create_run,
    read,
    read_for_update,
)

_LISTED = ("accounts", "close_requests")
_HELD = (*_LISTED, "account_holds")


def close_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the default closure's outcome for each row in a requested group and each unknown account number."""
    result = group_closures.close_matrix(
        create_run(spark), *read_for_update(spark, folder, *_HELD)
    )
    return result.table("close_outcomes").drop(*RUN_STAMP_COLUMNS)


def close_active_only(spark: SparkSession, folder: str) -> DataFrame:
    """Return the default closure's outcomes for active rows only."""
    result = group_closures.close_active_only(
        create_run(spark), *read_for_update(spark, folder, *_HELD)
    )
    return result.table("close_outcomes").drop(*RUN_STAMP_COLUMNS)


def close_with_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Return the audit that assigns one of nine reasons to every group, requested or not."""
    inputs = read_for_update(spark, folder, *_LISTED)
    audit = group_closures.close_with_reasons(create_run(spark), *inputs).table(
        "reason_audit"
    )
    presence_columns = ("in_requests", "in_master", "main_exists", "sub_exists")
    return audit.drop(
        "status_details", "action_type", *presence_columns, *RUN_STAMP_COLUMNS
    )


def close_sub_first(spark: SparkSession, folder: str) -> DataFrame:
    """Return each row's action and outcome when closing the entire master table, sub-accounts first."""
    inputs = read_for_update(spark, folder, "accounts", "account_holds")
    return (
        group_closures.close_sub_first(create_run(spark), *inputs)
        .table("row_actions")
        .drop(*RUN_STAMP_COLUMNS)
    )


def close_direct(spark: SparkSession, folder: str) -> DataFrame:
    """Close accounts without an eligibility check and return one outcome per request."""
    result = group_closures.close_direct(
        create_run(spark), *read_for_update(spark, folder, *_HELD)
    )
    return result.table("request_log").drop(*RUN_STAMP_COLUMNS)


def close_unconditional(spark: SparkSession, folder: str) -> DataFrame:
    """Return before and after images of the rows closed without an eligibility check."""
    inputs = read_for_update(spark, folder, *_HELD)
    result = group_closures.close_unconditional(create_run(spark), *inputs)
    return result.table("account_changes").drop("phase", *RUN_STAMP_COLUMNS)


def failure_log(spark: SparkSession, folder: str) -> DataFrame:
    """Return the requested groups blocked by a hold, with phase, error number and message."""
    result = group_closures.log_failures(
        create_run(spark), *read(spark, folder, *_HELD)
    )
    return result.table("close_failures").drop(*RUN_STAMP_COLUMNS)


def close_planned(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored action and its outcome for each request."""
    result = group_closures.close_planned(
        create_run(spark), *read_for_update(spark, folder, *_HELD)
    )
    return result.table("plan_results").drop("expected_to_close", "error_num")


def execute_approved_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Apply closures approved on an older snapshot to the current master and return outcomes per account number."""
    inputs = read_for_update(
        spark, folder, "accounts", "reviewed_changes", "account_holds"
    )
    return (
        group_closures.execute_approved_plan(create_run(spark), *inputs)
        .table("plan_outcomes")
        .drop(*RUN_STAMP_COLUMNS)
    )


def close_batches_in_order(spark: SparkSession, folder: str) -> DataFrame:
    """Return the closure log for each batch in a backlog, accounting for earlier batches."""
    inputs = read_for_update(spark, folder, *_LISTED)
    result = group_closures.close_batches_in_order(create_run(spark), *inputs)
    return result.table("batch_log").drop(*RUN_STAMP_COLUMNS)


def close_valid_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Close valid groups and return the closed rows and rejected groups."""
    inputs = read_for_update(spark, folder, *_LISTED)
    result = group_closures.close_valid_groups(create_run(spark), *inputs)
    return result.table("valid_group_log").drop(*RUN_STAMP_COLUMNS)


def close_checked(spark: SparkSession, folder: str) -> DataFrame:
    """Return the action log of the checked closure, which rejects inconsistent groups."""
    result = group_closures.close_checked(
        create_run(spark), *read_for_update(spark, folder, *_LISTED)
    )
    return result.table("action_log").drop(*RUN_STAMP_COLUMNS)


def close_forced(spark: SparkSession, folder: str) -> DataFrame:
    """Return the action log of the checked closure with the override enabled, so no group is rejected."""
    inputs = read_for_update(spark, folder, *_LISTED)
    result = group_closures.close_checked(create_run(spark), *inputs, override=True)
    return result.table("action_log").drop(*RUN_STAMP_COLUMNS)


def close_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Return the result for each duplicate row and each row requested by account number and type."""
    result = group_closures.close_quarantine(
        create_run(spark), *read_for_update(spark, folder, *_HELD)
    )
    return result.table("row_results")


def close_set_based(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rows the atomic closure closed or, for a cancelled run, would have closed."""
    inputs = read_for_update(spark, folder, *_LISTED)
    audit = whole_run_closures.close_set_based(create_run(spark), *inputs).table(
        "change_audit"
    )
    return audit.filter("action_type <> 'SKIP'").drop(
        "duplicate_override", *RUN_STAMP_COLUMNS
    )


def close_set_based_retry(spark: SparkSession, folder: str) -> DataFrame:
    """Run the atomic closure without blocking groups and reconcile each group's counts against the audit."""
    inputs = read_for_update(spark, folder, *_LISTED)
    recon = whole_run_closures.close_set_based_retry(create_run(spark), *inputs).table(
        "close_recon"
    )
    output_df = recon.drop("has_duplicates", "eligible_close", *RUN_STAMP_COLUMNS)
    return output_df.withColumnRenamed("blocks_run", "set_aside")


def close_duplicate_guarded(spark: SparkSession, folder: str) -> DataFrame:
    """Return expected and actual counts per group for the closure that rejects duplicates."""
    inputs = read_for_update(spark, folder, *_LISTED)
    result = whole_run_closures.close_duplicate_checked(create_run(spark), *inputs)
    return result.table("close_recon").selectExpr(
        "acct_number",
        "has_duplicates",
        "eligible_close",
        "action_type",
        "total_active_eligible AS expected_to_close",
        "actual_total_updated AS actual_closed",
        f"{result.succeeded} AS committed",
    )


def close_duplicate_override(spark: SparkSession, folder: str) -> DataFrame:
    """Return the label and outcome of each requested main and sub-account when duplicates may be closed."""
    inputs = read_for_update(spark, folder, *_LISTED)
    result = whole_run_closures.close_duplicate_checked(
        create_run(spark), *inputs, override=True
    )
    return result.table("override_decisions").drop(*RUN_STAMP_COLUMNS)


def close_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Return the validity log of the strict closure, where any invalid row blocks the run."""
    inputs = read_for_update(spark, folder, *_LISTED)
    return (
        whole_run_closures.close_strict(create_run(spark), *inputs)
        .table("validity_log")
        .drop(*RUN_STAMP_COLUMNS)
    )


def close_strict_retry(spark: SparkSession, folder: str) -> DataFrame:
    """Run the strict closure without blocking groups and return the updated master table."""
    inputs = read_for_update(spark, folder, *_LISTED)
    master = whole_run_closures.close_strict_retry(
        create_run(spark), *inputs
    ).annotated("accounts")
    return master.selectExpr(
        "acct_id",
        "acct_number",
        "acct_type",
        "status",
        "closed_dt",
        "modify_dt",
        "modify_user",
        "CASE WHEN changed THEN 'CLOSED' WHEN set_aside THEN 'SET_ASIDE' ELSE 'KEPT' END AS row_action",
    )


def close_singletons(spark: SparkSession, folder: str) -> DataFrame:
    """Return before and after images of the requested standalone accounts that were closed."""
    inputs = read_for_update(spark, folder, *_LISTED)
    result = whole_run_closures.close_singletons(create_run(spark), *inputs)
    return result.table("account_changes").drop("phase", *RUN_STAMP_COLUMNS)


def close_flagged(spark: SparkSession, folder: str) -> DataFrame:
    """Return the flags and resulting state of every row in a requested group."""
    inputs = read_for_update(spark, folder, *_LISTED)
    return whole_run_closures.close_flagged(create_run(spark), *inputs).table(
        "flagged_accounts"
    )


def close_tracked(spark: SparkSession, folder: str) -> DataFrame:
    """Return the final state of each requested or held account number, with expected and actual counts."""
    result = tracked_closures.close_tracked(
        create_run(spark), *read_for_update(spark, folder, *_HELD)
    )
    state = result.table("close_progress").filter(f"action_code <> '{EMPTY_LIST_CODE}'")
    return state.drop("action_desc", "prep_dt", "process_dt")


def close_tracked_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Resume an interrupted tracked closure and return the state of each account number."""
    inputs = read_for_update(spark, folder, *_LISTED, "close_progress", "account_holds")
    state = tracked_closures.close_tracked_resume(create_run(spark), *inputs).annotated(
        "close_progress"
    )
    return state.select(
        "acct_number", "origin", "process_status", "process_dt", "rows_closed"
    )


def load_close_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Return the validation result for every request file line, with the parsed fields of staged lines."""
    result = request_files.load_close_requests(
        create_run(spark), *read(spark, folder, "inbound_lines")
    )
    rejected = result.table("rejected_lines").select("file_name", "line_no", "verdict")
    staged = result.table("staged_requests").selectExpr("*", "'OK' AS verdict")
    return rejected.unionByName(staged, allowMissingColumns=True)


def close_from_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the master table after the nightly job loads the request files and closes the requested accounts."""
    accounts, lines = read_for_update(spark, folder, "accounts", "inbound_lines")
    master = request_files.close_from_files(
        create_run(spark), lines, accounts
    ).annotated("accounts")
    return master.select(
        "acct_id",
        "acct_number",
        "acct_type",
        "status",
        "customer_name",
        "address",
        "open_dt",
        "closed_dt",
        "changed",
    )

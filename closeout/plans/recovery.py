"""Jobs that validate, complete or roll back earlier runs."""

from pyspark.sql import DataFrame

from closeout.functions.codes import UNKNOWN_REASON
from closeout.operators import approved_plans, history, retries
from closeout.operators.audit_trail import merge_attempts, row_attempts
from closeout.operators.groups import ACCT_NUMBER_COL
from closeout.operators.status_history import status_history
from closeout.operators.updates import (
    MERGE_METADATA_COLUMNS,
    contradictory_reviews,
    merge_changes,
)
from closeout.plans.auditing import append_audit
from closeout.plans.closure import Closure
from closeout.plans.row_closure import ValidatedRows, close_ids, expect_merged_count
from closeout.plans.runs import Attempt, Cancelled, job
from closeout.sources.scratch import materialize


@job
def merge_reviewed_changes(
    run: Attempt, accounts: DataFrame, reviewed: DataFrame, pick: str = "applied"
) -> None:
    """Merge reviewed rows into the current ``accounts`` by ID. ``pick`` is applied, status, action or all.

    Each changed row is audited as closed, reopened or otherwise changed, based on its before and after images.
    Overwrites ``contradictory_reviews`` with IDs whose reviews conflict, and cancels the merge if there are any.
    """
    conflicts_write = run.replace(
        "contradictory_reviews", contradictory_reviews(reviewed), found="count(*)"
    )
    if conflict_count := conflicts_write.totals["found"]:
        raise Cancelled(
            f"The reviewed rows of {conflict_count} accounts contradict each other"
        )
    merged = merge_changes(accounts, reviewed, pick)
    run.replace_master("accounts", merged, MERGE_METADATA_COLUMNS, source=accounts)
    append_audit(run, merge_attempts(merged, accounts))


@job
def build_status_history(run: Attempt, audit: DataFrame, events: DataFrame) -> None:
    """Rebuild ``account_status_history`` from the account changes logged by successful runs."""
    run.replace("account_status_history", status_history(audit, events))


@job
def check_rule_coverage(run: Attempt, audit: DataFrame) -> None:
    """Overwrite ``rule_violations`` with audit rows that have an unknown reason, and fail if there are any."""
    violations_write = run.replace(
        "rule_violations", history.unknown_reasons(audit), found="count(*)"
    )
    if violation_count := violations_write.totals["found"]:
        raise Cancelled(
            f"Error {UNKNOWN_REASON}: {violation_count} audit rows have an unknown reason"
        )


@job
def retry_failed_groups(
    run: Attempt, audit: DataFrame, accounts: DataFrame, holds: DataFrame | None = None
) -> None:
    """Retry the default closure for account numbers whose latest group-level attempt failed.

    Attempts are appended to ``close_audit`` so that the next retry sees them. The run ID must
    not already exist in the audit log.
    """
    run.continue_audit(audit)
    closure = Closure(run, accounts, retries.decide_retry(audit, accounts, holds))
    closure.publish_master()
    append_audit(
        run,
        retries.build_retry_audit(closure.rows_and_unknown_numbers, run.time),
        order=[ACCT_NUMBER_COL, "acct_id"],
    )


@job
def retry_failures(
    run: Attempt, audit: DataFrame, accounts: DataFrame, holds: DataFrame | None = None
) -> None:
    """Retry all unresolved failures: groups as in ``retry_failed_groups``, and rejected rows at row level.

    Rejected rows not closed by a group retry are closed atomically per account number. They stay rejected if the
    account number is still on hold, and are left for investigation if any is no longer active. Appends each
    result to ``row_retries``.
    """
    run.continue_audit(audit)
    group_closure = Closure(run, accounts, retries.decide_retry(audit, accounts, holds))
    group_acct_ids = group_closure.rows.filter("closes").select("acct_id")
    rows_to_retry = materialize(
        retries.get_rejected_rows(audit).join(group_acct_ids, "acct_id", "left_anti")
    ).rows
    validated = ValidatedRows(rows_to_retry, accounts, holds)
    ids_to_close = materialize(
        group_acct_ids.union(
            validated.targets.filter("failure IS NULL").select("acct_id")
        )
    ).rows
    master_write = close_ids(
        run,
        accounts,
        ids_to_close,
        group_closure.totals["to_close"] + validated.to_close,
    )
    group_attempts = retries.build_retry_audit(
        group_closure.rows_and_unknown_numbers, run.time
    )
    append_audit(
        run,
        group_attempts.unionByName(row_attempts(validated.targets, accounts, run.time)),
    )
    run.append(
        "row_retries", approved_plans.measure(validated.verdicts, master_write.rows)
    )


@job
def undo_unfinished_runs(
    run: Attempt, audit: DataFrame, events: DataFrame, accounts: DataFrame
) -> None:
    """Roll back ``accounts`` changes from interrupted or failed runs, audit the rollback, and append to ``undo_log``.

    No other run may be in progress, as its changes would be rolled back too. The run ID must not already
    exist in the audit log.
    """
    run.continue_audit(audit)
    is_restored = "outcome = 'RESTORED'"
    log_write = run.append(
        "undo_log",
        history.undo_changes(audit, events, accounts),
        to_restore=f"count_if({is_restored})",
    )
    merged = merge_changes(accounts, log_write.rows.filter(is_restored), "all")
    run.replace_master(
        "accounts",
        merged,
        MERGE_METADATA_COLUMNS,
        expect_merged_count(log_write.totals["to_restore"]),
        source=accounts,
    )
    append_audit(run, merge_attempts(merged, accounts, action="'RESTORE'"))

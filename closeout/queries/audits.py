"""Audit reports on previous runs, and the recovery jobs that complete or roll back their changes."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from closeout.operators import history, sketches
from closeout.plans import group_closures, recovery, reports
from closeout.queries.settings import RUN_TIME, create_run, read, read_for_update
from closeout.sources.history import History

SCORE_FROM = datetime(2024, 1, 1)
_REPORTED = (
    "audit_id",
    "run_id",
    "run_dt",
    "acct_id",
    "acct_number",
    "action_type",
    "prev_status",
    "new_status",
    "status_flag",
    "status_details",
)


def run_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current status of every run."""
    return history.run_status(*read(spark, folder, "run_events"))


def outcome_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count each run's audit rows by action, by outcome and by both."""
    return history.outcome_summary(*read(spark, folder, "close_audit"))


def recent_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return the audit rows from the last five minutes, numbered newest first."""
    (audit,) = read(spark, folder, "close_audit")
    return history.recent_audit(audit.select(*_REPORTED), RUN_TIME)


def unfinished_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return the audit rows from the last five minutes that have no outcome."""
    (audit,) = read(spark, folder, "close_audit")
    return history.unfinished_audit(audit.select(*_REPORTED), RUN_TIME).drop(
        "status_flag"
    )


def rule_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Return the audit rows whose reason is not one of the nine known codes."""
    result = recovery.check_rule_coverage(
        create_run(spark), *read(spark, folder, "close_audit")
    )
    return result.table("rule_violations")


def audit_master_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mismatches between the master and the committed audit history."""
    return history.master_drift(
        *read(spark, folder, "close_audit", "run_events", "accounts")
    )


def close_and_check_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Run the default closure and return the updated audit, with each latest change checked against the new master."""
    tables = "close_requests", "close_audit", "run_events", "account_holds"
    accounts, requests, audit, events, holds = read_for_update(
        spark, folder, "accounts", *tables
    )
    run = create_run(spark, History(audit, events))
    checked = group_closures.close_and_check_audit(
        run, accounts, requests, audit, events, holds
    ).table("audit_check")
    return checked.selectExpr(
        f"IF(run_id = {run.id}, NULL, audit_id) AS old_audit_id",
        "run_dt",
        "acct_id",
        "acct_number",
        "action_type",
        "prev_status",
        "new_status",
        "new_closed_dt",
        "status_flag",
        "in_master",
    )


def account_status_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each changed account's status history, with validity intervals and the gaps between them."""
    inputs = read(spark, folder, "close_audit", "run_events")
    return recovery.build_status_history(create_run(spark), *inputs).table(
        "account_status_history"
    )


def approx_audited_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate distinct counts of audited account numbers per day, per month and overall."""
    return sketches.audited_accounts(*read(spark, folder, "close_audit"))


def close_failure_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the failure risk of each attempt since ``SCORE_FROM``, using a model trained on earlier attempts."""
    inputs = read(spark, folder, "close_audit", "accounts")
    result = reports.score_failure_risk(create_run(spark), *inputs, SCORE_FROM)
    return result.table("risk_scores").drop("baseline")


def retry_failed_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Retry each account number whose latest attempt failed, and return the outcomes."""
    accounts, audit, holds = read_for_update(
        spark, folder, "accounts", "close_audit", "account_holds"
    )
    run = create_run(spark, History(audit))
    plan = recovery.retry_failed_groups(run, audit, accounts, holds).table("close_plan")
    return plan.select(
        "acct_number", "last_failed_dt", "failed_attempts", "outcome", "rows_closed"
    )


def undo_unfinished_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rows last changed by a run that never succeeded, with their state after recovery."""
    accounts, audit, events = read_for_update(
        spark, folder, "accounts", "close_audit", "run_events"
    )
    run = create_run(spark, History(audit, events))
    undo_log = recovery.undo_unfinished_runs(run, audit, events, accounts).table(
        "undo_log"
    )
    return undo_log.selectExpr(
        "acct_id",
        "audit_id",
        "unfinished_run_id AS run_id",
        "outcome",
        "status",
        "closed_dt",
    )


def merge_reviewed_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the rows closed in a reviewed working copy into the master, and return the updated master."""
    inputs = read_for_update(spark, folder, "accounts", "reviewed_changes")
    master = recovery.merge_reviewed_changes(create_run(spark), *inputs).annotated(
        "accounts"
    )
    return master.select(
        "acct_id",
        "acct_number",
        "acct_type",
        "status",
        "customer_name",
        "open_dt",
        "closed_dt",
        "merged",
    )

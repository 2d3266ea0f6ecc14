"""Multi-run workflows in a shared warehouse, where each run reads the previous run's output."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from closeout.operators import retries
from closeout.operators.closure_logs import with_review_results
from closeout.operators.updates import build_working_copy
from closeout.plans import group_closures, recovery
from closeout.plans.runs import Run
from closeout.queries.settings import create_run, read_for_update
from closeout.sources.history import History

_STATE = ("acct_id", "acct_number", "acct_type", "status", "closed_dt")


def close_release_and_retry(spark: SparkSession, folder: str) -> DataFrame:
    """Close by account number and type, retry all failures with holds released, and return the master table."""
    initial_run, audit = _run_close_by_type(spark, folder)
    warehouse = initial_run.warehouse
    recovery.retry_failures(_next_run(initial_run), audit, warehouse.read("accounts"))
    return retries.trace_retries(
        warehouse.read("accounts").select(*_STATE),
        warehouse.read("close_audit"),
        initial_run.id,
    )


def open_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Return the failed groups and rejected rows pending retry after closing by account number and type."""
    _, audit = _run_close_by_type(spark, folder)
    return retries.open_failures(audit)


def plan_execute_and_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Execute closures planned on the working copy, merge the copy's rows, and return the master table."""
    close_run, merge_run = _run_review_cycle(spark, folder)
    warehouse = close_run.warehouse
    accounts, audit, results = map(
        warehouse.read, ("accounts", "close_audit", "plan_results")
    )
    return with_review_results(
        accounts.select(*_STATE), results, audit, close_run.id, merge_run.id
    )


def review_cycle_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return each attempt and change audited by the close and merge runs, with scope and before/after images."""
    close_run, _ = _run_review_cycle(spark, folder)
    return close_run.warehouse.read("close_audit").selectExpr(
        f"IF(run_id = {close_run.id}, 'CLOSURE', 'MERGE') AS step",
        "acct_id",
        "acct_number",
        "action_type",
        "status_flag",
        "prev_status",
        "new_status",
        "prev_closed_dt",
        "new_closed_dt",
    )


def _run_close_by_type(spark: SparkSession, folder: str) -> tuple[Run, DataFrame]:
    """Close by account number and type, and return the run and the full audit, including prior history."""
    *inputs, audit = read_for_update(
        spark, folder, "accounts", "close_requests", "account_holds", "close_audit"
    )
    run = create_run(spark, History(audit))
    group_closures.close_quarantine(run, *inputs)
    return run, audit.unionByName(run.warehouse.read("close_audit"))


def _run_review_cycle(spark: SparkSession, folder: str) -> tuple[Run, Run]:
    """Run the plan, close and merge steps, and return the close and merge runs."""
    accounts, reviewed, requests = read_for_update(
        spark, folder, "accounts", "reviewed_changes", "close_requests"
    )
    plan_run = create_run(spark)
    close_run = _next_run(plan_run)
    warehouse = plan_run.warehouse
    merge_run = _next_run(close_run)
    group_closures.plan_closures(
        plan_run, build_working_copy(accounts, reviewed), requests
    )
    group_closures.close_planned(
        close_run, accounts, requests, approved_plan=warehouse.read("action_plan")
    )
    recovery.merge_reviewed_changes(
        merge_run, warehouse.read("accounts"), reviewed, pick="status"
    )
    return close_run, merge_run


def _next_run(run: Run) -> Run:
    return replace(run, id=run.id + 1)

"""Closure jobs in which each account group succeeds or fails independently.

Every job that closes accounts publishes ``close_plan``, the full updated ``accounts`` table, its attempts in
``close_audit``, and the tables listed in its docstring.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from closeout.functions.codes import IS_MAIN, IS_SUB, UNKNOWN_REASON
from closeout.operators import approved_plans, history, policies, reconcile
from closeout.operators import closure_logs as logs
from closeout.operators.closing import apply_closure
from closeout.operators.review import join_batch_requests
from closeout.plans.closure import Closure
from closeout.plans.row_closure import ValidatedRows, mark_as_closed, close_rows
from closeout.plans.runs import Attempt, Cancelled, Expect, job
from closeout.sources.literals import create_literal_df
from closeout.sources.scratch import materialize
from closeout.sources.warehouse import RUN_METADATA_COLUMN


@job
def close_matrix(
    run: Attempt,
    accounts: DataFrame,
    requests: DataFrame,
    holds: DataFrame | None = None,
) -> None:
    """Close accounts using the default policy and append every row's outcome to ``close_outcomes``."""
    closure = Closure(run, accounts, policies.decide_matrix(accounts, requests, holds))
    closure.apply()
    run.append("close_outcomes", logs.matrix_outcomes(closure.rows_and_unknown_numbers))


@job
def close_active_only(
    run: Attempt,
    accounts: DataFrame,
    requests: DataFrame,
    holds: DataFrame | None = None,
) -> None:
    """Close accounts using the default policy and append only the active rows to ``close_outcomes``."""
    closure = Closure(
        run, accounts, policies.decide_active_only(accounts, requests, holds)
    )
    closure.apply()
    run.append("close_outcomes", logs.active_outcomes(closure.rows))


@job
def close_with_reasons(
    run: Attempt,
    accounts: DataFrame,
    requests: DataFrame,
    approved_plan: DataFrame | None = None,
) -> None:
    """Close eligible groups in full and append a reason code for every master table row to ``reason_audit``.

    ``approved_plan`` is the ``close_plan`` from an earlier preview, executed instead of building a
    new plan. The update is validated with a dry run first: any group whose closed row count differs
    from the plan fails and stays open.
    """
    plan = (
        policies.decide_reason_codes(accounts, requests)
        if approved_plan is None
        else approved_plan
    )
    plan = materialize(plan).rows
    verified_plan = reconcile.verify_counts(
        plan, apply_closure(accounts, plan, run.time)
    )
    closure = Closure(
        run, accounts, verified_plan, unknown=f"count_if({history.HAS_UNKNOWN_REASON})"
    )
    if unknown_count := closure.totals["unknown"]:
        raise Cancelled(
            f"Error {UNKNOWN_REASON}: {unknown_count} groups have an unknown reason"
        )
    closure.apply(must_close="true")
    status_flag_not_null = Expect(
        "rows without a status flag", "count_if(status_flag IS NULL)", 0
    )
    run.append(
        "reason_audit",
        logs.reason_audit(closure.rows_and_unknown_numbers),
        expect=[status_flag_not_null],
    )


@job
def close_sub_first(
    run: Attempt, accounts: DataFrame, holds: DataFrame | None = None
) -> None:
    """Close accounts across an entire staging table, without a request list.

    Appends to ``row_actions``, ``group_metrics`` and ``action_counts``.
    """
    closure = Closure(run, accounts, policies.decide_sub_first(accounts, holds))
    closure.apply()
    run.append("row_actions", logs.row_actions(closure.rows))
    run.append("group_metrics", reconcile.group_metrics(closure.plan))
    action_status = expr("IF(fail_phase IS NULL, 'SUCCESS', 'FAIL') AS action_status")
    run.append(
        "action_counts",
        closure.plan.groupBy(action_status).agg(expr("sum(total_rows) AS total")),
    )


@job
def close_direct(
    run: Attempt,
    accounts: DataFrame,
    requests: DataFrame,
    holds: DataFrame | None = None,
) -> None:
    """Close all requested active main and sub-accounts, appending one ``request_log`` row per request."""
    closure = Closure(run, accounts, policies.decide_direct(accounts, requests, holds))
    closure.apply()
    run.append("request_log", logs.request_log(closure.plan, run.time))


@job
def close_unconditional(
    run: Attempt,
    accounts: DataFrame,
    requests: DataFrame,
    holds: DataFrame | None = None,
) -> None:
    """Close accounts as ``close_direct`` does, but log to ``account_changes`` and ``close_failures``."""
    closure = Closure(run, accounts, policies.decide_direct(accounts, requests, holds))
    closure.apply()
    run.append("account_changes", logs.changed_rows(closure.rows, run.time))
    run.append("close_failures", logs.failure_log(closure.plan))


@job
def log_failures(
    run: Attempt, accounts: DataFrame, requests: DataFrame, holds: DataFrame
) -> None:
    """Append requested groups that are blocked by holds to ``close_failures``. No accounts are closed."""
    run.append(
        "close_failures",
        logs.failure_log(policies.decide_direct(accounts, requests, holds)),
    )


@job
def plan_closures(
    run: Attempt,
    accounts: DataFrame,
    requests: DataFrame,
    holds: DataFrame | None = None,
) -> None:
    """Overwrite ``action_plan`` with each request's action and expected count, for review before ``close_planned``.

    No accounts are closed, so ``accounts`` may be any snapshot of the master table.
    """
    plan = policies.decide_action_plan(accounts, requests, holds)
    run.replace(
        "action_plan",
        plan.select(
            "acct_number", *policies.ACTIONS.outputs, "expected_to_close", "fail_phase"
        ),
    )


@job
def close_planned(
    run: Attempt,
    accounts: DataFrame,
    requests: DataFrame,
    holds: DataFrame | None = None,
    approved_plan: DataFrame | None = None,
) -> None:
    """Publish an action plan before changing any account, execute it, and overwrite ``plan_results``.

    ``approved_plan`` is an ``action_plan``, or the ``close_plan`` from a preview, executed instead of building
    a new plan. Its action codes determine what is closed: sub-accounts close only under CLOSE_SUB_THEN_MAIN.
    An account number whose eligible row count no longer matches the approved count fails without affecting
    the others. If ``holds`` is given, it replaces the holds in the plan.
    """
    if approved_plan is None:
        plan = policies.decide_action_plan(accounts, requests, holds)
    else:
        plan = approved_plans.plan_approved_actions(approved_plan, accounts, holds)
    closure = Closure(run, accounts, plan)
    run.publish("PLANNED")
    writes = closure.apply(
        must_close=f"({IS_MAIN} OR {IS_SUB} AND {RUN_METADATA_COLUMN}.with_subs)",
        with_subs="close_subs",
    )
    run.replace("plan_results", logs.plan_results(closure.plan, writes.master.rows))


@job
def close_batches_in_order(
    run: Attempt, accounts: DataFrame, requests: DataFrame
) -> None:
    """Process a backlog as if its batches ran sequentially, and append to ``batch_log``."""
    closure = Closure(
        run, accounts, policies.decide_batches_in_order(accounts, requests)
    )
    closure.apply()
    run.append("batch_log", logs.batch_log(join_batch_requests(requests, closure.plan)))


@job
def close_valid_groups(
    run: Attempt, accounts: DataFrame, requests: DataFrame, reject_orphans: bool = False
) -> None:
    """Close groups with no blocking sub-accounts, and append to ``valid_group_log`` and ``batch_summary``."""
    closure = Closure(
        run, accounts, policies.decide_valid_groups(accounts, requests, reject_orphans)
    )
    closure.apply(must_close="true", stamp_user=True)
    run.append("valid_group_log", logs.valid_group_log(closure.rows, run.time))
    run.append("batch_summary", reconcile.summarize_batch(closure.plan, run.time))


@job
def close_checked(
    run: Attempt, accounts: DataFrame, requests: DataFrame, override: bool = False
) -> None:
    """Close consistent groups (or all with ``override``), and append to ``action_log`` and ``run_summary``."""
    closure = Closure(
        run, accounts, policies.decide_checked(accounts, requests, override)
    )
    closure.apply(stamp_user=True)
    run.append("action_log", logs.action_log(closure.rows_and_unknown_numbers, run.id))
    run.append(
        "run_summary",
        reconcile.summarize_run(closure.plan, override, run.time, run.user),
    )


@job
def close_quarantine(
    run: Attempt,
    accounts: DataFrame,
    requests: DataFrame,
    holds: DataFrame | None = None,
) -> None:
    """Close individual rows by account number and type, and quarantine all duplicates in the master table.

    This job works at row level and writes no ``close_plan``. It overwrites ``row_decisions`` and
    ``row_results``, which list the duplicates, and ``proposed_changes``. After a preview,
    ``proposed_changes`` can be reviewed and then applied with ``merge_reviewed_changes``.
    """
    decisions = run.replace(
        "row_decisions", policies.label_quarantine(accounts, requests)
    ).rows
    results = policies.label_quarantine_results(decisions, holds)
    is_success = "result = 'SUCCESS'"
    results_write = run.replace(
        "row_results", results, to_close=f"count_if({is_success})"
    )
    rows = results_write.rows.selectExpr(
        "acct_id",
        "acct_number",
        "action_code",
        f"IF({is_success}, NULL, details) AS failure",
    )
    targets = rows.filter("action_code IN ('CLOSE_SUB', 'CLOSE_MAIN')")
    run.replace(
        "proposed_changes",
        mark_as_closed(targets.filter("failure IS NULL").drop("failure"), run),
    )
    close_rows(run, accounts, targets, results_write.totals["to_close"])


@job
def execute_approved_plan(
    run: Attempt, accounts: DataFrame, reviewed: DataFrame, holds: DataFrame
) -> None:
    """Close exactly the rows approved on an earlier snapshot, atomically per account number.

    An account number fails if it is currently on hold or any of its approved rows is no longer active. This job
    writes no ``close_plan``. It appends to ``plan_outcomes``, with counts computed from the updated master table.
    """
    validated = ValidatedRows(
        materialize(approved_plans.approved_rows(reviewed)).rows, accounts, holds
    )
    master_write = close_rows(run, accounts, validated.targets, validated.to_close)
    run.append(
        "plan_outcomes", approved_plans.measure(validated.verdicts, master_write.rows)
    )


@job
def close_and_check_audit(
    run: Attempt,
    accounts: DataFrame,
    requests: DataFrame,
    audit: DataFrame,
    events: DataFrame,
    holds: DataFrame | None = None,
) -> None:
    """Close accounts using the default policy, then reconcile the updated ``audit`` with the written master table.

    Overwrites ``audit_check`` (the full audit log plus ``in_master``) and ``unfinished_audit``.
    """
    run.continue_audit(audit)
    writes = Closure(
        run, accounts, policies.decide_matrix(accounts, requests, holds)
    ).apply()
    updated_audit = audit.unionByName(writes.audit.rows, allowMissingColumns=True)
    current_run = create_literal_df(
        accounts.sparkSession, "run_id bigint", [{"run_id": run.id}]
    )
    successful_runs = history.succeeded_runs(events).union(current_run)
    run.replace("unfinished_audit", history.unfinished_audit(updated_audit, run.time))
    run.replace(
        "audit_check",
        history.check_against_master(
            updated_audit, successful_runs, writes.master.rows
        ),
    )

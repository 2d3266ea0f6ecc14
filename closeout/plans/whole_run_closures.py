"""Closure jobs in which the whole request list succeeds or fails atomically.

Every job publishes ``close_plan`` and the tables listed in its docstring. Unless the run is
cancelled, it also publishes a full snapshot of ``accounts`` and logs the changes in ``close_audit``.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from closeout.functions.codes import IS_MAIN_OR_SUB
from closeout.operators import closure_logs as logs
from closeout.operators import policies, reconcile
from closeout.operators.closing import cancel_closures
from closeout.operators.groups import ACCT_NUMBER_COL, filter_requests
from closeout.plans.closure import Closure
from closeout.plans.runs import Attempt, Cancelled, Expect, Write, job

_GUARDS = {
    "matched": "count_if(total_rows > 0)",
    "eligible": "count_if(close_mains)",
    "blocking": "count_if(close_mains AND blocks_run)",
}


@job
def close_set_based(
    run: Attempt,
    accounts: DataFrame,
    requests: DataFrame,
    only: str | None = None,
    also: str | None = None,
) -> None:
    """Close all eligible groups, or none if any would be left with an active row; append to ``change_audit``.

    ``only`` and ``also`` filter the request list to one or two account numbers.
    """
    plan = policies.decide_set_based(accounts, filter_requests(requests, only, also))
    closure = Closure(run, accounts, plan, **_GUARDS)
    _apply_and_audit(run, closure, requests)
    _cancel_if_blocked(closure)


@job
def close_set_based_retry(
    run: Attempt, accounts: DataFrame, requests: DataFrame
) -> None:
    """Run the set-based closure, excluding the groups that would cancel it.

    Overwrites ``set_aside_groups``, and appends to ``change_audit`` and ``close_recon``.
    """
    plan = cancel_closures(policies.decide_set_based(accounts, requests), "blocks_run")
    closure = Closure(run, accounts, plan, **_GUARDS)
    audit = _apply_and_audit(run, closure, requests)
    run.replace("set_aside_groups", closure.plan.filter("blocks_run"))
    run.append("close_recon", reconcile.reconcile_with_audit(closure.plan, audit.rows))


@job
def close_duplicate_checked(
    run: Attempt,
    accounts: DataFrame,
    requests: DataFrame,
    override: bool = False,
    ignore_other_types: bool = False,
    only: str | None = None,
    also: str | None = None,
) -> None:
    """Run the set-based closure, rejecting groups with duplicates unless ``override`` is set.

    Appends to ``change_audit`` and ``close_recon``, and to ``override_decisions`` if ``override`` is set.
    With ``override`` or ``ignore_other_types``, rows that are neither main nor sub-accounts cannot cancel the run.
    """
    scope_filter = IS_MAIN_OR_SUB if override or ignore_other_types else "true"
    filtered_requests = filter_requests(requests, only, also)
    plan = policies.decide_duplicate_override(
        accounts.filter(scope_filter), filtered_requests, override
    )
    closure = Closure(run, accounts, plan, **_GUARDS)
    audit = _apply_and_audit(run, closure, requests, scope_filter, override)
    if override:
        closes_expr = expr("false" if closure.totals["blocking"] else "closes")
        scoped_rows = closure.rows.filter(scope_filter).withColumn(
            "closes", closes_expr
        )
        run.append("override_decisions", logs.override_decisions(scoped_rows))
    run.append("close_recon", reconcile.reconcile_with_audit(closure.plan, audit.rows))
    _cancel_if_blocked(closure)


def _apply_and_audit(
    run: Attempt,
    closure: Closure,
    requests: DataFrame,
    must_close: str = "true",
    override: bool = False,
) -> Write:
    committed = not closure.totals["blocking"]
    if committed:
        closure.apply(must_close)
    if not closure.totals["matched"]:
        no_requests = requests.dropna(subset=ACCT_NUMBER_COL).isEmpty()
        audit = logs.nothing_matched_audit(requests.sparkSession, run.time, no_requests)
    elif not closure.totals["eligible"]:
        audit = logs.nothing_eligible_audit(closure.rows, run.time)
    else:
        audit = logs.change_audit(closure.rows, run.time, committed)
    return run.append(
        "change_audit", audit.withColumn("duplicate_override", lit(override))
    )


def _cancel_if_blocked(closure: Closure) -> None:
    if blocking_count := closure.totals["blocking"]:
        raise Cancelled(f"{logs.ACTIVE_ROWS_REMAIN} in {blocking_count} groups")


@job
def close_strict(run: Attempt, accounts: DataFrame, requests: DataFrame) -> None:
    """Close every requested active row, or none if any row is invalid; append to ``validity_log``."""
    plan = policies.decide_strict(accounts, requests)
    closure = Closure(run, accounts, plan, blocking="count_if(blocks_run)")
    blocking_count = closure.totals["blocking"]
    run.append(
        "validity_log",
        logs.validity_log(closure.rows, run.time, run.user, blocking_count > 0),
    )
    if blocking_count:
        raise Cancelled(
            f"Nothing was closed: {blocking_count} groups have a row in an invalid state"
        )
    closure.apply(must_close="true", stamp_user=True)


@job
def close_strict_retry(run: Attempt, accounts: DataFrame, requests: DataFrame) -> None:
    """Run the strict closure, excluding the groups that would block it.

    Overwrites ``set_aside_rows`` with the excluded rows and their labels, and appends to ``validity_log``.
    """
    closure = Closure(run, accounts, policies.decide_strict(accounts, requests))
    closure.apply(must_close="true", stamp_user=True, set_aside="blocks_run")
    excluded = closure.rows.filter("blocks_run")
    remaining = closure.rows.filter("NOT blocks_run")
    validity_check = Expect("invalid rows", f"count_if({policies.IS_INVALID})", 0)
    run.replace("set_aside_rows", logs.validity_log(excluded, run.time, run.user))
    run.append(
        "validity_log",
        logs.validity_log(remaining, run.time, run.user),
        expect=[validity_check],
    )


@job
def close_singletons(run: Attempt, accounts: DataFrame, requests: DataFrame) -> None:
    """Close only the requested standalone accounts, and append to ``account_changes``."""
    closure = Closure(run, accounts, policies.decide_singletons(accounts, requests))
    closure.apply()
    run.append("account_changes", logs.changed_rows(closure.rows, run.time))


@job
def close_flagged(
    run: Attempt, accounts: DataFrame, requests: DataFrame, by_number: bool = False
) -> None:
    """Flag and close the eligible rows that are not duplicates.

    Overwrites ``flagged_accounts`` and appends to ``account_changes``. With ``by_number``, rows that
    share an account number count as duplicates even if their types differ.
    """
    closure = Closure(
        run, accounts, policies.decide_row_flags(accounts, requests, by_number)
    )
    # Duplicates stay active while other rows in their group close, so only the count can be validated.
    closure.apply(must_close="false")
    flagged = policies.label_row_flags(closure.rows, accounts, closure.hot)
    run.replace("flagged_accounts", logs.flagged_rows(flagged, run.time))
    run.append("account_changes", logs.changed_rows(closure.rows, run.time))

"""Test that retries close only the accounts whose requested closure was blocked."""

from dataclasses import replace
from datetime import datetime

import pytest

from closeout.operators import history, retries
from closeout.plans import group_closures, recovery
from tests.support import (
    NOW,
    collect_multiset,
    get_newly_closed_ids,
    make_df,
    master,
    make_requests_df,
    values,
)


@pytest.fixture
def retry(run, warehouse):
    """Provide a function that runs a retry job on the warehouse's audit and master tables.

    Each call uses the next run id and returns the ids of all rows closed so far.
    """
    run_ids = iter(range(10, 99))

    def run_job(job, holds=None):
        inputs = warehouse.read("close_audit"), warehouse.read("accounts"), holds
        return get_newly_closed_ids(
            job(replace(run, id=next(run_ids)), *inputs).table("accounts")
        )

    return run_job


def test_retry_closes_only_held_sub_account_after_hold_is_released(
    spark, run, warehouse, retry
):
    holds = make_df(spark, "account_holds", [("a", "SUB")])
    group_closures.close_quarantine(
        run,
        master(spark, a="M+ S+"),
        make_df(spark, "close_requests", [("a", 2)]),
        holds,
    )
    assert retry(recovery.retry_failed_groups) == []
    assert retry(recovery.retry_failures, holds) == []
    assert collect_multiset(retries.open_failures(warehouse.read("close_audit"))) == {
        ("ROW", "a", 2, NOW, 2): 1
    }

    assert retry(recovery.retry_failures) == [2]
    assert values(warehouse.read("row_retries"), "error_num", "run_id") == [60001, None]
    audit = warehouse.read("close_audit")
    assert (
        retries.open_failures(audit).isEmpty()
        and history.unknown_reasons(audit).isEmpty()
    )
    assert history.master_drift(
        audit, warehouse.events(), warehouse.read("accounts")
    ).isEmpty()


def test_approved_rows_failing_count_check_do_not_close_or_block_other_rows(
    spark, run, warehouse, retry
):
    accounts = master(spark, a="M+ S- S+", b="M+ S+", c="M+ S+ S+")
    approved_rows = [
        (2, "a", "CLOSE_SUB"),
        (5, "b", "CLOSE_SUB"),
        (99, "b", "CLOSE_SUB"),
        (7, "c", "CLOSE_SUB"),
    ]
    holds = make_df(spark, "account_holds", [("b", "SUB"), ("c", "MAIN")])
    group_closures.execute_approved_plan(
        run, accounts, make_df(spark, "reviewed_changes", approved_rows), holds
    )
    assert values(warehouse.read("plan_outcomes"), "error_num", "acct_number") == [
        90002,
        60001,
        60002,
    ]
    assert values(retries.open_failures(warehouse.read("close_audit")), "acct_id") == [
        5,
        7,
        99,
    ]
    assert retry(recovery.retry_failed_groups) == []
    assert retry(recovery.retry_failures) == [7]

    audit = warehouse.read("close_audit")
    assert values(audit.filter("action_type = 'ROW_INVESTIGATE'"), "acct_id") == [
        2,
        5,
        99,
    ]
    assert retries.open_failures(audit).isEmpty()


def test_retry_closes_entire_held_group_including_its_failed_row(
    spark, run, warehouse, retry
):
    holds = make_df(spark, "account_holds", [("a", "MAIN")])
    group_closures.close_matrix(
        run, master(spark, a="M+ S+", b="M+"), make_requests_df(spark, "a"), holds
    )
    sub_only_requests = make_df(spark, "close_requests", [("a", 2)])
    group_closures.close_quarantine(
        replace(run, id=2), warehouse.read("accounts"), sub_only_requests, holds
    )
    assert retry(recovery.retry_failures) == [1, 2]
    closures = warehouse.read("close_audit").filter(history.IS_CHANGE)
    assert collect_multiset(closures, "acct_id", "action_type") == {
        (1, "CLOSE_SUB_AND_MAIN"): 1,
        (2, "CLOSE_SUB_AND_MAIN"): 1,
    }


def test_retry_skips_sub_accounts_not_in_approved_plan(spark, run, retry):
    requests = make_requests_df(spark, *"abcd")
    holds = make_df(spark, "account_holds", [(n, "MAIN") for n in "acd"])
    original_accounts = master(spark, a="M+", b="M+ S+", c="M+ S+", d="M+ S+")
    # Account ids: a = 1-2, b = 3-5, c = 6-8, d = 9-10.
    current_accounts = master(spark, a="M+ S+", b="M+ S+ S+", c="M+ S+ S+", d="M+ S+")
    plan = group_closures.plan_closures(run, original_accounts, requests).table(
        "action_plan"
    )
    group_closures.close_planned(
        replace(run, id=2), current_accounts, requests, holds, plan
    )
    assert retry(recovery.retry_failures) == [1, 9, 10]


def test_retry_skips_sub_accounts_opened_while_approved_plan_was_on_hold(
    spark, run, warehouse, retry
):
    requests = make_requests_df(spark, *"ab")
    holds = make_df(spark, "account_holds", [("a", "MAIN"), ("b", "SUB")])
    accounts = master(spark, a="M+", b="M+ S+")
    plan = group_closures.plan_closures(run, accounts, requests).table("action_plan")
    group_closures.close_planned(replace(run, id=2), accounts, requests, holds, plan)
    failed_attempts = collect_multiset(
        warehouse.read("close_audit"), "acct_id", "action_type"
    )

    accounts_with_new_subs = accounts.union(
        make_df(spark, "accounts", [(4, "a", 2, "ACTIVE"), (5, "b", 2, "ACTIVE")])
    )
    group_closures.close_matrix(
        replace(run, id=3, reload=True), accounts_with_new_subs, make_requests_df(spark)
    )
    assert retry(recovery.retry_failures) == [1, 2, 3]
    assert failed_attempts == {
        (1, "ROW_CLOSE_MAIN"): 1,
        (2, "ROW_CLOSE_MAIN"): 1,
        (3, "ROW_CLOSE_SUB"): 1,
    }


def test_group_with_stale_reviewed_reasons_is_not_retried(spark, run, warehouse):
    requests = make_requests_df(spark, "a")
    preview = group_closures.close_with_reasons(
        replace(run, commit=False), master(spark, a="M+"), requests
    )
    group_closures.close_with_reasons(
        run, master(spark, a="M+ S+"), requests, preview.table("close_plan")
    )
    assert collect_multiset(
        warehouse.read("close_audit"), "action_type", "status_flag"
    ) == {("INVESTIGATE", "FAIL"): 2}
    assert retries.open_failures(warehouse.read("close_audit")).isEmpty()


def test_failure_is_superseded_only_by_later_logged_decision(spark):
    audit_entries = [
        ("before", 1, "ROW_CLOSE_SUB", "SUCCESS"),
        *(
            (number, None, "CLOSE_MAIN", "FAIL")
            for number in ("before", "closed", "reopened", "redated", "refused")
        ),
        ("closed", 2, "ROW_CLOSE_SUB", "FAIL"),
        ("closed", 2, "ROW_CLOSE", "SUCCESS"),
        ("reopened", 3, "ROW_REOPEN", "SUCCESS"),
        ("redated", 4, "ROW_OTHER", "SUCCESS"),
        ("refused", 5, "ROW_CLOSE_SUB", "FAIL"),
        ("before", 1, "ROW_CLOSE_SUB", "FAIL"),
    ]
    # Run timestamps decrease, so only audit_id gives the correct order.
    columns = (
        "audit_id",
        "run_dt",
        "acct_number",
        "acct_id",
        "action_type",
        "status_flag",
    )
    rows = [
        dict(zip(columns, (n, datetime(2024, 1, 30 - n), *row)))
        for n, row in enumerate(audit_entries)
    ]
    failures_df = retries.open_failures(make_df(spark, "close_audit", rows))
    assert set(
        collect_multiset(failures_df, "attempt_scope", "acct_number", "acct_id")
    ) == {
        ("GROUP", "before", None),
        ("GROUP", "redated", None),
        ("GROUP", "refused", None),
        ("ROW", "refused", 5),
        ("ROW", "before", 1),
    }

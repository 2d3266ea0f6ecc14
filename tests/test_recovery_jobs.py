"""Test merging reviewed rows, retrying failures and rolling back unfinished runs."""

from dataclasses import replace
from datetime import datetime

import pytest

from closeout.operators import history, retries
from closeout.plans import recovery
from tests.support import NOW, collect_multiset, make_df, master, values

EARLIER = datetime(2024, 1, 5)


def make_audit_row(audit_id, **fields):
    return {
        "audit_id": audit_id,
        "run_id": 7,
        "run_dt": EARLIER,
        "action_type": "CLOSE_MAIN",
    } | fields


@pytest.mark.parametrize(
    ("pick", "merged"),
    [("applied", [1]), ("status", [1, 2]), ("action", [1, 3]), ("all", [1, 2, 3])],
)
def test_merge_filters_reviewed_rows_by_selection_mode(
    spark, run, warehouse, pick, merged
):
    reviewed_rows = [
        (1, "a", "CLOSE_MAIN", "CLOSED", EARLIER, True),
        (2, "a", "NO_ACTION", "CLOSED", EARLIER, False),
        (3, "a", "close_sub ", "active", None, False),
        (99, "gone", "CLOSE_MAIN", "CLOSED", EARLIER, True),
    ]
    changes = make_df(spark, "reviewed_changes", reviewed_rows * 2)
    result = recovery.merge_reviewed_changes(
        run, master(spark, a="M+ S+ S+ S+"), changes, pick
    )
    assert values(result.annotated("accounts").filter("merged"), "acct_id") == merged

    first_merge_df = warehouse.read("accounts")
    recovery.merge_reviewed_changes(replace(run, id=2), first_merge_df, changes, pick)
    assert collect_multiset(warehouse.read("accounts")) == collect_multiset(
        first_merge_df
    )
    assert first_merge_df.count() == 4


def test_conflicting_reviews_abort_merge(spark, run, warehouse):
    reviewed_rows = [
        *[(1, "a", "CLOSE_MAIN", "CLOSED", EARLIER, True)] * 2,
        (2, "a", "CLOSE_SUB", "CLOSED", EARLIER, True),
        (2, "a", "CLOSE_SUB", "CLOSED", None, True),
    ]
    result = recovery.merge_reviewed_changes(
        run, master(spark, a="M+ S+"), make_df(spark, "reviewed_changes", reviewed_rows)
    )
    assert (
        not result.succeeded
        and not warehouse.has("accounts")
        and not warehouse.has("close_audit")
    )
    assert collect_multiset(result.table("contradictory_reviews")) == {(2, 2): 1}


def test_merge_derives_audit_action_from_before_and_after_images(spark, run, warehouse):
    transitions = [
        ("ACTIVE", "closed ", "ROW_CLOSE"),
        (None, "CLOSED", "ROW_CLOSE"),
        ("CLOSED", "ACTIVE", "ROW_REOPEN"),
        ("Closed", None, "ROW_REOPEN"),
        ("ACTIVE", "FROZEN", "ROW_OTHER"),
        ("CLOSED", "closed", None),
    ]
    account_rows = [
        (n, "a" if n else None, 2, prev_status)
        for n, (prev_status, _, _) in enumerate(transitions)
    ] + [(9, "a", 1, "CLOSED")]
    reviewed_rows = [
        (n, "a", None, new_status, None, True)
        for n, (_, new_status, _) in enumerate(transitions)
    ]
    date_only_change = (9, "a", None, "CLOSED", EARLIER, True)
    inputs = make_df(spark, "accounts", account_rows), make_df(
        spark, "reviewed_changes", [*reviewed_rows, date_only_change]
    )
    audit = recovery.merge_reviewed_changes(run, *inputs).table("close_audit")
    logged_transitions = collect_multiset(
        audit, "prev_status", "new_status", "action_type"
    )
    assert logged_transitions == dict.fromkeys(
        [*transitions[:5], ("CLOSED", "CLOSED", "ROW_OTHER")], 1
    )
    assert (
        audit.filter(history.IS_ATTEMPT).isEmpty()
        and history.unknown_reasons(audit).isEmpty()
    )


def test_retry_appends_to_audit_so_next_retry_skips_successful_groups(
    spark, run, warehouse
):
    failures = [
        make_audit_row(10 + n, acct_number=number, status_flag="FAIL")
        for n, number in enumerate("ab")
    ]
    audit = make_df(spark, "close_audit", failures)
    holds = make_df(spark, "account_holds", [("b", "MAIN")])
    recovery.retry_failed_groups(
        run, audit, master(spark, a="M+ S+ S-", b="M+", c="M+"), holds
    )

    full_audit = audit.unionByName(warehouse.read("close_audit"))
    accounts = warehouse.read("accounts")
    assert values(full_audit, "audit_id") == [10, 11, 12, 13, 14]
    assert values(accounts.filter("status = 'ACTIVE'"), "acct_number") == ["b", "c"]
    assert collect_multiset(retries.get_failed_numbers(full_audit)) == {
        ("b", NOW, 2): 1
    }
    assert history.master_drift(full_audit, warehouse.events(), accounts).isEmpty()
    assert history.unknown_reasons(warehouse.read("close_audit")).isEmpty()


def test_retry_rejects_run_id_already_in_audit(spark, run):
    with pytest.raises(ValueError, match="new run id"):
        recovery.retry_failed_groups(
            replace(run, id=7),
            make_df(spark, "close_audit", [make_audit_row(1)]),
            master(spark),
        )


def test_undo_restores_only_rows_matching_unfinished_run_after_image(
    spark, run, warehouse
):
    rows = [
        (1, "a", 1, "closed", "Ann", None, None, EARLIER),
        (2, "b", 1, "CLOSED", "Bo", None, None, NOW),
    ]
    change = {
        "status_flag": "SUCCESS",
        "prev_status": "Active",
        "new_status": "CLOSED",
        "new_closed_dt": EARLIER,
    }
    audit = make_df(
        spark,
        "close_audit",
        [make_audit_row(n, acct_id=n, **change) for n in (1, 2, 3)],
    )
    events = make_df(spark, "run_events", [(7, EARLIER, "STARTED")])
    recovery.undo_unfinished_runs(run, audit, events, make_df(spark, "accounts", rows))
    assert values(warehouse.read("undo_log"), "outcome", "acct_id") == [
        "RESTORED",
        "UNTOUCHED",
        "MISSING",
    ]
    rows_after_undo = collect_multiset(
        warehouse.read("accounts"), "customer_name", "status", "closed_dt"
    )
    assert rows_after_undo == {("Ann", "Active", None): 1, ("Bo", "CLOSED", NOW): 1}

    full_audit = audit.unionByName(warehouse.read("close_audit"))
    recent_audit = history.recent_audit(full_audit, NOW)
    all_events = events.union(warehouse.events().drop("job"))
    audit_columns = (
        "acct_id",
        "action_type",
        "prev_status",
        "prev_closed_dt",
        "new_status",
        "new_closed_dt",
    )
    assert collect_multiset(recent_audit, *audit_columns) == {
        (1, "ROW_RESTORE", "closed", EARLIER, "Active", None): 1
    }
    assert values(
        history.undo_changes(full_audit, all_events, warehouse.read("accounts")),
        "acct_id",
    ) == [2, 3]


@pytest.mark.parametrize(
    ("reason", "passes"), [("not_in_stage ", True), ("OTHER", False), (None, False)]
)
def test_rule_coverage_check_fails_on_unknown_reason(spark, run, reason, passes):
    result = recovery.check_rule_coverage(
        run,
        make_df(spark, "close_audit", [make_audit_row(1, eligibility_reason=reason)]),
    )
    assert result.succeeded == result.table("rule_violations").isEmpty() == passes


def test_recent_audit_filters_by_time_window_or_run_id(spark):
    audit = make_df(
        spark,
        "close_audit",
        [make_audit_row(1), make_audit_row(2), make_audit_row(3, run_id=8, run_dt=NOW)],
    )
    assert values(history.recent_audit(audit, NOW), "audit_id") == [3]
    assert values(
        history.recent_audit(audit, NOW, minutes=60 * 24 * 26),
        "audit_id",
        "report_position",
    ) == [3, 2, 1]
    assert values(
        history.recent_audit(audit, NOW, run_id=7), "audit_id", "report_position"
    ) == [2, 1]

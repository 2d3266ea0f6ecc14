"""Test the account master updates and logs produced by closure jobs."""

from dataclasses import replace

import pytest
from pyspark.sql.functions import expr, lit

from closeout import CheckFailed
from closeout.operators import closing, tracking
from closeout.plans import (
    group_closures,
    recovery,
    tracked_closures,
    whole_run_closures,
)
from tests.support import (
    NOW,
    collect_multiset,
    get_newly_closed_ids,
    make_df,
    master,
    make_requests_df,
    values,
)

# IDs:       1       2  3       4  5       6       7  8       9  10      11 12 13      14 (not requested)
GROUPS = dict(
    a="M+", b="M+ S+", c="M- S+", d="S+", e="M+ M+", f="M+ X+", g="M+ S+ S+", z="M+"
)
REQUESTED = (*"abcdefg", "unknown", None)


@pytest.mark.parametrize(
    ("job", "options", "closes", "stamps"),
    [
        (group_closures.close_matrix, {}, [1, 2, 3, 9, 11, 12, 13], False),
        (group_closures.close_active_only, {}, [1, 2, 3, 9, 11, 12, 13], False),
        (group_closures.close_with_reasons, {}, [1, 2, 3, 9, 10, 11, 12, 13], False),
        (group_closures.close_direct, {}, [1, 2, 3, 5, 6, 7, 8, 9, 11, 12, 13], False),
        (
            group_closures.close_unconditional,
            {},
            [1, 2, 3, 5, 6, 7, 8, 9, 11, 12, 13],
            False,
        ),
        (group_closures.close_planned, {}, [1, 2, 3, 5, 6, 7, 8, 9, 11, 12, 13], False),
        (
            group_closures.close_batches_in_order,
            {},
            [1, 2, 3, 5, 6, 7, 8, 9, 11, 12, 13],
            False,
        ),
        (group_closures.close_valid_groups, {}, [1, 6, 7, 8, 9, 10], True),
        (
            group_closures.close_valid_groups,
            {"reject_orphans": True},
            [1, 7, 8, 9, 10],
            True,
        ),
        (group_closures.close_checked, {}, [1, 7, 8, 9], True),
        (
            group_closures.close_checked,
            {"override": True},
            [1, 2, 3, 5, 6, 7, 8, 9, 11, 12, 13],
            True,
        ),
        (group_closures.close_quarantine, {}, [1, 2, 3, 5, 6, 9, 11], False),
        (
            tracked_closures.close_tracked,
            {},
            [1, 2, 3, 5, 6, 7, 8, 9, 11, 12, 13],
            False,
        ),
        (
            whole_run_closures.close_set_based,
            {"only": "b", "also": "e"},
            [2, 3, 7, 8],
            False,
        ),
        (
            whole_run_closures.close_set_based_retry,
            {},
            [1, 2, 3, 7, 8, 11, 12, 13],
            False,
        ),
        (
            whole_run_closures.close_duplicate_checked,
            {"ignore_other_types": True},
            [1, 2, 3, 9],
            False,
        ),
        (
            whole_run_closures.close_duplicate_checked,
            {"override": True, "only": "g"},
            [11, 12, 13],
            False,
        ),
        (
            whole_run_closures.close_duplicate_checked,
            {"override": True},
            [1, 2, 3, 7, 8, 9, 11, 12, 13],
            False,
        ),
        (whole_run_closures.close_strict_retry, {}, [1, 7, 8, 9, 10], True),
        (whole_run_closures.close_singletons, {}, [1, 6], False),
        (whole_run_closures.close_flagged, {}, [1, 2, 3, 5, 9, 11], False),
        (whole_run_closures.close_flagged, {"by_number": True}, [1], False),
    ],
)
def test_updates_only_closed_rows_in_master(
    spark, run, warehouse, job, options, closes, stamps
):
    accounts_df = master(spark, **GROUPS).withColumn("branch.code", expr("acct_id * 7"))
    assert job(
        run, accounts_df, make_requests_df(spark, *REQUESTED), **options
    ).succeeded
    updates = {"status": "CLOSED", "closed_dt": NOW} | (
        {"modify_dt": NOW, "modify_user": "tester"} if stamps else {}
    )
    expected = [
        row | updates if row["acct_id"] in closes else row
        for row in accounts_df.toArrow().to_pylist()
    ]
    updated_df = warehouse.read("accounts")
    assert updated_df.dtypes == accounts_df.dtypes
    assert updated_df.orderBy("acct_id").toArrow().to_pylist() == expected


def test_preview_matches_commit_and_rerun_is_idempotent(spark, run, warehouse):
    accounts_df = master(spark, **GROUPS)
    requests_df = make_requests_df(spark, *REQUESTED)
    holds_df = make_df(spark, "account_holds", [("b", "SUB"), ("e", "MAIN")])
    preview = group_closures.close_unconditional(
        replace(run, commit=False), accounts_df, requests_df, holds_df
    )
    assert not warehouse.has("accounts")

    group_closures.close_unconditional(run, accounts_df, requests_df, holds_df)
    updated_df = warehouse.read("accounts")
    assert collect_multiset(preview.table("accounts")) == collect_multiset(updated_df)
    assert (
        values(warehouse.read("account_changes"), "acct_id")
        == get_newly_closed_ids(updated_df)
        == [1, 5, 6, 9, 11, 12, 13]
    )
    assert values(warehouse.read("close_failures"), "error_num") == [60001, 60002]

    rerun_result = group_closures.close_unconditional(
        replace(run, id=2), updated_df, requests_df, holds_df
    )
    assert rerun_result.table("account_changes").isEmpty()


def test_sub_first_runs_without_requests_and_reports_counts(spark, run, warehouse):
    holds_df = make_df(spark, "account_holds", [("b", "SUB")])
    group_closures.close_sub_first(run, master(spark, **GROUPS), holds_df)
    assert get_newly_closed_ids(warehouse.read("accounts")) == [1, 9, 11, 12, 13, 14]
    assert collect_multiset(
        warehouse.read("action_counts"), "action_status", "total"
    ) == {("FAIL", 2): 1, ("SUCCESS", 12): 1}
    assert warehouse.read("group_metrics").count() == len(GROUPS)


@pytest.mark.parametrize(
    ("job", "log"),
    [
        (whole_run_closures.close_set_based, "change_audit"),
        (whole_run_closures.close_duplicate_checked, "change_audit"),
        (whole_run_closures.close_strict, "validity_log"),
    ],
)
def test_invalid_group_cancels_run_but_log_is_written(spark, run, warehouse, job, log):
    accounts_df = master(spark, **GROUPS)
    assert not job(run, accounts_df, make_requests_df(spark, *REQUESTED)).succeeded
    assert not warehouse.has("accounts")
    assert not warehouse.read(log).isEmpty()

    result = job(replace(run, id=2), accounts_df, make_requests_df(spark, "a"))
    assert result.succeeded
    assert (
        get_newly_closed_ids(warehouse.read("accounts"))
        == values(result.table(log), "acct_id")
        == [1]
    )


@pytest.mark.parametrize(
    ("numbers", "audited"),
    [
        ([], {(None, "Stage empty"): 1}),
        ([None], {(None, "Stage empty"): 1}),
        (["unknown"], {(None, "No match"): 1}),
        (["c"], {(4, "Main closed, sub active"): 1, (5, "Main closed, sub active"): 1}),
    ],
)
def test_noop_run_writes_audit_records(spark, run, numbers, audited):
    result = whole_run_closures.close_set_based(
        run, master(spark, **GROUPS), make_requests_df(spark, *numbers)
    )
    audit_df = result.table("change_audit")
    assert collect_multiset(audit_df, "acct_id", "eligibility_reason") == audited
    assert set(collect_multiset(audit_df, "action_type", "change_flag")) == {
        ("SKIP", False)
    }


def test_retries_record_excluded_groups_and_rows(spark, run, warehouse):
    inputs = master(spark, **GROUPS), make_requests_df(spark, *"acf")
    whole_run_closures.close_set_based_retry(run, *inputs)
    whole_run_closures.close_strict_retry(replace(run, id=2, reload=True), *inputs)
    assert values(warehouse.read("set_aside_groups"), "acct_number") == ["f"]
    close_statuses = values(warehouse.read("set_aside_rows"), "close_status")
    assert close_statuses == ["MAIN_CANNOT_CLOSE_SUB_OPEN", "SUB_ACTIVE_MAIN_CLOSED"]


def test_drift_after_plan_approval_fails_only_affected_group(spark, run, warehouse):
    requests_df = make_requests_df(spark, "a", "b")
    preview = group_closures.close_with_reasons(
        replace(run, commit=False), master(spark, a="M+", b="M+"), requests_df
    )
    current_accounts_df = master(spark, a="M+", b="M+ S+")
    group_closures.close_with_reasons(
        run, current_accounts_df, requests_df, approved_plan=preview.table("close_plan")
    )
    assert get_newly_closed_ids(warehouse.read("accounts")) == [1]
    failed_df = warehouse.read("reason_audit").filter(
        "status_flag = 'FAIL' AND status_details LIKE '%90002%'"
    )
    assert collect_multiset(
        failed_df, "acct_number", "expected_to_close", "actual_closed"
    ) == {("b", 1, 2): 2}


def test_partial_update_fails_only_affected_group(spark, run, warehouse, monkeypatch):
    def update_all_but_one_row(
        df, condition, new_values, original_update=closing.update_where
    ):
        return original_update(df, f"{condition} AND acct_id <> 3", new_values)

    monkeypatch.setattr(closing, "update_where", update_all_but_one_row)
    inputs = master(spark, a="M+", b="M+ S+"), make_requests_df(spark, "a", "b")
    with pytest.raises(CheckFailed, match="expected 3 rows closed, not 2"):
        tracked_closures.close_tracked(run, *inputs)

    group_closures.close_with_reasons(replace(run, id=2), *inputs)
    assert get_newly_closed_ids(warehouse.read("accounts")) == [1]
    failed_df = warehouse.read("reason_audit").filter(
        "status_flag = 'FAIL' AND status_details LIKE '%90002%'"
    )
    assert collect_multiset(
        failed_df, "acct_number", "expected_to_close", "actual_closed"
    ) == {("b", 2, 1): 2}


def test_approved_plan_applies_holds_active_at_execution_time(spark, run, warehouse):
    inputs = master(
        spark, a="M+ S+", b="M+ S+", c="M+", d="M+ S+", e="M-"
    ), make_requests_df(spark, *"abcde")
    previous_holds_df = make_df(spark, "account_holds", [("d", "MAIN")])
    preview = group_closures.close_planned(
        replace(run, commit=False), *inputs, previous_holds_df
    )
    current_holds_df = make_df(
        spark,
        "account_holds",
        [("a", "SUB"), ("b", "main "), ("c", "SUB"), ("e", "MAIN")],
    )
    result = group_closures.close_planned(
        run, *inputs, current_holds_df, approved_plan=preview.table("close_plan")
    )
    assert set(
        collect_multiset(
            result.table("plan_results"),
            "acct_number",
            "status",
            "fail_phase",
            "rows_closed",
        )
    ) == {
        ("a", "FAIL", "SUB", 0),
        ("b", "FAIL", "MAIN", 0),
        ("c", "SUCCESS", None, 1),
        ("d", "SUCCESS", None, 2),
        ("e", "ALREADY_CLOSED", None, 0),
    }
    assert get_newly_closed_ids(warehouse.read("accounts")) == [5, 6, 7]


def test_rejects_plan_with_unknown_eligibility_reason(spark, run, warehouse):
    inputs = master(spark, a="M+"), make_requests_df(spark, "a")
    plan_df = group_closures.close_with_reasons(
        replace(run, commit=False), *inputs
    ).table("close_plan")
    edited_plan_df = plan_df.withColumn("eligibility_reason", lit("BECAUSE"))
    assert (
        "90001"
        in group_closures.close_with_reasons(
            run, *inputs, approved_plan=edited_plan_df
        ).comments
    )
    assert not warehouse.has("accounts")


def test_stale_action_plan_is_stored_but_not_applied(spark, run, warehouse):
    requests_df = make_requests_df(spark, "a")
    preview = group_closures.close_planned(
        replace(run, commit=False), master(spark, a="M+ S+"), requests_df
    )
    group_closures.close_planned(
        run,
        master(spark, a="M+ S+ S+"),
        requests_df,
        approved_plan=preview.table("close_plan"),
    )
    assert [event.status for event in warehouse.events_of(1)] == [
        "STARTED",
        "PLANNED",
        "SUCCESS",
    ]
    assert values(warehouse.read("plan_results"), "error_num") == [90002]
    assert get_newly_closed_ids(warehouse.read("accounts")) == []


def test_approved_plan_drift_does_not_cancel_out_across_groups(spark, run, warehouse):
    requests_df = make_requests_df(spark, *"abcdefg")
    previous_accounts_df = master(
        spark, a="M+", b="M+", c="M+ S+", d="M+ S+ S+", e="M+ S+", f="M-", g="M+"
    )
    # IDs:                                 1  2       3       4  5  6       7  8  9       10 11      12
    current_accounts_df = master(
        spark, a="M+ S+", b="M-", c="M+ S+ S+", d="M+ S+ S-", e="M+ S+", f="M+"
    )
    plan_df = group_closures.plan_closures(
        run, previous_accounts_df, requests_df
    ).table("action_plan")
    assert not warehouse.has("accounts")
    unplanned_sub_hold_df = make_df(spark, "account_holds", [("a", "SUB")])
    result = group_closures.close_planned(
        replace(run, id=2),
        current_accounts_df,
        requests_df,
        unplanned_sub_hold_df,
        plan_df,
    )
    columns = "acct_number", "status", "expected_to_close", "rows_closed", "error_num"
    assert set(collect_multiset(result.table("plan_results"), *columns)) == {
        ("a", "SUCCESS", 1, 1, None),
        ("b", "FAIL", 1, 0, 90002),
        ("c", "FAIL", 2, 0, 90002),
        ("d", "FAIL", 3, 0, 90002),
        ("e", "SUCCESS", 2, 2, None),
        ("f", "ALREADY_CLOSED", 0, 0, None),
        ("g", "FAIL", 1, 0, 90002),
    }
    assert get_newly_closed_ids(warehouse.read("accounts")) == [1, 10, 11]


def test_edited_plan_uses_only_action_code_and_expected_count(spark, run, warehouse):
    accounts_df = master(spark, a="M+ S+", b="M+ S+", c="M+ S+")
    requests_df = make_requests_df(spark, *"abc")
    plan_df = group_closures.close_planned(
        replace(run, commit=False), accounts_df, requests_df
    ).table("close_plan")
    edited_flags_df = plan_df.withColumns(
        {"close_subs": lit(False), "rows_closed": lit(1)}
    )
    main_only_overrides = {
        "action_code": lit("close_main_only "),
        "expected_to_close": lit(1),
    }
    null_action_df = plan_df.filter("acct_number = 'c'").withColumn(
        "action_code", lit(None)
    )
    edited_plan_df = edited_flags_df.union(
        plan_df.filter("acct_number = 'b'").withColumns(main_only_overrides)
    ).union(null_action_df)
    updated_df = group_closures.close_planned(
        run, accounts_df, requests_df, approved_plan=edited_plan_df
    ).table("accounts")
    assert (get_newly_closed_ids(updated_df), updated_df.count()) == ([1, 2, 3], 6)


def test_resumed_tracked_run_matches_uninterrupted_run(
    spark, run, warehouse, monkeypatch
):
    accounts_df = master(spark, **GROUPS)
    requests_df = make_requests_df(spark, *REQUESTED)
    # Account z has no close request. Its hold adds it to the state table, but it must stay open.
    holds_df = make_df(
        spark, "account_holds", [("b", "MAIN"), ("z", "SUB"), ("unknown", "SUB")]
    )
    uninterrupted = tracked_closures.close_tracked(
        replace(run, commit=False), accounts_df, requests_df, holds_df
    )

    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(tracking, "finished_state", None)
        tracked_closures.close_tracked(run, accounts_df, requests_df, holds_df)
    assert set(values(warehouse.read("close_progress"), "process_status")) == {
        "PENDING"
    }
    assert not warehouse.has("accounts")

    for run_id, origin in [(2, "RESUMED"), (3, "KEPT")]:
        progress_df = warehouse.read("close_progress")
        result = tracked_closures.close_tracked_resume(
            replace(run, id=run_id), accounts_df, requests_df, progress_df, holds_df
        )
        accounts_df = warehouse.read("accounts")
        assert set(values(result.annotated("close_progress"), "origin")) == {origin}
        assert collect_multiset(warehouse.read("close_progress")) == collect_multiset(
            uninterrupted.table("close_progress")
        )
        assert collect_multiset(accounts_df) == collect_multiset(
            uninterrupted.table("accounts")
        )


def test_tracked_run_records_empty_request_list(spark, run, warehouse):
    tracked_closures.close_tracked(run, master(spark, a="M+"), make_requests_df(spark))
    assert values(warehouse.read("close_progress"), "action_code") == ["TABLE_B_EMPTY"]


def test_previewed_quarantine_changes_can_be_merged_after_review(spark, run, warehouse):
    accounts_df = master(spark, **GROUPS)
    preview = group_closures.close_quarantine(
        replace(run, commit=False), accounts_df, make_requests_df(spark, *"abg")
    )
    recovery.merge_reviewed_changes(
        run, accounts_df, preview.table("proposed_changes").filter("acct_id <> 1")
    )
    assert get_newly_closed_ids(warehouse.read("accounts")) == [2, 3, 11]

"""Test that closure jobs append to a shared audit history used by reports, retries and undo."""

from dataclasses import replace
from datetime import datetime

import pytest

from closeout import History
from closeout.operators import history, retries
from closeout.operators.status_history import status_history
from closeout.plans import (
    group_closures,
    recovery,
    tracked_closures,
    whole_run_closures,
)
from tests.support import (
    NOW,
    collect_multiset,
    make_df,
    master,
    make_requests_df,
    values,
)

EARLIER = datetime(2024, 1, 5)


@pytest.fixture
def logs(spark):
    """Return audit and run event DataFrames covering only the incomplete runs 7 and 9."""
    audit_row = {
        "audit_id": 500,
        "run_id": 7,
        "run_dt": EARLIER,
        "eligibility_reason": "NOT_IN_STAGE",
    }
    events = [(7, EARLIER, "STARTED"), (9, EARLIER, "FAILED")]
    return make_df(spark, "close_audit", [audit_row]), make_df(
        spark, "run_events", events
    )


@pytest.mark.parametrize(
    ("job", "takes_holds"),
    [
        (group_closures.close_matrix, True),
        (group_closures.close_planned, True),
        (tracked_closures.close_tracked, True),
        (group_closures.close_with_reasons, False),
        (whole_run_closures.close_set_based, False),
    ],
)
def test_closure_appears_in_audit_reports(
    spark, run, warehouse, logs, job, takes_holds
):
    hold_args = [make_df(spark, "account_holds", [("b", "SUB")])] if takes_holds else []
    inputs = (
        master(spark, a="M+ S-", b="M+ S+", c="M+"),
        make_requests_df(spark, "a", "b"),
        *hold_args,
    )
    job(replace(run, history=History(*logs)), *inputs)

    audit_df = logs[0].unionByName(warehouse.read("close_audit"))
    expected_b = ("FAIL", None, None) if takes_holds else ("SUCCESS", "CLOSED", NOW)
    columns = (
        "acct_id",
        "action_type",
        "eligibility_reason",
        "prev_status",
        "status_flag",
        "new_status",
        "new_closed_dt",
    )
    assert set(collect_multiset(history.recent_audit(audit_df, NOW), *columns)) == {
        (1, "CLOSE_MAIN", "MAIN_ACTIVE_SUB_CLOSED", "ACTIVE", "SUCCESS", "CLOSED", NOW),
        *(
            (
                acct_id,
                "CLOSE_SUB_AND_MAIN",
                "MAIN_ACTIVE_SUB_ACTIVE",
                "ACTIVE",
                *expected_b,
            )
            for acct_id in (3, 4)
        ),
    }
    assert history.master_drift(
        audit_df, warehouse.events(), warehouse.read("accounts")
    ).isEmpty()
    assert (
        values(retries.get_failed_numbers(audit_df), "acct_number")
        == ["b"] * takes_holds
    )


def test_row_level_closure_is_audited_with_row_action_types(
    spark, run, warehouse, logs
):
    holds_df = make_df(spark, "account_holds", [("b", "SUB")])
    inputs = (
        master(spark, a="M+ S-", b="M+ S+", c="M+"),
        make_requests_df(spark, "a", "b"),
        holds_df,
    )
    group_closures.close_quarantine(replace(run, history=History(*logs)), *inputs)

    audit_df = logs[0].unionByName(warehouse.read("close_audit"))
    columns = (
        "acct_id",
        "action_type",
        "eligibility_reason",
        "prev_status",
        "status_flag",
        "new_status",
        "new_closed_dt",
    )
    assert set(collect_multiset(history.recent_audit(audit_df, NOW), *columns)) == {
        (
            1,
            "ROW_CLOSE_MAIN",
            "MAIN_ACTIVE_SUB_CLOSED",
            "ACTIVE",
            "SUCCESS",
            "CLOSED",
            NOW,
        ),
        (3, "ROW_CLOSE_MAIN", "MAIN_ACTIVE_SUB_ACTIVE", "ACTIVE", "FAIL", None, None),
        (4, "ROW_CLOSE_SUB", "MAIN_ACTIVE_SUB_ACTIVE", "ACTIVE", "FAIL", None, None),
    }
    assert history.master_drift(
        audit_df, warehouse.events(), warehouse.read("accounts")
    ).isEmpty()
    assert collect_multiset(retries.open_failures(audit_df)) == {
        ("ROW", "b", 3, NOW, 1): 1,
        ("ROW", "b", 4, NOW, 1): 1,
    }


def test_audit_ids_increase_across_closures_merges_and_retries(
    spark, run, warehouse, logs
):
    run = replace(run, history=History(*logs))
    holds_df = make_df(spark, "account_holds", [("b", "MAIN")])
    group_closures.close_matrix(
        run,
        master(spark, a="M+", b="M+", c="M+"),
        make_requests_df(spark, "a", "b"),
        holds_df,
    )
    group_closures.close_matrix(
        replace(run, id=2), warehouse.read("accounts"), make_requests_df(spark)
    )
    reviewed_df = make_df(
        spark,
        "reviewed_changes",
        [(acct_id, None, None, "CLOSED", NOW, True) for acct_id in (1, 3)],
    )
    recovery.merge_reviewed_changes(
        replace(run, id=3), warehouse.read("accounts"), reviewed_df
    )
    recovery.retry_failed_groups(
        replace(run, id=4), warehouse.read("close_audit"), warehouse.read("accounts")
    )

    audit_df = logs[0].unionByName(warehouse.read("close_audit"))
    assert (
        values(audit_df, "run_id", "audit_id") == [7, 1, 1, 3, 4]
        and len(set(values(audit_df, "audit_id"))) == 5
    )
    assert set(values(warehouse.read("accounts"), "status")) == {"CLOSED"}
    assert history.master_drift(
        audit_df, warehouse.events(), warehouse.read("accounts")
    ).isEmpty()
    assert history.unknown_reasons(audit_df).isEmpty()


@pytest.mark.parametrize("run_id", [7, 9])
def test_rejects_run_id_already_in_history(spark, run, warehouse, logs, run_id):
    with pytest.raises(ValueError, match="new run id"):
        group_closures.close_direct(
            replace(run, id=run_id, history=History(*logs)),
            master(spark),
            make_requests_df(spark),
        )
    assert not warehouse.events_of(run_id)


def test_approved_plan_is_validated_against_current_master_and_holds(
    spark, run, warehouse
):
    accounts_df = master(spark, a="M+ S+ S- S+", b="M+ S+", c="M+", d="M+ S-")
    planned_closures = {1: "aM", 2: "aS", 5: "bM", 6: "bS", 7: "cM", 8: "dM", 9: "dS"}
    action_codes = {"M": "close_main ", "S": "CLOSE_SUB"}
    reviewed_df = make_df(
        spark,
        "reviewed_changes",
        [
            (acct_id, acct_number, action_codes[acct_type])
            for acct_id, (acct_number, acct_type) in planned_closures.items()
        ]
        * 2,
    )
    holds_df = make_df(
        spark,
        "account_holds",
        [("b", "SUB"), ("b", "MAIN"), ("c", "SUB"), ("c", "MAIN")],
    )
    outcomes_df = group_closures.execute_approved_plan(
        run, accounts_df, reviewed_df, holds_df
    ).table("plan_outcomes")
    assert set(collect_multiset(outcomes_df.drop("run_id", "run_dt"))) == {
        ("a", 2, 2, None, "SUCCESS", 2, 1, 2, 3),
        ("b", 2, 2, 60001, "FAIL", 0, 0, 0, 0),
        ("c", 1, 1, 60002, "FAIL", 0, 0, 0, 0),
        ("d", 2, 1, 90002, "FAIL", 0, 0, 0, 0),
    }
    assert values(
        warehouse.read("accounts").filter("closed_dt IS NOT NULL"), "acct_id"
    ) == [1, 2]


def test_status_history_deduplicates_transitions_and_flags_gaps(spark):
    run_dates = [datetime(2024, 1, day) for day in range(1, 5)]
    transitions = [
        (1, "Active", "CLOSED"),
        (1, "ACTIVE ", "closed"),
        (2, "CLOSED", "ACTIVE"),
        (1, "ACTIVE", "FROZEN"),
    ]
    base_row = {"acct_id": 5, "status_flag": "SUCCESS"}
    audit_rows = [
        base_row
        | {
            "audit_id": n,
            "run_id": run_id,
            "run_dt": run_dates[n],
            "prev_status": prev_status,
            "new_status": new_status,
        }
        for n, (run_id, prev_status, new_status) in enumerate(transitions)
    ]
    history_df = status_history(
        make_df(spark, "close_audit", audit_rows),
        make_df(spark, "run_events", [(1, NOW, "SUCCESS")]),
    )
    assert set(collect_multiset(history_df.drop("acct_id", "closed_dt"))) == {
        (0, None, "Active", None, run_dates[0], False),
        (1, 0, "CLOSED", run_dates[0], run_dates[3], False),
        (2, 3, "FROZEN", run_dates[3], None, True),
    }

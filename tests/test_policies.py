"""Test each policy against manually labelled groups. See ``make_group_rows`` for the shorthand."""

from collections import defaultdict

import pytest

from closeout.functions.decision_table import DecisionTable
from closeout.operators import policies, review
from closeout.operators.closing import planned_rows
from closeout.operators.groups import scope_accounts
from tests.support import make_df, master, make_requests_df, values

BOTH = "CLOSE_SUB_AND_MAIN"
MAIN = "CLOSE_MAIN"
THEN = "CLOSE_SUB_THEN_MAIN"
ONLY = "CLOSE_MAIN_ONLY"
# Expected per group: matrix action, reason, action when duplicates are rejected, planned action, group error.
GROUP_CASES = {
    "M+": (MAIN, "MAIN_ACTIVE_NO_SUB", MAIN, ONLY, None),
    "M+ S-": (MAIN, "MAIN_ACTIVE_SUB_CLOSED", MAIN, ONLY, None),
    "M+ S+": (BOTH, "MAIN_ACTIVE_SUB_ACTIVE", BOTH, THEN, "E2"),
    "M- S+": ("INVESTIGATE", "MAIN_CLOSED_SUB_ACTIVE", "DO_NOT_CLOSE", THEN, "E1"),
    "S+": ("INVESTIGATE", "NO_MAIN_SUB_ACTIVE", "DO_NOT_CLOSE", THEN, "E3"),
    "M- S-": ("NA", "MAIN_CLOSED_SUB_CLOSED", "SKIP", "ALREADY_CLOSED", None),
    "M-": ("NA", "MAIN_CLOSED_SUB_CLOSED", "SKIP", "ALREADY_CLOSED", None),
    "X+": ("NA", "MAIN_CLOSED_SUB_CLOSED", "SKIP", "UNKNOWN", None),
    "": ("NA", "NOT_FOUND_IN_SYSTEM", "SKIP", "NOT_FOUND", None),
    "M+ S- S-": (MAIN, "MAIN_ACTIVE_SUB_CLOSED", MAIN, ONLY, None),
    "M+ S+ S+": (BOTH, "MAIN_ACTIVE_SUB_ACTIVE", "DO_NOT_CLOSE", THEN, "E2"),
    "M+ M+": ("NA", "NO_ACCOUNTS_FOUND", "DO_NOT_CLOSE", ONLY, None),
    "S-": ("NA", "MAIN_CLOSED_SUB_CLOSED", "SKIP", "ALREADY_CLOSED", "E4"),
    "M+ X+": (MAIN, "MAIN_ACTIVE_NO_SUB", MAIN, ONLY, None),
    "M?": ("NA", "MAIN_CLOSED_SUB_CLOSED", "SKIP", "ALREADY_CLOSED", None),
    "M? M+ S+": (BOTH, "MAIN_ACTIVE_SUB_ACTIVE", BOTH, THEN, None),
}
# Expected row labels per group under the sub-first, quarantine and strict policies.
ROW_CASES = {
    "M+ S-": (
        "CLOSE_MAIN INVESTIGATE",
        "CLOSE_MAIN NO_ACTION",
        "CAN_CLOSE ALREADY_CLOSED",
    ),
    "M+ S+": (
        "CLOSE_MAIN CLOSE_SUB",
        "CLOSE_MAIN CLOSE_SUB",
        "MAIN_CANNOT_CLOSE_SUB_OPEN CAN_CLOSE",
    ),
    "M- S+": (
        "INVESTIGATE INVESTIGATE",
        "NO_ACTION CLOSE_SUB",
        "MAIN_CANNOT_CLOSE_SUB_OPEN SUB_ACTIVE_MAIN_CLOSED",
    ),
    "S+": ("INVESTIGATE", "CLOSE_SUB", "ORPHAN_SUB_NO_MAIN"),
    "M+ S- S-": (
        "CLOSE_MAIN INVESTIGATE INVESTIGATE",
        "CLOSE_MAIN DUPLICATE DUPLICATE",
        "CAN_CLOSE ALREADY_CLOSED ALREADY_CLOSED",
    ),
    "M+ S+ S+": (
        "CLOSE_MAIN CLOSE_SUB CLOSE_SUB",
        "CLOSE_MAIN DUPLICATE DUPLICATE",
        "MAIN_CANNOT_CLOSE_SUB_OPEN CAN_CLOSE CAN_CLOSE",
    ),
    "M+ M+": ("INVESTIGATE INVESTIGATE", "DUPLICATE DUPLICATE", "CAN_CLOSE CAN_CLOSE"),
    "S-": ("SKIP", "NO_ACTION", "ORPHAN_SUB_NO_MAIN"),
    "M?": ("SKIP", "NO_ACTION", "ERROR_UNKNOWN"),
}


def make_inputs(spark, cases):
    """Build accounts and close requests for every case, using its shorthand as the account number."""
    return master(spark, **{case: case for case in cases}), make_requests_df(
        spark, *cases, None
    )


@pytest.mark.parametrize(
    ("position", "decide", "column"),
    [
        (0, policies.decide_matrix, "action_type"),
        (1, policies.decide_reason_codes, "eligibility_reason"),
        (2, policies.decide_duplicate_override, "action_type"),
        (3, policies.decide_action_plan, "action_code"),
        (4, policies.decide_checked, "group_error"),
    ],
)
def test_group_labels(spark, position, decide, column):
    labels = dict(
        decide(*make_inputs(spark, GROUP_CASES)).select("acct_number", column).collect()
    )
    assert labels == {
        case: expected[position] for case, expected in GROUP_CASES.items()
    }


def test_row_labels(spark):
    accounts, requests = make_inputs(spark, ROW_CASES)
    strict_df = planned_rows(accounts, policies.decide_strict(accounts, requests))
    policy_outputs = [
        (
            policies.ROW_ACTIONS.label(
                planned_rows(accounts, policies.decide_sub_first(accounts))
            ),
            "action_type",
        ),
        (policies.label_quarantine(accounts, requests), "action_code"),
        (policies.ROW_VALIDATION_RULES.label(strict_df), "close_status"),
    ]
    for position, (df, column) in enumerate(policy_outputs):
        labels = defaultdict(list)
        for row in df.orderBy("acct_id").collect():
            labels[row.acct_number].append(row[column])
        assert labels == {
            case: expected[position].split() for case, expected in ROW_CASES.items()
        }


def test_hold_blocks_closure_only_if_its_phase_runs(spark):
    accounts = master(spark, a="M+ S+", b="M+ S+", c="M+", d="M+ S+", e="M-")
    holds = make_df(
        spark,
        "account_holds",
        [
            ("a", "sub "),
            ("b", "MAIN"),
            ("c", "SUB"),
            ("d", "MAIN"),
            ("d", "SUB"),
            ("e", "MAIN"),
        ],
    )
    plan = policies.decide_matrix(accounts, make_requests_df(spark, *"abcde"), holds)
    assert values(plan, "fail_phase", "acct_number") == [
        "SUB",
        "MAIN",
        None,
        "SUB",
        None,
    ]
    assert values(plan, "rows_closed", "acct_number") == [0, 0, 1, 0, 0]


def test_override_clears_all_group_errors(spark):
    assert set(
        values(
            review.group_errors(*make_inputs(spark, GROUP_CASES), override=True),
            "group_error",
        )
    ) == {None}


@pytest.mark.parametrize(
    ("only", "also", "numbers"),
    [
        (None, None, "abc"),
        ("a", None, "a"),
        ("a", "c", "ac"),
        (None, "c", "abc"),
        ("a", "d", "a"),
    ],
)
def test_scope_accounts_excludes_unrequested_numbers(spark, only, also, numbers):
    accounts = master(spark, a="M+", b="M+", c="M+", d="M+")
    scoped_df = scope_accounts(accounts, make_requests_df(spark, *"abc"), only, also)
    assert values(scoped_df, "acct_number") == list(numbers)


@pytest.mark.parametrize(
    ("leave_out", "numbers"), [("NOT_FOUND", "ab"), (ONLY, "bz"), (None, "abz")]
)
def test_review_queue_excludes_specified_action_code(spark, leave_out, numbers):
    queue = review.review_queue(
        master(spark, a="M+", b="M+ S+"), make_requests_df(spark, *"zba"), leave_out
    )
    assert values(queue, "acct_number", "queue_position") == list(numbers)


def test_decision_table_uses_first_match_and_preserves_special_characters(spark):
    table = DecisionTable(["label"], ("id = 0", "it's \\ first"), ("id < 2", "second"))
    assert values(table.label(spark.range(3)), "label", "id") == [
        "it's \\ first",
        "second",
        None,
    ]
    with pytest.raises(ValueError):
        DecisionTable(["one", "two"], ("true", "only one"))

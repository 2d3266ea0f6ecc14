"""Test the review reports against manually computed expected results."""

from datetime import datetime, timedelta

import pytest

from closeout.operators import dialects, input_checks, quality, review
from tests.support import NOW, collect_multiset, make_df, master, make_requests_df

EARLY = datetime(2020, 1, 1)
LATE = datetime(2023, 1, 1)


@pytest.mark.parametrize(
    ("numbers", "expected"),
    [
        ([None], (0, 0, 0, 0, "STAGE_EMPTY", 0)),
        (["unknown"], (1, 0, 0, 0, "NO_MATCH", 0)),
        (["closed"], (1, 1, 0, 0, "NOT_ELIGIBLE", 0)),
        (["good", "mixed"], (2, 2, 2, 1, "CANCELLED", 0)),
        (["good", "closed", "unknown"], (3, 2, 1, 0, "COMMIT", 2)),
    ],
)
def test_list_verdict_returns_expected_counts_and_status(spark, numbers, expected):
    accounts = master(spark, good="M+ S+ S-", mixed="M+ X+", closed="M- S+")
    assert collect_multiset(
        review.list_verdict(accounts, make_requests_df(spark, *numbers))
    ) == {expected: 1}


def test_request_corrections_ignore_only_case_punctuation_and_leading_zeros(spark):
    accounts = master(spark, **dict.fromkeys(["123", "É7", "A-1", "a1"], "M+"))
    requests = make_requests_df(
        spark, "123", "00 1-23", "é.7", "A 1", "Ж123", "É123", "12９3", "--"
    )
    assert set(
        collect_multiset(input_checks.request_corrections(accounts, requests))
    ) == {
        ("00 1-23", 1, "123", True),
        ("é.7", 1, "É7", False),
        ("A 1", 2, None, None),
        *((number, 0, None, None) for number in ("Ж123", "É123", "12９3", "--")),
    }


def test_hold_effects_are_evaluated_per_phase(spark):
    accounts = master(spark, both="M+ S-", subs="M+ S+ S+", closed="M-", unasked="M+")
    expected_effects = {
        ("both", "MAIN", "STOPS_CLOSURE", 1),
        ("both", "SUB", "NO_ACTIVE_SUB", 0),
        ("subs", "SUB", "STOPS_CLOSURE", 3),
        ("subs", "MIAN", "UNKNOWN_PHASE", 0),
        ("closed", "MAIN", "NOT_ELIGIBLE", 0),
        ("unasked", "MAIN", "NOT_REQUESTED", 0),
        ("gone", "MAIN", "UNKNOWN_NUMBER", 0),
    }
    holds = make_df(
        spark,
        "account_holds",
        [effect[:2] for effect in expected_effects] + [("subs", "sub ")],
    )
    effects_df = input_checks.hold_effects(
        accounts, make_requests_df(spark, "both", "subs", "closed"), holds
    )
    assert collect_multiset(effects_df) == dict.fromkeys(expected_effects, 1)


def test_detects_merge_conflicts_between_reviewed_changes_and_master(spark):
    rows = [
        (1, "a", 1, "ACTIVE"),
        (2, "moved", 1, "ACTIVE"),
        (4, "a", 1, "FROZEN"),
        (5, "a", 1, "ACTIVE"),
    ]
    rows += [
        (acct_id, "a", 1, "CLOSED", None, None, None, closed_dt)
        for acct_id, closed_dt in ((3, LATE), (6, EARLY))
    ]
    reviewed_rows = [
        (n, "a", "CLOSE_MAIN", "CLOSED", None if n == 5 else EARLY, n < 8)
        for n in range(1, 9)
    ]
    conflicts_df = input_checks.merge_conflicts(
        make_df(spark, "accounts", rows),
        make_df(spark, "reviewed_changes", reviewed_rows * 2),
    )
    expected = {
        2: "RENUMBERED",
        3: "CLOSED_MEANWHILE",
        4: "NO_LONGER_ACTIVE",
        5: "INCOMPLETE",
        7: "MISSING",
    }
    assert collect_multiset(conflicts_df, "acct_id", "conflict") == dict.fromkeys(
        expected.items(), 1
    )


def test_date_anomalies_flags_inconsistent_missing_and_future_dates(spark):
    cases = {
        ("ACTIVE", NOW, None): None,
        ("closed ", EARLY, EARLY): None,
        ("ACTIVE", EARLY, LATE): "ACTIVE_WITH_CLOSE_DATE",
        ("CLOSED", EARLY, None): "CLOSED_WITHOUT_DATE",
        ("CLOSED", LATE, EARLY): "CLOSED_BEFORE_OPENED",
        ("CLOSED", EARLY, NOW + timedelta(days=1)): "IN_THE_FUTURE",
        ("FROZEN", None, LATE): "NO_OPEN_DATE",
    }
    columns = "status", "open_dt", "closed_dt"
    anomalies_df = quality.date_anomalies(
        make_df(spark, "accounts", [dict(zip(columns, case)) for case in cases]), NOW
    )
    assert collect_multiset(anomalies_df, *columns, "anomaly") == {
        (*case, anomaly): 1 for case, anomaly in cases.items() if anomaly
    }


def test_status_disagreements_reports_only_open_closed_mismatches(spark):
    accounts = master(spark, agreed="M+ S-", stale="M-", alone="M+", unknown="M?")
    customer_accounts = make_df(
        spark,
        "customer_accounts",
        [("agreed", "MAIN"), ("stale", "MAIN"), ("unknown", "MAIN")],
    )
    customers = make_df(
        spark, "customer_records", [("agreed", None, 1), ("stale", None, 2)]
    )
    mismatches_df = dialects.status_disagreements(
        accounts, customer_accounts, customers
    )
    assert collect_multiset(mismatches_df) == {
        ("stale", "CLOSED", "ACTIVE", "CLOSED"): 1
    }


def test_large_groups_are_paginated_and_concatenated_in_order(spark, monkeypatch):
    rows = [
        (acct_id, "big", 2, "ACTIVE") for acct_id in (700_000, 65_536, 9, 65_535, 10)
    ]
    accounts = make_df(spark, "accounts", [*rows, (1, "big", 1), (2, "small", 2)])
    columns = "acct_number", "main_acct_ids", "sub_acct_ids", "sub_active_count"
    assert set(collect_multiset(quality.group_pages(accounts), "page", *columns)) == {
        (0, "big", "1", "9,10,65535", 3),
        (1, "big", None, "65536", 1),
        (10, "big", None, "700000", 1),
        (0, "small", None, "2", 0),
    }
    monkeypatch.setattr(quality, "LARGE_GROUP_ROWS", 2)
    expected_profile = {
        ("big", "1", "9,10,65535,65536,700000", 5): 1,
        ("small", None, "2", 0): 1,
    }
    assert (
        collect_multiset(quality.group_profile(accounts), *columns) == expected_profile
    )

"""Small synthetic input tables with edge cases in every column.

Values are drawn from small pools, so nulls, duplicates, ties and near matches often occur together.
"""

import random
from datetime import date, timedelta

from tests.support import NOW

STATUSES = (
    ["ACTIVE"] * 5
    + ["CLOSED"] * 3
    + ["active ", "Closed  ", " ACTIVE", "ACTIVE\t", "Open", "", None]
)
TEXTS = [
    None,
    "",
    "Ann",
    'a "b", c\\d\ne',
    "Жук 😀",
    "x" * 401,
    "😀" * 400,
    "y " * 1001,
]
CSV_PIECES = [
    "7",
    "007",
    "A1",
    "1",
    "2",
    " ",
    ",",
    ",",
    ",",
    '"',
    '""',
    '"7"',
    '" 8 "',
    '"a,""b"',
    "acct_number",
]
CSV_PIECES += ["٣", "😀", "\t", "﻿", "1234567890", "9" * 50, "\\"]


def generate_dirty_tables(seed: int) -> dict[str, list]:
    """Generate rows for all twelve input tables, keyed by table name."""
    rng = random.Random(seed)
    pick = rng.choice
    acct_numbers = (
        [str(n) for n in range(150)]
        + ["7"] * 25
        + [None] * 6
        + ["", " ", "007", "7 ", "a1", "A1", "é", "😀"]
    )
    acct_numbers += ["￿", "9" * 51]
    all_acct_numbers = acct_numbers + [f"new{n}" for n in range(40)]
    # Cover ties, the five-minute window boundaries, and a time in New York's daylight saving gap.
    timestamps = [
        NOW - timedelta(minutes=m)
        for m in (-3, 0, 4, 5, 6, 30, 60, 61, 90, 120, 200, 1440, 50_000)
    ]
    timestamps += [
        NOW - timedelta(minutes=5, microseconds=1),
        NOW.replace(2023, 3, 12, 2, 30, 0, 120),
    ]
    dates = [date(2024, 1, 1), date(2023, 3, 12), None]

    def pick_nullable_ts():
        return pick([None, None, NOW, pick(timestamps)])

    def pick_acct_type():
        return pick([1, 1, 1, 2, 2, 2, 2, 3, 0, None])

    def generate_with_duplicates(count, make_row):
        rows = [make_row() for _ in range(count)]
        return rows + rng.sample(rows, count // 8)

    def generate_csv_line():
        return "".join(rng.choices(CSV_PIECES, k=rng.randrange(7)))

    acct_ids = rng.sample(range(-70_000, 400_000, 700), 450)
    referenced_ids = acct_ids[:90] + [1, 2, 3]
    actions = [
        "CLOSE_MAIN",
        "CLOSE_SUB_AND_MAIN",
        "close_sub ",
        "INVESTIGATE",
        "NA",
        None,
    ]
    reasons = ["NOT_IN_STAGE", "main_active_no_sub ", " NOT_IN_STAGE", "OTHER", None]
    status_flags = ["SUCCESS", "SUCCESS", "FAIL", "success", "", None]
    phases = ["SUB", "MAIN", "sub ", "Main", " SUB", "REQUEST", None]
    progress_states = ["PENDING", "PENDING", "SUCCESS", "FAIL", "pending"]
    event_statuses = [
        "STARTED",
        "STARTED",
        "STARTED",
        "SUCCESS",
        "FAILED",
        "FAILED",
        "success",
        "PAUSED",
    ]
    acct_kinds = ["MAIN", "main ", " MAIN", "SUB", "CARD", "", None]
    reviewed_rows = [
        (
            acct_id,
            pick(acct_numbers),
            pick(actions),
            pick(STATUSES),
            pick_nullable_ts(),
            rng.random() < 0.6,
        )
        for acct_id in referenced_ids
    ]
    return {
        "accounts": [
            (
                acct_id,
                pick(acct_numbers),
                pick_acct_type(),
                pick(STATUSES),
                pick(TEXTS),
                pick(TEXTS),
            )
            + (
                pick_nullable_ts(),
                pick_nullable_ts(),
                pick_nullable_ts(),
                pick(["op", None]),
            )
            for acct_id in acct_ids
        ],
        "close_requests": generate_with_duplicates(
            260,
            lambda: (
                pick(all_acct_numbers),
                pick_acct_type(),
                pick(STATUSES),
                rng.randrange(130),
                pick_nullable_ts(),
                NOW,
            ),
        ),
        "inbound_lines": [
            (file_name, line_no, feed, generate_csv_line())
            for file_name, feed in [
                ("b.csv", "close"),
                ("B.csv", "close"),
                ("x.csv", "extract"),
                ("y.csv", "Close"),
            ]
            for line_no in range(1, 300)
        ],
        "account_holds": generate_with_duplicates(
            110, lambda: (pick(all_acct_numbers), pick(phases))
        ),
        "close_progress": [
            (
                number,
                pick(progress_states),
                pick(TEXTS),
                pick(timestamps),
                pick_nullable_ts(),
            )
            for number in rng.sample(sorted(set(all_acct_numbers) - {None}), 80)
        ],
        "reviewed_changes": reviewed_rows + reviewed_rows[:20],
        "close_audit": [
            (
                audit_id,
                pick([None, *range(45)]),
                pick(timestamps),
                pick([None, *referenced_ids]),
                pick(all_acct_numbers),
            )
            + (
                pick_acct_type(),
                pick(reasons),
                pick(actions),
                pick(STATUSES),
                pick(STATUSES),
            )
            + (pick_nullable_ts(), pick_nullable_ts(), pick(status_flags), pick(TEXTS))
            for audit_id in rng.sample(range(5000), 700)
        ],
        "run_events": generate_with_duplicates(
            200,
            lambda: (
                rng.randrange(40),
                pick(timestamps),
                pick(event_statuses),
                "op",
                pick(TEXTS),
            ),
        ),
        "customer_accounts": generate_with_duplicates(
            200,
            lambda: (
                pick(acct_numbers),
                pick(acct_kinds),
                pick(TEXTS),
                pick(TEXTS),
                pick_nullable_ts(),
                pick_nullable_ts(),
                pick(STATUSES),
            ),
        ),
        "account_map": generate_with_duplicates(
            190, lambda: (pick(all_acct_numbers), pick(all_acct_numbers))
        )
        + [
            ("1", "2"),
            ("2", "1"),
            ("in", "x"),
            ("x", "y"),
            ("y", "z"),
            ("z", "x"),
            ("5", "5"),
        ],
        "migrated_feed": generate_with_duplicates(
            30, lambda: (pick(all_acct_numbers),)
        ),
        "customer_records": generate_with_duplicates(
            160,
            lambda: (
                number := pick(all_acct_numbers),
                pick([number, None, pick(acct_numbers)]),
                pick([1, 2, 9, None]),
            )
            + (pick(dates), pick(dates), pick(dates), "op", pick(dates), None),
        ),
    }

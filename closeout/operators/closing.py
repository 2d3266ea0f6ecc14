"""Build closure plans and apply them to the account master.

A plan has one row per account number. It holds the policy's labels, flags for which types of active row to
close (``close_subs``, ``close_mains``, ``close_others``) and the resulting row count (``rows_closed``).
For auditing it also has the ``AUDIT_LABELS``, and a ``failure`` if the group's closure is blocked.
Each group is evaluated before any row changes, so closure is all-or-nothing and never needs a
rollback. Subs close in phase 1 and mains in phase 2. This order determines which failure a group
reports first and is reflected in the change log.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from closeout.functions.codes import CLOSE_COUNT_MISMATCH, IS_ACTIVE, IS_CLOSED
from closeout.functions.decision_table import OTHERWISE, DecisionTable
from closeout.functions.sql_text import timestamp_literal, quoted, text
from closeout.operators.groups import ACCT_NUMBER_COL
from closeout.operators.joins import HotKeys, lookup_join, prefilter, sparse_join
from closeout.operators.updates import update_where

CLOSURE_NOTES = ("changed", "in_closed_group")
HOLD_TEXT = "CASE fail_phase WHEN 'SUB' THEN 'Sub closure failed' WHEN 'MAIN' THEN 'Main closure failed' END"
MISMATCH_TEXT = text(
    f"Error {CLOSE_COUNT_MISMATCH}: the rows closed are not as many as planned"
)
# Audit reason and action codes for each group that a run attempts to close.
AUDIT_LABELS = DecisionTable(
    ["audit_reason", "audit_action"],
    ("active_mains > 1 AND active_subs > 0", "NO_ACCOUNTS_FOUND", "CLOSE_SUB_AND_MAIN"),
    ("active_mains > 1", "NO_ACCOUNTS_FOUND", "CLOSE_MAIN"),
    (
        "active_mains = 1 AND active_subs > 0",
        "MAIN_ACTIVE_SUB_ACTIVE",
        "CLOSE_SUB_AND_MAIN",
    ),
    ("active_mains = 1 AND subs = 0", "MAIN_ACTIVE_NO_SUB", "CLOSE_MAIN"),
    ("active_mains = 1", "MAIN_ACTIVE_SUB_CLOSED", "CLOSE_MAIN"),
    ("active_subs > 0 AND mains = 0", "NO_MAIN_SUB_ACTIVE", "CLOSE_SUB_AND_MAIN"),
    ("active_subs > 0", "MAIN_CLOSED_SUB_ACTIVE", "CLOSE_SUB_AND_MAIN"),
    (OTHERWISE, "MAIN_CLOSED_SUB_CLOSED", "CLOSE_MAIN"),
)
_FLAGS = ("close_subs", "close_mains", "close_others")
_CLOSES = f"""{IS_ACTIVE} AND coalesce(
    CASE acct_type WHEN 1 THEN close_mains WHEN 2 THEN close_subs ELSE close_others END, false)"""


def apply_holds(groups: DataFrame, attempt_condition: str) -> DataFrame:
    """Add ``fail_phase``, the phase in which a hold blocks a group matching ``attempt_condition``.

    A SUB hold applies only if the group has an active sub. Subs close first, so it takes precedence.
    """
    return groups.selectExpr(
        "*",
        f"""CASE WHEN NOT ({attempt_condition}) THEN NULL
                 WHEN sub_hold AND active_subs > 0 THEN 'SUB'
                 WHEN main_hold THEN 'MAIN' END AS fail_phase""",
    )


def to_plan(
    groups: DataFrame,
    close_condition: str,
    *columns: str,
    closes_subs: str | None = None,
    any_type: bool = False,
    failure: str = text(None),
) -> DataFrame:
    """Build a plan with the given ``columns`` from profiled groups.

    Active mains and subs close where the SQL predicate ``close_condition`` is true. With ``any_type``,
    active rows of other types close too. ``closes_subs`` overrides the condition for subs.
    """
    sub_condition = closes_subs or close_condition
    other_condition = close_condition if any_type else "false"
    return AUDIT_LABELS.label(groups).selectExpr(
        ACCT_NUMBER_COL,
        *columns,
        *AUDIT_LABELS.outputs,
        f"{failure} AS failure",
        f"({sub_condition}) AS close_subs",
        f"({close_condition}) AS close_mains",
        f"({other_condition}) AS close_others",
        f"""IF({sub_condition}, active_subs, 0) + IF({close_condition}, active_mains, 0)
            + IF({other_condition}, active_others, 0) AS rows_closed""",
    )


def plan_unless_held(
    groups: DataFrame, attempt_condition: str, *columns: str
) -> DataFrame:
    """Build a plan that closes the mains and subs of attempted groups, unless a hold blocks them."""
    close_condition = f"({attempt_condition}) AND fail_phase IS NULL"
    return to_plan(
        apply_holds(groups, attempt_condition),
        close_condition,
        *columns,
        "fail_phase",
        failure=HOLD_TEXT,
    )


def cancel_closures(plan: DataFrame, condition: str = "true") -> DataFrame:
    """Clear the close flags and zero ``rows_closed`` for groups matching ``condition``."""
    updated_flags = {flag: expr(f"{flag} AND NOT ({condition})") for flag in _FLAGS}
    return plan.withColumns(
        updated_flags | {"rows_closed": expr(f"IF({condition}, 0, rows_closed)")}
    )


def planned_rows(
    accounts: DataFrame, plan: DataFrame, hot: HotKeys | None = None
) -> DataFrame:
    """Join account rows to their group's plan and add a per-row ``closes`` flag."""
    account_columns = (
        "acct_id",
        ACCT_NUMBER_COL,
        "acct_type",
        "status",
        "closed_dt",
        "customer_name",
    )
    rows = accounts.select(
        *(name for name in accounts.columns if name in account_columns)
    )
    joined = lookup_join(
        prefilter(rows, ACCT_NUMBER_COL, plan),
        plan,
        ACCT_NUMBER_COL,
        spread="acct_id",
        hot=hot,
    )
    return joined.selectExpr("*", f"{_CLOSES} AS closes")


def with_unknown_numbers(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Append a row with null id, type and status for each planned account number missing from the master."""
    return rows.unionByName(plan.filter("total_rows = 0"), allowMissingColumns=True)


def apply_closure(
    accounts: DataFrame,
    plan: DataFrame,
    time: datetime,
    user: str | None = None,
    hot: HotKeys | None = None,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Apply a plan and return the full master with the ``CLOSURE_NOTES`` columns added.

    Sets the status and close time of closed rows, plus ``modify_dt`` and ``modify_user`` if ``user`` is given.
    ``extra_columns`` lists plan columns to include. Rows of groups outside the plan are never shuffled.
    """
    relevant_plan = plan if extra_columns else plan.filter(" OR ".join(_FLAGS))
    flags = relevant_plan.select(ACCT_NUMBER_COL, *_FLAGS, *extra_columns)
    rows = sparse_join(
        accounts, flags, ACCT_NUMBER_COL, "left", spread="acct_id", hot=hot
    ).selectExpr(
        *map(quoted, accounts.columns),
        f"{_CLOSES} AS changed",
        f"coalesce({' OR '.join(_FLAGS)}, false) AS in_closed_group",
        *extra_columns,
    )
    updates = {"status": lit("CLOSED"), "closed_dt": expr(timestamp_literal(time))}
    if user is not None:
        updates |= {
            "modify_dt": expr(timestamp_literal(time)),
            "modify_user": lit(user),
        }
    return update_where(rows, "changed", updates)


def count_closed(updated: DataFrame) -> DataFrame:
    """Count the rows that ``apply_closure`` actually closed per account number, as ``closed_now``."""
    return (
        updated.filter(f"changed AND {IS_CLOSED}")
        .groupBy(ACCT_NUMBER_COL)
        .agg(expr("count(*) AS closed_now"))
    )

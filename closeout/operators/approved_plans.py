"""Validate approvals made on an older master snapshot against the current master and holds.

An approval covers either individual rows or one action per account number. Decisions are not recomputed:
each account number is either processed as approved or fails as a whole.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from closeout.functions.codes import (
    CLOSE_COUNT_MISMATCH,
    IS_ACTIVE,
    MAIN_HOLD_ERROR,
    ROW_SCOPE_PREFIX,
    SUB_HOLD_ERROR,
    normalize_code,
)
from closeout.operators.closing import HOLD_TEXT, MISMATCH_TEXT, apply_holds, to_plan
from closeout.operators.groups import ACCT_NUMBER_COL, profile_requests, with_holds
from closeout.operators.joins import lookup_join, prefilter
from closeout.operators.policies import ACTIONS, HAS_CLOSE_ACTION
from closeout.operators.tracking import ACTUAL_COUNTS, count_closed_rows

_CLOSES_SUBS = "action_code = 'CLOSE_SUB_THEN_MAIN'"


def plan_approved_actions(
    approved: DataFrame, accounts: DataFrame, holds: DataFrame | None = None
) -> DataFrame:
    """Build a plan that applies the stored actions from ``decide_action_plan`` to the current master.

    Both close actions target an account number's active mains; only CLOSE_SUB_THEN_MAIN also targets its active
    subs. An account number fails if it is on hold or its target count differs from ``expected_to_close``.
    If ``holds`` is omitted, the holds found during planning still apply. If an account number has several
    actions, the one that closes the least takes precedence.

    Targets on hold are audited at row level, so that a retry cannot close accounts opened in the meantime.
    """
    if holds is None:
        holds = approved.selectExpr(ACCT_NUMBER_COL, "fail_phase AS fail_on")
    normalized = approved.withColumn(
        "action_code", expr(f"coalesce({normalize_code('action_code')}, 'UNKNOWN')")
    )
    min_action = f"min(struct({HAS_CLOSE_ACTION} AS runs, action_code, expected_to_close, action_desc)) AS action"
    actions = (
        normalized.groupBy(ACCT_NUMBER_COL)
        .agg(expr(min_action))
        .select(ACCT_NUMBER_COL, "action.*")
    )
    groups = (
        profile_requests(accounts, approved, holds)
        .join(actions, ACCT_NUMBER_COL)
        .withColumns(
            {
                "sub_hold": expr(f"sub_hold AND {_CLOSES_SUBS}"),
                "drifted": expr(
                    f"runs AND NOT expected_to_close <=> active_mains + IF({_CLOSES_SUBS}, active_subs, 0)"
                ),
            }
        )
    )
    close_condition = "runs AND fail_phase IS NULL AND NOT drifted"
    plan = to_plan(
        apply_holds(groups, "runs"),
        close_condition,
        *ACTIONS.outputs,
        "expected_to_close",
        "fail_phase",
        f"""CASE WHEN drifted THEN 'INVESTIGATE'
                 WHEN {_CLOSES_SUBS} THEN IF(fail_phase IS NULL, NULL, '{ROW_SCOPE_PREFIX}CLOSE_SUB')
                 WHEN fail_phase IS NOT NULL OR active_subs > 0 THEN '{ROW_SCOPE_PREFIX}CLOSE_MAIN' END AS narrower_action""",
        closes_subs=f"{close_condition} AND {_CLOSES_SUBS}",
        failure=f"coalesce({HOLD_TEXT}, IF(drifted, {MISMATCH_TEXT}, NULL))",
    )
    return plan.withColumn(
        "audit_action", coalesce("narrower_action", "audit_action")
    ).drop("narrower_action")


def approved_rows(reviewed: DataFrame) -> DataFrame:
    """Return the distinct ``(acct_id, acct_number, action_code)`` rows approved for closure."""
    rows = reviewed.selectExpr(
        "acct_id", ACCT_NUMBER_COL, f"{normalize_code('action_code')} AS action_code"
    )
    return rows.filter(
        f"action_code IN ('CLOSE_SUB', 'CLOSE_MAIN') AND {ACCT_NUMBER_COL} IS NOT NULL"
    ).distinct()


def validate_approved_rows(
    approved: DataFrame, accounts: DataFrame, holds: DataFrame | None
) -> DataFrame:
    """Return the ``expected_to_close`` and still ``closable`` row counts and any ``error_num`` per account number."""
    active = (
        prefilter(accounts, "acct_id", approved)
        .filter(IS_ACTIVE)
        .selectExpr("acct_id", "true AS active")
    )
    counts = (
        approved.join(active, "acct_id", "left")
        .groupBy(ACCT_NUMBER_COL)
        .agg(
            expr("count(*) AS expected_to_close"),
            expr("count(active) AS closable"),
            expr("any(action_code = 'CLOSE_SUB') AS closes_sub"),
        )
    )
    return with_holds(counts, holds).selectExpr(
        ACCT_NUMBER_COL,
        "expected_to_close",
        "closable",
        f"""CASE WHEN sub_hold AND closes_sub THEN {SUB_HOLD_ERROR} WHEN main_hold THEN {MAIN_HOLD_ERROR}
                 WHEN expected_to_close <> closable THEN {CLOSE_COUNT_MISMATCH} END AS error_num""",
    )


def with_failures(approved: DataFrame, validation_results: DataFrame) -> DataFrame:
    """Add to each approved row its account number's ``failure`` from ``validate_approved_rows``, if any.

    A count mismatch means the approval is stale, so the ``action_code`` becomes INVESTIGATE.
    """
    return lookup_join(
        approved,
        validation_results.select(ACCT_NUMBER_COL, "error_num"),
        ACCT_NUMBER_COL,
        spread="acct_id",
    ).selectExpr(
        "acct_id",
        ACCT_NUMBER_COL,
        f"IF(error_num = {CLOSE_COUNT_MISMATCH}, 'INVESTIGATE', action_code) AS action_code",
        "'Error ' || error_num AS failure",
    )


def measure(validation_results: DataFrame, master: DataFrame) -> DataFrame:
    """Add each account number's outcome and, on success, its closed row counts in the updated ``master``."""
    actual_counts = count_closed_rows(
        prefilter(master, ACCT_NUMBER_COL, validation_results)
    )
    return validation_results.join(actual_counts, ACCT_NUMBER_COL, "left").selectExpr(
        *validation_results.columns,
        "IF(error_num IS NULL, 'SUCCESS', 'FAIL') AS process_status",
        "IF(error_num IS NULL, closable, 0) AS rows_closed",
        *(
            f"IF(error_num IS NULL, coalesce({count_col}, 0), 0) AS {count_col}"
            for count_col in ACTUAL_COUNTS
        ),
    )

"""Unresolved failures in the audit log, each with the scope of its attempt (see ``audit_trail``).

A group-level failure is retried for the whole group. A row-level rejection is retried for that row only
and never triggers a group retry. Audit IDs increase with every run, so they can be used to order entries.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from closeout.functions.codes import ROW_SCOPE_PREFIX
from closeout.functions.decision_table import OTHERWISE, DecisionTable
from closeout.functions.sql_text import timestamp_literal
from closeout.operators.closing import HOLD_TEXT, plan_unless_held
from closeout.operators.groups import ACCT_NUMBER_COL, profile_requests
from closeout.operators.history import IS_ATTEMPT, IS_CHANGE
from closeout.operators.joins import prefilter, sparse_join
from closeout.operators.policies import ELIGIBLE, ELIGIBILITY_RULES, ELIGIBILITY_REASONS
from closeout.sources.scratch import materialize

_IS_ROW_CLOSURE = f"startswith(action_type, '{ROW_SCOPE_PREFIX}CLOSE')"
_IS_REJECTION = f"{_IS_ROW_CLOSURE} AND status_flag = 'FAIL' AND acct_id IS NOT NULL"


def get_failed_numbers(audit: DataFrame) -> DataFrame:
    """Return account numbers whose latest group-level attempt failed, with the last failure time and failure count.

    A failure is superseded by a later row-level closure or reopening for the same account number, since
    that represents a newer decision about the group.
    """
    supersedes_failure = f"{IS_CHANGE} AND ({_IS_ROW_CLOSURE} OR action_type = '{ROW_SCOPE_PREFIX}REOPEN')"
    entries = audit.filter(
        f"{ACCT_NUMBER_COL} IS NOT NULL AND ({IS_ATTEMPT} OR {supersedes_failure})"
    )
    attempt_summary = entries.groupBy(ACCT_NUMBER_COL).agg(
        expr(
            f"max(struct(run_dt, audit_id, status_flag = 'FAIL' AS failed)) FILTER (WHERE {IS_ATTEMPT}) AS latest"
        ),
        expr(f"max(audit_id) FILTER (WHERE {supersedes_failure}) AS overtaken_by"),
        expr("count_if(status_flag = 'FAIL') AS failed_attempts"),
    )
    unresolved = attempt_summary.filter(
        "latest.failed AND (overtaken_by IS NULL OR overtaken_by < latest.audit_id)"
    )
    return unresolved.selectExpr(
        ACCT_NUMBER_COL, "latest.run_dt AS last_failed_dt", "failed_attempts"
    )


def get_rejected_rows(audit: DataFrame) -> DataFrame:
    """Return individually rejected rows with their assigned ``action_code``.

    A rejection is superseded once the row is changed or flagged for investigation.
    """
    entries = audit.selectExpr(
        "acct_id",
        "audit_id",
        "run_dt",
        ACCT_NUMBER_COL,
        "action_type",
        "status_flag",
        f"({_IS_REJECTION}) <=> true AS refused",
    )
    rejections = materialize(entries.filter("refused")).rows
    resolutions = prefilter(
        entries.filter(f"{IS_CHANGE} OR action_type = '{ROW_SCOPE_PREFIX}INVESTIGATE'"),
        "acct_id",
        rejections,
    )
    latest_entries = (
        rejections.unionByName(resolutions)
        .groupBy("acct_id")
        .agg(
            expr(
                f"max(struct(audit_id, refused, run_dt, {ACCT_NUMBER_COL}, action_type)) AS latest"
            ),
            expr("count_if(refused) AS failed_attempts"),
        )
    )
    return latest_entries.filter("latest.refused").selectExpr(
        "acct_id",
        f"latest.{ACCT_NUMBER_COL}",
        f"substring(latest.action_type, {len(ROW_SCOPE_PREFIX) + 1}) AS action_code",
        "latest.run_dt AS last_failed_dt",
        "failed_attempts",
    )


def open_failures(audit: DataFrame) -> DataFrame:
    """Return all retry candidates: each failed GROUP, and each rejected ROW with its ``acct_id``."""
    failure_cols = "last_failed_dt", "failed_attempts"
    row_failures = get_rejected_rows(audit).selectExpr(
        "'ROW' AS attempt_scope", ACCT_NUMBER_COL, "acct_id", *failure_cols
    )
    return row_failures.union(
        get_failed_numbers(audit).selectExpr(
            "'GROUP'", ACCT_NUMBER_COL, "NULL", *failure_cols
        )
    )


_OUTCOMES = DecisionTable(
    ["outcome"],
    ("total_rows = 0", "NOT_FOUND"),
    (f"NOT {ELIGIBLE}", "NOT_ELIGIBLE"),
    ("fail_phase IS NOT NULL", "FAIL"),
    (OTHERWISE, "SUCCESS"),
)


def decide_retry(
    audit: DataFrame, accounts: DataFrame, holds: DataFrame | None = None
) -> DataFrame:
    """Build the default plan for the account numbers from ``get_failed_numbers``, with an ``outcome`` for each."""
    history_aggs = {
        "last_failed_dt": "max(last_failed_dt)",
        "failed_attempts": "max(failed_attempts)",
    }
    groups = profile_requests(
        accounts, materialize(get_failed_numbers(audit)).rows, holds, **history_aggs
    )
    output_cols = (
        *history_aggs,
        "total_rows",
        *ELIGIBILITY_RULES.outputs,
        *ELIGIBILITY_REASONS.outputs,
    )
    return _OUTCOMES.label(
        plan_unless_held(
            ELIGIBILITY_RULES.label(ELIGIBILITY_REASONS.label(groups)),
            ELIGIBLE,
            *output_cols,
        )
    )


def build_retry_audit(df: DataFrame, run_time: datetime) -> DataFrame:
    """Build audit entries for a group retry: one per closed row and one per row of each group that did not close."""
    return df.filter("closes OR NOT close_mains").selectExpr(
        "acct_id",
        ACCT_NUMBER_COL,
        "acct_type",
        "eligibility_reason",
        "action_type",
        "status AS prev_status",
        "IF(closes, 'CLOSED', NULL) AS new_status",
        "closed_dt AS prev_closed_dt",
        f"IF(closes, {timestamp_literal(run_time)}, NULL) AS new_closed_dt",
        "IF(closes, 'SUCCESS', 'FAIL') AS status_flag",
        f"coalesce({HOLD_TEXT}, outcome) AS status_details",
    )


def trace_retries(
    accounts: DataFrame, audit: DataFrame, first_run_id: int
) -> DataFrame:
    """Add ``refused`` (whether the first run rejected the row) and ``closed_by`` to the master.

    ``closed_by`` is FIRST_RUN, GROUP_RETRY or ROW_RETRY. ``audit`` holds the entries of the first run and its retries.
    """
    is_first_run = f"run_id = {first_run_id}"
    audit_flags = (
        audit.filter("acct_id IS NOT NULL")
        .groupBy("acct_id")
        .agg(
            expr(f"any({is_first_run} AND status_flag = 'FAIL') AS refused"),
            expr(f"any({is_first_run}) FILTER (WHERE {IS_CHANGE}) AS at_once"),
            expr(f"any({_IS_ROW_CLOSURE}) FILTER (WHERE {IS_CHANGE}) AS alone"),
        )
    )
    closed_by = "CASE WHEN at_once THEN 'FIRST_RUN' WHEN alone THEN 'ROW_RETRY' WHEN NOT alone THEN 'GROUP_RETRY' END"
    labels = materialize(
        audit_flags.selectExpr("acct_id", "refused", f"{closed_by} AS closed_by")
    ).rows
    return sparse_join(accounts, labels, "acct_id", "left").fillna({"refused": False})

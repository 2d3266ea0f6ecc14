"""Reports and audit logs for the closure jobs.

Most are projections of a plan or its planned rows (see ``closing``) and require no shuffle.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from closeout.functions.codes import (
    CLOSE_COUNT_MISMATCH,
    IS_ACTIVE,
    IS_SUB,
    MAIN_HOLD_ERROR,
    ROW_SCOPE_PREFIX,
    SUB_HOLD_ERROR,
)
from closeout.functions.decision_table import OTHERWISE, DecisionTable
from closeout.functions.sql_text import timestamp_literal
from closeout.operators.closing import HOLD_TEXT, count_closed
from closeout.operators.groups import ACCT_NUMBER_COL
from closeout.operators.joins import sparse_join
from closeout.operators.policies import (
    ELIGIBLE,
    HAS_CLOSE_ACTION,
    ROW_ACTIONS,
    ROW_VALIDATION_RULES,
)
from closeout.sources.literals import create_literal_df
from closeout.sources.scratch import materialize

_ROW_COLUMNS = ("acct_id", ACCT_NUMBER_COL, "acct_type")
_PREV_STATUS = "status AS prev_status"
_STATUS_AFTER = "IF(closes, 'CLOSED', status)"


def changed_rows(rows: DataFrame, run_time: datetime) -> DataFrame:
    """Return the before and after image of each row being closed, with its phase (1 for subs, 2 for mains)."""
    return rows.filter("closes").selectExpr(
        *_ROW_COLUMNS,
        f"IF({IS_SUB}, 1, 2) AS phase",
        _PREV_STATUS,
        "'CLOSED' AS new_status",
        "closed_dt AS prev_closed_dt",
        f"{timestamp_literal(run_time)} AS new_closed_dt",
        f"IF({IS_SUB}, 'SUB_CLOSE', 'MAIN_CLOSE') AS action_type",
    )


def matrix_outcomes(rows: DataFrame) -> DataFrame:
    """Return an outcome for each planned row and unknown account number. Groups not closed are flagged FAIL."""
    return rows.selectExpr(
        *_ROW_COLUMNS,
        _PREV_STATUS,
        f"IF(close_mains, {_STATUS_AFTER}, NULL) AS new_status",
        "eligibility",
        "action_type",
        "IF(close_mains, 'SUCCESS', 'FAIL') AS status_flag",
        f"""IF(total_rows = 0, 'Account not found in system', coalesce({HOLD_TEXT}, action_type))
            AS status_details""",
    )


def active_outcomes(rows: DataFrame) -> DataFrame:
    """Return an outcome for each active planned row. ``status_flag`` is null if closure was not attempted."""
    return rows.filter(IS_ACTIVE).selectExpr(
        *_ROW_COLUMNS,
        _PREV_STATUS,
        f"IF(close_mains, {_STATUS_AFTER}, NULL) AS new_status",
        "eligibility",
        "action_type",
        f"CASE WHEN close_mains THEN 'SUCCESS' WHEN {ELIGIBLE} THEN 'FAIL' END AS status_flag",
        f"IF(close_mains, action_type, {HOLD_TEXT}) AS status_details",
    )


def reason_audit(rows: DataFrame) -> DataFrame:
    """Return each row with its group's totals, presence flags, eligibility reason and verified counts."""
    return rows.selectExpr(
        ACCT_NUMBER_COL,
        "acct_id",
        "acct_type",
        _PREV_STATUS,
        "IF(close_mains, 'CLOSED', NULL) AS new_status",
        "total_rows AS total_per_acct",
        "active_rows AS total_active",
        "closed_rows AS total_closed",
        "eligibility",
        "eligibility_reason",
        "expected_to_close",
        "actual_closed",
        "IF(close_mains, 'SUCCESS', 'FAIL') AS status_flag",
        "coalesce(failure, eligibility_reason) AS status_details",
        "action_type",
        "requested AS in_requests",
        "total_rows > 0 AS in_master",
        "mains > 0 AS main_exists",
        "subs > 0 AS sub_exists",
    )


def row_actions(rows: DataFrame) -> DataFrame:
    """Return each row's action under the sub-first policy. Only groups blocked by a hold are flagged FAIL."""
    return ROW_ACTIONS.label(rows).selectExpr(
        *_ROW_COLUMNS,
        _PREV_STATUS,
        f"{_STATUS_AFTER} AS new_status",
        "eligibility_reason",
        "action_type",
        "IF(fail_phase IS NULL, 'SUCCESS', 'FAIL') AS action_status",
    )


_REQUEST_OUTCOMES = DecisionTable(
    ["status", "details"],
    ("total_rows = 0", "NOT_FOUND", "The master has no row with this number"),
    ("active_rows = 0", "ALREADY_CLOSED", "Every row of the group is inactive already"),
    ("fail_phase = 'SUB'", "FAIL", "A hold stopped the SUB phase"),
    ("fail_phase = 'MAIN'", "FAIL", "A hold stopped the MAIN phase"),
    (OTHERWISE, "SUCCESS", "All active mains and subs are closed"),
)


def request_log(plan: DataFrame, run_time: datetime) -> DataFrame:
    """Return one outcome per requested account number in a direct plan."""
    return _REQUEST_OUTCOMES.label(plan).selectExpr(
        ACCT_NUMBER_COL,
        "status",
        "fail_phase",
        "rows_closed",
        "details",
        f"{timestamp_literal(run_time)} AS log_dt",
    )


def failure_log(plan: DataFrame) -> DataFrame:
    """Return one row per group in a direct plan whose closure is blocked by a hold."""
    return plan.filter(
        "fail_phase IS NOT NULL AND active_mains + active_subs > 0"
    ).selectExpr(
        ACCT_NUMBER_COL,
        "'FAIL' AS result",
        "fail_phase",
        f"IF(fail_phase = 'SUB', {SUB_HOLD_ERROR}, {MAIN_HOLD_ERROR}) AS error_num",
        f"""concat('Business failure while closing account ', {ACCT_NUMBER_COL},
                   ': a hold stopped the ', fail_phase, ' phase') AS error_msg""",
        "active_mains + active_subs AS rows_kept_active",
    )


def plan_results(plan: DataFrame, updated_accounts: DataFrame) -> DataFrame:
    """Return the result of each planned action, with closed row counts from ``updated_accounts``.

    For actions that close nothing, the status is the action code.
    """
    return plan.join(
        count_closed(updated_accounts), ACCT_NUMBER_COL, "left"
    ).selectExpr(
        ACCT_NUMBER_COL,
        "action_code",
        "action_desc",
        f"IF({HAS_CLOSE_ACTION}, IF(failure IS NULL, 'SUCCESS', 'FAIL'), action_code) AS status",
        "fail_phase",
        "coalesce(closed_now, 0) AS rows_closed",
        "expected_to_close",
        f"""CASE WHEN fail_phase = 'SUB' THEN {SUB_HOLD_ERROR} WHEN fail_phase = 'MAIN' THEN {MAIN_HOLD_ERROR}
                 WHEN failure IS NOT NULL THEN {CLOSE_COUNT_MISMATCH} END AS error_num""",
    )


def with_review_results(
    accounts: DataFrame,
    results: DataFrame,
    audit: DataFrame,
    closure_run_id: int,
    merge_run_id: int,
) -> DataFrame:
    """Enrich the master with the outcomes of a planned closure and a subsequent merge.

    ``results`` is the output of ``plan_results``. Adds ``plan_action`` and ``plan_status`` (set only for
    account numbers with a close action), ``closed_by_plan`` and ``merge_action``.
    """
    changes = audit.filter(
        f"status_flag = 'SUCCESS' AND run_id IN ({closure_run_id}, {merge_run_id})"
    )
    action_expr = f"substring(action_type, {len(ROW_SCOPE_PREFIX) + 1})"
    changes_by_account = changes.groupBy("acct_id").agg(
        expr(f"any(run_id = {closure_run_id}) AS closed_by_plan"),
        expr(
            f"max({action_expr}) FILTER (WHERE run_id = {merge_run_id}) AS merge_action"
        ),
    )
    actions = results.filter(HAS_CLOSE_ACTION).selectExpr(
        ACCT_NUMBER_COL, "action_code AS plan_action", "status AS plan_status"
    )
    with_actions = sparse_join(
        accounts, actions, ACCT_NUMBER_COL, "left", spread="acct_id"
    )
    enriched = sparse_join(
        with_actions, materialize(changes_by_account).rows, "acct_id", "left"
    ).fillna({"closed_by_plan": False})
    return enriched.select(
        *accounts.columns,
        "plan_action",
        "plan_status",
        "closed_by_plan",
        "merge_action",
    )


def batch_log(batch_plan: DataFrame) -> DataFrame:
    """Return the outcome per batch and account number. ``batch_plan`` is the plan joined with batch IDs."""
    closed_by_earlier_batch = "rows_closed > 0 AND batch_id > first_batch"
    return batch_plan.selectExpr(
        "batch_id",
        ACCT_NUMBER_COL,
        f"""IF({closed_by_earlier_batch}, IF(active_others > 0, 'UNKNOWN', 'ALREADY_CLOSED'), action_code)
            AS action_code""",
        f"IF({closed_by_earlier_batch}, 0, rows_closed) AS rows_closed",
        "IF(rows_closed > 0, first_batch, NULL) AS closed_by_batch",
    )


def valid_group_log(rows: DataFrame, run_time: datetime) -> DataFrame:
    """Return a log entry for each closed row and for the lead account of each rejected group."""
    # A rejected group without a main account has no lead, so all of its rows are logged.
    is_rejected = "group_error IS NOT NULL AND acct_id = coalesce(lead_id, acct_id)"
    return rows.filter(f"closes OR ({is_rejected})").selectExpr(
        *_ROW_COLUMNS,
        _PREV_STATUS,
        f"{_STATUS_AFTER} AS new_status",
        "coalesce(error_text, 'Closed') AS action_taken",
        f"{timestamp_literal(run_time)} AS log_date",
    )


_CHECKED_OUTCOMES = DecisionTable(
    ["outcome", "action_taken"],
    ("total_rows = 0", "NOT_FOUND", "The master has no row with this number"),
    (f"closes AND ({IS_SUB} OR acct_id = first_active_main_id)", "CLOSED", "Closed"),
    (
        "first_active_main_id IS NULL AND acct_id = first_closed_main_id",
        "ALREADY_CLOSED",
        "The main was closed before this run",
    ),
)


def action_log(rows: DataFrame, run_id: int) -> DataFrame:
    """Return log entries for all rows of rejected groups, each closed sub, and one main per remaining group."""
    log_rows = _CHECKED_OUTCOMES.label(rows).filter(
        "coalesce(group_error, outcome) IS NOT NULL"
    )
    return log_rows.selectExpr(
        f"concat('{run_id}:', {ACCT_NUMBER_COL}) AS group_id",
        ACCT_NUMBER_COL,
        "acct_id",
        "acct_type",
        _PREV_STATUS,
        "IF(group_error IS NULL AND total_rows > 0, 'CLOSED', NULL) AS new_status",
        "coalesce(group_error, outcome) AS outcome",
        "coalesce(error_text, action_taken) AS action_taken",
    )


ACTIVE_ROWS_REMAIN = "Validation failed: active rows remain"


def change_audit(rows: DataFrame, run_time: datetime, committed: bool) -> DataFrame:
    """Return audit records for the rows an all-or-nothing run closed, or would have closed if not ``committed``."""
    return _audit(
        rows.filter("closes"),
        run_time,
        action=f"IF({IS_SUB}, 'CLOSE_SUB', 'CLOSE_MAIN')",
        new_status="'CLOSED'",
        fail_reason=None if committed else ACTIVE_ROWS_REMAIN,
    )


def nothing_eligible_audit(rows: DataFrame, run_time: datetime) -> DataFrame:
    """Return a SKIP audit record for each matched row of a run with no eligible groups."""
    return _audit(
        rows, run_time, action="'SKIP'", new_status="status", fail_reason="Not eligible"
    )


def nothing_matched_audit(
    spark: SparkSession, run_time: datetime, requests_empty: bool
) -> DataFrame:
    """Return a single SKIP record so that a run with no matching rows still appears in the audit log."""
    schema = "acct_id bigint, acct_number string, acct_type int, status string, eligibility_reason string"
    eligibility_reason = "No match"
    fail_reason = "No requested number is in the master"
    if requests_empty:
        eligibility_reason = "Stage empty"
        fail_reason = "No number is requested"
    placeholder = create_literal_df(
        spark, schema, [{"eligibility_reason": eligibility_reason}]
    )
    return _audit(
        placeholder,
        run_time,
        action="'SKIP'",
        new_status="status",
        fail_reason=fail_reason,
    )


def _audit(
    rows: DataFrame,
    run_time: datetime,
    action: str,
    new_status: str,
    fail_reason: str | None,
) -> DataFrame:
    return rows.selectExpr(
        *_ROW_COLUMNS,
        f"{action} AS action_type",
        _PREV_STATUS,
        f"{new_status} AS new_status",
        "eligibility_reason",
    ).withColumns(
        {
            "fail_reason": lit(fail_reason).cast("string"),
            "change_ts": expr(timestamp_literal(run_time)),
            "change_flag": lit(fail_reason is None),
        }
    )


def override_decisions(rows: DataFrame) -> DataFrame:
    """Return each row's label and outcome under the duplicate override."""
    label_columns = ("action_type", "eligible_close", "eligibility_reason")
    return rows.selectExpr(
        *_ROW_COLUMNS, *label_columns, _PREV_STATUS, f"{_STATUS_AFTER} AS new_status"
    )


def validity_log(
    rows: DataFrame, run_time: datetime, user: str, blocked: bool = False
) -> DataFrame:
    """Return each row's strict validation status. A ``blocked`` run logs every row again as ROLLBACK_ERROR."""
    status_expr = (
        "explode(array(close_status, 'ROLLBACK_ERROR'))" if blocked else "close_status"
    )
    log_rows = ROW_VALIDATION_RULES.label(rows).selectExpr(
        *_ROW_COLUMNS,
        "status AS old_status",
        "has_main",
        "has_open_sub",
        f"{status_expr} AS close_status",
        f"{timestamp_literal(run_time)} AS log_date",
    )
    return log_rows.withColumn("user_id", lit(user))


def flagged_rows(rows: DataFrame, run_time: datetime) -> DataFrame:
    """Build the preprocessing table: each row from ``label_row_flags`` with its post-closure state."""
    return rows.selectExpr(
        *_ROW_COLUMNS,
        "customer_name",
        _PREV_STATUS,
        "eligible_reason",
        "eligible_sub_to_close",
        "eligible_main_to_close",
        f"IF(closes, IF({IS_SUB}, 'SUB_CLOSE', 'MAIN_CLOSE'), NULL) AS action_type",
        f"{_STATUS_AFTER} AS new_status",
        f"IF(closes, {timestamp_literal(run_time)}, closed_dt) AS new_closed_dt",
    )

"""State table for tracked closures: one row per account number, PENDING until it is processed."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from closeout.functions.codes import IS_CLOSED, IS_MAIN, IS_SUB
from closeout.functions.decision_table import OTHERWISE, DecisionTable
from closeout.functions.sql_text import timestamp_literal
from closeout.operators.groups import ACCT_NUMBER_COL
from closeout.operators.policies import decide_tracked

EMPTY_LIST_CODE = "TABLE_B_EMPTY"
_PLANNED = (
    ACCT_NUMBER_COL,
    "action_code",
    "expected_main_cnt",
    "expected_sub_cnt",
    "expected_total_cnt",
)
ACTUAL_COUNTS = ("actual_main_cnt", "actual_sub_cnt", "actual_total_cnt")

_OUTCOMES = DecisionTable(
    ["process_status", "process_details"],
    ("close_mains", "SUCCESS", "All active mains and subs are closed"),
    ("fail_phase = 'SUB'", "FAIL", "A hold stopped the SUB phase"),
    ("fail_phase = 'MAIN'", "FAIL", "A hold stopped the MAIN phase"),
    (
        "held AND action_code IN ('FORCED_FAILURE', 'NOT_FOUND')",
        "FAIL",
        "The number is held",
    ),
    (OTHERWISE, "NO_ACTION", "There is nothing to close"),
)


def build_pending_state(plan: DataFrame, time: datetime) -> DataFrame:
    """Build the initial PENDING state rows for a tracked plan."""
    return plan.selectExpr(
        *_PLANNED,
        *(f"0L AS {count_col}" for count_col in ACTUAL_COUNTS),
        "'PENDING' AS process_status",
        "CAST(NULL AS STRING) AS process_details",
        "action_desc",
        f"{timestamp_literal(time)} AS prep_dt",
        "CAST(NULL AS TIMESTAMP_NTZ) AS process_dt",
    )


def count_closed_rows(master: DataFrame) -> DataFrame:
    """Count closed main, sub-account and total rows per account number, including closures from earlier runs."""
    return (
        master.filter(IS_CLOSED)
        .groupBy(ACCT_NUMBER_COL)
        .agg(
            expr(f"count_if({IS_MAIN}) AS actual_main_cnt"),
            expr(f"count_if({IS_SUB}) AS actual_sub_cnt"),
            expr("count(*) AS actual_total_cnt"),
        )
    )


def finished_state(
    plan: DataFrame, master: DataFrame, time: datetime, *extra_columns: str
) -> DataFrame:
    """Build the final state rows, plus ``extra_columns`` from the plan, which must include ``prep_dt``.

    Actual counts for closed groups come from the updated ``master``, which must include its run metadata columns.
    """
    actual_counts = count_closed_rows(master.filter("in_closed_group"))
    return _OUTCOMES.label(
        plan.join(actual_counts, ACCT_NUMBER_COL, "left")
    ).selectExpr(
        *_PLANNED,
        *(f"coalesce({count_col}, 0) AS {count_col}" for count_col in ACTUAL_COUNTS),
        *_OUTCOMES.outputs,
        "action_desc",
        *extra_columns,
        f"{timestamp_literal(time)} AS process_dt",
    )


def build_no_requests_state(spark: SparkSession, time: datetime) -> DataFrame:
    """Build the placeholder state row for a run with no requests."""
    return spark.range(1, numPartitions=1).selectExpr(
        f"'N/A' AS {ACCT_NUMBER_COL}",
        f"'{EMPTY_LIST_CODE}' AS action_code",
        *(f"0L AS {count_col}" for count_col in (*_PLANNED[2:], *ACTUAL_COUNTS)),
        "'NO_ACTION' AS process_status",
        "'There is nothing to close' AS process_details",
        "'The request list is empty' AS action_desc",
        f"{timestamp_literal(time)} AS prep_dt",
        f"{timestamp_literal(time)} AS process_dt",
    )


def decide_resumed(
    accounts: DataFrame,
    requests: DataFrame,
    progress: DataFrame,
    holds: DataFrame | None = None,
) -> DataFrame:
    """Build the tracked plan for account numbers pending in ``progress`` and for requests not yet in it.

    ``listed_dt`` is when a pending account number was first recorded, and is null for new requests.
    """
    pending = progress.filter("process_status = 'PENDING'")
    if "action_code" in progress.columns:
        # FORCED_FAILURE rows come from holds. They were never requested, so they must never be closed.
        pending = pending.filter("NOT action_code <=> 'FORCED_FAILURE'")
    plan = decide_tracked(
        accounts,
        requests.select(ACCT_NUMBER_COL).union(pending.select(ACCT_NUMBER_COL)),
        holds,
    )
    existing_state = progress.selectExpr(
        ACCT_NUMBER_COL, "process_status = 'PENDING' AS pending", "prep_dt AS listed_dt"
    )
    should_process = "coalesce(pending, action_code <> 'FORCED_FAILURE')"
    return (
        plan.join(existing_state, ACCT_NUMBER_COL, "left")
        .filter(should_process)
        .drop("pending")
    )


def upsert_resumed_state(
    progress: DataFrame, plan: DataFrame, master: DataFrame, time: datetime
) -> DataFrame:
    """Upsert a resumed plan's outcomes into ``progress``, adding ``origin`` and ``rows_closed``."""
    processed = finished_state(
        plan,
        master,
        time,
        f"coalesce(listed_dt, {timestamp_literal(time)}) AS prep_dt",
        "IF(listed_dt IS NULL, 'NEW', 'RESUMED') AS origin",
        "rows_closed",
    )
    unchanged = progress.join(plan, ACCT_NUMBER_COL, "left_anti").selectExpr(
        "*", "'KEPT' AS origin", "0L AS rows_closed"
    )
    return processed.unionByName(unchanged, allowMissingColumns=True)

"""Reconciliation of expected and actual closure counts."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from closeout.functions.codes import (
    IS_ACTIVE,
    IS_CLOSED,
    IS_MAIN,
    IS_SUB,
    normalize_code,
)
from closeout.functions.sql_text import timestamp_literal
from closeout.operators.closing import MISMATCH_TEXT, count_closed, cancel_closures
from closeout.operators.groups import ACCT_NUMBER_COL
from closeout.operators.joins import prefilter
from closeout.operators.policies import decide_checked


def verify_counts(plan: DataFrame, updated_accounts: DataFrame) -> DataFrame:
    """Cancel closures for groups where a dry run of ``apply_closure`` closed more or fewer rows than planned.

    Adds ``expected_to_close`` and ``actual_closed``, which are null for groups not planned for closure.
    Cancelled groups are audited as INVESTIGATE so that a retry cannot close them in their current state.
    """
    plan_with_counts = plan.join(
        count_closed(updated_accounts), ACCT_NUMBER_COL, "left"
    ).withColumns(
        {
            "expected_to_close": expr("IF(close_mains, rows_closed, NULL)"),
            "actual_closed": expr("IF(close_mains, coalesce(closed_now, 0), NULL)"),
        }
    )
    is_mismatch = "NOT expected_to_close <=> actual_closed"
    label_updates = {
        "failure": expr(f"IF({is_mismatch}, {MISMATCH_TEXT}, failure)"),
        "audit_action": expr(f"IF({is_mismatch}, 'INVESTIGATE', audit_action)"),
    }
    return (
        cancel_closures(plan_with_counts, is_mismatch)
        .withColumns(label_updates)
        .drop("closed_now")
    )


def reconcile_with_audit(plan: DataFrame, audit: DataFrame) -> DataFrame:
    """Return pre-closure counts and audited change counts for each group in a whole-run plan."""
    grouped_changes = audit.filter("change_flag").groupBy(ACCT_NUMBER_COL)
    audit_counts = grouped_changes.agg(
        expr("count(*) AS updated"),
        expr(f"count_if({IS_MAIN}) AS mains_updated"),
        expr(f"count_if({IS_SUB}) AS subs_updated"),
    )
    groups = plan.filter("total_rows > 0").join(audit_counts, ACCT_NUMBER_COL, "left")
    return groups.selectExpr(
        ACCT_NUMBER_COL,
        "action_type",
        "has_duplicates",
        "eligible_close",
        "blocks_run",
        "total_rows AS total_per_acct",
        "mains AS total_main",
        "subs AS total_sub",
        "active_rows AS total_active",
        "IF(close_mains, active_rows, 0) AS total_active_eligible",
        "inactive_rows AS total_closed",
        "IF(close_mains, inactive_rows, 0) AS total_closed_eligible",
        "coalesce(updated, 0) AS actual_total_updated",
        "coalesce(mains_updated, 0) AS actual_main_updated",
        "coalesce(subs_updated, 0) AS actual_sub_updated",
    )


def group_metrics(plan: DataFrame) -> DataFrame:
    """Return pre-closure counts of eligible, active and closed rows for each group in a sub-first plan."""
    return plan.selectExpr(
        ACCT_NUMBER_COL,
        "total_rows",
        "IF(active_mains = 1, mains + active_subs, 0) AS total_eligible",
        "active_rows AS total_active",
        "IF(active_mains = 1, active_mains + active_subs, 0) AS total_active_eligible",
        "closed_rows AS total_closed",
        "IF(active_mains = 1, closed_mains, 0) AS total_closed_eligible",
    )


def expected_against_actual(reviewed: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compare counts of reviewed rows marked for closure and rows a merge closes, per account number and in total."""
    changes = reviewed.selectExpr(
        "acct_id",
        ACCT_NUMBER_COL,
        f"startswith({normalize_code('action_code')}, 'CLOSE') AS expected",
        f"close_applied AND {IS_CLOSED} AS applied",
    ).distinct()
    active_ids = (
        prefilter(accounts, "acct_id", reviewed)
        .filter(IS_ACTIVE)
        .selectExpr("acct_id", "true AS active")
    )
    group_counts = (
        changes.join(active_ids, "acct_id", "left")
        .groupBy(ACCT_NUMBER_COL)
        .agg(
            expr("count_if(expected) AS expected_to_close"),
            expr("count_if(applied AND active) AS actual_closed"),
        )
    )
    grand_total = group_counts.selectExpr(
        "'TOTAL' AS level",
        "coalesce(sum(expected_to_close), 0) AS expected_to_close",
        "coalesce(sum(actual_closed), 0) AS actual_closed",
    )
    rollup = group_counts.selectExpr("'GROUP' AS level", "*").unionByName(
        grand_total, allowMissingColumns=True
    )
    return rollup.selectExpr("*", "expected_to_close = actual_closed AS balanced")


def summarize_run(
    plan: DataFrame, override: bool, run_time: datetime, user: str
) -> DataFrame:
    """Return a one-row summary of a ``decide_checked`` plan. Unknown account numbers count as failed."""
    return _summarize_by_override(plan, [override], run_time, user)


def compare_override(
    accounts: DataFrame, requests: DataFrame, run_time: datetime, user: str
) -> DataFrame:
    """Return the ``summarize_run`` totals without and with the override, in a single pass over the master."""
    return _summarize_by_override(
        decide_checked(accounts, requests), [False, True], run_time, user
    )


def _summarize_by_override(
    plan: DataFrame, overrides: list[bool], run_time: datetime, user: str
) -> DataFrame:
    logged_main_id = "coalesce(first_active_main_id, first_closed_main_id)"

    def build_summary_expr(override: bool) -> str:
        succeeded = f"(total_rows > 0 AND ({override} OR group_error IS NULL))"
        log_row_count = f"IF({succeeded}, active_subs + nvl2({logged_main_id}, 1, 0), greatest(total_rows, 1))"
        return f"""struct(
            {override} AS override_mode,
            count(*) AS groups_attempted,
            count_if({succeeded}) AS groups_succeeded,
            count_if(NOT {succeeded}) AS groups_failed,
            coalesce(sum(IF({succeeded}, active_mains + active_subs, 0)), 0) AS total_rows_closed,
            count_if({succeeded} AND {logged_main_id} = first_closed_main_id) AS total_already_closed,
            coalesce(sum({log_row_count}), 0) AS total_log_rows)"""

    aggregated = plan.selectExpr(
        f"array({', '.join(map(build_summary_expr, overrides))}) AS summaries"
    )
    summaries = aggregated.selectExpr(
        "inline(summaries)", f"{timestamp_literal(run_time)} AS run_date"
    )
    return summaries.withColumn("executing_user", lit(user))


def summarize_batch(plan: DataFrame, run_time: datetime) -> DataFrame:
    """Return a one-row summary of a ``decide_valid_groups`` plan: closed rows, failed groups and skipped groups."""
    return plan.selectExpr(
        "coalesce(sum(rows_closed), 0) AS closed_count",
        "count(group_error) AS error_count",
        "count_if(group_error IS NULL AND rows_closed = 0) AS skipped_count",
        f"{timestamp_literal(run_time)} AS run_date",
    )

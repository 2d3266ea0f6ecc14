"""Shared steps for jobs that close individual rows by id: validate, merge into the master, verify and audit."""

from pyspark.sql import DataFrame

from closeout.functions.codes import IS_ACTIVE
from closeout.functions.sql_text import timestamp_literal
from closeout.operators import approved_plans
from closeout.operators.audit_trail import row_attempts
from closeout.operators.updates import MERGE_METADATA_COLUMNS, merge_changes
from closeout.plans.auditing import append_audit
from closeout.plans.runs import Attempt, Expect, Write
from closeout.sources.scratch import materialize
from closeout.sources.warehouse import RUN_METADATA_COLUMN


class ValidatedRows:
    """Materialized ``approved`` rows, validated against the current master and holds.

    Rows with the same account number pass or fail together. ``verdicts`` has one row per account number.
    ``targets`` holds the individual rows, and ``to_close`` counts those with no ``failure``.
    """

    def __init__(
        self, approved: DataFrame, accounts: DataFrame, holds: DataFrame | None
    ):
        count_expr = "coalesce(sum(IF(error_num IS NULL, closable, 0)), 0)"
        self.verdicts, totals = materialize(
            approved_plans.validate_approved_rows(approved, accounts, holds),
            to_close=count_expr,
        )
        self.targets = materialize(
            approved_plans.with_failures(approved, self.verdicts)
        ).rows
        self.to_close: int = totals["to_close"]


def close_rows(
    run: Attempt, accounts: DataFrame, targets: DataFrame, expected_count: int
) -> Write:
    """Close the materialized ``targets`` that have no ``failure``, and audit every target as a row-level attempt."""
    master = close_ids(run, accounts, targets.filter("failure IS NULL"), expected_count)
    append_audit(run, row_attempts(targets, accounts, run.time))
    return master


def close_ids(
    run: Attempt, accounts: DataFrame, targets: DataFrame, expected_count: int
) -> Write:
    """Publish the master with the target ids closed. Fail the run unless exactly ``expected_count`` rows close."""
    return run.replace_master(
        "accounts",
        merge_changes(accounts, mark_as_closed(targets.select("acct_id"), run), "all"),
        MERGE_METADATA_COLUMNS,
        expect_merged_count(expected_count),
        Expect(
            "targeted rows left active",
            f"count_if({RUN_METADATA_COLUMN}.merged AND {IS_ACTIVE})",
            0,
        ),
        source=accounts,
    )


def mark_as_closed(df: DataFrame, run: Attempt) -> DataFrame:
    """Add the columns that mark a row as closed in the ``reviewed_changes`` schema."""
    return df.selectExpr(
        "*",
        "'CLOSED' AS status",
        f"{timestamp_literal(run.time)} AS closed_dt",
        "true AS close_applied",
    )


def expect_merged_count(expected_count: int) -> Expect:
    """Return an expectation that exactly ``expected_count`` changes were merged into the master."""
    return Expect(
        "rows changed", f"count_if({RUN_METADATA_COLUMN}.merged)", expected_count
    )

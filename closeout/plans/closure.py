"""Steps shared by all closure jobs: write the plan, join it to the master table, apply, validate and audit."""

from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closeout.functions.codes import IS_ACTIVE, IS_CLOSED, IS_MAIN_OR_SUB
from closeout.operators.audit_trail import planned_attempts
from closeout.operators.closing import (
    CLOSURE_NOTES,
    apply_closure,
    planned_rows,
    with_unknown_numbers,
)
from closeout.operators.groups import ACCT_NUMBER_COL
from closeout.operators.joins import HotKeys, fits_broadcast
from closeout.plans.auditing import append_audit
from closeout.plans.runs import Attempt, Expect, Write
from closeout.sources.scratch import materialize
from closeout.sources.warehouse import RUN_METADATA_COLUMN


class ClosureWrites(NamedTuple):
    """Write handles for the updated ``accounts`` table and the rows appended to ``close_audit``."""

    master: Write
    audit: Write


class Closure:
    """A closure plan, stored as ``close_plan``, and the master table it applies to.

    The plan is narrow, with one row per account number. Materializing it means the master table is
    profiled only once, however many outputs a job has, and gives downstream joins accurate size
    statistics. ``totals`` are SQL aggregates over the plan, computed during that write and used
    for run-level checks.
    """

    def __init__(
        self, run: Attempt, accounts: DataFrame, plan: DataFrame, **totals: str
    ):
        run.require_current("accounts", accounts)
        plan_write = run.replace(
            "close_plan", plan, to_close="coalesce(sum(rows_closed), 0)", **totals
        )
        self.plan = plan_write.rows
        self.totals = plan_write.totals
        self.hot = HotKeys(accounts, ACCT_NUMBER_COL)
        self._run, self._accounts = run, accounts

    @cached_property
    def rows(self) -> DataFrame:
        """Master table rows in planned groups, materialized for reuse by all logs if the join needs a shuffle."""
        rows = planned_rows(self._accounts, self.plan, self.hot)
        return rows if fits_broadcast(self.plan) else materialize(rows).rows

    @property
    def rows_and_unknown_numbers(self) -> DataFrame:
        """``rows``, plus one row for each planned account number missing from the master table."""
        return with_unknown_numbers(self.rows, self.plan)

    def apply(
        self,
        must_close: str = IS_MAIN_OR_SUB,
        stamp_user: bool = False,
        **metadata: str,
    ) -> ClosureWrites:
        """Publish the updated master table and append the audit rows."""
        return ClosureWrites(
            self.publish_master(must_close, stamp_user, **metadata), self.audit()
        )

    def publish_master(
        self,
        must_close: str = IS_MAIN_OR_SUB,
        stamp_user: bool = False,
        **metadata: str,
    ) -> Write:
        """Publish the full updated master table, failing the run unless its closures match the plan exactly.

        ``must_close`` is a predicate for the rows of a closing group that must not remain active.
        ``metadata`` holds SQL expressions over the plan that are added to each row's run metadata.
        """
        run = self._run
        plan = self.plan.withColumns(
            {name: F.expr(expr) for name, expr in metadata.items()}
        )
        active_count_sql = f"count_if({RUN_METADATA_COLUMN}.in_closed_group AND {must_close} AND {IS_ACTIVE})"
        return run.replace_master(
            "accounts",
            apply_closure(
                self._accounts,
                plan,
                run.time,
                run.user if stamp_user else None,
                self.hot,
                list(metadata),
            ),
            [*CLOSURE_NOTES, *metadata],
            Expect(
                "rows closed",
                f"count_if({RUN_METADATA_COLUMN}.changed AND {IS_CLOSED})",
                self.totals["to_close"],
            ),
            Expect("targeted rows left active", active_count_sql, 0),
            source=self._accounts,
        )

    def audit(self) -> Write:
        """Append successful and failed closure attempts to ``close_audit``."""
        return append_audit(self._run, planned_attempts(self.rows, self._run.time))

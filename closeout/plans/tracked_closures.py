"""Resumable closure jobs that track one state row per request in ``close_progress``."""

from pyspark.sql import DataFrame

from closeout.functions.sql_text import timestamp_literal
from closeout.operators import policies, tracking
from closeout.plans.closure import Closure
from closeout.plans.runs import Attempt, job


@job
def close_tracked(
    run: Attempt,
    accounts: DataFrame,
    requests: DataFrame,
    holds: DataFrame | None = None,
) -> None:
    """Publish every request as PENDING, apply the closure, then publish the outcomes and master atomically."""
    plan = policies.decide_tracked(accounts, requests, holds)
    closure = Closure(
        run, accounts, plan, requested="count_if(action_code <> 'FORCED_FAILURE')"
    )
    run.replace("close_progress", tracking.build_pending_state(closure.plan, run.time))
    run.publish("PLANNED")
    master = closure.apply().master.rows
    prep_dt_expr = f"{timestamp_literal(run.time)} AS prep_dt"
    state = tracking.finished_state(closure.plan, master, run.time, prep_dt_expr)
    if not closure.totals["requested"]:
        state = state.unionByName(
            tracking.build_no_requests_state(accounts.sparkSession, run.time)
        )
    run.replace("close_progress", state)


@job
def close_tracked_resume(
    run: Attempt,
    accounts: DataFrame,
    requests: DataFrame,
    progress: DataFrame,
    holds: DataFrame | None = None,
) -> None:
    """Resume an interrupted tracked closure: process pending and new requests, leaving finished ones unchanged."""
    closure = Closure(
        run, accounts, tracking.decide_resumed(accounts, requests, progress, holds)
    )
    master = closure.apply().master.rows
    state = tracking.upsert_resumed_state(progress, closure.plan, master, run.time)
    run.replace_master(
        "close_progress", state, ["origin", "rows_closed"], source=progress
    )

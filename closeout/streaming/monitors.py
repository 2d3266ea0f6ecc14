"""Streaming jobs that monitor the audit log and run events."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, window
from pyspark.sql.streaming import StreamingQuery

from closeout.operators import history
from closeout.operators.groups import ACCT_NUMBER_COL
from closeout.operators.joins import lookup_join
from closeout.plans.runs import Attempt, job
from closeout.streaming.micro_batches import Stream
from closeout.streaming.state import lookup_state, upsert, union_with_state

_STATE_COLUMNS = (ACCT_NUMBER_COL, "run_id", "new_status", "new_closed_dt")


def count_audit_windows(
    stream: Stream, audit: DataFrame, minutes: int = 5
) -> StreamingQuery:
    """Maintain outcome counts per tumbling window and action type in ``audit_windows``."""
    counts_df = audit.groupBy(
        window("run_dt", f"{minutes} minutes"), "action_type"
    ).agg(
        expr("count(*) AS total_rows"),
        expr("count_if(status_flag = 'SUCCESS') AS success_rows"),
        expr("count_if(status_flag = 'FAIL') AS fail_rows"),
        expr("count_if(status_flag IS NULL) AS unfinished_rows"),
        expr("max(run_dt) AS last_run_dt"),
    )
    windows_df = counts_df.selectExpr("window.start AS window_start", "*").drop(
        "window"
    )
    return stream.start(windows_df, store_audit_windows)


@job
def store_audit_windows(run: Attempt, updated: DataFrame) -> None:
    """Upsert the windows whose counts changed in this micro-batch."""
    upsert(run, "audit_windows", updated, ["window_start", "action_type"])


def release_committed_changes(
    stream: Stream, audit: DataFrame, events: DataFrame
) -> StreamingQuery:
    """Maintain each account's latest committed change in ``account_states``.

    Changes that arrive before their run is in ``succeeded_runs`` are buffered in ``held_changes`` and
    reread only in the batch where that run first succeeds. A stream-stream join would instead keep
    every change in state indefinitely, with all of a run's rows in one partition.
    """
    changes_df = audit.filter(f"{history.IS_CHANGE} AND run_id IS NOT NULL").select(
        "acct_id", "run_dt", "audit_id", *_STATE_COLUMNS
    )
    successes_df = events.filter("status = 'SUCCESS'").select("run_id")
    return stream.start(
        changes_df.unionByName(successes_df, allowMissingColumns=True), release_changes
    )


@job
def release_changes(run: Attempt, arrivals: DataFrame) -> None:
    """Apply the changes of successful runs and buffer the rest. Rows with a null ``acct_id`` are success events."""
    run_ids_df = arrivals.select("run_id").distinct()
    changes_df = arrivals.filter("acct_id IS NOT NULL")
    prior_successes_df = lookup_state(run, "succeeded_runs", run_ids_df, run_ids_df)
    new_successes_df = (
        arrivals.filter("acct_id IS NULL").select("run_id").subtract(prior_successes_df)
    )
    upsert(run, "succeeded_runs", new_successes_df, ["run_id"])

    success_flags_df = prior_successes_df.union(new_successes_df).selectExpr(
        "run_id", "true AS succeeded"
    )
    flagged_df = lookup_join(
        changes_df, success_flags_df, "run_id", "left", spread="audit_id"
    )
    upsert(
        run,
        "held_changes",
        flagged_df.filter("succeeded IS NULL").drop("succeeded"),
        ["run_id", "audit_id"],
    )
    released_df = (
        flagged_df.filter("succeeded")
        .drop("succeeded")
        .unionByName(lookup_state(run, "held_changes", changes_df, new_successes_df))
    )
    combined_df = union_with_state(
        run,
        "account_states",
        released_df.selectExpr("*", "1L AS released_changes"),
        same="acct_id",
    )
    states_df = history.latest_changes(
        combined_df, *_STATE_COLUMNS, released_changes="sum(released_changes)"
    )
    upsert(run, "account_states", states_df, ["acct_id"])


def watch_stalled_runs(
    stream: Stream, events: DataFrame, minutes: int = 60
) -> StreamingQuery:
    """Maintain ``stalled_runs``: run starts with no end event within ``minutes``, measured in event time."""
    return stream.start(
        events.select("run_id", "event_dt", "status"), update_alerts, minutes
    )


@job
def update_alerts(run: Attempt, arrivals: DataFrame, minutes: int) -> None:
    """Recompute start/end pairs for the runs in this micro-batch, so late events can retract alerts."""
    upsert(run, "seen_events", arrivals.distinct(), arrivals.columns)
    event_times_df = arrivals.select("event_dt")
    if run.warehouse.has("event_clock"):
        event_times_df = event_times_df.union(run.warehouse.read("event_clock"))
    max_event_time = run.replace(
        "event_clock", event_times_df.selectExpr("max(event_dt) AS event_dt")
    )
    deadline = f"started_dt + INTERVAL {minutes} MINUTES"
    paired_df = history.pair_starts_with_ends(
        union_with_state(run, "seen_events", arrivals, same="run_id")
    )
    # A start that ended by its deadline can never become overdue, so it need not be tracked.
    watched_df = paired_df.filter(f"ended_dt IS NULL OR ended_dt > {deadline}")
    if run.warehouse.has("watched_starts"):
        previous_df = run.warehouse.read("watched_starts")
        run_ids_df = arrivals.select("run_id").distinct()
        watched_df = watched_df.unionByName(
            lookup_join(previous_df, run_ids_df, "run_id", "left_anti")
        )
    watched_df = run.replace("watched_starts", watched_df).rows
    run.replace(
        "stalled_runs",
        watched_df.filter(
            coalesce("ended_dt", max_event_time.rows.scalar()) > expr(deadline)
        ),
    )

"""Streaming jobs that stage close requests and close accounts as requests arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from closeout.operators import closure_logs as logs
from closeout.operators import intake, policies
from closeout.operators.closing import CLOSURE_NOTES, apply_closure
from closeout.operators.groups import ACCT_NUMBER_COL, scope_accounts
from closeout.plans.closure import Closure
from closeout.plans.runs import Attempt, job
from closeout.sources.scratch import materialize
from closeout.streaming.micro_batches import Stream
from closeout.streaming.state import upsert, union_with_state


def close_on_arrival(
    stream: Stream,
    requests: DataFrame,
    accounts: DataFrame,
    holds: DataFrame | None = None,
) -> StreamingQuery:
    """Close accounts under the default policy as requests arrive, using ``accounts`` as the initial master.

    Maintains the stream's own ``accounts`` table and appends to ``account_changes`` and ``close_audit``.
    Only holds that exist when the stream starts are applied.
    """
    return stream.start(
        requests.select(ACCT_NUMBER_COL), close_arrivals, accounts, holds
    )


@job
def close_arrivals(
    run: Attempt, requests: DataFrame, first_master: DataFrame, holds: DataFrame | None
) -> None:
    """Apply one micro-batch of close requests to the current master table.

    The first batch must write the full master. Later batches scan it once and process only the
    requested account groups. A later batch that closes nothing leaves the stored master unchanged.
    """
    is_first_batch = not run.warehouse.has("accounts")
    accounts = (
        first_master
        if is_first_batch
        else run.read_part("accounts", lambda df: scope_accounts(df, requests))
    )
    closure = Closure(run, accounts, policies.decide_matrix(accounts, requests, holds))
    if is_first_batch:
        closure.publish_master()
    elif closure.totals["to_close"]:
        closed_df = (
            apply_closure(accounts, closure.plan, run.time)
            .filter("changed")
            .drop(*CLOSURE_NOTES)
        )
        upsert(run, "accounts", materialize(closed_df).rows, ["acct_id"])
    closure.audit()
    run.append("account_changes", logs.changed_rows(closure.rows, run.time))


def stage_request_lines(stream: Stream, lines: DataFrame) -> StreamingQuery:
    """Maintain one row per account number in ``requested_numbers``; append invalid lines to ``rejected_lines``."""
    return stream.start(intake.parse_requests(lines), stage_arrivals)


@job
def stage_arrivals(run: Attempt, parsed: DataFrame) -> None:
    """Merge one micro-batch of parsed lines into the stored request counts per account number."""
    run.append("rejected_lines", intake.get_rejected_lines(parsed))
    accepted_df = intake.get_accepted_requests(parsed).selectExpr(
        ACCT_NUMBER_COL,
        "1L AS times_requested",
        "file_name AS first_file",
        "line_no AS first_line_no",
    )
    by_account = union_with_state(
        run, "requested_numbers", accepted_df, same=ACCT_NUMBER_COL
    ).groupBy(ACCT_NUMBER_COL)
    totals_df = by_account.agg(
        expr("sum(times_requested) AS times_requested"),
        expr("min(struct(first_file, first_line_no)) AS first"),
    )
    upsert(
        run,
        "requested_numbers",
        totals_df.select(ACCT_NUMBER_COL, "times_requested", "first.*"),
        [ACCT_NUMBER_COL],
    )

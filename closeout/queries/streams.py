"""Streaming queries. Each query processes all available input and returns its output table."""

from pyspark.sql import DataFrame, SparkSession

from closeout.queries.settings import new_stream, read_for_update
from closeout.sources.tables import Tables
from closeout.streaming import monitors, requests


def stream_close_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Close accounts as requests arrive and return each closed row once."""
    stream = new_stream(spark)
    incoming_requests = Tables(spark, folder).stream("close_requests")
    accounts, holds = read_for_update(spark, folder, "accounts", "account_holds")
    requests.close_on_arrival(
        stream, incoming_requests, accounts, holds
    ).awaitTermination()
    return stream.warehouse.read("account_changes").selectExpr(
        "acct_id",
        "acct_number",
        "acct_type",
        "IF(phase = 1, 'CLOSE_SUB', 'CLOSE_MAIN') AS action_type",
        "prev_status",
        "new_status",
        "new_closed_dt",
    )


def stream_request_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return each account number in the request files with its occurrence count and first-seen location."""
    stream = new_stream(spark)
    lines = Tables(spark, folder).stream("inbound_lines")
    requests.stage_request_lines(stream, lines).awaitTermination()
    return stream.warehouse.read("requested_numbers")


def stream_audit_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Count outcomes and unfinished rows by five-minute window and action."""
    stream = new_stream(spark)
    audit = Tables(spark, folder).stream("close_audit")
    monitors.count_audit_windows(stream, audit).awaitTermination()
    return stream.warehouse.read("audit_windows")


def stream_committed_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest change for each account, considering only successful runs."""
    stream = new_stream(spark)
    tables = Tables(spark, folder)
    audit = tables.stream("close_audit")
    events = tables.stream("run_events")
    monitors.release_committed_changes(stream, audit, events).awaitTermination()
    return stream.warehouse.read("account_states").select(
        "acct_id",
        "acct_number",
        "audit_id",
        "run_id",
        "run_dt",
        "new_status",
        "new_closed_dt",
        "released_changes",
    )


def stream_stalled_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the start events of runs that did not finish within an hour."""
    stream = new_stream(spark)
    events = Tables(spark, folder).stream("run_events")
    monitors.watch_stalled_runs(stream, events).awaitTermination()
    return stream.warehouse.read("stalled_runs")

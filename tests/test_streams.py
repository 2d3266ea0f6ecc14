"""Tests that streaming results match batch results regardless of input order, batching and restarts."""

import random
from contextlib import nullcontext
from dataclasses import replace
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from closeout import Stream, Tables
from closeout.plans.sample_data import generate_ids
from closeout.queries import streams
from closeout.queries.sql import load_sql_statements
from closeout.streaming import monitors
from closeout.streaming.state import lookup_state
from tests.dirty_tables import generate_dirty_tables
from tests.support import (
    NOW,
    make_arrow_table,
    collect_multiset,
    make_df,
    query_duckdb,
    large_scale_joins,
    get_physical_plan,
    settings,
    values,
    write_tables,
)

STREAM_INPUT_TABLES = {
    "stream_close_requests": ["close_requests"],
    "stream_request_files": ["inbound_lines"],
    "stream_audit_windows": ["close_audit"],
    "stream_committed_changes": ["close_audit", "run_events"],
    "stream_stalled_runs": ["run_events"],
}


def write_input_batch(input_dir, table, rows):
    table_dir = input_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table, rows),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )


@pytest.mark.parametrize("name", STREAM_INPUT_TABLES)
def test_stream_matches_batch_despite_out_of_order_input_and_crashes(
    spark, warehouse, tmp_path, monkeypatch, name
):
    tables = generate_dirty_tables(seed=2)
    input_dir = tmp_path / "inbox"
    expected = query_duckdb(
        write_tables(tmp_path / "whole", **tables), load_sql_statements()[name]
    )
    monkeypatch.setattr(
        streams, "new_stream", lambda spark: Stream(warehouse, time=NOW)
    )
    for table, rows in tables.items():
        random.Random(0).shuffle(rows)
        if table not in STREAM_INPUT_TABLES[name]:
            write_input_batch(input_dir, table, rows)

    original_record = warehouse.record
    crash_points = [None, "before publishing", "after publishing", None, None]
    for batch_index, crash_point in enumerate(crash_points):

        def record_with_injected_crash(event, crash_point=crash_point):
            if not (event.final and crash_point == "before publishing"):
                original_record(event)
            if event.final and crash_point:
                raise OSError(crash_point)

        monkeypatch.setattr(warehouse, "record", record_with_injected_crash)
        for table in STREAM_INPUT_TABLES[name]:
            write_input_batch(
                input_dir, table, tables[table][batch_index :: len(crash_points)]
            )
        join_context = large_scale_joins(spark) if batch_index == 3 else nullcontext()
        with join_context, (
            pytest.raises(StreamingQueryException) if crash_point else nullcontext()
        ):
            result = getattr(streams, name)(spark, str(input_dir))

    assert collect_multiset(result) == collect_multiset(expected)
    if name == "stream_close_requests":
        before = collect_multiset(make_arrow_table("accounts", tables["accounts"]))
        after = collect_multiset(warehouse.read("accounts"))
        assert after.total() == before.total()
        assert sorted(row[0] for row in after - before) == values(result, "acct_id")
        success_audit = warehouse.read("close_audit").filter("status_flag = 'SUCCESS'")
        assert values(success_audit, "acct_id") == values(result, "acct_id")


def test_stream_rejects_run_ids_used_by_another_job(spark, run, warehouse, dirty):
    generate_ids(replace(run, id=0), rows=1)
    events = Tables(spark, dirty).stream("run_events")
    with pytest.raises(StreamingQueryException, match="already belongs"):
        monitors.watch_stalled_runs(Stream(warehouse), events).awaitTermination()


def test_stream_cannot_resume_with_different_run_ids(spark, run, warehouse, dirty):
    generate_ids(replace(run, id=100), rows=1)
    with pytest.raises(ValueError, match="count from 100"):
        monitors.watch_stalled_runs(
            Stream(warehouse), Tables(spark, dirty).stream("run_events")
        )


def test_state_lookup_pushes_down_run_id_range_filter(spark, run, warehouse):
    events = make_df(
        spark, "run_events", [(run_id, NOW, "STARTED") for run_id in range(1_000)]
    )
    monitors.update_alerts(run, events.select("run_id", "event_dt", "status"), 60)
    state_df = lookup_state(
        run, "seen_events", events, events.filter("run_id = 700").select("run_id")
    )
    assert values(state_df, "run_id") == [700]
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert (
            "GreaterThanOrEqual(run_id,640), LessThanOrEqual(run_id,703)"
            in get_physical_plan(state_df)
        )


def test_late_arriving_end_event_retracts_alert(spark, warehouse, tmp_path):
    def ingest_and_get_alerts(*events):
        rows = [
            (run_id, NOW + timedelta(minutes=minute), status)
            for run_id, minute, status in events
        ]
        write_input_batch(tmp_path / "in [box]", "run_events", rows)
        event_stream = Tables(spark, tmp_path / "in [box]").stream("run_events")
        monitors.watch_stalled_runs(Stream(warehouse), event_stream).awaitTermination()
        return values(warehouse.read("stalled_runs"), "run_id")

    assert (
        ingest_and_get_alerts((1, 0, "STARTED"), (2, 0, "STARTED"), (3, 60, "STARTED"))
        == []
    )
    assert ingest_and_get_alerts((3, 61, "SUCCESS")) == [1, 2]
    assert ingest_and_get_alerts((1, 60, "FAILED"), (2, 61, "SUCCESS")) == [2]

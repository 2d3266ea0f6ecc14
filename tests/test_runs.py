"""Tests for guarantees shared by all jobs: preview by default, atomic commits and idempotency."""

from dataclasses import replace
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pytest

from closeout import CheckFailed, Run
from closeout.operators.history import run_status
from closeout.plans.runs import Cancelled, Expect, job
from closeout.sources.scratch import materialize, new_scratch_path
from closeout.streaming.state import upsert
from tests.support import NOW, collect_multiset, make_df, values


@job
def count_up(run, upto, fail=None):
    numbers = run.warehouse.spark.range(upto)
    run.append("log", numbers)
    if fail == "rule":
        raise Cancelled("not today")
    if fail == "task":
        numbers = numbers.selectExpr("IF(id = 1, raise_error('broken'), id) AS id")
    master_df = numbers.selectExpr("id", "id > 0 AS big")
    row_count_check = Expect("rows", "count(*)", 0 if fail == "check" else upto)
    run.replace_master("master", master_df, ["big"], row_count_check, source=numbers)


@job
def put(run, rows):
    upsert(run, "pairs", make_df(run.warehouse.spark, "k string, v int", rows), ["k"])


@pytest.fixture
def run(run):
    """Enable reload, since these jobs rebuild each master table instead of deriving it from the previous version."""
    return replace(run, reload=True)


def list_files(warehouse):
    return set(Path(warehouse.root).rglob("*"))


def test_logs_are_appended_and_masters_are_replaced(run, warehouse):
    count_up(run, 2)
    result = count_up(replace(run, id=2), 3)
    assert collect_multiset(warehouse.read("log"), "run_id", "run_dt") == {
        (1, NOW): 2,
        (2, NOW): 3,
    }
    assert warehouse.read("master").columns == ["id"]
    assert warehouse.read("master").count() == result.table("log").count() == 3
    assert values(result.annotated("master"), "big") == [False, True, True]


def test_run_defaults_to_preview(warehouse):
    result = count_up(Run(warehouse, 1), 3)
    assert result.table("log").count() == result.table("master").count() == 3
    assert "master" not in result.locations
    assert not list_files(warehouse)
    assert warehouse.events().count() == 0
    with pytest.raises(LookupError):
        warehouse.read("master")


def test_rerunning_completed_run_id_writes_nothing(run, warehouse):
    count_up(run, 2)
    files_before = list_files(warehouse)
    assert count_up(run, 5).table("log").count() == 2
    assert list_files(warehouse) == files_before


@pytest.mark.parametrize(
    ("fail", "error"), [("task", "broken"), ("check", "expected 0 rows, not 4")]
)
def test_failed_run_publishes_nothing_and_can_be_retried(run, warehouse, fail, error):
    count_up(replace(run, id=0), 2)
    with pytest.raises(CheckFailed if fail == "check" else Exception, match=error):
        count_up(run, 4, fail)
    assert warehouse.read("master").count() == warehouse.read("log").count() == 2
    assert values(run_status(warehouse.events()), "status", "run_id") == [
        "SUCCESS",
        "FAILED",
    ]

    count_up(run, 4)
    assert collect_multiset(warehouse.read("log"), "run_id") == {(0,): 2, (1,): 4}
    assert [event.status for event in warehouse.events_of(1)] == [
        "STARTED",
        "FAILED",
        "STARTED",
        "SUCCESS",
    ]
    assert collect_multiset(run_status(warehouse.events()), "status", "attempts") == {
        ("SUCCESS", 1): 1,
        ("SUCCESS", 2): 1,
    }


def test_run_interrupted_before_commit_leaves_no_visible_output(
    run, warehouse, monkeypatch
):
    original_record = warehouse.record

    def interrupt_before_commit(event):
        if event.final:
            raise KeyboardInterrupt
        original_record(event)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(warehouse, "record", interrupt_before_commit)
        count_up(run, 3)
    assert not warehouse.has("log") and not warehouse.has("master")
    count_up(run, 3)
    assert warehouse.read("log").count() == 3


def test_error_after_commit_does_not_reopen_run(run, warehouse, monkeypatch):
    original_record = warehouse.record

    def time_out_after_commit(event):
        original_record(event)
        if event.final:
            raise TimeoutError

    with monkeypatch.context() as patch, pytest.raises(TimeoutError):
        patch.setattr(warehouse, "record", time_out_after_commit)
        count_up(run, 3)
    assert count_up(run, 3).succeeded
    assert warehouse.read("log").count() == 3


def test_write_conflict_fails_run_and_preserves_committed_master(spark, run, warehouse):
    @job
    def write_with_conflict(attempt):
        attempt.replace("master", spark.range(9))
        count_up(replace(run, id=2), 3)

    with pytest.raises(CheckFailed, match="Another run has changed master"):
        write_with_conflict(run)
    assert warehouse.read("master").count() == 3


def test_cancelled_run_publishes_log_once_and_no_master(run, warehouse):
    for _ in range(2):
        result = count_up(run, 3, "rule")
        assert (result.succeeded, result.status, result.comments) == (
            False,
            "FAILED",
            "not today",
        )
    assert warehouse.read("log").count() == 3
    assert not warehouse.has("master")


def test_run_id_cannot_be_reused_by_another_job(run):
    count_up(run, 1)
    with pytest.raises(ValueError, match="count_up"):
        put(run, [])


def test_upsert_keeps_latest_row_across_compactions(run, warehouse):
    expected = {}
    for version, keys in enumerate(
        [["a", None], ["a", "b"], [None, "b"], ["c"], ["a"]]
    ):
        put(replace(run, id=version), [(key, version) for key in keys])
        expected |= dict.fromkeys(keys, version)
        assert collect_multiset(warehouse.read("pairs")) == dict.fromkeys(
            expected.items(), 1
        )
    assert [output.mode for output in warehouse.outputs("pairs")].count("replace") == 2


def test_timezone_aware_run_time_is_normalized_to_utc(warehouse):
    assert (
        Run(
            warehouse, 1, datetime(2024, 1, 31, 2, tzinfo=timezone(timedelta(hours=2)))
        ).time
        == NOW
    )


def test_scratch_tables_are_stored_in_session_checkpoint_dir(spark):
    scratch_root = new_scratch_path(spark, "probe").rsplit("/", 2)[0]
    assert scratch_root == spark.conf.get("spark.checkpoint.dir")
    materialized = materialize(spark.range(5), total="sum(id)")
    assert materialized.totals == {"total": 10}
    assert all(
        scratch_root.removeprefix("file:") in file
        for file in materialized.rows.inputFiles()
    )

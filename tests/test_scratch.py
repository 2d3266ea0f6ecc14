"""Tests that scratch tables are cleaned up after each run and that micro-batch cost stays constant over time."""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

import pytest

from closeout import History, scratch_scope
from closeout.plans import group_closures
from closeout.plans.runs import job
from closeout.sources.folders import Folder
from closeout.sources.scratch import materialize
from closeout.streaming.requests import close_arrivals
from tests.support import (
    get_newly_closed_ids,
    count_jobs,
    make_df,
    large_scale_joins,
    master,
    make_requests_df,
    list_scratch_entries,
    values,
)


@job
def store_numbers(run, fail=False):
    numbers = materialize(run.warehouse.spark.range(3)).rows
    run.append("numbers", numbers)
    run.export(
        "exported", lambda output_dir: materialize(numbers).rows.write.json(output_dir)
    )
    if fail:
        raise OSError("broken")


def test_scratch_scope_removes_only_its_own_tables(spark):
    existing_df = materialize(spark.range(1)).rows
    entries_before = list_scratch_entries(spark)
    with scratch_scope(spark), ThreadPoolExecutor(1) as pool:
        outer_df = materialize(spark.range(2)).rows
        other_thread_df = pool.submit(materialize, spark.range(3)).result().rows
        with scratch_scope(spark):
            materialize(outer_df)
        assert (
            outer_df.count() == 2
            and len(list_scratch_entries(spark) - entries_before) == 2
        )
    assert (
        existing_df.count(),
        other_thread_df.count(),
        len(list_scratch_entries(spark) - entries_before),
    ) == (1, 3, 1)


def test_existing_directory_is_rejected_as_scratch_location(spark, tmp_path):
    with pytest.raises(FileExistsError), Folder(spark, str(tmp_path)).for_a_while():
        pass
    assert tmp_path.exists()


def test_run_cleans_up_scratch_tables_on_success_and_failure(spark, run):
    entries_before = list_scratch_entries(spark)
    with pytest.raises(OSError, match="broken"):
        store_numbers(run, fail=True)
    result = store_numbers(run)
    assert list_scratch_entries(spark) == entries_before
    assert values(result.table("numbers"), "id") == [0, 1, 2]


def test_previewed_master_can_be_evaluated_after_run_ends(spark, run):
    inputs = master(spark, a="M+", b="M+"), make_requests_df(spark, "b")
    with large_scale_joins(spark):
        assert get_newly_closed_ids(
            group_closures.close_direct(replace(run, commit=False), *inputs).table(
                "accounts"
            )
        ) == [2]


def test_noop_batches_do_not_increase_job_count_scratch_tables_or_versions(
    spark, run, warehouse
):
    accounts = master(spark, a="M+", b="M+")

    def run_batch(run_id, account_number):
        requests = make_requests_df(spark, account_number)
        return count_jobs(
            spark,
            lambda: close_arrivals(replace(run, id=run_id), requests, accounts, None),
        )

    run_batch(1, "a")
    entries_before = list_scratch_entries(spark)
    version_before = warehouse.newest("accounts")
    job_counts = [run_batch(run_id, "unknown") for run_id in range(2, 22)]
    assert job_counts[0] > 0 and set(job_counts) == {job_counts[0]}
    assert (list_scratch_entries(spark), warehouse.newest("accounts")) == (
        entries_before,
        version_before,
    )

    run_batch(22, "b")
    assert list_scratch_entries(spark) == entries_before
    audit = warehouse.read("close_audit")
    assert values(audit, "run_id", "audit_id") == [1, 22]
    assert (
        warehouse.newest("close_audit").last_id
        == values(audit, "audit_id")[1]
        > values(audit, "audit_id")[0]
    )


def test_audit_ids_continue_after_ids_appended_by_another_job(spark, run, warehouse):
    @job
    def import_audit(attempt):
        attempt.append(
            "close_audit",
            make_df(spark, "close_audit", [(9_000,)]).drop("run_id", "run_dt"),
        )

    import_audit(run)
    next_run = replace(
        run, id=2, history=History(make_df(spark, "close_audit", [(70,)]))
    )
    result = group_closures.close_direct(
        next_run, master(spark, a="M+"), make_requests_df(spark, "a")
    )
    assert values(result.table("close_audit"), "audit_id")[0] > 9_000

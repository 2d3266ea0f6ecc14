"""Tests that a run accepts only the current version of a master table, regardless of how it was read."""

from dataclasses import replace

import pytest
from pyspark.sql.functions import lit

from closeout import CheckFailed, Warehouse
from closeout.plans import group_closures, migrations, recovery, syncs
from closeout.sources import versions
from closeout.sources.scratch import materialize
from closeout.sources.warehouse import RUN_METADATA_COLUMN
from closeout.streaming.requests import close_arrivals
from tests.support import NOW, get_newly_closed_ids, make_df, master, make_requests_df

STALE_VERSION_MESSAGE = "not the warehouse's current version"
MODIFIED_INPUT_MESSAGE = "filtered, mixed or edited"


def run_direct_closure(run, run_id, accounts, account_number):
    return group_closures.close_direct(
        replace(run, id=run_id),
        accounts,
        make_requests_df(accounts.sparkSession, account_number),
    )


def test_stale_master_is_rejected_even_when_combined_with_current_version(
    spark, run, warehouse, tmp_path
):
    original_df = master(spark, a="M+", b="M+", c="M+")
    first_result = run_direct_closure(run, 1, original_df, "a")
    previous_df = warehouse.read("accounts")
    run_direct_closure(run, 2, previous_df, "b")
    current_df = warehouse.read("accounts")
    reviewed_df = current_df.filter("acct_id = 3").selectExpr(
        "*", "'NO_ACTION' AS action_code", "true AS close_applied"
    )
    stale_masters = [
        previous_df,
        previous_df.select("*").cache(),
        first_result.table("accounts"),
        spark.read.parquet(first_result.locations["accounts"]).drop(
            RUN_METADATA_COLUMN
        ),
        previous_df.join(current_df, "acct_id", "left_semi"),
        current_df.drop("status").join(
            previous_df.select("acct_id", "status"), "acct_id"
        ),
        run_direct_closure(
            replace(run, warehouse=Warehouse(spark, tmp_path / "other")),
            2,
            original_df,
            "a",
        ).table("accounts"),
        original_df,
    ]
    for stale_df in stale_masters:
        with pytest.raises(CheckFailed, match=STALE_VERSION_MESSAGE):
            recovery.merge_reviewed_changes(replace(run, id=3), stale_df, reviewed_df)
    assert get_newly_closed_ids(warehouse.read("accounts")) == [1, 2]


def test_modified_master_is_rejected_despite_current_version_tag(spark, run, warehouse):
    run_direct_closure(run, 1, master(spark, a="M+", b="M+", c="M+"), "a")
    previous_df = warehouse.read("accounts")
    run_direct_closure(run, 2, previous_df, "b")
    current_df = warehouse.read("accounts")
    reviewed_df = current_df.filter("acct_id = 3").selectExpr(
        "*", "'NO_ACTION' AS action_code", "true AS close_applied"
    )
    modified_masters = [
        current_df.filter("acct_id <> 2").union(previous_df.filter("acct_id = 2")),
        spark.createDataFrame(previous_df.collect(), current_df.schema),
        current_df.drop("status").join(
            previous_df.selectExpr("acct_id", "upper(status) AS status"), "acct_id"
        ),
        current_df.filter("status = 'ACTIVE'"),
        current_df.union(current_df).union(current_df),
        current_df.drop("address"),
    ]
    for modified_df in modified_masters:
        with pytest.raises(CheckFailed, match=MODIFIED_INPUT_MESSAGE):
            recovery.merge_reviewed_changes(
                replace(run, id=3), modified_df, reviewed_df
            )
    with pytest.raises(CheckFailed, match=MODIFIED_INPUT_MESSAGE):
        run_direct_closure(run, 4, current_df.filter("acct_number = 'c'"), "c")
    assert warehouse.read("accounts").count() == 3 and get_newly_closed_ids(
        warehouse.read("accounts")
    ) == [1, 2]
    assert (
        run_direct_closure(
            replace(run, reload=True), 4, current_df.filter("acct_number = 'c'"), "c"
        )
        .table("accounts")
        .count()
        == 1
    )


def test_row_comparison_handles_nulls_duplicates_and_nested_values(spark):
    def build_df(*row_literals):
        return spark.sql(
            f"SELECT * FROM VALUES {', '.join(row_literals)} AS t(`a.b`, c, tags)"
        )

    row_x = "('x', string(NULL), map(1, 'p'))"
    row_y = "('y', 'z', map(2, 'q'))"
    reference_df = build_df(row_x, row_x, row_y)
    assert versions.has_same_rows(
        build_df(row_y, row_x, row_x).select("tags", "c", "`a.b`", lit(1)), reference_df
    )
    assert not versions.has_same_rows(build_df(row_x, row_y, row_y), reference_df)
    assert not versions.has_same_rows(
        build_df(row_x, "(NULL, 'x', map(1, 'p'))", row_y), reference_df
    )
    assert not versions.has_same_rows(
        build_df(row_x, "('x', NULL, map(1, 'r'))", row_y), reference_df
    )
    assert not versions.has_same_rows(reference_df.limit(0), reference_df)
    assert versions.has_same_rows(reference_df.filter("false"), reference_df.limit(0))


def test_checksum_is_skipped_for_direct_reads_and_compared_once_otherwise(
    spark, run, warehouse, monkeypatch
):
    checksum_calls = []
    original_checksum = versions._checksum
    monkeypatch.setattr(
        versions,
        "_checksum",
        lambda df: checksum_calls.append(df) or original_checksum(df),
    )
    run_direct_closure(run, 1, master(spark, **dict.fromkeys("abcde", "M+")), "a")
    result = run_direct_closure(run, 2, warehouse.read("accounts"), "b")
    run_direct_closure(run, 3, result.table("accounts"), "c")
    run_direct_closure(run, 4, warehouse.read("accounts").cache(), "d")
    assert not checksum_calls
    run_direct_closure(run, 5, warehouse.read("accounts").repartition(2), "e")
    assert len(checksum_calls) == 2


def test_current_master_is_accepted_regardless_of_read_method(spark, run, warehouse):
    def read_via_temp_view(df):
        df.createOrReplaceTempView("todays_master")
        return spark.sql("SELECT * FROM todays_master")

    readers = {
        "b": lambda result: warehouse.read("accounts").cache(),
        "c": lambda result: materialize(warehouse.read("accounts").repartition(2)).rows,
        "d": lambda result: result.table("accounts").withColumn("branch", lit(7)),
        "e": lambda result: spark.read.parquet(result.locations["accounts"]).drop(
            RUN_METADATA_COLUMN
        ),
        "f": lambda result: read_via_temp_view(
            Warehouse(spark, warehouse.root).read("accounts")
        ),
    }
    result = run_direct_closure(
        run, 1, master(spark, **dict.fromkeys("abcdef", "M+")), "a"
    )
    for run_id, (account_number, reader) in enumerate(readers.items(), 2):
        result = run_direct_closure(run, run_id, reader(result), account_number)
    assert get_newly_closed_ids(warehouse.read("accounts")) == [1, 2, 3, 4, 5, 6]


def test_plan_is_not_published_for_stale_master(spark, run, warehouse):
    accounts = master(spark, a="M+", b="M+")
    run_direct_closure(run, 1, accounts, "a")
    with pytest.raises(CheckFailed, match=STALE_VERSION_MESSAGE):
        group_closures.close_planned(
            replace(run, id=2), accounts, make_requests_df(spark, "b")
        )
    assert [(event.status, event.outputs) for event in warehouse.events_of(2)] == [
        ("STARTED", []),
        ("FAILED", []),
    ]


def test_micro_batch_creates_new_master_version(spark, run, warehouse):
    accounts = master(spark, a="M+", b="M+", c="M+")
    close_arrivals(run, make_requests_df(spark, "a"), accounts, None)
    previous_df = warehouse.read("accounts")
    close_arrivals(replace(run, id=2), make_requests_df(spark, "b"), accounts, None)
    with pytest.raises(CheckFailed, match=STALE_VERSION_MESSAGE):
        run_direct_closure(run, 3, previous_df, "c")
    assert get_newly_closed_ids(
        run_direct_closure(run, 3, warehouse.read("accounts"), "c").table("accounts")
    ) == [1, 2, 3]


def test_version_check_applies_to_other_master_tables(spark, run):
    mapping_inputs = make_df(spark, "account_map", [("a", "b")]), make_df(
        spark, "migrated_feed", []
    )
    inputs_by_job = {
        migrations.close_and_open: (
            make_df(spark, "customer_accounts", [("a", "MAIN", None, None, NOW)]),
            *mapping_inputs,
        ),
        syncs.sync_validated: (
            make_df(spark, "customer_records", [("a",)]),
            master(spark, a="M+"),
        ),
    }
    for run_id, (job, inputs) in enumerate(inputs_by_job.items()):
        job(replace(run, id=run_id), *inputs)
        with pytest.raises(CheckFailed, match=STALE_VERSION_MESSAGE):
            job(replace(run, id=run_id + 10), *inputs)

"""Test the outputs and commit conditions of migration and sync jobs."""

import json
from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.sql.functions import expr, lit

from closeout.operators.sync import SyncMapping
from closeout.plans import migrations, syncs
from tests.support import NOW, collect_multiset, make_df, values

OPENED = datetime(2020, 5, 6, 7, 8, 9, 123456)
NAME = 'A "quoted",\\ name\n'


@pytest.fixture
def inputs(spark):
    rows = [
        ("old", "MAIN", NAME, None, OPENED, None, "odd"),
        ("other", "MAIN", "B", "x", OPENED, None, "OPEN"),
    ]
    accounts = make_df(spark, "customer_accounts", rows).withColumn("branch", lit(7))
    return (
        accounts,
        make_df(spark, "account_map", [("old", "new")] * 2),
        make_df(spark, "migrated_feed", [("fed",)]),
    )


def test_migration_copies_extra_columns_and_audits_before_and_after_states(
    run, warehouse, inputs
):
    preview = migrations.migrate_accounts(replace(run, commit=False), *inputs)
    assert warehouse.events().isEmpty()

    for _ in range(2):
        migrations.migrate_accounts(run, *inputs)
    migrated_df = warehouse.read("customer_accounts")
    assert migrated_df.dtypes == inputs[0].dtypes
    expected = {("old", NOW, 7): 1, ("other", None, 7): 1, ("new", None, 7): 1}
    assert (
        collect_multiset(migrated_df, "account_number", "close_date", "branch")
        == expected
    )
    assert collect_multiset(warehouse.read("migration_audit")) == collect_multiset(
        preview.table("migration_audit")
    )
    assert values(warehouse.read("migration_log"), "event_code") == ["COUNTS_VERIFIED"]

    audit_row = (
        warehouse.read("migration_audit").filter("action_type = 'CLOSE_LEGACY'").first()
    )
    unchanged_fields = {
        "AccountNumber": "old",
        "AccountType": "MAIN",
        "CustomerName": NAME,
        "OpenDate": OPENED.isoformat(),
    }
    assert json.loads(audit_row.before_state) == unchanged_fields | {"Status": "odd"}
    assert json.loads(audit_row.after_state) == unchanged_fields | {
        "Status": "CLOSED",
        "CloseDate": NOW.isoformat(),
    }


def test_chain_through_existing_number_opens_no_account_and_skipped_mappings_are_logged(
    spark, run, warehouse
):
    numbers = ["a", "b", "p", "u", "loop", "self", "back"]
    accounts = make_df(
        spark, "customer_accounts", [(number, "MAIN", number) for number in numbers]
    )
    mappings = [
        "a b",
        "b c",
        "p fed",
        "fed r",
        "u v",
        "v w",
        "loop x",
        "x loop",
        "self self",
        "back y",
        "y back",
        "y z",
    ]
    account_map = make_df(
        spark, "account_map", [*map(str.split, mappings), ("a", None)]
    )
    feed = make_df(spark, "migrated_feed", [("fed",)])
    migrations.migrate_accounts(run, accounts, account_map, feed, follow_chains=True)
    open_accounts = collect_multiset(
        warehouse.read("customer_accounts").filter("close_date IS NULL"),
        "account_number",
        "customer_name",
    )
    assert open_accounts == dict.fromkeys(
        [("c", "b"), ("w", "u"), ("z", "back"), ("loop", "loop"), ("self", "self")], 1
    )
    skipped_df = warehouse.read("migration_log").filter(
        "message LIKE 'Skipped%' AND event_code <> 'LEGACY_NOT_FOUND'"
    )
    assert set(collect_multiset(skipped_df, "legacy_acct", "event_code")) == {
        ("a", "INCOMPLETE_MAPPING"),
        ("self", "SELF_MAPPING"),
        ("loop", "ONLY_LOOPS"),
        ("x", "ONLY_LOOPS"),
    }


def test_close_and_open_inserts_stub_rows_and_reports_only_current_run(
    run, warehouse, inputs
):
    migrations.close_and_open(run, *inputs)
    migrated_df = warehouse.read("customer_accounts")
    inserted_df = migrated_df.filter("account_number IN ('new', 'fed')").drop(
        "account_number"
    )
    assert collect_multiset(inserted_df) == {
        (None, None, None, NOW, None, None, None): 2
    }

    rerun_result = migrations.close_and_open(
        replace(run, id=2), migrated_df, *inputs[1:]
    )
    assert collect_multiset(warehouse.read("customer_accounts")) == collect_multiset(
        migrated_df
    )
    assert values(rerun_result.table("close_open_audit"), "action_taken") == [
        "NO ACTION"
    ]
    assert values(warehouse.read("close_open_audit"), "action_taken") == [
        "CLOSE OLD ACCOUNT",
        "NO ACTION",
    ]


@pytest.mark.parametrize(
    ("job", "log", "kind", "message"),
    [
        (migrations.migrate_accounts, "migration_log", "event_type", "message"),
        (
            migrations.close_and_open,
            "close_open_audit",
            "action_taken",
            "error_message",
        ),
    ],
)
def test_failed_migration_logs_one_error_and_commits_no_changes(
    run, warehouse, inputs, job, log, kind, message
):
    accounts, *other_inputs = inputs
    failing_df = accounts.repartition(2).withColumn(
        "branch", expr("int(raise_error('bad block'))")
    )
    with pytest.raises(Exception, match="bad block"):
        job(run, failing_df, *other_inputs)
    (entry,) = warehouse.read(log).collect()
    assert entry[kind] == "ERROR" and "bad block" in entry[message]
    assert not warehouse.has("customer_accounts")

    assert (
        job(run, *inputs).table(log).dtypes
        == warehouse.load(warehouse.current_outputs(log)[-1]).dtypes
    )
    assert warehouse.read(log).count() == 2


def test_repoint_customers_preserves_all_columns(spark, run, warehouse, inputs):
    customers = make_df(
        spark,
        "customer_records",
        [("c1", "old", 1), ("c2", "other", 2), ("c3", None, 9)],
    )
    migrations.repoint_customers(run, customers, *inputs)
    assert collect_multiset(warehouse.read("customer_records")) == collect_multiset(
        customers.replace("old", "new")
    )


def test_sync_commits_only_if_update_counts_match(spark, run, warehouse):
    accounts = make_df(spark, "accounts", [(1, "a"), (2, "a"), (3, "b")])
    rows = [
        ("a", None, 1),
        ("b", "stale", 2),
        ("c", "kept", 1),
        (None, "kept", 1),
        (None, None, 1),
    ]
    duplicate_key_df = make_df(spark, "customer_records", [*rows, ("a", "a", 1)])

    cancelled_result = syncs.sync_validated(run, duplicate_key_df, accounts)
    assert cancelled_result.comments == "Error 50001: expected 3 updates, found 2"
    assert not warehouse.has("customer_records")

    syncs.sync_retry(replace(run, id=2), duplicate_key_df, accounts)
    assert collect_multiset(warehouse.read("set_aside_customers")) == collect_multiset(
        duplicate_key_df.filter("customer_number = 'a'")
    )
    assert collect_multiset(warehouse.read("customer_records")) == collect_multiset(
        duplicate_key_df.replace("stale", "b")
    )

    committed_result = syncs.sync_validated(
        replace(run, id=3, reload=True),
        make_df(spark, "customer_records", rows),
        accounts,
    )
    assert tuple(committed_result.table("sync_counts").first())[:4] == (
        2,
        2,
        True,
        None,
    )
    assert values(warehouse.read("customer_records"), "acct") == [
        None,
        "a",
        "b",
        "kept",
        "kept",
    ]


def test_expected_update_count_exceeding_bigint_is_stored_exactly(
    spark, run, monkeypatch
):
    counts_df = spark.range(1).selectExpr(
        f"{2**70 + 1}BD AS expected_updates", "2L AS actual_updates"
    )
    monkeypatch.setattr(syncs, "plan_sync", lambda *inputs: counts_df)
    assert values(
        syncs.sync_validated(run, counts_df, counts_df).table("sync_counts"),
        "expected_update_count",
    ) == [2**70 + 1]


def test_sync_supports_custom_column_mapping(spark, run, warehouse):
    target = make_df(spark, "k bigint, link bigint", [(1, None), (2, 5)])
    source = make_df(spark, "id bigint", [(1,)])
    syncs.sync_validated(run, target, source, SyncMapping("k", "link", "id"))
    assert values(warehouse.read("customer_records"), "link") == [1, 5]

"""Scalability tests for skew handling, distributed row numbering and physical plans."""

from contextlib import nullcontext
from dataclasses import replace

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import desc, explode, lit, spark_partition_id

from closeout import Tables
from closeout.operators import joins, migration, numbering, policies, sync
from closeout.plans.group_closures import close_matrix
from closeout.queries.catalog import QUERIES
from closeout.queries.sql import load_sql_statements
from closeout.sources.scratch import materialize
from tests.support import (
    NOW,
    collect_multiset,
    query_duckdb,
    large_scale_joins,
    get_physical_plan,
    settings,
    count_shuffled_rows,
)

PARTITIONS = 16


@pytest.fixture
def shuffling(spark):
    options = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": str(PARTITIONS),
    }
    with settings(spark, options):
        yield


def make_skewed_df(spark):
    """Return a DataFrame where a third of the rows share one hot key and another third have a null key."""
    return spark.range(90_000).selectExpr(
        "id", "CASE pmod(id, 3) WHEN 0 THEN 4 WHEN 1 THEN id END AS key"
    )


def max_partition_fraction(df):
    partition_sizes = collect_multiset(df.select(spark_partition_id()))
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join_without_skew(spark, shuffling, how):
    df = make_skewed_df(spark)
    lookup_df = spark.range(0, 90_000, 2).selectExpr("id AS key", "-id AS value")
    unsalted_df = df.join(lookup_df, "key", how)
    salted_df = joins.lookup_join(df, lookup_df, "key", how, spread="id")
    assert collect_multiset(salted_df) == collect_multiset(unsalted_df)
    assert max_partition_fraction(unsalted_df) > 1 / 3
    assert max_partition_fraction(salted_df) < 2 / PARTITIONS


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_sparse_join_matches_plain_join(spark, shuffling, how):
    df = make_skewed_df(spark)
    lookup_df = spark.range(4, 90_000, 100).selectExpr("int(id) AS key", "-id AS value")
    assert collect_multiset(
        joins.sparse_join(df, lookup_df, "key", how, spread="id")
    ) == collect_multiset(df.join(lookup_df, "key", how))


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    candidate_df, unmatched_df = joins.split_by_bloom_filter(
        spark.range(200_000), "id", spark.range(0, 200_000, 100)
    )
    assert (
        2_000 <= candidate_df.count() < 2_500
        and unmatched_df.where("id % 100 = 0").isEmpty()
    )


def test_prefix_sums_and_unique_ids_are_correct_across_partitions(spark, shuffling):
    prefix_sums = numbering.with_exclusive_prefix_sum(
        spark.range(3_000).repartition(7), "before", "id", "id"
    )
    assert collect_multiset(prefix_sums) == {
        (n * (n - 1) // 2, n): 1 for n in range(3_000)
    }
    ids = collect_multiset(
        numbering.with_unique_id(
            spark.range(3_000).repartition(40), "number", above=99
        ),
        "number",
    )
    assert len(ids) == 3_000 and min(ids) == (100,)


def test_salting_balances_duplicate_rows_from_single_file(spark, shuffling, tmp_path):
    make_skewed_df(spark).select("key").coalesce(1).write.parquet(
        str(tmp_path / "copies")
    )
    df = spark.read.parquet(str(tmp_path / "copies"))
    lookup_df = spark.range(90_000).toDF("key")
    for join_fn in (joins.lookup_join, joins.sparse_join):
        salted_df = join_fn(
            df.where("key > 0"), lookup_df, "key", hot=joins.HotKeys(df, "key")
        )
        assert collect_multiset(salted_df) == collect_multiset(
            df.join(lookup_df, "key")
        )
        assert max_partition_fraction(salted_df) < 2 / PARTITIONS


def test_migrations_and_syncs_shuffle_only_changed_rows(spark, shuffling):
    def materialize_range(step, *columns):
        return materialize(spark.range(0, 20_000, step, 2).selectExpr(*columns)).rows

    date_exprs = (
        f"CAST(NULL AS TIMESTAMP_NTZ) AS {name}" for name in ("open_date", "close_date")
    )
    accounts = materialize_range(
        1,
        "string(id) AS account_number",
        "'MAIN' AS account_type",
        "'OPEN' AS status",
        *date_exprs,
        "id",
    )
    customers = materialize_range(
        1,
        "string(id) AS customer_number",
        "IF(id % 100 = 1, 'stale', string(id)) AS acct",
        "id",
    )
    account_map = materialize_range(
        100, "string(id) AS legacy_acct", "'new' || id AS new_acct"
    )
    feed = account_map.select("new_acct").limit(0)
    mappings = materialize(
        migration.classify_mappings(accounts, account_map, feed)
    ).rows
    sync_plan = materialize(
        sync.plan_sync(customers, accounts.selectExpr("account_number AS acct_number"))
    ).rows
    # A migration closes 200 rows and copies them.
    cases = [
        (400, migration.apply_migration(accounts, mappings, NOW)),
        (200, migration.close_and_open(accounts, account_map, feed, NOW)),
        (
            200,
            migration.repoint_customers(
                customers, migration.summarize_successors(mappings)
            ),
        ),
        (200, sync.apply_sync(customers, sync_plan)),
    ]
    for changed_count, df in cases:
        assert changed_count <= count_shuffled_rows(df, "id") < 1.25 * changed_count


def test_sync_does_not_shuffle_unchanged_rows_of_hot_key(spark, shuffling):
    columns = "'hot' AS customer_number", "IF(id < 7, NULL, 'hot') AS acct", "id"
    customers = materialize(spark.range(20_000).selectExpr(*columns)).rows
    sync_plan = materialize(
        sync.plan_sync(customers, spark.sql("SELECT 'hot' AS acct_number"))
    ).rows
    synced_df = sync.apply_sync(customers, sync_plan)
    assert count_shuffled_rows(synced_df, "id") == 7
    assert collect_multiset(synced_df, "acct", "outcome") == {
        ("hot", "UPDATED"): 7,
        ("hot", None): 19_993,
    }


def test_many_to_many_join_handles_skew_on_either_side(spark, shuffling):
    left = make_skewed_df(spark)
    right = make_skewed_df(spark).selectExpr(
        "id AS other", "IF(id = 4, 4, IF(key = 4, 7, key)) AS key"
    )
    salted_df = joins.many_to_many_join(left, right, "key")
    assert collect_multiset(salted_df) == collect_multiset(left.join(right, "key"))
    assert max_partition_fraction(salted_df) < 2 / PARTITIONS


def test_lookup_join_broadcasts_only_within_size_threshold(spark):
    df = spark.range(10**8).toDF("key")
    hot_keys = joins.HotKeys(spark.range(1), "id")
    assert "BroadcastHashJoin" in get_physical_plan(
        joins.lookup_join(df, spark.range(10).toDF("key"), "key", hot=hot_keys)
    )
    assert "Broadcast" not in get_physical_plan(
        joins.lookup_join(df, spark.range(10**7).toDF("key"), "key", hot=hot_keys)
    )


def test_small_request_list_filters_master_before_aggregation(spark, samples, tmp_path):
    tables = Tables(spark, samples / "sf0.01")
    accounts = tables.read("accounts")
    requests = tables.read("close_requests")
    all_decisions = policies.decide_matrix(
        accounts, requests, tables.read("account_holds")
    )
    assert get_physical_plan(all_decisions).count("Exchange") == 1
    assert (
        "struct<acct_number:string,acct_type:int,status:string>"
        in get_physical_plan(all_decisions)
    )

    requests.select("acct_number").limit(40).write.parquet(str(tmp_path / "short"))
    request_subset = spark.read.parquet(str(tmp_path / "short"))
    filtered_decisions = policies.decide_matrix(
        accounts, request_subset, tables.read("account_holds")
    )
    assert "LeftSemi" in get_physical_plan(filtered_decisions)
    assert collect_multiset(filtered_decisions) == collect_multiset(
        all_decisions.join(request_subset, "acct_number", "left_semi")
    )


@pytest.mark.parametrize(
    "name",
    [
        "close_tracked",
        "batch_verdicts",
        "hold_effects",
        "merge_conflicts",
        "recon_expected_actual",
        "undo_unfinished_runs",
        "migration_log",
        "close_and_open",
        "sync_preview",
        "sync_validated",
    ],
)
def test_scan_prefiltering_does_not_change_results(spark, dirty, monkeypatch, name):
    monkeypatch.setattr(joins, "SELECTIVE_SHARE", float("inf"))
    assert collect_multiset(QUERIES[name](spark, str(dirty))) == collect_multiset(
        query_duckdb(dirty, load_sql_statements()[name])
    )


def test_task_retries_do_not_affect_output_or_count_checks(
    spark, dirty, run, warehouse
):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    accounts, requests = (
        Tables(spark, dirty).read(name) for name in ("accounts", "close_requests")
    )
    baseline = close_matrix(replace(run, commit=False), accounts, requests)
    flaky_accounts = accounts.mapInArrow(fail_first_attempt, accounts.schema)
    for run_id, join_context in enumerate([nullcontext(), large_scale_joins(spark)]):
        with join_context:
            result = close_matrix(
                replace(run, id=run_id, reload=True), flaky_accounts, requests
            )
        assert collect_multiset(warehouse.read("accounts")) == collect_multiset(
            baseline.table("accounts")
        )
        assert collect_multiset(
            result.table("close_outcomes").drop("run_id")
        ) == collect_multiset(baseline.table("close_outcomes").drop("run_id"))


def test_row_numbers_are_consecutive_across_partitions(spark, shuffling):
    numbered_df = numbering.with_row_number(
        spark.range(5000).repartition(7), "position", desc("id")
    )
    assert len(numbered_df.inputFiles()) == PARTITIONS
    assert collect_multiset(numbered_df) == {(5000 - n, n): 1 for n in range(5000)}


def test_repeat_rows_distributes_copies_across_partitions(
    spark, shuffling, monkeypatch
):
    monkeypatch.setattr(numbering, "COPIES_PER_CHUNK", 10)
    counts = [0, 1, 10, 11, 20, 2005]
    copies = numbering.repeat_rows(
        spark.range(1).select(explode(lit(counts)).alias("n")), "n", "copy"
    )
    assert collect_multiset(copies) == {
        (n, copy_index): 1 for n in counts for copy_index in range(n)
    }
    assert max_partition_fraction(copies) < 2 / PARTITIONS


@pytest.mark.parametrize(
    "name",
    [
        "preview_changes",
        "batch_verdicts",
        "decide_group_errors",
        "policy_comparison",
        "group_profile",
        "find_orphans",
        "find_duplicates",
        "constraint_violations",
        "audit_master_drift",
        "run_status",
        "classify_mappings",
        "migration_preview",
        "migration_count_check",
        "sync_preview",
    ],
)
def test_plans_avoid_broadcasts_cross_joins_and_python_udfs(
    spark, samples, shuffling, name
):
    plan = get_physical_plan(QUERIES[name](spark, str(samples / "sf0.001")))
    for node in ("Broadcast", "CartesianProduct", "Python", "Pandas"):
        assert node not in plan


def test_time_filter_is_pushed_down_to_scan(spark, samples):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert "GreaterThanOrEqual(run_dt" in get_physical_plan(
            QUERIES["unfinished_audit"](spark, str(samples / "sf0.001"))
        )

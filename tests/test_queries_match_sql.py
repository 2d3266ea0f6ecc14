"""Test that every query with reference SQL returns the same results as that SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext

import pytest

from closeout.queries.catalog import QUERIES
from closeout.queries.sql import load_sql_statements
from tests.support import (
    collect_multiset,
    make_group_rows,
    query_duckdb,
    large_scale_joins,
    write_tables,
)

SQL_STATEMENTS = load_sql_statements()


@pytest.fixture(scope="module", params=["sample", "dirty", "empty"])
def tables(request):
    return request.param


@pytest.fixture(scope="module")
def folder(request, tables, samples):
    return samples / "sf0.01" if tables == "sample" else request.getfixturevalue(tables)


@pytest.fixture(scope="module")
def results(request, spark, tables, folder):
    """Run the selected queries concurrently, since a single query on small tables leaves most cores idle."""
    selected_queries = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }

    def run_query(name):
        return QUERIES[name](spark, str(folder)).toArrow()

    with (
        large_scale_joins(spark) if tables == "dirty" else nullcontext()
    ), ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_query, name) for name in sorted(selected_queries)}


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_reference_sql(results, tables, folder, name):
    actual = results[name].result()
    expected = query_duckdb(folder, SQL_STATEMENTS[name])
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    unexpected = collect_multiset(actual) - collect_multiset(expected)
    missing = collect_multiset(expected) - collect_multiset(actual)
    assert (
        not unexpected and not missing
    ), f"surplus {list(unexpected)[:3]}, missing {list(missing)[:3]}"
    assert tables == "empty" or actual.num_rows > 0


@pytest.mark.parametrize(
    ("name", "was_committed"),
    [
        ("close_set_based", "change_flag"),
        ("close_duplicate_guarded", "committed"),
        ("close_strict", "close_status <> 'ROLLBACK_ERROR'"),
        ("sync_validated", "committed"),
    ],
)
def test_committed_run_matches_reference_sql(spark, tmp_path, name, was_committed):
    groups = dict(a="M+", b="M+ S-", c="M- S- X+", d="M+ M+")
    clean_data_dir = write_tables(
        tmp_path,
        accounts=make_group_rows(**groups),
        close_requests=[(number,) for number in groups],
        customer_records=[("a", None), ("b", "b"), ("z", "a")],
    )
    result_df = QUERIES[name](spark, str(clean_data_dir))
    assert result_df.filter(was_committed).count() == result_df.count() > 0
    assert collect_multiset(result_df) == collect_multiset(
        query_duckdb(clean_data_dir, SQL_STATEMENTS[name])
    )

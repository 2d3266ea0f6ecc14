"""Test the column dictionary and sketch estimates against exact counts."""

import csv
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from closeout.operators import dialects, dictionary, quality, sketches
from closeout.plans import reports
from closeout.queries import audits, profiles
from closeout.sources.schemas import MASTER_TABLES, SCHEMAS
from tests.support import NOW, collect_multiset, make_df, query_duckdb, values


@pytest.fixture(params=["sample", "dirty", "empty"])
def folder(request, samples):
    return (
        samples / "sf0.1"
        if request.param == "sample"
        else request.getfixturevalue(request.param)
    )


def read_columns(data_dir, table):
    return pq.read_table(data_dir / f"{table}.parquet").to_pydict()


def is_within_tolerance(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def test_column_dictionary_matches_exact_statistics(spark, folder):
    expected = Counter()
    for table, schema in SCHEMAS.items():
        dtypes = dict(column.split() for column in schema.split(","))
        for ordinal, (name, column_values) in enumerate(
            read_columns(folder, table).items(), 1
        ):
            non_null_values = [value for value in column_values if value is not None]
            precision_and_scale = {"int": (10, 0), "bigint": (19, 0)}.get(
                dtypes[name], (None, None)
            )
            max_length = (
                max(map(len, non_null_values), default=None)
                if dtypes[name] == "string"
                else None
            )
            stats = (
                len(column_values),
                len(column_values) - len(non_null_values),
                max_length,
                len(set(non_null_values)) == len(column_values),
            )
            expected[
                table, name, ordinal, dtypes[name], *precision_and_scale, *stats
            ] += 1
    assert (
        collect_multiset(profiles.export_column_dictionary(spark, str(folder)))
        == expected
    )


def test_column_dictionary_of_arbitrary_table_is_exported_as_quoted_csv(spark, run):
    df = spark.range(3).selectExpr(
        'CAST(id AS DECIMAL(7, 2)) AS `prix.é "x"`', "array(1) AS value", "'ab' AS name"
    )
    result = reports.export_column_dictionary(run, {"odd": df})
    (csv_path,) = Path(result.locations["column_dictionary_csv"]).glob("*.csv")
    lines = csv_path.read_text(encoding="utf-8").splitlines()
    assert (
        lines[1] == '"odd","prix.é ""x""","1","decimal(7,2)","7","2","3","0","","true"'
    )
    assert [row["is_key"] for row in csv.DictReader(lines)] == [
        "true",
        "false",
        "false",
    ]


def test_column_cardinalities_are_within_five_percent(spark, folder):
    non_null_values = {
        (table, name): [value for value in column_values if value is not None]
        for table in MASTER_TABLES
        for name, column_values in read_columns(folder, table).items()
    }
    estimates = profiles.approx_column_cardinality(spark, str(folder)).collect()
    assert sorted(row[:2] for row in estimates) == sorted(non_null_values)
    for table, name, count, approx_distinct in estimates:
        assert approx_distinct <= count == len(non_null_values[table, name])
        assert is_within_tolerance(
            approx_distinct, len(set(non_null_values[table, name]))
        )


def test_audited_account_estimates_are_within_five_percent(spark, folder):
    levels = {
        "DAY": "run_dt::DATE",
        "MONTH": "date_trunc('month', run_dt)::DATE",
        "TOTAL": "NULL",
    }
    sql = " UNION ALL ".join(
        f"SELECT '{level}' AS l, {period_start} AS s, count(*) AS n, count(DISTINCT acct_number) AS d FROM close_audit"
        + ("" if level == "TOTAL" else " GROUP BY s")
        for level, period_start in levels.items()
    )
    exact_counts = {
        row[:3]: row[3] for row in collect_multiset(query_duckdb(folder, sql))
    }
    estimates = audits.approx_audited_accounts(spark, str(folder)).collect()
    assert len(estimates) == len(exact_counts)
    assert all(
        is_within_tolerance(row.approx_numbers, exact_counts[row[:3]])
        for row in estimates
    )


def assert_heavy_groups_accurate(estimates_df, accounts):
    exact_counts = {
        number: count
        for (number,), count in collect_multiset(
            accounts.dropna(subset="acct_number"), "acct_number"
        ).items()
    }
    total = sum(exact_counts.values())
    rows = estimates_df.collect()
    assert {row.acct_number for row in rows} >= {
        number for number in exact_counts if exact_counts[number] >= 0.001 * total
    }
    for row in rows:
        assert row.total_rows == total
        assert (
            exact_counts[row.acct_number]
            >= 0.0005 * total
            >= abs(row.approx_rows - exact_counts[row.acct_number])
        )


def test_heavy_group_estimates_are_within_error_bounds(spark, folder):
    accounts = spark.read.parquet(str(folder / "accounts.parquet"))
    assert_heavy_groups_accurate(
        profiles.approx_heavy_groups(spark, str(folder)), accounts
    )


def test_detects_heavy_groups_at_threshold_in_noisy_data(spark):
    # 300 account numbers have exactly 0.1% of the rows each, 201 have just under 0.05%, and the rest are unique.
    number_expr = """CASE WHEN pmod(id, 10) < 3 THEN 'heavy' || pmod(id DIV 10 * 3 + pmod(id, 10), 300)
                     WHEN pmod(id, 10) = 3 THEN 'light' || pmod(id DIV 10, 201) ELSE string(id) END"""
    accounts = spark.range(1_000_000, numPartitions=5).selectExpr(
        f"{number_expr} AS acct_number"
    )
    assert_heavy_groups_accurate(sketches.heavy_groups(accounts), accounts)


def test_normalize_accounts_supports_custom_dialect_mapping(spark):
    df = make_df(
        spark, "Account string, CloseDate timestamp_ntz", [("a", None), ("b", NOW)]
    )
    dialect = {
        "acct_number": "Account",
        "status": "IF(CloseDate IS NULL, 'ACTIVE', 'CLOSED')",
    }
    normalized_df = dialects.normalize_accounts(df, dialect)
    assert normalized_df.dtypes == list(dialects.CANONICAL_SCHEMA.items())
    assert values(normalized_df, "status", "acct_number") == ["ACTIVE", "CLOSED"]


def test_constraints_are_configurable(spark):
    df = make_df(
        spark,
        "id int, a string, b int",
        [(1, "xx", 1), (2, "xx", 1), (3, "x", None), (4, "x", None)],
    )
    violations_df = quality.constraint_violations(
        df, "id", ["a", "b"], "true", required=["b"], max_lengths={"a": 1}
    )
    assert set(collect_multiset(violations_df)) == {
        *((row_id, "a,b", "DUPLICATE_KEY", 2) for row_id in (1, 2)),
        *((row_id, "a", "TOO_LONG", 2) for row_id in (1, 2)),
        *((row_id, "b", "NULL_VALUE", None) for row_id in (3, 4)),
    }
    assert quality.constraint_violations(
        df, "id", ["id"], "true", required=[], max_lengths={}
    ).isEmpty()


def test_key_detection_handles_hash_collisions(spark, monkeypatch):
    monkeypatch.setattr(dictionary, "_HASH", "length")
    df = make_df(
        spark,
        "unique string, repeating string",
        [("a", "a"), ("b", "b"), ("cc", "cc"), ("dd", "cc")],
    )
    assert values(dictionary.column_dictionary({"table": df}), "is_key", "ordinal") == [
        True,
        False,
    ]

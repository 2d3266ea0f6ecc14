"""Tests for masked and synthetic data: format, distributions and determinism across partitionings."""

import re
from collections import Counter
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import translate

from closeout import Tables
from closeout.operators import masking, numbering, synthetic
from closeout.operators.groups import profile_groups
from closeout.plans import sample_data
from closeout.queries import samples as sample_queries
from tests.support import NOW, collect_multiset, make_df, master, values

TODAY = NOW.date()


def assert_uniform(observations, outcomes):
    """Assert that exactly the given outcomes occur, each within five standard deviations of its expected count."""
    counts = Counter(observations)
    expected_count = counts.total() / len(outcomes)
    assert set(counts) == set(outcomes)
    assert all(
        abs(count - expected_count) < 5 * expected_count**0.5
        for count in counts.values()
    )


def test_generated_ids_have_fixed_widths_and_uniform_digits(spark):
    ids = synthetic.generate_ids(spark, 20_000, seed=42).toArrow().to_pydict()
    assert ids["row_no"] == list(range(1, 20_001))
    for name, width in [("col1", 7), ("col2", 8), ("col3", 9), ("col4", 6)]:
        assert {len(value) for value in ids[name]} == {width}
        for position in range(width):
            assert_uniform(
                (value[position] for value in ids[name]),
                "0123456789"[position in (0, width - 1) :],
            )
    digit_pairs = [a + b for a in "123456789" for b in "123456789"]
    assert_uniform((a[0] + b[0] for a, b in zip(ids["col1"], ids["col2"])), digit_pairs)


def test_generated_accounts_satisfy_constraints(spark):
    rows = synthetic.generate_accounts(spark, 20_000, TODAY, seed=42).collect()
    for row in rows:
        assert re.fullmatch("[1-9][0-9]{6}", row.customer_number)
        assert row.create_date == row.open_date
        assert (row.close_date is None) == (row.status == 1)
        assert row.open_date <= row.modify_date == (row.close_date or row.open_date)
    days = [TODAY - timedelta(n) for n in range(30)]
    assert_uniform((row.status for row in rows), [1, 2])
    assert_uniform((row.open_date for row in rows), days)
    assert_uniform(
        (row.close_date for row in rows if row.close_date and row.open_date < days[4]),
        days[:5],
    )
    users = (user for row in rows for user in (row.create_user_id, row.modify_user_id))
    assert_uniform(users, [f"User{n}" for n in range(1000)])


def test_generated_rows_depend_on_seed_but_not_partitioning(spark, monkeypatch):
    def generate_rows(seed):
        return collect_multiset(
            synthetic.generate_ids(spark, 500, seed)
        ) + collect_multiset(synthetic.generate_accounts(spark, 500, TODAY, seed))

    baseline = generate_rows(42)
    monkeypatch.setattr(synthetic, "ROWS_PER_TASK", 7)
    assert generate_rows(42) == baseline
    assert not generate_rows(43) & baseline


def test_generates_one_distinct_request_per_customer_row(spark, monkeypatch):
    customers = make_df(
        spark,
        "customer_records",
        [("a",)] * 300 + [(None,)] * 30 + [("",)] * 30 + [("b",)],
    )
    requests = collect_multiset(synthetic.generate_requests(customers, 42))
    assert Counter(row[2] for row in requests) == {"a": 300, None: 30, "": 30, "b": 1}
    assert len({(row[0], row[1]) for row in requests}) == 361
    assert all(
        re.fullmatch(r"[1-9]\d{5} [1-9]\d{6} [1-9]\d{6}", f"{a} {b} {d}") and b != d
        for a, b, _, d in requests
    )
    monkeypatch.setattr(numbering, "COPIES_PER_CHUNK", 16)
    assert (
        collect_multiset(synthetic.generate_requests(customers.repartition(5), 42))
        == requests
    )


def test_masking_preserves_only_value_length(spark):
    texts = [
        None,
        "",
        " ",
        "😀é\n",
        *("x" * length for length in (13, 14, 15, 28, 29, 42, 43, 56, 30_000, 30_000)),
    ]
    df = make_df(
        spark,
        "id int, a string, b string",
        [(n, text, text) for n, text in enumerate(texts)],
    )
    masked_df = masking.mask_columns(df, ["a", "b"], 42, key="id")
    masked_a = values(masked_df, "a", "id")
    masked_b = values(masked_df, "b", "id")
    assert [len(value) for value in masked_a] == [len(text or "") for text in texts]
    assert_uniform(masked_a[-1], "0123456789")
    for other_digits in (masked_a[-2], masked_b[-1], masked_a[-1][14:]):
        assert_uniform(
            map("".join, zip(masked_a[-1], other_digits)),
            [f"{n:02}" for n in range(100)],
        )

    modified_df = df.withColumn("a", translate("a", "x", "y")).repartition(3)
    assert collect_multiset(
        masking.mask_columns(modified_df, ["a", "b"], 42, key="id")
    ) == collect_multiset(masked_df)
    assert collect_multiset(
        masking.mask_columns(df, ["a", "b"], 43, key="id")
    ) != collect_multiset(masked_df)
    with pytest.raises(ValueError):
        masking.mask_columns(df, ["a"], 42, key="a")


def test_csv_masking_preserves_header_and_leaks_no_fields(spark, run):
    # Synthetic extract lines, each mapped to the expected lengths of its four fields.
    lengths_by_line = {
        ' secret ,"se,""cret""",😀,,secret': (8, 9, 1, 0),
        "secret": (6, 0, 0, 0),
        'sec"ret,1,2,3': (0, 0, 0, 0),
        "": (0, 0, 0, 0),
    }
    rows = [
        ("x.csv", n, "extract", line)
        for n, line in enumerate(['"Branch",Ref', *lengths_by_line], 1)
    ]
    result = sample_data.mask_csv_files(
        run, make_df(spark, "inbound_lines", [*rows, ("y.csv", 2, "close", "secret")])
    )
    masked_rows = result.table("masked_lines").orderBy("line_no").collect()
    assert [row[3:] for row in masked_rows] == [(None,) * 4, *lengths_by_line.values()]

    part_files = sorted(Path(result.locations["masked_files"]).glob("*/part-*"))
    header, *data_lines = "".join(
        part_file.read_text() for part_file in part_files
    ).splitlines()
    assert header == '"Branch",Ref'
    for line, lengths in zip(data_lines, lengths_by_line.values(), strict=True):
        assert re.fullmatch(
            ",".join(f'"[0-9]{{{length}}}"' for length in lengths), line
        )


@pytest.mark.parametrize(
    ("query", "table", "condition"),
    [
        (sample_queries.mask_account_columns, "accounts", "true"),
        (sample_queries.mask_csv_files, "inbound_lines", "feed = 'extract'"),
        (sample_queries.generate_ids, "accounts", "true"),
        (sample_queries.generate_accounts, "accounts", "true"),
        (sample_queries.generate_requests, "customer_records", "true"),
        (sample_queries.fitted_test_accounts, "accounts", "true"),
    ],
)
def test_output_row_count_matches_input(spark, dirty, empty, query, table, condition):
    for data_dir in (dirty, empty):
        assert (
            query(spark, str(data_dir)).count()
            == Tables(spark, data_dir).read(table).filter(condition).count()
        )


def test_lookalike_matches_master_statistics_without_leaking_values(
    spark, samples, run
):
    source_df = Tables(spark, samples / "sf0.01").read("accounts")
    synthetic_df = sample_data.generate_lookalike(run, source_df).table(
        "lookalike_accounts"
    )
    assert synthetic_df.dtypes == source_df.dtypes
    assert values(synthetic_df, "acct_id") == list(range(1, source_df.count() + 1))

    profile_columns = (
        "total_rows",
        "active_rows",
        "closed_rows",
        "mains",
        "subs",
        "active_mains",
        "active_subs",
    )
    assert collect_multiset(
        profile_groups(synthetic_df), *profile_columns
    ) == collect_multiset(profile_groups(source_df), *profile_columns)

    predicates = [
        *(f"{name} IS NULL" for name in source_df.columns),
        *(
            "status = 'Active'",
            "status = 'FROZEN'",
            "acct_type = 3",
            "length(acct_number) = 10",
        ),
        *(
            "year(open_dt) < 2015",
            "year(closed_dt) < 2020",
            "closed_dt < open_dt",
            "modify_dt = closed_dt",
        ),
        *(
            "status = 'ACTIVE' AND closed_dt IS NOT NULL",
            "contains(customer_name, '\"')",
            "length(address) > 30",
        ),
    ]
    rate_exprs = [f"count_if({predicate}) / count(*)" for predicate in predicates]
    for predicate, synthetic_rate, source_rate in zip(
        predicates,
        synthetic_df.selectExpr(*rate_exprs).first(),
        source_df.selectExpr(*rate_exprs).first(),
    ):
        assert synthetic_rate == pytest.approx(
            source_rate, abs=0.06 * source_rate**0.5
        ), predicate
    assert synthetic_df.filter(
        f"greatest(open_dt, closed_dt, modify_dt) > '{NOW}'"
    ).isEmpty()

    for name in ("acct_number", "customer_name", "address", "modify_user"):
        assert set(
            collect_multiset(synthetic_df, name) & collect_multiset(source_df, name)
        ) <= {(None,), ("",)}

    repartitioned_result = sample_data.generate_lookalike(
        replace(run, id=2), source_df.repartition(5)
    )
    assert collect_multiset(
        repartitioned_result.table("lookalike_accounts")
    ) == collect_multiset(synthetic_df)


def test_lookalike_preserves_rare_anomalies_and_high_cardinality(spark, run):
    source_df = spark.range(200_000).selectExpr(
        "id AS acct_id",
        "string(id) AS acct_number",
        "int(3 + id % 5000) AS acct_type",
        "IF(id % 10000 = 0, 'ACTIVE ', 'ACTIVE') AS status",
        "repeat('n', IF(id % 10000 = 0, 500, 9)) AS customer_name",
        "IF(id % 10000 = 0, NULL, 'street') AS address",
    )
    result = sample_data.generate_lookalike(
        run, source_df.unionByName(master(spark), allowMissingColumns=True)
    )
    anomaly_predicates = (
        "status = 'ACTIVE '",
        "length(customer_name) = 500",
        "address IS NULL",
    )
    count_exprs = [
        *(f"count_if({predicate})" for predicate in anomaly_predicates),
        "count(DISTINCT acct_type)",
    ]
    *anomaly_counts, distinct_type_count = (
        result.table("lookalike_accounts").selectExpr(*count_exprs).first()
    )
    assert (
        all(8 <= count <= 36 for count in anomaly_counts)
        and distinct_type_count == 5_000
    )


def test_lookalike_scales_without_reusing_source_account_numbers(spark, run):
    source_df = master(
        spark,
        **{
            "1": "M+ S-",
            "2": "M+ S-",
            "3": "M+ S-",
            "4": "M+ S-",
            "5": "M+ S-",
            "6": "M+ S-",
        },
    )
    synthetic_df = sample_data.generate_lookalike(run, source_df, scale=3).table(
        "lookalike_accounts"
    )
    account_numbers = collect_multiset(synthetic_df, "acct_number")
    assert list(account_numbers.values()) == [2] * 18
    assert not account_numbers & collect_multiset(source_df, "acct_number")

"""Test account number pseudonymization and the masked tables used for closure test runs."""

import re
from collections import Counter
from dataclasses import replace
from pathlib import Path
from string import ascii_letters, digits

import pytest
from pyspark.sql.functions import col, concat_ws, length, substring

from closeout import CheckFailed, Tables, cli
from closeout.functions.stand_ins import Pseudonymizer
from closeout.operators.rehearsal import (
    PERSONAL_TEXT_COLUMNS,
    ROW_COUNT_COLUMNS,
    mask_tables,
)
from closeout.plans import group_closures, sample_data
from closeout.queries import samples
from closeout.queries.sql import load_sql_statements
from tests.support import (
    collect_multiset,
    make_df,
    query_duckdb,
    master,
    get_physical_plan,
    make_requests_df,
)

# Dummy secret for tests only.
SECRET = "correct horse battery staple"


def get_pseudonyms(spark, numbers, secret=SECRET):
    df = make_df(spark, "number string", [(number,) for number in numbers])
    return dict(
        collect_multiset(
            df.select("number", Pseudonymizer(secret).of(col("number")).alias("masked"))
        ).keys()
    )


def shape(number):
    return number and re.sub(
        "[a-z]", "a", re.sub("[A-Z]", "A", re.sub("[0-9]", "0", number))
    )


def test_pseudonymization_permutes_numbers_within_each_format(spark):
    format_domains = [
        list(digits),
        list(ascii_letters),
        [f"{n:03d}" for n in range(1000)],
    ]
    format_domains += [
        [f"{letter}-{digit}" for letter in ascii_letters for digit in digits]
    ]
    pseudonyms = get_pseudonyms(
        spark, [number for numbers in format_domains for number in numbers]
    )
    for numbers in format_domains:
        assert sorted(map(pseudonyms.get, numbers)) == sorted(numbers)
        assert sum(pseudonyms[number] == number for number in numbers) <= 6
    assert len({(ord(pseudonyms[digit]) - ord(digit)) % 10 for digit in digits}) > 2


def test_pseudonym_preserves_format_and_depends_only_on_number_and_secret(spark):
    long_numbers = [
        "0000000007",
        "9" * 23,
        "9" * 24,
        "9" * 25,
        "1234567890\n",
        "Ab-12 é٣😀\n9z",
        "9" * 51,
        "x7" * 2_000,
    ]
    pseudonyms = get_pseudonyms(spark, [*long_numbers, None, "", " ", "é😀", "7 "])
    assert all(
        shape(number) == shape(pseudonym) for number, pseudonym in pseudonyms.items()
    )
    assert get_pseudonyms(spark, long_numbers[::-1]).items() <= pseudonyms.items()
    rekeyed_pseudonyms = get_pseudonyms(spark, long_numbers, "another made-up secret")
    assert all(
        len({number, pseudonyms[number], rekeyed_pseudonyms[number]}) == 3
        for number in long_numbers
    )
    with pytest.raises(ValueError, match="secret"):
        Pseudonymizer("")


@pytest.mark.parametrize("ending", ["", "-X"])
def test_single_digit_change_produces_uncorrelated_pseudonym(spark, ending):
    originals = [f"{n * 7919:010d}{ending}" for n in range(1000)]
    variants = [
        f"{n[: i % 10]}{(int(n[i % 10]) + 1) % 10}{n[i % 10 + 1 :]}"
        for i, n in enumerate(originals)
    ]
    pseudonyms = get_pseudonyms(spark, originals + variants)
    for position in range(10):
        delta_counts = Counter(
            (int(pseudonyms[a][position]) - int(pseudonyms[b][position])) % 10
            for a, b in zip(originals, variants)
        )
        assert (
            len(delta_counts) == 10
            and 60 < min(delta_counts.values())
            and max(delta_counts.values()) < 145
        )


def test_export_query_lists_source_row_counts_per_account_number(spark, dirty):
    actual = samples.export_rehearsal_tables(spark, str(dirty)).toArrow()
    source_counts = [
        collect_multiset(
            Tables(spark, dirty).read(name).dropna(subset="acct_number"), "acct_number"
        )
        for name in ROW_COUNT_COLUMNS
    ]
    expected = {
        (*number, *(counts[number] for counts in source_counts)): 1
        for number in sum(source_counts, Counter())
    }
    assert actual.column_names == [
        "acct_number",
        "masked_number",
        *ROW_COUNT_COLUMNS.values(),
    ]
    assert collect_multiset(actual.drop("masked_number")) == expected
    assert len(collect_multiset(actual, "masked_number")) == len(expected)


def test_export_masks_sensitive_values_and_preserves_closure_outcomes(
    spark, dirty, warehouse, tmp_path
):
    (tmp_path / "secret.txt").write_text(f"--secret\n{SECRET}\n")
    command = [
        "run",
        "export_rehearsal_tables",
        "--input",
        str(dirty),
        "--warehouse",
        warehouse.root,
    ]
    assert (
        cli.main([*command, "--run-id", "99", "--commit", f"@{tmp_path}/secret.txt"])
        == 0
    )
    export_dir = Path(warehouse.path(warehouse.newest("rehearsal_tables")))
    assert {path.name for path in export_dir.iterdir()} == {
        f"{name}.parquet" for name in ROW_COUNT_COLUMNS
    }
    assert not any(
        SECRET.encode() in path.read_bytes()
        for path in Path(warehouse.root).rglob("*")
        if path.is_file()
    )

    source_dfs, masked_dfs = (
        [Tables(spark, data_dir).read_as_stored(name) for name in ROW_COUNT_COLUMNS]
        for data_dir in (dirty, export_dir)
    )
    for source_df, masked_df in zip(source_dfs, masked_dfs):
        lengths = {
            name: length(name)
            for name in ("acct_number", *PERSONAL_TEXT_COLUMNS)
            if name in source_df.columns
        }
        assert masked_df.dtypes == source_df.dtypes and collect_multiset(
            masked_df.withColumns(lengths)
        ) == collect_multiset(source_df.withColumns(lengths))
    assert (
        masked_dfs[0]
        .filter(concat_ws("", *PERSONAL_TEXT_COLUMNS).rlike("[^0-9]"))
        .isEmpty()
    )
    outcomes_df = group_closures.close_matrix(
        samples.create_run(spark), *masked_dfs
    ).table("close_outcomes")
    expected = query_duckdb(dirty, load_sql_statements()["close_matrix"]).drop(
        "acct_number"
    )
    assert collect_multiset(outcomes_df, *expected.column_names) == collect_multiset(
        expected
    )


def test_masking_avoids_shuffles_and_python_udfs(spark, dirty):
    masked_tables = mask_tables(
        {name: Tables(spark, dirty).read(name) for name in ROW_COUNT_COLUMNS},
        Pseudonymizer(SECRET),
    )
    assert not any(
        token in get_physical_plan(df)
        for df in masked_tables.values()
        for token in ("Exchange", "Python", SECRET)
    )


def test_export_fails_on_pseudonym_collision_and_is_rejected_as_master(
    spark, run, warehouse, monkeypatch
):
    requests = make_requests_df(spark, "a1")
    holds = make_df(spark, "account_holds", [])
    group_closures.close_direct(run, master(spark, a1="M+", a2="M+"), requests)
    inputs = replace(run, id=2), warehouse.read("accounts"), requests, holds, SECRET
    with monkeypatch.context() as patch, pytest.raises(
        CheckFailed, match="2 numbers differ"
    ):
        patch.setattr(Pseudonymizer, "of", lambda self, value: substring(value, 1, 1))
        sample_data.export_rehearsal_tables(*inputs)
    assert not warehouse.has("rehearsal_tables")

    exported_tables = Tables(
        spark,
        sample_data.export_rehearsal_tables(*inputs).locations["rehearsal_tables"],
    )
    with pytest.raises(CheckFailed, match="current version"):
        group_closures.close_direct(
            replace(run, id=3), exported_tables.read_as_stored("accounts"), requests
        )

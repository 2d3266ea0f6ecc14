"""Compare query results on the sample tables with SQL and plain Python reference implementations."""

import re
from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest

from closeout.llm import queries, query_sql
from closeout.llm.words import WHITESPACE_WORD_PATTERN
from tests.llm.corpora import tokenize_words
from tests.support import collect_multiset


@pytest.fixture(scope="module")
def folder(samples):
    return str(samples / "sf0.001")


@pytest.fixture(scope="module")
def texts(folder):
    return {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{folder}/documents.parquet").to_pylist()
    }


@pytest.mark.parametrize(
    "name",
    ["similarity_components", "contamination", "nearest_vectors", "collocations"],
)
def test_query_matches_reference_sql(spark, samples, name):
    folder = samples / "sf0.01"
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark", "embeddings"):
            connection.read_parquet(str(folder / f"{table}.parquet")).create_view(table)
        expected = connection.sql(getattr(query_sql, name.upper())).to_arrow_table()
    actual = getattr(queries, name)(spark, str(folder)).toArrow()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert collect_multiset(actual) == collect_multiset(expected)


def test_source_mix_allocates_full_word_budget_and_caps_copies_at_three(
    spark, folder, texts
):
    rows = queries.source_mix(spark, folder).collect()
    word_counts = {
        doc_id: len(tokenize_words(text, WHITESPACE_WORD_PATTERN))
        for doc_id, text in texts.items()
    }
    assert {row.doc_id: row.size for row in rows} == word_counts
    assert sum({row.source: row.target for row in rows}.values()) == pytest.approx(
        sum(row.size for row in rows)
    )
    assert all(row.taken <= 3 * row.size for row in rows)


def test_deduplicated_lines_are_unique(spark, folder, texts):
    rows = queries.deduplicated_lines(spark, folder).collect()
    assert {row.doc_id: row.n_lines for row in rows} == {
        doc_id: text.count("\n") + 1 for doc_id, text in texts.items()
    }
    line_counts = Counter(
        line for row in rows for line in row.text.split("\n") if line.strip()
    )
    assert set(line_counts.values()) == {1} and 0 < sum(
        row.n_removed for row in rows
    ) < len(line_counts)


def test_every_document_is_in_one_shard(spark, folder, texts):
    doc_sizes = collect_multiset(
        queries.shards(spark, folder).dropna(), "doc_id", "n_bytes"
    )
    assert doc_sizes == {
        (doc_id, len(text.encode())): 1 for doc_id, text in texts.items()
    }


def test_section_token_counts_sum_to_document_total(spark, folder, texts, tokenizer):
    totals = queries.section_tokens(spark, folder).groupBy("doc_id").sum("n_tokens")
    assert dict(totals.collect()) == {
        doc_id: len(tokenizer.encode(text).ids) for doc_id, text in texts.items()
    }

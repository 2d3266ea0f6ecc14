"""Test per-section token attribution against character offsets from a reference tokenizer."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import col, expr

from closeout.llm.token_counts import count_tokens, join_fields, title_and_body
from tests.llm.corpora import make_corpus_df, sort_rows, collect_sorted, table

FIELDS = ["title", "summary", "body"]
RULES = {
    "first": min,
    "last": max,
    "majority": lambda field_indices: Counter(field_indices).most_common(1)[0][0],
}


def brute_force(tokenizer, records, rule):
    for doc_id, *values in records:
        char_to_field = [
            index for index, value in enumerate(values) for _ in value or ""
        ]
        offsets = tokenizer.encode(
            "".join(value or "" for value in values), add_special_tokens=False
        ).offsets
        tokens = [
            (
                RULES[rule](char_to_field[start:end]),
                char_to_field[start] != char_to_field[end - 1],
            )
            for start, end in offsets
        ]
        for index, field in enumerate(FIELDS):
            crossing_flags = [
                is_crossing for section, is_crossing in tokens if section == index
            ]
            yield doc_id, field, len(crossing_flags), sum(crossing_flags), len(tokens)


@pytest.mark.parametrize("rule", RULES)
def test_field_token_counts_follow_attribution_rule(spark, vocabulary, tokenizer, rule):
    rng = Random(10)
    fragments = [
        "inter",
        "nation",
        "al",
        " the",
        " ",
        "\n",
        "é",
        "日本",
        "🙂",
        "<|endoftext|>",
        "a",
        "s",
    ]
    records = [
        (
            doc_id,
            *(
                "".join(rng.choices(fragments, k=rng.randrange(4))) or None
                for _ in FIELDS
            ),
        )
        for doc_id in range(300)
    ]
    documents_df = join_fields(
        table(spark, "doc_id long, title string, summary string, body string", records),
        FIELDS,
        "",
    )
    counts_df = count_tokens(documents_df, col("sections"), vocabulary, rule)
    expected = sort_rows(brute_force(tokenizer, records, rule))
    assert (
        collect_sorted(
            counts_df, "doc_id", "section", "n_tokens", "n_crossing", "doc_tokens"
        )
        == expected
    )
    assert any(n_crossing for *_, n_crossing, _ in expected)


def test_edge_case_documents_have_title_and_body_sections(spark, vocabulary):
    rows = [
        (1, "Hello world. Next one"),
        (1, "Hello world. Next one"),
        (2, None),
        (3, "word " * 300_000),
        (None, ""),
    ]
    counts_df = count_tokens(
        make_corpus_df(spark, rows), title_and_body(col("text")), vocabulary
    )
    assert collect_sorted(
        counts_df, "doc_id", "section_no", "end", "n_tokens", "n_crossing"
    ) == [
        *[(1, 0, 13, 3, 0)] * 2,
        *[(1, 1, 21, 2, 1)] * 2,
        (2, 0, 0, 0, 0),
        (2, 1, 0, 0, 0),
        (3, 0, 1_500_000, 300_001, 0),
        (3, 1, 1_500_000, 0, 0),
        (None, 0, 0, 0, 0),
        (None, 1, 0, 0, 0),
    ]


def test_sections_are_normalized_to_cover_full_text(spark, vocabulary):
    sections = expr(
        "IF(doc_id = 1, array(struct('late', 99), NULL, struct('second', 3)), NULL)"
    )
    counts_df = count_tokens(
        make_corpus_df(spark, [(1, "one two"), (2, "one two")]), sections, vocabulary
    )
    assert collect_sorted(
        counts_df, "doc_id", "start", "end", "section", "n_tokens"
    ) == [
        (1, 0, 3, None, 1),
        (1, 3, 7, "second", 1),
        (1, 7, 7, "late", 0),
        (2, 0, 7, None, 2),
    ]
    assert count_tokens(make_corpus_df(spark, []), sections, vocabulary).count() == 0


@pytest.mark.parametrize(
    "blank, count", [(" ", 1_100_000), ("\n", 600_001), ("\n", 1_100_001)]
)
def test_long_whitespace_runs_are_encoded_exactly(vocabulary, tokenizer, blank, count):
    text = f"It's a {blank * count}b, é 12."
    assert (
        vocabulary.encode(text).tolist()
        == tokenizer.encode(text, add_special_tokens=False).ids
    )
    assert vocabulary.decode(vocabulary.encode(text)) == text

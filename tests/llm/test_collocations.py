"""Test the window rollup used for collocation mining against brute-force n-gram counts."""

import re
from collections import Counter
from fractions import Fraction
from random import Random

from pyspark.sql.functions import lit

from closeout.llm import collocations, ranking
from closeout.llm.collocations import count_phrases, mine_collocations
from tests.llm.corpora import sort_rows, collect_sorted, table, tokenize_words
from tests.support import get_physical_plan

COLUMNS = "lang", "rank", "phrase", "a", "l", "r", "n", "score"


def make_texts_df(spark, rows):
    return table(spark, "text string, lang string", rows)


def prose():
    """Generate synthetic texts with fixed phrases, one hot word (about a third of the draws), and edge cases."""
    rng = Random(12)
    fragments = ["the"] * 8 + [
        "New York",
        "new york city",
        "as well as",
        "a b c d e f",
        "É",
        "é",
        "𠀀 ￿",
        "x\0y",
        *"pqrs",
    ]
    separators = [" "] * 12 + ["\t", "  ", ". ", ",", "\n", "\v", "?", "-"]
    rows = [
        (
            "".join(
                rng.choice(fragments) + rng.choice(separators)
                for _ in range(rng.randrange(40))
            ),
            lang,
        )
        for lang in ["en", "en", "de", None, "und", ""] * 25
    ]
    return [
        *rows,
        rows[0],
        (None, "en"),
        ("", "blank"),
        (" .,", "blank"),
        ("once", "rare"),
        ("la " * 3_000, "long"),
    ]


def count_ngrams(rows, max_words):
    counts = Counter()
    for text, lang in rows:
        for segment in re.split("[.,;:!?\n-\r]", text or ""):
            words, lang = tokenize_words(segment, "[^ \t]+"), (
                "und" if lang is None else lang
            )
            for size in range(max_words + 1):
                counts.update(
                    (lang, *words[start : start + size])
                    for start in range(len(words) - max(size, 1) + 1)
                )
    return counts


def brute_force(rows, max_words, min_count, absorption, top_k):
    counts = count_ngrams(rows, max_words)
    for lang in {key[0] for key in counts}:
        freq = {key[1:]: count for key, count in counts.items() if key[0] == lang}
        candidates, scored = [
            words for words in freq if len(words) > 1 and freq[words] >= min_count
        ], []
        for words in candidates:
            phrase_count, size = freq[words], len(words)
            longer_phrases = (
                other
                for other in candidates
                if len(other) > size
                and freq[other] >= Fraction(absorption) * phrase_count
            )
            if not any(
                other[start : start + size] == words
                for other in longer_phrases
                for start in range(max_words)
            ):
                splits = ((k, freq[words[:k]], freq[words[k:]]) for k in range(1, size))
                score, _, *split_counts = min(
                    (1000 * phrase_count * freq[()] // (left * right), k, left, right)
                    for k, left, right in splits
                )
                scored.append(
                    (-score, -phrase_count, " ".join(words).encode(), *split_counts)
                )
        for rank, (score, phrase_count, phrase, *split_counts) in enumerate(
            sorted(scored)[:top_k], 1
        ):
            yield lang, rank, phrase.decode(), -phrase_count, *split_counts, freq[
                ()
            ], -score


def test_collocations_match_brute_force(spark):
    result_df = mine_collocations(make_texts_df(spark, prose()), min_count=4)
    expected = sort_rows(brute_force(prose(), 5, 4, 1, 2000))
    assert collect_sorted(result_df, *COLUMNS) == expected and len(expected) > 100


def test_matches_brute_force_with_large_table_plans_and_custom_parameters(
    spark, no_broadcasts, monkeypatch
):
    monkeypatch.setattr(ranking, "MERGE_FAN_IN", 2)
    result_df = mine_collocations(
        make_texts_df(spark, prose()), max_words=4, min_count=3, absorption=0.5, top=7
    )
    assert collect_sorted(result_df, *COLUMNS) == sort_rows(
        brute_force(prose(), 4, 3, 0.5, 7)
    )


def test_hot_prefixes_and_multi_pass_partitioning_preserve_counts(spark, monkeypatch):
    for name, value in {
        "SAMPLE_STEP": 2,
        "BUCKET_WINDOWS": 300,
        "FAN_OUT": 4,
        "SLICE_BYTES": 2_000,
    }.items():
        monkeypatch.setattr(collocations, name, value)
    result_df = count_phrases(make_texts_df(spark, prose()), min_count=3)
    ngram_counts = count_ngrams(prose(), 5).items()
    expected = (
        (lang, " ".join(words), len(words), n)
        for (lang, *words), n in ngram_counts
        if n >= 3 or not words
    )
    assert collect_sorted(result_df, "lang", "phrase", "size", "times") == sort_rows(
        expected
    )
    assert get_physical_plan(result_df).count(
        "Expand"
    ) == 1 and "Generate" not in get_physical_plan(result_df)


def test_scores_are_exact_when_products_exceed_64_bits(spark, monkeypatch):
    total_words = 10**16 + 1
    left_count = 3 * 10**12 + 7
    right_count = 10**13 + 9
    phrase_count = 10**12 + 3
    rows = [
        ("", 0, total_words),
        ("x", 1, left_count),
        ("y", 1, right_count),
        ("x y", 2, phrase_count),
    ]
    counts_df = spark.createDataFrame(
        rows, "phrase string, size int, times long"
    ).withColumn("lang", lit("en"))
    monkeypatch.setattr(
        collocations, "count_phrases", lambda *args, **kwargs: counts_df
    )
    score = 1000 * phrase_count * total_words // (left_count * right_count)
    assert collect_sorted(mine_collocations(counts_df), *COLUMNS) == [
        ("en", 1, "x y", phrase_count, left_count, right_count, total_words, score)
    ]


def test_empty_input_returns_no_collocations(spark):
    assert mine_collocations(make_texts_df(spark, [])).collect() == []

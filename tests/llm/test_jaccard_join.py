"""Check the signature-tree join against a brute-force all-pairs comparison."""

from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from closeout.llm import jaccard_join, postings, shingle_sets
from closeout.llm.jaccard_join import drop_near_duplicates, find_jaccard_components
from closeout.llm.shingle_sets import ShingleSets
from closeout.llm.signature_tree import similar_pairs
from closeout.llm.words import WHITESPACE_WORD_PATTERN
from tests.llm.corpora import (
    make_corpus_df,
    sort_rows,
    collect_sorted,
    random_words,
    tokenize_words,
)

COLUMNS = "doc_id", "n_shingles", "component_id", "n_links"


def shingles(text, width):
    words = tokenize_words(text, WHITESPACE_WORD_PATTERN)
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width, 0) + 1)
        if words
    }


def brute_force(rows, width, threshold):
    sets = [shingles(text, width) for _, text in rows]
    components, link_counts = [doc_id for doc_id, _ in rows], [0] * len(rows)
    for a, b in combinations(
        [n for n, (doc_id, _) in enumerate(rows) if doc_id is not None and sets[n]], 2
    ):
        overlap = len(sets[a] & sets[b])
        if overlap >= threshold * (len(sets[a]) + len(sets[b]) - overlap):
            link_counts[a], link_counts[b] = link_counts[a] + 1, link_counts[b] + 1
            min_id, max_id = sorted((components[a], components[b]))
            components = [
                min_id if component == max_id else component for component in components
            ]
    return sort_rows(
        zip((doc_id for doc_id, _ in rows), map(len, sets), components, link_counts)
    )


def families():
    """Return rows with chain- and star-shaped near-duplicate clusters, a dominant shared passage, and edge cases."""
    random, texts = Random(1), []
    passage = random_words(random, 60)
    for size in (5, 12, 30, 50, 80, 200, 6_000):
        words = random_words(random, size)
        for _ in range(6):
            texts.append(" ".join(words))
            words[random.randrange(size)] = random_words(random, 1)[0]
    texts += [
        " ".join(passage + random_words(random, random.randrange(25)))
        for _ in range(120)
    ]
    texts += [" ".join(random_words(random, 30, vocabulary=2)) for _ in range(60)]
    texts += [
        None,
        "",
        " \t\n",
        "one",
        "ONE",
        "É",
        "é",
        "a b",
        "a  b\n",
        "a\0b",
        "a b",
        "x" * 100_000,
    ] * 2
    ids = random.sample(range(-50, 5_000), len(texts))
    return [*zip(ids, texts), (ids[20], texts[20]), (None, texts[20]), (None, None)]


def test_components_and_link_counts_match_brute_force(spark):
    result = find_jaccard_components(
        make_corpus_df(spark, families()), shingle_words=4, threshold=0.85
    )
    assert collect_sorted(result, *COLUMNS) == brute_force(
        families(), 4, Fraction(85, 100)
    )


def test_small_subtrees_frequent_shingles_and_multipass_partitioning_preserve_results(
    spark, no_broadcasts, monkeypatch
):
    monkeypatch.setattr(postings, "FAN_OUT", 4)
    monkeypatch.setattr(shingle_sets, "SHINGLES_PER_BUCKET", 1_000)
    monkeypatch.setattr(shingle_sets, "SAMPLE_FRACTION", 0.5)
    result = find_jaccard_components(
        make_corpus_df(spark, families()), subtree_shingles=1_024
    )
    assert collect_sorted(result, *COLUMNS) == brute_force(
        families(), 5, Fraction(4, 5)
    )


def test_comparing_neighbouring_subtrees_first_preserves_components(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "FEW_SUBTREES", 2)
    monkeypatch.setattr(jaccard_join, "BLOCK_SUBTREES", 16)
    result = find_jaccard_components(
        make_corpus_df(spark, families()), count_links=False, subtree_shingles=64
    )
    assert collect_sorted(result, *COLUMNS[:3]) == sort_rows(
        row[:3] for row in brute_force(families(), 5, Fraction(4, 5))
    )


def test_boilerplate_texts_have_low_replication_across_subtrees(spark, monkeypatch):
    random = Random(3)
    original_traverse = jaccard_join._traverse
    replication_stats = []
    sentences = [" ".join(random_words(random, 12)) for _ in range(30)]
    texts = [random.sample(sentences, 8) for _ in range(800)]
    rows = list(
        enumerate(map(" ".join, texts + [[*text, "more"] for text in texts[:20]]))
    )

    def spy_traverse(texts, leaves, *options):
        replication_stats.append(
            leaves.selectExpr("sum(size(partners))", "count(DISTINCT subtree)").first()
        )
        return original_traverse(texts, leaves, *options)

    monkeypatch.setattr(jaccard_join, "_traverse", spy_traverse)
    result = find_jaccard_components(
        make_corpus_df(spark, rows), subtree_shingles=5_000
    )
    assert collect_sorted(result, *COLUMNS) == brute_force(rows, 5, Fraction(4, 5))
    ((n_replicas, n_subtrees),) = replication_stats
    assert n_subtrees > 10 and n_replicas < 1.5 * len(rows)


def test_keeps_one_row_per_component(spark):
    words = random_words(Random(2), 14)
    # A Jaccard similarity of 8/10 is exactly the threshold; 7/10 and 6/8 are below it.
    full_text, prefix, suffix = (
        " ".join(part) for part in (words, words[:12], words[3:])
    )
    rows = [
        (5, full_text),
        (3, prefix),
        (3, prefix),
        (4, suffix),
        (6, ""),
        (7, ""),
        (8, None),
        (None, "no id"),
    ]
    deduplicated = drop_near_duplicates(make_corpus_df(spark, rows))
    assert deduplicated.columns == make_corpus_df(spark, rows).columns
    assert collect_sorted(deduplicated, "doc_id", "text") == [
        (3, prefix),
        (4, suffix),
        (6, ""),
        (7, ""),
        (8, None),
    ]


def test_empty_table_has_no_components(spark):
    assert find_jaccard_components(make_corpus_df(spark, [])).count() == 0


def test_zero_threshold_raises(spark):
    with pytest.raises(ValueError):
        find_jaccard_components(make_corpus_df(spark, []), threshold=0)


@settings(deadline=None, database=None)
@given(
    st.lists(st.none() | st.text("abABé\0 \n", max_size=40), min_size=1),
    st.integers(1, 5),
)
def test_shingle_hashing_preserves_intersection_sizes(texts, width):
    hashed = ShingleSets.of(pa.array(texts, pa.string()), width)
    actual = [set(part) for part in np.split(hashed.tokens, hashed.offsets[1:-1])]
    expected = [shingles(text, width) for text in texts]
    assert [len(a & b) for a in actual for b in actual] == [
        len(a & b) for a in expected for b in expected
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(st.sets(st.integers(0, 9), min_size=1), min_size=2, max_size=40),
    st.integers(1, 10),
    st.data(),
)
def test_traversal_does_not_prune_similar_pairs(sets, tenths, data):
    split = data.draw(st.none() | st.integers(1, len(sets) - 1))
    threshold = Fraction(tenths, 10)
    tokens = np.array([token for members in sets for token in members], np.uint64)
    actual = similar_pairs(tokens, np.array(list(map(len, sets))), split, threshold)
    pairs = [
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if split is None or a < split <= b
    ]
    expected = [
        (a, b)
        for a, b in pairs
        if len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
    ]
    assert sorted(zip(*actual)) == expected

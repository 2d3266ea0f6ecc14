"""Compare the prefix-filtered join with a brute-force search for every n-gram at every position."""

from random import Random

from closeout.llm import decontamination
from closeout.llm.decontamination import drop_contaminated, find_contamination
from closeout.llm.words import ALPHANUMERIC_WORD_PATTERN
from tests.llm.corpora import (
    make_corpus_df,
    sort_rows,
    collect_sorted,
    random_words,
    table,
    tokenize_words,
)

COLUMNS = "doc_id", "n_words", "n_hit", "item_ids", "contaminated"


def benchmark(spark, items):
    return table(spark, "item_id long, text string", items)


def brute_force(rows, items):
    ngram_index = {}
    for item_id, text in items:
        words = tokenize_words(text, ALPHANUMERIC_WORD_PATTERN)
        for start in range(max(len(words) - 12, bool(words))):
            ngram_index.setdefault(tuple(words[start : start + 13]), set()).add(item_id)
    for doc_id, text in rows:
        words = tokenize_words(text, ALPHANUMERIC_WORD_PATTERN)
        hits = set()
        matched_ids = set()
        for start in range(len(words)):
            for end in range(start + 1, min(start + 13, len(words)) + 1):
                if tuple(words[start:end]) in ngram_index:
                    hits.update(range(start, end))
                    matched_ids |= ngram_index[tuple(words[start:end])]
        yield doc_id, len(words), len(hits), sorted(
            map(str, matched_ids - {None})
        ), 0 < 20 * len(hits) >= len(words)


def leaks():
    random = Random(3)
    texts = [
        random_words(random, size, 50)
        for size in (1, 2, 3, 7, 12, 13, 14, 40, 40, 40, 40)
    ] + [["la"] * 15]
    items = [(item_id, " ".join(words)) for item_id, words in enumerate(texts)]
    items += [
        items[7],
        (99, items[8][1]),
        (None, "Über-Größe naïve"),
        (50, None),
        (51, "?!"),
    ]
    rows = []
    for doc_id in range(150):
        words = random.choice(texts)[random.choice((0, 0, 1, 20)) :][
            : random.choice((12, 13, 99))
        ]
        parts = random_words(
            random, random.choice((0, 5, 240))
        ) + words * random.choice((1, 2))
        rows.append(
            (doc_id, random.choice((" ", ", ", "_\n")).join(parts).replace("w1", "W1"))
        )
    edge_cases = [
        (200, None),
        (201, ""),
        (None, items[9][1]),
        rows[0],
        (202, "Über größe NAïVE"),
        (203, "über größe naïve"),
    ]
    return [
        *rows,
        *edge_cases,
        (204, " ".join(random_words(random, 30_000) + texts[9])),
    ], items


def test_contamination_matches_brute_force(spark):
    rows, items = leaks()
    result = find_contamination(make_corpus_df(spark, rows), benchmark(spark, items))
    assert collect_sorted(result, *COLUMNS) == sort_rows(brute_force(rows, items))


def test_drops_contaminated_documents_without_broadcast(spark, no_broadcasts):
    rows, items = leaks()
    clean_ids = [
        (doc_id,)
        for doc_id, *_, flagged in brute_force(rows, items)
        if doc_id is not None and not flagged
    ]
    clean_df = drop_contaminated(make_corpus_df(spark, rows), benchmark(spark, items))
    assert clean_df.columns == make_corpus_df(spark, rows).columns
    assert collect_sorted(clean_df, "doc_id") == sort_rows(clean_ids)


def test_threshold_is_inclusive_and_ngrams_do_not_span_documents(spark):
    rows = [
        (1, "red fox" + " x" * 38),
        (2, "red fox" + " x" * 39),
        (3, "x red"),
        (4, "fox x"),
    ]
    result = find_contamination(
        make_corpus_df(spark, rows).orderBy("doc_id").coalesce(1),
        benchmark(spark, [(1, "Red fox")]),
    )
    expected = [(1, 2, True), (2, 2, False), (3, 0, False), (4, 0, False)]
    assert collect_sorted(result, "doc_id", "n_hit", "contaminated") == expected


def test_candidate_count_is_bounded_when_ngrams_share_a_prefix(spark, monkeypatch):
    random = Random(5)
    find_candidates = decontamination._candidates
    candidate_counts = []
    # A two-word vocabulary yields only eight shingles, so each is the prefix of hundreds of n-grams.
    rows = [(1, " ".join(random_words(random, 5_000, vocabulary=2)))]
    items = [(n, " ".join(random_words(random, 60, vocabulary=2))) for n in range(50)]

    def spy_candidates(*tables):
        candidate_counts.append(find_candidates(*tables).count())
        return find_candidates(*tables)

    monkeypatch.setattr(decontamination, "_candidates", spy_candidates)
    result = find_contamination(make_corpus_df(spark, rows), benchmark(spark, items))
    assert collect_sorted(result, *COLUMNS) == list(brute_force(rows, items))
    assert candidate_counts[0] <= 11 * 5_000


def test_empty_tables(spark):
    empty_benchmark_result = find_contamination(
        make_corpus_df(spark, [(1, "a b")]), benchmark(spark, [])
    )
    assert collect_sorted(empty_benchmark_result, *COLUMNS) == [(1, 2, 0, [], False)]
    assert (
        find_contamination(
            make_corpus_df(spark, []), benchmark(spark, [(1, "a")])
        ).count()
        == 0
    )

"""Check the CRF against a brute-force sum over all label sequences, and the classifier on held-out texts."""

from itertools import pairwise, product
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from closeout.llm import queries
from closeout.llm.batches import sizes_to_offsets
from closeout.llm.quality import classifier
from closeout.llm.quality.classifier import (
    drop_low_quality,
    fit_quality_model,
    score_quality,
)
from closeout.llm.quality.crf import fit_line_model, forward_backward
from closeout.llm.quality.features import extract_line_features
from tests.llm.corpora import make_corpus_df, collect_sorted, table


def prose(random):
    """Generate a synthetic prose sentence."""
    words = (
        "".join(random.choices("aeioulmnrst", k=random.randint(2, 8)))
        for _ in range(random.randint(6, 20))
    )
    return " ".join(words).capitalize() + "."


def junk(random):
    """Generate a synthetic line of spam and web boilerplate."""
    return " ".join(
        random.choices(
            ["BUY", "NOW!!!", "$$$", "|", ">>", "404", "###", "click"],
            k=random.randint(6, 30),
        )
    )


def make_labels_df(spark, rows):
    return table(spark, "doc_id long, quality long", rows)


def generate_training_texts(count):
    random = Random(13)
    return [
        (n, "\n".join((junk, prose)[n % 2](random) for _ in range(1 + n % 5)))
        for n in range(count)
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *generate_training_texts(200),
        (None, "no id"),
        (300, None),
        (301, ""),
        (302, "odd label"),
        (303, "no label"),
    ]
    labels = [(n, n % 2) for n in range(200)] + [
        (0, 0),
        (None, 1),
        (300, 1),
        (301, 1),
        (302, 7),
        (303, None),
        (999, 0),
    ]
    return fit_quality_model(make_corpus_df(spark, rows), make_labels_df(spark, labels))


def test_marginals_match_brute_force_enumeration():
    offsets = sizes_to_offsets(np.array([1, 2, 9, 1, 5]))
    emissions, transitions = np.random.default_rng(0).normal(0, 3, (2, offsets[-1]))
    transitions[offsets[:-1]] = 0
    marginals = forward_backward(emissions, transitions, offsets)
    log_partition = 0
    for start, stop in pairwise(offsets):
        labels = np.array(list(product((0, 1), repeat=stop - start)))
        unchanged = labels[:, 1:] == labels[:, :-1]
        weights = np.exp(
            labels @ emissions[start:stop] + unchanged @ transitions[start + 1 : stop]
        )
        assert marginals.good[start:stop] == pytest.approx(
            weights @ labels / weights.sum()
        )
        assert marginals.unchanged[start + 1 : stop] == pytest.approx(
            weights @ unchanged / weights.sum()
        )
        log_partition += np.log(weights.sum())
    assert marginals.log_partition == pytest.approx(log_partition)


def test_learns_label_from_next_line_features():
    features = np.random.default_rng(1).random((4_000, 2), np.float32)
    labels = np.roll(features[:, 0], -1) > 0.5
    offsets = np.arange(0, 2_001, 200)
    line_model = fit_line_model(features[:2_000], offsets, labels[:2_000], penalty=1.0)
    assert (
        np.mean((line_model.good(features[2_000:], offsets) > 0.5) == labels[2_000:])
        > 0.95
    )


def test_predicts_quality_of_held_out_documents(spark, samples):
    folder = str(samples / "sf0.01")
    scored = queries.quality_scores(spark, folder).join(
        queries.read(spark, folder, "labels"), "doc_id", "left"
    )
    rows = scored.collect()
    assert len(rows) == queries.read(spark, folder).count()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    for quality in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == quality
                    for row in rows
                    if row.held_out and row.quality == quality
                ]
            )
            > 0.9
        )


def test_mixed_text_score_is_fraction_of_characters_in_good_lines(spark, model):
    random = Random(14)
    lines = [
        make_line(random)
        for make_line in (prose, prose, junk, junk, junk, prose, prose, prose)
    ]
    (row,) = score_quality(
        make_corpus_df(spark, [(1, "\n".join(lines))]), model
    ).collect()
    assert (row.n_lines, row.bad_lines) == (8, [2, 3, 4])
    features, lengths, offsets = extract_line_features(pa.array([row.text]))
    assert row.score == pytest.approx(
        np.average(model.good(features, offsets), weights=list(map(len, lines)))
    )
    assert row.score == pytest.approx(1 - lengths[2:5].sum() / lengths.sum(), abs=0.02)


def test_handles_edge_case_rows_and_very_long_texts(spark, model):
    random = Random(15)
    good_line = prose(random)
    mostly_junk = "\n".join([good_line, *(junk(random) for _ in range(30_000))])
    rows = [
        (1, None),
        (2, ""),
        (3, "\n\n"),
        (4, good_line),
        (4, good_line),
        (None, good_line),
        (5, mostly_junk),
        (6, "𠀀\0\r\n" * 9),
    ]
    documents = make_corpus_df(spark, rows)
    scored = score_quality(documents, model)
    scores = collect_sorted(scored, "doc_id", "score")
    assert scored.columns == [*documents.columns, "n_lines", "bad_lines"]
    assert scores[:3] == [(1, 0), (2, 0), (3, 0)] and all(
        0 <= score <= 1 for _, score in scores
    )
    assert (
        scores[3][1] == scores[4][1] == dict(scores)[None] > 0.9
        and dict(scores)[5] < 0.05
    )
    filtered_df = drop_low_quality(documents.filter("NOT doc_id <=> 6"), model)
    assert filtered_df.columns == documents.columns and collect_sorted(
        filtered_df, "doc_id"
    ) == [(4,), (4,), (None,)]


def test_fit_uses_deduplicated_whole_texts_within_limits(
    spark, no_broadcasts, monkeypatch
):
    monkeypatch.setattr(
        classifier,
        "fit_line_model",
        lambda features, offsets, *args: np.diff(offsets).tolist(),
    )
    rows = [(n, f"{n % 40}\nb\nc") for n in range(120)] + [(120, "too long\n" * 99)]
    inputs = make_corpus_df(spark, rows), make_labels_df(
        spark, [(n, 1) for n in range(121)]
    )
    assert fit_quality_model(*inputs, max_lines=50) == [3] * 16
    assert len(fit_quality_model(*inputs, max_documents=30)) == 30
    assert sorted(fit_quality_model(*inputs)) == [3] * 40 + [100]


def test_empty_tables(spark):
    untrained_model = fit_quality_model(
        make_corpus_df(spark, []), make_labels_df(spark, [])
    )
    assert collect_sorted(
        score_quality(make_corpus_df(spark, [(1, "Any text.")]), untrained_model),
        "score",
    ) == [(0.5,)]
    assert score_quality(make_corpus_df(spark, []), untrained_model).collect() == []

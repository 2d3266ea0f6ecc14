"""Tests for language identification: held-out accuracy, rejection and Kneser-Ney smoothing."""

from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from closeout.llm import language_id, queries
from closeout.llm.language_id import (
    drop_unidentified,
    fit_language_models,
    identify_languages,
)
from tests.llm.corpora import make_corpus_df, collect_sorted, table

# Synthetic languages, each with its own set of syllables.
SYLLABLES = {
    "aa": "ka ki ko na mi to ra",
    "bb": "str ung ich ber sch ein",
    "cc": "ção nh ei ou ra lh",
    "unseen": "zyx vq wj",
}


def random_sentence(random, lang, n_words=40):
    return " ".join(
        "".join(random.choices(SYLLABLES[lang].split(), k=random.randint(1, 3)))
        for _ in range(n_words)
    )


@pytest.fixture(scope="module")
def labelled(spark):
    random = Random(7)
    rows = [
        (random_sentence(random, lang, random.randrange(5, 80)), lang)
        for lang in ("aa", "aa", "bb", "cc") * 60
    ]
    return table(
        spark,
        "text string, lang string",
        [*rows, rows[0], (None, "aa"), ("12", "digits"), ("zyx", None)],
    )


@pytest.fixture(scope="module")
def models(labelled):
    return fit_language_models(labelled)


def test_predicts_language_of_held_out_documents(spark, samples):
    folder = str(samples / "sf0.01")
    predictions = (
        queries.languages(spark, folder)
        .join(queries.read(spark, folder), "doc_id")
        .filter("held_out")
    )
    accuracy, rejection_rate = predictions.selectExpr(
        "avg(int(lang = lang_pred))", "avg(int(rejected))"
    ).first()
    assert accuracy > 0.98 and rejection_rate < 0.02


def test_rejects_unseen_languages_and_handles_edge_case_texts(spark, models):
    random = Random(8)
    mixed_text = (
        random_sentence(random, "aa", 2_000)
        + " "
        + random_sentence(random, "bb", 200_000)
    )
    texts = [
        random_sentence(random, "cc").upper(),
        mixed_text,
        random_sentence(random, "unseen"),
        "日本語の文 𠀀" * 9,
        None,
        "",
        "12 ?́",
    ]
    documents = make_corpus_df(spark, [*enumerate(texts), (None, texts[0])])
    predictions = {
        row.doc_id: row for row in identify_languages(documents, models).collect()
    }
    assert [predictions[n].lang_pred for n in (0, 1, None, 4, 5, 6)] == [
        "cc",
        "bb",
        "cc",
        "und",
        "und",
        "und",
    ]
    assert [predictions[n].score for n in (4, 5, 6)] == [
        0,
        0,
        0,
    ] and 0.99 < predictions[0].score <= 1
    assert {predictions[2].lang_pred, predictions[3].lang_pred} <= {"aa", "bb", "cc"}
    identified_df = drop_unidentified(documents, models)
    assert identified_df.columns == documents.columns and collect_sorted(
        identified_df, "doc_id"
    ) == [(0,), (1,), (None,)]


def test_embedded_alphanumeric_code_does_not_affect_prediction(models):
    # Dummy key used only in this test.
    key = "QZXJ7WVPY2FQDC2ZHJXW"
    plain, with_key, key_only = models.judge(
        pa.array(["kaki tora mina.", f"kaki {key} tora mina.", key])
    ).to_pylist()
    assert with_key == plain and not plain["rejected"]
    assert key_only["rejected"] and key_only["lang_pred"] in models.languages


def test_prediction_is_independent_of_other_texts_in_batch(models):
    texts = ["kaki", "", "strung.", None, "ra"]
    unbatched = [
        models.judge(pa.array([text], pa.string()))[0].as_py() for text in texts
    ]
    assert models.judge(pa.array(texts)).to_pylist() == unbatched


@pytest.mark.parametrize("context", ["kak", "zka", "zzz", "  k"])
def test_conditional_probabilities_sum_to_one(models, context):
    letters = sorted(set(" ".join(SYLLABLES[lang] for lang in models.languages))) + [
        "z"
    ]
    symbols = [
        [0 if letter == " " else ord(letter) + 1 for letter in context + last]
        for last in letters
    ]
    ngrams = np.array(symbols, ">u2").view(">u8").astype(np.uint64).ravel()
    assert np.exp2(-models._bits(models.orders[0], ngrams)).sum() == pytest.approx(
        1, abs=1e-5
    )


def reference_cross_entropy(training_texts, text, alphabet_size):
    """Compute interpolated Kneser-Ney cross-entropy with string n-grams, assuming lower-case, single-spaced words."""

    def extract_ngrams(words):
        return [f"   {words} "[start : start + 4] for start in range(len(words) + 1)]

    counts_by_order = [
        Counter(ngram for words in training_texts for ngram in extract_ngrams(words))
    ]
    for _ in range(3):
        counts_by_order.insert(0, Counter(ngram[1:] for ngram in counts_by_order[0]))

    def probability(ngram):
        if not ngram:
            return 1 / alphabet_size
        counts = counts_by_order[len(ngram) - 1]
        lower_order_prob = probability(ngram[1:])
        n1, n2 = (list(counts.values()).count(frequency) + 1 for frequency in (1, 2))
        discount = n1 / (n1 + 2 * n2)
        context_counts = [n for other, n in counts.items() if other[:-1] == ngram[:-1]]
        return (
            (
                max(counts[ngram] - discount, 0)
                + discount * len(context_counts) * lower_order_prob
            )
            / sum(context_counts)
            if context_counts
            else lower_order_prob
        )

    return -np.mean(np.log2(list(map(probability, extract_ngrams(text)))))


def test_models_match_reference_kneser_ney_on_capped_sample(labelled, no_broadcasts):
    capped_models = fit_language_models(labelled, max_texts=12)
    hashed_rows = (
        labelled.selectExpr("xxhash64(text)", "text", "lang")
        .dropna()
        .distinct()
        .collect()
    )
    for lang in ("aa", "bb", "cc"):
        training_texts = [row.text for row in sorted(hashed_rows) if row.lang == lang][
            :12
        ]
        text = random_sentence(Random(9), lang) + " q"
        prediction = capped_models.judge(pa.array([text]))[0].as_py()
        expected = reference_cross_entropy(training_texts, text, capped_models.alphabet)
        assert (prediction["lang_pred"], prediction["cross_entropy"]) == (
            lang,
            pytest.approx(expected, rel=1e-5),
        )


def test_fit_raises_instead_of_pruning_models_too_large_to_broadcast(
    labelled, monkeypatch
):
    monkeypatch.setattr(language_id, "MAX_NGRAMS", 150)
    with pytest.raises(ValueError, match="lower max_texts"):
        fit_language_models(labelled)


def test_breaks_ties_alphabetically_and_handles_empty_tables(spark):
    tied_models = fit_language_models(
        table(spark, "text string, lang string", [("kaki", "y"), ("kaki", "x")])
    )
    assert collect_sorted(
        identify_languages(make_corpus_df(spark, [(1, "kaki")]), tied_models),
        "lang_pred",
        "score",
    ) == [("x", 0.5)]
    empty_models = fit_language_models(table(spark, "text string, lang string", []))
    assert collect_sorted(
        identify_languages(make_corpus_df(spark, [(1, "kaki")]), empty_models),
        "lang_pred",
        "rejected",
    ) == [("und", False)]
    assert identify_languages(make_corpus_df(spark, []), tied_models).collect() == []

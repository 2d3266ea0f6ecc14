"""Language identification with one interpolated Kneser-Ney character model per language.

Spark counts all n-grams in a bounded sample of labelled texts. The smoothed models are stored as sorted arrays
of n-gram hashes and broadcast, and each text is assigned the language with the lowest cross-entropy in bits
per character. Texts are normalized to lowercase letters and word boundaries. Alphanumeric codes, such as keys,
hashes and part numbers, are language-neutral, so they are ignored unless the text has no other letters.
"""

import sys
import unicodedata
from dataclasses import dataclass, replace
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc, col, count, expr, xxhash64

from closeout.llm.batches import (
    map_texts,
    sizes_to_offsets,
    to_struct_array,
    make_text_udf,
)
from closeout.llm.ranking import top_n_per_group
from closeout.llm.rows import pack, unpack
from closeout.llm.words import hash_uint64
from closeout.operators.joins import sparse_join
from closeout.sources.scratch import materialize

UNDETERMINED = "und"
# An n-gram packs ORDER 16-bit symbols into one integer, with the last symbol in the lowest bits.
ORDER = 4
# One of this many folds of labelled texts is held out to calibrate the rejection threshold.
CALIBRATION_FOLDS = 10
# Text length at which the cross-entropy variance is twice that of a very long text.
SHORT_TEXT = 100
# Lower bound on the cross-entropy standard deviation, in bits, in case the calibration texts are very similar.
MIN_DEVIATION = 0.15
# Models with more n-grams than this are too large to broadcast and raise an error.
MAX_NGRAMS = 10_000_000

_CODE = "[A-Za-z]*[0-9][A-Za-z0-9]*"
_SYMBOL_BITS = 16
_BOUNDARY = 0
_VERDICT = "lang_pred string, score double, rejected boolean, cross_entropy double, n_symbols long"


class _NgramOrder(NamedTuple):
    """Lookup tables for one model order: discounted probabilities by n-gram and backoff weights by context."""

    ngram_hashes: np.ndarray
    probabilities: np.ndarray
    context_hashes: np.ndarray
    left_over: np.ndarray


@dataclass(frozen=True)
class LanguageModels:
    """Per-language n-gram models. ``usual`` holds each language's baseline cross-entropy on held-out texts.

    A long text is rejected if its cross-entropy exceeds the baseline by more than ``margin`` bits.
    """

    languages: list[str]
    orders: list[list[_NgramOrder]]
    alphabet: int
    usual: np.ndarray
    margin: float = np.inf

    def judge(self, texts: pa.Array) -> pa.StructArray:
        """Return the language prediction for each text."""
        ngrams, offsets, has_letter = _extract_ngrams(texts)
        encoded = pa.array(ngrams).dictionary_encode()
        indices = encoded.indices.to_numpy().astype(np.intp)
        lengths = np.diff(offsets)
        surprisals = (
            self._bits(orders, encoded.dictionary.to_numpy())
            for orders in self.orders or [[]]
        )
        entropies = (
            np.array(
                [np.add.reduceat(bits[indices], offsets[:-1]) for bits in surprisals]
            )
            / lengths
        )
        best_index = entropies.argmin(axis=0)
        min_entropy = entropies.min(axis=0)
        is_known = has_letter & bool(self.languages)
        # Adjacent characters are strongly correlated, so scale the evidence by the square root of the length.
        confidence = 1 / np.exp2((min_entropy - entropies) * np.sqrt(lengths)).sum(
            axis=0
        )
        is_outlier = min_entropy > self.usual[best_index] + self.margin * np.sqrt(
            1 + SHORT_TEXT / lengths
        )
        return to_struct_array(
            lang_pred=pa.array([*self.languages, UNDETERMINED]).take(
                np.where(is_known, best_index, len(self.languages))
            ),
            score=np.where(is_known, confidence, 0.0),
            rejected=~has_letter | is_outlier,
            cross_entropy=pa.array(min_entropy, mask=~is_known),
            n_symbols=lengths,
        )

    def _bits(self, orders: list[_NgramOrder], ngrams: np.ndarray) -> np.ndarray:
        """Return the surprisal in bits of each n-gram's last symbol, interpolating up from a uniform distribution."""
        probability = np.full(len(ngrams), 1 / self.alphabet)
        for length, order in enumerate(orders, 1):
            suffix = _ngram_suffix(ngrams, length)
            probability *= _look_up(
                order.context_hashes, order.left_over, suffix >> _SYMBOL_BITS, 1.0
            )
            probability += _look_up(
                order.ngram_hashes, order.probabilities, suffix, 0.0
            )
        return -np.log2(probability)


def fit_language_models(
    labelled: DataFrame, *, max_texts: int = 5_000, false_rejection_rate: float = 0.02
) -> LanguageModels:
    """Fit one model per language on the deduplicated rows with non-null ``text`` and ``lang``.

    Each model is trained on at most ``max_texts`` full texts, sampled by hash, with no n-gram pruning.
    The rejection threshold is calibrated on a 10% holdout, scored by models trained on the rest. By Cantelli's
    inequality, at most ``false_rejection_rate`` of such texts are rejected, for any cross-entropy distribution.
    Without calibration texts, no text containing a letter is rejected. Empty input yields no languages.
    """
    texts = _sample_texts(labelled, max_texts)
    counts, metrics = materialize(_count_ngrams(texts), ngrams="count(*)")
    if metrics["ngrams"] > MAX_NGRAMS:
        raise ValueError(
            f"Models of {metrics['ngrams']} n-grams are too large to broadcast; lower max_texts"
        )
    counts = counts.toArrow()
    models = _build_smoothed_models(counts, "total")
    calibration_models = _build_smoothed_models(counts, "without_aside")

    predictions = texts.filter("aside").select(
        "lang",
        _predict_language(texts.sparkSession, calibration_models).alias("verdict"),
    )
    correct = predictions.select("lang", "verdict.*").filter(
        "lang = lang_pred AND cross_entropy IS NOT NULL"
    )
    weight = f"n_symbols / (n_symbols + {SHORT_TEXT})"
    moments = (
        expr(f"sum({weight} * pow(cross_entropy, {power}))") for power in range(3)
    )
    language_stats = correct.groupBy("lang").agg(count("*"), *moments).collect()
    if not language_stats:
        return models
    means = {
        lang: total / weight_sum for lang, _, weight_sum, total, _ in language_stats
    }
    squared_deviations = sum(
        sum_squares - total * means[lang]
        for lang, _, _, total, sum_squares in language_stats
    )
    variance = squared_deviations / max(sum(row[1] - 1 for row in language_stats), 1)
    margin = np.sqrt(max(variance, MIN_DEVIATION**2) * (1 / false_rejection_rate - 1))
    baselines = [means.get(lang, max(means.values())) for lang in models.languages]
    # Round so that the result does not depend on Spark's floating-point summation order.
    return replace(models, usual=np.round(baselines, 6), margin=round(margin, 6))


def identify_languages(documents: DataFrame, models: LanguageModels) -> DataFrame:
    """Add ``lang_pred``, ``score``, ``rejected`` and ``cross_entropy``, based only on each row's full text.

    ``lang_pred`` is the best-fitting trained language, with ties broken by name. ``score``, from 0 to 1, is its
    confidence relative to the other languages. ``rejected`` is true if even that language fits too poorly.
    Null texts and texts without letters get ``und`` with score 0 and are rejected. If no language was trained,
    other texts also get ``und`` but are not rejected. Duplicate rows get the same prediction, input columns with
    the same names as the outputs are overwritten, and empty input yields empty output.
    """
    predictions = pack(
        documents, verdict=_predict_language(documents.sparkSession, models)
    ).select("row", "verdict.*")
    return unpack(predictions, "lang_pred", "score", "rejected", "cross_entropy")


def drop_unidentified(documents: DataFrame, models: LanguageModels) -> DataFrame:
    """Drop the rows that ``identify_languages`` rejects and return the rest unchanged."""
    return unpack(
        pack(
            documents, verdict=_predict_language(documents.sparkSession, models)
        ).filter("NOT verdict.rejected")
    )


def _predict_language(spark: SparkSession, models: LanguageModels) -> Column:
    broadcast_models = spark.sparkContext.broadcast(models)
    return make_text_udf(
        spark, lambda texts: broadcast_models.value.judge(texts), _VERDICT
    )(col("text").cast("string"))


def _sample_texts(labelled: DataFrame, max_texts: int) -> DataFrame:
    """Sample each language's lowest-hash distinct texts; ``aside`` flags the holdout. Only sampled texts are shuffled."""
    non_null = labelled.selectExpr(
        "string(text) AS text", "string(lang) AS lang"
    ).dropna()
    texts = non_null.withColumn("key", xxhash64("text"))
    join_keys = ["key", "lang"]
    sampled_keys = materialize(
        top_n_per_group(
            texts.select(join_keys).distinct(), "lang", [asc("key")], max_texts
        ).select(join_keys)
    ).rows
    sample = sparse_join(
        texts, sampled_keys, join_keys, "left_semi", spread="spark_partition_id()"
    )
    holdout_expr = f"pmod(key, {CALIBRATION_FOLDS}) = 0 AS aside"
    return materialize(sample.selectExpr("text", "lang", holdout_expr).distinct()).rows


def _count_ngrams(texts: DataFrame) -> DataFrame:
    """Count n-grams per language, over all texts (``total``) and excluding the holdout (``without_aside``)."""

    def count_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        partial_counts = []
        for group in (
            pa.table(batch)
            .group_by(["lang", "aside"], use_threads=False)
            .aggregate([])
            .to_pylist()
        ):
            in_group = pc.and_(
                pc.equal(batch["lang"], group["lang"]),
                pc.equal(batch["aside"], group["aside"]),
            )
            ngrams, offsets, has_letter = _extract_ngrams(
                batch["text"].filter(in_group)
            )
            unique_ngrams, frequencies = pc.value_counts(
                ngrams[np.repeat(has_letter, np.diff(offsets))].view(np.int64)
            ).flatten()
            labels = {
                name: pa.repeat(value, len(unique_ngrams))
                for name, value in group.items()
            }
            partial_counts.append(
                pa.record_batch(labels | {"ngram": unique_ngrams, "times": frequencies})
            )
        return pa.concat_batches(partial_counts)

    # Sort by language so that each batch produces far fewer partial count rows.
    counts = map_texts(
        texts.sortWithinPartitions("lang", "aside"),
        count_batch,
        "lang string, aside boolean, ngram long, times long",
    )
    return counts.groupBy("lang", "ngram").agg(
        expr("sum(times) AS total"), expr("sum(IF(aside, 0, times)) AS without_aside")
    )


def _build_smoothed_models(counts: pa.Table, count_column: str) -> LanguageModels:
    counts = counts.filter(pc.greater(counts[count_column], 0))
    languages = sorted(counts["lang"].unique().to_pylist())
    language_counts = (
        counts.filter(pc.equal(counts["lang"], lang)) for lang in languages
    )
    orders = [
        _fit_kneser_ney(
            rows["ngram"].to_numpy().view(np.uint64), rows[count_column].to_numpy()
        )
        for rows in language_counts
    ]
    symbols = np.unique(_ngram_suffix(counts["ngram"].to_numpy().view(np.uint64), 1))
    return LanguageModels(
        languages, orders, len(symbols) + 1, np.zeros(max(len(languages), 1))
    )


def _fit_kneser_ney(ngrams: np.ndarray, counts: np.ndarray) -> list[_NgramOrder]:
    """Return the smoothed tables for each order, unigrams first. Lower orders use continuation counts."""
    orders = []
    for length in range(ORDER, 0, -1):
        n_singletons = np.sum(counts == 1) + 1
        n_doubletons = np.sum(counts == 2) + 1
        discount = n_singletons / (n_singletons + 2 * n_doubletons)
        contexts, context_indices, n_successors = np.unique(
            ngrams >> _SYMBOL_BITS, return_inverse=True, return_counts=True
        )
        context_totals = np.bincount(context_indices, counts)
        probability_table = _sort_by_hash(
            ngrams, (counts - discount) / context_totals[context_indices]
        )
        backoff_table = _sort_by_hash(
            contexts, discount * n_successors / context_totals
        )
        orders.insert(0, _NgramOrder(*probability_table, *backoff_table))
        ngrams, counts = np.unique(
            _ngram_suffix(ngrams, length - 1), return_counts=True
        )
    return orders


def _ngram_suffix(ngrams: np.ndarray, length: int) -> np.ndarray:
    return ngrams & np.uint64(2 ** (_SYMBOL_BITS * length) - 1)


def _sort_by_hash(
    keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    hashes = hash_uint64(keys)
    order = np.argsort(hashes)
    return hashes[order], values[order].astype(np.float32)


def _look_up(
    hashes: np.ndarray, values: np.ndarray, keys: np.ndarray, default: float
) -> np.ndarray:
    key_hashes = hash_uint64(keys)
    indices = np.minimum(np.searchsorted(hashes, key_hashes), len(hashes) - 1)
    return np.where(hashes[indices] == key_hashes, values[indices], default)


def _extract_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the n-gram ending at each symbol, the per-text offsets, and a mask of texts containing a letter.

    Each run of characters other than letters and marks collapses to one word boundary. Texts are padded with
    boundaries at both ends, so every text has at least one n-gram and no n-gram spans two texts.
    """
    without_codes = pc.replace_substring_regex(texts, _CODE, " ")
    texts = pc.if_else(
        pc.match_substring_regex(without_codes, r"\pL"), without_codes, texts
    )
    padded = [
        f"{' ' * (ORDER - 1)}{(text or '').lower()} " for text in texts.to_pylist()
    ]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32).astype(
        np.intp
    )
    offsets = sizes_to_offsets(np.fromiter(map(len, padded), np.int64))
    symbol_table, is_letter = _build_symbol_table()
    symbols = symbol_table[code_points]
    has_letter = np.logical_or.reduceat(is_letter[code_points], offsets[:-1])

    in_word = symbols != _BOUNDARY
    score_mask = in_word | np.roll(in_word, 1)
    score_mask[offsets[1:][~has_letter] - 1] = True
    keep_mask = score_mask.copy()
    keep_mask[offsets[:-1, None] + np.arange(ORDER - 1)] = True
    stream = symbols[keep_mask].astype(">u2")
    windows = np.ndarray(len(stream) - ORDER + 1, ">u8", stream, strides=(2,)).astype(
        np.uint64
    )
    lengths = np.add.reduceat(score_mask, offsets[:-1], dtype=np.int64)
    return (
        windows[score_mask[keep_mask][ORDER - 1 :]],
        sizes_to_offsets(lengths),
        has_letter,
    )


@cache
def _build_symbol_table() -> tuple[np.ndarray, np.ndarray]:
    """Build symbol and is-letter lookup tables by code point. The rare code points beyond 16 bits wrap around."""
    characters = map(chr, range(sys.maxunicode + 1))
    categories = np.fromiter(
        map(unicodedata.category, characters), "S1", sys.maxunicode + 1
    )
    symbols = np.resize(np.arange(1, 2**_SYMBOL_BITS, dtype=np.uint16), len(categories))
    symbols[(categories != b"L") & (categories != b"M")] = _BOUNDARY
    return symbols, categories == b"L"

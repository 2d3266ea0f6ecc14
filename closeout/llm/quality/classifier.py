"""Fit the line model on labelled documents and score a corpus with it."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr

from closeout.llm.batches import (
    from_blobs,
    to_list_array,
    map_texts,
    sizes_to_offsets,
    positions_in_runs,
    to_struct_array,
    make_text_udf,
    to_blobs,
)
from closeout.llm.quality.crf import LineModel, fit_line_model
from closeout.llm.quality.features import FEATURES, extract_line_features
from closeout.llm.rows import pack, select_texts, unpack

THRESHOLD = 0.3
_VERDICT = "score double, n_lines long, bad_lines array<long>"


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_documents: int = 4_000,
    max_lines: int = 100_000,
    penalty: float = 3.0,
) -> LineModel:
    """Fit a model on the ``documents`` that have a ``quality`` of 0 or 1 in ``labels``, joined on ``doc_id``.

    Each line inherits its document's label. Training uses a sample, selected by text hash, of at most
    ``max_documents`` complete texts with at most ``max_lines`` lines in total; only their features are
    collected to the driver. ``penalty`` is the L2 regularization strength.

    Duplicate texts count once and take the majority label, with ties labelled good. Null or empty texts,
    null ids and other label values are ignored. With no training data, the model predicts 0.5 for every line.
    """
    texts_df = (
        select_texts(documents)
        .filter("text <> ''")
        .selectExpr("*", "xxhash64(text) AS key")
    )
    sample_df = _choose_sample(texts_df, labels, max_documents, max_lines)

    def featurize_batch(batch: pa.RecordBatch) -> dict:
        lines = extract_line_features(batch["text"])
        features = to_blobs(lines.offsets * len(FEATURES), lines.features.ravel())
        return {
            "key": batch["key"],
            "good": batch["good"],
            "n_lines": np.diff(lines.offsets),
            "features": features,
        }

    training_df = (
        texts_df.join(broadcast(sample_df), "key")
        .select("key", "good", "text")
        .distinct()
    )
    featurized = map_texts(
        training_df,
        featurize_batch,
        "key long, good boolean, n_lines long, features binary",
    )
    featurized = featurized.toArrow().sort_by("key")
    features = from_blobs(featurized["features"], np.float32).reshape(-1, len(FEATURES))
    line_counts = featurized["n_lines"].to_numpy()
    return fit_line_model(
        features,
        sizes_to_offsets(line_counts),
        np.repeat(featurized["good"].to_numpy(), line_counts),
        penalty,
    )


def score_quality(documents: DataFrame, model: LineModel) -> DataFrame:
    """Add ``score``, ``n_lines`` and ``bad_lines`` to every row, based only on its text.

    The score, from 0 to 1, is the expected fraction of the text's characters that are in good lines.
    ``bad_lines`` lists the zero-based indices of lines more likely bad than good. Lines are split on line feeds.

    A text that is null, empty or only line feeds scores 0. Texts are scored in full, regardless of length, and
    identical texts get identical scores. An empty input gives an empty result. Existing columns with the output
    names are overwritten.
    """
    scored_df = pack(
        documents, verdict=_predict_quality(documents.sparkSession, model)
    ).select("row", "verdict.*")
    return unpack(scored_df, "score", "n_lines", "bad_lines")


def drop_low_quality(
    documents: DataFrame, model: LineModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows whose ``score_quality`` score is at least ``threshold``, unchanged."""
    scored_df = pack(documents, verdict=_predict_quality(documents.sparkSession, model))
    return unpack(scored_df.filter(col("verdict.score") >= threshold))


def _choose_sample(
    texts_df: DataFrame, labels: DataFrame, max_documents: int, max_lines: int
) -> DataFrame:
    """Return the ``key`` and ``good`` label of each sampled text, without shuffling the text column."""
    quality_df = labels.selectExpr(
        "bigint(doc_id) AS doc_id", "try_cast(quality AS double) AS quality"
    )
    quality_df = (
        quality_df.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(expr("avg(quality) AS quality"))
    )
    n_lines_expr = (
        r"octet_length(text) - octet_length(replace(text, '\n')) + 1 AS n_lines"
    )
    labelled_df = texts_df.selectExpr("doc_id", "key", n_lines_expr).join(
        quality_df, "doc_id"
    )
    deduplicated_df = labelled_df.groupBy("key", "n_lines").agg(
        expr("avg(quality) >= 0.5 AS good")
    )
    candidates = deduplicated_df.orderBy("key").limit(max_documents).toArrow()
    keep_mask, remaining_lines = [], max_lines
    for line_count in candidates["n_lines"].to_pylist():
        keep_mask.append(line_count <= remaining_lines)
        remaining_lines -= line_count * keep_mask[-1]
    return texts_df.sparkSession.createDataFrame(
        candidates.filter(pa.array(keep_mask, pa.bool_())).select(["key", "good"])
    )


def _predict_quality(spark: SparkSession, model: LineModel) -> Column:
    def score_batch(texts: pa.Array) -> pa.StructArray:
        features, lengths, offsets = extract_line_features(texts)
        good_probs = model.good(features, offsets)
        starts = offsets[:-1]
        line_counts = np.diff(offsets)
        score = np.add.reduceat(good_probs * lengths, starts) / np.maximum(
            np.add.reduceat(lengths, starts), 1
        )
        bad_indices = np.flatnonzero(good_probs < 0.5)
        # Round off floating-point noise, which varies with a text's position in the matrix product.
        return to_struct_array(
            score=score.round(10),
            n_lines=line_counts,
            bad_lines=to_list_array(
                np.searchsorted(bad_indices, offsets),
                positions_in_runs(line_counts)[bad_indices],
            ),
        )

    return make_text_udf(spark, score_batch, _VERDICT)(col("text").cast("string"))

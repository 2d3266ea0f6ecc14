"""Mine triplets for contrastive training: an anchor, a same-label positive, and a different-label hard negative."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    expr,
    floor,
    lit,
    monotonically_increasing_id,
)

from closeout.llm.multi_index import IndexSizes
from closeout.llm.vectors import is_finite_vector, score_type
from closeout.llm.window_search import WindowSearch
from closeout.sources.scratch import materialize

_FULL_SCORE_RANGE = {
    "long": (-(2**63), 2**63 - 1),
    "double": (float("-inf"), float("inf")),
}


def mine_hard_negatives(
    anchors: DataFrame,
    corpus: DataFrame,
    *,
    positives: int = 5,
    negatives: int = 10,
    min_ratio: float = 0.3,
    max_ratio: float = 0.9,
    sizes: IndexSizes = IndexSizes(),
) -> DataFrame:
    """Return triplets as ``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    Both inputs need ``vec_id``, ``label`` and ``embedding`` columns. Rows are ranked by descending inner product
    with the anchor, with ties broken by id. Each anchor gets the top ``positives`` rows with its label, excluding
    itself. Each positive gets the top ``negatives`` rows with other labels that score between ``min_ratio`` and
    ``max_ratio`` times its score, with ``rank`` starting at 1. The upper bound excludes rows that are probably
    mislabelled. Fewer rows are returned if too few qualify, and none for a positive with a negative score.

    Results are identical to a brute-force search. An inverted multi-index covers every corpus row; only its
    codebooks are trained on a sample. If both inputs hold integers, scores and ratios are exact within the range
    of a long; otherwise they are doubles. Shorter vectors are treated as zero-padded, and labels are compared as
    strings. Rows with a null id, label or vector, or a null or non-finite component, are skipped. Anchors are
    deduplicated, while duplicate corpus rows are ranked separately. Other columns are ignored, and empty input
    returns no rows.
    """
    if min(positives, negatives) < 1 or not 0 <= min_ratio <= max_ratio <= 1:
        raise ValueError(
            "positives and negatives must be at least 1, and the ratios in order from 0 to 1"
        )
    dtype = score_type(anchors, corpus)
    index = WindowSearch(_prepare_labelled_vectors(corpus, dtype), sizes)
    anchors = (
        _prepare_labelled_vectors(anchors, dtype)
        .distinct()
        .withColumn("search_id", monotonically_increasing_id())
    )
    anchors = materialize(anchors).rows

    full_range = {
        name: array(lit(bound))
        for name, bound in zip(("lows", "highs"), _FULL_SCORE_RANGE[dtype])
    }
    top_positives = index.best(
        anchors.withColumns(full_range), positives, same_label=True
    )
    low, high = (
        col("score") * lit(Decimal(str(ratio))) for ratio in (min_ratio, max_ratio)
    )
    low, high = (ceil(low), floor(high)) if dtype == "long" else (low, high)
    score_ranges = top_positives.withColumns(
        {"low": low.cast(dtype), "high": high.cast(dtype)}
    ).filter("low <= high")
    by_anchor = score_ranges.groupBy("search_id").agg(
        expr("collect_list(struct(vec_id, score, low, high)) AS positives")
    )
    queries = materialize(anchors.join(by_anchor, "search_id")).rows

    bounded_queries = queries.selectExpr(
        *anchors.columns, "positives.low AS lows", "positives.high AS highs"
    )
    top_negatives = index.best(bounded_queries, negatives, same_label=False)
    return top_negatives.join(
        queries.selectExpr("search_id", "vec_id AS anchor_id", "positives"), "search_id"
    ).selectExpr(
        "anchor_id",
        "positives[window].vec_id AS positive_id",
        "rank",
        "vec_id AS negative_id",
        "positives[window].score AS positive_score",
        "score AS negative_score",
    )


def _prepare_labelled_vectors(df: DataFrame, dtype: str) -> DataFrame:
    valid_df = df.filter(
        col("vec_id").isNotNull()
        & col("label").isNotNull()
        & is_finite_vector(col("embedding"))
    )
    embedding_expr = f"CAST(embedding AS array<{dtype}>) AS embedding"
    return valid_df.selectExpr(
        "bigint(vec_id) AS vec_id", "string(label) AS label", embedding_expr
    )

"""Gradient-boosted trees over candidate spans, fitted on a bounded sample and applied as a single SQL expression."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, xxhash64

from closeout.llm.pii.candidates import (
    FEATURES,
    KINDS,
    with_span_offsets,
    generate_candidates,
)
from closeout.sources.scratch import materialize

# Number of cross-validation folds for calibration. Each fold is scored by trees fitted on the others.
CALIBRATION_FOLDS = 4
# Grid of thresholds searched during calibration.
THRESHOLDS = np.arange(5, 96) / 100
LEARNING_RATE = 0.6
# L2 regularization of leaf values, and the minimum gain required to split a node.
LEAF_PENALTY = 1.0
MIN_GAIN = 4.0


class Detector(NamedTuple):
    """A fitted PII detector. ``score`` is a SQL expression that maps the features to a probability.

    A kind without a threshold is never accepted. Both fields are plain data, so a detector can be serialized
    to JSON and reused on other corpora.
    """

    score: str
    thresholds: dict[str, float]


def fit_detector(
    labelled_df: DataFrame,
    *,
    max_examples: int = 100_000,
    miss_cost: float = 2.0,
    n_trees: int = 20,
    depth: int = 6,
) -> Detector:
    """Fit a detector on rows of ``(text, spans)``, where ``spans`` lists the ``(kind, start, end)`` of all PII.

    Uses at most ``max_examples`` distinct texts and as many distinct feature rows, both sampled by hash.
    A candidate is positive if it matches a span exactly and negative if it overlaps none; the rest are ignored.

    Each kind gets the threshold with the lowest out-of-fold cost, where a false negative costs ``miss_cost``
    false positives. If there is a ``family`` column, texts of the same family are held out together, so that
    thresholds account for unseen formats. If there are no candidates, as with an empty table, the detector
    adds no spans.
    """
    family_expr = (
        "coalesce(string(family), text)" if "family" in labelled_df.columns else "text"
    )
    fold_expr = f"double(pmod(xxhash64({family_expr}), {CALIBRATION_FOLDS})) AS fold"
    examples_df = labelled_df.selectExpr(
        "xxhash64(text) AS example",
        "text",
        "coalesce(spans, array()) AS spans",
        fold_expr,
    )
    sample_df = materialize(
        examples_df.dropDuplicates(["example"]).orderBy("example").limit(max_examples)
    ).rows
    repartitioned_df = sample_df.repartition(
        sample_df.sparkSession.sparkContext.defaultParallelism
    )
    label_counts_df = (
        with_span_offsets(generate_candidates(repartitioned_df), "example")
        .filter("NOT certain")
        .groupBy(*FEATURES, "fold")
        .agg(
            expr(
                "count_if(exists(spans, s -> s.kind = kind AND s.start = start AND s.end = `end`))"
            ),
            expr("count_if(NOT exists(spans, s -> s.start < `end` AND start < s.end))"),
        )
    )
    training_data = np.array(
        label_counts_df.orderBy(xxhash64(*FEATURES, "fold"))
        .limit(max_examples)
        .collect()
    )
    if not len(training_data):
        return Detector("0D", {})

    *columns, folds, positives, negatives = training_data.T
    features = dict(zip(FEATURES, columns))
    oof_scores = np.empty(len(training_data))
    booster = Booster(features, n_trees, depth)
    for is_held_out in folds == np.arange(CALIBRATION_FOLDS)[:, None]:
        oof_scores[is_held_out] = booster.fit(
            positives * ~is_held_out, negatives * ~is_held_out
        )[1][is_held_out]
    errors = np.where(
        oof_scores >= THRESHOLDS[:, None], negatives, miss_cost * positives
    )
    thresholds = {}
    for kind in KINDS:
        if positives @ features[f"is_{kind}"]:
            costs = errors @ features[f"is_{kind}"]
            thresholds[kind] = float(_middle_element(THRESHOLDS[costs == costs.min()]))
    return Detector(booster.fit(positives, negatives)[0], thresholds)


class Booster:
    """Gradient boosting with Newton steps on the logistic loss, over a fixed set of feature columns."""

    def __init__(self, features: dict[str, np.ndarray], n_trees: int, depth: int):
        self._names = list(features)
        self._n_trees = n_trees
        self._depth = depth
        self._values, bins = zip(
            *(np.unique(column, return_inverse=True) for column in features.values())
        )
        self._places, self._most_values = np.stack(bins), max(map(len, self._values))

    def fit(
        self, positives: np.ndarray, negatives: np.ndarray
    ) -> tuple[str, np.ndarray]:
        """Fit on per-row label counts. Return SQL for the positive-class probability, and its value for each row."""
        trees, margin = [], np.zeros(len(positives))
        for _ in range(self._n_trees):
            prob = 1 / (1 + np.exp(-margin))
            weight = positives + negatives
            tree, update = self._grow(
                self._places,
                positives - weight * prob,
                weight * prob * (1 - prob),
                self._depth,
            )
            margin += update
            trees.append(tree)
        return f"1 / (1 + exp(-({' + '.join(trees)})))", 1 / (1 + np.exp(-margin))

    def _grow(
        self, bins: np.ndarray, gradient: np.ndarray, hessian: np.ndarray, depth: int
    ) -> tuple[str, np.ndarray]:
        """Grow one tree. Return its SQL expression and its value for each row."""
        split = self._best_split(bins, gradient, hessian) if depth else None
        if split is None:
            leaf_value = round(
                LEARNING_RATE * gradient.sum() / (hessian.sum() + LEAF_PENALTY), 4
            )
            return f"{leaf_value}D", np.full(len(gradient), leaf_value)
        (feature, split_bin), update, branches = split, np.empty(len(gradient)), []
        for mask in (bins[feature] <= split_bin, bins[feature] > split_bin):
            branch, update[mask] = self._grow(
                bins[:, mask], gradient[mask], hessian[mask], depth - 1
            )
            branches.append(branch)
        threshold = self._values[feature][split_bin : split_bin + 2].mean()
        return (
            f"IF({self._names[feature]} <= {threshold}D, {', '.join(branches)})",
            update,
        )

    def _best_split(
        self, bins: np.ndarray, gradient: np.ndarray, hessian: np.ndarray
    ) -> tuple[int, int] | None:
        """Return the feature to split on and the last bin of the left child, or None if the gain is too small."""

        def leaf_score(gradient_sum: np.ndarray, hessian_sum: np.ndarray) -> np.ndarray:
            return gradient_sum**2 / (hessian_sum + LEAF_PENALTY)

        def cumulative_histogram(weights: np.ndarray) -> np.ndarray:
            return np.cumsum(
                [np.bincount(column, weights, self._most_values) for column in bins],
                axis=1,
            )

        left_grad = cumulative_histogram(gradient)
        left_hess = cumulative_histogram(hessian)
        gains = leaf_score(left_grad, left_hess) + leaf_score(
            gradient.sum() - left_grad, hessian.sum() - left_hess
        )
        if gains.max() <= leaf_score(gradient.sum(), hessian.sum()) + MIN_GAIN:
            return None
        feature = gains.max(axis=1).argmax()
        return feature, _middle_element(np.flatnonzero(gains[feature] == gains.max()))


def _middle_element(tied_values: np.ndarray) -> np.generic:
    return tied_values[len(tied_values) // 2]

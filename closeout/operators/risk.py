"""Failure risk model used to prioritize closure attempts for review.

The model is a logistic regression on a few categorical features. The history is first aggregated to
counts per combination of feature levels (at most about 12,000), so the cost of fitting is independent
of the history size. The fitted model is a small table of weights.
"""

from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from closeout.operators.groups import ACCT_NUMBER_COL
from closeout.operators.history import IS_ATTEMPT
from closeout.operators.joins import lookup_join, prefilter
from closeout.sources.literals import create_literal_df

# Maps each feature to its number of levels and the SQL expression for an attempt's zero-based level.
FEATURES = {
    "kind": (3, "CASE acct_type WHEN 1 THEN 0 WHEN 2 THEN 1 ELSE 2 END"),
    "action": (
        3,
        "CASE action_type WHEN 'CLOSE_MAIN' THEN 0 WHEN 'CLOSE_SUB_AND_MAIN' THEN 1 ELSE 2 END",
    ),
    "hour": (24, "hour(run_dt)"),
    "weekday": (7, "weekday(run_dt)"),
    "office_hours": (
        4,
        "IF(weekday(run_dt) < 5, 2, 0) + IF(hour(run_dt) BETWEEN 9 AND 16, 1, 0)",
    ),
    "group_size": (8, "int(least(ceil(log2(coalesce(group_rows, 0) + 1)), 7))"),
}
# Ridge penalty, measured in attempts: levels with far fewer observations are shrunk toward the average.
L2_PENALTY = 50
MAX_NEWTON_STEPS = 100


def extract_attempt_features(audit: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return the closure attempts in the audit log with their ``failed`` label and feature levels."""
    attempts = audit.filter(IS_ATTEMPT)
    group_sizes = (
        prefilter(accounts, ACCT_NUMBER_COL, attempts)
        .groupBy(ACCT_NUMBER_COL)
        .agg(expr("count(*) AS group_rows"))
    )
    joined = lookup_join(
        attempts, group_sizes, ACCT_NUMBER_COL, "left", spread="audit_id"
    )
    feature_exprs = (
        f"{level_expr} AS {name}" for name, (_, level_expr) in FEATURES.items()
    )
    return joined.selectExpr(
        "audit_id",
        ACCT_NUMBER_COL,
        "run_dt",
        "status_flag = 'FAIL' AS failed",
        *feature_exprs,
    )


def fit(attempts: DataFrame) -> DataFrame:
    """Fit the model to the output of ``extract_attempt_features`` and return ``(feature, level, weight)`` rows.

    Two additional rows hold the ``intercept`` and the overall ``failure_share``. With no training data,
    all weights are 0 and every attempt scores 0.5.
    """
    counts = attempts.groupBy(*FEATURES).agg(expr("count(*)"), expr("count_if(failed)"))
    # Sort to make the floating-point summation order deterministic, so reruns give identical results.
    count_matrix = np.array(sorted(counts.collect()))
    terms = [
        (name, level)
        for name, (num_levels, _) in FEATURES.items()
        for level in range(num_levels)
    ]
    weights = [0.0] * len(terms)
    intercept = 0.0
    failure_rate = 0.5
    if len(count_matrix):
        *features, attempt_counts, failure_counts = count_matrix.T
        one_hot = np.hstack(
            [
                np.eye(num_levels)[feature]
                for feature, (num_levels, _) in zip(features, FEATURES.values())
            ]
        )
        intercept, *weights = _fit_logistic_regression(
            one_hot, attempt_counts, failure_counts
        ).tolist()
        failure_rate = float(failure_counts.sum() / attempt_counts.sum())
    term_weights = [
        *zip(terms, weights),
        (("intercept", 0), intercept),
        (("failure_share", 0), failure_rate),
    ]
    model_rows = (
        {"feature": name, "level": level, "weight": weight}
        for (name, level), weight in term_weights
    )
    return create_literal_df(
        attempts.sparkSession, "feature string, level int, weight double", model_rows
    )


def score(attempts: DataFrame, model: DataFrame) -> DataFrame:
    """Score each attempt with its predicted failure ``risk`` and a feature-independent ``baseline``."""
    by_feature = groupby(
        sorted(model.select("feature", "level", "weight").collect()), lambda row: row[0]
    )
    weight_literals = {
        name: ", ".join(f"{row.weight!r}D" for row in feature_rows)
        for name, feature_rows in by_feature
    }
    log_odds = " + ".join(
        [
            weight_literals["intercept"],
            *(f"array({weight_literals[name]})[{name}]" for name in FEATURES),
        ]
    )
    return attempts.selectExpr(
        "audit_id",
        ACCT_NUMBER_COL,
        "failed",
        f"1 / (1 + exp(-({log_odds}))) AS risk",
        f"{weight_literals['failure_share']} AS baseline",
    )


def evaluate(scores: DataFrame) -> DataFrame:
    """Return one row with the mean squared error of the model and of the baseline."""
    return scores.selectExpr(
        "count(*) AS scored_attempts",
        "avg(pow(risk - double(failed), 2)) AS model_error",
        "avg(pow(baseline - double(failed), 2)) AS baseline_error",
    )


def _fit_logistic_regression(
    one_hot: np.ndarray, attempt_counts: np.ndarray, failure_counts: np.ndarray
) -> np.ndarray:
    """Fit a ridge logistic regression to counts using Newton's method and return ``[intercept, *weights]``."""
    design_matrix = np.insert(one_hot, 0, 1, axis=1)
    # Clip the failure rates because the intercept diverges if they are all 0 or all 1.
    failure_rates = np.clip(failure_counts / attempt_counts, 1e-4, 1 - 1e-4)
    mean_rate = np.average(failure_rates, weights=attempt_counts)
    penalty = np.diag(
        [0] + [L2_PENALTY * mean_rate * (1 - mean_rate)] * one_hot.shape[1]
    )
    weights = np.array([np.log(mean_rate / (1 - mean_rate))] + [0] * one_hot.shape[1])
    for _ in range(MAX_NEWTON_STEPS):
        probs = 1 / (1 + np.exp(-design_matrix @ weights))
        gradient = (
            design_matrix.T @ (attempt_counts * (failure_rates - probs))
            - penalty @ weights
        )
        step = np.linalg.solve(
            (design_matrix.T * attempt_counts * probs * (1 - probs)) @ design_matrix
            + penalty,
            gradient,
        )
        max_abs_step = np.abs(step).max()
        # Damp the update: a full Newton step overshoots for levels whose risk is far from the average.
        weights += step / max(max_abs_step, 1)
        if max_abs_step < 1e-6:
            break
    return weights

"""Reporting jobs that publish the column dictionary and failure risk scores."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame

from closeout.functions.sql_text import timestamp_literal
from closeout.operators import risk
from closeout.operators.dictionary import column_dictionary
from closeout.plans.runs import Attempt, job
from closeout.sources.csv_files import write_csv
from closeout.sources.scratch import materialize


@job
def export_column_dictionary(run: Attempt, tables: Mapping[str, DataFrame]) -> None:
    """Overwrite ``column_dictionary`` and export it as a single CSV file, ``column_dictionary_csv``."""
    dictionary = run.replace("column_dictionary", column_dictionary(tables)).rows
    # A single partition is safe: there is one row per column, regardless of table size.
    sorted_dictionary = dictionary.coalesce(1).sortWithinPartitions(
        "table_name", "ordinal"
    )
    run.export(
        "column_dictionary_csv", lambda folder: write_csv(sorted_dictionary, folder)
    )


@job
def score_failure_risk(
    run: Attempt,
    audit: DataFrame,
    accounts: DataFrame,
    score_from: datetime,
    model: DataFrame | None = None,
) -> None:
    """Train a risk model on the attempts before ``score_from`` and score those from then on.

    Overwrites ``risk_model`` and ``risk_scores``, and appends the model and baseline errors to
    ``risk_errors``. Pass a stored ``risk_model`` as ``model`` to score without retraining.
    """
    features = materialize(risk.extract_attempt_features(audit, accounts)).rows
    training_filter = f"run_dt < {timestamp_literal(score_from)}"
    if model is None:
        model = risk.fit(features.filter(training_filter))
        run.replace("risk_model", model)
    scores = run.replace(
        "risk_scores", risk.score(features.filter(f"NOT {training_filter}"), model)
    )
    run.append("risk_errors", risk.evaluate(scores.rows))

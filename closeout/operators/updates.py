"""UPDATE and MERGE implemented as transformations on immutable DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when

from closeout.functions.codes import IS_CLOSED, normalize_code
from closeout.functions.decision_table import OTHERWISE, DecisionTable
from closeout.functions.sql_text import quoted
from closeout.operators.joins import sparse_join

MERGE_METADATA_COLUMNS = ("merged", "prev_status", "prev_closed_dt")
# Predicates that select which rows of a reviewed working copy are merged.
REVIEW_FILTERS = {
    "applied": "reviewed_close_applied",
    "action": f"{normalize_code('reviewed_action_code')} IN ('CLOSE_SUB', 'CLOSE_MAIN')",
    "status": f"{normalize_code('reviewed_status')} <> {normalize_code('status')}",
    "all": "is_reviewed",
}
_STATE_COLUMNS = ("status", "closed_dt")
_WAS_CLOSED = f"({normalize_code('prev_status')} <=> 'CLOSED')"
_MERGE_ACTIONS = DecisionTable(
    ["merge_action"],
    (
        f"NOT merged OR ({normalize_code('status')} <=> {normalize_code('prev_status')} AND closed_dt <=> prev_closed_dt)",
        None,
    ),
    (f"{IS_CLOSED} AND NOT {_WAS_CLOSED}", "CLOSE"),
    (f"{_WAS_CLOSED} AND NOT {IS_CLOSED}", "REOPEN"),
    (OTHERWISE, "OTHER"),
)


def update_where(
    rows: DataFrame, condition: str, values: dict[str, Column]
) -> DataFrame:
    """Update columns on rows matching a SQL condition. Columns missing from the schema are ignored."""
    predicate = expr(condition)
    existing_columns = rows.columns
    return rows.withColumns(
        {
            name: when(predicate, value).otherwise(expr(quoted(name)))
            for name, value in values.items()
            if name in existing_columns
        }
    )


def merge_changes(
    accounts: DataFrame, reviewed: DataFrame, review_filter: str = "applied"
) -> DataFrame:
    """Merge the status and close time of reviewed rows into the master table, adding ``MERGE_METADATA_COLUMNS``.

    ``review_filter`` is a key of ``REVIEW_FILTERS``; columns used only by other filters may be omitted.
    Reviewed rows with the same ID must agree (see ``contradictory_reviews``). IDs missing from the master
    table are not inserted, and unreviewed rows are never shuffled.
    """
    joined = sparse_join(
        accounts,
        _get_distinct_reviews(reviewed).selectExpr("*", "true AS is_reviewed"),
        "acct_id",
        "left",
    )
    flagged = joined.selectExpr(
        "*", f"({REVIEW_FILTERS[review_filter]}) <=> true AS merged"
    )
    with_prev_state = flagged.selectExpr(
        "*", *(f"IF(merged, {name}, NULL) AS prev_{name}" for name in _STATE_COLUMNS)
    )
    values = {name: col(f"reviewed_{name}") for name in _STATE_COLUMNS}
    return update_where(with_prev_state, "merged", values).select(
        *map(quoted, accounts.columns), *MERGE_METADATA_COLUMNS
    )


def contradictory_reviews(reviewed: DataFrame) -> DataFrame:
    """Return IDs with multiple distinct ``reviews``, which would duplicate master table rows in a merge."""
    review_counts = (
        _get_distinct_reviews(reviewed)
        .groupBy("acct_id")
        .agg(expr("count(acct_id) AS reviews"))
    )
    return review_counts.filter("reviews > 1")


def label_changes(merged: DataFrame) -> DataFrame:
    """Add ``merge_action`` (CLOSE, REOPEN or OTHER) by comparing each merged row's before and after images.

    It is null if neither the status code nor the close time has changed.
    """
    return _MERGE_ACTIONS.label(merged)


def build_working_copy(accounts: DataFrame, reviewed: DataFrame) -> DataFrame:
    """Reconstruct the reviewers' copy of the master table by applying the state of every ``reviewed`` row."""
    return merge_changes(accounts, reviewed, "all").drop(*MERGE_METADATA_COLUMNS)


def _get_distinct_reviews(reviewed: DataFrame) -> DataFrame:
    columns = [
        name
        for name in (*_STATE_COLUMNS, "action_code", "close_applied")
        if name in reviewed.columns
    ]
    return reviewed.selectExpr(
        "acct_id", *(f"{name} AS reviewed_{name}" for name in columns)
    ).distinct()

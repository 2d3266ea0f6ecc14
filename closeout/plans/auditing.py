"""Append to ``close_audit``, the audit log read by the audit reports and the retry and undo jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from closeout.operators.numbering import with_row_number, with_unique_id
from closeout.plans.runs import Attempt, Write
from closeout.sources.history import History


def append_audit(
    run: Attempt, audit_rows: DataFrame, order: Sequence[str] = ()
) -> Write:
    """Append ``audit_trail`` rows with new audit IDs, which may have gaps unless ``order`` is given.

    The maximum ID is computed during the write and published as a high-water mark, so appends don't scan existing rows.
    """
    last_audit_id = _get_last_audit_id(run)
    if order:
        rows_with_ids = with_row_number(audit_rows, "audit_id", *order).withColumn(
            "audit_id", col("audit_id") + last_audit_id
        )
    else:
        rows_with_ids = with_unique_id(audit_rows, "audit_id", above=last_audit_id)
    return run.append(
        "close_audit",
        rows_with_ids,
        last_id=f"greatest(max(audit_id), {last_audit_id}L)",
    )


def _get_last_audit_id(run: Attempt) -> int:
    latest_version = run.warehouse.newest("close_audit")
    last_published_id = latest_version.last_id if latest_version else 0
    # Rows appended outside ``append_audit`` have no high-water mark, so fall back to reading the table.
    if last_published_id is None:
        last_published_id = History(run.warehouse.read("close_audit")).last_audit_id
    return max(last_published_id, run.history.last_audit_id)

"""Convert the attempts and changes of every job to the common ``close_audit`` schema.

A changed row is logged as SUCCESS with before and after images. A row blocked by a hold or a count check is
logged as FAIL with null new values. The reason describes the state of the row's group before the run.

``action_type`` records the attempt's scope, which limits what a retry may close:

- ``CLOSE_MAIN`` and ``CLOSE_SUB_AND_MAIN``: all active mains and subs of the group were targeted.
- ``ROW_CLOSE_MAIN`` and ``ROW_CLOSE_SUB``: this row was staged or approved, regardless of the rest of its group.
- ``ROW_CLOSE``, ``ROW_REOPEN``, ``ROW_OTHER`` and ``ROW_RESTORE``: a merge or an undo changed this row.
- ``INVESTIGATE`` and ``ROW_INVESTIGATE``: the approval is stale and needs review rather than a retry.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from closeout.functions.codes import IS_ACTIVE, IS_MAIN, IS_SUB, ROW_SCOPE_PREFIX
from closeout.functions.sql_text import timestamp_literal
from closeout.operators.closing import AUDIT_LABELS
from closeout.operators.groups import ACCT_NUMBER_COL, profile_groups
from closeout.operators.joins import HotKeys, lookup_join, prefilter
from closeout.operators.updates import label_changes
from closeout.sources.scratch import materialize

_ROW_COLUMNS = ("acct_id", ACCT_NUMBER_COL, "acct_type")
_BEFORE_IMAGE_COLUMNS = ("status AS prev_status", "closed_dt AS prev_closed_dt")


def planned_attempts(rows: DataFrame, closed_at: datetime) -> DataFrame:
    """Build audit entries for the closure attempts in the output of ``planned_rows``.

    If a plan audits its subs at row level, its mains are audited at row level too.
    """
    is_target = f"{IS_ACTIVE} AND ({IS_MAIN} OR {IS_SUB} AND audit_action <> '{ROW_SCOPE_PREFIX}CLOSE_MAIN')"
    attempts = rows.filter(f"closes OR (failure IS NOT NULL AND {is_target})")
    action_expr = f"IF({IS_MAIN} AND audit_action = '{ROW_SCOPE_PREFIX}CLOSE_SUB', '{ROW_SCOPE_PREFIX}CLOSE_MAIN', audit_action)"
    attempts = attempts.withColumn("audit_action", expr(action_expr))
    return _to_audit_entries(
        attempts.selectExpr(
            *_ROW_COLUMNS,
            *_BEFORE_IMAGE_COLUMNS,
            *_after_image_columns("closes", closed_at),
            "failure",
            *AUDIT_LABELS.outputs,
        )
    )


def row_attempts(
    targets: DataFrame, accounts: DataFrame, closed_at: datetime
) -> DataFrame:
    """Build row-level audit entries from materialized ``(acct_id, acct_number, action_code, failure)`` targets.

    Rejected ids missing from the master are logged too, so that a retry still sees their group as incomplete.
    """
    before_images = prefilter(accounts, "acct_id", targets).selectExpr(
        "acct_id", "acct_type", *_BEFORE_IMAGE_COLUMNS
    )
    rows = targets.select("acct_id", ACCT_NUMBER_COL, "action_code", "failure").join(
        before_images, "acct_id", "left"
    )
    action_expr = f"'{ROW_SCOPE_PREFIX}' || action_code AS audit_action"
    attempts = rows.selectExpr(
        "*", *_after_image_columns("failure IS NULL", closed_at), action_expr
    )
    return _to_audit_entries(_with_reasons(attempts, accounts, targets))


def merge_attempts(
    merged: DataFrame, accounts: DataFrame, action: str = "merge_action"
) -> DataFrame:
    """Build audit entries for the rows of ``accounts`` that ``merge_changes`` actually changed.

    ``action`` is a SQL expression for the change type.
    """
    changes = (
        label_changes(merged)
        .filter("merge_action IS NOT NULL")
        .selectExpr(
            *_ROW_COLUMNS,
            "prev_status",
            "prev_closed_dt",
            "status AS new_status",
            "closed_dt AS new_closed_dt",
            "string(NULL) AS failure",
            f"'{ROW_SCOPE_PREFIX}' || {action} AS audit_action",
        )
    )
    changes = materialize(changes).rows
    return _to_audit_entries(_with_reasons(changes, accounts, changes))


def _after_image_columns(condition: str, closed_at: datetime) -> tuple[str, str]:
    return (
        f"IF({condition}, 'CLOSED', NULL) AS new_status",
        f"IF({condition}, {timestamp_literal(closed_at)}, NULL) AS new_closed_dt",
    )


def _with_reasons(
    rows: DataFrame, accounts: DataFrame, acct_numbers: DataFrame
) -> DataFrame:
    """Add ``audit_reason``. ``acct_numbers`` is a materialized table with the same account numbers as ``rows``."""
    reasons = AUDIT_LABELS.label(
        profile_groups(prefilter(accounts, ACCT_NUMBER_COL, acct_numbers))
    ).select(ACCT_NUMBER_COL, "audit_reason")
    joined = lookup_join(
        rows,
        reasons,
        ACCT_NUMBER_COL,
        "left",
        spread="acct_id",
        hot=HotKeys(acct_numbers, ACCT_NUMBER_COL),
    )
    return joined.fillna({"audit_reason": "NOT_FOUND_IN_SYSTEM"})


def _to_audit_entries(attempts: DataFrame) -> DataFrame:
    return attempts.selectExpr(
        *_ROW_COLUMNS,
        "audit_reason AS eligibility_reason",
        "audit_action AS action_type",
        "prev_status",
        "new_status",
        "prev_closed_dt",
        "new_closed_dt",
        "IF(failure IS NULL, 'SUCCESS', 'FAIL') AS status_flag",
        "coalesce(failure, audit_reason) AS status_details",
    )

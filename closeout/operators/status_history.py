"""Build account status history (SCD Type 2) from the before and after images in the audit log.

Adjacent rows are self-joined on their row number in a global distributed sort. Unlike a window partitioned
by account, this spreads an account with many changes across tasks and avoids skew.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_first

from closeout.functions.codes import normalize_code
from closeout.operators.history import committed_changes, succeeded_runs
from closeout.operators.joins import lookup_join
from closeout.operators.numbering import with_row_number


def status_history(audit: DataFrame, events: DataFrame) -> DataFrame:
    """Return one row per ``version`` of each account changed by a successful run, with its validity period.

    Version 0 is the state before the first change. Consecutive duplicate changes are dropped. ``gap_before``
    flags a change whose before image differs from the previous version, which indicates an unlogged change.
    """

    def build_state_sql(prefix: str) -> str:
        return f"struct({normalize_code(f'{prefix}_status')} AS status, {prefix}_closed_dt AS closed_dt)"

    image_columns = "prev_status", "prev_closed_dt", "new_status", "new_closed_dt"
    changes = committed_changes(audit, succeeded_runs(events)).select(
        "acct_id", "run_dt", "audit_id", *image_columns
    )
    changes = with_row_number(
        changes, "step", "acct_id", "run_dt", "audit_id"
    ).selectExpr(
        "*",
        f"{build_state_sql('prev')} AS before",
        f"{build_state_sql('new')} AS after",
    )
    prev_changes = changes.selectExpr(
        "step + 1 AS step", "acct_id", "before AS last_before", "after AS last_after"
    )
    changes_with_prev = changes.join(prev_changes, ["step", "acct_id"], "left")
    versions = changes_with_prev.filter(
        "NOT (before <=> last_before AND after <=> last_after)"
    ).selectExpr(
        "step",
        "acct_id",
        """stack(2, last_after IS NULL, NULL, prev_status, prev_closed_dt, NULL, false,
                    true, audit_id, new_status, new_closed_dt, run_dt, coalesce(before <> last_after, false))
           AS (is_version, audit_id, status, closed_dt, valid_from, gap_before)""",
    )
    versions = with_row_number(
        versions.filter("is_version"), "position", "step", asc_nulls_first("audit_id")
    )
    next_versions = versions.selectExpr(
        "position - 1 AS position", "acct_id", "valid_from AS valid_to"
    )
    first_positions = versions.filter("audit_id IS NULL").selectExpr(
        "acct_id", "position AS first"
    )
    versions_with_offset = lookup_join(
        versions, first_positions, "acct_id", spread="position"
    )
    return versions_with_offset.join(
        next_versions, ["position", "acct_id"], "left"
    ).selectExpr(
        "acct_id",
        "position - first AS version",
        "audit_id",
        "status",
        "closed_dt",
        "valid_from",
        "valid_to",
        "gap_before",
    )

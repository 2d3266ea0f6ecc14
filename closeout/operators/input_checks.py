"""Input validation for requests, holds and reviewed rows that would not have their intended effect."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from closeout.functions.codes import IS_ACTIVE, IS_CLOSED, normalize_code
from closeout.functions.decision_table import OTHERWISE, DecisionTable
from closeout.functions.sql_text import text
from closeout.operators.groups import ACCT_NUMBER_COL, profile_groups
from closeout.operators.joins import HotKeys, lookup_join, prefilter
from closeout.sources.scratch import materialize

_NOT_LETTER_OR_DIGIT = text(r"[^\p{L}\p{M}\p{N}]")
_NORMALIZED_ACCT_NUMBER = f"nullif(trim(LEADING '0' FROM upper(regexp_replace({ACCT_NUMBER_COL}, {_NOT_LETTER_OR_DIGIT}, ''))), '')"


def request_corrections(accounts: DataFrame, requests: DataFrame) -> DataFrame:
    """Suggest corrections for requested account numbers that are missing from the master.

    Candidates differ from the requested number only in case, punctuation, spaces or leading zeros.
    A suggestion is made only if there is exactly one candidate; nothing is corrected automatically.
    """
    groups = profile_groups(accounts, requests)
    account_numbers = materialize(
        groups.selectExpr(
            ACCT_NUMBER_COL,
            "requested",
            "total_rows",
            f"{_NORMALIZED_ACCT_NUMBER} AS loose",
        )
    ).rows
    master_numbers = account_numbers.filter("total_rows > 0")
    unmatched_requests = account_numbers.filter("requested AND total_rows = 0")
    candidates = master_numbers.groupBy("loose").agg(
        expr("count(*) AS candidates"),
        expr(f"IF(count(*) = 1, min({ACCT_NUMBER_COL}), NULL) AS suggested_number"),
        expr("IF(count(*) = 1, any(requested), NULL) AS already_requested"),
    )
    return lookup_join(
        unmatched_requests, candidates, "loose", "left", spread=ACCT_NUMBER_COL
    ).selectExpr(
        ACCT_NUMBER_COL,
        "coalesce(candidates, 0) AS candidates",
        "suggested_number",
        "already_requested",
    )


_HOLD_EFFECTS = DecisionTable(
    ["effect"],
    ("phase IS NULL OR phase NOT IN ('SUB', 'MAIN')", "UNKNOWN_PHASE"),
    ("coalesce(total_rows, 0) = 0", "UNKNOWN_NUMBER"),
    ("NOT requested", "NOT_REQUESTED"),
    ("active_mains <> 1", "NOT_ELIGIBLE"),
    ("phase = 'MAIN' OR active_subs > 0", "STOPS_CLOSURE"),
    (OTHERWISE, "NO_ACTIVE_SUB"),
)


def hold_effects(
    accounts: DataFrame, requests: DataFrame, holds: DataFrame
) -> DataFrame:
    """Classify each distinct hold's effect under the default policy, to identify ineffective holds.

    A hold has no effect if its phase is misspelt, or if it is a SUB hold on a group with no active sub.
    """
    groups = profile_groups(
        prefilter(accounts, ACCT_NUMBER_COL, holds), requests, holds
    )
    held_groups = groups.filter("sub_hold OR main_hold")
    distinct_holds = holds.selectExpr(
        ACCT_NUMBER_COL, f"{normalize_code('fail_on')} AS phase"
    ).distinct()
    joined = lookup_join(
        distinct_holds,
        held_groups,
        ACCT_NUMBER_COL,
        "left",
        spread="phase",
        hot=HotKeys(holds, ACCT_NUMBER_COL),
    )
    blocked_count_expr = "IF(effect = 'STOPS_CLOSURE', active_mains + active_subs, 0) AS rows_kept_active"
    return _HOLD_EFFECTS.label(joined).selectExpr(
        ACCT_NUMBER_COL, "phase", "effect", blocked_count_expr
    )


_MERGE_CONFLICTS = DecisionTable(
    ["conflict"],
    ("in_master IS NULL", "MISSING"),
    (f"NOT {ACCT_NUMBER_COL} <=> reviewed_number", "RENUMBERED"),
    (f"{IS_CLOSED} AND NOT closed_dt <=> reviewed_closed_dt", "CLOSED_MEANWHILE"),
    (f"NOT {IS_CLOSED} AND NOT {IS_ACTIVE}", "NO_LONGER_ACTIVE"),
    (
        f"NOT {normalize_code('reviewed_status')} <=> 'CLOSED' OR reviewed_closed_dt IS NULL",
        "INCOMPLETE",
    ),
)


def merge_conflicts(accounts: DataFrame, reviewed: DataFrame) -> DataFrame:
    """Return rows closed in a working copy that are unsafe to merge, with the conflict type.

    The merge applies these rows without validation, even if the master has changed since the copy was made.
    """
    changes = reviewed.filter("close_applied").selectExpr(
        "acct_id",
        f"{ACCT_NUMBER_COL} AS reviewed_number",
        "status AS reviewed_status",
        "closed_dt AS reviewed_closed_dt",
    )
    filtered_accounts = prefilter(accounts, "acct_id", reviewed)
    current_states = filtered_accounts.selectExpr(
        "acct_id", ACCT_NUMBER_COL, "status", "closed_dt", "true AS in_master"
    )
    labelled = _MERGE_CONFLICTS.label(
        changes.distinct().join(current_states, "acct_id", "left")
    )
    return labelled.filter("conflict IS NOT NULL").selectExpr(
        *changes.columns,
        "status AS master_status",
        "closed_dt AS master_closed_dt",
        "conflict",
    )

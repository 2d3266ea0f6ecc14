"""Closure policies: the rule sets that determine which accounts can be closed.

The policies differ intentionally. For example, an active main with an active sub is closed by the
matrix policy, is rejected by the group check and blocks an entire strict run. Each ``decide_*``
function returns a plan (see ``closing``) without modifying any data; conditions use the metrics
from ``groups``. Row-level labels come from a separate decision table or a ``label_*`` function.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import expr

from closeout.functions.codes import IS_ACTIVE, IS_CLOSED, IS_MAIN, IS_SUB
from closeout.functions.decision_table import OTHERWISE, DecisionTable
from closeout.operators.closing import AUDIT_LABELS, plan_unless_held, to_plan
from closeout.operators.groups import (
    ACCT_NUMBER_COL,
    profile_groups,
    profile_requests,
    repeated_types,
    with_holds,
)
from closeout.operators.joins import HotKeys, lookup_join, prefilter

ELIGIBLE = "eligibility = 'ELIGIBLE_CLOSE'"
HAS_CLOSE_ACTION = "action_code IN ('CLOSE_SUB_THEN_MAIN', 'CLOSE_MAIN_ONLY')"
HAS_ACTIVE_DUPLICATES = "(active_mains > 1 OR active_subs > 1)"


# --- Per-group policies: a failed group does not block other groups ---

# Eligibility and action codes for the default policy.
_SINGLE_ACTIVE_MAIN_RULES = (
    ("active_mains = 1 AND active_subs > 0", "ELIGIBLE_CLOSE", "CLOSE_SUB_AND_MAIN"),
    ("active_mains = 1", "ELIGIBLE_CLOSE", "CLOSE_MAIN"),
)
ELIGIBILITY_RULES = DecisionTable(
    ["eligibility", "action_type"],
    *_SINGLE_ACTIVE_MAIN_RULES,
    ("active_mains = 0 AND active_subs > 0", "DO_NOT_CLOSE", "INVESTIGATE"),
    (OTHERWISE, "SKIP", "NA"),
)
ACTIVE_ONLY_RULES = DecisionTable(
    ELIGIBILITY_RULES.outputs, *_SINGLE_ACTIVE_MAIN_RULES, (OTHERWISE, "SKIP", "NA")
)


def decide_matrix(
    accounts: DataFrame, requests: DataFrame, holds: DataFrame | None = None
) -> DataFrame:
    """Build the default plan, which closes groups with exactly one active main."""
    groups = ELIGIBILITY_RULES.label(profile_requests(accounts, requests, holds))
    return plan_unless_held(groups, ELIGIBLE, "total_rows", *ELIGIBILITY_RULES.outputs)


def decide_active_only(
    accounts: DataFrame, requests: DataFrame, holds: DataFrame | None = None
) -> DataFrame:
    """Apply the default policy to active rows only, without flagging groups for investigation."""
    groups = profile_requests(accounts.filter(IS_ACTIVE), requests, holds).filter(
        "total_rows > 0"
    )
    return plan_unless_held(
        ACTIVE_ONLY_RULES.label(groups), ELIGIBLE, *ACTIVE_ONLY_RULES.outputs
    )


# The nine audit reason codes.
_GROUP_REASONS = [rule[:2] for rule in AUDIT_LABELS.rules]
_ACTIVE_MAIN_REASONS = [
    rule for rule in _GROUP_REASONS if rule[1].startswith("MAIN_ACTIVE")
]
ELIGIBILITY_REASONS = DecisionTable(
    ["eligibility_reason"],
    ("NOT requested", "NOT_IN_STAGE"),
    ("total_rows = 0", "NOT_FOUND_IN_SYSTEM"),
    *_GROUP_REASONS,
)


def decide_reason_codes(accounts: DataFrame, requests: DataFrame) -> DataFrame:
    """Assign a reason code to every group, requested or not. Eligible groups close rows of any type."""
    action_rules = ELIGIBILITY_RULES.preceded_by(("NOT requested", "SKIP", "NA"))
    groups = action_rules.label(
        ELIGIBILITY_REASONS.label(profile_groups(accounts, requests))
    )
    profile_cols = (
        "requested",
        "total_rows",
        "active_rows",
        "closed_rows",
        "mains",
        "subs",
    )
    return to_plan(
        groups,
        ELIGIBLE,
        *profile_cols,
        *ELIGIBILITY_REASONS.outputs,
        *action_rules.outputs,
        any_type=True,
    )


# Group-level reasons and row-level action codes for the sub-first policy.
SUB_FIRST_REASONS = DecisionTable(
    ["eligibility_reason"],
    ("active_mains > 1", "INVESTIGATE"),
    *_ACTIVE_MAIN_REASONS,
    ("active_subs > 0", "NO_MAIN_SUB_ACTIVE"),
    (OTHERWISE, "MAIN_CLOSED_SUB_CLOSED"),
)
ROW_ACTIONS = DecisionTable(
    ["action_type"],
    (f"active_mains = 1 AND {IS_MAIN}", "CLOSE_MAIN"),
    (f"active_mains = 1 AND {IS_SUB} AND {IS_ACTIVE}", "CLOSE_SUB"),
    ("active_mains = 0 AND active_subs = 0", "SKIP"),
    (OTHERWISE, "INVESTIGATE"),
)


def decide_sub_first(accounts: DataFrame, holds: DataFrame | None = None) -> DataFrame:
    """Build a plan that treats every staged group as requested. Use ``ROW_ACTIONS`` to label the rows."""
    groups = SUB_FIRST_REASONS.label(
        profile_groups(accounts, holds=holds).filter("total_rows > 0")
    )
    total_cols = ("total_rows", "active_rows", "closed_rows")
    type_count_cols = ("mains", "active_mains", "closed_mains", "active_subs")
    return plan_unless_held(
        groups, "active_mains = 1", *total_cols, *type_count_cols, "eligibility_reason"
    )


def decide_direct(
    accounts: DataFrame, requests: DataFrame, holds: DataFrame | None = None
) -> DataFrame:
    """Plan a closure for every requested group with an active row, skipping eligibility checks."""
    groups = profile_requests(accounts, requests, holds)
    count_cols = ("total_rows", "active_rows", "active_mains", "active_subs")
    return plan_unless_held(groups, "active_rows > 0", *count_cols)


_NO_ACTIVE_ROWS_MESSAGE = "Every row of the group is inactive already"
# Action codes for a persisted plan.
ACTIONS = DecisionTable(
    ["action_code", "action_desc"],
    ("total_rows = 0", "NOT_FOUND", "The master has no row with this number"),
    ("active_rows = 0", "ALREADY_CLOSED", _NO_ACTIVE_ROWS_MESSAGE),
    ("active_subs > 0", "CLOSE_SUB_THEN_MAIN", "Close the active subs, then the main"),
    ("active_mains > 0", "CLOSE_MAIN_ONLY", "Close the main; no sub is active"),
    (OTHERWISE, "UNKNOWN", "Only rows of other types are active"),
)
# Review queues and tracked runs use a different code for ALREADY_CLOSED; tracked runs never emit UNKNOWN.
REVIEW_ACTIONS = ACTIONS.preceded_by(
    (
        "total_rows > 0 AND active_rows = 0",
        "NO_ACTION_ALREADY_CLOSED",
        _NO_ACTIVE_ROWS_MESSAGE,
    )
)
TRACKED_ACTIONS = REVIEW_ACTIONS.preceded_by(
    ("NOT requested", "FORCED_FAILURE", "The number is held but was not requested"),
    (
        "active_others > 0 AND active_subs = 0",
        "CLOSE_MAIN_ONLY",
        "Close the main; no sub is active",
    ),
)


def decide_action_plan(
    accounts: DataFrame, requests: DataFrame, holds: DataFrame | None = None
) -> DataFrame:
    """Build a plan with an action code, description and ``expected_to_close`` row count per requested number."""
    groups = ACTIONS.label(profile_requests(accounts, requests, holds))
    expected_count_expr = "active_mains + active_subs AS expected_to_close"
    return plan_unless_held(
        groups, HAS_CLOSE_ACTION, *ACTIONS.outputs, expected_count_expr
    )


def decide_tracked(
    accounts: DataFrame, requests: DataFrame, holds: DataFrame | None = None
) -> DataFrame:
    """Build an action plan with expected counts. Held account numbers fail even if unknown or not requested."""
    groups = profile_groups(
        prefilter(accounts, ACCT_NUMBER_COL, requests), requests, holds
    )
    return plan_unless_held(
        TRACKED_ACTIONS.label(groups.filter("requested OR sub_hold OR main_hold")),
        HAS_CLOSE_ACTION,
        *TRACKED_ACTIONS.outputs,
        "IF(requested, mains, 0) AS expected_main_cnt",
        "IF(requested, subs, 0) AS expected_sub_cnt",
        "IF(requested, total_rows, 0) AS expected_total_cnt",
        "sub_hold OR main_hold AS held",
    )


def decide_batches_in_order(accounts: DataFrame, requests: DataFrame) -> DataFrame:
    """Build an action plan for a backlog of batches, with the ``first_batch`` requesting each account number.

    The first batch closes every closable row, so the backlog does not need one pass per batch.
    """
    groups = ACTIONS.label(
        profile_requests(accounts, requests, first_batch="min(batch_id)")
    )
    return to_plan(
        groups, HAS_CLOSE_ACTION, "action_code", "first_batch", "active_others"
    )


# Error codes and log messages for the four inconsistent group states.
_BLOCKED_MAIN_ERRORS = DecisionTable(
    ["group_error", "error_text"],
    (
        "active_subs > 0 AND lead_id = first_closed_main_id",
        "E1",
        "Main closed but sub accounts still open",
    ),
    (
        "active_subs > 0 AND lead_id = first_active_main_id",
        "E2",
        "Cannot close main until all sub accounts are closed",
    ),
)
GROUP_ERRORS = _BLOCKED_MAIN_ERRORS.preceded_by(
    ("mains = 0 AND active_subs > 0", "E3", "The group has an active sub and no main"),
    ("mains = 0 AND subs > 0", "E4", "The group has only inactive subs and no main"),
)


def label_group_errors(
    groups: DataFrame, override: bool = False, reject_orphans: bool = True
) -> DataFrame:
    """Add ``group_error`` and ``error_text`` to profiled groups. Both are null if ``override`` is set."""
    error_rules = GROUP_ERRORS if reject_orphans else _BLOCKED_MAIN_ERRORS
    if override:
        error_rules = DecisionTable(error_rules.outputs, (OTHERWISE, None, None))
    return error_rules.label(groups)


def decide_checked(
    accounts: DataFrame, requests: DataFrame, override: bool = False
) -> DataFrame:
    """Build a plan that rejects groups with inconsistent mains and subs, unless overridden, and closes the rest."""
    groups = label_group_errors(profile_requests(accounts, requests), override)
    count_cols = ("total_rows", "active_mains", "active_subs")
    main_id_cols = ("first_active_main_id", "first_closed_main_id")
    return to_plan(
        groups, "group_error IS NULL", *GROUP_ERRORS.outputs, *count_cols, *main_id_cols
    )


def decide_valid_groups(
    accounts: DataFrame, requests: DataFrame, reject_orphans: bool = False
) -> DataFrame:
    """Build a plan that closes active rows of any type in groups whose main is not blocked by a sub."""
    groups = label_group_errors(
        profile_requests(accounts, requests), reject_orphans=reject_orphans
    )
    return to_plan(
        groups, "group_error IS NULL", *GROUP_ERRORS.outputs, "lead_id", any_type=True
    )


# --- Whole-run policies: one invalid group cancels the entire run ---

# Action codes and audit messages for the set-based policy.
SET_BASED_RULES = DecisionTable(
    ["action_type", "eligibility_reason"],
    (
        "active_mains > 0 AND active_subs > 0",
        "CLOSE_SUB_AND_MAIN",
        "Main active, sub active",
    ),
    ("active_mains > 0", "CLOSE_MAIN", "Main active, no sub"),
    ("active_subs > 0", "DO_NOT_CLOSE", "Main closed, sub active"),
    (OTHERWISE, "SKIP", "No main or sub is active"),
)
REJECT_DUPLICATES_RULES = SET_BASED_RULES.preceded_by(
    (HAS_ACTIVE_DUPLICATES, "DO_NOT_CLOSE", "Duplicate active rows, override disabled")
)
ALLOW_DUPLICATES_RULES = SET_BASED_RULES.preceded_by(
    (
        HAS_ACTIVE_DUPLICATES,
        "CLOSE_WITH_DUPLICATES",
        "Duplicate active rows, override enabled",
    )
)


def decide_set_based(accounts: DataFrame, requests: DataFrame) -> DataFrame:
    """Mark groups with an active main as eligible, setting ``blocks_run`` if one would leave a row active."""
    return _build_whole_run_plan(
        accounts, requests, SET_BASED_RULES, "active_mains > 0"
    )


def decide_duplicate_override(
    accounts: DataFrame, requests: DataFrame, override: bool = False
) -> DataFrame:
    """Apply the set-based policy, requiring ``override`` to close groups with multiple active mains or subs."""
    if override:
        return _build_whole_run_plan(
            accounts, requests, ALLOW_DUPLICATES_RULES, "active_mains > 0"
        )
    is_eligible = f"active_mains > 0 AND NOT {HAS_ACTIVE_DUPLICATES}"
    return _build_whole_run_plan(
        accounts, requests, REJECT_DUPLICATES_RULES, is_eligible
    )


def _build_whole_run_plan(
    accounts: DataFrame, requests: DataFrame, rules: DecisionTable, is_eligible: str
) -> DataFrame:
    return to_plan(
        rules.label(profile_requests(accounts, requests)),
        is_eligible,
        *rules.outputs,
        "total_rows",
        "mains",
        "subs",
        "active_rows",
        "inactive_rows",
        f"{HAS_ACTIVE_DUPLICATES} AS has_duplicates",
        f"{is_eligible} AS eligible_close",
        f"{is_eligible} AND active_others > 0 AS blocks_run",
    )


# Row-level labels for the strict policy.
ROW_VALIDATION_RULES = DecisionTable(
    ["close_status"],
    (f"{IS_SUB} AND NOT has_main", "ORPHAN_SUB_NO_MAIN"),
    (f"{IS_SUB} AND {IS_ACTIVE} AND has_closed_main", "SUB_ACTIVE_MAIN_CLOSED"),
    (f"{IS_MAIN} AND has_open_sub", "MAIN_CANNOT_CLOSE_SUB_OPEN"),
    (IS_ACTIVE, "CAN_CLOSE"),
    (IS_CLOSED, "ALREADY_CLOSED"),
    (OTHERWISE, "ERROR_UNKNOWN"),
)
IS_INVALID = "close_status NOT IN ('CAN_CLOSE', 'ALREADY_CLOSED')"


def decide_strict(accounts: DataFrame, requests: DataFrame) -> DataFrame:
    """Build a plan that sets ``blocks_run`` for exactly those groups with a row failing ``ROW_VALIDATION_RULES``."""
    blocks_run = "(active_subs > 0 OR (subs > 0 AND mains = 0) OR active_rows + closed_rows < total_rows)"
    return to_plan(
        profile_requests(accounts, requests).filter("total_rows > 0"),
        f"NOT {blocks_run}",
        "mains > 0 AS has_main",
        "closed_mains > 0 AS has_closed_main",
        "active_subs > 0 AS has_open_sub",
        f"{blocks_run} AS blocks_run",
        any_type=True,
    )


# --- Policies that exclude duplicates and close the remaining accounts ---


def decide_singletons(accounts: DataFrame, requests: DataFrame) -> DataFrame:
    """Build a plan that closes only single-row groups, treating all multi-row groups as duplicates."""
    return to_plan(
        profile_requests(accounts, requests).filter("total_rows = 1"), "true"
    )


def decide_row_flags(
    accounts: DataFrame, requests: DataFrame, by_number: bool = False
) -> DataFrame:
    """Build a plan that closes a group's only main, and its only sub if a main of any status exists.

    Duplicates are identified by account number and type, or by account number alone if ``by_number`` is set.
    """
    groups = profile_requests(accounts, requests).filter("total_rows > 0")
    return to_plan(
        groups.selectExpr("*", f"{by_number} AND total_rows > 1 AS repeated_number"),
        "mains = 1 AND NOT repeated_number",
        "repeated_number",
        closes_subs="subs = 1 AND mains > 0 AND NOT repeated_number",
    )


def label_row_flags(
    df: DataFrame, accounts: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Add the duplicate reason and the main and sub eligibility flags to rows planned by ``decide_row_flags``."""
    join_keys = [ACCT_NUMBER_COL, "acct_type"]
    hot_keys = hot_keys or HotKeys(accounts, ACCT_NUMBER_COL)
    flagged_rows = lookup_join(
        df, repeated_types(accounts), join_keys, "left", spread="acct_id", hot=hot_keys
    )
    return flagged_rows.selectExpr(
        "*",
        "IF(repeated_type OR repeated_number, 'Duplicate account', NULL) AS eligible_reason",
        f"closes AND {IS_SUB} AS eligible_sub_to_close",
        f"closes AND {IS_MAIN} AS eligible_main_to_close",
    )


# Row-level action codes for the quarantine policy.
QUARANTINE_ACTIONS = DecisionTable(
    ["action_code"],
    ("same_type > 1", "DUPLICATE"),
    (f"{IS_ACTIVE} AND {IS_SUB}", "CLOSE_SUB"),
    (f"{IS_ACTIVE} AND {IS_MAIN}", "CLOSE_MAIN"),
    (OTHERWISE, "NO_ACTION"),
)


def label_quarantine(accounts: DataFrame, requests: DataFrame) -> DataFrame:
    """Assign an action to every master row that is a duplicate or is requested by account number and type."""
    join_keys = [ACCT_NUMBER_COL, "acct_type"]
    all_keys = accounts.selectExpr(*join_keys, "true AS in_master").unionByName(
        requests.selectExpr(*join_keys, "false AS in_master")
    )
    key_counts = (
        all_keys.dropna()
        .groupBy(*join_keys)
        .agg(
            expr("count_if(in_master) AS same_type"),
            expr("any(NOT in_master) AS requested"),
        )
        .filter("same_type > 1 OR (same_type = 1 AND requested)")
    )
    matched_rows = lookup_join(
        accounts.select("acct_id", *join_keys, "status"),
        key_counts,
        join_keys,
        spread="acct_id",
    )
    return QUARANTINE_ACTIONS.label(matched_rows).select(
        "acct_id", *join_keys, "action_code"
    )


QUARANTINE_RESULTS = DecisionTable(
    ["result", "details"],
    (
        "action_code = 'DUPLICATE'",
        "DUPLICATE",
        "Quarantined: number and type are not unique",
    ),
    ("action_code = 'NO_ACTION'", "SKIPPED", "Not an active main or sub"),
    ("sub_hold AND closes_sub", "FAIL", "Sub closure failed"),
    ("main_hold", "FAIL", "Main closure failed"),
    (OTHERWISE, "SUCCESS", "Closed"),
)


def label_quarantine_results(
    decisions: DataFrame, holds: DataFrame | None = None
) -> DataFrame:
    """Add ``result`` and ``details`` to the output of ``label_quarantine``."""
    is_closing = "action_code IN ('CLOSE_SUB', 'CLOSE_MAIN')"
    # Duplicates are never closed, so each window partition has at most two rows.
    closes_sub = expr("any(action_code = 'CLOSE_SUB')").over(
        Window.partitionBy(ACCT_NUMBER_COL)
    )
    rows_to_close = with_holds(
        decisions.filter(is_closing).withColumn("closes_sub", closes_sub), holds
    )
    all_rows = decisions.filter(f"NOT {is_closing}").unionByName(
        rows_to_close, allowMissingColumns=True
    )
    return QUARANTINE_RESULTS.label(all_rows).select(
        *decisions.columns, *QUARANTINE_RESULTS.outputs
    )

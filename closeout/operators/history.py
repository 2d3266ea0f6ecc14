"""Run history queries over the audit log and run events.

A *change* is an audit row flagged SUCCESS with a non-null ``acct_id``. An account's latest change
is the one with the highest ``run_dt``, with ties broken by the highest ``audit_id``.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, struct

from closeout.functions.codes import IS_CLOSED, UNKNOWN_REASON, normalize_code
from closeout.functions.decision_table import OTHERWISE, DecisionTable
from closeout.functions.sql_text import timestamp_literal
from closeout.operators.groups import ACCT_NUMBER_COL
from closeout.operators.joins import HotKeys, lookup_join, prefilter
from closeout.operators.numbering import with_row_number
from closeout.operators.policies import ELIGIBILITY_REASONS
from closeout.sources.scratch import materialize

IS_CHANGE = "status_flag = 'SUCCESS' AND acct_id IS NOT NULL"
# Matches group-level closure attempts. Row-level attempts use other action types (see ``audit_trail``).
IS_ATTEMPT = "startswith(action_type, 'CLOSE') AND status_flag IN ('SUCCESS', 'FAIL')"
KNOWN_REASONS = tuple(ELIGIBILITY_REASONS.values("eligibility_reason"))
HAS_UNKNOWN_REASON = (
    f"NOT coalesce({normalize_code('eligibility_reason')} IN {KNOWN_REASONS}, false)"
)


def run_status(events: DataFrame) -> DataFrame:
    """Return the current status of each run. On timestamp ties, SUCCESS takes precedence, then FAILED."""
    deduplicated = events.groupBy("run_id", "event_dt", "status").agg(
        expr("min(comments) AS comments")
    )
    # ``age`` decreases as ``event_dt`` increases, so a single min() finds the latest event and breaks ties.
    latest_expr = """min(struct(TIMESTAMP_NTZ '1970-01-01' - event_dt AS age,
                           CASE status WHEN 'SUCCESS' THEN 0 WHEN 'FAILED' THEN 1 ELSE 2 END AS rank,
                           status, event_dt, comments)) AS latest"""
    runs = deduplicated.groupBy("run_id").agg(
        expr(latest_expr),
        expr("min(IF(status = 'STARTED', event_dt, NULL)) AS started_dt"),
        expr("count_if(status = 'STARTED') AS attempts"),
    )
    return runs.selectExpr(
        "run_id",
        "latest.status",
        "started_dt",
        "IF(latest.status = 'SUCCESS', latest.event_dt, NULL) AS completed_dt",
        "attempts",
        "latest.comments",
    )


def pair_starts_with_ends(events: DataFrame) -> DataFrame:
    """Pair each distinct start with its run's first SUCCESS or FAILED event at or after it.

    SUCCESS takes precedence on ties. Events are partitioned by run and hour, so even a run with a very
    large number of events is spread across many tasks. A start with no end event in its own hour uses
    the first one from a later hour.
    """
    bucketed_events = (
        events.filter("status IN ('STARTED', 'SUCCESS', 'FAILED')")
        .select("run_id", "event_dt", "status")
        .distinct()
        .selectExpr(
            "run_id",
            "event_dt",
            "(event_dt - TIMESTAMP_NTZ '1970-01-01') DIV INTERVAL 1 HOUR AS hour",
            "IF(status = 'STARTED', NULL, struct(event_dt, status = 'FAILED' AS failed)) AS ending",
        )
    )
    same_hour_window = Window.partitionBy("run_id", "hour").orderBy(desc("event_dt"))
    starts = bucketed_events.withColumn(
        "same_hour", F.min("ending").over(same_hour_window)
    ).filter("ending IS NULL")
    hourly_ends = bucketed_events.groupBy("run_id", "hour").agg(
        expr("min(ending) AS ending")
    )
    later_hours_window = (
        Window.partitionBy("run_id")
        .orderBy(desc("hour"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    later_ends = hourly_ends.select(
        "run_id", "hour", F.min("ending").over(later_hours_window).alias("later_hour")
    )
    end_expr = "coalesce(same_hour, later_hour)"
    return starts.join(later_ends, ["run_id", "hour"]).selectExpr(
        "run_id",
        "event_dt AS started_dt",
        f"{end_expr}.event_dt AS ended_dt",
        f"CASE {end_expr}.failed WHEN true THEN 'FAILED' WHEN false THEN 'SUCCESS' END AS end_status",
    )


def outcome_summary(audit: DataFrame) -> DataFrame:
    """Count each run's audit rows by action type (ACTION), status flag (STATUS) and both (BOTH)."""
    action_col = "action_type"
    flag_col = "status_flag"
    counts = audit.groupBy("run_id", action_col, flag_col).count()
    grouping_sets = [
        ["run_id", action_col, flag_col],
        ["run_id", action_col],
        ["run_id", flag_col],
    ]
    level_expr = f"""CASE WHEN grouping({flag_col}) = 1 THEN 'ACTION'
                     WHEN grouping({action_col}) = 1 THEN 'STATUS' ELSE 'BOTH' END"""
    return (
        counts.groupingSets(grouping_sets, "run_id", action_col, flag_col)
        .agg(expr(f"{level_expr} AS level"), expr("sum(count) AS total"))
        .select("run_id", "level", action_col, flag_col, "total")
    )


def recent_audit(
    audit: DataFrame, now: datetime, minutes: int = 5, run_id: int | None = None
) -> DataFrame:
    """Return audit rows from the last ``minutes``, or for ``run_id`` if given, numbered newest first."""
    filtered = (
        _filter_recent(audit, now, minutes)
        if run_id is None
        else audit.filter(col("run_id") == run_id)
    )
    return with_row_number(
        filtered, "report_position", desc("run_dt"), desc("audit_id")
    )


def unfinished_audit(audit: DataFrame, now: datetime, minutes: int = 5) -> DataFrame:
    """Return recent audit rows with a null ``status_flag``. A complete audit log has none."""
    return _filter_recent(audit, now, minutes).filter("status_flag IS NULL")


def _filter_recent(audit: DataFrame, now: datetime, minutes: int) -> DataFrame:
    return audit.filter(
        f"run_dt >= {timestamp_literal(now - timedelta(minutes=minutes))}"
    )


def unknown_reasons(audit: DataFrame) -> DataFrame:
    """Return audit rows with an unknown reason code, each with its run's violation count."""
    # Cast to string so that null run IDs get their own join key and are counted together.
    run_key_expr = "coalesce(CAST(run_id AS STRING), '') AS run_key"
    columns = ("audit_id", "run_id", ACCT_NUMBER_COL, "eligibility_reason")
    violations = materialize(
        audit.filter(HAS_UNKNOWN_REASON).selectExpr(*columns, run_key_expr)
    ).rows
    counts_by_run = violations.groupBy("run_key").agg(
        expr("count(*) AS run_violations")
    )
    with_counts = lookup_join(violations, counts_by_run, "run_key", spread="audit_id")
    return with_counts.selectExpr(
        *columns, f"{UNKNOWN_REASON} AS error_num", "run_violations"
    )


def succeeded_runs(events: DataFrame) -> DataFrame:
    """Return the distinct IDs of runs that have a SUCCESS event."""
    return events.filter("status = 'SUCCESS'").select("run_id").distinct()


def committed_changes(audit: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the changes made by ``runs``, which must contain distinct run IDs."""
    return lookup_join(
        audit.filter(IS_CHANGE), runs, "run_id", "left_semi", spread="audit_id"
    )


def latest_changes(changes: DataFrame, *columns: str, **measures: str) -> DataFrame:
    """Return ``columns`` from the latest change per ``acct_id``, plus SQL ``measures`` over all its changes."""
    latest_expr = F.max(struct("run_dt", "audit_id", *columns)).alias("latest")
    agg_exprs = (expr(f"{measure} AS {name}") for name, measure in measures.items())
    return (
        changes.groupBy("acct_id")
        .agg(latest_expr, *agg_exprs)
        .select("acct_id", "latest.*", *measures)
    )


_SAME_STATUS = f"{normalize_code('status')} <=> {normalize_code('new_status')}"
_DRIFT_FINDINGS = DecisionTable(
    ["finding"],
    (f"audit_id IS NULL AND {IS_CLOSED} AND closed_while_audited", "UNAUDITED"),
    ("audit_id IS NULL", None),
    ("in_master IS NULL", "MISSING"),
    (f"NOT {_SAME_STATUS}", "STATUS_DIFFERS"),
    ("NOT closed_dt <=> new_closed_dt", "DATE_DIFFERS"),
)


def master_drift(audit: DataFrame, events: DataFrame, accounts: DataFrame) -> DataFrame:
    """Find committed changes not reflected in the master, and closures that no successful run logged."""
    committed = committed_changes(audit, succeeded_runs(events))
    audit_start = audit.agg(F.min("run_dt")).scalar()
    master = _select_account_states(accounts).withColumn(
        "closed_while_audited", col("closed_dt") >= audit_start
    )
    joined = latest_changes(committed, "new_status", "new_closed_dt").join(
        master, "acct_id", "full"
    )
    return (
        _DRIFT_FINDINGS.label(joined)
        .filter("finding IS NOT NULL")
        .selectExpr(
            "acct_id",
            "finding",
            "audit_id",
            "new_status AS audit_status",
            "new_closed_dt AS audit_closed_dt",
            "status AS master_status",
            "closed_dt AS master_closed_dt",
        )
    )


def check_against_master(
    audit: DataFrame, runs: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Add ``in_master`` to the audit log: whether each account's latest change by ``runs`` matches the master."""
    latest = latest_changes(
        committed_changes(audit, runs), "new_status", "new_closed_dt"
    )
    matches_master = (
        f"in_master IS NOT NULL AND {_SAME_STATUS} AND closed_dt <=> new_closed_dt"
    )
    match_flags = latest.join(
        _select_account_states(accounts), "acct_id", "left"
    ).selectExpr("audit_id", f"{matches_master} AS in_master")
    return audit.join(match_flags, "audit_id", "left")


_UNDO_OUTCOMES = DecisionTable(
    ["outcome"],
    ("in_master IS NULL", "MISSING"),
    (f"{_SAME_STATUS} AND closed_dt <=> new_closed_dt", "RESTORED"),
    (OTHERWISE, "UNTOUCHED"),
)


def undo_changes(audit: DataFrame, events: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compute the rollback state of rows last changed by a run that never succeeded.

    A row is RESTORED to its before image only if the master still reflects that run's change.
    """
    runs = events.groupBy("run_id").agg(expr("any(status = 'SUCCESS') AS succeeded"))
    unfinished_runs = runs.filter("NOT succeeded").select("run_id")
    changes = audit.filter(IS_CHANGE)
    state_columns = ("prev_status", "prev_closed_dt", "new_status", "new_closed_dt")
    latest = latest_changes(changes, "run_id", *state_columns)
    hot_keys = HotKeys(changes, "run_id")
    uncommitted = lookup_join(
        latest, unfinished_runs, "run_id", "left_semi", spread="acct_id", hot=hot_keys
    )
    rollback_candidates = materialize(uncommitted).rows
    current_states = prefilter(
        _select_account_states(accounts), "acct_id", rollback_candidates
    )
    return _UNDO_OUTCOMES.label(
        rollback_candidates.join(current_states, "acct_id", "left")
    ).selectExpr(
        "acct_id",
        "audit_id",
        "run_id AS unfinished_run_id",
        "outcome",
        "IF(outcome = 'RESTORED', prev_status, status) AS status",
        "IF(outcome = 'RESTORED', prev_closed_dt, closed_dt) AS closed_dt",
        "status AS found_status",
        "closed_dt AS found_closed_dt",
    )


def _select_account_states(accounts: DataFrame) -> DataFrame:
    return accounts.selectExpr("acct_id", "status", "closed_dt", "true AS in_master")

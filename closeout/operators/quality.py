"""Data profiling and data quality checks for the account master."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, shiftright

from closeout.functions.codes import IS_ACTIVE, IS_CLOSED, IS_MAIN, IS_SUB
from closeout.functions.decision_table import DecisionTable
from closeout.functions.sql_text import timestamp_literal
from closeout.operators.groups import ACCT_NUMBER_COL, profile_groups
from closeout.operators.joins import lookup_join
from closeout.sources.scratch import materialize

_KINDS = {"main": IS_MAIN, "sub": IS_SUB}
# Groups above this row count have their IDs sorted in pages rather than all at once in one task.
LARGE_GROUP_ROWS = 10_000

# Column constraints of the target tables that the jobs load the master into.
REQUIRED_COLUMNS = (ACCT_NUMBER_COL, "acct_type", "status")
MAX_LENGTHS = {ACCT_NUMBER_COL: 50, "status": 20, "customer_name": 400, "address": 2000}


def group_pages(accounts: DataFrame) -> DataFrame:
    """Return counts and sorted ID lists of mains and subs per account number and ``page``.

    A page spans 65,536 consecutive IDs, which bounds the output row size regardless of group size.
    """
    return _aggregate_ids(
        accounts.withColumn("page", shiftright("acct_id", 16)), ACCT_NUMBER_COL, "page"
    )


def group_profile(accounts: DataFrame) -> DataFrame:
    """Return one row per account number, including null, with the full ID lists of its mains and subs.

    IDs in large groups are sorted and formatted per page across the cluster, so only the final
    concatenation runs in a single task. Spark strings are limited to 2 GB, or about 150 million IDs;
    use ``group_pages`` for masters with larger groups.
    """
    agg_exprs = []
    for acct_type in _KINDS:
        agg_exprs += [
            f"sum({acct_type}_count) AS {acct_type}_count",
            f"any({acct_type}_exists) AS {acct_type}_exists",
            f"listagg({acct_type}_acct_ids, ',') WITHIN GROUP (ORDER BY page) AS {acct_type}_acct_ids",
            f"sum({acct_type}_active_count) AS {acct_type}_active_count",
            f"sum({acct_type}_closed_count) AS {acct_type}_closed_count",
        ]
    large_group_sizes = materialize(
        accounts.groupBy(ACCT_NUMBER_COL).count().filter(f"count > {LARGE_GROUP_ROWS}")
    ).rows
    projected = accounts.select("acct_id", ACCT_NUMBER_COL, "acct_type", "status")
    joined = lookup_join(
        projected, large_group_sizes, ACCT_NUMBER_COL, "left", spread="acct_id"
    )
    is_large = f"({ACCT_NUMBER_COL} IS NULL OR count IS NOT NULL)"
    large_profiles = (
        group_pages(joined.filter(is_large))
        .groupBy(ACCT_NUMBER_COL)
        .agg(*map(expr, agg_exprs))
    )
    return _aggregate_ids(
        joined.filter(f"NOT {is_large}"), ACCT_NUMBER_COL
    ).unionByName(large_profiles)


def _aggregate_ids(accounts: DataFrame, *group_cols: str) -> DataFrame:
    agg_exprs = []
    for acct_type, matches_type in _KINDS.items():
        sorted_ids = f"CAST(sort_array(collect_list(IF({matches_type}, acct_id, NULL))) AS ARRAY<STRING>)"
        agg_exprs += [
            f"count_if({matches_type}) AS {acct_type}_count",
            f"count_if({matches_type}) > 0 AS {acct_type}_exists",
            f"IF(count_if({matches_type}) > 0, array_join({sorted_ids}, ','), NULL) AS {acct_type}_acct_ids",
            f"count_if({matches_type} AND is_active) AS {acct_type}_active_count",
            f"count_if({matches_type} AND is_closed) AS {acct_type}_closed_count",
        ]
    flagged_rows = accounts.selectExpr(
        "*", f"{IS_ACTIVE} AS is_active", f"{IS_CLOSED} AS is_closed"
    )
    return flagged_rows.groupBy(*group_cols).agg(*map(expr, agg_exprs))


def find_orphans(accounts: DataFrame) -> DataFrame:
    """Return subs of any status whose account number is null or has no main."""
    # Orphans are usually rare. Materializing them gives Spark their actual size, which avoids shuffling the subs.
    orphan_groups = (
        profile_groups(accounts)
        .filter("mains = 0 AND subs > 0")
        .selectExpr(ACCT_NUMBER_COL, "true AS mainless")
    )
    subs = lookup_join(
        accounts.filter(IS_SUB),
        materialize(orphan_groups).rows,
        ACCT_NUMBER_COL,
        "left",
        spread="acct_id",
    )
    return subs.filter(f"mainless OR {ACCT_NUMBER_COL} IS NULL").drop("mainless")


def find_duplicates(accounts: DataFrame) -> DataFrame:
    """Return all rows that share an account number, with flags for two stricter duplicate definitions.

    ``by_type``: another row in the group has the same type. ``by_active``: the group has multiple
    active mains or multiple active subs.
    """
    rows = accounts.filter(f"{ACCT_NUMBER_COL} IS NOT NULL").selectExpr(
        "acct_id",
        ACCT_NUMBER_COL,
        "acct_type",
        "status",
        f"coalesce(acct_type, {2**31}L) AS type_key",
    )
    type_counts = rows.groupBy(ACCT_NUMBER_COL, "type_key").agg(
        expr("count(*) AS type_rows"), expr(f"count_if({IS_ACTIVE}) AS active_rows")
    )
    # The input is pre-aggregated, so each window partition has only one row per account type.
    group_window = Window.partitionBy(ACCT_NUMBER_COL)
    duplicate_flags = type_counts.select(
        ACCT_NUMBER_COL,
        "type_key",
        "type_rows",
        F.sum("type_rows").over(group_window).alias("group_rows"),
        expr("any(type_key IN (1, 2) AND active_rows > 1)")
        .over(group_window)
        .alias("by_active"),
    ).filter("group_rows > 1")
    return lookup_join(
        rows, duplicate_flags, [ACCT_NUMBER_COL, "type_key"], spread="acct_id"
    ).selectExpr(
        "acct_id",
        ACCT_NUMBER_COL,
        "acct_type",
        "status",
        "group_rows",
        "type_rows > 1 AND acct_type IS NOT NULL AS by_type",
        "by_active",
    )


def request_presence(accounts: DataFrame, requests: DataFrame) -> DataFrame:
    """Return each account number's row counts and whether it appears in the requests, the master or both."""
    return profile_groups(accounts, requests).selectExpr(
        ACCT_NUMBER_COL,
        "requested AS in_requests",
        "total_rows > 0 AS in_master",
        "total_rows",
        "active_rows AS total_active",
        "closed_rows AS total_closed",
    )


def date_anomalies(accounts: DataFrame, now: datetime) -> DataFrame:
    """Return rows with missing, inconsistent or future dates, labeled with the first matching anomaly."""
    anomaly_rules = DecisionTable(
        ["anomaly"],
        (f"{IS_CLOSED} AND closed_dt IS NULL", "CLOSED_WITHOUT_DATE"),
        (f"{IS_ACTIVE} AND closed_dt IS NOT NULL", "ACTIVE_WITH_CLOSE_DATE"),
        ("closed_dt < open_dt", "CLOSED_BEFORE_OPENED"),
        (f"greatest(open_dt, closed_dt) > {timestamp_literal(now)}", "IN_THE_FUTURE"),
        ("open_dt IS NULL", "NO_OPEN_DATE"),
    )
    labeled_rows = anomaly_rules.label(
        accounts.select("acct_id", ACCT_NUMBER_COL, "status", "open_dt", "closed_dt")
    )
    return labeled_rows.filter("anomaly IS NOT NULL")


def constraint_violations(
    rows: DataFrame,
    row_id: str = "acct_id",
    key: Sequence[str] = (ACCT_NUMBER_COL,),
    key_applies_to: str = IS_MAIN,
    required: Sequence[str] = REQUIRED_COLUMNS,
    max_lengths: Mapping[str, int] = MAX_LENGTHS,
) -> DataFrame:
    """Check constraints that Parquet cannot enforce, returning one row per input row and violation.

    ``key`` must be unique among rows matching the SQL predicate ``key_applies_to``.
    ``measured`` is the length of the oversized value, or the number of rows that share the key.
    """
    keyed_rows = rows.filter(key_applies_to).selectExpr(f"{row_id} AS _row_id", *key)
    duplicate_keys = materialize(
        keyed_rows.groupBy(*key).count().filter("count > 1")
    ).rows
    key_violations = lookup_join(
        keyed_rows, duplicate_keys, list(key), spread="_row_id"
    ).selectExpr(
        f"_row_id AS {row_id}",
        f"'{','.join(key)}' AS column_name",
        "'DUPLICATE_KEY' AS violation",
        "count AS measured",
    )
    checks = [
        (col_name, "NULL_VALUE", "NULL", f"{col_name} IS NULL") for col_name in required
    ] + [
        (
            col_name,
            "TOO_LONG",
            f"length({col_name})",
            f"length({col_name}) > {max_length}",
        )
        for col_name, max_length in max_lengths.items()
    ]
    if not checks:
        return key_violations
    stack_args = ", ".join(
        f"'{col_name}', '{violation}', CAST({measured_expr} AS BIGINT), {is_violated}"
        for col_name, violation, measured_expr, is_violated in checks
    )
    check_results = rows.filter(
        " OR ".join(is_violated for *_, is_violated in checks)
    ).selectExpr(
        row_id,
        f"stack({len(checks)}, {stack_args}) AS (column_name, violation, measured, broken)",
    )
    return key_violations.unionByName(check_results.filter("broken").drop("broken"))

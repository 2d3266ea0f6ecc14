"""Group profiles: the aggregates per account number that the closure rules depend on.

A group is the set of master rows that share a non-null ``acct_number``. Accounts, requests and
holds are unioned and aggregated together. This needs a single shuffle of partial aggregates, so
neither a very large group nor a heavily duplicated request causes task skew.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from closeout.functions.codes import (
    IS_ACTIVE,
    IS_CLOSED,
    IS_MAIN,
    IS_SUB,
    normalize_code,
)
from closeout.functions.sql_text import quoted
from closeout.operators.joins import prefilter, sparse_join

ACCT_NUMBER_COL = "acct_number"

MEASURES = {
    "total_rows": "count(in_master)",
    "active_rows": "count_if(is_active)",
    "closed_rows": "count_if(is_closed)",
    "inactive_rows": "count_if(stored_status IS NOT NULL AND NOT is_active)",
    "mains": "count_if(is_main)",
    "active_mains": "count_if(is_main AND is_active)",
    "closed_mains": "count_if(is_main AND is_closed)",
    "subs": "count_if(is_sub)",
    "active_subs": "count_if(is_sub AND is_active)",
    "closed_subs": "count_if(is_sub AND is_closed)",
    "active_others": "count_if(is_active AND NOT is_main AND NOT is_sub)",
    # The lead is the main account with the lowest ID. It represents a group that has multiple mains.
    "lead_id": "min(IF(is_main, acct_id, NULL))",
    "first_active_main_id": "min(IF(is_main AND is_active, acct_id, NULL))",
    "first_closed_main_id": "min(IF(is_main AND is_closed, acct_id, NULL))",
    "requested": "count_if(mark = 'REQUEST') > 0",
    "sub_hold": "count_if(mark = 'SUB') > 0",
    "main_hold": "count_if(mark = 'MAIN') > 0",
}


def profile_groups(
    accounts: DataFrame,
    requests: DataFrame | None = None,
    holds: DataFrame | None = None,
    **extra_measures: str,
) -> DataFrame:
    """Return one row of ``MEASURES`` per account number in the master, requests or holds.

    ``extra_measures`` defines additional SQL aggregates, which may use other columns of ``requests``.
    Catalyst prunes any measures the caller does not select, so they add no cost.
    """
    combined = accounts.selectExpr(
        ACCT_NUMBER_COL,
        "acct_id",
        "status AS stored_status",
        "true AS in_master",
        f"{IS_MAIN} AS is_main",
        f"{IS_SUB} AS is_sub",
        f"{IS_ACTIVE} AS is_active",
        f"{IS_CLOSED} AS is_closed",
        "CAST(NULL AS STRING) AS mark",
    )
    if requests is not None:
        tagged_requests = requests.selectExpr(
            "*" if extra_measures else ACCT_NUMBER_COL, "'REQUEST' AS mark"
        )
        combined = combined.unionByName(tagged_requests, allowMissingColumns=True)
    if holds is not None:
        tagged_holds = holds.selectExpr(
            ACCT_NUMBER_COL, f"{normalize_code('fail_on')} AS mark"
        )
        combined = combined.unionByName(
            tagged_holds.filter("mark IN ('SUB', 'MAIN')"), allowMissingColumns=True
        )
    agg_exprs = (
        expr(f"{measure} AS {name}")
        for name, measure in (MEASURES | extra_measures).items()
    )
    return (
        combined.filter(f"{ACCT_NUMBER_COL} IS NOT NULL")
        .groupBy(ACCT_NUMBER_COL)
        .agg(*agg_exprs)
    )


def profile_requests(
    accounts: DataFrame,
    requests: DataFrame,
    holds: DataFrame | None = None,
    **extra_measures: str,
) -> DataFrame:
    """Return the profile of each requested account number. ``total_rows`` is 0 for numbers not in the master."""
    groups = profile_groups(
        prefilter(accounts, ACCT_NUMBER_COL, requests),
        requests,
        holds,
        **extra_measures,
    )
    return groups.filter("requested")


def with_holds(df: DataFrame, holds: DataFrame | None) -> DataFrame:
    """Add ``sub_hold`` and ``main_hold``, true where that hold exists. Expects few rows per account number."""
    if holds is None:
        return df.selectExpr("*", "false AS sub_hold", "false AS main_hold")
    hold_flags = holds.groupBy(ACCT_NUMBER_COL).agg(
        expr(f"any({normalize_code('fail_on')} = 'SUB') AS sub_hold"),
        expr(f"any({normalize_code('fail_on')} = 'MAIN') AS main_hold"),
    )
    return df.join(hold_flags, ACCT_NUMBER_COL, "left")


def filter_requests(
    requests: DataFrame, only: str | None = None, also: str | None = None
) -> DataFrame:
    """Filter requests to one or two account numbers for a trial run. ``also`` is ignored unless ``only`` is set."""
    if only is None:
        return requests
    return requests.filter(col(ACCT_NUMBER_COL).isin(only, also))


def scope_accounts(
    accounts: DataFrame,
    requests: DataFrame,
    only: str | None = None,
    also: str | None = None,
) -> DataFrame:
    """Return the account rows of requested groups. Duplicate requests do not duplicate rows."""
    requested_numbers = (
        filter_requests(requests, only, also).select(ACCT_NUMBER_COL).distinct()
    )
    scoped = sparse_join(
        accounts, requested_numbers, ACCT_NUMBER_COL, "left_semi", spread="acct_id"
    )
    return scoped.select(*map(quoted, accounts.columns))


def repeated_types(accounts: DataFrame) -> DataFrame:
    """Return duplicated non-null ``(acct_number, acct_type)`` pairs, flagged as ``repeated_type``."""
    counts = (
        accounts.dropna(subset=[ACCT_NUMBER_COL, "acct_type"])
        .groupBy(ACCT_NUMBER_COL, "acct_type")
        .count()
    )
    return counts.filter("count > 1").selectExpr(
        ACCT_NUMBER_COL, "acct_type", "true AS repeated_type"
    )

"""Reports for manual review before a closure run."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from closeout.functions.codes import IS_MAIN
from closeout.functions.decision_table import OTHERWISE, DecisionTable
from closeout.operators.groups import ACCT_NUMBER_COL, profile_groups, profile_requests
from closeout.operators.joins import HotKeys, lookup_join, prefilter
from closeout.operators.numbering import with_row_number
from closeout.operators.policies import REVIEW_ACTIONS, label_group_errors

VERDICTS = DecisionTable(
    ["verdict"],
    ("requested_numbers = 0", "STAGE_EMPTY"),
    ("matched_groups = 0", "NO_MATCH"),
    ("eligible_groups = 0", "NOT_ELIGIBLE"),
    ("blocking_groups > 0", "CANCELLED"),
    (OTHERWISE, "COMMIT"),
)


def review_queue(
    accounts: DataFrame,
    requests: DataFrame,
    leave_out: str | None = "CLOSE_SUB_THEN_MAIN",
) -> DataFrame:
    """Return the planned action per request, numbered in account number order, excluding the ``leave_out`` code."""
    actions = REVIEW_ACTIONS.label(profile_requests(accounts, requests))
    queue = actions.filter(~col("action_code").eqNullSafe(leave_out))
    return with_row_number(
        queue.select(ACCT_NUMBER_COL, *REVIEW_ACTIONS.outputs),
        "queue_position",
        ACCT_NUMBER_COL,
    )


def group_errors(
    accounts: DataFrame, requests: DataFrame, override: bool = False
) -> DataFrame:
    """Return the lead main account, sub counts and group error, if any, for each request."""
    groups = label_group_errors(profile_requests(accounts, requests), override)
    mains = accounts.filter(IS_MAIN).selectExpr(
        ACCT_NUMBER_COL, "acct_id AS lead_id", "status AS main_status"
    )
    # Include the account number in the join key to avoid skew from groups with a null lead_id.
    return groups.join(mains, [ACCT_NUMBER_COL, "lead_id"], "left").selectExpr(
        ACCT_NUMBER_COL,
        "lead_id AS main_acct_id",
        "main_status",
        "subs AS total_subs",
        "active_subs AS open_subs",
        "closed_subs",
        "group_error",
    )


def join_batch_requests(
    requests: DataFrame, groups: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each distinct (batch ID, account number) pair to ``groups`` on account number."""
    batch_requests = requests.select("batch_id", ACCT_NUMBER_COL).distinct()
    return lookup_join(
        batch_requests,
        groups,
        ACCT_NUMBER_COL,
        how,
        spread="batch_id",
        hot=HotKeys(requests, ACCT_NUMBER_COL),
    )


def batch_verdicts(accounts: DataFrame, requests: DataFrame) -> DataFrame:
    """Preview the set-based closure outcome for each batch, evaluated independently against the given master."""
    groups = profile_groups(prefilter(accounts, ACCT_NUMBER_COL, requests))
    group_counts = groups.select(
        ACCT_NUMBER_COL, "total_rows", "active_mains", "active_subs", "active_others"
    )
    return _compute_verdicts(
        join_batch_requests(requests, group_counts, "left"), "batch_id"
    )


def list_verdict(accounts: DataFrame, requests: DataFrame) -> DataFrame:
    """Return a one-row preview of the set-based closure outcome for the entire request list."""
    return _compute_verdicts(profile_requests(accounts, requests))


def _compute_verdicts(groups: DataFrame, *group_cols: str) -> DataFrame:
    counts = groups.groupBy(*group_cols).agg(
        F.expr(f"count({ACCT_NUMBER_COL}) AS requested_numbers"),
        F.expr("count_if(total_rows > 0) AS matched_groups"),
        F.expr("count_if(active_mains > 0) AS eligible_groups"),
        F.expr("count_if(active_mains > 0 AND active_others > 0) AS blocking_groups"),
        F.expr("sum(IF(active_mains > 0, active_mains + active_subs, 0)) AS closable"),
    )
    rows_to_close_expr = "IF(verdict = 'COMMIT', closable, 0) AS rows_to_close"
    return VERDICTS.label(counts).selectExpr("*", rows_to_close_expr).drop("closable")


def compare_policies(accounts: DataFrame, requests: DataFrame) -> DataFrame:
    """Compare how many rows seven policies would close per requested group, ignoring holds and cancellations."""
    groups = profile_requests(accounts, requests).filter("total_rows > 0")
    mains_and_subs = "active_mains + active_subs"
    count_exprs = {
        "direct_rows": mains_and_subs,
        "set_based_rows": f"IF(active_mains > 0, {mains_and_subs}, 0)",
        "matrix_rows": f"IF(active_mains = 1, {mains_and_subs}, 0)",
        "reasons_rows": "IF(active_mains = 1, active_rows, 0)",
        "guarded_rows": f"IF(active_mains = 1 AND active_subs <= 1, {mains_and_subs}, 0)",
        "singleton_rows": f"IF(total_rows = 1, {mains_and_subs}, 0)",
        "valid_group_rows": "IF(group_error IS NULL, active_rows, 0)",
    }
    count_cols_sql = ", ".join(count_exprs)
    return (
        label_group_errors(groups, reject_orphans=False)
        .selectExpr(
            ACCT_NUMBER_COL,
            *(f"{expr} AS {col_name}" for col_name, expr in count_exprs.items()),
        )
        .selectExpr(
            "*",
            f"least({count_cols_sql}) = greatest({count_cols_sql}) AS policies_agree",
        )
    )

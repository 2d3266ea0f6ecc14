"""Jobs that sync the account column of customer records, guarded by an update count check."""

from pyspark.sql import DataFrame

from closeout.functions.codes import SYNC_COUNT_MISMATCH
from closeout.operators.sync import (
    ACCOUNT_SYNC_MAPPING,
    ALWAYS_FALSE,
    SyncMapping,
    apply_sync,
    plan_sync,
)
from closeout.plans.runs import Attempt, Cancelled, Expect, Write, job
from closeout.sources.literals import create_literal_df
from closeout.sources.warehouse import RUN_METADATA_COLUMN

# The expected count is the number of joined row pairs, so a heavily skewed key can overflow a bigint.
_COUNTS = "expected_update_count decimal(38), actual_update_count bigint, committed boolean, error_num int"


@job
def sync_validated(
    run: Attempt,
    customers: DataFrame,
    accounts: DataFrame,
    link: SyncMapping = ACCOUNT_SYNC_MAPPING,
) -> None:
    """Update ``customer_records`` if the expected and actual counts match; append to ``sync_counts``."""
    _sync_customers(run, customers, accounts, link, set_aside=ALWAYS_FALSE)


@job
def sync_retry(
    run: Attempt,
    customers: DataFrame,
    accounts: DataFrame,
    link: SyncMapping = ACCOUNT_SYNC_MAPPING,
) -> None:
    """Sync without the duplicate keys that can cancel the run, quarantining them in ``set_aside_customers``."""
    synced = _sync_customers(
        run, customers, accounts, link, set_aside="copies > 1"
    ).rows
    run.replace(
        "set_aside_customers", synced.filter("outcome = 'SET_ASIDE'").drop("outcome")
    )


def _sync_customers(
    run: Attempt,
    customers: DataFrame,
    accounts: DataFrame,
    link: SyncMapping,
    set_aside: str,
) -> Write:
    plan = run.replace(
        "sync_plan",
        plan_sync(customers, accounts, link),
        expected=f"coalesce(sum(IF({set_aside}, 0, expected_updates)), 0)",
        actual=f"coalesce(sum(IF({set_aside}, 0, actual_updates)), 0)",
    )
    expected = int(plan.totals["expected"])
    actual = plan.totals["actual"]
    counts = {
        "expected_update_count": expected,
        "actual_update_count": actual,
        "committed": expected == actual,
        "error_num": None if expected == actual else SYNC_COUNT_MISMATCH,
    }
    run.append(
        "sync_counts", create_literal_df(customers.sparkSession, _COUNTS, [counts])
    )
    if expected != actual:
        raise Cancelled(
            f"Error {SYNC_COUNT_MISMATCH}: expected {expected} updates, found {actual}"
        )
    synced = apply_sync(customers, plan.rows, link, set_aside)
    count_check = Expect(
        "rows updated", f"count_if({RUN_METADATA_COLUMN}.outcome = 'UPDATED')", expected
    )
    return run.replace_master(
        "customer_records", synced, ["outcome"], count_check, source=customers
    )

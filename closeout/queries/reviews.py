"""Dry-run queries that preview and explain closure decisions without publishing any tables."""

from pyspark.sql import DataFrame, SparkSession

from closeout.operators import (
    closure_logs,
    groups,
    input_checks,
    policies,
    reconcile,
    review,
)
from closeout.operators.closing import planned_rows
from closeout.operators.joins import prefilter
from closeout.queries.settings import RUN_TIME, RUN_USER, read

_LISTED = ("accounts", "close_requests")


def preview_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rows the default closure would change, with the phase of each change."""
    accounts, requests, holds = read(spark, folder, *_LISTED, "account_holds")
    groups_to_close = policies.decide_matrix(accounts, requests, holds).filter(
        "rows_closed > 0"
    )
    flags = groups_to_close.select(
        "acct_number", "close_subs", "close_mains", "close_others"
    )
    planned_df = planned_rows(prefilter(accounts, "acct_number", requests), flags)
    return closure_logs.changed_rows(planned_df, RUN_TIME).drop("action_type")


def scope_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each master row that belongs to a requested group exactly once."""
    return groups.scope_accounts(*read(spark, folder, *_LISTED))


def input_guards(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether the atomic closure would skip, cancel or commit the entire request list."""
    return review.list_verdict(*read(spark, folder, *_LISTED))


def request_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest a likely correction for each request with an unknown account number."""
    return input_checks.request_corrections(*read(spark, folder, *_LISTED))


def hold_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each hold blocks a closure, with the reason if it does not."""
    return input_checks.hold_effects(*read(spark, folder, *_LISTED, "account_holds"))


def merge_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return reviewed closures that are incomplete or stale relative to the master table."""
    return input_checks.merge_conflicts(
        *read(spark, folder, "accounts", "reviewed_changes")
    )


def review_queue(spark: SparkSession, folder: str) -> DataFrame:
    """Return non-routine planned actions, ordered by account number."""
    return review.review_queue(*read(spark, folder, *_LISTED))


def decide_group_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the main account, sub-account counts and any consistency error for each request."""
    return review.group_errors(*read(spark, folder, *_LISTED))


def batch_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether the atomic closure would skip, cancel or commit each request batch."""
    return review.batch_verdicts(*read(spark, folder, *_LISTED))


def policy_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare how many rows each of the seven policies would close per requested group."""
    return review.compare_policies(*read(spark, folder, *_LISTED))


def recon_group_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Return eligible, active and closed row counts per group under the sub-first policy."""
    return reconcile.group_metrics(
        policies.decide_sub_first(*read(spark, folder, "accounts"))
    )


def recon_expected_actual(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile reviewed rows marked for closure against those a merge closes, per account number and in total."""
    return reconcile.expected_against_actual(
        *read(spark, folder, "reviewed_changes", "accounts")
    )


def run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return totals for the checked closure, with and without the override."""
    return reconcile.compare_override(
        *read(spark, folder, *_LISTED), RUN_TIME, RUN_USER
    )


def batch_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return totals for the valid-groups closure."""
    plan = policies.decide_valid_groups(*read(spark, folder, *_LISTED))
    return reconcile.summarize_batch(plan, RUN_TIME)

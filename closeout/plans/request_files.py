"""Jobs that ingest close requests from CSV files (see ``sources.csv_files.read_lines``)."""

from pyspark.sql import DataFrame

from closeout.operators import closure_logs as logs
from closeout.operators import intake, policies
from closeout.plans.closure import Closure
from closeout.plans.runs import Attempt, CheckFailed, job
from closeout.sources.scratch import materialize


@job
def load_close_requests(run: Attempt, lines: DataFrame) -> None:
    """Overwrite ``staged_requests`` with the valid lines and append the rest to ``rejected_lines``."""
    _stage_requests(run, lines)


@job
def close_from_files(
    run: Attempt, lines: DataFrame, accounts: DataFrame, holds: DataFrame | None = None
) -> None:
    """Run the nightly closure: load request files, apply the default policy and append to ``account_changes``."""
    closure = Closure(
        run,
        accounts,
        policies.decide_matrix(accounts, _stage_requests(run, lines), holds),
    )
    closure.apply()
    run.append("account_changes", logs.changed_rows(closure.rows, run.time))


def _stage_requests(run: Attempt, lines: DataFrame) -> DataFrame:
    parsed, totals = materialize(intake.parse_requests(lines), lines="count(*)")
    staged = run.replace(
        "staged_requests", intake.get_accepted_requests(parsed), lines="count(*)"
    )
    rejected = run.append(
        "rejected_lines", intake.get_rejected_lines(parsed), lines="count(*)"
    )
    read_count = totals["lines"]
    written_count = staged.totals["lines"] + rejected.totals["lines"]
    if written_count != read_count:
        raise CheckFailed(
            f"{read_count} lines were read, but {written_count} staged or rejected"
        )
    return staged.rows

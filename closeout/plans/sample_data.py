"""Jobs that generate safe test data: masked copies and synthetic tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from closeout.functions.stand_ins import Pseudonymizer
from closeout.operators import lookalike, masking, rehearsal, synthetic
from closeout.plans.runs import Attempt, CheckFailed, job
from closeout.sources.csv_files import write_lines
from closeout.sources.tables import Tables

DEFAULT_SEED = 42


@job
def mask_account_columns(
    run: Attempt,
    accounts: DataFrame,
    columns: Sequence[str] = masking.PERSONAL_COLUMNS,
    seed: int = DEFAULT_SEED,
) -> None:
    """Overwrite ``masked_accounts`` with a copy of the master in which ``columns`` are masked."""
    run.replace("masked_accounts", masking.mask_columns(accounts, columns, seed))


@job
def mask_csv_files(run: Attempt, extracts: DataFrame, seed: int = DEFAULT_SEED) -> None:
    """Overwrite ``masked_lines`` and export it as ``masked_files``, with one folder per input file."""
    masked = run.replace("masked_lines", masking.mask_csv_lines(extracts, seed)).rows
    run.export(
        "masked_files", lambda folder: write_lines(masked, "masked_line", folder)
    )


@job
def export_rehearsal_tables(
    run: Attempt,
    accounts: DataFrame,
    requests: DataFrame,
    holds: DataFrame,
    secret: str,
) -> None:
    """Export ``rehearsal_tables``: an input folder of masked accounts, requests and holds with consistent join keys.

    Each account number maps to a format-preserving pseudonym that is deterministic for a given ``secret``.
    Nothing is published unless each pseudonym's row counts in the export match its account number's in the source.
    Neither the secret nor the mapping from account numbers to pseudonyms is stored.
    """
    pseudonymizer = Pseudonymizer(secret)
    originals = dict(zip(rehearsal.ROW_COUNT_COLUMNS, (accounts, requests, holds)))

    def write_and_reconcile(folder: str) -> None:
        export = Tables(run.warehouse.spark, folder)
        masked = {
            name: export.add(name, df)
            for name, df in rehearsal.mask_tables(originals, pseudonymizer).items()
        }
        if (
            mismatch_count := rehearsal.reconcile_masked_copies(
                originals, masked, pseudonymizer
            )
            .filter("NOT agree")
            .count()
        ):
            raise CheckFailed(
                f"rehearsal_tables: the row counts of {mismatch_count} numbers differ from the real ones"
            )

    run.export("rehearsal_tables", write_and_reconcile)


@job
def generate_ids(run: Attempt, rows: int, seed: int = DEFAULT_SEED) -> None:
    """Overwrite ``generated_ids`` with rows of random identifiers."""
    run.replace(
        "generated_ids", synthetic.generate_ids(run.warehouse.spark, rows, seed)
    )


@job
def generate_accounts(run: Attempt, rows: int, seed: int = DEFAULT_SEED) -> None:
    """Overwrite ``generated_accounts`` with random customer accounts, backdated from the run time."""
    accounts = synthetic.generate_accounts(
        run.warehouse.spark, rows, run.time.date(), seed
    )
    run.replace("generated_accounts", accounts)


@job
def generate_requests(
    run: Attempt, customers: DataFrame, seed: int = DEFAULT_SEED
) -> None:
    """Overwrite ``generated_requests`` with one random request per customer row."""
    run.replace("generated_requests", synthetic.generate_requests(customers, seed))


@job
def generate_lookalike(
    run: Attempt, accounts: DataFrame, scale: float = 1.0, seed: int = DEFAULT_SEED
) -> None:
    """Overwrite ``lookalike_accounts`` with a synthetic master that matches the real master's distributions.

    The distributions are also published, as ``lookalike_shapes`` and ``lookalike_traits``.
    """
    group_shapes = run.replace(
        "lookalike_shapes", lookalike.profile_group_shapes(accounts)
    )
    histograms = run.replace(
        "lookalike_traits", lookalike.build_attribute_histograms(accounts, run.time)
    )
    synthetic_accounts = lookalike.generate(
        group_shapes.rows, histograms.rows, run.time, seed, scale, avoid=accounts
    )
    run.replace("lookalike_accounts", synthetic_accounts)

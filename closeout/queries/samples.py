"""Masked and synthetic test data. Generated tables match the master table's row count."""

from pyspark.sql import DataFrame, SparkSession

from closeout.functions.stand_ins import Pseudonymizer
from closeout.operators import rehearsal
from closeout.plans import sample_data
from closeout.queries.settings import create_run, read
from closeout.sources.tables import Tables

# For sample data only: a production export needs a long random secret.
SAMPLE_SECRET = "42"


def mask_account_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Return the master table with masked account numbers, names and addresses, plus their preserved lengths."""
    result = sample_data.mask_account_columns(
        create_run(spark), *read(spark, folder, "accounts")
    )
    return result.table("masked_accounts").selectExpr(
        "acct_id",
        "acct_type",
        "status",
        "acct_number",
        "customer_name",
        "address",
        "length(acct_number) AS number_length",
        "length(customer_name) AS name_length",
        "length(address) AS address_length",
    )


def mask_csv_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the extract file lines with all four fields masked."""
    result = sample_data.mask_csv_files(
        create_run(spark), *read(spark, folder, "inbound_lines")
    )
    return result.table("masked_lines")


def export_rehearsal_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Return each account number, its pseudonym and its row counts in the exported master, requests and holds."""

    def read_tables(path: str) -> dict[str, DataFrame]:
        return {
            name: Tables(spark, path).read_as_stored(name)
            for name in rehearsal.ROW_COUNT_COLUMNS
        }

    source_tables = read_tables(folder)
    result = sample_data.export_rehearsal_tables(
        create_run(spark), *source_tables.values(), SAMPLE_SECRET
    )
    masked_tables = read_tables(result.locations["rehearsal_tables"])
    return rehearsal.reconcile_masked_copies(
        source_tables, masked_tables, Pseudonymizer(SAMPLE_SECRET)
    ).drop("agree")


def generate_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Generate random identifiers in four widths."""
    (accounts,) = read(spark, folder, "accounts")
    return sample_data.generate_ids(create_run(spark), accounts.count()).table(
        "generated_ids"
    )


def generate_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Generate random customer accounts."""
    (accounts,) = read(spark, folder, "accounts")
    return sample_data.generate_accounts(create_run(spark), accounts.count()).table(
        "generated_accounts"
    )


def generate_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Generate a random request for each customer row."""
    result = sample_data.generate_requests(
        create_run(spark), *read(spark, folder, "customer_records")
    )
    return result.table("generated_requests")


def fitted_test_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Generate a synthetic master modeled on the source's group structure, statuses, dates and data quality issues."""
    result = sample_data.generate_lookalike(
        create_run(spark), *read(spark, folder, "accounts")
    )
    return result.table("lookalike_accounts")

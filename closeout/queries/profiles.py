"""Data profiling and data quality checks for the input tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from closeout.operators import dialects, quality, sketches
from closeout.plans import reports
from closeout.queries.settings import RUN_TIME, create_run, read
from closeout.sources.schemas import MASTER_TABLES, SCHEMAS
from closeout.sources.tables import Tables


def normalize_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize the three account tables to a common schema, tagging each row with its source."""
    return dialects.normalize_all(*read(spark, folder, *MASTER_TABLES))


def status_disagreements(spark: SparkSession, folder: str) -> DataFrame:
    """Return account numbers that are open in one of the three account tables and closed in another."""
    return dialects.status_disagreements(*read(spark, folder, *MASTER_TABLES))


def date_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Return rows whose open and close dates are inconsistent with their status or each other."""
    return quality.date_anomalies(*read(spark, folder, "accounts"), RUN_TIME)


def group_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return counts and ID lists of main and sub-accounts for each account number."""
    return quality.group_profile(*read(spark, folder, "accounts"))


def group_id_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the group profile in bounded-size pages, to support groups with too many IDs for one row."""
    return quality.group_pages(*read(spark, folder, "accounts"))


def find_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Return sub-accounts that have no main account."""
    return quality.find_orphans(*read(spark, folder, "accounts")).select(
        "acct_id",
        "acct_number",
        "status",
        "customer_name",
        "address",
        "open_dt",
        "closed_dt",
    )


def find_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return rows that share an account number, flagging those also duplicated by type or active status."""
    return quality.find_duplicates(*read(spark, folder, "accounts"))


def request_presence(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each account number is in the request list, the master table or both."""
    return quality.request_presence(*read(spark, folder, "accounts", "close_requests"))


def constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the master table's not-null, length and unique key violations."""
    return quality.constraint_violations(*read(spark, folder, "accounts"))


def export_column_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Return a data dictionary with the declared type and profile of every column in every table."""
    tables = {name: Tables(spark, folder).read_as_stored(name) for name in SCHEMAS}
    return reports.export_column_dictionary(create_run(spark), tables).table(
        "column_dictionary"
    )


def approx_column_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Return the approximate distinct count of each column in the three account tables."""
    estimates = (
        sketches.column_cardinality(df).selectExpr(f"'{name}' AS table_name", "*")
        for name, df in zip(MASTER_TABLES, read(spark, folder, *MASTER_TABLES))
    )
    return reduce(DataFrame.union, estimates)


def approx_heavy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return heavy-hitter account numbers (at least 0.1% of master rows) with estimated row counts."""
    return sketches.heavy_groups(*read(spark, folder, "accounts"))

"""Adapters that normalize source account tables to the canonical schema used by the closure jobs."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, greatest, least

from closeout.functions.codes import normalize_code

CANONICAL_SCHEMA = {
    "acct_id": "bigint",
    "acct_number": "string",
    "acct_type": "int",
    "status": "string",
    "customer_name": "string",
    "address": "string",
    "open_dt": "timestamp_ntz",
    "closed_dt": "timestamp_ntz",
}


def _status_from_text(column: str) -> str:
    return f"""CASE WHEN {normalize_code(column)} IN ('ACTIVE', 'OPEN') THEN 'ACTIVE'
                    WHEN {normalize_code(column)} = 'CLOSED' THEN 'CLOSED' ELSE {column} END"""


# Each dialect maps canonical columns to SQL expressions. Unmapped columns are null.
DIALECTS = {
    "accounts": {name: name for name in CANONICAL_SCHEMA}
    | {"status": _status_from_text("status")},
    "customer_accounts": {
        "acct_number": "account_number",
        "acct_type": f"CASE {normalize_code('account_type')} = 'MAIN' WHEN true THEN 1 WHEN false THEN 2 END",
        "status": "IF(close_date IS NULL, 'ACTIVE', 'CLOSED')",
        "customer_name": "customer_name",
        "address": "address",
        "open_dt": "open_date",
        "closed_dt": "close_date",
    },
    "customer_records": {
        "acct_number": "customer_number",
        "acct_type": "1",
        "status": "CASE status WHEN 1 THEN 'ACTIVE' WHEN 2 THEN 'CLOSED' ELSE string(status) END",
        "open_dt": "open_date",
        "closed_dt": "close_date",
    },
}


def normalize_accounts(df: DataFrame, dialect: str | dict[str, str]) -> DataFrame:
    """Convert ``df`` to the canonical schema. ``dialect`` is a ``DIALECTS`` key or a custom column mapping."""
    column_mapping = DIALECTS[dialect] if isinstance(dialect, str) else dialect
    return df.selectExpr(
        *(
            f"CAST({column_mapping.get(name, 'NULL')} AS {data_type}) AS {name}"
            for name, data_type in CANONICAL_SCHEMA.items()
        )
    )


def normalize_all(
    accounts: DataFrame, customer_accounts: DataFrame, customers: DataFrame
) -> DataFrame:
    """Normalize and union the three account tables, tagging each row with its ``source_table``."""
    normalized = (
        normalize_accounts(df, dialect).selectExpr(f"'{dialect}' AS source_table", "*")
        for dialect, df in zip(DIALECTS, (accounts, customer_accounts, customers))
    )
    return reduce(DataFrame.union, normalized)


def status_disagreements(
    accounts: DataFrame, customer_accounts: DataFrame, customers: DataFrame
) -> DataFrame:
    """Find unpropagated closures: account numbers that are active in one table and closed in another.

    A number's status in a table is ACTIVE if any of its rows is active, else CLOSED if any is closed, else null.
    """
    normalized = normalize_all(accounts, customer_accounts, customers)
    valid_rows = normalized.filter(
        "acct_number IS NOT NULL AND status IN ('ACTIVE', 'CLOSED')"
    )
    is_active_exprs = (
        f"any(IF(source_table = '{name}', status = 'ACTIVE', NULL)) AS {name}"
        for name in DIALECTS
    )
    active_flags = valid_rows.groupBy("acct_number").agg(*map(expr, is_active_exprs))
    status_exprs = (
        f"CASE {name} WHEN true THEN 'ACTIVE' WHEN false THEN 'CLOSED' END AS {name}_status"
        for name in DIALECTS
    )
    return active_flags.filter(least(*DIALECTS) != greatest(*DIALECTS)).selectExpr(
        "acct_number", *status_exprs
    )

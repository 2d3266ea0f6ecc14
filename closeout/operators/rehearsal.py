"""Masked copies of the closure job inputs that produce the same rule outcomes as the original data."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, struct

from closeout.functions.stand_ins import Pseudonymizer
from closeout.operators.groups import ACCT_NUMBER_COL
from closeout.operators.masking import mask_columns

# Maps each input table to the column that holds its row count per account number.
ROW_COUNT_COLUMNS = {
    "accounts": "account_rows",
    "close_requests": "request_rows",
    "account_holds": "hold_rows",
}
PERSONAL_TEXT_COLUMNS = ("customer_name", "address", "modify_user")
# The seed is independent of the secret, so the digits that mask these columns reveal nothing about it.
_TEXT_SEED = 0


def mask_tables(
    tables: Mapping[str, DataFrame], pseudonymizer: Pseudonymizer
) -> dict[str, DataFrame]:
    """Pseudonymize account numbers and mask ``PERSONAL_TEXT_COLUMNS`` with random digits, keeping all rows and columns.

    Nulls are preserved. Other columns are copied unchanged, so drop any custom columns that contain PII.
    """
    masked = {
        name: df.withColumn(ACCT_NUMBER_COL, pseudonymizer.of(col(ACCT_NUMBER_COL)))
        for name, df in tables.items()
    }
    pii_cols = [
        col_name
        for col_name in PERSONAL_TEXT_COLUMNS
        if col_name in masked["accounts"].columns
    ]
    return masked | {
        "accounts": mask_columns(
            masked["accounts"], pii_cols, _TEXT_SEED, keep_nulls=True
        )
    }


def reconcile_masked_copies(
    source_tables: Mapping[str, DataFrame],
    masked_tables: Mapping[str, DataFrame],
    pseudonymizer: Pseudonymizer,
) -> DataFrame:
    """Return each account number with its ``masked_number`` and its ``ROW_COUNT_COLUMNS`` in the masked tables.

    ``agree`` is true if those counts match the source tables. Unmatched pseudonyms are included with
    ``agree`` set to false. This mapping reverses the masking, so store it separately from the masked data.
    """
    count_cols = ROW_COUNT_COLUMNS.values()
    expected_counts = _count_rows(source_tables).select(
        ACCT_NUMBER_COL,
        pseudonymizer.of(col(ACCT_NUMBER_COL)).alias("masked_number"),
        struct(*count_cols).alias("wanted"),
    )
    actual_counts = _count_rows(masked_tables).withColumnRenamed(
        ACCT_NUMBER_COL, "masked_number"
    )
    joined = expected_counts.join(actual_counts, "masked_number", "full").fillna(0)
    return joined.select(
        ACCT_NUMBER_COL,
        "masked_number",
        *count_cols,
        struct(*count_cols).eqNullSafe(col("wanted")).alias("agree"),
    )


def _count_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    tagged_tables = (
        tables[name].select(ACCT_NUMBER_COL, lit(index).alias("mark"))
        for index, name in enumerate(ROW_COUNT_COLUMNS)
    )
    count_exprs = (
        expr(f"count_if(mark = {index}) AS {col_name}")
        for index, col_name in enumerate(ROW_COUNT_COLUMNS.values())
    )
    return (
        reduce(DataFrame.union, tagged_tables)
        .dropna()
        .groupBy(ACCT_NUMBER_COL)
        .agg(*count_exprs)
    )

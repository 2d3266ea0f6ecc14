"""Track which published table version a DataFrame was read from, and check whether it still matches.

The version tag is column metadata, so reading it needs no Spark job or file listing. It survives filters,
joins, unions, caching, checkpoints and Parquet round trips. It therefore records lineage, but does not
guarantee that no rows were dropped or added. Use ``has_same_rows`` to compare the data itself.
"""

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, xxhash64
from pyspark.sql.types import ArrayType, MapType, StructType, VariantType

from closeout.functions.sql_text import quoted

_TAG = "closeout.version"
# Spark cannot hash maps or variants, so any type that may contain one is cast to string first.
_NESTED = (ArrayType, MapType, StructType, VariantType)


def with_version(rows: DataFrame, version: str) -> DataFrame:
    """Tag every column's metadata with ``version``."""
    column_metadata = {
        field.name: field.metadata | {_TAG: version} for field in rows.schema
    }
    return rows.select(
        [
            col(quoted(name)).alias(name, metadata=metadata)
            for name, metadata in column_metadata.items()
        ]
    )


def get_source_versions(rows: DataFrame) -> set[str]:
    """Return the columns' version tags. Computed and external columns have none."""
    return {field.metadata[_TAG] for field in rows.schema if _TAG in field.metadata}


def has_same_rows(rows: DataFrame, stored_df: DataFrame) -> bool:
    """Return whether ``rows`` equals ``stored_df``, counting duplicates but ignoring order and extra columns.

    No job runs if the plans are equivalent. Otherwise each side is scanned once for a checksum, without shuffling rows.
    """
    if not set(stored_df.columns) <= set(rows.columns):
        return False
    if rows.columns == stored_df.columns and rows.sameSemantics(stored_df):
        return True
    return _checksum(rows.select(*map(quoted, stored_df.columns))) == _checksum(
        stored_df
    )


def _checksum(rows: DataFrame) -> Row:
    """Return the row count and the sum of row hashes. ``xxhash64`` skips nulls, so null flags are hashed too."""
    columns = [col(quoted(name)) for name in rows.columns]
    values = (
        column.cast("string") if isinstance(field.dataType, _NESTED) else column
        for column, field in zip(columns, rows.schema)
    )
    return rows.select(
        count("*"), F.sum(xxhash64(*map(isnull, columns), *values).cast("decimal(28)"))
    ).first()

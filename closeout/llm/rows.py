"""Helpers for passing input rows through an operator without column name collisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, to_json, xxhash64

from closeout.functions.sql_text import quoted
from closeout.operators.joins import sparse_join


def select_texts(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, cast to the types the operators expect."""
    return documents.selectExpr("bigint(doc_id) AS doc_id", "string(text) AS text")


def pack(documents: DataFrame, **extra_columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct so they cannot collide with the added ``extra_columns``."""
    return documents.select(
        struct("*").alias("row"),
        *(column.alias(name) for name, column in extra_columns.items()),
    )


def unpack(packed_df: DataFrame, *result_names: str) -> DataFrame:
    """Flatten the ``row`` struct and add the result columns, replacing input columns of the same name."""
    columns = {
        name: col(f"row.{quoted(name)}")
        for name in packed_df.schema["row"].dataType.names
    }
    retained_columns = {
        name: column
        for name, column in columns.items()
        if name in result_names or name.lower() not in result_names
    }
    return packed_df.select(
        *(retained_columns | {name: col(name) for name in result_names}).values()
    )


def row_hash(documents: DataFrame, seed: int = 0) -> Column:
    """Return a 64-bit hash of all columns, using JSON serialization because Spark cannot hash every type."""
    other_columns = (
        quoted(name) for name in sorted(documents.columns) if name != "text"
    )
    as_json = to_json(struct(*other_columns), {"timeZone": "UTC"})
    return xxhash64(lit(seed), as_json, col("text").cast("string"))


def join_by_id(df: DataFrame, lookup_df: DataFrame, how: str = "inner") -> DataFrame:
    """Join on ``doc_id`` to a materialized table that matches few documents. Only matching texts are shuffled."""
    return sparse_join(df, lookup_df, "doc_id", how)

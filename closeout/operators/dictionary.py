"""A data dictionary that combines each table's declared schema with column profiling statistics."""

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from itertools import chain

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, StringType, StructField

from closeout.functions.sql_text import quoted
from closeout.operators.joins import sparse_join
from closeout.sources.literals import create_literal_df
from closeout.sources.scratch import materialize

DICTIONARY = (
    "table_name string, column_name string, ordinal int, data_type string, numeric_precision int,"
    " numeric_scale int, row_count bigint, null_count bigint, max_length int, is_key boolean"
)
CONCURRENT_TABLES = 8
_HASH = "xxhash64"
# Decimal precision of each integer type.
_DIGITS = {"tinyint": 3, "smallint": 5, "int": 10, "bigint": 19}


def column_dictionary(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per column with its type, exact null count, maximum length and candidate key flag."""
    spark = next(iter(tables.values())).sparkSession
    with ThreadPoolExecutor(CONCURRENT_TABLES) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(_profile_table), name, df)
            for name, df in tables.items()
        ]
    return create_literal_df(
        spark, DICTIONARY, chain.from_iterable(future.result() for future in futures)
    )


def _profile_table(table: str, rows: DataFrame) -> list[dict]:
    """Compute column statistics in one scan, then check uniqueness, shuffling only columns without nulls."""
    fields = rows.schema.fields
    count_exprs = ", ".join(f"count({quoted(field.name)})" for field in fields)
    length_exprs = ", ".join(
        (
            f"max(length({quoted(field.name)}))"
            if isinstance(field.dataType, StringType)
            else "int(NULL)"
        )
        for field in fields
    )
    row_count, non_null_counts, max_lengths = rows.selectExpr(
        "count(*)", f"array({count_exprs})", f"array({length_exprs})"
    ).first()
    key_columns = _unique_columns(
        rows,
        [field for field, count in zip(fields, non_null_counts) if count == row_count],
    )
    return [
        {
            "table_name": table,
            "column_name": field.name,
            "ordinal": index + 1,
            "data_type": field.dataType.simpleString(),
            **_numeric_size(field.dataType),
            "row_count": row_count,
            "null_count": row_count - non_null_counts[index],
            "max_length": max_lengths[index],
            "is_key": field.name in key_columns,
        }
        for index, field in enumerate(fields)
    ]


def _numeric_size(kind: DataType) -> dict[str, int]:
    if isinstance(kind, DecimalType):
        return {"numeric_precision": kind.precision, "numeric_scale": kind.scale}
    if kind.simpleString() in _DIGITS:
        return {"numeric_precision": _DIGITS[kind.simpleString()], "numeric_scale": 0}
    return {}


def _unique_columns(rows: DataFrame, fields: list[StructField]) -> set[str]:
    """Return the names of columns without duplicates. Only their 64-bit hashes are shuffled, in one scan."""
    if not fields:
        return set()
    columns = [quoted(field.name) for field in fields]
    hash_exprs = ", ".join(f"{_HASH}({column})" for column in columns)
    hashes = rows.selectExpr(f"posexplode(array({hash_exprs})) AS (place, hash)")
    duplicate_hashes = hashes.groupBy("place", "hash").count().filter("count > 1")
    sample_hashes = dict(duplicate_hashes.groupBy("place").agg(F.min("hash")).collect())
    if not sample_hashes:
        return {field.name for field in fields}

    def has_duplicates(index: int) -> bool:
        values = rows.selectExpr(
            f"{columns[index]} AS value", f"{_HASH}({columns[index]}) AS hash"
        )
        candidates = sparse_join(
            values,
            materialize(duplicate_hashes.filter(f"place = {index}")).rows,
            "hash",
            "left_semi",
        )
        return not candidates.groupBy("value").count().filter("count > 1").isEmpty()

    # Checking one repeated hash almost always confirms a duplicate. Check the rest only on a hash collision.
    sample_exprs = (
        f"IF({_HASH}({columns[index]}) = {hash_value}L, {columns[index]}, NULL)"
        for index, hash_value in sample_hashes.items()
    )
    confirmed_flags = rows.selectExpr(
        *(f"min({expr}) = max({expr})" for expr in sample_exprs)
    ).first()
    non_unique_indices = {
        index
        for index, is_confirmed in zip(sample_hashes, confirmed_flags)
        if is_confirmed or has_duplicates(index)
    }
    return {
        field.name
        for index, field in enumerate(fields)
        if index not in non_unique_indices
    }

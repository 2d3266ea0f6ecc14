"""Distributed row numbering that avoids moving all rows to a single partition."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from closeout.functions.sql_text import quoted
from closeout.operators.joins import shuffle_partitions
from closeout.sources.scratch import materialize

FEW_COPIES = 10
COPIES_PER_CHUNK = 10_000
# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_PLACE_IN_PARTITION = f"monotonically_increasing_id() & {2**33 - 1}"


def with_row_number(
    rows: DataFrame, output_col: str, *order: Column | str
) -> DataFrame:
    """Prepend ``output_col`` with the 1-based row number in ``order``, which must have no ties.

    Rows are range partitioned and numbered within each partition. Only the per-partition row counts
    are collected to the driver, to compute the partition offsets.
    """
    partitioned, offset_sql = _range_partition_with_offsets(rows, "1", order)
    return partitioned.selectExpr(
        f"{offset_sql} + _place + 1 AS {output_col}", "*"
    ).drop("_range", "_place")


def with_unique_id(rows: DataFrame, output_col: str, above: int) -> DataFrame:
    """Prepend ``output_col`` with unique ids greater than ``above``. Avoids a shuffle, but ids may have gaps."""
    num_partitions = shuffle_partitions(rows.sparkSession)
    id_sql = f"{above + 1}L + ({_PLACE_IN_PARTITION}) * {num_partitions} + spark_partition_id()"
    return rows.coalesce(num_partitions).selectExpr(f"{id_sql} AS {output_col}", "*")


def with_exclusive_prefix_sum(
    rows: DataFrame, output_col: str, value_sql: str, *order: Column | str
) -> DataFrame:
    """Prepend ``output_col`` with the sum of the integer expression ``value_sql`` over all preceding rows."""
    partitioned, offset_sql = _range_partition_with_offsets(rows, value_sql, order)
    local_sum_sql = f"sum({value_sql}) OVER (PARTITION BY _range ORDER BY _place ROWS UNBOUNDED PRECEDING) - ({value_sql})"
    return partitioned.selectExpr(
        f"{offset_sql} + {local_sum_sql} AS {output_col}", "*"
    ).drop("_range", "_place")


def _range_partition_with_offsets(
    rows: DataFrame, value_sql: str, order: tuple[Column | str, ...]
) -> tuple[DataFrame, str]:
    """Range partition ``rows`` by ``order`` and compute each partition's offset.

    Returns the rows with their partition id (``_range``) and index within it (``_place``), and a SQL
    expression for the sum of ``value_sql`` over all preceding partitions.
    """
    partitioned = materialize(
        rows.orderBy(*order).selectExpr(
            "*", "spark_partition_id() AS _range", f"{_PLACE_IN_PARTITION} AS _place"
        )
    ).rows
    totals = dict(
        partitioned.groupBy("_range").agg(expr(f"sum({value_sql})")).collect()
    )
    offsets = accumulate(
        (totals.get(partition_id, 0) for partition_id in range(max(totals, default=0))),
        initial=0,
    )
    return (
        partitioned,
        f"array({', '.join(f'{offset}L' for offset in offsets)})[_range]",
    )


def repeat_rows(
    rows: DataFrame, times: str, index_col: str, *, key: str | None = None
) -> DataFrame:
    """Repeat each row by the count in column ``times``, adding a 0-based copy index as ``index_col``.

    To avoid skew, rows with many copies are first split into chunks and repartitioned. ``key`` is an
    optional unique column to repartition by; otherwise all columns are used.
    """
    chunk_size = COPIES_PER_CHUNK
    low_fanout = rows.filter(f"{times} BETWEEN 1 AND {FEW_COPIES}").selectExpr(
        "*", "0L AS _from"
    )
    chunks = rows.filter(f"{times} > {FEW_COPIES}").selectExpr(
        "*", f"explode(sequence(0L, {times} - 1L, {chunk_size}L)) AS _from"
    )
    partition_cols = [key, "_from"] if key else chunks.columns
    high_fanout = chunks.repartition(
        shuffle_partitions(rows.sparkSession), *map(quoted, partition_cols)
    )
    copy_index_sql = f"explode(sequence(_from, least(_from + {chunk_size}, {times}) - 1)) AS {index_col}"
    return (
        low_fanout.unionByName(high_fanout)
        .selectExpr("*", copy_index_sql)
        .drop("_from")
    )

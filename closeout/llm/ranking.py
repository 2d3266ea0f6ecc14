"""Top-N per group, for groups that may be far too large to sort in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import col, lit, pmod, row_number, xxhash64

from closeout.operators.joins import shuffle_partitions

# Number of partial top-N lists per group that one task merges.
MERGE_FAN_IN = 256


def top_n_per_group(
    rows: DataFrame, group_col: str, order: Sequence[Column], count: int
) -> DataFrame:
    """Return the top ``count`` rows per group with a 1-based ``rank``. Input rows must be distinct.

    Each group is hashed into buckets, and the top rows of the buckets are combined with a tree merge.
    """
    num_buckets = shuffle_partitions(rows.sparkSession)
    while num_buckets > 1:
        bucket_window = Window.partitionBy(
            group_col, pmod(xxhash64(*rows.columns), lit(num_buckets))
        ).orderBy(*order)
        rows = _rank_and_limit(rows, bucket_window, count).drop("rank")
        num_buckets = -(-num_buckets // MERGE_FAN_IN)
    return _rank_and_limit(rows, Window.partitionBy(group_col).orderBy(*order), count)


def _rank_and_limit(rows: DataFrame, window: WindowSpec, count: int) -> DataFrame:
    return rows.withColumn("rank", row_number().over(window)).filter(
        col("rank") <= count
    )

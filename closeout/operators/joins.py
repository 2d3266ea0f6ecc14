"""Equi-joins that handle skewed join keys.

A side is broadcast only if its size is within ``spark.sql.autoBroadcastJoinThreshold``. Otherwise
the join shuffles, and hot keys are salted across all partitions. Adaptive query execution (AQE)
alone is not enough: it cannot split a skewed join whose other side comes directly from an
aggregation on the same key, which is how group totals are computed.
"""

from contextlib import suppress
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    expr,
    isnull,
    lit,
    sequence,
    when,
)
from pyspark.sql.types import DateType, NumericType, StringType, TimestampNTZType

from closeout.functions.sql_text import quoted
from closeout.sources.scratch import materialize

SAMPLE_FRACTION = 0.01
MIN_HOT_ROWS = 5_000
# Any key beyond this limit holds under 0.4% of the rows; AQE handles the remaining skew.
MAX_HOT_KEYS = 256
SALTS_PER_PARTITION = 4
# Lookups up to this estimated size per partition use a shuffle hash join, to avoid sorting the other side.
MAX_HASHED_BYTES = 4 * 2**20
# Prefilter a table only if the filter keys are smaller than this fraction of the table's key column.
SELECTIVE_SHARE = 0.05
# Maximum Bloom filter size in 64-bit words, which keeps it safe to broadcast. The false positive
# rate is 0.1% up to 8 million keys, and 10% at 50 million.
MAX_FILTER_WORDS = 2**22
KEYS_PER_FILTER_WORD = 2


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, as shown by ``explain("cost")``. Does not trigger a job."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the estimated size of ``rows`` is within the session's broadcast threshold."""
    return (
        estimated_bytes(rows) <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    num_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(num_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def prefilter(rows: DataFrame, key: str, filter_keys: DataFrame) -> DataFrame:
    """Drop rows whose key is not in ``filter_keys`` before an aggregation, if the filter is selective.

    The filter applies only if the key set is much smaller than the table. Otherwise all rows are
    returned, since aggregating them is cheaper than joining them first. A key set too large to
    broadcast is applied as a Bloom filter, so some false positives may remain.
    """
    keys = filter_keys.select(key)
    if estimated_bytes(keys) >= SELECTIVE_SHARE * estimated_bytes(rows.select(key)):
        return rows
    if fits_broadcast(keys):
        return rows.join(broadcast(keys.distinct()), key, "left_semi")
    return split_by_bloom_filter(rows, key, keys)[0]


class HotKeys:
    """The most frequent values of a column, sampled lazily and cached.

    The sample affects only partitioning, never the join result.
    """

    def __init__(self, rows: DataFrame, column: str):
        self._keys = rows.selectExpr(f"{column} AS key")

    @cached_property
    def values(self) -> list:
        """Up to ``MAX_HOT_KEYS`` non-null hot key values."""
        min_sample_count = max(MIN_HOT_ROWS, _salt_count(self._keys)) * SAMPLE_FRACTION
        counts = (
            self._keys.dropna().sample(SAMPLE_FRACTION, seed=0).groupBy("key").count()
        )
        hot_keys = counts.filter(f"count >= {min_sample_count}").orderBy(desc("count"))
        return [row.key for row in hot_keys.limit(MAX_HOT_KEYS).collect()]


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | list[str],
    how: str = "inner",
    *,
    spread: str | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join skewed ``rows`` to a ``lookup`` with few rows per key (inner, left, semi or anti).

    ``spread`` is an optional SQL expression, such as a row id, that distinguishes the rows of a hot
    key and is hashed to compute the salt. ``hot`` holds the hot values of the first join key and
    can be reused across joins of the same rows.
    """
    join_keys = [on] if isinstance(on, str) else on
    if fits_broadcast(lookup):
        return rows.join(broadcast(lookup), join_keys, how)
    if how == "inner" and fits_broadcast(rows):
        return broadcast(rows).join(lookup, join_keys)
    if estimated_bytes(lookup) <= MAX_HASHED_BYTES * shuffle_partitions(
        rows.sparkSession
    ):
        lookup = lookup.hint("shuffle_hash")
    hot = hot or HotKeys(rows, join_keys[0])
    rows, lookup = _salt(
        rows, lookup, join_keys[0], hot, spread or _row_identity(rows), "_salt"
    )
    return rows.join(lookup, [*join_keys, "_salt"], how).drop("_salt")


def split_by_bloom_filter(
    rows: DataFrame, key: str, filter_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without shuffling them, into possible matches of ``filter_keys`` and definite non-matches.

    Uses a blocked Bloom filter: each key sets four bits of one word in a table of bounded size.
    """
    keys = filter_keys.select(
        col(key).try_cast(rows.schema[key].dataType).alias(key)
    ).dropna()
    num_words = min(keys.count() // KEYS_PER_FILTER_WORD + 1, MAX_FILTER_WORDS)
    word_index = expr(f"pmod(shiftright(xxhash64({key}), 24), {num_words})")
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright(xxhash64({key}), {shift}) & 63))"
        for shift in (0, 6, 12, 18)
    )
    bloom = materialize(
        keys.groupBy(word_index.alias("_word")).agg(expr(f"bit_or({bitmask}) AS _bits"))
    ).rows
    # Alias the filter so its file metadata does not conflict with the metadata used to identify rows.
    bloom = bloom.select("_word", "_bits").alias("_bloom")
    probed = rows.join(broadcast(bloom), word_index == col("_word"), "left")
    might_match = expr(
        f"{key} IS NOT NULL AND (({bitmask}) & ~coalesce(_bits, 0L)) = 0"
    )
    return probed.filter(might_match).drop("_word", "_bits"), probed.filter(
        ~might_match
    ).drop("_word", "_bits")


def sparse_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | list[str],
    how: str = "inner",
    *,
    spread: str | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join wide rows with a low match rate like ``lookup_join``, but shuffle only candidate matches.

    Without ``spread`` or ``hot``, the join key is assumed to be nearly unique and any skew is left to
    AQE. The lookup is read more than once, so it should be materialized. A left or anti join with a
    lookup too large to broadcast scans ``rows`` twice.
    """
    if fits_broadcast(lookup):
        return rows.join(broadcast(lookup), on, how)
    candidates, unmatched = split_by_bloom_filter(
        rows, on if isinstance(on, str) else on[0], lookup
    )
    if spread or hot:
        joined = lookup_join(candidates, lookup, on, how, spread=spread, hot=hot)
    else:
        joined = candidates.join(lookup, on, how)
    return (
        joined.unionByName(unmatched, allowMissingColumns=True)
        if how in ("left", "left_anti")
        else joined
    )


def many_to_many_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner join two DataFrames, either of which may have hot keys."""
    if fits_broadcast(right):
        return left.join(broadcast(right), key)
    if fits_broadcast(left):
        return broadcast(left).join(right, key)
    hot_left = HotKeys(left, key)
    hot_right = HotKeys(right, key)
    left, right = _salt(left, right, key, hot_left, _row_identity(left), "_left_salt")
    right, left = _salt(
        right, left, key, hot_right, _row_identity(right), "_right_salt"
    )
    return left.join(right, [key, "_left_salt", "_right_salt"]).drop(
        "_left_salt", "_right_salt"
    )


def _row_identity(rows: DataFrame) -> str:
    """Return SQL expressions that distinguish rows without an id column.

    Uses the Parquet file name and row index if available, otherwise the partition id and column
    values. Unlike a random number, these are stable across task retries.
    """
    with suppress(AnalysisException):
        if (
            "row_index"
            in rows.select(rows.metadataColumn("_metadata")).schema[0].dataType.names
        ):
            return "_metadata.file_name, _metadata.row_index"
    scalar_types = (StringType, NumericType, DateType, TimestampNTZType)
    columns = (
        quoted(field.name)
        for field in rows.schema
        if isinstance(field.dataType, scalar_types)
    )
    return ", ".join(["spark_partition_id()", *columns])


def _salt_count(rows: DataFrame) -> int:
    return SALTS_PER_PARTITION * shuffle_partitions(rows.sparkSession)


def _salt(
    skewed: DataFrame,
    replicated: DataFrame,
    key: str,
    hot: HotKeys,
    spread: str,
    salt_col: str,
) -> tuple[DataFrame, DataFrame]:
    """Salt the hot-key rows of ``skewed`` and repeat those of ``replicated`` once per salt value."""
    num_salts = _salt_count(skewed)
    is_hot = col(key).isin(hot.values)
    # Null keys match nothing, but an outer join would still send them all to one task.
    row_salt = when(
        is_hot | isnull(key), expr(f"pmod(hash({spread}), {num_salts})")
    ).otherwise(0)
    all_salts = explode(sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0)))
    return skewed.withColumn(salt_col, row_salt), replicated.withColumn(
        salt_col, all_salts
    )

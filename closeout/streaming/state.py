"""Keyed state tables in a stream's warehouse, maintained at a cost that scales with the micro-batch size."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import shiftright
from pyspark.sql.types import LongType

from closeout.operators.joins import estimated_bytes, sparse_join
from closeout.plans.runs import Attempt
from closeout.sources.scratch import materialize
from closeout.sources.warehouse import apply_upserts

# State lookups filter on ranges of 2 ** RANGE_BITS ids. A batch that touches more than
# MAX_RANGES ranges falls back to a full table scan.
RANGE_BITS = 6
MAX_RANGES = 64


def upsert(
    run: Attempt, table: str, updates_df: DataFrame, key_columns: list[str]
) -> None:
    """Insert or replace rows by key.

    Updates accumulate in a single patch that is merged on read. The table is compacted only once the patch
    rewrites have cost about as much as a full rewrite. Files are sorted by key to enable data skipping.
    """
    warehouse = run.warehouse
    *patches, base = warehouse.current_outputs(table) or [None]
    if base is None:
        run.replace(table, updates_df.sortWithinPartitions(key_columns))
    elif not patches:
        run.patch(table, updates_df.sortWithinPartitions(key_columns), key_columns)
    else:
        patch_df = warehouse.load(patches[0])
        updates_df = materialize(updates_df).rows
        if len(patches) * estimated_bytes(patch_df) < 2 * estimated_bytes(
            warehouse.load(base)
        ):
            run.patch(
                table,
                apply_upserts(patch_df, updates_df, key_columns).sortWithinPartitions(
                    key_columns
                ),
                key_columns,
            )
        else:
            run.replace(
                table,
                apply_upserts(
                    warehouse.read(table), updates_df, key_columns
                ).sortWithinPartitions(key_columns),
            )


def lookup_state(
    run: Attempt, table: str, template_df: DataFrame, keys_df: DataFrame
) -> DataFrame:
    """Return state rows matching the single-column ``keys_df``, or an empty ``template_df`` if no state exists yet."""
    if not run.warehouse.has(table):
        return template_df.limit(0)
    state_df, keys_df, (key_field,) = (
        run.warehouse.read(table),
        materialize(keys_df).rows,
        keys_df.schema,
    )
    if key_field.dataType == LongType():
        state_df = state_df.filter(_build_range_filter(keys_df, key_field.name))
    return sparse_join(state_df, keys_df, key_field.name, "left_semi")


def union_with_state(
    run: Attempt, table: str, batch_df: DataFrame, same: str
) -> DataFrame:
    """Union ``batch_df`` with the state rows that match it on the key column ``same``."""
    return lookup_state(
        run, table, batch_df, batch_df.select(same).distinct()
    ).unionByName(batch_df)


def _build_range_filter(keys_df: DataFrame, key_column: str) -> str:
    """Build a pushdown predicate that lets Parquet skip unrelated id ranges using min/max statistics."""
    buckets = (
        keys_df.dropna()
        .select(shiftright(key_column, RANGE_BITS))
        .distinct()
        .take(MAX_RANGES + 1)
    )
    if len(buckets) > MAX_RANGES:
        return "true"
    predicates = (
        f"{key_column} BETWEEN {bucket << RANGE_BITS} AND {((bucket + 1) << RANGE_BITS) - 1}"
        for (bucket,) in buckets
    )
    return " OR ".join(predicates) or "false"

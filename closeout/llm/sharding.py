"""Partition a corpus into size-bounded shards using extendible hashing.

A shard holds the rows that share a hash prefix. All rows start in one bucket, and an oversized bucket
splits on the next bit without affecting other buckets. As the corpus grows, a row therefore only ever
moves to a descendant of its previous shard.

The directory that maps hash prefixes to buckets is a table with pages of ``PAGE_BITS`` bits. A child page
exists only for a prefix that is still oversized, so a few deep buckets do not double the whole directory.
"""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    expr,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from closeout.llm.rows import pack, row_hash, unpack
from closeout.operators.joins import lookup_join, sparse_join
from closeout.operators.numbering import repeat_rows
from closeout.sources.scratch import MaterializedTable, materialize

SHARD_BYTES = 16 * 2**20
PAGE_BITS = 12
_HASH_BITS = 60


def assign_shards(
    documents: DataFrame, *, max_bytes: int = SHARD_BYTES, seed: int = 0
) -> DataFrame:
    """Assign each row to a shard, adding ``n_bytes``, ``shard_id``, ``shard_depth`` and ``shard_bytes``.

    A row's size is the UTF-8 byte length of its text, or 0 for null text. ``shard_id`` is a 1 bit followed
    by the shard's ``shard_depth``-bit hash prefix. No shard exceeds ``max_bytes``, except that a single
    oversized text gets its own shard.

    The hash covers all columns, including nulls, so duplicate texts are distributed evenly. Exact duplicate
    rows share a shard unless they would overflow it. Result columns replace input columns of the same name.
    Empty input produces no shards.
    """
    text_bytes = expr("bigint(coalesce(octet_length(string(text)), 0))")
    rows = pack(
        documents,
        hash=shiftrightunsigned(row_hash(documents, seed), 64 - _HASH_BITS),
        n_bytes=text_bytes,
    )
    hash_loads, metrics = _compute_hash_loads(rows, max_bytes)
    if metrics["crowded"]:
        rows = _salt_duplicates(
            rows, hash_loads.filter("crowded").select("hash", "n_rows")
        )
        hash_loads = _compute_hash_loads(rows, max_bytes).rows

    assigned_df = reduce(
        _look_up_shard,
        _directory(hash_loads, max_bytes),
        rows.withColumn("shard", lit(None)),
    )
    return unpack(
        assigned_df.select("*", "shard.*"),
        "n_bytes",
        "shard_id",
        "shard_depth",
        "shard_bytes",
    )


def arrange_shards(documents: DataFrame, **options) -> DataFrame:
    """Run ``assign_shards`` and make each shard contiguous in one partition, in deterministic pseudorandom order."""
    partitioned_df = assign_shards(documents, **options).repartition("shard_id")
    return partitioned_df.sortWithinPartitions(
        "shard_id", xxhash64("doc_id", "n_bytes")
    )


def write_shards(documents: DataFrame, path: str, **options) -> DataFrame:
    """Write one Parquet file per shard, under ``shard_id=...`` in the new folder ``path``, and read them back."""
    shards = arrange_shards(documents, **options)
    shards.write.partitionBy("shard_id").parquet(
        path, mode="errorifexists", compression="zstd"
    )
    return (
        documents.sparkSession.read.schema(shards.schema)
        .parquet(path)
        .to(shards.schema.toNullable())
    )


def _compute_hash_loads(rows: DataFrame, max_bytes: int) -> MaterializedTable:
    """Count bytes and rows per hash. A hash is ``crowded`` if it has multiple rows totalling over ``max_bytes``."""
    hash_loads = rows.groupBy("hash").agg(
        expr("sum(n_bytes) AS n_bytes"), expr("count(*) AS n_rows")
    )
    is_hot_key = expr(f"n_rows > 1 AND n_bytes > {max_bytes}")
    return materialize(
        hash_loads.withColumn("crowded", is_hot_key), crowded="count_if(crowded)"
    )


def _salt_duplicates(rows: DataFrame, crowded: DataFrame) -> DataFrame:
    """Salt the ``crowded`` hashes so each duplicate row gets its own, without shuffling them all to one task."""
    salt_expr = "spark_partition_id()"
    deduplicated_df = sparse_join(
        rows, crowded, "hash", spread=salt_expr
    ).dropDuplicates(["hash"])
    salted_hash = shiftrightunsigned(xxhash64("hash", "copy"), 64 - _HASH_BITS)
    salted_df = repeat_rows(
        materialize(deduplicated_df).rows, "n_rows", "copy", key="hash"
    ).withColumn("hash", salted_hash)
    return sparse_join(
        rows, crowded, "hash", "left_anti", spread=salt_expr
    ).unionByName(salted_df.select(rows.columns))


def _directory(hash_loads: DataFrame, max_bytes: int) -> list[tuple[int, DataFrame]]:
    """Build the hash directory, returning each level's prefix length in bits and its ``(slot, shard)`` entries."""
    levels = []
    for prefix_bits in count(PAGE_BITS, PAGE_BITS):
        hash_loads = hash_loads.withColumn(
            "slot", shiftright("hash", _HASH_BITS - prefix_bits)
        )
        slot_loads = hash_loads.groupBy("slot").agg(
            expr("sum(n_bytes) AS n_bytes"), expr("sum(n_rows) AS n_rows")
        )
        # Enumerate the buckets that contain each slot, shallowest first. No bucket spans more than one page.
        candidates = slot_loads.selectExpr(
            "*",
            f"explode(sequence({prefix_bits - PAGE_BITS}, {prefix_bits})) AS shard_depth",
        ).withColumn(
            "shard_id",
            expr(
                f"shiftright({1 << prefix_bits}L | slot, {prefix_bits} - shard_depth)"
            ),
        )
        candidate_loads = candidates.selectExpr(
            "*",
            "sum(n_bytes) OVER (PARTITION BY shard_id) AS shard_bytes",
            "sum(n_rows) OVER (PARTITION BY shard_id) AS shard_rows",
        )
        is_valid_shard = f"shard_bytes <= {max_bytes} OR shard_rows = 1 OR shard_depth = {_HASH_BITS}"
        shallowest_shard = expr(
            f"min(IF({is_valid_shard}, struct(shard_id, shard_depth, shard_bytes), NULL)) AS shard"
        )
        entries, metrics = materialize(
            candidate_loads.groupBy("slot").agg(shallowest_shard),
            oversized="count_if(shard IS NULL)",
        )
        levels.append((prefix_bits, entries.filter("shard IS NOT NULL")))
        if not metrics["oversized"]:
            return levels
        oversized_slots = entries.filter("shard IS NULL").select("slot")
        hash_loads = materialize(
            lookup_join(hash_loads, oversized_slots, "slot", "left_semi", spread="hash")
        ).rows


def _look_up_shard(rows: DataFrame, level: tuple[int, DataFrame]) -> DataFrame:
    prefix_bits, entries = level
    probe_df = rows.withColumn("slot", shiftright("hash", _HASH_BITS - prefix_bits))
    joined_df = lookup_join(
        probe_df,
        entries.withColumnRenamed("shard", "entry"),
        "slot",
        "left",
        spread="hash",
    )
    return joined_df.withColumn("shard", coalesce("shard", "entry")).drop(
        "slot", "entry"
    )

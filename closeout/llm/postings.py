"""Shuffle (document id, value) postings into buckets as compressed blocks instead of one row per posting."""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, log

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import col

from closeout.llm.batches import run_offsets, to_blobs

# Maximum number of buckets a task writes to, so that blocks stay large. More buckets require extra shuffle passes.
FAN_OUT = 1024
# Block schema. ``bucket`` is the start of the target bucket range, and ``beyond`` holds each posting's offset from it.
PACKS = "bucket int, beyond binary, id_steps binary, values binary, origin long"


@dataclass(frozen=True)
class Dealer:
    """Partitions postings into ranges of ``span`` buckets. Each later pass splits a range into ``fan_out`` subranges."""

    span: int
    fan_out: int

    @classmethod
    def to(cls, n_buckets: int) -> "Dealer":
        """Create the first-pass partitioner for a shuffle into ``n_buckets`` buckets."""
        n_passes = max(ceil(log(n_buckets, FAN_OUT)), 1)
        fan_out = ceil(n_buckets ** (1 / n_passes))
        return cls(fan_out ** (n_passes - 1), fan_out)

    def deal(
        self,
        bucket: np.ndarray,
        ids: np.ndarray,
        values: np.ndarray,
        origin: int | None = None,
    ) -> dict:
        """Build one ``PACKS`` block per bucket range. Ids are delta-encoded, so they compress to almost nothing."""
        bucket = bucket.astype(
            np.min_scalar_type(max(bucket.max(initial=0), self.span))
        )
        range_ids, bucket_offsets = np.divmod(bucket, self.span)
        order = np.argsort(range_ids, kind="stable")
        offsets = run_offsets(range_ids[order])
        ids = ids[order]
        id_deltas = np.diff(ids, prepend=0)
        starts = offsets[:-1]
        id_deltas[starts] = ids[starts]
        compress = zstandard.ZstdCompressor(level=1).compress

        def compress_column(column: np.ndarray) -> pa.Array:
            return pa.array(
                map(compress, to_blobs(offsets, column).to_pylist()), pa.binary()
            )

        return {
            "bucket": range_ids[order[starts]].astype(np.int32) * self.span,
            "beyond": (
                compress_column(bucket_offsets[order].astype(np.int32))
                if self.span > 1
                else pa.nulls(len(starts), pa.binary())
            ),
            "id_steps": compress_column(id_deltas),
            "values": compress_column(values[order]),
            "origin": np.full(
                len(starts),
                TaskContext.get().partitionId() if origin is None else origin,
            ),
        }

    def by_bucket(self, blocks_df: DataFrame, dtype: type) -> GroupedData:
        """Run the remaining passes on the blocks from ``deal`` and group by bucket. ``dtype`` is the value type."""
        if self.span == 1:
            return blocks_df.groupBy("bucket")
        next_pass = Dealer(self.span // self.fan_out, self.fan_out)

        def repartition_group(key: tuple, group: pa.Table) -> pa.Table:
            range_start, origin = (value.as_py() for value in key)
            bucket_offsets = np.frombuffer(
                b"".join(_decompress_blobs(group["beyond"])), np.int32
            )
            return pa.table(
                next_pass.deal(
                    range_start + bucket_offsets, *gather(group, dtype), origin
                )
            )

        # Split each range by source partition, so that each group is about the size of one bucket.
        groups = blocks_df.withColumn("origin", col("origin") % self.span).groupBy(
            "bucket", "origin"
        )
        return next_pass.by_bucket(groups.applyInArrow(repartition_group, PACKS), dtype)


def gather(blocks: pa.Table, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """Decode compressed blocks into arrays of ids and values."""
    ids = b"".join(
        np.frombuffer(id_deltas, np.int64).cumsum()
        for id_deltas in _decompress_blobs(blocks["id_steps"])
    )
    return np.frombuffer(ids, np.int64), np.frombuffer(
        b"".join(_decompress_blobs(blocks["values"])), dtype
    )


def _decompress_blobs(blobs: pa.ChunkedArray) -> Iterator[bytes]:
    return map(zstandard.ZstdDecompressor().decompress, blobs.to_pylist())

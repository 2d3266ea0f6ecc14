"""Build word shingle sets and select each document's rarest shingles by corpus frequency for prefix filtering."""

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from closeout.llm.batches import (
    to_list_array,
    map_texts,
    sizes_to_offsets,
    positions_in_runs,
    run_offsets,
    to_blobs,
)
from closeout.llm.postings import PACKS, Dealer, gather
from closeout.llm.words import WHITESPACE_WORD_PATTERN, hash_uint64, split_words
from closeout.operators.joins import shuffle_partitions

SHINGLES_PER_BUCKET = 2**20
# Shingles that are frequent in a sample are excluded from the full count to avoid bucket skew.
# The sample affects only how work is distributed, never the results.
SAMPLE_FRACTION = 0.01
MIN_FREQUENT_IN_SAMPLE = 10
MAX_FREQUENT = 2**20
# Signature length in 64-bit words. Enough to distinguish sets of up to a few hundred shared shingles.
SIGNATURE_WORDS = 8

# Shingles are counted by a 32-bit slot within their bucket. From the most significant bits down, a rank
# holds 8 bits for the log count, 23 for the bucket and 32 for the slot. Shingles that collide in a slot
# are treated as equal and overcounted, which can only add candidates.
_MAX_BUCKETS = 2**23
_LEVEL_SHIFT = 55
_TOP_LEVEL = 255


class ShingleSets(NamedTuple):
    """The sorted, distinct shingle hashes of each text, stored as a flat array with offsets."""

    tokens: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_words: int) -> "ShingleSets":
        """Build each text's set of shingles, with ``shingle_words`` words per shingle."""
        tokens, offsets = split_words(texts, WHITESPACE_WORD_PATTERN).text_shingles(
            shingle_words
        )
        for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            tokens[start:end].sort()
        is_run_start = np.zeros(len(tokens) + 1, bool)
        is_run_start[run_offsets(tokens)] = is_run_start[offsets] = True
        run_starts = np.flatnonzero(is_run_start)
        return cls(tokens[run_starts[:-1]], np.searchsorted(run_starts, offsets))

    @property
    def sizes(self) -> np.ndarray:
        """The number of shingles in each set."""
        return np.diff(self.offsets)

    def blobs(self) -> pa.Array:
        """Serialize each set as one binary value."""
        return to_blobs(self.offsets, self.tokens)

    def digests(self) -> pa.Array:
        """Return a 128-bit digest of each set."""
        return pa.array(
            map(xxhash.xxh3_128_digest, self.blobs().to_pylist()), pa.binary()
        )


def rare_prefixes(
    texts: DataFrame,
    sizes: DataFrame,
    total_shingles: int,
    shingle_words: int,
    threshold: Fraction,
) -> DataFrame:
    """Return ``(doc_id, prefix, anchor, n_shared, signature)`` for documents with enough shared shingles to match.

    With all shingles ranked by ascending frequency, two sets that meet the threshold must share a rank
    among the first ``size - ceil(threshold * size) + 1`` of each. ``prefix`` lists those ranks,
    excluding any that occur only once. ``anchor`` is a MinHash value, which similar sets tend to share.
    Each of the ``n_shared`` shingles that occur more than once sets one bit of the ``signature``.

    Shingles are hash-partitioned into buckets for counting. Shared shingles are then repartitioned by
    document and cogrouped with ``sizes`` (``doc_id``, ``n_shingles``).
    """
    num_buckets = min(
        max(
            total_shingles // SHINGLES_PER_BUCKET,
            shuffle_partitions(texts.sparkSession),
        ),
        _MAX_BUCKETS,
    )
    frequent_broadcast = texts.sparkSession.sparkContext.broadcast(
        _frequent_shingles(texts, total_shingles, shingle_words)
    )
    partitioner = Dealer.to(num_buckets)

    def get_doc_buckets(doc_ids: np.ndarray) -> np.ndarray:
        return hash_uint64(doc_ids.view(np.uint64)) % num_buckets

    def emit_postings(batch: pa.RecordBatch) -> dict:
        sets = ShingleSets.of(batch["text"], shingle_words)
        doc_ids = batch["doc_id"].to_numpy()
        frequent_idx = (
            pc.index_in(sets.tokens, pa.array(frequent_broadcast.value))
            .fill_null(-1)
            .to_numpy()
        )
        slots = np.where(
            frequent_idx < 0,
            sets.tokens.astype(np.uint32) | MAX_FREQUENT,
            frequent_idx.astype(np.uint32),
        )
        bucket_ids = np.where(
            frequent_idx < 0,
            (sets.tokens >> 32) * num_buckets >> 32,
            np.repeat(get_doc_buckets(doc_ids), sets.sizes),
        )
        return partitioner.deal(bucket_ids, np.repeat(doc_ids, sets.sizes), slots)

    def emit_min_overlaps(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids = batch["doc_id"].to_numpy()
            set_sizes = batch["n_shingles"].to_numpy()
            min_overlaps = -(-set_sizes * threshold.numerator // threshold.denominator)
            yield pa.record_batch(
                partitioner.deal(get_doc_buckets(doc_ids), doc_ids, min_overlaps)
            )

    def rank_shared_shingles(bucket: pa.Table) -> pa.Table:
        doc_ids, posting_slots = gather(bucket, np.uint32)
        slots, slot_idx, counts = np.unique(
            posting_slots, return_inverse=True, return_counts=True
        )
        log_counts = np.minimum(8 * np.log2(counts), _TOP_LEVEL - 1).astype(np.int64)
        high_bits = (log_counts << _LEVEL_SHIFT) | (bucket["bucket"][0].as_py() << 32)
        ranks = (
            np.where(slots < MAX_FREQUENT, _TOP_LEVEL << _LEVEL_SHIFT, high_bits)
            | slots
        )
        shared_idx = np.flatnonzero(((counts > 1) | (slots < MAX_FREQUENT))[slot_idx])
        return pa.table(
            partitioner.deal(
                get_doc_buckets(doc_ids[shared_idx]),
                doc_ids[shared_idx],
                ranks[slot_idx[shared_idx]],
            )
        )

    ranked_df = partitioner.by_bucket(
        map_texts(texts, emit_postings, PACKS), np.uint32
    ).applyInArrow(rank_shared_shingles, PACKS)
    min_overlaps_df = sizes.select("doc_id", "n_shingles").mapInArrow(
        emit_min_overlaps, PACKS
    )
    cogrouped = partitioner.by_bucket(ranked_df, np.int64).cogroup(
        partitioner.by_bucket(min_overlaps_df, np.int64)
    )
    schema = "doc_id long, prefix array<long>, anchor long, n_shared long, signature array<long>"
    return cogrouped.applyInArrow(_truncate_prefixes, schema)


def _truncate_prefixes(ranked: pa.Table, needed: pa.Table) -> pa.Table:
    """Build each document's prefix by dropping its most frequent shingles, one fewer than its minimum overlap."""
    (doc_ids, ranks), (all_doc_ids, min_overlaps) = (
        _sort_pairs(*gather(table, np.int64)) for table in (ranked, needed)
    )
    offsets = run_offsets(doc_ids)
    doc_starts = offsets[:-1]
    n_shared = np.diff(offsets)
    hashes = hash_uint64(ranks.view(np.uint64)).view(np.int64)
    prefix_lengths = np.maximum(
        n_shared - min_overlaps[np.searchsorted(all_doc_ids, doc_ids[doc_starts])] + 1,
        0,
    )
    signature_offsets = SIGNATURE_WORDS * np.arange(len(offsets))
    signatures = np.zeros(signature_offsets[-1], np.int64)
    np.bitwise_or.at(
        signatures,
        np.repeat(signature_offsets[:-1], n_shared) + (hashes >> 6) % SIGNATURE_WORDS,
        1 << (hashes & 63),
    )
    columns = {
        "doc_id": doc_ids[doc_starts],
        "prefix": to_list_array(
            sizes_to_offsets(prefix_lengths),
            ranks[
                np.repeat(doc_starts, prefix_lengths)
                + positions_in_runs(prefix_lengths)
            ],
        ),
        "anchor": np.minimum.reduceat(hashes, doc_starts),
        "n_shared": n_shared,
        "signature": to_list_array(signature_offsets, signatures),
    }
    return pa.table(columns).filter(prefix_lengths > 0)


def _frequent_shingles(
    texts: DataFrame, total_shingles: int, shingle_words: int
) -> np.ndarray:
    """Return up to ``MAX_FREQUENT`` of the most frequent shingles in a sample, in ascending order of frequency."""

    def extract_shingles(batch: pa.RecordBatch) -> dict:
        return {
            "token": ShingleSets.of(batch["text"], shingle_words).tokens.view(np.int64)
        }

    counts_df = (
        map_texts(texts.sample(SAMPLE_FRACTION, seed=0), extract_shingles, "token long")
        .groupBy("token")
        .count()
    )
    min_count = max(
        MIN_FREQUENT_IN_SAMPLE, total_shingles * SAMPLE_FRACTION / MAX_FREQUENT
    )
    frequent_df = (
        counts_df.filter(f"count >= {min_count}")
        .orderBy(desc("count"), "token")
        .limit(MAX_FREQUENT)
    )
    return frequent_df.toArrow()["token"].to_numpy()[::-1].astype(np.uint64)


def _sort_pairs(ids: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((values, ids))
    return ids[order], values[order]

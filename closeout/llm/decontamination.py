"""Detect benchmark passages in a corpus with a prefix-filtered set join.

Each window of a benchmark item is a set of short shingles, ordered by corpus frequency. A text that
contains the window contains all of its shingles, so the prefix filter needs only the rarest one. Each
occurrence of a prefix is joined to its few possible offsets within a window, subject to length and
position filters. The words that each candidate window covers are then verified by exact lookup, so the
cost does not grow with the number of windows sharing a prefix. No benchmark table is broadcast without
a size check, so the benchmark can be arbitrarily large.
"""

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    monotonically_increasing_id,
)

from closeout.llm.batches import (
    to_list_array,
    map_texts,
    sizes_to_offsets,
    positions_in_runs,
    to_struct_array,
)
from closeout.llm.rows import join_by_id, pack, select_texts, unpack
from closeout.llm.words import ALPHANUMERIC_WORD_PATTERN, Words, split_words
from closeout.operators.joins import lookup_join, many_to_many_join
from closeout.sources.scratch import materialize

SHINGLE_WORDS = 3
# Scans reject most shingles with one Bloom filter lookup. It has a 64-bit word per benchmark shingle, up to 32 MB.
MIN_SIEVE_WORDS = 2**17
MAX_SIEVE_WORDS = 2**22


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int = 13,
    min_hit_share: float = 0.05,
) -> DataFrame:
    """Return ``(doc_id, n_words, n_hit, hits, item_ids, contaminated)`` for every row of ``documents``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
    A window is ``window_words`` consecutive words of a ``benchmark`` item (``item_id``, ``text``),
    or the whole item if it is shorter. ``hits`` lists the window matches as zero-based, half-open
    ranges of word positions, and ``n_hit`` is the number of words they cover. ``item_ids`` lists the
    matched items as sorted strings. A document is contaminated if it has at least one hit and its
    hits cover at least ``min_hit_share`` of its words.

    Texts are never truncated, and a null text has no words. Each row is evaluated independently,
    even if its id is null or duplicated. Duplicate items count once; an item with a null id produces
    hits but is not listed. An empty benchmark produces no hits, and an empty corpus returns no rows.
    Other columns are ignored.
    """
    width = min(SHINGLE_WORDS, window_words)
    windows, totals = materialize(
        _windows(benchmark, window_words, width),
        widths=f"collect_set(least(length, {width}))",
    )
    texts = select_texts(documents)
    widths = totals["widths"] or [width]
    prefixes = materialize(_rarest_shingles(windows, texts, widths)).rows
    scanned = _scan(texts, _build_bloom_filter(prefixes), widths, window_words)
    scanned = materialize(
        scanned.withColumn("row_id", monotonically_increasing_id())
    ).rows

    verified = lookup_join(
        _candidates(scanned, prefixes),
        prefixes,
        ["passage", "offset"],
        spread="row_id, start",
    )
    hit_expr = "struct(start, start + length AS end) AS hit"
    occurrences = materialize(verified.selectExpr("row_id", "passage", hit_expr)).rows
    passage_items = windows.select("passage", "item_id").distinct()
    matched_items = many_to_many_join(
        occurrences.select("row_id", "passage").distinct(), passage_items, "passage"
    )
    hits_by_row = (
        occurrences.unionByName(matched_items, allowMissingColumns=True)
        .groupBy("row_id")
        .agg(
            expr("sort_array(collect_set(hit)) AS hits"),
            expr("sort_array(collect_set(item_id)) AS item_ids"),
        )
    )
    annotated = scanned.drop("probes").join(hits_by_row, "row_id", "left")
    annotated = annotated.withColumns(
        {name: coalesce(name, array()) for name in ("hits", "item_ids")}
    )
    return annotated.select(
        "doc_id",
        "n_words",
        _count_covered_positions("hits").alias("n_hit"),
        "hits",
        "item_ids",
    ).withColumn(
        "contaminated", expr(f"n_hit > 0 AND n_hit >= n_words * {min_hit_share:.12f}BD")
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Drop the documents flagged by ``find_contamination``, preserving all columns.

    If a row is contaminated, all rows with its id are dropped. Rows with a null id are also dropped.
    """
    contaminated_ids = (
        find_contamination(documents, benchmark, **options)
        .filter("contaminated")
        .select("doc_id")
    )
    rows = pack(documents, doc_id=col("doc_id")).filter("doc_id IS NOT NULL")
    return unpack(join_by_id(rows, materialize(contaminated_ids).rows, "left_anti"))


def _windows(benchmark: DataFrame, window_words: int, width: int) -> DataFrame:
    """Return every window of every item, with its text as ``passage`` and its shingle hashes as ``tokens``."""

    def extract_windows(batch: pa.RecordBatch) -> dict:
        words = split_words(batch["text"], ALPHANUMERIC_WORD_PATTERN)
        shingles, shingle_offsets = words.text_shingles(width)
        window_counts = np.maximum(words.counts - window_words + 1, words.counts > 0)
        item_idx = np.repeat(np.arange(len(batch)), window_counts)
        start = positions_in_runs(window_counts)
        length = np.minimum(words.counts[item_idx], window_words)
        sizes = np.maximum(length - width + 1, 1)
        tokens = shingles[
            np.repeat(shingle_offsets[item_idx] + start, sizes)
            + positions_in_runs(sizes)
        ]
        return {
            "item_id": batch["item_id"].take(item_idx),
            "passage": _join_word_ranges(
                words,
                words.offsets[item_idx] + start,
                words.offsets[item_idx] + start + length,
            ),
            "length": length.astype(np.int32),
            "tokens": to_list_array(sizes_to_offsets(sizes), tokens.view(np.int64)),
        }

    items = benchmark.selectExpr("string(item_id) AS item_id", "string(text) AS text")
    return map_texts(
        items,
        extract_windows,
        "item_id string, passage string, length int, tokens array<long>",
    )


def _rarest_shingles(
    windows: DataFrame, texts: DataFrame, widths: list[int]
) -> DataFrame:
    """Return the ``token`` with the lowest corpus frequency in each distinct window, and its ``offset``."""
    shingles = windows.selectExpr(
        "passage", "length", "posexplode(tokens) AS (offset, token)"
    )
    bloom_filter = _build_bloom_filter(shingles)

    def count_tokens(batch: pa.RecordBatch) -> dict:
        _, tokens = _probe_bloom_filter(
            split_words(batch["text"], ALPHANUMERIC_WORD_PATTERN),
            bloom_filter.value,
            widths,
        )
        return dict(
            zip(("token", "occurrences"), np.unique(tokens, return_counts=True))
        )

    counts = map_texts(
        texts.select("text"), count_tokens, "token long, occurrences long"
    )
    frequencies = materialize(
        counts.groupBy("token").agg(expr("sum(occurrences) AS occurrences"))
    ).rows
    by_passage = lookup_join(
        shingles, frequencies, "token", "left", spread="passage"
    ).groupBy("passage", "length")
    rarest = by_passage.agg(
        expr("min(struct(coalesce(occurrences, 0), token, offset)) AS rarest")
    )
    return rarest.select("rarest.token", "rarest.offset", "passage", "length")


def _scan(
    texts: DataFrame, bloom_filter: Broadcast, widths: list[int], window_words: int
) -> DataFrame:
    """Return each text's word count and ``probes``: its candidate prefix matches with their surrounding words."""

    def extract_probes(batch: pa.RecordBatch) -> dict:
        words = split_words(batch["text"], ALPHANUMERIC_WORD_PATTERN)
        positions, tokens = _probe_bloom_filter(words, bloom_filter.value, widths)
        text_idx = np.searchsorted(words.offsets, positions, side="right") - 1
        first = np.maximum(positions - window_words + 1, words.offsets[text_idx])
        probes = to_struct_array(
            token=tokens,
            place=positions - words.offsets[text_idx],
            lead=(positions - first).astype(np.int32),
            context=_join_word_ranges(
                words,
                first,
                np.minimum(positions + window_words, words.offsets[text_idx + 1]),
            ),
        )
        probes_by_text = to_list_array(
            np.searchsorted(positions, words.offsets), probes
        )
        return {
            "doc_id": batch["doc_id"],
            "n_words": words.counts,
            "probes": probes_by_text,
        }

    probe_type = "struct<token long, place long, lead int, context string>"
    return map_texts(
        texts, extract_probes, f"doc_id long, n_words long, probes array<{probe_type}>"
    )


def _candidates(scanned: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Expand each probe into candidate windows, with at most one ``passage`` per offset and length."""
    shapes = prefixes.groupBy("token").agg(
        expr("collect_set(struct(offset, length)) AS shapes")
    )
    probes = scanned.selectExpr("row_id", "n_words", "inline(probes)")
    return (
        lookup_join(probes, materialize(shapes).rows, "token", spread="row_id, place")
        .selectExpr(
            "row_id",
            "n_words",
            "place",
            "lead",
            "split(context, ' ') AS words",
            "shapes",
        )
        .selectExpr("*", "inline(shapes)")
        .withColumn("start", expr("place - offset"))
        .filter("start BETWEEN 0 AND n_words - length")
        .selectExpr(
            "row_id",
            "start",
            "offset",
            "array_join(slice(words, lead - offset + 1, length), ' ') AS passage",
        )
    )


def _build_bloom_filter(tokens: DataFrame) -> Broadcast:
    """Build and broadcast a size-bounded Bloom filter in which each ``token`` sets two bits of one 64-bit word."""
    size = min(max(1 << tokens.count().bit_length(), MIN_SIEVE_WORDS), MAX_SIEVE_WORDS)
    mask = (
        "shiftleft(1L, int(token & 63)) | shiftleft(1L, int(shiftright(token, 6) & 63))"
    )
    words = (
        tokens.groupBy(expr(f"shiftright(token, 12) & {size - 1}"))
        .agg(expr(f"bit_or({mask})"))
        .toArrow()
    )
    bloom_filter = np.zeros(size, np.int64)
    bloom_filter[words[0].to_numpy()] = words[1].to_numpy()
    return tokens.sparkSession.sparkContext.broadcast(bloom_filter)


def _probe_bloom_filter(
    words: Words, bloom_filter: np.ndarray, widths: list[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and tokens of the shingles that pass the Bloom filter, ordered by position."""
    tokens = (
        np.stack([words.shingles(width) for width in widths], axis=1)
        .reshape(-1)
        .view(np.int64)
    )
    blocks = bloom_filter[(tokens >> 12) & (len(bloom_filter) - 1)]
    match_indices = np.flatnonzero(
        (blocks >> (tokens & 63)) & (blocks >> (tokens >> 6 & 63)) & 1
    )
    return match_indices // len(widths), tokens[match_indices]


def _join_word_ranges(words: Words, first: np.ndarray, end: np.ndarray) -> pa.Array:
    """Join the words in each ``[first, end)`` range with single spaces."""
    spans = zip(words.starts[first].tolist(), words.ends[end - 1].tolist())
    return pa.array(
        [b" ".join(words.folded[start:stop].split()) for start, stop in spans],
        pa.string(),
    )


def _count_covered_positions(ranges_col: str) -> Column:
    """Count the positions covered by an array of sorted, possibly overlapping ranges."""
    return expr(f"""
        aggregate({ranges_col}, struct(0L AS total, 0L AS reach), (seen, next) -> struct(
            seen.total + greatest(next.end - greatest(next.start, seen.reach), 0) AS total,
            greatest(next.end, seen.reach) AS reach
        )).total""")

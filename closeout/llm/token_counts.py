"""Per-field or per-section token counts that sum to the token count of the whole document.

Tokens can span section boundaries, so encoding each section separately would give different counts. Instead,
each document is encoded once, and its tokens are mapped to character spans and joined to the sections.
"""

from collections.abc import Sequence
from itertools import accumulate
from typing import Literal, get_args

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    lit,
    regexp_extract,
    struct,
)

from closeout.functions.sql_text import quoted
from closeout.llm.batches import map_texts, sizes_to_offsets, positions_in_runs
from closeout.llm.vocabulary import Vocabulary

AttributionRule = Literal["first", "last", "majority"]
_SECTIONS_TYPE = "array<struct<name string, start long>>"
_COUNTS_SCHEMA = (
    "doc_id long, section_no long, section string, start long, end long, "
    "n_tokens long, n_crossing long, doc_tokens long"
)


def title_and_body(text: Column) -> Column:
    """Return ``title`` and ``body`` sections for plain prose. The body starts at the second sentence or line."""
    title = regexp_extract(coalesce(text, lit("")), r"^[^.!?\n]*+[.!?\s]*+", 0)
    return array(
        _section_struct("title", lit(0)), _section_struct("body", F.length(title))
    )


def join_fields(
    records: DataFrame, fields: Sequence[str], separator: str = "\n\n"
) -> DataFrame:
    """Concatenate ``fields`` and return ``(doc_id, text, sections)``, with one section per field.

    Each section includes its trailing separator. Nulls are treated as empty strings.
    """
    values = [coalesce(col(quoted(field)).cast("string"), lit("")) for field in fields]
    starts = accumulate(
        (F.length(value) + len(separator) for value in values), initial=lit(0)
    )
    sections = array(*map(_section_struct, fields, starts))
    return records.select(
        "doc_id",
        concat_ws(separator, *values).alias("text"),
        sections.alias("sections"),
    )


def count_tokens(
    documents: DataFrame,
    sections: Column,
    vocabulary: Vocabulary,
    rule: AttributionRule = "majority",
) -> DataFrame:
    """Return ``(doc_id, section_no, section, start, end, n_tokens, n_crossing, doc_tokens)`` per row and section.

    ``sections`` is an array of ``(name, start)`` with 0-based code point offsets. Each section ends where
    the next starts, so a row's ``n_tokens`` sum to ``doc_tokens``. ``rule`` assigns a token that spans
    several sections to the one containing its ``first`` character, its ``last`` character, or the ``majority``
    of its characters (the earliest on ties). ``n_crossing`` counts these tokens in their assigned section.

    Texts are encoded in full regardless of length, and null text is treated as empty. Text before the first
    section, or with no sections, forms a section with a null name, so every row produces output, including
    duplicates. Out-of-range starts are clamped and a null start is treated as 0. If sections share a start,
    all but the last are empty. Other columns are ignored, and empty input produces no rows.
    """
    if rule not in get_args(AttributionRule):
        raise ValueError(f"The rule must be one of {get_args(AttributionRule)}")
    vocab_broadcast = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def count_batch_tokens(batch: pa.RecordBatch) -> dict:
        texts = batch["text"].fill_null("").to_pylist()
        row_idx, section_no, names, starts, ends = _section_intervals(
            batch["sections"].to_pylist(), map(len, texts)
        )
        encoded = [vocab_broadcast.value.encode(text) for text in texts]
        # Concatenate the texts so that a single join covers the whole batch.
        spans = _character_spans(
            "".join(texts), vocab_broadcast.value.token_bytes[np.concatenate(encoded)]
        )
        section_idx, crossing_idx = _assign_spans_to_intervals(
            *spans, sizes_to_offsets(ends - starts), rule
        )
        return {
            "doc_id": batch["doc_id"].take(row_idx),
            "section_no": section_no,
            "section": pa.array(names, pa.string()),
            "start": starts,
            "end": ends,
            "n_tokens": np.bincount(section_idx, minlength=len(row_idx)),
            "n_crossing": np.bincount(
                section_idx[crossing_idx], minlength=len(row_idx)
            ),
            "doc_tokens": np.fromiter(map(len, encoded), np.int64)[row_idx],
        }

    columns = (
        col("doc_id").cast("long"),
        col("text").cast("string"),
        sections.cast(_SECTIONS_TYPE).alias("sections"),
    )
    return map_texts(documents.select(*columns), count_batch_tokens, _COUNTS_SCHEMA)


def _section_struct(name: str, start: Column) -> Column:
    return struct(lit(name).alias("name"), start.cast("long").alias("start"))


def _section_intervals(
    sections_per_row: list, text_lengths
) -> tuple[np.ndarray, np.ndarray, list, np.ndarray, np.ndarray]:
    """Normalize sections to cover each text exactly and return their row indices, numbers, names, starts and ends."""
    section_counts = []
    names = []
    starts = []
    ends = []
    for sections, length in zip(sections_per_row, text_lengths):
        normalized = [
            (min(max(section["start"] or 0, 0), length), section["name"])
            for section in sections or ()
            if section
        ]
        normalized.sort(key=lambda section: section[0])
        if not normalized or normalized[0][0]:
            normalized.insert(0, (0, None))
        section_counts.append(len(normalized))
        names += [name for _, name in normalized]
        starts += [start for start, _ in normalized]
        ends += [start for start, _ in normalized[1:]] + [length]
    section_counts = np.array(section_counts)
    return (
        np.repeat(np.arange(len(section_counts)), section_counts),
        positions_in_runs(section_counts),
        names,
        np.array(starts),
        np.array(ends),
    )


def _character_spans(
    text: str, token_bytes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's start and end character offsets. Partially covered characters are included in full."""
    is_leading_byte = (np.frombuffer(text.encode(), np.uint8) & 0xC0) != 0x80
    cumulative_chars = np.cumsum(is_leading_byte, dtype=np.int32)
    byte_offsets = sizes_to_offsets(token_bytes)
    return (
        cumulative_chars[byte_offsets[:-1]] - 1,
        cumulative_chars[byte_offsets[1:] - 1],
    )


def _assign_spans_to_intervals(
    starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray, rule: AttributionRule
) -> tuple[np.ndarray, np.ndarray]:
    """Merge-join sorted spans to the intervals between ``bounds``.

    Returns each span's interval index and the indices of the spans that cross a boundary.
    """

    def find_intervals(positions: np.ndarray) -> np.ndarray:
        return np.repeat(
            np.arange(len(bounds) - 1),
            np.diff(np.searchsorted(positions, bounds.astype(positions.dtype))),
        )

    first_interval = find_intervals(starts)
    last_interval = find_intervals(ends - 1)
    crossing_idx = np.flatnonzero(first_interval != last_interval)
    if rule != "majority":
        return first_interval if rule == "first" else last_interval, crossing_idx
    interval_counts = last_interval[crossing_idx] - first_interval[crossing_idx] + 1
    span_idx = np.repeat(crossing_idx, interval_counts)
    interval_idx = first_interval[span_idx] + positions_in_runs(interval_counts)
    overlap = np.minimum(ends[span_idx], bounds[interval_idx + 1]) - np.maximum(
        starts[span_idx], bounds[interval_idx]
    )
    first_interval[crossing_idx] = interval_idx[
        np.lexsort((-overlap, span_idx))[sizes_to_offsets(interval_counts)[:-1]]
    ]
    return first_interval, crossing_idx

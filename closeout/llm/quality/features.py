"""Per-line surface features for text in any language with whitespace-delimited words."""

import sys
import unicodedata
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from closeout.llm.batches import sizes_to_offsets
from closeout.llm.words import WHITESPACE_WORD_PATTERN, hash_uint64, split_words

CHARACTER_KINDS = (
    "lower",
    "upper",
    "caseless",
    "digit",
    "space",
    "stop",
    "emphasis",
    "pause",
    "symbol",
    "control",
)
# Each feature ranges from 0 to about 1. Those named after a character kind are that kind's fraction of the line.
FEATURES = (
    *CHARACTER_KINDS,
    "doubled_characters",
    "starts_upper",
    "ends_sentence",
    "length",
    "word_length",
    "short_words",
    "doubled_words",
    "repeated_words",
    "repeated_runs",
)
# Shingle size in words. A shingle counts as repeated if it occurs elsewhere in the same text.
RUN_WORDS = 5

# Character kind by Unicode category or its first letter, followed by overrides for prose punctuation and whitespace.
_CATEGORY_KINDS = {
    "Ll": "lower",
    "Lu": "upper",
    "L": "caseless",
    "M": "caseless",
    "N": "digit",
    "Z": "space",
    "P": "symbol",
    "S": "symbol",
    "C": "control",
}
_PROSE_KINDS = {
    "space": "\t\r",
    "stop": ".。",
    "emphasis": "!?！？",
    "pause": ",;:，、",
}


class LineFeatures(NamedTuple):
    """Flattened line features for a batch of texts. Text ``i`` covers rows ``offsets[i]`` to ``offsets[i + 1]``."""

    features: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray


def extract_line_features(texts: pa.Array) -> LineFeatures:
    """Compute the ``FEATURES`` and length in code points of every line. A null text is treated as one empty line."""
    line_lists = pc.split_pattern(texts.fill_null(""), "\n")
    lines = line_lists.flatten()
    line_counts = pc.list_value_length(line_lists).to_numpy()
    lengths = pc.utf8_length(lines).to_numpy().astype(np.int64)
    features = _character_features(lines, lengths) | _word_features(
        lines, np.repeat(np.arange(len(texts)), line_counts)
    )
    return LineFeatures(
        np.stack([features[name] for name in FEATURES], axis=1, dtype=np.float32),
        lengths,
        sizes_to_offsets(line_counts),
    )


def _character_features(lines: pa.Array, lengths: np.ndarray) -> dict[str, np.ndarray]:
    # End each line with a line feed, which belongs to no character kind, so that no segment is empty.
    code_points = np.frombuffer(
        "\n".join([*lines.to_pylist(), ""]).encode("utf-32-le"), np.uint32
    )
    kinds = _build_character_kind_table().take(code_points)
    starts = sizes_to_offsets(lengths + 1)[:-1]

    def fraction_per_line(mask: np.ndarray) -> np.ndarray:
        return np.add.reduceat(mask, starts, dtype=np.int32) / np.maximum(lengths, 1)

    def is_kind(indices: np.ndarray, *names: str) -> np.ndarray:
        return np.isin(kinds[indices], [CHARACTER_KINDS.index(name) for name in names])

    return {
        name: fraction_per_line(kinds == kind)
        for kind, name in enumerate(CHARACTER_KINDS)
    } | {
        "doubled_characters": fraction_per_line(
            (code_points == np.roll(code_points, 1)) & (code_points != ord("\n"))
        ),
        "starts_upper": is_kind(starts, "upper"),
        "ends_sentence": is_kind(
            starts + lengths - 1 - (code_points[starts + lengths - 1] == ord("\r")),
            "stop",
            "emphasis",
        ),
        "length": np.log1p(lengths) / 10,
    }


def _word_features(lines: pa.Array, line_text_ids: np.ndarray) -> dict[str, np.ndarray]:
    words = split_words(lines, WHITESPACE_WORD_PATTERN)
    line_ids = np.repeat(np.arange(len(lines)), words.counts)
    word_lengths = words.ends - words.starts
    text_ids = line_text_ids[line_ids]

    def mean_per_line(values: np.ndarray) -> np.ndarray:
        return np.bincount(line_ids, values, len(lines)) / np.maximum(words.counts, 1)

    def matches_at_offset(values: np.ndarray, offset: int) -> np.ndarray:
        """Return whether each value equals the one ``offset`` words later."""
        matches = np.zeros(len(values), bool)
        matches[:-offset] = values[:-offset] == values[offset:]
        return matches

    shingle_starts = np.flatnonzero(matches_at_offset(text_ids, RUN_WORDS - 1))
    is_repeated_shingle = np.zeros(len(line_ids), bool)
    is_repeated_shingle[shingle_starts] = _is_repeated(
        words.shingles(RUN_WORDS)[shingle_starts], text_ids[shingle_starts]
    )
    return {
        "word_length": np.log1p(mean_per_line(word_lengths)) / 4,
        "short_words": mean_per_line(word_lengths <= 3),
        "doubled_words": mean_per_line(
            matches_at_offset(words.hashes, 1) & matches_at_offset(text_ids, 1)
        ),
        "repeated_words": mean_per_line(_is_repeated(words.hashes, line_ids)),
        "repeated_runs": mean_per_line(is_repeated_shingle),
    }


def _is_repeated(hashes: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    """Return whether each hash occurs more than once in its group."""
    indices = (
        pa.array(hashes + hash_uint64(group_ids.astype(np.uint64)))
        .dictionary_encode()
        .indices.to_numpy()
    )
    return np.bincount(indices)[indices] > 1


@cache
def _build_character_kind_table() -> np.ndarray:
    """Build a lookup table from code point to ``CHARACTER_KINDS`` index. The line feed gets an out-of-range index."""
    characters = map(chr, range(sys.maxunicode + 1))
    categories = np.fromiter(
        map(unicodedata.category, characters), "S2", sys.maxunicode + 1
    )
    kinds = np.empty(len(categories), np.uint8)
    for category in sorted(_CATEGORY_KINDS, key=len):
        kinds[np.strings.startswith(categories, category.encode())] = (
            CHARACTER_KINDS.index(_CATEGORY_KINDS[category])
        )
    for name, override_chars in _PROSE_KINDS.items():
        kinds[list(map(ord, override_chars))] = CHARACTER_KINDS.index(name)
    kinds[ord("\n")] = len(CHARACTER_KINDS)
    return kinds

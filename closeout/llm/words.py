"""Vectorized 64-bit hashing of words and word shingles for batches of texts.

Separators are ASCII characters, so texts are split as UTF-8 bytes and never decoded.
"""

import re
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from closeout.llm.batches import sizes_to_offsets, positions_in_runs

# Word patterns that match identically in Spark and Python.
WHITESPACE_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
ALPHANUMERIC_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_SPACE = ord(" ")
_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST_MIX, _SECOND_MIX = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def hash_uint64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * _FIRST_MIX
    values ^= values >> 27
    values *= _SECOND_MIX
    values ^= values >> 31
    return values


class Words(NamedTuple):
    """The flattened words of a batch of texts. Text ``i`` spans words ``offsets[i]`` to ``offsets[i + 1]``.

    ``starts`` and ``ends`` are each word's byte offsets in ``folded``, the concatenated texts with A-Z
    lowercased and every separator replaced by a space.
    """

    hashes: np.ndarray
    offsets: np.ndarray
    folded: bytes
    starts: np.ndarray
    ends: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def shingles(self, width: int) -> np.ndarray:
        """Hash the ``width``-word shingle starting at each word. Shingles may cross into the next text."""
        padded = np.concatenate((self.hashes, np.zeros(width, np.uint64)))
        return _combine_hashes(
            [padded[shift : shift + len(self.hashes)] for shift in range(width)]
        )

    def text_shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's shingle hashes in order, and their offsets.

        A text with at least one but fewer than ``width`` words produces a single shingle.
        """
        counts = self.counts
        sizes = np.where(counts >= width, counts - width + 1, counts > 0)
        offsets = sizes_to_offsets(sizes)
        shingles = self.shingles(width)[
            np.arange(offsets[-1]) + np.repeat(self.offsets[:-1] - offsets[:-1], sizes)
        ]
        for count in np.unique(counts[(counts > 0) & (counts < width)]):
            short_texts = np.flatnonzero(counts == count)
            shingles[offsets[short_texts]] = _combine_hashes(
                [
                    self.hashes[self.offsets[short_texts] + shift]
                    for shift in range(count)
                ]
            )
        return shingles, offsets


def split_words(texts: pa.Array, pattern: str) -> Words:
    """Lowercase A-Z and split each text into words. Null texts are treated as empty."""
    encoded = texts.fill_null("").cast(pa.large_binary()).to_pylist()
    normalized = b" ".join([b"", *encoded, b" " * 8]).translate(
        _build_normalization_table(pattern)
    )
    in_word = np.frombuffer(normalized, np.uint8) != _SPACE
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = boundaries[::2].copy()
    ends = boundaries[1::2]
    offsets = np.searchsorted(
        starts, sizes_to_offsets(np.fromiter(map(len, encoded), np.int64) + 1)
    )
    return Words(
        _hash_words(normalized, starts, ends - starts),
        offsets,
        normalized,
        starts,
        ends,
    )


@cache
def _build_normalization_table(pattern: str) -> bytes:
    return bytes(
        code if re.fullmatch(pattern, chr(code)) else _SPACE
        for code in bytes(range(256)).lower()
    )


def _hash_words(
    normalized: bytes, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash each word in 8-byte chunks. Most words fit in a single chunk."""
    uint64_view = np.ndarray(len(normalized) - 7, "<u8", normalized, strides=(1,))

    def hash_chunks(positions: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        chunks = uint64_view[positions] & _BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        return hash_uint64(hash_uint64(chunks) + remaining_bytes.view(np.uint64))

    hashes = hash_chunks(starts, lengths)
    long_words = np.flatnonzero(lengths > 8)
    extra_chunks = (lengths[long_words] - 1) // 8
    word_indices = np.repeat(long_words, extra_chunks)
    offsets = 8 * positions_in_runs(extra_chunks) + 8
    np.add.at(
        hashes,
        word_indices,
        hash_chunks(starts[word_indices] + offsets, lengths[word_indices] - offsets),
    )
    return hashes


def _combine_hashes(hash_arrays: list[np.ndarray]) -> np.ndarray:
    combined = hash_arrays[0].copy()
    for hashes in hash_arrays[1:]:
        combined *= _GOLDEN
        combined += hashes
    return hash_uint64(combined)

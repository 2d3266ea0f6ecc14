"""Sliding word window (n-gram) counts within a task, and their compact serialization for shuffles.

A word's window consists of its language, the word itself and the following words in the same text segment,
padded to a fixed width. Words are always compared by their bytes; hashes are used only for bucketing.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard

from closeout.llm.batches import sizes_to_offsets, run_offsets
from closeout.llm.words import hash_uint64

# Characters that end a text segment. Phrases never span segments.
SEGMENT_DELIMITERS = b".,;:!?\n\v\f\r"

_NORMALIZATION_TABLE = bytes.maketrans(
    SEGMENT_DELIMITERS + b"\t", b"\n" * len(SEGMENT_DELIMITERS) + b" "
).lower()
# This byte never occurs in UTF-8.
_FIELD_END = b"\xff"
_PADDING = 0


@dataclass(frozen=True)
class Windows:
    """Dictionary-encoded word windows with occurrence counts.

    Window ``i`` has count ``times[i]``. ``columns[:, i]`` holds its language and words as indices into ``words``.
    """

    words: pa.LargeBinaryArray
    columns: np.ndarray
    times: np.ndarray

    @classmethod
    def of_texts(
        cls, texts: pa.Array, languages: pa.Array, weights: np.ndarray, width: int
    ) -> "Windows":
        """Count the distinct windows in ``texts``, weighting each text by its entry in ``weights``."""
        encoded = texts.cast(pa.large_binary()).to_pylist()
        normalized = np.frombuffer(
            b"\n".join([b"", *encoded, b""]).translate(_NORMALIZATION_TABLE), np.uint8
        )
        is_delimiter = normalized == ord("\n")
        in_word = ~is_delimiter & (normalized != ord(" "))
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        starts = boundaries[::2].copy()
        num_words = len(boundaries) // 2
        buffers = [
            None,
            pa.py_buffer(sizes_to_offsets(boundaries[1::2] - starts)),
            pa.py_buffer(normalized[in_word]),
        ]
        tokens = pa.Array.from_buffers(pa.large_binary(), num_words, buffers)
        words, indices = _dictionary_encode(languages.cast(pa.large_binary()), tokens)

        word_counts = np.diff(
            np.searchsorted(
                starts, sizes_to_offsets(np.fromiter(map(len, encoded), np.int64) + 1)
            )
        )
        continues_segment = np.ones(num_words + 1, bool)
        continues_segment[np.searchsorted(starts, np.flatnonzero(is_delimiter))] = False
        columns = np.full((width + 1, num_words), _PADDING, np.int32)
        columns[0], columns[1] = (
            np.repeat(indices[: len(texts)], word_counts),
            indices[len(texts) :],
        )
        for position in range(2, width + 1):
            columns[position, :-1] = np.where(
                continues_segment[1:-1], columns[position - 1, 1:], _PADDING
            )
        return cls(words, columns, np.repeat(weights, word_counts)).merged()

    @classmethod
    def unpack(cls, packed: pa.Table, width: int) -> "Windows":
        """Deserialize rows produced by ``pack``. The result may contain duplicate windows."""
        decompress = zstandard.ZstdDecompressor().decompress
        text, counts = (
            b"".join(map(decompress, packed[name].to_pylist()))
            for name in ("fields", "times")
        )
        words, indices = _dictionary_encode(
            pc.split_pattern(pa.array([text], pa.large_binary()), _FIELD_END).values[
                :-1
            ]
        )
        return cls(
            words,
            indices.reshape(-1, width + 1).T.copy(),
            np.frombuffer(counts, np.int64),
        )

    def pack(self, num_buckets: int, hot: np.ndarray) -> dict[str, pa.Array]:
        """Serialize to one row per bucket, keying each window by its shortest prefix whose hash is not in ``hot``."""
        rows = np.arange(len(self.times))
        keys = self._word_hashes[self.columns[0]]
        for column in self.columns[1:]:
            keys[rows] = self._extend(keys[rows], column[rows])
            rows = rows[_is_in_sorted(keys[rows], hot)]
        bucket_ids = (keys % num_buckets).astype(np.min_scalar_type(num_buckets))
        order = np.argsort(bucket_ids, kind="stable")
        bounds = run_offsets(bucket_ids[order])

        empty, terminator = pa.array([b"", _FIELD_END], pa.large_binary())
        fields = pc.binary_join_element_wise(self.words, empty, terminator).take(
            self.columns.T[order].ravel()
        )
        _, offsets, text = fields.buffers()
        byte_bounds = np.frombuffer(offsets, np.int64)[bounds * len(self.columns)]
        counts = self.times[order]
        compress = zstandard.ZstdCompressor(level=1).compress
        return {
            "bucket": pa.array(bucket_ids[order[bounds[:-1]]], pa.int64()),
            "fields": pa.array(
                [compress(text[start:stop]) for start, stop in pairwise(byte_bounds)],
                pa.binary(),
            ),
            "times": pa.array(
                [compress(counts[start:stop]) for start, stop in pairwise(bounds)],
                pa.binary(),
            ),
        }

    def merged(self) -> "Windows":
        """Deduplicate windows and sum their counts."""
        keys = [f"column_{index}" for index in range(len(self.columns))]
        table = pa.table([*self.columns, self.times], [*keys, "times"])
        sums = table.group_by(keys, use_threads=False).aggregate([("times", "sum")])
        return Windows(
            self.words,
            np.stack([sums[key].to_numpy() for key in keys]),
            sums["times_sum"].to_numpy(),
        )

    def without_rare_endings(self, min_count: int, hot: np.ndarray) -> "Windows":
        """Replace each window's suffix with padding, starting where its prefix count drops below ``min_count``.

        Requires a complete bucket, which holds every occurrence of its prefixes. The exception is ``hot``
        prefixes, which span buckets and are therefore never pruned.
        """
        pruned = np.full_like(self.columns, _PADDING)
        pruned[0] = prefix_ids = self.columns[0]
        rows = np.arange(len(self.times))
        hashes = self._word_hashes[prefix_ids]
        for position, column in enumerate(self.columns[1:], 1):
            word_ids = column[rows]
            hashes = self._extend(hashes, word_ids)
            prefix_keys = pa.array(
                prefix_ids.astype(np.int64) * len(self.words) + word_ids
            )
            prefix_ids = prefix_keys.dictionary_encode().indices.to_numpy()
            mask = (np.bincount(prefix_ids, self.times[rows]) >= min_count)[
                prefix_ids
            ] | _is_in_sorted(hashes, hot)
            rows = rows[mask]
            prefix_ids = prefix_ids[mask]
            hashes = hashes[mask]
            pruned[position, rows] = word_ids[mask]
        return Windows(self.words, pruned, self.times).merged()

    def prefix_hashes(self) -> Iterator[np.ndarray]:
        """Yield the hashes of all one-word prefixes, then all two-word prefixes, and so on."""
        hashes = self._word_hashes[self.columns[0]]
        for column in self.columns[1:]:
            hashes = self._extend(hashes, column)
            yield hashes

    def spelt_out(self) -> list[pa.Array]:
        """Decode the windows into arrays for the language, each word position (null for padding) and the count."""
        words, (languages, *word_columns) = self.words.cast(pa.string()), self.columns
        decoded = (
            words.take(pa.array(column, mask=column == _PADDING))
            for column in word_columns
        )
        return [words.take(languages), *decoded, pa.array(self.times)]

    @cached_property
    def _word_hashes(self) -> np.ndarray:
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, self.words.to_pylist()), np.uint64
        )

    def _extend(self, hashes: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        return hash_uint64(hashes * 3 + self._word_hashes[word_ids])


def _dictionary_encode(
    *arrays: pa.LargeBinaryArray,
) -> tuple[pa.LargeBinaryArray, np.ndarray]:
    """Return a shared dictionary and each value's index in it. Index 0 is the empty value used for padding."""
    encoded = pa.concat_arrays(
        [pa.array([b""], pa.large_binary()), *arrays]
    ).dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()[1:]


def _is_in_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    if not len(sorted_values):
        return np.zeros(len(values), bool)
    return (
        sorted_values.take(np.searchsorted(sorted_values, values), mode="clip")
        == values
    )

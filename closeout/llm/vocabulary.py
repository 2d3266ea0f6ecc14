"""A byte-level BPE vocabulary loaded from a rank file, usable inside Spark tasks."""

import base64
import os
import re
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import regex
import tiktoken

DEFAULT_FILE = "byte_bpe_50k.tiktoken"
# The pre-tokenization pattern that byte-level rank files expect, applied before BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
MAX_FILE_BYTES = 64 * 2**20
# tiktoken's regex engine fails on a million consecutive whitespace characters.
_LONG_RUN = 500_000
_LONG_WHITESPACE_PATTERN = re.compile(rf"(?<!\s)\s{{{_LONG_RUN}}}")


class Vocabulary:
    """A lossless tokenizer. The rank file is read once at construction and serialized with the instance.

    ``path`` defaults to ``DEFAULT_FILE`` in the directory set by the ``TOKENIZER_DIR`` environment variable.
    """

    def __init__(
        self, path: str | Path | None = None, split_pattern: str = SPLIT_PATTERN
    ):
        path = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE))
        if path.stat().st_size > MAX_FILE_BYTES:
            raise ValueError(f"{path} is too large for a vocabulary")
        self._rank_file = path.read_bytes()
        self._split_pattern = split_pattern

    def __getstate__(self) -> dict:
        return {"_rank_file": self._rank_file, "_split_pattern": self._split_pattern}

    def __len__(self) -> int:
        return len(self.token_bytes)

    @cached_property
    def token_bytes(self) -> np.ndarray:
        """The byte length of each token, indexed by token id."""
        lengths = np.zeros(max(self._ranks.values()) + 1, np.int64)
        lengths[list(self._ranks.values())] = list(map(len, self._ranks))
        return lengths

    def encode(self, text: str) -> np.ndarray:
        """Encode text as token ids, treating special tokens as ordinary text."""
        if len(text) >= _LONG_RUN and _LONG_WHITESPACE_PATTERN.search(text):
            # Fall back to a slower regex engine that splits identically but has no whitespace limit.
            pieces = (match[0] for match in regex.finditer(self._split_pattern, text))
            return np.fromiter(
                chain.from_iterable(map(self._piece_encoding.encode_ordinary, pieces)),
                np.int32,
            )
        return self._encoding.encode_to_numpy(text, disallowed_special=()).view(
            np.int32
        )

    def decode(self, token_ids: np.ndarray) -> str:
        """Decode token ids to text."""
        return self._encoding.decode(token_ids.tolist())

    @cached_property
    def _ranks(self) -> dict[bytes, int]:
        return {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, self._rank_file.splitlines())
        }

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "ranks",
            pat_str=self._split_pattern,
            mergeable_ranks=self._ranks,
            special_tokens={},
        )

    @cached_property
    def _piece_encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "one piece",
            pat_str="(?s).+",
            mergeable_ranks=self._ranks,
            special_tokens={},
        )

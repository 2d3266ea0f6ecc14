"""Task-local signature subtrees and the dual-tree traversal that finds similar sets in them."""

from fractions import Fraction
from typing import NamedTuple

import numpy as np

FAN_OUT = 4
_WORDS_PER_BATCH = 2**18


class Level(NamedTuple):
    """The nodes at one tree depth. Each holds the OR of its leaves' token bitmaps and their min and max set size."""

    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray

    def parents(self) -> "Level":
        """Build the parent level by merging each group of ``FAN_OUT`` nodes."""
        group_starts = np.arange(0, len(self.smallest), FAN_OUT)
        bitmaps = self.bitmaps[group_starts]
        for child_idx in range(1, FAN_OUT):
            child_bitmaps = self.bitmaps[child_idx::FAN_OUT]
            bitmaps[: len(child_bitmaps)] |= child_bitmaps
        return Level(
            bitmaps,
            np.minimum.reduceat(self.smallest, group_starts),
            np.maximum.reduceat(self.largest, group_starts),
        )


def similar_pairs(
    tokens: np.ndarray, sizes: np.ndarray, split: int | None, threshold: Fraction
) -> np.ndarray:
    """Return a ``(2, n)`` index array of the set pairs with Jaccard similarity of at least ``threshold``.

    ``tokens`` holds the concatenated sets. The first ``split`` sets form the left tree and the rest the
    right; if ``split`` is None, this is a self-join. A node pair is pruned when the upper bound on the
    overlap of its sets is too low for their sizes. Every token that can be shared has its own bit,
    so for two leaves the bound is the exact overlap.
    """
    bitmaps = _build_bitmaps(tokens, sizes, split)
    left_tree = [Level(bitmaps[:split], sizes[:split], sizes[:split])]
    right_tree = (
        left_tree
        if split is None
        else [Level(bitmaps[split:], sizes[split:], sizes[split:])]
    )
    while max(len(left_tree[-1].smallest), len(right_tree[-1].smallest)) > 1:
        left_tree.append(left_tree[-1].parents())
        if right_tree is not left_tree:
            right_tree.append(right_tree[-1].parents())

    pairs = np.zeros((2, 1), np.int32)
    child_offsets = np.indices((FAN_OUT, FAN_OUT), np.int32).reshape(2, 1, -1)
    for left, right in zip(reversed(left_tree), reversed(right_tree)):
        pairs = (pairs[:, :, None] * FAN_OUT + child_offsets).reshape(2, -1)
        in_bounds = (pairs[0] < len(left.smallest)) & (pairs[1] < len(right.smallest))
        pairs = pairs[
            :, in_bounds & (pairs[0] <= pairs[1]) if split is None else in_bounds
        ]
        pairs = pairs[:, _may_match(left, right, *pairs, threshold)]
    return pairs[:, pairs[0] < pairs[1]] if split is None else pairs + [[0], [split]]


def _may_match(
    left: Level,
    right: Level,
    left_idx: np.ndarray,
    right_idx: np.ndarray,
    threshold: Fraction,
) -> np.ndarray:
    max_overlap = np.minimum(left.largest[left_idx], right.largest[right_idx])
    batch_size = _WORDS_PER_BATCH // left.bitmaps.shape[1] + 1
    for start in range(0, len(left_idx), batch_size):
        batch = slice(start, start + batch_size)
        common_bits = np.bitwise_count(
            left.bitmaps[left_idx[batch]] & right.bitmaps[right_idx[batch]]
        ).sum(axis=1, dtype=np.int64)
        np.minimum(max_overlap[batch], common_bits, out=max_overlap[batch])
    min_union = (
        np.maximum(left.smallest[left_idx], max_overlap)
        + np.maximum(right.smallest[right_idx], max_overlap)
        - max_overlap
    )
    return max_overlap * threshold.denominator >= min_union * threshold.numerator


def _build_bitmaps(
    tokens: np.ndarray, sizes: np.ndarray, split: int | None
) -> np.ndarray:
    _, token_ids, token_counts = np.unique(
        tokens, return_inverse=True, return_counts=True
    )
    if split is None:
        is_shared = token_counts > 1
    else:
        left_counts = np.bincount(
            token_ids[: sizes[:split].sum()], minlength=len(token_counts)
        )
        is_shared = (left_counts > 0) & (left_counts < token_counts)
    has_bit = is_shared[token_ids]
    set_idx = np.repeat(np.arange(len(sizes)), sizes)[has_bit]
    bit_idx = (np.cumsum(is_shared) - 1)[token_ids[has_bit]]
    bitmaps = np.zeros((len(sizes), is_shared.sum() // 64 + 1), np.uint64)
    np.add.at(
        bitmaps.reshape(-1),
        set_idx * bitmaps.shape[1] + bit_idx // 64,
        1 << (bit_idx % 64).astype(np.uint64),
    )
    return bitmaps

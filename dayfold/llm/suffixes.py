"""Task-local string algorithms: anchor selection, suffix arrays and longest previous factors."""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from dayfold.llm.hashing import GOLDEN_GAMMA, mix64

_WORD_BYTES = 8
_BLOCK_SIZE = 1 << 16


class AnchorSelector:
    """Selects sparse, content-defined substrings (anchors) so that every span of ``window`` bytes fully contains one.

    Anchors are Edgar's closed syncmers: substrings about half a window long whose minimum-hash word is at
    either end. If an anchor is unique, so is every window that contains it.
    """

    def __init__(self, window: int) -> None:
        self.window = window
        self._word = min(_WORD_BYTES, window)
        self._words = (window - self._word + 3) // 2
        self.length = self._words + self._word - 1
        self.reach = window - self.length + 1

    def starts(self, data: np.ndarray) -> np.ndarray:
        anchor_starts = [np.zeros(0, np.int64)]
        for block_start in range(0, len(data) - self.length + 1, _BLOCK_SIZE):
            words = self._words_at(
                data[block_start : block_start + _BLOCK_SIZE + self.length - 1]
            )
            hashes = rolling_min = ((words * GOLDEN_GAMMA) >> np.uint64(32)).astype(
                np.uint32
            )
            width = 1
            while width < self._words:
                step = min(width, self._words - width)
                rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
                width = width + step
            is_syncmer = (rolling_min == hashes[: len(rolling_min)]) | (
                rolling_min == hashes[self._words - 1 :]
            )
            anchor_starts.append(block_start + np.flatnonzero(is_syncmer))
        return np.concatenate(anchor_starts)

    def hashes(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        words = self._words_at(data)
        hashes = np.zeros(len(starts), np.uint64)
        for offset in (*range(0, self._words - 1, self._word), self._words - 1):
            hashes = mix64(hashes + words[starts + offset])
        return hashes.view(np.int64)

    def _words_at(self, data: np.ndarray) -> np.ndarray:
        """Return the fixed-width word starting at each byte offset as an unsigned integer."""
        padded = np.concatenate((data, np.zeros(_WORD_BYTES, np.uint8)))
        words = np.ndarray(
            max(0, len(data) - self._word + 1), "<u8", padded, strides=(1,)
        )
        return (
            words
            if self._word == _WORD_BYTES
            else words & np.uint64((1 << 8 * self._word) - 1)
        )


def build_suffix_array(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``starts`` by their first ``depth`` bytes and return the sort order and LCP array.

    ``lcp[i]`` is the length of the longest common prefix of sorted suffixes ``i`` and ``i - 1``, capped at ``depth``.
    """
    suffixes = sliding_window_view(data, depth)[starts]
    order = np.argsort(suffixes.view(f"S{depth}").ravel(), kind="stable")
    lcp = np.zeros(len(order), np.int32)
    step = max(1, 8 * _BLOCK_SIZE // depth)
    for block_start in range(1, len(order), step):
        sorted_block = suffixes[order[block_start - 1 : block_start + step]]
        mismatches = sorted_block[1:] != sorted_block[:-1]
        first_mismatch = mismatches.argmax(axis=1)
        lcp[block_start : block_start + step] = np.where(
            (first_mismatch > 0) | mismatches[:, 0], first_mismatch, depth
        )
    return order, lcp


def longest_previous_factors(positions: np.ndarray, lcp: np.ndarray) -> np.ndarray:
    """Return, in suffix order, the length of each suffix's longest prefix that also starts at a smaller position.

    As Crochemore and Ilie showed, the best match is the nearest smaller position on either side in the suffix array.
    """
    left_lcp = _lcp_with_previous_smaller(positions, lcp)
    right_lcp = _lcp_with_previous_smaller(positions[::-1], np.roll(lcp[::-1], 1))[::-1]
    return np.maximum(left_lcp, right_lcp)


def _lcp_with_previous_smaller(positions: np.ndarray, lcp: np.ndarray) -> np.ndarray:
    """Return each suffix's LCP with the previous smaller position by vectorized pointer jumping, stopping at LCP 0."""
    pointers = np.arange(-1, len(positions) - 1)
    min_lcp = lcp.copy()
    active = np.arange(len(positions))
    while len(
        active := active[
            (min_lcp[active] > 0) & (positions[pointers[active]] > positions[active])
        ]
    ):
        skipped = pointers[active]
        min_lcp[active], pointers[active] = (
            np.minimum(min_lcp[active], min_lcp[skipped]),
            pointers[skipped],
        )
    return min_lcp


def find_gaps(
    starts: np.ndarray, ends: np.ndarray, total: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the maximal ranges within ``[0, total)`` not covered by any of the given half-open ranges."""
    order = np.argsort(starts)
    gap_starts = np.maximum.accumulate(np.concatenate(([0], ends[order])))
    gap_ends = np.minimum(np.concatenate((starts[order], [total])), total)
    return gap_starts[gap_starts < gap_ends], gap_ends[gap_starts < gap_ends]

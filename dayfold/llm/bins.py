"""Bin packing within a single task: best-fit decreasing, and lower bounds that can prove its result optimal."""

from __future__ import annotations

from collections import defaultdict

import numpy as np

_NUM_DUAL_FUNCTIONS = 20


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's zero-based bin ID. Items are assigned longest first, to the fullest bin they fit in."""
    assignments = np.empty(len(lengths), np.int64)
    bins_by_free_space: dict[int, list[int]] = defaultdict(list)
    free_space_mask = num_bins = 0
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        # Bit r of `free_space_mask` is set if some bin has exactly r units of free space.
        if fit_mask := free_space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space = capacity
            bin_id = num_bins
            num_bins = num_bins + 1
        bins_by_free_space[free_space - length].append(bin_id)
        free_space_mask |= 1 << (free_space - length)
        assignments[item] = bin_id
    return assignments


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Compute a lower bound on the number of bins, using the dual feasible functions of Fekete and Schepers.

    Such a function rescales the items so that any set that fit in one bin still fits, making the rescaled total
    a lower bound. One family drops items below a threshold and assigns a full bin to items that leave less free
    space than the threshold. The other rounds sizes down in steps of ``1 / k``. All combinations are evaluated.
    """
    sizes = np.arange(capacity + 1)
    counts = np.bincount(lengths, minlength=capacity + 1)
    thresholds = np.arange(capacity // 2 + 1)
    large_item_counts = len(lengths) - np.cumsum(counts)[capacity - thresholds]

    def compute_bound(scaled_sizes: np.ndarray, scaled_capacity: int) -> int:
        prefix_sums = np.concatenate(([0], np.cumsum(scaled_sizes * counts)))
        medium_item_totals = (
            prefix_sums[capacity - thresholds + 1] - prefix_sums[thresholds]
        )
        return int((large_item_counts - (-medium_item_totals // scaled_capacity)).max())

    def round_sizes(k: int) -> np.ndarray:
        quotient, remainder = np.divmod(sizes * (k + 1), capacity)
        return np.where(remainder == 0, sizes * k, quotient * capacity)

    return max(
        compute_bound(sizes, capacity),
        *(
            compute_bound(round_sizes(k), k * capacity)
            for k in range(1, _NUM_DUAL_FUNCTIONS + 1)
        ),
    )

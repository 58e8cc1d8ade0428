"""Build the suffix, longest common prefix (LCP) and longest previous factor (LPF) arrays for one shard."""

import numpy as np

from txrisk.llm.arrays import sliding_uint64


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``starts`` by their first ``depth`` bytes. Each must be at least that long.

    Returns the suffix array, as indices into ``starts`` with ties in input order, and each suffix's LCP with its
    predecessor, capped at ``depth``. Tied groups are refined eight bytes at a time.
    """
    words = sliding_uint64(data, ">")
    byte_thresholds = np.uint64(1) << np.arange(0, 64, 8, dtype=np.uint64)
    order = np.arange(len(starts))
    lcp = np.zeros(len(starts), np.int64)
    tied = np.arange(len(starts))
    for offset in range(0, depth, 8):
        if not len(tied):
            break
        width = min(8, depth - offset)
        keys = words[starts[order[tied]] + offset].astype(np.uint64) >> np.uint64(
            8 * (8 - width)
        )
        same_group = lcp[tied[1:]] == offset
        group_ids = np.append(0, np.cumsum(~same_group))

        needs_sort = np.zeros(group_ids[-1] + 1, bool)
        needs_sort[group_ids[1:][same_group & (keys[1:] < keys[:-1])]] = True
        target = np.flatnonzero(needs_sort[group_ids])
        source = target[np.lexsort((keys[target], group_ids[target]))]
        order[tied[target]], keys[target] = order[tied[source]], keys[source]

        diff_bits = keys[1:] ^ keys[:-1]
        lcp[tied[1:][same_group]] += width - np.searchsorted(
            byte_thresholds, diff_bits[same_group], "right"
        )
        same_group &= diff_bits == 0
        tied = tied[np.append(same_group, False) | np.append(False, same_group)]
    return order, lcp


def longest_previous_factors(
    positions: np.ndarray, lcp: np.ndarray, min_length: int = 1
) -> np.ndarray:
    """For each suffix in sorted order, return the length of its longest prefix that also starts at a smaller position.

    The best match is with the nearest suffix on either side in the suffix array that has a smaller position
    (Crochemore and Ilie, 2008). Matches shorter than ``min_length`` are returned as 0.
    """
    left_matches = _match_with_previous_smaller(positions, lcp, min_length)
    right_matches = _match_with_previous_smaller(
        positions[::-1], np.roll(lcp[::-1], 1), min_length
    )[::-1]
    return np.maximum(left_matches, right_matches)


def _match_with_previous_smaller(
    positions: np.ndarray, lcp: np.ndarray, min_length: int
) -> np.ndarray:
    """Return each suffix's LCP with the nearest preceding one at a smaller position, by vectorized pointer jumping."""
    pointers = np.arange(len(positions)) - 1
    match_lengths = lcp.copy()
    active = np.arange(len(positions))
    while len(active):
        active = active[
            (match_lengths[active] >= min_length)
            & (positions[pointers[active]] > positions[active])
        ]
        skipped = pointers[active]
        match_lengths[active], pointers[active] = (
            np.minimum(match_lengths[active], match_lengths[skipped]),
            pointers[skipped],
        )
    return np.where(match_lengths >= min_length, match_lengths, 0)

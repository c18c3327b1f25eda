"""Bounded longest common prefix (LCP) arrays computed from the Burrows-Wheeler transform (BWT).

Implements Beller, Gog, Ohlebusch and Schnattinger, "Computing the longest common prefix
array based on the Burrows-Wheeler transform". The text is treated as cyclic, so it needs no
end-of-text sentinel and may contain any byte value.
"""

import numpy as np

from rackgauge.llm.arrays import run_start_mask, sliding_uint64, concat_ranges


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix positions of ``text``, sorted by at least their first ``depth`` bytes.

    Each pass packs as many ranks from the previous pass as fit into one 64-bit sort key.
    """
    size = len(text)
    rank_bits = size.bit_length()
    keys = sliding_uint64(np.resize(text, size + 7))[:size].byteswap()
    prefix_length = 8
    while prefix_length < depth:
        order = np.argsort(keys)
        ranks = np.empty(size, np.uint64)
        ranks[order] = np.cumsum(run_start_mask(keys[order]), dtype=np.uint64)
        n_ranks = min(64 // rank_bits, -(-depth // prefix_length))
        keys = ranks
        for step in range(1, n_ranks):
            keys = keys << rank_bits | np.roll(ranks, -step * prefix_length)
        prefix_length *= n_ranks
    return np.argsort(keys)


def bounded_lcp(bwt: np.ndarray, limit: int) -> np.ndarray:
    """Return the LCP length of each sorted suffix and its predecessor, capped at ``limit``.

    Suffixes with a common prefix form an interval. Extending all intervals backward by one byte
    gives the intervals for prefixes one byte longer. An interval end first seen at length
    ``n + 1`` separates suffixes that share exactly ``n`` bytes. Only those intervals are
    extended further, and the search stops at ``limit``.
    """
    size = len(bwt)
    order = np.argsort(bwt, kind="stable").astype(np.int32)
    is_start = run_start_mask(bwt[order])
    lf_mapping, prev_occurrence, next_occurrence = np.empty((3, size), np.int32)
    lf_mapping[order] = np.arange(size)
    prev_occurrence[order] = np.where(is_start, -1, np.roll(order, 1))
    next_occurrence[order] = np.where(np.roll(is_start, -1), size, np.roll(order, -1))

    lcp = np.full(size + 1, limit, np.int32)
    lcp[[0, size]] = 0
    starts, ends = np.array([[0], [size]], np.int32)
    for length in range(limit):
        widths = ends - starts
        rows = concat_ranges(starts, widths)
        # A byte's first and last occurrences in an interval give the extended interval's bounds.
        first_rows = rows[prev_occurrence[rows] < np.repeat(starts, widths)]
        last_rows = rows[next_occurrence[rows] >= np.repeat(ends, widths)]
        starts = np.sort(lf_mapping[first_rows])
        ends = np.sort(lf_mapping[last_rows]) + 1
        is_new = lcp[ends] == limit
        starts, ends = starts[is_new], ends[is_new]
        lcp[ends] = length
    return lcp[:size]


def min_label_by_prefix(
    text: np.ndarray, length: int, labels: np.ndarray
) -> np.ndarray:
    """Return each position's minimum label among suffixes with the same ``length``-byte prefix."""
    order = suffix_array(text, length)
    group_starts = np.flatnonzero(bounded_lcp(text[order - 1], length) < length)
    min_labels = np.empty_like(labels)
    group_sizes = np.diff(group_starts, append=len(text))
    min_labels[order] = np.repeat(
        np.minimum.reduceat(labels[order], group_starts), group_sizes
    )
    return min_labels

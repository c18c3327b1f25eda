"""NumPy kernels that run on executors, on arrays whose size is bounded upstream in Spark."""

import sys
from collections.abc import Iterator, Sequence

import numpy as np
from pyspark import cloudpickle

# Pickle these functions by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_HOURS_PER_PRODUCT = 2048
_SLOPES_PER_BLOCK = 2**20


def fit_sigma_clipped(
    values: np.ndarray, counts: np.ndarray, sigmas: float, max_passes: int
) -> tuple[int, int, int, float, float | None]:
    """Iteratively drop histogram values more than ``sigmas`` standard deviations from the mean.

    Returns the counts before and after clipping, the number of passes that removed outliers, and
    the mean and sample standard deviation of the remaining values.
    """
    n_total, n_passes = int(counts.sum()), 0
    while len(values) > 1:
        n_inliers = int(counts.sum())
        mean = (counts * values).sum() / n_inliers
        mean += (counts * (values - mean)).sum() / n_inliers
        distances = np.abs(values - mean)
        stddev = np.sqrt((counts * distances * distances).sum() / (n_inliers - 1))
        is_inlier = distances <= sigmas * stddev
        if n_passes >= max_passes or is_inlier.all() or not is_inlier.any():
            return n_total, n_inliers, n_passes, mean, stddev
        values = values[is_inlier]
        counts = counts[is_inlier]
        n_passes = n_passes + 1
    return n_total, int(counts[0]), n_passes, values[0], 0.0 if counts[0] > 1 else None


def median_slope(x: np.ndarray, y: np.ndarray) -> float:
    """Compute the exact Theil-Sen slope of two or more points with strictly increasing ``x``.

    To bound memory use, quickselect scans the pairwise slopes block by block, using the
    weighted median of the block medians as its pivot.
    """
    n_slopes = len(x) * (len(x) - 1) // 2
    lower_rank = (n_slopes - 1) // 2
    upper_rank = n_slopes // 2
    low, high = -np.inf, np.inf
    while True:
        candidates = (
            block[(block > low) & (block < high)] for block in _iter_slope_blocks(x, y)
        )
        medians, sizes = zip(
            *sorted((_lower_median(b), len(b)) for b in candidates if len(b))
        )
        pivot = medians[np.searchsorted(np.cumsum(sizes), sum(sizes) / 2)]
        n_below, n_at_or_below, successor = 0, 0, np.inf
        for block in _iter_slope_blocks(x, y):
            n_below += np.count_nonzero(block < pivot)
            n_at_or_below += np.count_nonzero(block <= pivot)
            successor = block.min(initial=successor, where=block > pivot)
        if lower_rank < n_below:
            high = pivot
        elif lower_rank >= n_at_or_below:
            low = pivot
        else:
            return float(
                pivot if upper_rank < n_at_or_below else (pivot + successor) / 2
            )


def _iter_slope_blocks(x: np.ndarray, y: np.ndarray) -> Iterator[np.ndarray]:
    step = max(_SLOPES_PER_BLOCK // len(x), 1)
    for start in range(0, len(x), step):
        dx, dy = (axis[start:] - axis[start : start + step, None] for axis in (x, y))
        yield dy[dx > 0] / dx[dx > 0]


def _lower_median(values: np.ndarray) -> float:
    middle = (len(values) - 1) // 2
    return np.partition(values, middle)[middle]


def correlation_adjacency_matrix(
    hours: Sequence[np.ndarray],
    means: Sequence[np.ndarray],
    min_hours: int,
    threshold: float,
) -> np.ndarray:
    """Build a symmetric adjacency matrix of a few series by correlation over shared hours."""
    n_series = len(hours)
    row_idx = np.repeat(np.arange(n_series), [len(series) for series in hours])
    all_hours, col_idx = np.unique(np.concatenate(hours), return_inverse=True)
    centred = np.concatenate([series - series.mean() for series in means])

    # Entry (i, j) of each matrix sums over the hours that series i shares with series j.
    n_shared, sums, sum_squares, sum_products = np.zeros((4, n_series, n_series))
    for start in range(0, len(all_hours), _HOURS_PER_PRODUCT):
        width = min(_HOURS_PER_PRODUCT, len(all_hours) - start)
        in_block = (col_idx >= start) & (col_idx < start + width)
        present, values = np.zeros((2, n_series, width))
        present[row_idx[in_block], col_idx[in_block] - start] = 1
        values[row_idx[in_block], col_idx[in_block] - start] = centred[in_block]
        n_shared += present @ present.T
        sums += values @ present.T
        sum_squares += values**2 @ present.T
        sum_products += values @ values.T

    scaled_var = n_shared * sum_squares - sums**2
    has_variance = scaled_var > 1e-12 * n_shared * sum_squares + 1e-18 * n_shared**2
    comparable = (n_shared >= min_hours) & has_variance & has_variance.T
    scaled_cov = n_shared * sum_products - sums * sums.T
    adjacency = np.triu(
        comparable
        & (scaled_cov >= threshold * np.sqrt(np.abs(scaled_var * scaled_var.T))),
        1,
    )
    return adjacency | adjacency.T


def label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of an undirected graph with the lowest index in its connected component."""
    labels = np.full(len(adjacency), -1)
    for node in range(len(adjacency)):
        frontier = [node] if labels[node] < 0 else []
        while len(frontier):
            labels[frontier] = node
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (labels < 0))
    return labels

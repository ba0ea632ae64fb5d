"""Conversions between Arrow columns and NumPy matrices, and row-wise matrix operations."""

import numpy as np
import pyarrow as pa

ArrowColumn = pa.Array | pa.ChunkedArray

# For top-n selection up to this n, repeated argmax scans are faster than a full sort.
_MAX_SCANS = 48


def to_contiguous_array(column: ArrowColumn) -> pa.Array:
    """Return the column as a single contiguous Arrow array."""
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def to_vector(column: ArrowColumn) -> np.ndarray:
    """Convert a column of non-null scalars to a 1-D NumPy array."""
    return to_contiguous_array(column).to_numpy(zero_copy_only=False)


def to_matrix(column: ArrowColumn, width: int) -> np.ndarray:
    """Convert a column of lists of length ``width`` to a matrix with one row per list."""
    return to_contiguous_array(column).flatten().to_numpy().reshape(len(column), width)


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def unnest(column: ArrowColumn) -> tuple[np.ndarray, pa.Array]:
    """Flatten a list column into ``(row_indices, elements)``. Null lists are treated as empty."""
    lists = to_contiguous_array(column)
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return np.repeat(np.arange(len(lists)), lengths), lists.flatten()


def lookup_sorted(
    sorted_ids: np.ndarray, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the ``ids`` found in ``sorted_ids``, and the index of each match."""
    index = np.searchsorted(sorted_ids, ids)
    found = index < len(sorted_ids)
    found[found] = sorted_ids[index[found]] == ids[found]
    return found, index[found]


def sum_rows_by(index: np.ndarray, matrix: np.ndarray, n_rows: int) -> np.ndarray:
    """Return a matrix of ``n_rows`` rows in which row ``i`` sums the rows with ``index == i``."""
    width = matrix.shape[1]
    flat_indices = (index.astype(np.int64)[:, None] * width + np.arange(width)).ravel()
    return np.bincount(flat_indices, matrix.ravel(), n_rows * width).reshape(
        n_rows, width
    )


def top_n_indices(scores: np.ndarray, n: int) -> np.ndarray:
    """Return the column indices of each row's top ``n`` scores, in descending score order.

    Ties go to the lower index. Scores of ``-inf`` are excluded, and rows with too few remaining
    scores are padded with -1.
    """
    n = min(n, scores.shape[1])
    if n > _MAX_SCANS:
        top_indices = np.argsort(-scores, axis=1, kind="stable")[:, :n]
        return np.where(
            np.take_along_axis(scores, top_indices, axis=1) > -np.inf, top_indices, -1
        )
    remaining = scores.copy()
    rows = np.arange(len(remaining))
    top_indices = np.empty((len(remaining), n), dtype=np.int64)
    for rank in range(n):
        columns = remaining.argmax(axis=1)
        top_indices[:, rank] = np.where(remaining[rows, columns] > -np.inf, columns, -1)
        remaining[rows, columns] = -np.inf
    return top_indices


def fractional_ranks(values: np.ndarray) -> np.ndarray:
    """Rank each row's values in ascending order, starting at 1. Ties get their average rank."""
    n_rows, width = values.shape
    order = (np.argsort(values, axis=1) + width * np.arange(n_rows)[:, None]).ravel()
    sorted_values = values.take(order)
    equals_previous = np.zeros(values.size + 1, dtype=bool)
    equals_previous[1:-1] = sorted_values[1:] == sorted_values[:-1]
    equals_previous[::width] = False
    tie_starts, tie_ends = np.flatnonzero(np.diff(equals_previous)).reshape(-1, 2).T
    sorted_ranks = np.tile(np.arange(1.0, width + 1), n_rows)
    tie_ranks = np.repeat(
        (sorted_ranks[tie_starts] + sorted_ranks[tie_ends]) / 2,
        tie_ends - tie_starts + 1,
    )
    sorted_ranks[equals_previous[:-1] | equals_previous[1:]] = tie_ranks
    ranks = np.empty(values.size)
    ranks[order] = sorted_ranks
    return ranks.reshape(values.shape)


def histogram_ranks(values: np.ndarray, tolerance: float) -> np.ndarray:
    """Approximate ``fractional_ranks`` without a full sort, within ``tolerance`` times the row length.

    Each value gets the average rank of its bin in the row's histogram, so the error is less than
    half the bin count. The minimum and maximum, where clipped values accumulate, get dedicated
    bins. Any other bin is sorted only if it holds too many values to meet the tolerance.
    """
    n_rows, width = values.shape
    n_inner_bins = int(4 / tolerance)
    low = values.min(axis=1, keepdims=True)
    high = values.max(axis=1, keepdims=True)
    scale = (n_inner_bins - 1) / np.where(high > low, high - low, 1.0)
    bins = np.ceil((values - low) * scale).astype(np.int64)
    bins[values == high] = n_inner_bins + 1
    bins += (n_inner_bins + 2) * np.arange(n_rows)[:, None]
    counts = np.bincount(bins.ravel(), minlength=n_rows * (n_inner_bins + 2)).reshape(
        n_rows, -1
    )
    ranks = (counts.cumsum(axis=1) - (counts - 1) / 2).take(bins)

    exceeds_tolerance = (counts - 1) / 2 > tolerance * width
    exceeds_tolerance[:, [0, -1]] = False
    indices_to_sort = np.flatnonzero(exceeds_tolerance.take(bins))
    if len(indices_to_sort):
        # Complex numbers sort by their real part first, so this orders by bin and then by value.
        bin_ids = bins.take(indices_to_sort)
        approx, exact = fractional_ranks(
            np.array([bin_ids, bin_ids + 1j * values.take(indices_to_sort)])
        )
        ranks.flat[indices_to_sort] += exact - approx
    return ranks

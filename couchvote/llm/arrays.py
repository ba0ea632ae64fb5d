"""Executor-side helpers for ragged arrays, 64-bit hashing and Arrow/NumPy conversion.

A ragged array is stored as flat *values* plus *offsets*: segment ``i`` is
``values[offsets[i]:offsets[i + 1]]``.
"""

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([256**n - 1 for n in range(9)], np.uint64)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the offsets of consecutive segments with the given sizes."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + size - 1`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: DTypeLike = np.int64
) -> np.ndarray:
    """Return the sum of each segment, or 0 for an empty segment."""
    totals = np.zeros(len(offsets) - 1, dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    totals[non_empty] = np.add.reduceat(
        values[: offsets[-1]], offsets[non_empty], dtype=dtype
    )
    return totals


def run_start_mask(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the elements that start a segment or differ from the previous element."""
    is_start = np.ones(len(values) + 1, bool)
    is_start[1:-1] = values[1:] != values[:-1]
    is_start[offsets] = True
    return is_start[:-1]


def hash_integers(values: np.ndarray, salt: np.ndarray | int = 0) -> np.ndarray:
    """Hash each integer to 64 bits with SplitMix64. Different salts give independent hashes."""
    hashes = (
        values.astype(np.uint64, copy=False)
        + np.array(salt + 1, np.uint64, ndmin=1) * _GOLDEN_GAMMA
    )
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS, strict=True):
        hashes ^= hashes >> shift
        hashes *= multiplier
    hashes ^= hashes >> 31
    return hashes


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each byte span, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    word_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    sizes = ends - starts
    hashes = hash_integers(
        word_view[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)], sizes
    )
    long_spans = np.flatnonzero(sizes > 8)
    n_extra_words = (sizes[long_spans] - 1) // 8
    byte_offsets = 8 * concat_ranges(1, n_extra_words)
    positions = np.repeat(starts[long_spans], n_extra_words) + byte_offsets
    words = (
        word_view[positions]
        & _LOW_BYTE_MASKS[
            np.minimum(np.repeat(ends[long_spans], n_extra_words) - positions, 8)
        ]
    )
    hashes[long_spans] += hash_integers(
        segment_sums(
            hash_integers(words, byte_offsets),
            sizes_to_offsets(n_extra_words),
            np.uint64,
        )
    )
    return hashes


def window_sums(
    values: np.ndarray, width: int, positions: range | None = None
) -> np.ndarray:
    """Return an order-sensitive weighted sum for each sliding window of ``width`` values.

    If given, ``positions`` restricts the sum to those positions in the window. Sums over disjoint
    positions add up to the sum over their union. Pass the sums to ``hash_integers`` to get a hash.
    """
    weights = hash_integers(np.arange(width)) | 1
    sums = np.zeros(max(len(values) - width + 1, 0), np.uint64)
    for position in range(width) if positions is None else positions:
        sums += values[position : position + len(sums)] * weights[position]
    return sums


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow list column."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow binary column, avoiding per-element overhead in Spark."""
    offsets_buffer = pa.py_buffer(offsets * values.itemsize)
    data_buffer = pa.py_buffer(np.ascontiguousarray(values))
    column = pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, offsets_buffer, data_buffer]
    )
    return column.cast(pa.binary())


def from_binary_array(
    column: pa.Array | pa.ChunkedArray, dtype: DTypeLike = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the read-only values and the offsets of a binary or string column without nulls."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.zeros(0, dtype), np.zeros(1, np.int64)
    _, offsets_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
    )
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize

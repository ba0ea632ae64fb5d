"""Executor-side HyperMinHash sketches for sets of hashes (Yu and Weber, 2017).

A set's hashes are partitioned into 256 buckets. The minimum hash in each bucket is compressed into
a 16-bit register that, like a floating-point number, stores only the leading zero count and the
ten bits after the first set bit.
"""

import numpy as np

from couchvote.llm.arrays import hash_integers, owners, run_start_mask

_BUCKET_BITS, _MANTISSA_BITS = 8, 10
N_REGISTERS = 2**_BUCKET_BITS
# Number of hash bits used for ordering within a bucket; a float64 represents them exactly.
_ORDER_BITS = 52

# Fixed random probe sequence per bucket, used to find a donor bucket when it is empty.
_DENSIFICATION_ORDER = (
    hash_integers(np.arange(N_REGISTERS**2))
    .reshape(N_REGISTERS, -1)
    .argsort(0)
    .astype(np.uint8)
)


def compute_sketches(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return one row of registers per set of sorted hashes; 0 marks an empty bucket."""
    buckets = shingles >> (64 - _BUCKET_BITS)
    min_indices = np.flatnonzero(run_start_mask(buckets, offsets))
    min_values = shingles[min_indices] << _BUCKET_BITS >> (64 - _ORDER_BITS) | 1
    fraction, bit_length = np.frexp(min_values.astype(np.float64))
    mantissa = np.ldexp(fraction - 0.5, _MANTISSA_BITS + 1).astype(np.uint16)
    leading_zeros = _ORDER_BITS - bit_length
    registers = np.zeros((len(offsets) - 1, N_REGISTERS), np.uint16)
    set_indices = owners(np.searchsorted(min_indices, offsets))
    registers[set_indices, buckets[min_indices]] = (
        leading_zeros + 1
    ) << _MANTISSA_BITS | mantissa
    return registers


def band_keys(registers: np.ndarray, band_size: int) -> np.ndarray:
    """Hash each band of ``band_size`` consecutive registers into an LSH key. Sets must be non-empty.

    Empty buckets would make all short texts collide, so sketches are densified first: each empty
    bucket copies the register of the first non-empty bucket in its random probe sequence
    (Shrivastava, 2017). Two sketches then match at any given position with probability equal to
    the Jaccard similarity of their sets.
    """
    tagged_registers = registers.astype(np.uint32) << _BUCKET_BITS | np.arange(
        N_REGISTERS, dtype=np.uint32
    )
    rows, buckets = np.nonzero(registers == 0)
    for probe_targets in _DENSIFICATION_ORDER:
        if not len(rows):
            break
        donors = probe_targets[buckets]
        is_filled = registers[rows, donors] != 0
        tagged_registers[rows[is_filled], buckets[is_filled]] = tagged_registers[
            rows[is_filled], donors[is_filled]
        ]
        rows = rows[~is_filled]
        buckets = buckets[~is_filled]
    n_bands = N_REGISTERS // band_size
    positions = np.arange(n_bands * band_size)
    return (
        hash_integers(tagged_registers[:, positions], positions)
        .reshape(-1, n_bands, band_size)
        .sum(axis=2)
        .view(np.int64)
    )


def _count_per_row(mask: np.ndarray) -> np.ndarray:
    return np.bitwise_count(np.packbits(mask, axis=1).view(np.uint64)).sum(
        axis=1, dtype=np.int64
    )


def estimate_jaccard(
    sketch: np.ndarray, other_sketches: np.ndarray, size: int, other_sizes: np.ndarray
) -> np.ndarray:
    """Estimate a non-empty set's Jaccard similarity to each other set, from sketches and set sizes.

    Compressed registers can match even when their minimum hashes differ. To correct for this, the
    expected number of collisions between disjoint sets of these sizes is subtracted from the
    match count.
    """
    n_filled = _count_per_row((other_sketches | sketch) != 0)
    n_matches = n_filled - _count_per_row(other_sketches != sketch)
    # Average width of the hash range that a register value represents, relative to its magnitude.
    relative_width = 2.0**-_MANTISSA_BITS / (2 * np.log(2))
    load_factor = (size + other_sizes) / N_REGISTERS
    size_fraction = size / (size + other_sizes)
    expected_collisions = (
        N_REGISTERS
        * relative_width
        * size_fraction
        * (1 - size_fraction)
        * (1 - np.exp(-load_factor) * (1 + load_factor))
    )
    return np.clip(
        (n_matches - expected_collisions) / (n_filled - expected_collisions), 0, 1
    )

"""Task-side helpers to build shingle sets and compare them by exact Jaccard similarity."""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from couchvote.llm.arrays import (
    sizes_to_offsets,
    hash_integers,
    owners,
    concat_ranges,
    run_start_mask,
    segment_sums,
    window_sums,
)
from couchvote.llm.texts import split_on_whitespace


def shingle_sets(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct hashes of each text's word n-grams as a ragged array.

    ASCII letters are lowercased. A text with fewer than ``shingle_size`` words yields one
    shingle, and a text with no words yields none.
    """
    words = split_on_whitespace(pc.ascii_lower(texts))
    n_words = np.diff(words.bounds)
    padding = np.where(n_words < shingle_size, shingle_size - n_words, 0)
    padded = np.insert(words.hashes, np.repeat(words.bounds[1:], padding), 0)
    n_shingles = np.maximum(n_words - shingle_size + 1, n_words > 0)
    starts = concat_ranges(sizes_to_offsets(n_words + padding)[:-1], n_shingles)
    shingles = hash_integers(window_sums(padded, shingle_size)[starts])
    bounds = sizes_to_offsets(n_shingles)
    for text_idx in np.flatnonzero(n_shingles > 1):
        shingles[bounds[text_idx] : bounds[text_idx + 1]].sort()
    is_first = run_start_mask(shingles, bounds)
    return shingles[is_first], sizes_to_offsets(segment_sums(is_first, bounds))


class ShingleSets:
    """Non-empty sets of sorted shingle hashes, indexed for Jaccard comparison.

    Each shingle also toggles one bit in its set's bitmap. The Hamming distance between two
    bitmaps is a lower bound on the size of the sets' symmetric difference, which prunes most
    candidates below the threshold without reading their shingles.
    """

    def __init__(self, shingles: np.ndarray, bounds: np.ndarray):
        self._shingles = shingles
        self._bounds = bounds
        self.sizes = np.diff(bounds)
        n_bits = 64 << int(self.sizes.mean() // 32).bit_length()
        bit_indices = owners(bounds) * n_bits + (shingles.view(np.int64) & (n_bits - 1))
        toggle_counts = np.zeros(len(self.sizes) * n_bits, np.uint8)
        np.add.at(toggle_counts, bit_indices, np.uint8(1))
        self._bitmaps = (
            np.packbits(toggle_counts & 1).view(np.uint64).reshape(len(self.sizes), -1)
        )

    def similar(
        self, query_idx: int, candidates: np.ndarray, threshold: Fraction
    ) -> np.ndarray:
        """Return the candidates with Jaccard similarity >= ``threshold`` to set ``query_idx``."""
        numerator, denominator = threshold.as_integer_ratio()

        def filter_by_threshold(
            indices: np.ndarray, n_different: np.ndarray
        ) -> np.ndarray:
            total_size = self.sizes[query_idx] + self.sizes[indices]
            return indices[
                denominator * (total_size - n_different)
                >= numerator * (total_size + n_different)
            ]

        differing_bits = np.bitwise_count(
            self._bitmaps[candidates] ^ self._bitmaps[query_idx]
        )
        if not len(
            candidates := filter_by_threshold(
                candidates, differing_bits.sum(axis=1, dtype=np.int64)
            )
        ):
            return candidates
        query = self._shingles[self._bounds[query_idx] : self._bounds[query_idx + 1]]
        sizes = self.sizes[candidates]
        candidate_shingles = self._shingles[
            concat_ranges(self._bounds[candidates], sizes)
        ]
        is_shared = (
            query.take(np.searchsorted(query, candidate_shingles), mode="clip")
            == candidate_shingles
        )
        return filter_by_threshold(
            candidates,
            len(query) + sizes - 2 * segment_sums(is_shared, sizes_to_offsets(sizes)),
        )

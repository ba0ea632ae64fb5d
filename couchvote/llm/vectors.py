"""Integer-quantized embeddings, whose distances and products are exact in any summation order."""

from math import inf, isqrt, nan

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike
from pyspark.sql import Column
from pyspark.sql import functions as F

from couchvote.functions.matrices import ArrowColumn, to_vector, unnest
from couchvote.llm.arrays import from_binary_array, concat_ranges, to_binary_array


def is_finite_vector(col_name: str) -> Column:
    """Check that a vector is non-null with no null, NaN or infinite component. Never null."""
    # array_contains returns null if it finds no match and the array contains a null.
    has_nan, has_pos_inf, has_neg_inf = (
        F.array_contains(col_name, value) for value in (nan, inf, -inf)
    )
    return (has_nan | has_pos_inf | has_neg_inf).eqNullSafe(False)


def quantize_vectors(vectors: ArrowColumn, scale: float, n_dims: int) -> np.ndarray:
    """Quantize finite vectors as ``floor(scale * x)``, zero-padding each row to ``n_dims``.

    Raises ``ValueError`` if a component is so large that a squared distance could overflow int64.
    """
    row_indices, components = unnest(vectors)
    scaled = np.floor(scale * to_vector(components).astype(float))
    limit = isqrt((2**63 - 1) // n_dims) // 2
    if np.abs(scaled).max(initial=0) > limit:
        raise ValueError(f"a component times {scale} exceeds {limit}; lower the scale")
    matrix = np.zeros((len(vectors), n_dims), np.int32)
    matrix[row_indices, concat_ranges(0, np.bincount(row_indices))] = scaled
    return matrix


def pack_rows(matrix: np.ndarray) -> pa.Array:
    """Serialize each row of a matrix as one binary value."""
    return to_binary_array(matrix, np.arange(len(matrix) + 1) * matrix.shape[1])


def unpack_rows(column: ArrowColumn, dtype: DTypeLike) -> np.ndarray:
    """Deserialize a non-empty column produced by ``pack_rows`` into a read-only matrix."""
    return from_binary_array(column, dtype)[0].reshape(len(column), -1)

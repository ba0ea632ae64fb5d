"""Score a bounded batch of subjects against any number of candidates streamed from storage.

This is used when all of a subject's predictions are needed together, as for Borda ranks, and for
non-factor models. Tasks read the vectors from shared storage one block at a time and keep only
the predictions, so neither vectors nor predictions are shuffled.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from couchvote.functions.matrices import to_vector
from couchvote.models.factor_model import BlockModel, BlockPredictor, max_block_bytes
from couchvote.runtime import materialize, open_parquet, list_materialized_files


class StreamedBlock(NamedTuple):
    """All candidates of one shelf (category), sorted by id. Kernels use it like a ``MovieBlock``.

    ``columns`` maps each stored row to its output column, or to -1 if it belongs to another shelf.
    """

    shelf: str
    ids: np.ndarray
    step: int
    columns: np.ndarray
    files: Sequence[str]
    movies_per_block: int
    estimator: BlockPredictor

    def estimate(self, vectors: pa.Array) -> np.ndarray:
        """Return one row of predictions per subject vector, scanning the candidates once."""
        predictions = np.empty((len(vectors), len(self.ids)))
        offset = 0
        for path in self.files:
            with open_parquet(path) as parquet_file:
                for batch in parquet_file.iter_batches(
                    self.movies_per_block, columns=["vector"]
                ):
                    col_indices, offset = self.columns[
                        offset : offset + len(batch)
                    ], offset + len(batch)
                    if (shelf_mask := col_indices >= 0).any():
                        movie_vectors = batch["vector"].filter(shelf_mask)
                        predictions[:, col_indices[shelf_mask]] = self.estimator(
                            vectors, movie_vectors
                        )
        return predictions


def store_candidates(
    model: BlockModel, movies: DataFrame
) -> Callable[[], list[StreamedBlock]]:
    """Materialize ``movie_id, shelf, vector`` rows and return an executor-side block loader.

    The loader returns one block per shelf.
    """
    files = list_materialized_files(materialize(movies))
    movies_per_block = model.movies_per_block()
    predictor = model.estimator()
    # Leave headroom: ranking allocates several arrays the size of the prediction matrix.
    cells_per_step = max_block_bytes(movies.sparkSession) // 32

    def load_blocks() -> list[StreamedBlock]:
        movie_index = pa.concat_tables(
            open_parquet(path).read(["movie_id", "shelf"]) for path in files
        )
        ids = to_vector(movie_index["movie_id"])
        shelves = movie_index["shelf"].combine_chunks()
        shelves, blocks = shelves.dictionary_encode(), []
        for shelf_index, shelf in enumerate(shelves.dictionary.to_pylist()):
            row_indices = np.flatnonzero(to_vector(shelves.indices) == shelf_index)
            row_indices = row_indices[np.argsort(ids[row_indices])]
            col_indices = np.full(len(ids), -1)
            col_indices[row_indices] = np.arange(len(row_indices))
            rows_per_step = max(1, cells_per_step // len(row_indices))
            block_args = col_indices, files, movies_per_block, predictor
            blocks.append(
                StreamedBlock(shelf, ids[row_indices], rows_per_step, *block_args)
            )
        return blocks

    return load_blocks

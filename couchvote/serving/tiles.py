"""Score rows of vectors against all candidates without materializing the cross join.

Each task multiplies a batch of rows by a block of movie vectors and keeps only the entries it
needs. Candidates within a size limit form a single block, which is broadcast so that rows are
scored without a shuffle. Larger candidate sets are hash-partitioned into blocks, and each block
is co-partitioned with each bucket of rows to form a *tile* of bounded size. If a row needs all of
these candidates at once, or the model is not a factor model, they are streamed from storage
instead (see ``streamed``).
"""

from collections.abc import Callable, Iterator, Sequence
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from couchvote.functions.columns import explode_buckets, hash_bucket
from couchvote.functions.matrices import to_contiguous_array, to_matrix, to_vector
from couchvote.models.factor_model import BlockModel, FactorModel
from couchvote.runtime import checkpoint, get_task_count
from couchvote.serving.streamed import store_candidates

# Compute about this many predictions at a time so that they fit in the CPU cache.
_CELLS_PER_STEP = 2**18
_MIN_ROWS_PER_STEP = 16


class MovieBlock(NamedTuple):
    """Candidates of one shelf, sorted by id so that ties break on the lowest column index."""

    shelf: str
    ids: np.ndarray
    weights: np.ndarray
    base: np.ndarray
    scale: tuple[float, float]

    @property
    def step(self) -> int:
        """Number of vectors to score at a time."""
        return max(_MIN_ROWS_PER_STEP, _CELLS_PER_STEP // len(self.ids))

    def unclipped(
        self, vectors: np.ndarray, col_indices: np.ndarray | None = None
    ) -> np.ndarray:
        """Return raw predictions as a vector-by-movie matrix, limited to any ``col_indices``."""
        selection = slice(None) if col_indices is None else col_indices
        predictions = vectors @ self.weights[selection].T
        predictions += self.base[selection]
        return predictions

    def estimate(
        self, vectors: np.ndarray | pa.Array, col_indices: np.ndarray | None = None
    ) -> np.ndarray:
        """Return predictions clipped to the rating scale."""
        matrix = vectors if isinstance(vectors, np.ndarray) else to_matrix(vectors, -1)
        predictions = self.unclipped(matrix, col_indices)
        return np.clip(predictions, *self.scale, out=predictions)


# Takes a record batch and a block. Yields row indices plus one equal-length array per column.
Kernel = Callable[[pa.RecordBatch, MovieBlock], Iterator[tuple]]


def _to_blocks(
    movies: pa.Table, global_mean: float, scale: tuple[float, float]
) -> list[MovieBlock]:
    movies = movies.sort_by([("shelf", "ascending"), ("movie_id", "ascending")])
    blocks, offset = [], 0
    for shelf_count in pc.value_counts(movies["shelf"]).to_pylist():
        shelf_movies = movies.slice(offset, shelf_count["counts"])
        offset += shelf_movies.num_rows
        weights = to_matrix(shelf_movies["vector"], -1).copy()
        baseline = global_mean + weights[:, 0]
        # The first element of a subject vector is its bias, which has weight 1 for every movie.
        weights[:, 0] = 1
        ids = to_vector(shelf_movies["movie_id"])
        blocks.append(MovieBlock(shelf_count["values"], ids, weights, baseline, scale))
    return blocks


class CandidateTiles:
    """A model's vectors for distinct ``candidates``, arranged in blocks for scoring.

    If the candidates have a ``shelf`` column (a category such as genre), kernels process each
    shelf separately. With ``undivided``, kernels receive a whole shelf regardless of its size.
    """

    def __init__(
        self, model: BlockModel, candidates: DataFrame, undivided: bool = False
    ):
        shelf = F.col("shelf") if "shelf" in candidates.columns else F.lit("")
        movies = model.with_vectors(
            candidates.select("movie_id", shelf.alias("shelf")), "movie_id"
        )
        self._capacity = model.movies_per_block()
        self.n_blocks = 1
        is_factor_model = isinstance(model, FactorModel)
        if is_factor_model:
            self._mean = model.global_mean
            self._scale = model.scale
        # Collect at most capacity + 1 rows to check whether the candidates fit in one block.
        if (
            is_factor_model
            and len(collected := movies.limit(self._capacity + 1).toArrow())
            <= self._capacity
        ):
            self.n_candidates = len(collected)
            # Use plain tuples because class definitions are not serialized with broadcast values.
            blocks = [
                tuple(block) for block in _to_blocks(collected, self._mean, self._scale)
            ]
            broadcast = candidates.sparkSession.sparkContext.broadcast(blocks)
            self._open_blocks = lambda: [
                MovieBlock(*block) for block in broadcast.value
            ]
        elif is_factor_model and not undivided:
            self._movies = checkpoint(movies)
            self.n_candidates = self._movies.count()
            self.n_blocks = ceil(self.n_candidates / self._capacity)
        else:
            self.n_candidates = candidates.count()
            n_files = ceil(max(self.n_candidates, 1) / self._capacity)
            self._open_blocks = store_candidates(model, movies.repartition(n_files))

    def marks(self, pairs: DataFrame, key: str) -> DataFrame:
        """Collect ``key, movie_id`` pairs into a ``marks`` array per key and block for ``sweep``."""
        grouped = pairs.groupBy(key, self._block_of_movie())
        return grouped.agg(F.collect_set("movie_id").alias("marks"))

    def sweep(
        self,
        df: DataFrame,
        kernel: Kernel,
        passthrough_cols: Sequence[str],
        output_ddl: str,
        marked_ids: DataFrame | None = None,
        prepare: Callable[[MovieBlock], object] = lambda block: block,
    ) -> DataFrame:
        """Apply ``kernel`` to every row and block.

        Returns ``passthrough_cols`` followed by the columns in ``output_ddl``. Each input row has
        one ``vector`` or a bounded array of ``vectors``. With ``marked_ids``, it also gets its
        ``marks`` array for the current block, or null. The kernel receives ``prepare(block)``,
        which is computed once for all the rows that a task scores against that block.
        """
        schema = StructType(
            [*df.select(*passthrough_cols).schema, *StructType.fromDDL(output_ddl)]
        ).toNullable()
        arrow_schema, passthrough_cols = to_arrow_schema(schema), list(passthrough_cols)

        def score_batch(
            batch: pa.RecordBatch, blocks: list[MovieBlock]
        ) -> Iterator[pa.RecordBatch]:
            for block in blocks:
                for row_indices, *values in kernel(batch, block):
                    passthrough_arrays = (
                        batch.select(passthrough_cols).take(row_indices).columns
                    )
                    yield pa.record_batch(
                        [*passthrough_arrays, *values], schema=arrow_schema
                    )

        if self.n_blocks > 1:
            return self._sweep_tiles(df, score_batch, prepare, schema, marked_ids)
        if marked_ids is not None:
            marked_ids = marked_ids.drop("block")
            df = df.join(marked_ids, marked_ids.drop("marks").columns, "left")
        load_blocks = self._open_blocks

        def score_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            blocks = list(map(prepare, load_blocks()))
            for batch in batches:
                yield from score_batch(batch, blocks)

        return df.mapInArrow(score_partition, schema)

    def _block_of_movie(self) -> Column:
        return hash_bucket(self.n_blocks, "movie_id").alias("block")

    def _sweep_tiles(
        self,
        df: DataFrame,
        score_batch: Callable,
        prepare: Callable,
        schema: StructType,
        marked_ids: DataFrame | None,
    ) -> DataFrame:
        global_mean, scale = self._mean, self._scale

        def score_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            tile = pa.Table.from_batches(batches)
            batch = pa.RecordBatch.from_struct_array(
                to_contiguous_array(tile["row"]).drop_null()
            )
            movies = pa.Table.from_struct_array(
                to_contiguous_array(tile["movie"]).drop_null()
            )
            if batch.num_rows:
                yield from score_batch(
                    batch, list(map(prepare, _to_blocks(movies, global_mean, scale)))
                )

        df = checkpoint(df)
        n_vectors = (
            F.sum(F.size("vectors")) if "vectors" in df.columns else F.count("*")
        )
        n_buckets = ceil((df.agg(n_vectors).first()[0] or 1) / self._capacity)
        bucket = hash_bucket(n_buckets, *df.drop("vector", "vectors").columns).alias(
            "bucket"
        )
        df = df.withColumn("block", explode_buckets(self.n_blocks))
        if marked_ids is not None:
            df = df.join(marked_ids, marked_ids.drop("marks").columns, "left")
        row_side = df.select(bucket, "block", F.struct("*").alias("row"))
        movie_side = self._movies.select(
            explode_buckets(n_buckets).alias("bucket"),
            self._block_of_movie(),
            F.struct("*").alias("movie"),
        )
        return (
            row_side.unionByName(movie_side, allowMissingColumns=True)
            .repartition(get_task_count(df.sparkSession), "bucket", "block")
            .groupBy("bucket", "block")
            .applyInArrow(score_tile, schema)
        )

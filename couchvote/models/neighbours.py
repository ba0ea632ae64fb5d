"""Weighted Slope One (Lemire and Maclachlan, 2005): a model without biases or factors.

For each pair of co-rated movies, the model stores the number of common raters and the sum of their
rating differences. The prediction for a user and movie is the weighted mean of the user's ratings,
each adjusted by those differences. Storage is 16 bytes per co-rated pair; other pairs are omitted.

Each movie has one sparse row of *neighbours*. Rows are stored sorted and in small row groups, so a
scoring task reads little more than the rows of the movies that its users rated.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from math import ceil
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from couchvote.defaults import RATING_SCALE
from couchvote.functions.columns import hash_bucket
from couchvote.functions.matrices import lookup_sorted, to_vector, unnest
from couchvote.models.factor_model import BlockPredictor, max_block_bytes
from couchvote.operators.ranking import with_sorted_position
from couchvote.operators.skew import skew_aware_join
from couchvote.runtime import (
    materialize,
    open_parquet,
    list_materialized_files,
    get_task_count,
)

# A neighbour's position, the number of common raters, and the sum of their rating differences
# (the neighbour's rating minus that of the row's movie).
NEIGHBOUR_DTYPE = np.dtype([("position", "<u4"), ("n_raters", "<u4"), ("shift", "<f8")])

_RATINGS_PER_BUCKET = 2**23
_CO_RATINGS_SCHEMA = "position bigint, neighbours binary"
_PARQUET_WRITE_OPTIONS = {
    "parquet.block.row.count.limit": "8",
    "parquet.enable.dictionary": "false",
}


class CoRatings(NamedTuple):
    """Executor-side reader for the stored co-rating rows of ``n_movies`` movies."""

    files: Sequence[str]
    n_movies: int

    def rows(self, positions: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the index and ``NEIGHBOUR_DTYPE`` entries of each of the sorted ``positions``."""
        for file in self.files:
            with open_parquet(file) as parquet_file:
                for group_index in range(parquet_file.num_row_groups):
                    stats = (
                        parquet_file.metadata.row_group(group_index)
                        .column(0)
                        .statistics
                    )
                    if np.ptp(np.searchsorted(positions, [stats.min, stats.max + 1])):
                        row_group = parquet_file.read_row_group(
                            group_index, use_threads=False
                        )
                        is_match, indexes = lookup_sorted(
                            positions, to_vector(row_group["position"])
                        )
                        matches = map(
                            _entries, row_group["neighbours"].filter(is_match)
                        )
                        yield from zip(indexes, matches, strict=True)

    def spread_out(self, positions: np.ndarray, columns: np.ndarray) -> np.ndarray:
        """Return dense rater counts and shifts over ``columns`` for each movie in ``positions``."""
        # Neighbours outside ``columns`` all map to one extra column, which is dropped.
        column_indexes = np.full(self.n_movies + 1, len(columns))
        column_indexes[columns] = np.arange(len(columns))
        dense = np.zeros((len(positions), 2, len(columns) + 1))
        for index, entries in self.rows(positions):
            dense[index][:, column_indexes[entries["position"]]] = (
                entries["n_raters"],
                entries["shift"],
            )
        return dense[:, :, :-1]


@dataclass(frozen=True)
class NeighbourModel:
    """A fitted Weighted Slope One model.

    A user's vector holds their mean ratings by movie position; a movie's vector is its position.
    ``co_ratings`` is the materialized table of ``neighbours`` per position.
    """

    global_mean: float
    n_movies: int
    subjects: DataFrame
    movies: DataFrame
    co_ratings: DataFrame
    subject: str = "user_id"

    def with_vectors(
        self, df: DataFrame, key: str, like: DataFrame | None = None
    ) -> DataFrame:
        """Add ``vector`` for the user or movie in ``key``; null if the id has no ratings."""
        return skew_aware_join(
            df, self.movies if key == "movie_id" else self.subjects, key, "left", like
        )

    def movies_per_block(self) -> int:
        """Return the maximum number of movie vectors a task may hold at once."""
        return _entries_per_task(self.movies)

    def estimator(self) -> BlockPredictor:
        """Return an executor-side function that scores a user batch against a movie block."""
        store = CoRatings(list_materialized_files(self.co_ratings), self.n_movies)
        return partial(_predict_block, self.global_mean, store, self.movies_per_block())


def _entries_per_task(df: DataFrame) -> int:
    # A task holds up to two copies of the entries while processing them.
    return max(1, max_block_bytes(df.sparkSession) // (2 * NEIGHBOUR_DTYPE.itemsize))


def _entries(row: pa.Scalar) -> np.ndarray:
    return np.frombuffer(row.as_buffer(), NEIGHBOUR_DTYPE)


def _unpack_ratings(users: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten user vectors into parallel arrays of user index, movie position and rating."""
    user_indexes, rating_structs = unnest(users)
    return user_indexes, *map(to_vector, rating_structs.flatten())


def _split_by_value(indexes: np.ndarray, values: np.ndarray) -> list[np.ndarray]:
    """Split ``indexes`` into consecutive runs that refer to equal ``values``."""
    return np.split(indexes, np.flatnonzero(np.diff(values[indexes])) + 1)


def _predict_block(
    global_mean: float,
    store: CoRatings,
    max_entries: int,
    users: pa.Array,
    movies: pa.Array,
) -> np.ndarray:
    user_indexes, positions, ratings = _unpack_ratings(users)
    rated_positions, rows = np.unique_inverse(positions)
    columns = to_vector(movies.fill_null(store.n_movies))
    chunk_size = ceil(max_entries / len(movies))
    n_pairs, totals = np.zeros((2, len(users), len(movies)))
    for start in range(0, len(rated_positions), chunk_size):
        dense = store.spread_out(rated_positions[start : start + chunk_size], columns)
        for group in _split_by_value(
            np.flatnonzero((start <= rows) & (rows < start + chunk_size)), user_indexes
        ):
            co_ratings = dense[rows[group] - start]
            n_raters, shifts = co_ratings.sum(axis=0)
            n_pairs[user_indexes[group[0]]] += n_raters
            totals[user_indexes[group[0]]] += ratings[group] @ co_ratings[:, 0] + shifts
    n_rated, rating_sums = (
        np.bincount(user_indexes, weights, len(users)) for weights in (None, ratings)
    )
    user_means = np.where(
        n_rated > 0, rating_sums / np.maximum(n_rated, 1), global_mean
    )
    predictions = np.where(
        n_pairs > 0, totals / np.maximum(n_pairs, 1), user_means[:, None]
    )
    return np.clip(predictions, *RATING_SCALE, out=predictions)


def _build_neighbour_entries(
    positions: np.ndarray, n_raters: ArrayLike, shifts: np.ndarray
) -> np.ndarray:
    entries = np.empty(len(positions), NEIGHBOUR_DTYPE)
    entries["position"], entries["n_raters"], entries["shift"] = (
        positions,
        n_raters,
        shifts,
    )
    return entries


def _merge_neighbour_entries(entries: np.ndarray, movie_position: int) -> bytes:
    """Sum ``entries`` by position and serialize them as a row, excluding the movie itself."""
    positions, inverse = np.unique_inverse(entries["position"])
    sums = (np.bincount(inverse, entries[name]) for name in ("n_raters", "shift"))
    return _build_neighbour_entries(positions, *sums)[
        positions != movie_position
    ].tobytes()


def _add_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge sorted partial ``_CO_RATINGS_SCHEMA`` rows into one row per position."""
    rows = {}
    for batch in batches:
        partial_rows = zip(*batch.to_pydict().values(), strict=True)
        for position, group in groupby(partial_rows, itemgetter(0)):
            buffer = b"".join(
                [rows.get(position, b""), *(neighbours for _, neighbours in group)]
            )
            rows[position] = _merge_neighbour_entries(
                np.frombuffer(buffer, NEIGHBOUR_DTYPE), position
            )
        pending_row = rows.popitem()
        yield from _to_record_batches(rows)
        rows = dict([pending_row])
    yield from _to_record_batches(rows)


def _to_record_batches(rows: dict[int, bytes]) -> Iterator[pa.RecordBatch]:
    if rows:
        yield pa.record_batch(
            {"position": list(rows), "neighbours": list(rows.values())}
        )


def _aggregate_per_bucket(users: DataFrame, n_buckets: int, n_blocks: int) -> DataFrame:
    """Compute partial ``_CO_RATINGS_SCHEMA`` rows, one task per user bucket and movie block."""

    def aggregate_tile(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        rows = {}
        for batch in batches:
            user_indexes, positions, ratings = _unpack_ratings(batch["vector"])
            entries, offsets = (
                _build_neighbour_entries(positions, 1, ratings),
                np.flatnonzero(np.diff(user_indexes)) + 1,
            )
            profiles = [
                user_entries.tobytes() for user_entries in np.split(entries, offsets)
            ]
            in_block = np.flatnonzero((positions - key[0].as_py()) % n_blocks == 0)
            for group in _split_by_value(
                in_block[np.argsort(positions[in_block])], positions
            ):
                position = int(positions[group[0]])
                rater_profiles = [
                    profiles[user_index] for user_index in user_indexes[group].tolist()
                ]
                sizes = [
                    len(profile) // NEIGHBOUR_DTYPE.itemsize
                    for profile in rater_profiles
                ]
                buffer = bytearray().join([*rater_profiles, rows.get(position, b"")])
                pairs = np.frombuffer(buffer, NEIGHBOUR_DTYPE)
                pairs["shift"][: sum(sizes)] -= np.repeat(ratings[group], sizes)
                rows[position] = _merge_neighbour_entries(pairs, position)
        return _to_record_batches(rows)

    blocks = F.array_distinct(
        F.transform("vector", lambda entry: entry.position % n_blocks)
    )
    tile = hash_bucket(n_buckets, "user_id") * n_blocks + F.col("block")
    return (
        users.withColumn("block", F.explode(blocks))
        .select(tile.cast("int").alias("tile"), "vector")
        .repartitionById(n_buckets * n_blocks, "tile")
        .groupBy("tile")
        .applyInArrow(aggregate_tile, _CO_RATINGS_SCHEMA)
    )


def _sort_by_position(df: DataFrame, n_partitions: int) -> DataFrame:
    return df.repartitionByRange(n_partitions, "position").sortWithinPartitions(
        "position"
    )


def fit_neighbours(ratings: DataFrame) -> NeighbourModel:
    """Fit the model on validated ratings, averaging a user's repeated ratings of a movie.

    Averaging bounds each user's vector by the catalogue size. Movie pairs are aggregated inside
    tasks and never materialized as rows, and a popular movie's raters are spread over all buckets.
    """
    mean_ratings = materialize(
        ratings.groupBy("user_id", "movie_id").agg(F.avg("rating").alias("rating"))
    )
    global_mean, n_movies = mean_ratings.agg(
        F.avg("rating"), F.count_distinct("movie_id")
    ).first()
    if not n_movies:
        raise ValueError("there are no ratings to fit a model on")
    rated_movies = materialize(mean_ratings.select("movie_id").distinct())
    positions = materialize(
        with_sorted_position(rated_movies, ["movie_id"]).select("movie_id", "position")
    )
    profile = F.sort_array(F.collect_list(F.struct("position", "rating"))).alias(
        "vector"
    )
    users = materialize(
        skew_aware_join(mean_ratings, positions, "movie_id")
        .groupBy("user_id")
        .agg(profile)
    )

    profile_sizes = users.select(
        F.explode("vector.position"), F.size("vector").alias("n_rated")
    )
    max_row_sizes = profile_sizes.groupBy("col").agg(
        F.least(F.sum("n_rated"), F.lit(n_movies)).alias("n")
    )
    n_blocks = ceil(
        max_row_sizes.agg(F.sum("n")).first()[0] / _entries_per_task(ratings)
    )
    n_tasks = get_task_count(ratings.sparkSession)
    n_buckets = ceil(
        max(n_tasks / n_blocks, mean_ratings.count() / _RATINGS_PER_BUCKET)
    )
    partial_rows = materialize(_aggregate_per_bucket(users, n_buckets, n_blocks))
    # A bucket can emit as many entries as the whole model, so partitions scale with the buckets.
    merged_rows = _sort_by_position(partial_rows, n_buckets * n_blocks).mapInArrow(
        _add_buckets, _CO_RATINGS_SCHEMA
    )
    co_ratings = materialize(
        _sort_by_position(materialize(merged_rows), n_blocks), **_PARQUET_WRITE_OPTIONS
    )
    movies = positions.withColumnRenamed("position", "vector")
    return NeighbourModel(global_mean, n_movies, users, movies, co_ratings)

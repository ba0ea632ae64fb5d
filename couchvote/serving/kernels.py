"""Scoring kernels that filter and aggregate the estimates for one row batch and one movie block.

Single-subject rows have a ``vector``. Group rows hold the ``vectors`` of a bounded-size *shard*
of the members, with ``is_whole`` set if it is the group's only shard. All rows have ``n_items``.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from couchvote.defaults import SCORE_DECIMALS
from couchvote.functions.matrices import (
    to_contiguous_array,
    top_n_indices,
    lookup_sorted,
    fractional_ranks,
    histogram_ranks,
    to_matrix,
    to_vector,
    unnest,
)
from couchvote.operators.strategies import (
    ADDITIVE_UTILITARIAN,
    AVERAGE,
    BORDA_COUNT,
    HIGHEST_FREQUENCY,
    LEAST_MISERY,
    MULTIPLICATIVE,
)
from couchvote.serving.tiles import MovieBlock

# Maximum error of approximate Borda points, as a fraction of the number of candidates.
BORDA_TOLERANCE = 0.008


class AggregationRule(NamedTuple):
    """Defines how a strategy maps estimates to points and aggregates them across members."""

    points: Callable[[np.ndarray], np.ndarray]
    merge: np.ufunc = np.add


_AGGREGATION_RULES = {
    AVERAGE: AggregationRule(np.asarray),
    ADDITIVE_UTILITARIAN: AggregationRule(np.asarray),
    MULTIPLICATIVE: AggregationRule(np.log),
    LEAST_MISERY: AggregationRule(np.asarray, np.minimum),
    HIGHEST_FREQUENCY: AggregationRule(np.ones_like),
    BORDA_COUNT: AggregationRule(fractional_ranks),
}

# Row indices, strategy name, and those rows' aggregated points for every movie in the block.
ScoreTotals = tuple[np.ndarray, str, np.ndarray]
ScoreAggregator = Callable[
    [pa.RecordBatch, MovieBlock, Sequence[str]], Iterator[ScoreTotals]
]


def _iter_estimates(
    batch: pa.RecordBatch, block: MovieBlock
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    vectors = to_contiguous_array(batch["vector"])
    for start in range(0, len(vectors), block.step):
        estimates = block.estimate(vectors[start : start + block.step])
        yield start + np.arange(len(estimates)), estimates


def _get_marked_cells(
    batch: pa.RecordBatch, rows: np.ndarray, block: MovieBlock
) -> tuple[np.ndarray, ...]:
    """Return indices into ``rows`` and block columns for the movies in each row's ``marks``."""
    row_idx, movie_ids = unnest(batch["marks"].take(rows))
    found, columns = lookup_sorted(block.ids, to_vector(movie_ids))
    return row_idx[found], columns


def _mask_marked_scores(
    scores: np.ndarray, batch: pa.RecordBatch, rows: np.ndarray, block: MovieBlock
) -> None:
    if "marks" in batch.schema.names:
        scores[_get_marked_cells(batch, rows, block)] = -np.inf


def _rounded(scores: np.ndarray, decimals: int | None) -> np.ndarray:
    """Round half up, as in Spark. Scores are unchanged if ``decimals`` is None."""
    return (
        scores
        if decimals is None
        else np.floor(scores * 10**decimals + 0.5) / 10**decimals
    )


def _winners(scores: np.ndarray, n_items: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the row index, column index and zero-based rank of each row's top ``n_items``."""
    top_columns = top_n_indices(scores, int(n_items.max()))
    row_idx, rank = np.nonzero(
        (top_columns >= 0) & (np.arange(top_columns.shape[1]) < n_items[:, None])
    )
    return row_idx, top_columns[row_idx, rank], rank


def all_estimates(batch: pa.RecordBatch, block: MovieBlock) -> Iterator[tuple]:
    """Yield the movie ID and estimate for every (row, movie) pair."""
    for rows, estimates in _iter_estimates(batch, block):
        yield np.repeat(rows, len(block.ids)), np.tile(
            block.ids, len(rows)
        ), estimates.ravel()


def best_estimates(
    batch: pa.RecordBatch, block: MovieBlock, decimals: int | None
) -> Iterator[tuple]:
    """Yield shelf, rank, movie ID and estimate of each subject's top movies not in ``marks``."""
    n_items = to_vector(batch["n_items"])
    for rows, estimates in _iter_estimates(batch, block):
        _mask_marked_scores(estimates, batch, rows, block)
        row_idx, col_idx, rank = _winners(_rounded(estimates, decimals), n_items[rows])
        shelf = pa.repeat(block.shelf, len(row_idx))
        yield rows[row_idx], shelf, rank + 1, block.ids[col_idx], estimates[
            row_idx, col_idx
        ]


def list_values(batch: pa.RecordBatch, block: MovieBlock) -> Iterator[tuple]:
    """Yield the strategy, mean estimate and member's maximum estimate for each of their ``lists``.

    Movies in other blocks count as zero, so the per-block means sum to the overall mean.
    """
    for rows, estimates in _iter_estimates(batch, block):
        row_idx, lists = unnest(batch["lists"].take(rows))
        list_idx, movie_ids = unnest(lists.field("movies"))
        found, columns = lookup_sorted(block.ids, to_vector(movie_ids))
        totals = np.bincount(
            list_idx[found], estimates[row_idx[list_idx[found]], columns], len(lists)
        )
        means = totals / np.bincount(list_idx, minlength=len(lists))
        yield rows[row_idx], lists.field("strategy"), means, estimates.max(axis=1)[
            row_idx
        ]


def _aggregate_scores(
    batch: pa.RecordBatch, block: MovieBlock, rules: Mapping[str, AggregationRule]
) -> Iterator[ScoreTotals]:
    """Aggregate member points in chunks, carrying over partial totals for rows that span chunks."""
    row_idx, vectors = unnest(batch["vectors"])
    partial_totals = {}
    for start in range(0, len(row_idx), block.step):
        end = start + block.step
        estimates = block.estimate(vectors[start:end])
        rows, offsets = np.unique(row_idx[start:end], return_index=True)
        spans = list(zip(offsets.tolist(), [*offsets[1:].tolist(), None], strict=True))
        n_complete = len(rows) - int(end < len(row_idx) and row_idx[end] == rows[-1])
        for name, (to_points, merge) in rules.items():
            points = to_points(estimates)
            totals = np.empty((len(rows), len(block.ids)))
            for total, (span_start, span_end) in zip(totals, spans, strict=True):
                merge.reduce(points[span_start:span_end], out=total)
            if name in partial_totals:
                merge(totals[0], partial_totals.pop(name), out=totals[0])
            if n_complete < len(rows):
                partial_totals[name] = totals[-1]
            if n_complete:
                yield rows[:n_complete], name, totals[:n_complete]


def _aggregate_selected_rows(
    tallier: ScoreAggregator,
    batch: pa.RecordBatch,
    row_mask: np.ndarray,
    block: MovieBlock,
    strategy: str,
) -> Iterator[ScoreTotals]:
    selected_rows = np.flatnonzero(row_mask)
    if len(selected_rows):
        for rows, name, totals in tallier(batch.take(selected_rows), block, [strategy]):
            yield selected_rows[rows], name, totals


def exact_tallies(
    batch: pa.RecordBatch, block: MovieBlock, strategies: Sequence[str]
) -> Iterator[ScoreTotals]:
    """Aggregate points for every row and movie, reusing the estimates across strategies."""
    return _aggregate_scores(
        batch, block, {name: _AGGREGATION_RULES[name] for name in strategies}
    )


def quick_tallies(
    batch: pa.RecordBatch, block: MovieBlock, strategies: Sequence[str]
) -> Iterator[ScoreTotals]:
    """Like ``exact_tallies``, but with pruning for the average and an approximate Borda count.

    Pruning never drops a top-N movie, so skipping it for sharded groups does not affect results.
    """
    rules = {name: _AGGREGATION_RULES[name] for name in strategies if name != AVERAGE}
    if BORDA_COUNT in rules:
        rules[BORDA_COUNT] = AggregationRule(
            partial(histogram_ranks, tolerance=BORDA_TOLERANCE)
        )
    if rules:
        yield from _aggregate_scores(batch, block, rules)
    if AVERAGE in strategies:
        is_whole = to_vector(batch["is_whole"])
        yield from _aggregate_selected_rows(
            _compute_pruned_sums, batch, is_whole, block, AVERAGE
        )
        yield from _aggregate_selected_rows(
            exact_tallies, batch, ~is_whole, block, AVERAGE
        )


def get_member_matrices(batch: pa.RecordBatch) -> list[np.ndarray]:
    """Return each row's ``vectors`` as a matrix."""
    row_idx, vectors = unnest(batch["vectors"])
    return np.split(to_matrix(vectors, -1), np.flatnonzero(np.diff(row_idx)) + 1)


def _compute_pruned_sums(
    batch: pa.RecordBatch, block: MovieBlock, strategies: Sequence[str]
) -> Iterator[ScoreTotals]:
    """Yield exact sums for movies that could be in a group's top N, and ``-inf`` for the rest.

    The group's mean vector gives its unclipped mean estimates at the cost of scoring one member.
    Clipping to the maximum rating can only lower a mean. The increase from clipping to the minimum
    is bounded via the variance of the estimates (Scarf, 1958), which is in turn bounded via the
    vector norms. Members are scored only for movies whose upper bound reaches the lowest exact
    mean in the provisional top N.
    """
    groups = get_member_matrices(batch)
    n_items = int(to_vector(batch["n_items"]).max())
    min_rating = block.scale[0]
    squared_norms = np.vecdot(block.weights, block.weights)
    for start in range(0, len(groups), block.step):
        chunk = groups[start : start + block.step]
        rows = start + np.arange(len(chunk))
        margins = (
            block.unclipped(np.array([members.mean(axis=0) for members in chunk]))
            - min_rating
        )
        variances = np.outer(
            [members.var(axis=0).sum() for members in chunk], squared_norms
        )
        upper_bounds = min_rating + (margins + np.sqrt(margins**2 + variances)) / 2
        _mask_marked_scores(upper_bounds, batch, rows, block)
        totals = np.full(upper_bounds.shape, -np.inf)
        for i, top_columns in enumerate(top_n_indices(upper_bounds, n_items)):
            means = block.estimate(chunk[i], top_columns[top_columns >= 0]).mean(axis=0)
            candidates = np.flatnonzero(
                upper_bounds[i] >= means.min(initial=np.inf) - 1e-9
            )
            totals[i, candidates] = block.estimate(chunk[i], candidates).sum(axis=0)
        yield rows, strategies[0], totals


def best_totals(
    batch: pa.RecordBatch,
    block: MovieBlock,
    tallier: ScoreAggregator,
    strategies: Sequence[str],
    decimals: int | None,
) -> Iterator[tuple]:
    """Yield strategy, movie ID and aggregated points for top-N candidates not in ``marks``.

    An unsharded group emits its top ``n_items``. A shard emits all such movies, since Spark must
    merge its totals with those of the other shards. If the batch has a ``strategy`` column, each
    row is aggregated under its own strategy only.
    """
    if "strategy" in batch.schema.names:
        row_masks = {
            name: to_vector(pc.equal(batch["strategy"], name)) for name in strategies
        }
        parts = (
            _aggregate_selected_rows(tallier, batch, row_masks[name], block, name)
            for name in strategies
        )
        aggregates = (aggregate for part in parts for aggregate in part)
    else:
        aggregates = tallier(batch, block, strategies)
    is_whole = to_vector(batch["is_whole"])
    n_members = to_vector(batch["n_members"])
    n_items = to_vector(batch["n_items"]) * is_whole
    for rows, name, totals in aggregates:
        _mask_marked_scores(totals, batch, rows, block)
        scores = totals / n_members[rows, None] if name == AVERAGE else totals
        if name == MULTIPLICATIVE:
            scores = _rounded(scores, SCORE_DECIMALS)
        row_idx, col_idx, _ = _winners(_rounded(scores, decimals), n_items[rows])
        if not is_whole[rows].all():
            shard_cells = np.nonzero(~is_whole[rows, None] & (totals > -np.inf))
            row_idx, col_idx = np.concatenate([(row_idx, col_idx), shard_cells], axis=1)
        yield rows[row_idx], pa.repeat(name, len(row_idx)), block.ids[col_idx], totals[
            row_idx, col_idx
        ]


def marked_totals(
    batch: pa.RecordBatch, block: MovieBlock, strategies: Sequence[str]
) -> Iterator[tuple]:
    """Yield strategy, movie ID and aggregated points, scoring only the movies in ``marks``."""
    rows, columns = _get_marked_cells(batch, np.arange(len(batch)), block)
    columns_by_row = np.split(columns, np.searchsorted(rows, np.arange(1, len(batch))))
    totals = {name: [] for name in strategies}
    for members, marked_columns in zip(
        get_member_matrices(batch), columns_by_row, strict=True
    ):
        estimates = block.estimate(members, marked_columns)
        for name, row_totals in totals.items():
            row_totals.append(
                _AGGREGATION_RULES[name].merge.reduce(
                    _AGGREGATION_RULES[name].points(estimates)
                )
            )
    for name, row_totals in totals.items():
        yield rows, pa.repeat(name, len(rows)), block.ids[columns], np.concatenate(
            row_totals
        )

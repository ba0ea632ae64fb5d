"""Exact inner-product index and threshold search over a block of movies. Runs on executors.

Fitted factors vary mostly along a few *principal components*. A movie's *summary* holds its bias,
its projection onto those components, and the norm of the residual. The inner product of two
summaries is an upper bound on the estimate, since the residuals contribute at most the product of
their norms (Li et al., 2017). Movies with similar summaries form a *cell*, whose bounding box gives
an upper bound for all of them.

Search uses the threshold algorithm (Fagin, Lotem and Naor, 2001): it visits cells in descending
order of upper bound and stops once no remaining cell can improve the top N.
"""

from collections.abc import Iterator
from math import ceil

import numpy as np

from couchvote.serving.tiles import MovieBlock

# Keep components with at least this multiple of the mean variance. Weaker ones only loosen bounds.
_MIN_STRENGTH, _MAX_DIRECTIONS = 2, 16
_MOVIES_PER_CELL = 32
# Cells, movies and members are processed in growing batches to reduce the number of NumPy calls.
_FIRST_CELLS = 32
_MOST_CELLS = 256
_FIRST_MOVIES_PER_PLACE = 4
_GROWTH = 8
# Bounds are relaxed by more than the floating-point rounding error, so ties are never pruned.
ROUNDING_TOLERANCE = 1e-9


def _cells(points: np.ndarray) -> np.ndarray:
    """Partition points into cells by repeatedly bisecting along the highest-variance dimension.

    Returns the row indices of each cell, with the last cell padded with -1.
    """
    cells, stack = [], [np.arange(len(points))]
    while stack:
        if len(rows := stack.pop()) <= _MOVIES_PER_CELL:
            cells.append(rows)
            continue
        subset = points[rows]
        mid = _MOVIES_PER_CELL * ceil(len(rows) / _MOVIES_PER_CELL / 2)
        order = np.argpartition(subset[:, subset.var(axis=0).argmax()], mid)
        stack += rows[order[mid:]], rows[order[:mid]]
    padding = np.full(-len(points) % _MOVIES_PER_CELL, -1)
    return np.concatenate([*cells, padding]).reshape(-1, _MOVIES_PER_CELL)


class _TopNBuffer:
    """Tracks the top ``n`` columns so far and the minimum score (``floor``) needed to qualify."""

    def __init__(self, block: MovieBlock, members: np.ndarray, n: int, floor: float):
        self._block = block
        self._members = members
        self._n = n
        self.floor = floor
        self.columns = np.zeros(0, np.intp)
        self.scores = np.zeros(0)
        self.n_estimates = 0

    def _may_join(self, upper_bounds: np.ndarray, columns: np.ndarray) -> np.ndarray:
        last_column = self.columns[-1] if len(self.columns) == self._n else np.inf
        return (upper_bounds > self.floor) | (upper_bounds == self.floor) & (
            columns < last_column
        )

    def within_reach(
        self,
        upper_bounds: np.ndarray,
        min_columns: np.ndarray,
        batch_size: int,
        max_size: int,
    ) -> Iterator[np.ndarray]:
        """Yield batches of cells or movies that can still qualify, by descending upper bound."""
        order = np.flatnonzero(self._may_join(upper_bounds, min_columns))
        order = order[
            np.argsort(ROUNDING_TOLERANCE * min_columns[order] - upper_bounds[order])
        ]
        while len(order):
            yield order[:batch_size]
            order = order[batch_size:]
            batch_size = min(batch_size * _GROWTH, max_size)
            order = order[self._may_join(upper_bounds[order], min_columns[order])]

    def consider(self, columns: np.ndarray) -> None:
        """Score movies and update the top N, pruning each once a member's estimate rules it out."""
        scores = np.full(len(columns), np.inf)
        remaining_members, batch_size = self._members, 1
        while len(remaining_members) and len(columns):
            estimates = self._block.estimate(remaining_members[:batch_size], columns)
            remaining_members = remaining_members[batch_size:]
            batch_size = batch_size * _GROWTH
            self.n_estimates += estimates.size
            scores = np.minimum(scores, estimates.min(axis=0))
            can_qualify = self._may_join(scores, columns)
            columns = columns[can_qualify]
            scores = scores[can_qualify]
        columns = np.append(self.columns, columns)
        scores = np.append(self.scores, scores)
        top_indices = np.lexsort((columns, -scores))[: self._n]
        self.columns, self.scores = columns[top_indices], scores[top_indices]
        if len(top_indices) == self._n:
            self.floor = self.scores[-1]


class MovieIndex:
    """Search index holding the movie summaries and cells of one block."""

    def __init__(self, block: MovieBlock):
        self.block, factors = block, block.weights[:, 1:]
        self._centre = factors.mean(axis=0)
        centred = factors - self._centre
        variances, components = np.linalg.eigh(centred.T @ centred)
        is_principal = variances * len(variances) >= _MIN_STRENGTH * variances.sum()
        self._directions = components[:, is_principal][:, -_MAX_DIRECTIONS:]
        summaries = np.column_stack(
            [block.weights[:, 0], block.base, *self._split(centred)]
        )

        # Weight each dimension by its spread across subjects, approximated by that across movies.
        dimension_weights = np.sqrt((summaries**2).mean(axis=0))
        dimension_weights[1] = 1
        self._cells = _cells(summaries * dimension_weights)
        filled_cells = np.where(self._cells < 0, self._cells[:, :1], self._cells)
        self._lowest_columns = filled_cells.min(axis=1)
        self._summaries = summaries[filled_cells]
        self._boxes = np.hstack(
            [self._summaries.max(axis=1), self._summaries.min(axis=1)]
        )

    def _split(self, factors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the projection onto the principal components and the norm of the residual."""
        projection = factors @ self._directions
        return projection, np.linalg.norm(
            factors - projection @ self._directions.T, axis=1
        )

    def _ceilings(self, queries: np.ndarray, targets: np.ndarray) -> np.ndarray:
        products = queries @ targets.reshape(-1, queries.shape[1]).T
        return products.min(axis=0).clip(*self.block.scale)

    def search(
        self, members: np.ndarray, n: int, floor: float = -np.inf
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Find the top ``n`` columns by minimum member estimate that score at least ``floor``.

        Returns the columns in descending score order (ties broken by lower column index), their
        scores, and the number of estimates computed.
        """
        offsets = members[:, 0] + members[:, 1:] @ self._centre + ROUNDING_TOLERANCE
        # Score members with the lowest baseline estimates first, since they prune the most movies.
        members = members[np.argsort(offsets)]
        offsets = np.sort(offsets)
        queries = np.column_stack(
            [offsets, np.ones(len(members)), *self._split(members[:, 1:])]
        )
        box_queries = np.hstack([queries.clip(min=0), queries.clip(max=0)])

        top = _TopNBuffer(self.block, members, n, floor)
        cell_bounds = self._ceilings(box_queries, self._boxes)
        initial_size = _FIRST_MOVIES_PER_PLACE * int(n)
        for cells in top.within_reach(
            cell_bounds, self._lowest_columns, _FIRST_CELLS, _MOST_CELLS
        ):
            columns = self._cells[cells].ravel()
            movie_bounds = self._ceilings(queries, self._summaries[cells])
            columns, movie_bounds = columns[columns >= 0], movie_bounds[columns >= 0]
            for indices in top.within_reach(
                movie_bounds, columns, initial_size, len(columns)
            ):
                top.consider(columns[indices])
        return top.columns, top.scores, top.n_estimates

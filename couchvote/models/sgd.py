"""Stochastic gradient descent for the biased factor model: distributed, exact and resumable.

An epoch processes the strata of ``models.strata`` sequentially, one Spark stage each, rotating the
movie vector blocks by one lane between stages. Every rating updates its subject and movie vectors
at the configured learning rate, so the result matches a sequential loop over ``Strata.steps``. A
task holds one lane's subjects, one movie block and one page of ratings for a single fit. Multiple
fits, such as the candidates and folds of a grid search, share the stored ratings and the stages.
Ratings and subjects stay in their partitions (``models.lanes``), so an epoch needs no shuffle.

Updates to the same id are sequential, so the most frequent id sets a lower bound on epoch time.

Every few stages the vectors are checkpointed as a snapshot (``models.snapshots``). This truncates
the lineage and lets a fit resume when it is restarted with the same ``progress`` directory.
"""

import logging
from collections.abc import Callable, Collection, Iterator, Sequence
from dataclasses import replace
from functools import partial
from math import nan
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from couchvote.models import tasks
from couchvote.models.factor_model import FACTOR_WRITE_OPTIONS, FactorModel
from couchvote.models.lanes import Lanes
from couchvote.models.settings import Settings
from couchvote.models.snapshots import VECTOR_FILES, Snapshots
from couchvote.models.strata import VALIDATION, Strata
from couchvote.models.tasks import GRID, MOVIES, Fit
from couchvote.runtime import (
    create_literal_df,
    materialize,
    cleanup_shuffle_files,
    new_scratch_path,
    scratch_scope,
)
from couchvote.sources.stored import checksum

_log = logging.getLogger(__name__)

# Session config: snapshot interval in stages, rounded down to whole epochs (at least one).
SNAPSHOT_STAGES_SETTING = "spark.couchvote.stagesPerSnapshot"
_DEFAULT_SNAPSHOT_STAGES = 100
# Maximum epochs a resumable fit can lose to an interruption, however few stages they take.
_SNAPSHOT_EPOCHS = 10
# For evaluation-only fits, a final-epoch snapshot helps only if the run is interrupted during
# evaluation. Above this size, it is not worth storing alongside the previous snapshot.
_SPARE_SNAPSHOT_BYTES = 32 * 2**20


class ErrorMetrics(NamedTuple):
    """A rating count and the mean squared error on those ratings (``None`` if there are none)."""

    n_rows: int = 0
    mse: float | None = None


class Trainer:
    """Fits models on ratings partitioned once, using the ``cell_rows`` and ``seed`` of ``layout``.

    See ``Strata`` for the requirements on ``ratings``. Snapshots are written to the ``progress``
    directory, or to scratch space if none is given.
    """

    def __init__(
        self,
        ratings: DataFrame,
        subject: str,
        layout: Settings,
        progress: str | None = None,
    ):
        self.spark = ratings.sparkSession
        self.strata = Strata(ratings, subject, layout.cell_rows, layout.seed)
        cleanup_shuffle_files(self.strata.pages)
        self._progress = progress
        self._is_resumable = bool(progress)

    def plan_fit(self, settings: Settings, held_out: int = VALIDATION) -> Fit:
        """Build the specification for a fit on all ratings, or on all but one fold."""
        # The mean is only ever added, so it can be quantized at the finer precision of a product.
        return Fit(
            settings, held_out, round(self.strata.mean(held_out) / GRID**2) * GRID**2
        )

    def vector_bytes(self, settings: Settings) -> int:
        """Estimate the size in bytes of one fit's vectors, in the cache or in a snapshot."""
        return self.strata.n_ids * 4 * (settings.n_factors + 4)

    def fit(
        self,
        settings: Settings,
        start: FactorModel | None = None,
        keep: Callable[..., DataFrame] = materialize,
    ) -> FactorModel:
        """Fit one model on all ratings, from scratch or warm-started from the model ``start``.

        A warm start preserves the global mean and the vectors of ids absent from these ratings.
        ``keep`` materializes the fitted vectors; the model depends on no other scratch table.
        """
        if start is None:
            return self._model(self.plan_fit(settings), keep)
        fit = Fit(
            replace(settings, n_factors=start.n_factors), VALIDATION, start.global_mean
        )
        initial_state = materialize(self._state_of(start), "wave", **VECTOR_FILES)
        cleanup_shuffle_files(initial_state)
        fitted = self._model(fit, keep, initial_state)

        def upsert_vectors(
            updates: DataFrame, existing: DataFrame, key: str
        ) -> DataFrame:
            return updates.unionByName(
                existing.select(updates.columns).join(updates, key, "left_anti")
            )

        return replace(
            start,
            subjects=upsert_vectors(fitted.subjects, start.subjects, fitted.subject),
            movies=upsert_vectors(fitted.movies, start.movies, "movie_id"),
        )

    def errors(
        self, fits: Sequence[Fit], eval_epochs: Collection[int], all_folds: bool = False
    ) -> Iterator[tuple[int, list[dict[int, ErrorMetrics]]]]:
        """Yield each of ``eval_epochs`` with per-fit errors on the held-out fold or ``all_folds``.

        The last snapshot is deleted once the iterator is exhausted.
        """
        snapshots = self._snapshots(fits)
        is_small = (
            sum(self.vector_bytes(fit.settings) for fit in fits)
            <= _SPARE_SNAPSHOT_BYTES
        )
        for epoch, state in self._train(
            fits, eval_epochs, snapshots, store_last=is_small
        ):
            errors = [{} for _ in fits]
            for fit_index, fold, n_rows, sse in self._measure(
                state, fits, all_folds
            ).collect():
                errors[fit_index][fold] = ErrorMetrics(n_rows, sse / n_rows)
            yield epoch, errors
        snapshots.discard()

    def _snapshots(
        self, fits: Sequence[Fit], initial_state: DataFrame | None = None
    ) -> Snapshots:
        # Ignore the epoch count when identifying snapshots: a shorter fit is a prefix of a longer one.
        normalized_fits = [
            fit._replace(settings=replace(fit.settings, n_epochs=1)) for fit in fits
        ]
        initial_checksum = (
            None
            if initial_state is None
            else initial_state.agg(checksum(initial_state)).first()[0]
        )
        path = (
            f"{self._progress}/snapshots"
            if self._is_resumable
            else new_scratch_path(self.spark)
        )
        return Snapshots(
            self.spark, path, self.strata.checksum, normalized_fits, initial_checksum
        )

    def _train(
        self,
        fits: Sequence[Fit],
        stop_epochs: Collection[int],
        snapshots: Snapshots,
        initial_state: DataFrame | None = None,
        store_last: bool = True,
    ) -> Iterator[tuple[int, Lanes]]:
        """Yield each of ``stop_epochs`` with the state after it, valid until the next iteration."""
        n_stages = int(
            self.spark.conf.get(SNAPSHOT_STAGES_SETTING, str(_DEFAULT_SNAPSHOT_STAGES))
        )
        interval = max(1, n_stages // self.strata.shape.n_lanes)
        if self._is_resumable:
            interval = min(interval, _SNAPSHOT_EPOCHS)
        create_lanes = partial(Lanes, self.spark, self.strata.shape, len(fits))
        epoch, snapshot = snapshots.latest(min(stop_epochs))
        state = create_lanes(
            snapshot if epoch or initial_state is None else initial_state
        )
        snapshot_epoch = epoch + interval
        try:
            for stop_epoch in sorted(stop_epochs):
                while n_epochs := min(stop_epoch, snapshot_epoch) - epoch:
                    epoch += n_epochs
                    self._after_epochs(state, fits, n_epochs)
                    is_snapshot_due = epoch == snapshot_epoch or (
                        epoch == stop_epoch and self._is_resumable
                    )
                    if store_last if epoch == max(stop_epochs) else is_snapshot_due:
                        snapshot = snapshots.save(epoch, state.vectors())
                        state.release()
                        state, snapshot_epoch = create_lanes(snapshot), epoch + interval
                yield stop_epoch, state
        finally:
            state.release()

    def _after_epochs(self, state: Lanes, fits: Sequence[Fit], n_epochs: int) -> None:
        """Advance ``state`` in place by ``n_epochs`` full epochs."""
        shape = self.strata.shape
        # With a single cell, the vectors would return to the same task, so one stage runs all epochs.
        n_passes = n_epochs if shape == (1, 1) else 1
        for stratum_index in n_epochs // n_passes * list(range(shape.n_lanes)):
            cells = self.strata.stratum(stratum_index)
            state.advance(
                partial(tasks.take_steps, fits, shape, cells, stratum_index, n_passes)
            )

    def _measure(self, state: Lanes, fits: Sequence[Fit], all_folds: bool) -> DataFrame:
        """Compute the rating count and sum of squared errors per ``fit, fold`` in one stage."""
        measure_fn = partial(
            tasks.measure, fits, self.strata.shape, self.strata.cells, all_folds
        )
        page_errors = state.report(measure_fn, tasks.ERRORS)
        # Decimal sums are order-independent, but cannot represent the NaN that signals divergence.
        sse = F.sum(F.col("squared_error").try_cast("decimal(28, 12)")).cast("double")
        sse = F.when(F.isnan(F.max("squared_error")), nan).otherwise(sse)
        return page_errors.groupBy("fit", "fold").agg(F.sum("n_rows"), sse)

    def _state_of(self, model: FactorModel) -> DataFrame:
        """Convert a model's vectors to training state, keeping only ids present in the ratings."""
        shape = self.strata.shape
        subject = self.strata.subject
        bias, one = F.col("bias"), F.lit(1.0)

        def to_state_rows(
            df: DataFrame, key: str, partition_cols: Sequence[Column], *prefix: Column
        ) -> DataFrame:
            rated = df.join(self.strata.rows.select(key).distinct(), key, "left_semi")
            vector = F.concat(F.array(*prefix), "factors").cast("array<float>")
            return rated.select(*partition_cols, F.col(key).cast("bigint"), vector)

        subjects = to_state_rows(
            model.subjects, subject, shape.wave_and_lane(subject), bias, one
        )
        movies = to_state_rows(
            model.movies, "movie_id", [F.lit(MOVIES), shape.block()], one, bias
        )
        vectors = subjects.union(movies).toDF("wave", "block", "id", "vector")
        return vectors.groupBy("wave", "block").applyInArrow(
            tasks.import_block, tasks.VECTORS
        )

    def _model(
        self,
        fit: Fit,
        keep: Callable[..., DataFrame],
        initial_state: DataFrame | None = None,
    ) -> FactorModel:
        stop_epochs = [fit.settings.n_epochs]
        subject = self.strata.subject
        ((_, state),) = self._train(
            [fit], stop_epochs, self._snapshots([fit], initial_state), initial_state
        )
        exported = state.stored.mapInArrow(tasks.export, tasks.PARAMETERS)
        vectors = keep(exported, "is_movie", **FACTOR_WRITE_OPTIONS)
        is_movie, id_col = F.col("is_movie"), F.col("id")
        subjects = vectors.filter(~is_movie).select(
            id_col.alias(subject), "bias", "factors"
        )
        movies = vectors.filter(is_movie).select(
            id_col.alias("movie_id"), "bias", "factors"
        )
        return FactorModel(subject, fit.mean, fit.settings.n_factors, subjects, movies)


def fit_factors(
    ratings: DataFrame,
    subject: str,
    settings: Settings,
    start: FactorModel | None = None,
    progress: str | None = None,
) -> FactorModel:
    """Fit one model on all of ``ratings``, from scratch or warm-started from the model ``start``.

    With a ``progress`` directory, an interrupted fit resumes and produces the same model.
    """
    training = ratings.select(subject, "movie_id", "rating")
    with scratch_scope(ratings.sparkSession) as keep:
        return Trainer(training, subject, settings, progress).fit(settings, start, keep)


def learning_curve(
    ratings: DataFrame, validation: DataFrame, subject: str, settings: Settings
) -> DataFrame:
    """Return ``epoch_no, train_rows, train_mse, validation_mse`` for each epoch.

    Validation rows are never used for training.
    """
    training = ratings.select(subject, "movie_id", "rating", F.lit(0).alias("fold"))
    held_out = validation.select(subject, "movie_id", "rating", F.lit(VALIDATION))
    curve = []
    epochs = range(1, settings.n_epochs + 1)
    with scratch_scope(ratings.sparkSession):
        trainer = Trainer(training.union(held_out), subject, settings)
        for epoch, (fold_errors,) in trainer.errors(
            [trainer.plan_fit(settings)], epochs, all_folds=True
        ):
            _log.info("epoch %d: training error %.4f", epoch, fold_errors[0].mse)
            curve.append(
                (
                    epoch,
                    *fold_errors[0],
                    fold_errors.get(VALIDATION, ErrorMetrics()).mse,
                )
            )
    schema = "epoch_no int, train_rows bigint, train_mse double, validation_mse double"
    return create_literal_df(trainer.spark, curve, schema)

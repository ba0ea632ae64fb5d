"""Resumable, cross-validated grid search over factor model hyperparameters."""

import logging
from collections import defaultdict
from collections.abc import Callable, Collection, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cache
from itertools import batched, product
from math import inf, isnan
from statistics import fmean

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from couchvote.defaults import N_FOLDS, SEED
from couchvote.models.factor_model import FactorModel
from couchvote.models.settings import FULL_GRID, Settings
from couchvote.models.sgd import Trainer
from couchvote.operators.splits import fold_split
from couchvote.runtime import create_literal_df, scratch_scope
from couchvote.sources.stored import StoredTable

_log = logging.getLogger(__name__)

# Maximum candidates trained in the same stages. Each adds tasks per stage and models per snapshot.
MAX_CONCURRENT_CANDIDATES = 27
# Session config: maximum bytes of vectors for concurrent candidates. A single one may exceed it.
MAX_SEARCH_BYTES_SETTING = "spark.couchvote.maxSearchBytes"
_DEFAULT_MAX_SEARCH_BYTES = 2**30


@dataclass(frozen=True)
class Trial:
    """Cross-validation result for one candidate, with the MSE on each held-out fold."""

    settings: Settings
    n_rows: int
    fold_mse: list[float]

    @property
    def mean_mse(self) -> float:
        return fmean(self.fold_mse)


class TrialLog:
    """The ``<progress>/trials`` table of completed trials, shared by searches in that directory.

    Trials are keyed by their settings and a checksum of the ratings and fold assignments, so they
    are never reused for different data, folds or settings.
    """

    def __init__(self, spark: SparkSession, progress: str):
        self._spark = spark
        self.table = StoredTable(spark, f"{progress}/trials")

    def finished(self, checksum: str, grid: Collection[Settings]) -> list[Trial]:
        """Return the stored trials that match ``checksum`` and a candidate in ``grid``."""
        if not self.table.exists():
            return []
        settings_by_params = {settings.describe(): settings for settings in grid}
        trials_df = self.table.read().filter(F.col("checksum") == checksum)
        trials_df = trials_df.filter(F.col("params").isin(*settings_by_params))
        return [
            Trial(settings_by_params[row.params], row.n_rows, row.fold_mse)
            for row in trials_df.collect()
        ]

    def record(self, checksum: str, trials: Sequence[Trial]) -> None:
        """Append the trials atomically."""
        rows = [
            (checksum, trial.settings.describe(), trial.n_rows, trial.fold_mse)
            for trial in trials
        ]
        schema = "checksum string, params string, n_rows bigint, fold_mse array<double>"
        self.table.add(create_literal_df(self._spark, rows, schema).coalesce(1))


@dataclass(frozen=True)
class SearchResult:
    """All trials in grid order, the best trial, and its model refitted on all rows."""

    trials: list[Trial]
    best: Trial
    model: FactorModel

    def report(self) -> DataFrame:
        """Return the settings and cross-validation errors, with one row per candidate."""
        rows = [
            (
                index,
                trial.settings.n_epochs,
                trial.settings.learning_rate,
                trial.settings.penalty,
                trial.settings.n_factors,
                trial.settings.describe(),
                trial.n_rows,
                trial.fold_mse,
                trial.mean_mse,
                index == self.trials.index(self.best),
            )
            for index, trial in enumerate(self.trials)
        ]
        schema = (
            "candidate int, n_epochs int, learning_rate double, penalty double, n_factors int, "
            "params string, n_rows bigint, fold_mse array<double>, mean_mse double, is_best boolean"
        )
        return create_literal_df(self.model.movies.sparkSession, rows, schema)


def grid_search(
    ratings: DataFrame,
    subject: str,
    grid: Sequence[Settings] = FULL_GRID,
    n_folds: int = N_FOLDS,
    seed: int = SEED,
    key: Sequence[str] = (),
    progress: str | None = None,
) -> SearchResult:
    """Cross-validate every candidate on the same folds, then refit the best on all rows.

    Selects the lowest mean squared error, breaking ties by grid order. A candidate that diverges is
    reported with NaN errors and ranked last. Pass a unique ``key`` if the rows have one; they are
    then scanned several times instead of copied, so materialize them first if they are expensive.

    The ``progress`` directory stores completed trials and snapshots of running fits. A search
    restarted there, even with additional candidates, reuses both without affecting the result.
    """
    if not grid:
        raise ValueError("the grid holds no candidate")
    input_df = ratings.select(*dict.fromkeys([subject, "movie_id", "rating", *key]))
    trial_log = TrialLog(ratings.sparkSession, progress) if progress else None
    with scratch_scope(ratings.sparkSession) as keep:
        folds_df = fold_split(input_df, n_folds, seed, key)
        get_trainer = cache(lambda layout: Trainer(folds_df, subject, layout, progress))
        trials = _run_trials(get_trainer, grid, n_folds, trial_log)
        best = min(
            trials, key=lambda trial: inf if isnan(trial.mean_mse) else trial.mean_mse
        )
        _log.info(
            "refitting %s, whose error is %.4f", best.settings.describe(), best.mean_mse
        )
        return SearchResult(
            trials,
            best,
            get_trainer(_layout_key(best.settings)).fit(best.settings, keep=keep),
        )


def _run_trials(
    get_trainer: Callable[[Settings], Trainer],
    grid: Sequence[Settings],
    n_folds: int,
    trial_log: TrialLog | None,
) -> list[Trial]:
    """Return one trial per candidate, cross-validating those not already in ``trial_log``."""
    completed = {}
    for layout, candidates in _group_by_layout(grid):
        checksum = get_trainer(layout).strata.checksum
        completed |= {
            trial.settings: trial
            for trial in (trial_log.finished(checksum, candidates) if trial_log else ())
        }
        pending = [settings for settings in candidates if settings not in completed]
        for batch in _batch_by_memory_limit(get_trainer(layout), pending, n_folds):
            for trials in _cross_validate(get_trainer(layout), batch, n_folds):
                if trial_log:
                    trial_log.record(checksum, trials)
                completed |= {trial.settings: trial for trial in trials}
                _log.info(
                    "cross-validated %d of %d candidates",
                    len(completed),
                    len(set(grid)),
                )
    return [completed[settings] for settings in grid]


def _layout_key(settings: Settings) -> Settings:
    """Return the settings that must match for candidates to share the partitioned ratings."""
    return Settings(cell_rows=settings.cell_rows, seed=settings.seed)


def _group_epoch_variants(grid: Sequence[Settings]) -> dict[Settings, list[Settings]]:
    """Group candidates that differ only in ``n_epochs``, since one fit can evaluate them all."""
    groups = defaultdict(list)
    for settings in dict.fromkeys(grid):
        groups[replace(settings, n_epochs=1)].append(settings)
    return groups


def _group_by_layout(
    grid: Sequence[Settings],
) -> Iterator[tuple[Settings, list[Settings]]]:
    """Yield layouts with candidates that can train on them concurrently to the same final epoch."""
    groups = defaultdict(list)
    for base_settings, candidates in _group_epoch_variants(grid).items():
        groups[
            _layout_key(base_settings),
            max(candidate.n_epochs for candidate in candidates),
        ].append(candidates)
    for (layout, _), variant_groups in groups.items():
        for batch in batched(variant_groups, MAX_CONCURRENT_CANDIDATES):
            yield layout, [settings for variants in batch for settings in variants]


def _batch_by_memory_limit(
    trainer: Trainer, candidates: Sequence[Settings], n_folds: int
) -> Iterator[list[Settings]]:
    """Split the candidates into batches whose vectors fit within the session's memory limit."""
    max_bytes = int(
        trainer.spark.conf.get(MAX_SEARCH_BYTES_SETTING, str(_DEFAULT_MAX_SEARCH_BYTES))
    )
    batch, batch_bytes = [], 0
    for base_settings, variants in _group_epoch_variants(candidates).items():
        required_bytes = n_folds * trainer.vector_bytes(base_settings)
        if batch and batch_bytes + required_bytes > max_bytes:
            yield batch
            batch, batch_bytes = [], 0
        batch = batch + variants
        batch_bytes = batch_bytes + required_bytes
    if batch:
        yield batch


def _cross_validate(
    trainer: Trainer, candidates: Sequence[Settings], n_folds: int
) -> Iterator[list[Trial]]:
    """Cross-validate the candidates, yielding their trials as each epoch count is reached."""
    groups = _group_epoch_variants(candidates)
    fits = [trainer.plan_fit(*fit_args) for fit_args in product(groups, range(n_folds))]
    for epoch, errors in trainer.errors(
        fits, {settings.n_epochs for settings in candidates}
    ):
        if not all(errors):
            raise ValueError(f"there are too few ratings to fill {n_folds} folds")
        held_out_errors = (
            fit_errors[fit.held_out]
            for fit, fit_errors in zip(fits, errors, strict=True)
        )
        trials = (
            Trial(
                replace(base_settings, n_epochs=epoch),
                sum(n for n, _ in folds),
                [mse for _, mse in folds],
            )
            for base_settings, folds in zip(
                groups, batched(held_out_errors, n_folds), strict=True
            )
        )
        yield [trial for trial in trials if trial.settings in candidates]

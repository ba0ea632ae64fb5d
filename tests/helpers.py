"""Helpers for building small test tables and comparing results."""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from itertools import count
from pathlib import Path
from typing import NamedTuple
from unittest.mock import patch
from uuid import uuid4

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from couchvote.models.factor_model import MAX_BLOCK_BYTES_SETTING, FactorModel
from couchvote.operators.skew import MIN_HOT_ROWS_SETTING
from couchvote.serving.recommender import SHARD_SIZE_SETTING
from couchvote.sources.folders import RevisionFolder
from couchvote.sources.inputs import SCHEMAS

RATINGS_SCHEMA = "user_id bigint, movie_id bigint, rating double"

# Disable auto-broadcast joins, lower the hot-key threshold, and use tiny Arrow batches.
CLUSTER_LIKE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "17",
    MIN_HOT_ROWS_SETTING: "0",
    SHARD_SIZE_SETTING: "4",
    MAX_BLOCK_BYTES_SETTING: "2000",
}


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    previous = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def write_table(
    data_dir: Path, name: str, rows: Iterable[Sequence], part: str = "all"
) -> None:
    """Add a Parquet file containing ``rows`` to an input table in the data directory."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), table_dir / f"{part}.parquet")


def read_table(data_dir: str | Path, name: str) -> list[tuple]:
    table = pq.read_table(Path(data_dir) / f"{name}.parquet")
    return [tuple(record.values()) for record in table.to_pylist()]


def run_sql(data_dir: str | Path, query: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over a data directory and return the column names and rows."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    result = connection.sql(query)
    return result.columns, result.fetchall()


def _sort_key(value) -> tuple:
    if isinstance(value, list | tuple):
        return (2, [_sort_key(element) for element in value])
    if value is None or value != value:
        return (0, value is None)
    return (1, round(value, 6) if isinstance(value, float) else value)


def _is_close(left, right, tolerance: float) -> bool:
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        pairs = zip(left, right, strict=False)
        return len(left) == len(right) and all(
            _is_close(a, b, tolerance) for a, b in pairs
        )
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=tolerance, abs_tol=tolerance
        )
    return left == right


def collect_sorted_rows(result: DataFrame | Iterable[Sequence]) -> list[tuple]:
    """Return all rows as tuples in a deterministic order."""
    rows = result.collect() if isinstance(result, DataFrame) else result
    return sorted(map(tuple, rows), key=_sort_key)


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence],
    expected: DataFrame | Iterable[Sequence],
    tolerance: float = 1e-11,
) -> None:
    actual_rows = collect_sorted_rows(actual)
    expected_rows = collect_sorted_rows(expected)
    for row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert _is_close(
            row, expected_row, tolerance
        ), f"got {row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(result: DataFrame, data_dir: str | Path, query: str) -> None:
    columns, rows = run_sql(data_dir, query)
    assert result.columns == columns
    assert_same_rows(result, rows)


def sum_plan_metric(executed_df: DataFrame, metric: str, node_prefix: str = "") -> int:
    """Sum a metric over the physical plan of a DataFrame that has already been collected."""
    total = 0
    nodes = [executed_df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        name, children = node.nodeName(), node.children()
        nodes += [children.apply(i) for i in range(children.size())]
        if name == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif name.endswith("QueryStage"):
            nodes.append(node.plan())
        elif name.startswith(node_prefix) and node.metrics().contains(metric):
            total += node.metrics().apply(metric).value()
    return total


@contextmanager
def stage_total(spark: SparkSession, metric: str) -> Iterator[list[int]]:
    """Yield a list that, on exit, holds a metric's sum over all stages run in the block."""
    sc = spark.sparkContext
    job_group = uuid4().hex
    totals = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield totals
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = filter(
        tracker.getStageInfo, {stage for job in jobs for stage in job.stageIds}
    )
    totals.append(
        sum(getattr(store.lastStageAttempt(stage), metric)() for stage in stages)
    )


def track_shuffled_rows(spark: SparkSession) -> AbstractContextManager[list[int]]:
    """Yield a list that, on exit, holds the number of rows shuffled by jobs in the block."""
    return stage_total(spark, "shuffleWriteRecords")


class LocalModel(NamedTuple):
    """In-memory factor model for brute-force reference results. Vectors start with the bias."""

    mean: float
    subjects: dict[int, np.ndarray]
    movies: dict[int, np.ndarray]
    zeros: np.ndarray

    @staticmethod
    def of(model: FactorModel) -> "LocalModel":
        subjects, movies = (
            {row[0]: np.array([row.bias, *row.factors]) for row in df.collect()}
            for df in (model.subjects, model.movies)
        )
        return LocalModel(
            model.global_mean, subjects, movies, np.zeros(model.n_factors + 1)
        )

    def estimates(self, subjects: Sequence[int], movies: Sequence[int]) -> np.ndarray:
        subject_vecs = np.array(
            [self.subjects.get(subject, self.zeros) for subject in subjects]
        )
        movie_vecs = np.array([self.movies.get(movie, self.zeros) for movie in movies])
        return np.clip(
            self.mean
            + subject_vecs[:, :1]
            + movie_vecs[:, 0]
            + subject_vecs[:, 1:] @ movie_vecs[:, 1:].T,
            0.5,
            5,
        )


def generate_low_rank_ratings(n_rows: int, hot_share: float = 0.0) -> list[tuple]:
    """Generate ratings for 150 users and 60 movies from two latent factors plus slight noise."""
    rng = np.random.default_rng(1)
    user_factors = rng.normal(0, 0.8, (150, 2))
    movie_factors = rng.normal(0, 0.8, (60, 2))
    is_unskewed = rng.random(n_rows) >= hot_share
    users = rng.integers(150, size=n_rows) * is_unskewed
    movies = rng.integers(60, size=n_rows) * (is_unskewed | (rng.random(n_rows) < 0.5))
    ratings = (
        3
        + (user_factors[users] * movie_factors[movies]).sum(axis=1)
        + rng.normal(0, 0.2, n_rows)
    )
    columns = (users + 2**60, movies, (ratings * 2).round().clip(1, 10) / 2)
    return list(zip(*(column.tolist() for column in columns), strict=True))


def get_top_ten(movies: Sequence[int], scores: Sequence[float]) -> list[tuple]:
    """Return (rank, movie, score) for the ten highest-scoring movies."""
    ranked = sorted(
        zip(movies, scores, strict=True), key=lambda entry: (-entry[1], entry[0])
    )
    return [(rank, *entry) for rank, entry in enumerate(ranked[:10], 1)]


def members_by_group(data_dir: str | Path) -> dict[int, list[int]]:
    members = defaultdict(list)
    for user, group, _ in read_table(data_dir, "user_groups"):
        members[group].append(user)
    return members


class Stopped(Exception):
    """Raised to simulate a killed run."""


@contextmanager
def stop_at_commit(number: int) -> Iterator[None]:
    """Stop the run when its ``number``-th write is on disk but not yet committed."""
    original_commit = RevisionFolder.commit
    call_counter = count(1)

    def patched_commit(folder, label, write):
        def write_and_stop(revision):
            write(revision)
            raise Stopped

        return original_commit(
            folder, label, write_and_stop if next(call_counter) == number else write
        )

    with patch.object(RevisionFolder, "commit", patched_commit):
        yield

from math import inf, nan

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from couchvote.llm import hard_negatives, jobs
from couchvote.llm.hard_negatives import (
    MiningConfig,
    Page,
    mine_hard_negatives,
    compute_segment_stats,
)
from couchvote.llm.jobs_sql import TRAINING_TRIPLES_SQL
from couchvote.llm.vectors import pack_rows
from couchvote.runtime import create_literal_df
from tests.helpers import assert_matches_sql, assert_same_rows
from tests.llm.corpus import with_conflicting_columns

VECTORS = "vec_id bigint, embedding array<double>, label string"
ANCHOR_FILTER = "vec_id % 10 = 0"


def brute_force_triples(rows: list[tuple], config: MiningConfig) -> list[tuple]:
    """Return the triples for anchors matching ``ANCHOR_FILTER`` by scoring every pair."""
    points = [
        (vec_id, [int(config.scale * x // 1) for x in vector], label)
        for vec_id, vector, label in rows
    ]
    triples = []
    for anchor_id, anchor_vector, anchor_label in (
        point for point in points if point[0] % 10 == 0
    ):
        ranked = sorted(
            (
                -sum(x * y for x, y in zip(anchor_vector, vector, strict=False)),
                vec_id,
                label == anchor_label,
            )
            for vec_id, vector, label in points
            if vec_id != anchor_id
        )
        positives = [
            (vec_id, -negated_score)
            for negated_score, vec_id, same_label in ranked
            if same_label
        ]
        negatives = [
            (vec_id, -negated_score)
            for negated_score, vec_id, same_label in ranked
            if not same_label
        ]
        for positive_id, positive_score in positives[: config.n_positives]:
            low, high = (
                config.min_percent * positive_score,
                config.max_percent * positive_score,
            )
            candidates = [
                (vec_id, score)
                for vec_id, score in negatives
                if low <= 100 * score <= high
            ]
            for rank, (vec_id, score) in enumerate(candidates[: config.n_negatives], 1):
                triples.append(
                    (anchor_id, positive_id, rank, vec_id, positive_score, score)
                )
    return triples


def make_labelled_rows(vectors: np.ndarray, labels) -> list[tuple]:
    return list(
        zip(range(len(vectors)), vectors.tolist(), map(str, labels), strict=True)
    )


def make_page(points: np.ndarray, segments: tuple[int, ...]) -> Page:
    metadata_cols = {
        "vec_id": np.arange(len(points)),
        "label": np.zeros(len(points), int),
    }
    packed_cols = {
        "point": pack_rows(points),
        "summary": pack_rows(compute_segment_stats(points, segments)),
    }
    return Page.of(pa.table({**metadata_cols, **packed_cols}), segments)


def test_job_matches_reference_sql(spark, medium_dir):
    result = jobs.mine_training_triples(spark, medium_dir)
    assert result.count() > 100
    assert_matches_sql(result, medium_dir, TRAINING_TRIPLES_SQL)


@pytest.mark.parametrize("tile_rows", [25, 1000])
def test_tiled_and_paged_mining_matches_brute_force(
    spark, monkeypatch, any_layout, tile_rows
):
    monkeypatch.setattr(hard_negatives, "_PAGE_ROWS", 16)
    rng = np.random.default_rng(0)
    rows = make_labelled_rows(
        rng.normal(0, 0.3, (600, 20)), rng.choice(4, 600, p=[0.7, 0.1, 0.1, 0.1])
    )
    config = MiningConfig(3, 4, 70, 95, segments=(1, 2, 10), tile_rows=tile_rows)
    triples_df = mine_hard_negatives(
        create_literal_df(spark, rows, VECTORS), F.expr(ANCHOR_FILTER), config
    )
    assert_same_rows(triples_df, brute_force_triples(rows, config))


def test_handles_ties_non_positive_scores_and_duplicate_vectors(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "_PAGE_ROWS", 16)
    rng = np.random.default_rng(1)
    vectors = rng.integers(-2, 3, (300, 3)).astype(float)
    vectors[::3], vectors[10] = [2, 0, -1], 0
    rows = make_labelled_rows(vectors, rng.integers(60, size=300))
    config = MiningConfig(scale=1, segments=(1, 3))
    expected = brute_force_triples(rows, config)
    assert any(triple[4] == 0 for triple in expected)
    triples_df = mine_hard_negatives(
        create_literal_df(spark, rows, VECTORS), F.expr(ANCHOR_FILTER), config
    )
    assert_same_rows(triples_df, expected)


@pytest.mark.parametrize("largest", [2, 200, 2**26])
def test_score_bounds_never_prune_true_matches(largest):
    rng = np.random.default_rng(2)
    points = rng.integers(-largest, largest, (60, 64), np.int32)
    # The bounds are tight for a vector and a scalar multiple of it.
    points[1], points[2], points[3] = points[0], -points[0], largest
    page = make_page(points, (2, 8, 32))
    for i, scores in enumerate(page.points @ page.points.T):
        single_row_page = make_page(points[i : i + 1], (2, 8, 32))
        candidates = single_row_page.within_reach(
            page, np.ones((60, 1), bool), scores, scores
        )
        assert list(map(len, candidates)) == [1] * 60


@pytest.mark.parametrize("scale", [2**8, 2**14, 2**28])
def test_scores_are_exact_beyond_single_and_double_precision(spark, scale):
    rng = np.random.default_rng(4)
    rows = make_labelled_rows(rng.uniform(0.5, 1, (200, 8)), rng.integers(3, size=200))
    config = MiningConfig(scale=scale, segments=(2, 4))
    triples_df = mine_hard_negatives(
        create_literal_df(spark, rows, VECTORS), F.expr(ANCHOR_FILTER), config
    )
    assert_same_rows(triples_df, brute_force_triples(rows, config))


def test_each_segment_level_prunes_more_rows():
    rng = np.random.default_rng(3)
    multiscale_vectors = sum(
        np.repeat(rng.normal(0, 20, (2000, n)), 64 // n, axis=1) for n in (2, 8, 32, 64)
    )
    points = multiscale_vectors.astype(np.int32)
    min_score = np.sort(points @ points[0])[-20]
    n_candidates = []
    for segments in ((2,), (2, 8), (2, 8, 32)):
        page = make_page(points, segments)
        anchor_page = make_page(points[:1], segments)
        (rows,) = page.within_reach(
            anchor_page, np.ones((1, 2000), bool), *np.array([[min_score], [2**62]])
        )
        n_candidates.append(len(rows))
    assert (
        2000 > n_candidates[0] > n_candidates[1] > n_candidates[2] >= 20
        and n_candidates[2] < 200
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    valid_rows = [
        *[(0, [1.0, 1.0], "a")] * 2,
        (0, [1.0, 0.9], "b"),
        (-10, [], "b"),
        (1, [1.0, 0.5] + [0.25] * 50_000, "a"),
        (2, [1.4], "b"),
        *[(2**62, [0.7, 0.7], "")] * 2,
    ]
    invalid_vectors = [None, [None, 1.0], [nan, 1.0], [1.0, inf], [-inf, 1.0]]
    invalid_rows = [
        (None, [1.0, 0.4], "b"),
        (20, [1.0, 0.4], None),
        *((30, vector, "a") for vector in invalid_vectors),
    ]
    vectors_df = with_conflicting_columns(
        create_literal_df(spark, invalid_rows + valid_rows, VECTORS),
        "score",
        "is_anchor",
        "row_id",
    )
    expected = brute_force_triples(valid_rows, MiningConfig())
    assert len(expected) > 10
    assert_same_rows(mine_hard_negatives(vectors_df, F.expr(ANCHOR_FILTER)), expected)


@pytest.mark.parametrize(
    "rows", [[], [(1, [1.0], "a")], [(0, [1.0], "a"), (1, [1.0], "b")]]
)
def test_returns_empty_without_rows_anchors_or_positives(spark, rows):
    vectors_df = create_literal_df(spark, rows, VECTORS)
    assert mine_hard_negatives(vectors_df, F.expr(ANCHOR_FILTER)).collect() == []


def test_rejects_non_nested_segment_levels():
    with pytest.raises(ValueError, match="split the segments"):
        MiningConfig(segments=(4, 6))

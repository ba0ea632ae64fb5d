import random

import numpy as np
import pyarrow as pa
import pytest

from couchvote.llm import jobs
from couchvote.llm.logistic import fit_weights, pack_features, sigmoid
from couchvote.llm.quality_classifier import (
    VIEWS,
    CoTrainingConfig,
    co_train,
    describe,
    score,
)
from couchvote.runtime import create_literal_df, materialize
from tests.helpers import read_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
    words,
)

METADATA_SCHEMA = "lang string, source string"
LABELS_SCHEMA = "doc_id bigint, quality int"


def test_predicts_held_out_labels_with_calibrated_scores(spark, medium_dir):
    featurized = materialize(describe(jobs.read_table(spark, medium_dir, "documents")))
    train_labels = jobs.read_table(spark, medium_dir, "labels").filter("doc_id < 600")
    scored = score(featurized, {"p": co_train(featurized, train_labels, "quality")})
    scores = dict(scored.select("doc_id", "p").collect())
    ground_truth = read_table(medium_dir, "labels")
    held_out = [
        (scores[doc_id], good) for doc_id, good, _ in ground_truth if doc_id >= 600
    ]
    probs, labels = np.array(held_out).T
    assert np.mean((probs > 0.5) == labels) > 0.96
    assert probs.mean() == pytest.approx(labels.mean(), abs=0.04)


def test_job_scores_every_document(spark, small_dir):
    rows = jobs.classify_quality(spark, small_dir).collect()
    doc_ids = sorted(doc[0] for doc in read_table(small_dir, "documents"))
    assert sorted(row.doc_id for row in rows) == doc_ids
    assert all(row.kept == (row.good and not row.toxic) for row in rows)
    assert 0.6 < np.mean([row.kept for row in rows]) < 0.95


def test_co_training_propagates_labels_across_views(spark):
    rng = random.Random(0)
    vocabularies = {(good, topic): words(rng, 15) for good in (0, 1) for topic in "ab"}

    # Only topic a on site 1 is labelled. Pseudo-labels propagate from site 1 to topic b, then to site 2.
    specs = [
        (good, *group)
        for group in ("a1", "b1", "b2")
        for good in (0, 1)
        for _ in range(200)
    ]
    rows = [
        (
            doc_id,
            " ".join(rng.sample(vocabularies[good, topic], 10)),
            None,
            f"{site}-{good}",
        )
        for doc_id, (good, topic, site) in enumerate(specs)
    ]
    featurized = materialize(describe(documents(spark, rows, METADATA_SCHEMA)))
    labels = create_literal_df(
        spark, [(doc_id, specs[doc_id][0]) for doc_id in range(400)], LABELS_SCHEMA
    )

    def compute_site_2_error(rounds: int, column: str) -> float:
        classifier = co_train(
            featurized, labels, "quality", CoTrainingConfig(rounds=rounds)
        )
        scored = score(featurized, {"p": classifier}).filter("doc_id >= 800").collect()
        return np.mean([abs(row[column] - specs[row.doc_id][0]) for row in scored])

    assert compute_site_2_error(0, "p") > 0.3
    assert compute_site_2_error(2, "p_page") < 0.1


def to_dense_matrix(features: list[bytes]) -> np.ndarray:
    packed = [np.frombuffer(buffer, np.uint32) for buffer in features]
    indices = np.unique(np.concatenate(packed) >> 10)
    matrix = np.zeros((len(packed), len(indices)))
    for row, entries in zip(matrix, packed, strict=True):
        row[np.searchsorted(indices, entries >> 10)] = (entries & 1023) / 1023
    return matrix


def reference_log_odds(
    features: np.ndarray, train_rows, labels, penalty: float, prior_mean: float
) -> np.ndarray:
    """Fit on ``train_rows``, shrinking weights toward ``prior_mean``, and return log-odds for all rows."""
    design = np.column_stack([features, np.ones(len(features))])
    weights = prior = np.append(np.full(features.shape[1], prior_mean), 0)
    for _ in range(150):
        probs = sigmoid(design[train_rows] @ weights)
        hessian = design[train_rows].T * probs * (1 - probs) @ design[train_rows]
        gradient = (probs - labels) @ design[train_rows] + penalty * (weights - prior)
        weights = (
            weights
            - np.linalg.solve(hessian + penalty * np.eye(len(prior)), gradient) / 4
        )
    return design @ weights


def reference_co_training(
    views: list, labels: np.ndarray, is_held_out: np.ndarray, n_rounds: int
):
    """Return all scores and the pseudo-label counts per round. ``labels`` covers the leading rows."""
    holdout_rows = np.flatnonzero(is_held_out)
    train_rows = np.flatnonzero(~is_held_out)
    n_exchanged = []
    training_sets = [(train_rows, labels[train_rows])] * 2
    while True:
        margins = []
        for view, (rows, targets) in zip(views, training_sets, strict=True):
            base_rate = (targets.sum() + 1) / (len(rows) + 2)
            features = view[rows]
            sum_squares = np.maximum(
                len(rows) * features.var(axis=0), 1e-3 * (features**2).sum(axis=0)
            )
            is_significant = np.abs((targets - base_rate) @ features) > 3.5 * np.sqrt(
                base_rate * (1 - base_rate) * sum_squares
            )
            uncalibrated = reference_log_odds(
                view[:, is_significant], rows, targets, 0.004, 0
            )
            margins.append(
                reference_log_odds(
                    uncalibrated[:, None], holdout_rows, labels[holdout_rows], 1, 1
                )
            )
        if len(n_exchanged) == n_rounds:
            blended = reference_log_odds(
                np.transpose(margins), holdout_rows, labels[holdout_rows], 1, 0.5
            )
            return sigmoid(blended), n_exchanged
        pseudo_labels = np.sign(margins) * (sigmoid(np.abs(margins)) >= 0.95)
        pseudo_labels[:, : len(labels)] = 0
        new_rows = [
            np.flatnonzero(
                (pseudo_labels[1 - n] != 0)
                & (pseudo_labels[n] != -pseudo_labels[1 - n])
            )
            for n in (0, 1)
        ]
        for n, (rows, targets) in enumerate(training_sets):
            training_sets[n] = np.append(rows, new_rows[n]), np.append(
                targets, pseudo_labels[1 - n, new_rows[n]] > 0
            )
        n_exchanged.append([len(rows) for rows in new_rows])


def test_co_training_matches_dense_reference_implementation(spark):
    rng = random.Random(1)
    vocabularies = {(good, topic): words(rng, 15) for good in (0, 1) for topic in "ab"}
    specs = [(n % 2, *group) for group in ("a1", "b1", "b2") for n in range(400)]
    rows = [
        (
            doc_id,
            " ".join(rng.sample(vocabularies[good, topic], 10)),
            None,
            f"{site}-{good}",
        )
        for doc_id, (good, topic, site) in enumerate(specs)
    ]
    featurized = materialize(describe(documents(spark, rows, METADATA_SCHEMA)))
    labels = create_literal_df(
        spark, [(doc_id, doc_id % 2) for doc_id in range(400)], LABELS_SCHEMA
    )
    classifier = co_train(featurized, labels, "quality", CoTrainingConfig(rounds=2))
    scored = sorted(score(featurized, {"p": classifier}).collect())

    views = [to_dense_matrix([row[view] for row in scored]) for view in VIEWS]
    is_held_out = np.array([row.text_hash % 4 == 0 for row in scored[:400]])
    probs, n_exchanged = reference_co_training(
        views, np.arange(400) % 2, is_held_out, 2
    )
    assert np.array(classifier.n_exchanged) == pytest.approx(
        np.array(n_exchanged), abs=2
    )
    assert [row.p for row in scored] == pytest.approx(probs, abs=0.01)


def test_each_view_depends_only_on_its_own_columns(spark):
    texts = ["kaki, tanu!", generate_text(random.Random(2), 100_000)]
    rows = [(0, text, "aa", source) for text in texts for source in ("news", "forum")]
    content, page = zip(
        *describe(documents(spark, rows, METADATA_SCHEMA)).select(*VIEWS).collect()
    )
    assert content[0] == content[1] != content[2] == content[3]
    assert page[0] == page[2] != page[1] == page[3]


def test_model_includes_every_significant_feature():
    n_features = 70_000
    labels = np.repeat([1.0, 0.0], 8)
    indices = np.tile(np.arange(n_features), 8)
    offsets = np.arange(17).clip(max=8) * n_features
    features = pa.chunked_array(
        [pack_features(indices, np.ones(len(indices)), offsets)]
    )
    assert np.count_nonzero(fit_weights(features, labels).values) == n_features


def test_handles_edge_case_rows_dirty_labels_and_conflicting_columns(spark):
    docs = documents(
        spark, [(*row, None, None) for row in EDGE_CASE_ROWS], METADATA_SCHEMA
    )
    featurized = materialize(
        describe(with_conflicting_columns(docs, "content", "page", "metadata", "label"))
    )
    labels = [
        (None, 1),
        (9000, None),
        (9001, 0),
        (-5, 1),
        (-5, 0),
        (2**62, 1),
        (2**62, 1),
        (7, 1),
    ]
    classifier = co_train(
        featurized, create_literal_df(spark, labels, LABELS_SCHEMA), "quality"
    )
    rows = score(featurized, {"p": classifier}).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and all(0 < row.p < 1 for row in rows)
    assert len({row.p for row in rows if row.doc_id == 2**62}) == 1


def test_handles_empty_labels_and_empty_input(spark):
    empty_labels = create_literal_df(spark, [], LABELS_SCHEMA)
    for rows, expected in (([(1, "kaki", "aa", "news")], [0.5]), ([], [])):
        featurized = describe(documents(spark, rows, METADATA_SCHEMA))
        scored = score(featurized, {"p": co_train(featurized, empty_labels, "quality")})
        assert [row.p for row in scored.collect()] == expected

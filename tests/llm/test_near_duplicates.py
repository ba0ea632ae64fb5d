import random
from itertools import combinations

import numpy as np
import pytest

from couchvote.llm import jobs
from couchvote.llm.arrays import sizes_to_offsets
from couchvote.llm.hyperminhash import band_keys, estimate_jaccard, compute_sketches
from couchvote.llm.jobs_sql import NEAR_DUPLICATE_GROUPS_SQL
from couchvote.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from tests.helpers import assert_matches_sql, assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    documents,
    apply_random_edits,
    generate_text,
    spaced,
    with_conflicting_columns,
    words,
)


def brute_force_near_duplicates(rows: list[tuple]) -> list[tuple]:
    shingles = {}
    for doc_id, text in rows:
        tokens = spaced(text.encode().lower().decode())
        starts = range(min(len(tokens), max(len(tokens) - 4, 1)))
        shingles[doc_id] = {tuple(tokens[start : start + 5]) for start in starts}
    groups = {doc_id: {doc_id} for doc_id in shingles}
    for (a, set_a), (b, set_b) in combinations(shingles.items(), 2):
        if set_a and 100 * len(set_a & set_b) >= 85 * len(set_a | set_b):
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return [
        (doc, len(shingles[doc]), min(group), doc == min(group))
        for doc, group in groups.items()
    ]


def sketch_random_pair(
    rng: np.random.Generator, n_shared: int, n_unique: int
) -> np.ndarray:
    hashes = rng.integers(2**64, size=n_shared + 2 * n_unique, dtype=np.uint64)
    sets = np.sort(hashes[: n_shared + n_unique]), np.sort(hashes[n_unique:])
    return compute_sketches(
        np.concatenate(sets), sizes_to_offsets([n_shared + n_unique] * 2)
    )


@pytest.mark.parametrize("n_shared, n_own", [(34, 3), (340, 30), (3000, 3000)])
def test_estimates_and_band_collision_rates_match_true_jaccard(n_shared, n_own):
    rng = np.random.default_rng(0)
    size = n_shared + n_own
    pairs = [sketch_random_pair(rng, n_shared, n_own) for _ in range(200)]
    true_jaccard = n_shared / (size + n_own)
    estimates = [
        estimate_jaccard(pair[0], pair[1:], size, np.array([size])) for pair in pairs
    ]
    assert np.mean(estimates) == pytest.approx(true_jaccard, abs=0.006)
    collision_rate = np.mean([np.equal(*band_keys(pair, 7)) for pair in pairs])
    assert collision_rate == pytest.approx(true_jaccard**7, abs=0.02)


def test_bias_correction_matches_collisions_between_disjoint_sets():
    rng = np.random.default_rng(1)
    collisions = np.mean(
        [np.equal(*sketch_random_pair(rng, 0, 3000)).sum() for _ in range(4000)]
    )
    left, right = sketch_random_pair(rng, 0, 3000)
    right[:128], right[128:] = left[:128], left[128:] + 1
    (estimate,) = estimate_jaccard(left, right[None], 3000, np.array([3000]))
    assert (128 - 256 * estimate) / (1 - estimate) == pytest.approx(collisions, rel=0.2)


def test_job_matches_reference_sql(spark, medium_dir):
    result = jobs.find_near_duplicates(spark, medium_dir)
    assert_matches_sql(result, medium_dir, NEAR_DUPLICATE_GROUPS_SQL)


def test_large_component_stays_connected_across_many_cells(spark, any_layout):
    rng = random.Random(2)
    base = generate_text(rng, 150)
    edit_chain = [generate_text(rng, 150)]
    for _ in range(40):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 2))
    distant = [apply_random_edits(rng, base, 4) for _ in range(30)]
    texts = [
        *(apply_random_edits(rng, base, rng.randint(0, 3)) for _ in range(200)),
        *distant,
        *(apply_random_edits(rng, text, 2) for text in distant),
        *edit_chain,
        *(generate_text(rng, rng.randint(1, 12)) for _ in range(60)),
    ]
    rows = list(zip(rng.sample(range(10**6), len(texts)), texts, strict=True))
    result = group_near_duplicates(
        documents(spark, rows), SimilarityConfig(cell_shingles=40_000)
    )
    assert_same_rows(result, brute_force_near_duplicates(rows))


def test_similarity_is_exact_for_threshold_boundary_case_folding_and_long_texts(spark):
    rng = random.Random(3)
    at_threshold = words(rng, 24)
    below_threshold = words(rng, 23)
    prefix = generate_text(rng, 30_000)
    texts = [
        " ".join(part)
        for part in (
            at_threshold,
            at_threshold[:21],
            below_threshold,
            below_threshold[:20],
        )
    ]
    texts += ["Ab\tCD", "ab  cd\n", "ab cd ab", "É", "é", "a a a a a", "a a a a a a a"]
    texts += [f"{prefix} {generate_text(rng, n)}" for n in (0, 1000, 9000)]
    result = sorted(group_near_duplicates(documents(spark, enumerate(texts))).collect())
    assert [row.component_id for row in result] == [
        0,
        0,
        2,
        3,
        4,
        4,
        6,
        7,
        8,
        9,
        9,
        11,
        11,
        13,
    ]
    assert_same_rows(result, brute_force_near_duplicates(list(enumerate(texts))))


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (1, "kaki tanu"),
        (2, "nunu"),
        (3, "titi"),
        (-5, "a longer version"),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "kept", "buckets", "node_id", "preference"
    )
    duplicates = (
        group_near_duplicates(docs).filter("NOT kept").select("doc_id", "component_id")
    )
    assert_same_rows(duplicates, [(2, -5), (3, -5)])
    deduplicated = drop_near_duplicates(docs).collect()
    assert_columns_preserved(deduplicated)
    unaffected = {row for row in EDGE_CASE_ROWS if row[0] != -5}
    assert_same_rows(
        [row[:2] for row in deduplicated], [*unaffected, rows[-4], rows[-1]]
    )


def test_handles_empty_input(spark):
    assert group_near_duplicates(documents(spark, [])).collect() == []

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, combinations
from math import ceil

import numpy as np
import pytest

from couchvote.llm import jobs
from couchvote.llm.packing import (
    assemble_sequences,
    best_two_fit,
    chunk_documents,
    pack_chunks,
)
from couchvote.runtime import create_literal_df
from tests.helpers import assert_same_rows, read_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    documents,
    with_conflicting_columns,
)

PIECES_SCHEMA = "doc_id bigint, piece int, length bigint"


def reference_best_two_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Pack ``lengths`` into bins with textbook best-two-fit, trying every pair."""
    remaining, bins = sorted(lengths, reverse=True), []
    while remaining:
        current_bin = []
        for length in list(remaining):
            if sum(current_bin) + length <= capacity:
                current_bin.append(length)
                remaining.remove(length)
        gap = capacity - sum(current_bin[:-1])
        pairs = [
            pair
            for pair in combinations(remaining, 2)
            if current_bin[-1] < sum(pair) <= gap
        ]
        if pairs and len(current_bin) > 1:
            remaining = sorted([*remaining, current_bin.pop()], reverse=True)
            for length in max(pairs, key=lambda pair: (sum(pair), min(pair))):
                current_bin.append(length)
                remaining.remove(length)
        bins.append(sorted(current_bin))
    return bins


def plan_sequences(lengths: list[int], capacity: int) -> list[list[int]]:
    patterns = best_two_fit(np.bincount(lengths, minlength=capacity + 1))
    return [sorted(pattern.elements()) for pattern, n in patterns for _ in range(n)]


def validate_and_count_sequences(rows: list, capacity: int = 1024) -> int:
    """Assert that every sequence is contiguous and within capacity, and return the sequence count."""
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans), strict=True)
        assert (
            list(offsets) == [0, *accumulate(lengths[:-1])] and sum(lengths) <= capacity
        )
    assert sorted(sequences) == list(range(len(sequences)))
    return len(sequences)


def test_swap_uses_fewer_sequences_than_greedy_packing():
    assert plan_sequences([50, 40, 35, 25, 25, 25], 100) == [[25, 25, 50], [25, 35, 40]]


def test_patterns_match_reference_best_two_fit():
    rng = random.Random(0)
    for _ in range(300):
        lengths = rng.choices(
            rng.sample(range(1, 51), rng.randint(1, 12)), k=rng.randint(1, 60)
        )
        assert plan_sequences(lengths, 50) == reference_best_two_fit(lengths, 50)


def test_plan_stays_small_for_a_trillion_chunks():
    histogram = np.append(0, np.random.default_rng(0).integers(2 * 10**9, size=1024))
    assert len(list(best_two_fit(histogram))) < 3000


def test_job_packs_every_token_once_with_near_optimal_sequence_count(
    spark, medium_dir, library_ids
):
    expected = []
    for doc_id, text, *_ in read_table(medium_dir, "documents"):
        ids = np.array([*library_ids(text), 2], "<u4")
        for chunk_index, end in enumerate(range(len(ids), 0, -1024)[::-1]):
            chunk = ids[max(end - 1024, 0) : end]
            expected.append(
                (doc_id, chunk_index, end - len(chunk), len(chunk), zlib.crc32(chunk))
            )
    rows = jobs.pack_documents(spark, medium_dir).collect()
    assert_same_rows([row[:5] for row in rows], expected)
    n_over_half = sum(row.length > 512 for row in rows)
    lower_bound = max(ceil(sum(row.length for row in rows) / 1024), n_over_half)
    assert validate_and_count_sequences(rows) <= 1.01 * lower_bound


def test_packing_of_ties_and_duplicate_rows_is_independent_of_input_order(
    spark, any_layout
):
    rng = random.Random(1)
    rows = [(n, 0, rng.choice([3, 3, 3, 4, 9])) for n in range(300)] + [
        (None, 0, 2)
    ] * 150
    packed = [
        pack_chunks(create_literal_df(spark, rows[::step], PIECES_SCHEMA), 10).collect()
        for step in (1, -1)
    ]
    assert validate_and_count_sequences(packed[0], 10) == len(
        reference_best_two_fit([row[2] for row in rows], 10)
    )
    assert Counter(row[:3] for row in packed[0]) == Counter(rows)
    assert_same_rows(*packed)


def test_round_trips_edge_case_rows_with_conflicting_columns(
    spark, tokenizer, library_ids
):
    docs = with_conflicting_columns(
        documents(spark, EDGE_CASE_ROWS), "ids", "length", "end"
    )
    chunks = with_conflicting_columns(
        chunk_documents(docs, tokenizer), "offset", "sequence_id"
    )
    packed = pack_chunks(chunks)
    assert_columns_preserved(packed.collect())
    token_counts = Counter()
    for sequence in assemble_sequences(packed).collect():
        token_doc_ids = np.repeat(np.array(sequence.doc_ids, object), sequence.lengths)
        token_counts.update(
            zip(token_doc_ids, np.frombuffer(sequence.ids, "<u4").tolist(), strict=True)
        )
    assert token_counts == Counter(
        (doc, i) for doc, text in EDGE_CASE_ROWS for i in [*library_ids(text), 2]
    )


def test_handles_empty_input_and_rejects_invalid_chunk_lengths(spark, tokenizer):
    assert pack_chunks(chunk_documents(documents(spark, []), tokenizer)).collect() == []
    with pytest.raises(ValueError, match="3 pieces"):
        pack_chunks(
            create_literal_df(
                spark, [(0, 0, n) for n in (None, 0, 10, 11)], PIECES_SCHEMA
            ),
            10,
        )

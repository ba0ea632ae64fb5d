import random
import re
from collections.abc import Callable
from itertools import combinations

import numpy as np
import pytest
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from couchvote.llm import jobs
from couchvote.llm.decontamination import Leaks, OverlapConfig, drop_leaks, mark_leaks
from couchvote.runtime import create_literal_df
from couchvote.sources.stored import StoredTable
from tests.helpers import assert_same_rows, read_table, track_shuffled_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
    words,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def make_item_id_lookup(members_df: DataFrame) -> Callable[[list], list]:
    """Return a function that maps item sets to the sorted, distinct IDs of their items."""
    rows = members_df.dropna().collect()
    return lambda item_sets: sorted(
        {
            item_id
            for entry in item_sets
            for key, item_id in rows
            if key == entry.item_set
        }
    )


def collect_contaminated_docs(result: Leaks) -> list[tuple]:
    get_item_ids = make_item_id_lookup(result.members)
    rows = result.documents.filter("contaminated").collect()
    return [(row.doc_id, get_item_ids(row.leaks), row.spans) for row in rows]


def test_job_matches_brute_force_window_comparison(spark, small_dir, tmp_path):
    vocabulary = {}

    def build_windows(text: str) -> np.ndarray:
        normalized_words = re.findall(r"[^\W_]+", text.lower())
        ids = [
            vocabulary.setdefault(word, len(vocabulary)) for word in normalized_words
        ]
        return (
            sliding_window_view(ids, 13) if len(ids) >= 13 else np.zeros((0, 13), int)
        )

    benchmark = read_table(small_dir, "benchmark")
    item_windows = [
        (item_id, window)
        for item_id, text in benchmark
        for window in build_windows(text)
    ]
    benchmark_windows = np.array([window for _, window in item_windows])
    expected = []
    for doc_id, text, *_ in read_table(small_dir, "documents"):
        starts, matches = np.nonzero(
            (build_windows(text)[:, None] != benchmark_windows).sum(axis=2) <= 2
        )
        covered = {int(start) + offset for start in starts for offset in range(13)}
        item_ids = {item_windows[match][0] for match in matches}
        expected.append((doc_id, bool(covered), sorted(item_ids), sorted(covered)))
    rows = jobs.find_benchmark_leaks(spark, small_dir, str(tmp_path)).collect()
    get_item_ids = make_item_id_lookup(
        StoredTable(spark, f"{tmp_path}/item_sets").read()
    )
    actual = [
        (
            *row[:2],
            get_item_ids(row.leaks),
            [position for span in row.spans for position in range(*span)],
        )
        for row in rows
    ]
    assert any(row[1] for row in expected)
    assert_same_rows(actual, expected)


def test_matches_at_most_two_substitutions_at_any_position(spark, any_layout):
    rng = random.Random(0)
    item_words = words(rng, 13)
    substitutions = [
        positions for n in range(4) for positions in combinations(range(13), n)
    ]
    texts = [
        " ".join(
            [
                *words(rng, 3),
                *("x" if i in positions else w for i, w in enumerate(item_words)),
            ]
        )
        for positions in substitutions
    ]
    benchmark = create_literal_df(spark, [(7, " ".join(item_words))], ITEMS_SCHEMA)
    result = mark_leaks(documents(spark, enumerate(texts)), benchmark)
    expected = [
        (doc_id, [7], [(3, 16)])
        for doc_id, positions in enumerate(substitutions)
        if len(positions) <= 2
    ]
    assert_same_rows(collect_contaminated_docs(result), expected)


def test_handles_short_items_normalization_and_document_boundaries(spark):
    rng = random.Random(1)
    long_words = words(rng, 40)
    short_words = words(rng, 9)
    phrase = generate_text(rng, 7)
    items = enumerate([" ".join(long_words), " ".join(short_words), phrase])
    texts = [
        f"{generate_text(rng, 100_000)} {', '.join(long_words[20:]).upper()}",
        " ".join(["x", *short_words[1:]]),
        " ".join(["x", "x", *short_words[2:]]),
        " ".join(long_words[:10]),
        " ".join(long_words[10:20]),
        phrase,
    ]
    clean_df = drop_leaks(
        documents(spark, enumerate(texts)),
        create_literal_df(spark, items, ITEMS_SCHEMA),
    )
    assert_same_rows(clean_df, list(enumerate(texts))[2:])


def test_phrases_are_matched_exactly_and_reported_separately(spark):
    rng = random.Random(6)
    phrase_words = words(rng, 7)
    long_text = generate_text(rng, 20)
    items = enumerate([" ".join(phrase_words), "Xyz?", long_text])
    texts = [
        " ".join(phrase_words),
        " ".join(["x", *phrase_words[1:]]),
        f"xyz {long_text} {' '.join(phrase_words)}",
        "xyzz",
    ]
    result = mark_leaks(
        documents(spark, enumerate(texts)),
        create_literal_df(spark, items, ITEMS_SCHEMA),
    )
    matches_df = result.documents[
        "doc_id", "phrases.first_item", "leaks.first_item", "contaminated"
    ]
    clean_rows = [(doc_id, [], [], False) for doc_id in (1, 3)]
    assert_same_rows(
        matches_df, [(0, [0], [], False), (2, [0, 1], [2], True), *clean_rows]
    )


def test_shuffle_scales_linearly_when_all_items_and_documents_share_a_prefix(spark):
    rng, shuffle_counts = random.Random(7), []
    prefix = generate_text(rng, 12)
    for n in (2500, 5000):
        items = [(item_id, f"{prefix} q{item_id}") for item_id in range(n)]
        docs = documents(spark, [items[7], *((-i, f"{prefix} d{i}") for i in range(n))])
        with track_shuffled_rows(spark) as shuffled_rows:
            marked_df, members_df = mark_leaks(
                docs, create_literal_df(spark, items, ITEMS_SCHEMA)
            )
            set_sizes = dict(marked_df.select("doc_id", "leaks.n_items").collect())
        shuffle_counts += shuffled_rows
        assert set_sizes.pop(7) == [1, n] and list(set_sizes.values()) == [[n]] * n
        assert members_df.count() == n + 1
    assert shuffle_counts[1] < 2.2 * shuffle_counts[0]


def test_handles_edge_case_rows_in_both_inputs_and_conflicting_columns(spark):
    text_with_id = generate_text(random.Random(2), 15)
    text_without_id = generate_text(random.Random(3), 15)
    items = [
        *EDGE_CASE_ROWS,
        (4, text_with_id),
        (3, text_with_id),
        (3, text_with_id),
        (None, text_without_id),
    ]
    docs = documents(
        spark,
        [
            *EDGE_CASE_ROWS,
            (None, text_with_id),
            (1, text_without_id),
            (1, text_without_id),
        ],
    )
    docs = with_conflicting_columns(
        docs, "spans", "Leaks", "contaminated", "key", "seed"
    )
    result = mark_leaks(docs, create_literal_df(spark, items, ITEMS_SCHEMA))
    rows = result.documents.collect()
    assert_columns_preserved(rows)
    assert len(rows) == len(EDGE_CASE_ROWS) + 3
    leaks = [row[:2] for row in collect_contaminated_docs(result)]
    assert_same_rows(leaks, [(None, [3, 4]), (1, []), (1, [])])


def test_reports_all_duplicate_and_nested_items(spark, any_layout):
    item_words = words(random.Random(5), 40)
    full_text = " ".join(item_words)
    substring = " ".join(item_words[5:20])
    suffix = " ".join(item_words[25:])
    benchmark = create_literal_df(
        spark, [(1, full_text), (2, substring), (3, full_text)], ITEMS_SCHEMA
    )
    result = mark_leaks(
        documents(spark, enumerate([full_text, substring, suffix])), benchmark
    )
    expected = [
        (0, [1, 2, 3], [(0, 40)]),
        (1, [1, 2, 3], [(0, 15)]),
        (2, [1, 3], [(0, 15)]),
    ]
    assert_same_rows(collect_contaminated_docs(result), expected)


def test_handles_empty_documents_or_benchmark(spark):
    rows = [(1, generate_text(random.Random(4), 20))]
    result = mark_leaks(
        documents(spark, []), create_literal_df(spark, rows, ITEMS_SCHEMA)
    )
    assert result.documents.collect() == result.members.collect() == []
    assert_same_rows(
        drop_leaks(documents(spark, rows), create_literal_df(spark, [], ITEMS_SCHEMA)),
        rows,
    )


def test_rejects_too_many_substitutions_per_window():
    with pytest.raises(ValueError, match="most words"):
        OverlapConfig(words=8, substitutions=4)

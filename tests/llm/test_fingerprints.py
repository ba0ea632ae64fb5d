import random
from collections import Counter

import pytest

from couchvote.llm import jobs
from couchvote.llm.fingerprints import (
    N_CELLS,
    compare_fingerprints,
    compare_versions,
    fingerprint,
)
from couchvote.runtime import create_literal_df
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)

VERSIONED_SCHEMA = "new string"


def index_paragraphs(text: str | None) -> dict[tuple[str, int], int]:
    """Map each (paragraph, occurrence number) pair to its line number."""
    occurrences, line_numbers = Counter(), {}
    for line_number, line in enumerate((text or "").split("\n")):
        if line := line.strip(" \t\n\v\f\r"):
            occurrences[line] += 1
            line_numbers[line, occurrences[line]] = line_number
    return line_numbers


def reference_diff(
    old: str | None, new: str | None
) -> tuple[float, list[int], list[int]]:
    old_index = index_paragraphs(old)
    new_index = index_paragraphs(new)
    union_size = len(old_index.keys() | new_index.keys())
    similarity = (
        len(old_index.keys() & new_index.keys()) / union_size if union_size else 1.0
    )
    removed = [
        line for paragraph, line in old_index.items() if paragraph not in new_index
    ]
    return (
        similarity,
        removed,
        [line for paragraph, line in new_index.items() if paragraph not in old_index],
    )


def assert_matches_reference_diff(rows: list) -> None:
    for row in rows:
        change = row.new_change
        lines = (
            [paragraph.line for paragraph in side]
            for side in (change.removed, change.added)
        )
        assert_same_rows(
            [(change.likeness, *lines)], [reference_diff(row.text, row.new)]
        )


def generate_version_pairs(n_texts: int) -> list[tuple]:
    """Generate pairs of document versions with zero to hundreds of changed paragraphs."""
    rng, rows = random.Random(0), []
    for doc_id in range(n_texts):
        paragraph_pool = [
            generate_text(rng, rng.randint(1, 12))
            for _ in range(rng.choice([2, 10, 400]))
        ]
        old = rng.choices(paragraph_pool, k=len(paragraph_pool))
        edit_rate = rng.choice([0, 0.01, 0.3, 1])
        new = [
            (
                rng.choice(["", generate_text(rng, 5)])
                if rng.random() < edit_rate
                else paragraph
            )
            for paragraph in old
        ]
        rows.append((doc_id, "\n".join(old), "\n".join(new)))
    return rows


def test_peeling_decodes_exact_diff_and_grows_sketch_as_needed(spark, any_layout):
    rows = compare_versions(
        documents(spark, generate_version_pairs(300), VERSIONED_SCHEMA), "new"
    ).collect()
    assert_matches_reference_diff(rows)
    assert {row.new_change.n_cells for row in rows} >= {
        N_CELLS * 4**n for n in range(4)
    }


def test_smallest_sketch_detects_single_edit_in_long_text(spark):
    lines = [f"line {n % 40_000}" for n in range(100_000)]
    versions = (1, "\n".join(lines), "\n".join([*lines[:-1], "the end"]))
    (row,) = compare_versions(
        documents(spark, [versions], VERSIONED_SCHEMA), "new"
    ).collect()
    assert_matches_reference_diff([row])
    assert row.new_change.n_cells == N_CELLS and len(row.fingerprint) == 512


def test_fingerprints_depend_only_on_paragraphs(spark):
    equivalent_texts = ["one\ntwo\none", "one\none\ntwo", " two \r\n\r\none\r\none\n"]
    texts = [
        *equivalent_texts,
        "one\ntwo",
        "one two\none",
        "One\ntwo\none",
        None,
        "",
        " \n",
    ]
    fingerprints = dict(
        fingerprint(documents(spark, enumerate(texts))).drop("text").collect()
    )
    assert [list(fingerprints.values()).count(fingerprints[n]) for n in range(9)] == [
        3,
        3,
        3,
        1,
        1,
        1,
        3,
        3,
        3,
    ]
    single_doc_fingerprint = (
        fingerprint(documents(spark, [(7, equivalent_texts[0])])).first().fingerprint
    )
    assert single_doc_fingerprint == fingerprints[0]


def test_stored_fingerprints_reproduce_diff_without_texts(spark):
    compared_df = compare_versions(
        documents(spark, generate_version_pairs(200), VERSIONED_SCHEMA), "new"
    )
    stored_df = compared_df.selectExpr(
        "fingerprint AS old", "new_change.fingerprint", "new_change"
    )
    rows = compare_fingerprints(stored_df, "old", "fingerprint").collect()
    assert 0.5 < sum(row.likeness is not None for row in rows) / len(rows) < 1
    for row in rows:
        change = row.new_change
        digests = [
            sorted(paragraph.digest for paragraph in side)
            for side in (change.removed, change.added)
        ]
        expected = (
            [change.likeness, *digests] if change.n_cells == N_CELLS else [None] * 3
        )
        assert [row.likeness, row.removed, row.added] == expected


def test_compares_new_crawl_with_saved_fingerprints(spark, tmp_path):
    crawls = {
        "old": {1: "a\nb", 2: "a\nb", 3: "gone"},
        "new": {1: "a\nb", 2: "a\nc", 4: "x\ny"},
    }
    for name, texts in crawls.items():
        documents(spark, texts.items()).write.parquet(
            f"{tmp_path}/{name}/documents.parquet"
        )
    jobs.fingerprint_documents(spark, f"{tmp_path}/old").write.parquet(
        f"{tmp_path}/prints"
    )
    changed_df = jobs.find_changed_documents(
        spark, f"{tmp_path}/new", f"{tmp_path}/prints"
    )
    diff_sizes_df = changed_df.selectExpr(
        "doc_id", "likeness", "size(removed)", "size(added)"
    )
    assert_same_rows(diff_sizes_df, [(2, 1 / 3, 1, 1), (3, 0.0, 1, 0), (4, 0.0, 0, 2)])


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    versions = [
        (*row, new_text) for row in EDGE_CASE_ROWS for new_text in EDGE_CASE_TEXTS
    ]
    docs = with_conflicting_columns(
        documents(spark, versions, VERSIONED_SCHEMA), "Fingerprint", "new_change"
    )
    rows = compare_versions(docs, "new").collect()
    assert_columns_preserved(rows)
    assert_same_rows([row[:3] for row in rows], versions)
    assert_matches_reference_diff(rows)


def test_handles_empty_input(spark):
    empty_df = documents(spark, [], VERSIONED_SCHEMA)
    assert compare_versions(empty_df, "new").collect() == []
    assert compare_fingerprints(empty_df, "text", "new").collect() == []


def test_rejects_invalid_sketch_sizes(spark):
    with pytest.raises(ValueError, match="multiple of 3"):
        fingerprint(documents(spark, []), n_cells=10)
    with pytest.raises(Exception, match="does not have 24 cells"):
        compare_fingerprints(
            create_literal_df(spark, [("AAAA",)], "a string"), "a", "a"
        ).collect()

import random
import re
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from couchvote.llm.jobs import SCHEMAS
from couchvote.runtime import create_literal_df, materialize
from tests.helpers import Stopped, assert_same_rows, stop_at_commit
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    documents,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
)

FOOTER = "nami kuta rasu 2024"
# The edge-case row whose text is a single long word that matches no language.
FOREIGN_LANGUAGE_DOC_ID = 9006


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Write a test corpus and return its directory and the texts expected in the packed output."""
    rng = random.Random(0)
    data_dir = tmp_path_factory.mktemp("corpus")
    clean_texts = {n: generate_text(rng, 700 if n == 7 else 100) for n in range(20)}
    benchmark_item = generate_text(rng, 20)
    texts = {
        n: f"{text}\n{FOOTER}" if n % 2 == 0 else text
        for n, text in clean_texts.items()
    }
    texts |= {
        20: "1234 5678",
        21: FOOTER.replace("2024", "1999"),
        22: clean_texts[2],
        23: apply_random_edits(rng, clean_texts[3], 2),
        24: f"{generate_text(rng, 50)} {apply_random_edits(rng, benchmark_item, 2)}",
    }
    rows = [(n, text, "aa", "news", len(text)) for n, text in texts.items()]
    rows.append((25, "αλφα βητα γαμμα", None, None, None))
    for name, table in (("documents", rows), ("benchmark", [(0, benchmark_item)])):
        create_literal_df(spark, table, SCHEMAS[name]).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir), clean_texts | {0: texts[0]}


def test_resumed_run_skips_completed_stages_and_packs_clean_texts(
    spark, corpus, tmp_path, library_ids
):
    (data_dir, expected), packed = corpus, {}
    with stop_at_commit(4), pytest.raises(Stopped):
        corpus_pipeline.run(spark, data_dir, str(tmp_path))
    for row in sorted(corpus_pipeline.run(spark, data_dir, str(tmp_path)).collect()):
        packed.setdefault(row.doc_id, []).extend(np.frombuffer(row.ids, "<u2").tolist())
    assert packed == {
        doc_id: [*library_ids(text), 2] for doc_id, text in expected.items()
    }
    attempts = [
        len(list(tmp_path.glob(f"{name}/0*"))) for name, _ in corpus_pipeline.STAGES
    ]
    assert attempts == [1, 1, 1, 2, 1]


def test_keeps_shared_passage_once_and_drops_near_duplicates_entirely(
    spark, any_layout
):
    rng = random.Random(1)
    passage, long_quote, second_quote, original = (
        generate_text(rng, n) for n in (60, 600, 60, 100)
    )
    unique_lines = [generate_text(rng, 20) for _ in range(8)]
    texts = {
        0: f"{unique_lines[0]}\n{passage}",
        1: f"{passage}\n{unique_lines[1]}",
        # Document 4 is a near duplicate of document 2 only transitively, via document 3.
        2: original,
        3: f"{original}\n{unique_lines[2]}",
        4: f"{original}\n{unique_lines[2]}\n{unique_lines[3]}",
        5: f"{long_quote}\n{generate_text(rng, 600)}",
        # These three are near duplicates only until the long quote is removed.
        6: f"{long_quote}\n{second_quote}\n{unique_lines[4]}",
        7: f"{long_quote}\n{second_quote}\n{unique_lines[5]}",
        8: f"{long_quote}\n{unique_lines[7]}",
        None: f"{original}\n{unique_lines[6]}",
    }
    expected = texts | {
        1: unique_lines[1],
        6: f"{second_quote}\n{unique_lines[4]}",
        8: unique_lines[7],
        None: unique_lines[6],
    }
    del expected[7]
    docs = documents(spark, texts.items())
    cleaned = materialize(corpus_pipeline.remove_recurring_lines(spark, docs, ""))
    assert dict(cleaned.collect()) == expected
    del expected[3], expected[4]
    assert (
        dict(corpus_pipeline.remove_near_duplicates(spark, cleaned, "").collect())
        == expected
    )


def test_near_duplicate_group_of_any_size_leaves_one_document_and_no_fragments(spark):
    rng, texts, expected = random.Random(2), [], {}
    for n_copies, has_footer in product((4, 5, 500), (False, True)):
        article = "\n".join(generate_text(rng, n) for n in (200, 70, 20, 10))
        copies = [f"{article}\n{generate_text(rng, 6)}" for _ in range(n_copies)]
        expected[len(texts)] = copies[0]
        texts += [copy + has_footer * f"\n{FOOTER}" for copy in copies]
    with_footer = {n: f"{generate_text(rng, 30)}\n{FOOTER}" for n in (-2, -1)}
    expected |= {-2: with_footer[-2], -1: with_footer[-1].removesuffix(f"\n{FOOTER}")}
    docs = documents(spark, [*enumerate(texts), *with_footer.items()])
    cleaned = materialize(corpus_pipeline.remove_recurring_lines(spark, docs, ""))
    assert (
        dict(corpus_pipeline.remove_near_duplicates(spark, cleaned, "").collect())
        == expected
    )


def test_rerun_picks_up_new_documents_and_benchmark_items(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[3:4])
    texts = [generate_text(random.Random(n), 20) for n in range(3)]

    def append_row(name: str, *row) -> None:
        df = create_literal_df(spark, [row], SCHEMAS[name])
        df.write.parquet(f"{tmp_path}/{name}.parquet", mode="append")

    def run_and_collect_ids() -> list[int]:
        result = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/prepared")
        return sorted(row.doc_id for row in result.collect())

    append_row("benchmark", 0, texts[0])
    append_row("documents", 1, texts[1], None, None, None)
    assert run_and_collect_ids() == [1]
    append_row("documents", 2, texts[2], None, None, None)
    assert run_and_collect_ids() == [1, 2]
    append_row("benchmark", 1, texts[1])
    assert run_and_collect_ids() == [2]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_conflicting_columns_and_empty_input(
    spark, corpus, name, stage
):
    with_footer = [
        (n, f"{generate_text(random.Random(n), 6)}\n{FOOTER}") for n in range(1, 6)
    ]
    langs = {None: None, FOREIGN_LANGUAGE_DOC_ID: None}
    rows = [
        (*row, langs.get(row[0], "aa"), None, None)
        for row in [*EDGE_CASE_ROWS, *with_footer]
    ]
    docs = create_literal_df(spark, rows, SCHEMAS["documents"])
    docs = with_conflicting_columns(
        docs, "score", "lang_pred", "dropped_lines", "kept", "spans", "ids"
    )
    result = materialize(stage(spark, docs, corpus[0]))
    assert stage(spark, docs.filter(F.lit(False)), corpus[0]).collect() == []
    if name == "packing":
        first_chunks = result.filter("piece = 0").collect()
        assert Counter(row.doc_id for row in first_chunks) == Counter(
            row[0] for row in rows
        )
        return
    expected = {
        "language_id": [
            r
            for r in rows
            if re.search("[a-z]", r[1] or "") and r[0] != FOREIGN_LANGUAGE_DOC_ID
        ],
        "line_dedup": rows[:-4]
        + [(n, t[:-20], "aa", None, len(t) - 20) for n, t in with_footer[1:]],
        "near_dedup": set(rows),
        "decontamination": rows,
    }[name]
    assert result.dtypes == docs.dtypes
    assert_columns_preserved(result.collect())
    # Two rows share the id -5 and tie on text length, so deduplication may keep either.
    actual = [row[:5] for row in result.collect()]
    assert sum(row[0] == -5 for row in actual) == (1 if name == "near_dedup" else 2)
    assert_same_rows(
        [r for r in actual if r[0] != -5], [r for r in expected if r[0] != -5]
    )

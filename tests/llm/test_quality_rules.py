import random
from collections import Counter
from itertools import compress

import numpy as np
import pandas as pd

from couchvote.llm import jobs
from couchvote.llm.quality_rules import (
    COUNT_COLUMNS,
    SIGNALS,
    apply_thresholds,
    derive_thresholds,
    measure,
    sketch_signals,
)
from couchvote.runtime import materialize
from tests.helpers import assert_same_rows, read_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    documents,
    generate_text,
    spaced,
    with_conflicting_columns,
)

STRATUM_SCHEMA = "lang string, source string"


def reference_signal_counts(text: str | None) -> tuple:
    words = spaced(text)
    lines = [line for line in (text or "").split("\n") if spaced(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def apply_quality_rules(docs):
    measured = measure(docs)
    return apply_thresholds(measured, derive_thresholds(sketch_signals(measured)))


def test_counts_match_brute_force_without_python_udfs(spark, capsys):
    rng = random.Random(0)
    fragments = [
        "a ",
        "a ",
        "b ",
        "b\n",
        "\n",
        "\r",
        " ",
        "<\U0001f600\u00a0",
        "\x0b",
        "\x1f\x85",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(80))) for _ in range(400)]
    texts += [text for _, text in EDGE_CASE_ROWS] + [
        "a b c d e f " * 30_000,
        "a a a a a a",
    ]
    measured = measure(documents(spark, enumerate(texts)))
    measured.explain()
    assert "Python" not in capsys.readouterr().out
    expected = [
        (doc_id, *reference_signal_counts(text)) for doc_id, text in enumerate(texts)
    ]
    assert_same_rows(
        measured.select("doc_id", *COUNT_COLUMNS[:5], "base_failed"), expected
    )


def test_job_keeps_good_documents_and_drops_low_quality_ones(spark, medium_dir):
    rows = {
        row.doc_id: row for row in jobs.apply_quality_rules(spark, medium_dir).collect()
    }
    expected = [
        (doc[0], *reference_signal_counts(doc[1]))
        for doc in read_table(medium_dir, "documents")
    ]
    assert_same_rows([row[:7] for row in rows.values()], expected)
    labelled = [
        (good, rows[doc_id]) for doc_id, good, _ in read_table(medium_dir, "labels")
    ]
    confusion_matrix = Counter(
        (good, row.kept) for good, row in labelled if not row.base_failed
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.05 * confusion_matrix[0, False]


def test_per_stratum_thresholds_match_exact_quantile_reference(spark):
    rng, frames = np.random.default_rng(0), []
    for source, n_docs, spread in (
        ("even", 400, 0.1),
        ("varied", 400, 0.6),
        ("tiny", 20, 1.0),
    ):
        frame = pd.DataFrame(
            {"source": source, "n_words": rng.integers(100, 900, n_docs)}
        )
        frame["n_lines"] = frame.n_words // 10
        for signal, rate in zip(SIGNALS, (5, 0.05, 0.1, 0.03, 0.03), strict=True):
            factors = np.exp(spread * rng.standard_t(1, n_docs).clip(-9, 9) * 2.5).clip(
                0.2, 30
            )
            frame[signal.count] = rng.poisson(rate * frame[signal.per] * factors)
        frames.append(frame.assign(lang="aa", base_failed=False))
    counts, expected, upper_margins = pd.concat(frames, ignore_index=True), [], []
    for frame in frames:
        baseline, flags = frame if len(frame) >= 50 else counts, []
        for signal in SIGNALS:
            ratios = baseline[signal.count] / baseline[signal.per]
            low, median, high = np.quantile(
                ratios, [0.2, 0.5, 0.8], method="inverted_cdf"
            )
            median_size = np.quantile(baseline[signal.per], 0.5, method="inverted_cdf")
            poisson_noise = np.sqrt(median * median_size + 1) / median_size
            lower_margin, upper_margin = 6 * np.hypot(
                [median - low, high - median], poisson_noise
            )
            deviation = frame[signal.count] / frame[signal.per] - median
            deviation /= np.sqrt(np.maximum(median_size / frame[signal.per], 1))
            flags.append(
                (deviation > upper_margin)
                | signal.can_be_too_low & (-deviation > lower_margin)
            )
            upper_margins.append(upper_margin)
        expected += [
            [s.name for s in compress(SIGNALS, row_flags)]
            for row_flags in np.transpose(flags)
        ]
    assert all(
        varied > 1.5 * even
        for even, varied in zip(upper_margins[:5], upper_margins[5:10], strict=True)
    )
    assert {name for names in expected for name in names} == {
        signal.name for signal in SIGNALS
    }

    measured = materialize(spark.createDataFrame(counts.reset_index()))
    result = apply_thresholds(measured, derive_thresholds(sketch_signals(measured)))
    expected_rows = [(index, names, not names) for index, names in enumerate(expected)]
    assert_same_rows(result["index", "outliers", "kept"], expected_rows)


def test_detects_outliers_per_stratum(spark, any_layout):
    rng = random.Random(1)

    def generate_symbol_heavy_text() -> str:
        return generate_text(rng, 100).replace(" ", " $", 40)

    rows = [(0, generate_text(rng, 100), "aa", "news") for _ in range(400)]
    rows += [(0, generate_symbol_heavy_text(), "aa", None) for _ in range(60)]
    strata = [("aa", "news"), ("aa", None), ("aa", "tiny"), (None, "aa")]
    rows += [
        (doc_id, generate_symbol_heavy_text(), *stratum)
        for doc_id, stratum in enumerate(strata, 1)
    ]
    rejected = (
        apply_quality_rules(documents(spark, rows, STRATUM_SCHEMA))
        .where("NOT kept")
        .select("doc_id", "outliers")
    )
    assert_same_rows(rejected, [(doc_id, ["symbols"]) for doc_id in (1, 3, 4)])


def test_merged_sketches_give_same_thresholds_as_full_dataset(spark):
    rng = random.Random(2)
    rows = [(n, generate_text(rng, 20 + n), "aa", "news") for n in range(80)]
    measured = measure(documents(spark, rows, STRATUM_SCHEMA))
    first, second = (
        sketch_signals(measured.where(f"doc_id {op} 40")) for op in ("<", ">=")
    )
    assert derive_thresholds(first).isEmpty()
    merged = derive_thresholds(first.union(second))
    assert merged.count() == 3
    assert_same_rows(merged, derive_thresholds(sketch_signals(measured)))


def test_handles_edge_case_rows_ties_and_conflicting_columns(spark):
    duplicates = [(1, generate_text(random.Random(3), 30), None, None)] * 60
    docs = documents(
        spark,
        [*((*row, None, None) for row in EDGE_CASE_ROWS), *duplicates],
        STRATUM_SCHEMA,
    )
    rows = apply_quality_rules(
        with_conflicting_columns(docs, "n_words", "KEPT", "limits", "stratum", "values")
    ).collect()
    assert_columns_preserved(rows)
    assert Counter(row.kept for row in rows) == {True: 60, False: len(EDGE_CASE_ROWS)}


def test_handles_empty_input(spark):
    assert apply_quality_rules(documents(spark, [], STRATUM_SCHEMA)).collect() == []

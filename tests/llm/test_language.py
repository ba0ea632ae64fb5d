import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from couchvote.llm import jobs
from couchvote.llm.language import (
    LanguageFilters,
    identify_languages,
    fit_language_filters,
)
from tests.helpers import assert_same_rows, read_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    assert_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def filters(spark):
    rng = random.Random(0)
    rows = [
        (0, generate_text(rng, 200, lang), lang)
        for lang in SYLLABLES
        for _ in range(20)
    ]
    noisy_rows = [
        (0, generate_text(rng, 100, "cc"), "aa"),
        (0, None, "dd"),
        (None, "kaki", None),
    ]
    return fit_language_filters(documents(spark, rows + noisy_rows, "lang string"))


def test_predicts_language_of_held_out_documents(spark, medium_dir):
    labels = {row[0]: row[2] for row in read_table(medium_dir, "documents")}
    rows = jobs.predict_languages(spark, medium_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.985
    )


def test_filter_predictions_match_exact_ngram_sets(spark, small_dir):
    predictions = {
        row.doc_id: row for row in jobs.predict_languages(spark, small_dir).collect()
    }
    ngrams_by_doc, counts = {}, defaultdict(Counter)
    for doc_id, text, lang, *_ in read_table(small_dir, "documents"):
        normalized = " ".join(["", *re.findall(r"[^\W\d_]+", text.lower()), ""])
        ngrams_by_doc[doc_id] = [
            normalized[i : i + n]
            for n in (2, 4)
            for i in range(len(normalized) - n + 1)
        ]
        counts[lang].update(
            [] if predictions[doc_id].held_out else ngrams_by_doc[doc_id]
        )
    totals = {lang: lang_counts.total() for lang, lang_counts in counts.items()}

    def is_in_profile(lang: str, ngram: str) -> bool:
        frequencies = {
            language: counts[language][ngram] / totals[language] for language in counts
        }
        return frequencies[lang] >= max(2e-6, max(frequencies.values()) / 8)

    profiles = {
        lang: {ngram for ngram in lang_counts if is_in_profile(lang, ngram)}
        for lang, lang_counts in counts.items()
    }
    for doc_id, ngrams in ngrams_by_doc.items():
        hit_rates = {
            lang: np.mean([ngram in profile for ngram in ngrams])
            for lang, profile in profiles.items()
        }
        assert hit_rates[predictions[doc_id].lang_pred] == max(hit_rates.values())
        assert predictions[doc_id].score == pytest.approx(
            max(hit_rates.values()), abs=0.02 + 1 / len(ngrams)
        )


def test_held_out_labels_do_not_affect_predictions(spark, small_dir, tmp_path):
    masked_lang = F.expr("if(crc32(string(doc_id)) % 3 = 1, 'zz', lang)")
    docs = jobs.read_table(spark, small_dir, "documents").withColumn(
        "lang", masked_lang
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert_same_rows(
        *(
            jobs.predict_languages(spark, str(data_dir))
            for data_dir in (tmp_path, small_dir)
        ),
        0,
    )


def test_prediction_uses_full_text_and_unknown_scripts_score_low(spark, filters):
    rng = random.Random(1)
    texts = [
        generate_text(rng, 3, "cc").upper(),
        generate_text(rng, 20_000, "aa") + " " + generate_text(rng, 60_000, "bb"),
        "αλφα βητα γαμμα δελτα",
    ]
    rows = sorted(
        identify_languages(documents(spark, enumerate(texts)), filters).collect()
    )
    assert [row.lang_pred for row in rows[:2]] == ["cc", "bb"]
    assert rows[0].score > 0.9 > rows[1].score > 0.7 and rows[2].score < 0.1


def test_saturated_filter_false_positives_do_not_change_prediction(spark, filters):
    masks = filters.masks.copy()
    masks[0] |= (np.random.default_rng(0).random(masks.shape[1]) < 0.9).astype(
        np.uint8
    ) << 3
    rates = np.append(filters.false_positive_rates, 0.9**3)
    saturated_filters = LanguageFilters(
        [*filters.languages, "crowded"], filters.orders, masks, rates
    )
    rng = random.Random(2)
    mixed_script_text = (
        generate_text(rng, 2000)
        + " "
        + "".join(rng.choices("αβγδεζηθικλμνξοπρστυφχψω", k=14_000))
    )
    docs = documents(spark, [(0, mixed_script_text)])
    assert identify_languages(docs, saturated_filters).first().lang_pred == "aa"


def test_supports_more_than_eight_languages(spark):
    rng = random.Random(3)
    alphabets = {
        f"l{n:02d}": [chr(0x4E00 + 5 * n + i) for i in range(5)] for n in range(11)
    }
    rows = [
        (0, "".join(rng.choices(chars, k=500)), lang)
        for lang, chars in alphabets.items()
    ]
    docs = documents(spark, rows, "lang string")
    predictions = identify_languages(docs, fit_language_filters(docs)).collect()
    assert all(row.lang_pred == row.lang for row in predictions)


def test_breaks_ties_by_row_count_then_language_name(spark):
    docs = documents(spark, [(0, "kaki", lang) for lang in "zzyyx"], "lang string")
    assert identify_languages(docs, fit_language_filters(docs)).first()[-2:] == (
        "y",
        1.0,
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark, filters):
    docs = with_conflicting_columns(
        documents(spark, EDGE_CASE_ROWS), "lang_pred", "SCORE"
    )
    rows = identify_languages(docs, filters).collect()
    assert_columns_preserved(rows)
    assert len(rows) == len(EDGE_CASE_ROWS) and filters.languages == ["aa", "bb", "cc"]
    for row in rows:
        if any(char.isalpha() for char in row.text or ""):
            assert row.lang_pred in filters.languages and 0 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)


def test_handles_empty_training_or_prediction_input(spark, filters):
    empty_df = documents(spark, [], "lang string")
    assert identify_languages(empty_df, filters).collect() == []
    predictions_df = identify_languages(
        documents(spark, [(1, "kaki")]), fit_language_filters(empty_df)
    )
    assert predictions_df.first()[-2:] == ("und", 0)

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from couchvote.llm.bloom import (
    build_filter,
    probe_hashes,
    probe_filter,
    bloom_filtered_join,
)
from couchvote.llm.components import connected_components
from couchvote.llm.texts import (
    with_computed_columns,
    split_normalized_words,
    split_on_whitespace,
)
from couchvote.runtime import create_literal_df
from tests.helpers import assert_same_rows
from tests.llm.corpus import spaced


@settings(deadline=None)
@given(st.lists(st.text("ab \t\n\x00é\U0001f600", max_size=40), max_size=6))
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    tokenized = split_on_whitespace(pa.array(texts, pa.string()))
    expected = [word for text in texts for word in spaced(text)]
    assert np.diff(tokenized.bounds).tolist() == [len(spaced(text)) for text in texts]
    pairs = set(zip(expected, tokenized.hashes.tolist(), strict=True))
    assert len(pairs) == len(set(expected)) == len(set(tokenized.hashes.tolist()))


def test_normalized_words_ignore_case_and_punctuation():
    tokenized = split_normalized_words(pa.array(["«ÉTÉ», Zoë—42!", "été zoë 42"]))
    assert tokenized.hashes[:3].tolist() == tokenized.hashes[3:].tolist()


def test_invalid_utf8_is_decoded_as_replacement_characters(spark):
    # The text is intentionally invalid UTF-8.
    malformed_df = spark.range(1).select(
        F.unhex(F.lit("61FF20C3")).cast("string").alias("text")
    )
    assert (
        with_computed_columns(malformed_df, lambda texts: [texts], "seen string")
        .first()
        .seen
        == "a\ufffd \ufffd"
    )


def test_bloom_filter_matches_all_keys_with_few_false_positives_in_spark_and_numpy(
    spark,
):
    hash_col = F.xxhash64("id")
    bloom_filter = build_filter(spark.range(5000), hash_col)
    probed = (
        probe_filter(spark.range(50_000), bloom_filter, hash_col, "passes")
        .select(hash_col, "passes")
        .toArrow()
    )
    hashes, passed = (column.to_numpy() for column in probed.columns)
    assert passed[:5000].all() and passed[5000:].mean() < 0.005
    assert (
        probe_hashes(bloom_filter, hashes).tolist() == np.flatnonzero(passed).tolist()
    )
    assert build_filter(spark.range(5000), hash_col, max_bytes=200).nbytes == 128


def test_bloom_filter_is_sent_once_per_task(spark, capsys):
    ids_df = spark.range(100)
    hash_col = F.xxhash64("id")
    probe_filter(ids_df, build_filter(ids_df, hash_col), hash_col, "passes").filter(
        "passes"
    ).explain("extended")
    optimized_plan = capsys.readouterr().out.split("== Optimized Logical Plan ==")[1]
    assert optimized_plan.count("scalar-subquery") == 1


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_bloom_filtered_join_matches_regular_join(spark, any_layout, how):
    left_df = create_literal_df(spark, zip([*range(200), None, 3, 3]), "id bigint")
    right_df = spark.range(0, 600, 3).select("id", (-F.col("id")).alias("value"))
    assert_same_rows(
        bloom_filtered_join(left_df, F.col("id"), right_df, how),
        left_df.join(right_df, "id", how),
    )


def test_connected_components_of_long_path_star_and_self_loop(spark):
    path = random.Random(0).sample(range(1000, 1120), 120)
    edges = [
        *zip(path, path[1:], strict=False),
        *((500, leaf) for leaf in range(7, 90)),
        (1, 1),
    ]
    components_df = connected_components(
        create_literal_df(spark, edges, "a bigint, b bigint")
    )
    star_rows = [(node, 7) for node in (*range(8, 90), 500)]
    assert_same_rows(
        components_df, [*((node, 1000) for node in range(1001, 1120)), *star_rows]
    )

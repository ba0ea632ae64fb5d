"""Tests that ranks, positions and joins are exact under skew and split hot keys across tasks."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from couchvote.operators import ranking
from couchvote.operators.skew import (
    MIN_HOT_ROWS_SETTING,
    find_hot_keys,
    skew_aware_join,
)
from couchvote.runtime import create_literal_df
from tests.helpers import assert_same_rows, session_settings

N_ROWS = 18_000


@pytest.fixture
def many_partitions(spark):
    settings = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        MIN_HOT_ROWS_SETTING: "1000",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where user 1 has two thirds of the rows, half of them tied on value."""
    return spark.range(N_ROWS, numPartitions=4).selectExpr(
        "id AS row_id",
        "IF(id % 3 > 0, 1, 2 + id % 500) AS user_id",
        "IF(id % 3 = 1, 2.5D, pmod(hash(id), 4000) / 1000) AS value",
    )


def get_max_partition_size(df) -> int:
    return max(n for _, n in df.groupBy(F.spark_partition_id()).count().collect())


def test_find_hot_keys_detects_only_skewed_key(skewed, many_partitions):
    hot_keys = find_hot_keys(skewed, ["user_id"])
    assert_same_rows(skewed.where(hot_keys.is_hot).select("user_id").distinct(), [(1,)])
    assert not find_hot_keys(skewed.where("user_id > 1"), ["user_id"])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(spark, skewed, many_partitions, how):
    df = skewed.withColumn("user_id", F.nullif("user_id", F.lit(7)))
    lookup_df = spark.range(300).selectExpr(
        "CAST(id AS INT) AS user_id", "-id AS payload"
    )
    assert_same_rows(
        skew_aware_join(df, lookup_df, "user_id", how),
        df.join(lookup_df, "user_id", how),
    )


@pytest.mark.parametrize("hot_value", [1, None])
def test_salted_join_distributes_hot_key_across_partitions(
    spark, skewed, many_partitions, hot_value
):
    df = skewed.replace(1, hot_value, "user_id")
    joined_df = skew_aware_join(df, spark.range(600).toDF("user_id"), "user_id", "left")
    assert get_max_partition_size(joined_df) < N_ROWS / 8


def test_fractional_rank_is_exact_and_distributes_ties_across_partitions(
    skewed, many_partitions
):
    ranked_df = ranking.with_fractional_rank(skewed, ["user_id"], "value", "place")
    ranked_pdf = ranked_df.withColumn("partition", F.spark_partition_id()).toPandas()
    assert len(ranked_pdf) == N_ROWS
    assert ranked_pdf["place"].equals(ranked_pdf.groupby("user_id")["value"].rank())
    assert ranked_pdf["partition"].value_counts().max() < N_ROWS / 5


def test_sorted_positions_match_global_sort(skewed):
    sort_columns = ["value", "row_id"]
    position = F.row_number().over(Window.orderBy(*sort_columns)) - 1
    expected_df = skewed.select("*", position, F.lit(N_ROWS))
    assert_same_rows(ranking.with_sorted_position(skewed, sort_columns), expected_df)


def test_heavily_duplicated_rows_are_numbered_across_partitions(spark, many_partitions):
    df = spark.range(100_003).selectExpr("IF(id < 100000, NULL, id % 2) AS value")
    numbered_df = ranking.with_copy_number(df)
    duplicate_stats_df = numbered_df.groupBy("value").agg(
        F.count("*"), F.count_distinct("copy_no"), F.min("copy_no"), F.max("copy_no")
    )
    assert_same_rows(
        duplicate_stats_df,
        [(None, 10**5, 10**5, 0, 99_999), (0, 2, 2, 0, 1), (1, 1, 1, 0, 0)],
    )
    assert get_max_partition_size(numbered_df) <= 30_000


def test_top_n_applies_partial_limit_before_shuffle(skewed, capsys):
    ranking.top_n(skewed, ["user_id"], ["value"], 3).explain()
    assert "row_number(), 3, Partial" in capsys.readouterr().out


def test_top_n_rejects_zero_limit(spark):
    with pytest.raises(ValueError, match="at least one"):
        ranking.top_n(create_literal_df(spark, [], "a int"), ["a"], ["a"], 0)

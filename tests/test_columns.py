import random

import pytest
from pyspark.sql import functions as F

from couchvote.functions.columns import exact_sum
from couchvote.runtime import create_literal_df

RANDOM_LONGS = [random.Random(seed).randrange(-(2**63), 2**63) for seed in range(500)]


@pytest.mark.parametrize(
    "values", [RANDOM_LONGS, [2**63 - 1] * 9, [-(2**63)] * 9, [-1, None, 0]]
)
def test_exact_sum_avoids_int64_overflow(spark, values):
    total = (
        create_literal_df(spark, zip(values), "n bigint")
        .agg(exact_sum(F.col("n")))
        .first()[0]
    )
    assert total == sum(filter(None, values))


def test_exact_sum_returns_null_for_empty_input(spark):
    assert spark.range(0).agg(exact_sum(F.col("id"))).first()[0] is None

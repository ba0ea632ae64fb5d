import random
from collections import defaultdict
from datetime import UTC, datetime, timedelta
from statistics import fmean

from couchvote.operators.attribution import attribute_votes
from couchvote.runtime import create_literal_df
from tests.helpers import assert_same_rows, session_settings

RECOMMENDATIONS_SCHEMA = "request_id bigint, rank int, group_id bigint, movie_id bigint, requested_at timestamp_ntz"
GROUP_RATINGS_SCHEMA = (
    "group_id bigint, movie_id bigint, rating double, rated_at bigint"
)
# This local time does not exist in New York because it falls in the DST gap.
START = datetime(2024, 3, 10, 2, 30)
START_EPOCH_SECONDS = int(START.replace(tzinfo=UTC).timestamp())


def test_attributes_votes_to_latest_recommendation_in_window_regardless_of_time_zone(
    spark,
):
    rng = random.Random(0)
    offsets = [
        rng.randrange(100) + rng.choice([0, 0, 1e-6, 0.5, 0.999999]) for _ in range(300)
    ]
    recommendations = [
        (
            request_id,
            rank,
            rng.choice([0, 0, 0, request_id % 20]),
            rank,
            START + timedelta(seconds=offset),
        )
        for request_id, offset in enumerate(offsets)
        for rank in (1, 2)
    ]
    timestamps = [
        *range(START_EPOCH_SECONDS - 5, START_EPOCH_SECONDS + 120),
        0,
        2**63 - 1,
        -(2**63),
    ]
    votes = [
        (group_id, rng.randint(1, 3), rng.randint(1, 5), ts)
        for group_id in range(21)
        for ts in timestamps
    ]

    attributed_ratings = defaultdict(list)
    for group_id, movie_id, rating, rated_at in votes * 2:
        matches_in_window = [
            (offsets[request_id], request_id, rank)
            for request_id, rank, *join_key, _ in recommendations
            if join_key == [group_id, movie_id]
            and 0 <= rated_at - START_EPOCH_SECONDS - offsets[request_id] <= 7
        ]
        attributed_ratings[max(matches_in_window, default=())[1:]].append(rating)
    expected = [
        (
            *row[:4],
            len(ratings := attributed_ratings[row[:2]]),
            fmean(ratings) if ratings else None,
        )
        for row in recommendations
    ]
    with session_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        input_dfs = create_literal_df(
            spark, recommendations, RECOMMENDATIONS_SCHEMA
        ), create_literal_df(spark, votes * 2, GROUP_RATINGS_SCHEMA)
        assert_same_rows(
            attribute_votes(*input_dfs, seconds=7).drop("requested_at"), expected
        )
    assert 0.3 < fmean(row[4] > 0 for row in expected) < 0.7

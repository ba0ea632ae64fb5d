"""Reference SQL for the jobs in ``strategies``."""

from couchvote.plans.shared_sql import DELIVERED_ESTIMATES, STRATEGY_LISTS

_WITH_LISTS = f"WITH {DELIVERED_ESTIMATES}, {STRATEGY_LISTS}"
_ENTRIES = f"{_WITH_LISTS} SELECT group_id, rank, movie_id, score FROM lists"

ALL_STRATEGY_LISTS = f"{_WITH_LISTS} SELECT * FROM lists"

AVERAGE_LISTS = f"{_ENTRIES} WHERE strategy = 'average'"

ADDITIVE_LISTS = f"{_ENTRIES} WHERE strategy = 'additive_utilitarian'"

MULTIPLICATIVE_LISTS = f"{_ENTRIES} WHERE strategy = 'multiplicative'"

LEAST_MISERY_LISTS = f"{_ENTRIES} WHERE strategy = 'least_misery'"

BORDA_LISTS = f"{_ENTRIES} WHERE strategy = 'borda_count'"

FREQUENCY_LISTS = f"""
{_WITH_LISTS}
SELECT group_id, rank, movie_id, CAST(score AS BIGINT) AS score
FROM lists WHERE strategy = 'highest_frequency'
"""

FAIRNESS_LISTS = f"{_WITH_LISTS} SELECT * FROM fair_picks WHERE rank <= 10"

BORDA_POINTS = (
    f"{_WITH_LISTS} SELECT group_id, user_id, movie_id, est, points FROM with_points"
)

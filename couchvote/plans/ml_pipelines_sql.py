"""Reference SQL for the non-approximate jobs in ``ml_pipelines``."""

from couchvote.plans.shared_sql import SCORED_UPDATES, STRATEGY_LISTS

ESTIMATED_UPDATES = f"""
WITH {SCORED_UPDATES}
SELECT user_id, movie_id, rating, est FROM scored_updates
"""

LISTS_OF_NEWLY_RATED_MOVIES = f"""
WITH {SCORED_UPDATES},
estimates AS (
    SELECT DISTINCT group_id, user_id, member_pos, movie_id, est
    FROM scored_updates JOIN user_groups USING (user_id)),
{STRATEGY_LISTS}
SELECT * FROM lists
"""

"""Reference SQL for the jobs in ``maintenance``."""

from couchvote.plans.shared_sql import (
    CANDIDATES,
    GROUP_ESTIMATES,
    RANK_IN_GROUP,
    VALID_RATINGS,
    VALID_UPDATES,
    RATING_RECENCY_RANK,
)

CURRENT_RATINGS = f"""
WITH {VALID_RATINGS}, {VALID_UPDATES}
SELECT user_id, movie_id, rating, rated_at
FROM (SELECT * FROM valid_ratings UNION ALL BY NAME SELECT * FROM valid_updates)
QUALIFY {RATING_RECENCY_RANK} = 1
"""

CURRENT_PROFILES = f"""
WITH {VALID_RATINGS},
earlier AS (
    SELECT group_id, movie_id, avg(rating) AS previous_rating
    FROM (SELECT * FROM valid_ratings QUALIFY {RATING_RECENCY_RANK} = 1) JOIN user_groups USING (user_id)
    GROUP BY group_id, movie_id),
later AS (
    SELECT group_id, movie_id, avg(rating) AS rating, count(*) AS n_raters
    FROM ({CURRENT_RATINGS}) JOIN user_groups USING (user_id) GROUP BY group_id, movie_id)
SELECT * FROM later LEFT JOIN earlier USING (group_id, movie_id)
"""

REFRESHED_UNSEEN_LISTS = f"""
WITH {CANDIDATES}, {GROUP_ESTIMATES},
unseen AS (
    SELECT * FROM group_estimates
    ANTI JOIN (SELECT * FROM ratings JOIN user_groups USING (user_id)) USING (group_id, movie_id)),
old_lists AS (
    SELECT group_id, movie_id, {RANK_IN_GROUP} AS previous_rank
    FROM unseen QUALIFY previous_rank <= 10),
new_lists AS (
    SELECT group_id, {RANK_IN_GROUP} AS rank, movie_id, score
    FROM unseen ANTI JOIN (SELECT * FROM rating_updates JOIN user_groups USING (user_id))
        USING (group_id, movie_id)
    QUALIFY rank <= 10)
SELECT * FROM new_lists LEFT JOIN old_lists USING (group_id, movie_id)
"""

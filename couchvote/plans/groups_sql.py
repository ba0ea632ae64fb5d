"""Reference SQL for the exact jobs in ``groups``."""

from couchvote.plans.shared_sql import VALID_RATINGS

GROUP_ROSTERS = f"""
WITH {VALID_RATINGS},
activity AS (
    SELECT group_id, count(rating) AS n_ratings, count(DISTINCT r.user_id) AS n_active,
        count(DISTINCT movie_id) AS n_movies
    FROM user_groups g LEFT JOIN valid_ratings r ON r.user_id = g.user_id GROUP BY group_id)
SELECT * FROM (
    SELECT group_id, list(user_id ORDER BY member_pos, user_id) AS members, count(*) AS n_members
    FROM user_groups GROUP BY group_id)
JOIN activity USING (group_id)
"""

ROSTER_PAGES = """
SELECT group_id, CAST(floor(member_pos / 1000) AS BIGINT) AS page,
    list(user_id ORDER BY member_pos, user_id) AS members
FROM user_groups GROUP BY ALL
"""

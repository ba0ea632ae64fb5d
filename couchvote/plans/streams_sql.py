"""Reference SQL for the results of the jobs in ``streams`` after all input is processed."""

from couchvote.plans.shared_sql import (
    CANDIDATES,
    ESTIMATE,
    GROUP_MODEL,
    RATING_LINES,
    SCORED_UPDATES,
    VALID_RATINGS,
    VALID_UPDATES,
    RATING_RECENCY_RANK,
)
from couchvote.plans.strategies_sql import ALL_STRATEGY_LISTS

LOAD_REPORT = f"""
WITH {RATING_LINES}
SELECT file_name, count(*) FILTER (is_accepted) AS n_accepted,
    count(*) FILTER (NOT is_accepted) AS n_rejected, avg(rating) FILTER (is_accepted) AS mean_rating
FROM rating_lines GROUP BY file_name
"""

LATEST_RATINGS = f"""
WITH {VALID_UPDATES}
SELECT user_id, movie_id, rating, rated_at, count(*) OVER (PARTITION BY user_id, movie_id) AS n_rows
FROM valid_updates QUALIFY {RATING_RECENCY_RANK} = 1
"""

DEDUPLICATED_PROFILES = f"""
WITH {VALID_UPDATES}
SELECT group_id, movie_id, avg(rating) AS rating, count(*) AS n_votes
FROM (SELECT DISTINCT user_id, movie_id, rating, rated_at FROM valid_updates)
JOIN user_groups USING (user_id) GROUP BY group_id, movie_id
"""

MOVIE_ALERTS = f"""
WITH {VALID_RATINGS}
SELECT group_id, movie_id FROM valid_ratings JOIN user_groups USING (user_id)
WHERE rating >= 3 GROUP BY group_id, movie_id HAVING count(DISTINCT user_id) >= 2
"""

DAILY_MODEL_ERROR = f"""
WITH {SCORED_UPDATES}
SELECT coalesce(CAST(floor(rated_at / 86400) AS BIGINT), -1) AS day_no, count(*) AS n_rows,
    count(*) FILTER (NOT (user_known AND movie_known)) AS n_cold, avg((est - rating) ** 2) AS mse
FROM scored_updates GROUP BY day_no
"""

RUNNING_TOP_LISTS = f"""
SELECT * FROM ({ALL_STRATEGY_LISTS})
WHERE strategy IN ('average', 'additive_utilitarian', 'least_misery')
"""

GROUP_REQUEST_ANSWERS = f"""
WITH {CANDIDATES},
requests AS (
    SELECT DISTINCT request_id, group_id, n_items FROM rec_requests
    WHERE model_name = 'group' AND group_id IS NOT NULL),
scores AS (
    SELECT p.*, {ESTIMATE} AS score FROM (SELECT * FROM requests, candidates) p {GROUP_MODEL}),
lists AS (
    SELECT *, CAST(row_number() OVER (
        PARTITION BY request_id ORDER BY score DESC, movie_id) AS INTEGER) AS rank
    FROM scores QUALIFY rank <= n_items)
SELECT request_id, rank, group_id, movie_id, title, score FROM lists JOIN movies USING (movie_id)
"""

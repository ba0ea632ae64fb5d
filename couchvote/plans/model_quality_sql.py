"""Reference SQL for the non-approximate jobs in ``model_quality``."""

from couchvote.plans.shared_sql import (
    AVERAGE_LISTS,
    CANDIDATES,
    ESTIMATE,
    GROUP_ESTIMATES,
    GROUP_MODEL,
    GROUP_MODEL_LISTS,
    HITS,
    MEMBER_ESTIMATES,
    MEMBER_MODEL,
    PRECISION_PER_STRATEGY,
    SCORED_UPDATES,
    STRATEGY_LISTS,
    VALID_RATINGS,
    VALID_UPDATES,
)

_WITH_EVALUATION_ROWS = f"""
WITH {VALID_RATINGS}, {VALID_UPDATES},
tests AS (
    SELECT group_id, movie_id, avg(rating) AS rating
    FROM valid_updates JOIN user_groups USING (user_id) GROUP BY group_id, movie_id),
by_member AS (
    SELECT p.*, {ESTIMATE} AS est
    FROM (SELECT * FROM tests JOIN user_groups USING (group_id)) p {MEMBER_MODEL}),
movie_means AS (SELECT movie_id, avg(rating) AS mean FROM valid_ratings GROUP BY movie_id),
estimated AS (
    SELECT 'group_model' AS approach, p.*, {ESTIMATE} AS est FROM tests p {GROUP_MODEL}
    UNION ALL
    SELECT 'average', group_id, movie_id, rating, avg(est) FROM by_member GROUP BY 2, 3, 4
    UNION ALL
    SELECT 'least_misery', group_id, movie_id, rating, min(est) FROM by_member GROUP BY 2, 3, 4
    UNION ALL
    SELECT 'movie_mean', tests.*, coalesce(mean, (SELECT avg(rating) FROM valid_ratings))
    FROM tests LEFT JOIN movie_means USING (movie_id)),
judged AS (
    SELECT *, rating >= 3.5 AND row_number() OVER (
        PARTITION BY approach, group_id ORDER BY est DESC, movie_id) <= 10 AS is_hit
    FROM estimated)"""

UPDATES_WITH_ESTIMATES = f"""
WITH {SCORED_UPDATES}
SELECT user_id, movie_id, rating, est, user_known, movie_known FROM scored_updates
"""

ERROR_BY_COLD_START = f"""
WITH {SCORED_UPDATES},
cases AS (
    SELECT est - rating AS error,
        CASE WHEN user_known AND movie_known THEN 'known' WHEN movie_known THEN 'new_user'
            WHEN user_known THEN 'new_movie' ELSE 'both_new' END AS name
    FROM scored_updates)
SELECT coalesce(name, 'all') AS cold_case, count(*) AS n_rows, avg(error * error) AS mse,
    avg(error) AS mean_error
FROM cases GROUP BY ROLLUP (name)
"""

MEMBER_MODEL_PRECISION = f"""
WITH {SCORED_UPDATES},
estimates AS (SELECT * FROM scored_updates JOIN user_groups USING (user_id)),
{STRATEGY_LISTS}, {HITS}, {PRECISION_PER_STRATEGY}
SELECT * FROM precisions
"""

GROUP_MODEL_PRECISION = f"""
{_WITH_EVALUATION_ROWS}
SELECT count(DISTINCT group_id) AS n_groups, count(*) FILTER (is_hit) AS hits,
    hits / nullif(10 * n_groups, 0) AS precision_at_k, avg((est - rating) ** 2) AS mse
FROM judged WHERE approach = 'group_model'
"""

APPROACH_COMPARISON = f"""
{_WITH_EVALUATION_ROWS}
SELECT approach, avg((est - rating) ** 2) AS mse, count(*) FILTER (is_hit) AS hits,
    hits / (10 * count(DISTINCT group_id)) AS precision_at_k
FROM judged GROUP BY approach
"""

LIST_AGREEMENT = f"""
WITH {CANDIDATES}, {GROUP_ESTIMATES}, {GROUP_MODEL_LISTS}, {MEMBER_ESTIMATES}, {AVERAGE_LISTS}
SELECT group_id, count(b.rank) AS n_shared,
    count(*) FILTER (a.rank = 1 AND b.rank = 1) > 0 AS same_first,
    group_id IN (SELECT group_id FROM group_factors) AS group_known
FROM (SELECT DISTINCT group_id FROM user_groups)
LEFT JOIN group_model_lists a USING (group_id)
LEFT JOIN average_lists b USING (group_id, movie_id)
GROUP BY group_id
"""

MEMBER_SATISFACTION = f"""
WITH {CANDIDATES}, {MEMBER_ESTIMATES}, {STRATEGY_LISTS},
per_member AS (
    SELECT group_id, strategy, user_id, avg(e.est) / any_value(f.est) AS satisfaction
    FROM (SELECT DISTINCT group_id, strategy, movie_id FROM lists)
    JOIN estimates e USING (group_id, movie_id) JOIN favourites f USING (group_id, user_id)
    GROUP BY group_id, strategy, user_id)
SELECT group_id, strategy, avg(satisfaction) AS mean_satisfaction,
    min(satisfaction) AS min_satisfaction
FROM per_member GROUP BY group_id, strategy
"""

MOVIE_EXPOSURE = f"""
WITH {CANDIDATES}, {GROUP_ESTIMATES}, {GROUP_MODEL_LISTS},
rated AS (
    SELECT movie_id, count(*) AS n_rows FROM ratings WHERE movie_id IS NOT NULL GROUP BY movie_id)
SELECT movie_id, n_rows, count(DISTINCT group_id) AS n_groups, count(user_id) AS n_members,
    min(rank) AS best_rank
FROM rated LEFT JOIN group_model_lists USING (movie_id) LEFT JOIN user_groups USING (group_id)
GROUP BY movie_id, n_rows
"""

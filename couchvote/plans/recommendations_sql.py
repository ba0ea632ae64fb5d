"""Reference SQL for the non-approximate jobs in ``recommendations``."""

from couchvote.plans.shared_sql import (
    AVERAGE_LISTS,
    CANDIDATES,
    DAMPED_BIASES,
    ESTIMATE,
    GROUP_ESTIMATES,
    GROUP_MODEL_LISTS,
    MEMBER_ESTIMATES,
    MEMBER_MODEL,
    RANK_IN_GROUP,
    STRATEGY_LISTS,
    VALID_RATINGS,
    VALID_UPDATES,
)
from couchvote.plans.streams_sql import GROUP_REQUEST_ANSWERS

GROUP_MODEL_TITLES = f"""
WITH {CANDIDATES}, {GROUP_ESTIMATES}, {GROUP_MODEL_LISTS}
SELECT group_id, rank, movie_id, title, score FROM group_model_lists JOIN movies USING (movie_id)
"""

ALL_STRATEGY_TITLES = f"""
WITH {CANDIDATES}, {MEMBER_ESTIMATES}, {STRATEGY_LISTS}
SELECT group_id, strategy, rank, movie_id, title, score FROM lists JOIN movies USING (movie_id)
QUALIFY rank = min(rank) OVER (PARTITION BY group_id, strategy, movie_id)
"""

LEAST_MISERY_TITLES = f"""
SELECT * EXCLUDE (strategy) FROM ({ALL_STRATEGY_TITLES}) WHERE strategy = 'least_misery'
"""

BORDA_TITLES = f"""
SELECT * EXCLUDE (strategy) FROM ({ALL_STRATEGY_TITLES}) WHERE strategy = 'borda_count'
"""

MEMBER_REQUEST_ANSWERS = f"""
WITH {CANDIDATES},
requests AS (
    SELECT DISTINCT request_id AS group_id, user_ids, strategy, n_items
    FROM rec_requests WHERE model_name = 'member'),
parties AS (
    SELECT DISTINCT group_id, user_id, list_position(user_ids, user_id) AS member_pos
    FROM (SELECT *, unnest(user_ids) AS user_id FROM requests) WHERE user_id IS NOT NULL),
user_estimates AS (
    SELECT p.*, {ESTIMATE} AS est
    FROM (SELECT * FROM (SELECT DISTINCT user_id FROM parties), candidates) p {MEMBER_MODEL}),
estimates AS (SELECT * FROM parties JOIN user_estimates USING (user_id)),
{STRATEGY_LISTS}
SELECT group_id AS request_id, rank, movie_id, title, score
FROM requests JOIN rankings USING (group_id, strategy) JOIN movies USING (movie_id)
WHERE rank <= n_items QUALIFY rank = min(rank) OVER (PARTITION BY group_id, movie_id)
"""

PERSONAL_LISTS = f"""
WITH {CANDIDATES},
raters AS (SELECT DISTINCT user_id FROM ratings WHERE user_id IS NOT NULL),
scores AS (
    SELECT p.*, {ESTIMATE} AS score FROM (SELECT * FROM raters, candidates) p {MEMBER_MODEL})
SELECT user_id, CAST(row_number() OVER (
        PARTITION BY user_id ORDER BY score DESC, movie_id) AS INTEGER) AS rank,
    movie_id, score
FROM scores QUALIFY rank <= 10
"""

UNSEEN_TITLES = f"""
WITH {CANDIDATES}, {MEMBER_ESTIMATES},
scores AS (SELECT group_id, movie_id, avg(est) AS score FROM estimates GROUP BY ALL)
SELECT group_id, {RANK_IN_GROUP} AS rank, movie_id, title, score
FROM scores JOIN movies USING (movie_id)
ANTI JOIN (SELECT * FROM ratings JOIN user_groups USING (user_id)) USING (group_id, movie_id)
QUALIFY rank <= 10
"""

GENRE_TITLES = f"""
WITH {CANDIDATES}, {GROUP_ESTIMATES},
shelves AS (SELECT DISTINCT movie_id, title, unnest(string_split(genres, '|')) AS genre FROM movies)
SELECT group_id, genre, CAST(row_number() OVER (
        PARTITION BY group_id, genre ORDER BY score DESC, movie_id) AS INTEGER) AS rank,
    movie_id, title, score
FROM group_estimates JOIN shelves USING (movie_id) WHERE genre <> '' QUALIFY rank <= 3
"""

MOST_VOTED_LISTS = f"""
WITH {CANDIDATES}, {MEMBER_ESTIMATES},
ballots AS (
    SELECT * FROM estimates
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY est DESC, movie_id) <= 10)
SELECT group_id, {RANK_IN_GROUP} AS rank, movie_id, score AS votes
FROM (SELECT group_id, movie_id, count(*) AS score FROM ballots GROUP BY ALL) QUALIFY rank <= 10
"""

ROUND_ROBIN_LISTS = f"""
WITH RECURSIVE {CANDIDATES}, {MEMBER_ESTIMATES},
seats AS (
    SELECT user_id, count(*) OVER (PARTITION BY group_id) AS n_seats,
        row_number() OVER (PARTITION BY group_id ORDER BY member_pos, user_id) - 1 AS seat
    FROM user_groups),
wishes AS MATERIALIZED (SELECT * FROM estimates JOIN seats USING (user_id)),
turns(group_id, rank, user_id, movie_id, score, taken) AS (
    SELECT DISTINCT group_id, 0, NULL::BIGINT, NULL::BIGINT, NULL::DOUBLE, []::BIGINT[]
    FROM user_groups
    UNION ALL
    SELECT t.group_id, t.rank + 1, w.user_id, w.movie_id, w.est, list_append(taken, w.movie_id)
    FROM turns t JOIN wishes w ON w.group_id = t.group_id AND w.seat = t.rank % w.n_seats
    WHERE t.rank < 10 AND NOT list_contains(taken, w.movie_id)
    QUALIFY row_number() OVER (PARTITION BY t.group_id ORDER BY w.est DESC, w.movie_id) = 1)
SELECT * EXCLUDE (taken) FROM turns WHERE rank > 0
"""

FALLBACK_TITLES = f"""
WITH {CANDIDATES}, {GROUP_ESTIMATES}, {GROUP_MODEL_LISTS}, {MEMBER_ESTIMATES}, {AVERAGE_LISTS},
served AS (
    SELECT *, 'group_model' AS approach
    FROM group_model_lists SEMI JOIN group_factors USING (group_id)
    UNION ALL
    SELECT *, 'average' FROM average_lists ANTI JOIN group_factors USING (group_id))
SELECT group_id, rank, approach, movie_id, title, score FROM served JOIN movies USING (movie_id)
"""

BIAS_MODEL_TITLES = f"""
WITH {CANDIDATES}, {VALID_RATINGS}, {DAMPED_BIASES},
scores AS (
    SELECT group_id, movie_id, round(min(least(5, greatest(0.5,
        global_mean + coalesce(u.bias, 0) + coalesce(m.bias, 0)))), 9) AS score
    FROM (SELECT * FROM user_groups, candidates, overall)
    LEFT JOIN user_biases u USING (user_id) LEFT JOIN movie_biases m USING (movie_id)
    GROUP BY group_id, movie_id),
lists AS (SELECT *, {RANK_IN_GROUP} AS rank FROM scores QUALIFY rank <= 10)
SELECT group_id, rank, movie_id, title, score FROM lists JOIN movies USING (movie_id)
"""

NEIGHBOUR_MODEL_TITLES = f"""
WITH {CANDIDATES}, {VALID_RATINGS},
means AS (SELECT user_id, movie_id, avg(rating) AS r FROM valid_ratings GROUP BY ALL),
gaps AS (
    SELECT a.movie_id, b.movie_id AS other, count(*) AS n, sum(a.r - b.r) AS gap
    FROM means a JOIN means b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id GROUP BY ALL),
shifted AS (
    SELECT user_id, gaps.movie_id, sum(n * r + gap) / sum(n) AS est
    FROM means JOIN gaps ON other = means.movie_id GROUP BY ALL),
habits AS (SELECT user_id, avg(r) AS usual FROM means GROUP BY user_id),
scores AS (
    SELECT group_id, movie_id, round(min(least(5, greatest(0.5,
        coalesce(est, usual, (SELECT avg(r) FROM means))))), 9) AS score
    FROM (SELECT * FROM user_groups, candidates)
    LEFT JOIN shifted USING (user_id, movie_id) LEFT JOIN habits USING (user_id)
    GROUP BY group_id, movie_id),
lists AS (SELECT *, {RANK_IN_GROUP} AS rank FROM scores QUALIFY rank <= 10)
SELECT group_id, rank, movie_id, title, score FROM lists JOIN movies USING (movie_id)
"""

VOTES_PER_PICK = f"""
WITH {VALID_UPDATES},
picks AS (
    SELECT request_id, rank, group_id, movie_id, made_at FROM ({GROUP_REQUEST_ANSWERS})
    JOIN (SELECT DISTINCT request_id, epoch_us(requested_at) AS made_at FROM rec_requests)
        USING (request_id)),
votes AS (SELECT DISTINCT user_id, movie_id, rating, rated_at FROM valid_updates),
credited AS (
    SELECT request_id, rank, rating
    FROM votes JOIN user_groups USING (user_id) JOIN picks USING (group_id, movie_id)
    WHERE CAST(rated_at AS HUGEINT) * 1000000 - made_at BETWEEN 0 AND 604800000000
    QUALIFY row_number() OVER (
        PARTITION BY user_id, movie_id, rating, rated_at
        ORDER BY made_at DESC, request_id DESC) = 1)
SELECT request_id, rank, group_id, movie_id, count(rating) AS n_votes, avg(rating) AS mean_rating
FROM picks LEFT JOIN credited USING (request_id, rank) GROUP BY ALL
"""

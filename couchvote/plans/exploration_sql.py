"""Reference SQL for the exact jobs in ``exploration``."""

from couchvote.plans.shared_sql import VALID_RATINGS

GROUP_RATING_HISTORY = f"""
WITH {VALID_RATINGS}
SELECT group_id, user_id, movie_id, title, rating
FROM valid_ratings JOIN user_groups USING (user_id) JOIN movies USING (movie_id)
"""

GROUP_RATING_MATRIX = f"""
WITH cells AS (
    SELECT user_id, group_id, title, max(rating) AS cell
    FROM ({GROUP_RATING_HISTORY}) WHERE title IS NOT NULL GROUP BY ALL),
widths AS (SELECT group_id, count(DISTINCT title) AS n_columns FROM cells GROUP BY group_id)
SELECT user_id, group_id, list(title ORDER BY title) AS titles, list(cell ORDER BY title) AS stars,
    n_columns
FROM cells JOIN widths USING (group_id) GROUP BY user_id, group_id, n_columns
"""

FULL_RATING_MATRICES = f"""
WITH cells AS (
    SELECT user_id, group_id, title, max(rating) AS cell
    FROM ({GROUP_RATING_HISTORY}) WHERE title IS NOT NULL GROUP BY ALL),
headings AS (SELECT DISTINCT group_id, title FROM cells),
raters AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY group_id ORDER BY user_id) AS INTEGER) AS row_no
    FROM (SELECT DISTINCT group_id, user_id FROM cells))
SELECT group_id, row_no, user_id, NULL AS titles, list(cell ORDER BY title) AS stars
FROM raters JOIN headings USING (group_id) LEFT JOIN cells USING (group_id, user_id, title)
GROUP BY group_id, row_no, user_id
UNION ALL
SELECT group_id, 0, NULL, list(title ORDER BY title), NULL FROM headings GROUP BY group_id
"""

TOP_RATED_PER_MEMBER = f"""
WITH best AS (
    SELECT user_id, group_id, movie_id, title, max(rating) AS rating
    FROM ({GROUP_RATING_HISTORY}) GROUP BY ALL)
SELECT user_id, CAST(row_number() OVER (
        PARTITION BY user_id ORDER BY rating DESC, movie_id) AS INTEGER) AS rank,
    group_id, movie_id, title, rating
FROM best QUALIFY rank <= 5
"""

GROUP_PROFILES = f"""
WITH {VALID_RATINGS}
SELECT group_id, movie_id, avg(rating) AS rating, count(*) AS n_ratings,
    count(DISTINCT user_id) AS n_raters
FROM valid_ratings JOIN user_groups USING (user_id) GROUP BY group_id, movie_id
"""

CANDIDATE_MOVIES = """
SELECT r.movie_id, count(*) AS n_rows, count(DISTINCT user_id) AS n_users,
    m.movie_id IS NOT NULL AS is_listed, title
FROM ratings r LEFT JOIN movies m ON m.movie_id = r.movie_id
WHERE r.movie_id IS NOT NULL GROUP BY ALL
"""

RATING_AUDIT = """
WITH both_tables AS (
    SELECT 'ratings' AS source_table, user_id, movie_id, rating, true AS is_row FROM ratings
    UNION ALL
    SELECT 'rating_updates', user_id, movie_id, rating, true FROM rating_updates),
counts AS (
    SELECT source_table, count(is_row) AS "all",
        count(is_row) FILTER (user_id IS NULL) AS null_user,
        count(is_row) FILTER (movie_id IS NULL) AS null_movie,
        count(is_row) FILTER (rating IS NULL OR isnan(rating)) AS missing_rating,
        count(is_row) FILTER (NOT isnan(rating) AND rating NOT BETWEEN 0.5 AND 5) AS off_scale,
        count(is_row) FILTER (rating BETWEEN 0.5 AND 5 AND rating * 2 <> floor(rating * 2))
            AS off_step,
        count(is_row) FILTER (user_id IS NOT NULL AND movie_id IS NOT NULL)
            - count(DISTINCT (user_id, movie_id))
                FILTER (user_id IS NOT NULL AND movie_id IS NOT NULL) AS repeated_pair,
        count(user_id) FILTER (user_id NOT IN (SELECT user_id FROM user_groups)) AS ungrouped_user,
        count(movie_id) FILTER (movie_id NOT IN (SELECT movie_id FROM movies)) AS unlisted_movie
    FROM (VALUES ('ratings'), ('rating_updates')) AS names(source_table)
    LEFT JOIN both_tables USING (source_table) GROUP BY source_table)
SELECT * FROM counts UNPIVOT (n_rows FOR check_name IN ("all", null_user, null_movie,
    missing_rating, off_scale, off_step, repeated_pair, ungrouped_user, unlisted_movie))
"""

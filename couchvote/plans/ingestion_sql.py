"""Reference SQL for the jobs in ``ingestion``."""

from couchvote.plans.shared_sql import ID_FIELD, RATING_LINES, RECORDS

_TEXT_FIELD = '("(?:[^"]|"")*"|[^",]*)'
_MOVIE_LINE = f"^{ID_FIELD},{_TEXT_FIELD},{_TEXT_FIELD}$"

ACCEPTED_RATINGS = f"""
WITH {RATING_LINES}
SELECT file_name, user_id, movie_id, rating, rated_at FROM rating_lines WHERE is_accepted
"""

MERGED_CATALOG = f"""
WITH {RECORDS},
fields AS (
    SELECT line_id, [
        nullif(CASE WHEN text LIKE '"%' THEN replace(text[2:-2], '""', '"') ELSE text END, '')
        FOR text IN [
            regexp_extract(record, '{_MOVIE_LINE}', 1),
            regexp_extract(record, '{_MOVIE_LINE}', 2),
            regexp_extract(record, '{_MOVIE_LINE}', 3)]] AS field
    FROM records WHERE file_kind = 'movies'),
winners AS (
    SELECT CAST(field[1] AS BIGINT) AS movie_id, field[2] AS title, field[3] AS genres
    FROM fields WHERE field[2] IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY line_id DESC) = 1)
SELECT *, CASE WHEN movie_id IN (SELECT movie_id FROM movies) THEN 'updated' ELSE 'inserted' END
    AS change_kind
FROM winners
UNION ALL
SELECT *, 'kept' FROM movies ANTI JOIN winners USING (movie_id)
"""

MERGED_MAPPING = f"""
WITH {RECORDS},
accepted AS (
    SELECT line_id, string_split(replace(record, '"', ''), ',') AS field FROM records
    WHERE file_kind = 'mapping' AND regexp_full_match(record, '{ID_FIELD},{ID_FIELD}')),
winners AS (
    SELECT CAST(field[1] AS BIGINT) AS user_id,
        arg_max(CAST(field[2] AS BIGINT), line_id) AS group_id
    FROM accepted GROUP BY user_id)
SELECT user_id, coalesce(w.group_id, g.group_id) AS group_id, g.group_id AS previous_group_id,
    CASE WHEN g.group_id IS NULL THEN 'added' WHEN w.group_id <> g.group_id THEN 'moved'
        ELSE 'kept' END AS change_kind
FROM user_groups g FULL JOIN winners w USING (user_id)
"""

"""Common table expressions (CTEs) shared by the jobs' reference SQL, in the DuckDB dialect.

The queries compute results by brute force over views named after the input tables. They serve as
documentation and test oracles, and are not meant to run at scale. Range checks exclude NaN
explicitly because DuckDB may evaluate them from Parquet statistics, which ignore NaN.
"""

_IS_VALID = """user_id IS NOT NULL AND movie_id IS NOT NULL
        AND rating BETWEEN 0.5 AND 5 AND NOT isnan(rating)"""

VALID_RATINGS = f"valid_ratings AS (SELECT * FROM ratings WHERE {_IS_VALID})"

VALID_UPDATES = f"valid_updates AS (SELECT * FROM rating_updates WHERE {_IS_VALID})"

CANDIDATES = (
    "candidates AS (SELECT DISTINCT movie_id FROM ratings WHERE movie_id IS NOT NULL)"
)

# Estimate of model `s` from the factor rows `own` (user or group) and `m` (movie).
# Either row may be missing.
ESTIMATE = """least(5, greatest(0.5, s.global_mean + coalesce(own.bias, 0) + coalesce(m.bias, 0)
        + coalesce(list_dot_product(own.factors, m.factors), 0)))"""

# Join the input rows `p` to the model tables that ESTIMATE references.
MEMBER_MODEL = """JOIN saved_models s ON s.model_name = 'member'
    LEFT JOIN user_factors own ON own.user_id = p.user_id
    LEFT JOIN movie_factors m ON m.movie_id = p.movie_id AND m.model_name = 'member'"""

GROUP_MODEL = """JOIN saved_models s ON s.model_name = 'group'
    LEFT JOIN group_factors own ON own.group_id = p.group_id
    LEFT JOIN movie_factors m ON m.movie_id = p.movie_id AND m.model_name = 'group'"""

SCORED_UPDATES = f"""{VALID_UPDATES},
scored_updates AS (
    SELECT p.*, {ESTIMATE} AS est,
        own.bias IS NOT NULL AS user_known, m.bias IS NOT NULL AS movie_known
    FROM valid_updates p {MEMBER_MODEL})"""

DELIVERED_ESTIMATES = """estimates AS (
    SELECT * FROM member_predictions JOIN user_groups USING (user_id)
    WHERE est BETWEEN 0.5 AND 5 AND NOT isnan(est))"""

# Requires CANDIDATES.
MEMBER_ESTIMATES = f"""estimates AS (
    SELECT p.*, {ESTIMATE} AS est
    FROM (SELECT * FROM user_groups, candidates) p {MEMBER_MODEL})"""

# Requires CANDIDATES.
GROUP_ESTIMATES = f"""group_estimates AS (
    SELECT p.*, {ESTIMATE} AS score
    FROM (SELECT * FROM (SELECT DISTINCT group_id FROM user_groups), candidates) p
    {GROUP_MODEL})"""

# Rank within each group by descending score, breaking ties by movie_id.
RANK_IN_GROUP = "CAST(row_number() OVER (PARTITION BY group_id ORDER BY score DESC, movie_id) AS INTEGER)"

# Requires GROUP_ESTIMATES.
GROUP_MODEL_LISTS = f"""group_model_lists AS (
    SELECT group_id, {RANK_IN_GROUP} AS rank, movie_id, score
    FROM group_estimates QUALIFY rank <= 10)"""

# Requires an `estimates` CTE.
AVERAGE_LISTS = f"""average_lists AS (
    SELECT group_id, {RANK_IN_GROUP} AS rank, movie_id, score
    FROM (SELECT group_id, movie_id, avg(est) AS score FROM estimates GROUP BY ALL)
    QUALIFY rank <= 10)"""

# Requires an `estimates` CTE. `rankings` holds the full rankings and `lists` the top 10 of each.
STRATEGY_LISTS = """with_points AS (
    SELECT *, rank() OVER (PARTITION BY group_id, user_id ORDER BY est)
        + (count(*) OVER (PARTITION BY group_id, user_id, est) - 1) / 2 AS points
    FROM estimates),
merged AS (
    SELECT group_id, movie_id, avg(est) AS average, sum(est) AS additive_utilitarian,
        round(sum(ln(est)), 9) AS multiplicative, min(est) AS least_misery,
        CAST(count(*) AS DOUBLE) AS highest_frequency, sum(points) AS borda_count
    FROM with_points GROUP BY group_id, movie_id),
favourites AS (
    SELECT * FROM estimates
    QUALIFY row_number() OVER (PARTITION BY group_id, user_id ORDER BY est DESC, movie_id) = 1),
fair_picks AS (
    SELECT group_id, CAST(row_number() OVER (
            PARTITION BY group_id ORDER BY member_pos, user_id) AS INTEGER) AS rank,
        user_id, movie_id, est AS score
    FROM favourites),
rankings AS (
    SELECT group_id, strategy, CAST(row_number() OVER (
            PARTITION BY group_id, strategy ORDER BY score DESC, movie_id) AS INTEGER) AS rank,
        movie_id, score
    FROM merged UNPIVOT (score FOR strategy IN (average, additive_utilitarian, multiplicative,
        least_misery, highest_frequency, borda_count))
    UNION ALL
    SELECT group_id, 'fairness', rank, movie_id, score FROM fair_picks),
lists AS (SELECT * FROM rankings WHERE rank <= 10)"""

# Requires STRATEGY_LISTS. `found` holds the first occurrence of each relevant movie in each list.
HITS = """strategies(strategy) AS (
    VALUES ('average'), ('additive_utilitarian'), ('multiplicative'), ('least_misery'),
        ('highest_frequency'), ('borda_count'), ('fairness')),
sizes AS (SELECT group_id, count(*) AS n_members FROM user_groups GROUP BY group_id),
relevant AS (
    SELECT group_id, movie_id, count(*) AS n_liked FROM estimates
    WHERE rating >= 3 AND NOT isnan(rating) GROUP BY group_id, movie_id HAVING count(*) >= 2),
wanted AS (SELECT group_id, count(*) AS n_relevant FROM relevant GROUP BY group_id),
entries AS (SELECT group_id, strategy, movie_id, min(rank) AS rank FROM lists GROUP BY ALL),
found AS (SELECT * FROM entries SEMI JOIN relevant USING (group_id, movie_id))"""

# Requires HITS.
PRECISION_PER_STRATEGY = """precisions AS (
    SELECT strategy, count(movie_id) AS hits, (SELECT count(*) FROM sizes) AS n_groups,
        count(movie_id) / (SELECT nullif(10 * count(*), 0) FROM sizes) AS precision_at_k
    FROM strategies LEFT JOIN found USING (strategy) GROUP BY strategy)"""

# Requires VALID_RATINGS.
DAMPED_BIASES = """overall AS (SELECT avg(rating) AS global_mean FROM valid_ratings),
movie_biases AS (
    SELECT movie_id, count(*) AS n_ratings, sum(rating - global_mean) / (25 + count(*)) AS bias
    FROM valid_ratings, overall GROUP BY movie_id),
user_biases AS (
    SELECT user_id, count(*) AS n_ratings,
        sum(rating - global_mean - m.bias) / (10 + count(*)) AS bias
    FROM valid_ratings JOIN movie_biases m USING (movie_id), overall GROUP BY user_id)"""

RECORDS = r"""records AS (
    SELECT *, regexp_replace(line_text, '\r\z', '') AS record FROM csv_lines WHERE line_no <> 1)"""

# Regex for an optionally quoted CSV id field.
ID_FIELD = '([0-9]{1,18}|"[0-9]{1,18}")'

_RATING_FIELD = r'([0-9]+(\.[0-9]+)?|"[0-9]+(\.[0-9]+)?")'

RATING_LINES = f"""{RECORDS},
rating_lines AS (
    SELECT file_name, TRY_CAST(field[1] AS BIGINT) AS user_id,
        TRY_CAST(field[2] AS BIGINT) AS movie_id, TRY_CAST(field[3] AS DOUBLE) AS rating,
        TRY_CAST(field[4] AS BIGINT) AS rated_at,
        coalesce(
            regexp_full_match(record, '{ID_FIELD},{ID_FIELD},{_RATING_FIELD},({ID_FIELD}|""|)')
            AND rating BETWEEN 0.5 AND 5, false) AS is_accepted
    FROM (SELECT *, string_split(replace(record, '"', ''), ',') AS field FROM records)
    WHERE file_kind = 'ratings')"""

# Rank ratings per user and movie, latest first. Deduplication keeps rank 1.
RATING_RECENCY_RANK = """row_number() OVER (
        PARTITION BY user_id, movie_id ORDER BY rated_at DESC NULLS LAST, rating DESC)"""

"""Reference SQL for the jobs in ``fitting`` that have a closed-form result."""

from couchvote.plans.shared_sql import DAMPED_BIASES, VALID_RATINGS

DAMPED_BIAS_TABLE = f"""
WITH {VALID_RATINGS}, {DAMPED_BIASES}
SELECT 'user' AS side, user_id AS id, n_ratings, bias, global_mean FROM user_biases, overall
UNION ALL
SELECT 'movie', movie_id, n_ratings, bias, global_mean FROM movie_biases, overall
"""

SAVED_MODEL_VECTORS = """
WITH vectors AS (
    SELECT 'member' AS model_name, 'user' AS side, user_id AS id, bias, factors FROM user_factors
    UNION ALL
    SELECT 'group', 'group', group_id, bias, factors FROM group_factors
    UNION ALL
    SELECT model_name, 'movie', movie_id, bias, factors FROM movie_factors)
SELECT vectors.*, global_mean FROM vectors JOIN saved_models USING (model_name)
"""

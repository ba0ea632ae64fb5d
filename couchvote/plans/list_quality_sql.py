"""Reference SQL for the exact jobs in ``list_quality``."""

from couchvote.plans.shared_sql import (
    DELIVERED_ESTIMATES,
    HITS,
    PRECISION_PER_STRATEGY,
    STRATEGY_LISTS,
)

_WITH_HITS = f"WITH {DELIVERED_ESTIMATES}, {STRATEGY_LISTS}, {HITS}"

RELEVANT_MOVIES = f"{_WITH_HITS} SELECT * FROM relevant"

STRATEGY_PRECISION = f"{_WITH_HITS}, {PRECISION_PER_STRATEGY} SELECT * FROM precisions"

HITS_PER_GROUP = f"""
{_WITH_HITS}
SELECT group_id, strategy, n_members, coalesce(n_relevant, 0) AS n_relevant,
    coalesce(list(movie_id ORDER BY movie_id) FILTER (movie_id IS NOT NULL), []) AS hit_movies,
    count(movie_id) / 10 AS precision_at_k
FROM (SELECT * FROM sizes, strategies)
LEFT JOIN wanted USING (group_id) LEFT JOIN found USING (group_id, strategy)
GROUP BY group_id, strategy, n_members, wanted.n_relevant
"""

PRECISION_SWEEP = f"""
{_WITH_HITS},
thresholds AS (SELECT CAST(unnest([3.0, 3.5, 4.0]) AS DOUBLE) AS threshold),
settings AS (
    SELECT * FROM strategies, (SELECT unnest([1, 3, 5, 10]) AS k), thresholds,
        (SELECT unnest([1, 2, 3]) AS min_ratings)),
likes AS (
    SELECT group_id, movie_id, threshold, count(*) AS n_liked FROM estimates, thresholds
    WHERE rating >= threshold AND NOT isnan(rating) GROUP BY ALL)
SELECT s.*, count(e.movie_id) AS hits,
    count(e.movie_id) / (k * (SELECT count(*) FROM sizes)) AS precision_at_k
FROM settings s LEFT JOIN (SELECT * FROM entries JOIN likes USING (group_id, movie_id)) e
    ON e.strategy = s.strategy AND e.threshold = s.threshold
    AND e.rank <= s.k AND e.n_liked >= s.min_ratings
GROUP BY s.strategy, s.k, s.threshold, s.min_ratings
"""

RANKING_QUALITY = f"""
{_WITH_HITS},
per_group AS (
    SELECT group_id, strategy, count(rank) / n_relevant AS recall,
        coalesce(1 / min(rank), 0) AS mrr,
        coalesce(sum(1 / log2(rank + 1)), 0)
            / list_sum([1 / log2(i + 1) FOR i IN range(1, least(10, n_relevant) + 1)]) AS ndcg
    FROM (SELECT * FROM wanted, strategies) LEFT JOIN found USING (group_id, strategy)
    GROUP BY group_id, strategy, n_relevant)
SELECT strategy, count(group_id) AS n_groups, avg(recall) AS recall, avg(mrr) AS mrr,
    avg(ndcg) AS ndcg
FROM strategies LEFT JOIN per_group USING (strategy) GROUP BY strategy
"""

LIST_OVERLAP = f"""
{_WITH_HITS},
sets AS (
    SELECT group_id, strategy, list(movie_id ORDER BY rank) AS picks FROM entries GROUP BY ALL)
SELECT x.strategy AS strategy_a, y.strategy AS strategy_b, count(a.group_id) AS n_groups,
    avg(len(list_intersect(a.picks, b.picks)) / len(list_distinct(a.picks || b.picks)))
        AS mean_jaccard,
    count(*) FILTER (a.picks[1] = b.picks[1]) AS n_same_first
FROM strategies x JOIN strategies y ON x.strategy < y.strategy
LEFT JOIN sets a ON a.strategy = x.strategy
LEFT JOIN sets b ON b.strategy = y.strategy AND b.group_id = a.group_id
GROUP BY x.strategy, y.strategy
"""

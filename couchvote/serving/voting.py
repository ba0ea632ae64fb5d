"""Build group recommendations from each member's individual top-N list."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from couchvote.defaults import TOP_N
from couchvote.operators.ranking import order_by_score_desc, top_n
from couchvote.operators.strategies import get_first_members
from couchvote.serving.recommender import Recommender


def rank_by_votes(
    recommender: Recommender, members: DataFrame, n: int = TOP_N
) -> DataFrame:
    """Return ``group_id, rank, movie_id, votes``, with one vote per movie in a member's top ``n``."""
    member_top_n = recommender.best_movies(members.select("group_id", "user_id"), n)
    vote_counts = member_top_n.groupBy("group_id", "movie_id").agg(
        F.count("*").alias("votes")
    )
    ranked = top_n(vote_counts, ["group_id"], order_by_score_desc("votes"), n)
    return ranked.select("group_id", "rank", "movie_id", "votes")


def select_round_robin(
    recommender: Recommender, members: DataFrame, n: int = TOP_N
) -> DataFrame:
    """Select ``n`` movies per group by taking each member's best unselected movie in turn.

    Only the first ``n`` members get a turn and only their top ``n`` movies are considered, so a
    group of any size needs at most ``n * n`` preferences.
    """
    first_members = get_first_members(members, n).select(
        "group_id", "user_id", F.col("rank").alias("seat")
    )
    preference_struct = F.struct("seat", "rank", "user_id", "movie_id", "score")
    preferences = (
        recommender.best_movies(first_members, n)
        .groupBy("group_id")
        .agg(
            F.sort_array(F.collect_list(preference_struct)).alias("wishes"),
            F.max("seat").alias("n_seats"),
        )
    )

    def append_next_pick(acc: Column, turn: Column) -> Column:
        def is_eligible(preference: Column) -> Column:
            is_selected = F.array_contains(acc["movie_id"], preference["movie_id"])
            return (preference["seat"] == turn % F.col("n_seats") + 1) & ~is_selected

        return F.concat(acc, F.slice(F.filter("wishes", is_eligible), 1, 1))

    picks = F.aggregate(
        F.sequence(F.lit(0), F.lit(n - 1)), F.slice("wishes", 1, 0), append_next_pick
    )
    return preferences.select(
        "group_id", F.posexplode(picks).alias("turn", "pick")
    ).select(
        "group_id",
        (F.col("turn") + 1).alias("rank"),
        "pick.user_id",
        "pick.movie_id",
        "pick.score",
    )

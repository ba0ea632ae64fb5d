"""Movie recommendation jobs. Unless stated otherwise, every rated movie is a candidate."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from couchvote.defaults import ATTRIBUTION_WINDOW_SECONDS, TOP_N, SCORE_DECIMALS
from couchvote.models.biases import fit_damped_biases
from couchvote.models.factor_model import BlockModel, PairModel
from couchvote.models.neighbours import fit_neighbours
from couchvote.operators.attribution import attribute_votes
from couchvote.operators.catalog import filter_movies_by_id, explode_genres, with_titles
from couchvote.operators.profiles import get_seen_movies, with_group_id
from couchvote.operators.skew import skew_aware_join
from couchvote.operators.strategies import (
    AVERAGE,
    BORDA_COUNT,
    LEAST_MISERY,
    STRATEGIES,
)
from couchvote.runtime import create_literal_df, materialize, resolve_output_dir
from couchvote.serving import requests, voting
from couchvote.serving.pruned import PrunedRecommender
from couchvote.serving.recommender import (
    FastRecommender,
    Recommender,
    create_recommender,
)
from couchvote.sources.inputs import Inputs
from couchvote.sources.stored import StoredTable


def _build_recommender(inputs: Inputs, model_name: str) -> Recommender:
    return create_recommender(inputs.model(model_name), inputs.candidates())


def _build_member_lists_with_titles(
    inputs: Inputs, members: DataFrame, strategies: Sequence[str], n: int
) -> DataFrame:
    lists = _build_recommender(inputs, "member").group_lists(members, strategies, n)
    return with_titles(lists, inputs.table("movies"))


def recommend_from_group_model(
    spark: SparkSession, data_dir: str, group_ids: Sequence[int] = (), n: int = TOP_N
) -> DataFrame:
    """Return the group model's top-N movies for ``group_ids``, or for all groups by default."""
    inputs = Inputs(spark, data_dir)
    groups = inputs.groups()
    if group_ids:
        groups = create_literal_df(spark, zip(set(group_ids)), "group_id bigint")
    return with_titles(
        _build_recommender(inputs, "group").best_movies(groups, n),
        inputs.table("movies"),
    )


def recommend_least_misery(
    spark: SparkSession, data_dir: str, n: int = TOP_N
) -> DataFrame:
    """Return each group's top-N movies by minimum member estimate."""
    inputs = Inputs(spark, data_dir)
    return _build_member_lists_with_titles(
        inputs, inputs.members(), [LEAST_MISERY], n
    ).drop("strategy")


def search_group_model_index(
    spark: SparkSession, data_dir: str, n: int = TOP_N
) -> DataFrame:
    """Return each group's top-N movies from the group model, using an index to prune candidates.

    Results are exact. In a large catalogue, only a small fraction of the movies is scored.
    """
    inputs = Inputs(spark, data_dir)
    recommender = PrunedRecommender(inputs.model("group"), inputs.candidates())
    return with_titles(
        recommender.search_best_movies(inputs.groups(), n).lists, inputs.table("movies")
    )


def search_least_misery(
    spark: SparkSession, data_dir: str, n: int = TOP_N
) -> DataFrame:
    """Return each group's exact least-misery top N, stopping early once the list cannot change."""
    inputs = Inputs(spark, data_dir)
    recommender = PrunedRecommender(inputs.model("member"), inputs.candidates())
    result = recommender.search_least_misery(inputs.members(), n)
    return with_titles(result.lists, inputs.table("movies"))


def recommend_borda_count(
    spark: SparkSession, data_dir: str, n: int = TOP_N
) -> DataFrame:
    """Return each group's top-N movies by Borda count over all candidates."""
    inputs = Inputs(spark, data_dir)
    return _build_member_lists_with_titles(
        inputs, inputs.members(), [BORDA_COUNT], n
    ).drop("strategy")


def recommend_all_strategies(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    strategies: Sequence[str] = STRATEGIES,
    n: int = TOP_N,
) -> DataFrame:
    """Overwrite ``<output>/lists`` with each group's top-N movies and titles per strategy."""
    inputs = Inputs(spark, data_dir)
    table = StoredTable(spark, f"{resolve_output_dir(spark, output)}/lists")
    table.replace(
        _build_member_lists_with_titles(inputs, inputs.members(), strategies, n)
    )
    return table.read()


def recommend_for_users(
    spark: SparkSession,
    data_dir: str,
    user_ids: Sequence[int],
    strategy: str = AVERAGE,
    n: int = TOP_N,
) -> DataFrame:
    """Recommend movies to an ad hoc group, taking the member order from ``user_ids``."""
    inputs = Inputs(spark, data_dir)
    rows = [
        (0, member_pos, user_id)
        for member_pos, user_id in enumerate(dict.fromkeys(user_ids))
    ]
    members = create_literal_df(
        spark, rows, "group_id bigint, member_pos int, user_id bigint"
    )
    lists = _build_member_lists_with_titles(inputs, members, [strategy], n)
    return lists.drop("group_id", "strategy").orderBy("rank")


def recommend_for_member_requests(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Serve all member model requests and write the rejected ones to ``<output>/refused``."""
    inputs = Inputs(spark, data_dir)
    validated = requests.validate_member_requests(inputs.table("rec_requests"))
    StoredTable(spark, f"{resolve_output_dir(spark, output)}/refused").replace(
        requests.refused(validated)
    )
    recommender = _build_recommender(inputs, "member")
    return requests.answer_member_requests(
        validated, recommender, inputs.table("movies")
    )


def attribute_votes_to_requests(
    spark: SparkSession, data_dir: str, seconds: int = ATTRIBUTION_WINDOW_SECONDS
) -> DataFrame:
    """Compute the vote count and mean rating per recommendation within the attribution window.

    Votes are deduplicated and attributed to the group's latest request that recommended the movie.
    """
    inputs = Inputs(spark, data_dir)
    validated = requests.validate_group_requests(
        inputs.table("rec_requests"), "requested_at"
    ).distinct()
    valid_requests = validated.filter("reason IS NULL").drop("reason")
    lists = _build_recommender(inputs, "group").best_movies(
        valid_requests, F.col("n_items")
    )
    recommendations = with_titles(lists, inputs.table("movies")).drop(
        "n_items", "title", "score"
    )
    updates = inputs.valid_ratings("rating_updates").filter("rated_at IS NOT NULL")
    votes = with_group_id(updates.drop("batch_no").distinct(), inputs.members())
    attributed = attribute_votes(materialize(recommendations), votes, seconds)
    return attributed.select(
        "request_id", "rank", "group_id", "movie_id", "n_votes", "mean_rating"
    )


def recommend_per_user(spark: SparkSession, data_dir: str, n: int = TOP_N) -> DataFrame:
    """Return the member model's top-N movies for each user who has rated a movie."""
    inputs = Inputs(spark, data_dir)
    return _build_recommender(inputs, "member").best_movies(inputs.raters(), n)


def recommend_unseen_movies(
    spark: SparkSession, data_dir: str, strategy: str = AVERAGE, n: int = TOP_N
) -> DataFrame:
    """Return each group's top-N catalogue movies, excluding those any member has rated."""
    inputs = Inputs(spark, data_dir)
    movies = inputs.table("movies")
    members = inputs.members()
    recommender = create_recommender(
        inputs.model("member"), filter_movies_by_id(movies, inputs.candidates())
    )
    seen = get_seen_movies(inputs.table("ratings"), members)
    return with_titles(
        recommender.group_lists(members, strategy, n, seen=seen), movies
    ).drop("strategy")


def recommend_by_genre(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Return the group model's top-N movies per group and genre."""
    inputs = Inputs(spark, data_dir)
    movies = inputs.table("movies")
    genre_candidates = explode_genres(
        filter_movies_by_id(movies, inputs.candidates())
    ).withColumnRenamed("genre", "shelf")
    lists = create_recommender(inputs.model("group"), genre_candidates).best_movies(
        inputs.groups(), n
    )
    return with_titles(lists.withColumnRenamed("shelf", "genre"), movies)


def recommend_by_member_votes(
    spark: SparkSession, data_dir: str, n: int = TOP_N
) -> DataFrame:
    """Recommend the movies that appear most often in the top-N lists of a group's members."""
    inputs = Inputs(spark, data_dir)
    return voting.rank_by_votes(
        _build_recommender(inputs, "member"), inputs.members(), n
    )


def recommend_round_robin(
    spark: SparkSession, data_dir: str, n: int = TOP_N
) -> DataFrame:
    """Select ``n`` distinct movies per group by round-robin over its members' rankings."""
    inputs = Inputs(spark, data_dir)
    return voting.select_round_robin(
        _build_recommender(inputs, "member"), inputs.members(), n
    )


def recommend_with_fallback(
    spark: SparkSession, data_dir: str, n: int = TOP_N
) -> DataFrame:
    """Recommend from the group model, falling back to the member average for cold-start groups."""
    inputs = Inputs(spark, data_dir)
    groups = inputs.groups()
    known_groups = inputs.table("group_factors").select("group_id")
    candidates = materialize(inputs.candidates())
    group_recommender = create_recommender(inputs.model("group"), candidates)
    member_recommender = create_recommender(inputs.model("member"), candidates)
    group_model_lists = group_recommender.best_movies(
        groups.join(known_groups, "group_id", "left_semi"), n
    )
    cold_start_members = skew_aware_join(
        inputs.members(), known_groups, "group_id", "left_anti"
    )
    average_lists = member_recommender.group_lists(cold_start_members, AVERAGE, n)
    lists = group_model_lists.withColumn("strategy", F.lit("group_model")).unionByName(
        average_lists
    )
    columns = [
        "group_id",
        "rank",
        F.col("strategy").alias("approach"),
        "movie_id",
        "score",
    ]
    return with_titles(lists.select(columns), inputs.table("movies"))


def recommend_with(
    model: BlockModel | PairModel, inputs: Inputs, strategy: str, n: int = TOP_N
) -> DataFrame:
    """Return each group's top-N movies for a strategy, using any model that scores user-movie pairs."""
    recommender = create_recommender(model, inputs.candidates(), SCORE_DECIMALS)
    lists = recommender.group_lists(inputs.members(), strategy, n)
    return with_titles(lists, inputs.table("movies")).drop("strategy")


def recommend_from_bias_model(
    spark: SparkSession, data_dir: str, strategy: str = LEAST_MISERY, n: int = TOP_N
) -> DataFrame:
    """Fit a bias-only baseline and recommend from it. No saved model is required."""
    inputs = Inputs(spark, data_dir)
    return recommend_with(
        fit_damped_biases(inputs.valid_ratings()), inputs, strategy, n
    )


def recommend_from_neighbour_model(
    spark: SparkSession, data_dir: str, strategy: str = LEAST_MISERY, n: int = TOP_N
) -> DataFrame:
    """Recommend from item-item rating differences (Slope One), without biases or latent factors."""
    inputs = Inputs(spark, data_dir)
    return recommend_with(fit_neighbours(inputs.valid_ratings()), inputs, strategy, n)


def approx_average_recommendations(
    spark: SparkSession, data_dir: str, n: int = TOP_N
) -> DataFrame:
    """Approximate the top N by mean estimate, scoring members only on shortlisted movies."""
    inputs = Inputs(spark, data_dir)
    recommender = FastRecommender(inputs.model("member"), inputs.candidates())
    return recommender.group_lists(inputs.members(), AVERAGE, n).drop("strategy")


def approx_borda_recommendations(
    spark: SparkSession, data_dir: str, n: int = TOP_N
) -> DataFrame:
    """Approximate the Borda top N without sorting, normalising scores by the maximum points."""
    inputs = Inputs(spark, data_dir)
    recommender = FastRecommender(inputs.model("member"), inputs.candidates())
    max_points = F.col("count") * recommender.tiles.n_candidates
    return (
        recommender.group_lists(inputs.members(), BORDA_COUNT, n)
        .join(inputs.members().groupBy("group_id").count(), "group_id")
        .select(
            "group_id", "rank", "movie_id", (F.col("score") / max_points).alias("score")
        )
    )

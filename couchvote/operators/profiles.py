"""Rating profiles, histories, matrices and rosters for groups and their members."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from couchvote.operators.ranking import order_by_score_desc, with_row_number, top_n
from couchvote.operators.skew import skew_aware_join
from couchvote.runtime import materialize, get_task_count


def with_group_id(
    ratings: DataFrame, members: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add each user's ``group_id``; users without a group are dropped unless ``how`` is left."""
    return skew_aware_join(
        ratings, members.select("user_id", "group_id"), "user_id", how
    )


def filter_by_users(df: DataFrame, users: DataFrame) -> DataFrame:
    """Filter ratings or predictions to the given users, for example the members of one group."""
    return skew_aware_join(df, users.select("user_id"), "user_id", "left_semi")


def build_group_profiles(ratings: DataFrame, members: DataFrame) -> DataFrame:
    """Aggregate each group into a pseudo-user with its members' mean ``rating`` per movie.

    Also returns the rating count, ``n_ratings``, and the distinct user count, ``n_raters``.
    """
    return (
        with_group_id(ratings, members)
        .groupBy("group_id", "movie_id")
        .agg(
            F.avg("rating").alias("rating"),
            F.count("*").alias("n_ratings"),
            F.count_distinct("user_id").alias("n_raters"),
        )
    )


def compute_group_means(ratings: DataFrame, members: DataFrame) -> DataFrame:
    """Return ``build_group_profiles`` without the counts, for model training and evaluation."""
    return build_group_profiles(ratings, members).select(
        "group_id", "movie_id", "rating"
    )


def get_seen_movies(ratings: DataFrame, members: DataFrame) -> DataFrame:
    """Return ``group_id, movie_id`` for every member row, whatever its rating; keeps duplicates."""
    user_movies = ratings.select("user_id", "movie_id").filter(
        F.col("movie_id").isNotNull()
    )
    return with_group_id(user_movies, members).select("group_id", "movie_id")


def get_history_with_titles(
    ratings: DataFrame, members: DataFrame, movies: DataFrame
) -> DataFrame:
    """Return member ratings of catalog movies as ``group_id, user_id, movie_id, title, rating``."""
    history = skew_aware_join(
        with_group_id(ratings, members), movies, "movie_id", like=ratings
    )
    return history.select("group_id", "user_id", "movie_id", "title", "rating")


def _get_max_ratings(ratings: DataFrame, members: DataFrame) -> DataFrame:
    """Return each member's highest rating per movie, partitioned by user.

    Ratings are deduplicated first, so no user has more rows than there are movies.
    """
    max_ratings = ratings.groupBy("user_id", "movie_id").agg(
        F.max("rating").alias("rating")
    )
    partitioned = max_ratings.repartition(
        get_task_count(ratings.sparkSession), "user_id"
    )
    return partitioned.join(members.select("user_id", "group_id"), "user_id")


def get_top_rated_movies(
    ratings: DataFrame, members: DataFrame, movies: DataFrame, n: int
) -> DataFrame:
    """Return each member's top ``n`` catalog movies, ranked by their highest rating of each."""
    catalog_ratings = skew_aware_join(
        ratings, movies.select("movie_id"), "movie_id", "left_semi"
    )
    ranked = top_n(
        _get_max_ratings(catalog_ratings, members),
        ["user_id"],
        order_by_score_desc("rating"),
        n,
    )
    titled = ranked.join(movies, "movie_id")
    return titled.select("user_id", "rank", "group_id", "movie_id", "title", "rating")


def _canonicalize_movie_ids(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Map each rating to the lowest ``movie_id`` with the same title, dropping untitled movies.

    Titles can then be grouped and counted by id, without shuffling the strings.
    """
    canonical_ids = movies.groupBy("title").agg(F.min("movie_id").alias("title_id"))
    id_mapping = movies.join(canonical_ids, "title").select("movie_id", "title_id")
    mapped = skew_aware_join(ratings, materialize(id_mapping), "movie_id")
    return mapped.select("user_id", F.col("title_id").alias("movie_id"), "rating")


def _build_matrix_cells(
    canonical_ratings: DataFrame, members: DataFrame, movies: DataFrame
) -> DataFrame:
    titled = skew_aware_join(
        _get_max_ratings(canonical_ratings, members),
        movies,
        "movie_id",
        like=canonical_ratings,
    )
    return titled.select("user_id", "group_id", "title", F.col("rating").alias("stars"))


def build_sparse_matrix(
    ratings: DataFrame, members: DataFrame, movies: DataFrame
) -> DataFrame:
    """Build each group's user-by-title matrix with one row per user, omitting unrated cells.

    ``titles`` is sorted and ``stars`` holds the user's highest rating of each, so row length is
    bounded by the catalog size. ``n_columns`` is the number of distinct titles the group rated.
    """
    canonical_ratings = _canonicalize_movie_ids(ratings, movies)
    cells = _build_matrix_cells(canonical_ratings, members, movies)
    user_rows = cells.groupBy("user_id", "group_id").agg(
        F.sort_array(F.collect_list(F.struct("title", "stars"))).alias("cells")
    )
    group_ratings = skew_aware_join(canonical_ratings, members, "user_id", like=ratings)
    group_widths = group_ratings.groupBy("group_id").agg(
        F.count_distinct("movie_id").alias("n_columns")
    )
    # Key the widths by user to avoid shuffling the large matrix rows again.
    user_widths = skew_aware_join(
        members.select("user_id", "group_id"), group_widths, "group_id"
    ).drop("group_id")
    return user_rows.join(user_widths, "user_id").select(
        "user_id",
        "group_id",
        F.col("cells.title").alias("titles"),
        F.col("cells.stars").alias("stars"),
        "n_columns",
    )


def _to_dense_row(cells: Column, n_columns: Column) -> Column:
    """Expand ``column, stars`` cells, sorted by column, into a dense array padded with nulls."""
    null_value = F.lit(None).cast("double")

    def left_pad(cell: Column, i: Column) -> Column:
        gap = cell.column - F.coalesce(F.get(cells, i - 1).column, F.lit(-1)) - 1
        return F.array_append(F.array_repeat(null_value, gap), cell.stars)

    trailing_nulls = F.array_repeat(
        null_value, n_columns - F.element_at(cells, -1).column - 1
    )
    return F.concat(F.flatten(F.transform(cells, left_pad)), trailing_nulls)


def build_dense_matrices(
    ratings: DataFrame, members: DataFrame, movies: DataFrame
) -> DataFrame:
    """Build each group's dense matrix as ``group_id, row_no, user_id, titles, stars``.

    Row 0 is a header with the group's sorted ``titles``. One row per rater follows in ``user_id``
    order, with their highest rating of every title, or null. Row length is bounded by the catalog
    size, and rows are padded only after the last shuffle.
    """
    max_ratings = materialize(
        _get_max_ratings(_canonicalize_movie_ids(ratings, movies), members)
    )
    rated_movies = skew_aware_join(
        max_ratings.select("group_id", "movie_id").distinct(), movies, "movie_id"
    )
    sorted_columns = F.sort_array(F.collect_list(F.struct("title", "movie_id"))).alias(
        "columns"
    )
    headers = materialize(rated_movies.groupBy("group_id").agg(sorted_columns))
    column_indices = headers.select(
        "group_id",
        F.size("columns.movie_id").alias("n_columns"),
        F.posexplode("columns.movie_id").alias("column", "movie_id"),
    )
    cells = F.sort_array(
        F.collect_list(F.struct("column", F.col("rating").alias("stars")))
    )
    user_rows = (
        skew_aware_join(
            max_ratings, materialize(column_indices), ["group_id", "movie_id"]
        )
        .groupBy("user_id")
        .agg(cells.alias("cells"), F.max("n_columns").alias("n_columns"))
    )
    raters = materialize(max_ratings.select("group_id", "user_id").distinct())
    numbered = with_row_number(raters, ["group_id"], "user_id", "row_no").join(
        user_rows, "user_id"
    )
    stars = _to_dense_row(F.col("cells"), F.col("n_columns")).alias("stars")
    data_rows = numbered.select(
        "group_id", "row_no", "user_id", F.lit(None).alias("titles"), stars
    )
    return data_rows.union(
        headers.selectExpr("group_id", "0", "NULL", "columns.title", "NULL")
    )


def build_wide_matrix(
    ratings: DataFrame, members: DataFrame, movies: DataFrame
) -> DataFrame:
    """Pivot the ratings of one group's ``members`` to a column per title, null where unrated.

    Raises ``ValueError`` if there are more titles than ``spark.sql.pivotMaxValues``;
    ``build_sparse_matrix`` has no such limit.
    """
    cells = _build_matrix_cells(
        _canonicalize_movie_ids(filter_by_users(ratings, members), movies),
        members,
        movies,
    )
    max_titles = int(ratings.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    titles = sorted(
        row.title for row in cells.select("title").distinct().take(max_titles + 1)
    )
    if len(titles) > max_titles:
        raise ValueError(
            f"the group rated more than {max_titles} titles; use the sparse matrix"
        )
    # Unlike column names, map keys distinguish titles that differ only in case.
    stars_by_title = F.map_from_entries(F.collect_list(F.struct("title", "stars")))
    user_rows = cells.groupBy("user_id").agg(stars_by_title.alias("stars"))
    columns = [F.try_element_at("stars", F.lit(title)) for title in titles]
    return user_rows.select("user_id", *columns).toDF("user_id", *titles)


def paginate_rosters(members: DataFrame, page_size: int = 10_000) -> DataFrame:
    """Return ``group_id, page, members`` with up to ``page_size`` ordered user ids per page."""
    page = F.floor(F.col("member_pos") / page_size).alias("page")
    ordered_ids = F.sort_array(F.collect_list(F.struct("member_pos", "user_id")))[
        "user_id"
    ]
    return members.groupBy("group_id", page).agg(ordered_ids.alias("members"))


def build_rosters(members: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return one row per group with its ordered ``members`` and rating activity counts.

    Large groups are counted and sorted page by page. The member list is a single array, though,
    so all pages must fit in one row; use ``paginate_rosters`` for larger groups.
    """
    pages = F.sort_array(F.collect_list(F.struct("page", "members")))["members"]
    rosters = (
        paginate_rosters(members)
        .groupBy("group_id")
        .agg(
            F.flatten(pages).alias("members"),
            F.sum(F.size("members")).alias("n_members"),
        )
    )
    activity = (
        ratings.groupBy("user_id")
        .count()
        .join(members, "user_id")
        .groupBy("group_id")
        .agg(F.sum("count").alias("n_ratings"), F.count("*").alias("n_active"))
    )
    movie_counts = (
        with_group_id(ratings, members)
        .groupBy("group_id")
        .agg(F.count_distinct("movie_id").alias("n_movies"))
    )
    joined = rosters.join(activity, "group_id", "left").join(
        movie_counts, "group_id", "left"
    )
    return joined.fillna(0, ["n_ratings", "n_active", "n_movies"])

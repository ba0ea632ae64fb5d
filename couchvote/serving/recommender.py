"""Rank all candidates for individual subjects, and for groups under the seven strategies.

Every member gets a prediction for every candidate. As a result, ``average`` and
``additive_utilitarian`` produce the same ranking, and all candidates tie under
``highest_frequency``.
"""

from collections.abc import Iterable, Sequence
from functools import cached_property, partial, reduce
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from couchvote.defaults import TOP_N, SCORE_DECIMALS
from couchvote.functions.columns import explode_buckets, hash_bucket
from couchvote.models.factor_model import BlockModel, PairModel
from couchvote.operators.ranking import order_by_score_desc, validate_list_length, top_n
from couchvote.operators.skew import skew_aware_join
from couchvote.operators.strategies import (
    AVERAGE,
    BORDA_COUNT,
    FAIRNESS,
    LEAST_MISERY,
    MULTIPLICATIVE,
    with_borda_points,
    validate_strategies,
    get_first_members,
    strategy_score,
)
from couchvote.runtime import checkpoint, is_broadcastable, get_task_count
from couchvote.serving import kernels
from couchvote.serving.tiles import CandidateTiles, Kernel

# Session config: larger groups are split across tasks in shards of about this many members.
SHARD_SIZE_SETTING = "spark.couchvote.membersPerShard"
_SHARD_SIZE = 512

_IDS_PER_CHUNK = 1_000


def create_recommender(
    model: BlockModel | PairModel, candidates: DataFrame, decimals: int | None = None
) -> "Recommender":
    """Return the fastest exact recommender for ``candidates`` (distinct ``movie_id`` values)."""
    recommender_cls = (
        MatrixRecommender if isinstance(model, BlockModel) else Recommender
    )
    return recommender_cls(model, candidates, decimals)


class Recommender:
    """Recommender for any pairwise model, which scores every subject-candidate pair.

    This generates one row per pair, which a ``BlockModel`` avoids. If ``decimals`` is set, scores
    are rounded before ranking.
    """

    def __init__(
        self, model: PairModel, candidates: DataFrame, decimals: int | None = None
    ):
        self.model = model
        self.candidates = candidates
        self.decimals = decimals

    def estimates(self, subjects: DataFrame) -> DataFrame:
        """Return each row of ``subjects`` with every candidate's ``movie_id`` and ``est``.

        Candidate ids are joined in chunks and only exploded into pairs in the scoring task.
        """
        movies = checkpoint(self.candidates.select("movie_id").distinct())
        n_chunks = ceil((movies.count() or 1) / _IDS_PER_CHUNK)
        n_buckets = get_task_count(subjects.sparkSession)
        join_keys = ["_run", "_bucket"]
        id_chunks = (
            movies.groupBy(hash_bucket(n_chunks, "movie_id").alias("_run"))
            .agg(F.collect_list("movie_id").alias("_ids"))
            .withColumn("_bucket", explode_buckets(n_buckets))
        )
        joined = (
            subjects.withColumn("_bucket", hash_bucket(n_buckets, *subjects.columns))
            .withColumn("_run", explode_buckets(n_chunks))
            .repartition(n_buckets, *join_keys)
            .join(id_chunks, join_keys)
        )
        pairs = joined.select(*subjects.columns, F.explode("_ids").alias("movie_id"))
        predictions = self.model.transform(pairs).select(
            *pairs.columns, F.col("est").cast("double")
        )
        return predictions.filter(F.col("est").isNotNull())

    def best_movies(
        self,
        subjects: DataFrame,
        n: int | Column = TOP_N,
        seen: DataFrame | None = None,
    ) -> DataFrame:
        """Add ``rank, movie_id, score`` for the top ``n`` candidates of each distinct row.

        Each row identifies the user or group to predict for, and ``n`` may depend on its other
        columns. ``seen`` pairs one of those columns with each ``movie_id`` to exclude. If the
        candidates have a ``shelf`` column (a category such as genre), each is ranked separately.
        """
        scored = self.estimates(subjects).withColumnRenamed("est", "score")
        if seen is not None:
            scored = scored.join(seen, seen.columns, "left_anti")
        partition_cols = subjects.columns
        if "shelf" in self.candidates.columns:
            scored = scored.join(
                self.candidates.select("movie_id", "shelf"), "movie_id"
            )
            partition_cols = [*partition_cols, "shelf"]
        ranked = top_n(self._rounded(scored), partition_cols, order_by_score_desc(), n)
        return ranked.select(*partition_cols, "rank", "movie_id", "score")

    def group_lists(
        self,
        members: DataFrame,
        strategies: str | Iterable[str],
        n: int | Column = TOP_N,
        key: str = "group_id",
        seen: DataFrame | None = None,
    ) -> DataFrame:
        """Return a top-N list per group and strategy as ``key, strategy, rank, movie_id, score``.

        ``members`` has ``key, user_id, member_pos``; if it also has ``strategy``, each group gets
        only that strategy's list. ``seen`` holds the group-movie pairs to exclude. Under fairness,
        a movie picked by several members keeps its first rank and leaves gaps at the later ones.
        """
        validate_list_length(n)
        strategy_names = validate_strategies(strategies)
        strategy_cols = ["strategy"] if "strategy" in members.columns else []
        n_items = F.lit(n).cast("int").alias("n_items")
        members = members.select(key, "user_id", "member_pos", *strategy_cols, n_items)
        list_length = n if isinstance(n, int) else F.col("n_items")

        ranked_dfs = []
        if score_strategies := [name for name in strategy_names if name != FAIRNESS]:
            scores = self._rounded(
                self._contenders(members, score_strategies, key, seen)
            )
            ranked_dfs.append(
                top_n(scores, [key, "strategy"], order_by_score_desc(), list_length)
            )
        if FAIRNESS in strategy_names:
            fairness_members = (
                members.filter(F.col("strategy") == FAIRNESS)
                if strategy_cols
                else members
            )
            ranked_dfs.append(
                self._fair_lists(fairness_members, list_length, key, seen)
            )
        output_cols = [key, "strategy", "rank", "movie_id", "score"]
        return reduce(DataFrame.union, (df.select(output_cols) for df in ranked_dfs))

    def _rounded(self, scores: DataFrame) -> DataFrame:
        if self.decimals is None:
            return scores
        return scores.withColumn("score", F.round("score", self.decimals))

    def _contenders(
        self,
        members: DataFrame,
        strategies: Sequence[str],
        key: str,
        seen: DataFrame | None,
    ) -> DataFrame:
        """Return ``key, n_items, strategy, movie_id, score`` for a superset of the top-N movies."""
        is_requested = F.lit(True)
        group_cols = [key, "n_items", "movie_id"]
        if "strategy" in members.columns:
            members = members.filter(F.col("strategy").isin(list(strategies)))
            members = members.withColumnRenamed("strategy", "wanted")
            is_requested = F.col("strategy") == F.col("wanted")
            group_cols = [*group_cols, "wanted"]
        predictions = self.estimates(members)
        if BORDA_COUNT in strategies:
            predictions = with_borda_points(checkpoint(predictions), key)
        scores = predictions.groupBy(group_cols).agg(*map(strategy_score, strategies))
        if seen is not None:
            scores = scores.join(seen, seen.columns, "left_anti")
        unpivoted = scores.unpivot(group_cols, list(strategies), "strategy", "score")
        return unpivoted.filter(is_requested).drop("wanted")

    def _fair_lists(
        self, members: DataFrame, n: int | Column, key: str, seen: DataFrame | None
    ) -> DataFrame:
        first_members = get_first_members(members, n, key).select(
            key, "user_id", F.col("rank").alias("turn")
        )
        return (
            self.best_movies(first_members, 1, seen)
            .groupBy(key, "movie_id")
            .agg(F.min("turn").alias("rank"), F.min_by("score", "turn").alias("score"))
            .withColumn("strategy", F.lit(FAIRNESS))
        )


class MatrixRecommender(Recommender):
    """Recommender for block models, which aggregates member predictions within each task."""

    model: BlockModel
    _tallier = staticmethod(kernels.exact_tallies)

    def __init__(
        self, model: BlockModel, candidates: DataFrame, decimals: int | None = None
    ):
        super().__init__(model, candidates, decimals)
        self.tiles = CandidateTiles(model, candidates)

    def estimates(self, subjects: DataFrame) -> DataFrame:
        subject_vectors = self._with_vectors(subjects, subjects.columns)
        output_ddl = "movie_id bigint, est double"
        return self.tiles.sweep(
            subject_vectors, kernels.all_estimates, subjects.columns, output_ddl
        )

    def best_movies(
        self,
        subjects: DataFrame,
        n: int | Column = TOP_N,
        seen: DataFrame | None = None,
    ) -> DataFrame:
        validate_list_length(n)
        partition_cols = (
            subjects.columns if seen is None else seen.drop("movie_id").columns
        )
        seen_ids = None if seen is None else self.tiles.marks(seen, partition_cols[0])
        subject_vectors = self._with_vectors(subjects, partition_cols).withColumn(
            "n_items", F.lit(n).cast("int")
        )
        output_ddl = "shelf string, rank int, movie_id bigint, score double"
        kernel = partial(kernels.best_estimates, decimals=self.decimals)
        ranked = self._rounded(
            self.tiles.sweep(
                subject_vectors, kernel, subjects.columns, output_ddl, seen_ids
            )
        )
        if self.tiles.n_blocks > 1:
            ranked = top_n(
                ranked, [*subjects.columns, "shelf"], order_by_score_desc(), n
            )
        return ranked if "shelf" in self.candidates.columns else ranked.drop("shelf")

    def group_scores(
        self,
        members: DataFrame,
        pairs: DataFrame,
        strategies: Sequence[str],
        key: str = "group_id",
    ) -> DataFrame:
        """Score group-movie ``pairs`` with a factor model as ``key, strategy, movie_id, score``."""
        strategy_names = validate_strategies(strategies)
        if {FAIRNESS, BORDA_COUNT} & set(strategy_names):
            raise ValueError(
                "fairness and the Borda count do not score a movie on its own"
            )
        kernel = partial(kernels.marked_totals, strategies=strategy_names)
        return self._merge(
            self.tiles, members.select(key, "user_id"), kernel, key, pairs
        )

    def satisfaction(self, members: DataFrame, recommendations: DataFrame) -> DataFrame:
        """Compute the mean and minimum member satisfaction per group and strategy.

        A member's satisfaction is their mean prediction for the recommended movies divided by
        their highest prediction for any candidate.
        """
        lists_per_group = (
            recommendations.groupBy("group_id", "strategy")
            .agg(F.sort_array(F.collect_set("movie_id")).alias("movies"))
            .groupBy("group_id")
            .agg(F.collect_list(F.struct("strategy", "movies")).alias("lists"))
        )
        member_keys = ["group_id", "user_id"]
        member_lists = skew_aware_join(
            members.select(member_keys), lists_per_group, "group_id"
        )
        member_vectors = self._with_vectors(member_lists, member_keys, members)
        output_ddl = "strategy string, listed double, best double"
        return (
            self.tiles.sweep(
                member_vectors, kernels.list_values, member_keys, output_ddl
            )
            .groupBy(*member_keys, "strategy")
            .agg((F.sum("listed") / F.max("best")).alias("satisfaction"))
            .groupBy("group_id", "strategy")
            .agg(
                F.avg("satisfaction").alias("mean_satisfaction"),
                F.min("satisfaction").alias("min_satisfaction"),
            )
        )

    def _with_vectors(
        self,
        subjects: DataFrame,
        partition_cols: Sequence[str],
        reference_df: DataFrame | None = None,
    ) -> DataFrame:
        """Join subject vectors onto distinct rows. An id can only repeat given extra columns."""
        if reference_df is None and len(subjects.columns) > 1:
            reference_df = subjects
        if is_broadcastable(self.model.subjects):
            # A broadcast join will not spread rows across tasks, so repartition while they are narrow.
            subjects = subjects.repartition(
                get_task_count(subjects.sparkSession), *partition_cols
            )
        return self.model.with_vectors(subjects, self.model.subject, reference_df)

    def _contenders(
        self,
        members: DataFrame,
        strategies: Sequence[str],
        key: str,
        seen: DataFrame | None,
    ) -> DataFrame:
        base_kernel = partial(kernels.best_totals, tallier=self._tallier)
        kernel = partial(base_kernel, strategies=strategies, decimals=self.decimals)
        # Borda ranks depend on all candidates, but each tile holds only a subset.
        tiles = self._undivided if BORDA_COUNT in strategies else self.tiles
        return self._merge(tiles, members.drop("member_pos"), kernel, key, seen)

    @cached_property
    def _undivided(self) -> CandidateTiles:
        if self.tiles.n_blocks == 1:
            return self.tiles
        return CandidateTiles(self.model, self.candidates, undivided=True)

    def _sharded(self, members: DataFrame, key: str) -> DataFrame:
        """Add each member's ``shard`` and an ``is_whole`` flag for single-shard groups."""
        shard_size = int(
            members.sparkSession.conf.get(SHARD_SIZE_SETTING, str(_SHARD_SIZE))
        )
        large_groups = (
            members.groupBy(key)
            .agg(F.ceil(F.count("*") / shard_size).alias("n_shards"))
            .filter(F.col("n_shards") > 1)
        )
        return skew_aware_join(members, large_groups, key, "left").select(
            *members.columns,
            hash_bucket(F.coalesce("n_shards", F.lit(1)), "user_id").alias("shard"),
            F.col("n_shards").isNull().alias("is_whole"),
        )

    def _packed(
        self, sharded_members: DataFrame, key: str, reference_df: DataFrame
    ) -> DataFrame:
        """Aggregate members into one row per shard, with ``vectors`` and ``n_members``."""
        sorted_members = F.sort_array(F.collect_list(F.struct("user_id", "vector")))
        return (
            self._with_vectors(sharded_members, [key, "shard"], reference_df)
            .repartition(get_task_count(sharded_members.sparkSession), key, "shard")
            .groupBy(sharded_members.drop("user_id").columns)
            .agg(
                sorted_members["vector"].alias("vectors"),
                F.count("*").alias("n_members"),
            )
        )

    def _merge(
        self,
        tiles: CandidateTiles,
        members: DataFrame,
        kernel: Kernel,
        key: str,
        marked_pairs: DataFrame | None,
    ) -> DataFrame:
        """Shard the members, compute partial aggregates per shard, and merge them into scores."""
        sharded_members = self._sharded(members, key)
        shards = self._packed(sharded_members, key, members)
        marked_ids = None
        if marked_pairs is not None:
            shard_keys = sharded_members.select(key, "shard").distinct()
            marked_ids = skew_aware_join(
                shard_keys, tiles.marks(marked_pairs, key), key, like=members
            )

        group_cols = members.drop("user_id", "strategy").columns
        output_ddl = "strategy string, movie_id bigint, total double"
        shard_totals = tiles.sweep(
            shards, kernel, [*group_cols, "n_members"], output_ddl, marked_ids
        )
        strategy = F.col("strategy")
        total = F.sum("total")
        score = (
            F.when(strategy == LEAST_MISERY, F.min("total"))
            .when(strategy == AVERAGE, total / F.sum("n_members"))
            .when(strategy == MULTIPLICATIVE, F.round(total, SCORE_DECIMALS))
            .otherwise(total)
        )
        return shard_totals.groupBy(*group_cols, "strategy", "movie_id").agg(
            score.alias("score")
        )


class FastRecommender(MatrixRecommender):
    """Recommender for factor models with faster ``average`` and ``borda_count`` strategies.

    Average lists remain exact, but candidates are pruned before per-member scoring. Borda points
    are approximated from per-member histograms instead of a sort, within
    ``kernels.BORDA_TOLERANCE``.
    """

    _tallier = staticmethod(kernels.quick_tallies)

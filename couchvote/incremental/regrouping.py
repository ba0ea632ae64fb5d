"""Propagate membership changes to the group model and the published recommendations."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from couchvote.defaults import TOP_N, SCORE_DECIMALS
from couchvote.models.factor_model import FactorModel
from couchvote.models.fold_in import fold_in
from couchvote.operators.profiles import compute_group_means
from couchvote.operators.skew import skew_aware_join
from couchvote.runtime import materialize
from couchvote.serving.recommender import create_recommender
from couchvote.sources.stored import KeyedTable


def get_changed_groups(mapping_df: DataFrame) -> DataFrame:
    """Return the ``group_id`` of each group that gained or lost a user in a merged mapping."""
    changes_df = mapping_df.filter(F.col("change_kind") != "kept")
    affected_group_id = F.explode(F.array("group_id", "previous_group_id")).alias(
        "group_id"
    )
    return changes_df.select(affected_group_id).dropna().distinct()


def refit_changed_groups(
    model: FactorModel,
    changed_df: DataFrame,
    members_df: DataFrame,
    ratings_df: DataFrame,
    penalty: float,
) -> FactorModel:
    """Return the model with the groups in ``changed_df`` refit on their current members' ratings."""
    base_model = replace(
        model, subjects=model.subjects.join(changed_df, "group_id", "left_anti")
    )
    profiles_df = compute_group_means(
        ratings_df, skew_aware_join(members_df, changed_df, "group_id", "left_semi")
    )
    return base_model.extended_by(
        materialize(fold_in(base_model, materialize(profiles_df), penalty))
    )


class GroupRecommendations:
    """Maintains each group's top-N movies from a group model, stored as one row per group."""

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        candidates_df: DataFrame,
        n: int = TOP_N,
    ):
        self.table = KeyedTable(spark, f"{base_dir}/lists", ["group_id"])
        self.candidates, self.n = candidates_df, n

    def create(self, model: FactorModel, groups_df: DataFrame) -> None:
        """Write the initial lists if the table does not exist yet."""
        if not self.table.exists():
            self.table.replace(
                self._lists(model, groups_df).withColumn("is_changed", F.lit(False))
            )

    def follow(
        self,
        model: FactorModel,
        changed_df: DataFrame,
        members_df: DataFrame,
        label: str,
    ) -> None:
        """Recompute lists for newly or previously changed groups. Empty groups get a null list."""
        previously_changed_df = (
            self.table.read().filter("is_changed").select("group_id", F.lit(False))
        )
        flagged_df = changed_df.withColumn("is_changed", F.lit(True)).union(
            previously_changed_df
        )
        is_changed = F.max("is_changed").alias("is_changed")
        stale_groups_df = materialize(flagged_df.groupBy("group_id").agg(is_changed))
        non_empty_groups_df = (
            members_df.select("group_id")
            .distinct()
            .join(stale_groups_df, "group_id", "left_semi")
        )
        lists_df = stale_groups_df.join(
            self._lists(model, non_empty_groups_df), "group_id", "left"
        )
        self.table.add(lists_df.select("group_id", "entries", "is_changed"), label)

    def read(self) -> DataFrame:
        """Return the recommendations as ``group_id, rank, movie_id, score, is_changed``."""
        return self.table.read().select("group_id", F.inline("entries"), "is_changed")

    def _lists(self, model: FactorModel, groups_df: DataFrame) -> DataFrame:
        entries_df = create_recommender(
            model, self.candidates, SCORE_DECIMALS
        ).best_movies(groups_df, self.n)
        sorted_entries = F.sort_array(
            F.collect_list(F.struct("rank", "movie_id", "score"))
        )
        return entries_df.groupBy("group_id").agg(sorted_entries.alias("entries"))

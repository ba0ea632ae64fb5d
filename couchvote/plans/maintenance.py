"""Jobs that incrementally apply rating updates and membership changes to stored tables.

When rerun with the same ``output``, they resume any interrupted work and apply only new changes.
"""

from pyspark.sql import DataFrame, SparkSession

from couchvote.defaults import TOP_N
from couchvote.incremental.lists import UnseenRecommendations
from couchvote.incremental.ratings import CurrentProfiles, CurrentRatings, iter_batches
from couchvote.incremental.regrouping import (
    GroupRecommendations,
    get_changed_groups,
    refit_changed_groups,
)
from couchvote.operators.profiles import get_seen_movies
from couchvote.operators.upserts import upsert_mapping
from couchvote.runtime import materialize, resolve_output_dir, scratch_scope
from couchvote.serving.recommender import create_recommender
from couchvote.sources.csv_files import MAPPING
from couchvote.sources.deliveries import parse_lines
from couchvote.sources.inputs import Inputs, get_model_path
from couchvote.sources.stored import checksum


def merge_rating_updates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert rating updates into a table of the latest rating per user and movie."""
    inputs = Inputs(spark, data_dir)
    current_ratings = CurrentRatings(spark, resolve_output_dir(spark, output))
    for batch, label in iter_batches(
        inputs.table("ratings"), inputs.table("rating_updates")
    ):
        current_ratings.apply(batch, label)
    return current_ratings.read()


def refresh_group_profiles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the stored group profiles, excluding superseded ratings."""
    inputs = Inputs(spark, data_dir)
    profiles = CurrentProfiles(
        spark, resolve_output_dir(spark, output), inputs.members()
    )
    for batch, label in iter_batches(
        inputs.table("ratings"), inputs.table("rating_updates")
    ):
        profiles.apply(batch, label)
    return profiles.read()


def refresh_unseen_recommendations(
    spark: SparkSession, data_dir: str, output: str | None = None, n: int = TOP_N
) -> DataFrame:
    """Recompute the stored group-model lists that contain a movie a member has since rated."""
    inputs = Inputs(spark, data_dir)
    recommender = create_recommender(inputs.model("group"), inputs.candidates())
    recommendations = UnseenRecommendations(
        spark, resolve_output_dir(spark, output), recommender, n
    )
    seen = get_seen_movies(inputs.table("ratings"), inputs.members())
    newly_seen = get_seen_movies(inputs.table("rating_updates"), inputs.members())
    with scratch_scope(spark):
        recommendations.create(inputs.groups(), seen)
        recommendations.refresh(seen.union(newly_seen), newly_seen)
    return recommendations.read()


def regroup_and_recommend(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    penalty: float = 0.1,
    n: int = TOP_N,
) -> DataFrame:
    """Apply incoming membership changes to the group model and the stored recommendations.

    Groups that gained or lost a member are refitted on their current members' ratings, and the
    updated model is saved in ``output``. All other vectors and lists are unchanged.
    """
    inputs = Inputs(spark, data_dir)
    output_dir = resolve_output_dir(spark, output)
    model = inputs.model("group")
    with scratch_scope(spark):
        recommendations = GroupRecommendations(
            spark, output_dir, materialize(inputs.candidates()), n
        )
        recommendations.create(model, inputs.groups())
        accepted = parse_lines(inputs.table("csv_lines"), MAPPING).filter(
            "reason IS NULL"
        )
        mapping = materialize(upsert_mapping(inputs.members(), accepted))
        label = f"mapping-{mapping.agg(checksum(mapping)).first()[0]}"
        if not recommendations.table.has(label):
            changed_groups = materialize(get_changed_groups(mapping))
            updated_model = refit_changed_groups(
                model, changed_groups, mapping, inputs.valid_ratings(), penalty
            )
            updated_model.save(get_model_path(output_dir, "group"))
            recommendations.follow(updated_model, changed_groups, mapping, label)
    return recommendations.read()

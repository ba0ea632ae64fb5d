"""Tests that incremental batch jobs are resumable and idempotent, and write only changed rows."""

import shutil
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from couchvote.incremental.ratings import CurrentProfiles, CurrentRatings
from couchvote.plans import ingestion_sql, maintenance, maintenance_sql
from couchvote.sources.inputs import Inputs
from couchvote.sources.stored import StoredTable
from couchvote.streaming.lists import LiveTopLists
from tests.helpers import (
    LocalModel,
    Stopped,
    assert_matches_sql,
    assert_same_rows,
    get_top_ten,
    members_by_group,
    sum_plan_metric,
    run_sql,
    session_settings,
    track_shuffled_rows,
    stop_at_commit,
    write_table,
)


def list_files(directory) -> set:
    return set(directory.rglob("*"))


def run_with_interruption(job, statement, spark, data_dir, output_dir, stop_at):
    with stop_at_commit(stop_at), pytest.raises(Stopped):
        job(spark, data_dir, str(output_dir))
    assert_matches_sql(job(spark, data_dir, str(output_dir)), data_dir, statement)
    files_before_rerun = list_files(output_dir)
    assert_matches_sql(job(spark, data_dir, str(output_dir)), data_dir, statement)
    assert list_files(output_dir) == files_before_rerun


def test_rating_merge_resumes_and_quarantines_each_invalid_row_once(
    spark, awkward_dir, tmp_path
):
    job = maintenance.merge_rating_updates
    statement = maintenance_sql.CURRENT_RATINGS
    run_with_interruption(job, statement, spark, awkward_dir, tmp_path, stop_at=4)
    inputs = Inputs(spark, awkward_dir)
    n_invalid = sum(
        inputs.table(name).count() - inputs.valid_ratings(name).count()
        for name in ("ratings", "rating_updates")
    )
    reasons = [
        row.reason
        for row in CurrentRatings(spark, tmp_path).quarantine.read().collect()
    ]
    assert len(reasons) == n_invalid
    assert set(reasons) == {"null_user", "null_movie", "missing_rating", "off_scale"}


def test_profile_refresh_resumes_and_writes_only_affected_keys(
    spark, awkward_dir, tmp_path
):
    job = maintenance.refresh_group_profiles
    statement = maintenance_sql.CURRENT_PROFILES
    run_with_interruption(job, statement, spark, awkward_dir, tmp_path, stop_at=4)
    inputs = Inputs(spark, awkward_dir)
    key_columns = ["group_id", "movie_id"]
    batch_df = inputs.valid_ratings("rating_updates").where(F.col("batch_no") == 2)
    table = CurrentProfiles(spark, tmp_path, inputs.members()).table
    changes_df = table.changes(table.folder.revisions()[2].label)
    affected_keys_df = (
        batch_df.join(inputs.members(), "user_id").select(key_columns).distinct()
    )
    assert_same_rows(changes_df.select(key_columns), affected_keys_df)


def test_refresh_rewrites_only_changed_recommendation_lists(spark, small_dir, tmp_path):
    statement = maintenance_sql.REFRESHED_UNSEEN_LISTS
    job = maintenance.refresh_unseen_recommendations
    run_with_interruption(job, statement, spark, small_dir, tmp_path, stop_at=2)
    _, expected_rows = run_sql(small_dir, statement)
    changed_group_ids = {
        group_id
        for group_id, rank, _, _, previous_rank in expected_rows
        if rank != previous_rank
    }
    changes_df = (
        StoredTable(spark, f"{tmp_path}/lists").changes("rows").select("group_id")
    )
    assert 0 < len(changed_group_ids) < len({row[0] for row in expected_rows})
    assert_same_rows(changes_df, zip(changed_group_ids))


def copy_without_table(data_dir: str, table_name: str, destination) -> str:
    return str(
        shutil.copytree(
            data_dir, destination, ignore=shutil.ignore_patterns(f"{table_name}.*")
        )
    )


@pytest.mark.parametrize(
    "job, statement",
    [
        (maintenance.merge_rating_updates, maintenance_sql.CURRENT_RATINGS),
        (maintenance.refresh_group_profiles, maintenance_sql.CURRENT_PROFILES),
    ],
    ids=["ratings", "profiles"],
)
def test_batch_with_late_arriving_rows_is_fully_applied(
    spark, tmp_path, job, statement
):
    write_table(tmp_path, "ratings", [(1, 1, 3.0, 10)])
    write_table(tmp_path, "user_groups", [(1, 0, 0), (2, 0, 1)])
    invalid_row = (2, 1, 9.0, 20, 1)
    batch_parts = [(1, 1, 4.0, 20, 1), invalid_row], [(2, 1, 1.0, 30, 1), invalid_row]
    for part, rows in enumerate(batch_parts):
        write_table(tmp_path, "rating_updates", rows, str(part))
        assert_matches_sql(
            job(spark, str(tmp_path), str(tmp_path)), tmp_path, statement
        )
    quarantine = CurrentRatings(spark, tmp_path).quarantine
    assert job is maintenance.refresh_group_profiles or quarantine.read().count() == 2


def test_previous_rank_refers_to_initial_recommendations(spark, awkward_dir, tmp_path):
    data_dir = copy_without_table(awkward_dir, "rating_updates", tmp_path / "data")
    statement = maintenance_sql.REFRESHED_UNSEEN_LISTS
    rating_updates = []
    for part in "abc":
        write_table(tmp_path / "data", "rating_updates", rating_updates, part)
        recommendations_df = maintenance.refresh_unseen_recommendations(
            spark, data_dir, str(tmp_path)
        )
        assert_matches_sql(recommendations_df, data_dir, statement)
        top_ranked_rows, members = recommendations_df.where(
            "rank = 1"
        ).collect(), members_by_group(data_dir)
        rating_updates = [
            (members[row.group_id][0], row.movie_id, 3.0, 0, 1)
            for row in top_ranked_rows
        ]
    assert (1, 3) in {(row.rank, row.previous_rank) for row in top_ranked_rows}


def test_reading_one_group_avoids_full_table_scan(spark, tmp_path):
    members_df = spark.range(5000).selectExpr(
        "id AS user_id", "id DIV 10 AS group_id", "0 member_pos"
    )
    pairs_df = spark.range(100_000).selectExpr(
        "id % 5000 AS user_id", "id DIV 5000 AS movie_id"
    )
    profiles = CurrentProfiles(spark, tmp_path, members_df)
    profiles.apply(
        pairs_df.selectExpr("*", "3D AS rating", "0L AS rated_at"), "history"
    )
    top_lists = LiveTopLists(spark, tmp_path, members_df)
    top_lists.table.add(pairs_df.toDF("group_id", "movie_id"))
    for table, n_rows in ((profiles.votes, 200), (top_lists.table, 20)):
        group_df = table.read(spark.range(7, 8).toDF("group_id"))
        assert (
            len(group_df.collect())
            == n_rows
            <= sum_plan_metric(group_df, "numOutputRows", "Scan")
            <= 2000
        )


def test_batch_affecting_all_groups_does_not_shuffle_unaffected_ratings(
    spark, tmp_path
):
    members_df = spark.range(500).selectExpr("id AS user_id", "id DIV 10 AS group_id")
    pairs_df = spark.range(50_000).selectExpr(
        "id % 500 AS user_id", "id DIV 500 AS movie_id"
    )
    profiles = CurrentProfiles(spark, tmp_path, members_df)
    profiles.apply(
        pairs_df.selectExpr("*", "3D AS rating", "0L AS rated_at"), "history"
    )
    batch_df = pairs_df.where("user_id % 10 = 0 AND movie_id = 0")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        with track_shuffled_rows(spark) as shuffled_row_counts:
            profiles.apply(
                batch_df.selectExpr("*", "5D AS rating", "1L AS rated_at"), "batch1"
            )
    assert shuffled_row_counts[0] < 5000
    changed_df = profiles.read().where("rating <> previous_rating")
    assert_same_rows(
        changed_df, [(group_id, 0, 3.2, 10, 3.0) for group_id in range(50)]
    )


def get_regrouped_lists(spark, data_dir: str) -> list[tuple]:
    inputs = Inputs(spark, data_dir)
    previous_members = members_by_group(data_dir)
    current_members = defaultdict(set)
    for user_id, group_id, *_ in run_sql(data_dir, ingestion_sql.MERGED_MAPPING)[1]:
        current_members[group_id].add(user_id)
    model = LocalModel.of(inputs.model("group"))
    ratings_pdf = inputs.valid_ratings().toPandas()
    candidate_ids = [row.movie_id for row in inputs.candidates().collect()]
    recommendations = []
    for group_id, user_ids in current_members.items():
        if is_changed := user_ids != set(previous_members[group_id]):
            profile = (
                ratings_pdf[ratings_pdf.user_id.isin(user_ids)]
                .groupby("movie_id")
                .rating.mean()
            )
            movie_vectors = [
                model.movies.get(movie_id, model.zeros) for movie_id in profile.index
            ]
            features = np.reshape(movie_vectors, (-1, len(model.zeros)))
            targets, features[:, 0] = (
                profile.to_numpy() - model.mean - features[:, 0],
                1,
            )
            normal_matrix = features.T @ features + 0.1 * max(
                len(features), 1
            ) * np.eye(features.shape[1])
            model.subjects[group_id] = np.linalg.solve(
                normal_matrix, features.T @ targets
            )
        scores = model.estimates([group_id], candidate_ids)[0].round(9)
        recommendations += [
            (group_id, *entry, is_changed)
            for entry in get_top_ten(candidate_ids, scores)
        ]
    return recommendations


def test_recommendations_reflect_ingested_membership_changes(
    spark, small_dir, tmp_path
):
    recommendations = maintenance.regroup_and_recommend(
        spark, small_dir, str(tmp_path)
    ).collect()
    assert {row.is_changed for row in recommendations} == {False, True}
    assert_same_rows(recommendations, get_regrouped_lists(spark, small_dir), 1e-8)
    files_before_rerun = list_files(tmp_path)
    assert_same_rows(
        maintenance.regroup_and_recommend(spark, small_dir, str(tmp_path)),
        recommendations,
    )
    assert list_files(tmp_path) == files_before_rerun


def test_recommendations_are_deleted_for_empty_group_and_restored_when_repopulated(
    spark, awkward_dir, tmp_path
):
    data_dir = copy_without_table(awkward_dir, "csv_lines", tmp_path / "data")
    for part, group_id in enumerate((12345, 5)):
        reassignments = enumerate(members_by_group(data_dir)[5], 100 * part + 2)
        lines = [
            (line_no, "moves.csv", "mapping", line_no, f"{user_id},{group_id}")
            for line_no, user_id in reassignments
        ]
        write_table(tmp_path / "data", "csv_lines", lines, str(part))
        recommendations = maintenance.regroup_and_recommend(
            spark, data_dir, str(tmp_path)
        ).collect()
        assert {5, 12345} & {row.group_id for row in recommendations} == {group_id}
        assert_same_rows(recommendations, get_regrouped_lists(spark, data_dir), 1e-8)

from collections import Counter, defaultdict

import numpy as np
import pytest

from couchvote.operators.grouping import assign_groups, extend_groups
from couchvote.operators.profiles import paginate_rosters, build_rosters
from couchvote.operators.taste import taste_groups
from couchvote.plans import exploration, groups
from couchvote.runtime import create_literal_df
from couchvote.sources.inputs import SCHEMAS, Inputs
from tests.helpers import assert_same_rows, read_table, collect_sorted_rows, run_sql


def validate_and_get_group_sizes(mapping) -> dict[int, int]:
    """Assert that each group's member positions are contiguous from 0 and return group sizes."""
    positions_by_group = defaultdict(list)
    for row in mapping:
        positions_by_group[row.group_id].append(row.member_pos)
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in positions_by_group.values()
    )
    return {
        group_id: len(positions) for group_id, positions in positions_by_group.items()
    }


@pytest.mark.parametrize(
    "n_users, sizes", [(610, [10] * 61), (25, [13, 12]), (19, [19])]
)
def test_group_size_is_a_minimum(spark, n_users, sizes):
    mapping = assign_groups(spark.range(n_users).toDF("user_id")).collect()
    assert sorted(row.user_id for row in mapping) == list(range(n_users))
    assert validate_and_get_group_sizes(mapping) == dict(enumerate(sizes))


def test_grouping_rejects_too_few_users(spark):
    users_df = spark.range(9).selectExpr("id AS user_id", "array(1D) AS factors")
    for grouping_fn in (assign_groups, taste_groups):
        with pytest.raises(ValueError, match="9 users cannot fill"):
            grouping_fn(users_df)


def test_builds_mapping_from_csv_and_overwrites_previous_mapping(spark, tmp_path):
    lines = [f"{i % 40},7,not a rating," for i in range(100)] + [",7,4.0,1"]
    (tmp_path / "ratings.csv").write_text(
        "\n".join(["userId,movieId,rating,timestamp", *lines])
    )
    data_dir = str(tmp_path)
    first_mapping = collect_sorted_rows(
        groups.assign_users_to_groups(spark, data_dir, data_dir, group_size=5)
    )
    second_mapping = groups.assign_users_to_groups(
        spark, data_dir, data_dir, group_size=5, seed=1
    ).collect()
    assert validate_and_get_group_sizes(second_mapping) == dict.fromkeys(range(8), 5)
    assert collect_sorted_rows(second_mapping) != first_mapping
    assert_same_rows(Inputs(spark, data_dir).members(), second_mapping)


def test_assigning_new_users_preserves_existing_groups_and_is_idempotent(
    spark, medium_dir, tmp_path
):
    mapping = groups.place_ungrouped_users(spark, medium_dir, str(tmp_path)).collect()
    existing_members = read_table(medium_dir, "user_groups")
    assert_same_rows((row[:3] for row in mapping if not row.is_new), existing_members)

    ratings = read_table(medium_dir, "ratings") + read_table(
        medium_dir, "rating_updates"
    )
    ungrouped_user_ids = (
        {row[0] for row in ratings} - {row[0] for row in existing_members} - {None}
    )
    new_members = [row for row in mapping if row.is_new]
    assert sorted(row.user_id for row in new_members) == sorted(ungrouped_user_ids)
    expected_groups = np.array_split(range(len(new_members)), len(new_members) // 10)
    assert validate_and_get_group_sizes(new_members) == dict(
        enumerate(
            map(len, expected_groups), max(row[1] for row in existing_members) + 1
        )
    )

    rerun_df = extend_groups(
        Inputs(spark, tmp_path).members(), Inputs(spark, medium_dir).raters()
    )
    assert_same_rows(rerun_df, ((*row[:3], False) for row in mapping))


def test_new_users_below_group_size_share_first_group(spark):
    empty_members_df = create_literal_df(spark, [], SCHEMAS["user_groups"])
    assert validate_and_get_group_sizes(
        extend_groups(empty_members_df, spark.range(3).toDF("user_id")).collect()
    ) == {0: 3}


def test_membership_samples_differ_between_runs(spark, medium_dir):
    first_sample, second_sample = (
        groups.sample_memberships(spark, medium_dir).collect() for _ in range(2)
    )
    memberships = {row[:2] for row in read_table(medium_dir, "user_groups")}
    assert len({row[1:] for row in first_sample} & memberships) == 5
    assert first_sample != second_sample


def test_taste_groups_are_balanced_compact_and_deterministic(spark, medium_dir):
    users_df = Inputs(spark, medium_dir).table("user_factors")
    rows = collect_sorted_rows(taste_groups(users_df, neighbourhood_size=100))
    user_ids, group_ids, distances = map(np.array, zip(*rows, strict=True))
    user_factors = sorted(read_table(medium_dir, "user_factors"))
    assert user_ids.tolist() == [user_id for user_id, _, _ in user_factors]

    sizes = np.bincount(group_ids)
    assert len(sizes) == len(user_ids) // 10 and sizes.max() - sizes.min() <= 1
    vectors = np.array([factors for _, _, factors in user_factors])
    centroids = np.array(
        [vectors[group_ids == group_id].mean(axis=0) for group_id in range(len(sizes))]
    )
    assert distances == pytest.approx(
        np.square(vectors - centroids[group_ids]).sum(axis=1)
    )
    assert distances.sum() < 0.6 * np.square(vectors - vectors.mean(axis=0)).sum()
    assert_same_rows(
        taste_groups(users_df.repartition(3), neighbourhood_size=100), rows
    )


def test_users_with_identical_factors_are_split_evenly(spark):
    identical_users_df = spark.range(95).selectExpr(
        "id AS user_id", "array(1D, -2D) AS factors"
    )
    rows = taste_groups(identical_users_df, neighbourhood_size=30).collect()
    assert sorted(Counter(row.group_id for row in rows).values()) == [10] * 4 + [11] * 5
    assert {row.distance for row in rows} == {0.0}


def test_large_roster_is_built_from_bounded_pages(spark):
    members_df = spark.range(25_000).selectExpr(
        "id AS user_id", "0 AS group_id", "-id AS member_pos"
    )
    assert (
        paginate_rosters(members_df).selectExpr("max(size(members))").first()[0]
        == 10_000
    )
    (roster,) = build_rosters(
        members_df, create_literal_df(spark, [], SCHEMAS["ratings"])
    ).collect()
    assert roster == (0, list(reversed(range(25_000))), 25_000, 0, 0, 0)


def test_wide_matrix_has_one_column_per_exact_title(spark, awkward_dir):
    wide_df = exploration.wide_rating_matrix(spark, awkward_dir, group_id=5)
    sparse_rows = exploration.group_rating_matrix(
        spark, awkward_dir, group_ids=[5]
    ).collect()
    titles = wide_df.columns[1:]
    assert {"Same", "same", "#1 `dotted.name`"} <= set(titles)
    assert len(titles) == sparse_rows[0].n_columns
    ratings_by_user = {
        row.user_id: dict(zip(row.titles, row.stars, strict=True))
        for row in sparse_rows
    }
    assert_same_rows(
        wide_df,
        (
            (user_id, *map(ratings.get, titles))
            for user_id, ratings in ratings_by_user.items()
        ),
    )


def test_approx_movie_audience_is_close_to_exact_counts(spark, medium_dir):
    _, exact_rows = run_sql(
        medium_dir,
        """SELECT movie_id, count(*), count(DISTINCT user_id), count(DISTINCT group_id)
        FROM ratings LEFT JOIN user_groups USING (user_id) WHERE movie_id IS NOT NULL GROUP BY 1""",
    )
    approx_rows = collect_sorted_rows(
        exploration.approx_movie_audience(spark, medium_dir)
    )
    for approx_row, exact_row in zip(approx_rows, sorted(exact_rows), strict=True):
        assert approx_row[:2] == exact_row[:2]
        assert approx_row[2:] == pytest.approx(exact_row[2:], rel=0.04, abs=1)

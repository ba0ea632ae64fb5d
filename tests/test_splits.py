from collections import Counter
from math import ceil

import pytest
from couchvote.plans import splits
from couchvote.plans.exploration_sql import GROUP_PROFILES
from couchvote.sources.inputs import Inputs
from tests.helpers import assert_same_rows, run_sql


def test_stratified_split_is_exact_per_group_and_preserves_rows(
    spark, awkward_dir, any_layout
):
    rows = splits.stratified_split_by_group(spark, awkward_dir).collect()
    total_counts = Counter(row.group_id for row in rows)
    test_counts = Counter(row.group_id for row in rows if row.is_test)
    assert all(
        test_counts[group] == min(ceil(0.3 * n), n - 1)
        for group, n in total_counts.items()
    )
    inputs = Inputs(spark, awkward_dir)
    member_ratings_df = inputs.valid_ratings().join(
        inputs.members(), "user_id", "left_semi"
    )
    assert_same_rows((row[1:-1] for row in rows), member_ratings_df)


def test_profile_split_covers_all_profiles(spark, small_dir):
    rows = splits.holdout_split_profiles(spark, small_dir).collect()
    _, profiles = run_sql(small_dir, GROUP_PROFILES)
    assert_same_rows((row[:3] for row in rows), (profile[:3] for profile in profiles))
    assert sum(row.is_test for row in rows) == ceil(0.3 * len(profiles))


def test_fold_assignment_is_uncorrelated_with_column_values(spark, small_dir):
    folds_pdf = splits.cross_validation_folds(spark, small_dir).toPandas()
    assert len(folds_pdf) == Inputs(spark, small_dir).valid_ratings().count()
    assert (
        folds_pdf.rank().corr()["fold"].drop("fold").abs().max()
        < 4 / len(folds_pdf) ** 0.5
    )

"""Assign users to random groups of near-equal size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from couchvote.defaults import GROUP_SIZE, SEED
from couchvote.functions.columns import split_evenly, integer_divide
from couchvote.operators.ranking import with_shuffled_position
from couchvote.runtime import checkpoint


def validate_user_count(n_users: int, group_size: int) -> None:
    """Raise ``ValueError`` if there are too few users to fill one group."""
    if n_users < group_size:
        raise ValueError(f"{n_users} users cannot fill a group of {group_size}")


def assign_groups_by_position(numbered: DataFrame, group_size: int) -> DataFrame:
    """Replace ``position`` and ``n_rows`` with zero-based ``group_id`` and ``member_pos``.

    ``group_size`` is a minimum: the remainder is distributed evenly, so 25 users at size 10 give
    groups of 13 and 12. Fewer than ``group_size`` users form a single group.
    """
    if group_size < 1:
        raise ValueError(f"a group needs at least one member, not {group_size}")
    n_groups = F.greatest(integer_divide(F.col("n_rows"), group_size), F.lit(1))
    group_id, member_pos = split_evenly(F.col("position"), F.col("n_rows"), n_groups)
    grouped = numbered.withColumns(
        {"group_id": group_id, "member_pos": member_pos.cast("int")}
    )
    return grouped.drop("position", "n_rows")


def _assign_random_groups(users: DataFrame, group_size: int, seed: int) -> DataFrame:
    return assign_groups_by_position(
        with_shuffled_position(users, ["user_id"], seed, "group"), group_size
    )


def assign_groups(
    users: DataFrame, group_size: int = GROUP_SIZE, seed: int = SEED
) -> DataFrame:
    """Randomly assign distinct users to groups of at least ``group_size``; raise if too few."""
    users = checkpoint(users.select("user_id"))
    validate_user_count(users.count(), group_size)
    return _assign_random_groups(users, group_size, seed)


def extend_groups(
    members: DataFrame, users: DataFrame, group_size: int = GROUP_SIZE, seed: int = SEED
) -> DataFrame:
    """Append new random groups for the ``users`` not in ``members``, and add an ``is_new`` flag.

    New group ids continue from the highest existing id, and existing groups do not change.
    """
    new_users = users.select("user_id").distinct().join(members, "user_id", "left_anti")
    next_group_id = members.agg(F.coalesce(F.max("group_id") + 1, F.lit(0))).scalar()
    new_members = _assign_random_groups(
        checkpoint(new_users), group_size, seed
    ).withColumns(
        {"group_id": F.col("group_id") + next_group_id, "is_new": F.lit(True)}
    )
    return members.withColumn("is_new", F.lit(False)).unionByName(new_members)

"""Test that groups are paired by shared members without shuffling a row per candidate pair."""

import random
from itertools import combinations

import pytest

from areajoin.operators.cooccurrence import count_shared_members
from areajoin.plans import settings
from tests.comparing import assert_same_rows, collect_rows
from tests.workload import without_broadcasts, workload


@pytest.mark.parametrize("broadcast_bytes", [10_000, 10_000_000])
def test_pairs_with_a_single_shared_member_are_not_shuffled(spark, broadcast_bytes):
    session = without_broadcasts(spark)
    session.conf.set(settings.BROADCAST_BYTES, broadcast_bytes)
    # Distinct grid cells share at most one member (a row or a column). Only cell 0 has a duplicate, group 1600.
    memberships = [
        (cell, member)
        for cell in range(1600)
        for member in (f"row {cell // 40}", f"column {cell % 40}")
    ]
    memberships_df = session.createDataFrame(
        [*memberships, (1600, "row 0"), (1600, "column 0")], "group int, member string"
    )
    with workload(spark) as metrics:
        actual = collect_rows(count_shared_members(memberships_df))
    assert (
        actual == [(0, 1600, 2)] and metrics.largest_shuffle <= memberships_df.count()
    )


def test_multiple_frequent_members_are_each_counted_once(any_session):
    rng = random.Random(7)
    members = {
        group: {member for member in range(50) if rng.random() < 2 / (member + 3)}
        for group in range(40)
    }
    memberships = [
        (group, member) for group in members for member in (*members[group], None)
    ]
    memberships_df = any_session.createDataFrame(
        [*memberships, (None, 0), (None, 1)], "group int, member int"
    )
    shared_counts = [
        (a, b, len(members[a] & members[b])) for a, b in combinations(members, 2)
    ]
    assert_same_rows(
        collect_rows(count_shared_members(memberships_df)),
        [pair for pair in shared_counts if pair[2] >= 2],
    )


@pytest.mark.parametrize("memberships", [[], [(1, 1), (2, 2)], [(1, 1), (2, 1)]])
def test_fewer_than_two_shared_members_yields_no_pairs(spark, memberships):
    assert (
        collect_rows(
            count_shared_members(
                spark.createDataFrame(memberships, "group int, member int")
            )
        )
        == []
    )

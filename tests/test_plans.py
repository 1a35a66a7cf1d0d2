"""Tests that queries produce physical plans that scale to large inputs."""

import re

import pytest

from areajoin.dataset import Dataset
from areajoin.plans.lineage import materialize
from areajoin.plans.partitions import estimate_input_bytes
from areajoin.reports.fences import visitor_own_fence_check
from areajoin.reports.sites import site_shared_visitors

LOOKUPS = {
    "containment": lambda data: data.with_plate(data.sightings("user_mac")).select(
        "plate_id"
    ),
    "nearest": lambda data: data.with_nearest_cycle(
        data.sightings("user_mac"), "cycle"
    ).select("cycle"),
}


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.parametrize("lookup", LOOKUPS)
def test_small_catalog_lookup_scans_points_once_without_shuffle(
    spark, town, plan_of, lookup
):
    plan = plan_of(LOOKUPS[lookup](Dataset(spark, town.folder)))
    assert "BroadcastHashJoin" in plan and not re.search(
        r"\bExchange|NestedLoop|Cartesian|EvalPython", plan
    )
    assert "PushedFilters: [IsNotNull(user_mac)]" in plan
    assert re.findall(r"ReadSchema: (.*)", plan) == [
        "struct<user_mac:string,longitude:string,latitude:string>"
    ]


@pytest.mark.parametrize("lookup", LOOKUPS)
def test_catalog_over_broadcast_threshold_uses_salted_join(
    cramped, town, plan_of, lookup
):
    plan = plan_of(LOOKUPS[lookup](Dataset(cramped, town.folder)))
    assert (
        "SortMergeJoin" in plan
        and "_salt" in plan
        and not re.search("NestedLoop|Cartesian", plan)
    )


@pytest.fixture
def all_plans(monkeypatch, plan_of):
    """Return a function that captures the plans of a query's intermediate checkpoints and final result."""

    def capture_plans(query, session, folder) -> str:
        plans, df_class = [], type(session.range(0))
        original_checkpoint = df_class.checkpoint
        monkeypatch.setattr(
            df_class,
            "checkpoint",
            lambda df: plans.append(plan_of(df)) or original_checkpoint(df),
        )
        final_plan = plan_of(query(session, folder))
        return "".join([*plans, final_plan])

    return capture_plans


def test_sightings_are_sampled_once_and_read_once_with_many_fences(
    cramped, town, all_plans
):
    plans = all_plans(visitor_own_fence_check, cramped, town.folder)
    sample_schema, scan_schema = re.findall(
        r"ReadSchema: struct<(.*longitude.*)>", plans
    )
    assert (
        sample_schema == "longitude:string,latitude:string,case_id:bigint"
        and "user_mac" in scan_schema
    )


def test_site_pairing_uses_single_self_join(cramped, town, all_plans):
    plans = all_plans(site_shared_visitors, cramped, town.folder)
    assert len(re.findall(r"Join condition: \(group_a#\w+ < group_b", plans)) == 1


def test_size_estimates_stay_bounded_across_iterative_joins(spark):
    df = spark.range(2)
    for _ in range(8):
        df = materialize(df.join(df, "id"))
    assert estimate_input_bytes(df) < 2**63 and df.count() == 2


def test_reused_coordinates_are_parsed_once(spark, town, plan_of):
    operators = plan_of(Dataset(spark, town.folder).located_sightings()).split("\n\n")
    assert sum("try_cast(longitude" in operator for operator in operators) == 1

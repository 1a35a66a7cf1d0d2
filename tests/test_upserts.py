"""Tests for shuffle volume and edge cases when upserting batches into stored tables. Devices are synthetic."""

from datetime import date

from pyspark.sql import functions as F
from pyspark.sql.functions import col

from areajoin.dataset import LOCATION_TYPES, Dataset
from areajoin.jobs.profiles import DeviceProfiles
from areajoin.operators.groups import first_per_key
from areajoin.sources.schemas import declared_schema
from areajoin.sources.snapshots import SnapshotTable
from areajoin.sources.upserts import UpsertTable
from tests.comparing import assert_same_rows, collect_rows
from tests.workload import workload

MARCH, APRIL = date(2024, 3, 1), date(2024, 4, 1)
IN_PLATE_10 = ("113.11", "22.51")
IN_NO_PLATE = ("5", "5")


def merge(profiles: DeviceProfiles, spark, *estimate_batches: list[tuple]) -> None:
    schemas = (
        declared_schema(f"device_{location_type}", without=["device_type"])
        for location_type in LOCATION_TYPES
    )
    profiles.merge(*map(spark.createDataFrame, estimate_batches, schemas))


def test_merge_shuffles_estimates_and_both_profile_versions_once_each(
    spark, town, tmp_path
):
    profiles = DeviceProfiles(Dataset(spark, town.folder), str(tmp_path))
    estimates = [(f"device {i}", *IN_PLATE_10, APRIL) for i in range(500)]
    merge(profiles, spark, estimates, estimates)
    paths_before = profiles.table.paths()
    with workload(spark) as metrics:
        merge(profiles, spark, estimates + estimates[:1] * 2000, estimates)
    assert profiles.table.paths() == paths_before
    assert metrics.all_shuffles < 4.1 * len(estimates)


def test_merge_handles_empty_batches_and_duplicate_or_incomplete_estimates(
    spark, town, tmp_path
):
    profiles = DeviceProfiles(Dataset(spark, town.folder), str(tmp_path))
    invalid = [
        (None, *IN_PLATE_10, APRIL),
        ("lost", None, "22.51", APRIL),
        ("both", "N/A", "", APRIL),
    ]
    merge(profiles, spark, [], [])
    merge(
        profiles,
        spark,
        [("both", *IN_NO_PLATE, None), ("home", *IN_PLATE_10, None)] * 2 + invalid,
        invalid,
    )
    merge(profiles, spark, [], [])
    tied = [("both", *IN_PLATE_10, MARCH), ("both", *IN_NO_PLATE, MARCH)]
    merge(profiles, spark, tied[:1], [*tied, ("", *IN_PLATE_10, APRIL)])
    assert_same_rows(
        collect_rows(profiles.read().drop("home_cycle", "work_cycle")),
        [
            ("both", MARCH, 10, MARCH, 0),
            ("home", None, 10, None, None),
            ("", None, None, APRIL, 10),
        ],
    )


def test_upsert_treats_null_values_as_equal_and_never_matches_null_keys(
    any_session, tmp_path
):
    snapshot_table = SnapshotTable(any_session, str(tmp_path), bucket_column="id")
    upsert_table = UpsertTable(
        snapshot_table, ["id"], lambda df: df.groupBy("id").agg(F.max("n").alias("n"))
    )

    def upsert(*rows: tuple) -> set[str]:
        upsert_table.upsert(any_session.createDataFrame(list(rows), "id int, n int"))
        return set(snapshot_table.paths())

    assert upsert((1, None), (2, None), (None, 1)) == upsert((1, None), (1, None))
    upsert((2, 7), (2, 7), (None, 1))
    assert_same_rows(
        collect_rows(snapshot_table.read()), [(1, None), (2, 7), (None, 1), (None, 1)]
    )


def test_first_per_key_returns_first_row_of_each_non_empty_subset(spark):
    rows = [
        (1, "a", 2),
        (1, "a", None),
        (1, "b", 3),
        (1, "b", 3),
        (None, "b", 5),
        (2, "c", 1),
        (2, None, 1),
    ]
    df = spark.createDataFrame(rows, "key int, side string, rank int")
    first_rows_df = first_per_key(
        df, ["key"], ["rank"], subsets=[col("side") == side for side in "ab"]
    )
    assert_same_rows(
        collect_rows(first_rows_df), [(1, "a", None), (1, "b", 3), (None, "b", 5)]
    )

"""Tests for matching sightings to their own site's fences. Devices and fences are synthetic."""

from pyspark.sql.functions import lit

from areajoin.operators.containment import AreaIndex
from areajoin.reports.sites import site_shared_visitors
from tests import brute
from tests.comparing import collect_rows
from tests.town import sighting_row, write_tables
from tests.workload import with_low_broadcast_threshold, without_broadcasts, workload


def test_sightings_in_other_sites_fences_are_not_shuffled(spark, tmp_path):
    fences = [(site, site, "circle", None, str(10 * site), "1", 0.5) for site in (1, 2)]
    own_fence_rows = [
        sighting_row(device, 10 * site, 1, site=site)
        for device in "ab"
        for site in (1, 2)
    ]
    other_fence_rows = [sighting_row(f"device {i}", 20, 1, site=1) for i in range(3000)]
    folder = write_tables(
        tmp_path,
        {"site_fences": fences, "visitor_map": own_fence_rows + other_fence_rows},
    )
    with workload(spark) as metrics:
        actual = collect_rows(site_shared_visitors(without_broadcasts(spark), folder))
    assert (
        actual == [(1, 2, 2, 1.0)]
        and metrics.largest_shuffle < len(other_fence_rows) / 10
    )


def test_sightings_in_own_fences_are_shuffled_once_with_large_index(spark, tmp_path):
    fences = [
        (site, site, "polygon", "0,0;4,0;4,4;0,4", None, None, None) for site in (1, 2)
    ]
    longitudes = [i / 1000 for i in range(1000)]
    boundary_rows = [
        sighting_row(device, lng, 0, site=site)
        for device in "ab"
        for site in (1, 2)
        for lng in longitudes
    ]
    folder = write_tables(
        tmp_path, {"site_fences": fences, "visitor_map": boundary_rows}
    )
    with workload(spark) as metrics:
        actual = collect_rows(
            site_shared_visitors(with_low_broadcast_threshold(spark), folder)
        )
    assert actual == [(1, 2, 2, 1.0)] and metrics.all_shuffles < 1.5 * len(
        boundary_rows
    )


def test_scope_column_type_may_differ_between_points_and_areas(spark):
    areas_df = brute.create_rings_df(
        spark, {7: brute.parse_ring("0,0;4,0;4,4;0,4")}
    ).withColumn("site", lit(1))
    points_df = spark.range(3).selectExpr("id AS site", "5L AS x", "5L AS y")
    matches_df = AreaIndex(areas_df, "key", scope=["site"]).counted_matches(
        points_df, "n"
    )
    assert collect_rows(matches_df.select("site", "key", "n")) == [(1, 7, 1)]

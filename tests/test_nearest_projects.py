"""Tests for matching homes to the nearest project without shuffling candidates. Homes and projects are synthetic."""

import math
import random
from datetime import date

from areajoin.functions.coordinates import units
from areajoin.functions.geometry import Box, Point, distance
from areajoin.operators.localities import TASK
from areajoin.operators.neighbours import NeighbourSearch
from areajoin.reports.surroundings import home_nearest_project
from tests import brute
from tests.comparing import assert_same_rows, collect_rows
from tests.town import write_tables
from tests.workload import without_broadcasts, workload

APRIL = date(2024, 4, 1)
EDGE_CASE_HOMES = [
    *[("tied", "5", "1", APRIL)] * 2,
    ("tied", "9", "1", None),
    ("", "0", "0", None),
    ("failed", "0", "0", APRIL),
    ("lost", "N/A", "1", APRIL),
    (None, "5", "1", APRIL),
]


def nearest_projects(spark, folder, projects: list[tuple]) -> list[tuple]:
    tables = {
        "device_home": [
            (mac, lng, lat, None, day) for mac, lng, lat, day in EDGE_CASE_HOMES
        ],
        "project_info": [
            (key, key, None, lng, lat, *[None] * 4) for key, lng, lat in projects
        ],
    }
    return collect_rows(home_nearest_project(spark, write_tables(folder, tables)))


def build_encircled_cluster(
    spark,
) -> tuple[NeighbourSearch, set[brute.Vertex], list[brute.Vertex]]:
    """Build a search over points clustered in one cell, surrounded by sites that are each nearest to some point."""
    points = set(
        brute.lattice_points(random.Random(26), 1000, 200, "0.00001", "10.299")
    )
    angles = [math.tau * (i + 0.3) / 30 for i in range(30)]
    sites = [
        tuple(
            units("10.3") + int(units("3") * trig_fn(angle))
            for trig_fn in (math.cos, math.sin)
        )
        for angle in angles
    ]
    sites_df = spark.createDataFrame(sites, "site_x long, site_y long")
    sites_df = sites_df.select("*", *Box.at(Point.named("site_")).columns())
    return (
        NeighbourSearch(
            spark.createDataFrame(list(points), "x long, y long"), sites_df
        ),
        points,
        sites,
    )


def test_candidates_are_not_shuffled_when_sites_exceed_broadcast_threshold(spark):
    site = Point.named("site_")
    with workload(spark) as metrics:
        search, points, sites = build_encircled_cluster(without_broadcasts(spark))
        actual = collect_rows(
            search.closest(distance(Point.named(), site)).select("x", "y", *site)
        )
    assert_same_rows(
        actual,
        [
            (*point, *min(sites, key=lambda s: brute.squared_distance(point, s)))
            for point in points
        ],
    )
    assert metrics.all_shuffles < 4 * len(points)


def test_skewed_cell_is_split_across_tasks(cramped):
    search, points, _ = build_encircled_cluster(cramped)
    task_sizes = collect_rows(
        search.candidates()
        .select(TASK, "x", "y")
        .distinct()
        .groupBy(TASK)
        .count()
        .drop(TASK)
    )
    assert sum(size for (size,) in task_sizes) == len(points) and max(task_sizes) < (
        len(points) / 10,
    )


def test_handles_ties_duplicates_and_incomplete_rows(any_session, tmp_path):
    projects = [
        (7, "3", "4"),
        (7, "3", "4"),
        (8, "3", "4"),
        (6, "7", "4"),
        (1, "0", "0"),
        (2, None, "1"),
    ]
    expected = [("tied", 6, math.sqrt(13)), ("", 7, 5.0), ("failed", 7, 5.0)]
    assert_same_rows(nearest_projects(any_session, tmp_path, projects), expected)


def test_homes_are_kept_when_no_project_has_valid_coordinates(any_session, tmp_path):
    actual = nearest_projects(any_session, tmp_path, [(1, "0", "0"), (2, "", None)])
    assert_same_rows(actual, [(mac, None, None) for mac in ("tied", "", "failed")])

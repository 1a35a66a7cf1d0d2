"""Tests for k-nearest-neighbour ranking by grid cell. Projects and deals are synthetic."""

import heapq
import random
from datetime import date
from decimal import Decimal

from areajoin.functions.geometry import Box, Point, squared_distance
from areajoin.operators.neighbours import NeighbourSearch
from areajoin.reports.market import project_comparables
from tests import brute
from tests.comparing import assert_same_rows, collect_rows
from tests.town import write_tables
from tests.workload import workload


def nearest(position: brute.Vertex, sites: list[brute.Vertex], k: int) -> list[int]:
    return heapq.nsmallest(
        k,
        range(len(sites)),
        key=lambda index: brute.squared_distance(position, sites[index]),
    )


def test_project_comparables_does_not_shuffle_candidates(spark, tmp_path):
    positions = [(x, y) for x in range(1, 31) for y in range(1, 31)]
    sale = date(2024, 1, 1), Decimal("80.00"), Decimal("160.00")
    tables = {
        "project_info": [
            (key, key, None, str(x), str(y), *[None] * 4)
            for key, (x, y) in enumerate(positions)
        ],
        "deal_info": [(key, key, *[None] * 4, *sale) for key in range(len(positions))],
    }
    with workload(spark) as metrics:
        actual = project_comparables(spark, write_tables(tmp_path, tables))
        actual = collect_rows(
            actual.select("project_id", "comparable_rank", "comparable_id")
        )
    expected = [
        (key, *entry)
        for key, pos in enumerate(positions)
        for entry in enumerate(nearest(pos, positions, 6)[1:], 1)
    ]
    assert_same_rows(actual, expected)
    assert metrics.largest_shuffle < 50 * len(positions)


def test_dense_cell_is_ranked_in_chunks(cramped):
    rng = random.Random(25)
    site = Point.named("site_")
    sites = brute.lattice_points(rng, 12, 5, "1", "100")
    positions = set(brute.lattice_points(rng, 100, 40, "0.00001", "102"))
    sites_df = cramped.createDataFrame(
        [(key, *pos) for key, pos in enumerate(sites)],
        "key int, site_x long, site_y long",
    )
    points_df = cramped.createDataFrame(list(positions), "x long, y long")
    search = NeighbourSearch(
        points_df, sites_df.select("*", *Box.at(site).columns()), 3
    )
    ranked_df = search.ranked(
        [squared_distance(Point.named(), site), "key"], "rank"
    ).select("x", "y", "rank", "key")
    expected = [
        (*pos, *entry)
        for pos in positions
        for entry in enumerate(nearest(pos, sites, 3), 1)
    ]
    assert_same_rows(collect_rows(ranked_df), expected)

import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from areajoin.functions.coordinates import units
from areajoin.functions.geometry import Box, Point, distance
from areajoin.operators.nearest import CircleLocator
from areajoin.operators.neighbours import NeighbourSearch
from areajoin.operators.proximity import proximity_links, sum_within_radius
from tests import brute
from tests.comparing import assert_same_rows, collect_rows

POINTS_SCHEMA = "x bigint, y bigint"
CIRCLES_SCHEMA = "name string, circle struct<x: float, y: float, radius: float>"


def random_skewed_points(rng: random.Random, count: int) -> list[brute.Vertex]:
    """Generate a dense cluster, sparser surrounding points and a few distant outliers."""
    lattices = [
        (count, "0.001", "113"),
        (count // 2, "0.05", "112"),
        (count // 8, "9", "-170"),
        (2, "900", "0"),
    ]
    return [
        point
        for size, step, origin in lattices
        for point in brute.lattice_points(rng, size, 40, step, origin)
    ]


@pytest.fixture(scope="module")
def rankings():
    """Return random circles and their brute-force ranking, nearest first, for each query point."""
    rng = random.Random(21)
    centres = (np.array(random_skewed_points(rng, 40)) / 1e12).astype("float32")
    radii = np.array(
        rng.choices([0, 0.001, 0.002, 0.3, 20], [2, 8, 8, 1, 0.3], k=len(centres)),
        "float32",
    )
    names = [
        f"{rng.choice(['a', 'B', 'é', '港', '😀', 'ｚ'])}{number}"
        for number in range(len(centres))
    ]
    ranked = {}
    for point in random_skewed_points(rng, 300):
        distances = np.sqrt(
            ((centres - (np.array(point) / 1e12).astype("float32")) ** 2).sum(axis=1)
        )
        candidates = zip(
            np.where(distances <= radii, 0, distances),
            names,
            distances.tolist(),
            (distances <= radii).tolist(),
        )
        ranked[point] = [candidate[1:] for candidate in sorted(candidates)]
    return list(zip(names, np.column_stack([centres, radii]).tolist())), ranked


def test_nearest_circles_match_float32_brute_force(any_session, rankings):
    circles, ranked = rankings
    locator = CircleLocator(
        any_session.createDataFrame(circles, CIRCLES_SCHEMA), "name"
    )
    points_df = any_session.createDataFrame([*ranked, (None, None)], POINTS_SCHEMA)
    nearest = [(*point, candidates[0][0]) for point, candidates in ranked.items()]
    assert_same_rows(
        collect_rows(locator.assign(points_df, "name")), [*nearest, (None, None, None)]
    )
    top_k = [
        (*point, rank, *candidate)
        for point, candidates in ranked.items()
        for rank, candidate in enumerate(candidates[:3], 1)
    ]
    assert_same_rows(collect_rows(locator.ranked(points_df, 3)), top_k)


def test_handles_fewer_circles_than_requested(any_session):
    points_df = any_session.createDataFrame([(units("-3"), units("4"))], POINTS_SCHEMA)
    single_locator = CircleLocator(
        any_session.createDataFrame([("only", (0.0, 0.0, 1.0))], CIRCLES_SCHEMA), "name"
    )
    assert collect_rows(single_locator.ranked(points_df, 3).drop("x", "y")) == [
        (1, "only", 5.0, False)
    ]
    empty_locator = CircleLocator(
        any_session.createDataFrame([], CIRCLES_SCHEMA), "name"
    )
    assert collect_rows(empty_locator.assign(points_df, "name").select("name")) == [
        (None,)
    ]


def test_neighbour_search_returns_all_ties_at_any_distance(any_session):
    rng = random.Random(22)
    site = Point.named("site_")
    sites = set(random_skewed_points(rng, 1500))
    points = set(random_skewed_points(rng, 300))
    sites_df = any_session.createDataFrame(list(sites), "site_x bigint, site_y bigint")
    sites_df = sites_df.select("*", *Box.at(site).columns())
    search = NeighbourSearch(
        any_session.createDataFrame(list(points), POINTS_SCHEMA), sites_df
    )
    expected = []
    for point in points:
        sq_distances = {
            candidate: brute.squared_distance(point, candidate) for candidate in sites
        }
        min_sq_distance = min(sq_distances.values())
        expected += [
            (*point, *candidate)
            for candidate, sq_distance in sq_distances.items()
            if sq_distance == min_sq_distance
        ]
    assert_same_rows(
        collect_rows(
            search.closest(distance(Point.named(), site)).select("x", "y", *site)
        ),
        expected,
    )


def test_sum_within_radius_includes_boundary(any_session):
    rng, radius = random.Random(23), units("0.005")
    items = [brute.lattice_points(rng, 2, 14, "0.001", "-0.007") for _ in range(700)]
    items += [[start, start] for start, _ in items] + [items[0]] * 500
    centres = set(brute.lattice_points(rng, 80, 24, "0.001", "-0.012"))
    items_df = any_session.createDataFrame(
        [(*a, *b, 2) for a, b in items], "x1 long, y1 long, x2 long, y2 long, n long"
    )
    sums_df = sum_within_radius(
        any_session.createDataFrame(list(centres), POINTS_SCHEMA),
        items_df,
        radius,
        ["n"],
    )
    expected = {
        centre: sum(
            2
            for endpoints in items
            if all(
                brute.squared_distance(centre, point) <= radius**2
                for point in endpoints
            )
        )
        for centre in centres
    }
    assert_same_rows(
        collect_rows(sums_df),
        [(*centre, total) for centre, total in expected.items() if total],
    )


def test_proximity_links_preserve_connected_components(any_session):
    rng, radius = random.Random(24), units("0.0005")
    points = brute.lattice_points(
        rng, 350, 100, "0.0001", "-0.005"
    ) + brute.lattice_points(rng, 300, 99, "0.000002")
    nodes_df = any_session.createDataFrame(
        [(node, *point) for node, point in enumerate(points)],
        f"node bigint, {POINTS_SCHEMA}",
    )
    edges = collect_rows(
        proximity_links(nodes_df, radius).filter(col("src") != col("dst"))
    )
    pairs = [(a, b) for a in range(len(points)) for b in range(a)]
    close_pairs = [
        (a, b)
        for a, b in pairs
        if brute.squared_distance(points[a], points[b]) <= radius**2
    ]
    assert brute.components(edges) == brute.components(close_pairs)
    assert len(edges) < len(close_pairs) / 10

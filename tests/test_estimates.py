"""Test that estimates and samples stay within their stated error bounds of the exact results."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from areajoin.jobs.reach import approx_plate_reach
from areajoin.reports.assignments import plate_review_sample
from areajoin.reports.commutes import approx_commute_quantiles, plate_commute_rank
from areajoin.reports.footfall import approx_heavy_devices
from areajoin.reports.shapes import SIMPLIFY_TOLERANCE, simplified_rings
from tests import brute
from tests.comparing import collect_rows


def test_reach_approximates_rolling_seven_day_distinct_devices(spark, tables):
    query = """
        WITH seen AS (
            SELECT plate, create_time::DATE AS day, user_mac FROM sightings
            WHERE plate <> 0 AND user_mac IS NOT NULL AND create_time IS NOT NULL
        )
        SELECT a.plate, a.day, count_if(a.day = b.day), count(DISTINCT user_mac)
        FROM (SELECT DISTINCT plate, day FROM seen) a JOIN seen b ON a.plate = b.plate AND a.day - b.day BETWEEN 0 AND 6
        GROUP BY ALL ORDER BY ALL
    """
    actual = sorted(collect_rows(approx_plate_reach(spark, tables.folder)))
    exact = tables.rows(query, "sightings")
    assert [row[:3] for row in actual] == [row[:3] for row in exact]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in exact], rel=0.05, abs=2
    )


def test_heavy_hitters_include_frequent_and_exclude_rare_devices(spark, tables):
    query = """
        SELECT (district_id, user_mac), (count(*), sum(count(*)) OVER (PARTITION BY district_id))
        FROM sightings JOIN plates p ON plate = p.plate_id
        WHERE user_mac IS NOT NULL AND district_id IS NOT NULL GROUP BY district_id, user_mac
    """
    exact = dict(tables.rows(query, "sightings"))
    actual = {
        row[:2]: row[2:]
        for row in collect_rows(approx_heavy_devices(spark, tables.folder))
    }
    assert actual.keys() >= {
        device for device, (count, total) in exact.items() if count >= 0.02 * total
    }
    for device, (estimate, reported_total) in actual.items():
        count, total = exact[device]
        assert (
            reported_total == total
            and count >= 0.01 * total
            and abs(estimate - count) <= 0.01 * total
        )


def test_commute_quantiles_are_within_rank_error_bounds(spark, tables):
    query = """
        SELECT district_id, list(distance ORDER BY distance) FROM commuters JOIN plates ON plate_id = home_plate_id
        WHERE district_id IS NOT NULL GROUP BY ALL
    """
    exact = dict(tables.rows(query, "commuters"))
    actual = collect_rows(approx_commute_quantiles(spark, tables.folder))
    assert {row[0]: row[1] for row in actual} == {
        district: len(distances) for district, distances in exact.items()
    }
    for district, count, *values in actual:
        for quantile, value in zip((0.5, 0.9, 0.99), values):
            min_rank = max(math.floor((quantile - 0.005) * count), 1)
            max_rank = min(math.ceil((quantile + 0.005) * count), count)
            assert (
                exact[district][min_rank - 1] - 1e-12
                <= value
                <= exact[district][max_rank - 1] + 1e-12
            )


def test_commute_rank_is_a_fixed_point(spark, tables):
    query = "SELECT home_plate_id, work_plate_id FROM commuters WHERE home_plate_id <> work_plate_id"
    commutes = tables.rows(query, "commuters")
    actual = collect_rows(plate_commute_rank(spark, tables.folder))
    out_degree, in_degree = (Counter(endpoints) for endpoints in zip(*commutes))
    scores = {plate: score for plate, _, score in actual}
    assert scores.keys() == out_degree.keys() | in_degree.keys() and sum(
        scores.values()
    ) == pytest.approx(1)
    dangling_mass = sum(
        score for plate, score in scores.items() if plate not in out_degree
    )
    for plate, inbound_count, score in actual:
        inbound_mass = sum(
            scores[home] / out_degree[home] for home, work in commutes if work == plate
        )
        assert inbound_count == in_degree[plate]
        assert score == pytest.approx(
            (0.15 + 0.85 * dangling_mass) / len(scores) + 0.85 * inbound_mass, rel=1e-4
        )


def test_review_sample_is_complete_unbiased_and_deterministic(spark, cramped, town):
    query = "SELECT plate, list(DISTINCT (x, y)) FROM sightings WHERE x IS NOT NULL GROUP BY ALL"
    positions = {
        plate: sorted(points) for plate, points in town.rows(query, "sightings")
    }
    sample = sorted(collect_rows(plate_review_sample(spark, town.folder)))
    assert sample == sorted(collect_rows(plate_review_sample(cramped, town.folder)))

    ranks = defaultdict(list)
    for plate, pick_no, count, x, y in sample:
        ranks[plate].append(positions[plate].index((x.scaleb(12), y.scaleb(12))))
        assert (pick_no, count) == (len(ranks[plate]), len(positions[plate]))
    assert all(
        len(set(ranks[plate])) == len(ranks[plate]) == min(20, len(positions[plate]))
        for plate in positions
    )
    in_lower_half = [
        rank < len(positions[plate]) / 2
        for plate in ranks
        for rank in ranks[plate]
        if len(positions[plate]) > 40
    ]
    assert abs(np.mean(in_lower_half) - 0.5) < 1.5 / math.sqrt(len(in_lower_half))


def test_dropped_vertices_are_within_tolerance_of_simplified_edges(spark, tables):
    query = "SELECT id, list((x, y) ORDER BY place) FROM ring_vertices WHERE kind = 'plate' GROUP BY ALL"
    rings = dict(tables.rows(query, "ring_vertices"))
    actual = collect_rows(simplified_rings(spark, tables.folder))
    assert {row[0]: row[1] for row in actual} == {
        plate: len(ring) for plate, ring in rings.items()
    }

    def is_within_tolerance(
        closed_ring: list[brute.Vertex], first: int, last: int
    ) -> bool:
        distances = (
            brute.distance_to_edge(closed_ring[first], closed_ring[last], vertex)
            for vertex in closed_ring[first + 1 : last]
        )
        return all(distance <= SIMPLIFY_TOLERANCE for distance in distances)

    excess_vertices = 0
    for plate, count, kept_count, kept_indices in actual:
        closed_ring = [*rings[plate], rings[plate][0]]
        assert (
            kept_indices[0] == 1
            and kept_indices == sorted(set(kept_indices))
            and kept_count == len(kept_indices)
        )
        assert all(
            is_within_tolerance(closed_ring, first - 1, last - 1)
            for first, last in zip(kept_indices, [*kept_indices[1:], count + 1])
        )
        # Computing the minimum vertex count takes cubic time, so use a lower bound of zero for large rings.
        min_vertices = [0]
        for last in range(1, count + 1 if count < 60 else 0):
            min_vertices.append(
                1
                + min(
                    min_vertices[first]
                    for first in range(last)
                    if is_within_tolerance(closed_ring, first, last)
                )
            )
        excess_vertices += kept_count - 2 * min_vertices[-1]
    assert excess_vertices <= 0

"""Tests for plate topology repair, dissolved district outlines and area shares."""

import random
from collections import defaultdict

import pytest

from areajoin.functions.coordinates import units
from areajoin.operators import overlay
from areajoin.reports import topology
from tests import brute
from tests.comparing import assert_same_rows, collect_rows
from tests.town import sighting_row, square, write_tables

# Plate 1 has an enclave, 2 overlaps 1, 3 self-intersects, and a concave vertex in 5 leaves a sliver between it and 4.
PLATES = {
    -1: square(1, 1, 1),
    1: square(0, 0, 4),
    2: square(3, 0, 4)[::-1],
    3: [(10, 0), (12, 2), (12, 0), (10, 2)],
    4: square(0, 10, 1),
    5: [*square(1, 10, 1), (1.0001, 10.5)],
    6: square(0, 0, 4),
}


def vertex_rows(rings: dict, convert) -> list[tuple]:
    return [
        (key, *map(convert, vertex), i)
        for key, ring in rings.items()
        for i, vertex in enumerate(ring)
    ]


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    cycles = {
        "across": square(2, 2, 4),
        "bow tie": [(3, 0), (5, 2), (5, 0), (3, 2)],
        "needle": [(4, 3), (10, 3), (10, 3.000001), (4, 3.000001)],
        "doubled": square(0, 0, 1) * 2,
        "flat": [(0, 0), (1, 1), (3, 3)],
    }
    points = [(0.5, 0.5), (1.5, 1.5), (5, 1), (10.5, 1), (1.00005, 10.5), (50, 50)]
    tables = {
        "plate_coordinates": vertex_rows(PLATES, float) + [(7, None, 1.0, 1)],
        "cycle_coordinates": vertex_rows(cycles, str),
        "plates": [
            (plate, None, district)
            for plate, district in {-1: None, 1: 1, 2: 1, 3: 1, 4: 2, 5: 2}.items()
        ],
        "districts": [(1, "Old town", "Town")],
        "visitor_map": [sighting_row("a", x, y) for x, y in points],
    }
    return write_tables(tmp_path_factory.mktemp("map"), tables)


def test_repair_resolves_intersections_and_closes_slivers(spark, folder):
    rings_df = topology.plate_topology_repair(spark, folder).select(
        "plate_id", "is_hole", "area"
    )
    exterior_areas = [
        (-1, 1.0),
        (1, 16.0),
        (2, 12.0),
        (3, 1.0),
        (3, 1.0),
        (4, 1.0),
        (5, 1.0),
    ]
    assert_same_rows(
        collect_rows(rings_df),
        [(1, True, 1.0), *((plate, False, area) for plate, area in exterior_areas)],
    )


def test_districts_have_holes_and_islands(spark, folder):
    rings_df = topology.district_outlines(spark, folder).select(
        "district_id", "district_name", "is_hole", "area"
    )
    old_town_rings = [(False, 28.0), (True, 1.0), (False, 1.0), (False, 1.0)]
    assert_same_rows(
        collect_rows(rings_df),
        [*((1, "Old town", *ring) for ring in old_town_rings), (2, None, False, 2.0)],
    )


def test_district_footfall_includes_slivers_and_excludes_holes(spark, folder):
    assert sorted(
        collect_rows(topology.district_footfall_by_outline(spark, folder))
    ) == [(1, 3, 1), (2, 1, 1)]


def test_cycle_plate_area_shares(spark, folder):
    shares = {
        (cycle, plate): share
        for cycle, plate, share in collect_rows(
            topology.cycle_plate_shares(spark, folder)
        )
    }
    expected = {("across", 1): 0.25, ("across", 2): 0.25, ("across", 0): 0.5}
    expected |= {
        ("bow tie", 1): 0.5,
        ("bow tie", 2): 0.5,
        ("needle", 2): 0.5,
        ("needle", 0): 0.5,
    }
    assert shares == pytest.approx(expected, abs=0.005)


def test_gap_around_island_is_closed_only_when_narrow(spark):
    def build_enclosure(x_offset: int, first_key: int) -> dict:
        sides = [
            (0, 0, 300, 100),
            (0, 200, 300, 300),
            (0, 100, 100, 200),
            (200, 100, 300, 200),
        ]
        boxes = ([(x1, y1), (x2, y1), (x2, y2), (x1, y2)] for x1, y1, x2, y2 in sides)
        return {
            key: [(x_offset + x, y) for x, y in box]
            for key, box in enumerate(boxes, first_key)
        }

    unscaled_rings = {
        **build_enclosure(0, 10),
        1: square(101, 101, 98),
        **build_enclosure(1000, 20),
        2: square(1140, 140, 20),
    }
    step = units("0.001")
    rings = {
        key: [(x * step, y * step) for x, y in ring]
        for key, ring in unscaled_rings.items()
    }
    borders = overlay.close_slivers(
        overlay.find_borders(brute.create_rings_df(spark, rings), "key"), 5 * step
    )
    islands_df = (
        overlay.trace_outlines(borders, "key").filter("key < 10").select("key", "area")
    )
    assert_same_rows(
        collect_rows(islands_df), [(1, (100.0 * step) ** 2), (2, (20.0 * step) ** 2)]
    )


def test_overlay_assigns_each_point_to_lowest_containing_key(spark):
    rng = random.Random(51)
    rings = {
        key: brute.lattice_points(rng, rng.randint(3, 7), 12, "0.01", "113")
        for key in range(12)
    }
    outlines_df = overlay.trace_outlines(
        overlay.find_borders(brute.create_rings_df(spark, rings), "key"), "key"
    )
    repaired = defaultdict(list)
    for key, ring in collect_rows(outlines_df.select("key", "ring")):
        repaired[key].append([(vertex["x"], vertex["y"]) for vertex in ring])

    for _ in range(1500):
        point = tuple(units("113") + rng.randrange(units("0.11")) for _ in "xy")
        containing_keys = [
            key
            for key, parts in repaired.items()
            if sum(brute.contains(part, point, 0) for part in parts) % 2
        ]
        assert (
            containing_keys
            == [key for key, ring in rings.items() if brute.contains(ring, point, 0)][
                :1
            ]
        )

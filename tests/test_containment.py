import random

import pytest

from areajoin.functions.coordinates import units
from areajoin.functions.geometry import EDGE_TOLERANCE
from areajoin.operators.catalog import assemble_rings, bounding_circles
from areajoin.operators.containment import AreaIndex
from areajoin.operators.locate import (
    assign_containing,
    assign_nearest,
    locate,
    locate_stream,
)
from areajoin.operators.nearest import CircleLocator
from tests import brute
from tests.comparing import assert_same_rows, collect_rows

POINTS_SCHEMA = "x bigint, y bigint"
SQUARE = brute.parse_ring("0,0;4,0;4,4;0,4")


def build_edge_case_map() -> tuple[dict[int, list[brute.Vertex]], list[brute.Vertex]]:
    """Generate rings of varied sizes, some with self-intersections or outliers, and points on or near their edges."""
    rng = random.Random(11)
    # The second lattice has steps of 2**30 units, which puts vertices exactly on grid cell boundaries.
    lattices = [
        ("0.001", "113"),
        ("0.001073741824", "-0.004294967296"),
        ("0.00001", "0"),
        ("0.001", "-99999"),
    ]
    rings, points = {}, []
    for key in range(1, 121):
        step, origin = rng.choice(lattices)
        x_offset = rng.randrange(12) * 6 * units(step)
        ring = [
            (x + x_offset, y)
            for x, y in brute.lattice_points(rng, rng.randint(1, 8), 9, step, origin)
        ]
        if key % 15 == 0:
            ring.append(rng.choice([(0, 0), ring[0][::-1], (ring[0][0], units("50"))]))
        rings[key] = ring
        points += [
            (x + x_offset, y) for x, y in brute.lattice_points(rng, 6, 9, step, origin)
        ]
        for (x1, y1), (x2, y2) in brute.edges(ring):
            y_tolerance = EDGE_TOLERANCE // max(abs(x2 - x1), 10**6)
            for y_offset in (
                0,
                1,
                -y_tolerance,
                y_tolerance + 1,
                rng.randrange(units(step)),
            ):
                eighths = rng.randint(0, 8)
                points.append(
                    (
                        x1 + (x2 - x1) * eighths // 8,
                        y1 + (y2 - y1) * eighths // 8 + y_offset,
                    )
                )
    return rings, points


@pytest.fixture(scope="module")
def awkward():
    rings, points = build_edge_case_map()
    points += points[:1] * 300
    return (
        rings,
        points,
        {
            point: [key for key in rings if brute.contains(rings[key], point)]
            for point in set(points)
        },
    )


def test_matches_and_assignments_equal_brute_force(any_session, awkward):
    rings, points, containing_keys = awkward
    index = AreaIndex(brute.create_rings_df(any_session, rings), "key")
    points_df = any_session.createDataFrame([*points, (None, None)], POINTS_SCHEMA)
    assert_same_rows(
        collect_rows(index.matches(points_df)),
        [(*point, key) for point in points for key in containing_keys[point]],
    )
    expected_assignments = [
        (*point, min(containing_keys[point], default=None)) for point in points
    ]
    assert_same_rows(
        collect_rows(index.assign(points_df, "key")),
        [*expected_assignments, (None, None, None)],
    )


@pytest.mark.parametrize("kind", [AreaIndex, CircleLocator])
def test_locate_stream_is_independent_of_catalog_size(any_session, kind, tmp_path):
    rings_df = brute.create_rings_df(any_session, {1: SQUARE})
    locator = kind(
        bounding_circles(rings_df) if kind is CircleLocator else rings_df, "key"
    )
    any_session.sql("VALUES ('1', '1'), ('x', '1') AS t(lng, lat)").write.parquet(
        str(tmp_path / "in")
    )
    stream_df = any_session.readStream.schema("lng string, lat string").parquet(
        str(tmp_path / "in")
    )
    actual = []
    writer = locate_stream(
        stream_df,
        locator,
        "lng",
        "lat",
        "key",
        lambda batch_df, _: actual.extend(collect_rows(batch_df)),
        miss=0,
    )
    writer.trigger(availableNow=True).start(
        checkpointLocation=str(tmp_path / "checkpoint")
    ).awaitTermination()
    assert sorted(actual) == [("1", "1", 1), ("x", "1", 0)]
    with pytest.raises(ValueError, match="locate_stream"):
        locate(stream_df, locator, "lng", "lat", "key")


@pytest.mark.parametrize("assign", [assign_containing, assign_nearest])
def test_supports_arbitrary_column_names_and_types(any_session, assign):
    vertices_df = any_session.sql(
        "VALUES (7, 0, 0, 1), (7, 4, 0, 2), (7, 0, 4, 3) AS t(`area.id`, `v.x`, `v.y`, `v.no`)"
    )
    rings_df = assemble_rings(vertices_df, "area.id", "v.x", "v.y", "v.no")
    points_df = any_session.sql(
        "SELECT map(1, 'a') `geo.src`, 0 `geo.area`, 1 `geo.lng`, 1 `geo.lat`, 2 `odd``name`"
    )
    result_df = assign(
        points_df, rings_df, "area.id", "geo.lng", "geo.lat", out="geo.area"
    )
    assert (result_df.columns, collect_rows(result_df)) == (
        points_df.columns,
        [([(1, "a")], 7, 1, 1, 2)],
    )


def test_keys_are_cast_after_area_assignment(spark):
    rings = {
        name: [(x + units(x_offset), y) for x, y in SQUARE]
        for name, x_offset in [("007", "0"), ("5.5", "9"), ("6", "9")]
    }
    index = AreaIndex(brute.create_rings_df(spark, rings, "key string"), "key")
    points_df = spark.sql("VALUES (1, 1), (10, 1), (50, 1) AS t(lng, lat)")

    def get_assigned_keys(**options) -> list:
        return [
            key
            for *_, key in sorted(
                collect_rows(locate(points_df, index, "lng", "lat", "key", **options))
            )
        ]

    assert get_assigned_keys(key_type="int") == get_assigned_keys(miss=0) == [7, 0, 0]
    assert get_assigned_keys(key_type="int", miss=-1) == [7, 0, -1]
    assert get_assigned_keys(key_type="string") == ["007", "5.5", ""]


@pytest.mark.parametrize("shape", ["ring", "circle"])
def test_interior_points_are_aggregated_by_cell(any_session, shape):
    square_df = brute.create_rings_df(any_session, {1: SQUARE})
    index = AreaIndex(
        square_df if shape == "ring" else bounding_circles(square_df), "key"
    )
    # Generate 10,000 distinct positions, all at least one degree from the boundary.
    step, start = units("0.02"), units("1")
    points_df = any_session.range(10_000).selectExpr(
        f"id % 100 * {step} + {start} x", f"id div 100 * {step} + {start} y"
    )
    counts = [
        count
        for (count,) in collect_rows(index.counted_matches(points_df, "n").select("n"))
    ]
    assert sum(counts) == 10_000 and len(counts) <= 25


def test_supports_ring_with_thousands_of_vertices(spark):
    rng, step = random.Random(12), units("0.00002")
    jagged_boundary = [(i * step, rng.randrange(200) * step) for i in range(2500)]
    ring = [*jagged_boundary, (2500 * step, -300 * step), (0, -300 * step)]
    points = [
        (rng.randrange(2500 * step), rng.randrange(-400, 250) * step)
        for _ in range(400)
    ]
    index = AreaIndex(brute.create_rings_df(spark, {1: ring}), "key")
    result_df = index.matches(spark.createDataFrame(points, POINTS_SCHEMA)).drop("key")
    assert_same_rows(
        collect_rows(result_df),
        [point for point in points if brute.contains(ring, point)],
    )


def test_supports_multipolygons_with_holes(spark):
    rings = [
        brute.parse_ring(text)
        for text in ("0,0;9,0;9,9;0,9", "3,3;6,3;6,6;3,6", "20,0;22,0;21,2")
    ]
    index = AreaIndex(
        spark.createDataFrame([(1, rings)], f"key int, rings array<{brute.RING_TYPE}>"),
        "key",
    )
    inside = brute.parse_ring("1,1;3,4;21,1")
    outside = brute.parse_ring("4,4;15,1")
    result_df = index.matches(
        spark.createDataFrame(inside + outside, POINTS_SCHEMA)
    ).drop("key")
    assert_same_rows(collect_rows(result_df), inside)


def test_empty_catalog_leaves_all_rows_unmatched(any_session):
    points_df = any_session.createDataFrame(
        [(7, "1", "1"), (None, None, "1")], "key bigint, lng string, lat string"
    )
    located_df = assign_containing(
        points_df, brute.create_rings_df(any_session, {}), "key", "lng", "lat", miss=0
    )
    assert_same_rows(collect_rows(located_df), [(0, "1", "1"), (0, None, "1")])


def test_area_index_requires_geometry_column(spark):
    with pytest.raises(ValueError, match="ring"):
        AreaIndex(spark.range(1), "id")

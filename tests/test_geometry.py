import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col

from areajoin.functions.geometry import (
    EDGE_TOLERANCE,
    Point,
    Segment,
    cross_product,
    on_segment,
    segments_intersect,
)
from areajoin.functions.rings import ring_contains, ring_to_text
from areajoin.operators.catalog import (
    assemble_rings,
    bounding_circles,
    with_ring_from_text,
)
from areajoin.operators.containment import AreaIndex
from areajoin.operators.positions import with_position
from areajoin.operators.segments import (
    join_intersecting_segments,
    find_self_intersections,
)
from tests import brute
from tests.comparing import collect_rows

SQUARE = "0,0;4,0;4,4;0,4"
DIAMOND = "2,0;4,2;2,4;0,2"
BOW_TIE = "0,0;4,4;4,0;0,4"
SEGMENTS_SCHEMA = "id int, x1 bigint, y1 bigint, x2 bigint, y2 bigint"


def test_containment_handles_degenerate_cases(spark):
    inside = {
        SQUARE: ["2,2", "0,0", "4,2", "2,0"],
        SQUARE + ";0,0": ["2,2"],
        DIAMOND: ["3,2"],
        BOW_TIE: ["1,2", "3,2"],
        "1,1": ["1,1"],
        "0,0;4,4": ["2,2", "2,2.00000000025"],
        "0,0;0.00001,0.00001": ["0.000002,0.000008"],
    }
    outside = {
        SQUARE: ["5,2", "5,4", "5,0", "2,-0.0000000001", "x,2"],
        DIAMOND: ["5,2"],
        BOW_TIE: ["2,1"],
        "1,1": ["1,2"],
        "0,0;4,4": ["2,1", "2,2.000000000251"],
        "0,0;;4,4": ["0,0"],
    }
    cases = [
        (ring, *point.split(","), expected)
        for expected, points_by_ring in ((True, inside), (False, outside))
        for ring, points in points_by_ring.items()
        for point in points
    ]
    cases_df = spark.createDataFrame(
        cases, "points string, lng string, lat string, expected boolean"
    )
    parsed_df = with_position(with_ring_from_text(cases_df, "points"), "lng", "lat")
    assert (
        collect_rows(
            parsed_df.select(
                "points", "lng", "lat", ring_contains(col("ring"), Point.named())
            )
        )
        == cases
    )

    rings_df = (
        parsed_df.filter("ring IS NOT NULL")
        .selectExpr("points", "points AS key", "ring")
        .distinct()
    )
    result_df = AreaIndex(rings_df, "key", scope=["points"]).assign(
        parsed_df.drop("ring"), "key"
    )
    assert sorted(
        collect_rows(result_df.selectExpr("points", "lng", "lat", "key IS NOT NULL"))
    ) == sorted(cases)


def test_predicates_are_exact_beyond_double_precision(spark):
    rng = random.Random(3)
    cases = []
    for _ in range(1500):
        step = [rng.randrange(-(10**16), 10**16) for _ in "xy"]
        factors = [rng.randint(-3, 3) for _ in range(4)]
        cases.append(
            [
                tuple(
                    factor * component + rng.choice([0, 0, 0, 1, -1])
                    for component in step
                )
                for factor in factors
            ]
        )
    cases_df = spark.createDataFrame(
        cases, ", ".join(f"{name} struct<x: bigint, y: bigint>" for name in "abcd")
    )
    a, b, c, d = (Point.of(col(name)) for name in "abcd")
    first, second = Segment(a, b), Segment(c, d)
    result_df = cases_df.select(
        cross_product(a, b, c), on_segment(first, c), segments_intersect(first, second)
    )
    assert collect_rows(result_df.toDF("cross", "on", "meet")) == [
        (
            brute.cross(*case[:3]),
            brute.on_edge(*case[:3], EDGE_TOLERANCE),
            brute.meet(*case),
        )
        for case in cases
    ]

    left, right = (
        [
            (case_id, *case[offset], *case[offset + 1])
            for case_id, case in enumerate(cases[:60])
        ]
        for offset in (0, 2)
    )
    joined_df = join_intersecting_segments(
        spark.createDataFrame(left, SEGMENTS_SCHEMA),
        spark.createDataFrame(right, SEGMENTS_SCHEMA),
    )
    intersecting_ids = {
        case_id
        for (case_id,) in collect_rows(joined_df.filter("id = other_id").select("id"))
    }
    assert intersecting_ids == {
        case_id for case_id, case in enumerate(cases[:60]) if brute.meet(*case)
    }


def test_assemble_rings_sorts_vertices_and_drops_invalid_rings(spark):
    vertices = [
        ("a", "9", "9", 2),
        ("a", "10", "1", 1),
        ("a", "2", "5", 1),
        ("a", "7", "7", None),
        ("a", "9", "9", 2),
    ]
    vertices += [("bad", "1", "1", 1), ("bad", "", "1", 2), (None, "1", "1", 1)]
    rings_df = assemble_rings(
        spark.createDataFrame(
            vertices, "name string, lng string, lat string, sort_id int"
        ),
        "name",
    )
    [(name, text)] = collect_rows(rings_df.select("name", ring_to_text(col("ring"))))
    assert (name, brute.parse_ring(text)) == (
        "a",
        brute.parse_ring("7,7;2,5;10,1;9,9;9,9"),
    )


def test_bounding_circles_use_float32_at_every_step(spark):
    rng = random.Random(4)
    rings = {
        key: brute.lattice_points(rng, 3, 30_000, "0.000001", "113")
        for key in range(300)
    }
    for key, circle in collect_rows(
        bounding_circles(brute.create_rings_df(spark, rings))
    ):
        vertices = (np.array(rings[key]) / 1e12).astype("float32")
        bbox_min = vertices.min(axis=0)
        bbox_max = vertices.max(axis=0)
        assert list(circle.values()) == [
            *((bbox_min + bbox_max) / 2),
            np.sqrt(((bbox_max - bbox_min) ** 2).sum()) / 2,
        ]


@pytest.mark.parametrize("step", ["0.001", "3"], ids=["short", "very long"])
def test_segment_join_finds_all_intersections(any_session, step):
    rng = random.Random(5)
    edges = [
        brute.lattice_points(rng, 2, 4, "0.001", rng.choice(["-0.002", "0", "2.999"]))
        for _ in range(60)
    ]
    segments = [brute.lattice_points(rng, 2, 5, step, f"-{step}") for _ in range(80)]
    left_df, right_df = (
        any_session.createDataFrame(
            [(segment_id, *a, *b) for segment_id, (a, b) in enumerate(side)],
            SEGMENTS_SCHEMA,
        )
        for side in (segments, edges)
    )
    assert set(
        collect_rows(
            join_intersecting_segments(left_df, right_df).select(
                "id", "other_id", "crossing"
            )
        )
    ) == {
        (segment_id, edge_id, brute.properly_cross(*segment, *edge))
        for segment_id, segment in enumerate(segments)
        for edge_id, edge in enumerate(edges)
        if brute.meet(*segment, *edge)
    }


def test_self_intersections_ignore_adjacent_and_zero_length_edges(spark):
    rng = random.Random(6)
    rings = {
        key: brute.lattice_points(rng, rng.randint(1, 9), 4, "0.01")
        for key in range(150)
    }
    expected = set()
    for key, ring in rings.items():
        nonzero_edges = [
            (edge_id, edge)
            for edge_id, edge in enumerate(brute.edges(ring), 1)
            if edge[0] != edge[1]
        ]
        for i, j in combinations(range(len(nonzero_edges)), 2):
            if 1 < j - i < len(nonzero_edges) - 1 and brute.meet(
                *nonzero_edges[i][1], *nonzero_edges[j][1]
            ):
                expected.add((key, nonzero_edges[i][0], nonzero_edges[j][0]))
    assert sorted(
        collect_rows(
            find_self_intersections(brute.create_rings_df(spark, rings), ["key"])
        )
    ) == sorted(expected)

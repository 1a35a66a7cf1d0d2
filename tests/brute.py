"""Brute-force reference implementations for testing the geometry operators, using arbitrary-precision integers."""

import math
import random
from collections.abc import Hashable, Iterable
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from areajoin.functions.coordinates import units
from areajoin.functions.geometry import EDGE_TOLERANCE

RING_TYPE = "array<struct<x: bigint, y: bigint>>"

type Vertex = tuple[int, int]


def cross(origin: Vertex, a: Vertex, b: Vertex) -> int:
    return (a[0] - origin[0]) * (b[1] - origin[1]) - (a[1] - origin[1]) * (
        b[0] - origin[0]
    )


def edges(ring: list[Vertex]) -> list[tuple[Vertex, Vertex]]:
    return list(zip(ring, [*ring[1:], ring[0]]))


def on_edge(a: Vertex, b: Vertex, point: Vertex, tolerance: int = 0) -> bool:
    return (
        all(min(p, q) <= v <= max(p, q) for p, q, v in zip(a, b, point))
        and abs(cross(point, a, b)) <= tolerance
    )


def contains(
    ring: list[Vertex], point: Vertex, tolerance: int = EDGE_TOLERANCE
) -> bool:
    """Test point-in-polygon by casting a ray north, whereas the library casts its ray west."""
    x, y = point
    spanning_edges = ((a, b) for a, b in edges(ring) if (a[0] > x) != (b[0] > x))
    heights = (
        y1 + Fraction((x - x1) * (y2 - y1), x2 - x1)
        for (x1, y1), (x2, y2) in spanning_edges
    )
    return sum(height > y for height in heights) % 2 == 1 or any(
        on_edge(*e, point, tolerance) for e in edges(ring)
    )


def properly_cross(a: Vertex, b: Vertex, c: Vertex, d: Vertex) -> bool:
    return cross(a, b, c) * cross(a, b, d) < 0 and cross(c, d, a) * cross(c, d, b) < 0


def meet(a: Vertex, b: Vertex, c: Vertex, d: Vertex) -> bool:
    return (
        properly_cross(a, b, c, d)
        or on_edge(a, b, c)
        or on_edge(a, b, d)
        or on_edge(c, d, a)
        or on_edge(c, d, b)
    )


def squared_distance(a: Vertex, b: Vertex) -> int:
    return (a[0] - b[0]) ** 2 + (a[1] - b[1]) ** 2


def distance_to_edge(a: Vertex, b: Vertex, point: Vertex) -> float:
    ab_sq = squared_distance(a, b)
    ap_sq = squared_distance(a, point)
    bp_sq = squared_distance(b, point)
    return (
        abs(cross(a, b, point)) / math.sqrt(ab_sq)
        if abs(ap_sq - bp_sq) < ab_sq
        else math.sqrt(min(ap_sq, bp_sq))
    )


def components(graph_edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    """Map each node to the lowest node ID in its connected component."""
    component_by_node: dict[int, set[int]] = {}
    for a, b in graph_edges:
        merged = component_by_node.get(a, {a}) | component_by_node.get(b, {b})
        component_by_node |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in component_by_node.items()}


def lattice_points(
    rng: random.Random, count: int, grid_size: int, step: str, origin: str = "0"
) -> list[Vertex]:
    """Generate random points on a coarse lattice, so that ties, touching edges and collinear points are common."""
    return [
        tuple(units(origin) + rng.randrange(grid_size) * units(step) for _ in "xy")
        for _ in range(count)
    ]


def parse_ring(text: str) -> list[Vertex]:
    return [tuple(map(units, vertex.split(","))) for vertex in text.split(";")]


def create_rings_df(
    spark: SparkSession, rings: dict[Hashable, list[Vertex]], key: str = "key bigint"
) -> DataFrame:
    return spark.createDataFrame(list(rings.items()), f"{key}, ring {RING_TYPE}")

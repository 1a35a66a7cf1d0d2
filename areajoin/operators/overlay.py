"""Polygon overlay: convert overlapping, self-intersecting rings into a planar partition with one owner per location.

All edges are split at their intersections, producing non-crossing segments called *borders*. The owner on each
side of a segment is found by locating a probe point slightly offset from it. Areas are dissolved by relabelling owners
and dropping segments with the same owner on both sides. The remaining segments form each area's outline.
"""

import math
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_set,
    inline,
    rint,
    size,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from areajoin.functions.geometry import (
    SEGMENT_COLUMNS,
    Box,
    Point,
    Segment,
    cross_product,
    offset,
)
from areajoin.functions.rings import ring_edges
from areajoin.operators.catalog import explode_edges
from areajoin.operators.containment import AreaIndex
from areajoin.operators.graph import connected_components
from areajoin.operators.groups import drop_nulls
from areajoin.operators.segments import join_intersecting_segments
from areajoin.plans.expressions import built_once
from areajoin.plans.joins import size_aware_join
from areajoin.plans.lineage import materialize
from areajoin.plans.partitions import repartition_by_key
from areajoin.plans.workers import pickle_module_by_value

pickle_module_by_value(__name__)

SIDES = ("left", "right")

# Distance from a segment at which its owner is looked up, in units. Intersections are only accurate to one unit.
_PROBE_OFFSET = 4

_Vertex = tuple[int, int]


def find_borders(rings: DataFrame, key: str) -> DataFrame:
    """Return the segments (``x1`` to ``y2``) that separate two different owners, ``left`` and ``right``.

    The owner is the lowest key whose ring covers that side, or null if there is none.
    """
    index = AreaIndex(rings.select(key, "ring"), key, tolerance=0)
    endpoints = sort_array(array(*map(Point.struct, Segment.named())))
    edges = explode_edges(index.areas).select(
        inline(F.slice(ring_edges(endpoints), 1, 1))
    )
    edges = repartition_by_key(
        edges.where("x1 != x2 OR y1 != y2"), *SEGMENT_COLUMNS
    ).distinct()

    # Every edge matches itself in the self-join, which adds its own endpoints as split points.
    split_points = join_intersecting_segments(edges).select(
        *SEGMENT_COLUMNS, inline(_split_points())
    )
    point = Point.named()
    direction = offset(*Segment.named())
    to_point = offset(Segment.named().start, point)
    sort_key = struct(
        (direction.x * to_point.x + direction.y * to_point.y).alias("along"),
        point.struct().alias("vertex"),
    )
    paths = repartition_by_key(split_points, *SEGMENT_COLUMNS).groupBy(*SEGMENT_COLUMNS)
    paths = paths.agg(sort_array(collect_set(sort_key))["vertex"].alias("path"))
    segments = paths.select(
        inline(F.slice(ring_edges(col("path")), 1, size("path") - 1))
    )
    segments = repartition_by_key(segments, *SEGMENT_COLUMNS).distinct()

    for side in SIDES:
        segments = _with_owner(segments, index, side, side)
    return materialize(_drop_internal_borders(segments))


def close_slivers(borders: DataFrame, max_width: int) -> DataFrame:
    """Merge each enclosed gap of mean width up to ``max_width`` units into the owner with the longest shared border."""
    gap_edges = materialize(
        _to_half_edges(borders)
        .where("owner IS NULL")
        .withColumn("node", xxhash64("x1", "y1"))
    )
    components = connected_components(
        gap_edges.select(col("node").alias("src"), xxhash64("x2", "y2").alias("dst"))
    )
    gap_rings = _assemble_rings(
        size_aware_join(gap_edges, components, ["node"]), "component"
    ).where("area > 0")

    # Assign each edge to the smallest enclosing ring, so an island's boundary belongs to the gap that surrounds it.
    gap = struct("area", "component", "ring_no", col("ring")[0].alias("corner")).alias(
        "gap"
    )
    gap_edges = materialize(
        _with_owner(
            gap_edges,
            AreaIndex(gap_rings.select(gap, "ring"), "gap", tolerance=0),
            "left",
            "gap",
        )
    )

    edge = Segment.named()
    shared_borders = gap_edges.groupBy("gap", "neighbour").agg(
        F.sum(edge.length().cast("decimal(20,0)")).alias("length"),
        F.sum(cross_product(Point.of(col("gap.corner")), *edge)).alias("twice_area"),
    )
    gaps = shared_borders.groupBy("gap").agg(
        F.min(struct(-col("length"), "neighbour"))["neighbour"].alias("left"),
        (F.sum("twice_area").cast("double") / F.sum("length")).alias("width"),
    )
    reassigned = size_aware_join(
        gap_edges, gaps.where(col("width") <= max_width), ["gap"], "left"
    )
    reassigned = reassigned.selectExpr(
        *SEGMENT_COLUMNS, "`left`", "neighbour AS `right`"
    )
    return _drop_internal_borders(drop_nulls(borders, *SIDES).unionByName(reassigned))


def dissolve_borders(borders: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the borders between groups of owners. ``groups`` has two columns: a unique owner and its group."""
    for side in SIDES:
        borders = borders.withColumnRenamed(side, "member").join(
            groups.toDF("member", side), "member", "left"
        )
        borders = borders.drop("member")
    return _drop_internal_borders(borders)


def trace_outlines(borders: DataFrame, key: str) -> DataFrame:
    """Return each owner's simple rings, largest first: ``ring_no``, ``ring``, ``perimeter`` and signed ``area`` in units.

    Outer rings run counterclockwise and have a positive area; holes run clockwise.
    """
    return _assemble_rings(
        _to_half_edges(borders)
        .where("owner IS NOT NULL")
        .withColumnRenamed("owner", key),
        key,
    )


@built_once
def _split_points() -> Column:
    """Return the points where an intersecting edge splits this one: their crossing, or its endpoints on this edge."""
    edge = Segment.named()
    other = Segment.named("other_")

    def interpolate_crossing(line: Segment, splitter: Segment) -> Column:
        start_cross, end_cross = (
            cross_product(*splitter, endpoint).cast("double") for endpoint in line
        )
        deltas = (
            rint(delta * try_divide(start_cross, start_cross - end_cross)).try_cast(
                "bigint"
            )
            for delta in offset(*line)
        )
        return Point(
            *(start + delta for start, delta in zip(line.start, deltas))
        ).struct()

    # Both edges must get exactly the same point, so always interpolate along the one that sorts first.
    edge_sorts_first = struct(*edge.columns()) < struct(*other.columns())
    crossing = when(edge_sorts_first, interpolate_crossing(edge, other)).otherwise(
        interpolate_crossing(other, edge)
    )
    touching_endpoints = [
        when(
            (col("other_sides")[i] == 0) & edge.box().overlaps(Box.at(endpoint)),
            endpoint.struct(),
        )
        for i, endpoint in enumerate(other)
    ]
    return array_compact(array(when(col("crossing"), crossing), *touching_endpoints))


def _with_owner(
    segments: DataFrame, index: AreaIndex, side: str, out: str
) -> DataFrame:
    return index.assign(segments.withColumns(_probe_point(side)), out).drop("x", "y")


@built_once
def _probe_point(side: str) -> dict[str, Column]:
    segment = Segment.named()
    direction = offset(*segment)
    normal_scale = (
        _PROBE_OFFSET if side == "left" else -_PROBE_OFFSET
    ) / segment.length()
    return {
        "x": segment.start.x
        + rint(direction.x / 2 - direction.y * normal_scale).cast("bigint"),
        "y": segment.start.y
        + rint(direction.y / 2 + direction.x * normal_scale).cast("bigint"),
    }


def _drop_internal_borders(segments: DataFrame) -> DataFrame:
    return segments.where(~col("left").eqNullSafe(col("right")))


def _to_half_edges(borders: DataFrame) -> DataFrame:
    """Explode each border into two half-edges, with the ``owner`` on the left and the ``neighbour`` on the right."""
    start, end = Segment.named()
    half_edges = (
        struct(
            *segment.columns(),
            col(owner).alias("owner"),
            col(neighbour).alias("neighbour"),
        )
        for segment, (owner, neighbour) in (
            (Segment(start, end), SIDES),
            (Segment(end, start), SIDES[::-1]),
        )
    )
    return borders.select(inline(array(*half_edges)))


def _assemble_rings(half_edges: DataFrame, key: str) -> DataFrame:
    """Chain each key's half-edges into rings. A task holds one area's outline in memory at a time."""

    def trace_rings(outline: pd.DataFrame) -> pd.DataFrame:
        coordinates = outline[list(SEGMENT_COLUMNS)].to_numpy().tolist()
        records = map(
            _describe,
            _walk_rings(sorted(((x1, y1), (x2, y2)) for x1, y1, x2, y2 in coordinates)),
        )
        rings = sorted(
            (ring for ring in records if ring["area"]),
            key=lambda ring: -abs(ring["area"]),
        )
        return pd.DataFrame(
            {key: outline[key].iloc[0], "ring_no": ring_no, **ring}
            for ring_no, ring in enumerate(rings, 1)
        )

    key_type = half_edges.schema[key].dataType.simpleString()
    schema = f"{key} {key_type}, ring_no int, xs array<bigint>, ys array<bigint>, area double, perimeter double"
    traced = (
        repartition_by_key(half_edges.select(key, *SEGMENT_COLUMNS), key)
        .groupBy(key)
        .applyInPandas(trace_rings, schema)
    )
    return traced.withColumn(
        "ring", zip_with("xs", "ys", lambda x, y: Point(x, y).struct())
    ).drop("xs", "ys")


def _walk_rings(half_edges: list[tuple[_Vertex, _Vertex]]) -> Iterator[list[_Vertex]]:
    """Traverse the half-edges, always taking the leftmost turn, and yield a ring whenever a vertex is revisited."""
    adjacency = defaultdict(list)
    for start, end in half_edges:
        adjacency[start].append(end)
    for origin in list(adjacency):
        path, path_index = [origin], {origin: 0}
        while successors := adjacency[path[-1]]:
            next_vertex = (
                max(successors, key=lambda end: _turn_angle(path[-2], path[-1], end))
                if len(path) > 1
                else successors[0]
            )
            successors.remove(next_vertex)
            if next_vertex in path_index:
                ring = path[path_index[next_vertex] :]
                yield ring
                for vertex in ring:
                    del path_index[vertex], path[-1]
            path_index[next_vertex] = len(path)
            path.append(next_vertex)
        if len(path) > 2:
            # Features smaller than the probe offset can leave a gap of a few units; close the ring across it.
            yield path


def _turn_angle(start: _Vertex, vertex: _Vertex, end: _Vertex) -> float:
    (ux, uy), (vx, vy) = (vertex[0] - start[0], vertex[1] - start[1]), (
        end[0] - vertex[0],
        end[1] - vertex[1],
    )
    return math.atan2(ux * vy - uy * vx, ux * vx + uy * vy)


def _describe(ring: list[_Vertex]) -> dict:
    edges = list(zip(ring, ring[1:] + ring[:1]))
    return {
        "xs": [x for x, _ in ring],
        "ys": [y for _, y in ring],
        "area": sum(x1 * y2 - x2 * y1 for (x1, y1), (x2, y2) in edges) / 2,
        "perimeter": sum(math.dist(start, end) for start, end in edges),
    }

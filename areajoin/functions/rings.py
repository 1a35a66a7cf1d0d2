"""Polygon rings: arrays of ``struct<x, y>`` in units, implicitly closed from the last vertex to the first."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_max,
    array_min,
    coalesce,
    concat,
    element_at,
    forall,
    get,
    greatest,
    least,
    lit,
    reverse,
    rtrim,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from areajoin.functions.coordinates import parse_coordinate, to_text
from areajoin.functions.geometry import (
    EDGE_TOLERANCE,
    Box,
    Point,
    Segment,
    cross_product,
)


def strip_ring_text(text: Column) -> Column:
    """Strip trailing semicolons from ``x,y;x,y`` text."""
    return rtrim(text, lit(";"))


def vertices_from_text(text: Column) -> Column:
    """Parse ``x,y;x,y`` text into vertices. Invalid coordinates become null; fields after the second are ignored."""

    def parse_vertex(fields: Column) -> Column:
        return struct(
            parse_coordinate(get(fields, 0)).alias("x"),
            parse_coordinate(get(fields, 1)).alias("y"),
        )

    tokens = split(strip_ring_text(text), ";")
    return transform(
        transform(tokens, lambda token: split(token, ",", 3)), parse_vertex
    )


def is_ring(vertices: Column) -> Column:
    """Check whether both coordinates of every vertex are non-null."""
    return forall(
        vertices, lambda vertex: vertex["x"].isNotNull() & vertex["y"].isNotNull()
    )


def ring_to_text(ring: Column) -> Column:
    """Serialize the ring as ``x,y;x,y`` text with 12 decimal places, which round-trips losslessly."""
    return array_join(
        transform(ring, lambda v: concat(to_text(v["x"]), lit(","), to_text(v["y"]))),
        ";",
    )


def ring_bounding_box(ring: Column) -> Box:
    return Box(
        array_min(ring["x"]),
        array_max(ring["x"]),
        array_min(ring["y"]),
        array_max(ring["y"]),
    )


def rotate_left(items: Column) -> Column:
    """Move the first element of the array to the end."""
    return concat(F.slice(items, 2, size(items)), F.slice(items, 1, 1))


def ring_edges(ring: Column) -> Column:
    """Return one ``struct<x1, y1, x2, y2>`` edge from each vertex to the next."""
    return zip_with(
        ring,
        rotate_left(ring),
        lambda a, b: struct(*Segment(Point.of(a), Point.of(b)).columns()),
    )


def drawn_edges(ring: Column) -> Column:
    """Return the edges of non-zero length, always keeping the first edge in case all are degenerate."""
    return F.filter(
        ring_edges(ring),
        lambda edge, index: (index == 0) | ~Point.equals(*Segment.of(edge)),
    )


def drop_repeated_vertices(ring: Column) -> Column:
    """Remove consecutive duplicate vertices, and the last vertex if it repeats the first."""
    deduplicated = F.filter(
        ring, lambda vertex, index: ~vertex.eqNullSafe(get(ring, index - 1))
    )
    is_closed = element_at(ring, -1) == element_at(ring, 1)
    return F.slice(
        deduplicated, 1, greatest(size(deduplicated) - is_closed.cast("int"), lit(1))
    )


def orient_counter_clockwise(ring: Column) -> Column:
    """Reverse the ring if its exact signed area is negative, keeping the same first vertex."""
    origin = Point.of(ring[0])
    zero = lit(0).cast("decimal(38,0)")
    area = aggregate(
        ring_edges(ring),
        zero,
        lambda acc, edge: acc + cross_product(origin, *Segment.of(edge)),
    )
    return when(area < 0, reverse(rotate_left(ring))).otherwise(ring)


def upward(edge: Column) -> Column:
    """Orient the edge so that its lower endpoint comes first."""
    start, end = Segment.of(edge)
    return when(start.y <= end.y, edge).otherwise(
        struct(*Segment(end, start).columns())
    )


def ray_crosses(edge: Segment, point: Point, tolerance: int) -> Column:
    """Check whether a ray cast west from the point crosses an upward edge; null if the point is on the edge.

    The upper endpoint is inclusive and the lower is exclusive, so a ray through a vertex is counted once.
    """
    (x1, y1), (x2, y2) = edge
    cross = cross_product(*edge, point)
    return (
        when((point.y < y1) | (point.y > y2) | (point.x < least(x1, x2)), False)
        .when((point.x > greatest(x1, x2)) | (cross < -tolerance), point.y > y1)
        .when(cross > tolerance, False)
    )


def ring_contains(
    ring: Column, point: Point, tolerance: int = EDGE_TOLERANCE
) -> Column:
    """Check whether the point is on the ring's boundary, or inside it by the even-odd rule.

    This point-in-polygon test scans every edge, so it suits rows that already pair a point with one ring.
    To search a catalog, use :class:`areajoin.operators.containment.AreaIndex`.
    """
    has_odd_crossings = aggregate(
        transform(ring_edges(ring), upward),
        lit(False),
        lambda inside, edge: inside != ray_crosses(Segment.of(edge), point, tolerance),
    )
    return (
        ring.isNotNull()
        & point.x.isNotNull()
        & point.y.isNotNull()
        & coalesce(has_odd_crossings, lit(True))
    )

"""Exact planar geometry on coordinates in fixed-point units.

Predicates are evaluated in doubles and fall back to 38-digit decimals when the result is within the worst-case
floating-point error. This makes them exact at close to floating-point speed.
"""

from typing import NamedTuple, Self

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    hypot,
    least,
    lit,
    signum,
    sqrt,
    try_divide,
    when,
)

from areajoin.functions.coordinates import UNITS_PER_DEGREE

# A point counts as on an edge if the absolute cross product is at most 1e-9 square degrees.
EDGE_TOLERANCE = UNITS_PER_DEGREE**2 // 10**9

# Upper bound on the relative error of a few chained double operations.
DOUBLE_ERROR = 1e-15

SEGMENT_COLUMNS = ("x1", "y1", "x2", "y2")
BOX_COLUMNS = ("min_x", "max_x", "min_y", "max_y")


class Point(NamedTuple):
    """A point represented by two coordinate expressions."""

    x: Column
    y: Column

    @classmethod
    def named(cls, prefix: str = "") -> Self:
        """Create a point from the columns ``<prefix>x`` and ``<prefix>y``."""
        return cls(col(f"{prefix}x"), col(f"{prefix}y"))

    @classmethod
    def of(cls, vertex: Column) -> Self:
        """Create a point from a struct with the fields ``x`` and ``y``."""
        return cls(vertex["x"], vertex["y"])

    def struct(self) -> Column:
        return F.struct(self.x.alias("x"), self.y.alias("y"))

    def equals(self, other: "Point") -> Column:
        return (self.x == other.x) & (self.y == other.y)

    def is_origin(self) -> Column:
        """Check whether the point is (0, 0), the value reported for failed location fixes."""
        return (self.x == 0) & (self.y == 0)

    def is_off_globe(self) -> Column:
        """Check whether the longitude is outside [-180, 180] or the latitude is outside [-90, 90] degrees."""
        return (F.abs(self.x) > 180 * UNITS_PER_DEGREE) | (
            F.abs(self.y) > 90 * UNITS_PER_DEGREE
        )


class Box(NamedTuple):
    """An axis-aligned bounding box with inclusive bounds."""

    min_x: Column
    max_x: Column
    min_y: Column
    max_y: Column

    @classmethod
    def named(cls, prefix: str = "") -> Self:
        """Create a box from the columns ``<prefix>min_x`` to ``<prefix>max_y``."""
        return cls(*(col(prefix + name) for name in BOX_COLUMNS))

    @classmethod
    def at(cls, point: Point) -> Self:
        return cls(point.x, point.x, point.y, point.y)

    def columns(self, prefix: str = "") -> list[Column]:
        """Return the four bounds, aliased to the column names that :meth:`named` expects."""
        return [bound.alias(prefix + name) for bound, name in zip(self, BOX_COLUMNS)]

    def union_agg(self) -> "Box":
        """Return aggregate expressions for the bounding box of all boxes in a group."""
        return Box(
            F.min(self.min_x), F.max(self.max_x), F.min(self.min_y), F.max(self.max_y)
        )

    def extent(self) -> Column:
        """Return the length of the longer side."""
        return greatest(self.max_x - self.min_x, self.max_y - self.min_y)

    def middle(self) -> Point:
        return Point((self.min_x + self.max_x) / 2, (self.min_y + self.max_y) / 2)

    def corners(self) -> list[Point]:
        return [
            Point(x, y)
            for x in (self.min_x, self.max_x)
            for y in (self.min_y, self.max_y)
        ]

    def overlaps(self, other: "Box") -> Column:
        return (
            (self.min_x <= other.max_x)
            & (other.min_x <= self.max_x)
            & (self.min_y <= other.max_y)
            & (other.min_y <= self.max_y)
        )

    def least_distance(self, other: "Box") -> Column:
        """Return the minimum distance between points of the two boxes, as a double."""
        return _norm(
            greatest(self.min_x - other.max_x, other.min_x - self.max_x, lit(0)),
            greatest(self.min_y - other.max_y, other.min_y - self.max_y, lit(0)),
        )

    def greatest_distance(self, other: "Box") -> Column:
        """Return the maximum distance between points of the two boxes, as a double."""
        return _norm(
            greatest(self.max_x - other.min_x, other.max_x - self.min_x),
            greatest(self.max_y - other.min_y, other.max_y - self.min_y),
        )


class Segment(NamedTuple):
    """A line segment whose endpoints may coincide."""

    start: Point
    end: Point

    @classmethod
    def named(cls, prefix: str = "") -> Self:
        """Create a segment from the columns ``<prefix>x1`` to ``<prefix>y2``."""
        x1, y1, x2, y2 = (col(prefix + name) for name in SEGMENT_COLUMNS)
        return cls(Point(x1, y1), Point(x2, y2))

    @classmethod
    def of(cls, edge: Column) -> Self:
        """Create a segment from a struct with the fields ``x1`` to ``y2``."""
        return cls(Point(edge["x1"], edge["y1"]), Point(edge["x2"], edge["y2"]))

    def columns(self, prefix: str = "") -> list[Column]:
        """Return the four coordinates, aliased to the column names that :meth:`named` expects."""
        return [
            value.alias(prefix + name)
            for value, name in zip((*self.start, *self.end), SEGMENT_COLUMNS)
        ]

    def box(self) -> Box:
        (x1, y1), (x2, y2) = self
        return Box(least(x1, x2), greatest(x1, x2), least(y1, y2), greatest(y1, y2))

    def length(self) -> Column:
        return distance(self.start, self.end)

    def span(self) -> Column:
        """Return the length of the longer side of the segment's bounding box."""
        return greatest(
            F.abs(self.end.x - self.start.x), F.abs(self.end.y - self.start.y)
        )

    def heights_between(
        self, min_x: Column, max_x: Column, tolerance: int = 0
    ) -> tuple[Column, Column]:
        """Return y bounds for the points on the segment, within ``tolerance``, whose x is in the given range."""
        (x1, y1), (x2, y2) = self
        box = self.box()
        slope = (y2 - y1) / (x2 - x1)
        is_increasing = (y2 > y1) == (x2 > x1)
        left = greatest(min_x, box.min_x) - x1
        right = least(max_x, box.max_x) - x1
        margin = F.abs(y2 - y1) * DOUBLE_ERROR + float(tolerance) / F.abs(x2 - x1) + 4
        low = y1 + (when(is_increasing, left).otherwise(right) * slope - margin).cast(
            "bigint"
        )
        high = y1 + (when(is_increasing, right).otherwise(left) * slope + margin).cast(
            "bigint"
        )
        # For a vertical segment, greatest and least ignore the null and return the full y range.
        return greatest(when(x1 != x2, low), box.min_y), least(
            when(x1 != x2, high), box.max_y
        )


def _norm(dx: Column, dy: Column) -> Column:
    dx, dy = dx.cast("double"), dy.cast("double")
    return sqrt(dx * dx + dy * dy)


def offset(origin: Point, point: Point, data_type: str = "double") -> Point:
    """Return the vector from ``origin`` to ``point``, subtracting exactly before casting to ``data_type``."""
    return Point(
        (point.x - origin.x).cast(data_type), (point.y - origin.y).cast(data_type)
    )


def distance(a: Point, b: Point) -> Column:
    """Return the Euclidean distance in units, as a double."""
    return _norm(a.x - b.x, a.y - b.y)


def squared_distance(a: Point, b: Point) -> Column:
    """Return the exact squared distance in square units."""
    dx, dy = offset(a, b, "decimal(18,0)")
    return dx * dx + dy * dy


def within_distance(a: Point, b: Point, limit: int) -> Column:
    """Check whether the exact distance is at most ``limit`` units."""
    estimate = distance(a, b)
    return (estimate <= limit * (1 + DOUBLE_ERROR)) & (
        (estimate < limit * (1 - DOUBLE_ERROR))
        | (squared_distance(a, b) <= lit(str(limit**2)).cast("decimal(38,0)"))
    )


def cross_product(origin: Point, a: Point, b: Point) -> Column:
    """Return the exact cross product of ``a - origin`` and ``b - origin`` in square units; positive for a left turn."""
    u = offset(origin, a, "decimal(18,0)")
    v = offset(origin, b, "decimal(18,0)")
    return u.x * v.y - v.x * u.y


def side_of(line: Segment, point: Point, tolerance: int = 0) -> Column:
    """Return 1 if the point is left of the line, -1 if right, or 0 if the cross product is within ``tolerance``."""
    u = offset(line.start, line.end)
    v = offset(line.start, point)
    left_term, right_term = u.x * v.y, v.x * u.y
    estimate = left_term - right_term
    excess = F.abs(estimate) - float(tolerance)
    error_bound = (F.abs(left_term) + F.abs(right_term)) * DOUBLE_ERROR
    exact = cross_product(line.start, line.end, point)
    return (
        when(excess > error_bound, signum(estimate))
        .when((excess <= -error_bound) | (F.abs(exact) <= tolerance), 0.0)
        .otherwise(signum(exact))
    )


def on_segment(
    segment: Segment, point: Point, tolerance: int = EDGE_TOLERANCE
) -> Column:
    """Check whether the point is in the segment's bounding box and collinear with it, within ``tolerance``."""
    return segment.box().overlaps(Box.at(point)) & (
        side_of(segment, point, tolerance) == 0
    )


def straddle_sign(line: Segment, other: Segment) -> Column:
    """Return -1 if the endpoints of ``other`` are on opposite sides of the line, 0 if either is on it, else 1."""
    return side_of(line, other.start) * side_of(line, other.end)


def segments_intersect(a: Segment, b: Segment) -> Column:
    """Check whether two segments intersect, including touching and collinear overlap."""
    return (
        a.box().overlaps(b.box())
        & (straddle_sign(a, b) <= 0)
        & (straddle_sign(b, a) <= 0)
    )


def distance_to_segment(segment: Segment, point: Point) -> Column:
    """Return the minimum distance from the point to the segment, in units, as a double."""
    direction = offset(segment.start, segment.end)
    to_point = offset(segment.start, point)
    projection = try_divide(
        direction.x * to_point.x + direction.y * to_point.y,
        direction.x * direction.x + direction.y * direction.y,
    )
    clamped = least(greatest(projection, lit(0.0)), lit(1.0))
    return hypot(to_point.x - clamped * direction.x, to_point.y - clamped * direction.y)

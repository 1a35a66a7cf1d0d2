"""Circle geometry in 32-bit floats.

A circle is a struct of ``x``, ``y`` and ``radius``, all floats in degrees. Every arithmetic step is kept
to 32 bits, so results agree bit for bit with systems that store and compare circles as floats.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, least, lit, sqrt, struct

from areajoin.functions.coordinates import COORDINATE_LIMIT, UNITS_PER_DEGREE, to_float
from areajoin.functions.geometry import Box, Point

# Upper bound on the relative error of a float distance, including coordinate conversion.
FLOAT_ERROR = 2.0**-21


def to_float_point(point: Point) -> Point:
    """Convert a point from units to float degrees."""
    return Point(to_float(point.x), to_float(point.y))


def float_distance(a: Point, b: Point) -> Column:
    """Return the Euclidean distance between two float points."""
    dx, dy = a.x - b.x, a.y - b.y
    return sqrt(dx * dx + dy * dy).cast("float")


def make_circle(centre: Point, radius: Column) -> Column:
    return struct(
        centre.x.cast("float").alias("x"),
        centre.y.cast("float").alias("y"),
        radius.cast("float").alias("radius"),
    )


def bounding_circle(box: Box) -> Column:
    """Return the circumscribed circle of a box with float bounds."""
    diagonal = float_distance(Point(box.max_x, box.max_y), Point(box.min_x, box.min_y))
    return make_circle(box.middle(), diagonal / 2)


def centre_distance(circle: Column, point: Point) -> Column:
    """Return the distance from a float point to the circle's centre."""
    return float_distance(point, Point.of(circle))


def circle_contains(circle: Column, point: Point) -> Column:
    """Check whether a float point is inside the circle or on its boundary."""
    return centre_distance(circle, point) <= circle["radius"]


def centre_in_units(circle: Column) -> Point:
    return Point(
        *(
            (circle[axis].cast("double") * float(UNITS_PER_DEGREE)).cast("bigint")
            for axis in "xy"
        )
    )


def circle_outer_radius(circle: Column) -> Column:
    """Return the radius in units, padded for float error so that no contained point lies beyond it."""
    radius = circle["radius"].cast("double")
    return (
        radius + (radius + F.abs(circle["x"]) + F.abs(circle["y"])) * FLOAT_ERROR
    ) * float(UNITS_PER_DEGREE) + 4


def circle_contains_box(circle: Column, box: Box) -> Column:
    """Check whether the circle is guaranteed to contain a box given in units, allowing for float error."""
    inner_radius = 2 * circle["radius"].cast("double") * float(
        UNITS_PER_DEGREE
    ) - circle_outer_radius(circle)
    return box.greatest_distance(Box.at(centre_in_units(circle))) < inner_radius


def circle_bounding_box(circle: Column) -> Box:
    """Return a bounding box, in units, that covers every point in the circle."""
    radius = circle_outer_radius(circle)
    limit = lit(float(COORDINATE_LIMIT))
    bounds = []
    for centre in centre_in_units(circle):
        bounds += [
            greatest(centre - radius, -limit).cast("bigint"),
            least(centre + radius, limit).cast("bigint"),
        ]
    return Box(*bounds)

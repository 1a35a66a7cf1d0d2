"""Fixed-point coordinates.

Internally, a coordinate is a ``bigint`` count of *units* of 1e-12 degree. Integers are exact and cheap to
compare, hash and subtract, and a grid cell index can be computed with a single bit shift.
"""

import operator
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, concat, lit, lpad, rint, when

UNITS_PER_DEGREE = 10**12
COORDINATE_LIMIT = 100_000 * UNITS_PER_DEGREE
DEGREES_TYPE = "decimal(17,12)"

# Casting to double also accepts hexadecimal literals and type suffixes. These characters identify such values.
_NON_DECIMAL_MARKS = "xXdDfF"
# Below this many units, parsing a number as a double and scaling it gives an error of less than 1/8 unit.
_DOUBLE_RANGE = 1e15


def units(degrees: str) -> int:
    """Convert a decimal string constant from degrees to units."""
    return int(Decimal(degrees) * UNITS_PER_DEGREE)


def parse_coordinate(value: Column) -> Column:
    """Parse a coordinate into units. Invalid input returns null and never raises an error.

    A valid coordinate is a decimal number in ASCII digits, with optional padding, sign and exponent, and an
    absolute value below 100000. It is rounded to 12 decimal places, half away from zero. Numeric columns are
    cast to string first, so the float 113.1 is read as 113.1 rather than 113.0999985.
    """
    text = value.cast("string")
    estimate = text.try_cast("double") * float(UNITS_PER_DEGREE)
    magnitude = F.abs(estimate)
    rounded = rint(estimate)
    is_decimal = ~reduce(
        operator.or_, (text.contains(char) for char in _NON_DECIMAL_MARKS)
    )
    # Decimals are several times slower, so fall back to them only when the double's last digit may be wrong.
    is_precise = (F.abs(estimate - rounded) < 0.25) & (magnitude < _DOUBLE_RANGE)
    exact = (text.try_cast(DEGREES_TYPE) * UNITS_PER_DEGREE).cast("bigint")
    return when(is_precise & is_decimal, rounded.cast("bigint")).when(
        (magnitude <= COORDINATE_LIMIT) & is_decimal, exact
    )


def is_blank(value: Column) -> Column:
    """Check whether the value is null, empty, or only spaces and control characters (U+0000 to U+0020)."""
    return value.isNull() | value.cast("string").rlike(r"\A[\x00-\x20]*+\z")


def to_decimal(coordinate: Column) -> Column:
    """Convert units to exact decimal degrees."""
    return (coordinate.cast("decimal(18,0)") * lit(Decimal("1e-12"))).cast(DEGREES_TYPE)


def to_double(length: Column) -> Column:
    """Convert units to degrees as a double."""
    return length / float(UNITS_PER_DEGREE)


def to_float(coordinate: Column) -> Column:
    """Convert units to degrees, rounded to the nearest 32-bit float."""
    fits_double = F.abs(coordinate) < 2**52
    parsed_from_text = concat(coordinate.cast("string"), lit("e-12")).cast("float")
    return when(fits_double, to_double(coordinate).cast("float")).otherwise(
        parsed_from_text
    )


def to_text(coordinate: Column) -> Column:
    """Format units as degrees in fixed-point notation with exactly 12 decimal places."""
    magnitude = F.abs(coordinate)
    return concat(
        when(coordinate < 0, "-").otherwise(""),
        call_function("div", magnitude, lit(UNITS_PER_DEGREE)).cast("string"),
        lit("."),
        lpad((magnitude % UNITS_PER_DEGREE).cast("string"), 12, "0"),
    )

"""Square grids that turn spatial predicates into equi-joins.

A grid with *shift* ``s`` has cells ``2**s`` units wide. The column or row index of a coordinate is computed
with a right shift, which is an exact floor division even for negative values.
"""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftleft,
)

from areajoin.functions.geometry import Box, Point

# About 15 metres: the finest grid whose cell IDs all fit in 64 bits.
FINEST_SHIFT = 27
# Four cells of this grid cover every valid position.
WORLD_SHIFT = 57


def shift_for_cell_size(cell_size: float) -> int:
    """Return the supported grid shift whose cell size is closest to ``cell_size`` units."""
    return min(max(round(math.log2(max(cell_size, 1))), FINEST_SHIFT), WORLD_SHIFT)


def cell_index(coordinate: Column, shift: Column | int) -> Column:
    """Return the index of the grid column or row that contains a coordinate."""
    return call_function("shiftright", coordinate, lit(shift))


def cell_start(index: Column, shift: Column | int) -> Column:
    """Return the minimum coordinate of a grid column or row."""
    return call_function("shiftleft", index, lit(shift))


def cells_between(low: Column, high: Column, shift: Column | int) -> Column:
    """Return the indices of the columns or rows that overlap an inclusive coordinate range."""
    return sequence(cell_index(low, shift), cell_index(high, shift))


def cells_around(coordinate: Column, steps: int, shift: Column | int) -> Column:
    """Return the column or row indices within ``steps`` cells of a coordinate, clamped to the grid bounds."""
    radius = cell_start(lit(steps).cast("bigint"), shift)
    limit = lit(2**WORLD_SHIFT - 1)
    return cells_between(
        greatest(coordinate - radius, -limit), least(coordinate + radius, limit), shift
    )


def cell_box(column: Column, row: Column, shift: Column | int) -> Box:
    return Box(
        *(cell_start(index, shift) for index in (column, column + 1, row, row + 1))
    )


def cell_id(column: Column, row: Column, shift: Column | int) -> Column:
    """Pack a cell's midpoint into a ``bigint`` ID that is unique across all grid resolutions."""
    scale = shift - FINEST_SHIFT
    return shiftleft(cell_start(column * 2 + 1, scale), 32) + cell_start(
        row * 2 + 1, scale
    )


def cell_id_at(point: Point, shift: Column | int) -> Column:
    """Return the ID of the cell that contains the point, or null if the point is null."""
    return cell_id(cell_index(point.x, shift), cell_index(point.y, shift), shift)


def floor_div(value: Column, divisor: Column | int) -> Column:
    """Compute the exact integer ``floor(value / divisor)``, for cell sizes that are not a power of two."""
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))

"""Connected-component labelling of grid cells into patches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode

from areajoin.functions.coordinates import UNITS_PER_DEGREE
from areajoin.functions.geometry import Point
from areajoin.functions.grid import floor_div
from areajoin.operators.graph import connected_components
from areajoin.plans.lineage import materialize

CELL = ("cell_x", "cell_y")

# Cells are numbered in column-major order, which requires their coordinates to be below 2**31 in magnitude.
_COLUMN_STRIDE = 2**32
# The cell itself, the one above it and the three to its right. This covers every adjacent pair in one direction.
_NEIGHBOUR_OFFSETS = (0, 1, _COLUMN_STRIDE - 1, _COLUMN_STRIDE, _COLUMN_STRIDE + 1)


def degree_cells(cells_per_degree: int) -> dict[str, Column]:
    """Return the position's ``cell_x`` and ``cell_y`` on a grid with a resolution of ``cells_per_degree``."""
    return {
        name: floor_div(coord, UNITS_PER_DEGREE // cells_per_degree)
        for name, coord in zip(CELL, Point.named())
    }


def label_patches(cells: DataFrame) -> DataFrame:
    """Label distinct cells with a ``patch`` ID, shared by cells connected through sides or corners (8-connectivity)."""
    cells = materialize(
        cells.withColumn("node", col("cell_x") * _COLUMN_STRIDE + col("cell_y"))
    )
    neighbours = explode(
        array(*(col("node") + offset for offset in _NEIGHBOUR_OFFSETS))
    )
    edges = cells.select(col("node").alias("src"), neighbours.alias("dst"))
    patches = connected_components(
        edges.join(cells.select(col("node").alias("dst")), "dst", "left_semi")
    )
    return cells.join(patches.toDF("node", "patch"), "node").drop("node")

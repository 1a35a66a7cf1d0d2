"""Tessellate areas into tiles, one per grid cell they intersect.

A tile stores only the edges that pass through its cell, plus a parity bit that summarizes the rest. A
point-in-polygon test therefore checks only a few edges regardless of outline size, and none for interior tiles.

The parity bit works because the even-odd rule holds along any path out of the ring. The path used here runs west
from the point to the cell boundary, then south. Edges south of the cell contribute the same crossings for every
point in the cell, so they are counted once during tessellation.

Tiles follow the outline rather than its bounding box, so a distant outlier vertex adds only a thin strip of tiles.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    concat,
    explode,
    flatten,
    floor,
    get,
    greatest,
    least,
    lit,
    log2,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
)

from areajoin.functions import grid
from areajoin.functions.circles import (
    circle_bounding_box,
    circle_contains_box,
    circle_contains,
    to_float_point,
)
from areajoin.functions.coordinates import COORDINATE_LIMIT
from areajoin.functions.geometry import SEGMENT_COLUMNS, Box, Point, Segment, offset
from areajoin.functions.rings import drawn_edges, ray_crosses, ring_bounding_box, upward
from areajoin.plans.expressions import built_once

SHAPE_COLUMNS = ("ring", "rings", "circle")

# Upper bound, in units, on the error of a position on a line computed in doubles, for any valid coordinate.
CLEARANCE = 4096.0

# Cell sizes differ by factors of 2**3, so even a catalog with widely varying area sizes needs few grid levels.
_LEVEL_STEP = 3
# Approximate tile budget per vertex. An area that would exceed it uses a coarser grid.
_TILES_PER_VERTEX = 48
# An outline may use the next finer grid for each factor of 2**3 by which its vertex count exceeds this.
_SIMPLE_SHAPE_VERTICES = 32

type Shapes = tuple[str, ...]


@built_once
def shape_box(shapes: Shapes) -> Box:
    """Return the bounding box of an area's first non-null shape."""
    outlines = {"ring": col("ring"), "rings": flatten("rings")}
    boxes = (
        (
            ring_bounding_box(outlines[shape])
            if shape in outlines
            else circle_bounding_box(col(shape))
        )
        for shape in shapes
    )
    return Box(*(coalesce(*bounds) for bounds in zip(*boxes)))


def tessellate(
    areas: DataFrame, shapes: Shapes, base_shift: int, tolerance: int
) -> DataFrame:
    """Return one row per tile, with its grid ``_shift``, ``_cell`` and the ``_tile`` used by :func:`tile_covers`.

    ``areas`` must have bounding box columns ``_min_x`` to ``_max_y``. Most areas use grid level ``base_shift``.
    Very large ones use a coarser grid, which keeps the tile count linear in the vertex count.
    """
    tiles = areas.filter("_min_x IS NOT NULL").selectExpr(
        "*", f"{base_shift} AS _shift"
    )
    for columns in (
        _circle_steps() if shapes == ("circle",) else _outline_steps(shapes, tolerance)
    ):
        tiles = tiles.withColumns(columns)
    return tiles


def tile_covers(tile: Column, shapes: Shapes, point: Point, tolerance: int) -> Column:
    """Return whether the tile's area covers ``point``, which must lie in the tile's cell."""

    def update_parity(parity: Column, edge: Column) -> Column:
        (x1, y1), (_, y2) = segment = Segment.of(edge)
        x_offset = (point.x - x1) - (point.y - y1) * edge["slope"]
        crosses = (
            when((point.y < y1) | (point.y > y2) | (x_offset < -edge["reach"]), False)
            .when(x_offset > edge["reach"], point.y > y1)
            .otherwise(ray_crosses(segment, point, tolerance))
        )
        return (parity != (point.y > edge["gate"])) != crosses

    covered = lit(True)
    if "circle" in shapes:
        covered &= tile["circle"].isNull() | circle_contains(
            tile["circle"], to_float_point(point)
        )
    if shapes != ("circle",):
        # A point on an edge makes the parity null and counts as covered.
        covered &= coalesce(
            aggregate(tile["edges"], tile["odd"], update_parity), lit(True)
        )
    return covered


def fills_cell(tile: Column, shapes: Shapes) -> Column:
    """Return whether the tile's area is known to cover the entire cell."""
    if shapes == ("circle",):
        return tile["circle"].isNull()
    inside_outline = tile["odd"] & (size(tile["edges"]) == 0)
    return (
        inside_outline & tile["circle"].isNull()
        if "circle" in shapes
        else inside_outline
    )


def _circle_to_test() -> Column:
    """Return the area's circle, or null if it contains the whole cell and needs no per-point test."""
    cell = grid.cell_box(col("_column"), col("_row"), col("_shift"))
    return when(~circle_contains_box(col("circle"), cell), col("circle")).alias(
        "circle"
    )


def _choose_grid_shift(
    max_area: Column, perimeter: Column, vertex_count: Column
) -> Column:
    """Choose the grid level for a shape that encloses at most ``max_area`` square units."""
    base_shift = col("_shift")
    tile_budget = vertex_count * _TILES_PER_VERTEX
    min_shift = log2(
        greatest(sqrt(max_area / tile_budget), perimeter / tile_budget) + 1
    )
    steps = greatest(
        ceil((min_shift - base_shift) / _LEVEL_STEP),
        -floor(
            log2(greatest(vertex_count / _SIMPLE_SHAPE_VERTICES, lit(1))) / _LEVEL_STEP
        ),
    )
    shift = base_shift + steps * _LEVEL_STEP
    return least(greatest(shift, lit(grid.FINEST_SHIFT)), lit(grid.WORLD_SHIFT)).cast(
        "int"
    )


@built_once
def _circle_steps() -> list[dict[str, Column]]:
    box, shift = Box.named("_"), col("_shift")
    return [
        {"_shift": _choose_grid_shift(F.pow(box.extent(), 2), lit(0), lit(4))},
        {"_column": explode(grid.cells_between(box.min_x, box.max_x, shift))},
        {"_row": explode(grid.cells_between(box.min_y, box.max_y, shift))},
        {
            "_cell": grid.cell_id(col("_column"), col("_row"), shift),
            "_tile": struct(_circle_to_test()),
        },
    ]


@built_once
def _outline_steps(shapes: Shapes, tolerance: int) -> list[dict[str, Column]]:
    """Build projections that split outlines into grid columns, then into tiles.

    An area without an outline is tiled over its whole bounding box.
    """
    shift, edges, edge_spans, row, fills_box = map(
        col, ("_shift", "_edges", "_passes", "_row", "_filled")
    )
    box = Box.named("_")
    west = col("_west")
    east = col("_east")
    outline = (
        drawn_edges(col("ring"))
        if "ring" in shapes
        else flatten(transform("rings", drawn_edges))
    )

    def add_triangle_area(acc: Column, edge: Column) -> Column:
        """Accumulate the triangle fan's area, an upper bound on the enclosed area even if edges intersect."""
        a, b = (offset(Segment.of(edges[0]).start, end) for end in Segment.of(edge))
        return acc + F.abs(a.x * b.y - b.x * a.y) / 2

    def overlaps_column(edge: Column) -> Column:
        return ((edge["x1"] >= west) | (edge["x2"] >= west)) & (
            (edge["x1"] < east) | (edge["x2"] < east)
        )

    max_area = when(fills_box, F.pow(box.extent(), 2)).otherwise(
        aggregate(edges, lit(0.0), add_triangle_area)
    )
    perimeter = aggregate(
        edges, lit(0.0), lambda acc, edge: acc + Segment.of(edge).span()
    )
    grid_rows = when(
        fills_box, grid.cells_between(box.min_y, box.max_y, shift)
    ).otherwise(_covered_rows(edge_spans))
    south_crossings = F.filter(
        edge_spans, lambda span: span["enters"] & (span["last_row"] < row)
    )
    cell_edges = F.filter(
        edge_spans, lambda span: row.between(span["first_row"], span["last_row"])
    )["edge"]
    parity = fills_box | (size(south_crossings) % 2 == 1)
    tile = struct(
        parity.alias("odd"),
        cell_edges.alias("edges"),
        *([_circle_to_test()] if "circle" in shapes else []),
    )
    return [
        # One row per area, with its edges and grid level.
        {
            "_filled": col(shapes[0]).isNull(),
            "_edges": coalesce(transform(outline, upward), array()),
        },
        {
            "_shift": _choose_grid_shift(
                max_area, perimeter, greatest(size(edges), lit(4))
            )
        },
        # One row per grid column, with the edges that pass through it.
        {"_column": explode(grid.cells_between(box.min_x, box.max_x, shift))},
        {
            "_west": grid.cell_start(col("_column"), shift),
            "_east": grid.cell_start(col("_column") + 1, shift),
        },
        {
            "_passes": transform(
                F.filter(edges, overlaps_column),
                lambda edge: _edge_column_span(edge, tolerance),
            )
        },
        {
            "_entry_rows": sort_array(
                F.filter(edge_spans, lambda span: span["enters"])["first_row"]
            )
        },
        # One row per tile.
        {"_row": explode(grid_rows)},
        {"_tile": tile, "_cell": grid.cell_id(col("_column"), row, shift)},
    ]


def _edge_column_span(edge: Column, tolerance: int) -> Column:
    """Return an upward edge's row range in the grid column, and whether it ``enters`` the column from the west.

    The ``edge`` field adds values precomputed for lookups. ``reach`` is the horizontal distance from the line
    beyond which a point cannot be on the edge. For an edge entering from the west, ``gate`` is the y coordinate
    of its western endpoint; points above it count one extra crossing.
    """
    west = col("_west")
    east = col("_east")
    shift = col("_shift")
    (x1, y1), (x2, y2) = segment = Segment.of(edge)
    min_y, max_y = segment.heights_between(west, east, tolerance)
    lookup_edge = struct(
        *(edge[name].alias(name) for name in SEGMENT_COLUMNS),
        when(y2 > y1, (x2 - x1) / (y2 - y1)).alias("slope"),
        when(
            y2 > y1, least(float(tolerance) / (y2 - y1), F.abs(x2 - x1)) + CLEARANCE
        ).alias("reach"),
        when(x1 < west, y1)
        .when(x2 < west, y2)
        .otherwise(COORDINATE_LIMIT)
        .alias("gate"),
    )
    return struct(
        grid.cell_index(min_y, shift).alias("first_row"),
        grid.cell_index(max_y, shift).alias("last_row"),
        ((x1 < west) | (x2 < west)).alias("enters"),
        lookup_edge.alias("edge"),
    )


def _covered_rows(edge_spans: Column) -> Column:
    """Return the grid rows that contain an edge, plus the interior rows between even-odd pairs of entering edges."""
    entry_rows = col("_entry_rows")
    interior_rows = transform(
        entry_rows, lambda row, index: sequence(get(entry_rows, index - index % 2), row)
    )
    boundary_rows = transform(
        edge_spans, lambda span: sequence(span["first_row"], span["last_row"])
    )
    return array_distinct(flatten(concat(interior_rows, boundary_rows)))

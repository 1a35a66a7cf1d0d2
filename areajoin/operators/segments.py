"""Spatial joins on line segment intersection.

Each segment is rasterized to the grid cells it passes through rather than its whole bounding box, so the cost of
a long diagonal is linear in its length. Very long segments are rasterized on coarser grids first and refined only
in cells that contain an edge. Segments that share a cell of the finest grid are then tested exactly.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    ceil,
    col,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    log2,
    nullif,
    percentile_approx,
    posexplode,
    sequence,
    signum,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
)

from areajoin.functions import grid
from areajoin.functions.geometry import (
    DOUBLE_ERROR,
    SEGMENT_COLUMNS,
    Point,
    Segment,
    offset,
    side_of,
)
from areajoin.functions.rings import ring_edges
from areajoin.plans.expressions import built_once, compute_once
from areajoin.plans.joins import Measured, measure, size_aware_join
from areajoin.plans.lineage import materialize
from areajoin.plans.partitions import repartition_by_key

# Cell size follows the median edge length, unless an edge of mean length would then span more than this many cells.
_MAX_CELLS_PER_EDGE = 16
# A segment of mean length spans at most 2**6 cells of the coarsest grid, or of one parent cell on finer grids.
_LEVEL_STEP = 6

_CELL = ("_column", "_row")


def join_intersecting_segments(
    segments: DataFrame, edges: DataFrame | None = None, where: Column | None = None
) -> DataFrame:
    """Join segments to the edges they intersect, using an exact test that includes touching and overlap.

    Both inputs must have ``x1``, ``y1``, ``x2`` and ``y2``. If ``edges`` is omitted, the segments are self-joined.
    Edge columns are prefixed with ``other_``, and ``where`` may reference both sides.
    ``crossing`` is true if the two intersect at a single point that is an endpoint of neither.
    ``other_sides`` gives the side of the segment's line on which each edge endpoint lies. A pair appears once
    per shared grid cell, so callers must deduplicate or aggregate.
    """
    left = _measure_lengths(segments)
    right = left if edges is None else _measure_lengths(edges)
    min_shift = math.ceil(
        math.log2(
            max(right.stats.median or 1, (right.stats.mean or 0) / _MAX_CELLS_PER_EDGE)
        )
    )
    edge_cells = _rasterize(right.rows, lit(min_shift))

    coarse_shifts = range(
        min_shift + _LEVEL_STEP, int(math.log2(left.stats.mean or 1)), _LEVEL_STEP
    )
    candidates = (
        left.rows
        if edges is None
        else repartition_by_key(left.rows, *SEGMENT_COLUMNS, count=left.count)
    )
    parent_step = None
    for shift in reversed(coarse_shifts):
        occupied = edge_cells.select(
            *(
                grid.cell_index(col(name), shift - min_shift).alias(name)
                for name in _CELL
            )
        ).distinct()
        candidates = size_aware_join(
            _rasterize(candidates, lit(shift), parent_step), occupied, _CELL
        )
        parent_step = _LEVEL_STEP
    return _pairs(
        _rasterize(candidates, lit(min_shift), parent_step), edge_cells, [], where
    )


def find_self_intersections(rings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each ring's pairs of intersecting, non-adjacent edges, with ``edge_no < other_edge_no``.

    Zero-length edges are dropped first. Each ring is rasterized on a grid sized to its own edge lengths.
    """
    numbered = transform(
        ring_edges(col("ring")),
        lambda edge, index: edge.withField("edge_no", index + 1),
    )
    outlines = compute_once(
        rings, _edges=F.filter(numbered, lambda edge: Segment.of(edge).span() > 0)
    )
    spans = sort_array(
        transform("_edges", lambda edge: Segment.of(edge).span().cast("double"))
    )
    outlines = compute_once(
        outlines.filter(size("_edges") > 3), _spans=spans, _count=size("_edges")
    )

    median = get("_spans", (col("_count") / 2).cast("int"))
    mean = aggregate("_spans", lit(0.0), lambda acc, span: acc + span) / col("_count")
    shift = ceil(log2(greatest(median, mean / _MAX_CELLS_PER_EDGE))).cast("int")
    edges = compute_once(outlines, _shift=shift).select(
        *keys, "_shift", "_count", posexplode("_edges")
    )
    edges = materialize(edges.select(*keys, "_shift", "_count", "pos", "col.*"))

    non_adjacent = (col("other_pos") - col("pos")).between(2, col("_count") - 2)
    edge_cells = _rasterize(edges, col("_shift"))
    return (
        _pairs(edge_cells, edge_cells, list(keys), non_adjacent)
        .select(*keys, "edge_no", "other_edge_no")
        .distinct()
    )


def _measure_lengths(segments: DataFrame) -> Measured:
    span = Segment.named().span()
    return measure(
        segments,
        mean=avg(span),
        median=percentile_approx(nullif(span, lit(0)), 0.5, 100),
    )


def _pairs(
    left: DataFrame, right: DataFrame, extra_keys: list[str], where: Column | None
) -> DataFrame:
    """Join rasterized segments on grid cell and ``extra_keys``, keeping the pairs that intersect."""
    join_keys = ["_cell", *extra_keys]
    left, right = (
        df.withColumn("_cell", xxhash64(*_CELL)).drop(*_CELL) for df in (left, right)
    )
    prefixed_right = right.withColumnsRenamed(
        {name: f"other_{name}" for name in right.columns if name not in join_keys}
    )
    may_intersect, orientations = _intersection_tests()
    pairs = size_aware_join(left, prefixed_right, join_keys).filter(
        may_intersect if where is None else where & may_intersect
    )
    pairs = compute_once(pairs.drop("_cell"), **orientations)
    max_sign_product = expr(
        "greatest(_own_sides[0] * _own_sides[1], other_sides[0] * other_sides[1])"
    )
    return (
        pairs.filter(max_sign_product <= 0)
        .withColumn("crossing", max_sign_product < 0)
        .drop("_own_sides")
    )


def _rasterize(
    segments: DataFrame, shift: Column, parent_step: int | None = None
) -> DataFrame:
    """Explode each segment to one row per cell (``_column``, ``_row``) it passes through at grid level ``shift``.

    If ``parent_step`` is set, each input row already has a parent cell that many levels coarser, and the output
    is clipped to that cell.
    """
    rasterized = segments.withColumn("_shift", shift)
    for columns in _rasterize_steps(parent_step):
        rasterized = rasterized.withColumns(columns)
    grid_rows = expr("explode(IF(_low <= _high, sequence(_low, _high), NULL))")
    return rasterized.withColumn("_row", grid_rows).drop("_shift", "_low", "_high")


@built_once
def _rasterize_steps(parent_step: int | None) -> list[dict[str, Column]]:
    """Build projections that explode a segment into grid columns, each with its row range ``_low`` to ``_high``."""
    segment = Segment.named()
    box = segment.box()
    shift = col("_shift")
    column = col("_column")

    def cell_range(low: Column, high: Column, parent: Column) -> tuple[Column, Column]:
        first = grid.cell_index(low, shift)
        last = grid.cell_index(high, shift)
        if parent_step is None:
            return first, last
        start = grid.cell_start(parent, parent_step)
        return greatest(first, start), least(last, start + (2**parent_step - 1))

    min_y, max_y = segment.heights_between(
        grid.cell_start(column, shift), grid.cell_start(column + 1, shift)
    )
    return [
        {"_column": explode(sequence(*cell_range(box.min_x, box.max_x, column)))},
        dict(zip(("_low", "_high"), cell_range(min_y, max_y, col("_row")))),
    ]


@built_once
def _intersection_tests() -> tuple[Column, dict[str, Column]]:
    """Return a floating-point intersection prefilter and the exact orientations of both segments' endpoints.

    The prefilter has no false negatives and few false positives.
    """
    left = Segment.named()
    right = Segment.named("other_")
    (left_disjoint, left_sides), (right_disjoint, right_sides) = _endpoint_orientations(
        right, left
    ), _endpoint_orientations(left, right)
    may_intersect = left.box().overlaps(right.box()) & ~right_disjoint & ~left_disjoint
    return may_intersect, {"_own_sides": left_sides, "other_sides": right_sides}


def _endpoint_orientations(line: Segment, segment: Segment) -> tuple[Column, Column]:
    """Return whether both endpoints are definitely on the same side of ``line``, and the orientation of each.

    Assumes that the two bounding boxes overlap.
    """
    direction = offset(*line)
    start_cross, end_cross = (
        direction.x * end.y - end.x * direction.y
        for end in (offset(line.start, end) for end in segment)
    )
    error_bound = line.span() * (2 * DOUBLE_ERROR) * (line.span() + segment.span())
    same_side = (
        greatest(least(start_cross, end_cross), -greatest(start_cross, end_cross))
        > error_bound
    )
    # Using transform keeps the exact test out of codegen, where it would make the code too large to JIT-compile.
    exact_sides = transform(
        array(*(end.struct() for end in segment)),
        lambda end: side_of(line, Point.of(end)),
    )
    signs_reliable = least(F.abs(start_cross), F.abs(end_cross)) > error_bound
    return same_side, when(
        signs_reliable, array(signum(start_cross), signum(end_cross))
    ).otherwise(exact_sides)

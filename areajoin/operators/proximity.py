"""Fixed-radius searches between two large tables without enumerating all nearby pairs.

The number of nearby pairs grows quadratically with density. Both operators resolve as much as possible at the
cell level and test individual points only where a cell straddles the radius.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    greatest,
    lit,
    min_by,
    pmod,
    try_divide,
    when,
)

from areajoin.functions import grid
from areajoin.functions.geometry import (
    DOUBLE_ERROR,
    SEGMENT_COLUMNS,
    Box,
    Point,
    Segment,
    within_distance,
)
from areajoin.plans import settings
from areajoin.plans.expressions import built_once
from areajoin.plans.joins import measure, size_aware_join
from areajoin.plans.lineage import materialize


def _neighbour_cells(
    df: DataFrame, offsets: Sequence[tuple[int, int]], prefix: str
) -> DataFrame:
    """Explode to one row per offset, with the offset cell in ``<prefix>column`` and ``<prefix>row``."""
    exploded = df.withColumn(
        "_offset", explode(lit([list(offset) for offset in offsets]))
    )
    cell = {
        f"{prefix}{name}": col(name) + col("_offset")[axis]
        for axis, name in enumerate(("column", "row"))
    }
    return exploded.withColumns(cell).drop("_offset")


def sum_within_radius(
    centres: DataFrame, items: DataFrame, radius: int, weights: Sequence[str]
) -> DataFrame:
    """Return each centre's ``x`` and ``y`` with the sums of ``weights`` over the items within ``radius``.

    An item has two endpoints (``x1`` to ``y2``), which may be equal, and matches if both are at most ``radius``
    units from the centre. The distance test is exact. Centres with no matching items are omitted.
    """
    start, end = Segment.named()
    totals = [F.sum(name).alias(name) for name in weights]
    eligible = (
        items.filter(within_distance(start, end, 2 * radius))
        .groupBy(*SEGMENT_COLUMNS)
        .agg(*totals)
    )
    items = materialize(eligible.withColumns(_cell_columns(start, radius)))

    # Pre-aggregate items into buckets (``_bundle``). Smaller buckets mean more candidates per centre but fewer
    # items to test on the boundary; the cube root balances the two costs.
    density = (
        items.groupBy("column", "row")
        .count()
        .agg(try_divide(F.sum(F.pow("count", 2)), F.sum("count")))
    )
    bucket_width = math.ceil(radius / math.cbrt(density.collect()[0][0] or 1))
    fine_cells = [grid.floor_div(col(name), bucket_width) for name in SEGMENT_COLUMNS]
    items = items.withColumn("_bundle", array("column", "row", *fine_cells))
    boxes = [
        *Box.at(start).union_agg().columns("start_"),
        *Box.at(end).union_agg().columns("end_"),
    ]
    buckets = items.groupBy("column", "row", "_bundle").agg(*totals, *boxes)

    offsets = [(dx, dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1)]
    centres = (
        centres.select("x", "y")
        .distinct()
        .withColumns(_cell_columns(Point.named(), radius))
    )
    candidates = size_aware_join(
        _neighbour_cells(centres, offsets, ""), buckets, ["column", "row"]
    )
    fully_inside, may_overlap, item_inside = _radius_predicates(radius)
    # For each centre, aggregate fully contained buckets into one row and keep one row per boundary bucket.
    boundary_bucket = when(~fully_inside, col("_bundle")).alias("_bundle")
    candidates = materialize(
        candidates.filter(may_overlap).groupBy("x", "y", boundary_bucket).agg(*totals)
    )
    on_boundary = candidates.filter("_bundle IS NOT NULL").select("x", "y", "_bundle")
    boundary_items = size_aware_join(
        on_boundary, items.drop("column", "row"), ["_bundle"]
    ).filter(item_inside)
    matches = (
        candidates.filter("_bundle IS NULL")
        .select("x", "y", *weights)
        .union(boundary_items.select("x", "y", *weights))
    )
    return matches.groupBy("x", "y").agg(*totals)


def _cell_columns(point: Point, cell_size: int) -> dict[str, Column]:
    return {
        "column": grid.floor_div(point.x, cell_size),
        "row": grid.floor_div(point.y, cell_size),
    }


@built_once
def _radius_predicates(radius: int) -> tuple[Column, Column, Column]:
    centre, item = Point.named(), Segment.named()
    boxes = Box.named("start_"), Box.named("end_")
    return (
        greatest(*(box.greatest_distance(Box.at(centre)) for box in boxes))
        < radius * (1 - DOUBLE_ERROR),
        greatest(*(box.least_distance(Box.at(centre)) for box in boxes))
        <= radius * (1 + DOUBLE_ERROR),
        within_distance(centre, item.start, radius)
        & within_distance(centre, item.end, radius),
    )


def proximity_links(points: DataFrame, radius: int) -> DataFrame:
    """Return links ``(src, dst)`` with the same connected components as linking all pairs within ``radius`` units.

    ``points`` must have a unique ``node`` plus ``x`` and ``y``. Cells are sized so that all points in a cell are
    within the radius of each other, so each point is linked to its cell's minimum node. Connecting two nearby
    cells takes only one pair within the radius; they are subdivided into blocks until one is found or ruled out.
    """
    cell_size = max(math.isqrt(radius**2 // 2), 1)
    points = materialize(
        points.select("node", "x", "y").withColumns(
            _cell_columns(Point.named(), cell_size)
        )
    )
    shift = cell_size.bit_length()
    cells = materialize(
        _aggregate_blocks(points, cell_size, shift, shift).drop("parent")
    )
    with_min_node = size_aware_join(
        points,
        cells.selectExpr("column", "row", "node AS other_node"),
        ["column", "row"],
    )
    links = [with_min_node.filter("node != other_node").select("node", "other_node")]

    forward_offsets = [
        (dx, dy) for dx in range(-2, 3) for dy in range(-2, 3) if (dx, dy) > (0, 0)
    ]
    pair_keys = ["column", "row", "other_column", "other_row"]
    pairs = size_aware_join(
        _neighbour_cells(cells, forward_offsets, "other_"),
        _with_other_prefix(cells),
        pair_keys[2:],
    )
    boxes_in_range = Box.named().least_distance(Box.named("other_")) <= radius * (
        1 + DOUBLE_ERROR
    )
    points_in_range = within_distance(Point.named(), Point.named("other_"), radius)
    while True:
        pairs = materialize(
            pairs.filter(boxes_in_range).withColumn("_linked", points_in_range)
        )
        linked = pairs.filter("_linked")
        links.append(linked.select("node", "other_node"))
        splittable = pairs.filter(
            Box.named().extent() + Box.named("other_").extent() > 0
        )
        unresolved = measure(
            splittable.join(
                linked.select(*pair_keys).distinct(), pair_keys, "left_anti"
            ),
            work=F.sum(col("points").cast("double") * col("other_points")),
        )
        if not unresolved.count:
            return reduce(DataFrame.union, links).toDF("src", "dst")
        fits_one_task = unresolved.stats.work <= settings.rows_per_task(
            points.sparkSession
        )
        parent_shift = shift
        shift = 0 if fits_one_task else max(shift - 2, 0)
        blocks = _aggregate_blocks(points, cell_size, shift, parent_shift)
        pairs = unresolved.rows.selectExpr(
            *pair_keys, "block AS parent", "other_block AS other_parent"
        )
        pairs = pairs.join(blocks, ["column", "row", "parent"])
        pairs = pairs.join(
            _with_other_prefix(blocks), ["other_column", "other_row", "other_parent"]
        )


def _aggregate_blocks(
    points: DataFrame, cell_size: int, shift: int, parent_shift: int
) -> DataFrame:
    """Return the bounding box, point count and minimum node for each block of ``2**shift`` units in a cell."""

    def block_index(block_shift: int) -> Column:
        return array(
            *(
                grid.cell_index(pmod(coord, lit(cell_size)), block_shift)
                for coord in Point.named()
            )
        )

    return points.groupBy(
        "column",
        "row",
        block_index(shift).alias("block"),
        block_index(parent_shift).alias("parent"),
    ).agg(
        count("*").alias("points"),
        *(min_by(name, "node").alias(name) for name in ("node", "x", "y")),
        *Box.at(Point.named()).union_agg().columns(),
    )


def _with_other_prefix(df: DataFrame) -> DataFrame:
    return df.toDF(*(f"other_{name}" for name in df.columns))

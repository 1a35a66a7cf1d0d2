"""Numerical integration over the interior of rings."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_sort,
    ceil,
    col,
    explode,
    get,
    greatest,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    transform,
    try_divide,
)

from areajoin.functions.rings import ring_edges, upward
from areajoin.plans.expressions import compute_once

# Multiples of the golden ratio form a low-discrepancy sequence, which spreads samples evenly over [0, 1).
_GOLDEN_RATIO = (math.sqrt(5) - 1) / 2
# A span narrower than this many units is floating-point noise between coincident edges.
_MIN_WIDTH = 64


def sample_interior_points(
    rings: DataFrame, key_col: str, num_lines: int = 2048
) -> DataFrame:
    """Sample points (``x``, ``y``) strictly inside each ring, whose ``weight`` sums to its even-odd area.

    A ring is split into horizontal bands at its vertices. About ``num_lines`` scanlines are allocated to the
    bands by area, and each interior span of a scanline yields one point. Unlike a raster, this resolves
    a very thin spike as well as a square. A ring with zero area yields no points.
    """
    vertex_ys = array_sort(array_distinct(col("ring.y")))
    outlines = compute_once(
        rings, heights=vertex_ys, edges=transform(ring_edges(col("ring")), upward)
    )
    bands = outlines.select(
        key_col, "heights", "edges", posexplode("heights").alias("band", "bottom")
    )
    bottom, height = col("bottom"), col("height")
    bands = bands.select(
        key_col,
        "band",
        bottom,
        (get("heights", col("band") + 1) - bottom).alias("height"),
        F.filter(
            "edges", lambda edge: (edge["y1"] <= bottom) & (bottom < edge["y2"])
        ).alias("edges"),
    ).filter(height.isNotNull())

    # Edges may cross within a band, so its width is sampled at two heights.
    width = sum(
        _inside_width(_crossings(bottom + _part(height, fraction)))
        for fraction in (0.2, 0.8)
    )
    fraction = try_divide("area", F.sum("area").over(Window.partitionBy(key_col)))
    bands = bands.withColumn("area", width * height).withColumn(
        "lines", greatest(ceil(fraction * num_lines), lit(2))
    )

    scanlines = bands.withColumn("line", explode(sequence(lit(0), col("lines") - 1)))
    scanlines = scanlines.withColumn(
        "y", bottom + _part(height, (col("line") + 0.5) / col("lines"))
    )
    scanlines = compute_once(scanlines, crossings=_crossings(col("y")))
    spans = scanlines.withColumn(
        "place", explode(sequence(lit(0), size("crossings") - 2, lit(2)))
    )
    x_start = get("crossings", "place")
    x_end = get("crossings", col("place") + 1)
    x_fraction = ((col("line") + col("band") * math.pi + 0.5) * _GOLDEN_RATIO) % 1
    return spans.filter(x_end - x_start > _MIN_WIDTH).select(
        key_col,
        (
            x_start + _MIN_WIDTH // 2 + _part(x_end - x_start - _MIN_WIDTH, x_fraction)
        ).alias("x"),
        "y",
        ((x_end - x_start) * (height / col("lines"))).alias("weight"),
    )


def _part(length: Column, fraction: Column | float) -> Column:
    return (length * fraction).cast("bigint")


def _crossings(y: Column) -> Column:
    """Return the sorted x coordinates at which the band's edges intersect the scanline at ``y``."""

    def interpolate_x(edge: Column) -> Column:
        return edge["x1"] + _part(
            edge["x2"] - edge["x1"], (y - edge["y1"]) / (edge["y2"] - edge["y1"])
        )

    return sort_array(transform("edges", interpolate_x))


def _inside_width(crossings: Column) -> Column:
    """Return the total width of the interior spans, computed as the alternating sum of the sorted crossings."""
    return aggregate(crossings, lit(0).cast("bigint"), lambda acc, x: x - acc).cast(
        "double"
    )

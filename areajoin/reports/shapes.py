"""Geometry reports for individual polygon rings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    col,
    count,
    expr,
    posexplode,
    size,
    struct,
    try_divide,
    when,
)

from areajoin.dataset import Dataset, Source
from areajoin.functions.coordinates import to_double, units
from areajoin.functions.geometry import (
    SEGMENT_COLUMNS,
    Point,
    Segment,
    cross_product,
    offset,
)
from areajoin.functions.rings import ring_edges, rotate_left
from areajoin.operators.groups import union_tables
from areajoin.operators.positions import units_to_degrees
from areajoin.operators.segments import find_self_intersections
from areajoin.operators.simplify import vertices_to_keep
from areajoin.plans.expressions import compute_once

SIMPLIFY_TOLERANCE = units("0.0005")


def plate_edges(spark: SparkSession, source: Source) -> DataFrame:
    """Return each plate edge with its length and exact cross product with the next edge (positive for a left turn)."""
    ring = col("ring")
    edges_with_next_vertex = arrays_zip(
        ring_edges(ring).alias("edge"), rotate_left(rotate_left(ring)).alias("after")
    )
    edges = Dataset(spark, source).plate_rings.select(
        "plate_id", posexplode(edges_with_next_vertex)
    )
    edges = edges.selectExpr(
        "plate_id",
        "pos + 1 AS edge_no",
        "col.edge.*",
        "col.after.x AS x3",
        "col.after.y AS y3",
    )
    edges = edges.withColumn("edge_length", to_double(Segment.named().length()))
    turn_expr = "(x2 - x1) * (y3 - y1) - (x3 - x1) * (y2 - y1) AS turn"
    edges_in_degrees = units_to_degrees(edges, *SEGMENT_COLUMNS, "x3", "y3")
    return edges_in_degrees.selectExpr(
        "plate_id", "edge_no", *SEGMENT_COLUMNS, "edge_length", turn_expr
    )


def plate_shape_measures(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each plate's area, winding order, perimeter and centroid using the shoelace formula."""
    ring = col("ring")
    # Use the first vertex as the origin to avoid catastrophic cancellation with large coordinates.
    origin = Point.of(ring[0])

    def accumulate_edge(acc: Column, edge: Column) -> Column:
        segment = Segment.of(edge)
        cross = cross_product(origin, *segment)
        start, end = (offset(origin, point) for point in segment)
        return struct(
            (acc["cross"] + cross).alias("cross"),
            (acc["length"] + segment.length()).alias("length"),
            (acc["x"] + (start.x + end.x) * cross).alias("x"),
            (acc["y"] + (start.y + end.y) * cross).alias("y"),
        )

    zeros = expr(
        "named_struct('cross', CAST(0 AS decimal(38,0)), 'length', 0D, 'x', 0D, 'y', 0D)"
    )
    plates = compute_once(
        Dataset(spark, source).plate_rings,
        sums=aggregate(ring_edges(ring), zeros, accumulate_edge),
    )
    twice_area = col("sums.cross").cast("double")
    return plates.select(
        "plate_id",
        to_double(to_double(F.abs(twice_area) / 2)).alias("area"),
        when(twice_area > 0, "counterclockwise")
        .when(twice_area < 0, "clockwise")
        .otherwise("flat")
        .alias("winding"),
        to_double(col("sums.length")).alias("perimeter"),
        to_double(origin.x + try_divide("sums.x", twice_area * 3)).alias("centroid_x"),
        to_double(origin.y + try_divide("sums.y", twice_area * 3)).alias("centroid_y"),
    )


def ring_self_crossings(spark: SparkSession, source: Source) -> DataFrame:
    """Find plate, cycle and fence rings that cross or touch themselves, with the first intersecting edge pair."""
    data = Dataset(spark, source)
    rings_by_kind = {
        "plate": data.plate_rings.selectExpr("string(plate_id) AS area_key", "ring"),
        "cycle": data.cycle_rings.selectExpr("cycle_name AS area_key", "ring"),
        "fence": data.fence_rings().selectExpr("string(fence_id) AS area_key", "ring"),
    }
    keys = ["area_kind", "area_key"]
    pair = struct(
        col("edge_no").alias("first_edge"), col("other_edge_no").alias("second_edge")
    )
    grouped = find_self_intersections(
        union_tables(rings_by_kind, "area_kind"), keys
    ).groupBy(*keys)
    return grouped.agg(count("*").alias("clashes"), F.min(pair).alias("lowest")).select(
        *keys, "clashes", "lowest.*"
    )


def simplified_rings(
    spark: SparkSession, source: Source, tolerance: int = SIMPLIFY_TOLERANCE
) -> DataFrame:
    """Return the vertices retained after simplifying each plate to ``tolerance`` (about 50 metres by default)."""
    simplified = Dataset(spark, source).plate_rings.withColumn(
        "kept", vertices_to_keep(col("ring"), tolerance)
    )
    return simplified.select(
        "plate_id",
        size("ring").alias("vertex_count"),
        size("kept").alias("kept_count"),
        "kept",
    )

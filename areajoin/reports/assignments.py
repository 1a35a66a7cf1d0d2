"""Area assignment audits: boundary cases, overlapping matches and changed assignments."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_distinct,
    expr,
    lit,
    when,
    xxhash64,
)

from areajoin.dataset import NO_PLATE, LOCATION_TYPES, Dataset, Source, is_located
from areajoin.functions.circles import circle_contains, to_float_point
from areajoin.functions.geometry import Point, Segment
from areajoin.operators.catalog import numbered_edges, with_bounding_circle
from areajoin.operators.containment import AreaIndex
from areajoin.operators.groups import sum_per_key, top_per_key, drop_nulls
from areajoin.operators.positions import units_to_degrees
from areajoin.plans.lineage import materialize


def plate_circle_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count the sightings inside each plate's bounding circle, its polygon, and both.

    The difference between ``in_ring`` and ``in_both`` is the number a float32 circle prefilter would drop.
    """
    dataset = Dataset(spark, source)
    ring_index = AreaIndex(
        with_bounding_circle(dataset.plate_rings).withColumnRenamed("circle", "bounds"),
        "plate_id",
    )
    circle_index = AreaIndex(
        ring_index.areas.selectExpr("plate_id", "bounds AS circle"), "plate_id"
    )
    positions = materialize(dataset.sighted_positions())
    sighting_count = col("sightings")

    ring_matches = ring_index.matches(positions).withColumn(
        "held", circle_contains(col("bounds"), to_float_point(Point.named()))
    )
    assigned_plate_id = F.min(when(col("held"), col("plate_id"))).over(
        Window.partitionBy("x", "y")
    )
    return sum_per_key(
        ["plate_id"],
        ring_index.areas.select("plate_id"),
        circle_index.matches(positions).select(
            "plate_id", sighting_count.alias("in_circle")
        ),
        ring_matches.select(
            "plate_id",
            sighting_count.alias("in_ring"),
            when(col("held"), sighting_count).alias("in_both"),
            when(col("plate_id") == assigned_plate_id, sighting_count).alias(
                "assigned_both"
            ),
        ),
    )


def cycle_assignment_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Audit the assignment of homes and workplaces to their nearest consume cycle.

    The assignment uses only circles and has no distance limit. For each cycle, count the estimates inside its
    polygon, inside another cycle's polygon instead, and outside its circle, and report the maximum distance.
    """
    dataset = Dataset(spark, source)
    homes, workplaces = (
        drop_nulls(dataset.estimates(location_type), "x").select("x", "y")
        for location_type in LOCATION_TYPES
    )
    assigned = dataset.cycle_locator.ranked(
        homes.union(workplaces).groupBy("x", "y").count(), 1
    )
    assigned = materialize(assigned.withColumnRenamed("cycle_name", "nearest"))
    count = col("count")

    ring_matches = dataset.cycle_index.matches(assigned).groupBy(
        "x", "y", "nearest", count
    )
    ring_matches = ring_matches.agg(
        bool_or(col("cycle_name") == col("nearest")).alias("in_own")
    )
    combined = assigned.unionByName(ring_matches, allowMissingColumns=True)
    metric_conditions = {
        "estimates": col("in_circle").isNotNull(),
        "in_outline": col("in_own"),
        "in_other_outline": ~col("in_own"),
        "beyond_circle": ~col("in_circle"),
    }
    return combined.groupBy(col("nearest").alias("cycle_name")).agg(
        *(
            F.sum(when(condition, count).otherwise(0)).alias(name)
            for name, condition in metric_conditions.items()
        ),
        F.max("center_distance").alias("farthest"),
    )


def visitor_overlap_positions(spark: SparkSession, source: Source) -> DataFrame:
    """Return sighted positions that match multiple plates, with one row per match and the assigned plate flagged."""
    dataset = Dataset(spark, source)
    position_window = Window.partitionBy("x", "y")
    matches = dataset.plate_index.matches(dataset.sighted_positions()).select(
        "x",
        "y",
        "plate_id",
        F.count("*").over(position_window).cast("int").alias("plate_count"),
        "sightings",
        (col("plate_id") == F.min("plate_id").over(position_window)).alias("chosen"),
    )
    return units_to_degrees(matches.filter("plate_count > 1"), "x", "y")


def visitor_boundary_positions(spark: SparkSession, source: Source) -> DataFrame:
    """Return sighted positions on a plate boundary, where any coordinate error could change the assignment."""
    dataset = Dataset(spark, source)
    # A two-vertex ring has no interior, so it matches exactly the positions on its edge.
    edge_ring = expr("array(struct(x1 AS x, y1 AS y), struct(x2 AS x, y2 AS y))")
    edges = numbered_edges(dataset.plate_rings).select(
        "plate_id", "edge_no", "x1", "y1", edge_ring.alias("ring")
    )
    edge_matches = AreaIndex(edges, "plate_id", cells_across=0.5).matches(
        dataset.sighted_positions()
    )
    boundary_positions = edge_matches.groupBy("x", "y", "plate_id").agg(
        F.min("edge_no").alias("edge_no"),
        bool_or(Point.named().equals(Segment.named().start)).alias("at_vertex"),
        F.max("sightings").alias("sightings"),
    )
    return units_to_degrees(boundary_positions, "x", "y")


def visitor_plate_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the stored and recomputed plate IDs of sightings, for review before publishing."""
    dataset = Dataset(spark, source)
    sightings = dataset.with_plate(
        dataset.sightings().withColumn(
            "old_plate_id", coalesce("plate_id", lit(NO_PLATE))
        )
    )
    has_old_plate = is_located("old_plate_id")
    has_new_plate = is_located("new_plate_id")
    change_kind = (
        when(~has_old_plate & ~has_new_plate, "unplaced")
        .when(~has_old_plate, "filled")
        .when(~has_new_plate, "cleared")
        .when(col("old_plate_id") == col("new_plate_id"), "kept")
        .otherwise("moved")
    )
    return (
        sightings.groupBy("old_plate_id", col("plate_id").alias("new_plate_id"))
        .agg(F.count("*").alias("sightings"), count_distinct("case_id").alias("sites"))
        .select(
            "old_plate_id",
            "new_plate_id",
            change_kind.alias("change_kind"),
            "sightings",
            "sites",
        )
    )


def plate_review_sample(
    spark: SparkSession, source: Source, size: int = 20, seed: int = 0
) -> DataFrame:
    """Return a reproducible random sample of sighted positions per plate, for manual review of assignments."""
    dataset = Dataset(spark, source)
    positions = materialize(
        dataset.with_plate(dataset.sighted_positions().drop("sightings"))
    )
    counts = positions.groupBy("plate_id").agg(F.count("*").alias("positions"))
    sampled = top_per_key(
        positions,
        ["plate_id"],
        [xxhash64(lit(seed), "x", "y"), "x", "y"],
        size,
        "pick_no",
    )
    return units_to_degrees(
        sampled.join(counts, "plate_id").select(
            "plate_id", "pick_no", "positions", "x", "y"
        ),
        "x",
        "y",
    )

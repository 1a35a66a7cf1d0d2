"""Topology reports: adjacency, connected regions, overlaps and dissolved outlines."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count,
    count_distinct,
    size,
)

from areajoin.dataset import NO_PLATE, Dataset, Source
from areajoin.functions.coordinates import to_double, units
from areajoin.functions.rings import ring_to_text
from areajoin.operators import overlay
from areajoin.operators.catalog import explode_edges
from areajoin.operators.containment import AreaIndex
from areajoin.operators.graph import (
    add_reverse_links,
    connected_components,
    propagate_labels,
)
from areajoin.operators.ground import sample_interior_points
from areajoin.operators.groups import sum_per_key
from areajoin.operators.segments import join_intersecting_segments
from areajoin.plans.lineage import materialize

# Enclosed gaps up to this mean width (about 500 metres; plates span kilometres) are treated as digitizing errors.
SLIVER_WIDTH = units("0.005")


def neighbouring_plates(rings: DataFrame) -> DataFrame:
    """Return each pair of plates whose borders intersect, flagging those that cross rather than just touch."""
    edges = explode_edges(rings)
    return (
        join_intersecting_segments(edges, where=col("plate_id") < col("other_plate_id"))
        .groupBy(
            col("plate_id").alias("plate_a"), col("other_plate_id").alias("plate_b")
        )
        .agg(bool_or("crossing").alias("borders_cross"))
    )


def plate_adjacency(spark: SparkSession, source: Source) -> DataFrame:
    """Return pairs of adjacent plates, flagging those whose borders cross."""
    return neighbouring_plates(Dataset(spark, source).plate_rings)


def plate_regions(spark: SparkSession, source: Source) -> DataFrame:
    """Assign each plate to a connected component of the adjacency graph, revealing disconnected parts of the map."""
    rings = materialize(Dataset(spark, source).plate_rings)
    links = materialize(_neighbour_links(rings))
    regions = connected_components(
        links.union(rings.select("plate_id", "plate_id"))
    ).toDF("plate_id", "region_id")
    region_sizes = regions.groupBy("region_id").agg(count("*").alias("region_size"))
    neighbours = links.selectExpr("src AS plate_id", "1 AS neighbours")
    plates = regions.join(
        sum_per_key(["plate_id"], rings.select("plate_id"), neighbours), "plate_id"
    )
    return plates.join(region_sizes, "region_id").select(
        "plate_id", "region_id", "region_size", "neighbours"
    )


def plate_district_from_neighbours(spark: SparkSession, source: Source) -> DataFrame:
    """Return each plate's district, falling back to the lowest valid district ID the fewest hops away."""
    data = Dataset(spark, source)
    rings = materialize(data.plate_rings)
    seed_plates = data.table("plates").join(
        data.table("districts"), "district_id", "left_semi"
    )
    plates = rings.join(seed_plates, "plate_id", "left").selectExpr(
        "plate_id AS node", "district_id AS label"
    )
    return propagate_labels(_neighbour_links(rings), plates).toDF(
        "plate_id", "district_id", "hops"
    )


def repaired_borders(data: Dataset, sliver_width: int = SLIVER_WIDTH) -> DataFrame:
    """Return plate borders after assigning overlaps to the lowest plate ID and merging slivers into a neighbour."""
    return overlay.close_slivers(
        overlay.find_borders(data.plate_rings, "plate_id"), sliver_width
    )


def district_rings(data: Dataset) -> DataFrame:
    """Dissolve the repaired plates by district and return the boundary rings."""
    borders = overlay.dissolve_borders(
        repaired_borders(data), data.table("plates").select("plate_id", "district_id")
    )
    return overlay.trace_outlines(borders, "district_id")


def plate_topology_repair(spark: SparkSession, source: Source) -> DataFrame:
    """Rebuild the plates as simple, non-overlapping rings, so that each covered position belongs to one plate.

    Self-intersecting rings are split into simple rings. Overlaps are assigned to the lowest plate ID,
    as in all point-in-polygon jobs, and sliver gaps are merged into the plate with the longest shared border.
    Plates with no remaining area are omitted.
    """
    return _describe(
        overlay.trace_outlines(repaired_borders(Dataset(spark, source)), "plate_id"),
        "plate_id",
    )


def district_outlines(spark: SparkSession, source: Source) -> DataFrame:
    """Return each district's outline, dissolved from its plates, with one row per exterior ring or hole."""
    data = Dataset(spark, source)
    enriched = district_rings(data).join(data.table("districts"), "district_id", "left")
    return _describe(enriched, "district_id", "district_name", "city")


def district_footfall_by_outline(spark: SparkSession, source: Source) -> DataFrame:
    """Count sightings and devices per district, using dissolved outlines to include points in sliver gaps."""
    data = Dataset(spark, source)
    outlines = (
        district_rings(data)
        .groupBy("district_id")
        .agg(collect_list("ring").alias("rings"))
    )
    sightings = AreaIndex(outlines, "district_id", cells_across=16).assign(
        data.sightings("x"), "district_id"
    )
    return (
        sightings.filter("district_id IS NOT NULL")
        .groupBy("district_id")
        .agg(count("*").alias("sightings"), count_distinct("user_mac").alias("devices"))
    )


def cycle_plate_shares(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the share of each consume cycle's area in each plate, for areal interpolation between the two."""
    data = Dataset(spark, source)
    index = AreaIndex(data.plate_rings, "plate_id", tolerance=0)
    points = index.assign(
        sample_interior_points(data.cycle_rings, "cycle_name"), "plate_id"
    ).fillna({"plate_id": NO_PLATE})
    areas = points.groupBy("cycle_name", "plate_id").agg(F.sum("weight").alias("area"))
    share = col("area") / F.sum("area").over(Window.partitionBy("cycle_name"))
    return areas.select("cycle_name", "plate_id", share.alias("area_share"))


def _neighbour_links(rings: DataFrame) -> DataFrame:
    return add_reverse_links(
        neighbouring_plates(rings).selectExpr("plate_a AS src", "plate_b AS dst")
    )


def _describe(outlines: DataFrame, *keys: str) -> DataFrame:
    return outlines.select(
        *keys,
        "ring_no",
        (col("area") < 0).alias("is_hole"),
        size("ring").alias("vertex_count"),
        to_double(to_double(F.abs("area"))).alias("area"),
        ring_to_text(col("ring")).alias("ring"),
    )

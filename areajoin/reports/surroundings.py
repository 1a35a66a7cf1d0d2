"""Proximity reports for housing projects: border distances, nearby residents and duplicate records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    inline,
    lit,
    struct,
    when,
)

from areajoin.dataset import NO_PLATE, Dataset, Source, source_projects
from areajoin.functions.coordinates import to_double, units
from areajoin.functions.geometry import (
    Box,
    Point,
    Segment,
    distance,
    distance_to_segment,
    squared_distance,
)
from areajoin.operators.catalog import explode_edges
from areajoin.operators.graph import connected_components
from areajoin.operators.groups import first_per_key, drop_nulls
from areajoin.operators.neighbours import NeighbourSearch
from areajoin.operators.proximity import proximity_links, sum_within_radius
from areajoin.plans.joins import measure, size_aware_join
from areajoin.plans.lineage import materialize

WALKING_DISTANCE = units("0.005")
SAME_ESTATE_DISTANCE = units("0.0005")
# Distances within this tolerance of each other are treated as equal.
_DISTANCE_EPSILON = units("1e-9")

_POSITION_COLUMNS = ["x", "y"]


def project_border_distance(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each project's distance to its plate's border, or to the nearest border if no plate contains it."""
    data = Dataset(spark, source)
    projects = materialize(
        data.plate_index.assign(data.projects().select("id", "x", "y"), "plate_id")
    )
    positions = drop_nulls(projects, "x").select("x", "y", "plate_id").distinct()
    edges = measure(explode_edges(data.plate_index.areas))
    edge = Segment.named()
    edge_distance = distance_to_segment(edge, Point.named())

    contained = size_aware_join(positions, edges, ["plate_id"]).withColumn(
        "distance", edge_distance
    )
    sites = edges.rows.select(
        "*",
        edge.start.x.alias("site_x"),
        edge.start.y.alias("site_y"),
        *edge.box().columns()
    )
    search = NeighbourSearch(
        positions.filter("plate_id IS NULL").drop("plate_id"),
        sites,
        slack=_DISTANCE_EPSILON,
    )
    columns = ["x", "y", "plate_id", "distance"]
    candidate_edges = contained.select(*columns).union(
        search.closest(edge_distance).select(*columns)
    )
    grouped = candidate_edges.groupBy(
        *_POSITION_COLUMNS, col("plate_id").alias("border_plate")
    )
    borders = first_per_key(
        grouped.agg(F.min("distance").alias("distance")),
        _POSITION_COLUMNS,
        ["border_plate"],
    )

    min_distance = col("distance")
    return size_aware_join(projects, borders, _POSITION_COLUMNS, "left").select(
        "id",
        coalesce("border_plate", lit(NO_PLATE)).alias("plate_id"),
        col("plate_id").isNotNull().alias("contained"),
        when(min_distance < _DISTANCE_EPSILON, 0.0)
        .otherwise(to_double(min_distance))
        .alias("border_distance"),
    )


def project_catchment(
    spark: SparkSession, source: Source, radius: int = WALKING_DISTANCE
) -> DataFrame:
    """Count the devices with a home, a workplace, and both within ``radius`` of each project."""
    data = Dataset(spark, source)
    home = Point.named("home_")
    work = Point.named("work_")
    roles = {
        "residents": Segment(home, home),
        "workers": Segment(work, work),
        "resident_workers": Segment(home, work),
    }
    role_structs = (
        struct(
            *segment.columns(), *(lit(int(name == role)).alias(name) for name in roles)
        )
        for role, segment in roles.items()
    )
    devices = drop_nulls(
        data.homes_and_workplaces("full").select(inline(array(*role_structs))),
        "x1",
        "x2",
    )
    projects = _projects_with_position(data)
    counts = sum_within_radius(projects, devices, radius, list(roles))
    return (
        size_aware_join(projects, counts, _POSITION_COLUMNS, "left")
        .select("id", *roles)
        .fillna(0, list(roles))
    )


def home_nearest_project(spark: SparkSession, source: Source) -> DataFrame:
    """Find the housing project nearest to each device's current home, with no distance limit."""
    data = Dataset(spark, source)
    homes = materialize(data.current("home"))
    home = Point.named()
    site = Point.named("site_")
    sites = _min_id_per_position(_projects_with_position(data)).toDF(
        "site_x", "site_y", "project_id"
    )
    search = NeighbourSearch(
        homes.select(*_POSITION_COLUMNS).distinct(),
        sites.select("*", *Box.at(site).columns()),
    )

    # Select candidates by floating-point distance, then break near ties by exact squared distance.
    distance_sq = squared_distance(home, site).alias("square")
    candidates = search.closest(distance(home, site)).select(
        *search.keys, distance_sq, "project_id", "distance"
    )
    nearest = first_per_key(candidates, search.keys, ["square", "project_id"]).select(
        *_POSITION_COLUMNS, "project_id", "distance"
    )
    joined = size_aware_join(homes, nearest, _POSITION_COLUMNS, "left")
    return joined.select(
        "mac", "project_id", to_double(col("distance")).alias("distance")
    )


def project_duplicate_groups(
    spark: SparkSession, source: Source, radius: int = SAME_ESTATE_DISTANCE
) -> DataFrame:
    """Cluster duplicate project records, linking those that share a source key or lie within ``radius``."""
    data = Dataset(spark, source)
    projects = data.table("project_info").select("id", "source_project_id")
    positions = _projects_with_position(data)
    position_nodes = measure(_min_id_per_position(positions))
    # Link each project to one representative per key or position to avoid enumerating all pairs in a group.
    same_key = size_aware_join(
        projects,
        source_projects(projects).withColumnRenamed("id", "node"),
        ["source_project_id"],
    )
    links = (
        proximity_links(position_nodes.rows, radius)
        .union(
            size_aware_join(positions, position_nodes, _POSITION_COLUMNS).select(
                "id", "node"
            )
        )
        .union(same_key.select("id", "node"))
    )
    components = connected_components(links.filter("src != dst")).toDF("id", "lowest")
    members = materialize(
        projects.join(components, "id", "left").withColumn(
            "group_id", coalesce("lowest", "id")
        )
    )
    group_stats = members.groupBy("group_id").agg(
        count("*").alias("group_size"),
        count_distinct("source_project_id").alias("source_keys"),
    )
    return size_aware_join(members, group_stats, ["group_id"]).select(
        "id", "group_id", "group_size", "source_keys"
    )


def _projects_with_position(data: Dataset) -> DataFrame:
    """Return projects with a non-null position other than (0, 0)."""
    return (
        drop_nulls(data.projects(), "x")
        .filter(~Point.named().is_origin())
        .select("id", "x", "y")
    )


def _min_id_per_position(projects: DataFrame) -> DataFrame:
    return projects.groupBy(*_POSITION_COLUMNS).agg(F.min("id").alias("node"))

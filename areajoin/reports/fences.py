"""Reports matching sightings to sales site geofences. Unlike plates, fences grow in number with the data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    count_distinct,
    element_at,
    lit,
    struct,
    when,
)

from areajoin.dataset import Dataset, Source, deduplicate_fences, build_fence_index
from areajoin.operators.catalog import explode_edges
from areajoin.operators.containment import AreaIndex
from areajoin.operators.groups import union_tables
from areajoin.operators.localities import TASK
from areajoin.operators.segments import join_intersecting_segments
from areajoin.plans.joins import HotKeys, Sample, size_aware_join
from areajoin.plans.lineage import materialize

# Grid resolution at which a typical fence fully contains some cells.
_CELLS_ACROSS_FOR_COUNTING = 5


def fence_hits(dataset: Dataset, fences: DataFrame) -> DataFrame:
    """Count each fence's sightings, distinct devices, and sightings recorded for its own site."""
    fences = materialize(fences)
    index = AreaIndex(
        deduplicate_fences(fences), "fence_id", cells_across=_CELLS_ACROSS_FOR_COUNTING
    )
    is_salted = col("piece").isNotNull()
    device = col("user_mac")
    counts = (
        _hits_per_device(dataset, index)
        .groupBy("fence_id")
        .agg(
            F.sum("sightings").alias("sightings"),
            (
                count(when(~is_salted, device))
                + count_distinct(when(is_salted, device))
            ).alias("devices"),
            F.sum("own_sightings").alias("own_sightings"),
        )
    )
    # Identical fences were deduplicated before counting, so join the counts back to every duplicate.
    definition = struct(*fences.drop("fence_id").columns).alias("drawing")
    counts_by_definition = counts.join(
        index.areas.select("fence_id", definition), "fence_id"
    ).drop("fence_id")
    return (
        size_aware_join(
            fences.select("fence_id", definition),
            counts_by_definition,
            ["drawing"],
            "left",
        )
        .drop("drawing")
        .fillna(0)
    )


def _hits_per_device(dataset: Dataset, index: AreaIndex) -> DataFrame:
    """Count sightings per fence and device. Skewed devices are salted and get one row per salt value (``piece``)."""
    hot_keys = HotKeys.among(dataset.table("visitor_map"), ["user_mac"])
    device_keys = ["user_mac", "piece"]
    sightings = hot_keys.mark(dataset.sightings("x")).selectExpr(
        "x",
        "y",
        "user_mac",
        "case_id AS site",
        "pmod(xxhash64(x, y, case_id), _parts) AS piece",
    )
    own_site_count = when(col("site") == col("case_id"), col("copies"))
    agg_exprs = F.sum("copies").alias("sightings"), F.sum(own_site_count).alias(
        "own_sightings"
    )
    return (
        index.counted_matches(sightings, "copies", together=device_keys)
        .groupBy(TASK, "fence_id", *device_keys)
        .agg(*agg_exprs)
    )


def circle_fence_hits(spark: SparkSession, source: Source) -> DataFrame:
    """Count the sightings and devices inside each circular fence, regardless of the site they were recorded for."""
    dataset = Dataset(spark, source)
    return fence_hits(dataset, dataset.fence_circles())


def polygon_fence_hits(spark: SparkSession, source: Source) -> DataFrame:
    """Count the sightings and devices inside each polygon fence, regardless of the site they were recorded for."""
    dataset = Dataset(spark, source)
    return fence_hits(dataset, dataset.fence_rings())


def visitor_own_fence_check(spark: SparkSession, source: Source) -> DataFrame:
    """Check whether each sighting is inside a fence of the site it was recorded for."""
    dataset = Dataset(spark, source)
    index = dataset.own_fence_index
    fenced_sites = index.areas.select("case_id", lit(True).alias("fenced")).distinct()
    output_columns = ["user_mac", "longitude", "latitude", "case_id", "create_time"]
    sightings = dataset.sightings().select(*output_columns, "x", "y")
    sample = Sample(sightings.select("x", "y", "case_id"))
    joined = size_aware_join(
        index.assign(sightings, "fence_id", sample=sample),
        fenced_sites,
        ["case_id"],
        "left",
        sample,
    )
    verdict = (
        when(col("x").isNull(), "no_position")
        .when(col("fenced").isNull(), "no_fence")
        .when(col("fence_id").isNotNull(), "inside")
        .otherwise("outside")
    )
    return joined.select(*output_columns, verdict.alias("verdict"), "fence_id")


def fence_plate_overlay(spark: SparkSession, source: Source) -> DataFrame:
    """Pair each polygon fence with the plates whose boundary it intersects, that contain it, or that it contains."""
    dataset = Dataset(spark, source)
    fence_index = build_fence_index(dataset.fence_rings())
    plate_index = dataset.plate_index
    edges = (explode_edges(index.areas) for index in (fence_index, plate_index))
    # If the boundaries do not intersect, testing a single vertex is enough to determine containment.
    relations = {
        "borders_meet": join_intersecting_segments(*edges).withColumnRenamed(
            "other_plate_id", "plate_id"
        ),
        "fence_inside": plate_index.matches(_first_vertices(fence_index.areas)),
        "plate_inside": fence_index.matches(_first_vertices(plate_index.areas)),
    }
    pair_keys = ["fence_id", "plate_id", "case_id"]
    matches = union_tables(
        {name: df.select(*pair_keys) for name, df in relations.items()}, "relation"
    )
    relation_names = lit(list(relations))
    first_matching_relation = element_at(
        relation_names,
        F.min(array_position(relation_names, col("relation"))).cast("int"),
    )
    return matches.groupBy(*pair_keys).agg(first_matching_relation.alias("relation"))


def _first_vertices(rings: DataFrame) -> DataFrame:
    return rings.withColumns({axis: col("ring")[0][axis] for axis in "xy"}).drop("ring")

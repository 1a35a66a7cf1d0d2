"""Additional area lookups for sightings, homes and workplaces."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from areajoin.dataset import NO_CYCLE, NO_PLATE, Dataset, Source
from areajoin.operators.catalog import bounding_circles
from areajoin.operators.locate import assign_containing, locate
from areajoin.operators.nearest import CircleLocator
from areajoin.operators.positions import units_to_degrees
from areajoin.plans.partitions import ensure_parallelism

_SIGHTING_COLUMNS = ("user_mac", "longitude", "latitude", "case_id", "create_time")
_WORK_POSITION_COLUMNS = ("work_longitude", "work_latitude")


def visitor_containing_cycle(spark: SparkSession, source: Source) -> DataFrame:
    """Assign each sighting to the consume cycle whose polygon contains it."""
    dataset = Dataset(spark, source)
    sightings = ensure_parallelism(dataset.table("visitor_map")).select(
        *_SIGHTING_COLUMNS
    )
    return assign_containing(
        sightings,
        dataset.cycle_rings,
        "cycle_name",
        "longitude",
        "latitude",
        out="consume_cycle",
        miss=NO_CYCLE,
    )


def visitor_plate_circle_screened(spark: SparkSession, source: Source) -> DataFrame:
    """Assign each sighting the lowest plate ID whose bounding circle and polygon both contain it.

    Reproduces tables that were built with a floating-point circle prefilter, for reconciliation.
    """
    dataset = Dataset(spark, source)
    sightings = ensure_parallelism(dataset.table("visitor_map")).select(
        *_SIGHTING_COLUMNS
    )
    return assign_containing(
        sightings,
        dataset.plate_rings,
        "plate_id",
        "longitude",
        "latitude",
        miss=NO_PLATE,
        require_circle=True,
    )


def position_plates(spark: SparkSession, source: Source) -> DataFrame:
    """Return each sighted position with its sighting count and plate, as a compact feed for dashboards.

    Dashboards could tolerate errors near boundaries, but the exact lookup costs about as much as reading a position.
    """
    dataset = Dataset(spark, source)
    return units_to_degrees(dataset.with_plate(dataset.sighted_positions()), "x", "y")


def work_plate_or_nearest(spark: SparkSession, source: Source) -> DataFrame:
    """Assign each workplace to its containing plate, falling back to the nearest plate if none contains it."""
    dataset = Dataset(spark, source)
    is_contained = col("containing").isNotNull()
    workplaces = dataset.plate_index.assign(dataset.estimates("work"), "containing")
    workplaces = workplaces.withColumns(
        {axis: when(~is_contained, col(axis)) for axis in "xy"}
    )
    workplaces = CircleLocator(
        bounding_circles(dataset.plate_index.areas), "plate_id"
    ).assign(workplaces, "nearest")
    matched_by = (
        when(is_contained, "contained")
        .when(col("nearest").isNotNull(), "nearest")
        .otherwise("none")
    )
    plate_id = coalesce("containing", "nearest", lit(NO_PLATE))
    return workplaces.select(
        "mac",
        *_WORK_POSITION_COLUMNS,
        plate_id.alias("plate_id"),
        matched_by.alias("matched_by")
    )


def work_cycle_integer_key(spark: SparkSession, source: Source) -> DataFrame:
    """Assign each workplace its nearest consume cycle, both as a string and as an integer for numeric-key targets."""
    dataset = Dataset(spark, source)
    workplaces = ensure_parallelism(dataset.table("device_work")).select(
        "mac", *_WORK_POSITION_COLUMNS
    )
    with_cycle_name = locate(
        workplaces,
        dataset.cycle_locator,
        *_WORK_POSITION_COLUMNS,
        "consume_cycle",
        key_type="string"
    )
    return locate(
        with_cycle_name,
        dataset.cycle_locator,
        *_WORK_POSITION_COLUMNS,
        "cycle_code",
        key_type="int"
    )


def home_three_nearest_cycles(spark: SparkSession, source: Source) -> DataFrame:
    """Return the three consume cycles nearest to each device's current home, with their rank."""
    dataset = Dataset(spark, source)
    ranked = dataset.cycle_locator.ranked(dataset.current("home"), 3)
    return ranked.select(
        "mac",
        col("rank").alias("cycle_rank"),
        "cycle_name",
        "center_distance",
        "in_circle",
    )

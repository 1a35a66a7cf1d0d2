"""Assign visitor sightings to plates."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import coalesce, col, count, lit, row_number, when

from areajoin.dataset import Dataset, Source
from areajoin.functions.geometry import Point
from areajoin.operators.groups import repeat_rows
from areajoin.operators.positions import with_position
from areajoin.plans.joins import HotKeys
from areajoin.plans.lineage import materialize
from areajoin.sources.tables import TableStore
from areajoin.sources.warehouse import Warehouse

LOCATED_TABLE = "plate_visitor_map"
CLEAN_TABLE = "visitor_clean"
QUARANTINE_TABLE = "visitor_quarantine"

# A sighting's payload columns, excluding load metadata.
SIGHTING_COLUMNS = (
    "visit_type",
    "user_mac",
    "longitude",
    "latitude",
    "case_id",
    "city",
    "create_time",
    "plate_id",
)


def locate_sightings(data: Dataset, sightings: DataFrame) -> DataFrame:
    """Recompute each sighting's ``plate_id`` from its coordinates, leaving the other columns unchanged."""
    return data.with_plate(with_position(sightings, "longitude", "latitude")).drop(
        "x", "y"
    )


def publish_visitor_plates(data: Dataset, target: TableStore) -> DataFrame:
    """Overwrite ``plate_visitor_map`` with every sighting and the plate that contains it."""
    return target.overwrite(
        LOCATED_TABLE, data.with_plate(data.sightings()).select(*SIGHTING_COLUMNS)
    )


def visitor_plate(spark: SparkSession, folder: str) -> DataFrame:
    """Publish every sighting with its containing plate to a new database backed by the folder's tables."""
    warehouse = Warehouse.create(spark, folder, ["visitor_map", "plate_coordinates"])
    return publish_visitor_plates(Dataset(spark, warehouse), warehouse)


def mark_earliest(sightings: DataFrame) -> DataFrame:
    """Flag one row of each sighting's first load as ``earliest``. Each output row represents ``copies`` input rows.

    Sightings are shuffled once. Only hot keys (heavily duplicated sightings) are pre-aggregated per load, so that
    their duplicates do not skew the window.
    """
    group_keys = [*SIGHTING_COLUMNS, "load_date"]
    marked = HotKeys.among(sightings, SIGHTING_COLUMNS).mark(sightings)
    regular_rows = marked.filter("_parts IS NULL").select(
        *group_keys, lit(1).alias("copies")
    )
    hot_key_counts = (
        marked.filter("_parts IS NOT NULL")
        .groupBy(*group_keys)
        .agg(count("*").alias("copies"))
    )
    is_earliest = (
        row_number().over(Window.partitionBy(*SIGHTING_COLUMNS).orderBy("load_date"))
        == 1
    )
    return regular_rows.union(hot_key_counts).withColumn("earliest", is_earliest)


def validate_sightings(
    data: Dataset, target: TableStore
) -> tuple[DataFrame, DataFrame]:
    """Split the sightings into a clean, located table and a quarantine table with the rejection reason in ``outcome``.

    Among duplicates, one row from the earliest load is accepted and the rest are quarantined as ``resent``.
    """
    position = Point.named()
    rejection_reason = (
        when(col("user_mac").isNull(), "no_device")
        .when(col("create_time").isNull(), "no_time")
        .when(position.x.isNull(), "no_position")
        .when(position.is_origin() | position.is_off_globe(), "bad_position")
    )
    validated = with_position(
        mark_earliest(data.table("visitor_map")), "longitude", "latitude"
    ).withColumn("fault", rejection_reason)
    validated = materialize(
        validated.withColumn("accepted", col("earliest") & col("fault").isNull())
    )

    clean = data.with_plate(validated.filter("accepted")).select(
        *SIGHTING_COLUMNS, "load_date"
    )
    quarantined = validated.select(
        *SIGHTING_COLUMNS,
        "load_date",
        coalesce("fault", lit("resent")).alias("outcome"),
        (col("copies") - col("accepted").cast("int")).alias("copies"),
    )
    return target.overwrite(CLEAN_TABLE, clean), target.overwrite(
        QUARANTINE_TABLE, repeat_rows(quarantined, "copies")
    )


def visitor_quarantine(spark: SparkSession, source: Source) -> DataFrame:
    """Return every sighting with its validation outcome, and its plate if it was accepted."""
    clean, quarantined = validate_sightings(
        Dataset(spark, source), Warehouse.create(spark)
    )
    output_columns = [
        "user_mac",
        "longitude",
        "latitude",
        "case_id",
        "create_time",
        "load_date",
    ]
    accepted = clean.select(
        *output_columns, lit("accepted").alias("outcome"), "plate_id"
    )
    return accepted.unionByName(
        quarantined.select(*output_columns, "outcome"), allowMissingColumns=True
    )

"""Data quality reports on coordinate validity and referential integrity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, explode, lit, when

from areajoin.dataset import Dataset, Source, is_located
from areajoin.functions.coordinates import is_blank
from areajoin.functions.geometry import Point
from areajoin.operators.groups import union_tables, sum_per_key
from areajoin.operators.positions import with_position
from areajoin.plans.partitions import ensure_parallelism

POSITION_COLUMNS = {
    "visitor_map": ("longitude", "latitude"),
    "device_home": ("home_longitude", "home_latitude"),
    "device_work": ("work_longitude", "work_latitude"),
    "project_info": ("lng", "lat"),
}

# Foreign key relationships as (child table, parent table, join key).
KEY_LINKS = (
    ("plate_coordinates", "plates", "plate_id"),
    ("plates", "plate_coordinates", "plate_id"),
    ("project_info", "plates", "plate_id"),
    ("plates", "districts", "district_id"),
    ("project_info", "districts", "district_id"),
    ("deal_info", "project_info", "source_project_id"),
    ("marketable_info", "project_info", "source_project_id"),
    ("supply_info", "project_info", "source_project_id"),
)


def coordinate_quality(spark: SparkSession, source: Source) -> DataFrame:
    """For each table with positions, how many rows can be located and what is wrong with the others."""
    dataset = Dataset(spark, source)
    tables = {
        name: ensure_parallelism(dataset.table(name)).select(*columns)
        for name, columns in POSITION_COLUMNS.items()
    }
    coordinates = union_tables(
        {name: table.toDF("lng", "lat") for name, table in tables.items()}
    )
    coordinates = dataset.with_plate(with_position(coordinates, "lng", "lat"))

    position = Point.named()
    swapped_columns = {
        "swapped_x": when(~is_located(), position.y),
        "swapped_y": when(~is_located(), position.x),
    }
    verdict = (
        when(is_blank(col("lng")) | is_blank(col("lat")), "missing")
        .when(position.x.isNull(), "unusable")
        .when(position.is_origin(), "zero")
        .when(is_located(), "located")
        .when(is_located("swapped_plate_id"), "swapped")
        .when(position.is_off_globe(), "out_of_range")
        .otherwise("uncovered")
    )
    coordinates = dataset.with_plate(
        coordinates.withColumns(swapped_columns), "swapped_"
    )
    return coordinates.groupBy("table_name", verdict.alias("verdict")).agg(
        count("*").alias("row_count")
    )


def key_integrity_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count null and orphaned foreign keys per relationship. These cause lookups and backfills to skip rows."""
    dataset = Dataset(spark, source)
    child_keys, parent_keys = {}, {}
    for child, parent, join_key in KEY_LINKS:
        child_keys[f"{child}>{parent}"] = dataset.table(child).selectExpr(
            f"{join_key} AS key", "1 AS in_child"
        )
        parent_keys[f"{child}>{parent}"] = dataset.table(parent).selectExpr(
            f"{join_key} AS key", "1 AS in_parent"
        )
    key_counts = sum_per_key(
        ["link", "key"],
        union_tables(child_keys, "link"),
        union_tables(parent_keys, "link"),
    )

    child_row_count = col("in_child")
    is_null = col("key").isNull()
    is_orphan = ~is_null & (col("in_parent") == 0)
    metrics = key_counts.select(
        "link",
        child_row_count.alias("child_rows"),
        when(is_null, child_row_count).alias("null_rows"),
        when(is_orphan, child_row_count).alias("orphan_rows"),
        is_orphan.cast("int").alias("orphan_keys"),
    )
    return sum_per_key(
        ["link"],
        metrics,
        spark.range(1).select(explode(lit(list(child_keys))).alias("link")),
    )

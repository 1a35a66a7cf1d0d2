"""Publish the area catalogs and quarantine invalid outlines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, count, count_distinct, size, when

from areajoin.dataset import Dataset, Source
from areajoin.functions.coordinates import to_decimal, to_float
from areajoin.functions.geometry import Box
from areajoin.functions.rings import ring_bounding_box, ring_to_text, strip_ring_text
from areajoin.operators.catalog import with_bounding_circle
from areajoin.operators.groups import union_tables, sum_per_key
from areajoin.operators.positions import with_position
from areajoin.plans.lineage import materialize
from areajoin.sources.tables import TableStore
from areajoin.sources.warehouse import Warehouse

REJECTED_VERTICES_TABLE = "rejected_vertices"
REJECTED_FENCES_TABLE = "rejected_fences"

_VERTEX_TABLES = {
    "plate": ("plate_coordinates", "plate_id"),
    "cycle": ("cycle_coordinates", "cycle_name"),
}
_AREA_KEYS = ["area_kind", "area_key"]


def describe_rings(rings: DataFrame, key: str) -> DataFrame:
    """Return each ring as text, with its bounding box and bounding circle in 32-bit precision."""
    ring, circle = col("ring"), col("circle")
    bounds = dict(
        zip(
            ("min_lng", "max_lng", "min_lat", "max_lat"),
            map(to_float, ring_bounding_box(ring)),
        )
    )
    bounds |= {
        "center_lng": circle["x"],
        "center_lat": circle["y"],
        "radius": circle["radius"],
    }
    return with_bounding_circle(rings).select(
        key,
        size(ring).alias("vertex_count"),
        ring_to_text(ring).alias("ring"),
        *(value.cast("double").alias(name) for name, value in bounds.items()),
    )


def publish_plate_catalog(data: Dataset, target: TableStore) -> DataFrame:
    return target.overwrite(
        "plate_catalog", describe_rings(data.plate_rings, "plate_id")
    )


def publish_cycle_catalog(data: Dataset, target: TableStore) -> DataFrame:
    return target.overwrite(
        "cycle_catalog", describe_rings(data.cycle_rings, "cycle_name")
    )


def validate_vertices(data: Dataset, target: TableStore) -> DataFrame:
    """Quarantine the vertex rows of rejected plates and cycles, and return each area's defects."""
    vertices_by_kind = {
        kind: data.table(table).selectExpr(
            f"string({key}) area_key", "string(lng) lng", "string(lat) lat", "sort_id"
        )
        for kind, (table, key) in _VERTEX_TABLES.items()
    }
    vertices = union_tables(vertices_by_kind, "area_kind")
    areas = materialize(_count_defects(with_position(vertices, "lng", "lat")))

    rejected = areas.filter("rejected").selectExpr(
        "area_kind AS kind", "area_key AS key"
    )
    is_rejected = (col("area_kind") == col("kind")) & col("area_key").eqNullSafe(
        col("key")
    )
    target.overwrite(
        REJECTED_VERTICES_TABLE, vertices.join(rejected, is_rejected, "left_semi")
    )

    defect_columns = [
        "null_key",
        "unusable_vertex",
        "null_sort_id",
        "repeated_sort_id",
        "too_few_vertices",
    ]
    defect_counts = areas.unpivot(
        [*_AREA_KEYS, "total_rows", "rejected"], defect_columns, "defect", "bad_rows"
    )
    report = defect_counts.filter(
        "bad_rows > 0 AND (area_key IS NOT NULL OR defect = 'null_key')"
    )
    return report.select(*_AREA_KEYS, "defect", "bad_rows", "total_rows", "rejected")


def _count_defects(vertices: DataFrame) -> DataFrame:
    row_count = count("*")
    sort_id = col("sort_id")
    sort_id_counts = vertices.groupBy(*_AREA_KEYS, sort_id).agg(
        row_count.alias("total_rows"),
        (row_count - count("x")).alias("unusable_vertex"),
        when(sort_id.isNull(), row_count).alias("null_sort_id"),
        when(sort_id.isNotNull() & (row_count > 1), row_count).alias(
            "repeated_sort_id"
        ),
    )
    position_counts = vertices.groupBy(*_AREA_KEYS).agg(
        count_distinct("x", "y").alias("positions")
    )
    has_null_key = col("area_key").isNull()
    all_valid = col("unusable_vertex") == 0
    total = col("total_rows")
    return sum_per_key(
        _AREA_KEYS, sort_id_counts.drop("sort_id"), position_counts
    ).withColumns(
        {
            "null_key": when(has_null_key, total),
            "too_few_vertices": when(all_valid & (col("positions") < 3), total),
            "rejected": has_null_key | ~all_valid,
        }
    )


def validate_fences(data: Dataset, target: TableStore) -> DataFrame:
    """Quarantine polygon fences with empty or malformed text, and return all fences with their status and ring."""
    ring, text = col("ring"), col("points")
    status = (
        when(ring.isNotNull(), "ok")
        .when(strip_ring_text(text) != "", "malformed")
        .otherwise("empty")
    )
    validated = data.parsed_fences().withColumns(
        {"status": status, "points": when(ring.isNull(), text)}
    )
    fences = materialize(
        validated.select("fence_id", "case_id", "status", "points", "ring")
    )
    target.overwrite(REJECTED_FENCES_TABLE, fences.filter(ring.isNull()).drop("ring"))
    return fences.select(
        "fence_id",
        "status",
        array_size(ring).alias("vertex_count"),
        ring_to_text(ring).alias("ring"),
        *Box(*map(to_decimal, ring_bounding_box(ring))).columns(),
    )


def plate_catalog(spark: SparkSession, source: Source) -> DataFrame:
    """Publish and return the outline, bounding box and bounding circle of every valid plate."""
    return publish_plate_catalog(Dataset(spark, source), Warehouse.create(spark))


def cycle_catalog(spark: SparkSession, source: Source) -> DataFrame:
    """Publish and return the outline, bounding box and bounding circle of every valid consume cycle."""
    return publish_cycle_catalog(Dataset(spark, source), Warehouse.create(spark))


def catalog_defects(spark: SparkSession, source: Source) -> DataFrame:
    """Return the rejected or suspect plates and cycles, with the number of rows affected by each defect."""
    return validate_vertices(Dataset(spark, source), Warehouse.create(spark))


def fence_rings_from_text(spark: SparkSession, source: Source) -> DataFrame:
    """Parse each polygon fence's text into a ring, or flag it as empty or malformed."""
    return validate_fences(Dataset(spark, source), Warehouse.create(spark))

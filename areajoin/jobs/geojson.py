"""Exchange outlines with map tools as newline-delimited GeoJSON features (RFC 7946)."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    element_at,
    forall,
    get,
    lit,
    posexplode,
    size,
    struct,
    to_json,
    transform,
    when,
)

from areajoin.dataset import Dataset, Source
from areajoin.functions.coordinates import DEGREES_TYPE, to_decimal
from areajoin.functions.rings import orient_counter_clockwise, drop_repeated_vertices
from areajoin.operators.groups import union_tables
from areajoin.plans.joins import size_aware_join
from areajoin.plans.lineage import materialize, new_folder
from areajoin.sources.json_lines import read_json_lines
from areajoin.sources.tables import TableStore
from areajoin.sources.warehouse import Warehouse

UNEXPORTED_TABLE = "unexported_outlines"
REJECTED_TABLE = "rejected_features"
VERTEX_TABLE = "area_vertices"

_AREA_KINDS = ("plate", "cycle", "fence")
_AREA_KEYS = ["area_kind", "area_key"]
_FEATURE_SCHEMA = (
    "type string, properties struct<area_kind: string, area_key: string>, "
    f"geometry struct<type: string, coordinates: array<array<array<{DEGREES_TYPE}>>>>"
)


def get_all_outlines(data: Dataset) -> DataFrame:
    """Return ``area_kind``, ``area_key`` and ``ring`` for every plate, consume cycle and polygon fence with a ring."""
    catalogs = (data.plate_rings, data.cycle_rings, data.fence_rings())
    keyed_rings = (
        rings.select(rings[0].cast("string").alias("area_key"), "ring")
        for rings in catalogs
    )
    return union_tables(dict(zip(_AREA_KINDS, keyed_rings, strict=True)), "area_kind")


def export_outlines(outlines: DataFrame, folder: str, target: TableStore) -> DataFrame:
    """Write the outlines to a new folder as closed, counter-clockwise polygons, keeping all 12 decimal places.

    Repeated vertices are dropped. Rings left with fewer than three vertices are not valid polygons and are listed in
    ``unexported_outlines``, which is returned.
    """
    ring = col("ring")
    deduplicated = materialize(
        outlines.select(*_AREA_KEYS, drop_repeated_vertices(ring).alias("ring"))
    )
    polygons = deduplicated.filter(size(ring) >= 3).withColumn(
        "ring", orient_counter_clockwise(ring)
    )
    positions = transform(
        array_append(ring, ring[0]),
        lambda point: array(to_decimal(point.x), to_decimal(point.y)),
    )
    geometry = struct(
        lit("Polygon").alias("type"), array(positions).alias("coordinates")
    )
    feature = struct(
        lit("Feature").alias("type"),
        struct(*_AREA_KEYS).alias("properties"),
        geometry.alias("geometry"),
    )
    polygons.select(to_json(feature)).write.text(folder)
    degenerate_rings = deduplicated.select(
        *_AREA_KEYS, size(ring).alias("vertices")
    ).filter("vertices < 3")
    return target.overwrite(UNEXPORTED_TABLE, degenerate_rings)


def load_outlines(spark: SparkSession, folder: str, target: TableStore) -> DataFrame:
    """Overwrite ``area_vertices`` with one row per vertex of the features in a folder, and return it.

    Invalid lines are written to ``rejected_features`` with their text, file and ``reason``, as are all lines of an
    area with conflicting outlines. Identical outlines of an area are deduplicated.
    """
    lines = read_json_lines(spark, folder, _FEATURE_SCHEMA)
    feature = col("record")
    outline = get(feature.geometry.coordinates, 0).alias("outline")
    lines = materialize(
        lines.select(
            "line",
            "file",
            "record.properties.*",
            outline,
            _rejection_reason(feature).alias("reason"),
        )
    )

    by_area = lines.filter("reason IS NULL").groupBy(*_AREA_KEYS)
    areas = by_area.agg(
        F.min("outline").alias("outline"),
        (F.min("outline") != F.max("outline")).alias("disputed"),
    )
    areas = materialize(areas)
    conflicts = areas.filter("disputed").select(
        *_AREA_KEYS, lit("conflicting_outlines").alias("conflict")
    )
    flagged = size_aware_join(lines.drop("outline"), conflicts, _AREA_KEYS, "left")
    rejected = flagged.select(
        "line", "file", coalesce("reason", "conflict").alias("reason")
    )
    target.overwrite(REJECTED_TABLE, rejected.filter("reason IS NOT NULL"))

    exploded_vertices = posexplode(F.slice("outline", 1, size("outline") - 1)).alias(
        "before", "at"
    )
    vertices = areas.filter("NOT disputed").select(*_AREA_KEYS, exploded_vertices)
    return target.overwrite(
        VERTEX_TABLE,
        vertices.selectExpr(*_AREA_KEYS, "before + 1 AS sort_id", "at[0] x", "at[1] y"),
    )


def area_geojson_exchange(spark: SparkSession, source: Source) -> DataFrame:
    """Round-trip all outlines through GeoJSON files and return the resulting vertex rows."""
    folder = new_folder(spark, "geojson")
    warehouse = Warehouse.create(spark)
    export_outlines(get_all_outlines(Dataset(spark, source)), folder, warehouse)
    return load_outlines(spark, folder, warehouse)


def _rejection_reason(feature: Column) -> Column:
    """Return the name of the first check that a parsed line fails, or null if it is a valid outline."""
    area = feature.properties
    rings = feature.geometry.coordinates
    ring = get(rings, 0)
    checks = {
        "unreadable": feature.isNotNull(),
        "not_a_polygon": (feature.type == "Feature")
        & (feature.geometry.type == "Polygon"),
        "unnamed_area": area.area_kind.isin(*_AREA_KINDS) & area.area_key.isNotNull(),
        "not_one_ring": size(rings) == 1,
        "bad_position": forall(
            ring, lambda point: get(point, 0).isNotNull() & get(point, 1).isNotNull()
        ),
        "not_closed": (size(ring) > 3) & (element_at(ring, 1) == element_at(ring, -1)),
    }
    return coalesce(
        *(
            when(~condition.eqNullSafe(True), reason)
            for reason, condition in checks.items()
        )
    )

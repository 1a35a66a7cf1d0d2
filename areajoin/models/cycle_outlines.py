"""Detect consume cycles that are missing from the catalog or recorded at the wrong location."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count_distinct,
    format_string,
    greatest,
    lit,
    posexplode,
    struct,
    when,
)

from areajoin.dataset import Dataset, Source
from areajoin.functions.coordinates import UNITS_PER_DEGREE, to_text
from areajoin.functions.geometry import Point
from areajoin.functions.grid import floor_div
from areajoin.operators.patches import CELL, degree_cells, label_patches
from areajoin.plans.joins import size_aware_join
from areajoin.plans.lineage import materialize

# Grid cells are about 400 metres wide. Each cell's density is compared with its enclosing 25 x 25 block.
_CELLS_PER_DEGREE = 250
_BLOCK_CELLS = 25
# Minimum share of a hotspot's visits inside existing cycles to classify it as known or shifted; otherwise it is new.
_KNOWN_MIN_SHARE = 0.8
_SHIFTED_MIN_SHARE = 0.2


def learned_cycle_outlines(
    spark: SparkSession,
    source: Source,
    min_devices: int = 3,
    contrast: float = 4.0,
    min_cells: int = 3,
) -> DataFrame:
    """Return polygons for device hotspots outside the known consume cycles, one vertex per row.

    A cell is dense if the number of devices seen or working in it is at least ``min_devices`` and ``contrast``
    times the average for its block. Devices are deduplicated per cell, so neither frequent pings nor a shared
    default address creates a hotspot. A hotspot is a connected component (``patch``) of at least ``min_cells``
    dense cells, and its polygon is a bounding octagon.

    The first four columns match the ``cycle_coordinates`` schema, so the location jobs can read the result.
    ``status`` is ``shifted`` if the hotspot partly overlaps an ``existing_cycle``, and ``new`` otherwise.
    """
    data = Dataset(spark, source)
    point = Point.named()
    points_df = (
        data.sightings("user_mac", "x")
        .select("user_mac", "x", "y")
        .union(data.current("work"))
    )
    points_df = data.cycle_index.assign(
        points_df.filter(~point.is_origin() & ~point.is_off_globe()), "existing_cycle"
    )
    visits_df = points_df.withColumns(degree_cells(_CELLS_PER_DEGREE)).select(
        *CELL, "user_mac", "existing_cycle"
    )
    visits_df = materialize(visits_df.distinct())

    block_window = Window.partitionBy(
        *(floor_div(col(name), _BLOCK_CELLS) for name in CELL)
    )
    threshold = greatest(
        F.sum("devices").over(block_window) * (contrast / _BLOCK_CELLS**2),
        lit(min_devices),
    )
    cells_df = (
        visits_df.groupBy(*CELL)
        .agg(count_distinct("user_mac").alias("devices"))
        .withColumn("threshold", threshold)
    )
    dense_df = materialize(
        label_patches(cells_df.filter("devices >= threshold").select(*CELL))
    )

    min_cell = F.min(struct(*CELL))
    polygons_df = dense_df.groupBy("patch").agg(
        format_string("learned %d %d", min_cell["cell_x"], min_cell["cell_y"]).alias(
            "cycle_name"
        ),
        F.count("*").alias("cells"),
        _bounding_octagon().alias("corners"),
    )
    hotspots_df = polygons_df.filter(col("cells") >= min_cells).join(
        _crowds(size_aware_join(visits_df, dense_df, CELL)), "patch"
    )
    vertices_df = hotspots_df.filter(col("covered_share") < _KNOWN_MIN_SHARE).select(
        "*", posexplode("corners")
    )

    cell_size = UNITS_PER_DEGREE // _CELLS_PER_DEGREE
    is_shifted = col("covered_share") >= _SHIFTED_MIN_SHARE
    return vertices_df.select(
        "cycle_name",
        to_text(col("col.x") * cell_size).alias("lng"),
        to_text(col("col.y") * cell_size).alias("lat"),
        (col("pos") + 1).alias("sort_id"),
        when(is_shifted, "shifted").otherwise("new").alias("status"),
        when(is_shifted, col("existing_cycle")).alias("existing_cycle"),
        "devices",
        "covered_share",
    )


def _crowds(visits_df: DataFrame) -> DataFrame:
    """Return each patch's distinct device count, share of visits inside existing cycles, and most visited cycle."""
    cycle = col("existing_cycle")
    count = col("count")
    coverage_df = (
        visits_df.groupBy("patch", cycle)
        .count()
        .groupBy("patch")
        .agg(
            (F.sum(when(cycle.isNotNull(), count).otherwise(0)) / F.sum(count)).alias(
                "covered_share"
            ),
            F.min(when(cycle.isNotNull(), struct(-count, cycle)))[
                "existing_cycle"
            ].alias("existing_cycle"),
        )
    )
    return coverage_df.join(
        visits_df.groupBy("patch").agg(count_distinct("user_mac").alias("devices")),
        "patch",
    )


def _bounding_octagon() -> Column:
    """Aggregate cells into the grid vertices of their minimal bounding octagon with axis-aligned and diagonal sides."""
    x, y = (col(name) for name in CELL)
    west = F.min(x)
    east = F.max(x) + 1
    south = F.min(y)
    north = F.max(y) + 1
    south_west = F.min(x + y)
    north_east = F.max(x + y) + 2
    north_west = F.min(x - y) - 1
    south_east = F.max(x - y) + 1
    vertices = [
        (south_west - south, south),
        (south_east + south, south),
        (east, east - south_east),
        (east, north_east - east),
        (north_east - north, north),
        (north_west + north, north),
        (west, west - north_west),
        (west, south_west - west),
    ]
    return array_distinct(
        array(*(struct(vx.alias("x"), vy.alias("y")) for vx, vy in vertices))
    )

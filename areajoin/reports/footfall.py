"""Footfall reports: sighting and device counts by area and grid cell."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    expr,
    get,
    grouping_id,
    inline,
    lit,
    struct,
    when,
)

from areajoin.dataset import NO_PLATE, Dataset, Source, is_located
from areajoin.functions.clock import week_start
from areajoin.functions.geometry import BOX_COLUMNS, Box, Point
from areajoin.functions.grid import floor_div
from areajoin.operators.groups import drop_nulls
from areajoin.operators.patches import CELL, degree_cells, label_patches
from areajoin.operators.positions import units_to_degrees
from areajoin.plans.joins import size_aware_join
from areajoin.plans.lineage import materialize

# Heat map resolutions in cells per degree. Each cell size is an integer multiple of the finest one.
ZOOM_LEVELS = (10, 100, 1000)

_AREA_LEVELS = ("all", "city", "district", "plate")
_AREA_KEYS = ("city", "district_id", "plate_id")


def area_footfall_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up weekly sightings and distinct devices by plate, district, city and overall."""
    dataset = Dataset(spark, source)
    sightings = dataset.located_sightings("create_time").withColumn(
        "week_start", week_start(col("create_time"))
    )
    visits = dataset.with_city(
        sightings.groupBy("week_start", "plate_id", "user_mac").count()
    )

    grouping_sets = [
        ["week_start", *_AREA_KEYS[:depth]] for depth in range(len(_AREA_LEVELS))
    ]
    depth = len(_AREA_KEYS) - bit_count(grouping_id())
    totals = visits.groupingSets(grouping_sets, "week_start", *_AREA_KEYS).agg(
        get(lit(list(_AREA_LEVELS)), depth).alias("area_level"),
        F.sum("count").alias("sightings"),
        count_distinct("user_mac").alias("devices"),
    )
    return totals.select(
        "week_start", "area_level", *_AREA_KEYS, "sightings", "devices"
    )


def visitor_density_grid(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate sightings into heat map cells at three zoom levels, labelling each with its most frequent plate."""
    dataset = Dataset(spark, source)
    max_resolution = max(ZOOM_LEVELS)
    sightings = dataset.with_plate(dataset.sightings("x")).withColumns(
        degree_cells(max_resolution)
    )
    base_counts = materialize(sightings.groupBy(*CELL, "plate_id", "user_mac").count())

    scale = (max_resolution / col("cells_per_degree")).cast("int")
    zoom_counts = base_counts.withColumn(
        "cells_per_degree", explode(lit(list(ZOOM_LEVELS)))
    )
    zoom_counts = zoom_counts.withColumns(
        {name: floor_div(col(name), scale) for name in CELL}
    )

    cell_keys = ["cells_per_degree", *CELL]
    device_counts = zoom_counts.groupBy(*cell_keys).agg(
        count_distinct("user_mac").alias("devices")
    )
    main_plate_id = F.min(when(is_located(), struct(-col("count"), "plate_id")))[
        "plate_id"
    ]
    cell_totals = (
        zoom_counts.groupBy(*cell_keys, "plate_id")
        .agg(F.sum("count").alias("count"))
        .groupBy(*cell_keys)
        .agg(
            F.sum("count").alias("sightings"),
            coalesce(main_plate_id, lit(NO_PLATE)).alias("main_plate_id"),
        )
    )
    return cell_totals.join(device_counts, cell_keys).select(
        *cell_keys, "sightings", "devices", "main_plate_id"
    )


def uncovered_hotspots(
    spark: SparkSession,
    source: Source,
    cells_per_degree: int = 100,
    min_sightings: int = 3,
) -> DataFrame:
    """Cluster sightings outside every plate into connected patches of dense cells, as candidates for new plates."""
    dataset = Dataset(spark, source)
    position = Point.named()
    valid_sightings = dataset.sightings("x").filter(
        ~position.is_origin() & ~position.is_off_globe()
    )
    uncovered = dataset.plate_index.assign(valid_sightings, "plate_id").filter(
        "plate_id IS NULL"
    )
    visits = uncovered.withColumns(degree_cells(cells_per_degree)).groupBy(
        *CELL, "user_mac"
    )
    visits = materialize(
        visits.agg(
            count("*").alias("sightings"), *Box.at(position).union_agg().columns()
        )
    )

    agg_exprs = [
        F.sum("sightings").alias("sightings"),
        *Box.named().union_agg().columns(),
    ]
    cells = label_patches(
        visits.groupBy(*CELL).agg(*agg_exprs).filter(col("sightings") >= min_sightings)
    )
    patches = cells.groupBy("patch").agg(
        F.min(struct(*CELL)).alias("name"), count("*").alias("cells"), *agg_exprs
    )
    visits_by_patch = size_aware_join(
        visits, cells.select(*CELL, "patch"), CELL
    ).groupBy("patch")
    patches = patches.join(
        visits_by_patch.agg(count_distinct("user_mac").alias("devices")), "patch"
    )
    return units_to_degrees(
        patches.select("name.*", "cells", "sightings", "devices", *BOX_COLUMNS),
        *BOX_COLUMNS,
    )


def approx_heavy_devices(
    spark: SparkSession, source: Source, share: float = 0.02
) -> DataFrame:
    """Find heavy-hitter MAC addresses, such as staff phones, that distort a district's footfall.

    A fixed-size frequent-items sketch per district finds every device with at least ``share`` of the
    sightings, and none with less than half that. Only the sketches are shuffled.
    """
    dataset = Dataset(spark, source)
    sightings = drop_nulls(
        dataset.with_district(dataset.located_sightings("user_mac")), "district_id"
    )
    # With n counters, the sketch error is at most 3.5 / n of the row count, here well below share / 4.
    top_k = round(2 / share)
    num_counters = round(20 / share)
    districts = sightings.groupBy("district_id").agg(
        expr(f"approx_top_k(user_mac, {top_k}, {num_counters})").alias("frequent"),
        count("*").alias("district_sightings"),
    )
    devices = districts.select(
        "district_id",
        inline("frequent").alias("user_mac", "sightings"),
        "district_sightings",
    )
    return devices.filter(
        col("sightings") >= col("district_sightings") * (0.75 * share)
    )

"""Commute reports based on device home and work locations."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    lit,
    percentile_approx,
    try_divide,
    when,
)

from areajoin.dataset import LOCATION_TYPES, Dataset, Source
from areajoin.functions.coordinates import to_double
from areajoin.functions.geometry import SEGMENT_COLUMNS, Point, Segment
from areajoin.operators.catalog import explode_edges
from areajoin.operators.graph import page_rank
from areajoin.operators.groups import sum_per_key, drop_nulls
from areajoin.operators.segments import join_intersecting_segments
from areajoin.plans.lineage import materialize

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def commute_line() -> Segment:
    """Return the line segment from a device's home to its workplace."""
    return Segment(Point.named("home_"), Point.named("work_"))


def _commute_distance() -> Column:
    return to_double(commute_line().length())


def commute_plate_flows(spark: SparkSession, source: Source) -> DataFrame:
    """Build the origin-destination matrix of home and work plates, with commuter count, share and mean distance."""
    flows = Dataset(spark, source).commuters().groupBy("home_plate_id", "work_plate_id")
    flows = flows.agg(
        count("*").alias("commuters"), avg(_commute_distance()).alias("mean_distance")
    )
    share = col("commuters") / F.sum("commuters").over(
        Window.partitionBy("home_plate_id")
    )
    return flows.select(
        "home_plate_id",
        "work_plate_id",
        "commuters",
        share.alias("home_share"),
        "mean_distance",
    )


def approx_commute_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate p50, p90 and p99 commute distance per home district, with a relative rank error of 1/10,000."""
    dataset = Dataset(spark, source)
    residents = drop_nulls(
        dataset.with_district(dataset.commuters(), "home_plate_id"), "district_id"
    )
    quantiles = percentile_approx(
        _commute_distance(), list(_QUANTILES.values()), 10_000
    )
    return residents.groupBy("district_id").agg(
        count("*").alias("commuters"),
        *(quantiles[i].alias(name) for i, name in enumerate(_QUANTILES)),
    )


def plate_commute_rank(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each plate's PageRank centrality in the graph of commutes between plates."""
    commuters = (
        Dataset(spark, source)
        .commuters()
        .selectExpr("home_plate_id AS src", "work_plate_id AS dst")
    )
    edges = materialize(
        commuters.filter("src != dst")
        .groupBy("src", "dst")
        .agg(count("*").alias("weight"))
    )
    inbound = edges.selectExpr("dst AS plate_id", "weight AS inbound")
    return sum_per_key(
        ["plate_id"], inbound, page_rank(edges).toDF("plate_id", "score")
    )


def commute_plate_crossings(spark: SparkSession, source: Source) -> DataFrame:
    """Count the straight-line commutes that intersect each plate's boundary, and those with no endpoint in it."""
    dataset = Dataset(spark, source)
    plate_index = dataset.plate_index
    segments = materialize(
        dataset.commuters().groupBy(*commute_line().columns()).count()
    )
    group_keys = [*SEGMENT_COLUMNS, "count", "plate_id"]

    intersections = join_intersecting_segments(
        segments, explode_edges(plate_index.areas)
    )
    endpoint_matches = plate_index.matches(
        segments.selectExpr(
            "*", "inline(array(struct(x1 AS x, y1 AS y), struct(x2 AS x, y2 AS y)))"
        )
    )
    match_counts = sum_per_key(
        group_keys,
        intersections.withColumnRenamed("other_plate_id", "plate_id").select(
            *group_keys, lit(1).alias("meetings")
        ),
        endpoint_matches.select(*group_keys, lit(1).alias("ends_inside")),
    )
    crossings = match_counts.filter("meetings > 0").select(
        "plate_id",
        col("count").alias("crossing_commuters"),
        when(col("ends_inside") == 0, col("count")).alias("passing_commuters"),
    )
    return sum_per_key(["plate_id"], plate_index.areas.select("plate_id"), crossings)


def cycle_home_work_balance(spark: SparkSession, source: Source) -> DataFrame:
    """Count the devices whose home, workplace, or both are assigned to each consume cycle."""
    dataset = Dataset(spark, source)
    devices = dataset.homes_and_workplaces("full")
    for location_type in LOCATION_TYPES:
        devices = dataset.cycle_locator.assign(
            devices, f"{location_type}_cycle", f"{location_type}_"
        )
    pair_counts = materialize(devices.groupBy("home_cycle", "work_cycle").count())
    balance = sum_per_key(
        ["cycle_name"],
        dataset.cycle_locator.circles.select("cycle_name"),
        pair_counts.selectExpr("home_cycle AS cycle_name", "count AS residents"),
        pair_counts.selectExpr("work_cycle AS cycle_name", "count AS workers"),
        pair_counts.filter("home_cycle = work_cycle").selectExpr(
            "home_cycle AS cycle_name", "count AS resident_workers"
        ),
    )
    return drop_nulls(balance, "cycle_name").withColumn(
        "workers_per_resident", try_divide("workers", "residents")
    )

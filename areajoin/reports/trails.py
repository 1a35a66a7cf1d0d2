"""Device trajectory reports: stays, transitions between plates and position outliers."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, least, lit, struct

from areajoin.dataset import Dataset, Source
from areajoin.functions.clock import seconds_between
from areajoin.functions.coordinates import COORDINATE_LIMIT, units
from areajoin.functions.geometry import Point, squared_distance
from areajoin.operators.positions import units_to_degrees
from areajoin.operators.timeline import Timeline

_STEP_COLUMNS = ["create_time", "plate_id"]
_FIX_COLUMNS = ["create_time", "x", "y"]

# Positioning error and maximum distance per second, which together bound the distance between two valid fixes.
_SCATTER = units("0.01")
_TOP_SPEED = units("0.001")


def device_plate_stays(
    spark: SparkSession, source: Source, max_gap: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Sessionize each device's sightings into stays: consecutive sightings in one plate, at most ``max_gap`` apart."""
    data = Dataset(spark, source)
    timeline = Timeline(data.table("visitor_map"), ["user_mac"], _STEP_COLUMNS)
    steps = _aggregate_steps(
        data.with_plate(data.sightings("user_mac", "create_time", "x"))
    )
    return timeline.runs(steps, "plate_id", "sightings", max_gap).withColumnRenamed(
        "run_no", "stay_no"
    )


def plate_transitions(
    spark: SparkSession, source: Source, max_gap: timedelta = timedelta(hours=2)
) -> DataFrame:
    """Return the move count, distinct device count and mean duration for each origin-destination pair of plates."""
    data = Dataset(spark, source)
    timeline = Timeline(data.table("visitor_map"), ["user_mac"], _STEP_COLUMNS)
    steps = timeline.with_previous(
        _aggregate_steps(data.located_sightings("user_mac", "create_time")),
        _STEP_COLUMNS,
        "before",
    )

    start_time = col("before.create_time")
    end_time = col("create_time")
    moves = steps.filter(
        (col("plate_id") != col("before.plate_id"))
        & (end_time - start_time <= lit(max_gap))
    )
    return moves.groupBy(
        col("before.plate_id").alias("from_plate_id"),
        col("plate_id").alias("to_plate_id"),
    ).agg(
        count("*").alias("moves"),
        count_distinct("user_mac").alias("devices"),
        (
            F.sum(seconds_between(start_time, end_time)).cast("double") / count("*")
        ).alias("mean_seconds"),
    )


def device_trail_spikes(spark: SparkSession, source: Source) -> DataFrame:
    """Find outlier fixes: those implausibly far from both the previous and next fix, when those two are consistent.

    Each row includes the ``plate_id`` the outlier is wrongly attributed to, and that of the previous fix.
    """
    data = Dataset(spark, source)
    timeline = Timeline(data.table("visitor_map"), ["user_mac"], _FIX_COLUMNS)
    fixes = (
        data.sightings("user_mac", *_FIX_COLUMNS)
        .groupBy("user_mac", *_FIX_COLUMNS)
        .agg(count("*").alias("sightings"))
    )
    # Lag twice to get three consecutive fixes per row, then test the middle one.
    pairs = timeline.with_previous(fixes, [*_FIX_COLUMNS, "sightings"], "middle")
    triples = timeline.with_previous(pairs, ["middle"], "earlier")
    first = col("earlier.middle")
    middle = col("middle")
    last = struct(*_FIX_COLUMNS)
    spikes = triples.filter(
        _exceeds_max_speed(first, middle)
        & _exceeds_max_speed(middle, last)
        & ~_exceeds_max_speed(first, last)
    )
    spikes = spikes.select(
        "user_mac", "middle.*", first.x.alias("previous_x"), first.y.alias("previous_y")
    )
    spikes_with_plates = data.with_plate(data.with_plate(spikes), "previous_")
    return units_to_degrees(
        spikes_with_plates.drop("previous_x", "previous_y"), "x", "y"
    )


def _exceeds_max_speed(earlier: Column, later: Column) -> Column:
    """Check the speed limit exactly, capping the bound above any possible distance so its square fits a decimal."""
    max_distance = (
        _SCATTER
        + seconds_between(earlier["create_time"], later["create_time"]) * _TOP_SPEED
    )
    max_distance = least(max_distance, lit(3 * COORDINATE_LIMIT)).cast("decimal(18,0)")
    return (
        squared_distance(Point.of(earlier), Point.of(later))
        > max_distance * max_distance
    )


def _aggregate_steps(sightings: DataFrame) -> DataFrame:
    """Count ``sightings`` per device, timestamp and plate."""
    return sightings.groupBy("user_mac", *_STEP_COLUMNS).agg(
        count("*").alias("sightings")
    )

"""Plausibility checks for positions that can be located but may be unreliable."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    hour,
    lit,
    make_dt_interval,
    struct,
)

from areajoin.dataset import Dataset, Source
from areajoin.operators.positions import units_to_degrees
from areajoin.plans.joins import size_aware_join
from areajoin.plans.lineage import materialize

# A night runs from 22:00 to 06:00.
_HOURS_BEFORE_MIDNIGHT = 2
_NIGHT_HOURS = 8


def fallback_positions(
    spark: SparkSession, source: Source, min_devices: int = 5
) -> DataFrame:
    """Find identical coordinates reported by many devices, with their share of the plate's sightings.

    Real location fixes vary. These are fallback positions (cell towers, city centres) that inflate plate footfall.
    """
    dataset = Dataset(spark, source)
    positions = dataset.sightings("x").groupBy("x", "y")
    positions = positions.agg(
        count("*").alias("sightings"), count_distinct("user_mac").alias("devices")
    )
    positions = materialize(dataset.with_plate(positions))
    plate_totals = positions.groupBy("plate_id").agg(
        F.sum("sightings").alias("in_plate")
    )
    fallback_candidates = size_aware_join(
        positions.filter(col("devices") >= min_devices), plate_totals, ["plate_id"]
    )
    share = (col("sightings") / col("in_plate")).alias("plate_share")
    return units_to_degrees(
        fallback_candidates.select("x", "y", "plate_id", "sightings", "devices", share),
        "x",
        "y",
    )


def reported_city_agreement(spark: SparkSession, source: Source) -> DataFrame:
    """Count sightings by reported and located city, with each pair's share of the reported city's total."""
    dataset = Dataset(spark, source)
    plate_counts = (
        dataset.located_sightings()
        .groupBy(col("city").alias("reported_city"), "plate_id")
        .count()
    )
    city_pairs = dataset.with_city(plate_counts).groupBy(
        "reported_city", col("city").alias("located_city")
    )
    share = col("sightings") / F.sum("sightings").over(
        Window.partitionBy("reported_city")
    )
    return city_pairs.agg(F.sum("count").alias("sightings")).withColumn(
        "reported_share", share
    )


def home_estimate_check(
    spark: SparkSession, source: Source, min_nights: int = 2
) -> DataFrame:
    """Compare each device's estimated home plate with the plate where it was seen on the most nights.

    The estimates are third-party data, and this is their only independent check. Ties go to the lowest plate ID.
    """
    dataset = Dataset(spark, source)
    shifted_time = col("create_time") + make_dt_interval(
        hours=lit(_HOURS_BEFORE_MIDNIGHT)
    )
    night_sightings = dataset.located_sightings("user_mac", "create_time").filter(
        hour(shifted_time) < _NIGHT_HOURS
    )
    night_counts = night_sightings.groupBy(col("user_mac").alias("mac"), "plate_id")
    night_counts = night_counts.agg(
        count_distinct(shifted_time.cast("date")).alias("nights")
    )
    top_night_plates = night_counts.groupBy("mac").agg(
        F.min(struct(-col("nights"), "plate_id"))["plate_id"].alias("night_plate_id"),
        F.max("nights").alias("nights"),
    )
    joined = dataset.with_plate(dataset.current("home")).join(
        top_night_plates.filter(col("nights") >= min_nights), "mac"
    )
    return joined.selectExpr(
        "mac",
        "plate_id AS home_plate_id",
        "night_plate_id",
        "nights",
        "plate_id = night_plate_id AS agrees",
    )

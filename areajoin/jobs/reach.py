"""Estimate distinct devices over multiple days from daily HyperLogLog sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    sequence,
    when,
    xxhash64,
)

from areajoin.dataset import Dataset, Source
from areajoin.sources.tables import TableStore
from areajoin.sources.warehouse import Warehouse

SUMMARY_TABLE = "plate_day_summaries"

# HyperLogLog with 2**13 registers: about 8 KB at most per summary, and a standard error of about 1%.
_REGISTER_BITS = 13


def publish_day_summaries(data: Dataset, target: TableStore) -> DataFrame:
    """Overwrite ``plate_day_summaries`` with the sighting count and a device sketch per plate and day."""
    # Hash the MAC addresses first because the sketch ignores empty strings.
    device_sketch = hll_sketch_agg(xxhash64("user_mac"), _REGISTER_BITS)
    sightings = data.located_sightings("user_mac", "create_time")
    by_plate_day = sightings.groupBy(
        "plate_id", col("create_time").cast("date").alias("visit_date")
    )
    return target.overwrite(
        SUMMARY_TABLE,
        by_plate_day.agg(count("*").alias("sightings"), device_sketch.alias("devices")),
    )


def estimate_trailing_reach(summaries: DataFrame, days: int = 7) -> DataFrame:
    """Estimate distinct devices per plate over a trailing window of ``days`` days ending on each summary's date."""
    exploded = summaries.withColumn("age", explode(sequence(lit(0), lit(days - 1))))
    windows = exploded.groupBy(
        "plate_id", date_add("visit_date", "age").alias("visit_date")
    ).agg(
        F.max(when(col("age") == 0, col("sightings"))).alias("sightings"),
        hll_sketch_estimate(hll_union_agg("devices")).alias("reach"),
    )
    return windows.filter("sightings IS NOT NULL")


def approx_plate_reach(spark: SparkSession, source: Source) -> DataFrame:
    """Return each plate's daily sighting count and approximate distinct devices over the trailing seven days."""
    return estimate_trailing_reach(
        publish_day_summaries(Dataset(spark, source), Warehouse.create(spark))
    )

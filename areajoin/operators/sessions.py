"""Sessionization based on an inactivity gap."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from areajoin.functions.clock import time_slot


def merge_sessions(
    intervals: DataFrame, keys: Sequence[str], max_gap: timedelta
) -> DataFrame:
    """Merge each key's intervals (``first_time``, ``last_time``, ``sightings``) that are at most ``max_gap`` apart.

    An event is a zero-length interval, so the input can mix events and existing sessions. Intervals that start
    in the same time bucket of width ``max_gap`` always share a session and are pre-aggregated before the shuffle.
    The window therefore sees at most one row per key and bucket, regardless of the event count.
    """
    session_aggs = (
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        F.sum("sightings").alias("sightings"),
    )
    buckets = intervals.groupBy(
        *keys, time_slot(col("first_time"), max_gap).alias("_slot")
    ).agg(*session_aggs)
    window = Window.partitionBy(*keys).orderBy("_slot")
    previous_end = F.max("last_time").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = when(
        col("first_time") - previous_end <= lit(max_gap), 0
    ).otherwise(1)
    sessionized = buckets.withColumn("_begins", is_new_session).withColumn(
        "_session", F.sum("_begins").over(window)
    )
    return sessionized.groupBy(*keys, "_session").agg(*session_aggs).drop("_session")

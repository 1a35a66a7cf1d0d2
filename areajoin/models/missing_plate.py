"""Predict the plate of a sighting from its device, site and time.

People are at home at night, at work on working days and at sales sites at the weekend. Each *context* of a
sighting, such as "this device at night", votes for its most frequent plate. A vote has more weight if the context
was observed often and mostly in that plate, so a MAC address seen across many plates has little influence.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    desc,
    inline,
    lit,
    struct,
    weekday,
    when,
    xxhash64,
)

from areajoin.dataset import NO_PLATE, Dataset, Source
from areajoin.functions.clock import hour_start
from areajoin.operators.backfill import any_null
from areajoin.operators.groups import drop_nulls
from areajoin.plans.joins import size_aware_join
from areajoin.plans.lineage import materialize

_PREDICTION_KEYS = ["user_mac", "case_id", "period"]

# The columns that define each context, and its maximum percentage of the total vote.
_CONTEXT_WEIGHTS = {
    ("user_mac", "case_id", "period"): 30,
    ("case_id", "period"): 30,
    ("user_mac", "period"): 22,
    ("case_id",): 8,
    ("user_mac", "case_id"): 5,
    ("user_mac",): 5,
}
# Votes are scaled to integers up to this value, so their sum does not depend on row order.
_VOTE_SCALE = 1_000_000


def learned_missing_plate(
    spark: SparkSession, source: Source, cutoff: date = date(2024, 4, 15)
) -> DataFrame:
    """Predict the plate for each device, site and timestamp from ``cutoff`` on, without using its coordinates."""
    dataset = Dataset(spark, source)
    key_cols = ["user_mac", "case_id", "create_time"]
    before_cutoff = col("create_time") < lit(cutoff).cast("timestamp_ntz")
    # Sightings come in bursts, so deduplicate them per plate and hour.
    train_df = (
        dataset.located_sightings()
        .filter(before_cutoff)
        .withColumn("period", _time_period())
    )
    train_df = materialize(
        train_df.select(
            *_PREDICTION_KEYS, "plate_id", hour_start(col("create_time"))
        ).distinct()
    )
    top_plate = (
        train_df.groupBy("plate_id").count().orderBy(desc("count"), "plate_id").first()
    )

    target_df = (
        drop_nulls(dataset.table("visitor_map").select(*key_cols), *key_cols)
        .filter(~before_cutoff)
        .distinct()
    )
    target_df = target_df.withColumn("period", _time_period())
    predictions = _predict_by_vote(
        target_df.select(*_PREDICTION_KEYS).distinct(), _top_plate_per_context(train_df)
    )
    return size_aware_join(target_df, predictions, _PREDICTION_KEYS, "left").select(
        *key_cols,
        coalesce("plate_id", lit(top_plate.plate_id if top_plate else NO_PLATE)).alias(
            "predicted_plate_id"
        ),
        (coalesce("votes", lit(0)) / _VOTE_SCALE).alias("confidence"),
    )


def _time_period() -> Column:
    hour = F.hour("create_time")
    return (
        when((hour < 8) | (hour >= 19), "night")
        .when(weekday(col("create_time").cast("date")) >= 5, "weekend")
        .when(hour.between(11, 17), "midday")
        .otherwise("rush hour")
    )


def _explode_contexts() -> Column:
    """Explode a row into ``context`` hashes with their ``percent`` weights. A context with a null column is null."""
    contexts = []
    for index, (columns, percent) in enumerate(_CONTEXT_WEIGHTS.items()):
        context_hash = when(~any_null(*columns), xxhash64(lit(index), *columns))
        contexts.append(
            struct(context_hash.alias("context"), lit(percent).alias("percent"))
        )
    return inline(array(*contexts))


def _top_plate_per_context(train_df: DataFrame) -> DataFrame:
    """Return the most frequent ``plate_id`` for each ``context``, with its weighted ``votes``."""
    smoothed_share = F.max("count") / (F.sum("count") + 1)
    return (
        drop_nulls(train_df.select("plate_id", _explode_contexts()), "context")
        .groupBy("context", "percent", "plate_id")
        .count()
        .groupBy("context")
        .agg(
            _top_scoring_plate("count").alias("plate_id"),
            ceil(smoothed_share * F.max("percent") * (_VOTE_SCALE / 100)).alias(
                "votes"
            ),
        )
    )


def _predict_by_vote(keys_df: DataFrame, top_plates: DataFrame) -> DataFrame:
    votes = size_aware_join(
        keys_df.select("*", _explode_contexts()), top_plates, ["context"]
    )
    totals = votes.groupBy(*_PREDICTION_KEYS, "plate_id").agg(
        F.sum("votes").alias("votes")
    )
    return totals.groupBy(*_PREDICTION_KEYS).agg(
        _top_scoring_plate("votes").alias("plate_id"), F.max("votes").alias("votes")
    )


def _top_scoring_plate(score_col: str) -> Column:
    """Aggregate to the plate with the highest score, breaking ties by the lowest ``plate_id``."""
    return F.min(struct(-col(score_col), "plate_id"))["plate_id"]

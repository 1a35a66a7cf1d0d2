"""Predict deal prices from location and date.

Log price per square metre is modelled as a per-project level plus a time trend. Levels are medians, making them
robust to amounts entered in the wrong unit. A project with too few deals falls back to the level of its plate,
then its one-degree grid cell, then the global median.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    greatest,
    least,
    lit,
    log,
    nullif,
    percentile,
    try_divide,
    when,
    year,
)

from areajoin.dataset import NO_PLATE, Dataset, Source, source_projects
from areajoin.operators.groups import drop_nulls
from areajoin.operators.patches import CELL, degree_cells
from areajoin.plans.joins import measure, size_aware_join
from areajoin.plans.lineage import materialize
from areajoin.reports.market import valid_sales, unit_price

_PROJECT_KEY = "source_project_id"

# Log prices are quantized in steps of 0.5%. This bounds the median's aggregation buffer and keeps all sums
# integral, so results do not depend on summation order.
_STEPS_PER_UNIT = 200
# A price that deviates from its level by more than this (about 65%) is treated as a data entry error.
_OUTLIER_STEPS = 100
_MIN_TRUSTED_DEALS = 3


def learned_deal_price(
    spark: SparkSession, source: Source, cutoff: date = date(2024, 2, 1)
) -> DataFrame:
    """Train on deals before ``cutoff`` and return the actual and predicted price per square metre for the rest."""
    data = Dataset(spark, source)
    projects = data.with_plate(
        drop_nulls(source_projects(data.projects(), "x", "y"), "x")
    )
    projects = measure(
        projects.withColumns(degree_cells(1)).select(_PROJECT_KEY, "plate_id", *CELL)
    )
    month = (year("deal_date") - cutoff.year) * 12 + F.month("deal_date") - cutoff.month
    deals_df = valid_sales(data).select(
        "id",
        _PROJECT_KEY,
        "deal_date",
        month.alias("month"),
        unit_price().alias("actual_price"),
    )

    step = F.round(log("actual_price") * _STEPS_PER_UNIT).cast("int")
    train_df = (
        deals_df.filter(col("deal_date") < cutoff)
        .groupBy(_PROJECT_KEY, "month", step.alias("step"))
        .count()
    )
    levels_df, trend = _fit_price_model(
        materialize(size_aware_join(train_df, projects, [_PROJECT_KEY], "left_semi"))
    )

    test_df = size_aware_join(
        deals_df.filter(col("deal_date") >= cutoff),
        _impute_price_levels(projects.rows, levels_df),
        [_PROJECT_KEY],
    )
    # Clamp the trend adjustment so that a deal with an implausible date still gets a finite price.
    drift = greatest(
        least(col("month") * trend, lit(_OUTLIER_STEPS)), lit(-_OUTLIER_STEPS)
    )
    predicted_price = exp((col("level") + drift) / _STEPS_PER_UNIT)
    return test_df.select(
        "id", "plate_id", "actual_price", predicted_price.alias("predicted_price")
    )


def _median(column: str, frequency: Column | int = 1) -> Column:
    return F.round(percentile(column, 0.5, frequency)).cast("int")


def _fit_price_model(train_df: DataFrame) -> tuple[DataFrame, float]:
    """Return each project's ``level`` at month 0 and ``deals`` count, plus the price trend in steps per month."""
    count = col("count")
    medians = measure(
        train_df.groupBy(_PROJECT_KEY).agg(
            _median("step", count).alias("typical_step"),
            _median("month", count).alias("typical_month"),
            F.sum(count).alias("deals"),
        )
    )
    step_delta = col("step") - col("typical_step")
    month_delta = col("month") - col("typical_month")
    inliers_df = size_aware_join(train_df, medians, [_PROJECT_KEY]).filter(
        F.abs(step_delta) <= _OUTLIER_STEPS
    )
    slope = try_divide(
        F.sum(count * month_delta * step_delta),
        F.sum(count * month_delta * month_delta),
    )
    trend = inliers_df.agg(slope).collect()[0][0] or 0.0
    level = F.round(col("typical_step") - col("typical_month") * trend).cast("int")
    return medians.rows.select(_PROJECT_KEY, level.alias("level"), "deals"), trend


def _impute_price_levels(projects_df: DataFrame, levels_df: DataFrame) -> DataFrame:
    """Return each project's ``level``, replacing missing or unreliable values with the plate, cell or global median."""
    joined = measure(
        projects_df.join(levels_df, _PROJECT_KEY, "left").withColumn(
            "plate", nullif("plate_id", lit(NO_PLATE))
        ),
        overall=_median("level"),
    )
    df = joined.rows
    for name, keys in {"plate_level": ["plate"], "cell_level": list(CELL)}.items():
        df = size_aware_join(
            df,
            joined.rows.groupBy(*keys).agg(_median("level").alias(name)),
            keys,
            "left",
        )
    level = col("level")
    fallback = coalesce("plate_level", "cell_level", lit(joined.stats.overall))
    is_reliable = (col("deals") >= _MIN_TRUSTED_DEALS) | (
        F.abs(level - fallback) <= _OUTLIER_STEPS
    )
    return df.select(
        _PROJECT_KEY,
        "plate_id",
        when(is_reliable, level).otherwise(fallback).alias("level"),
    )

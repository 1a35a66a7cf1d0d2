"""Forecast daily sightings per plate.

Per-plate daily counts are too noisy to forecast directly, so the forecast is top-down: the overall total is
predicted from its weekly trend and day of week, then allocated by each plate's historical weekday or weekend share.
"""

from collections import Counter
from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    struct,
    try_divide,
    weekday,
    when,
)

from areajoin.dataset import Dataset, Source
from areajoin.plans.lineage import materialize

_MIN_WEEKS_FOR_TREND = 3
_SATURDAY = 5
# Sighting count at which a plate's weekday or weekend share is weighted equally with its overall share.
_SHRINKAGE = 200


def learned_footfall_forecast(
    spark: SparkSession, source: Source, start: date = date(2024, 4, 22), days: int = 7
) -> DataFrame:
    """Return forecast and actual sightings per plate for ``days`` days from ``start``, trained on earlier data."""
    sightings_df = Dataset(spark, source).located_sightings("create_time")
    daily_df = materialize(
        sightings_df.groupBy(
            "plate_id", col("create_time").cast("date").alias("day")
        ).count()
    )
    actual_df = daily_df.toDF("plate_id", "forecast_date", "actual")
    df = (
        forecast(daily_df, start, days)
        .join(actual_df, ["plate_id", "forecast_date"], "left")
        .fillna({"actual": 0})
    )
    return df.select("plate_id", "forecast_date", "actual", "forecast")


def forecast(daily_df: DataFrame, start: date, days: int) -> DataFrame:
    """Compute each plate's ``forecast`` per ``forecast_date`` from its ``count`` per ``day`` before ``start``."""
    day = col("day")
    history_df = daily_df.filter(day < start)
    daily_totals = dict(history_df.groupBy(day).sum("count").collect())
    weekend_total = sum(
        total
        for sighting_date, total in daily_totals.items()
        if sighting_date.weekday() >= _SATURDAY
    )
    grand_total = sum(daily_totals.values())

    weekend_count = F.sum(when(weekday(day) >= _SATURDAY, col("count")).otherwise(0))
    plates_df = history_df.groupBy("plate_id").agg(
        F.sum("count").alias("seen"), weekend_count.alias("on_weekends")
    )
    horizon = (
        struct(
            lit(target).alias("forecast_date"),
            lit(_forecast_total(daily_totals, start, target)).alias("total"),
        )
        for target in (start + timedelta(offset) for offset in range(days))
    )

    plate_count = col("seen")
    weekend_count = col("on_weekends")
    day_share = when(
        weekday("forecast_date") >= _SATURDAY,
        try_divide(weekend_count, lit(weekend_total)),
    )
    day_share = day_share.otherwise(
        try_divide(plate_count - weekend_count, lit(grand_total - weekend_total))
    )
    overall_share = plate_count / max(grand_total, 1)
    weight = plate_count / (plate_count + _SHRINKAGE)
    share = weight * coalesce(day_share, overall_share) + (1 - weight) * overall_share
    targets_df = plates_df.select("*", inline(array(*horizon)))
    return targets_df.select(
        "plate_id", "forecast_date", (share * col("total")).alias("forecast")
    )


def _forecast_total(daily_totals: dict[date, int], start: date, target: date) -> float:
    """Forecast the total for ``target`` as its day-of-week mean, scaled to the trend level for its week.

    Uses the full history. A whole week with no sightings is treated as missing data.
    """
    if not daily_totals:
        return 0.0
    min_date = min(daily_totals)
    weekly: Counter[int] = Counter()
    for day, total in daily_totals.items():
        weekly[(day - start).days // 7] += total
    dates = [
        day
        for week in weekly
        for offset in range(7)
        if (day := start + timedelta(7 * week + offset)) >= min_date
    ]
    same_weekday_dates = [
        day for day in dates if day.weekday() == target.weekday()
    ] or dates
    baseline = sum(daily_totals.get(day, 0) for day in same_weekday_dates) / len(
        same_weekday_dates
    )

    levels = {
        week: total / 7
        for week, total in weekly.items()
        if start + timedelta(7 * week) >= min_date
    }
    if len(levels) < _MIN_WEEKS_FOR_TREND:
        return baseline
    return (
        baseline
        * max(_extrapolate_trend(levels, (target - start).days // 7), 0.0)
        * len(dates)
        / weekly.total()
    )


def _extrapolate_trend(levels_by_week: dict[int, float], target_week: int) -> float:
    """Extrapolate the level to ``target_week`` with a Theil-Sen estimator, which is robust to an outlier week.

    Weeks are weighted by their sightings, so a few misdated rows cannot create a spurious trend.
    """
    weeks, levels = np.array(sorted(levels_by_week.items())).T
    earlier, later = np.triu_indices(len(weeks), 1)
    slopes = (levels[later] - levels[earlier]) / (weeks[later] - weeks[earlier])
    slope = np.quantile(
        slopes,
        0.5,
        weights=np.minimum(levels[earlier], levels[later]),
        method="inverted_cdf",
    )
    return float(
        np.quantile(
            levels + slope * (target_week - weeks),
            0.5,
            weights=levels,
            method="inverted_cdf",
        )
    )

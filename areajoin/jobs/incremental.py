"""Incrementally update located sightings and daily footfall from new loads."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, count_if

from areajoin.dataset import Dataset
from areajoin.jobs.visitors import locate_sightings
from areajoin.operators.groups import drop_nulls
from areajoin.plans.partitions import ensure_parallelism
from areajoin.sources.snapshots import SnapshotTable, day_label, distinct_labels


def daily_footfall(located: DataFrame) -> DataFrame:
    """Count sightings, distinct devices and late-arriving sightings per day and plate."""
    visit_date = col("create_time").cast("date")
    return (
        drop_nulls(located, "create_time")
        .groupBy(visit_date.alias("visit_date"), "plate_id")
        .agg(
            count("*").alias("sightings"),
            count_distinct("user_mac").alias("devices"),
            count_if(col("load_date") > visit_date).alias("late_sightings"),
        )
    )


class FootfallTables:
    """The ``located`` and ``daily`` tables in a folder, both partitioned by sighting date.

    A load is all rows with the same ``load_date``, and must be complete the first time it is submitted.
    """

    def __init__(self, data: Dataset, folder: str):
        self._data = data
        self.located = SnapshotTable(data.spark, f"{folder}/located", "create_time")
        self.daily = SnapshotTable(data.spark, f"{folder}/daily", "visit_date")

    def catch_up(self, sightings: DataFrame) -> DataFrame:
        """Ingest the unprocessed loads in ``sightings`` and return the daily table."""
        self._append_new_loads(sightings)
        self.revise_daily()
        return self.daily.read()

    def revise_daily(self) -> None:
        """Recompute the daily partitions whose located rows have changed since they were last aggregated."""
        self.daily.follow(self.located, daily_footfall)

    def _append_new_loads(self, sightings: DataFrame) -> None:
        load_date = col("load_date")
        processed_loads = self.located.progress.get("loads", [])
        new_loads = distinct_labels(
            sightings.filter(~load_date.isin(_parse_dates(processed_loads))),
            day_label(load_date),
        )
        if new_loads or not self.located.exists:
            new_sightings = locate_sightings(
                self._data,
                ensure_parallelism(
                    sightings.filter(load_date.isin(_parse_dates(new_loads)))
                ),
            )
            self.located.append(
                new_sightings, loads=sorted([*processed_loads, *new_loads])
            )


def _parse_dates(iso_dates: Iterable[str]) -> list[date]:
    return [date.fromisoformat(iso_date) for iso_date in iso_dates]

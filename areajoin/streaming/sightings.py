"""Tables maintained from the sightings stream. Results are independent of batch boundaries and arrival order."""

from datetime import timedelta
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count_distinct,
    exists,
    explode,
    lit,
    max_by,
    struct,
)

from areajoin.dataset import Dataset, build_fence_index, is_located
from areajoin.functions.clock import hour_start
from areajoin.jobs.visitors import SIGHTING_COLUMNS, locate_sightings
from areajoin.operators.containment import AreaIndex, MatchAggregation
from areajoin.operators.groups import drop_nulls
from areajoin.operators.positions import units_to_degrees, with_position
from areajoin.operators.sessions import merge_sessions
from areajoin.plans.joins import measure, size_aware_join
from areajoin.plans.lineage import materialize
from areajoin.sources.snapshots import (
    SnapshotTable,
    day_and_bucket,
    day_label,
    distinct_labels,
)
from areajoin.sources.upserts import UpsertTable
from areajoin.streaming.runner import TableStream, is_batch_committed

_PLATE_HOUR_KEYS = ["plate_id", "hour_start"]


def _valid_sightings(batch: DataFrame) -> DataFrame:
    """Select the device, time and position, dropping sightings where any of them is null."""
    positioned = with_position(batch, "longitude", "latitude").select(
        "user_mac", "create_time", "x", "y"
    )
    return drop_nulls(positioned, "user_mac", "create_time", "x")


class LocatedSightings(TableStream):
    """Appends every sighting, enriched with its plate and district."""

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        located = locate_sightings(self.data, batch.select(*SIGHTING_COLUMNS))
        self.table.append(self.data.with_district(located), batch=batch_id)


class HourlyFootfall(TableStream):
    """Maintains distinct sighting and device counts per plate and hour, tolerating late and duplicate rows.

    The sighting history is append-only. Each batch recomputes counts only for the plates and hours that it touches.
    """

    day_column = bucket_column = "hour_start"

    def __init__(self, data: Dataset, folder: str):
        super().__init__(data, folder)
        self._seen = SnapshotTable(
            data.spark, f"{self.folder}/seen", self.day_column, self.bucket_column
        )

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        located = self.data.with_plate(_valid_sightings(batch)).filter(is_located())
        located = located.withColumn(
            "hour_start", hour_start(col("create_time"))
        ).distinct()
        delta = measure(located, parts=collect_set(self._seen.part()))
        if not is_batch_committed(self._seen, batch_id):
            self._seen.append(delta.rows, batch=batch_id)
        keys = delta.rows.select(*_PLATE_HOUR_KEYS).distinct()
        seen = size_aware_join(
            self._seen.read(set(delta.stats.parts)), keys, _PLATE_HOUR_KEYS, "left_semi"
        ).distinct()
        count_exprs = F.count("*").alias("sightings"), count_distinct("user_mac").alias(
            "devices"
        )
        hourly_counts = seen.groupBy(*_PLATE_HOUR_KEYS).agg(*count_exprs)
        UpsertTable(self.table, _PLATE_HOUR_KEYS, self._latest_counts).upsert(
            hourly_counts, batch=batch_id
        )

    @staticmethod
    def _latest_counts(counts: DataFrame) -> DataFrame:
        """Return the latest counts per plate and hour. Counts never decrease, so the maximum is the latest."""
        return counts.groupBy(*_PLATE_HOUR_KEYS).agg(
            *(F.max(name).alias(name) for name in ("sightings", "devices"))
        )


class LastPositions(TableStream):
    """Maintains each device's latest position and plate, and its sighting count."""

    bucket_column = "user_mac"

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        sightings = (
            _valid_sightings(batch)
            .withColumnRenamed("create_time", "last_time")
            .withColumn("sightings", lit(1))
        )
        devices = UpsertTable(
            self.table, ["user_mac"], lambda rows: self._latest(rows, "plate_id")
        )
        devices.upsert(self.data.with_plate(self._latest(sightings)), batch=batch_id)

    def read(self) -> DataFrame:
        return units_to_degrees(self.table.read(), "x", "y")

    @staticmethod
    def _latest(rows: DataFrame, *extra_cols: str) -> DataFrame:
        latest = max_by(
            struct("last_time", "x", "y", *extra_cols),
            struct("last_time", -col("x"), -col("y")),
        )
        devices = rows.groupBy("user_mac").agg(
            latest.alias("latest"), F.sum("sightings").alias("sightings")
        )
        return devices.select("user_mac", "latest.*", "sightings")


class CycleVisits(TableStream):
    """Sessionizes each device's sightings into visits per consume cycle, with a 30-minute inactivity gap."""

    day_column, bucket_column = "last_time", "user_mac"
    max_gap = timedelta(minutes=30)

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        visit_keys = ["user_mac", "cycle_name"]
        matched = drop_nulls(
            self.data.cycle_index.assign(_valid_sightings(batch), "cycle_name"),
            "cycle_name",
        )
        events = materialize(
            matched.selectExpr(
                *visit_keys,
                "create_time AS first_time",
                "create_time AS last_time",
                "1L AS sightings",
            )
        )
        visits = UpsertTable(
            self.table,
            visit_keys,
            lambda rows: merge_sessions(rows, visit_keys, self.max_gap),
        )
        visits.upsert(events, self._parts_in_reach(events), batch=batch_id)

    def _parts_in_reach(self, events: DataFrame) -> set[str]:
        """Return partitions within ``max_gap`` of the events, plus later ones with a visit overlapping those days."""
        time = col("first_time")
        gap = lit(self.max_gap)
        nearby = distinct_labels(
            events,
            explode(array(self.table.part(time - gap), self.table.part(time + gap))),
        )
        min_day_by_bucket = {
            bucket: day
            for day, bucket in sorted(map(day_and_bucket, nearby), reverse=True)
        }
        other_parts = {
            part: day_and_bucket(part)
            for part in self.table.folders_by_part.keys() - nearby
        }
        later_parts = {
            part
            for part, (day, bucket) in other_parts.items()
            if day > min_day_by_bucket.get(bucket, day)
        }
        if not later_parts:
            return nearby
        day_range = day_label(time), day_label(col("last_time"))
        days = lit(sorted({day for day, _ in map(day_and_bucket, nearby)}))
        overlapping_visits = self.table.read(later_parts).filter(
            exists(days, lambda day: day.between(*day_range))
        )
        return nearby | self.table.parts_of(
            overlapping_visits.filter(day_range[0] != day_range[1])
        )


class FenceAlerts(TableStream):
    """Maintains one alert per fence, device and day, with the earliest time that the device was seen inside."""

    day_column, bucket_column = "alert_date", "user_mac"

    @cached_property
    def _fences(self) -> AreaIndex:
        return build_fence_index(self.data.working_fences())

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        alert_keys = ["fence_id", "user_mac", "alert_date"]
        min_time = F.min("first_time").alias("first_time")
        sightings = _valid_sightings(batch).selectExpr(
            "user_mac",
            "CAST(create_time AS date) AS alert_date",
            "x",
            "y",
            "create_time AS first_time",
        )
        # Alerts can far outnumber sightings, so generate them in the task that writes them to avoid a shuffle.
        daily_aggregation = MatchAggregation(
            lambda rows, count: self.table.arrange(rows, "user_mac", count=count),
            lambda matches: matches.groupBy("_part", *alert_keys, "case_id")
            .agg(min_time)
            .drop("_part"),
        )
        new_alerts = self._fences.merged_matches(
            sightings, {"first_time": F.min("first_time")}, daily_aggregation
        )
        alerts = UpsertTable(
            self.table,
            alert_keys,
            lambda rows: rows.groupBy(*alert_keys, "case_id").agg(min_time),
        )
        alerts.upsert_arranged(new_alerts, batch=batch_id)

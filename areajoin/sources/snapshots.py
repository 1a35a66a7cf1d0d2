"""Parquet tables with atomic, snapshot-based updates.

Spark cannot overwrite a Parquet table while reading it, and an interrupted overwrite loses the old rows.
Here every write goes to a new folder and is committed by a journal entry that references it. The same entry stores
the job's progress, so data and progress stay consistent. Nothing is ever deleted, since a reader may still be
using an earlier snapshot; :meth:`SnapshotTable.superseded_folders` lists the folders a retention job can delete.
"""

import uuid
from collections.abc import Callable, Collection
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from areajoin.plans import settings
from areajoin.plans.partitions import repartition_by_range
from areajoin.sources import files
from areajoin.sources.journal import Journal
from areajoin.sources.tables import TableSource

# Day label for rows with a null date, and for all rows of a table that is not partitioned by day.
NO_DAY = "none"

# Once a partition has this many folders in one tier, they are compacted into one folder of the next tier.
_FOLDERS_PER_TIER = 16


def day_label(time: Column) -> Column:
    return coalesce(time.cast("date").cast("string"), lit(NO_DAY))


def distinct_labels(rows: DataFrame, label: Column) -> set[str]:
    """Collect the distinct day or partition labels. The result is bounded by the number of days and buckets."""
    return {value for (value,) in rows.select(label).distinct().collect()}


def day_and_bucket(part: str) -> tuple[str, str]:
    day, _, bucket = part.partition("_")
    return day, bucket


class SnapshotTable:
    """A table in ``folder`` whose partitions are overwritten independently, to avoid full rewrites.

    A partition is a day of ``day_column``, a hash bucket of ``bucket_column``, or a bucket within a day. The
    number of buckets is fixed when the table is created.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        day_column: str | None = None,
        bucket_column: str | None = None,
    ):
        self.folder = folder.rstrip("/")
        self._spark = spark
        self._day_column = day_column
        self._bucket_column = bucket_column
        self._journal = Journal(spark, f"{self.folder}/journal")
        is_new_and_bucketed = bucket_column and not self.exists
        self._buckets = (
            settings.buckets(spark)
            if is_new_and_bucketed
            else self._journal.latest.get("buckets", 1)
        )

    @property
    def exists(self) -> bool:
        return bool(self._journal.latest)

    @property
    def progress(self) -> dict[str, Any]:
        """The progress metadata committed with the current snapshot."""
        return self._journal.latest.get("progress", {})

    @property
    def folders_by_part(self) -> dict[str, list[str]]:
        return self._journal.latest.get("folders", {})

    def part(self, time: Column | None = None) -> Column:
        """Return each row's partition label, using ``time`` instead of the day column if given."""
        day = (
            day_label(col(self._day_column) if time is None else time)
            if self._day_column
            else lit(NO_DAY)
        )
        if self._buckets == 1:
            return day
        return concat_ws(
            "_", day, pmod(xxhash64(self._bucket_column), lit(self._buckets))
        )

    def on_stored_day(self) -> Column:
        """Return a predicate matching rows whose day already exists in the table."""
        day = day_label(col(self._day_column)) if self._day_column else lit(NO_DAY)
        return day.isin(
            sorted(
                {
                    stored_day
                    for stored_day, _ in map(day_and_bucket, self.folders_by_part)
                }
            )
        )

    def arrange(self, rows: DataFrame, *keys: str, count: int) -> DataFrame:
        """Add the partition label as ``_part`` and range-partition the ``count`` rows by it and ``keys``."""
        return repartition_by_range(
            rows.withColumn("_part", self.part()), "_part", *keys, count=count
        )

    def parts_of(self, rows: DataFrame) -> set[str]:
        """Return the partitions of this table that the rows belong to."""
        return distinct_labels(rows, self.part())

    def paths(self, parts: Collection[str] | None = None) -> list[str]:
        """Return the Parquet folders of the current snapshot, optionally limited to the given partitions."""
        selected = (
            folders
            for part, folders in self.folders_by_part.items()
            if parts is None or part in parts
        )
        return [f"{self.folder}/{folder}" for folders in selected for folder in folders]

    def read(self, parts: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot, or only the given partitions. Later writes do not affect the result."""
        if not self.exists:
            raise FileNotFoundError(f"Nothing has been written to {self.folder}")
        return self._read(self.paths(parts))

    def overwrite(
        self,
        rows: DataFrame,
        parts: Collection[str] | None = None,
        *,
        arranged: bool = False,
        **progress: Any,
    ) -> None:
        """Overwrite the whole table, or only the given partitions, and commit ``progress``.

        Rows in other partitions are appended. Tiered compaction keeps a partition's folder count logarithmic in the
        number of appends. Set ``arranged`` to skip the shuffle for rows already partitioned as by :meth:`arrange`.
        """
        existing_folders = {} if parts is None else self.folders_by_part
        retained = {
            part: folders
            for part, folders in existing_folders.items()
            if part not in parts
        }
        self._commit(rows, retained, progress, arranged=arranged)
        tier = 0
        while self._merge_full_tier(tier):
            tier += 1

    def append(self, rows: DataFrame, **progress: Any) -> None:
        """Append rows and commit ``progress``."""
        self.overwrite(rows, (), **progress)

    def follow(
        self,
        source: "SnapshotTable",
        transform: Callable[[DataFrame], DataFrame],
        **progress: Any,
    ) -> None:
        """Incrementally refresh this table from ``source``, recomputing only the partitions that changed there."""
        source_versions = {
            part: folders[-1] for part, folders in source.folders_by_part.items()
        }
        synced = self.progress.get("followed", {})
        stale = {
            p
            for p in source_versions.keys() | synced.keys()
            if source_versions.get(p) != synced.get(p)
        }
        if stale or not self.exists:
            self.overwrite(
                transform(source.read(stale)),
                stale,
                followed=source_versions,
                **progress,
            )

    def superseded_folders(self) -> list[str]:
        """List the data folders that the current snapshot does not reference.

        Call this between runs, since the folders of an in-progress write are listed too.
        """
        in_use = set(self.paths())
        partly_in_use = {path.rpartition("/")[0] for path in in_use}
        superseded = []
        for name in (
            files.list_folder(self._spark, f"{self.folder}/data") if self.exists else []
        ):
            path = f"{self.folder}/data/{name}"
            candidates = (
                self._part_folders(path).values() if path in partly_in_use else [path]
            )
            superseded += [
                candidate for candidate in candidates if candidate not in in_use
            ]
        return superseded

    def _read(self, paths: list[str]) -> DataFrame:
        return self._spark.read.schema(
            StructType.fromJson(self._journal.latest["schema"])
        ).parquet(*paths)

    def _merge_full_tier(self, tier: int) -> bool:
        """Compact a tier in each partition that has reached the threshold, and return whether any was compacted."""
        retained, to_compact = dict(self.folders_by_part), []
        for part, folders in self.folders_by_part.items():
            tier_folders = [
                folder for folder in folders if folder.startswith(f"data/{tier}-")
            ]
            if len(tier_folders) >= _FOLDERS_PER_TIER:
                retained[part] = [
                    folder for folder in folders if folder not in tier_folders
                ]
                to_compact += tier_folders
        if to_compact:
            self._commit(
                self._read([f"{self.folder}/{folder}" for folder in to_compact]),
                retained,
                {},
                tier + 1,
            )
        return bool(to_compact)

    def _commit(
        self,
        rows: DataFrame,
        retained: dict[str, list[str]],
        progress: dict[str, Any],
        tier: int = 0,
        arranged: bool = False,
    ) -> None:
        added = {
            part: [*retained.get(part, []), folder]
            for part, folder in self._write(rows, tier, arranged).items()
        }
        metadata = {"schema": rows.schema.jsonValue(), "buckets": self._buckets}
        self._journal.record(
            metadata
            | {"folders": retained | added, "progress": self.progress | progress}
        )

    def _write(self, rows: DataFrame, tier: int, arranged: bool) -> dict[str, str]:
        """Write the rows to a new folder and return each partition's path relative to the table."""
        relative_path = f"data/{tier}-{uuid.uuid4().hex}"
        path = f"{self.folder}/{relative_path}"
        if self._day_column is None and self._buckets == 1:
            rows.write.parquet(path)
            return {NO_DAY: relative_path}
        labelled = rows.withColumn("_part", self.part())
        # Rebalancing keeps the file count per partition low, and still splits a skewed partition across many tasks.
        (
            labelled if arranged else labelled.hint("rebalance", "_part")
        ).write.partitionBy("_part").parquet(path)
        return {
            part: folder.removeprefix(f"{self.folder}/")
            for part, folder in self._part_folders(path).items()
        }

    def _part_folders(self, path: str) -> dict[str, str]:
        names = (
            name
            for name in files.list_folder(self._spark, path)
            if name.startswith("_part=")
        )
        return {name.removeprefix("_part="): f"{path}/{name}" for name in names}


@dataclass(frozen=True)
class SnapshotStore:
    """Writable copies of tables, stored in a folder. Reads fall back to the original until a table is first written."""

    spark: SparkSession
    folder: str
    originals: TableSource

    def read(self, table: str, *, merge_schema: bool = False) -> DataFrame:
        snapshot = self._copy(table)
        return (
            snapshot.read()
            if snapshot.exists
            else self.originals.read(table, merge_schema=merge_schema)
        )

    def overwrite(self, table: str, rows: DataFrame) -> DataFrame:
        snapshot = self._copy(table)
        snapshot.overwrite(rows)
        return snapshot.read()

    def _copy(self, table: str) -> SnapshotTable:
        return SnapshotTable(self.spark, f"{self.folder.rstrip('/')}/{table}")

"""Upserts of batches into snapshot tables by key."""

from collections.abc import Callable, Collection, Sequence
from typing import Any

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, struct, when

from areajoin.plans.joins import measure, size_aware_join
from areajoin.plans.lineage import materialize
from areajoin.plans.partitions import repartition_by_key, repartition_if_large
from areajoin.sources.snapshots import SnapshotTable


class UpsertTable:
    """Copy-on-write upserts by key. The current snapshot never contains superseded rows, regardless of table size.

    A batch reads only the partitions it touches and recomputes only its own keys. New rows are appended, and a
    partition is rewritten only if one of its existing rows changes.

    Args:
        combine: merges the rows of each key. It must be commutative and associative.
    """

    def __init__(
        self,
        table: SnapshotTable,
        keys: Sequence[str],
        combine: Callable[[DataFrame], DataFrame],
    ):
        self._table = table
        self._keys = list(keys)
        self._combine = combine

    def upsert(
        self, rows: DataFrame, parts: Collection[str] | None = None, **progress: Any
    ) -> None:
        """Atomically upsert the rows and commit ``progress``.

        ``parts`` are the partitions to search for matching rows. It defaults to the partitions of the input rows.
        """
        table = self._table
        if not table.exists:
            table.overwrite(self._combine(rows), **progress)
            return
        to_write, stale, _ = self._revise(self._combine(rows), parts)
        table.overwrite(to_write, stale, **progress)

    def upsert_arranged(self, rows: DataFrame, **progress: Any) -> None:
        """Upsert a very large batch that is already combined and partitioned as by :meth:`SnapshotTable.arrange`.

        The keys must determine a row's day. Rows for days not yet in the table then cannot match existing rows,
        and are written directly.
        """
        table, stale = self._table, set()
        if table.folders_by_part:
            merged, stale, num_changes = self._revise(
                rows.filter(table.on_stored_day())
            )
            merged = table.arrange(
                merged, *self._keys, count=num_changes + table.read(stale).count()
            ).drop("_part")
            rows = rows.filter(~table.on_stored_day()).unionByName(merged)
        table.overwrite(rows, stale, arranged=True, **progress)

    def _revise(
        self, combined: DataFrame, parts: Collection[str] | None = None
    ) -> tuple[DataFrame, set[str], int]:
        """Return the rows to write, the partitions to overwrite, and the number of rows added or removed."""
        table = self._table
        batch = measure(combined, parts=collect_set(table.part()))
        candidates = table.read(set(batch.stats.parts) if parts is None else parts)
        existing = materialize(
            size_aware_join(
                candidates, batch.rows.select(*self._keys), self._keys, "left_semi"
            )
        )
        # A task processes about four rows per batch row: two for the merge and two for the diff.
        count = 4 * batch.count
        # A union of co-partitioned inputs preserves their partitioning, so neither step shuffles again. Both
        # inputs are already combined, so there is no key skew.
        existing, incoming = (
            repartition_by_key(rows, *self._keys, count=count)
            for rows in (existing, batch.rows)
        )
        merged = self._combine(existing.unionByName(incoming))

        row = struct(*merged.columns).alias("row")
        sign = col("_sign")
        signed = merged.withColumn("_sign", lit(1)).unionByName(
            existing.withColumn("_sign", lit(-1))
        )
        signed = repartition_if_large(signed, *self._keys, count=count)
        changes = signed.withColumn(
            "_sign", F.sum(sign).over(Window.partitionBy(*merged.columns))
        ).filter(sign != 0)
        changes = measure(changes, stale=collect_set(when(sign < 0, table.part())))
        to_write = changes.rows.filter(sign > 0).select(row)
        stale = set(changes.stats.stale)
        if stale:
            superseded = changes.rows.filter(sign < 0).select(row)
            to_write = to_write.union(
                size_aware_join(
                    table.read(stale).select(row), superseded, ["row"], "left_anti"
                )
            )
        return to_write.select("row.*"), stale, changes.count

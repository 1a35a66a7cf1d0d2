"""Time-ordered window operations per key that stay parallel under data skew."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    pmod,
    struct,
    when,
)

from areajoin.functions.clock import epoch_microseconds
from areajoin.plans.joins import HotKeys, size_aware_join
from areajoin.plans.lineage import materialize

# In microseconds: 1 day, 10 minutes, 5 seconds, 10 milliseconds, 1 microsecond. Each divides the previous width.
_SLICE_WIDTHS = (86_400_000_000, 600_000_000, 5_000_000, 10_000, 1)


class Timeline:
    """Skew-aware window operations over each key's rows in time order.

    Rows of a hot key are partitioned into time slices that are processed independently. Oversized slices are
    subdivided, which also handles bursts. Only the boundaries of each slice are then sent to a single task
    to be merged. Other keys use a regular window.

    Args:
        source_df: rows used to detect hot keys. The raw table is sufficient and is cheaper to scan than
            rows that have been located.
        order: a timestamp column, followed by any tie-breaker columns needed to order a key's rows uniquely.
    """

    def __init__(self, source_df: DataFrame, keys: Sequence[str], order: Sequence[str]):
        self._keys = list(keys)
        self._time = col(order[0])
        self._in_slice = Window.partitionBy(*keys, "_slice").orderBy(*order)
        self._cuts: list[tuple[HotKeys, int]] = []
        source_df = source_df.select(*keys, self._time).dropna()
        for width in _SLICE_WIDTHS:
            if not (
                hot_keys := HotKeys.among(self.sliced(source_df), [*keys, "_slice"])
            ):
                break
            self._cuts.append((hot_keys, width))

    def with_previous(
        self, df: DataFrame, columns: Sequence[str], output_col: str
    ) -> DataFrame:
        """Add ``output_col``, a struct of ``columns`` from the key's previous row, or null for its first row."""
        previous = lag(struct(*columns)).over(self._in_slice)
        df = self.sliced(df).withColumn(output_col, previous)
        if self._cuts:
            is_interior = (
                col(output_col).isNotNull()
                & lead(self._time).over(self._in_slice).isNotNull()
            )
            boundaries_grouped = df.withColumn(
                "_slice", when(is_interior, col("_slice"))
            )
            df = boundaries_grouped.withColumn(
                output_col, coalesce(output_col, previous)
            )
        return df.drop("_slice")

    def runs(
        self, df: DataFrame, state_col: str, weight_col: str, max_gap: timedelta
    ) -> DataFrame:
        """Group consecutive rows with the same ``state_col`` into runs, splitting at gaps longer than ``max_gap``.

        Each run has the keys, a 1-based ``run_no``, the state, ``first_time``, ``last_time`` and the sum of
        ``weight_col``.
        """

        def is_run_start(
            window: WindowSpec, first_state_col: str, last_state_col: str
        ) -> Column:
            within_gap = col("first_time") - lag("last_time").over(window) <= lit(
                max_gap
            )
            return when(
                within_gap & (col(first_state_col) == lag(last_state_col).over(window)),
                0,
            ).otherwise(1)

        time_bounds = F.min("first_time").alias("first_time"), F.max("last_time").alias(
            "last_time"
        )
        run_keys = [*self._keys, "run_no", state_col]
        slice_keys = [*self._keys, "_slice"]
        total = F.sum(weight_col).alias(weight_col)
        runs = (
            self.sliced(df)
            .withColumns({"first_time": self._time, "last_time": self._time})
            .withColumn("_begins", is_run_start(self._in_slice, state_col, state_col))
            .withColumn(
                "run_no",
                F.sum("_begins").over(
                    self._in_slice.rowsBetween(Window.unboundedPreceding, 0)
                ),
            )
            .groupBy(*run_keys, "_slice")
            .agg(*time_bounds, total)
        )
        if not self._cuts:
            return runs.drop("_slice")

        runs = materialize(runs)
        key_window = Window.partitionBy(*self._keys).orderBy("_slice")
        partial_runs = runs.filter("_slice IS NOT NULL")
        slices = partial_runs.groupBy(*slice_keys).agg(
            *time_bounds,
            min_by(state_col, "run_no").alias("_first_state"),
            max_by(state_col, "run_no").alias("_last_state"),
            F.max("run_no").alias("_runs"),
        )
        # If a slice's first run continues the previous slice's last run, both get the same run number.
        starts_new_run = is_run_start(key_window, "_first_state", "_last_state")
        slices = slices.withColumn("_new_runs", col("_runs") - 1 + starts_new_run)
        offsets = slices.select(
            *slice_keys,
            (F.sum("_new_runs").over(key_window) - col("_runs")).alias("_offset"),
        )
        renumbered = size_aware_join(partial_runs, offsets, slice_keys).withColumn(
            "run_no", col("run_no") + col("_offset")
        )
        return (
            runs.filter("_slice IS NULL")
            .drop("_slice")
            .union(renumbered.groupBy(*run_keys).agg(*time_bounds, total))
        )

    def sliced(self, df: DataFrame) -> DataFrame:
        """Add ``_slice``: the start of the row's time slice for hot keys, or null for all other keys."""
        df = df.withColumn("_slice", lit(None).cast("bigint"))
        epoch_micros = epoch_microseconds(self._time)
        for hot_keys, width in self._cuts:
            slice_start = when(
                col("_parts").isNotNull(), epoch_micros - pmod(epoch_micros, lit(width))
            )
            df = (
                hot_keys.mark(df)
                .withColumn("_slice", coalesce(slice_start, "_slice"))
                .drop("_parts")
            )
        return df

"""Partition tiles and points so that each area's matches can be aggregated locally within a task.

Areas whose bounding boxes start in the same block of cells form a locality, and all of its tiles are assigned to the
same task. A point is replicated only to the few localities that may cover its cell, regardless of how many areas
contain it. Skewed localities are salted: their tiles are replicated to several tasks and their points split among them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    log2,
    pmod,
    sequence,
    shiftright,
    xxhash64,
)

from areajoin.functions import grid
from areajoin.functions.geometry import Box
from areajoin.plans import settings
from areajoin.plans.expressions import column
from areajoin.plans.joins import Measured, Sample, measure, size_aware_join
from areajoin.plans.partitions import target_partition_count

TASK = "_task"

# A block is 64 cells wide, so a bitmask of its columns or rows fits in a bigint.
_BLOCK_BITS = 6
_MAX_BLOCK_OFFSET = 2**_BLOCK_BITS - 1


def locality_of(box: Box, shift: Column) -> Column:
    """Return an area's locality ID on the grid at ``shift``. Areas wider than a block use coarser blocks."""
    extent_shift = ceil(log2(box.extent() + 1)).cast("int")
    level = least(greatest(shift + _BLOCK_BITS, extent_shift), lit(grid.WORLD_SHIFT))
    return xxhash64(
        shift,
        level,
        grid.cell_index(box.min_x, level),
        grid.cell_index(box.min_y, level),
    )


class Localities:
    """Co-partitions ``tiles`` and ``probes`` for a join on ``_cell`` and the ``scope`` columns.

    Both inputs identify their grid by ``_shift``, and tiles also have a ``_locality``. After task assignment, a probe
    and a tile in the same cell match on locality and ``TASK`` exactly once. Sampling only affects the task counts.

    Attributes:
        tasks: the number of tasks.
    """

    def __init__(self, tiles: DataFrame, probes: Measured, scope: Sequence[str]):
        spark = tiles.sparkSession
        join_keys = ["_cell", *scope]
        self._tiles, self._probes = tiles, probes.rows
        joined = size_aware_join(
            tiles.select("_locality", "_shift", *join_keys),
            Sample(probes.rows).sizes(*join_keys),
            join_keys,
            "left",
        )
        block, bitmasks = _block_and_bitmasks()
        coverage = joined.groupBy("_locality", "_shift", block.alias("_block")).agg(
            *(bit_or(bit).alias(mask) for mask, bit in bitmasks.items()),
            F.sum(coalesce("_size", lit(0))).alias("_pairs"),
            count("*").alias("_tiles"),
        )
        self._reach = measure(coverage, pairs=F.sum("_pairs"), tiles=F.sum("_tiles"))
        estimated_rows = probes.count + sum(total or 0 for total in self._reach.stats)
        self.tasks = target_partition_count(spark, int(estimated_rows))

        # At most two localities per task can exceed this threshold, so the list is small enough to broadcast.
        skew_threshold = max(
            settings.rows_per_task(spark) / 10, estimated_rows / self.tasks / 2
        )
        num_salts = least(ceil(F.sum("_pairs") / skew_threshold), lit(self.tasks))
        self._crowded = broadcast(
            self._reach.rows.groupBy("_locality")
            .agg(num_salts.alias("_ways"))
            .filter("_ways > 1")
        )

    def tiles(self) -> DataFrame:
        """Replicate each tile to every ``TASK`` assigned to its locality."""
        salted = self._with_ways(self._tiles).withColumn(
            "_way", explode(sequence(lit(0), col("_ways") - 1))
        )
        return salted.select(*map(column, self._tiles.columns), self._task(col("_way")))

    def probes(self, salt_columns: Sequence[str]) -> DataFrame:
        """Replicate each probe per candidate ``_locality``, choosing its ``TASK`` by hashing ``salt_columns``."""
        block, bitmasks = _block_and_bitmasks()
        routed = size_aware_join(
            self._probes.withColumn("_block", block), self._reach, ["_shift", "_block"]
        )
        for mask, bit in bitmasks.items():
            routed = routed.filter(col(mask).bitwiseAND(bit) != 0)
        salt = pmod(xxhash64(*map(column, salt_columns)), "_ways")
        return self._with_ways(routed).select(
            *map(column, self._probes.columns), "_locality", self._task(salt)
        )

    def _with_ways(self, df: DataFrame) -> DataFrame:
        return df.join(self._crowded, "_locality", "left").withColumn(
            "_ways", coalesce("_ways", lit(1))
        )

    def _task(self, salt: Column) -> Column:
        return (
            ((pmod("_locality", lit(self.tasks)) + salt) % self.tasks)
            .cast("int")
            .alias(TASK)
        )


def _block_and_bitmasks() -> tuple[Column, dict[str, Column]]:
    """Return the block containing ``_cell`` and the cell's bits in the block's ``_columns`` and ``_rows`` masks."""
    packed = grid.cell_index(col("_cell"), col("_shift") - (grid.FINEST_SHIFT - 1))
    bitmasks = {
        mask: call_function(
            "shiftleft",
            lit(1).cast("bigint"),
            index.bitwiseAND(_MAX_BLOCK_OFFSET).cast("int"),
        )
        for mask, index in (("_columns", shiftright(packed, 32)), ("_rows", packed))
    }
    return packed.bitwiseAND(~(_MAX_BLOCK_OFFSET << 32 | _MAX_BLOCK_OFFSET)), bitmasks

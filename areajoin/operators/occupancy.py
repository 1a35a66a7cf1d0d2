"""A bitmap sketch of the cells that contain tiles, small enough to broadcast for any number of tiles.

Blocks of 8x8 cells are hashed into slots, with one bit per cell. If there are too many slots, blocks of the same grid
are merged with a bitwise OR. Filtering points with the sketch can give false positives, but never false negatives.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    explode,
    lit,
    pmod,
    shiftleft,
    shiftright,
    when,
    xxhash64,
)

from areajoin.functions import grid
from areajoin.plans import settings
from areajoin.plans.expressions import column
from areajoin.plans.joins import measure

_SLOT_BYTES = 48
_MIN_SLOTS = 1024
# The low bits of a slot ID store the shift of its grid.
_GRID_BITS = grid.WORLD_SHIFT.bit_length()
# Selects a cell's offset within its block from a packed column and row.
_BLOCK_OFFSET_MASK = 7 << 32 | 7


class Occupancy:
    """Tracks which cells contain ``tiles``. Tiles and probes are keyed by ``_shift``, ``_cell`` and ``scope``.

    These columns must have the same types on both sides, since equal values of different types hash differently.
    """

    def __init__(self, tiles: DataFrame, scope: Sequence[str]):
        packed = grid.cell_index(col("_cell"), col("_shift") - (grid.FINEST_SHIFT - 1))
        bit_index = shiftright(packed, 32).bitwiseAND(7) * 8 + packed.bitwiseAND(7)
        block_hash = xxhash64(
            packed.bitwiseAND(~_BLOCK_OFFSET_MASK), *map(column, scope)
        )
        self._slot = shiftleft(block_hash, _GRID_BITS) + col("_shift")
        self._bit = call_function(
            "shiftleft", lit(1).cast("bigint"), bit_index.cast("int")
        )

        cells = tiles.select(
            self._slot.alias("_slot"), self._bit.alias("_bit"), "_whole"
        )
        cells = cells.selectExpr(
            "_slot", "IF(_whole, _bit, 0) AS _inner", "IF(_whole, 0, _bit) AS _rim"
        )
        mask_aggs = [bit_or(mask).alias(mask) for mask in ("_inner", "_rim")]
        slots = measure(cells.groupBy("_slot").agg(*mask_aggs))
        max_slots = max(
            settings.broadcast_bytes(tiles.sparkSession) // _SLOT_BYTES, _MIN_SLOTS
        )
        modulus = 2 ** (max_slots.bit_length() + _GRID_BITS)
        while slots.count > max_slots:
            slots = measure(
                slots.rows.groupBy(pmod("_slot", lit(modulus)).alias("_slot")).agg(
                    *mask_aggs
                )
            )
            self._slot = pmod(self._slot, lit(modulus))
            modulus = modulus // 2
        self._slots = slots.rows

    def near_tiles(self, probes: DataFrame) -> DataFrame:
        """Return the probes whose cell may contain a tile."""
        return self._marked(probes).select(*map(column, probes.columns))

    def by_kind(self, probes: DataFrame) -> DataFrame:
        """Return each probe once per kind of tile its cell may contain: interior (``_whole``) or boundary."""
        tile_kinds = (
            when(~self._is_in("_inner"), lit([False]))
            .when(~self._is_in("_rim"), lit([True]))
            .otherwise(lit([False, True]))
        )
        return self._marked(probes).select(
            *map(column, probes.columns), explode(tile_kinds).alias("_whole")
        )

    def _marked(self, probes: DataFrame) -> DataFrame:
        joined = probes.withColumn("_slot", self._slot).join(
            broadcast(self._slots), "_slot"
        )
        return joined.filter(self._is_in("_inner") | self._is_in("_rim"))

    def _is_in(self, mask: str) -> Column:
        return col(mask).bitwiseAND(self._bit) != 0

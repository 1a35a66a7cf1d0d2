"""Sharding by consistent hashing with a lookup table (Eisenbud et al., "Maglev", NSDI 2016).

Each shard has its own permutation of the slots in a prime-sized table, and shards claim their next free slot in
weighted round-robin order. Slot counts therefore match the weights to within one round, and adding or removing a
shard reassigns few other slots. A row is assigned to a shard by hashing its key to a slot.
"""

import hashlib
import heapq
import json
import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    count,
    from_json,
    input_file_name,
    lit,
    pmod,
    posexplode,
    xxhash64,
)

from areajoin.llm.frames import pack_input_columns, unpack_input_columns
from areajoin.plans.expressions import column

# Caps the size of the broadcast table, regardless of data volume.
MAX_SLOTS = 2**21


@dataclass(frozen=True)
class ShardTable:
    """Lookup table mapping each slot to its shard."""

    owners: tuple[int, ...] = field(repr=False)

    @classmethod
    def fill(
        cls, shards: int | Mapping[int, float], slots: int = 65537
    ) -> "ShardTable":
        """Build a table from a count of equally weighted shards, or from a mapping of shard id to weight.

        With at least 100 slots per shard, slot shares are within one percent of the weights.
        """
        weights = (
            dict.fromkeys(range(shards), 1.0)
            if isinstance(shards, int)
            else dict(shards)
        )
        if not weights or not all(0 < weight < math.inf for weight in weights.values()):
            raise ValueError(
                "There must be at least one shard, and every weight must be positive"
            )
        if not (len(weights) <= slots <= MAX_SLOTS and _is_prime(slots)):
            raise ValueError(
                f"slots must be a prime between the number of shards and {MAX_SLOTS}"
            )

        preferences = {shard: _preferred_slots(shard, slots) for shard in weights}
        heap = [(0.0, shard, 0) for shard in sorted(weights)]
        owners: dict[int, int] = {}
        while len(owners) < slots:
            _, shard, n_assigned = heap[0]
            owners[next(slot for slot in preferences[shard] if slot not in owners)] = (
                shard
            )
            heapq.heapreplace(
                heap, ((n_assigned + 1) / weights[shard], shard, n_assigned + 1)
            )
        return cls(tuple(owners[slot] for slot in range(slots)))

    def slot_of(self, key: Column) -> Column:
        """Hash a key to a slot. Keys are cast to string so that widening the column type does not reassign rows."""
        return pmod(xxhash64(key.cast("string")), lit(len(self.owners))).cast("int")

    def lookup(self, spark: SparkSession, shard_column: str = "shard") -> DataFrame:
        """Return the table as a broadcast DataFrame of ``slot`` and ``shard_column``."""
        owners = from_json(lit(json.dumps(self.owners)), "array<int>")
        return broadcast(
            spark.range(1, numPartitions=1).select(
                posexplode(owners).alias("slot", shard_column)
            )
        )


def assign_shards(df: DataFrame, table: ShardTable, key: str = "doc_id") -> DataFrame:
    """Add ``slot`` and ``shard`` columns without a shuffle, replacing any input columns with those names.

    Assignment depends only on the key: duplicate rows share a shard, as do rows with a null key, and long or
    missing text has no effect. Empty input returns an empty result.
    """
    sharded_df = pack_input_columns(df, slot=table.slot_of(column(key))).join(
        table.lookup(df.sparkSession), "slot"
    )
    return unpack_input_columns(sharded_df, "slot", "shard")


def find_moved_rows(
    df: DataFrame, before: ShardTable, after: ShardTable, key: str = "doc_id"
) -> DataFrame:
    """Return the rows whose shard differs between the two tables, with their ``old_shard`` and new ``shard``."""
    if len(before.owners) != len(after.owners):
        raise ValueError("Both tables must have the same number of slots")
    spark = df.sparkSession
    old_df = pack_input_columns(df, slot=after.slot_of(column(key))).join(
        before.lookup(spark, "old_shard"), "slot"
    )
    return unpack_input_columns(
        old_df.join(after.lookup(spark), "slot").filter("shard != old_shard"),
        "old_shard",
        "shard",
    )


def write_shards(
    df: DataFrame, table: ShardTable, output_dir: str, key: str = "doc_id"
) -> DataFrame:
    """Write Parquet partitioned by ``shard`` to a new directory, and return each ``file`` with its ``n_rows``.

    A large shard, such as one with a hot key, is written by multiple tasks.
    """
    sharded_df = assign_shards(df, table, key).drop("slot")
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(output_dir)
    written_df = df.sparkSession.read.schema(sharded_df.select("shard").schema).parquet(
        output_dir
    )
    files_df = written_df.select("shard", input_file_name().alias("file"))
    return files_df.groupBy("shard", "file").agg(count("*").alias("n_rows"))


def _preferred_slots(shard: int, slots: int) -> Iterator[int]:
    """Return the shard's slot permutation. Any stride visits each slot once, because the slot count is prime."""
    digest = hashlib.sha256(str(shard).encode()).digest()
    offset = int.from_bytes(digest[:8]) % slots
    stride = int.from_bytes(digest[8:16]) % (slots - 1) + 1
    return ((offset + step * stride) % slots for step in range(slots))


def _is_prime(number: int) -> bool:
    return number > 1 and all(
        number % divisor for divisor in range(2, math.isqrt(number) + 1)
    )

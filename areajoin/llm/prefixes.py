"""Prefix filtering on the document-by-shingle matrix, to generate candidates for a similarity join.

With shingles sorted by ascending frequency, two sufficiently similar sets must share a shingle in their
prefixes (Xiao, Wang, Lin and Yu, "Efficient similarity joins for near duplicate detection", 2008).
Most documents have only unique shingles in their prefix and can be pruned.

The matrix has an entry for every word in the corpus, so it is shuffled as packed strips rather than one row per
entry. A strip is a hash bucket of columns, each identified by a 32-bit code. Hash collisions between shingles
only produce extra candidates.
"""

import math
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
)

from areajoin.llm.batches import concat_ranges, run_starts, apply_and_release_memory
from areajoin.llm.shingles import HASH_MULTIPLIER, over_sets
from areajoin.plans.joins import size_aware_join
from areajoin.plans.lineage import materialize
from areajoin.plans.partitions import default_parallelism
from areajoin.plans.workers import pickle_module_by_value

pickle_module_by_value(__name__)

_FIELD_DTYPES = {
    "doc_id": np.int64,
    "size": np.int32,
    "code": np.uint32,
    "column": np.int64,
    "frequency": np.int32,
}
# All fields except "code" have long runs or mostly zero bytes, which the shuffle codec does not compress enough.
_COMPRESSED_FIELDS = _FIELD_DTYPES.keys() - {"code"}
_MAX_FREQUENCY = 2**31 - 1


def find_shared_prefixes(
    texts: DataFrame, n: int, threshold: Fraction, entries: int, entries_per_task: int
) -> DataFrame:
    """Return ``doc_id``, ``size``, ``column`` and ``reach`` for each prefix entry that also occurs in another set.

    ``reach`` is the maximum size of a set that can meet the threshold if this is the first shared column.
    ``entries`` is the sum of all set sizes.
    """
    buckets = max(
        math.ceil(entries / entries_per_task), default_parallelism(texts.sparkSession)
    )

    def repartition_and_group(
        df: DataFrame, partition_column: str, *keys: str
    ) -> GroupedData:
        """Partition by explicit id and group. Hash partitioning would give some tasks several buckets, others none."""
        return df.repartitionById(buckets, col(partition_column)).groupBy(
            partition_column, *keys
        )

    counts = texts.mapInArrow(
        over_sets(partial(_count_columns, buckets=buckets), n),
        _packed_schema("code", "frequency"),
    )
    schema = _packed_schema("code", "frequency") + ", entries bigint"
    shared = repartition_and_group(counts, "bucket").applyInArrow(
        lambda table: apply_and_release_memory(_find_shared_columns, table), schema
    )
    shared = materialize(shared)

    # Salt buckets skewed by very common shingles across several tasks, replicating the bucket's counts to each.
    # The salt comes from the input partition id, so a retried task routes entries identically regardless of batching.
    shared = shared.withColumn("parts", ceil(col("entries") / (2 * entries_per_task)))
    strips = texts.mapInArrow(
        over_sets(partial(_bucket_entries, buckets=buckets), n),
        _packed_schema("doc_id", "size", "code"),
    )
    strips = strips.withColumn("origin", spark_partition_id())
    strips = size_aware_join(
        strips, shared.filter("parts > 1").select("bucket", "parts"), ["bucket"], "left"
    )
    strips = strips.withColumn("part", pmod("origin", coalesce("parts", lit(1))))
    shared = shared.withColumn("part", explode(sequence(lit(0), col("parts") - 1)))
    partition_id = pmod(col("bucket") + col("part"), lit(buckets)).cast("int")
    cogrouped = GroupedData.cogroup(
        *(
            repartition_and_group(df.withColumn("task", partition_id), "task", "bucket")
            for df in (strips, shared)
        )
    )
    schema = _packed_schema("doc_id", "size", "column", "frequency")
    shared_entries = cogrouped.applyInArrow(
        lambda strip, frequencies: apply_and_release_memory(
            _filter_shared_entries, strip, frequencies, buckets
        ),
        schema,
    )
    return repartition_and_group(shared_entries, "bucket").applyInArrow(
        lambda table: apply_and_release_memory(_extract_prefixes, table, threshold),
        "doc_id bigint, size bigint, column bigint, reach bigint",
    )


def _count_columns(_: np.ndarray, sets: list[np.ndarray], buckets: int) -> pa.Table:
    shingles, frequency = np.unique(np.concatenate(sets), return_counts=True)
    return _pack(_hash_to_bucket(shingles, buckets), code=shingles, frequency=frequency)


def _find_shared_columns(counts: pa.Table) -> pa.Table:
    """Return one row with the bucket's sorted columns that occur more than once, and its total entry count."""
    packed_counts = np.sort(
        _unpack(counts, "code").astype(np.uint64) << 32
        | _unpack(counts, "frequency").astype(np.uint64)
    )
    code = (packed_counts >> 32).astype(np.uint32)
    starts = run_starts(code)
    frequency = np.add.reduceat(packed_counts & 0xFFFFFFFF, starts)
    is_shared = frequency > 1
    return pa.table(
        {
            "bucket": counts["bucket"][:1],
            "code": [code[starts[is_shared]].tobytes()],
            "frequency": [
                zstandard.compress(
                    np.minimum(frequency[is_shared], _MAX_FREQUENCY)
                    .astype(np.int32)
                    .data
                )
            ],
            "entries": [int(frequency.sum())],
        }
    )


def _bucket_entries(ids: np.ndarray, sets: list[np.ndarray], buckets: int) -> pa.Table:
    shingles = np.concatenate(sets)
    sizes = np.array([len(shingle_set) for shingle_set in sets], np.int32)
    entries = {
        "doc_id": np.repeat(ids, sizes),
        "size": np.repeat(sizes, sizes),
        "code": shingles,
    }
    return _pack(_hash_to_bucket(shingles, buckets), **entries)


def _filter_shared_entries(strip: pa.Table, shared: pa.Table, buckets: int) -> pa.Table:
    """Keep the entries in shared columns, attach their frequencies and rebucket them by document id."""
    code = _unpack(strip, "code")
    shared_index = (
        pc.index_in(code, value_set=pa.array(_unpack(shared, "code")))
        .fill_null(-1)
        .to_numpy()
    )
    is_shared = shared_index >= 0
    doc_id = _unpack(strip, "doc_id")[is_shared]
    return _pack(
        _hash_to_bucket(doc_id.view(np.uint64) * HASH_MULTIPLIER, buckets),
        doc_id=doc_id,
        size=_unpack(strip, "size")[is_shared],
        column=code[is_shared].astype(np.int64) | shared["bucket"][0].as_py() << 32,
        frequency=_unpack(shared, "frequency")[shared_index[is_shared]],
    )


def _extract_prefixes(entries: pa.Table, threshold: Fraction) -> pa.Table:
    """Return each set's shared prefix entries. Unique shingles sort first, so they never affect the overlap bound."""
    doc_id, size, column, frequency = (
        _unpack(entries, name) for name in ("doc_id", "size", "column", "frequency")
    )
    order = np.lexsort((column, frequency, doc_id))[::-1]
    doc_id = doc_id[order]
    size = size[order].astype(np.int64)
    column = column[order]
    starts = run_starts(doc_id)
    max_overlap = concat_ranges(
        np.ones_like(starts), np.diff(starts, append=len(doc_id))
    )

    numerator, denominator = threshold.as_integer_ratio()
    in_prefix = max_overlap * denominator >= size * numerator
    max_match_size = (
        max_overlap[in_prefix] * (numerator + denominator) // numerator
        - size[in_prefix]
    )
    return pa.table(
        {
            "doc_id": doc_id[in_prefix],
            "size": size[in_prefix],
            "column": column[in_prefix],
            "reach": max_match_size,
        }
    )


def _hash_to_bucket(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Map hashes to buckets by their upper 32 bits. The lower 32 bits are the code within the bucket."""
    return (((hashes >> 32) * np.uint64(buckets)) >> 32).astype(
        np.min_scalar_type(buckets)
    )


def _packed_schema(*names: str) -> str:
    return ", ".join(["bucket int", *(f"{name} binary" for name in names)])


def _pack(bucket: np.ndarray, **arrays: np.ndarray) -> pa.Table:
    """Serialise the arrays into one row per bucket, with one binary column per array."""
    order = np.argsort(bucket, kind="stable")
    starts = run_starts(bucket[order])
    columns = {"bucket": pa.array(bucket[order[starts]].astype(np.int32))}
    compressor = zstandard.ZstdCompressor(level=1)
    for name, values in arrays.items():
        chunks = np.split(
            values.astype(_FIELD_DTYPES[name], copy=False)[order], starts
        )[1:]
        encode = compressor.compress if name in _COMPRESSED_FIELDS else bytes
        columns[name] = pa.array([encode(chunk.data) for chunk in chunks], pa.binary())
    return pa.table(columns)


def _unpack(packed: pa.Table, name: str) -> np.ndarray:
    chunks = packed[name].to_pylist()
    if name in _COMPRESSED_FIELDS:
        chunks = map(zstandard.ZstdDecompressor().decompress, chunks)
    return np.frombuffer(b"".join(chunks), _FIELD_DTYPES[name])

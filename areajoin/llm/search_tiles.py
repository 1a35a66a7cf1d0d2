"""Distributed vector search: cross join query batches with index shards, in tiles of bounded size.

Neither side is broadcast, since both grow with the data. Shards and batches are hash-partitioned by id, or by a
short range of ids, so duplicate vectors are spread across all of them.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from areajoin.llm.batches import flatten_lists
from areajoin.plans.expressions import column
from areajoin.plans.joins import measure
from areajoin.plans.partitions import default_parallelism
from areajoin.plans.workers import pickle_module_by_value

pickle_module_by_value(__name__)


@dataclass(frozen=True)
class TileShape:
    """Approximate number of rows and queries that a task holds in memory at a time."""

    rows: int = 16384
    queries: int = 2048

    def __post_init__(self):
        if min(self.rows, self.queries) < 1:
            raise ValueError("A tile needs at least one row and one query")


class Vectors(NamedTuple):
    """Vector ids in ascending order, with one matrix row per id."""

    ids: np.ndarray
    matrix: np.ndarray


class Matches(NamedTuple):
    query_id: np.ndarray
    vec_id: np.ndarray
    score: np.ndarray


def filter_finite_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    """Select ``id`` and ``vector``, dropping rows where either is null or a component is null or non-finite."""

    def is_finite(component: Column) -> Column:
        return F.abs(component.cast("double")) < math.inf

    vectors_df = df.select(
        column(id_column).cast("bigint").alias("id"),
        column(vector_column).alias("vector"),
    )
    return vectors_df.filter(col("id").isNotNull() & forall("vector", is_finite))


def search_tiles(
    queries_df: DataFrame,
    corpus_df: DataFrame,
    search_fn: Callable[[Vectors, Vectors], Matches],
    score_type: str,
    k: int,
    shape: TileShape,
    run: int = 1,
) -> DataFrame:
    """Run ``search_fn`` on every tile and return the top ``k`` matches per query.

    Both inputs have ``id`` and ``vector``; the output has ``query_id``, ``rank``, ``vec_id`` and ``score``.
    Inputs are deduplicated by id, keeping the greatest vector, and short vectors are zero-padded. Each range of
    ``run`` consecutive ids is assigned to a single shard.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries, corpus = (
        measure(
            df.groupBy("id").agg(F.max("vector").alias("vector")),
            width=F.max(size("vector")),
        )
        for df in (queries_df, corpus_df)
    )
    dim = max(queries.stats.width or 1, corpus.stats.width or 1)
    n_batches = math.ceil(queries.count / shape.queries) or 1
    n_shards = math.ceil(corpus.count / shape.rows) or 1
    # Tiles are compute-heavy for their size, so set the task count explicitly instead of relying on AQE.
    n_tasks = 4 * min(
        n_batches * n_shards, 4 * default_parallelism(corpus_df.sparkSession)
    )

    def group_by_tile(
        df: DataFrame, key: Column, bucket: str, n_buckets: int, salt: str, n_salts: int
    ) -> GroupedData:
        bucketed_df = df.withColumn(
            bucket, pmod(xxhash64(key), lit(n_buckets)).cast("int")
        )
        replicated_df = bucketed_df.withColumn(
            salt, explode(sequence(lit(0), lit(n_salts - 1)))
        )
        return replicated_df.repartition(n_tasks, "batch", "shard").groupBy(
            "batch", "shard"
        )

    def search_tile(batch: pa.Table, shard: pa.Table) -> pa.Table:
        return pa.table(
            search_fn(_as_vectors(batch, dim), _as_vectors(shard, dim))._asdict()
        )

    schema = f"query_id bigint, vec_id bigint, score {score_type}"
    if queries.count and corpus.count:
        query_groups = group_by_tile(
            queries.rows, col("id"), "batch", n_batches, "shard", n_shards
        )
        corpus_groups = group_by_tile(
            corpus.rows, expr(f"id div {run}"), "shard", n_shards, "batch", n_batches
        )
        matches_df = query_groups.cogroup(corpus_groups).applyInArrow(
            search_tile, schema
        )
    else:
        matches_df = corpus_df.sparkSession.createDataFrame([], schema)
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches_df.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _as_vectors(table: pa.Table, dim: int) -> Vectors:
    table = table.sort_by("id")
    values, lengths = flatten_lists(table["vector"])
    matrix = np.zeros((len(lengths), dim), values.dtype)
    matrix[np.arange(dim) < lengths[:, None]] = values
    return Vectors(table["id"].to_numpy(), matrix)

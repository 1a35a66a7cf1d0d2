"""Exact top-k by inner product, with block-max pruning (Mallia, Suel and Tonellotto, SIGIR 2024).

Each shard's documents are split into blocks of consecutive ids. A block stores each term's maximum and minimum
weight, which combine with a query's weights to give an upper bound on its scores. A query scores blocks through
their forward index in descending order of upper bound, and stops once the bound falls below its k-th best score.
"""

import math
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import floor, transform

from areajoin.llm.batches import run_starts
from areajoin.llm.search_tiles import (
    Matches,
    TileShape,
    Vectors,
    filter_finite_vectors,
    search_tiles,
)
from areajoin.plans.workers import pickle_module_by_value

pickle_module_by_value(__name__)

_LOWEST, _HIGHEST = -(2**63), 2**63 - 1
# Contiguous id ranges per shard: enough to balance the shards, but few enough that a range spans several blocks.
# If ids were hashed individually, more shards would spread a block's ids further apart and loosen its bounds.
_SEGMENTS_PER_SHARD = 64


def top_k_inner_products(
    queries: DataFrame,
    docs: DataFrame,
    k: int,
    *,
    id_column: str = "vec_id",
    vector: str = "embedding",
    scale: float = 1.0,
    skip_own: bool = True,
    block_size: int = 32,
    tile: TileShape = TileShape(),
) -> DataFrame:
    """Return the top ``k`` documents per query as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Each component ``x`` is quantized to ``floor(scale * x)``, and scores are exact inner products of the quantized
    vectors; values are clamped to the ``bigint`` range. ``skip_own`` excludes the document with the query's id.
    Ties are broken by lowest id, and all documents are returned if there are fewer than ``k``.

    Rows with a null id or vector, or with a null or non-finite component, are dropped. Short vectors are
    zero-padded, rows are deduplicated by id, and other columns are ignored. The result is empty if either input is.
    """
    if block_size < 1:
        raise ValueError("block_size must be at least 1")
    quantized = transform(
        "vector", lambda component: floor(component.cast("double") * scale)
    )
    inputs = (
        filter_finite_vectors(df, id_column, vector).withColumn("vector", quantized)
        for df in (queries, docs)
    )
    search_fn = partial(_search_tile, k=k, block_size=block_size, skip_own=skip_own)
    return search_tiles(
        *inputs,
        search_fn,
        "bigint",
        k,
        tile,
        run=math.ceil(tile.rows / _SEGMENTS_PER_SHARD),
    )


def _search_tile(
    queries: Vectors, docs: Vectors, k: int, block_size: int, skip_own: bool
) -> Matches:
    return BlockIndex(docs, block_size).search(queries, k, skip_own)


class BlockIndex:
    """Block-max index over a shard's documents. ``blocks_scored`` counts the unpruned (query, block) pairs."""

    def __init__(self, docs: Vectors, block_size: int):
        self.ids, self.block_size = docs.ids, block_size
        starts = np.arange(0, len(docs.ids), block_size)
        self.forward = np.split(docs.matrix, starts[1:])
        self.extremes = np.hstack(
            [
                np.maximum.reduceat(docs.matrix, starts),
                np.minimum.reduceat(docs.matrix, starts),
            ]
        )
        self.blocks_scored = 0

    def search(self, queries: Vectors, k: int, skip_own: bool) -> Matches:
        """Find the top ``k`` for all queries in rounds of doubling size, scoring a block for many queries at once."""
        # A negative query weight contributes most when paired with the block's minimum.
        bounds = _exact_inner_products(
            np.hstack([np.maximum(queries.matrix, 0), np.minimum(queries.matrix, 0)]),
            self.extremes,
        )
        block_order = np.argsort(~bounds, axis=1, kind="stable")
        best = _BestSoFar(len(queries.ids), min(k, len(self.ids)), vacant=len(self.ids))

        start = 0
        stop = math.ceil((k + 1) / self.block_size)
        while start < len(self.forward):
            round_blocks = block_order[:, start:stop]
            query_idx, offset = np.nonzero(
                np.take_along_axis(bounds, round_blocks, axis=1) >= best.scores[:, -1:]
            )
            if not len(query_idx):
                break
            best.merge(
                self._score_blocks(
                    queries, query_idx, round_blocks[query_idx, offset], best, skip_own
                )
            )
            start, stop = stop, 2 * stop

        query_idx, rank = np.nonzero(best.docs < len(self.ids))
        return Matches(
            queries.ids[query_idx],
            self.ids[best.docs[query_idx, rank]],
            best.scores[query_idx, rank],
        )

    def _score_blocks(
        self,
        queries: Vectors,
        query_idx: np.ndarray,
        block_idx: np.ndarray,
        best: "_BestSoFar",
        skip_own: bool,
    ) -> list[tuple[np.ndarray, ...]]:
        """Score (query, block) pairs and return the (query, document, score) candidates that beat the k-th best."""
        self.blocks_scored += len(block_idx)
        order = np.argsort(block_idx, kind="stable")
        starts = run_starts(block_idx[order])
        candidates = []
        for block, query_rows in zip(
            block_idx[order][starts],
            np.split(query_idx[order], starts[1:]),
            strict=True,
        ):
            scores = _exact_inner_products(
                queries.matrix[query_rows], self.forward[block]
            )
            docs = block * self.block_size + np.arange(scores.shape[1])
            kth_score = best.scores[query_rows, -1:]
            kth_doc = best.docs[query_rows, -1:]
            is_candidate = (scores > kth_score) | (
                (scores == kth_score) & (docs < kth_doc)
            )
            if skip_own:
                is_candidate &= queries.ids[query_rows, None] != self.ids[docs]
            row, col = np.nonzero(is_candidate)
            candidates.append((query_rows[row], docs[col], scores[row, col]))
        return candidates


class _BestSoFar:
    """Running top-k ``docs`` and ``scores`` per query, best first. The ``vacant`` sentinel ranks below any document."""

    def __init__(self, queries: int, k: int, vacant: int):
        self.docs = np.full((queries, k), vacant)
        self.scores = np.full((queries, k), _LOWEST)

    def merge(self, candidates: list[tuple[np.ndarray, ...]]) -> None:
        n_queries, k = self.docs.shape
        current = (
            np.repeat(np.arange(n_queries), k),
            self.docs.ravel(),
            self.scores.ravel(),
        )
        query_idx, docs, scores = map(
            np.concatenate, zip(current, *candidates, strict=True)
        )
        order = np.lexsort((docs, ~scores, query_idx))
        top_idx = order[run_starts(query_idx[order])[:, None] + np.arange(k)]
        self.docs, self.scores = docs[top_idx], scores[top_idx]


def _exact_inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute exact pairwise inner products of rows, using doubles when lossless and Python integers otherwise."""
    left_float = left.astype(float)
    right_float = right.astype(float)
    if np.abs(left_float).max() * np.abs(right_float).max() * left.shape[1] < 2**52:
        return (left_float @ right_float.T).astype(np.int64)
    return np.clip(
        left.astype(object) @ right.astype(object).T, _LOWEST, _HIGHEST
    ).astype(np.int64)

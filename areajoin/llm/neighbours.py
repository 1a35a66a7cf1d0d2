"""Approximate nearest neighbour search by collision counting (Huang et al., "Query-aware LSH", VLDB 2015).

A shard's unit vectors are projected onto random directions, with one sorted array per projection. A vector collides
with a query if it falls in a window centred on the query's projected value. Widening the windows replaces rehashing
at a larger radius (virtual rehashing). Exact cosine similarity is computed only for vectors with enough collisions.
"""

import math
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exists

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

# Radii are Euclidean distances between unit vectors, so a radius of 2 covers all vectors.
_FIRST_RADIUS, _WIDEST_RADIUS = 1 / 8, 2.0
_MAX_PROJECTIONS = 1000
_PAGES_PER_PROJECTION = 128


@dataclass(frozen=True)
class CollisionHashingConfig:
    """LSH settings. ``lines`` is the number of random projections; more projections mean fewer candidates to verify.

    ``miss_rate`` bounds the false negative probability for a vector exactly at the search radius. Closer vectors are
    missed far less often: on random vectors, the worst case, the defaults give about 98% recall.
    """

    lines: int = 128
    miss_rate: float = 0.15
    seed: int = 0

    def __post_init__(self):
        if not (1 <= self.lines <= _MAX_PROJECTIONS and 0 < self.miss_rate < 1):
            raise ValueError(
                f"lines must lie between 1 and {_MAX_PROJECTIONS}, and miss_rate between 0 and 1"
            )

    @property
    def threshold(self) -> int:
        """The number of collisions at which a vector becomes a candidate.

        A window extends one radius to each side, which is one standard deviation for a vector at that distance.
        """
        p, n = math.erf(1 / math.sqrt(2)), self.lines
        binomial_pmf = (
            math.comb(n, count) * p**count * (1 - p) ** (n - count)
            for count in range(n + 1)
        )
        return sum(cdf <= self.miss_rate for cdf in accumulate(binomial_pmf))


def nearest_by_cosine(
    queries: DataFrame,
    rows: DataFrame,
    k: int,
    *,
    id_column: str = "vec_id",
    vector: str = "embedding",
    skip_own: bool = True,
    hashing: CollisionHashingConfig = CollisionHashingConfig(),
    tile: TileShape = TileShape(rows=8192, queries=1024),
) -> DataFrame:
    """Return each query's approximate ``k`` nearest rows as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    All rows are indexed and the candidate count is not capped. The score is the cosine similarity of the original
    vectors in double precision. ``skip_own`` excludes the row with the same id as the query. Ties are broken by lowest
    id, and all rows are returned if there are fewer than ``k``.

    Rows with a null id, a null, empty or zero vector, or a null or non-finite component are dropped. Shorter vectors
    are zero-padded. Duplicate ids count once, other columns are ignored, and the result is empty if either input is.
    """

    def filter_valid_vectors(df: DataFrame) -> DataFrame:
        vectors = filter_finite_vectors(df, id_column, vector).withColumn(
            "vector", col("vector").cast("array<double>")
        )
        return vectors.filter(exists("vector", lambda component: component != 0))

    search = partial(_search_tile, k=k, hashing=hashing, skip_own=skip_own)
    return search_tiles(
        filter_valid_vectors(queries),
        filter_valid_vectors(rows),
        search,
        "double",
        k,
        tile,
    )


def _search_tile(
    queries: Vectors,
    rows: Vectors,
    k: int,
    hashing: CollisionHashingConfig,
    skip_own: bool,
) -> Matches:
    index = CollisionIndex(rows.matrix, hashing)
    matches = []
    for query_id, query in zip(queries.ids, queries.matrix, strict=True):
        nearest, scores = index.search(
            query, k, excluded=(rows.ids == query_id) & skip_own
        )
        matches.append((np.full(len(nearest), query_id), rows.ids[nearest], scores))
    return Matches(*map(np.concatenate, zip(*matches, strict=True)))


class CollisionIndex:
    """An LSH index over a shard's sorted projections. ``verified`` counts exact cosine computations across searches.

    Each sorted array is split into pages, and a window includes every page it overlaps. Each page stores a prefix
    bitmap of the preceding rows, so the rows in a window of any width are the XOR of two bitmaps.
    """

    def __init__(self, matrix: np.ndarray, hashing: CollisionHashingConfig):
        self.vectors = _rescale_vectors(matrix)
        self.norms = np.sqrt(_dot(self.vectors, self.vectors))
        self.lines = _random_projections(hashing.lines, matrix.shape[1], hashing.seed)
        self.threshold = hashing.threshold
        self.verified = 0

        projections = self.lines @ (self.vectors / self.norms[:, None]).T
        order = np.argsort(projections, axis=1)
        # Offset the sorted arrays into disjoint ranges, so one binary search handles the windows of all projections.
        spacing = 2 * (np.linalg.norm(self.lines, axis=1).max() + _WIDEST_RADIUS)
        self.shifts = np.arange(hashing.lines) * spacing
        positions = (
            np.take_along_axis(projections, order, axis=1) + self.shifts[:, None]
        )
        page_by_rank = np.arange(len(matrix)) // math.ceil(
            len(matrix) / _PAGES_PER_PROJECTION
        )
        starts = run_starts(page_by_rank)
        self.page_lows = positions[:, starts].ravel()
        self.page_highs = np.maximum.reduceat(positions, starts, axis=1).ravel()
        self.rows_before = _prefix_xor_bitmaps(order, page_by_rank)

    def search(
        self, query: np.ndarray, k: int, excluded: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the nearest row indices and cosine scores, doubling the radius until it covers ``k`` verified rows."""
        query = _rescale_vectors(query)
        norm = np.sqrt(_dot(query, query))
        centres = self.lines @ (query / norm)
        visited = np.flatnonzero(excluded)
        nearest = np.empty(0, np.int64)
        scores = np.empty(0)

        radius = _FIRST_RADIUS
        while True:
            collisions = self.collisions(centres, radius)
            collisions[visited] = -1

            # Verify the top k rows by collision count even below the threshold, as their distances bound the radius.
            kth_collisions = np.partition(collisions, -min(k, len(collisions)))[
                -min(k, len(collisions))
            ]
            min_collisions = (
                min(self.threshold, max(kth_collisions, 1))
                if radius < _WIDEST_RADIUS
                else 0
            )
            candidates = np.flatnonzero(collisions >= min_collisions)
            visited = np.concatenate([visited, candidates])
            self.verified += len(candidates)
            cosines = _dot(self.vectors[candidates], query) / (
                self.norms[candidates] * norm
            )

            nearest = np.concatenate([nearest, candidates])
            scores = np.concatenate([scores, cosines])
            top_k = np.lexsort((nearest, -scores))[:k]
            nearest, scores = nearest[top_k], scores[top_k]
            kth_distance = (
                math.sqrt(2 - 2 * min(max(scores[-1], -1), 1))
                if len(top_k) == k
                else _WIDEST_RADIUS
            )
            if kth_distance <= radius:
                return nearest, scores
            radius = min(2 * radius, kth_distance)

    def collisions(self, centres: np.ndarray, radius: float) -> np.ndarray:
        """Count, for each row, the projections on which it falls in the window around that projection's centre."""
        start_pages = np.searchsorted(
            self.page_highs, centres + self.shifts - radius, "left"
        )
        stop_pages = np.searchsorted(
            self.page_lows, centres + self.shifts + radius, "right"
        )
        in_window = np.unpackbits(
            self.rows_before[start_pages] ^ self.rows_before[stop_pages],
            axis=1,
            count=len(self.vectors),
        )
        return in_window.sum(axis=0, dtype=np.min_scalar_type(len(self.lines))).astype(
            np.int32
        )


def _prefix_xor_bitmaps(order: np.ndarray, page_by_rank: np.ndarray) -> np.ndarray:
    """Return the exclusive prefix XOR of the page bitmaps across all projections, followed by the total."""
    num_pages = page_by_rank[-1] + 1
    words = np.zeros(
        (len(order) * num_pages + 1, math.ceil(len(page_by_rank) / 64)), np.uint64
    )
    bitmaps = words.view(np.uint8)
    for projection, rows in enumerate(order):
        page_slice = slice(projection * num_pages, (projection + 1) * num_pages + 1)
        byte_offsets = (page_by_rank + 1) * bitmaps.shape[1] + (rows >> 3)
        np.add.at(
            bitmaps[page_slice].ravel(),
            byte_offsets,
            (0x80 >> (rows & 7)).astype(np.uint8),
        )
        words[page_slice] = np.bitwise_xor.accumulate(words[page_slice])
    return bitmaps


def _random_projections(count: int, dim: int, seed: int) -> np.ndarray:
    """Generate Gaussian projections, orthogonalised in blocks to reduce the variance of the collision counts."""
    rng = np.random.default_rng(seed)
    blocks = [
        rng.standard_normal((dim, min(dim, count)))
        for _ in range(math.ceil(count / dim))
    ]
    directions = np.vstack([np.linalg.qr(block).Q.T for block in blocks])[:count]
    return directions * np.sqrt(rng.chisquare(dim, (count, 1)))


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale by a power of two to avoid overflow and underflow when squaring. Cosine similarity is unaffected."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=-1, keepdims=True))[1])


def _dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute dot products by summing left to right, so identical vectors tie exactly regardless of position."""
    return np.cumsum(left * right, axis=-1)[..., -1]

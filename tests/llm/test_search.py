"""Tests comparing exact top-k and approximate nearest neighbour search with brute-force results."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from areajoin.llm import top_k
from areajoin.llm.neighbours import (
    CollisionHashingConfig,
    CollisionIndex,
    nearest_by_cosine,
)
from areajoin.llm.search_tiles import TileShape, Vectors
from areajoin.llm.top_k import BlockIndex, top_k_inner_products
from tests.comparing import collect_rows
from tests.llm.corpus import table

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"
INVALID_VECTORS = [
    (90, None),
    (91, [1.0, None]),
    (92, [math.nan, 1.0]),
    (93, [1.0, -math.inf]),
    (None, [1.0, 1.0]),
]


def best(scores: np.ndarray, query_ids: range, k: int) -> list[tuple]:
    return [
        (query_id, rank, vec_id, scores[query_id, vec_id])
        for query_id in query_ids
        for rank, vec_id in enumerate(
            [
                vec_id
                for vec_id in np.argsort(-scores[query_id], kind="stable")
                if vec_id != query_id
            ][:k],
            1,
        )
    ]


def vectors_with_duplicates(seed: int, shape: tuple[int, int]) -> np.ndarray:
    """Return a random matrix in which every third row is identical."""
    matrix = np.random.default_rng(seed).standard_normal(shape)
    matrix[::3] = matrix[0]
    return matrix


def test_top_k_matches_brute_force_across_tiles_with_many_ties(spark):
    matrix = vectors_with_duplicates(4, (400, 5))
    vectors_df = table(spark, list(enumerate(matrix.tolist())), VECTORS_SCHEMA)
    quantized = np.floor(2 * matrix).astype(int)
    result_df = top_k_inner_products(
        vectors_df.filter("vec_id % 10 = 0"),
        vectors_df,
        7,
        scale=2,
        block_size=4,
        tile=TileShape(90, 15),
    )
    assert sorted(collect_rows(result_df)) == best(
        quantized @ quantized.T, range(0, 400, 10), 7
    )


def test_bounds_prune_most_blocks_when_vectors_are_clustered_by_id():
    rng = np.random.default_rng(5)
    matrix = np.repeat(rng.integers(-50, 50, (64, 16)), 32, axis=0) + rng.integers(
        -3, 4, (2048, 16)
    )
    index = BlockIndex(Vectors(np.arange(2048), matrix), 16)
    query_ids = range(0, 2048, 100)
    actual = index.search(
        Vectors(np.array(query_ids), matrix[query_ids]), 5, skip_own=True
    )
    assert list(zip(*actual, strict=True)) == [
        (query_id, *hit) for query_id, _, *hit in best(matrix @ matrix.T, query_ids, 5)
    ]
    assert index.blocks_scored < 0.1 * len(query_ids) * 128


def test_bounds_prune_most_blocks_across_many_shards(spark, monkeypatch):
    rng = np.random.default_rng(8)
    blocks_scored = spark.sparkContext.accumulator(0)
    matrix = np.repeat(rng.integers(-50, 50, (512, 16)), 16, axis=0) + rng.integers(
        -3, 4, (8192, 16)
    )

    def search_tile_spy(queries, docs, k, block_size, skip_own):
        index = BlockIndex(docs, block_size)
        hits = index.search(queries, k, skip_own)
        blocks_scored.add(index.blocks_scored)
        return hits

    monkeypatch.setattr(top_k, "_search_tile", search_tile_spy)
    vectors_df = table(
        spark, list(enumerate(matrix.astype(float).tolist())), VECTORS_SCHEMA
    )
    query_ids = range(0, 400, 20)
    queries_df = vectors_df.filter(col("vec_id").isin(*query_ids))
    result_df = top_k_inner_products(
        queries_df, vectors_df, 5, block_size=8, tile=TileShape(rows=1024)
    )
    assert sorted(collect_rows(result_df)) == best(
        matrix[:400] @ matrix.T, query_ids, 5
    )
    assert 0 < blocks_scored.value < 0.1 * len(query_ids) * 1024


def test_top_k_handles_edge_case_vectors(spark):
    large_value = 2.0**31 + 1
    valid_rows = [
        (1, [large_value, -0.5]),
        (1, [large_value, -0.5]),
        (2, [large_value]),
        (3, []),
        (4, [1e300, 0.0]),
    ]
    vectors_df = table(spark, valid_rows + INVALID_VECTORS, VECTORS_SCHEMA).withColumns(
        {"score": lit("mine"), "id": lit(0)}
    )
    result_df = top_k_inner_products(
        vectors_df.filter("vec_id = 1 OR vec_id >= 90"), vectors_df, 9
    )
    assert sorted(collect_rows(result_df)) == [
        (1, 1, 4, 2**63 - 1),
        (1, 2, 2, (2**31 + 1) ** 2),
        (1, 3, 3, 0),
    ]


def test_neighbours_have_exact_scores_and_at_least_90_percent_recall(spark):
    matrix = vectors_with_duplicates(6, (1500, 48)) * 7
    normalized = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    cosines = np.round(normalized @ normalized.T, 13)
    vectors_df = table(spark, list(enumerate(matrix.tolist())), VECTORS_SCHEMA)
    actual = sorted(
        collect_rows(
            nearest_by_cosine(
                vectors_df.filter("vec_id % 10 = 0"),
                vectors_df,
                5,
                tile=TileShape(800, 80),
            )
        )
    )
    expected = best(cosines, range(0, 1500, 10), 5)
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [cosines[query_id, vec_id] for query_id, _, vec_id, _ in actual], abs=1e-12
    )
    assert [row[:3] for row in actual if row[0] % 3 == 0] == [
        row[:3] for row in expected if row[0] % 3 == 0
    ]
    actual_pairs, expected_pairs = (
        {(query_id, vec_id) for query_id, _, vec_id, _ in rows if query_id % 3}
        for rows in (actual, expected)
    )
    assert len(actual_pairs & expected_pairs) >= 0.9 * len(expected_pairs)


def test_collision_index_prunes_most_candidates_before_verification():
    rng = np.random.default_rng(7)
    matrix = np.repeat(
        rng.standard_normal((200, 32)), 10, axis=0
    ) + 0.2 * rng.standard_normal((2000, 32))
    index = CollisionIndex(matrix, CollisionHashingConfig())
    for query_id in range(0, 2000, 100):
        neighbour_ids, _ = index.search(
            matrix[query_id], 5, np.arange(2000) == query_id
        )
        assert set(neighbour_ids // 10) == {query_id // 10}
    assert index.verified < 0.01 * 20 * 2000


@pytest.mark.parametrize("size", [1, 65, 128, 700])
@pytest.mark.parametrize("radius", [0.01, 0.5, 2.0])
def test_collision_windows_cover_radius_and_overcount_by_at_most_two_partial_pages(
    size, radius
):
    query, *vectors = np.random.default_rng(size).standard_normal((size + 1, 8))
    index = CollisionIndex(np.array(vectors), CollisionHashingConfig(lines=300))
    centres = index.lines @ (query / np.linalg.norm(query))
    exact_counts = [
        (
            np.abs(index.lines @ (vector / np.linalg.norm(vector)) - centres) <= radius
        ).sum()
        for vector in vectors
    ]
    overcounts = index.collisions(centres, radius) - exact_counts
    assert overcounts.min() >= 0 and overcounts.sum() <= 300 * 2 * (
        math.ceil(size / 128) - 1
    )


def test_nearest_by_cosine_handles_edge_case_vectors(spark):
    valid_rows = [
        (1, [3.0, 4.0]),
        (2, [-3e200, -4e200]),
        (3, [1e-200]),
        (3, [1e-200]),
        (4, [0.0, 0.0]),
        (5, []),
    ]
    vectors_df = table(spark, valid_rows + INVALID_VECTORS, VECTORS_SCHEMA).withColumns(
        {"rank": lit("mine"), "vector": lit(0)}
    )
    actual = sorted(
        collect_rows(
            nearest_by_cosine(vectors_df.filter("vec_id NOT IN (2, 3)"), vectors_df, 5)
        )
    )
    assert actual == [(1, 1, 3, pytest.approx(0.6)), (1, 2, 2, pytest.approx(-1))]


@pytest.mark.parametrize("search", [top_k_inner_products, nearest_by_cosine])
def test_returns_no_matches_without_candidates(spark, search):
    single_df = table(spark, [(1, [1.0])], VECTORS_SCHEMA)
    empty_df = table(spark, [], VECTORS_SCHEMA)
    assert (
        search(single_df, single_df, 3).isEmpty()
        and search(single_df, empty_df, 3).isEmpty()
    )
    assert collect_rows(search(single_df, single_df, 3, skip_own=False)) == [
        (1, 1, 1, 1)
    ]

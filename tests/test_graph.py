import random

import numpy as np
import pytest

from areajoin.operators.graph import connected_components, page_rank, propagate_labels
from areajoin.operators.patches import label_patches
from tests import brute
from tests.comparing import assert_same_rows, collect_rows

LINKS_SCHEMA = "src bigint, dst bigint"


def test_connected_components_of_chain_star_and_sparse_graphs(any_session):
    rng = random.Random(31)
    chain = rng.sample(range(-150, 150), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((1000, neighbor) for neighbor in range(900, 1100)),
        (5000, 5000),
    ]
    edges += [
        (rng.randrange(2000, 2200), rng.randrange(2000, 2200)) for _ in range(90)
    ] * 2
    result_df = connected_components(any_session.createDataFrame(edges, LINKS_SCHEMA))
    assert_same_rows(collect_rows(result_df), list(brute.components(edges).items()))


def test_labels_propagate_from_nearest_labelled_nodes(any_session):
    rng = random.Random(32)
    edges = [(rng.randrange(40), rng.randrange(40)) for _ in range(70)]
    seed_labels = {0: 9, 1: -4, 2: 2**60 + 1, 3: 9}
    visited, hops = {node: (label, 0) for node, label in seed_labels.items()}, 0
    while candidates := [
        (visited[src][0], dst)
        for src, dst in edges
        if src in visited and dst not in visited
    ]:
        hops += 1
        visited |= {
            node: (label, hops) for label, node in sorted(candidates, reverse=True)
        }
    nodes_df = any_session.createDataFrame(
        [(node, seed_labels.get(node)) for node in range(42)],
        "node bigint, label bigint",
    )
    result_df = propagate_labels(
        any_session.createDataFrame(edges, LINKS_SCHEMA), nodes_df
    )
    assert_same_rows(
        collect_rows(result_df),
        [(node, *visited.get(node, (None, None))) for node in range(42)],
    )


def test_label_propagates_to_end_of_long_chain(spark):
    edges_df = spark.range(25).selectExpr("id AS src", "id + 1 AS dst")
    result_df = propagate_labels(
        edges_df,
        spark.range(26).selectExpr("id AS node", "IF(id = 0, 7L, NULL) AS label"),
    )
    assert sorted(collect_rows(result_df)) == [(node, 7, node) for node in range(26)]


def test_page_rank_matches_exact_solution(any_session):
    rng = random.Random(33)
    num_nodes = 16
    damping = 0.85
    weights = {
        (rng.randrange(12), target % num_nodes): rng.randint(1, 9)
        for target in range(2 * num_nodes)
    }
    adjacency = np.zeros((num_nodes, num_nodes))
    for (src, dst), weight in weights.items():
        adjacency[dst, src] = weight
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    expected = np.linalg.solve(
        np.eye(num_nodes) - damping * adjacency / adjacency.sum(axis=0),
        np.full(num_nodes, (1 - damping) / num_nodes),
    )
    edges_df = any_session.createDataFrame(
        [(*edge, weight) for edge, weight in weights.items()],
        f"{LINKS_SCHEMA}, weight long",
    )
    assert dict(collect_rows(page_rank(edges_df))) == pytest.approx(
        dict(enumerate(expected)), rel=1e-4
    )


def test_diagonally_adjacent_cells_form_one_patch(spark):
    patches = [{(-1, -1), (0, 0), (1, -1), (1, -2)}, {(3, 0)}, {(0, 2), (-1, 3)}]
    cells_df = spark.createDataFrame(
        [cell for patch in patches for cell in patch], "cell_x bigint, cell_y bigint"
    )
    patch_by_cell = {
        (x, y): patch for x, y, patch in collect_rows(label_patches(cells_df))
    }
    assert [
        {
            cell
            for cell in patch_by_cell
            if patch_by_cell[cell] == patch_by_cell[min(patch)]
        }
        for patch in patches
    ] == patches

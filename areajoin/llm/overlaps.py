"""Compute shingle overlaps for one tile of the document-by-shingle matrix multiplied by its transpose."""

from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from areajoin.llm.batches import (
    flatten_lists,
    lengths_to_offsets,
    concat_ranges,
    slices_by_cost,
)
from areajoin.plans.workers import pickle_module_by_value

pickle_module_by_value(__name__)

# Dense multiplication is cheaper for columns that contribute to more than this fraction of a tile's cells.
_DENSITY_THRESHOLD = 1 / 512
_DENSE_COLUMNS_PER_BATCH = 1024
_PRODUCTS_PER_BATCH = 2**20


class _Incidence(NamedTuple):
    """A sparse binary matrix with ``height`` rows, in coordinate (COO) format."""

    row: np.ndarray
    column: np.ndarray
    height: int

    def only(self, column_mask: np.ndarray) -> "_Incidence":
        """Select and reindex the columns in ``column_mask``, sorting the entries by column."""
        indices = np.flatnonzero(column_mask[self.column])
        indices = indices[np.argsort(self.column[indices])]
        return _Incidence(
            self.row[indices],
            lengths_to_offsets(column_mask)[self.column[indices]],
            self.height,
        )

    def dense(self, start: int, stop: int) -> np.ndarray:
        entry_slice = slice(*np.searchsorted(self.column, [start, stop]))
        matrix = np.zeros((self.height, stop - start), np.float32)
        matrix[self.row[entry_slice], self.column[entry_slice] - start] = 1
        return matrix


def link_tile(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Return each linked ``doc_id`` with its tile-local ``n_links`` and ``root``, the lowest id in its component.

    The tile's documents come from the blocks ``left`` and ``right``, which may be the same. The task never emits
    individual pairs, so a cluster of near-duplicates yields one row per document.
    """
    tile = tile.sort_by("doc_id")
    ids, copies, block = (
        tile[name].to_numpy() for name in ("doc_id", "copies", "block")
    )
    shingles, sizes = flatten_lists(tile["shingles"])
    encoded = pa.array(shingles).dictionary_encode()
    columns = encoded.indices.to_numpy()

    def build_incidence(side: str) -> tuple[np.ndarray, _Incidence]:
        in_block = block == tile[side][0].as_py()
        doc_indices = np.flatnonzero(in_block)
        rows = np.repeat(
            np.arange(len(doc_indices), dtype=np.int32), sizes[doc_indices]
        )
        return doc_indices, _Incidence(
            rows, columns[np.repeat(in_block, sizes)], len(doc_indices)
        )

    (left, left_entries), (right, right_entries) = build_incidence(
        "left"
    ), build_incidence("right")
    overlap = _count_shared_columns(
        left_entries, right_entries, len(encoded.dictionary)
    )
    # The Jaccard condition overlap / (a + b - overlap) >= numerator / denominator, solved for the overlap.
    numerator, denominator = threshold.as_integer_ratio()
    adjacency = (
        overlap * (numerator + denominator)
        >= numerator * (sizes[left, None] + sizes[right])
    ) & (left[:, None] != right)

    n_links = np.zeros(len(ids), np.int64)
    n_links[left] = adjacency @ copies[right]
    n_links[right] = copies[left] @ adjacency
    row, column = np.nonzero(adjacency)
    root = _connected_components(len(ids), left[row], right[column])
    return pa.table({"doc_id": ids, "root": ids[root], "n_links": n_links}).filter(
        n_links > 0
    )


def _count_shared_columns(
    left: _Incidence, right: _Incidence, num_columns: int
) -> np.ndarray:
    """Count the columns shared by each pair of left and right rows."""
    overlap = np.zeros((left.height, right.height), np.int64)
    right_counts = np.bincount(right.column, minlength=num_columns)
    pair_counts = np.bincount(left.column, minlength=num_columns) * right_counts
    is_dense = pair_counts > overlap.size * _DENSITY_THRESHOLD
    is_sparse = (pair_counts > 0) & ~is_dense

    dense_left = left.only(is_dense)
    dense_right = right.only(is_dense)
    num_dense_columns = int(is_dense.sum())
    for start in range(0, num_dense_columns, _DENSE_COLUMNS_PER_BATCH):
        stop = min(start + _DENSE_COLUMNS_PER_BATCH, num_dense_columns)
        overlap += (
            dense_left.dense(start, stop) @ dense_right.dense(start, stop).T
        ).astype(np.int32)

    if is_sparse.any():
        left = left.only(is_sparse)
        right = right.only(is_sparse)
        lengths = right_counts[is_sparse]
        starts = lengths_to_offsets(lengths)[left.column]
        match_counts = lengths[left.column]
        for batch in slices_by_cost(match_counts, _PRODUCTS_PER_BATCH):
            flat_indices = (
                np.repeat(left.row[batch], match_counts[batch]) * right.height
            )
            flat_indices += right.row[concat_ranges(starts[batch], match_counts[batch])]
            overlap += np.bincount(flat_indices, minlength=overlap.size).reshape(
                overlap.shape
            )
    return overlap


def _connected_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each node with the lowest index in its component, using union-find with path compression."""
    root = np.arange(num_nodes)
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while (root != root[root]).any():
            root = root[root]
        src, dst = root[src], root[dst]
        unmerged = src != dst
        src, dst = src[unmerged], dst[unmerged]
    return root

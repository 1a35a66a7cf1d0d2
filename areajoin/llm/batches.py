"""Arrow and NumPy helpers for code that runs inside Spark tasks."""

import ctypes
import sys
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from areajoin.plans.workers import pickle_module_by_value

pickle_module_by_value(__name__)

# Don't release memory after smaller groups: there are thousands, and each reuses what the previous one freed.
_LARGE_GROUP_BYTES = 2**18


def release_memory() -> None:
    """Return freed memory to the OS. Workers are reused across tasks and would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def apply_and_release_memory(
    func: Callable[..., pa.Table], group: pa.Table, *args: object
) -> pa.Table:
    """Apply ``func`` to a group, then release unused memory if the group is large."""
    result = func(group, *args)
    if group.nbytes >= _LARGE_GROUP_BYTES:
        release_memory()
    return result


def slices_by_cost(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Yield consecutive slices covering all items, each costing at most ``budget`` plus the cost of its last item."""
    cost_offsets = np.cumsum(costs, dtype=np.int64) - costs
    for start, stop in pairwise(
        [*run_starts(cost_offsets // budget).tolist(), len(costs)]
    ):
        yield slice(start, stop)


def text_slices(texts: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Yield slices of about ``target_bytes`` bytes, so memory usage does not depend on Spark's batch size."""
    return slices_by_cost(
        pc.binary_length(texts).fill_null(0).to_numpy() + 1, target_bytes
    )


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of a numeric list column and the length of each list."""
    return pc.list_flatten(lists).to_numpy(), pc.list_value_length(
        lists
    ).to_numpy().astype(np.int64)

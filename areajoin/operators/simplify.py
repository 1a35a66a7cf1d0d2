"""Ring simplification (Douglas and Peucker, 1973)."""

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

from areajoin.plans.workers import pickle_module_by_value

pickle_module_by_value(__name__)


def vertices_to_keep(ring: Column, tolerance: int) -> Column:
    """Return the sorted, 1-based indices of the vertices retained by simplification.

    Every dropped vertex is within ``tolerance`` units of the segment that replaces it.
    """

    @pandas_udf("array<int>")
    def simplify_udf(xs: pd.Series, ys: pd.Series) -> pd.Series:
        return pd.Series(
            [_simplify_vertices(x, y, tolerance) for x, y in zip(xs, ys)], dtype=object
        )

    return simplify_udf(ring["x"], ring["y"])


def _simplify_vertices(xs: np.ndarray, ys: np.ndarray, tolerance: int) -> list[int]:
    closed_ring = np.append((xs - xs[0]) + 1j * (ys - ys[0]), 0)
    # Subtract a floating-point error margin so that the tolerance also holds in exact arithmetic.
    threshold = tolerance - 1e-14 * np.abs(closed_ring).max()
    retained_indices, stack = [1], [(0, len(xs))]
    while stack:
        first, last = stack.pop()
        offsets = closed_ring[first + 1 : last] - closed_ring[first]
        chord = closed_ring[last] - closed_ring[first]
        projections = np.clip((offsets / chord).real, 0, 1) if chord else 0
        distances = np.abs(offsets - projections * chord)
        if len(offsets) and distances.max() > threshold:
            farthest = first + 1 + int(distances.argmax())
            retained_indices.append(farthest + 1)
            stack += [(first, farthest), (farthest, last)]
    return sorted(retained_indices)

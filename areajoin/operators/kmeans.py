"""K-means for many groups at once.

Each group is first aggregated to a grid of bounded size, on which good initial centres are cheap to find.
Lloyd's iterations then run on all points, for all groups in the same Spark jobs. Sums are exact, so the
result does not depend on how the rows are partitioned.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    bool_or,
    call_function,
    col,
    collect_list,
    count,
    desc,
    row_number,
    struct,
    transform,
)

from areajoin.functions.coordinates import to_double
from areajoin.functions.geometry import Box, Point, distance
from areajoin.functions.grid import floor_div
from areajoin.plans.expressions import compute_once
from areajoin.plans.joins import measure, size_aware_join
from areajoin.plans.lineage import materialize
from areajoin.plans.partitions import repartition_by_key
from areajoin.plans.workers import pickle_module_by_value

pickle_module_by_value(__name__)

_SUMMARY_CELLS_ACROSS = 400
_RESTARTS = 4
_SUMMARY_ITERATIONS = 200


def cluster(points: DataFrame, key_col: str, k: int, tolerance: int) -> DataFrame:
    """Find ``k`` centres per key, at most one per distinct position, each within ``tolerance`` units of its centroid.

    ``points`` holds the key, ``x`` and ``y``. The result has the key, ``center_x`` and ``center_y`` in units, the
    number of ``members`` and their ``squared_error`` in square degrees. No cluster is empty.
    """
    points = materialize(
        points.groupBy(key_col, "x", "y").agg(count("*").alias("weight"))
    )
    centres = _initial_centres(points, key_col, k)
    window = Window.partitionBy(key_col)
    centre = Point.named("center_")
    mean = Point.named("mean_")
    # A group with fewer than k centres splits its highest-error cluster, using the farthest member as a new centre.
    is_worst = (
        row_number().over(
            window.orderBy(desc("divisible"), desc("squared_error"), *centre)
        )
        == 1
    )
    should_split = is_worst & col("divisible") & (count("*").over(window) < k)
    while True:
        clusters = measure(
            _assign_to_centres(points, centres, key_col).withColumn(
                "splits", should_split
            ),
            unsettled=bool_or(col("splits") | (distance(centre, mean) > tolerance)),
        )
        if not clusters.stats.unsettled:
            return clusters.rows.select(key_col, *centre, "members", "squared_error")
        added_centres = clusters.rows.where("splits").select(
            key_col, "farthest.x", "farthest.y"
        )
        centres = added_centres.union(clusters.rows.select(key_col, *mean))


def _weighted_mean(axis: str) -> Column:
    return call_function(
        "div", F.sum(col(axis).cast("decimal(18,0)") * col("weight")), F.sum("weight")
    )


def _assign_to_centres(
    points: DataFrame, centres: DataFrame, key_col: str
) -> DataFrame:
    """Assign each point to its nearest centre and aggregate statistics per cluster."""
    point = Point.named()

    def with_distance(centre: Column) -> Column:
        dist = distance(point, Point.of(centre))
        return struct(
            dist.alias("gap"),
            centre["x"].alias("center_x"),
            centre["y"].alias("center_y"),
        )

    candidates = centres.groupBy(key_col).agg(
        collect_list(struct("x", "y")).alias("centres")
    )
    members = compute_once(
        size_aware_join(points, candidates, [key_col]),
        best=array_min(transform("centres", with_distance)),
    )
    squared_error = (F.pow(to_double(col("gap")), 2) * col("weight")).cast(
        "decimal(38,20)"
    )
    return (
        members.select(key_col, "x", "y", "weight", "best.*")
        .groupBy(key_col, "center_x", "center_y")
        .agg(
            F.sum("weight").alias("members"),
            F.sum(squared_error).cast("double").alias("squared_error"),
            *(_weighted_mean(axis).alias(f"mean_{axis}") for axis in "xy"),
            F.max(struct("gap", "x", "y")).alias("farthest"),
            (Box.at(point).union_agg().extent() > 0).alias("divisible"),
        )
    )


def _initial_centres(points: DataFrame, key_col: str, k: int) -> DataFrame:
    def fit_group(cells: pd.DataFrame) -> pd.DataFrame:
        cells = cells.sort_values(["x", "y"])
        origin = cells[["x", "y"]].min().to_numpy()
        coords = (cells[["x", "y"]].to_numpy() - origin).astype(float)
        weights = cells.weight.to_numpy()
        runs = (
            _run_lloyd(coords, weights, k, np.random.default_rng(seed))
            for seed in range(_RESTARTS)
        )
        _, best = min(runs, key=lambda run: run[0])
        return pd.DataFrame(origin + best.astype("int64"), columns=["x", "y"]).assign(
            **{key_col: cells[key_col].iloc[0]}
        )

    cell_size = (
        floor_div(Box.at(Point.named()).union_agg().extent(), _SUMMARY_CELLS_ACROSS) + 1
    )
    gridded = size_aware_join(
        points, points.groupBy(key_col).agg(cell_size.alias("side")), [key_col]
    )
    cells = gridded.groupBy(
        key_col, *(floor_div(axis, col("side")) for axis in Point.named())
    )
    cells = cells.agg(
        *(_weighted_mean(axis).alias(axis) for axis in "xy"),
        F.sum("weight").alias("weight"),
    )
    grouped_cells = repartition_by_key(
        cells.select(key_col, "x", "y", "weight"), key_col
    ).groupBy(key_col)
    return grouped_cells.applyInPandas(
        fit_group, points.select(key_col, "x", "y").schema
    )


def _run_lloyd(
    coords: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> tuple:
    """Run weighted k-means with k-means++ initialization and return the cost and the centres."""

    def compute_costs(centres: np.ndarray) -> np.ndarray:
        return weights * ((coords[:, None] - centres) ** 2).sum(axis=2).min(axis=1)

    centres, sampling_weights = np.empty((0, 2)), weights.astype(float)
    while len(centres) < k and sampling_weights.any():
        centres = np.vstack(
            [centres, rng.choice(coords, p=sampling_weights / sampling_weights.sum())]
        )
        sampling_weights = compute_costs(centres)
    for _ in range(_SUMMARY_ITERATIONS):
        labels = ((centres**2).sum(axis=1) / 2 - coords @ centres.T).argmin(axis=1)
        sizes, *weighted_sums = (
            np.bincount(labels, values) for values in (weights, *(weights * coords.T))
        )
        previous_centres, centres = (
            centres,
            np.column_stack(weighted_sums)[sizes > 0] / sizes[sizes > 0, None],
        )
        if np.array_equal(previous_centres, centres):
            break
    return compute_costs(centres).sum(), centres

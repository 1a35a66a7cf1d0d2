"""Exact nearest-neighbour search between two large inputs, with no distance limit.

Positions and sites are each aggregated per grid cell, and the search refines from a single root cell to
progressively finer grids. At each level, a site cell is pruned for a position cell if other sites are closer at
all four corners of the positions' bounding box. The region where one site is closer than another is convex, so
the result at the corners holds for every position between them. A position cell is no longer refined once it has
few candidate sites left, so dense regions are refined deeply while remote positions stay cheap.
"""

from collections.abc import Iterator, Sequence
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    nth_value,
    pmod,
    sequence,
    when,
    xxhash64,
)

from areajoin.functions import grid
from areajoin.functions.geometry import BOX_COLUMNS, DOUBLE_ERROR, Box, Point, distance
from areajoin.operators.groups import top_per_key
from areajoin.operators.localities import TASK
from areajoin.plans import settings
from areajoin.plans.expressions import built_once, compute_once
from areajoin.plans.joins import Measured, measure, size_aware_join
from areajoin.plans.partitions import repartition_by_key, target_partition_count

# Each refinement divides the cell width by 2**step, using the largest step whose cost is known to be within budget.
_REFINEMENT_STEPS = (2, 3, 4, 5)


class NeighbourSearch:
    """Finds, for each position, the candidate sites that may be among its ``count`` nearest.

    Args:
        positions: distinct, non-null ``x`` and ``y``.
        sites: one row per site, with a bounding box (``min_x`` to ``max_y``) and a point on the site
            (``site_x``, ``site_y``). A site can be any shape. Other columns are passed through.
        scope: non-null position columns that must equal the site's corresponding ``site_<name>`` columns.
        slack: tie tolerance; sites up to this many units farther than the nearest count as tied with them.
        error: relative error of the distances that the caller will compare.
        few: number of candidates per position up to which comparing them directly is cheaper than refining further.
    """

    def __init__(
        self,
        positions: DataFrame,
        sites: DataFrame,
        count: int = 1,
        *,
        scope: Sequence[str] = (),
        slack: float = 0,
        error: float = DOUBLE_ERROR,
        few: int = 400,
    ):
        self._count = count
        self._slack = slack
        self._error = error
        self._few = few
        self._scope = list(scope)
        measured = [
            _measure_with_bounds(positions, ""),
            _measure_with_bounds(sites, "site_"),
        ]
        self._positions, self._sites = (side.rows for side in measured)
        self._position_count = measured[0].count
        bounds = [
            bound
            for side in measured
            for bound in (side.stats.low, side.stats.high)
            if bound is not None
        ]
        self._origin = min(bounds, default=0)
        root_shift = max(max(bounds, default=0) - self._origin, 1).bit_length()

        pair_estimates = [
            min(measured[0].count, 4**step) * min(measured[1].count, 4**step)
            for step in _REFINEMENT_STEPS
        ]
        pairs_by_shift = dict(self._descend(root_shift, pair_estimates))
        self._shifts = list(pairs_by_shift)
        self._settled = reduce(DataFrame.union, pairs_by_shift.values())
        self._sites_by_cell = measure(
            self._sites.withColumn("_site_cell", self._cells("site_")).drop(
                *BOX_COLUMNS
            )
        )

    @property
    def keys(self) -> list[str]:
        """The columns that group :meth:`candidates` by position without a shuffle."""
        position_keys = ["x", "y", *self._scope]
        return position_keys if self._fits_broadcast else [*position_keys, TASK]

    def candidates(self, positions: DataFrame | None = None) -> DataFrame:
        """Join each position to a small set of candidate sites that includes its nearest ones and all ties.

        Candidates are generated in the position's partition. If the sites are too large to broadcast, they are
        shuffled to the tasks that need them. If provided, ``positions`` must have the columns in :attr:`keys`.
        """
        if positions is None:
            positions = self._divided_positions()
        probes = positions.withColumn("_cell", self._cells(""))
        if self._fits_broadcast:
            joined = size_aware_join(
                size_aware_join(probes, self._pairs, ["_cell"]),
                self._sites_by_cell,
                ["_site_cell"],
            )
        else:
            pairs, sites = self._divided_index
            joined = probes.join(pairs, [TASK, "_cell"]).join(
                sites, [TASK, "_site_cell"]
            )
        joined = joined.drop("_cell", "_site_cell")
        return reduce(
            DataFrame.where,
            (col(name) == col(f"site_{name}") for name in self._scope),
            joined,
        )

    def ranked(self, order_by: Sequence[Column | str], out: str) -> DataFrame:
        """Return each position's top ``count`` candidates by ``order_by``, with a 1-based rank in ``out``.

        Sites are sent once to each position cell and ranked there, so candidates are never shuffled. A cell
        that needs too many distance computations for one task is salted.
        """
        num_salts = ceil(
            col("_distances") / settings.rows_per_task(self._positions.sparkSession)
        )
        cells = measure(
            self._settled.select("_cell", "_distances").distinct(),
            distances=F.sum("_distances"),
        )
        positions = size_aware_join(
            self._positions.withColumn("_cell", self._cells("")), cells, ["_cell"]
        )
        positions = positions.withColumn(
            "_piece", pmod(xxhash64("x", "y"), num_salts)
        ).drop("_distances")
        pairs = self._settled.select(
            "_cell",
            "_site_cell",
            explode(sequence(lit(0), num_salts - 1)).alias("_piece"),
        )
        sites = size_aware_join(pairs, self._sites_by_cell, ["_site_cell"]).drop(
            "_site_cell"
        )
        sites = sites.withColumns({name: col(f"site_{name}") for name in self._scope})
        join_keys = ["_cell", "_piece", *self._scope]
        joined = _copartitioned_join(
            positions, sites, join_keys, cells.stats.distances or 0
        )
        return top_per_key(
            joined, [*join_keys, "x", "y"], order_by, self._count, out
        ).drop("_cell", "_piece")

    def closest(self, site_distance: Column) -> DataFrame:
        """Return the :meth:`candidates` tied for each position's minimum ``site_distance``, added as ``distance``."""
        min_distances = (
            self.candidates()
            .groupBy(*self.keys)
            .agg(F.min(site_distance).alias("_least"))
        )
        is_tied = col("distance") <= col("_least") * (1 + self._error) + self._slack
        return (
            self.candidates(min_distances)
            .withColumn("distance", site_distance)
            .filter(is_tied)
            .drop("_least")
        )

    @cached_property
    def _pairs(self) -> Measured:
        return measure(self._settled.select("_cell", "_site_cell"))

    @property
    def _fits_broadcast(self) -> bool:
        return self._pairs.fits_broadcast and self._sites_by_cell.fits_broadcast

    @cached_property
    def _tasks(self) -> int:
        total_rows = (
            self._position_count + self._pairs.count + self._sites_by_cell.count
        )
        return target_partition_count(self._positions.sparkSession, total_rows)

    def _routes(self) -> DataFrame:
        """Return the cell pairs with the first task (``_first``) and number of tasks (``_pieces``) for their positions.

        Sibling cells need mostly the same sites, so they start at the same task. Each cell is salted into buckets
        small enough that one bucket from every sibling would still fit in that task.
        """
        rows_per_salt = settings.rows_per_task(self._positions.sparkSession) / 4 ** max(
            _REFINEMENT_STEPS
        )
        first_task = pmod("_parent", lit(self._tasks)).alias("_first")
        num_salts = least(
            ceil(col("_positions") / max(rows_per_salt, 1)), lit(self._tasks)
        ).alias("_pieces")
        return self._settled.select("_cell", "_site_cell", first_task, num_salts)

    def _task(self, salt: Column) -> Column:
        return ((col("_first") + salt) % self._tasks).cast("int").alias(TASK)

    def _divided_positions(self) -> DataFrame:
        """Co-partition positions with their candidate sites. If the sites are broadcast, any partitioning works."""
        if self._fits_broadcast:
            return repartition_by_key(
                self._positions, "x", "y", count=self._position_count
            )
        cells = self._routes().drop("_site_cell").distinct()
        positions = size_aware_join(
            self._positions.withColumn("_cell", self._cells("")), cells, ["_cell"]
        )
        task = self._task(pmod(xxhash64("x", "y"), "_pieces"))
        return positions.select(*self._positions.columns, task).repartitionById(
            self._tasks, TASK
        )

    @cached_property
    def _divided_index(self) -> list[DataFrame]:
        """The cell pairs and the sites, each replicated once to every task whose positions need it."""
        salted = self._routes().withColumn(
            "_piece", explode(sequence(lit(0), col("_pieces") - 1))
        )
        pairs = salted.select(self._task(col("_piece")), "_cell", "_site_cell")
        sites = size_aware_join(
            self._sites_by_cell.rows, pairs.drop("_cell").distinct(), ["_site_cell"]
        )
        return [
            df.repartitionById(self._tasks, TASK).hint("shuffle_hash")
            for df in (pairs, sites)
        ]

    def _descend(
        self, shift: int, pair_estimates: list[int]
    ) -> Iterator[tuple[int, DataFrame]]:
        """Refine the grid, yielding each level's shift and the cell pairs finalised at that level."""
        spark = self._positions.sparkSession
        budget = 4 * settings.rows_per_task(spark)
        root = xxhash64(lit(shift), *[lit(0).cast("bigint")] * 2, *self._scope)
        scopes = (
            self._positions.select(*self._scope).distinct()
            if self._scope
            else spark.range(1)
        )
        pending_pairs = scopes.select(root.alias("_parent"), root.alias("_site_parent"))
        while True:
            step = max(
                (
                    step
                    for step, num_pairs in zip(_REFINEMENT_STEPS, pair_estimates)
                    if num_pairs <= budget
                ),
                default=_REFINEMENT_STEPS[0],
            )
            parent_shift, shift = shift, max(shift - step, 0)
            # A cell has at most 4**step children, so neither join has a hot key on the child side.
            children = pending_pairs.join(
                self._site_cells(shift, parent_shift), "_site_parent"
            )
            cells = self._position_cells(shift, parent_shift)
            children = _copartitioned_join(
                cells,
                children,
                ["_parent"],
                pair_estimates[_REFINEMENT_STEPS.index(step)],
            )
            pruned = measure(self._prune(children), **_remaining_work_aggs())
            # Another pass is not worth the overhead for a fraction of one task's work.
            if (pruned.stats.distances or 0) <= self._few * settings.rows_per_task(
                spark
            ) / 10:
                yield shift, pruned.rows
                return
            if pruned.stats.any_settled:
                yield shift, pruned.rows.filter("_settled")
            pair_estimates = pruned.stats.work
            pending_pairs = pruned.rows.filter(~col("_settled")).selectExpr(
                "_cell _parent", "_site_cell _site_parent"
            )

    def _prune(self, pairs: DataFrame) -> DataFrame:
        """Drop site cells that cannot contain a nearest site, and flag position cells with few candidates left."""
        pivot_columns, is_candidate = _pivot_pruning_exprs(
            self._count, self._slack, self._error
        )
        cell_window = Window.partitionBy("_parent", "_cell")
        # Cells with only one or two sites cannot be pruned further, however many of them remain.
        max_candidates = greatest(F.count("*").over(cell_window) * 2, lit(self._few))
        candidates = compute_once(
            pairs.withColumns(pivot_columns), _contends=is_candidate
        ).filter("_contends")
        num_sites = F.sum("_sites").over(cell_window)
        status_columns = (num_sites <= max_candidates).alias("_settled"), (
            num_sites * col("_positions")
        ).alias("_distances")
        return candidates.select(
            "_parent", "_cell", "_site_cell", "_positions", "_sites", *status_columns
        )

    def _position_cells(self, shift: int, parent_shift: int) -> DataFrame:
        group_keys = self._cell("", shift).alias("_cell"), self._cell(
            "", parent_shift
        ).alias("_parent")
        box = Box.at(Point.named()).union_agg()
        return self._positions.groupBy(*group_keys).agg(
            F.count("*").alias("_positions"), *box.columns("_")
        )

    def _site_cells(self, shift: int, parent_shift: int) -> DataFrame:
        group_keys = self._cell("site_", shift).alias("_site_cell"), self._cell(
            "site_", parent_shift
        ).alias("_site_parent")
        # Refinement cannot separate coincident sites, so they count as one.
        num_sites = when(
            Box.at(Point.named("site_")).union_agg().extent() > 0, F.count("*")
        ).otherwise(1)
        site_hash = xxhash64("site_x", "site_y")
        sample = [min_by(name, site_hash).alias(name) for name in ("site_x", "site_y")]
        return self._sites.groupBy(*group_keys).agg(
            num_sites.alias("_sites"), *sample, *Box.named().union_agg().columns()
        )

    def _cell(self, prefix: str, shift: int) -> Column:
        """Return a hash of the cell. Collisions are harmless: colliding cells only share their candidates."""
        indices = (
            grid.cell_index(coord - self._origin, shift)
            for coord in Point.named(prefix)
        )
        return xxhash64(lit(shift), *indices, *(prefix + name for name in self._scope))

    def _cells(self, prefix: str) -> Column:
        return explode(array(*(self._cell(prefix, shift) for shift in self._shifts)))


def _copartitioned_join(
    left: DataFrame, right: DataFrame, keys: list[str], count: int
) -> DataFrame:
    """Join with partitions sized for ``count`` rows, preserving key partitioning so per-key windows need no shuffle."""
    # If both sides come directly from a shuffle, Spark overrides their partition count. Renaming the keys prevents that.
    aliases = {key: f"_spread{key}" for key in keys}
    left = repartition_by_key(
        left.withColumnsRenamed(aliases), *aliases.values(), count=count
    ).toDF(*left.columns)
    return left.join(repartition_by_key(right, *keys, count=count).hint("merge"), keys)


def _measure_with_bounds(df: DataFrame, prefix: str) -> Measured:
    point = Point.named(prefix)
    return measure(df, low=F.min(least(*point)), high=F.max(greatest(*point)))


@built_once
def _remaining_work_aggs() -> dict[str, Column]:
    """Build aggregates estimating the cost of pending cell pairs: ``distances`` to compute, or child pairs per step."""
    is_pending = ~col("_settled")
    pair_estimates = (
        least("_positions", lit(4**step)) * least("_sites", lit(4**step))
        for step in _REFINEMENT_STEPS
    )
    return {
        "any_settled": bool_or("_settled"),
        "distances": F.sum(
            when(is_pending, col("_positions").cast("double") * col("_sites"))
        ),
        "work": array(
            *(F.sum(when(is_pending, num_pairs)) for num_pairs in pair_estimates)
        ),
    }


@built_once
def _pivot_pruning_exprs(
    count: int, slack: float, error: float
) -> tuple[dict[str, Column], Column]:
    """Return each position cell's ``count`` pivots and a predicate for site cells that may be as close anywhere in it.

    Each site cell contributes one sample site. The pivots are the samples closest to the centre of the positions' box.
    """
    position_box = Box.named("_")
    site_box = Box.named()
    sample = Point.named("site_")
    distance_window = (
        Window.partitionBy("_parent", "_cell")
        .orderBy(distance(position_box.middle(), sample))
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    ranks = range(1, count + 1)
    pivot_columns = {
        f"_pivot{rank}_{axis}": nth_value(f"site_{axis}", rank).over(distance_window)
        for rank in ranks
        for axis in "xy"
    }
    pivots = [Point.named(f"_pivot{rank}_") for rank in ranks]

    scale = sum(
        position_box.greatest_distance(Box.at(point))
        for point in (*pivots, Point(lit(0), lit(0)))
    )
    tolerance = scale * (2 * error) + (slack + 4)
    excess_distances = (
        site_box.least_distance(Box.at(corner))
        - greatest(lit(0), *(distance(corner, pivot) for pivot in pivots))
        for corner in position_box.corners()
    )
    return (
        pivot_columns,
        (least(*excess_distances) <= tolerance) | pivots[-1].x.isNull(),
    )

"""Point-in-area joins: an equi-join on grid cells, then an exact test against the few edges of a tile."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    broadcast,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    least,
    lit,
    percentile_approx,
    size,
    struct,
    when,
    xxhash64,
)

from areajoin.functions import grid
from areajoin.functions.geometry import EDGE_TOLERANCE, Box, Point
from areajoin.operators.localities import TASK, Localities, locality_of
from areajoin.operators.occupancy import Occupancy
from areajoin.operators.positions import position_cell, require_batch_input
from areajoin.operators.tiles import (
    SHAPE_COLUMNS,
    Shapes,
    tessellate,
    fills_cell,
    shape_box,
    tile_covers,
)
from areajoin.plans import settings
from areajoin.plans.expressions import (
    built_once,
    column,
    compute_once,
    columns_with_result,
)
from areajoin.plans.joins import (
    Measured,
    Sample,
    measure,
    row_bytes,
    salted_join,
    size_aware_join,
)
from areajoin.plans.lineage import materialize, materialize_if_derived
from areajoin.plans.partitions import estimate_input_bytes, repartition_by_key

# For point tables above this size, halving the cell side saves more time than the finer index takes to build.
_LARGE_INPUT_BYTES = 32 * 2**20
_TILE_COLUMNS = ("_shift", "_cell", "_tile", "_whole", "_locality")


@dataclass(frozen=True)
class MatchAggregation:
    """How to aggregate matches in the task that produces them. Where areas overlap, matches far outnumber points.

    Attributes:
        divide: partitions rows by point columns, over enough tasks for the given number of matches.
        combine: aggregates matches, grouping by at least the area and those columns.
    """

    divide: Callable[[DataFrame, int], DataFrame]
    combine: Callable[[DataFrame], DataFrame]


_NO_AGGREGATION = MatchAggregation(lambda df, _: df, lambda df: df)


class AreaIndex:
    """A spatial index for finding the areas that cover a position.

    ``areas`` has one row per area, with its ``key`` and a polygon, a ``circle`` or both. The polygon is a
    ``ring``, or an array ``rings`` for areas with holes and islands. An area covers a position that lies in
    all of its non-null shapes, boundaries included. Other columns are passed through by :meth:`matches`.

    The index size is measured when it is built. A small index is broadcast, and points are never shuffled.
    Otherwise points and cells are shuffle-joined with hot cells salted; for matches, points are first filtered to
    those near an area. Streams are processed per micro-batch, with :func:`areajoin.operators.locate.locate_stream`.

    Args:
        scope: additional equi-join keys between points and areas.
        cells_across: the minimum number of cells across an area of median size. More cells give a larger index and
            cheaper lookups; results are the same.
        tolerance: the maximum cross product, in square units, at which a position counts as on an edge.

    Attributes:
        areas: the checkpointed areas.
    """

    def __init__(
        self,
        areas: DataFrame,
        key: str,
        *,
        scope: Sequence[str] = (),
        cells_across: float = 8,
        tolerance: int = EDGE_TOLERANCE,
    ):
        self.key = key
        self._scope = list(scope)
        self._tolerance = tolerance
        self._shapes = tuple(name for name in SHAPE_COLUMNS if name in areas.columns)
        if not self._shapes or {"ring", "rings"} <= set(self._shapes):
            raise ValueError(
                "Areas need a circle column, one of ring and rings, or both"
            )

        median_extent = percentile_approx(Box.named("_").extent(), 0.5, 100)
        self._catalog = measure(
            areas.select("*", *shape_box(self._shapes).columns("_")),
            extent=median_extent,
        )
        self._cell_size = (self._catalog.stats.extent or 0) / cells_across
        self._cells: dict[int, Measured] = {}
        self._sketches: dict[tuple[str, ...], Occupancy] = {}
        self.areas = self._catalog.rows.select(*map(column, areas.columns))

    def matches(self, points: DataFrame, prefix: str = "") -> DataFrame:
        """Return one row per point and covering area. The position is read from ``<prefix>x`` and ``<prefix>y``."""
        probes = self._probes(points, prefix)
        if not self._tiles.fits_broadcast:
            probes = self._occupancy(points).near_tiles(probes)
        candidates = size_aware_join(
            probes.drop("_shift"), self._tiles, ["_cell", *self._scope]
        )
        return candidates.filter(
            _is_covered(self._shapes, prefix, self._tolerance)
        ).drop(*_TILE_COLUMNS)

    def counted_matches(
        self, points: DataFrame, count_col: str, *, together: Sequence[str] = ()
    ) -> DataFrame:
        """Return matches without positions, with the number of points each row represents in ``count_col``.

        Points are pre-aggregated as in :meth:`merged_matches`, but after a single shuffle that co-locates them with
        nearby areas. The result is partitioned by its ``TASK`` column. An area's matches with equal values in the
        ``together`` columns share a task, so an aggregation that also groups by ``TASK`` needs no further shuffle.
        """
        occupancy = self._occupancy(points)
        scope = self._hashable_scope(points)
        # The cell ID can be recomputed from the position, so it is neither stored nor shuffled.
        nearby = measure(occupancy.near_tiles(self._probes(points, "")).drop("_cell"))
        nearby = replace(nearby, rows=_with_cell(nearby.rows, ""))
        probed_tiles = Occupancy(
            nearby.rows.withColumn("_whole", lit(False)), scope
        ).near_tiles(self._tiles.rows)
        localities = Localities(probed_tiles, nearby, self._scope)

        probes = localities.probes(
            together or ["_cell", *points.drop("x", "y").columns]
        ).drop("_cell")
        probes, tiles = (
            side.repartitionById(localities.tasks, TASK)
            for side in (probes, localities.tiles())
        )
        aggregated = _pre_aggregate_probes(
            occupancy.by_kind(_with_cell(probes, "")), {count_col: count("*")}
        )
        join_keys = [TASK, "_locality", "_cell", *self._scope, "_whole"]
        return self._confirmed(
            aggregated.join(tiles.drop("_shift").hint("shuffle_hash"), join_keys)
        )

    def merged_matches(
        self,
        points: DataFrame,
        agg_exprs: Mapping[str, Column],
        match_agg: MatchAggregation = _NO_AGGREGATION,
    ) -> DataFrame:
        """Return matches without positions, computing ``agg_exprs`` over points that agree in their other columns.

        Points are pre-aggregated before the join. Those in a cell fully inside an area are matched as a group,
        regardless of their position in the cell; individual positions are tested only in boundary cells.

        Broadcast tiles are joined to points already partitioned for ``match_agg``, so their matches are never
        shuffled. If the index is too large, as many areas as fit are broadcast, most candidate pairs per byte first.
        """
        join_keys = ["_cell", *self._scope, "_whole"]
        probes = materialize(
            _pre_aggregate_probes(
                self._occupancy(points).by_kind(self._probes(points, "")), agg_exprs
            )
        )
        hot_areas, hot_pair_count, cold_pair_count = self._crowded_areas(
            probes, join_keys
        )

        # All tiles of an area use the same join strategy, so no aggregation group is split between the two joins.
        tiles = self._tiles.rows
        is_hot = self._area_hash() == col("_area")
        hot_tiles = tiles.join(broadcast(hot_areas), is_hot, "left_semi").drop("_shift")
        hot_probes = match_agg.divide(
            probes.join(broadcast(hot_tiles), join_keys, "left_semi"), hot_pair_count
        )
        hot_matches = match_agg.combine(
            self._confirmed(hot_probes.join(broadcast(hot_tiles), join_keys))
        )
        if not cold_pair_count:
            return hot_matches
        cold_tiles = tiles.join(broadcast(hot_areas), is_hot, "left_anti")
        cold_df = (
            Occupancy(cold_tiles, self._hashable_scope(points))
            .near_tiles(probes)
            .drop("_shift")
        )
        cold_df = self._confirmed(
            salted_join(
                cold_df, cold_tiles.drop("_shift"), join_keys, sample=Sample(cold_df)
            )
        )
        return hot_matches.unionByName(
            match_agg.combine(match_agg.divide(cold_df, cold_pair_count))
        )

    def assign(
        self,
        points: DataFrame,
        out: str,
        prefix: str = "",
        sample: Sample | None = None,
    ) -> DataFrame:
        """Return each point once, with the lowest covering area key in ``out``, or null if there is none.

        A point joins at most one row per grid, that of its cell, so there is no fan-out and no need to regroup.
        A grid that is too large to broadcast needs a ``sample`` of the positions; one is drawn if none is given.
        """
        require_batch_input(points)
        grids = self._cells_by_grid(points)
        if sample is None and not all(cells.fits_broadcast for cells in grids.values()):
            points = materialize_if_derived(points)
            sample = Sample(points.select(f"{prefix}x", f"{prefix}y", *self._scope))
        joined, covering_keys = points, []
        for shift, cells in grids.items():
            cell_col, filler_col, tiles_col = (
                f"{name}_{shift}" for name in ("_cell", "_filler", "_tiles")
            )
            lookup = cells.rows.selectExpr(
                *self._scope,
                f"_cell {cell_col}",
                f"_filler {filler_col}",
                f"_tiles {tiles_col}",
            )
            joined = joined.withColumn(cell_col, position_cell(prefix, shift))
            if cells.fits_broadcast:
                joined = joined.join(
                    broadcast(lookup), [cell_col, *self._scope], "left"
                )
            else:
                hot_cells = sample.hot_keys(
                    position_cell(prefix, shift).alias(cell_col), *self._scope
                )
                joined = hot_cells.join(joined, lookup, "left")
            covering_keys += [
                col(filler_col),
                _min_covering_key(tiles_col, self._shapes, prefix, self._tolerance),
            ]
        return compute_once(joined, _lowest=least(*covering_keys)).select(
            *columns_with_result(points, "_lowest", out)
        )

    def assigns_in_place(self, points: DataFrame) -> bool:
        """Return whether :meth:`assign` processes these points in a single scan, without shuffling them."""
        return all(
            cells.fits_broadcast for cells in self._cells_by_grid(points).values()
        )

    def _probes(self, points: DataFrame, prefix: str) -> DataFrame:
        """Return one row per point and grid, with the grid's ``_shift`` and the point's ``_cell``."""
        require_batch_input(points)
        shifts = explode(lit(_grid_shifts(self._tiles)))
        return _with_cell(
            points.filter(col(f"{prefix}x").isNotNull()).withColumn("_shift", shifts),
            prefix,
        )

    def _confirmed(self, candidates: DataFrame) -> DataFrame:
        """Filter pairs of a pre-aggregated point and a tile to true matches, and drop the position and tile columns."""
        is_match = col("_whole") | _is_covered(self._shapes, "", self._tolerance)
        return candidates.filter(is_match).drop("x", "y", *_TILE_COLUMNS)

    def _occupancy(self, points: DataFrame) -> Occupancy:
        scope = self._hashable_scope(points)
        if scope not in self._sketches:
            self._sketches[scope] = Occupancy(self._tiles.rows, scope)
        return self._sketches[scope]

    def _hashable_scope(self, points: DataFrame) -> tuple[str, ...]:
        """Return the scope columns that have the same type in the points as in the areas."""
        shared_dtypes = dict(set(points.dtypes) & set(self.areas.dtypes))
        return tuple(name for name in self._scope if name in shared_dtypes)

    def _area_hash(self) -> Column:
        return xxhash64(column(self.key))

    def _crowded_areas(
        self, probes: DataFrame, join_keys: list[str]
    ) -> tuple[DataFrame, int, int]:
        """Return the hashes of the areas to broadcast, and the probe-tile pair counts for those areas and the rest."""
        tiles = self._tiles.rows
        tile_sizes = tiles.select(
            *join_keys,
            self._area_hash().alias("_area"),
            row_bytes(tiles).alias("_bytes"),
        )
        tile_stats = tile_sizes.join(
            probes.groupBy(*join_keys).agg(count("*").alias("_pairs")),
            join_keys,
            "left",
        )
        areas = tile_stats.groupBy("_area").agg(
            *(F.sum(name).alias(name) for name in ("_bytes", "_pairs"))
        )
        areas = materialize(
            areas.filter("_pairs > 0").withColumn(
                "_class", F.expr("floor(4 * log2(_pairs / _bytes))")
            )
        )
        density_buckets = (
            areas.groupBy("_class").agg(F.sum("_bytes"), F.sum("_pairs")).collect()
        )
        budget = settings.broadcast_bytes(tiles.sparkSession)
        hot_buckets = []
        hot_pair_count = 0
        cold_pair_count = 0
        for bucket, size_bytes, pair_count in sorted(density_buckets, reverse=True):
            if size_bytes <= budget:
                hot_buckets.append(bucket)
                budget = budget - size_bytes
                hot_pair_count = hot_pair_count + pair_count
            else:
                cold_pair_count += pair_count
        return (
            areas.filter(col("_class").isin(hot_buckets)).select("_area"),
            hot_pair_count,
            cold_pair_count,
        )

    def _cells_by_grid(self, points: DataFrame) -> dict[int, Measured]:
        """Return the cached cell lookup table for each grid. The points of the first call determine the resolution.

        A small index serves all grids with one broadcast. A large one is measured per grid, so that the few
        oversized areas on its coarse grids do not force another shuffle of the points.
        """
        if not self._cells:
            should_refine = (
                self._catalog.fits_broadcast
                and estimate_input_bytes(points) > _LARGE_INPUT_BYTES
            )
            fine_cells = (
                self._gather_cells(self._cell_size / 2) if should_refine else None
            )
            cells = (
                fine_cells
                if fine_cells and fine_cells.fits_broadcast
                else self._gather_cells(self._cell_size)
            )
            use_single_table = cells.fits_broadcast or len(_grid_shifts(cells)) == 1
            self._cells = {
                shift: (
                    cells
                    if use_single_table
                    else measure(cells.rows.filter(col("_shift") == shift))
                )
                for shift in _grid_shifts(cells)
            }
        return self._cells

    def _gather_cells(self, cell_size: float) -> Measured:
        """Group tiles by cell into ``_filler``, the lowest key that fully covers it, and the ``_tiles`` to test.

        An area has at most one tile per cell, so the size of a cell's row is bounded by the size of the catalog.
        """
        key, is_full = column(self.key), col("_whole")
        partial = collect_list(
            when(~is_full, struct(key.alias("key"), col("_tile").alias("tile")))
        )
        cells = (
            repartition_by_key(self._cut(cell_size), "_cell")
            .groupBy("_cell", "_shift", *self._scope)
            .agg(
                F.min(when(is_full, key)).alias("_filler"),
                when(size(partial) > 0, partial).alias("_tiles"),
            )
        )
        return measure(cells, shifts=collect_set("_shift"))

    @cached_property
    def _tiles(self) -> Measured:
        return measure(self._cut(self._cell_size), shifts=collect_set("_shift"))

    def _cut(self, cell_size: float) -> DataFrame:
        tiles = tessellate(
            self._catalog.rows,
            self._shapes,
            grid.shift_for_cell_size(cell_size),
            self._tolerance,
        )
        tiles = tiles.withColumn("_whole", fills_cell(col("_tile"), self._shapes))
        tiles = tiles.withColumn(
            "_locality", locality_of(Box.named("_"), col("_shift"))
        )
        return tiles.select(
            *map(column, self.areas.drop(*self._shapes).columns), *_TILE_COLUMNS
        )


def _grid_shifts(index: Measured) -> list[int]:
    return sorted(index.stats.shifts) or [grid.WORLD_SHIFT]


def _with_cell(probes: DataFrame, prefix: str) -> DataFrame:
    return probes.withColumn(
        "_cell", grid.cell_id_at(Point.named(prefix), col("_shift"))
    )


def _pre_aggregate_probes(
    probes: DataFrame, agg_exprs: Mapping[str, Column]
) -> DataFrame:
    """Aggregate probes by all columns not in ``agg_exprs``. Probes for full-cell tiles group by cell, not position."""
    probes = probes.withColumns(
        {axis: when(~col("_whole"), col(axis)) for axis in "xy"}
    )
    grouped = probes.groupBy(
        *(column(name) for name in probes.columns if name not in agg_exprs)
    )
    return grouped.agg(*(expr.alias(name) for name, expr in agg_exprs.items()))


@built_once
def _is_covered(shapes: Shapes, prefix: str, tolerance: int) -> Column:
    return tile_covers(col("_tile"), shapes, Point.named(prefix), tolerance)


@built_once
def _min_covering_key(
    tiles: str, shapes: Shapes, prefix: str, tolerance: int
) -> Column:
    covering_tiles = F.filter(
        tiles,
        lambda entry: tile_covers(
            entry["tile"], shapes, Point.named(prefix), tolerance
        ),
    )
    return array_min(covering_tiles["key"])

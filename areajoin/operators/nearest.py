"""Nearest-area joins using bounding circles.

The distance from a position to a circle is 0 if the circle contains it, and otherwise the float distance to the
circle's centre. Ties are broken by lowest key. There is no distance limit.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_union,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    get,
    lit,
    percentile_approx,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from areajoin.functions import grid
from areajoin.functions.circles import (
    FLOAT_ERROR,
    centre_distance,
    centre_in_units,
    circle_bounding_box,
    circle_contains,
    circle_outer_radius,
    to_float_point,
)
from areajoin.functions.coordinates import UNITS_PER_DEGREE
from areajoin.functions.geometry import Box, Point
from areajoin.operators.groups import top_per_key, drop_nulls
from areajoin.operators.neighbours import NeighbourSearch
from areajoin.operators.positions import position_cell, require_batch_input
from areajoin.plans import settings
from areajoin.plans.expressions import (
    built_once,
    column,
    compute_once,
    columns_with_result,
)
from areajoin.plans.joins import Measured, measure, salted_join
from areajoin.plans.lineage import materialize_if_derived
from areajoin.plans.partitions import repartition_by_key

# Each circle is a candidate for all cells within this many cells of its centre.
_SEARCH_RADIUS_CELLS = 4
# Grid levels with shortlists, relative to the level whose cell size is the median radius. The world level is added last.
_LEVEL_OFFSETS = (0, 3, 6)


class CircleLocator:
    """Finds the nearest circles in a catalog that has one row per area, with ``key`` and ``circle`` columns.

    For a small catalog, per-cell shortlists are built at a few grid levels: ``_holders`` lists circles that overlap
    the cell, and ``_contenders`` those whose centre may be nearest to a position in it. If small enough, these are
    broadcast and the points are never shuffled. Otherwise :class:`NeighbourSearch` runs on the distinct positions.
    """

    def __init__(self, circles: DataFrame, key: str):
        self.key = key
        median_radius = percentile_approx("circle.radius", 0.5, 100)
        self._catalog = measure(
            circles.select(column(key), "circle"), radius=median_radius
        )
        self.circles = self._catalog.rows
        base_shift = grid.shift_for_cell_size(
            (self._catalog.stats.radius or 0) * UNITS_PER_DEGREE
        )
        self._shifts = sorted(
            {min(base_shift + offset, grid.WORLD_SHIFT) for offset in _LEVEL_OFFSETS}
            | {grid.WORLD_SHIFT}
        )
        self._shortlists_by_count: dict[int, Measured] = {}

    def assign(self, points: DataFrame, out: str, prefix: str = "") -> DataFrame:
        """Return each point once with its nearest key in ``out``; null if it has no position or there are no circles."""
        require_batch_input(points)
        if (shortlists := self._shortlists(1)) is not None:
            joined = self._look_up(points, shortlists, prefix)
            nearest_key = _nearest_key()
        else:
            joined = self._join_search(points, 1, prefix, "left")
            nearest_key = col("_near.key")
        return compute_once(joined, _nearest=nearest_key).select(
            *columns_with_result(points, "_nearest", out)
        )

    def ranked(self, points: DataFrame, count: int, prefix: str = "") -> DataFrame:
        """Return each point's ``count`` nearest circles with ``rank``, the key, ``center_distance`` and ``in_circle``."""
        require_batch_input(points)
        if (shortlists := self._shortlists(count)) is not None:
            top_k = posexplode(F.slice(_ranked_candidates(), 1, count)).alias(
                "_place", "_near"
            )
            joined = (
                self._look_up(points, shortlists, prefix)
                .select("*", top_k)
                .withColumn("rank", col("_place") + 1)
            )
        else:
            joined = self._join_search(points, count, prefix, "inner")
        candidate = col("_near")
        return joined.select(
            *map(column, points.columns),
            "rank",
            candidate["key"].alias(self.key),
            candidate["distance"].cast("double").alias("center_distance"),
            _is_within_radius(candidate).alias("in_circle"),
        )

    def _look_up(
        self, points: DataFrame, shortlists: DataFrame, prefix: str
    ) -> DataFrame:
        """Add the float position, ``_holders`` from all levels and ``_contenders`` from the finest level that has any."""
        for shift in self._shifts:
            cells = shortlists.toDF(*(f"{name}_{shift}" for name in shortlists.columns))
            points = points.join(
                cells, position_cell(prefix, shift) == col(f"_cell_{shift}"), "left"
            )
        return compute_once(
            points,
            _holders=concat(
                *(coalesce(f"_holders_{shift}", array()) for shift in self._shifts)
            ),
            _contenders=coalesce(*(f"_contenders_{shift}" for shift in self._shifts)),
            **_float_position(prefix),
        )

    def _shortlists(self, count: int) -> DataFrame | None:
        """Return the broadcast shortlists for the ``count`` nearest circles, or None if they are too large."""
        if self._catalog.size * (
            2 * _SEARCH_RADIUS_CELLS + 1
        ) ** 2 > settings.broadcast_bytes(self.circles.sparkSession):
            return None
        if count not in self._shortlists_by_count:
            self._shortlists_by_count[count] = measure(self._draw_up_shortlists(count))
        shortlists = self._shortlists_by_count[count]
        return broadcast(shortlists.rows) if shortlists.fits_broadcast else None

    def _draw_up_shortlists(self, count: int) -> DataFrame:
        # A circle appears in _holders at only one level: the finest whose search radius covers every cell it overlaps.
        covering_shifts = (
            when(col("_reach") <= _SEARCH_RADIUS_CELLS * 2.0**shift, shift)
            for shift in self._shifts
        )
        candidates = self._sites(
            circle_outer_radius(col("circle")).alias("_reach")
        ).select(
            "*",
            coalesce(*covering_shifts, lit(grid.WORLD_SHIFT)).alias("_holder_shift"),
            explode(lit(self._shifts)).alias("_shift"),
        )
        for columns in _candidate_steps():
            candidates = candidates.withColumns(columns)
        cells = (
            repartition_by_key(candidates, "_cell")
            .groupBy("_cell", "_shift")
            .agg(collect_list("_offer").alias("_offers"))
        )
        distance_bound, overlapping, nearest_candidates = _shortlist_steps(count)
        cells = compute_once(
            cells,
            _enough=distance_bound,
            _has_all=size("_offers") == self._catalog.count,
        )
        return cells.select("_cell", overlapping, nearest_candidates).filter(
            "size(_holders) > 0 OR _contenders IS NOT NULL"
        )

    def _join_search(
        self, points: DataFrame, count: int, prefix: str, how: str
    ) -> DataFrame:
        points = materialize_if_derived(points)
        return salted_join(
            points,
            self._search(points, count, prefix),
            [f"{prefix}x", f"{prefix}y"],
            how,
        )

    def _search(self, points: DataFrame, count: int, prefix: str) -> DataFrame:
        """Return the ``rank`` and sort key (``_near``) of the ``count`` nearest circles for each distinct position."""
        position_columns = [f"{prefix}x", f"{prefix}y"]
        positions = (
            drop_nulls(points.select(*position_columns), *position_columns)
            .toDF("x", "y")
            .distinct()
        )
        sites = self._sites(*circle_bounding_box(col("circle")).columns())
        candidates = NeighbourSearch(
            positions, sites, count, error=FLOAT_ERROR, few=16 * count
        ).candidates()
        scored = candidates.withColumns(_float_position("")).select(
            "x", "y", _distance_sort_key(col("_entry")).alias("_near")
        )
        candidate = col("_near")
        order_by = [
            when(_is_within_radius(candidate), 0.0).otherwise(candidate["distance"]),
            candidate["key"],
        ]
        return top_per_key(scored, ["x", "y"], order_by, count, "rank").toDF(
            *position_columns, "_near", "rank"
        )

    def _sites(self, *columns: Column) -> DataFrame:
        """Return each circle as an ``_entry`` struct (key first), with its centre in ``site_x`` and ``site_y``."""
        entry = struct(column(self.key).alias("key"), "circle.*")
        centre = centre_in_units(col("circle"))
        return self.circles.select(
            entry.alias("_entry"),
            centre.x.alias("site_x"),
            centre.y.alias("site_y"),
            *columns,
        )


def _distance_sort_key(entry: Column) -> Column:
    """Build a struct that sorts circles by the distance to their centre."""
    distance = centre_distance(entry, Point.named("_float_"))
    return struct(
        distance.alias("distance"),
        entry["key"].alias("key"),
        entry["radius"].alias("radius"),
    )


def _is_within_radius(rating: Column) -> Column:
    return rating["distance"] <= rating["radius"]


@built_once
def _nearest_key() -> Column:
    containing = F.filter(
        "_holders", lambda entry: circle_contains(entry, Point.named("_float_"))
    )
    return coalesce(
        array_min(containing["key"]),
        array_min(transform("_contenders", _distance_sort_key))["key"],
    )


@built_once
def _ranked_candidates() -> Column:
    containing = F.filter(
        transform(sort_array("_holders"), _distance_sort_key), _is_within_radius
    )
    non_containing = F.filter(
        transform("_contenders", _distance_sort_key),
        lambda rating: ~_is_within_radius(rating),
    )
    return concat(containing, sort_array(non_containing))


@built_once
def _float_position(prefix: str) -> dict[str, Column]:
    return dict(zip(("_float_x", "_float_y"), to_float_point(Point.named(prefix))))


@built_once
def _candidate_steps() -> list[dict[str, Column]]:
    """Build projections that explode a circle to nearby cells and bound its float distance from any position in each.

    Every circle is also a candidate for the cell at (0, 0), so the failed GPS fixes concentrated there get a shortlist.
    """
    centre = Point.named("site_")
    shift = col("_shift")
    cell = grid.cell_box(col("_column"), col("_row"), shift)
    min_dist = col("_least")
    max_dist = col("_most")
    candidate = struct(
        col("_entry").alias("entry"),
        min_dist.alias("least"),
        (
            max_dist
            + (max_dist + F.abs(centre.x) + F.abs(centre.y)) * (2 * FLOAT_ERROR)
            + 4
        ).alias("most"),
        ((shift == col("_holder_shift")) & (min_dist <= col("_reach"))).alias(
            "is_holder"
        ),
    )
    return [
        {
            "_column": explode(
                array_union(
                    grid.cells_around(centre.x, _SEARCH_RADIUS_CELLS, shift), lit([0])
                )
            )
        },
        {
            "_row": explode(
                array_union(
                    grid.cells_around(centre.y, _SEARCH_RADIUS_CELLS, shift), lit([0])
                )
            )
        },
        {
            "_least": cell.least_distance(Box.at(centre)),
            "_most": cell.greatest_distance(Box.at(centre)),
        },
        {
            "_cell": grid.cell_id(col("_column"), col("_row"), shift),
            "_offer": candidate,
        },
    ]


@built_once
def _shortlist_steps(count: int) -> tuple[Column, Column, Column]:
    """Return a cell's upper bound on the distance to the ``count`` nearest centres, and its two shortlists.

    ``_contenders`` is null unless the cell's candidates are guaranteed to include every centre within that bound.
    """
    distance_bound = col("_enough")
    is_complete = (distance_bound < F.pow(2, "_shift") * _SEARCH_RADIUS_CELLS) | col(
        "_has_all"
    )
    return (
        coalesce(get(sort_array("_offers.most"), count - 1), lit(float("inf"))),
        F.filter("_offers", lambda candidate: candidate["is_holder"])["entry"].alias(
            "_holders"
        ),
        when(
            is_complete,
            F.filter("_offers", lambda candidate: candidate["least"] <= distance_bound)[
                "entry"
            ],
        ).alias("_contenders"),
    )

"""Input tables and the derived views shared by jobs and reports: rings, fences, sightings, homes and projects.

Positions are exposed as ``x`` and ``y`` columns in fixed-point units (see :mod:`areajoin.functions.coordinates`).
"""

import os
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, unix_date

from areajoin.functions.circles import to_float_point, make_circle
from areajoin.functions.geometry import Point
from areajoin.operators.catalog import (
    assemble_rings,
    bounding_circles,
    with_ring_from_text,
)
from areajoin.operators.containment import AreaIndex
from areajoin.operators.groups import first_per_key, drop_nulls
from areajoin.operators.nearest import CircleLocator
from areajoin.operators.positions import with_position
from areajoin.plans.partitions import ensure_parallelism
from areajoin.sources.schemas import EVOLVING_TABLES
from areajoin.sources.tables import MixedSource, ParquetFolder, TableSource

# Sentinel values in published tables for rows with no matching plate or consume cycle.
NO_PLATE = 0
NO_CYCLE = ""

LOCATION_TYPES = ("home", "work")

_CELLS_PER_FENCE_SIDE = 2

type Source = str | os.PathLike | TableSource


def is_located(plate_col: str = "plate_id") -> Column:
    return col(plate_col) != NO_PLATE


def date_desc_sort_key(date_col: str) -> Column:
    """Return a sort key that orders dates descending, with nulls last."""
    return coalesce(-unix_date(date_col), lit(2**31 - 1))


class Dataset:
    """A view of the input tables in a folder of Parquet files, or in any other table source.

    Spatial indexes are built lazily and cached, so all users of an instance share them.
    """

    def __init__(self, spark: SparkSession, source: Source):
        self.spark = spark
        self.source = (
            ParquetFolder(spark, os.fspath(source))
            if isinstance(source, str | os.PathLike)
            else source
        )
        self._tables: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = self.source.read(
                name, merge_schema=name in EVOLVING_TABLES
            )
        return self._tables[name]

    def reading(self, source: TableSource, *tables: str) -> "Dataset":
        """Return a view that reads ``tables`` from ``source``, reusing the plate index if built and still valid."""
        view = Dataset(
            self.spark, MixedSource(self.source, dict.fromkeys(tables, source))
        )
        if "plate_index" in vars(self) and "plate_coordinates" not in tables:
            view.plate_index = self.plate_index
        return view

    @cached_property
    def plate_rings(self) -> DataFrame:
        return assemble_rings(self.table("plate_coordinates"), "plate_id")

    @cached_property
    def cycle_rings(self) -> DataFrame:
        return assemble_rings(self.table("cycle_coordinates"), "cycle_name")

    @cached_property
    def plate_index(self) -> AreaIndex:
        return AreaIndex(self.plate_rings, "plate_id")

    @cached_property
    def cycle_index(self) -> AreaIndex:
        return AreaIndex(self.cycle_rings, "cycle_name")

    @cached_property
    def cycle_locator(self) -> CircleLocator:
        return CircleLocator(bounding_circles(self.cycle_rings), "cycle_name")

    @cached_property
    def own_fence_index(self) -> AreaIndex:
        """An index that matches a sighting to the containing fence with the lowest ID within its ``case_id``."""
        fences = deduplicate_fences(drop_nulls(self.working_fences(), "case_id"))
        return AreaIndex(
            fences, "fence_id", scope=["case_id"], cells_across=_CELLS_PER_FENCE_SIDE
        )

    def with_plate(self, points: DataFrame, prefix: str = "") -> DataFrame:
        """Set ``<prefix>plate_id`` to the lowest ID of any plate containing the position, or to ``NO_PLATE``."""
        out_col = f"{prefix}plate_id"
        return self.plate_index.assign(points, out_col, prefix).withColumn(
            out_col, coalesce(out_col, lit(NO_PLATE))
        )

    def with_nearest_cycle(
        self, points: DataFrame, out_col: str, prefix: str = ""
    ) -> DataFrame:
        """Set ``out_col`` to the position's nearest consume cycle, or to ``NO_CYCLE``."""
        return self.cycle_locator.assign(points, out_col, prefix).withColumn(
            out_col, coalesce(out_col, lit(NO_CYCLE))
        )

    def with_district(self, df: DataFrame, plate_col: str = "plate_id") -> DataFrame:
        """Add the plate's ``district_id``, or null if the plate is not in the ``plates`` table."""
        districts = self.table("plates").select(
            col("plate_id").alias(plate_col), "district_id"
        )
        return df.join(districts, plate_col, "left").select(*df.columns, "district_id")

    def with_city(self, df: DataFrame) -> DataFrame:
        """Add the plate's ``district_id`` and that district's ``city``, or null where a lookup has no match."""
        cities = self.table("districts").select("district_id", "city")
        return self.with_district(df).join(cities, "district_id", "left")

    def parsed_fences(self) -> DataFrame:
        """Return all ``polygon`` fences with a ``ring`` column, which is null if parsing fails."""
        fences = ensure_parallelism(self.table("site_fences"), least_bytes=0)
        return with_ring_from_text(fences.filter("fence_kind = 'polygon'"), "points")

    def fence_rings(self) -> DataFrame:
        return drop_nulls(self.parsed_fences(), "ring").select(
            "fence_id", "case_id", "ring"
        )

    def fence_circles(self) -> DataFrame:
        """Return the ``circle`` fences that have a valid centre and a finite, non-negative radius."""
        radius = col("radius")
        is_circle = (
            (col("fence_kind") == "circle") & (radius >= 0) & (radius < float("inf"))
        )
        fences = with_position(
            self.table("site_fences").filter(is_circle), "center_lng", "center_lat"
        )
        circle = make_circle(to_float_point(Point.named()), radius)
        return drop_nulls(fences, "x").select(
            "fence_id", "case_id", circle.alias("circle")
        )

    def working_fences(self) -> DataFrame:
        """Return all valid fences. Each has either a ``ring`` or a ``circle``."""
        return self.fence_rings().unionByName(
            self.fence_circles(), allowMissingColumns=True
        )

    def sightings(self, *required_cols: str) -> DataFrame:
        """Return sightings with parsed positions, dropping rows with a null in any of ``required_cols``."""
        df = with_position(
            ensure_parallelism(self.table("visitor_map")), "longitude", "latitude"
        )
        return drop_nulls(df, *required_cols)

    def located_sightings(self, *required_cols: str) -> DataFrame:
        """Return sightings that fall within a plate, overwriting ``plate_id`` with the matched plate."""
        return self.with_plate(self.sightings("x", *required_cols)).filter(is_located())

    def sighted_positions(self) -> DataFrame:
        """Count the ``sightings`` at each distinct position."""
        return self.sightings("x").groupBy("x", "y").agg(count("*").alias("sightings"))

    def estimates(self, location_type: str) -> DataFrame:
        """Return the devices' ``"home"`` or ``"work"`` location estimates with parsed positions."""
        return with_position(
            ensure_parallelism(self.table(f"device_{location_type}")),
            f"{location_type}_longitude",
            f"{location_type}_latitude",
        )

    def current(self, location_type: str) -> DataFrame:
        """Return each device's latest valid position as ``mac``, ``x`` and ``y``, breaking ties by lowest x, then y."""
        estimates = drop_nulls(self.estimates(location_type), "mac", "x").select(
            "mac", "update_date", "x", "y"
        )
        return first_per_key(
            estimates, ["mac"], [date_desc_sort_key("update_date"), "x", "y"]
        ).drop("update_date")

    def homes_and_workplaces(self, how: str) -> DataFrame:
        """Join each device's current home (``home_x``, ``home_y``) and workplace, using join type ``how``."""
        home, work = (
            self.current(location_type).toDF(
                "mac", f"{location_type}_x", f"{location_type}_y"
            )
            for location_type in LOCATION_TYPES
        )
        return home.join(work, "mac", how)

    def commuters(self) -> DataFrame:
        """Return devices whose current home and workplace each match a plate (``home_plate_id``, ``work_plate_id``)."""
        devices = self.homes_and_workplaces("inner")
        for location_type in LOCATION_TYPES:
            devices = self.with_plate(devices, f"{location_type}_").filter(
                is_located(f"{location_type}_plate_id")
            )
        return devices

    def projects(self) -> DataFrame:
        """Return the housing projects with parsed positions."""
        return with_position(self.table("project_info"), "lng", "lat")


def source_projects(projects: DataFrame, *columns: str) -> DataFrame:
    """Return the project with the lowest ``id`` for each ``source_project_id``, with the given columns."""
    keyed_projects = drop_nulls(projects, "source_project_id").select(
        "source_project_id", "id", *columns
    )
    return first_per_key(keyed_projects, ["source_project_id"], ["id"])


def deduplicate_fences(fences: DataFrame) -> DataFrame:
    """Keep the lowest ``fence_id`` among a site's identical fences, so each geometry is tested only once."""
    deduplicated = fences.groupBy(*fences.drop("fence_id").columns).agg(
        F.min("fence_id").alias("fence_id")
    )
    return ensure_parallelism(deduplicated, "fence_id", least_bytes=0)


def build_fence_index(fences: DataFrame) -> AreaIndex:
    """Build a spatial index of fences. Fences are small and numerous, so coarse tiles keep the index compact."""
    return AreaIndex(fences, "fence_id", cells_across=_CELLS_PER_FENCE_SIDE)

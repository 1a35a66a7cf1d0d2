"""Spatially join point records to named areas, and enrich tables with area attributes."""

from areajoin.dataset import Dataset
from areajoin.operators.catalog import assemble_rings
from areajoin.operators.containment import AreaIndex
from areajoin.operators.locate import assign_containing, assign_nearest, locate_stream
from areajoin.operators.nearest import CircleLocator

__all__ = [
    "AreaIndex",
    "CircleLocator",
    "Dataset",
    "assemble_rings",
    "assign_containing",
    "assign_nearest",
    "locate_stream",
]

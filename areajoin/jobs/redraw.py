"""Reassign stored sightings after plates have been redrawn, added or removed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct

from areajoin.dataset import NO_PLATE
from areajoin.operators.containment import AreaIndex
from areajoin.operators.locate import locate
from areajoin.plans.lineage import materialize
from areajoin.sources.snapshots import SnapshotTable


def find_changed_outlines(old_rings: DataFrame, new_rings: DataFrame) -> DataFrame:
    """Return the ``plate_id`` and ``ring`` of every outline that appears in only one of the two catalogs."""
    all_rings = old_rings.select("plate_id", "ring").unionByName(
        new_rings.select("plate_id", "ring")
    )
    return (
        all_rings.groupBy("plate_id", "ring").count().filter("count = 1").drop("count")
    )


def relocate_sightings(
    table: SnapshotTable, old_rings: DataFrame, new_rings: DataFrame
) -> DataFrame:
    """Reassign stored sightings using the new outlines, and return counts per old and new plate.

    Only sightings inside the old or new outline of a changed plate can be affected, and only partitions with a
    reassigned sighting are rewritten.
    """
    new_index = AreaIndex(new_rings, "plate_id")
    changed_index = AreaIndex(
        find_changed_outlines(old_rings, new_index.areas), "plate_id"
    )

    candidates = locate(
        table.read(), changed_index, "longitude", "latitude", "changed"
    ).filter("changed IS NOT NULL")
    located = locate(
        candidates, new_index, "longitude", "latitude", "new_plate_id", NO_PLATE
    )
    reassigned = materialize(located.filter("new_plate_id != plate_id"))
    if not reassigned.isEmpty():
        partitions = table.parts_of(reassigned)
        table.overwrite(
            locate(
                table.read(partitions),
                new_index,
                "longitude",
                "latitude",
                "plate_id",
                NO_PLATE,
            ),
            partitions,
        )
    return reassigned.groupBy(
        col("plate_id").alias("old_plate_id"), "new_plate_id"
    ).agg(count("*").alias("sightings"), count_distinct("user_mac").alias("devices"))

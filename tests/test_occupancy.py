"""Tests that only points near an area are shuffled when joining a large index. Devices and fences are synthetic."""

from pyspark.sql.functions import col

from areajoin.functions import grid
from areajoin.functions.coordinates import units
from areajoin.operators.containment import AreaIndex
from areajoin.operators.occupancy import Occupancy
from areajoin.reports.fences import polygon_fence_hits
from tests import brute
from tests.comparing import assert_same_rows, collect_rows
from tests.town import sighting_row, write_tables
from tests.workload import without_broadcasts, workload

SQUARE = "0,0;4,0;4,4;0,4"


def test_sightings_far_from_every_fence_are_not_shuffled(spark, tmp_path):
    sightings = [
        sighting_row("inside", 1, 1),
        *(sighting_row(f"device {lng}", lng, 1) for lng in range(10, 3010)),
    ]
    tables = {
        "site_fences": [(7, 1, "polygon", SQUARE, None, None, None)],
        "visitor_map": sightings,
    }
    with workload(spark) as metrics:
        actual = collect_rows(
            polygon_fence_hits(
                without_broadcasts(spark), write_tables(tmp_path, tables)
            )
        )
    assert actual == [(7, 1, 1, 1)] and metrics.largest_shuffle < len(sightings) / 10


def test_row_level_matches_prune_distant_points_before_shuffle(spark):
    session = without_broadcasts(spark)
    index = AreaIndex(
        brute.create_rings_df(session, {7: brute.parse_ring(SQUARE)}), "key"
    )
    points_df = session.range(3000).selectExpr(
        "id", f"id * {units('1')} AS x", "1L AS y"
    )
    with workload(spark) as metrics:
        actual = collect_rows(index.matches(points_df).select("id", "key"))
    assert_same_rows(actual, [(point_id, 7) for point_id in range(5)])
    assert metrics.largest_shuffle < 300


def test_sketch_has_no_false_negatives_with_more_blocks_than_slots(spark):
    cells_df = (
        without_broadcasts(spark)
        .range(-3000, 3000)
        .selectExpr("id", "int(27 + pmod(id, 3) * 3) AS _shift")
    )
    cell_id = grid.cell_id(col("id") * 9, col("id") * -5, col("_shift"))
    tiles_df = cells_df.withColumns({"_cell": cell_id, "_whole": col("id") % 2 == 0})
    filtered_df = Occupancy(tiles_df, []).by_kind(tiles_df.drop("_whole"))
    assert set(collect_rows(filtered_df.select("id", "_whole"))) >= {
        (key, key % 2 == 0) for key in range(-3000, 3000)
    }

"""Tests that matches against a large index are aggregated before the shuffle. Devices and fences are synthetic."""

import random
from collections import Counter

from pyspark.sql import functions as F

from areajoin.functions.coordinates import units
from areajoin.operators.containment import AreaIndex
from areajoin.plans import settings
from areajoin.reports.fences import polygon_fence_hits
from tests import brute
from tests.comparing import assert_same_rows, collect_rows
from tests.town import sighting_row, write_tables
from tests.workload import without_broadcasts, workload


def test_overlapping_polygon_hits_are_not_shuffled_with_large_index(spark, tmp_path):
    fences = [
        (key, key, "polygon", f"0,0;4,0;4,4.{key:02};0,4", None, None, None)
        for key in range(30)
    ]
    sightings = [sighting_row(f"device {i}", 1, 1) for i in range(3000)]
    folder = write_tables(tmp_path, {"site_fences": fences, "visitor_map": sightings})
    with workload(spark) as metrics:
        actual = collect_rows(polygon_fence_hits(without_broadcasts(spark), folder))
    assert_same_rows(
        actual, [(key, 3000, 3000, 3000 if key == 1 else 0) for key in range(30)]
    )
    assert metrics.largest_shuffle <= len(sightings)


def test_points_are_counted_once_across_block_boundaries_and_skewed_localities(spark):
    session = spark.newSession()
    rng = random.Random(5)
    step = units("0.001")
    session.conf.set(settings.ROWS_PER_TASK, 400)

    def random_point() -> tuple[int, int]:
        return rng.randrange(-90, 90) * step, rng.randrange(-90, 90) * step

    triangles = [(*random_point(), side * step) for side in [9] * 80 + [70, 150, 400]]
    rings = {
        key: [(x, y), (x + side, y), (x, y + side)]
        for key, (x, y, side) in enumerate(triangles)
    }
    points = [random_point() for _ in range(1500)] + [rings[0][1]] * 900
    points_df = session.createDataFrame(
        [(*point, i % 7) for i, point in enumerate(points)],
        "x long, y long, device int",
    )
    matches_df = AreaIndex(
        brute.create_rings_df(session, rings), "key"
    ).counted_matches(points_df, "n", together=["device"])
    expected = Counter(
        key
        for key, ring in rings.items()
        for point in points
        if brute.contains(ring, point)
    )
    assert_same_rows(
        collect_rows(matches_df.groupBy("key").agg(F.sum("n"))), list(expected.items())
    )

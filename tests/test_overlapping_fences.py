"""Tests for overlapping fences, where hits far outnumber sightings. Devices and fences are synthetic."""

import pytest

from areajoin.plans import settings
from areajoin.reports.fences import circle_fence_hits
from tests.comparing import assert_same_rows, collect_rows
from tests.town import sighting_row, write_tables
from tests.workload import workload

FENCES = [(key, key, "circle", None, "1", "1", 0.5 + key / 1000) for key in range(40)]


def test_devices_are_counted_without_shuffling_every_fence_device_pair(spark, tmp_path):
    sightings = [sighting_row(f"device {i}", 1, 1) for i in range(3000)]
    folder = write_tables(tmp_path, {"site_fences": FENCES, "visitor_map": sightings})
    with workload(spark) as metrics:
        actual = collect_rows(circle_fence_hits(spark, folder))
    assert_same_rows(
        actual, [(key, 3000, 3000, 3000 if key == 1 else 0) for key in range(40)]
    )
    assert metrics.largest_shuffle <= 2 * len(sightings)


@pytest.mark.parametrize("limit", [1000, 6000])
def test_device_is_counted_once_with_partially_broadcast_index(spark, tmp_path, limit):
    session = spark.newSession()
    session.conf.set(settings.BROADCAST_BYTES, limit)
    fences = [
        FENCES[0],
        *((key, key, "circle", None, "1.7", "1", 0.5) for key in range(2, 12)),
    ]
    cluster_rows = [sighting_row(f"device {i}", 1, 1) for i in range(300)]
    moving_device_rows = [sighting_row("device 0", x, 1) for x in (0.6, 1.3, 1.45, 2)]
    hits_df = circle_fence_hits(
        session,
        write_tables(
            tmp_path,
            {"site_fences": fences, "visitor_map": cluster_rows + moving_device_rows},
        ),
    )
    assert_same_rows(
        collect_rows(hits_df),
        [(0, 303, 300, 0), *((key, 3, 1, 0) for key in range(2, 12))],
    )


def test_device_split_across_tasks_is_counted_once(cramped, tmp_path):
    skewed_rows = [
        sighting_row(device, 1 + i / 1000, 1, site=None)
        for device in ("busy", None)
        for i in range(200)
    ]
    folder = write_tables(
        tmp_path,
        {
            "site_fences": FENCES[:2],
            "visitor_map": [*skewed_rows, sighting_row("quiet", 1, 1)],
        },
    )
    assert_same_rows(
        collect_rows(circle_fence_hits(cramped, folder)),
        [(0, 401, 2, 0), (1, 401, 2, 1)],
    )

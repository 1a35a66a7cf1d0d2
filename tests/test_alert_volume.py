"""Tests for geofence alerts that far outnumber the input sightings. All devices and geofences are synthetic."""

from datetime import timedelta

from areajoin.dataset import Dataset
from areajoin.streaming.sightings import FenceAlerts
from tests.comparing import assert_same_rows, collect_rows
from tests.town import NOON, sighting_row, write_table, write_tables
from tests.workload import workload


def test_new_day_alerts_avoid_shuffle_and_late_sightings_upsert_alerts(spark, tmp_path):
    fences = [
        (fence_id, fence_id, "circle", None, "1", "1", 0.5 + fence_id / 1000)
        for fence_id in range(40)
    ]
    job = FenceAlerts(
        Dataset(spark, write_tables(tmp_path, {"site_fences": fences})),
        str(tmp_path / "state"),
    )
    devices = [f"device {number}" for number in range(500)]
    days = [NOON + timedelta(days=day) for day in range(3)]

    def ingest_batch(name: str, rows: list[tuple]) -> None:
        write_table(tmp_path / "inbox" / f"{name}.parquet", "visitor_map", rows)
        job.catch_up(str(tmp_path / "inbox"))

    with workload(spark) as metrics:
        for event_time in days[:2]:
            ingest_batch(
                f"day{event_time.day}",
                [sighting_row(device, 1, 1, event_time) for device in devices],
            )
    assert metrics.largest_shuffle <= 2 * len(devices)

    mixed_batch = [
        (devices[0], NOON - timedelta(hours=1)),
        ("newcomer", NOON),
        (devices[0], days[2]),
    ]
    ingest_batch(
        "mixed",
        [sighting_row(device, 1, 1, event_time) for device, event_time in mixed_batch],
    )
    first_seen = {
        (device, event_time.date()): event_time
        for device in devices
        for event_time in days[:2]
    }
    first_seen |= {
        (device, event_time.date()): event_time for device, event_time in mixed_batch
    }
    expected = [
        (fence_id, *device_day, fence_id, event_time)
        for device_day, event_time in first_seen.items()
        for fence_id in range(40)
    ]
    assert_same_rows(collect_rows(job.read()), expected)

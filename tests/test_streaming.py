"""Tests that streams handle late and duplicate rows, and apply a batch exactly once when replayed after a failure."""

import os
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from areajoin.dataset import Dataset
from areajoin.streaming.deals import BackfilledDeals
from areajoin.streaming.runner import TableStream
from areajoin.streaming.sightings import (
    CycleVisits,
    FenceAlerts,
    HourlyFootfall,
    LastPositions,
    LocatedSightings,
)
from tests.comparing import assert_same_rows, collect_rows
from tests.town import sighting_row, square, write_table, write_tables


def at(minutes: int) -> datetime:
    """Return the timestamp offset by the given minutes from 2024-03-05 00:00."""
    return datetime(2024, 3, 5) + timedelta(minutes=minutes)


BATCHES = [
    [
        sighting_row("a", 1, 1, at(-20)),
        sighting_row("a", 3, 1, at(35)),
        sighting_row("b", "N/A", 1, at(0)),
    ],
    [],
    # A duplicate of the first sighting in another number format, and two invalid rows that must not be counted.
    [
        sighting_row("a", "1.0 ", "1e0", at(-20)),
        sighting_row(None, 1, 1, at(0)),
        sighting_row("b", 1, 1, None),
    ],
    # Late rows: one between the first two sightings, one before them, and one outside every area.
    [
        sighting_row("a", 1, 1, at(10)),
        sighting_row("a", 1, 1, at(-55)),
        sighting_row("b", 9, 9, at(-5000)),
    ],
]


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory) -> Dataset:
    plates = {1: square(0.0, 0.0, 2), 2: square(2.0, 0.0, 2)}
    tables = {
        "plate_coordinates": [
            (key, *vertex, i)
            for key, ring in plates.items()
            for i, vertex in enumerate(ring)
        ],
        "cycle_coordinates": [
            ("Centre", str(x), str(y), i) for i, (x, y) in enumerate(square(0, 0, 4))
        ],
        "plates": [(1, "West", 7)],
        "districts": [(7, "Old town", "Town")],
        "site_fences": [
            (1, None, "circle", None, "1", "1", 0.5),
            (2, 5, "polygon", "2,0;4,0;3,2", None, None, None),
        ],
        "project_info": [(1, 100, None, "1", "1", None, None, None, None)],
    }
    return Dataset(spark, write_tables(tmp_path_factory.mktemp("fixed"), tables))


@pytest.fixture
def run(data, tmp_path):
    """Return a stream runner that fails after writing the first batch but before Spark commits it, then restarts."""
    input_dir = tmp_path / "inbox"
    state_dir = str(tmp_path / "state")

    def run_batches(
        stream_cls: type[TableStream], batches: list[list[tuple]]
    ) -> list[tuple]:
        class FailingStream(stream_cls):
            def absorb(self, batch_df, batch_id):
                super().absorb(batch_df, batch_id)
                raise RuntimeError("stopped")

        for i, rows in enumerate(batches):
            write_table(input_dir / f"{i}.parquet", stream_cls.input_table, rows)
            os.utime(input_dir / f"{i}.parquet", (i, i))
        with pytest.raises(StreamingQueryException, match="stopped"):
            FailingStream(data, state_dir).catch_up(str(input_dir), files_per_batch=1)
        resumed_stream = stream_cls(data, state_dir)
        resumed_stream.catch_up(str(input_dir), files_per_batch=1)
        assert resumed_stream.table.progress["batch"] == len(batches) - 1
        return collect_rows(resumed_stream.read())

    return run_batches


def test_each_sighting_is_located_exactly_once(run):
    area_ids = [(1, 7), (2, None), (0, None), *[(1, 7)] * 5, (0, None)]
    rows = [row[:7] for batch in BATCHES for row in batch]
    assert_same_rows(
        run(LocatedSightings, BATCHES),
        [row + ids for row, ids in zip(rows, area_ids, strict=True)],
    )


def test_hourly_footfall_counts_late_rows_and_ignores_duplicates(run):
    assert_same_rows(
        run(HourlyFootfall, BATCHES),
        [(1, at(-60), 2, 1), (1, at(0), 1, 1), (2, at(0), 1, 1)],
    )


def test_late_row_does_not_overwrite_newer_position(run):
    assert sorted(run(LastPositions, BATCHES)) == [
        ("a", at(35), 3, 1, 2, 5),
        ("b", at(-5000), 9, 9, 0, 1),
    ]


def test_late_row_merges_two_visits_across_midnight(run):
    visits = [("a", "Centre", at(-55), at(-55), 1), ("a", "Centre", at(-20), at(35), 4)]
    assert_same_rows(run(CycleVisits, BATCHES), visits)


def test_very_late_row_rewrites_only_partitions_of_affected_visits(run, data, tmp_path):
    long_visit = [
        sighting_row("a", 1, 1, at(minutes)) for minutes in range(600, 5001, 20)
    ]
    actual = run(
        CycleVisits,
        [
            [*long_visit, sighting_row("a", 1, 1, at(20_000))],
            [sighting_row("a", 1, 1, at(570))],
        ],
    )
    assert sorted(actual) == [
        ("a", "Centre", at(570), at(5000), 222),
        ("a", "Centre", at(20_000), at(20_000), 1),
    ]
    superseded = CycleVisits(data, str(tmp_path / "state")).table.superseded_folders()
    assert len(superseded) == 1 and str(at(5000).date()) in superseded[0]


@pytest.mark.parametrize(
    "kind", [HourlyFootfall, LastPositions, CycleVisits, FenceAlerts]
)
def test_late_row_rewrites_only_its_own_bucket(data, tmp_path, kind):
    stream = kind(data, str(tmp_path / "state"))
    input_dir = tmp_path / "inbox"

    def ingest_batch(name: str, rows: list[tuple]) -> set[str]:
        write_table(input_dir / f"{name}.parquet", "visitor_map", rows)
        stream.catch_up(str(input_dir))
        assert data.spark.read.parquet(*stream.table.paths()).count() == 24
        return set(stream.table.paths())

    paths_before = ingest_batch(
        "day",
        [
            sighting_row(f"device {hour}", 1, 1, at(60 * hour + 30))
            for hour in range(24)
        ],
    )
    paths_after = ingest_batch(
        "late", [sighting_row("device 5", 1, 1, at(60 * 5 + 10))]
    )
    assert len(paths_before) == 3 and len(paths_before & paths_after) == 2


def test_late_fence_hit_updates_alert_without_duplicating_it(run):
    march_4 = date(2024, 3, 4)
    march_5 = date(2024, 3, 5)
    alerts = [
        (1, "a", march_4, None, at(-55)),
        (1, "a", march_5, None, at(10)),
        (2, "a", march_5, 5, at(35)),
    ]
    assert_same_rows(run(FenceAlerts, BATCHES), alerts)


def test_only_incomplete_deals_of_known_projects_are_backfilled(run):
    sale = date(2024, 1, 1), Decimal("80.00"), Decimal("1.50")
    unchanged_rows = [
        (2, 100, 0, "", 9, "stale", *sale),
        (3, 555, *[None] * 4, *sale),
        (4, None, *[None] * 4, *sale),
    ]
    actual = run(
        BackfilledDeals, [[(1, 100, 9, "stale", None, None, *sale)], unchanged_rows]
    )
    assert_same_rows(
        actual, [(1, 100, 1, "West", 7, "Old town", *sale), *unchanged_rows]
    )


def test_resuming_table_without_checkpoint_raises(spark, data, tmp_path):
    stream = LocatedSightings(data, str(tmp_path))
    stream.table.append(spark.range(1), batch=5)
    with pytest.raises(FileNotFoundError, match="checkpoint"):
        stream.catch_up(str(tmp_path))

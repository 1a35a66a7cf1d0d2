"""Test read and shuffle volume and malformed line handling when loading deliveries. All input lines are synthetic."""

import json
import re
from datetime import date
from pathlib import Path

import pytest

from areajoin.dataset import Dataset
from areajoin.jobs.intake import load_deliveries
from areajoin.sources.json_lines import read_json_lines
from areajoin.sources.schemas import COLUMNS
from areajoin.sources.snapshots import SnapshotTable
from tests.comparing import assert_same_rows, collect_rows
from tests.workload import workload

MONDAY, TUESDAY, WEDNESDAY = (date(2024, 4, day) for day in (1, 2, 3))


def sighting_json(mac: str | None) -> str:
    return json.dumps(
        {"user_mac": mac, "longitude": "113.11", "latitude": "22.51", "plate_id": 77}
    )


def write_json_lines(
    base_dir: Path, load_date: date, lines: list[str], filename: str = "part.json"
) -> None:
    path = base_dir / "inbox" / f"load_date={load_date}" / filename
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines))


def load(dataset: Dataset, base_dir: Path) -> list[tuple]:
    return collect_rows(
        load_deliveries(dataset, str(base_dir / "inbox"), str(base_dir))
    )


def test_sightings_are_read_once_and_not_shuffled(spark, town, tmp_path):
    dataset = Dataset(spark, town.folder)
    write_json_lines(tmp_path, MONDAY, [sighting_json("a")])
    load(dataset, tmp_path)
    write_json_lines(
        tmp_path, TUESDAY, [sighting_json(f"device {i % 10}") for i in range(2000)]
    )
    with workload(spark) as metrics:
        counts = load(dataset, tmp_path)
    assert_same_rows(
        counts, [(MONDAY, "loaded", 10, 1, 1), (TUESDAY, "loaded", 10, 2000, 10)]
    )
    assert metrics.rows_read == pytest.approx(2000, abs=100)
    assert metrics.all_shuffles < 100


def test_preserves_duplicate_empty_and_truncated_lines(any_session, town, tmp_path):
    truncated = sighting_json("b")[:-1]
    write_json_lines(
        tmp_path,
        MONDAY,
        [
            sighting_json("a"),
            sighting_json("a"),
            sighting_json(None),
            sighting_json(""),
            "{}",
            truncated,
            truncated,
            "",
            "",
        ],
    )
    write_json_lines(tmp_path, MONDAY, [truncated], "other.json")
    write_json_lines(tmp_path, TUESDAY, ["null"] * 100)
    write_json_lines(tmp_path, WEDNESDAY, [])
    loaded_counts = [(MONDAY, "loaded", 10, 4, 2), (MONDAY, "loaded", 0, 1, 0)]
    malformed_counts = [(MONDAY, "broken", 0, 5, 0), (TUESDAY, "broken", 0, 100, 0)]
    assert_same_rows(
        load(Dataset(any_session, town.folder), tmp_path),
        loaded_counts + malformed_counts,
    )

    located_df, malformed_df = (
        SnapshotTable(any_session, str(tmp_path / name)).read()
        for name in ("located", "broken")
    )
    assert located_df.dtypes == list(COLUMNS["visitor_map"].items())
    expected_devices = [("a", 10), ("a", 10), (None, 10), ("", 10), (None, 0)]
    assert_same_rows(
        collect_rows(located_df.select("user_mac", "plate_id")), expected_devices
    )
    expected_lines = [
        (truncated, "part.json", MONDAY),
        ("", "part.json", MONDAY),
    ] * 2 + [(truncated, "other.json", MONDAY)]
    actual_lines = [
        (line, Path(path).name, load_date)
        for line, path, load_date in collect_rows(malformed_df)
    ]
    assert_same_rows(
        actual_lines, expected_lines + [("null", "part.json", TUESDAY)] * 100
    )


def test_only_lines_with_a_bracket_are_checked_twice_for_trailing_text(spark, tmp_path):
    valid_lines = [
        '{"name": "a"}',
        ' {"name": "a"} ',
        '{"name": "]"}',
        '{"name": "a", "more": [1]}',
    ]
    malformed_lines = [
        '{"name": "a"},',
        '{"name": "a"},0',
        '{"name": "a"}]',
        '{"name": "a"}][',
        '{"name": "a"},[',
        " ",
    ]
    write_json_lines(tmp_path, MONDAY, valid_lines + malformed_lines)
    lines_df = read_json_lines(spark, str(tmp_path / "inbox"), "name string")
    parse_results = collect_rows(lines_df.selectExpr("line", "record IS NOT NULL"))
    assert_same_rows(
        parse_results,
        [(line, line in valid_lines) for line in valid_lines + malformed_lines],
    )
    plan = lines_df._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(
        r"NOT Contains\([^)]*\) OR [^ ]*(json_array_length|static_invoke)", plan
    )

import json
import re
import uuid

import pytest

from areajoin.cli import main
from areajoin.sources.schemas import COLUMNS
from areajoin.sources.snapshots import SnapshotTable
from areajoin.sources.warehouse import Warehouse
from tests.comparing import assert_same_rows, collect_rows


@pytest.fixture
def warehouse(spark, town) -> Warehouse:
    return Warehouse.create(spark, town.folder, COLUMNS)


def run(warehouse: Warehouse, *args: object) -> None:
    main(["--database", warehouse.database, *map(str, args)], warehouse.spark)


def test_tag_command_is_configured_by_settings_file(spark, tmp_path):
    warehouse = Warehouse.create(spark)
    vertices_df = spark.sql(
        "VALUES ('07', 0, 0, 1), ('07', 4, 0, 2), ('07', 0, 4, 3) AS t(id, e, n, no)"
    )
    warehouse.overwrite("zones", vertices_df)
    warehouse.overwrite(
        "pings",
        spark.sql(
            "VALUES ('1', '1', 'a'), ('9', '9', 'b') AS t(`at.lng`, `at.lat`, x)"
        ),
    )
    zone_settings = {
        "vertices": "zones",
        "key": "id",
        "longitude": "e",
        "latitude": "n",
        "order": "no",
    }
    tags = [
        {"column": "at.lng", "rule": "containing", "key_type": "int", **zone_settings},
        {"column": "near.by", "rule": "nearest", "key_type": "string", **zone_settings},
    ]
    settings = {
        "input": "pings",
        "longitude": "at.lng",
        "latitude": "at.lat",
        "output": "tagged",
        "tags": tags,
    }
    (tmp_path / "settings.json").write_text(json.dumps(settings))
    run(warehouse, "tag", "--settings", tmp_path / "settings.json")
    tagged_df = warehouse.read("tagged")
    assert tagged_df.columns == ["at.lng", "at.lat", "x", "near.by"]
    assert sorted(collect_rows(tagged_df)) == [(0, "9", "b", "07"), (7, "1", "a", "07")]


def test_projects_command_requires_state_option(spark):
    with pytest.raises(ValueError, match="--state"):
        main(["projects"], spark)


def test_redraw_corrects_daily_footfall(spark, town, warehouse, tmp_path):
    old_warehouse = Warehouse.create(spark, town.folder, ["visitor_map"])
    old_vertices_df = old_warehouse.overwrite(
        "plate_coordinates",
        warehouse.read("plate_coordinates").filter("plate_id != 10"),
    )
    run(old_warehouse, "footfall", "--state", tmp_path)
    warehouse.overwrite("last_year", old_vertices_df)
    run(warehouse, "redraw", "--state", tmp_path, "--old-vertices", "last_year")

    daily_df = (
        SnapshotTable(spark, str(tmp_path / "daily"))
        .read()
        .select("visit_date", "plate_id", "sightings")
    )
    expected_query = "SELECT create_time::DATE, plate, count(*) FROM sightings WHERE create_time IS NOT NULL GROUP BY ALL"
    assert_same_rows(collect_rows(daily_df), town.rows(expected_query, "sightings"))


@pytest.mark.parametrize(
    ("command", "table", "definition"),
    [
        ("catalogs", "fence_catalog", "fence_rings_from_text"),
        ("history", "device_home_history", "device_home_history"),
    ],
)
def test_command_publishes_output_table(town, warehouse, command, table, definition):
    run(warehouse, command)
    town.check(definition, warehouse.read(table))


def test_stream_without_interval_stops_after_processing_available_data(
    spark, town, warehouse, tmp_path
):
    warehouse.read("visitor_map").write.parquet(str(tmp_path / "inbox"))
    run(
        warehouse,
        "stream",
        "located-sightings",
        "--inbox",
        tmp_path / "inbox",
        "--state",
        tmp_path,
    )
    town.check(
        "visitor_plate",
        SnapshotTable(spark, str(tmp_path / "table")).read().drop("district_id"),
    )


def test_report_from_input_folder_is_published_as_table(spark, town):
    target = Warehouse.create(spark)
    run(
        target,
        "--input",
        town.folder,
        "report",
        "plate_shape_measures",
        "--table",
        "measures",
    )
    town.check("plate_shape_measures", target.read("measures"))

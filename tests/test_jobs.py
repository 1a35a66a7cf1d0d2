"""Tests for job output tables, including restarts, reruns and incremental batches."""

import os
from datetime import date

import pytest
from pyspark.sql.functions import col, date_add, expr, lit, transform, when

from areajoin.dataset import LOCATION_TYPES, Dataset
from areajoin.functions.coordinates import units
from areajoin.jobs import catalogs, visitors
from areajoin.jobs.incremental import FootfallTables
from areajoin.jobs.intake import load_deliveries
from areajoin.jobs.profiles import DeviceProfiles
from areajoin.jobs.redraw import relocate_sightings
from areajoin.jobs.refresh import Refresh
from areajoin.operators.locate import assign_containing
from areajoin.sources.snapshots import SnapshotStore, SnapshotTable
from areajoin.sources.tables import MixedSource, ParquetFolder
from areajoin.sources.warehouse import Warehouse
from tests.comparing import assert_same_rows, collect_rows

APRIL = date(2024, 4, 1)


class SimulatedCrash(Exception):
    pass


def crash_before_write(patch: pytest.MonkeyPatch, table_name: str) -> None:
    """Raise ``SimulatedCrash`` just before the named snapshot table is overwritten."""
    original_overwrite = SnapshotTable.overwrite

    def overwrite_or_crash(self, *args, **kwargs):
        if self.folder.endswith(f"/{table_name}"):
            raise SimulatedCrash
        original_overwrite(self, *args, **kwargs)

    patch.setattr(SnapshotTable, "overwrite", overwrite_or_crash)


@pytest.fixture(scope="module")
def data(spark, town) -> Dataset:
    return Dataset(spark, town.folder)


def test_restarted_refresh_skips_completed_jobs(
    spark, town, data, tmp_path, monkeypatch
):
    job_args = (
        Warehouse.create(spark),
        SnapshotStore(spark, str(tmp_path), data.source),
        str(tmp_path / "journal"),
    )
    assert Refresh(data, *job_args).run(stop_after="workplaces") == [
        "visitors",
        "workplaces",
    ]
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        crash_before_write(patch, "deal_info")
        Refresh(data, *job_args).run()
    assert Refresh(data, *job_args).run() == ["projects"]
    assert Refresh(data, *job_args).run() == []
    town.check("refresh_all_outputs", Refresh(data, *job_args).summary())


def test_refresh_validates_all_inputs_before_writing(spark, data, tmp_path):
    invalid_source = ParquetFolder(spark, str(tmp_path))
    warehouse = Warehouse.create(spark)
    data.table("supply_info").drop("units").write.parquet(
        invalid_source.path("supply_info")
    )
    inputs = Dataset(
        spark,
        MixedSource(
            data.source, {"supply_info": invalid_source, "districts": invalid_source}
        ),
    )
    with pytest.raises(
        ValueError, match="districts cannot be read.*supply_info lacks units"
    ):
        Refresh(
            inputs,
            warehouse,
            SnapshotStore(spark, str(tmp_path), inputs.source),
            str(tmp_path / "journal"),
        ).run()
    assert spark.catalog.listTables(warehouse.database) == []


def test_validation_preserves_original_values_of_rejected_rows(spark, town, data):
    valid_df, rejected_df = visitors.validate_sightings(data, Warehouse.create(spark))
    assert set(collect_rows(rejected_df.drop("outcome"))) <= set(
        town.rows("FROM visitor_map")
    )
    combined_df = valid_df.drop("plate_id").union(
        rejected_df.drop("plate_id", "outcome")
    )
    assert_same_rows(
        collect_rows(combined_df),
        town.rows("SELECT * EXCLUDE plate_id FROM visitor_map"),
    )


def store_duplicate_sightings(session, folder, device_expr: str):
    """Write and read back 600 sightings that differ only in load date (one of four) and device.

    ``device_expr`` is a SQL expression that derives the device from ``id``.
    """
    columns = {name: lit(None).cast("string") for name in visitors.SIGHTING_COLUMNS}
    columns |= {
        "user_mac": expr(device_expr),
        "load_date": date_add(lit(APRIL), expr("int(id % 4)")),
    }
    session.range(600).withColumns(columns).drop("id").write.parquet(
        str(folder / "sightings")
    )
    return session.read.parquet(str(folder / "sightings"))


def test_deduplication_shuffles_sightings_once(spark, tmp_path, capsys):
    marked_df = visitors.mark_earliest(
        store_duplicate_sightings(spark, tmp_path, "id div 4")
    )
    marked_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    earliest_df = marked_df.filter("earliest").select("user_mac", "load_date", "copies")
    assert_same_rows(
        collect_rows(earliest_df), [(device, APRIL, 1) for device in range(150)]
    )


def test_skewed_duplicates_are_aggregated_before_sorting(cramped, tmp_path):
    marked_df = visitors.mark_earliest(
        store_duplicate_sightings(cramped, tmp_path, "IF(id < 400, 0, id)")
    )
    hot_key_df = (
        marked_df.filter("user_mac = 0")
        .orderBy("load_date")
        .select("copies", "earliest")
    )
    assert collect_rows(hot_key_df) == [
        (100, True),
        (100, False),
        (100, False),
        (100, False),
    ]
    assert marked_df.filter("user_mac > 0 AND copies = 1 AND earliest").count() == 200


def test_rejected_outlines_are_quarantined(spark, data):
    warehouse = Warehouse.create(spark)
    catalogs.validate_vertices(data, warehouse)
    catalogs.validate_fences(data, warehouse)
    vertices_df = warehouse.read(catalogs.REJECTED_VERTICES_TABLE).select(
        "area_kind", "area_key"
    )
    expected = [
        ("plate", "40"),
        ("plate", "41"),
        ("plate", None),
        ("cycle", None),
        *[("cycle", "broken")] * 2,
    ]
    assert_same_rows(collect_rows(vertices_df), expected)
    fences = dict(
        collect_rows(
            warehouse.read(catalogs.REJECTED_FENCES_TABLE).select("points", "status")
        )
    )
    assert fences == {
        None: "empty",
        ";": "empty",
        "1,2;;3,4": "malformed",
        "1,2;x,4": "malformed",
    }


def test_deliveries_are_located_or_quarantined_exactly_once(spark, data, tmp_path):
    line = '{"user_mac": "a", "longitude": " 113.11", "latitude": "22.51", "create_time": "2024-03-10T02:30:00"}'
    partition_dir = tmp_path / "inbox" / f"load_date={APRIL}"
    partition_dir.mkdir(parents=True)
    (partition_dir / "part.json").write_text("\n".join([line, line, line[:-1], "{}"]))
    for _ in range(2):
        counts = collect_rows(
            load_deliveries(data, str(tmp_path / "inbox"), str(tmp_path))
        )
        assert_same_rows(
            counts,
            [
                (APRIL, "loaded", 10, 2, 1),
                (APRIL, "loaded", 0, 1, 0),
                (APRIL, "broken", 0, 1, 0),
            ],
        )
    [corrupt_record] = SnapshotTable(spark, str(tmp_path / "broken")).read().collect()
    assert corrupt_record.line == line[:-1] and corrupt_record.file.endswith(
        "part.json"
    )

    for text, expected in (
        (line, ("loaded", 10, 1, 1)),
        (line + line, ("broken", 0, 1, 0)),
    ):
        (partition_dir / "part.json").write_text(text)
        assert collect_rows(
            load_deliveries(data, str(tmp_path / "inbox"), str(tmp_path))
        ) == [(APRIL, *expected)]
    assert SnapshotTable(spark, str(tmp_path / "located")).read().isEmpty()


def test_unchanged_deliveries_are_not_reprocessed(data, tmp_path):
    def write_delivery(load_date: date, text: str) -> None:
        file = tmp_path / "inbox" / f"load_date={load_date}" / "part.json"
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_text(text)
        os.utime(file, (1, 1))

    write_delivery(APRIL, "{}")
    load_deliveries(data, str(tmp_path / "inbox"), str(tmp_path))
    # Name, size and mtime are unchanged, so the corrupt record is only detected if the file is read again.
    write_delivery(APRIL, "{{")
    write_delivery(date(2024, 4, 2), "{}")
    counts = collect_rows(load_deliveries(data, str(tmp_path / "inbox"), str(tmp_path)))
    assert sorted(counts) == [
        (APRIL, "loaded", 0, 1, 0),
        (date(2024, 4, 2), "loaded", 0, 1, 0),
    ]


def test_footfall_handles_late_data_across_crashes_and_reruns(
    town, data, tmp_path, monkeypatch
):
    def run_until(cutoff: date) -> FootfallTables:
        tables = FootfallTables(data, str(tmp_path))
        tables.catch_up(data.table("visitor_map").filter(col("load_date") < cutoff))
        return tables

    first_run = run_until(APRIL)
    assert run_until(APRIL).located.folders_by_part == first_run.located.folders_by_part
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        crash_before_write(patch, "daily")
        run_until(date.max)
    last_run = run_until(date.max)

    full_refresh_query = """
        SELECT create_time::DATE, plate, count(*), count(DISTINCT user_mac), count_if(load_date > create_time::DATE)
        FROM sightings WHERE create_time IS NOT NULL GROUP BY ALL
    """
    assert_same_rows(
        collect_rows(last_run.daily.read()), town.rows(full_refresh_query, "sightings")
    )
    assert last_run.located.read().count() == data.table("visitor_map").count()
    assert (
        last_run.daily.folders_by_part["2024-03-10"]
        == first_run.daily.folders_by_part["2024-03-10"]
    )
    assert (
        last_run.daily.folders_by_part["2024-03-31"]
        != first_run.daily.folders_by_part["2024-03-31"]
    )


def test_profile_merge_is_idempotent_and_order_independent(town, data, tmp_path):
    for batch in (1, 0, 1):
        homes_df, workplaces_df = (
            data.table(f"device_{kind}").filter(f"pmod(hash(*), 2) = {batch}")
            for kind in LOCATION_TYPES
        )
        DeviceProfiles(data, str(tmp_path)).merge(homes_df, workplaces_df)
    subquery = "SELECT mac, update_date, plate, cycle_name FROM current_estimates JOIN nearest_cycle USING (x, y)"
    query = f"FROM ({subquery} WHERE place = 'home') FULL JOIN ({subquery} WHERE place = 'work') USING (mac)"
    profiles_df = DeviceProfiles(data, str(tmp_path)).read()
    assert_same_rows(
        collect_rows(profiles_df),
        town.rows(query, "current_estimates", "nearest_cycle"),
    )


def test_relocation_matches_full_recompute_on_new_outlines(spark, data, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), "create_time")
    table.overwrite(visitors.locate_sightings(data, data.table("visitor_map")))
    shifted_ring = transform(
        "ring", lambda vertex: vertex.withField("x", vertex["x"] + units("0.005"))
    )
    new_rings_df = data.plate_rings.filter("plate_id != 2").select(
        expr("IF(plate_id = 30, 3, plate_id) AS plate_id"),
        when(col("plate_id") == 10, shifted_ring).otherwise(col("ring")).alias("ring"),
    )
    recomputed_df = assign_containing(
        table.read(),
        new_rings_df,
        "plate_id",
        "longitude",
        "latitude",
        out="new",
        miss=0,
    )
    changes_df = (
        recomputed_df.filter("plate_id != new").groupBy("plate_id", "new").count()
    )

    assert_same_rows(
        collect_rows(
            relocate_sightings(table, data.plate_rings, new_rings_df).drop("devices")
        ),
        collect_rows(changes_df),
    )
    assert_same_rows(
        collect_rows(table.read()),
        collect_rows(recomputed_df.withColumn("plate_id", col("new")).drop("new")),
    )
    assert relocate_sightings(table, data.plate_rings, new_rings_df).isEmpty()

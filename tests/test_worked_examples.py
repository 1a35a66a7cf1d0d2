"""Tests for reports and jobs on small synthetic inputs, with expected rows and schemas worked out by hand."""

import json
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.types import StructType

from areajoin.dataset import Dataset
from areajoin.jobs import catalogs, deals, demand, geojson, profiles
from areajoin.operators.catalog import assemble_rings
from areajoin.reports import (
    assignments,
    commutes,
    fences,
    ledgers,
    market,
    plausibility,
    quality,
    sites,
    trails,
)
from areajoin.reports.footfall import area_footfall_rollup, visitor_density_grid
from areajoin.reports.surroundings import project_border_distance
from areajoin.sources.warehouse import Warehouse
from tests.comparing import assert_same_rows, collect_rows
from tests.town import NOON, sighting_row, square, write_tables

MONDAY = NOON.date()
NULL_AREAS = (None, None, None, None)
# Plates 1, 2 and 3 are adjacent and span x = 10 to 16; plate 4 spans x = 20 to 22. All span y = 0 to 2.
MAP_TABLES = {
    "plate_coordinates": [
        (plate_id, *vertex, sort_id)
        for plate_id, min_x in ((1, 10.0), (2, 12.0), (3, 14.0), (4, 20.0))
        for sort_id, vertex in enumerate(square(min_x, 0.0, 2))
    ],
    "plates": [(1, "West", 7), (2, None, 7), (3, "East", 99)],
    "districts": [(7, "Old town", "Town")],
}
SITE_FENCE = (1, 1, "polygon", "10,0;11,0;11,1;10,1", None, None, None)


@pytest.fixture
def check(spark, tmp_path):
    def assert_query_result(
        query, expected_schema: str, expected_rows: list[tuple], **tables: list[tuple]
    ) -> None:
        result_df = query(spark, write_tables(tmp_path, MAP_TABLES | tables))
        assert (
            result_df.schema.simpleString()
            == StructType.fromDDL(expected_schema).simpleString()
        )
        assert_same_rows(collect_rows(result_df), expected_rows)

    return assert_query_result


def project_row(
    project_id: int, x: object, y: object = 1, areas: tuple = NULL_AREAS
) -> tuple:
    """Build a project row whose source project id is 100 times its id."""
    return project_id, 100 * project_id, None, str(x), str(y), *areas


def deal_row(
    deal_id: int,
    source_id: int | None,
    amount: str = "100",
    area: str = "1",
    day: date | None = MONDAY,
) -> tuple:
    return deal_id, source_id, *NULL_AREAS, day, Decimal(area), Decimal(amount)


def estimate(device: str, x: object, y: object = 1) -> tuple:
    return device, str(x), str(y), "phone", MONDAY


def after(**offset: float) -> datetime:
    return NOON + timedelta(**offset)


def test_unresolved_rows_get_first_matching_reason(check):
    positions = ["N/A", 18, 21, 15, 13, 11]
    projects = [
        project_row(1, 11, areas=(5, "kept", None, "")),
        *(project_row(2 + n, x) for n, x in enumerate(positions)),
    ]
    reasons = [
        ("not_due", 1),
        ("no_position", 4),
        ("no_plate", 4),
        ("unknown_plate", 4),
        ("unknown_district", 4),
    ]
    expected = [
        ("project_info", n, *reason)
        for n, reason in enumerate([*reasons, ("null_name", 1)], 1)
    ]
    expected += [
        ("deal_info", 1, "null_source", 4),
        ("deal_info", 2, "unknown_source", 4),
    ]
    check(
        ledgers.backfill_unresolved,
        "table_name string, id bigint, reason string, null_columns int",
        [*expected, ("deal_info", 3, "incomplete_project", 1)],
        project_info=projects,
        deal_info=[
            deal_row(1, None),
            deal_row(2, 5),
            deal_row(3, 600),
            deal_row(4, 700),
        ],
    )


def test_coordinates_get_first_matching_verdict(check):
    positions = [
        (" ", "x"),
        ("1,5", 1),
        (0, "4.9E-324"),
        (11, 1),
        (12, 2),
        (1, 11),
        (181, 0),
        (180, 90),
    ]
    counts = {
        "missing": 1,
        "unusable": 1,
        "zero": 1,
        "located": 2,
        "swapped": 1,
        "out_of_range": 1,
        "uncovered": 1,
    }
    check(
        quality.coordinate_quality,
        "table_name string, verdict string, row_count bigint",
        [("visitor_map", *count) for count in counts.items()],
        visitor_map=[sighting_row("a", *position) for position in positions],
    )


def test_catalog_defects_count_affected_rows(check):
    vertices = [
        ("flat", "0", "0", 1),
        ("flat", "1", "1", 1),
        ("flat", "0.0", "0", None),
    ]
    vertices += [("torn", "0", "0", 1), ("torn", "x", "1", 2), (None, "x", "0", None)]
    check(
        catalogs.catalog_defects,
        "area_kind string, area_key string, defect string, bad_rows bigint, total_rows bigint, rejected boolean",
        [
            ("cycle", "flat", "null_sort_id", 1, 3, False),
            ("cycle", "flat", "repeated_sort_id", 2, 3, False),
            ("cycle", "flat", "too_few_vertices", 3, 3, False),
            ("cycle", "torn", "unusable_vertex", 1, 2, True),
            ("cycle", None, "null_key", 1, 1, True),
        ],
        cycle_coordinates=vertices,
    )


def test_device_is_inside_site_if_any_sighting_at_that_timestamp_is_inside(check):
    trail = [(15, 0), (10.5, 10), (15, 10), (11, 20), (15, 40.5), (15, 50), (10, 9000)]
    check(
        sites.site_entries_exits,
        "user_mac string, case_id bigint, event_time timestamp_ntz, event_kind string, seconds_inside double",
        [
            ("a", 1, after(seconds=10), "enter", None),
            ("a", 1, after(seconds=40.5), "exit", 30.5),
            ("a", 1, after(seconds=9000), "enter", None),
        ],
        visitor_map=[
            *(sighting_row("a", x, 1, after(seconds=offset)) for x, offset in trail),
            sighting_row("b", 11, 1, site=2),
        ],
        site_fences=[SITE_FENCE],
    )


def test_fence_hits_include_sightings_from_all_sites(check):
    rows = [sighting_row("a", 10.5, 0.5)] * 2 + [
        sighting_row("a", 11, 1, site=2),
        sighting_row(None, 10.4, 0.5, site=None),
    ]
    check(
        fences.polygon_fence_hits,
        "fence_id bigint, sightings bigint, devices bigint, own_sightings bigint",
        [(1, 4, 1, 2), (2, 0, 0, 0)],
        visitor_map=[*rows, sighting_row("b", 11.001, 1)],
        site_fences=[SITE_FENCE, (2, 1, "polygon", "0,0;1,0;1,1", None, None, None)],
    )


def test_passing_commuters_exclude_those_with_endpoint_in_plate(check):
    check(
        commutes.commute_plate_crossings,
        "plate_id bigint, crossing_commuters bigint, passing_commuters bigint",
        [(1, 2, 0), (2, 2, 1), (3, 1, 0), (4, 0, 0)],
        device_home=[
            estimate(device, 11)
            for device in ("across", "to the border", "within", "off the map")
        ],
        device_work=[
            *map(
                estimate,
                ("across", "to the border", "within", "off the map"),
                (15, 12, 11.5, 30),
            )
        ],
    )


def test_flows_exclude_commuters_with_endpoint_outside_all_plates(check):
    check(
        commutes.commute_plate_flows,
        "home_plate_id bigint, work_plate_id bigint, commuters bigint, home_share double, mean_distance double",
        [(1, 1, 1, 1 / 3, 0.5), (1, 3, 2, 2 / 3, 4.5)],
        device_home=[
            *(estimate(device, 11) for device in "aabcd"),
            estimate("a", 13),
            estimate("b", "N/A"),
        ],
        device_work=[*map(estimate, "abcde", (15, 16, 11.5, 30, 15))],
    )


def test_stay_ends_on_plate_change_or_gap_over_30_minutes(check):
    trail = [(11, 0), (11, 0), ("N/A", 5), (11, 30), (11, 60.5), (18, 61), (13, 61)]
    stays = [(1, 0, 30, 3), (1, 60.5, 60.5, 1), (0, 61, 61, 1), (2, 61, 61, 1)]
    check(
        trails.device_plate_stays,
        "user_mac string, stay_no bigint, plate_id bigint, first_time timestamp_ntz, last_time timestamp_ntz, "
        "sightings bigint",
        [
            ("a", stay_no, plate_id, after(minutes=start), after(minutes=end), count)
            for stay_no, (plate_id, start, end, count) in enumerate(stays, 1)
        ],
        visitor_map=[
            *(sighting_row("a", x, 1, after(minutes=offset)) for x, offset in trail),
            sighting_row(None, 11, 1),
        ],
    )


def test_transitions_span_at_most_two_hours_and_skip_unlocated_sightings(check):
    trail = [
        ("a", 11, 0),
        ("a", 18, 60),
        ("a", 13, 120),
        ("a", 15, 240.5),
        ("b", 13, 0),
        ("b", 11, 0),
        ("b", 11, 0),
    ]
    check(
        trails.plate_transitions,
        "from_plate_id bigint, to_plate_id bigint, moves bigint, devices bigint, mean_seconds double",
        [(1, 2, 2, 2, 3600.0)],
        visitor_map=[
            sighting_row(device, x, 1, after(minutes=offset))
            for device, x, offset in trail
        ],
    )


def test_site_pairs_require_at_least_two_shared_devices(check):
    sites_by_device = {"a": [1, 1, 2, 3], "b": [1, 2], "c": [1], "d": [2], None: [1, 3]}
    visits = [
        sighting_row(device, 10.5, 0.5, site=site)
        for device, site_ids in sites_by_device.items()
        for site in site_ids
    ]
    check(
        sites.site_shared_visitors,
        "case_a bigint, case_b bigint, shared_devices bigint, overlap_share double",
        [(1, 2, 2, 0.5)],
        visitor_map=[*visits, sighting_row("b", 15, 1, site=3)],
        site_fences=[(site, site, *SITE_FENCE[2:]) for site in (1, 2, 3)],
    )


def test_null_stored_plate_is_treated_as_unassigned(check):
    stored = [
        (18, None, 1),
        ("N/A", 0, 2),
        (11, None, None),
        (18, 1, 1),
        (11, 1, 1),
        (11, 1, 1),
        (13, 1, 1),
    ]
    check(
        assignments.visitor_plate_changes,
        "old_plate_id bigint, new_plate_id bigint, change_kind string, sightings bigint, sites bigint",
        [
            (0, 0, "unplaced", 2, 2),
            (0, 1, "filled", 1, 0),
            (1, 0, "cleared", 1, 1),
            (1, 1, "kept", 2, 1),
            (1, 2, "moved", 1, 1),
        ],
        visitor_map=[
            (*sighting_row("a", x, 1, site=site)[:-2], plate_id, MONDAY)
            for x, plate_id, site in stored
        ],
    )


def test_duplicate_source_id_resolves_to_lowest_project_id(check):
    conflicting_projects = [
        (n, 100, *project_row(n, x)[2:])
        for n, x in ((1, "N/A"), (2, 11), (3, 11.5), (4, 13))
    ]
    complete_deal = (3, 100, 1, "West", 7, "Old town", *deal_row(3, 100)[6:])
    check(
        ledgers.source_project_conflicts,
        "source_project_id bigint, projects bigint, chosen_id bigint, chosen_plate_id bigint, distinct_plates bigint, "
        "exposed_rows bigint",
        [(100, 4, 1, 0, 2, 2)],
        project_info=[*conflicting_projects, project_row(5, 11)],
        deal_info=[deal_row(1, 100), deal_row(2, 100), complete_deal, deal_row(4, 500)],
    )


def test_rollup_sums_sightings_and_counts_distinct_devices_per_level(check):
    groups = [
        ("plate", "Town", 7, 1, 2, 1),
        ("plate", "Town", 7, 2, 1, 1),
        ("plate", None, None, 4, 1, 1),
    ]
    groups += [
        ("district", "Town", 7, None, 3, 1),
        ("district", None, None, None, 1, 1),
    ]
    groups += [
        ("city", "Town", None, None, 3, 1),
        ("city", None, None, None, 1, 1),
        ("all", None, None, None, 4, 2),
    ]
    valid_rows = [
        sighting_row("a", 11, 1),
        sighting_row(None, 11, 1),
        sighting_row("a", 13, 1, after(days=6)),
        sighting_row("b", 21, 1),
    ]
    check(
        area_footfall_rollup,
        "week_start date, area_level string, city string, district_id bigint, plate_id bigint, sightings bigint, "
        "devices bigint",
        [(MONDAY, *group) for group in groups],
        visitor_map=[
            *valid_rows,
            sighting_row("c", 18, 1),
            sighting_row("c", 11, 1, None),
        ],
    )


def test_density_grid_floors_coordinates_and_breaks_ties_by_lowest_plate_id(check):
    cells = [(scale, 12 * scale, scale, 2, 1, 1) for scale in (10, 100, 1000)]
    cells += [(10, -1, 0, 1, 0, 0), (100, -2, 0, 1, 0, 0), (1000, -15, 0, 1, 0, 0)]
    check(
        visitor_density_grid,
        "cells_per_degree int, cell_x bigint, cell_y bigint, sightings bigint, devices bigint, main_plate_id bigint",
        cells,
        visitor_map=[
            sighting_row("a", 12, 1),
            sighting_row("a", 12.0005, 1),
            sighting_row(None, -0.015, 0),
            sighting_row("b", "", 1),
        ],
    )


def test_returning_to_previous_home_plate_starts_new_validity_period(check):
    weeks = [MONDAY + timedelta(weeks=offset) for offset in range(4)]
    homes = [(11, 0), (11.5, 1), (15, 1), (18, 2), (11, 3), (11, 3)]
    check(
        profiles.device_home_history,
        "mac string, valid_from date, valid_to date, plate_id bigint, previous_plate_id bigint",
        [
            ("a", weeks[0], weeks[2], 1, None),
            ("a", weeks[2], weeks[3], 0, 1),
            ("a", weeks[3], None, 1, 0),
        ],
        device_home=[(*estimate("a", x)[:-1], weeks[week]) for x, week in homes],
    )


def test_border_distance_for_inside_outside_and_missing_positions(check):
    check(
        project_border_distance,
        "id bigint, plate_id bigint, contained boolean, border_distance double",
        [
            (1, 1, True, 0.25),
            (2, 1, True, 0.0),
            (3, 3, False, 2.0),
            (4, 4, False, 5.0),
            (5, 0, False, None),
        ],
        project_info=[
            project_row(1, 10.25),
            project_row(2, 12),
            project_row(3, 18),
            project_row(4, 25, 6),
            project_row(5, ""),
        ],
    )


def test_drift_reports_first_mismatch_for_projects_skipped_by_backfill(check):
    stored_areas = [
        (2, "West", 8, "Old town"),
        (1, "West", 8, "x"),
        (1, "west", 7, "Old town"),
        (1, "West", 7, "Old town"),
    ]
    check(
        ledgers.project_area_drift,
        "id bigint, stored_plate_id bigint, located_plate_id bigint, drift string",
        [(1, 2, 1, "plate"), (2, 1, 1, "district"), (3, 1, 1, "name")],
        project_info=[
            project_row(n, 11, areas=areas)
            for n, areas in enumerate([*stored_areas, NULL_AREAS], 1)
        ],
    )


def test_position_shared_by_five_devices_is_flagged_as_fallback(check):
    check(
        plausibility.fallback_positions,
        "x decimal(17,12), y decimal(17,12), plate_id bigint, sightings bigint, devices bigint, plate_share double",
        [(Decimal("11.000000000000"), Decimal("1.000000000000"), 1, 6, 5, 0.6)],
        visitor_map=[sighting_row(device, 11, 1) for device in "abcdee"]
        + [sighting_row(device, 10.5, 1) for device in "abcd"],
    )


def test_reported_cities_are_compared_with_located_cities(check):
    check(
        plausibility.reported_city_agreement,
        "reported_city string, located_city string, sightings bigint, reported_share double",
        [("Town", "Town", 3, 0.75), ("Town", None, 1, 0.25)],
        visitor_map=[sighting_row("a", x, 1) for x in (11, 11, 13, 15, 30)],
    )


def test_sightings_across_midnight_count_as_one_night(check):
    night_sightings = [(11, 10), (11, 17.9), (11, 42), (13, 11), (13, 35)]
    check(
        plausibility.home_estimate_check,
        "mac string, home_plate_id bigint, night_plate_id bigint, nights bigint, agrees boolean",
        [("a", 1, 2, 2, False)],
        visitor_map=[
            sighting_row("a", x, 1, after(hours=hours)) for x, hours in night_sightings
        ],
        device_home=[estimate("a", 11)],
    )


def test_nearest_cycle_assignment_is_audited_against_outline(check):
    check(
        assignments.cycle_assignment_audit,
        "cycle_name string, estimates long, in_outline long, in_other_outline long, "
        "beyond_circle long, farthest double",
        [("Centre", 3, 1, 0, 1, 5.0)],
        cycle_coordinates=[
            ("Centre", str(x), str(y), sort_id)
            for sort_id, (x, y) in enumerate(square(0, 0, 2))
        ],
        device_home=[estimate("a", 1), estimate("b", 2.25)],
        device_work=[estimate("a", 4, 5)],
    )


def test_recent_prospects_use_four_week_rolling_window(check):
    def week_start(offset: int) -> date:
        return MONDAY + timedelta(weeks=offset)

    visits = [("a", 0), ("a", 0), ("b", 0), ("a", 1), ("c", 1)]
    counts_ddl = ", ".join(
        f"{name} bigint" for name in ("prospects", "new_prospects", "local_prospects")
    )
    check(
        demand.plate_demand_weekly,
        f"plate_id bigint, week_start date, {counts_ddl}, recent_prospects bigint, deals bigint, deals_per_prospect double",
        [
            (1, week_start(0), 2, 2, 1, 2, 0, 0.0),
            (1, week_start(1), 2, 1, 1, 3, 0, 0.0),
            (1, week_start(4), 0, 0, 0, 2, 1, 0.5),
            (1, week_start(5), 0, 0, 0, 0, 1, None),
        ],
        visitor_map=[
            *(
                sighting_row(device, 10.5, 1, after(weeks=weeks))
                for device, weeks in visits
            ),
            sighting_row("d", 11.5, 1),
        ],
        site_fences=[SITE_FENCE],
        device_home=[estimate("a", 11), estimate("b", 13)],
        project_info=[project_row(1, 11)],
        deal_info=[
            deal_row(1, 100, day=week_start(4)),
            deal_row(2, 100, day=week_start(5)),
            deal_row(3, 100, "-1"),
        ],
    )


def test_spike_is_detected_just_above_speed_threshold(check):
    # A device can travel at most 0.02 degrees in ten seconds.
    trails_by_device = {
        "just within": ("11.99", "12.01", "11.99"),
        "beyond": ("11.99", "12.010000000001", "11.99"),
    }
    trails_by_device["moving on"] = ("11", "13", "15")
    rows = [
        sighting_row(device, x, 1, after(seconds=10 * step))
        for device, trail in trails_by_device.items()
        for step, x in enumerate(trail)
    ]
    position_ddl = "x decimal(17,12), y decimal(17,12)"
    check(
        trails.device_trail_spikes,
        f"user_mac string, create_time timestamp_ntz, {position_ddl}, "
        "sightings long, plate_id long, previous_plate_id long",
        [
            (
                "beyond",
                after(seconds=10),
                Decimal("12.010000000001"),
                Decimal(1),
                2,
                2,
                1,
            )
        ],
        visitor_map=rows * 2,
    )


def test_comparables_break_distance_ties_by_id_and_exclude_self(check):
    quarter_start = date(2024, 1, 1)
    expected = [
        (
            project_id,
            quarter_start,
            rank,
            other_id,
            5.0 if project_id == 8 else 0.0,
            10.0 * project_id,
            10.0 * other_id,
        )
        for project_id in range(1, 9)
        for rank, other_id in enumerate(
            [other_id for other_id in range(1, 8) if other_id != project_id][:5], 1
        )
    ]
    check(
        market.project_comparables,
        "project_id bigint, quarter_start date, comparable_rank int, comparable_id bigint, "
        "distance double, price double, comparable_price double",
        expected,
        project_info=[
            *(project_row(n, 11) for n in range(1, 8)),
            project_row(8, 14, 5),
            project_row(9, 0, 0),
            project_row(10, 14, 5),
        ],
        deal_info=[
            *(deal_row(n, 100 * n, str(20 * n), "2") for n in range(1, 10)),
            deal_row(10, 1000, day=date(2024, 4, 1)),
        ],
    )


def test_price_outliers_use_exact_comparison_with_lower_median(check):
    # The lower median of the six prices is 100/3. Deals 2 and 5 are at exactly a tenth and ten times that.
    prices = [
        ("3.33", "1"),
        ("10", "3"),
        ("100", "3"),
        ("50", "1"),
        ("1000", "3"),
        ("333.34", "1"),
    ]
    rows = [deal_row(deal_id, 100, *price) for deal_id, price in enumerate(prices, 1)]
    rows += [
        deal_row(7, 100, "50"),
        deal_row(8, 100, "-50", "0"),
        deal_row(9, 100, day=None),
        deal_row(10, None, "999999"),
    ]
    outcomes = ["price_outlier", *["accepted"] * 4, "price_outlier"]
    expected = [
        (deal_id, deal_id, 1, outcome, 100 / 3)
        for deal_id, outcome in enumerate(outcomes, 1)
    ]
    expected += [
        (7, 4, 1, "duplicate", None),
        (8, 8, 1, "cancelled", None),
        (9, 9, 1, "incomplete", None),
    ]
    check(
        deals.deal_ledger_cleaning,
        "id bigint, first_id bigint, located_plate_id bigint, outcome string, plate_price double",
        [*expected, (10, 10, 0, "accepted", None)],
        project_info=[project_row(1, 11)],
        deal_info=rows,
    )


def test_geojson_round_trip_preserves_outlines_and_quarantines_invalid_lines(
    spark, tmp_path
):
    clockwise = "0,0;0,0;0,99999.000000000001;1e-12,0;0,0"
    outlines = [
        (fence_id, 1, "polygon", text, None, None, None)
        for fence_id, text in ((1, clockwise), (2, "0,0;1,1;0,0"))
    ]
    dataset = Dataset(spark, write_tables(tmp_path, {"site_fences": outlines}))
    warehouse = Warehouse.create(spark)
    export_dir = tmp_path / "features"
    assert collect_rows(
        geojson.export_outlines(
            geojson.get_all_outlines(dataset), str(export_dir), warehouse
        )
    ) == [("fence", "2", 2)]

    [line] = [
        line
        for file in export_dir.glob("part-*")
        for line in file.read_text().splitlines()
    ]
    ring = [[0, 0], [Decimal("1e-12"), 0], [0, Decimal("99999.000000000001")]]
    assert json.loads(line, parse_float=Decimal) == {
        "type": "Feature",
        "properties": {"area_kind": "fence", "area_key": "1"},
        "geometry": {"type": "Polygon", "coordinates": [[*ring, ring[0]]]},
    }

    def build_feature(*rings: list, key: str | None = "9") -> str:
        properties = {"area_kind": "plate", "area_key": key}
        geometry = {"type": "Polygon", "coordinates": rings}
        return json.dumps(
            {"type": "Feature", "properties": properties, "geometry": geometry}
        )

    triangle = [[0, 0], [1, 0], [0, 1], [0, 0]]
    expected_rejections = {
        line + " x": "unreadable",
        line.replace("Polygon", "MultiLineString"): "not_a_polygon",
        build_feature(triangle, key=None): "unnamed_area",
        build_feature(triangle, triangle): "not_one_ring",
        build_feature([[0, 0], [1], [0, 1], [0, 0]]): "bad_position",
        build_feature([]): "not_closed",
        build_feature(triangle): "conflicting_outlines",
        build_feature(triangle[::-1]): "conflicting_outlines",
    }
    (export_dir / "by-hand.json").write_text("\n".join([line, *expected_rejections]))
    vertices_df = geojson.load_outlines(spark, str(export_dir), warehouse)
    assert sorted(collect_rows(vertices_df)) == [
        ("fence", "1", sort_id, *vertex) for sort_id, vertex in enumerate(ring, 1)
    ]
    assert (
        dict(collect_rows(warehouse.read(geojson.REJECTED_TABLE).drop("file")))
        == expected_rejections
    )

    reassembled_df = assemble_rings(vertices_df, "area_key", "x", "y").selectExpr(
        "'fence' AS area_kind", "*"
    )
    geojson.export_outlines(reassembled_df, str(tmp_path / "again"), warehouse)
    assert collect_rows(spark.read.text(str(tmp_path / "again"))) == [(line,)]

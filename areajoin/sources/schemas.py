"""Input table schemas and validation."""

from collections.abc import Callable, Collection, Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

AREA_COLUMNS = ("plate_id", "plate_name", "district_id", "district_name")
LEDGERS = ("deal_info", "marketable_info", "supply_info")

# These tables have had columns added and dropped over time, so they are read with schema merging.
EVOLVING_TABLES = ("device_home", "device_work")

_AREA_SCHEMA = {
    "plate_id": "bigint",
    "plate_name": "string",
    "district_id": "bigint",
    "district_name": "string",
}
_LEDGER_SCHEMA = {"id": "bigint", "source_project_id": "bigint", **_AREA_SCHEMA}


def _device_schema(location_type: str) -> dict[str, str]:
    position_columns = {
        f"{location_type}_longitude": "string",
        f"{location_type}_latitude": "string",
    }
    return {
        "mac": "string",
        **position_columns,
        "device_type": "string",
        "update_date": "date",
    }


COLUMNS: dict[str, dict[str, str]] = {
    "plate_coordinates": {
        "plate_id": "bigint",
        "lng": "float",
        "lat": "float",
        "sort_id": "int",
    },
    "cycle_coordinates": {
        "cycle_name": "string",
        "lng": "string",
        "lat": "string",
        "sort_id": "int",
    },
    "plates": {"plate_id": "bigint", "plate_name": "string", "district_id": "bigint"},
    "districts": {"district_id": "bigint", "district_name": "string", "city": "string"},
    "visitor_map": {
        "visit_type": "string",
        "user_mac": "string",
        "longitude": "string",
        "latitude": "string",
        "case_id": "bigint",
        "city": "string",
        "create_time": "timestamp_ntz",
        "plate_id": "bigint",
        "load_date": "date",
    },
    "device_home": _device_schema("home"),
    "device_work": _device_schema("work"),
    "site_fences": {
        "fence_id": "bigint",
        "case_id": "bigint",
        "fence_kind": "string",
        "points": "string",
        "center_lng": "string",
        "center_lat": "string",
        "radius": "float",
    },
    "project_info": {
        "id": "bigint",
        "source_project_id": "bigint",
        "project_name": "string",
        "lng": "string",
        "lat": "string",
        **_AREA_SCHEMA,
    },
    "deal_info": {
        **_LEDGER_SCHEMA,
        "deal_date": "date",
        "floor_area": "decimal(12,2)",
        "amount": "decimal(14,2)",
    },
    "marketable_info": {
        **_LEDGER_SCHEMA,
        "stock_date": "date",
        "units": "int",
        "floor_area": "decimal(12,2)",
    },
    "supply_info": {
        **_LEDGER_SCHEMA,
        "supply_date": "date",
        "units": "int",
        "floor_area": "decimal(12,2)",
    },
}


def declared_schema(table: str, without: Iterable[str] = ()) -> str:
    """Return the table's schema as a DDL string, for readers that must not rely on schema inference."""
    return ", ".join(
        f"{name} {data_type}"
        for name, data_type in COLUMNS[table].items()
        if name not in without
    )


def validate_inputs(
    read_table: Callable[[str], DataFrame],
    tables: Iterable[str],
    unused: Collection[str] = (),
) -> None:
    """Raise a single ``ValueError`` listing any missing tables and columns, ignoring the ``unused`` columns."""
    errors = []
    for table in tables:
        try:
            actual_columns = read_table(table).columns
        except AnalysisException as error:
            errors.append(f"{table} cannot be read ({error.getCondition()})")
            continue
        if missing := [
            name
            for name in COLUMNS[table]
            if name not in actual_columns and name not in unused
        ]:
            errors.append(f"{table} lacks {', '.join(missing)}")
    if errors:
        raise ValueError("; ".join(errors))

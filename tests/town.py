"""Test dataset for a small town, with tables that cover edge cases and malformed rows.

All data is synthetic, including the device addresses and the deliberately corrupted coordinates.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from areajoin.sources.schemas import COLUMNS

NOON = datetime(2024, 3, 4, 12)
DEFAULT_MAC_ADDRESS = "02:00:00:00:00:00"
INVALID_COORDINATES = [
    None,
    "",
    " \t",
    "N/A",
    "\\N",
    "NaN",
    "1e300",
    "113,1",
    "１１３.１",
    "1d",
    "0x1p3",
    "1\n2",
    "100000",
]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "float": pa.float32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(12,2)": pa.decimal128(12, 2),
    "decimal(14,2)": pa.decimal128(14, 2),
}


def square(west: float, south: float, side: float) -> list[tuple[float, float]]:
    return [
        (west, south),
        (west + side, south),
        (west + side, south + side),
        (west, south + side),
    ]


def sighting_row(
    device: str | None,
    x: object,
    y: object,
    time: datetime | None = NOON,
    site: int | None = 1,
) -> tuple:
    """Build a ``visitor_map`` row."""
    return "gps", device, str(x), str(y), site, "Town", time, None, NOON.date()


# Polygon vertices as offsets from the town's origin, in thousandths of a degree.
_PLATES = {
    **{
        10 + 3 * row + column: square(20 * column, 20 * row, 20)
        for row in range(3)
        for column in range(3)
    },
    2: square(25, 25, 6),
    30: [(50, 10), (70, 0), (75, 30)],
    31: [(80, 0), (100, 20), (100, 0), (80, 20)],
    32: square(80, 40, 10)[::-1] + [(80, 50)],
    33: [(70, 70)],
    34: [(0, 70), (20, 90)],
}
_CYCLES = {
    "Harbour": square(5, 5, 14),
    "harbour": square(5, 5, 14),
    "Harbour ": [(10, 10), (45, 15), (30, 50)],
    "007": square(40, 40, 12),
    "3000000000": square(82, 2, 8),
    "港口": [(60, 30), (72, 42), (72, 30), (60, 42)],
    "flat": [(0, 60), (10, 60), (20, 60)],
}
_SITES = {
    1: (10, 10),
    2: (30, 28),
    3: (41, 40),
    4: (85, 45),
    5: (12, 11),
    6: (120, 120),
}


def write_table(path: Path, table: str, rows: list[tuple]) -> None:
    schema = pa.schema(
        {name: _ARROW_TYPES[data_type] for name, data_type in COLUMNS[table].items()}
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_tables(folder: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every input table to a folder as Parquet. Tables missing from ``tables`` are written empty."""
    for table in COLUMNS:
        write_table(folder / f"{table}.parquet", table, tables.get(table, []))
    return str(folder)


def build_town() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    plate_vertices = [
        (key, *map(float, _format_position(*vertex)), seq)
        for key, ring in _PLATES.items()
        for seq, vertex in enumerate(ring)
    ]
    plate_vertices += plate_vertices[:4] + [
        (40, 113.1, None, 1),
        (41, float("nan"), 22.5, None),
        (None, 1.0, 1.0, 1),
    ]
    cycle_vertices = [
        (key, *_format_position(*vertex), seq or None)
        for key, ring in _CYCLES.items()
        for seq, vertex in enumerate(ring)
    ]
    cycle_vertices += [
        ("broken", "N/A", "22.5", 1),
        ("broken", "113.1", "22.5", 1),
        (None, "1", "1", 1),
    ]
    district_by_plate = {
        10: 1,
        11: 1,
        12: 2,
        13: 1,
        14: None,
        15: None,
        16: 99,
        17: None,
        2: 2,
        30: 3,
        31: 3,
        77: 1,
    }
    tables = {
        "plate_coordinates": plate_vertices,
        "cycle_coordinates": cycle_vertices,
        "plates": [
            (key, None if key == 11 else f"plate {key}", district)
            for key, district in district_by_plate.items()
        ],
        "districts": [
            (1, "West", "Town"),
            (2, None, "Town"),
            (3, "East", None),
            (4, "Empty", "Elsewhere"),
        ],
        "site_fences": [
            (fence_id, *fence) for fence_id, fence in enumerate(_fences(), 1)
        ],
        "visitor_map": _random_sightings(rng),
        "device_home": _random_location_estimates(rng),
        "device_work": _random_location_estimates(rng),
        "project_info": [
            (
                row_id,
                _random_source_id(rng),
                f"estate {row_id}",
                *_random_position(rng),
                *_areas(rng),
            )
            for row_id in range(1, 91)
        ],
        "deal_info": [
            (
                *_random_ledger_row(rng, row_id),
                _random_amount(rng, 120),
                _random_amount(rng, 900_000),
            )
            for row_id in range(300)
        ],
    }
    for ledger in ("marketable_info", "supply_info"):
        tables[ledger] = [
            (*_random_ledger_row(rng, row_id), rng.choice([None, 0, 3, 40]), None)
            for row_id in range(100)
        ]
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _format_position(x: float, y: float) -> tuple[str, str]:
    return f"{113.1 + x / 1000:.7f}", f"{22.5 + y / 1000:.7f}"


def _random_position(rng: random.Random) -> tuple[str | None, str | None]:
    lng, lat = _format_position(rng.uniform(-5, 100), rng.uniform(-5, 70))
    grid_point = _format_position(5 * rng.randrange(20), 5 * rng.randrange(16))
    edge_cases = [
        (lat, lng),
        ("0.0", "4.9E-324"),
        ("-70.5", "-33.25"),
        (f" +{lng}\r", f"{lat}e0"),
        ("200", "1"),
    ]
    invalid_position = (rng.choice(INVALID_COORDINATES), lat)[:: rng.choice([1, -1])]
    return rng.choices(
        [
            (lng, lat),
            grid_point,
            _format_position(10, 10),
            rng.choice(edge_cases),
            invalid_position,
        ],
        [5, 3, 3, 1, 1],
    )[0]


def _random_device(rng: random.Random) -> str | None:
    return rng.choices(
        [f"device {rng.randrange(70)}", DEFAULT_MAC_ADDRESS, "", None], [20, 10, 1, 1]
    )[0]


def _fences() -> list[tuple]:
    fences = []
    edge_case_suffixes = {1: ";;", 2: ",9", 3: " "}
    edge_case_radii = {1: 0.0, 2: -1.0, 3: float("nan")}
    for site, (x, y) in _SITES.items():
        polygon = ";".join(
            ",".join(_format_position(*vertex)) for vertex in square(x - 3, y - 3, 6)
        )
        fences.append(
            (
                site,
                "polygon",
                polygon + edge_case_suffixes.get(site, ""),
                None,
                None,
                None,
            )
        )
        fences.append(
            (
                site,
                "circle",
                None,
                *_format_position(x + 1, y),
                edge_case_radii.get(site, 0.003),
            )
        )
    large_polygon = ";".join(
        ",".join(_format_position(*vertex))
        for vertex in [(-9, -9), (95, 60), (95, -9), (-9, 60)]
    )
    null_site_fences = [
        (None, "polygon", text, None, None, None)
        for text in (large_polygon, large_polygon, None, ";", "1,2;;3,4", "1,2;x,4")
    ]
    invalid_fences = [
        (7, "Polygon", large_polygon, None, None, None),
        (7, "circle", None, "N/A", "22.5", 1.0),
    ]
    extreme_fences = [
        (8, "polygon", "5,5", None, None, None),
        (8, "circle", None, "0", "0", 3e38),
    ]
    return fences + fences[:2] * 4 + null_site_fences + invalid_fences + extreme_fences


def _random_sightings(rng: random.Random) -> list[tuple]:
    rows = []
    for _ in range(220):
        device = _random_device(rng)
        site = rng.choice([1, 1, *_SITES, 7, None])
        day = rng.choice(
            [date(2024, 3, 10), date(2024, 3, 31), date(2024, 4, 14), date(2024, 4, 22)]
        )
        time = datetime.combine(day, datetime.min.time()) + timedelta(
            hours=rng.choice([1, 2, 12, 23])
        )
        for _ in range(rng.randint(1, 5)):
            time += timedelta(
                seconds=rng.choice([0, 0.25, 400, 1800, 1800.000001, 7200, 7201])
            )
            x, y = _SITES.get(site, (0, 0))
            position = rng.choice(
                [
                    _random_position(rng),
                    _format_position(x + rng.randint(-4, 4), y + rng.randint(-3, 3)),
                ]
            )
            sighting = (
                "gps",
                device,
                *position,
                site,
                "Town",
                time if rng.random() < 0.97 else None,
            )
            for _ in range(rng.choice([1, 1, 1, 1, 2, 3])):
                arrival_date = time.date() + timedelta(rng.choice([0, 0, 0, 1, 9]))
                rows.append((*sighting, {1: 10, 2: 0, 3: 77}.get(site), arrival_date))
    return rows


def _random_location_estimates(rng: random.Random) -> list[tuple]:
    dates = [
        None,
        date(2024, 3, 17),
        date(2024, 3, 31),
        date(2024, 4, 7),
        date(2024, 4, 21),
    ]
    rows = [
        (
            _random_device(rng),
            *_random_position(rng),
            rng.choice(["phone", "", None]),
            rng.choice(dates),
        )
        for _ in range(260)
    ]
    return rows + rows[:20]


def _random_source_id(rng: random.Random) -> int | None:
    return rng.choices([rng.randrange(80), 5, None], [6, 3, 1])[0]


def _areas(rng: random.Random) -> tuple:
    stored_values = (
        rng.choice([0, 10, 12, 500]),
        rng.choice(["", "stale"]),
        rng.choice([1, 98]),
        "stale",
    )
    return tuple(value if rng.random() < 0.7 else None for value in stored_values)


def _random_ledger_row(rng: random.Random, row_id: int) -> tuple:
    day = date(2023, 6, 1) + timedelta(rng.randrange(330))
    return (
        row_id,
        _random_source_id(rng),
        *_areas(rng),
        day if rng.random() < 0.95 else None,
    )


def _random_amount(rng: random.Random, max_amount: int) -> Decimal | None:
    return rng.choices(
        [
            Decimal(rng.randint(max_amount // 2, max_amount)),
            Decimal(0),
            Decimal(-5),
            None,
        ],
        [20, 1, 1, 1],
    )[0]

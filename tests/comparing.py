"""Helpers for comparing results against their reference SQL definitions, run in DuckDB."""

import math
import os
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from areajoin.definitions import Definitions
from areajoin.sources.schemas import COLUMNS


def data_folder(name: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


class ExpectedResults:
    """Evaluates the SQL definitions over a folder of tables. Each is computed on first use and cached."""

    def __init__(self, folder: str, definitions: Definitions | None = None):
        self.folder = folder
        self._definitions = definitions or Definitions()
        self._database = duckdb.connect()
        for table in COLUMNS:
            path = Path(folder) / f"{table}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            self._database.execute(
                f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{files}')"
            )

    def rows(self, query: str, *definitions: str) -> list[tuple]:
        """Materialize the named definitions and their dependencies, then run the query and return its rows."""
        for name in definitions:
            for step in (*self._definitions.needs(name), name):
                self._database.execute(
                    f"CREATE TABLE IF NOT EXISTS {step} AS {self._definitions.text(step)}"
                )
        return self._database.execute(query).fetchall()

    def check(self, name: str, result: DataFrame | pa.Table) -> None:
        """Assert that a result matches the columns, types and rows of a definition."""
        table = result.toArrow() if isinstance(result, DataFrame) else result
        expected_rows = self.rows(f"SELECT * FROM {name}", name)
        actual = self._database.from_arrow(table)
        expected = self._database.table(name)
        assert (actual.columns, actual.types) == (expected.columns, expected.types)
        assert_same_rows(collect_rows(table), expected_rows)


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that two lists hold the same rows, including duplicates, in any order. Floats use a small tolerance."""
    for found, wanted in zip(
        sorted(actual, key=_row_sort_key), sorted(expected, key=_row_sort_key)
    ):
        assert found == wanted or all(
            map(_values_match, found, wanted)
        ), f"got {found}, expected {wanted}"
    assert len(actual) == len(expected)


def _row_sort_key(row: tuple) -> tuple:
    return repr([value for value in row if not isinstance(value, float)]), [
        v for v in row if isinstance(v, float)
    ]


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-10, abs_tol=1e-13)
    return found == wanted

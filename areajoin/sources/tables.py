"""Protocols for reading and writing tables, and basic table sources."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession


class TableSource(Protocol):
    """A source of tables that can be read by name."""

    def read(self, table: str, *, merge_schema: bool = False) -> DataFrame:
        """Read a table. With ``merge_schema``, merge the schemas of all files in a file-based table."""


class TableStore(TableSource, Protocol):
    """A table source that also supports overwrites."""

    def overwrite(self, table: str, rows: DataFrame) -> DataFrame:
        """Overwrite the table, creating it if needed, and return its new contents."""


@dataclass(frozen=True)
class ParquetFolder:
    """A folder with one ``<table>.parquet`` file or directory per table."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        return f"{self.folder.rstrip('/')}/{table}.parquet"

    def read(self, table: str, *, merge_schema: bool = False) -> DataFrame:
        return self.spark.read.option("mergeSchema", merge_schema).parquet(
            self.path(table)
        )


@dataclass(frozen=True)
class MixedSource:
    """Reads tables from a default source, with per-table overrides in ``elsewhere``."""

    default: TableSource
    elsewhere: Mapping[str, TableSource]

    def read(self, table: str, *, merge_schema: bool = False) -> DataFrame:
        return self.elsewhere.get(table, self.default).read(
            table, merge_schema=merge_schema
        )

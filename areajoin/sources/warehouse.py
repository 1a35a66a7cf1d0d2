"""Managed tables in a database of the session catalog."""

import json
import uuid
from collections.abc import Iterable
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from areajoin.plans.expressions import quote_identifier
from areajoin.plans.lineage import new_folder
from areajoin.sources.files import qualify_path
from areajoin.sources.schemas import EVOLVING_TABLES
from areajoin.sources.tables import ParquetFolder


@dataclass(frozen=True)
class Warehouse:
    """A named database. Table names are always qualified, so the session's current database is never changed."""

    spark: SparkSession
    database: str

    @classmethod
    def create(
        cls, spark: SparkSession, folder: str | None = None, tables: Iterable[str] = ()
    ) -> Self:
        """Create a database in the shared folder and register ``tables`` from a Parquet folder as external tables."""
        warehouse = cls(spark, f"areajoin_{uuid.uuid4().hex}")
        location = (
            new_folder(spark, "warehouse").replace("\\", "\\\\").replace("'", "\\'")
        )
        spark.sql(f"CREATE DATABASE {warehouse.database} LOCATION '{location}'")
        for table in tables:
            warehouse.attach(table, ParquetFolder(spark, folder).path(table))
        return warehouse

    def attach(self, table: str, path: str) -> None:
        """Register Parquet files as an external table, with any ``name=value`` folders as its partitions."""
        name = self.qualified(table)
        merge_schema = str(table in EVOLVING_TABLES)
        self.spark.catalog.createTable(
            name, qualify_path(self.spark, path), "parquet", mergeSchema=merge_schema
        )
        if self._describe(table).get("partition_columns"):
            self.spark.catalog.recoverPartitions(name)

    def qualified(self, table: str) -> str:
        return f"{quote_identifier(self.database)}.{quote_identifier(table)}"

    def read(self, table: str, *, merge_schema: bool = False) -> DataFrame:
        """Read a table. With ``merge_schema``, include columns that are in its Parquet files but not the catalog."""
        rows = self.spark.table(self.qualified(table))
        metadata = self._describe(table) if merge_schema else {}
        if metadata.get("provider", "").lower() != "parquet" or not rows.inputFiles():
            return rows
        file_schema = (
            self.spark.read.option("mergeSchema", True)
            .parquet(metadata["location"])
            .schema
        )
        catalog_columns = {name.lower() for name in rows.columns}
        if extra_fields := [
            field for field in file_schema if field.name.lower() not in catalog_columns
        ]:
            return self.spark.read.schema(
                StructType([*rows.schema, *extra_fields])
            ).parquet(metadata["location"])
        return rows

    def overwrite(self, table: str, rows: DataFrame) -> DataFrame:
        """Overwrite a managed table and return its new contents.

        The rows are written to a staging table, which is then renamed to the target. The old rows stay readable
        throughout the write, and are preserved if it fails.
        """
        name = self.qualified(table)
        run_id = uuid.uuid4().hex[:12]
        staging_table, backup_table = (
            self.qualified(f"{table}_{role}_{run_id}") for role in ("new", "old")
        )
        # Register the staging table first, so that a failed write leaves no orphaned folder.
        self.spark.catalog.createTable(
            staging_table, source="parquet", schema=rows.schema.toNullable()
        )
        try:
            rows.write.insertInto(staging_table)
            if self.spark.catalog.tableExists(name):
                self._rename(name, backup_table)
            self._rename(staging_table, name)
        except BaseException:
            if self.spark.catalog.tableExists(backup_table):
                self._rename(backup_table, name)
            self.spark.sql(f"DROP TABLE {staging_table}")
            raise
        self.spark.sql(f"DROP TABLE IF EXISTS {backup_table}")
        return self.read(table)

    def _rename(self, old_name: str, new_name: str) -> None:
        self.spark.sql(f"ALTER TABLE {old_name} RENAME TO {new_name}")

    def _describe(self, table: str) -> dict:
        return json.loads(
            self.spark.sql(
                f"DESCRIBE EXTENDED {self.qualified(table)} AS JSON"
            ).first()[0]
        )

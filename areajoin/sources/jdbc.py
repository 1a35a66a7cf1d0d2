"""Read and write relational database tables over JDBC.

Spark's JDBC writer commits per task, so an interrupted job would leave a partial table, and a task retried after
committing would write duplicates. Rows are therefore loaded into a staging table, validated by row count, and then
applied atomically.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from typing import Self

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from areajoin.plans.joins import measure
from areajoin.plans.lineage import is_local

# Settings with this prefix are passed as JDBC options: url, user, password, and any others the connector supports.
SETTINGS_PREFIX = "spark.areajoin.jdbc."

_DEFAULT_OPTIONS = {"numPartitions": "8", "batchsize": "10000", "fetchsize": "10000"}
_LOAD_ATTEMPTS = 3
# These databases implicitly commit each DDL statement, but can rename several tables in one statement.
_MYSQL_URLS = ("jdbc:mysql:", "jdbc:mariadb:")


@dataclass(frozen=True)
class JdbcDatabase:
    """A database accessed with the given JDBC options. ``numPartitions`` limits concurrent connections."""

    spark: SparkSession
    options: dict[str, str] = field(repr=False)

    @classmethod
    def configured(cls, spark: SparkSession) -> Self | None:
        """Return the database configured by the session's ``spark.areajoin.jdbc.*`` settings, or ``None``."""
        settings = {
            name: value
            for name, value in spark.conf.getAll.items()
            if name.startswith(SETTINGS_PREFIX)
        }
        options = {
            name.removeprefix(SETTINGS_PREFIX): value
            for name, value in settings.items()
        }
        if options and "url" not in options:
            raise ValueError(
                f"Database settings are given, but {SETTINGS_PREFIX}url is not"
            )
        return cls(spark, options) if options else None

    @classmethod
    def configured_or_in_process(cls, spark: SparkSession) -> Self:
        """Return the configured database, falling back in local mode to a new in-memory one private to this process."""
        if database := cls.configured(spark):
            return database
        if not is_local(spark):
            raise ValueError(
                f"Set {SETTINGS_PREFIX}url to a database that all executors can reach"
            )
        return cls(
            spark, {"url": f"jdbc:derby:memory:areajoin_{uuid.uuid4().hex};create=true"}
        )

    def has(self, table: str) -> bool:
        with self._connect() as connection:
            metadata = connection.getMetaData()
            name = table.upper() if metadata.storesUpperCaseIdentifiers() else table
            with closing(
                metadata.getTables(
                    connection.getCatalog(), connection.getSchema(), name, None
                )
            ) as result:
                return result.next()

    def read(self, table: str, *, merge_schema: bool = False) -> DataFrame:
        """Read a table. Spark applies column pruning and, where possible, predicate pushdown.

        Reads are range-partitioned on ``id``. Tables without one are partitioned by the last digit of the longitude,
        which avoids skew regardless of how many rows a device or an area has.
        """
        df = self._reader(table).load()
        if "id" in df.columns:
            low, high = self._first_row(
                f"SELECT MIN({self._quoted('id')}), MAX({self._quoted('id')}) FROM {table}"
            )
            return (
                self._reader(table)
                .options(
                    partitionColumn="id", lowerBound=low or 0, upperBound=high or 0
                )
                .load()
            )
        lng_columns = [
            name
            for name, data_type in df.dtypes
            if name.endswith("longitude") and data_type == "string"
        ]
        if not lng_columns:
            return df
        options = _DEFAULT_OPTIONS | self.options
        predicates = _last_digit_predicates(
            self._quoted(lng_columns[0]), int(options["numPartitions"])
        )
        return self.spark.read.jdbc(
            options["url"], table, predicates=predicates, properties=options
        )

    def overwrite(self, table: str, rows: DataFrame) -> DataFrame:
        """Load the rows once, in parallel, into a staging table, swap it with the target and return the new contents.

        On MySQL, column types and indexes are preserved if the column list is unchanged.
        """
        exists = self.has(table)
        is_mysql = self.options["url"].startswith(_MYSQL_URLS)
        preserve_schema = (
            exists and is_mysql and self._reader(table).load().columns == rows.columns
        )
        with self._holding(
            rows, like=table if preserve_schema else None
        ) as staging_table:
            # Swap the table names, so that dropping the staging table removes the old rows.
            swap = [
                (table, f"{staging_table}_old"),
                (staging_table, table),
                (f"{staging_table}_old", staging_table),
            ]
            renames = swap if exists else [(staging_table, table)]
            if is_mysql:
                self._execute(
                    "RENAME TABLE "
                    + ", ".join(f"{old} TO {new}" for old, new in renames)
                )
            else:
                self._execute(
                    *(self._rename_statement(old, new) for old, new in renames)
                )
        return self.read(table)

    def update(
        self, table: str, rows: DataFrame, key: str, columns: Sequence[str]
    ) -> None:
        """Update the table's ``columns`` from ``rows``, matching on ``key``, in a single transaction."""
        quoted_key = self._quoted(key)
        with self._holding(rows.select(key, *columns)) as staging_table:
            self._execute(
                f"CREATE UNIQUE INDEX {staging_table}_key ON {staging_table} ({quoted_key})"
            )
            source = f"FROM {staging_table} WHERE {staging_table}.{quoted_key} = {table}.{quoted_key}"
            assignments = ", ".join(
                f"{name} = (SELECT {name} {source})"
                for name in map(self._quoted, columns)
            )
            self._execute(
                f"UPDATE {table} SET {assignments} WHERE EXISTS (SELECT 1 {source})"
            )

    @contextmanager
    def _holding(self, rows: DataFrame, like: str | None = None) -> Iterator[str]:
        """Yield the name of a staging table containing each row exactly once. Drop any table with that name on exit."""
        measured = measure(rows)
        staging_table = f"areajoin_{uuid.uuid4().hex[:16]}"
        rows = measured.rows
        expected_count = measured.count
        if like:
            self._execute(f"CREATE TABLE {staging_table} LIKE {like}")
        else:
            self._write(rows.limit(0), staging_table, "error")
        try:
            for _ in range(_LOAD_ATTEMPTS):
                self._write(rows, staging_table, "append")
                if self._first_row(f"SELECT COUNT(*) FROM {staging_table}") == [
                    expected_count
                ]:
                    yield staging_table
                    return
                self._execute(f"DELETE FROM {staging_table}")
            raise RuntimeError(
                f"The database did not hold exactly {expected_count} rows after {_LOAD_ATTEMPTS} loads"
            )
        finally:
            if self.has(staging_table):
                self._execute(f"DROP TABLE {staging_table}")

    def _reader(self, table: str) -> DataFrameReader:
        return self.spark.read.format("jdbc").options(
            **_DEFAULT_OPTIONS | self.options, dbtable=table
        )

    def _write(self, rows: DataFrame, table: str, mode: str) -> None:
        rows.write.format("jdbc").options(
            **_DEFAULT_OPTIONS | self.options, dbtable=table
        ).mode(mode).save()

    def _quoted(self, column: str) -> str:
        return self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self.options["url"]
        ).quoteIdentifier(column)

    def _rename_statement(self, old: str, new: str) -> str:
        is_derby = self.options["url"].startswith("jdbc:derby:")
        return (
            f"RENAME TABLE {old} TO {new}"
            if is_derby
            else f"ALTER TABLE {old} RENAME TO {new}"
        )

    def _connect(self) -> closing:
        properties = self.spark._jvm.java.util.Properties()
        for name in self.options.keys() - {"url"}:
            properties.setProperty(name, self.options[name])
        return closing(
            self.spark._jvm.java.sql.DriverManager.getConnection(
                self.options["url"], properties
            )
        )

    def _first_row(self, query: str) -> list:
        with self._connect() as connection, closing(
            connection.createStatement().executeQuery(query)
        ) as result:
            result.next()
            return [
                result.getObject(index + 1)
                for index in range(result.getMetaData().getColumnCount())
            ]

    def _execute(self, *statements: str) -> None:
        """Run the statements as one transaction."""
        with self._connect() as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().execute(statement)
                connection.commit()
            except BaseException:
                connection.rollback()
                raise


def _last_digit_predicates(column: str, count: int) -> list[str]:
    """Build up to ``count`` disjoint predicates covering all rows. The last also matches nulls and non-digit endings."""
    count = min(count, 10)
    predicates = [
        " OR ".join(f"{column} LIKE '%{digit}'" for digit in range(i, 10, count))
        for i in range(count - 1)
    ]
    return [
        *predicates,
        f"{column} IS NULL OR NOT ({' OR '.join(predicates) or '1 = 0'})",
    ]

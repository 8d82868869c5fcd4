"""Idempotent JDBC writes to a relational database.

Spark's JDBC writer cannot upsert, and a retried task appends duplicates. Executors therefore load a
staging table in parallel, and a single SQL statement then applies its rows to the target table.
That is the standard ``MERGE``, or ``INSERT ... ON CONFLICT`` for PostgreSQL before version 15.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager, suppress
from dataclasses import dataclass, field
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from tidemark.functions.columns import replace_nan_with_null
from tidemark.session import cached, is_local
from tidemark.sinks.loading import resolve_write_operation

URL_SETTING = "spark.tidemark.jdbc.url"

_EMBEDDED_URL = "jdbc:derby:memory:tidemark;create=true"
# String key columns need an indexable type.
_TEXT_KEY_TYPE = "VARCHAR(1000)"
_MIN_POSTGRESQL_MERGE_VERSION = 15


class IncompleteStagingError(RuntimeError):
    """Raised when the staging table's row count does not match the source DataFrame's."""


@dataclass(frozen=True)
class ExportReport:
    """Summary of a database write."""

    table: str
    operation: str
    exported_records: int


@dataclass(frozen=True)
class Database:
    """A JDBC database reachable from Spark executors. Pass credentials in ``properties``."""

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    batch_size: int = 1_000
    connections: int = 8
    attempts: int = 3
    wait_seconds: float = 5.0

    @classmethod
    def of_session(
        cls, spark: SparkSession, url: str | None = None, **options: Any
    ) -> Database:
        """Return the database at ``url``, defaulting to ``spark.tidemark.jdbc.url``.

        If neither is set, a local session falls back to an in-memory Derby database in Spark's JVM.
        """
        url = url or spark.conf.get(URL_SETTING, None)
        if url is not None:
            return cls(spark, url, **options)
        if not is_local(spark):
            raise ValueError(
                f"Set {URL_SETTING} to a database that all executors can reach."
            )
        # Prevent Derby from writing a log file to the working directory.
        spark._jvm.System.setProperty(
            "derby.stream.error.method", "java.io.Writer.nullWriter"
        )
        return cls(spark, _EMBEDDED_URL, **options)

    def create_table(
        self, table: str, template_df: DataFrame, keys: Sequence[str] = ()
    ) -> None:
        """Create a table with the schema of ``template_df`` and primary key ``keys``, if missing."""
        self._create_filled(template_df.limit(0), table, keys)
        with self._connection() as connection:
            has_primary_key = (
                connection.getMetaData().getPrimaryKeys(None, None, table).next()
            )
        if keys and not has_primary_key:
            alter = f"ALTER TABLE {_quote_identifier(table)}"
            not_null_ddl = [
                f"{alter} ALTER COLUMN {_quote_identifier(key)} SET NOT NULL"
                for key in keys
            ]
            self._execute(
                *not_null_ddl, f"{alter} ADD PRIMARY KEY ({_column_list(keys)})"
            )

    def write(
        self, df: DataFrame, table: str, mode: str = "insert", keys: Sequence[str] = ()
    ) -> ExportReport:
        """Insert or upsert ``df`` in a single transaction. Keys must be unique within ``df``.

        An upsert overwrites the columns present in ``df``, even with null, and leaves the others
        unchanged. An insert with ``keys`` skips existing keys, which makes it idempotent. NaN is
        stored as null.
        """
        operation = resolve_write_operation(mode, keys, df)
        update_columns = [
            name for name in df.columns if name not in keys and operation != "insert"
        ]
        with cached(replace_nan_with_null(df)) as cleaned_df:
            row_count = cleaned_df.count()
            with self._staged(cleaned_df, row_count, keys) as staging:
                build_sql = (
                    merge_statement if keys and self._has_merge() else insert_statement
                )
                self._execute(
                    build_sql(staging, table, df.columns, keys, update_columns)
                )
        return ExportReport(table, operation, row_count)

    def read(self, table: str, partition_column: str | None = None) -> DataFrame:
        """Read ``table``, in parallel ranges of the integer ``partition_column`` if given."""
        reader = self._reader().option("dbtable", _quote_identifier(table))
        if partition_column is not None:
            column = _quote_identifier(partition_column)
            low, high = self._select(
                f'MIN({column}) AS "low", MAX({column}) AS "high"', table
            )
            if low is not None:
                bounds = {
                    "partitionColumn": partition_column,
                    "lowerBound": low,
                    "upperBound": high,
                }
                reader = reader.options(numPartitions=self.connections, **bounds)
        return reader.load()

    @contextmanager
    def _staged(
        self, df: DataFrame, expected_count: int, keys: Sequence[str]
    ) -> Iterator[str]:
        """Load ``df`` into a staging table, verify its row count, yield its name, then drop it."""
        for attempt in range(1, self.attempts + 1):
            staging = f"staging_{uuid.uuid4().hex}"
            try:
                self._create_filled(df, staging, keys)
                if self._select('COUNT(*) AS "count"', staging) != (expected_count,):
                    raise IncompleteStagingError(
                        f"{staging} does not hold {expected_count} rows."
                    )
                break
            except (Py4JJavaError, IncompleteStagingError):
                self._drop(staging)
                if attempt == self.attempts:
                    raise
                time.sleep(self.wait_seconds)
        try:
            yield staging
        finally:
            self._drop(staging)

    def _has_merge(self) -> bool:
        with self._connection() as connection:
            metadata = connection.getMetaData()
            product = metadata.getDatabaseProductName()
            version = metadata.getDatabaseMajorVersion()
        return product != "PostgreSQL" or version >= _MIN_POSTGRESQL_MERGE_VERSION

    def _drop(self, staging: str) -> None:
        with suppress(Py4JJavaError):
            self._execute(f"DROP TABLE {_quote_identifier(staging)}")

    def _reader(self) -> DataFrameReader:
        options = {
            "fetchsize": self.batch_size,
            "preferTimestampNTZ": "true",
            **self.properties,
        }
        return self.spark.read.format("jdbc").options(url=self.url, **options)

    def _select(self, aggregates: str, table: str) -> tuple:
        query = f"SELECT {aggregates} FROM {_quote_identifier(table)}"
        return tuple(self._reader().option("query", query).load().first())

    def _create_filled(self, df: DataFrame, table: str, keys: Sequence[str]) -> None:
        """Create ``table`` and load ``df`` from the executors. No-op if the table exists."""
        options = {"batchsize": self.batch_size, "numPartitions": self.connections}
        string_keys = [
            name for name, dtype in df.dtypes if name in keys and dtype == "string"
        ]
        if string_keys:
            column_types = ", ".join(
                f"`{name}` {_TEXT_KEY_TYPE}" for name in string_keys
            )
            options["createTableColumnTypes"] = column_types
        writer = df.write.format("jdbc").options(**options, **self.properties)
        writer.options(url=self.url, dbtable=_quote_identifier(table)).mode(
            "ignore"
        ).save()

    def _execute(self, *statements: str) -> None:
        with self._connection() as connection:
            for statement in statements:
                connection.createStatement().executeUpdate(statement)

    def _connection(self) -> closing:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        return closing(java.sql.DriverManager.getConnection(self.url, properties))


def _quote_identifier(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def _column_list(names: Sequence[str], prefix: str = "") -> str:
    return ", ".join(prefix + _quote_identifier(name) for name in names)


def _set_clause(names: Sequence[str], source: str) -> str:
    return ", ".join(
        f"{name} = {source}.{name}" for name in map(_quote_identifier, names)
    )


def insert_statement(
    staging: str,
    table: str,
    columns: Sequence[str],
    keys: Sequence[str],
    changed: Sequence[str],
) -> str:
    """Build SQL that inserts the staged rows, updating only ``changed`` columns on a key conflict.

    The table needs a unique index on ``keys``, if any are given.
    """
    names = _column_list(columns)
    insert = f"INSERT INTO {_quote_identifier(table)} ({names}) SELECT {names} FROM {_quote_identifier(staging)}"
    action = f"UPDATE SET {_set_clause(changed, 'EXCLUDED')}" if changed else "NOTHING"
    return (
        f"{insert} ON CONFLICT ({_column_list(keys)}) DO {action}" if keys else insert
    )


def merge_statement(
    staging: str,
    table: str,
    columns: Sequence[str],
    keys: Sequence[str],
    changed: Sequence[str],
) -> str:
    """Build the ``MERGE`` equivalent of :func:`insert_statement`. Requires keys, but no index."""
    join_condition = " AND ".join(
        f"t.{key} = s.{key}" for key in map(_quote_identifier, keys)
    )
    return (
        f"MERGE INTO {_quote_identifier(table)} t USING {_quote_identifier(staging)} s ON {join_condition} "
        + (
            f"WHEN MATCHED THEN UPDATE SET {_set_clause(changed, 's')} "
            if changed
            else ""
        )
        + f"WHEN NOT MATCHED THEN INSERT ({_column_list(columns)}) VALUES ({_column_list(columns, 's.')})"
    )

"""Relational database access. This module runs SQL statements; bulk reads and writes use Spark's JDBC source."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from dayfold.dialects import Dialect, get_dialect
from dayfold.storage import Storage


def validate_identifier(name: str) -> str:
    """Return ``name`` if it is a safe unquoted SQL identifier, or raise. Quoting would make it case-sensitive."""
    if not re.fullmatch(r"[A-Za-z]\w*(\.[A-Za-z]\w*)?", name, re.ASCII):
        raise ValueError(f"not a plain SQL name: {name!r}")
    return name


class Transaction:
    """Runs SQL statements within a single atomic JDBC transaction."""

    def __init__(self, connection: Any) -> None:
        self._connection = connection

    def execute(self, sql: str) -> int:
        """Execute a statement and return the number of affected rows."""
        with closing(self._connection.createStatement()) as statement:
            return statement.executeLargeUpdate(sql)

    def value(self, sql: str) -> Any:
        """Return the first column of the query's first row, or ``None`` if the result is empty."""
        with closing(self._connection.createStatement()) as statement:
            result_set = statement.executeQuery(sql)
            return result_set.getObject(1) if result_set.next() else None

    def rows(self, sql: str) -> list[tuple]:
        """Fetch all rows of a query. Intended for small result sets only."""
        with closing(self._connection.createStatement()) as statement:
            result_set = statement.executeQuery(sql)
            column_indexes = range(1, result_set.getMetaData().getColumnCount() + 1)
            return [
                tuple(map(result_set.getObject, column_indexes))
                for _ in iter(result_set.next, False)
            ]

    def width(self, table: str, column: str) -> int:
        """Return the declared length of a text column, or 0 if it has none."""
        with closing(self._connection.createStatement()) as statement:
            return (
                statement.executeQuery(f"SELECT {column} FROM {table} WHERE 1 = 0")
                .getMetaData()
                .getPrecision(1)
            )


class Database:
    """A JDBC database. The caller supplies the URL and all connection ``properties``, such as user and password.

    ``connections`` caps the concurrent connections per read or write, regardless of cluster size.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        *,
        connections: int = 8,
        dialect: Dialect | None = None,
    ) -> None:
        self.spark = spark
        self.url = url
        self.properties = dict(properties or {})
        self.connections = connections
        self.dialect = dialect or get_dialect(url)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open a transaction that commits when the block exits, or rolls back if it raises."""
        with closing(self._connect()) as connection:
            connection.setAutoCommit(False)
            try:
                yield Transaction(connection)
            except BaseException:
                connection.rollback()
                raise
            connection.commit()

    def execute(self, *statements: str) -> None:
        """Execute the statements in one transaction."""
        with self.transaction() as transaction:
            for statement in statements:
                transaction.execute(statement)

    def has_table(self, name: str) -> bool:
        """Return whether the table can be queried. Unlike JDBC metadata, this check is consistent across databases."""
        with closing(self._connect()) as connection:
            try:
                Transaction(connection).value(
                    f"SELECT 1 FROM {validate_identifier(name)} WHERE 1 = 0"
                )
            except Py4JJavaError:
                return False
        return True

    def ensure_table(
        self,
        name: str,
        schema: StructType,
        key_columns: Sequence[str] = (),
        index: bool = True,
    ) -> None:
        """Create the table if it does not exist. ``key_columns`` get comparable types but no unique constraint."""
        if self.has_table(name):
            return
        column_defs = ", ".join(
            f"{validate_identifier(field.name)} {self.dialect.column_type(field.dataType, field.name in key_columns)}"
            for field in schema
        )
        statements = [f"CREATE TABLE {name} ({column_defs})"]
        if key_columns and index:
            index_clause = self.dialect.index_on(schema, key_columns)
            statements.append(
                f"CREATE INDEX {name.rpartition('.')[2]}_key ON {name} {index_clause}"
            )
        self.execute(*statements)

    def longest_key(self, table: str, column: str) -> int:
        """Return the maximum key length, in UTF-16 code units, that the column supports for storage and lookup."""
        with self.transaction() as transaction:
            declared_length = transaction.width(
                validate_identifier(table), validate_identifier(column)
            )
        return min(
            limit
            for limit in (declared_length, self.dialect.max_key_length, 2**31 - 1)
            if limit and limit > 0
        )

    def _connect(self) -> Any:
        jvm = self.spark._jvm
        if driver_class := self.properties.get("driver"):
            # A JDBC driver loaded with --jars is not visible to java.sql until Spark registers it.
            jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry.register(
                driver_class
            )
        properties = jvm.java.util.Properties()
        for key, value in self.properties.items():
            properties.setProperty(key, value)
        return jvm.java.sql.DriverManager.getConnection(self.url, properties)


def create_embedded_database(spark: SparkSession, database_dir: str) -> Database:
    """Create an embedded Derby database in the Spark driver's JVM. Tasks can reach it only in local mode.

    Data and log files go to ``database_dir`` if it is on the local filesystem. Otherwise the database is in-memory.
    """
    storage = Storage(spark)
    scheme, _, path = storage.qualified(database_dir).partition(":")
    if scheme == "file":
        storage.make_folder(database_dir)
        spark._jvm.java.lang.System.getProperties().putIfAbsent(
            "derby.stream.error.file", f"{path}/derby.log"
        )
    backend = "directory" if scheme == "file" else "memory"
    # More concurrent writers only increase contention in Derby.
    return Database(
        spark, f"jdbc:derby:{backend}:{path}/data;create=true", connections=4
    )

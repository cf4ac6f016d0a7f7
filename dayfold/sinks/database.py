"""Atomic, exactly-once batch writes to database tables.

Spark's JDBC writer only supports inserts, commits per task, and retries tasks after executor loss.
Executors therefore write to a staging table, whose row count is verified. A single transaction then applies
the staged rows with set-based statements and records the batch in a commit log.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count, when
from pyspark.sql.types import DoubleType, StructType

from dayfold.database import Database, validate_identifier
from dayfold.dialects import Dialect
from dayfold.functions.temperatures import is_finite

log = logging.getLogger(__name__)

INSERT_BATCH_SIZE = 10_000
MAX_STAGING_ATTEMPTS = 3
COMMIT_LOG_TABLE = "dayfold_batches"


class ConcurrentChangeError(RuntimeError):
    """Raised when a table is modified between being read and being overwritten."""


@dataclass(frozen=True)
class StagingTable:
    """A staging table, with SQL builders for applying its rows to a target table. Keys must match exactly."""

    dialect: Dialect
    name: str
    schema: StructType
    key: Sequence[str]

    def insert_all(self, table: str) -> str:
        columns = ", ".join(self.schema.names)
        return f"INSERT INTO {validate_identifier(table)} ({columns}) SELECT {columns} FROM {self.name} s"

    def update_matched(
        self, table: str, assignments: Mapping[str, str] | None = None
    ) -> str:
        """Build an UPDATE for target rows ``t`` matching staged rows ``s`` by key. Assigns staged values by default."""
        assignments = assignments or {
            name: f"s.{name}" for name in self.schema.names if name not in self.key
        }
        return self.dialect.update_from(
            validate_identifier(table), self.name, self._same_key(), assignments
        )

    def upsert(
        self, table: str, assignments: Mapping[str, str] | None = None
    ) -> list[str]:
        """Build statements that update matched rows and insert unmatched rows. Staged keys must be unique."""
        return [self.update_matched(table, assignments), self.insert_unmatched(table)]

    def insert_unmatched(self, table: str) -> str:
        return f"{self.insert_all(table)} {self._unmatched(table)}"

    def drop_outdated(self, table: str, order_cols: Sequence[str]) -> str:
        """Build a DELETE for staged rows whose key exists in the target with equal or greater ``order_cols`` values."""
        is_same_or_newer = f"t.{order_cols[-1]} >= {self.name}.{order_cols[-1]}"
        for name in reversed(order_cols[:-1]):
            is_same_or_newer = f"t.{name} > {self.name}.{name} OR t.{name} = {self.name}.{name} AND ({is_same_or_newer})"
        is_superseded = f"{self.dialect.same_key(self.schema, self.key, self.name)} AND ({is_same_or_newer})"
        return f"DELETE FROM {self.name} WHERE EXISTS (SELECT 1 FROM {validate_identifier(table)} t WHERE {is_superseded})"

    def only(self, *columns: str) -> StagingTable:
        """Return a projection of this staging table with only the key and the given columns."""
        return replace(
            self,
            schema=StructType([self.schema[name] for name in (*self.key, *columns)]),
        )

    def unmatched_keys(self, table: str) -> str:
        """Build a query for the staged keys missing from the target table."""
        return (
            f"SELECT {', '.join(self.key)} FROM {self.name} s {self._unmatched(table)}"
        )

    def _unmatched(self, table: str) -> str:
        return f"WHERE NOT EXISTS (SELECT 1 FROM {validate_identifier(table)} t WHERE {self._same_key()})"

    def _same_key(self) -> str:
        return self.dialect.same_key(self.schema, self.key)


@contextmanager
def staged(
    database: Database, rows: DataFrame, key: Sequence[str] = ()
) -> Iterator[StagingTable]:
    """Yield a staging table containing exactly ``rows`` and drop it on exit. ``key`` columns must not be null.

    SQL has no NaN or infinity, so they are stored as null.
    """
    name = f"dayfold_staged_{uuid.uuid4().hex}"
    database.ensure_table(name, rows.schema, key, index=False)
    try:
        _write_with_retry(database, name, _nullify_non_finite(rows))
        yield StagingTable(database.dialect, name, rows.schema, key)
    finally:
        database.execute(f"DROP TABLE {name}")


def insert_rows(
    database: Database, table: str, rows: DataFrame, key: Sequence[str] = ()
) -> None:
    """Atomically insert rows into a table, creating it with an index on ``key`` if it does not exist."""
    database.ensure_table(table, rows.schema, key)
    with staged(database, rows) as staging_table:
        database.execute(staging_table.insert_all(table))


def replace_rows(
    database: Database, table: str, rows: DataFrame, expected_count: int
) -> None:
    """Atomically overwrite the table with ``rows``, failing if its current row count is not ``expected_count``."""
    with staged(database, rows) as staging_table, database.transaction() as transaction:
        deleted_count = transaction.execute(f"DELETE FROM {validate_identifier(table)}")
        if deleted_count != expected_count:
            raise ConcurrentChangeError(
                f"{table} had {expected_count} rows when it was read and now has {deleted_count}"
            )
        transaction.execute(staging_table.insert_all(table))


class Ledger:
    """Tracks each job's last committed batch in that job's target database."""

    def __init__(self, database: Database) -> None:
        self._database = database
        if not database.has_table(COMMIT_LOG_TABLE):
            database.execute(
                f"CREATE TABLE {COMMIT_LOG_TABLE} "
                "(job_id VARCHAR(64) NOT NULL, batch_number BIGINT NOT NULL, PRIMARY KEY (job_id, batch_number))"
            )

    def has(self, job_id: str, batch_number: int) -> bool:
        job_literal = self._database.dialect.literal(job_id)
        with self._database.transaction() as transaction:
            last_committed = transaction.value(
                f"SELECT MAX(batch_number) FROM {COMMIT_LOG_TABLE} WHERE job_id = {job_literal}"
            )
        return last_committed is not None and last_committed >= batch_number

    def apply(self, job_id: str, batch_number: int, statements: Sequence[str]) -> None:
        """Atomically run the statements and record the batch. The primary key rejects a concurrent duplicate."""
        job_literal = self._database.dialect.literal(job_id)
        self._database.execute(
            f"INSERT INTO {COMMIT_LOG_TABLE} (job_id, batch_number) VALUES ({job_literal}, {batch_number})",
            f"DELETE FROM {COMMIT_LOG_TABLE} WHERE job_id = {job_literal} AND batch_number < {batch_number}",
            *statements,
        )
        log.info("the database took batch %d of job %s", batch_number, job_id)


def _nullify_non_finite(rows: DataFrame) -> DataFrame:
    double_cols = [
        field.name for field in rows.schema if isinstance(field.dataType, DoubleType)
    ]
    return rows.withColumns(
        {name: when(is_finite(col(name)), col(name)) for name in double_cols}
    )


def _write_with_retry(database: Database, table: str, rows: DataFrame) -> None:
    """Write the rows, clearing the table and retrying if a rerun of a committed task inserted duplicates."""
    for _ in range(MAX_STAGING_ATTEMPTS):
        expected_count = _append(database, table, rows)
        with database.transaction() as transaction:
            if transaction.value(f"SELECT COUNT(*) FROM {table}") == expected_count:
                return
            log.warning(
                "%s does not hold the %d rows that were sent; staging them again",
                table,
                expected_count,
            )
            transaction.execute(f"DELETE FROM {table}")
    raise RuntimeError(
        f"repeated tasks spoiled {MAX_STAGING_ATTEMPTS} attempts to stage rows"
    )


def _append(database: Database, table: str, rows: DataFrame) -> int:
    """Insert the rows from the executors and return the row count, counting retried tasks only once."""
    observation = Observation()
    observed_rows = rows.repartition(database.connections).observe(
        observation, count("*").alias("rows")
    )
    observed_rows.write.jdbc(
        database.url,
        table,
        "append",
        {"batchsize": str(INSERT_BATCH_SIZE), **database.properties},
    )
    return observation.get["rows"]

"""Test helpers for feeding streaming jobs, comparing results and injecting failures."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import udf

from dayfold.sinks.folders import PartitionedTable
from dayfold.sources.dataset import TABLES, get_table_path
from dayfold.storage import Storage
from dayfold.streaming.job import Batch, StreamJob
from tests.odd_data import arrow_table, write_table

JAN_1_MS = 1_704_067_200_000
MINUTE = 60_000
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def create_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(arrow_table(list(rows), schema))


def collect_sorted_rows(result: DataFrame | Iterable[Sequence]) -> list[tuple]:
    """Return the rows as sorted tuples, rounding doubles in the sort key to ignore floating-point noise."""

    def sort_key(row: tuple) -> list[str]:
        return [
            f"{value + 0.0:.6e}" if isinstance(value, float) else repr(value)
            for value in row
        ]

    return sorted(
        map(tuple, result.collect() if isinstance(result, DataFrame) else result),
        key=sort_key,
    )


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that the rows match in any order, including duplicates, with a 1e-9 tolerance for doubles."""

    def values_equal(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return (
                math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
                or math.isnan(left)
                and math.isnan(right)
            )
        return left == right and type(left) is type(right)

    actual_rows = collect_sorted_rows(actual)
    expected_rows = collect_sorted_rows(expected)
    diffs = [
        pair
        for pair in zip(actual_rows, expected_rows)
        if not all(values_equal(*cells) for cells in zip(*pair, strict=True))
    ]
    assert (len(actual_rows), diffs[:3]) == (len(expected_rows), []), (
        len(actual_rows),
        len(expected_rows),
        diffs[:3],
    )


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in TABLES:
        connection.execute(
            f"CREATE TABLE {name} AS SELECT * FROM '{get_table_path(data_dir, name)}'"
        )
    return connection


def assert_matches_sql(result: DataFrame, data_dir: str, sql: str) -> None:
    connection = connect_duckdb(data_dir)
    expected = connection.sql(sql)
    assert result.columns == list(expected.columns)
    assert_same_rows(result, expected.fetchall())


def executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan, including adaptive query execution changes."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def read_visible_files(root: Path | str) -> dict[str, bytes]:
    """Return the contents of all non-hidden files, keyed by path relative to the root."""
    paths = {
        path.relative_to(root): path for path in Path(root).rglob("*") if path.is_file()
    }
    return {
        str(relative_path): path.read_bytes()
        for relative_path, path in paths.items()
        if not any(part.startswith(("_", ".")) for part in relative_path.parts)
    }


def read_visible_lines(root: Path | str) -> list[tuple[str, str]]:
    """Return sorted (directory, line) pairs from all non-hidden files, without using Spark."""
    return sorted(
        (str(Path(name).parent), line)
        for name, content in read_visible_files(root).items()
        for line in content.decode().split("\n")[:-1]
    )


class StreamFeeder:
    """A file-based streaming source that tests feed one micro-batch at a time."""

    def __init__(self, spark: SparkSession, base_dir: Path, schema: str) -> None:
        self.folder = base_dir / "inbox"
        self.progress = str(base_dir / "progress")
        self.schema = schema
        self.folder.mkdir(parents=True)
        self.stream = spark.readStream.schema(schema).parquet(str(self.folder))

    def add(self, rows: Sequence[tuple]) -> None:
        write_table(
            self.folder / f"{len(list(self.folder.iterdir()))}.parquet",
            rows,
            self.schema,
        )

    def drain(self, job: StreamJob) -> None:
        job.drain(self.stream, self.progress)

    def deliver(self, job: StreamJob, *batches: Sequence[tuple]) -> None:
        for rows in batches:
            self.add(rows)
            self.drain(job)


def make_batch(job: StreamJob, df: DataFrame, number: int) -> Batch:
    """Build the micro-batch the job would receive from a stream, but without caching it."""
    return Batch(job.prepare(df), "job", number)


class RowCounter:
    """Counts row reads with an accumulator, including repeated reads of the same row."""

    def __init__(self, spark: SparkSession) -> None:
        self._total = spark.sparkContext.accumulator(0)

    @property
    def value(self) -> int:
        return self._total.value

    def counted(self, df: DataFrame) -> DataFrame:
        accumulator = self._total

        @udf("boolean")
        def count_row() -> bool:
            accumulator.add(1)
            return True

        return df.filter(count_row.asNondeterministic()())

    @contextmanager
    def watching(self, table: PartitionedTable) -> Iterator[None]:
        original_load = table._load
        with mock.patch.object(
            table, "_load", lambda paths: self.counted(original_load(paths))
        ):
            yield


class Crash(RuntimeError):
    """Raised to simulate a process crash."""


@contextmanager
def crash_at_move(number: int) -> Iterator[None]:
    """Raise Crash instead of performing the file move at the given zero-based index."""
    original_move = Storage.move
    moved_paths = []

    def move_or_crash(storage: Storage, source: str, target: str) -> None:
        if len(moved_paths) >= number:
            raise Crash(f"crashed before moving {source}")
        moved_paths.append(source)
        original_move(storage, source, target)

    with mock.patch.object(Storage, "move", move_or_crash):
        yield


@contextmanager
def executors_lost_before_each_write(spark: SparkSession) -> Iterator[None]:
    """Simulate executor loss by dropping all cached blocks and shuffle output before each table write."""
    original_stage = PartitionedTable._stage
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()

    def stage_after_executor_loss(*args: object) -> list:
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in list(spark._jsc.getPersistentRDDs()):
            spark_env.blockManager().master().removeRdd(rdd_id, True)
        return original_stage(*args)

    with mock.patch.object(PartitionedTable, "_stage", stage_after_executor_loss):
        yield

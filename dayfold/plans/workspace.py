"""Isolated directories, catalog database and relational database for a single plan run."""

from __future__ import annotations

import math
import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from dayfold.database import Database, create_embedded_database
from dayfold.sinks.catalog import (
    create_database_if_not_exists,
    create_table_if_not_exists,
)
from dayfold.sinks.database import insert_rows
from dayfold.sinks.quarantine import Quarantine
from dayfold.sources import dataset
from dayfold.sources.pacing import rows_per_batch
from dayfold.sources.replay import ARRIVED_COLUMN, compute_split_points, replay
from dayfold.storage import Storage, is_local_mode, get_shared_dir
from dayfold.streaming.job import StreamJob

# spark.dayfold.jdbc.url sets the JDBC URL for the plans. Other keys with this prefix are connection properties.
JDBC_PREFIX = "spark.dayfold.jdbc."
REPLAY_PARTS_SETTING = "spark.dayfold.replay.parts"


class Workspace:
    """A new folder under ``spark.checkpoint.dir``. It outlives the plan, whose result is read from it."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = spark
        self.data_dir = data_dir
        self.name = f"dayfold_{uuid.uuid4().hex[:12]}"
        self.root = Storage(spark).qualified(f"{get_shared_dir(spark)}/{self.name}")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def load(self, table: str) -> DataFrame:
        return dataset.load(self.spark, self.data_dir, table)

    def stream(self, table: str) -> DataFrame:
        return dataset.stream(self.spark, self.data_dir, table)

    def drain(self, job: StreamJob, stream: DataFrame) -> None:
        """Run the job on all unprocessed data in the stream."""
        job.drain(stream, self.path("progress"))

    def replay(self, job: StreamJob, table: str, order_col: str) -> None:
        """Replay a table through the job in chunks ordered by ``order_col``, restarting the job for each chunk.

        By default, even a small table is split into two chunks to exercise state recovery after a restart.
        """
        df = self.load(table)
        default_num_chunks = max(2, math.ceil(df.count() / rows_per_batch(self.spark)))
        num_chunks = int(
            self.spark.conf.get(REPLAY_PARTS_SETTING, str(default_num_chunks))
        )
        for stream in replay(
            df,
            order_col,
            compute_split_points(df, order_col, num_chunks),
            self.path("replay"),
        ):
            self.drain(job, stream)

    def replayed(self, table: str) -> DataFrame:
        """Return the rows that :meth:`replay` has emitted so far."""
        reader = self.spark.read.schema(dataset.TABLES[table])
        return reader.parquet(
            self.path(f"replay/{ARRIVED_COLUMN}"), recursiveFileLookup=True
        )

    @cached_property
    def quarantine(self) -> Quarantine:
        return Quarantine(self.spark, self.path("quarantine"))

    @cached_property
    def catalog_database(self) -> str:
        create_database_if_not_exists(self.spark, self.name, self.path("warehouse"))
        return self.name

    def catalog_name(self, table: str) -> str:
        return f"{self.catalog_database}.{table}"

    def through_catalog(self, table: str) -> DataFrame:
        """Register a dataset table in the catalog as an external table and read it by name."""
        name = self.catalog_name(table)
        location = Storage(self.spark).qualified(
            dataset.get_table_path(self.data_dir, table)
        )
        create_table_if_not_exists(
            self.spark, name, self.load(table).schema, "parquet", [], location
        )
        return self.spark.table(name)

    @cached_property
    def database(self) -> Database:
        """The database configured in the session. Falls back to an embedded database in local mode only."""
        settings = self.spark.conf.getAll.items()
        properties = {
            key.removeprefix(JDBC_PREFIX): value
            for key, value in settings
            if key.startswith(JDBC_PREFIX)
        }
        if "url" in properties:
            return Database(self.spark, properties.pop("url"), properties)
        if not is_local_mode(self.spark):
            raise ValueError(
                f"executors cannot reach an embedded database; set {JDBC_PREFIX}url"
            )
        return create_embedded_database(self.spark, self.path("database"))

    def database_name(self, table: str) -> str:
        return f"{self.name}_{table}"

    def copy_to_database(self, table: str, key: str) -> str:
        """Copy a dataset table to the database, indexed on ``key``, and return the target table name."""
        insert_rows(self.database, self.database_name(table), self.load(table), [key])
        return self.database_name(table)

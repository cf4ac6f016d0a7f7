"""Readers for a dataset: a directory with one Parquet file or directory, ``<name>.parquet``, per input table."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from dayfold import schemas
from dayfold.sources.pacing import file_bytes_per_batch

TABLES = {
    "readings": schemas.READINGS,
    "log_messages": schemas.MESSAGES,
    "message_senders": schemas.MESSAGE_SENDERS,
    "landed_log": schemas.LANDED_LOG,
    "reading_lines": schemas.READING_LINES,
    "filter_id": schemas.ALLOWLIST,
    "filter_loads": schemas.ALLOWLIST_LOADS,
    "temperatures": schemas.TEMPERATURES,
    "sensor_registry": schemas.SENSOR_REGISTRY,
    "dept": schemas.DEPARTMENTS,
    "city": schemas.CITIES,
    "events": schemas.EVENTS,
}


def get_table_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a dataset table as a batch DataFrame."""
    return spark.read.schema(TABLES[table_name]).parquet(
        get_table_path(data_dir, table_name)
    )


def stream(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a dataset table in place as a stream, in micro-batches of bounded size."""
    # The file stream source rejects a single file's path, but accepts a glob that matches it.
    escaped_dir = re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", str(data_dir))
    reader = spark.readStream.schema(TABLES[table_name]).option(
        "maxBytesPerTrigger", file_bytes_per_batch(spark)
    )
    return reader.parquet(f"{escaped_dir}/{{{table_name}.parquet}}")

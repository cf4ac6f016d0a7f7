"""Micro-batch size limits, so that a backlog is processed in batches sized to the cluster."""

from __future__ import annotations

from pyspark.sql import SparkSession

_ROWS_PER_CORE = 2_000_000
_FILE_BYTES_PER_CORE = 64 * 1024**2


def rows_per_batch(spark: SparkSession) -> int:
    return _ROWS_PER_CORE * spark.sparkContext.defaultParallelism


def file_bytes_per_batch(spark: SparkSession) -> int:
    return _FILE_BYTES_PER_CORE * spark.sparkContext.defaultParallelism

"""Archive a table's expired date partitions."""

from __future__ import annotations

from pyspark.sql import SparkSession

from dayfold.functions.instants import validate_day
from dayfold.sinks.folders import PartitionedTable, text_table


def build_archive_table(
    spark: SparkSession, root: str, day_column: str = "dt"
) -> PartitionedTable:
    """Return a date-partitioned table of gzip-compressed text, readable by Spark, Hive and ``zcat``."""
    return text_table(spark, root, day_column, suffix=".txt.gz", compression="gzip")


def archive_expired_partitions(
    table: PartitionedTable, archive: PartitionedTable, cutoff_day: str
) -> None:
    """Move partitions dated before ``cutoff_day`` to the archive, regardless of the timestamps in their lines.

    A partition is dropped from the table and the catalog only after all of its lines are archived. Late-arriving
    lines for an expired day are appended to its archive partition on the next run.
    """
    cutoff_day = validate_day(cutoff_day)
    expired = table.snapshot(
        lambda partition: partition[table.partition_by[-1]] < cutoff_day
    )
    if expired.files:
        table.commit(expired.rows, replacing=expired, into=archive)

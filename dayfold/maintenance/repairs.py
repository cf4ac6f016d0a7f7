"""Repair a text table of log lines after an incorrect or failed ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count

from dayfold.functions.instants import ALL_DAYS, UTC, DayRange
from dayfold.operators.lines import filter_valid_lines, with_line_day
from dayfold.operators.rows import (
    collect_distinct_days,
    replicate_rows,
    count_excess_rows,
)
from dayfold.sinks.folders import PartitionedTable
from dayfold.storage import checkpoint_reliably


def register_partitions(table: PartitionedTable) -> None:
    """Register partition directories that are missing from the catalog. No data files are read or modified."""
    if table.catalog_name is None:
        raise ValueError(f"{table.root} has no name in the catalog")
    table.spark.catalog.recoverPartitions(table.catalog_name)


def refile(
    table: PartitionedTable, days: DayRange = ALL_DAYS, zone: str = UTC
) -> DataFrame:
    """Move timestamped lines to their event-date partition and return ``n_lines`` per ``old_dt`` and ``new_dt``.

    Within ``days``, only partitions with misplaced lines are rewritten. Target partitions get a new file appended.
    """
    lines = _with_recomputed_day(table.snapshot_of_days(days).rows, zone)
    misplaced = lines.filter(col("old_dt") != col("new_dt"))
    move_counts = checkpoint_reliably(
        misplaced.groupBy("old_dt", "new_dt").agg(count("*").alias("n_lines"))
    )

    if source_days := collect_distinct_days(move_counts, "old_dt"):
        snapshot = table.snapshot_of_days(source_days)
        corrected = _with_recomputed_day(snapshot.rows, zone).withColumn(
            "dt", coalesce("new_dt", "old_dt")
        )
        table.commit(corrected, replacing=snapshot)
    return move_counts


def rebuild_partitions(
    table: PartitionedTable, messages: DataFrame, days: DayRange, zone: str = UTC
) -> None:
    """Overwrite the partitions in an inclusive date range by re-ingesting the topic's messages."""
    lines = filter_valid_lines(messages, zone).filter(days.covers(col("dt")))
    table.commit(lines, replacing=table.snapshot_of_days(days))


def catch_up(table: PartitionedTable, messages: DataFrame, zone: str = UTC) -> None:
    """Append the occurrences of each line that are in the topic but not in the table, across all partitions.

    Use this when ingestion has lost its checkpoint. Stored lines have no offsets, so they are reconciled by count.
    """
    missing = count_excess_rows(
        filter_valid_lines(messages).select("value"),
        table.snapshot().rows.select("value"),
        "missing",
    )
    table.commit(
        replicate_rows(with_line_day(missing, zone=zone), "missing", gather_by=["dt"]),
        arranged=True,
    )


def _with_recomputed_day(lines: DataFrame, zone: str) -> DataFrame:
    return with_line_day(
        lines.withColumnRenamed("dt", "old_dt"), zone=zone
    ).withColumnRenamed("dt", "new_dt")

"""Compact the small files produced by streaming writes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, monotonically_increasing_id

from dayfold.functions.instants import ALL_DAYS, DayRange, floor_div
from dayfold.operators.rows import cached
from dayfold.operators.skew import lookup_join
from dayfold.sinks.folders import PartitionedTable

COMPACT_FILE_ROWS = 100_000

# Identifies an input split: the part of a file read by a single task.
_SPLIT_KEY = ["_file", "_start"]


def compact(table: PartitionedTable, days: DayRange = ALL_DAYS) -> None:
    """Rewrite each partition into the fewest files ``max_rows_per_file`` allows, skipping those already compact.

    Rows are unchanged and stay in their partition. Ingestion can run concurrently; its new files are left untouched.
    """
    max_rows = table.max_rows_per_file
    partition_cols = table.partition_by
    if not max_rows:
        raise ValueError("compaction needs a table with max_rows_per_file")
    to_compact = _find_partitions_to_compact(
        count_rows_per_file(table.snapshot_of_days(days).rows, partition_cols),
        partition_cols,
        max_rows,
    )
    if not to_compact:
        return

    snapshot = table.snapshot(lambda partition: tuple(partition.values()) in to_compact)
    source_cols = {
        "_file": col("_metadata.file_path"),
        "_start": col("_metadata.file_block_start"),
        "_serial": monotonically_increasing_id(),
    }
    # Caching pins the input splits, so the counting and numbering passes see the same _serial values.
    with cached(snapshot.rows.withColumns(source_cols)) as df:
        with_offsets = lookup_join(
            df, _compute_split_offsets(df, partition_cols), _SPLIT_KEY, "left"
        )
        # Every group except a partition's last fills a file, so a task with several groups writes no extra files.
        file_index = floor_div(col("_serial") + col("_shift"), max_rows)
        repartitioned = with_offsets.select(
            *snapshot.rows.columns, file_index.alias("_new_file")
        ).repartition(*partition_cols, "_new_file")
        table.commit(repartitioned, replacing=snapshot, arranged=True)


def count_rows_per_file(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Return one row per source file with its partition columns, ``file_name`` and ``n_rows``."""
    return df.groupBy(*partition_cols, col("_metadata.file_name")).agg(
        count("*").alias("n_rows")
    )


def _find_partitions_to_compact(
    file_counts: DataFrame, partition_cols: Sequence[str], max_rows: int
) -> set[tuple[str, ...]]:
    needs_compaction = (count("*") > ceil(F.sum("n_rows") / max_rows)) | (
        F.max("n_rows") > max_rows
    )
    partitions = file_counts.groupBy(*partition_cols).agg(
        needs_compaction.alias("is_untidy")
    )
    return {
        tuple(row) for row in partitions.filter("is_untidy").drop("is_untidy").collect()
    }


def _compute_split_offsets(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Compute each split's offset from ``_serial`` to a row number in its table partition, without sorting the data."""
    splits = df.groupBy(*partition_cols, *_SPLIT_KEY).agg(
        count("*").alias("size"), F.min("_serial").alias("first")
    )
    rows_before = F.sum("size").over(
        Window.partitionBy(*partition_cols).orderBy("first")
    ) - col("size")
    return splits.select(*_SPLIT_KEY, (rows_before - col("first")).alias("_shift"))

"""Repartitioning strategies that control file sizes when writing a table partitioned by ``partition_by``.

Without a shuffle, every task writes a small file for every day; shuffling by day alone skews all of today's rows
onto one task. Both strategies here send a small partition to one task and spread a large one over many.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat_ws,
    count,
    floor,
    greatest,
    lit,
    pmod,
    spark_partition_id,
)

from dayfold.operators.skew import lookup_join, salt_hash

# Minimum rows per task and table partition to justify a separate file.
WORTHWHILE_FILE_ROWS = 50_000
# Below this row count, a full shuffle is cheaper than determining which rows can skip it.
CHEAP_SHUFFLE_ROWS = 1_000_000

_ROWS_PER_BUCKET = 1_000_000


def repartition_for_write(
    df: DataFrame, partition_by: Sequence[str], max_rows_per_file: int | None = None
) -> DataFrame:
    """Repartition ``df`` for a partitioned write, shuffling all rows.

    Without a row limit, adaptive query execution (AQE) sizes tasks in bytes. With one, a partition of ``n``
    rows is salted into ``max(n // limit, 1)`` buckets. Each bucket produces at most one partial file, so the
    partition gets at most ``1 + 2 * n / limit`` files, however the rows are distributed across buckets.
    Salting is also used when AQE is disabled, as it is in a query with a watermark.
    """
    if (
        not max_rows_per_file
        and df.sparkSession.conf.get("spark.sql.adaptive.enabled").lower() == "true"
    ):
        return df.hint("rebalance", *partition_by)
    num_buckets = greatest(
        floor(count("*") / (max_rows_per_file or _ROWS_PER_BUCKET)), lit(1)
    )
    return (
        lookup_join(
            df,
            df.groupBy(*partition_by).agg(num_buckets.alias("_lanes")),
            partition_by,
            "left",
        )
        .withColumn("_lane", pmod(salt_hash(df), col("_lanes")))
        .repartition(*partition_by, "_lane")
        .select(*df.columns)
    )


def repartition_sparse_partitions(
    df: DataFrame, partition_by: Sequence[str], sizes: Sequence[Row] | None = None
) -> DataFrame:
    """Shuffle only the table partitions that have too few rows per task, as measured in an initial pass.

    Nearly all rows of a live stream belong to today and are written by the tasks that read them. Only
    late rows, which would produce a small file per task and day, are shuffled. Pass the result of
    :func:`collect_partition_sizes` as ``sizes`` to skip the initial pass.
    """
    if sizes is None:
        sizes = collect_partition_sizes(df, partition_by)
    if sum(size.n_rows for size in sizes) < CHEAP_SHUFFLE_ROWS:
        return repartition_for_write(df, partition_by)
    is_dense = _partition_path(partition_by).isin(
        [size.path for size in sizes if size.task_rows >= WORTHWHILE_FILE_ROWS]
    )
    return df.filter(is_dense).union(
        repartition_for_write(df.filter(~is_dense), partition_by)
    )


def collect_partition_sizes(
    df: DataFrame,
    partition_by: Sequence[str],
    per: Sequence[str] = (),
    *,
    most_rows: int | None = None,
) -> list[Row]:
    """Return each table partition's ``path``, ``n_rows`` and mean ``task_rows`` over the tasks that hold its rows.

    To measure several tables in one pass, set ``per`` to the columns that identify the table. The result is
    empty if ``df`` is so small that shuffling it is cheaper than measuring it. That check requires a count,
    which the caller can avoid by passing an upper bound on the row count as ``most_rows``.
    """
    if (df.count() if most_rows is None else most_rows) < CHEAP_SHUFFLE_ROWS:
        return []
    task_counts_df = df.groupBy(
        *per,
        _partition_path(partition_by).alias("path"),
        spark_partition_id().alias("task"),
    ).count()
    aggregations = F.sum("count").alias("n_rows"), avg("count").alias("task_rows")
    return task_counts_df.groupBy(*per, "path").agg(*aggregations).collect()


def _partition_path(partition_by: Sequence[str]) -> Column:
    return concat_ws("/", *partition_by)

"""Exact ranks and order statistics within groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    lit,
    pmod,
    row_number,
    shiftright,
    when,
)

from dayfold.operators.skew import get_shuffle_partitions
from dayfold.storage import materialize_to_parquet

# Number of low-order bits dropped from a value to get its bin.
_BIN_BITS = 16


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    limit: int,
) -> DataFrame:
    """Return the top ``limit`` rows per group, with their rank as ``place``. ``order_cols`` must have no ties.

    Spark applies the limit within each task before the shuffle, but only when ``limit`` is small.
    For larger limits, candidates are first reduced within salted groups.
    """
    spark = df.sparkSession

    def select_top_n(candidates: DataFrame, *partition_cols: Column | str) -> DataFrame:
        rank = row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_cols)
        )
        return candidates.withColumn("place", rank).filter(col("place") <= limit)

    if limit > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        df = select_top_n(
            df,
            *group_cols,
            pmod(F.hash(*df.columns), lit(get_shuffle_partitions(spark))),
        )
    return select_top_n(df, *group_cols)


def exact_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Return ``n_rows`` and each named percentile (given in percent) per group, using the nearest-rank method.

    Spark's ``percentile`` would hold a whole group in memory. Instead, cumulative counts over bins of the integer
    ``value_col`` locate the few bins that contain a percentile, and only their distinct values are sorted.
    """
    binned = df.withColumn("_bin", shiftright(value_col, _BIN_BITS))
    value_counts = materialize_to_parquet(
        binned.groupBy(*group_cols, "_bin", value_col).count()
    )

    def reaches_percentile(rank: Column, percent: int) -> Column:
        return rank * 100 >= col("n_rows") * percent

    group_window = Window.partitionBy(*group_cols)
    bins = (
        value_counts.groupBy(*group_cols, "_bin")
        .agg(F.sum("count").alias("_size"))
        .withColumn("_through", F.sum("_size").over(group_window.orderBy("_bin")))
        .withColumns(
            {
                "n_rows": F.sum("_size").over(group_window),
                "_before": col("_through") - col("_size"),
            }
        )
    )
    bin_conditions = [
        reaches_percentile(col("_through"), percent)
        & ~reaches_percentile(col("_before"), percent)
        for percent in percentiles.values()
    ]
    candidates = value_counts.join(
        bins.filter(array_contains(array(*bin_conditions), True)), [*group_cols, "_bin"]
    )

    rank = col("_before") + F.sum("count").over(
        Window.partitionBy(*group_cols, "_bin").orderBy(value_col)
    )
    percentile_aggs = [
        F.min(when(reaches_percentile(col("_rank"), percent), col(value_col))).alias(
            name
        )
        for name, percent in percentiles.items()
    ]
    return (
        candidates.withColumn("_rank", rank)
        .groupBy(*group_cols, "n_rows")
        .agg(*percentile_aggs)
    )

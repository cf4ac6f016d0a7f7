"""Gap-based merging of time spans (sessionization)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from dayfold.functions.instants import floor_div


def merge_spans(
    spans: DataFrame, key_col: str, gap_ms: int, sum_cols: Sequence[str] = ()
) -> DataFrame:
    """Merge each key's ``start_ms``..``end_ms`` spans that are at most ``gap_ms`` apart, summing ``sum_cols``.

    A single event is a zero-length span. The result can be merged incrementally with more spans in any order.

    Spans that start in the same ``gap_ms`` time bucket always merge, so they are pre-aggregated before the
    shuffle. The window function then sees at most one row per key and bucket, even for skewed keys.
    """
    span_aggs = [
        F.min("start_ms").alias("start_ms"),
        F.max("end_ms").alias("end_ms"),
        *[F.sum(name).alias(name) for name in sum_cols],
    ]
    bucketed_df = spans.groupBy(
        key_col, floor_div(col("start_ms"), gap_ms).alias("_slot")
    ).agg(*span_aggs)

    window = Window.partitionBy(key_col).orderBy("_slot")
    prev_max_end_ms = F.max("end_ms").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        bucketed_df.withColumn("_is_apart", col("start_ms") - prev_max_end_ms > gap_ms)
        .withColumn("_span", count_if("_is_apart").over(window))
        .groupBy(key_col, "_span")
        .agg(*span_aggs)
        .drop("_span")
    )

"""Throughput and rejected-message metrics for each topic partition."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, when

from dayfold.functions.instants import HOUR_MS, format_utc_day, floor_to
from dayfold.operators.lines import validate_lines
from dayfold.operators.rows import REASON_COLUMN, sum_by_key
from dayfold.sinks.sorted_table import sorted_day_table
from dayfold.streaming.aggregates import FINAL, OPEN, add_to_days
from dayfold.streaming.job import Batch, StreamJob

_KEY_COLUMNS = ["dt", "topic_partition", "window_start_ms"]


class TopicThroughput(StreamJob):
    """Maintains counts per topic partition and ``window_ms`` window of append time, regardless of partition lag."""

    rereads_batch = False
    COLUMNS = "topic_partition BIGINT, window_start_ms BIGINT, n_messages BIGINT, n_bytes BIGINT, n_unlandable BIGINT"

    def __init__(
        self, spark: SparkSession, target: str, *, window_ms: int = HOUR_MS
    ) -> None:
        self.table = sorted_day_table(spark, target, self.COLUMNS, "window_start_ms")
        self.window_ms = window_ms

    def prepare(self, stream: DataFrame) -> DataFrame:
        start_ms = floor_to(col("appended_ms"), self.window_ms)
        return validate_lines(stream).select(
            format_utc_day(start_ms).alias("dt"),
            "topic_partition",
            start_ms.alias("window_start_ms"),
            lit(1).alias("n_messages"),
            octet_length("value").alias("n_bytes"),
            col(REASON_COLUMN).isNotNull().cast("int").alias("n_unlandable"),
        )

    def process(self, batch: Batch) -> None:
        add_to_days(
            self.table, batch.name, sum_by_key(batch.rows, _KEY_COLUMNS), _KEY_COLUMNS
        )

    def windows(self) -> DataFrame:
        """Return the counts with a ``status`` column. Each partition's latest window is open, which indicates its lag."""
        is_latest = col("window_start_ms") == F.max("window_start_ms").over(
            Window.partitionBy("topic_partition")
        )
        return (
            self.table.read()
            .drop("dt")
            .withColumn("status", when(is_latest, OPEN).otherwise(FINAL))
        )

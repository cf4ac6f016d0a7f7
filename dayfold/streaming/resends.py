"""Streaming deduplication of resent sensor readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    desc_nulls_last,
    first,
    lit,
    row_number,
    when,
)

from dayfold import schemas
from dayfold.functions.instants import day_of, is_valid_timestamp
from dayfold.operators.bloom import prefilter_history
from dayfold.operators.readings import MEASUREMENT_COLUMNS, UNDATED
from dayfold.operators.rows import cached
from dayfold.operators.skew import get_shuffle_partitions
from dayfold.session import temporarily
from dayfold.sinks.folders import Snapshot
from dayfold.sinks.sorted_table import BatchTimeRanges, sorted_day_table
from dayfold.streaming.job import Batch, StreamJob, fail_if_out_of_order

_DEDUP_COLUMNS = ("seq", *MEASUREMENT_COLUMNS)
# Target number of readings (new plus existing) sorted per task, about 50 MB.
_TASK_ROWS = 500_000


class ReadingDeduplication(StreamJob):
    """Appends the first reading of each measurement to a table and drops duplicates, however late they arrive.

    The target table doubles as the deduplication state. It is sorted by timestamp, which duplicates share, so
    a batch is compared only against the hours it covers. Rows are never retracted, so a batch fails if it
    contains a duplicate with a lower ``seq`` than the stored reading.
    """

    interval = "5 minutes"

    def __init__(self, spark: SparkSession, target: str) -> None:
        self.table = sorted_day_table(spark, target, schemas.READINGS, "timestamp")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select("seq", *MEASUREMENT_COLUMNS, "arrived_ms")

    def process(self, batch: Batch) -> None:
        time_ranges = BatchTimeRanges.of(batch.rows, col("timestamp"))
        snapshot = self.table.snapshot_of_days(time_ranges.days | {UNDATED})
        history = self._landed_near(batch.rows, time_ranges, snapshot)

        spark = batch.rows.sparkSession
        n_partitions = max(
            get_shuffle_partitions(spark),
            (time_ranges.n_rows + self.table.most_rows_in(snapshot)) // _TASK_ROWS,
        )
        with (
            temporarily(spark, {"spark.sql.shuffle.partitions": str(n_partitions)}),
            cached(_deduplicate_readings(batch.rows, history)) as deduplicated,
        ):
            # With orderBy, Spark fetches the first row in one job. Without it, it runs a series of ever larger jobs.
            fail_if_out_of_order(
                deduplicated.filter("landed_seq IS NOT NULL")
                .select(*_DEDUP_COLUMNS, "landed_seq")
                .orderBy("seq")
            )
            partition_day = coalesce(day_of(col("timestamp")), lit(UNDATED))
            self.table.commit(deduplicated.withColumn("dt", partition_day), batch.name)

    def _landed_near(
        self, readings: DataFrame, time_ranges: BatchTimeRanges, snapshot: Snapshot
    ) -> DataFrame:
        """Return a superset of the stored duplicates of ``readings``."""
        candidates = snapshot.rows.filter(
            time_ranges.overlap("timestamp") | ~is_valid_timestamp(col("timestamp"))
        )
        max_rows = self.table.most_rows_in(snapshot)
        return prefilter_history(
            candidates,
            readings,
            MEASUREMENT_COLUMNS,
            batch_rows=time_ranges.n_rows,
            most_history_rows=max_rows,
        )


def _deduplicate_readings(readings: DataFrame, history: DataFrame) -> DataFrame:
    """Return the readings that precede all their duplicates, with the ``landed_seq`` of any stored duplicate.

    Both inputs share one shuffle. Only the stored row and the first new row of each measurement matter, and Spark
    applies that window limit in each task before the shuffle, so heavily duplicated measurements cause no skew.
    """
    # A null seq never counts as the first occurrence. Such a reading suppresses no other and keeps only its id and timestamp.
    has_seq = col("seq").isNotNull()
    existing = history.filter(has_seq).selectExpr(
        *MEASUREMENT_COLUMNS, "seq AS landed_seq"
    )
    # The timestamp comes first because its high cardinality makes the sort cheap.
    dedup_window = (
        Window.partitionBy(
            "timestamp", *[name for name in MEASUREMENT_COLUMNS if name != "timestamp"]
        )
        .orderBy(desc_nulls_last("landed_seq"), asc_nulls_last("seq"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    window_columns = {
        "copy": row_number().over(dedup_window),
        "landed_seq": first("landed_seq").over(dedup_window),
    }
    return (
        readings.unionByName(existing, allowMissingColumns=True)
        .withColumns(window_columns)
        .filter("copy <= 2")
        .filter("(copy = 1 AND landed_seq IS NULL) OR seq < landed_seq")
        .withColumns(
            {name: when(has_seq, col(name)) for name in ("temperature", "arrived_ms")}
        )
        .drop("copy")
    )

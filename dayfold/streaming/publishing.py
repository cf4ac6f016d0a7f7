"""Log ingestion that signals to downstream jobs when a daily partition is complete."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from dayfold.functions.instants import (
    DAY_MS,
    HOUR_MS,
    format_epoch_day,
    parse_epoch_day,
    floor_div,
)
from dayfold.operators.neighbours import with_nearest_non_null
from dayfold.operators.rows import filter_accepted, collect_distinct_days
from dayfold.sinks.folders import PartitionedTable
from dayfold.sinks.quarantine import Quarantine
from dayfold.streaming.job import Batch
from dayfold.streaming.landing import COMPACTION_INTERVAL_BATCHES, LineLanding

# One row per calendar day. first_appended_ms is the append time of the first message after the previous day's deadline.
_DAY_STATS_SCHEMA = (
    "day BIGINT, n_on_time BIGINT, n_late BIGINT, first_appended_ms BIGINT"
)


class PublishingLanding(LineLanding):
    """Writes log lines partitioned by UTC day and adds a ``_SUCCESS`` marker once a day's deadline has passed.

    The deadline is ``grace_ms`` after the end of the day, measured in log append time: the first message
    appended at or after it, valid or not, publishes the day. A replay therefore publishes the same days
    with the same timestamps. Late lines are still written to their day's partition and are counted as late.
    """

    def __init__(
        self,
        table: PartitionedTable,
        quarantine: Quarantine,
        state: str,
        *,
        grace_ms: int = HOUR_MS,
        merge_every: int = COMPACTION_INTERVAL_BATCHES,
    ) -> None:
        super().__init__(table, quarantine, merge_every=merge_every)
        self.grace_ms = grace_ms
        self._calendar = PartitionedTable(table.spark, state, _DAY_STATS_SCHEMA)
        self._marked: set[str] = set()

    def process(self, batch: Batch) -> None:
        super().process(batch)
        snapshot = self._calendar.snapshot()
        self._calendar.commit(
            self._tally(snapshot.rows, batch.rows), batch.name, replacing=snapshot
        )

        published_days = collect_distinct_days(
            self.days().filter(col("published_ms").isNotNull()), "dt"
        )
        for day in published_days - self._marked:
            self.table.mark_complete(day)
        self._marked = published_days

    def days(self) -> DataFrame:
        """Return each ingested day's publish time (null if unpublished) and its on-time and late line counts."""
        day_stats = with_nearest_non_null(
            self._calendar.snapshot().rows,
            [],
            ["day"],
            after={"published_ms": col("first_appended_ms")},
        )
        return day_stats.filter(col("n_on_time").isNotNull()).select(
            format_epoch_day(col("day")).alias("dt"),
            "published_ms",
            "n_on_time",
            "n_late",
        )

    def _tally(self, day_stats: DataFrame, messages: DataFrame) -> DataFrame:
        oldest_open_day = floor_div(col("appended_ms") - self.grace_ms, DAY_MS)
        is_late = col("day") < oldest_open_day
        line_counts = (
            filter_accepted(messages)
            .withColumn("day", parse_epoch_day(col("dt")))
            .select(
                "day",
                (~is_late).cast("bigint").alias("n_on_time"),
                is_late.cast("bigint").alias("n_late"),
            )
        )
        append_times = messages.select(
            oldest_open_day.alias("day"), col("appended_ms").alias("first_appended_ms")
        )
        return (
            day_stats.unionByName(line_counts, allowMissingColumns=True)
            .unionByName(append_times, allowMissingColumns=True)
            .groupBy("day")
            .agg(
                F.sum("n_on_time").alias("n_on_time"),
                F.sum("n_late").alias("n_late"),
                F.min("first_appended_ms").alias("first_appended_ms"),
            )
        )

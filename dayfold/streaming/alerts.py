"""Stateful alerting jobs that track each sensor across consecutive readings.

Each sensor's state is a single table row, prepended to the next batch. This lets a high-volume sensor's batch
be split across many tasks, which a per-key state function would not allow.
"""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, lead, lit, when

from dayfold.functions.instants import HOUR_MS, format_utc_day, day_of
from dayfold.functions.temperatures import ALARM_THRESHOLD, is_hot
from dayfold.operators.neighbours import with_nearest_non_null
from dayfold.operators.readings import (
    BAD_TEMPERATURE,
    NO_ID,
    get_latest_per_sensor,
    filter_valid_readings,
)
from dayfold.operators.rows import cached
from dayfold.operators.spans import merge_spans
from dayfold.sinks.folders import PartitionedTable, Snapshot, day_table
from dayfold.sinks.sorted_table import SortedTable
from dayfold.streaming.job import Batch, StreamJob, fail_if_out_of_order

OPEN = "open"
CLOSED = "closed"

# Closed rows are partitioned by close date; open rows share a single partition.
_PARTITION_COLUMNS = ["status", "closed_on"]
_NOT_CLOSED = "none"


class SequentialJob(StreamJob):
    """Base class for jobs that require each sensor's batches in ``seq`` order. Rows within a batch may be unordered.

    Each sensor's latest reading is stored in the ``state`` directory. A batch with a reading at or before that one
    is rejected before anything is written, because emitted alerts cannot be retracted.
    """

    def __init__(self, spark: SparkSession, state: str) -> None:
        self._last_readings = SortedTable(
            spark, state, "id STRING, seq BIGINT, temperature DOUBLE", "id"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_valid_readings(stream, NO_ID, BAD_TEMPERATURE).select(
            "id", "seq", "temperature", "arrived_ms"
        )

    def process(self, batch: Batch) -> None:
        if self._last_readings.has_commit(batch.name):
            return
        prior_state = self._last_readings.with_keys_of(batch.rows, ["id"])
        if prior_state.files:
            min_seqs = batch.rows.groupBy("id").agg(F.min("seq").alias("seq"))
            fail_if_out_of_order(
                min_seqs.join(
                    prior_state.rows.selectExpr("id", "seq AS last_seq"), "id"
                ).filter("seq <= last_seq")
            )
        self.alert(batch, prior_state.rows)
        readings = batch.rows.drop("arrived_ms").unionByName(prior_state.rows)
        self._last_readings.commit(
            get_latest_per_sensor(readings, ["seq"]), batch.name, replacing=prior_state
        )

    @abstractmethod
    def alert(self, batch: Batch, last_readings: DataFrame) -> None:
        """Write the batch's alerts, given the latest prior readings of at least the sensors in the batch."""


class TemperatureJumps(SequentialJob):
    """Appends an alert, by arrival date, when a sensor's consecutive readings differ by more than ``degrees``."""

    COLUMNS = "seq BIGINT, id STRING, temperature DOUBLE, previous_seq BIGINT, previous_temperature DOUBLE"

    def __init__(
        self, spark: SparkSession, target: str, state: str, *, degrees: float = 10.0
    ) -> None:
        super().__init__(spark, state)
        self.table = day_table(spark, target, self.COLUMNS)
        self.degrees = degrees

    def alert(self, batch: Batch, last_readings: DataFrame) -> None:
        readings = batch.rows.unionByName(last_readings, allowMissingColumns=True)
        lag_exprs = {
            "previous_seq": col("seq"),
            "previous_temperature": col("temperature"),
        }
        jumps = with_nearest_non_null(
            readings, ["id"], ["seq"], before=lag_exprs
        ).filter(F.abs(col("temperature") - col("previous_temperature")) > self.degrees)
        self.table.commit(jumps.withColumn("dt", day_of(col("arrived_ms"))), batch.name)


class HotEpisodes(SequentialJob):
    """Maintains a table of alarm episodes, each a run of consecutive hot readings from one sensor.

    Closed episodes are written once. For open episodes, a batch rewrites only the files containing its sensors.
    """

    COLUMNS = (
        "id STRING, first_seq BIGINT, last_seq BIGINT, n_readings BIGINT, peak_temperature DOUBLE, "
        "closed_by_seq BIGINT, status STRING, closed_on STRING"
    )

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        state: str,
        *,
        threshold: float = ALARM_THRESHOLD,
    ) -> None:
        super().__init__(spark, state)
        self.table = SortedTable(spark, target, self.COLUMNS, "id", _PARTITION_COLUMNS)
        self.threshold = threshold

    def alert(self, batch: Batch, last_readings: DataFrame) -> None:
        open_snapshot = self.table.with_keys_of(
            batch.rows, ["id"], _snapshot_open_rows(self.table)
        )
        new_runs = batch.rows.selectExpr(
            "id",
            "seq AS first_seq",
            "seq AS last_seq",
            "1 AS n_readings",
            "temperature AS peak_temperature",
            "arrived_ms",
        )
        runs = new_runs.unionByName(
            open_snapshot.rows.drop("closed_by_seq", *_PARTITION_COLUMNS),
            allowMissingColumns=True,
        )
        is_hot_run = is_hot(col("peak_temperature"), self.threshold)
        # Hot runs belong to the same episode if and only if they share the same next normal reading.
        close_exprs = {
            "closed_by_seq": when(~is_hot_run, col("first_seq")),
            "closed_ms": when(~is_hot_run, col("arrived_ms")),
        }
        episodes = (
            with_nearest_non_null(runs, ["id"], ["first_seq"], after=close_exprs)
            .filter(is_hot_run)
            .groupBy("id", *close_exprs)
            .agg(
                F.min("first_seq").alias("first_seq"),
                F.max("last_seq").alias("last_seq"),
                F.sum("n_readings").alias("n_readings"),
                F.max("peak_temperature").alias("peak_temperature"),
            )
        )
        output_df = episodes.withColumns(_partition_exprs("closed_by_seq", "closed_ms"))
        self.table.commit(output_df, batch.name, replacing=open_snapshot)


class SilentSensors(StreamJob):
    """Maintains a table of sensor inactivity gaps longer than ``limit_ms``. Batches may arrive in any order.

    A gap is recorded as soon as stream time (the latest arrival time) passes the limit. It stays open and keeps
    growing until the sensor reports again. A late arrival that falls inside a closed gap splits it. The
    ``state`` directory stores each sensor's first-seen and last-seen times.
    """

    COLUMNS = "id STRING, last_seen_ms BIGINT, back_ms BIGINT, silent_ms BIGINT, status STRING, closed_on STRING"

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        state: str,
        *,
        limit_ms: int = 12 * HOUR_MS,
    ) -> None:
        self.table = SortedTable(spark, target, self.COLUMNS, "id", _PARTITION_COLUMNS)
        self.limit_ms = limit_ms
        self._lives = SortedTable(
            spark, state, "id STRING, start_ms BIGINT, end_ms BIGINT", "id"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Convert readings to zero-length activity spans. Null ids are kept because they advance stream time."""
        return stream.select(
            "id", col("arrived_ms").alias("start_ms"), col("arrived_ms").alias("end_ms")
        )

    def process(self, batch: Batch) -> None:
        prior_state = self._lives.snapshot()
        with cached(_get_time_bounds(batch.rows)) as batch_bounds:
            affected_state = self._lives.with_keys_of(batch_bounds, ["id"], prior_state)
            affected_gaps = (
                self._divided_by(batch_bounds)
                if prior_state.files
                else self.table.snapshot_of_files([])
            )
            gaps = self._closed(
                batch.rows,
                batch_bounds.select("id"),
                affected_state.rows,
                affected_gaps.rows,
            ).unionByName(
                self._open(_get_time_bounds(batch_bounds.union(prior_state.rows))),
                allowMissingColumns=True,
            )
            stale_snapshot = self.table.snapshot_of_files(
                [*affected_gaps.files, *_snapshot_open_rows(self.table).files]
            )
            self.table.commit(
                gaps.withColumns(_partition_exprs("back_ms", "back_ms")),
                batch.name,
                replacing=stale_snapshot,
            )
            self._lives.commit(
                _get_time_bounds(batch_bounds.union(affected_state.rows)),
                batch.name,
                replacing=affected_state,
            )

    def _divided_by(self, batch_bounds: DataFrame) -> Snapshot:
        """Return the files containing a closed gap that the batch may split. Empty when data arrives in order."""
        first_day = (
            batch_bounds.agg(format_utc_day(F.min("start_ms"))).first()[0]
            or _NOT_CLOSED
        )
        snapshot = self.table.snapshot(
            lambda partition: partition["status"] == CLOSED
            and partition["closed_on"] >= first_day
        )
        matched = snapshot.located().join(batch_bounds, "id")
        return self.table.files_of(
            matched.filter("start_ms < back_ms AND end_ms > last_seen_ms")
        )

    def _closed(
        self,
        new_spans: DataFrame,
        sensor_ids: DataFrame,
        sensor_bounds: DataFrame,
        stored_gaps: DataFrame,
    ) -> DataFrame:
        """Compute the closed gaps that replace ``stored_gaps``, treating the batch's sensors as active between them."""
        sensor_gaps = stored_gaps.join(sensor_ids, "id", "left_semi").selectExpr(
            "id", "last_seen_ms AS end_ms", "back_ms"
        )
        sensor_window = Window.partitionBy("id")
        start_ms = coalesce(
            lag("back_ms").over(sensor_window.orderBy("end_ms")),
            F.min("start_ms").over(sensor_window),
        )
        active_spans = sensor_gaps.unionByName(
            sensor_bounds, allowMissingColumns=True
        ).select("id", start_ms, "end_ms")
        next_start_ms = lead("start_ms").over(sensor_window.orderBy("start_ms"))
        merged_spans = merge_spans(new_spans.union(active_spans), "id", self.limit_ms)
        gaps = merged_spans.select(
            "id", col("end_ms").alias("last_seen_ms"), next_start_ms.alias("back_ms")
        )
        closed_gaps = gaps.dropna().withColumn(
            "silent_ms", col("back_ms") - col("last_seen_ms")
        )
        return closed_gaps.unionByName(
            stored_gaps.join(sensor_ids, "id", "left_anti").drop(*_PARTITION_COLUMNS)
        )

    def _open(self, sensor_bounds: DataFrame) -> DataFrame:
        silent_ms = lit(sensor_bounds.agg(F.max("end_ms")).first()[0]) - col("end_ms")
        gaps = sensor_bounds.select(
            "id", col("end_ms").alias("last_seen_ms"), silent_ms.alias("silent_ms")
        )
        return gaps.filter(col("id").isNotNull() & (col("silent_ms") > self.limit_ms))


def _get_time_bounds(spans: DataFrame) -> DataFrame:
    return spans.groupBy("id").agg(
        F.min("start_ms").alias("start_ms"), F.max("end_ms").alias("end_ms")
    )


def _partition_exprs(closed_by_col: str, closed_ms_col: str) -> dict[str, Column]:
    status = when(col(closed_by_col).isNull(), OPEN).otherwise(CLOSED)
    return {
        "status": status,
        "closed_on": coalesce(format_utc_day(col(closed_ms_col)), lit(_NOT_CLOSED)),
    }


def _snapshot_open_rows(table: PartitionedTable) -> Snapshot:
    return table.snapshot(lambda partition: partition["status"] == OPEN)

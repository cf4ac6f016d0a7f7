"""Ingestion jobs that land a stream in tables partitioned by event date.

The partition depends only on the row, so late data lands in the correct partition however late it arrives.
Every row is either landed or quarantined.
"""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from dayfold import schemas
from dayfold.functions.instants import UTC, day_of
from dayfold.functions.layouts import COMMA, RECORD
from dayfold.functions.temperatures import ALARM_THRESHOLD, HOT, NORMAL
from dayfold.functions.text import parse_integer
from dayfold.operators.allowlist import with_route_or_blocked
from dayfold.operators.lines import FIRST_TOKEN, TimeToken, validate_lines
from dayfold.operators.readings import (
    LINE_BREAK,
    UNDATED,
    validate_readings,
    split_by_route,
    with_route,
    filter_valid_readings,
)
from dayfold.operators.records import filter_from_offsets, validate_ad_events
from dayfold.operators.rows import REASON_COLUMN, filter_accepted, estimate_row_count
from dayfold.sinks.console import CONSOLE, Console, route_lines
from dayfold.sinks.folders import PartitionedTable, day_table, text_table
from dayfold.sinks.quarantine import Quarantine
from dayfold.sinks.sizing import collect_partition_sizes
from dayfold.streaming.job import Batch, StreamJob

# With a one-second trigger, compaction runs once a minute.
COMPACTION_INTERVAL_BATCHES = 60


class AppendJob(StreamJob):
    """Appends every row of a stream to a table, unchanged."""

    def __init__(self, table: PartitionedTable) -> None:
        self.table = table

    def process(self, batch: Batch) -> None:
        self.table.land(batch.rows, batch.name)


class LandingJob(StreamJob):
    """Writes the rows that pass validation in :meth:`prepare` to a single table.

    Every ``merge_every`` batches (0 to disable), it compacts the small files that this run has landed or
    quarantined. A job streaming from the table would reprocess the compacted files as new data.
    """

    def __init__(
        self, table: PartitionedTable, quarantine: Quarantine, merge_every: int = 0
    ) -> None:
        self.table = table
        self.quarantine = quarantine
        self.merge_every = merge_every
        self._mergeable: dict[PartitionedTable, list[str]] = {
            quarantine.table: [],
            table: [],
        }

    @abstractmethod
    def shape(self, df: DataFrame) -> DataFrame:
        """Add the target table's columns to the valid rows."""

    def process(self, batch: Batch) -> None:
        compaction_enabled = self.merge_every > 0
        quarantined_files = self.quarantine.add(
            batch.rows, batch.name, provisional=compaction_enabled
        )
        landed_files = self.table.land(
            self.shape(filter_accepted(batch.rows)),
            batch.name,
            provisional=compaction_enabled,
        )
        if compaction_enabled:
            self._mergeable[self.quarantine.table] += quarantined_files
            self._mergeable[self.table] += landed_files
            if (batch.number + 1) % self.merge_every == 0:
                self._mergeable = {
                    table: table.merge_small(files)
                    for table, files in self._mergeable.items()
                }


class LineLanding(LandingJob):
    """Writes lines unchanged to a text table, partitioned by the date of the token at ``time_token``.

    With ``terminated``, values are messages and one trailing CRLF is stripped. To take over from another consumer,
    pass its ``committed`` offsets by partition: messages below those offsets are neither landed nor quarantined.
    """

    interval = "1 second"

    def __init__(
        self,
        table: PartitionedTable,
        quarantine: Quarantine,
        *,
        time_token: TimeToken = FIRST_TOKEN,
        zone: str = UTC,
        terminated: bool = True,
        committed: Mapping[int, int] | None = None,
        merge_every: int = COMPACTION_INTERVAL_BATCHES,
    ) -> None:
        super().__init__(table, quarantine, merge_every)
        self.committed = dict(committed or {})
        self.time_token = time_token
        self.zone = zone
        self.terminated = terminated

    def prepare(self, stream: DataFrame) -> DataFrame:
        if self.committed:
            stream = filter_from_offsets(stream, self.committed)
        validated_df = validate_lines(
            stream, self.time_token, self.zone, terminated=self.terminated
        )
        line_or_message = when(col(REASON_COLUMN).isNull(), col("line")).otherwise(
            col("value")
        )
        return validated_df.withColumn("value", line_or_message).drop("line", "time_ms")

    def shape(self, df: DataFrame) -> DataFrame:
        return df.withColumnRenamed("dt", self.table.day_column)


class ReadingArchive(LandingJob):
    """Archives readings as formatted text records in ``.log`` files partitioned by ``dt``."""

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        quarantine: Quarantine,
        *,
        zone: str = UTC,
    ) -> None:
        super().__init__(text_table(spark, target, suffix=".log"), quarantine)
        self.zone = zone

    def prepare(self, stream: DataFrame) -> DataFrame:
        return validate_readings(stream, UNDATED, LINE_BREAK)

    def shape(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {"value": RECORD.render(), "dt": day_of(col("timestamp"), self.zone)}
        )


class ReadingLanding(LandingJob):
    """Writes readings to a typed table, partitioned by calendar day in ``zone``."""

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        quarantine: Quarantine,
        *,
        zone: str = UTC,
        catalog_name: str | None = None,
    ) -> None:
        super().__init__(
            day_table(spark, target, schemas.READINGS, catalog_name=catalog_name),
            quarantine,
        )
        self.zone = zone

    def prepare(self, stream: DataFrame) -> DataFrame:
        return validate_readings(stream, UNDATED)

    def shape(self, df: DataFrame) -> DataFrame:
        return df.withColumn("dt", day_of(col("timestamp"), self.zone))


class RoutedLanding(LandingJob):
    """Writes readings to a single typed table, partitioned by route and UTC day.

    If given, ``allowlist`` is called on every batch and must return a DataFrame with an ``id`` column.
    Readings from unlisted sensors go to a third route, ``blocked``.
    """

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        quarantine: Quarantine,
        *,
        allowlist: Callable[[], DataFrame] | None = None,
        threshold: float = ALARM_THRESHOLD,
        catalog_name: str | None = None,
    ) -> None:
        schema = f"{schemas.READINGS}, route STRING, nc_date STRING"
        table = PartitionedTable(
            spark,
            target,
            schema,
            partition_by=["route", "nc_date"],
            catalog_name=catalog_name,
        )
        super().__init__(table, quarantine)
        self.allowlist = allowlist
        self.threshold = threshold

    def prepare(self, stream: DataFrame) -> DataFrame:
        return validate_readings(stream, UNDATED)

    def shape(self, df: DataFrame) -> DataFrame:
        dated_df = df.withColumn("nc_date", day_of(col("timestamp")))
        if self.allowlist is None:
            return with_route(dated_df, self.threshold)
        return with_route_or_blocked(dated_df, self.allowlist(), self.threshold)


class SplitLanding(StreamJob):
    """Splits readings at a threshold into two comma-delimited text tables, each partitioned by ``nc_date``."""

    interval = "5 minutes"

    def __init__(
        self,
        spark: SparkSession,
        normal_root: str,
        hot_root: str,
        quarantine: Quarantine,
        *,
        threshold: float = ALARM_THRESHOLD,
        zone: str = UTC,
        console: Console = CONSOLE,
    ) -> None:
        self.tables = {
            NORMAL: text_table(spark, normal_root, "nc_date"),
            HOT: text_table(spark, hot_root, "nc_date", suffix=".doing"),
        }
        self.quarantine = quarantine
        self.threshold = threshold
        self.zone = zone
        self.console = console

    def prepare(self, stream: DataFrame) -> DataFrame:
        return validate_readings(stream, UNDATED, LINE_BREAK)

    def process(self, batch: Batch) -> None:
        self.quarantine.add(batch.rows, batch.name)
        # Derive the date from the typed column, because a comma in an id shifts the fields of the rendered line.
        valid_df = filter_accepted(batch.rows).withColumn(
            "nc_date", day_of(col("timestamp"), self.zone)
        )
        # The quarantine step has already materialized the batch's cache, so the row count needs no extra scan.
        row_count = estimate_row_count(batch.rows)
        sizes = collect_partition_sizes(
            with_route(valid_df, self.threshold),
            ["nc_date"],
            per=["route"],
            most_rows=row_count,
        )
        for route, readings in split_by_route(valid_df, self.threshold).items():
            lines = readings.select(COMMA.render().alias("value"), "nc_date")
            self.tables[route].land(
                lines, batch.name, sizes=[size for size in sizes if size.route == route]
            )
        self.console.show(route_lines(valid_df, self.threshold))


class RouteDisplay(StreamJob):
    """Prints the readings that :class:`SplitLanding` lands as they arrive, so alarms don't wait for the next write."""

    interval = "1 second"

    def __init__(
        self, threshold: float = ALARM_THRESHOLD, console: Console = CONSOLE
    ) -> None:
        self.threshold = threshold
        self.console = console

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_valid_readings(stream, UNDATED, LINE_BREAK)

    def process(self, batch: Batch) -> None:
        self.console.show(route_lines(batch.rows, self.threshold))


class AdEventLanding(LandingJob):
    """Parses the raw ad log into a typed, columnar table. INT fields that are not valid 32-bit integers become null."""

    COLUMNS = (
        "topic_partition BIGINT, msg_offset BIGINT, time_ms BIGINT, "
        "ad_id INT, slot_id INT, client_id STRING, action_type INT"
    )

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        quarantine: Quarantine,
        *,
        catalog_name: str | None = None,
    ) -> None:
        super().__init__(
            day_table(spark, target, self.COLUMNS, catalog_name=catalog_name),
            quarantine,
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return validate_ad_events(stream)

    def shape(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {
                "ad_id": parse_integer(col("ad"), "int"),
                "slot_id": parse_integer(col("slot"), "int"),
                "client_id": col("client"),
                "action_type": parse_integer(col("action"), "int"),
                "dt": day_of(col("time_ms")),
            }
        )


class MessageValidation(LandingJob):
    """Validates raw messages, writing timestamped records to date partitions and quarantining the rest."""

    def __init__(
        self, spark: SparkSession, target: str, quarantine: Quarantine
    ) -> None:
        super().__init__(
            day_table(spark, target, schemas.ACCEPTED_MESSAGES), quarantine
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return validate_ad_events(stream).select(
            *stream.columns, "time_ms", REASON_COLUMN
        )

    def shape(self, df: DataFrame) -> DataFrame:
        return df.withColumns({"line": lit(0), "dt": day_of(col("time_ms"))})

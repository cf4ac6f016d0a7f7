"""Streaming SQL over a topic of delimited records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from dayfold.functions.records import LOG_FORMAT, RecordFormat
from dayfold.operators.records import (
    FIELDS_COLUMN,
    select_valid_records,
    validate_records,
)
from dayfold.operators.rows import fail_on_rejected, filter_rejected
from dayfold.sinks.console import CONSOLE, Console
from dayfold.sinks.folders import PartitionedTable
from dayfold.sinks.quarantine import Quarantine
from dayfold.sources.catalog import query_rows
from dayfold.streaming.job import Batch, StreamJob

VIEW_NAME = "time_records"
SELECT_ALL = f"SELECT * FROM {VIEW_NAME}"


class RecordQuery(StreamJob):
    """Registers a stream's records as the view ``time_records`` and streams the result of ``sql``.

    The SQL runs on the stream rather than per micro-batch, so results do not depend on batch boundaries, and
    Spark rejects queries that would require retractions. Malformed messages are skipped and left to
    :class:`MalformedRecordQuarantine`, unless ``strict`` is set, in which case they fail the job.
    """

    interval = "1 second"

    def __init__(
        self,
        sql: str = SELECT_ALL,
        *,
        record_format: RecordFormat = LOG_FORMAT,
        table: PartitionedTable | None = None,
        console: Console = CONSOLE,
        strict: bool = False,
    ) -> None:
        self.sql = sql
        self.record_format = record_format
        self.table = table
        self.console = console
        self.strict = strict

    def prepare(self, stream: DataFrame) -> DataFrame:
        validated = validate_records(stream, self.record_format)
        records = select_valid_records(
            fail_on_rejected(validated) if self.strict else validated,
            self.record_format,
        )
        return query_rows(records, VIEW_NAME, self.sql)

    def process(self, batch: Batch) -> None:
        batch.advance_state()
        if self.table is not None:
            self.table.commit(batch.rows, batch.name)
        self.console.show(batch.rows)


class MalformedRecordQuarantine(StreamJob):
    """Quarantines the malformed messages that a :class:`RecordQuery` on the same stream skips."""

    interval = "1 second"

    def __init__(
        self, quarantine: Quarantine, record_format: RecordFormat = LOG_FORMAT
    ) -> None:
        self.quarantine = quarantine
        self.record_format = record_format

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_rejected(validate_records(stream, self.record_format)).drop(
            FIELDS_COLUMN
        )

    def process(self, batch: Batch) -> None:
        self.quarantine.add(batch.rows, batch.name)


def start_record_query(
    query: RecordQuery,
    quarantine: Quarantine,
    stream: DataFrame,
    checkpoint_dir: str,
    **trigger_options,
) -> list[StreamingQuery]:
    """Start the query and, unless it is strict, its quarantine job, both with the same ``trigger_options``."""
    jobs = {"query": query}
    if not query.strict:
        jobs["quarantine"] = MalformedRecordQuarantine(quarantine, query.record_format)
    return [
        job.start(stream, f"{checkpoint_dir}/{name}", **trigger_options)
        for name, job in jobs.items()
    ]

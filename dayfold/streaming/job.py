"""Base class and shared utilities for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from concurrent.futures import Future
from contextlib import nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from dayfold.operators.rows import REASON_COLUMN, cached
from dayfold.session import temporarily


class OutOfOrderError(RuntimeError):
    """Raised when a batch contains a row that should have preceded one the job has already processed."""

    def __init__(self, sample_row: Row) -> None:
        super().__init__(
            f"out of order: {sample_row.asDict()}; feed a stored table to this job with --in-order"
        )


def fail_if_out_of_order(out_of_order_df: DataFrame) -> None:
    """Raise if ``out_of_order_df`` is not empty. Jobs that depend on batch order call this before writing."""
    if sample_row := out_of_order_df.first():
        raise OutOfOrderError(sample_row)


@dataclass(frozen=True)
class Batch:
    """A micro-batch. After a failure, Spark replays the same rows with the same batch number."""

    rows: DataFrame
    job_id: str
    number: int

    @property
    def name(self) -> str:
        """The idempotency key that sinks use to detect replays. The job id changes with the checkpoint directory."""
        return f"{self.job_id}-{self.number:08d}"

    def advance_state(self) -> None:
        """Consume every row, as Spark's stateful operators require even when all sinks skip this batch."""
        self.rows.count()


class StreamJob(ABC):
    """A streaming query that reads its source once and fans each batch out to any number of sinks.

    Spark checkpoints the source offsets and the sinks skip batches they have already committed, which together
    give exactly-once semantics. State between batches is stored in tables, so it is bounded by neither a
    watermark nor executor memory, and late data is never dropped.
    """

    # Trigger interval. Each batch closes its files and checkpoints its progress.
    interval = "1 minute"
    # Whether process() reads a batch more than once, in which case the batch is cached.
    rereads_batch = True
    # Spark config overrides for this query only. Batches are cached too briefly to benefit from compression, and
    # a small cached aggregate should not produce one task, and one file, per shuffle partition.
    settings: Mapping[str, str] = {
        "spark.sql.inMemoryColumnarStorage.compressed": "false",
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    }

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the job's row-level transformations, which run once for all sinks."""
        return stream

    @abstractmethod
    def process(self, batch: Batch) -> None:
        """Write one batch of prepared rows. Must be idempotent, including after a partial failure."""

    def start(
        self,
        stream: DataFrame,
        progress: str,
        *,
        interval: str | None = None,
        once: bool = False,
    ) -> StreamingQuery:
        """Start the query with ``progress`` as its checkpoint directory.

        It runs until stopped or, with ``once``, until all currently available data has been processed.
        """
        job_id: Future[str] = Future()

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with cached(batch_df) if self.rereads_batch else nullcontext():
                self.process(Batch(batch_df, job_id.result(), batch_id))

        trigger = (
            {"availableNow": True}
            if once
            else {"processingTime": interval or self.interval}
        )
        writer = (
            _observe_rejects(self.prepare(stream))
            .writeStream.outputMode("append")
            .foreachBatch(process_batch)
        )
        with temporarily(stream.sparkSession, self.settings):
            query = (
                writer.option("checkpointLocation", progress).trigger(**trigger).start()
            )
        job_id.set_result(str(query.id))
        return query

    def drain(self, stream: DataFrame, progress: str) -> None:
        """Process all data that has arrived since the checkpoint in ``progress``, then return."""
        self.start(stream, progress, once=True).awaitTermination()


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and propagate its error."""
    try:
        running = list(queries)
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in queries:
            query.stop()


def _observe_rejects(df: DataFrame) -> DataFrame:
    """Report each batch's rejected row count in the query's progress metrics, so a listener can alert on it."""
    if REASON_COLUMN not in df.columns:
        return df
    return df.observe(
        "screening", count("*").alias("rows"), count(REASON_COLUMN).alias("rejected")
    )

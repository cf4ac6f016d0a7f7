"""Total ordering of messages across a topic's partitions, with a deterministic ``seq`` independent of read time."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    format_string,
    greatest,
    lit,
    max_by,
    raise_error,
    struct,
    when,
)

from dayfold import schemas
from dayfold.functions.instants import day_of, floor_div
from dayfold.functions.search import literal_array
from dayfold.operators.readings import UNDATED
from dayfold.operators.rows import cached
from dayfold.sinks.folders import PartitionedTable, day_table
from dayfold.streaming.job import Batch, StreamJob, fail_if_out_of_order
from dayfold.streaming.landing import AppendJob

# Each topic partition is numbered in blocks of this many offsets, to spread a skewed partition across many tasks.
BLOCK_OFFSETS = 1 << 16

_PARTITION = "topic_partition"
_PARTITION_STATE_SCHEMA = (
    f"{_PARTITION} BIGINT, msg_offset BIGINT, order_ms BIGINT, n_tied BIGINT"
)


@dataclass(frozen=True)
class SequenceNumbering:
    """Allocates the non-negative BIGINTs evenly across the milliseconds of a time range and a topic's ``partitions``.

    A message's sequence number depends only on its own partition, so partitions never block each other. The
    default capacity is 32,768 messages per partition per millisecond, from 1970 into 2109. A stream's numbering
    scheme must never change.
    """

    partitions: Sequence[int] = range(64)
    first_ms: int = 0
    last_ms: int = 2**42 - 1

    def seq(self, order_ms: Column, partition: Column, tie_index: Column) -> Column:
        """Return a message's sequence number. The expression raises an error if the message is out of range.

        ``tie_index`` is the number of earlier messages in the same partition with the same ``order_ms``.
        """
        num_partitions = max(1, len(self.partitions))
        capacity = min(
            2**63 // ((self.last_ms - self.first_ms + 1) * num_partitions), 2**62
        )
        partition_index = (
            array_position(literal_array(sorted(self.partitions), "bigint"), partition)
            - 1
        )
        in_range = (
            order_ms.between(self.first_ms, self.last_ms)
            & (partition_index >= 0)
            & (tie_index < capacity)
        )
        seq_number = (
            (order_ms - self.first_ms) * num_partitions + partition_index
        ) * capacity + tie_index
        error_message = format_string(
            "the numbering has no room in partition %d at %d", partition, order_ms
        )
        return when(in_range, seq_number).otherwise(raise_error(error_message))


class TopicSequencer(StreamJob):
    """Adds ``order_ms`` and ``seq`` to a topic's messages, applies ``shape``, and passes them to a downstream job.

    ``order_ms`` is the running maximum of ``appended_ms`` within the message's partition, so a clock moving
    backwards does not reorder messages. ``seq`` is ordered by ``order_ms``, then partition, then offset. Each
    partition must deliver messages in offset order, but may lag the others by any amount. The ``state`` directory
    stores one row per partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        job: StreamJob,
        state: str,
        shape: Callable[[DataFrame], DataFrame],
        numbering: SequenceNumbering = SequenceNumbering(),
    ) -> None:
        self.job = job
        self.interval = job.interval
        self.shape = shape
        self.numbering = numbering
        self._ends = PartitionedTable(spark, state, _PARTITION_STATE_SCHEMA)

    def process(self, batch: Batch) -> None:
        if self._ends.has_commit(batch.name):
            return
        prior_state = self._ends.snapshot()
        if prior_state.files:
            min_offsets = batch.rows.groupBy(_PARTITION).agg(
                F.min("msg_offset").alias("first_offset")
            )
            fail_if_out_of_order(
                min_offsets.join(prior_state.rows, _PARTITION).filter(
                    "first_offset <= msg_offset"
                )
            )

        seq = self.numbering.seq(col("order_ms"), col(_PARTITION), col("n_tied") - 1)
        with cached(
            _with_order_columns(batch.rows, prior_state.rows).withColumn("seq", seq)
        ) as sequenced_df:
            self.job.process(
                Batch(
                    self.job.prepare(self.shape(sequenced_df.drop("n_tied"))),
                    batch.job_id,
                    batch.number,
                )
            )
            latest_exprs = (
                max_by(name, "msg_offset").alias(name)
                for name in prior_state.rows.columns[1:]
            )
            new_state = (
                sequenced_df.select(*prior_state.rows.columns)
                .union(prior_state.rows)
                .groupBy(_PARTITION)
                .agg(*latest_exprs)
            )
            self._ends.commit(new_state, batch.name, replacing=prior_state)


class PartitionMerge(TopicSequencer):
    """Appends sequenced messages to a table partitioned by ``order_ms`` date, for downstream jobs to stream from."""

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        state: str,
        numbering: SequenceNumbering = SequenceNumbering(),
    ) -> None:
        self.table = day_table(spark, target, schemas.MERGED_MESSAGES)
        day = coalesce(day_of(col("order_ms")), lit(UNDATED))
        super().__init__(
            spark,
            AppendJob(self.table),
            state,
            lambda messages: messages.withColumn("dt", day),
            numbering,
        )


def _with_order_columns(messages: DataFrame, state_df: DataFrame) -> DataFrame:
    """Add ``order_ms`` and ``n_tied``, the running count of the partition's messages with that ``order_ms``.

    Both derive from a running maximum of (timestamp, negated row number), which selects the first row with the
    latest timestamp. It is computed within each block, then across blocks, seeded with the state of earlier batches.
    """

    def make_sort_key(time_ms: Column, negated_row_number: Column) -> Column:
        return struct(
            time_ms.alias("ms"), negated_row_number.cast("bigint").alias("negated")
        )

    row_number = col("_number")
    rows_before = col("_before")
    local_max = col("_peak")
    block_window = Window.partitionBy(_PARTITION, "_block").orderBy("msg_offset")
    numbered_df = (
        messages.withColumn("_block", floor_div(col("msg_offset"), BLOCK_OFFSETS))
        .withColumn("_number", F.row_number().over(block_window))
        .withColumn(
            "_peak",
            F.max(make_sort_key(col("appended_ms"), -row_number)).over(block_window),
        )
    )

    preceding_window = (
        Window.partitionBy(_PARTITION)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seed_block = state_df.select(
        _PARTITION, lit(None), "n_tied", make_sort_key(col("order_ms"), lit(-1))
    )
    rebased_max = make_sort_key(local_max["ms"], local_max["negated"] - rows_before)
    block_boundaries = (
        numbered_df.groupBy(_PARTITION, "_block")
        .agg(count("*").alias("_size"), F.max(local_max).alias("_peak"))
        .union(seed_block)
        .withColumn("_before", coalesce(F.sum("_size").over(preceding_window), lit(0)))
        .select(
            _PARTITION,
            "_block",
            rows_before,
            F.max(rebased_max).over(preceding_window).alias("_handed_over"),
        )
    )
    running_max = greatest(rebased_max, "_handed_over")
    return numbered_df.join(block_boundaries, [_PARTITION, "_block"]).select(
        *messages.columns,
        running_max["ms"].alias("order_ms"),
        (rows_before + row_number + running_max["negated"] + 1).alias("n_tied"),
    )

"""Replay of a stored table as a stream, in arrival order."""

from __future__ import annotations

import json
import math
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, percentile_approx

from dayfold.functions.search import count_at_most
from dayfold.sources.pacing import rows_per_batch
from dayfold.storage import Storage

# Subdirectory holding the batches already published to the stream.
ARRIVED_COLUMN = "arrived"

_PART = "part"
# Small row groups let all cores read a batch in parallel, even if few tasks wrote it.
_ROW_GROUP_ROWS = 100_000


def compute_split_points(df: DataFrame, order_col: str, num_batches: int) -> list[int]:
    """Return approximate quantiles of the integer column ``order_col`` that split ``df`` into equal-sized batches."""
    if num_batches == 1:
        return []
    fractions = [i / num_batches for i in range(1, num_batches)]
    return df.agg(percentile_approx(order_col, fractions, 20 * num_batches)).first()[
        0
    ] or [0] * len(fractions)


def replay(
    df: DataFrame, order_col: str, split_points: Sequence[int], replay_dir: str
) -> Iterator[DataFrame]:
    """Yield the same streaming DataFrame once per batch, after publishing the rows up to the next split point.

    A table's files are unordered, but stateful jobs that track each sensor across readings need their
    batches in order. To backfill such a job, run each yielded stream to completion with the same checkpoint
    directory. The rows are copied to ``replay_dir`` once, without a shuffle. If an earlier call already
    did so, that replay resumes where it stopped, with its original rows and split points.
    """
    storage = Storage(df.sparkSession)
    pending_dir = f"{replay_dir}/waiting"
    source_dir = f"{replay_dir}/{ARRIVED_COLUMN}"
    splits_file = "_cuts.json"
    if not storage.exists(pending_dir):
        staging_dir = storage.new_path(replay_dir)
        writer = df.withColumn(
            _PART, count_at_most(split_points, col(order_col))
        ).write.partitionBy(_PART)
        writer.option("parquet.block.row.count.limit", _ROW_GROUP_ROWS).parquet(
            staging_dir
        )
        storage.write_whole(
            f"{staging_dir}/{splits_file}", json.dumps(list(split_points))
        )
        storage.move(staging_dir, pending_dir)

    storage.make_folder(source_dir)
    stream_df = df.sparkSession.readStream.schema(df.schema).parquet(
        source_dir, recursiveFileLookup=True
    )
    num_batches = len(json.loads(storage.read_text(f"{pending_dir}/{splits_file}"))) + 1
    for batch_index in range(
        max(len(storage.children(source_dir)) - 1, 0), num_batches
    ):
        if storage.exists(f"{pending_dir}/{_PART}={batch_index}"):
            storage.move(
                f"{pending_dir}/{_PART}={batch_index}", f"{source_dir}/{batch_index}"
            )
        elif not storage.exists(f"{source_dir}/{batch_index}"):
            df.filter(lit(False)).write.parquet(f"{source_dir}/{batch_index}")
        yield stream_df


def replay_in_batches(
    df: DataFrame, order_col: str, replay_dir: str
) -> Iterator[DataFrame]:
    """Call :func:`replay` with batches sized to the cluster."""
    num_batches = max(1, math.ceil(df.count() / rows_per_batch(df.sparkSession)))
    return replay(
        df, order_col, compute_split_points(df, order_col, num_batches), replay_dir
    )

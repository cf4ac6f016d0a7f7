"""Tests that a small micro-batch reads and rewrites only a small fraction of a large stored state."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql.functions import array, col, explode

from dayfold import schemas
from dayfold.session import temporarily
from dayfold.sinks.sorted_table import FILE_ROWS_SETTING, BatchTimeRanges
from dayfold.streaming.ads import AdDailyCounts, ClickAttribution, ClientSessions
from dayfold.streaming.alerts import HotEpisodes, TemperatureJumps
from dayfold.streaming.resends import ReadingDeduplication
from tests.support import HOUR, JAN_1_MS, StreamFeeder, create_df, read_visible_files

NUM_ROWS = 40_000


def make_incompressible_key(number: int) -> str:
    """Return an incompressible key so that byte counts are a proxy for row counts."""
    return hashlib.shake_128(str(number).encode()).hexdigest(200)


def message(number: int, offset: int) -> tuple:
    return (
        0,
        offset,
        0,
        f"{JAN_1_MS + number * 2_000} {make_incompressible_key(number // 2)} 1 {make_incompressible_key(number // 2)} {1 + number % 2}",
    )


def reading(number: int, seq: int) -> tuple:
    return seq, make_incompressible_key(number), JAN_1_MS + number * 2_000, 70.0, 0


def bytes_read(spark) -> int:
    return (
        spark._jvm.org.apache.hadoop.fs.FileSystem.getGlobalStorageStatistics()
        .get("file")
        .getLong("bytesRead")
    )


@pytest.mark.parametrize(
    ("job_type", "folders", "row"),
    [
        (ClientSessions, ["target"], message),
        (ClickAttribution, ["target", "state"], message),
        (AdDailyCounts, ["target"], message),
        (ReadingDeduplication, ["target"], reading),
        (HotEpisodes, ["target", "state"], reading),
        (TemperatureJumps, ["target", "state"], reading),
    ],
)
def test_small_batch_has_bounded_read_and_write_amplification(
    spark, tmp_path, job_type, folders, row
):
    feeder = StreamFeeder(
        spark, tmp_path, schemas.MESSAGES if row is message else schemas.READINGS
    )
    # Disable vectored reads, which bypass the file system's bytesRead counter.
    with temporarily(
        spark,
        {FILE_ROWS_SETTING: "1000", "parquet.hadoop.vectored.io.enabled": "false"},
    ):
        job = job_type(spark, *[f"{tmp_path}/job/{folder}" for folder in folders])
        feeder.deliver(job, [row(number, number) for number in range(NUM_ROWS)])
        files_before = read_visible_files(tmp_path / "job")
        bytes_read_before = bytes_read(spark)
        feeder.deliver(job, [row(NUM_ROWS - 10, NUM_ROWS + i) for i in range(3)])

    bytes_stored = sum(map(len, files_before.values()))
    bytes_written = sum(
        len(content)
        for name, content in read_visible_files(tmp_path / "job").items()
        if name not in files_before
    )
    assert bytes_written < 0.1 * bytes_stored
    assert 0 < bytes_read(spark) - bytes_read_before < 0.4 * bytes_stored


def test_time_ranges_cover_all_timestamps_with_bounded_span_count(spark):
    timestamps_df = spark.range(100).select(
        (col("id") * col("id") * HOUR - 1).alias("ms")
    )
    time_ranges = BatchTimeRanges.of(timestamps_df, col("ms"), before_ms=5, after_ms=7)
    bounds_df = timestamps_df.select(
        explode(array(col("ms") - 5, col("ms") + 7)).alias("ms")
    )
    assert (
        len(time_ranges.spans) <= 16
        and bounds_df.filter(time_ranges.overlap("ms")).count() == 200
    )
    assert {"19691231", "19700101"} <= time_ranges.days


def test_invalid_timestamps_are_counted_but_excluded_from_time_ranges(spark):
    timestamps_df = create_df(
        spark,
        [(None,), (-(2**63),), (2**63 - 1,), (JAN_1_MS,), (JAN_1_MS,)],
        "ms BIGINT",
    )
    assert BatchTimeRanges.of(timestamps_df, col("ms")) == BatchTimeRanges(
        frozenset({"20240101"}), [(JAN_1_MS, JAN_1_MS + HOUR - 1)], 5
    )

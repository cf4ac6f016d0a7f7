"""Tests for scan counts and file sizing when SplitLanding writes a batch to two output tables."""

from __future__ import annotations

import math
from unittest import mock

import pytest
from pyspark.sql.functions import col, lit, when

from dayfold import schemas
from dayfold.functions.temperatures import HOT, NORMAL
from dayfold.maintenance.compaction import count_rows_per_file
from dayfold.operators.rows import cached, estimate_row_count
from dayfold.sinks import sizing
from dayfold.streaming.landing import SplitLanding
from tests.support import (
    DAY,
    JAN_1_MS,
    Crash,
    StreamFeeder,
    RowCounter,
    assert_same_rows,
    make_batch,
    create_df,
    read_visible_lines,
)


@pytest.fixture
def job(spark, quarantine, tmp_path):
    return SplitLanding(spark, f"{tmp_path}/normal", f"{tmp_path}/hot", quarantine)


@pytest.mark.parametrize(
    ("cheap_rows", "measuring_passes"), [(1, 2), (sizing.CHEAP_SHUFFLE_ROWS, 1)]
)
def test_both_routes_share_sizing_scans(
    spark, job, monkeypatch, cheap_rows, measuring_passes
):
    monkeypatch.setattr(sizing, "CHEAP_SHUFFLE_ROWS", cheap_rows)
    df = create_df(spark, [(0, "a", 0, 1.0, 0), (1, "a", 0, 70.0, 0)], schemas.READINGS)
    counter = RowCounter(spark)
    job.process(make_batch(job, counter.counted(df), 0))
    # The other four scans write to the quarantine, the two output tables and the console.
    assert counter.value == (measuring_passes + 4) * 2


@pytest.mark.parametrize("cheap_rows", [1, sizing.CHEAP_SHUFFLE_ROWS])
def test_micro_batch_does_not_trigger_count_action(
    spark, job, tmp_path, monkeypatch, cheap_rows
):
    monkeypatch.setattr(sizing, "CHEAP_SHUFFLE_ROWS", cheap_rows)
    feeder = StreamFeeder(spark, tmp_path, schemas.READINGS)
    with mock.patch.object(type(feeder.stream), "count", return_value=2) as mock_count:
        feeder.deliver(job, [(0, "a", 0, 70.0, 0)] * 2, [(1, None, None, None, 0)])
    mock_count.assert_not_called()
    assert (
        read_visible_lines(tmp_path / "hot") == [("nc_date=19700101", "a,70.0,0")] * 2
    )


def test_estimate_row_count_skips_count_once_cache_is_materialized(spark):
    with cached(spark.range(10).filter("id % 3 = 0")) as df:
        with mock.patch.object(df, "count", wraps=df.count) as mock_count:
            assert [estimate_row_count(df), estimate_row_count(df)] == [4, 4]
    mock_count.assert_called_once()


def test_recovers_batch_after_crash_between_quarantine_and_table_writes(
    spark, job, tmp_path
):
    feeder = StreamFeeder(spark, tmp_path, schemas.READINGS)
    undated = (1, None, None, None, 0)
    with mock.patch.object(
        job.tables[NORMAL], "land", side_effect=Crash
    ), pytest.raises(Exception, match="Crash"):
        feeder.deliver(job, [(0, "a", 0, 1.0, 0), undated])
    feeder.drain(job)
    assert read_visible_lines(tmp_path / "normal") == [("nc_date=19700101", "a,1.0,0")]
    assert_same_rows(job.quarantine.read(), [(*undated, "undated")])


def test_sizes_partition_files_independently_per_route(spark, job, monkeypatch):
    monkeypatch.setattr(sizing, "CHEAP_SHUFFLE_ROWS", 100)
    monkeypatch.setattr(sizing, "WORTHWHILE_FILE_ROWS", 20)
    row_id = col("id")
    is_hot = row_id % 2 == 0
    in_small_partition = row_id % 20 < 2
    readings_df = spark.range(0, 400, 1, 4).select(
        lit("a").alias("id"),
        when(is_hot == in_small_partition, JAN_1_MS)
        .otherwise(JAN_1_MS + DAY)
        .alias("timestamp"),
        when(is_hot, 70.0).otherwise(1.0).alias("temperature"),
    )
    job.process(make_batch(job, readings_df, 0))
    for route, large_partition, small_partition in [
        (NORMAL, "20240101", "20240102"),
        (HOT, "20240102", "20240101"),
    ]:
        rows_per_file_df = count_rows_per_file(
            job.tables[route].read(), ["nc_date"]
        ).drop("file_name")
        assert_same_rows(
            rows_per_file_df, [(small_partition, 20), *[(large_partition, 45)] * 4]
        )


@pytest.mark.parametrize("cheap_rows", [1, sizing.CHEAP_SHUFFLE_ROWS])
def test_handles_empty_quarantined_and_single_route_batches(
    spark, job, tmp_path, monkeypatch, cheap_rows
):
    monkeypatch.setattr(sizing, "CHEAP_SHUFFLE_ROWS", cheap_rows)
    undated = (0, None, None, None, None)
    timestamp_only = (None, None, 0, None, None)
    infinite = (2, "", 0, math.inf, 0)
    StreamFeeder(spark, tmp_path, schemas.READINGS).deliver(
        job, [], [undated], [timestamp_only] * 2, [infinite]
    )
    assert (
        read_visible_lines(tmp_path / "normal")
        == [("nc_date=19700101", "null,null,0")] * 2
    )
    assert read_visible_lines(tmp_path / "hot") == [("nc_date=19700101", ",Infinity,0")]
    assert_same_rows(job.quarantine.read(), [(*undated, "undated")])

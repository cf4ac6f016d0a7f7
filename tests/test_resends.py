"""Tests for the correctness and execution cost of reading deduplication."""

from __future__ import annotations

import math
import re
from unittest import mock

import pytest

from dayfold import schemas
from dayfold.operators.rows import cached
from dayfold.operators.skew import get_shuffle_partitions
from dayfold.session import temporarily
from dayfold.sinks.sorted_table import FILE_ROWS_SETTING
from dayfold.streaming import resends
from dayfold.streaming.job import OutOfOrderError
from dayfold.streaming.resends import ReadingDeduplication
from tests.support import (
    DAY,
    JAN_1_MS,
    RowCounter,
    assert_same_rows,
    make_batch,
    create_df,
)


def deliver(spark, job, batch_id, rows):
    job.process(make_batch(job, create_df(spark, rows, schemas.READINGS), batch_id))


def get_deduplication_plan(spark, job, batch_id, rows):
    plans = []

    def capture_plan_and_cache(df):
        plans.append(df.select("*")._jdf.queryExecution().executedPlan().toString())
        return cached(df)

    with mock.patch.object(resends, "cached", capture_plan_and_cache):
        deliver(spark, job, batch_id, rows)
    return plans[0]


def test_reads_existing_rows_once_and_batch_twice(spark, tmp_path):
    with temporarily(spark, {FILE_ROWS_SETTING: "50"}):
        job = ReadingDeduplication(spark, str(tmp_path))
    deliver(spark, job, 0, [(seq, "a", JAN_1_MS + seq, 1.0, 0) for seq in range(100)])

    table_counter = RowCounter(spark)
    batch_counter = RowCounter(spark)
    readings = create_df(
        spark,
        [(seq, "a", JAN_1_MS + seq - 10, 1.0, 0) for seq in range(100, 160)],
        schemas.READINGS,
    )
    with table_counter.watching(job.table):
        job.process(make_batch(job, batch_counter.counted(readings), 1))
    assert (table_counter.value, batch_counter.value) == (100, 2 * 60)
    assert sorted(row.seq for row in job.table.read().collect()) == [
        *range(100),
        *range(110, 160),
    ]


@pytest.mark.usefixtures("as_if_large")
def test_deduplicates_map_side_before_single_shuffle(spark, tmp_path):
    job = ReadingDeduplication(spark, str(tmp_path))
    deliver(spark, job, 0, [(0, "a", JAN_1_MS, 1.0, 0)])
    plan = get_deduplication_plan(
        spark, job, 1, [(seq, "a", JAN_1_MS, 1.0, 0) for seq in range(1, 100)]
    )
    assert plan.count(" Exchange ") == 1
    assert re.search(r"WindowGroupLimit .* Partial", plan.partition(" Exchange ")[2])


def test_shuffle_partitions_scale_with_row_count(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(resends, "_TASK_ROWS", 5)
    original_partitions = get_shuffle_partitions(spark)
    plan = get_deduplication_plan(
        spark,
        ReadingDeduplication(spark, str(tmp_path)),
        0,
        [(seq, "a", seq, 1.0, 0) for seq in range(100)],
    )
    assert re.search(r"Exchange hashpartitioning\(.*, 20\)", plan)
    assert get_shuffle_partitions(spark) == original_partitions


@pytest.mark.usefixtures("small_and_large")
def test_keeps_only_first_occurrence_of_edge_case_readings(spark, tmp_path):
    originals = [
        (1, None, None, None, None),
        (2, "a", JAN_1_MS, -0.0, 2),
        (3, "a", JAN_1_MS, math.nan, 3),
        (4, "a", JAN_1_MS, None, 4),
        (5, "", JAN_1_MS, 0.0, 5),
        (6, None, JAN_1_MS, 0.0, 6),
        (7, "a", -(2**63), 1.0, 7),
        (8, "a", 0, 1.0, 8),
        (8, "a", None, 1.0, 8),
    ]
    new_rows = [
        (40, "A", JAN_1_MS, 0.0, 0),
        (41, "a ", JAN_1_MS, 0.0, 0),
        (42, "a", JAN_1_MS + DAY, 0.0, 0),
    ]

    def make_duplicates(offset):
        sign_flipped = [
            (offset, "a", JAN_1_MS, 0.0, 0),
            (offset, "", JAN_1_MS, -0.0, 0),
            (offset, "a", JAN_1_MS, -math.nan, 0),
        ]
        return sign_flipped + [
            (seq + offset, *measurement, 0) for seq, *measurement, _ in originals
        ]

    for batch_id, rows in enumerate(
        [
            make_duplicates(10) + originals * 2,
            [],
            make_duplicates(20) + new_rows * 3 + make_duplicates(30),
        ]
    ):
        job = ReadingDeduplication(spark, str(tmp_path))
        deliver(spark, job, batch_id, rows)
    stored_rows = map(tuple, job.table.read().drop("dt").collect())
    # Compare by repr, because 0.0 and -0.0 are equal as floats.
    assert sorted(map(repr, stored_rows)) == sorted(map(repr, originals + new_rows))


def test_null_seq_reading_does_not_suppress_others_and_is_not_duplicated(
    spark, tmp_path
):
    job = ReadingDeduplication(spark, str(tmp_path))
    deliver(
        spark,
        job,
        0,
        [(None, "a", 0, 1.0, 0), (1, "a", 0, 1.0, 0), (None, "b", 0, 1.0, 0)],
    )
    deliver(spark, job, 1, [(2, "b", 0, 1.0, 0)])
    expected = [(1, "a", 0, 1.0, 0), (None, "b", 0, None, None), (2, "b", 0, 1.0, 0)]
    assert_same_rows(job.table.read().drop("dt"), expected)


def test_raises_out_of_order_only_when_duplicate_precedes_stored_seq(spark, tmp_path):
    job = ReadingDeduplication(spark, str(tmp_path))
    for batch_id, seqs in enumerate([[5], [6, 5, 7]]):
        deliver(spark, job, batch_id, [(seq, None, None, None, 0) for seq in seqs])
    with pytest.raises(OutOfOrderError, match="'seq': 3, .* 'landed_seq': 5"):
        deliver(spark, job, 2, [(seq, None, None, None, 0) for seq in (9, 8, 4, 3)])
    assert [row.seq for row in job.table.read().collect()] == [5]

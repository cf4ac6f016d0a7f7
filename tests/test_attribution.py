"""Tests that click attribution prunes the stored rows read per micro-batch and still produces correct results."""

from __future__ import annotations

from unittest import mock

import pytest
from pyspark.sql.functions import col

from dayfold import schemas
from dayfold.functions.instants import MIN_TIMESTAMP_MS, MAX_TIMESTAMP_MS
from dayfold.operators.records import CLICK, VIEW
from dayfold.session import temporarily
from dayfold.sinks.sorted_table import FILE_ROWS_SETTING, BatchTimeRanges
from dayfold.streaming import ads
from dayfold.streaming.ads import ClickAttribution
from dayfold.streaming.job import Batch
from tests.support import (
    DAY,
    HOUR,
    JAN_1_MS,
    MINUTE,
    Crash,
    RowCounter,
    assert_same_rows,
    make_batch,
    create_df,
)


@pytest.fixture
def job(spark, tmp_path):
    with temporarily(spark, {FILE_ROWS_SETTING: "10"}):
        return ClickAttribution(spark, f"{tmp_path}/clicks", f"{tmp_path}/views")


def deliver(spark, job, batch_id, values):
    messages = [(batch_id, offset, 0, value) for offset, value in enumerate(values)]
    job.process(make_batch(job, create_df(spark, messages, schemas.MESSAGES), batch_id))


def view(time_ms, ad="ad", client="client"):
    return f"{time_ms} {ad} slot {client} 1"


def make_click_message(time_ms, ad="ad", client="client"):
    return f"{time_ms} {ad} slot {client} 2"


def read_attributed_clicks(job):
    return job.table.read().select("click_ms", "view_ms")


def test_batch_reads_only_stored_views_in_click_lookback_window(spark, job):
    yesterday = JAN_1_MS - 12 * HOUR
    today = JAN_1_MS + 12 * HOUR
    deliver(
        spark,
        job,
        0,
        [view(start + step) for start in (yesterday, today) for step in range(10)],
    )
    view_counter = RowCounter(spark)
    with view_counter.watching(job._views):
        new_views = [
            view(start + 50 + step) for start in (yesterday, today) for step in range(5)
        ]
        deliver(spark, job, 1, [*new_views, make_click_message(today + 20)])
    # One scan to detect hot keys and one to match clicks to views.
    assert view_counter.value == 2 * 10
    assert_same_rows(read_attributed_clicks(job), [(today + 20, today + 9)])


def test_view_and_click_time_ranges_are_computed_in_one_scan(spark, job):
    messages_df = create_df(
        spark,
        [(0, 0, 0, view(JAN_1_MS)), (0, 1, 0, make_click_message(JAN_1_MS + 1))],
        schemas.MESSAGES,
    )
    row_counter = RowCounter(spark)
    job.process(Batch(row_counter.counted(job.prepare(messages_df)), "job", 0))
    # The other three scans detect hot keys, match clicks to views, and write the views.
    assert row_counter.value == (1 + 3) * 2
    assert_same_rows(read_attributed_clicks(job), [(JAN_1_MS + 1, JAN_1_MS)])


def test_views_and_clicks_have_separate_time_ranges(spark, job):
    edge_cases = [
        (time_ms, action)
        for time_ms in (None, MIN_TIMESTAMP_MS, MAX_TIMESTAMP_MS, -1, -1)
        for action in (VIEW, CLICK)
    ]
    events_df = create_df(
        spark,
        [*edge_cases, (JAN_1_MS, VIEW), (JAN_1_MS + 5 * DAY, CLICK)],
        "time_ms BIGINT, action STRING",
    )
    time_ranges = job._periods_in_reach(events_df)
    for action, padding_ms in [(VIEW, (0, job.window_ms)), (CLICK, (job.window_ms, 0))]:
        expected = BatchTimeRanges.of(
            events_df.filter(col("action") == action), col("time_ms"), *padding_ms
        )
        assert time_ranges.only(action=action) == expected


def test_views_are_grouped_only_if_window_overlaps_day_with_stored_clicks(spark, job):
    deliver(spark, job, 0, [make_click_message(JAN_1_MS)])
    with mock.patch.object(ads, "_reaches", wraps=ads._reaches) as spy:
        deliver(
            spark,
            job,
            1,
            [view(JAN_1_MS - HOUR), view(JAN_1_MS - 30 * MINUTE), view(JAN_1_MS + DAY)],
        )
    assert [row.time_ms for row in spy.call_args.args[0].collect()] == [
        JAN_1_MS - 30 * MINUTE
    ]
    assert_same_rows(read_attributed_clicks(job), [(JAN_1_MS, JAN_1_MS - 30 * MINUTE)])


@pytest.mark.usefixtures("small_and_large")
def test_edge_case_and_duplicate_messages_are_attributed_in_any_arrival_order(
    spark, job
):
    # Synthetic malformed messages.
    malformed = [
        None,
        "",
        "no record",
        make_click_message(JAN_1_MS, client=""),
        make_click_message(MAX_TIMESTAMP_MS + 1),
        view(MIN_TIMESTAMP_MS - 1),
    ]
    deliver(
        spark,
        job,
        0,
        [
            *malformed,
            make_click_message(MIN_TIMESTAMP_MS),
            make_click_message(MAX_TIMESTAMP_MS),
            *[view(JAN_1_MS - 1, ad="")] * 12,
        ],
    )
    deliver(spark, job, 1, [])
    deliver(
        spark,
        job,
        2,
        [
            *malformed,
            view(MAX_TIMESTAMP_MS - 1),
            *[make_click_message(JAN_1_MS, ad="")] * 12,
            make_click_message(0),
            view(0),
        ],
    )
    expected = [
        (MIN_TIMESTAMP_MS, None, "19000101"),
        (MAX_TIMESTAMP_MS, MAX_TIMESTAMP_MS - 1, "99991231"),
        (0, 0, "19700101"),
    ]
    expected += [(JAN_1_MS, JAN_1_MS - 1, "20240101")] * 12
    assert_same_rows(job.table.read().select("click_ms", "view_ms", "dt"), expected)


@pytest.mark.parametrize("table", ["table", "_views"])
def test_retry_after_crash_before_either_commit_writes_exactly_once(spark, job, table):
    first_batch = [view(JAN_1_MS), make_click_message(JAN_1_MS + 1)]
    with mock.patch.object(
        getattr(job, table), "commit", side_effect=Crash
    ), pytest.raises(Crash):
        deliver(spark, job, 0, first_batch)
    deliver(spark, job, 0, first_batch)
    deliver(spark, job, 1, [make_click_message(JAN_1_MS + 2)])
    assert_same_rows(
        read_attributed_clicks(job),
        [(JAN_1_MS + 1, JAN_1_MS), (JAN_1_MS + 2, JAN_1_MS)],
    )
    assert job._views.read().count() == 1

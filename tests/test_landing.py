"""Tests for the files written by the landing jobs. All malformed lines are synthetic test data."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.errors import AnalysisException, StreamingQueryException

from dayfold import schemas
from dayfold.plans import expected
from dayfold.plans.landing import land_with_rolling_files
from dayfold.sinks.folders import text_table
from dayfold.sinks.quarantine import Quarantine
from dayfold.streaming.job import StreamJob, await_all
from dayfold.streaming.landing import (
    LineLanding,
    ReadingArchive,
    RouteDisplay,
    SplitLanding,
)
from dayfold.streaming.publishing import PublishingLanding
from dayfold.streaming.sql import RecordQuery, start_record_query
from tests.odd_data import generate_edge_case_messages
from tests.support import (
    DAY,
    HOUR,
    JAN_1_MS,
    StreamFeeder,
    assert_same_rows,
    connect_duckdb,
    read_visible_files,
    read_visible_lines,
)


@pytest.fixture
def topic(spark, tmp_path):
    return StreamFeeder(spark, tmp_path, schemas.MESSAGES)


@pytest.fixture
def sensors(spark, tmp_path):
    return StreamFeeder(spark, tmp_path, schemas.READINGS)


def messages(*values, appended_ms=0):
    return [(0, offset, appended_ms, value) for offset, value in enumerate(values)]


def test_late_line_lands_in_event_date_partition_and_empty_run_is_noop(
    spark, topic, quarantine, tmp_path
):
    def make_job():
        return LineLanding(text_table(spark, f"{tmp_path}/log"), quarantine)

    topic.deliver(make_job(), messages(f"{JAN_1_MS + DAY} 新 \r\n"))
    topic.deliver(make_job(), messages(f"{JAN_1_MS + DAY - 1}", "-1 x", "-1 x"))
    files_before = read_visible_files(tmp_path / "log")
    topic.drain(make_job())

    assert read_visible_files(tmp_path / "log") == files_before
    assert read_visible_lines(tmp_path / "log") == [
        *[("dt=19691231", "-1 x")] * 2,
        ("dt=20240101", f"{JAN_1_MS + DAY - 1}"),
        ("dt=20240102", f"{JAN_1_MS + DAY} 新 "),
    ]


def test_running_job_lands_each_batch_and_reports_rejected_counts(
    spark, topic, quarantine, tmp_path
):
    query = LineLanding(text_table(spark, f"{tmp_path}/log"), quarantine).start(
        topic.stream, topic.progress
    )
    try:
        for expected_count in (1, 2):
            topic.add(messages("0 x", "bad", None))
            query.processAllAvailable()
            assert len(read_visible_lines(tmp_path / "log")) == expected_count
        assert [
            tuple(progress.observedMetrics["screening"])
            for progress in query.recentProgress
        ] == [(3, 2)] * 2
    finally:
        query.stop()


def test_job_config_applies_to_batches_without_leaking_into_session(spark, topic):
    config_key = "spark.sql.inMemoryColumnarStorage.compressed"
    observed_values = []

    class ConfigRecordingJob(StreamJob):
        def process(self, batch):
            observed_values.append(batch.rows.sparkSession.conf.get(config_key))

    topic.deliver(ConfigRecordingJob(), messages("x"))
    assert (observed_values, spark.conf.get(config_key)) == (["false"], "true")


def test_batch_from_new_checkpoint_is_not_treated_as_duplicate(
    spark, topic, quarantine, tmp_path
):
    job = LineLanding(text_table(spark, f"{tmp_path}/log"), quarantine)
    topic.deliver(job, messages("0 first"))
    StreamFeeder(spark, tmp_path / "other", schemas.MESSAGES).deliver(
        job, messages("0 second")
    )
    assert [line for _, line in read_visible_lines(tmp_path / "log")] == [
        "0 first",
        "0 second",
    ]


def test_every_message_is_landed_or_quarantined_unchanged(
    spark, topic, quarantine, tmp_path
):
    input_messages = generate_edge_case_messages(random.Random(1))
    job = LineLanding(text_table(spark, f"{tmp_path}/log"), quarantine)
    topic.deliver(job, input_messages)

    quarantined_rows = (
        quarantine.read()
        .select("topic_partition", "msg_offset", "appended_ms", "value", "reason")
        .collect()
    )
    assert job.table.read().count() + len(quarantined_rows) == len(input_messages)
    assert {row[:4] for row in quarantined_rows} <= set(input_messages)
    assert {row.reason for row in quarantined_rows} == {
        "no_value",
        "line_break",
        "bad_time",
        "time_out_of_range",
    }


def test_strict_mode_fails_before_landing_any_rows(spark, topic, tmp_path):
    job = LineLanding(
        text_table(spark, f"{tmp_path}/log"),
        Quarantine(spark, f"{tmp_path}/bad", strict=True),
    )
    with pytest.raises(StreamingQueryException, match="rejected as bad_time"):
        topic.deliver(job, messages("0 good", "bad"))
    assert read_visible_lines(tmp_path / "log") == []


def test_split_landing_uses_separate_root_suffix_and_label_per_route(
    spark, sensors, quarantine, tmp_path, capsys
):
    job = SplitLanding(
        spark, f"{tmp_path}/normal", f"{tmp_path}/hot", quarantine, zone="Asia/Shanghai"
    )
    local_midnight_ms = JAN_1_MS + 16 * HOUR
    readings = [
        ("a,b", local_midnight_ms, 61.0),
        ("a", local_midnight_ms - 1, 60.5),
        (None, -1, math.nan),
    ]
    readings += [("a\n", 0, 1.0), ("a", None, 1.0)]
    sensors.deliver(job, [(seq, *reading, 0) for seq, reading in enumerate(readings)])

    normal_lines = [
        ("nc_date=19700101", "null,NaN,-1"),
        ("nc_date=20240101", f"a,60.5,{local_midnight_ms - 1}"),
    ]
    assert read_visible_lines(tmp_path / "normal") == normal_lines
    assert read_visible_lines(tmp_path / "hot") == [
        ("nc_date=20240102", f"a,b,61.0,{local_midnight_ms}")
    ]
    assert all(name.endswith("doing") for name in read_visible_files(tmp_path / "hot"))
    assert_same_rows(
        quarantine.read().select("seq", "reason"), [(3, "line_break"), (4, "undated")]
    )
    expected_output = {
        f"侧流> a,b,61.0,{local_midnight_ms}",
        *[f"主流> {line}" for _, line in normal_lines],
    }
    assert set(capsys.readouterr().out.splitlines()) == expected_output


def test_archive_writes_new_log_file_per_batch(spark, sensors, quarantine, tmp_path):
    job = ReadingArchive(spark, f"{tmp_path}/archive", quarantine)
    sensors.deliver(job, [(0, "a", JAN_1_MS, 5e-4, 0)], [(1, "a", JAN_1_MS, None, 0)])
    files = read_visible_files(tmp_path / "archive")
    assert all(
        name.startswith("dt=20240101/") and name.endswith(".log") for name in files
    )
    assert sorted(files.values()) == [
        f"SensorReading(a,{JAN_1_MS},{text})\n".encode() for text in ("5.0E-4", "null")
    ]


def test_rolling_files_account_for_every_line(spark, medium_data):
    daily_stats = land_with_rolling_files(spark, medium_data).collect()
    connection = connect_duckdb(medium_data)
    expected_counts = connection.sql(
        f"SELECT own_day, count(*) FROM {expected.VALID_LOG_LINES} GROUP BY ALL"
    ).fetchall()
    assert {day.dt: day.n_lines for day in daily_stats} == dict(expected_counts)
    assert all(
        day.n_batches <= day.n_files <= day.n_batches + day.n_lines / 2_500
        for day in daily_stats
    )
    assert {day.n_batches for day in daily_stats} == {1, 2}


def test_first_message_at_partition_deadline_triggers_success_marker(
    spark, topic, quarantine, tmp_path
):
    def run_batch(batch):
        job = PublishingLanding(
            text_table(spark, f"{tmp_path}/log"), quarantine, f"{tmp_path}/calendar"
        )
        topic.deliver(job, batch)
        return job.days(), sorted(
            marker.parent.name for marker in (tmp_path / "log").glob("dt=*/_SUCCESS")
        )

    deadline = JAN_1_MS + DAY + HOUR
    days_df, published_partitions = run_batch(
        messages(f"{JAN_1_MS} a", appended_ms=deadline - 1)
    )
    assert_same_rows(days_df, [("20240101", None, 1, 0)])
    assert published_partitions == []

    assert run_batch(messages(None, appended_ms=deadline))[1] == ["dt=20240101"]
    days_df, published_partitions = run_batch(
        messages(f"{JAN_1_MS} b", "0 c", appended_ms=deadline + 5)
    )
    assert_same_rows(
        days_df, [("20240101", deadline, 1, 1), ("19700101", deadline - 1, 0, 1)]
    )
    assert published_partitions == ["dt=19700101", "dt=20240101"]
    assert len(read_visible_lines(tmp_path / "log")) == 3


def test_rejects_sql_unsupported_in_append_mode(topic):
    with pytest.raises(AnalysisException, match="(?i)append"):
        topic.drain(RecordQuery("SELECT count(*) FROM time_records"))


def test_await_all_stops_remaining_queries_when_one_fails(topic, quarantine):
    topic.add(messages("1 a b c d"))
    failing_job = RecordQuery("SELECT raise_error(record1) IS NULL FROM time_records")
    queries = start_record_query(failing_job, quarantine, topic.stream, topic.progress)
    with pytest.raises(StreamingQueryException):
        await_all(queries)
    assert len(queries) == 2 and not any(query.isActive for query in queries)


def test_route_display_prints_alarms_without_landing_them(spark, tmp_path, capsys):
    StreamFeeder(spark, tmp_path, schemas.READINGS).deliver(
        RouteDisplay(), [(0, "a", 5, 61.0, 0), (1, "a", None, 61.0, 0)]
    )
    assert capsys.readouterr().out == "侧流> a,61.0,5\n"


def test_landing_periodically_compacts_small_files(spark, topic, quarantine, tmp_path):
    job = LineLanding(text_table(spark, f"{tmp_path}/log"), quarantine, merge_every=3)
    topic.deliver(
        job, *[messages(f"{JAN_1_MS} {batch_id}", "bad") for batch_id in range(6)]
    )
    assert read_visible_lines(tmp_path / "log") == [
        ("dt=20240101", f"{JAN_1_MS} {batch_id}") for batch_id in range(6)
    ]
    assert (
        len(read_visible_files(tmp_path / "log")) == 1
        and not (tmp_path / "log" / "_replaced").exists()
    )
    assert quarantine.read().count() == 6
    assert len(read_visible_files(tmp_path / "quarantine")) == len(
        list(tmp_path.glob("quarantine/reason=*/rejected_on=*"))
    )


def test_landing_resumes_from_committed_offsets(spark, topic, quarantine, tmp_path):
    job = LineLanding(
        text_table(spark, f"{tmp_path}/log"), quarantine, committed={0: 5, 1: 3}
    )
    consumed_messages = [(0, 4, 0, "1 consumed"), (1, 2, 0, "bad, but consumed")]
    new_messages = [
        (0, 5, 0, "1 first"),
        (1, 9, 0, "1 after a gap"),
        (2, 0, 0, "1 new partition"),
        (0, 6, 0, "bad"),
    ]
    topic.deliver(job, consumed_messages + new_messages, [])
    assert [line for _, line in read_visible_lines(tmp_path / "log")] == [
        "1 after a gap",
        "1 first",
        "1 new partition",
    ]
    assert_same_rows(quarantine.read().select("value"), [("bad",)])

"""Tests that stateful jobs match a single uninterrupted run, regardless of batching and crashes."""

from __future__ import annotations

import random
from collections.abc import Callable
from dataclasses import dataclass
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from dayfold import schemas
from dayfold.sinks.database import Ledger
from dayfold.sinks.journal import Journal
from dayfold.sources.dataset import TABLES
from dayfold.streaming.ads import ClickAttribution, ClientSessions
from dayfold.streaming.alerts import HotEpisodes, SilentSensors
from dayfold.streaming.job import StreamJob
from tests.support import (
    DAY,
    HOUR,
    JAN_1_MS,
    MINUTE,
    Crash,
    StreamFeeder,
    assert_same_rows,
    read_visible_files,
)


@dataclass(frozen=True)
class Case:
    plan: Callable
    sql: str


def get_case_id(case: Case) -> str:
    return case.plan.__name__


def drain_through_crashes(
    job: StreamJob, stream: DataFrame, checkpoint_dir: str
) -> int:
    """Drain the stream, crashing once during every commit and restarting each time. Return the crash count."""
    crashed_commits = set()

    def inject_crash_after(method: Callable, get_commit_key: Callable) -> Callable:
        def wrapper(target, *args):
            method(target, *args)
            if (commit_key := get_commit_key(target, *args)) not in crashed_commits:
                crashed_commits.add(commit_key)
                raise Crash("staged crash")

        return wrapper

    # Commits not named after a batch get a new name on every retry, so crash them only once per table.
    crashing_note = inject_crash_after(
        Journal.note,
        lambda journal, change: (journal, "-" in change.name and change.name),
    )
    crashing_apply = inject_crash_after(
        Ledger.apply, lambda _, job_id, batch_id, statements: (job_id, batch_id)
    )
    with mock.patch.object(Journal, "note", crashing_note), mock.patch.object(
        Ledger, "apply", crashing_apply
    ):
        while True:
            try:
                job.drain(stream, checkpoint_dir)
                return len(crashed_commits)
            except StreamingQueryException as exc:
                assert "staged crash" in str(exc)


def make_event_messages(*timed_actions):
    return [
        (0, time_ms, 0, f"{time_ms} ad slot client {action}")
        for time_ms, action in timed_actions
    ]


def test_late_record_merges_sessions_without_rewriting_other_partitions(
    spark, tmp_path
):
    feeder = StreamFeeder(spark, tmp_path, schemas.MESSAGES)
    job = ClientSessions(spark, f"{tmp_path}/sessions")
    long_session = [(JAN_1_MS + step * 30 * MINUTE, 1) for step in range(3 * 48)]
    last_ms = long_session[-1][0]
    feeder.deliver(
        job,
        make_event_messages(
            (0, 1), (JAN_1_MS - DAY, 1), *long_session, (last_ms + HOUR, 1)
        ),
    )
    unrelated_files = {
        name
        for name in read_visible_files(tmp_path / "sessions")
        if "202401" not in name
    }

    feeder.deliver(job, make_event_messages((last_ms + 30 * MINUTE, 2)))
    assert_same_rows(
        job.table.read().select("start_ms", "end_ms", "n_records", "n_clicks"),
        [
            (0, 0, 1, 0),
            (JAN_1_MS - DAY, JAN_1_MS - DAY, 1, 0),
            (JAN_1_MS, last_ms + HOUR, len(long_session) + 2, 1),
        ],
    )
    assert (
        len(unrelated_files) == 2
        and unrelated_files <= read_visible_files(tmp_path / "sessions").keys()
    )


def test_click_is_attributed_to_late_arriving_view(spark, tmp_path):
    feeder = StreamFeeder(spark, tmp_path, schemas.MESSAGES)
    job = ClickAttribution(spark, f"{tmp_path}/clicks", f"{tmp_path}/views")
    window_start = JAN_1_MS - 30 * MINUTE
    steps = [
        ((JAN_1_MS, 2), None),
        ((window_start - 1, 1), None),
        ((window_start, 1), window_start),
        ((JAN_1_MS + HOUR, 1), window_start),
    ]
    for event, view_ms in steps:
        feeder.deliver(job, make_event_messages(event))
        assert_same_rows(
            job.table.read().select("click_ms", "view_ms"), [(JAN_1_MS, view_ms)]
        )


def test_hot_episode_stays_open_across_batches_until_sensor_cools(spark, tmp_path):
    feeder = StreamFeeder(spark, tmp_path, schemas.READINGS)
    steps = [
        (70.0, (0, 1, None, "open")),
        (None, (0, 1, None, "open")),
        (61.0, (2, 2, None, "open")),
        (60.5, (2, 2, 3, "closed")),
    ]
    for seq, (temperature, expected) in enumerate(steps):
        job = HotEpisodes(spark, f"{tmp_path}/episodes", f"{tmp_path}/last_readings")
        feeder.deliver(job, [(seq, "a", None, temperature, 0)])
        assert_same_rows(
            job.table.read().select(
                "last_seq", "n_readings", "closed_by_seq", "status"
            ),
            [expected],
        )


def test_silent_sensor_is_reported_before_it_resumes(spark, tmp_path):
    feeder = StreamFeeder(spark, tmp_path, schemas.READINGS)
    timeout_ms = 12 * HOUR
    steps = [
        ("a", 0, []),
        (None, timeout_ms, []),
        (None, timeout_ms + 1, [(None, timeout_ms + 1)]),
        ("a", DAY, [(DAY, DAY)]),
    ]
    for sensor, arrived_ms, expected in steps:
        job = SilentSensors(spark, f"{tmp_path}/silences", f"{tmp_path}/last_seen")
        feeder.deliver(job, [(arrived_ms, sensor, None, None, arrived_ms)])
        assert_same_rows(job.table.read().select("back_ms", "silent_ms"), expected)

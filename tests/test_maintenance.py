"""Tests for table maintenance jobs: which files they modify and whether they can be retried after a crash."""

from __future__ import annotations

import gzip
import uuid
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from itertools import count
from pathlib import Path

import pytest

from dayfold.functions.instants import DayRange
from dayfold.maintenance.compaction import compact
from dayfold.maintenance.mending import replay_repaired_messages
from dayfold.maintenance.repairs import (
    catch_up,
    rebuild_partitions,
    refile,
    register_partitions,
)
from dayfold.maintenance.retention import (
    build_archive_table,
    archive_expired_partitions,
)
from dayfold.reports.ingestion import query_daily_line_stats
from dayfold.schemas import MESSAGES, READING_LINES
from dayfold.sinks.folders import text_table
from dayfold.streaming.landing import MessageValidation
from tests.support import (
    DAY,
    JAN_1_MS,
    Crash,
    StreamFeeder,
    assert_same_rows,
    crash_at_move,
    executed_plan,
    executors_lost_before_each_write,
    create_df,
    read_visible_files,
    read_visible_lines,
)

FIRST, SECOND, THIRD = (f"{JAN_1_MS + days * DAY} line" for days in range(3))
FILES = {
    "dt=20240101/a": [FIRST, "", SECOND],
    "dt=20240101/b": [FIRST],
    "dt=20240102/a": [SECOND],
    "dt=20240103/a": [THIRD, "undated"],
}
TOPIC = [(FIRST,), *[(f"{SECOND}\r\n",)] * 3, (None,)]


def write_files(root: Path, files=FILES) -> str:
    for name, lines in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_text("".join(f"{line}\n" for line in lines))
    return str(root)


def archived_lines(root: Path) -> list[tuple[str, str]]:
    return sorted(
        (name.split("/")[0], line)
        for name, content in read_visible_files(root).items()
        for line in gzip.decompress(content).decode().splitlines()
    )


JOBS = {
    "compact": (
        lambda table: compact(text_table(table.spark, table.root, max_rows_per_file=9)),
        {"dt=20240102/a", "dt=20240103/a"},
    ),
    "refile": (refile, {"dt=20240102/a", "dt=20240103/a"}),
    "rebuild": (
        lambda table: rebuild_partitions(
            table,
            create_df(table.spark, TOPIC, "value STRING"),
            DayRange("20240102", "20240103"),
        ),
        {"dt=20240101/a", "dt=20240101/b"},
    ),
    "catch_up": (
        lambda table: catch_up(table, create_df(table.spark, TOPIC, "value STRING")),
        set(FILES),
    ),
    "expire": (
        lambda table: archive_expired_partitions(
            table, build_archive_table(table.spark, f"{table.root}-archive"), "20240102"
        ),
        {"dt=20240102/a", "dt=20240103/a"},
    ),
}


@pytest.mark.parametrize("name", JOBS)
def test_retry_after_crash_is_idempotent_and_preserves_unrelated_files(
    spark, tmp_path, name
):
    job, untouched_files = JOBS[name]
    results = []
    for step in count():
        root = write_files(tmp_path / str(step))
        try:
            with crash_at_move(step):
                job(text_table(spark, root))
            clean_run_result = read_visible_lines(root), archived_lines(
                Path(f"{root}-archive")
            )
        except Crash:
            clean_run_result = None
        job(text_table(spark, root))
        results.append(
            (read_visible_lines(root), archived_lines(Path(f"{root}-archive")))
        )
        assert read_visible_files(root).keys() & FILES.keys() == untouched_files
        if clean_run_result:
            break
    assert len(results) > 3 and all(result == clean_run_result for result in results)


def test_compaction_fills_all_but_last_file_despite_executor_loss(spark, tmp_path):
    sizes_by_partition = {
        "dt=1": [7] * 30,
        "dt=2": [250],
        "dt=3": [60, 40],
        "dt=4": [100, 1],
        "dt=5": [3, 0],
    }
    files = {
        f"{partition}/{file_index}": [str(line % 5) for line in range(size)]
        for partition, file_sizes in sizes_by_partition.items()
        for file_index, size in enumerate(file_sizes)
    }
    write_files(tmp_path, files)
    original_lines = read_visible_lines(tmp_path)
    with executors_lost_before_each_write(spark):
        compact(text_table(spark, str(tmp_path), max_rows_per_file=100))

    compacted_files = read_visible_files(tmp_path)
    assert read_visible_lines(tmp_path) == original_lines
    assert Counter(
        (name[:4], content.count(b"\n"))
        for name, content in compacted_files.items()
        if content
    ) == Counter(
        {
            ("dt=1", 100): 2,
            ("dt=1", 10): 1,
            ("dt=2", 100): 2,
            ("dt=2", 50): 1,
            ("dt=3", 100): 1,
        }
        | {("dt=4", 100): 1, ("dt=4", 1): 1, ("dt=5", 3): 1}
    )


def test_ingestion_runs_concurrently_with_compaction_and_archival_of_same_partition(
    spark, tmp_path
):
    root = f"{tmp_path}/log"
    archive = build_archive_table(spark, f"{tmp_path}/archive")

    def ingest_batches():
        table = text_table(spark, root)
        for batch_id in range(40):
            table.commit(
                create_df(
                    spark, [(str(batch_id), "20240101")], "value STRING, dt STRING"
                ),
                f"batch-{batch_id}",
            )

    with ThreadPoolExecutor(1) as pool:
        ingestion = pool.submit(ingest_batches)
        while not ingestion.done():
            compact(text_table(spark, root, max_rows_per_file=100))
            archive_expired_partitions(text_table(spark, root), archive, "20240102")
        ingestion.result()
    lines = read_visible_lines(root) + archived_lines(tmp_path / "archive")
    assert sorted(int(line) for _, line in lines) == list(range(40))


def test_refile_reports_moved_lines_and_is_idempotent(spark, tmp_path):
    table = text_table(spark, write_files(tmp_path))
    assert_same_rows(refile(table), [("20240101", "20240102", 1)])
    files = read_visible_files(tmp_path)
    assert refile(table).isEmpty() and read_visible_files(tmp_path) == files


def test_crash_during_archival_loses_no_lines(spark, tmp_path):
    for step in range(6):
        root = write_files(tmp_path / str(step))
        original_counts = Counter(read_visible_lines(root))
        with pytest.raises(Crash), crash_at_move(step):
            archive_expired_partitions(
                text_table(spark, root),
                build_archive_table(spark, f"{root}-archive"),
                "20240103",
            )
        assert (
            Counter(read_visible_lines(root) + archived_lines(Path(f"{root}-archive")))
            >= original_counts
        )


def test_partitions_are_registered_pruned_and_dropped(spark, tmp_path):
    table_name = f"log_{uuid.uuid4().hex}"
    table = text_table(spark, write_files(tmp_path / "log"), catalog_name=table_name)
    assert table.read().isEmpty()

    for _ in range(2):
        register_partitions(table)
    daily_stats = query_daily_line_stats(
        spark, table_name, DayRange("20240101", "20240102")
    )
    assert_same_rows(
        daily_stats,
        [("20240101", 4, 3, 3 * len(FIRST)), ("20240102", 1, 1, len(SECOND))],
    )
    assert (
        "(2 paths)" in executed_plan(daily_stats)
        and read_visible_files(tmp_path / "log").keys() == FILES.keys()
    )

    archive_expired_partitions(
        table, build_archive_table(spark, f"{tmp_path}/archive"), "20240103"
    )
    assert_same_rows(spark.sql(f"SHOW PARTITIONS {table_name}"), [("dt=20240103",)])
    assert [
        partition_dir.name for partition_dir in (tmp_path / "log").glob("dt=*")
    ] == ["dt=20240103"]


@pytest.mark.parametrize("step", [1, 3, 4])
def test_repaired_messages_are_replayed_from_quarantine_exactly_once(
    spark, quarantine, tmp_path, step
):
    # Synthetic malformed messages. Only the first five can be repaired unambiguously.
    record = f"{JAN_1_MS} 7 8 c 1"
    values = [
        f" {record} ",
        record.replace(" ", "\t"),
        f"{record}\r\n{JAN_1_MS}999 7 8 c 1\r\n",
    ]
    values += ["2024-01-01T00:00:00.000Z 7 8 c 1", f"{JAN_1_MS // 1000}.000 7 8 c 1"]
    values += [
        f"{record}\r\ncut",
        f"{record} retry",
        "2031-01-01T00:00:00Z 7 8 c 1",
        None,
    ]
    job = MessageValidation(spark, f"{tmp_path}/accepted", quarantine)
    StreamFeeder(spark, tmp_path, MESSAGES).deliver(
        job, [(0, offset, JAN_1_MS, value) for offset, value in enumerate(values)]
    )

    with pytest.raises(Crash), crash_at_move(step):
        replay_repaired_messages(quarantine, job.table)
    replay_repaired_messages(quarantine, job.table)
    replayed = [(offset, 0, record) for offset in range(5)] + [(2, 1, record)]
    assert_same_rows(job.table.read().select("msg_offset", "line", "value"), replayed)
    assert_same_rows(quarantine.read().select("value"), zip(values[5:]))

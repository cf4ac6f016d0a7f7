"""Tests for partitioned tables: commits, crash recovery and the data visible to readers."""

from __future__ import annotations

import uuid
from itertools import count
from unittest import mock

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, udf, upper, when

from dayfold.maintenance.compaction import compact, count_rows_per_file
from dayfold.maintenance.retention import (
    build_archive_table,
    archive_expired_partitions,
)
from dayfold.sinks.folders import PartitionedTable, StaleSnapshotError, text_table
from dayfold.sinks.journal import MissingFileError
from dayfold.storage import SHARED_FOLDER_SETTING, Storage, get_shared_dir
from tests.support import (
    Crash,
    assert_same_rows,
    crash_at_move,
    create_df,
    read_visible_files,
    read_visible_lines,
)

LINES_SCHEMA = "value STRING, dt STRING"


def test_commit_is_idempotent(spark, tmp_path):
    df = create_df(
        spark, [("a", "20240101"), ("", "20240101"), ("a", "20240102")], LINES_SCHEMA
    )
    text_table(spark, str(tmp_path)).commit(df, "first")
    files_before = read_visible_files(tmp_path)

    text_table(spark, str(tmp_path)).commit(df, "first")
    assert read_visible_files(tmp_path) == files_before
    assert_same_rows(text_table(spark, str(tmp_path)).read(), df)


def test_partition_overwrite_recovers_from_crash_at_every_step(spark, tmp_path):
    old_df = create_df(
        spark,
        [("stays", "20240101"), ("old", "20240102"), ("gone", "20240103")],
        LINES_SCHEMA,
    )
    new_df = create_df(
        spark, [("new", "20240102"), ("added", "20240104")], LINES_SCHEMA
    )

    def overwrite_partitions(root):
        table = text_table(spark, root)
        table.commit(
            new_df, "change", replacing=table.snapshot_of_days({"20240102", "20240103"})
        )

    for step in count():
        root = f"{tmp_path}/{step}"
        text_table(spark, root).commit(old_df)
        try:
            with crash_at_move(step):
                overwrite_partitions(root)
            break
        except Crash:
            overwrite_partitions(root)
        assert read_visible_lines(root) == [
            ("dt=20240101", "stays"),
            ("dt=20240102", "new"),
            ("dt=20240104", "added"),
        ]
    assert step > 5


def test_missing_staged_file_aborts_recovery_before_removing_data(spark, tmp_path):
    table = text_table(spark, str(tmp_path))
    new_df = create_df(spark, [("new", "20240101")], LINES_SCHEMA)
    table.commit(create_df(spark, [("old", "20240101")], LINES_SCHEMA))
    with pytest.raises(Crash), crash_at_move(1):
        table.commit(new_df, "change", replacing=table.snapshot())
    (staged_path,) = tmp_path.glob("_staging/*/dt=*/part-*")
    moved_path = staged_path.rename(tmp_path / "_mislaid")

    with pytest.raises(MissingFileError):
        text_table(spark, str(tmp_path)).commit(new_df, "change")
    assert read_visible_lines(tmp_path) == [("dt=20240101", "old")]
    moved_path.rename(staged_path)
    text_table(spark, str(tmp_path)).commit(new_df, "change")
    assert read_visible_lines(tmp_path) == [("dt=20240101", "new")]


def test_commit_rejects_stale_snapshot(spark, tmp_path):
    table = text_table(spark, str(tmp_path))
    df = create_df(spark, [("a", "20240101")], LINES_SCHEMA)
    table.commit(df)
    stale_snapshot = table.snapshot()
    table.overwrite(df)
    with pytest.raises(StaleSnapshotError):
        table.commit(df, replacing=stale_snapshot)
    assert_same_rows(table.read(), df)


def test_compaction_and_archiving_preserve_leading_byte_order_mark(spark, tmp_path):
    table = text_table(spark, f"{tmp_path}/log", max_rows_per_file=9)
    archive = build_archive_table(spark, f"{tmp_path}/old")
    lines = [("\ufeffabc", "20240101"), ("\ufeff", "20240101")]
    for line in lines:
        table.commit(create_df(spark, [line], LINES_SCHEMA))
    compact(table)
    assert_same_rows(table.read(), lines)
    archive_expired_partitions(table, archive, "20240102")
    assert_same_rows(archive.read(), lines)


def test_snapshot_replacement_preserves_concurrent_appends(spark, tmp_path):
    table = text_table(spark, str(tmp_path))
    table.commit(create_df(spark, [("old", "20240101")], LINES_SCHEMA))
    snapshot = table.snapshot()
    text_table(spark, str(tmp_path)).commit(
        create_df(spark, [("late", "20240101")], LINES_SCHEMA)
    )

    table.commit(snapshot.rows.withColumn("value", upper("value")), replacing=snapshot)
    assert read_visible_lines(tmp_path) == [
        ("dt=20240101", "OLD"),
        ("dt=20240101", "late"),
    ]


def test_overwrite_backs_up_external_files_instead_of_deleting_them(spark, tmp_path):
    root = tmp_path / "odd name %20 'x'"
    (root / "dt=20240101").mkdir(parents=True)
    (root / "dt=20240101" / "their file+1").write_text("theirs\n")
    table = text_table(spark, str(root))
    for value in ("first", "second"):
        table.overwrite(create_df(spark, [(value, "20240101")], LINES_SCHEMA))

    assert read_visible_lines(root) == [("dt=20240101", "second")]
    assert list(read_visible_files(root / "_replaced").values()) == [b"theirs\n"]


def test_commit_metadata_does_not_accumulate(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path), "id BIGINT")
    for batch_id in range(4):
        table.commit(
            spark.range(batch_id), f"batch-{batch_id}", replacing=table.snapshot()
        )
    files = [
        path for path in tmp_path.rglob("*") if path.is_file() and path.suffix != ".crc"
    ]
    assert sorted(path.name for path in files) == [
        "batch-3",
        *sorted(read_visible_files(tmp_path)),
    ]
    assert_same_rows(table.read(), spark.range(3))


def test_failed_task_output_is_never_published(spark, tmp_path):
    @udf("string")
    def fail_late_on_first_attempt(row_id):
        if row_id % 1_000 == 999 and TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")
        return str(row_id)

    value = fail_late_on_first_attempt("id")
    df = spark.range(0, 3_000, 1, 3).select(value.alias("value"), lit("1").alias("dt"))
    text_table(spark, str(tmp_path), max_rows_per_file=100).commit(df, arranged=True)
    assert sorted(int(line) for _, line in read_visible_lines(tmp_path)) == list(
        range(3_000)
    )


def test_catalog_stays_in_sync_with_partition_directories(spark, tmp_path):
    table_name = f"lines_{uuid.uuid4().hex}"
    table = text_table(spark, f"{tmp_path}/it's", catalog_name=table_name)
    table.commit(create_df(spark, [("a", "20240101"), ("b", "20240102")], LINES_SCHEMA))
    assert spark.table(table_name).count() == 2

    table.overwrite(
        create_df(spark, [("c", "20240102"), ("d", "00000103")], LINES_SCHEMA)
    )
    assert_same_rows(
        spark.sql(f"SHOW PARTITIONS {table_name}"), [("dt=20240102",), ("dt=00000103",)]
    )
    assert_same_rows(spark.table(table_name), [("c", "20240102"), ("d", "00000103")])


def test_nested_columns_round_trip_with_inferred_schema(spark, tmp_path):
    df = spark.sql(
        "SELECT array(1, NULL) AS list, map('k', named_struct('x', 1.5D)) AS nested, '007' AS dt"
    )
    PartitionedTable(
        spark, str(tmp_path), partition_by=["dt"], max_rows_per_file=10
    ).commit(df)
    assert (
        PartitionedTable(spark, str(tmp_path), partition_by=["dt"]).read().collect()
        == df.collect()
    )


@pytest.mark.usefixtures("small_and_large")
def test_file_size_is_bounded_and_small_partitions_are_not_fragmented(spark, tmp_path):
    row_id = col("id")
    day = when(row_id % 100 == 0, row_id % 700).otherwise(9).cast("string")
    df = spark.range(0, 30_000, 1, 16).select(
        (row_id % 2).cast("string").alias("value"), day.alias("dt")
    )
    table = text_table(spark, str(tmp_path), max_rows_per_file=1_000)
    table.commit(df)

    partition_stats = (
        count_rows_per_file(table.read(), ["dt"])
        .groupBy("dt")
        .agg(F.count("*"), F.sum("n_rows"), F.max("n_rows"))
        .collect()
    )
    assert sum(num_rows for _, _, num_rows, _ in partition_stats) == 30_000
    assert all(
        max_rows <= 1_000 and num_files <= 1 + num_rows / 500
        for _, num_files, num_rows, max_rows in partition_stats
    )


def test_landing_shuffles_only_rows_of_sparse_partitions(spark, tmp_path):
    day = when(col("id") % 1_000 == 0, "late").otherwise("today")
    df = spark.range(0, 1_000_000, 1, 5).select(
        col("id").cast("string").alias("value"), day.alias("dt")
    )
    table = text_table(spark, str(tmp_path))
    table.land(df)
    assert_same_rows(
        count_rows_per_file(table.read(), ["dt"]).drop("file_name"),
        [("late", 1_000), *[("today", 199_800)] * 5],
    )


def test_storage_deletes_only_files_it_created(spark, tmp_path):
    storage = Storage(spark)
    owned_path = storage.new_path(str(tmp_path))
    storage.write_whole(owned_path, "mine")
    (tmp_path / "theirs").write_text("theirs")

    assert [
        storage.discard_if_own(path)
        for path in (owned_path, f"{tmp_path}/theirs", str(tmp_path))
    ] == [True, False, False]
    assert storage.children(str(tmp_path)) == ["theirs"]


def test_shared_dir_is_read_from_session_config(spark):
    assert get_shared_dir(spark) == spark.conf.get(SHARED_FOLDER_SETTING)


def test_shared_dir_has_no_local_fallback_on_cluster():
    cluster_session = mock.Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match=SHARED_FOLDER_SETTING):
        get_shared_dir(cluster_session)

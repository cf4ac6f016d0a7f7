"""Smoke tests that run every CLI command on a small dataset."""

from __future__ import annotations

import shlex
import subprocess
import sys
import uuid
from pathlib import Path

import pytest

import dayfold
from dayfold import schemas
from dayfold.cli import batch, build_parser, main, options, streams
from dayfold.sinks.database import insert_rows
from dayfold.sources import replay
from tests.odd_data import write_table
from tests.support import (
    DAY,
    JAN_1_MS,
    assert_same_rows,
    create_df,
    read_visible_files,
    read_visible_lines,
)

LOG_ARGS = "--source {here}/log --progress {here}/progress --once"
SENSOR_ARGS = "--source {here}/sensors --progress {here}/progress --once"
TARGET_ARGS = "--target {here}/out"
QUARANTINE_ARGS = "--quarantine {here}/bad"
STATE_ARGS = "--state {here}/state"
JDBC_ARGS = "--jdbc-url '{url}'"

# Maps each command that writes Parquet to {here}/out to its arguments and expected row count.
TABLE_WRITERS = {
    "query-topic": (
        f"{LOG_ARGS} {TARGET_ARGS} {QUARANTINE_ARGS} --sql 'SELECT record3 FROM time_records WHERE record4 = 2'",
        1,
    ),
    "validate-messages": (f"{LOG_ARGS} {TARGET_ARGS} {QUARANTINE_ARGS}", 2),
    "land-ad-events": (
        f"{LOG_ARGS} {TARGET_ARGS} {QUARANTINE_ARGS} --catalog-table {{name}}",
        2,
    ),
    "watch-throughput": (f"{LOG_ARGS} {TARGET_ARGS} --window 5", 2),
    "merge-partitions": (f"{LOG_ARGS} {TARGET_ARGS} {STATE_ARGS} --in-order", 3),
    "block-floods": (
        f"{LOG_ARGS} {TARGET_ARGS} {STATE_ARGS} {QUARANTINE_ARGS} {JDBC_ARGS} --daily-limit 0",
        2,
    ),
    "count-ads": (f"{LOG_ARGS} {TARGET_ARGS}", 2),
    "track-sessions": (f"{LOG_ARGS} {TARGET_ARGS} --idle 1", 1),
    "attribute-clicks": (f"{LOG_ARGS} {TARGET_ARGS} {STATE_ARGS}", 1),
    "land-readings": (
        f"{SENSOR_ARGS} {TARGET_ARGS} {QUARANTINE_ARGS} --zone Asia/Shanghai",
        3,
    ),
    "route-readings": (
        f"{SENSOR_ARGS} {TARGET_ARGS} {QUARANTINE_ARGS} --allowlist {{here}}/loads",
        3,
    ),
    "filter-readings": (
        f"{SENSOR_ARGS} {TARGET_ARGS} --loads {{here}}/loads --gather-in {{here}}/ids",
        2,
    ),
    "drop-resends": (f"{SENSOR_ARGS} {TARGET_ARGS}", 3),
    "fan-out": (
        f"{SENSOR_ARGS} {QUARANTINE_ARGS} {JDBC_ARGS} --archive {{here}}/all --alarms {{here}}/out",
        1,
    ),
    "summarize-hours": (f"{SENSOR_ARGS} {TARGET_ARGS} {QUARANTINE_ARGS}", 3),
    "watch-hot-share": (f"{SENSOR_ARGS} {TARGET_ARGS} --registry {{here}}/registry", 8),
    "watch-episodes": (f"{SENSOR_ARGS} {TARGET_ARGS} {STATE_ARGS} --threshold 0", 2),
    "watch-jumps": (f"{SENSOR_ARGS} {TARGET_ARGS} {STATE_ARGS}", 1),
    "watch-silences": (f"{SENSOR_ARGS} {TARGET_ARGS} {STATE_ARGS}", 1),
    "watch-heavy-sensors": (f"{SENSOR_ARGS} --state {{here}}/out", 1),
    "import-table": (
        f"{TARGET_ARGS} {JDBC_ARGS} --table filter_id --schema 'id STRING' --key id --catalog-table {{name}}",
        3,
    ),
    "load-allowlist": ("--jdbc-url '{url}' --loads {here}/out", 3),
    "migrate-readings": (
        f"{TARGET_ARGS} {QUARANTINE_ARGS} --files comma={{here}}/lines --files spaced={{here}}/lines",
        1,
    ),
    "run": (f"{TARGET_ARGS} --plan threshold_sweep --data {{data}}", 41),
}
INDIVIDUALLY_TESTED_COMMANDS = {
    *(
        "land-lines",
        "publish-days",
        "split-readings",
        "archive-readings",
        "export-csv",
        "query-catalog",
    ),
    *(
        "update-else-insert",
        "upsert-temperatures",
        "total-days",
        "query-database",
        "clean-allowlist",
    ),
    *(
        "register",
        "compact",
        "refile",
        "rebuild",
        "catch-up",
        "reconcile",
        "expire",
        "replay-quarantine",
    ),
}


@pytest.fixture
def run(spark, database, small_data, tmp_path, capsys):
    """Provide a function that runs a CLI command on sample inputs and returns its sorted stdout lines."""
    messages = [
        (0, 0, 0, f"{JAN_1_MS - 1} 7 1 c 1\r\n"),
        (0, 1, JAN_1_MS + DAY, f"{JAN_1_MS} 7 1 c 2"),
        (0, 2, 0, ""),
    ]
    inputs = {
        "log": (schemas.MESSAGES, messages),
        "sensors": (
            schemas.READINGS,
            [(0, "a", 0, 50.0, 0), (1, "a", DAY, 70.0, DAY), (2, "b", DAY, 1.0, DAY)],
        ),
        "loads": (schemas.ALLOWLIST_LOADS, [(0, "a")]),
        "registry": (schemas.SENSOR_REGISTRY, [("a", 1, 1)]),
    }
    for name, (schema, rows) in inputs.items():
        (tmp_path / name).mkdir()
        write_table(tmp_path / name / "rows.parquet", rows, schema)
    (tmp_path / "lines").mkdir()
    (tmp_path / "lines" / "old.txt").write_text(
        f"id,temperature,timestamp\r\na,61.0,{JAN_1_MS}\r\n"
    )
    insert_rows(
        database,
        "filter_id",
        create_df(spark, [("a", "x"), ("a", "y"), ("b", None)], schemas.ALLOWLIST),
        ["id"],
    )
    placeholders = {
        "here": tmp_path,
        "url": database.url,
        "data": small_data,
        "name": f"table_{uuid.uuid4().hex}",
    }

    def run_command(command_line: str) -> list[str]:
        main(shlex.split(command_line.format(**placeholders)))
        return sorted(capsys.readouterr().out.splitlines())

    return run_command


def test_all_commands_are_tested():
    names = {command.name for command in [*streams.commands, *batch.commands]}
    assert names == TABLE_WRITERS.keys() | INDIVIDUALLY_TESTED_COMMANDS


@pytest.mark.parametrize("command", TABLE_WRITERS)
def test_command_writes_expected_row_count(spark, run, tmp_path, command):
    args, expected_count = TABLE_WRITERS[command]
    run(f"{command} {args}")
    assert spark.read.parquet(f"{tmp_path}/out").count() == expected_count


def test_land_lines_partitions_text_files_by_configured_field(run, tmp_path):
    source_args = (
        "--source {here}/lines --source-format text --progress {here}/progress --once"
    )
    run(
        f"land-lines {source_args} {TARGET_ARGS} {QUARANTINE_ARGS} --separator , --position 2 --day-column nc_date --suffix .csv"
    )
    assert read_visible_lines(tmp_path / "out") == [
        ("nc_date=20240101", f"a,61.0,{JAN_1_MS}")
    ]


def test_publish_days_writes_success_markers(run, tmp_path):
    run(f"publish-days {LOG_ARGS} {TARGET_ARGS} {QUARANTINE_ARGS} {STATE_ARGS}")
    assert [marker.parent.name for marker in tmp_path.glob("out/*/_SUCCESS")] == [
        "dt=20231231"
    ]


def test_quarantined_message_is_replayed(run, tmp_path):
    write_table(
        tmp_path / "log" / "padded.parquet", [(1, 0, 5, " 5 7 1 c 1")], schemas.MESSAGES
    )
    run(f"validate-messages {LOG_ARGS} {TARGET_ARGS} {QUARANTINE_ARGS}")
    assert run(f"replay-quarantine {TARGET_ARGS} {QUARANTINE_ARGS}") == [
        "1,0,5,5 7 1 c 1,0,19700101"
    ]


def test_split_readings_prints_rows_with_route_labels(run):
    output_lines = run(
        f"split-readings {SENSOR_ARGS} {QUARANTINE_ARGS} --normal-root {{here}}/normal --hot-root {{here}}/hot --threshold 1"
    )
    assert output_lines == [
        f"主流> b,1.0,{DAY}",
        "侧流> a,50.0,0",
        f"侧流> a,70.0,{DAY}",
    ]


def test_column_mapping_adapts_source_to_readings_schema(run, tmp_path):
    source_args = "--source {here}/registry --source-schema 'id STRING, city_id BIGINT' --progress {here}/progress --once"
    run(
        f"archive-readings {source_args} {TARGET_ARGS} {QUARANTINE_ARGS} --map seq=0 --map timestamp=city_id --map temperature=city_id*2"
    )
    assert read_visible_lines(tmp_path / "out") == [
        ("dt=19700101", "SensorReading(a,1,2.0)")
    ]


def test_job_output_feeds_downstream_job(spark, run, tmp_path):
    run(f"drop-resends {SENSOR_ARGS} --target {{here}}/first")
    args = [
        f"--{name}={tmp_path}/{directory}"
        for name, directory in (("source", "first"), ("progress", "next"))
    ]
    (tmp_path / "job.args").write_text("\n".join([*args, "--once"]))
    run(f"summarize-hours @{{here}}/job.args {TARGET_ARGS} {QUARANTINE_ARGS}")
    assert spark.read.parquet(f"{tmp_path}/out").count() == 3


def test_export_csv_writes_single_file(run, tmp_path):
    run(f"export-csv --source {{here}}/log {TARGET_ARGS}")
    assert [
        content.count(b"\n")
        for content in read_visible_files(tmp_path / "out").values()
    ] == [2]


def test_query_commands_print_all_rows_unless_target_is_set(
    spark, run, database, tmp_path
):
    numbers = sorted(map(str, range(1_000)))
    write_table(
        tmp_path / "log" / "rows.parquet",
        [(0, 0, 0, f"{text} a b c d") for text in numbers],
        schemas.MESSAGES,
    )
    insert_rows(database, "numbers", spark.range(1_000))
    catalog_command = "query-catalog --sql 'SELECT * FROM range(1000)'"

    assert (
        run(
            f"query-topic {LOG_ARGS} {QUARANTINE_ARGS} --sql 'SELECT timestamp FROM time_records'"
        )
        == numbers
    )
    assert (
        run(
            f"query-database {JDBC_ARGS} --schema 'id INT' --split-by id --sql 'SELECT id FROM numbers'"
        )
        == numbers
    )
    assert run(catalog_command) == numbers
    with pytest.raises(SystemExit, match="--target"):
        run(f"{catalog_command} --show 2")
    assert (
        run(f"{catalog_command} --show 2 {TARGET_ARGS}")[0] == "... and 998 more rows"
    )
    assert spark.read.parquet(f"{tmp_path}/out").count() == 1_000


def test_unordered_files_are_replayed_in_order_exactly_once(
    spark, run, tmp_path, monkeypatch
):
    monkeypatch.setattr(replay, "rows_per_batch", lambda _: 2)
    write_table(
        tmp_path / "sensors" / "earlier.parquet",
        [(-1, "a", 0, 0.0, 0)],
        schemas.READINGS,
    )
    for _ in range(2):
        run(f"watch-jumps {SENSOR_ARGS} {TARGET_ARGS} {STATE_ARGS} --in-order")
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out").select("previous_seq", "seq"),
        [(-1, 0), (0, 1)],
    )


def test_readings_get_unique_seq_across_topic_partitions(spark, run, tmp_path):
    messages = [
        (1, 0, JAN_1_MS, "a,1.0,5"),
        (0, 0, JAN_1_MS + 1, "a,2.0,5"),
        (1, 1, JAN_1_MS + 1, "a,3.0,5"),
    ]
    write_table(tmp_path / "log" / "rows.parquet", messages, schemas.MESSAGES)
    run(f"land-readings {LOG_ARGS} --messages {TARGET_ARGS} {QUARANTINE_ARGS}")
    temperature_by_seq = dict(
        spark.read.parquet(f"{tmp_path}/out").select("seq", "temperature").collect()
    )
    assert [temperature_by_seq[seq] for seq in sorted(temperature_by_seq)] == [
        1.0,
        2.0,
        3.0,
    ]


def test_maintenance_commands(run, tmp_path):
    table_args = "--table {here}/table --catalog-table {name}"
    topic_args = "--source {here}/log"
    (tmp_path / "table" / "dt=20231231").mkdir(parents=True)
    for name in "ab":
        (tmp_path / "table" / "dt=20231231" / name).write_text(f"{JAN_1_MS} 7 1 c 2\n")

    run(f"register {table_args}")
    run(f"compact {table_args}")
    assert len(read_visible_files(tmp_path / "table")) == 1
    assert run(f"reconcile {table_args} {topic_args}") == [
        "20231231,1,0,1,0,0",
        "20240101,1,2,0,1,2",
    ]
    assert run(f"refile {table_args}") == ["20231231,20240101,2"]
    run(f"catch-up {table_args} {topic_args}")
    run(f"rebuild {table_args} {topic_args} --first-day 20240101 --last-day 20240101")
    assert run(f"reconcile {table_args} {topic_args}") == [
        "20231231,1,1,0,0,0",
        "20240101,1,1,0,0,0",
    ]
    run(f"expire {table_args} --archive {{here}}/archive --keep-from 20240101")
    assert run("query-catalog --sql 'SELECT dt FROM {name}'") == ["20240101"]


def test_compacts_parquet_and_quarantine_tables(spark, run, tmp_path):
    for batch_id in range(2):
        new_readings = [(3, "a", 0, 1.0, 0), (4, "a", None, 1.0, 0)]
        write_table(
            tmp_path / "sensors" / f"{batch_id}.parquet", new_readings, schemas.READINGS
        )
        run(f"route-readings {SENSOR_ARGS} {TARGET_ARGS} {QUARANTINE_ARGS}")

    for table, partition_cols, num_partitions in (
        ("out", "route nc_date", 3),
        ("bad", "reason rejected_on", 1),
    ):
        rows_before = spark.read.parquet(f"{tmp_path}/{table}").collect()
        run(f"compact --table {{here}}/{table} --parquet-by {partition_cols}")
        assert len(read_visible_files(tmp_path / table)) == num_partitions
        assert_same_rows(spark.read.parquet(f"{tmp_path}/{table}"), rows_before)


def test_password_is_read_from_environment_variable(spark, monkeypatch):
    # Dummy credentials for this test.
    monkeypatch.setenv("SENSORS_PASSWORD", "made-up")
    command_line = "clean-allowlist --jdbc-url jdbc:mysql://database.invalid/x --jdbc-property user=u"
    args = build_parser().parse_args(
        [*command_line.split(), "--password-variable", "SENSORS_PASSWORD"]
    )
    assert options.database(spark, args).properties == {
        "user": "u",
        "password": "made-up",
    }


@pytest.mark.usefixtures("run")
def test_landed_table_persists_across_processes_in_embedded_hive_metastore(
    tmp_path, monkeypatch
):
    monkeypatch.setenv("PYTHONPATH", str(Path(dayfold.__file__).parent.parent))

    def run_in_subprocess(command_line: str) -> str:
        args = shlex.split(
            f"{command_line} --hive --conf spark.ui.enabled=false".format(here=tmp_path)
        )
        command = [sys.executable, "-m", "dayfold", *args]
        return subprocess.run(
            command,
            cwd=tmp_path,
            check=True,
            capture_output=True,
            text=True,
            timeout=300,
        ).stdout

    run_in_subprocess(
        f"land-lines {LOG_ARGS} {TARGET_ARGS} {QUARANTINE_ARGS} --catalog-table log"
    )
    assert run_in_subprocess(
        "query-catalog --sql 'SELECT dt FROM log ORDER BY dt'"
    ).split() == ["20231231", "20240101"]

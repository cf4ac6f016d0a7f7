"""Tests for data sources and CSV export round trips. All network addresses are fake."""

from __future__ import annotations

import csv
import io
import uuid
from itertools import product

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, lit, timestamp_millis

from dayfold import schemas
from dayfold.sinks.catalog import create_database_if_not_exists
from dayfold.sinks.export import export_csv, read_export
from dayfold.sinks.folders import PartitionedTable
from dayfold.sources import dataset, pacing
from dayfold.sources.catalog import HiveCatalog, query_database
from dayfold.sources.feeds import Feed, decode_messages, readings_in_messages
from dayfold.sources.readings import ReadingColumns, as_readings
from dayfold.sources.replay import compute_split_points, replay
from dayfold.streaming.landing import AppendJob
from tests.support import assert_same_rows, create_df, read_visible_files


def create_kafka_records(spark, *values):
    records_df = create_df(spark, enumerate(values), "offset BIGINT, value BINARY")
    return records_df.withColumns(
        {"partition": lit(3), "timestamp": timestamp_millis(lit(77))}
    )


def test_decodes_kafka_records_into_messages(spark):
    messages_df = decode_messages(
        create_kafka_records(spark, "探头\r\n".encode(), None, b"a\xff")
    )
    assert messages_df.dtypes == create_df(spark, [], schemas.MESSAGES).dtypes
    assert_same_rows(
        messages_df, [(3, 0, 77, "探头\r\n"), (3, 1, 77, None), (3, 2, 77, "a�")]
    )


def test_parses_kafka_messages_into_readings(spark):
    readings_df = readings_in_messages(
        decode_messages(create_kafka_records(spark, b"a,61.0,5\r\n", b"cut")), "comma"
    )
    assert_same_rows(
        readings_df.select(
            "seq", "id", "timestamp", "temperature", "arrived_ms", "value"
        ),
        [(0, "a", 5, 61.0, 77, "a,61.0,5"), (1, None, None, None, 77, "cut")],
    )


def test_parses_brokers_and_topic_from_kafka_url(spark):
    source = Feed(
        "kafka://one.invalid:9092,two.invalid:9092/ads",
        options={"startingOffsets": "latest"},
    )
    assert source.reader_options(spark) == {
        "kafka.bootstrap.servers": "one.invalid:9092,two.invalid:9092",
        "subscribe": "ads",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": pacing.rows_per_batch(spark),
    }
    with pytest.raises(ValueError, match="host:port/topic"):
        Feed("kafka://one.invalid:9092").reader_options(spark)


@pytest.mark.parametrize(
    ("time", "epoch_ms"),
    [
        ("TIMESTAMP_NTZ '1969-12-31 23:59:59.999001'", -1),
        ("TIMESTAMP_NTZ '2024-03-10 02:30:00.999999'", 1_710_037_800_999),
        ("TIMESTAMP '1970-01-01 08:00:01+08:00'", 1_000),
        ("DATE '1970-01-02'", 86_400_000),
        ("'42'", 42),
        ("CAST(NULL AS TIMESTAMP)", None),
    ],
)
def test_converts_time_types_to_epoch_milliseconds(spark, time, epoch_ms):
    columns = ReadingColumns(
        seq="id", id=col("id") + 7, timestamp=time, temperature="61", arrived_ms=time
    )
    assert_same_rows(
        as_readings(spark.range(1), columns), [(0, "7", epoch_ms, 61.0, epoch_ms)]
    )


def test_replay_emits_ranges_in_order(spark, tmp_path):
    job = AppendJob(PartitionedTable(spark, f"{tmp_path}/seen"))
    snapshots = []
    for stream_df in replay(
        spark.range(10).repartition(3), "id", [4, 4, 9], f"{tmp_path}/replay"
    ):
        job.drain(stream_df, f"{tmp_path}/progress")
        snapshots.append(sorted(row.id for row in job.table.read().collect()))
    assert snapshots == [list(range(end)) for end in (4, 4, 9, 10)]


def test_split_points_divide_skewed_data_evenly(spark):
    split_points = compute_split_points(
        spark.range(1_000).selectExpr("id * id * id * id AS seq"), "seq", 4
    )
    assert [point**0.25 for point in split_points] == pytest.approx(
        [250, 500, 750], abs=25
    )


def test_streams_large_table_in_place_in_multiple_batches(
    spark, small_data, tmp_path, monkeypatch
):
    monkeypatch.setattr(pacing, "_FILE_BYTES_PER_CORE", 1)
    cities_df = dataset.load(spark, small_data, "city")
    cities_df.repartition(3).write.parquet(
        dataset.get_table_path(str(tmp_path), "city")
    )
    job = AppendJob(PartitionedTable(spark, f"{tmp_path}/seen"))
    job.drain(dataset.stream(spark, str(tmp_path), "city"), f"{tmp_path}/progress")
    assert_same_rows(job.table.read(), cities_df)
    assert len(read_visible_files(tmp_path / "progress" / "commits")) == 3


def test_resolves_unqualified_table_name_in_given_database(spark, tmp_path):
    databases = [f"base_{uuid.uuid4().hex}" for _ in range(2)]
    for row_count, database in enumerate(databases, start=1):
        create_database_if_not_exists(spark, database, f"{tmp_path}/{database}")
        spark.range(row_count).write.saveAsTable(f"{database}.dept")
    assert [
        query_database(spark, database, "SELECT * FROM dept").count()
        for database in databases
    ] == [1, 2]
    assert spark.catalog.currentDatabase() == "default"


def test_loads_session_settings_from_hive_site_xml(tmp_path):
    (tmp_path / "hive-site.xml").write_text(
        "<configuration><property><name>hive.metastore.uris</name>"
        "<value>thrift://metastore.invalid:9083</value></property></configuration>"
    )
    assert HiveCatalog(str(tmp_path), version="3.1.3").session_settings() == {
        "spark.sql.catalogImplementation": "hive",
        "spark.sql.hive.metastore.version": "3.1.3",
        "spark.hadoop.hive.metastore.uris": "thrift://metastore.invalid:9083",
    }


@pytest.mark.parametrize("files", [1, 3])
def test_export_round_trips_through_spark_and_python_csv_readers(
    spark, tmp_path, files
):
    values = [
        "".join(chars)
        for size in range(4)
        for chars in product(',"\\\r\n #é', repeat=size)
    ] + ["null", "\\N"]
    rows = list(zip(values, reversed(values)))
    export_csv(
        create_df(spark, rows, "a STRING, b STRING"), f"{tmp_path}/export", files=files
    )

    contents = read_visible_files(tmp_path / "export").values()
    assert len(contents) == files
    assert_same_rows(
        [
            row
            for data in contents
            for row in csv.reader(io.StringIO(data.decode(), newline=""))
        ],
        rows,
    )
    assert_same_rows(read_export(spark, f"{tmp_path}/export", ["a", "b"]), rows)


def test_export_fails_without_overwriting_existing_path(spark, tmp_path):
    export_csv(spark.range(100), f"{tmp_path}/export")
    original_files = read_visible_files(tmp_path / "export")
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        export_csv(spark.range(1), f"{tmp_path}/export")
    assert (
        len(original_files) == 1
        and read_visible_files(tmp_path / "export") == original_files
    )

"""Plans that ingest the log topic and the sensor stream into daily partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, count_distinct, lit, right

from dayfold import schemas
from dayfold.functions.temperatures import HOT, NORMAL
from dayfold.maintenance.compaction import count_rows_per_file
from dayfold.maintenance.mending import replay_repaired_messages
from dayfold.operators.lines import SECOND_TOKEN, THIRD_COMMA_FIELD, TimeToken
from dayfold.operators.readings import repair_time
from dayfold.plans import expected as sql
from dayfold.plans.workspace import Workspace
from dayfold.reports.heat import route_summary
from dayfold.sinks.folders import extract_commit_name, day_table, text_table
from dayfold.streaming.landing import (
    AdEventLanding,
    LineLanding,
    MessageValidation,
    ReadingArchive,
    ReadingLanding,
    RoutedLanding,
    SplitLanding,
)
from dayfold.streaming.merging import SequenceNumbering, PartitionMerge
from dayfold.streaming.publishing import PublishingLanding
from dayfold.streaming.resends import ReadingDeduplication


def land_log_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic's raw lines into a catalog table, partitioned by the date of the first token."""
    workspace = Workspace(spark, data_dir)
    table = text_table(
        spark, workspace.path("log"), catalog_name=workspace.catalog_name("log")
    )
    workspace.drain(
        LineLanding(table, workspace.quarantine), workspace.stream("log_messages")
    )
    return table.read()


LAND_LOG_BY_DAY_SQL = f"SELECT value, own_day AS dt FROM {sql.VALID_LOG_LINES}"


def land_with_rolling_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic into files of at most 5,000 lines and return file statistics per day."""
    workspace = Workspace(spark, data_dir)
    table = text_table(
        spark, workspace.path("log"), suffix=".log", max_rows_per_file=5_000
    )
    workspace.replay(
        LineLanding(table, workspace.quarantine), "log_messages", "appended_ms"
    )
    return (
        count_rows_per_file(table.read(), ["dt"])
        .groupBy("dt")
        .agg(
            F.sum("n_rows").alias("n_lines"),
            count("*").alias("n_files"),
            F.max("n_rows").alias("max_file_lines"),
            count_distinct(extract_commit_name(col("file_name"))).alias("n_batches"),
        )
    )


def publish_days_with_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic, mark each partition complete at 01:00 the next day, and count late-arriving lines."""
    workspace = Workspace(spark, data_dir)
    job = PublishingLanding(
        text_table(spark, workspace.path("log")),
        workspace.quarantine,
        workspace.path("calendar"),
    )
    workspace.replay(job, "log_messages", "appended_ms")
    return job.days()


PUBLISH_DAYS_WITH_LATE_ROWS_SQL = f"""
    SELECT dt, (SELECT min(appended_ms) FROM log_messages WHERE appended_ms >= deadline) AS published_ms,
           n_on_time, n_late
    FROM (SELECT own_day AS dt, deadline, {sql.count_where("appended_ms < deadline")} AS n_on_time,
                 {sql.count_where("appended_ms >= deadline")} AS n_late
          FROM (SELECT *, {sql.floor_to("time_ms", 86400000)} + 90000000 AS deadline FROM {sql.VALID_LOG_LINES})
          GROUP BY ALL)"""


def merge_topic_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign global sequence numbers to messages, using a scheme sized for the topic's partitions and time range."""
    workspace = Workspace(spark, data_dir)
    topic_aggs = (
        collect_set("topic_partition"),
        F.min("appended_ms"),
        F.max("appended_ms"),
    )
    partitions, first_ms, last_ms = (
        workspace.load("log_messages").agg(*topic_aggs).first()
    )
    numbering = SequenceNumbering(partitions, first_ms or 0, last_ms or 0)
    job = PartitionMerge(
        spark, workspace.path("merged"), workspace.path("ends"), numbering
    )
    workspace.replay(job, "log_messages", "msg_offset")
    return job.table.read().drop("appended_ms", "dt")


def land_comma_lines_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest comma-separated readings into ``nc_date`` partitions, using the third field as the timestamp."""
    return _land_reading_lines(
        Workspace(spark, data_dir), "comma", THIRD_COMMA_FIELD, "nc_date"
    )


LAND_COMMA_LINES_BY_DAY_SQL = f"""
    SELECT value, own_day AS nc_date FROM {sql.dated_lines("reading_lines", ",", 3)} WHERE layout = 'comma'"""


def land_lines_by_second_token(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest space-separated lines (sender first) into ``dt`` partitions, using the second token as the timestamp."""
    return _land_reading_lines(Workspace(spark, data_dir), "spaced", SECOND_TOKEN, "dt")


LAND_LINES_BY_SECOND_TOKEN_SQL = f"""
    SELECT value, own_day AS dt FROM {sql.dated_lines("reading_lines", " ", 2)} WHERE layout = 'spaced'"""


def log_to_typed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the ad log into a Parquet catalog table with numeric time, ad, slot and action columns."""
    workspace = Workspace(spark, data_dir)
    job = AdEventLanding(
        spark,
        workspace.path("ad_events"),
        workspace.quarantine,
        catalog_name=workspace.catalog_name("ad_events"),
    )
    workspace.drain(job, workspace.stream("log_messages"))
    return job.table.read()


LOG_TO_TYPED_TABLE_SQL = f"""
    SELECT topic_partition, msg_offset, time_ms, {sql.try_cast_integer("ad", "INTEGER")} AS ad_id,
           {sql.try_cast_integer("slot", "INTEGER")} AS slot_id, client AS client_id,
           {sql.try_cast_integer("action", "INTEGER")} AS action_type, dt
    FROM {sql.AD_EVENTS}"""


def quarantine_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the topic and return each quarantined message, unmodified, with its rejection reason."""
    workspace = Workspace(spark, data_dir)
    workspace.drain(
        MessageValidation(spark, workspace.path("accepted"), workspace.quarantine),
        workspace.stream("log_messages"),
    )
    return workspace.quarantine.read().select(
        "topic_partition", "msg_offset", "value", "reason"
    )


QUARANTINE_BAD_MESSAGES_SQL = f"""
    SELECT topic_partition, msg_offset, value,
           CASE WHEN value IS NULL THEN 'no_value'
                WHEN text = '' THEN 'empty'
                WHEN fields IS NULL THEN 'bad_syntax'
                WHEN len(fields) < 5 THEN 'too_few_fields'
                WHEN len(fields) > 5 THEN 'too_many_fields'
                WHEN NOT regexp_full_match(timestamp, '[+-]?[0-9]+') THEN 'bad_time'
                WHEN NOT coalesce(TRY_CAST(timestamp AS BIGINT) {sql.VALID_TIME_RANGE}, false) THEN 'time_out_of_range'
           END AS reason
    FROM {sql.SPLIT_MESSAGES} WHERE reason IS NOT NULL"""


def replay_quarantined_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the topic, repair formatting errors in quarantined messages, and return the recovered records."""
    workspace = Workspace(spark, data_dir)
    job = MessageValidation(spark, workspace.path("accepted"), workspace.quarantine)
    workspace.drain(job, workspace.stream("log_messages"))
    return replay_repaired_messages(workspace.quarantine, job.table)


_REPAIRED_LINES = rf"""(
    SELECT topic_partition, msg_offset, appended_ms, n_lines, number,
           if(abs(converted::HUGEINT - appended_ms) <= 604800000, converted || line[length(time) + 1:], line) AS value
    FROM (SELECT *, if(contains(trimmed, ' '), trimmed, replace(trimmed, chr(9), ' ')) AS line,
                 split_part(line, ' ', 1) AS time,
                 CASE WHEN regexp_full_match(time, '[0-9-]{{10}}T[0-9:]{{8}}(\.[0-9]{{3}})?Z')
                      THEN epoch_ms(TRY_CAST(time AS TIMESTAMP))
                      WHEN regexp_full_match(time, '[0-9]+\.[0-9]{{3}}') THEN TRY_CAST(replace(time, '.', '') AS BIGINT)
                      WHEN abs({sql.try_cast_integer("time")}::HUGEINT - appended_ms) > 604800000
                      THEN {sql.try_cast_integer("time")} // 1000 END AS converted
          FROM (SELECT *, len(lines) AS n_lines, unnest(range(len(lines))) AS number,
                       trim(unnest(lines), ' ') AS trimmed
                FROM (SELECT * EXCLUDE (value), string_split(value, chr(13) || chr(10)) AS lines FROM {sql.LOG_LINES}
                      SEMI JOIN ({QUARANTINE_BAD_MESSAGES_SQL}) USING (topic_partition, msg_offset)))))"""
REPLAY_QUARANTINED_MESSAGES_SQL = f"""
    SELECT topic_partition, msg_offset, appended_ms, value, number AS line, {sql.day("time_ms")} AS dt
    FROM (SELECT *, {sql.try_cast_integer("timestamp")} AS time_ms FROM {sql.split_messages(_REPAIRED_LINES)})
    WHERE len(fields) = 5 AND abs(time_ms::HUGEINT - appended_ms) <= 604800000
    QUALIFY count(*) OVER (PARTITION BY topic_partition, msg_offset) = n_lines"""


def split_and_land_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the sensor stream at the alarm threshold and write each route to its own path as comma-separated lines."""
    workspace = Workspace(spark, data_dir)
    job = SplitLanding(
        spark, workspace.path(NORMAL), workspace.path(HOT), workspace.quarantine
    )
    workspace.drain(job, workspace.stream("readings"))
    normal_df, hot_df = (
        job.tables[route].read().withColumn("route", lit(route))
        for route in (NORMAL, HOT)
    )
    return normal_df.unionByName(hot_df).select("route", "nc_date", "value")


SPLIT_AND_LAND_READINGS_SQL = f"""
    SELECT {sql.ROUTE} AS route, dt AS nc_date, {sql.COMMA_LINE} AS value FROM {sql.PRINTABLE_READINGS}"""


def land_readings_as_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the sensor stream as text records and return them with their file extension."""
    workspace = Workspace(spark, data_dir)
    job = ReadingArchive(spark, workspace.path("archive"), workspace.quarantine)
    workspace.drain(job, workspace.stream("readings"))
    return job.table.read().withColumn("suffix", right("_metadata.file_name", lit(4)))


LAND_READINGS_AS_LOG_FILES_SQL = f"""
    SELECT {sql.RECORD_LINE} AS value, dt, '.log' AS suffix FROM {sql.PRINTABLE_READINGS}"""


def land_readings_by_local_day(
    spark: SparkSession, data_dir: str, zone: str = "Asia/Shanghai"
) -> DataFrame:
    """Ingest typed readings partitioned by local date in ``zone``, regardless of the cluster's time zone."""
    workspace = Workspace(spark, data_dir)
    job = ReadingLanding(
        spark, workspace.path("readings"), workspace.quarantine, zone=zone
    )
    workspace.drain(job, workspace.stream("readings"))
    return job.table.read().drop("arrived_ms")


LAND_READINGS_BY_LOCAL_DAY_SQL = f"""
    WITH dated AS MATERIALIZED {sql.DATED_READINGS}
    SELECT seq, id, timestamp, temperature,
           strftime(timezone('Asia/Shanghai', timezone('UTC', epoch_ms(timestamp))), '%Y%m%d') AS dt
    FROM dated"""


def daily_route_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the sensor stream by route and day, then return each partition's count and min/max temperature."""
    workspace = Workspace(spark, data_dir)
    job = RoutedLanding(spark, workspace.path("readings"), workspace.quarantine)
    workspace.drain(job, workspace.stream("readings"))
    return route_summary(job.table.read())


DAILY_ROUTE_SUMMARY_SQL = f"""
    SELECT {sql.ROUTE} AS route, dt AS nc_date, count(*) AS n_readings,
           min(temperature) FILTER (WHERE isfinite(temperature)) AS min_temperature,
           max(temperature) FILTER (WHERE isfinite(temperature)) AS max_temperature
    FROM {sql.DATED_READINGS} GROUP BY ALL"""


def allowlist_split_and_land(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the sensor stream into one catalog table, routed as hot, normal or blocked (not on the allowlist)."""
    workspace = Workspace(spark, data_dir)
    job = RoutedLanding(
        spark,
        workspace.path("readings"),
        workspace.quarantine,
        allowlist=lambda: workspace.load("filter_id"),
        catalog_name=workspace.catalog_name("readings"),
    )
    workspace.drain(job, workspace.stream("readings"))
    return job.table.read().drop("arrived_ms")


ALLOWLIST_SPLIT_AND_LAND_SQL = f"""
    SELECT seq, id, timestamp, temperature, if({sql.IS_LISTED}, {sql.ROUTE}, 'blocked') AS route, dt AS nc_date
    FROM {sql.DATED_READINGS}"""


def stream_drop_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the sensor stream, ingesting only the first occurrence of each measurement."""
    workspace = Workspace(spark, data_dir)
    job = ReadingDeduplication(spark, workspace.path("measurements"))
    workspace.replay(job, "readings", "seq")
    return job.table.read().drop("arrived_ms", "dt")


STREAM_DROP_RESENDS_SQL = """
    SELECT seq, id, timestamp, temperature FROM readings
    WHERE seq IN (SELECT min(seq) FROM readings GROUP BY id, timestamp, temperature)"""


def repair_time_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write readings partitioned by event date, correcting timestamps that are invalid or in the wrong unit."""
    workspace = Workspace(spark, data_dir)
    table = day_table(
        spark,
        workspace.path("readings"),
        f"{schemas.READINGS}, event_ms BIGINT, repair STRING",
    )
    table.overwrite(repair_time(workspace.load("readings")))
    return table.read().drop("arrived_ms")


REPAIR_TIME_UNITS_SQL = f"""
    SELECT seq, id, timestamp, temperature,
           CAST(CASE repair WHEN 'none' THEN ms WHEN 'seconds' THEN ms * 1000
                            WHEN 'microseconds' THEN thousandth ELSE arrived_ms END AS BIGINT) AS event_ms,
           repair, {sql.day("event_ms")} AS dt
    FROM (SELECT *, timestamp::HUGEINT AS ms, {sql.floor_to("ms", 1000)} // 1000 AS thousandth,
                 CASE WHEN abs(ms - arrived_ms) <= 604800000 THEN 'none'
                      WHEN abs(ms * 1000 - arrived_ms) <= 604800000 THEN 'seconds'
                      WHEN abs(thousandth - arrived_ms) <= 604800000 THEN 'microseconds'
                      ELSE 'arrival' END AS repair
          FROM readings)"""


def _land_reading_lines(
    workspace: Workspace, layout: str, time_token: TimeToken, day_column: str
) -> DataFrame:
    table = text_table(workspace.spark, workspace.path("lines"), day_column)
    job = LineLanding(
        table, workspace.quarantine, time_token=time_token, terminated=False
    )
    workspace.drain(
        job, workspace.stream("reading_lines").filter(col("layout") == layout)
    )
    return table.read()

"""Maintenance plans for ``landed_log``, the text table that a legacy writer populated from the topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from dayfold.functions.instants import DayRange
from dayfold.functions.text import is_single_line, full_match
from dayfold.maintenance.compaction import (
    COMPACT_FILE_ROWS,
    compact,
    count_rows_per_file,
)
from dayfold.maintenance.imports import migrate_reading_lines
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
from dayfold.plans import expected as sql
from dayfold.plans.workspace import Workspace
from dayfold.reports.ingestion import query_daily_line_stats, day_sizes, reconcile
from dayfold.sinks.console import CONSOLE
from dayfold.sinks.folders import PartitionedTable, text_table
from dayfold.sources.dataset import load
from dayfold.streaming.landing import LineLanding

# Default dates for the plans.
QUERIED_DAYS = DayRange("20240224", "20240227")
DAMAGED_DAYS = DayRange("20240226", "20240228")
RETENTION_START_DAY = "20240225"
# When the legacy writer stopped: 21:00 UTC on 28 February 2024.
STOPPED_MS = 1_709_154_000_000


def register_and_query_days(
    spark: SparkSession, data_dir: str, days: DayRange = QUERIED_DAYS
) -> DataFrame:
    """Register partitions missing from the catalog, then query daily statistics for a date range with SQL."""
    workspace = Workspace(spark, data_dir)
    table = text_table(
        spark,
        _create_landed_table(workspace).root,
        catalog_name=workspace.catalog_name("log"),
    )
    register_partitions(table)
    return query_daily_line_stats(spark, table.catalog_name, days)


REGISTER_AND_QUERY_DAYS_SQL = f"""
    SELECT dt, count(*) AS n_lines, count(DISTINCT value) AS n_distinct, sum(strlen(value))::BIGINT AS n_bytes
    FROM {sql.LANDED_LINES} WHERE dt BETWEEN '20240224' AND '20240227' GROUP BY dt"""


def compact_landed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact each partition into the fewest files of up to 100,000 lines, and return its file counts and size."""
    workspace = Workspace(spark, data_dir)
    # Simulate the small files problem: every task writes a few small files to every daily partition.
    fragmented_df = _load_landed_lines(workspace).repartition(
        max(2, spark.sparkContext.defaultParallelism)
    )
    text_table(spark, workspace.path("log"), max_rows_per_file=5_000).commit(
        fragmented_df, arranged=True
    )

    table = text_table(
        spark, workspace.path("log"), max_rows_per_file=COMPACT_FILE_ROWS
    )
    compact(table)
    before_df = (
        _load_landed_lines(workspace)
        .groupBy("dt")
        .agg(count_distinct("file_name").alias("files_before"))
    )
    after_df = (
        count_rows_per_file(table.read(), ["dt"])
        .groupBy("dt")
        .agg(count("*").alias("files_after"))
    )
    return before_df.join(after_df, "dt", "full").join(
        day_sizes(table.read()), "dt", "full"
    )


COMPACT_LANDED_DAYS_SQL = f"""
    SELECT dt, count(DISTINCT file_name) AS files_before, (count(*) + 99999) // 100000 AS files_after,
           count(*) AS n_lines, sum(strlen(value))::BIGINT AS n_bytes
    FROM {sql.LANDED_LINES} GROUP BY dt"""


def refile_misplaced_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move each line to its event date partition, print a summary of the moves, and return the table."""
    table = _create_landed_table(Workspace(spark, data_dir))
    CONSOLE.show(refile(table), "moved")
    return table.read()


REFILE_MISPLACED_LINES_SQL = f"""
    SELECT value, coalesce({sql.day("time_ms")}, dt) AS dt
    FROM (SELECT *, {sql.try_cast_integer("split_part(value, ' ', 1)")} AS time_ms FROM {sql.LANDED_LINES})"""


def rebuild_days_from_topic(
    spark: SparkSession, data_dir: str, days: DayRange = DAMAGED_DAYS
) -> DataFrame:
    """Overwrite a range of corrupted partitions by re-ingesting them from the topic, and return the table."""
    workspace = Workspace(spark, data_dir)
    table = _create_landed_table(workspace)
    rebuild_partitions(table, workspace.load("log_messages"), days)
    return table.read()


REBUILD_DAYS_FROM_TOPIC_SQL = f"""
    SELECT value, dt FROM {sql.LANDED_LINES} WHERE dt NOT BETWEEN '20240226' AND '20240228'
    UNION ALL SELECT value, own_day FROM {sql.VALID_LOG_LINES} WHERE own_day BETWEEN '20240226' AND '20240228'"""


def catch_up_without_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill only the topic lines missing from the table, and return the table."""
    workspace = Workspace(spark, data_dir)
    table = _create_landed_table(workspace)
    catch_up(table, workspace.load("log_messages"))
    return table.read()


CATCH_UP_WITHOUT_CHECKPOINT_SQL = f"""
    WITH lacking AS (SELECT value FROM {sql.VALID_LOG_LINES} EXCEPT ALL SELECT value FROM {sql.LANDED_LINES})
    SELECT value, dt FROM {sql.LANDED_LINES} UNION ALL SELECT value, own_day FROM {sql.dated_lines("lacking")}"""


def take_over_consumer_group(
    spark: SparkSession, data_dir: str, stopped_ms: int = STOPPED_MS
) -> DataFrame:
    """Resume ingestion from the offsets where the legacy writer stopped, and return the table."""
    workspace = Workspace(spark, data_dir)
    consumed_df = workspace.load("log_messages").filter(col("appended_ms") < stopped_ms)
    committed_offsets = dict(
        consumed_df.groupBy("topic_partition").agg(F.max("msg_offset") + 1).collect()
    )
    table = _create_landed_table(workspace)
    workspace.drain(
        LineLanding(table, workspace.quarantine, committed=committed_offsets),
        workspace.stream("log_messages"),
    )
    return table.read()


TAKE_OVER_CONSUMER_GROUP_SQL = f"""
    SELECT value, dt FROM {sql.LANDED_LINES}
    UNION ALL
    SELECT value, own_day FROM {sql.VALID_LOG_LINES} LEFT JOIN (
        SELECT topic_partition, max(msg_offset) AS consumed FROM log_messages
        WHERE appended_ms < {STOPPED_MS} GROUP BY ALL) USING (topic_partition)
    WHERE coalesce(msg_offset > consumed, true)"""


def expire_old_days(
    spark: SparkSession, data_dir: str, keep_from: str = RETENTION_START_DAY
) -> DataFrame:
    """Move partitions before ``keep_from`` to a compressed archive, and return each day's storage tier and size."""
    workspace = Workspace(spark, data_dir)
    table = _create_landed_table(workspace, catalog_name=workspace.catalog_name("log"))
    archive = build_archive_table(spark, workspace.path("archive"))
    archive_expired_partitions(table, archive, keep_from)
    live_df = day_sizes(table.read()).withColumn("tier", lit("live"))
    archived_df = day_sizes(archive.read()).withColumn("tier", lit("archive"))
    return live_df.unionByName(archived_df).select("dt", "tier", "n_lines", "n_bytes")


EXPIRE_OLD_DAYS_SQL = f"""
    SELECT dt, if(dt < '20240225', 'archive', 'live') AS tier, count(*) AS n_lines,
           sum(strlen(value))::BIGINT AS n_bytes
    FROM {sql.LANDED_LINES} GROUP BY dt"""


def reconcile_topic_with_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the table against the topic, counting missing, surplus and wrongly partitioned lines per day."""
    return reconcile(
        load(spark, data_dir, "log_messages"), load(spark, data_dir, "landed_log")
    )


RECONCILE_TOPIC_WITH_WAREHOUSE_SQL = f"""
    WITH sent AS (SELECT own_day, value, count(*) AS copies FROM {sql.VALID_LOG_LINES} GROUP BY ALL),
    stored AS (
        SELECT own_day, value, count(*) AS copies, {sql.count_where("dt <> own_day")} AS misfiled
        FROM {sql.dated_lines(sql.strip_terminator("landed_log"))} GROUP BY ALL)
    SELECT own_day AS dt, sum(t)::BIGINT AS n_topic, sum(w)::BIGINT AS n_landed,
           sum(greatest(t - w, 0))::BIGINT AS n_missing, sum(greatest(w - t, 0))::BIGINT AS n_surplus,
           coalesce(sum(misfiled), 0)::BIGINT AS n_misfiled
    FROM (SELECT own_day, coalesce(sent.copies, 0) AS t, coalesce(stored.copies, 0) AS w, misfiled
          FROM sent FULL JOIN stored USING (own_day, value))
    GROUP BY own_day"""


def migrate_reading_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate legacy text files of readings, in all three formats, to one typed table partitioned by day."""
    workspace = Workspace(spark, data_dir)
    return migrate_reading_lines(
        workspace.load("reading_lines"),
        workspace.path("readings"),
        workspace.quarantine,
    ).read()


MIGRATE_READING_FILES_SQL = rf"""
    WITH split AS (
        SELECT layout, CASE layout
            WHEN 'comma' THEN string_split(value, ',')
            WHEN 'spaced' THEN string_split(value, ' ')
            WHEN 'record' THEN string_split(regexp_extract(value, '^SensorReading\((.*)\)$', 1), ',') END AS fields
        FROM reading_lines WHERE {sql.is_one_line("value")}
    ), texts AS (
        SELECT layout, fields[1] AS id, {sql.try_cast_integer("fields[if(layout = 'comma', 3, 2)]")} AS timestamp,
               fields[if(layout = 'comma', 2, 3)] AS degrees
        FROM split WHERE len(fields) = 3
    )
    SELECT layout, nullif(id, 'null') AS id, timestamp, TRY_CAST(degrees AS DOUBLE) AS temperature,
           {sql.day("timestamp")} AS dt
    FROM texts
    WHERE timestamp {sql.VALID_TIME_RANGE} AND regexp_full_match(degrees, 'null|NaN|-?Infinity|-?[0-9]+\.[0-9]+(E-?[0-9]+)?')"""


def _load_landed_lines(workspace: Workspace) -> DataFrame:
    """Load the rows of ``landed_log`` with a single-line value and an eight-digit partition date."""
    return workspace.load("landed_log").filter(
        is_single_line(col("value")) & full_match(col("dt"), "[0-9]{8}")
    )


def _create_landed_table(
    workspace: Workspace, catalog_name: str | None = None
) -> PartitionedTable:
    """Create a working copy of ``landed_log`` as a partitioned text table."""
    table = text_table(
        workspace.spark, workspace.path("log"), catalog_name=catalog_name
    )
    table.commit(_load_landed_lines(workspace))
    return table

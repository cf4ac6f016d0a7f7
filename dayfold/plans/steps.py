"""Plans that run a single step of the ingestion jobs in isolation, to inspect its effect on a dataset.

They write no output and, unlike the ingestion jobs, retain rows that would be quarantined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from dayfold.functions.instants import day_of
from dayfold.functions.layouts import COMMA, RECORD
from dayfold.operators.allowlist import allowed
from dayfold.operators.lines import validate_lines
from dayfold.operators.readings import with_route
from dayfold.plans import expected as sql
from dayfold.sinks.console import route_lines
from dayfold.sources.dataset import load


def threshold_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the route assigned to each reading."""
    return with_route(load(spark, data_dir, "readings")).select("seq", "route")


THRESHOLD_SPLIT_SQL = f"SELECT seq, {sql.ROUTE} AS route FROM readings"


def allowlist_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings from allowlisted sensors."""
    return allowed(
        load(spark, data_dir, "readings").select("seq", "id"),
        load(spark, data_dir, "filter_id"),
    )


ALLOWLIST_FILTER_SQL = f"SELECT seq, id FROM readings WHERE {sql.IS_LISTED}"


def delimited_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each reading as a comma-delimited line."""
    return load(spark, data_dir, "readings").select(COMMA.render().alias("value"))


DELIMITED_LINES_SQL = f"SELECT {sql.COMMA_LINE} AS value FROM readings"


def record_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each reading using the ``RECORD`` layout."""
    return load(spark, data_dir, "readings").select(RECORD.render().alias("value"))


RECORD_LINES_SQL = f"SELECT {sql.RECORD_LINE} AS value FROM readings"


def labelled_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each reading for console output, prefixed with its route label."""
    return route_lines(load(spark, data_dir, "readings"))


LABELLED_LINES_SQL = f"SELECT if({sql.IS_HOT}, '侧流> ', '主流> ') || {sql.COMMA_LINE} AS value FROM readings"


def day_from_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the UTC date of each reading, or null if it has no valid timestamp."""
    return load(spark, data_dir, "readings").select(
        "seq", day_of(col("timestamp")).alias("dt")
    )


DAY_FROM_EPOCH_SQL = f"SELECT seq, {sql.day('timestamp')} AS dt FROM readings"


def day_from_first_token(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each log line with the UTC date parsed from its first token (null if not a valid timestamp)."""
    return validate_lines(load(spark, data_dir, "log_messages")).select(
        col("line").alias("value"), "dt"
    )


DAY_FROM_FIRST_TOKEN_SQL = f"""
    SELECT value, {sql.day("time_ms")} AS dt
    FROM (SELECT value, {sql.try_cast_integer("split_part(value, ' ', 1)")} AS time_ms FROM {sql.LOG_LINES})"""

"""Reports on ingestion completeness and latency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    lit,
    min_by,
    octet_length,
    when,
    xxhash64,
)

from dayfold.functions.instants import (
    DAY_MS,
    HOUR_MS,
    DayRange,
    format_epoch_day,
    floor_div,
    floor_to,
)
from dayfold.operators.lines import filter_valid_lines
from dayfold.operators.neighbours import with_nearest_non_null
from dayfold.operators.ranks import exact_percentiles, top_per_group
from dayfold.operators.readings import (
    BAD_TEMPERATURE,
    MEASUREMENT_COLUMNS,
    UNDATED,
    passes_check,
)
from dayfold.operators.records import POSITION_COLUMNS
from dayfold.operators.rows import sum_by_key


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Find missing offset ranges per partition, with the append times of the messages before and after each gap."""
    offset = col("msg_offset")
    previous_cols = {"lower_offset": offset, "before_ms": col("appended_ms")}
    positions = messages.select("topic_partition", "msg_offset", "appended_ms")
    return (
        with_nearest_non_null(
            positions, ["topic_partition"], ["msg_offset"], before=previous_cols
        )
        .withColumn("first_missing", col("lower_offset") + 1)
        .filter(col("first_missing") < offset)
        .select(
            "topic_partition",
            "first_missing",
            (offset - 1).alias("last_missing"),
            (offset - col("first_missing")).alias("n_missing"),
            "before_ms",
            col("appended_ms").alias("after_ms"),
        )
    )


def lag_by_hour(messages: DataFrame) -> DataFrame:
    """Compute the exact median, p99 and maximum lag from event time to append time per partition and hour."""
    lags = filter_valid_lines(messages).select(
        "topic_partition",
        floor_to(col("appended_ms"), HOUR_MS).alias("hour_ms"),
        (col("appended_ms") - col("time_ms")).alias("lag_ms"),
    )
    percentiles = {"median_lag_ms": 50, "p99_lag_ms": 99, "max_lag_ms": 100}
    report = exact_percentiles(
        lags, ["topic_partition", "hour_ms"], "lag_ms", percentiles
    )
    return report.withColumnRenamed("n_rows", "n_messages")


def reconcile(messages: DataFrame, landed: DataFrame) -> DataFrame:
    """Count lines that are missing, surplus or in the wrong ``dt`` partition, per event date.

    Both sides are counted per distinct line in one aggregation, because a join would fan out on duplicates.
    """
    source = filter_valid_lines(messages).select("dt", "value", lit(1).alias("n_topic"))
    target = filter_valid_lines(landed.withColumnRenamed("dt", "folder")).select(
        "dt",
        "value",
        lit(1).alias("n_landed"),
        (col("folder") != col("dt")).cast("int").alias("n_misfiled"),
    )
    count_diff = col("n_topic") - col("n_landed")
    line_counts = sum_by_key(
        source.unionByName(target, allowMissingColumns=True), ["dt", "value"]
    ).select(
        "dt",
        "n_topic",
        "n_landed",
        greatest(count_diff, lit(0)).alias("n_missing"),
        greatest(-count_diff, lit(0)).alias("n_surplus"),
        "n_misfiled",
    )
    return sum_by_key(line_counts, ["dt"])


def reading_quality(readings: DataFrame, late_threshold_ms: int = HOUR_MS) -> DataFrame:
    """Count incomplete, undated, late, future-dated and duplicate readings per UTC arrival date."""
    timestamp = col("timestamp")
    arrived_ms = col("arrived_ms")
    valid_event_ms = when(passes_check(UNDATED), timestamp)
    readings_with_day = readings.withColumn("day", floor_div(arrived_ms, DAY_MS))
    quality_counts = readings_with_day.groupBy("day").agg(
        count("*").alias("n_readings"),
        count_if(col("id").isNull() | (col("id") == "")).alias("n_no_id"),
        count_if(valid_event_ms.isNull()).alias("n_undated"),
        count_if(~passes_check(BAD_TEMPERATURE)).alias("n_bad_temperature"),
        count_if(arrived_ms > valid_event_ms + late_threshold_ms).alias("n_late"),
        count_if(valid_event_ms > arrived_ms).alias("n_ahead"),
    )
    # Every occurrence of a measurement after the first is a duplicate. Counting first occurrences avoids a window.
    first_seen_counts = (
        readings_with_day.groupBy(*MEASUREMENT_COLUMNS)
        .agg(min_by("day", "seq").alias("day"))
        .groupBy("day")
        .count()
    )
    return sum_by_key(
        quality_counts.unionByName(first_seen_counts, allowMissingColumns=True), ["day"]
    ).select(
        format_epoch_day(col("day")).alias("arrival_day"),
        *quality_counts.columns[1:],
        (col("n_readings") - col("count")).alias("n_resent"),
    )


def daily_sample(
    messages: DataFrame, sample_size: int = 100, seed: int = 0
) -> DataFrame:
    """Return a uniform sample of ``sample_size`` valid messages per day.

    Selects the smallest hashes of topic partition and offset, so row order and partitioning do not affect the result.
    """
    lines = filter_valid_lines(messages).select(*POSITION_COLUMNS, "dt", "value")
    return top_per_group(
        lines,
        ["dt"],
        [xxhash64(lit(seed), *POSITION_COLUMNS), *POSITION_COLUMNS],
        sample_size,
    ).drop("place")


def day_sizes(lines: DataFrame) -> DataFrame:
    """Count lines and UTF-8 bytes, excluding line terminators, per ``dt`` partition of a text table."""
    return lines.groupBy("dt").agg(
        count("*").alias("n_lines"), F.sum(octet_length("value")).alias("n_bytes")
    )


def query_daily_line_stats(
    spark: SparkSession, table: str, day_range: DayRange
) -> DataFrame:
    """Count lines, distinct lines and bytes per day in a catalog text table, pruning partitions to ``day_range``."""
    return spark.sql(
        """
        SELECT dt, count(*) AS n_lines, count(DISTINCT value) AS n_distinct, sum(octet_length(value)) AS n_bytes
        FROM IDENTIFIER(:table)
        WHERE (:first_day IS NULL OR dt >= :first_day) AND (:last_day IS NULL OR dt <= :last_day)
        GROUP BY dt
        """,
        {"table": table, "first_day": day_range.first, "last_day": day_range.last},
    )

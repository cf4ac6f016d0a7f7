"""Filter, route, repair and parse sensor readings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    max_by,
    nullif,
    struct,
    try_multiply,
    when,
)

from dayfold.functions.instants import (
    WEEK_MS,
    day_of,
    floor_div,
    is_valid_timestamp,
    is_within,
)
from dayfold.functions.layouts import LAYOUTS
from dayfold.functions.temperatures import (
    ALARM_THRESHOLD,
    HOT,
    NORMAL,
    is_finite,
    is_hot,
    classify_temperature,
)
from dayfold.functions.text import NULL_TEXT, is_single_line, full_match, parse_integer
from dayfold.operators.rows import REASON_COLUMN, with_column_no_pushdown

# Validation checks, named by their rejection reason. Each job selects the checks it needs.
NO_ID = "no_id"
LINE_BREAK = "line_break"
BAD_TEMPERATURE = "bad_temperature"
UNDATED = "undated"
COMPLETENESS_CHECKS = (NO_ID, BAD_TEMPERATURE, UNDATED)

# Deduplication key: readings that match on these columns are the same measurement.
MEASUREMENT_COLUMNS = ("id", "timestamp", "temperature")

# Measurement range of a working sensor.
MIN_TEMPERATURE = -100.0
MAX_TEMPERATURE = 200.0

_DOUBLE_PATTERN = r"NaN|-?Infinity|-?[0-9]+\.[0-9]+(?:E-?[0-9]+)?"


def passes_check(check: str) -> Column:
    """Return whether a reading passes the given validation check."""
    predicates = {
        NO_ID: lambda: col("id").isNotNull(),
        LINE_BREAK: lambda: col("id").isNull() | is_single_line(col("id")),
        BAD_TEMPERATURE: lambda: is_finite(col("temperature")),
        UNDATED: lambda: is_valid_timestamp(col("timestamp")),
    }
    return predicates[check]()


def validate_readings(readings: DataFrame, *checks: str) -> DataFrame:
    """Add each reading's first failed check as its rejection reason."""
    return readings.withColumn(
        REASON_COLUMN,
        coalesce(*[when(~passes_check(check), check) for check in checks]),
    )


def filter_valid_readings(readings: DataFrame, *checks: str) -> DataFrame:
    """Return the readings that pass all ``checks``, using filters that can be pushed down to a Parquet scan."""
    for check in checks:
        readings = readings.filter(passes_check(check))
    return readings


def filter_complete_readings(readings: DataFrame) -> DataFrame:
    """Return the readings with an ID, a finite temperature and a valid timestamp."""
    return filter_valid_readings(readings, *COMPLETENESS_CHECKS)


def has_plausible_temperature() -> Column:
    temperature = col("temperature")
    return temperature.isNotNull() & temperature.between(
        MIN_TEMPERATURE, MAX_TEMPERATURE
    )


def has_plausible_time() -> Column:
    return is_within(col("timestamp"), col("arrived_ms"), WEEK_MS)


def filter_plausible_readings(readings: DataFrame) -> DataFrame:
    """Return readings fit for training: with an ID, an in-range temperature and a time within a week of arrival."""
    return readings.filter(
        passes_check(NO_ID) & has_plausible_temperature() & has_plausible_time()
    )


def with_route(readings: DataFrame, threshold: float = ALARM_THRESHOLD) -> DataFrame:
    """Add ``route``: ``hot`` above the threshold, else ``normal``."""
    return readings.withColumn(
        "route", classify_temperature(col("temperature"), threshold)
    )


def split_by_route(
    readings: DataFrame, threshold: float = ALARM_THRESHOLD
) -> dict[str, DataFrame]:
    """Split readings into normal and hot. Each reading appears unchanged in exactly one output."""
    above_threshold = is_hot(col("temperature"), threshold)
    return {
        NORMAL: readings.filter(~above_threshold),
        HOT: readings.filter(above_threshold),
    }


def get_latest_per_sensor(readings: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Return each sensor's latest row by ``order_cols``. Partial aggregation reduces skew before the shuffle."""
    value_cols = [
        name for name in readings.columns if name != "id" and name not in order_cols
    ]
    if len(order_cols) == 1:
        # Scalar columns allow hash aggregation, whereas a struct would force sort aggregation.
        latest_aggs = [
            F.max(order_cols[0]).alias(order_cols[0]),
            *[max_by(name, order_cols[0]).alias(name) for name in value_cols],
        ]
        return readings.groupBy("id").agg(*latest_aggs)
    return (
        readings.groupBy("id")
        .agg(F.max(struct(*order_cols, *value_cols)).alias("latest"))
        .select("id", "latest.*")
    )


def repair_time(readings: DataFrame) -> DataFrame:
    """Add the corrected event time ``event_ms``, its UTC date ``dt`` and the ``repair`` applied.

    The timestamp is interpreted as milliseconds, seconds, then microseconds, and the first result within a
    week of the arrival time is used. If none qualifies, the arrival time is the fallback.
    """
    timestamp = col("timestamp")
    arrived_ms = col("arrived_ms")
    candidates = {
        "none": timestamp,
        "seconds": try_multiply(timestamp, lit(1000)),
        "microseconds": floor_div(timestamp, 1000),
    }
    is_plausible = {
        repair: is_within(ms, arrived_ms, WEEK_MS) for repair, ms in candidates.items()
    }
    return readings.withColumns(
        {
            "event_ms": coalesce(
                *[when(is_plausible[name], ms) for name, ms in candidates.items()],
                arrived_ms,
            ),
            "repair": coalesce(
                *[when(is_plausible[name], name) for name in candidates], lit("arrival")
            ),
        }
    ).withColumn("dt", day_of(col("event_ms")))


def parse_reading_lines(lines: DataFrame) -> DataFrame:
    """Parse each ``value`` by its ``layout`` into ``id``, ``timestamp`` and ``temperature``.

    The literal ``null`` parses as null. Lines that are malformed or lack a valid timestamp get a rejection reason.
    """
    layout = col("layout")
    split_expr = coalesce(
        *[
            when(layout == name, spec.split(col("value")))
            for name, spec in LAYOUTS.items()
        ]
    )
    raw_fields = col("_texts")
    raw_temperature = raw_fields["temperature"]
    reason = (
        when(~layout.isin(*LAYOUTS), "unknown_layout")
        .when(raw_fields.isNull(), "bad_syntax")
        .when(~passes_check(UNDATED), UNDATED)
        .when(
            col("temperature").isNull() & (raw_temperature != NULL_TEXT),
            BAD_TEMPERATURE,
        )
    )
    parsed = with_column_no_pushdown(lines, "_texts", split_expr).withColumns(
        {
            "id": nullif(raw_fields["id"], lit(NULL_TEXT)),
            "timestamp": parse_integer(raw_fields["timestamp"]),
            "temperature": when(
                full_match(raw_temperature, _DOUBLE_PATTERN),
                raw_temperature.try_cast("double"),
            ),
        }
    )
    return with_column_no_pushdown(parsed, REASON_COLUMN, reason).drop("_texts")

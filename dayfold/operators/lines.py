"""Extract and validate the timestamp token of text lines without parsing their other content."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from dayfold.functions.instants import UTC, day_of, is_valid_timestamp
from dayfold.functions.text import (
    is_integer,
    is_single_line,
    parse_integer,
    get_token,
    strip_terminator,
)
from dayfold.operators.rows import REASON_COLUMN, with_column_no_pushdown


@dataclass(frozen=True)
class TimeToken:
    """The location of a line's timestamp: the token at zero-based index ``position``."""

    separator: str = " "
    position: int = 0


FIRST_TOKEN = TimeToken(" ", 0)
SECOND_TOKEN = TimeToken(" ", 1)
THIRD_COMMA_FIELD = TimeToken(",", 2)


def with_line_day(
    lines: DataFrame,
    time_token: TimeToken = FIRST_TOKEN,
    zone: str = UTC,
    line_col: str = "value",
) -> DataFrame:
    """Add the line's timestamp ``time_ms`` and its date ``dt``, which is null without a valid timestamp."""
    time_ms = parse_integer(
        get_token(col(line_col), time_token.separator, time_token.position)
    )
    return with_column_no_pushdown(lines, "time_ms", time_ms).withColumn(
        "dt", day_of(col("time_ms"), zone)
    )


def validate_lines(
    df: DataFrame,
    time_token: TimeToken = FIRST_TOKEN,
    zone: str = UTC,
    *,
    terminated: bool = True,
) -> DataFrame:
    """Derive ``line``, ``time_ms`` and ``dt`` from ``value``, and add a rejection reason to invalid rows.

    If ``terminated`` is true, values are treated as messages and one optional trailing CRLF is stripped.
    """
    value, line = col("value"), col("line")
    lines = df.withColumn("line", strip_terminator(value) if terminated else value)
    reason = (
        when(line.isNull(), "no_value")
        .when(~is_single_line(line), "line_break")
        .when(is_valid_timestamp(col("time_ms")), None)
        .when(
            is_integer(get_token(line, time_token.separator, time_token.position)),
            "time_out_of_range",
        )
        .otherwise("bad_time")
    )
    return with_line_day(lines, time_token, zone, "line").withColumn(
        REASON_COLUMN, reason
    )


def filter_valid_lines(messages: DataFrame, zone: str = UTC) -> DataFrame:
    """Return the messages valid for ingestion, with the stripped line as ``value``, plus ``time_ms`` and ``dt``."""
    return (
        validate_lines(messages, zone=zone)
        .filter(is_valid_timestamp(col("time_ms")) & is_single_line(col("line")))
        .withColumn("value", col("line"))
        .drop("line", REASON_COLUMN)
    )

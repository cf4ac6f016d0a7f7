"""Repair and replay quarantined log messages that can be fixed unambiguously."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    col,
    concat,
    length,
    lit,
    posexplode,
    replace,
    split,
    substr,
    translate,
    trim,
    unix_millis,
    when,
)

from dayfold.functions.instants import WEEK_MS, day_of, floor_div, is_within
from dayfold.functions.text import (
    LINE_TERMINATOR,
    full_match,
    parse_integer,
    get_token,
    strip_terminator,
)
from dayfold.operators.bloom import prefilter_history
from dayfold.operators.records import POSITION_COLUMNS, validate_ad_events
from dayfold.operators.rows import filter_accepted, collect_distinct_days
from dayfold.sinks.folders import PartitionedTable
from dayfold.sinks.quarantine import Quarantine
from dayfold.storage import checkpoint_reliably

_ISO_TIMESTAMP_PATTERN = (
    r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{3})?Z"
)
_DECIMAL_SECONDS_PATTERN = r"[0-9]+\.[0-9]{3}"


def repair_messages(messages: DataFrame) -> DataFrame:
    """Return the records recovered from malformed messages, keyed by position and ``line``, with ``dt``.

    Splits multi-line messages, trims padding, replaces tabs with spaces in lines that have no spaces, and converts
    ISO, decimal-second and microsecond timestamps to milliseconds. A message is repaired only if all of its lines
    become valid records with timestamps within a week of its append time.
    """
    lines = split(strip_terminator(col("value")), LINE_TERMINATOR)
    text = col("value")
    candidates = (
        messages.withColumn("n_lines", array_size(lines))
        .select(
            *POSITION_COLUMNS,
            "appended_ms",
            "n_lines",
            posexplode(lines).alias("line", "value"),
        )
        .withColumn("value", trim(text))
        .withColumn(
            "value",
            when(text.contains(" "), text).otherwise(translate(text, "\t", " ")),
        )
        .withColumn("value", _normalise_timestamp(text))
    )
    records = filter_accepted(validate_ad_events(candidates)).filter(
        _is_plausible_timestamp(col("time_ms"))
    )
    fully_repaired = (
        records.groupBy(*POSITION_COLUMNS, "n_lines")
        .count()
        .filter(col("count") == col("n_lines"))
    )
    return records.join(
        fully_repaired.select(*POSITION_COLUMNS), list(POSITION_COLUMNS), "left_semi"
    ).select(
        *POSITION_COLUMNS,
        "appended_ms",
        "value",
        "line",
        day_of(col("time_ms")).alias("dt"),
    )


def replay_repaired_messages(
    quarantine: Quarantine, table: PartitionedTable
) -> DataFrame:
    """Move repairable messages from the quarantine to the accepted table and return the repaired records.

    The table is written first, skipping positions it already contains, so an interrupted run is safe to retry.
    Only quarantine files that contain a repaired message are rewritten.
    """
    quarantined = quarantine.table.snapshot()
    repaired = checkpoint_reliably(repair_messages(quarantined.rows))
    if days := collect_distinct_days(repaired, "dt"):
        existing = prefilter_history(
            table.snapshot_of_days(days).rows.select(*POSITION_COLUMNS),
            repaired,
            POSITION_COLUMNS,
        )
        table.commit(repaired.join(existing, list(POSITION_COLUMNS), "left_anti"))
        positions = repaired.select(*POSITION_COLUMNS)
        affected = quarantine.table.files_of(
            quarantined.located().join(positions, list(POSITION_COLUMNS), "left_semi")
        )
        quarantine.table.commit(
            affected.rows.join(positions, list(POSITION_COLUMNS), "left_anti"),
            replacing=affected,
        )
    return repaired


def _normalise_timestamp(line: Column) -> Column:
    raw_time = get_token(line, " ", 0)
    time_ms = (
        when(
            full_match(raw_time, _ISO_TIMESTAMP_PATTERN),
            unix_millis(raw_time.try_cast("timestamp")),
        )
        .when(
            full_match(raw_time, _DECIMAL_SECONDS_PATTERN),
            parse_integer(replace(raw_time, lit("."))),
        )
        .when(
            ~_is_plausible_timestamp(parse_integer(raw_time)),
            floor_div(parse_integer(raw_time), 1000),
        )
    )
    rest = substr(line, length(raw_time) + 1)
    return when(
        _is_plausible_timestamp(time_ms), concat(time_ms.cast("string"), rest)
    ).otherwise(line)


def _is_plausible_timestamp(time_ms: Column) -> Column:
    return is_within(time_ms, col("appended_ms"), WEEK_MS)

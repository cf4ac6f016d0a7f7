"""Parse log topic messages into records, and records into ad events."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    get,
    lit,
    map_from_arrays,
    when,
)

from dayfold.functions.instants import day_of, is_valid_timestamp
from dayfold.functions.records import LOG_FORMAT, RecordFormat
from dayfold.functions.search import literal_array
from dayfold.functions.text import is_integer, parse_integer, strip_terminator
from dayfold.operators.rows import REASON_COLUMN, with_column_no_pushdown

# Ad event schema and action codes.
AD_FORMAT = RecordFormat(columns=("time", "ad", "slot", "client", "action"))
VIEW = "1"
CLICK = "2"
PURCHASE = "3"

# The columns that uniquely identify a message.
POSITION_COLUMNS = ("topic_partition", "msg_offset")

FIELDS_COLUMN = "fields"


def filter_from_offsets(
    messages: DataFrame, start_offsets: Mapping[int, int]
) -> DataFrame:
    """Return the messages at or after their partition's start offset. Unlisted partitions are kept in full."""
    offset_map = map_from_arrays(
        *(
            literal_array(items, "bigint")
            for items in (start_offsets, start_offsets.values())
        )
    )
    return messages.filter(
        coalesce(col("msg_offset") >= offset_map[col("topic_partition")], lit(True))
    )


def validate_records(
    messages: DataFrame, record_format: RecordFormat = LOG_FORMAT
) -> DataFrame:
    """Split each message's ``value`` into raw ``fields`` and add a rejection reason to malformed records."""
    stripped = messages.withColumn("_text", strip_terminator(col("value")))
    actual_count = array_size(FIELDS_COLUMN)
    expected_count = len(record_format.columns)
    reason = (
        when(col("value").isNull(), "no_value")
        .when(col("_text") == "", "empty")
        .when(col(FIELDS_COLUMN).isNull(), "bad_syntax")
        .when(actual_count < expected_count, "too_few_fields")
        .when(actual_count > expected_count, "too_many_fields")
    )
    parsed = with_column_no_pushdown(
        stripped, FIELDS_COLUMN, record_format.split(col("_text"))
    )
    return parsed.withColumn(REASON_COLUMN, reason).drop("_text")


def record_columns(record_format: RecordFormat = LOG_FORMAT) -> dict[str, Column]:
    """Map each column name to an expression that extracts its value from a validated message's ``fields``."""
    return {
        name: record_format.content(get(FIELDS_COLUMN, index))
        for index, name in enumerate(record_format.columns)
    }


def select_valid_records(
    validated: DataFrame, record_format: RecordFormat = LOG_FORMAT
) -> DataFrame:
    """Return the records that passed ``validate_records``, with one string column per field."""
    valid_records = validated.filter(col(REASON_COLUMN).isNull())
    return valid_records.select(
        *[column.alias(name) for name, column in record_columns(record_format).items()]
    )


def parse_records(
    messages: DataFrame, record_format: RecordFormat = LOG_FORMAT
) -> DataFrame:
    """Parse messages into string columns, dropping malformed records."""
    return select_valid_records(
        validate_records(messages, record_format), record_format
    )


def validate_ad_events(messages: DataFrame) -> DataFrame:
    """Add ``time_ms``, ``ad``, ``slot``, ``client``, ``action`` and a rejection reason for bad records or times."""
    field_exprs = record_columns(AD_FORMAT)
    raw_time = field_exprs.pop("time")
    is_valid_record = col(REASON_COLUMN).isNull()
    reason = (
        when(is_valid_timestamp(col("time_ms")), None)
        .when(~is_valid_record, col(REASON_COLUMN))
        .when(is_integer(raw_time), "time_out_of_range")
        .otherwise("bad_time")
    )
    validated = validate_records(messages, AD_FORMAT)
    timestamped = with_column_no_pushdown(
        validated, "time_ms", when(is_valid_record, parse_integer(raw_time))
    )
    return timestamped.withColumns({**field_exprs, REASON_COLUMN: reason}).drop(
        FIELDS_COLUMN
    )


def parse_ad_events(messages: DataFrame) -> DataFrame:
    """Return the ad events with a valid timestamp, including their partition, offset and UTC date ``dt``."""
    return (
        validate_ad_events(messages)
        .filter(is_valid_timestamp(col("time_ms")))
        .withColumn("dt", day_of(col("time_ms")))
        .drop("value", REASON_COLUMN)
    )


def parse_client_events(messages: DataFrame) -> DataFrame:
    """Return the ad events with a non-empty ``client``."""
    return parse_ad_events(messages).filter(col("client") != "")

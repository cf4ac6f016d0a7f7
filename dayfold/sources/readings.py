"""Column mapping from any table or stream to the sensor readings schema."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_millis
from pyspark.sql.types import DateType, TimestampNTZType, TimestampType

from dayfold.functions.instants import timestamp_ntz_to_ms


@dataclass(frozen=True)
class ReadingColumns:
    """Maps each field of a reading to a source column or SQL expression.

    Time fields accept epoch milliseconds, timestamps or dates; values without a time zone are treated as
    UTC. The arrival time defaults to the batch start time.
    """

    seq: Column | str = "seq"
    id: Column | str = "id"
    timestamp: Column | str = "timestamp"
    temperature: Column | str = "temperature"
    arrived_ms: Column | str = "current_timestamp()"


def as_readings(df: DataFrame, columns: ReadingColumns) -> DataFrame:
    """Convert each row to a reading. Nulls are preserved and no rows are dropped."""
    exprs = {
        "seq": _column(columns.seq).cast("bigint"),
        "id": _column(columns.id).cast("string"),
        "timestamp": _epoch_ms(df, _column(columns.timestamp)),
        "temperature": _column(columns.temperature).cast("double"),
        "arrived_ms": _epoch_ms(df, _column(columns.arrived_ms)),
    }
    return df.select(*[expr.alias(name) for name, expr in exprs.items()])


def _column(source: Column | str) -> Column:
    return F.expr(source) if isinstance(source, str) else source


def _epoch_ms(df: DataFrame, time_col: Column) -> Column:
    data_type = df.select(time_col).schema[0].dataType
    if isinstance(data_type, TimestampType):
        return unix_millis(time_col)
    if isinstance(data_type, (TimestampNTZType, DateType)):
        return timestamp_ntz_to_ms(time_col.cast("timestamp_ntz"))
    return time_col.cast("bigint")

"""Timestamp arithmetic. Timestamps are epoch milliseconds throughout the library.

Nothing here depends on the session or system time zone.
"""

from __future__ import annotations

import re
import time
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    date_from_unix_date,
    expr,
    floor,
    from_utc_timestamp,
    lit,
    make_date,
    pmod,
    substring,
    timestamp_millis,
    try_subtract,
    unix_date,
    unix_millis,
    when,
)

MINUTE_MS = 60_000
HOUR_MS = 3_600_000
DAY_MS = 86_400_000
WEEK_MS = 7 * DAY_MS

# The first and last millisecond of the UTC years 1900-9999. Timestamps outside this range have no day partition.
MIN_TIMESTAMP_MS = -2_208_988_800_000
MAX_TIMESTAMP_MS = 253_402_300_799_999

UTC = "UTC"


def now_ms() -> int:
    return time.time_ns() // 1_000_000


def validate_day(day: str) -> str:
    """Check that a day is in ``yyyyMMdd`` format. Days compare as strings, so other formats select the wrong partitions."""
    if not re.fullmatch("[0-9]{8}", day):
        raise ValueError(f"expected a day as yyyyMMdd, got {day!r}")
    return day


@dataclass(frozen=True)
class DayRange:
    """An inclusive range of ``yyyyMMdd`` days from ``first`` to ``last``. ``None`` leaves that side unbounded."""

    first: str | None = None
    last: str | None = None

    def __post_init__(self) -> None:
        bounds = [
            validate_day(bound)
            for bound in (self.first, self.last)
            if bound is not None
        ]
        if bounds != sorted(bounds):
            raise ValueError(f"{self.first} comes after {self.last}")

    def __contains__(self, day: str) -> bool:
        return (self.first or day) <= day <= (self.last or day)

    def covers(self, day: Column) -> Column:
        """Return a range predicate on a day column that supports partition pruning."""
        lower_bound_filter = day >= self.first if self.first else lit(True)
        return (
            lower_bound_filter & (day <= self.last) if self.last else lower_bound_filter
        )


ALL_DAYS = DayRange()


def floor_div(value: Column, divisor: int) -> Column:
    """Divide and round toward negative infinity. The result is exact over the whole BIGINT range."""
    return call_function("div", value, lit(divisor)) - (value % divisor < 0).cast(
        "bigint"
    )


def floor_to(value: Column, step: int) -> Column:
    """Round ``value`` down to a multiple of ``step``."""
    return value - pmod(value, lit(step))


def is_valid_timestamp(ms: Column) -> Column:
    """Check whether the timestamp is in the UTC years 1900-9999; false for null."""
    return ms.isNotNull() & ms.between(MIN_TIMESTAMP_MS, MAX_TIMESTAMP_MS)


def is_within(ms: Column, other_ms: Column, tolerance_ms: int) -> Column:
    """Check whether two timestamps are at most ``tolerance_ms`` apart; false for null and on overflow."""
    return coalesce(
        try_subtract(ms, other_ms).between(-tolerance_ms, tolerance_ms), lit(False)
    )


def format_epoch_day(epoch_day: Column) -> Column:
    """Format days since 1970-01-01 as ``yyyyMMdd``. Arithmetic is twice as fast as a date formatter."""
    date = date_from_unix_date(epoch_day.cast("int"))
    return (F.year(date) * 10_000 + F.month(date) * 100 + F.day(date)).cast("string")


def format_utc_day(ms: Column) -> Column:
    """Format a timestamp's UTC day as ``yyyyMMdd``. The timestamp is assumed to be valid."""
    return format_epoch_day(floor_div(ms, DAY_MS))


def parse_epoch_day(day_str: Column) -> Column:
    """Parse a ``yyyyMMdd`` string into days since 1970-01-01."""
    year, month, day = (
        substring(day_str, start, length) for start, length in ((1, 4), (5, 2), (7, 2))
    )
    return unix_date(make_date(year, month, day)).cast("bigint")


def day_of(ms: Column, zone: str = UTC) -> Column:
    """Return the timestamp's calendar day in ``zone`` as ``yyyyMMdd``, or null if the timestamp is invalid."""
    if zone == UTC:
        return when(is_valid_timestamp(ms), format_utc_day(ms))
    local_ms = unix_millis(from_utc_timestamp(timestamp_millis(ms), zone))
    return when(is_valid_timestamp(ms), format_utc_day(local_ms))


def timestamp_ntz_to_ms(timestamp_ntz: Column) -> Column:
    """Convert a TIMESTAMP_NTZ, interpreted as UTC, to epoch milliseconds, rounding down."""
    seconds = (timestamp_ntz - expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")).cast(
        "decimal(20, 6)"
    )
    return floor(seconds * 1000).cast("bigint")

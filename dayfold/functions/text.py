"""String functions for parsing and formatting lines, tokens and numbers."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    format_string,
    left,
    length,
    lit,
    regexp_replace,
    split_part,
    substring_index,
    when,
)

LINE_TERMINATOR = "\r\n"
NULL_TEXT = "null"


def full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches. Unlike ``$``, this does not ignore a trailing line break."""
    return text.rlike(rf"\A(?:{pattern})\z")


def strip_terminator(value: Column) -> Column:
    """Remove one trailing CRLF from a message value, if present."""
    stripped = left(value, length(value) - len(LINE_TERMINATOR))
    return when(value.endswith(LINE_TERMINATOR), stripped).otherwise(value)


def is_single_line(text: Column) -> Column:
    """Check that the string has no CR or LF, so it reads back from a text file as one line; null for null input."""
    return ~text.contains("\n") & ~text.contains("\r")


def get_token(text: Column, separator: str, position: int) -> Column:
    """Return the token at zero-based ``position``, or an empty string. Empty tokens count; quoting is not supported."""
    if position == 0:
        return substring_index(text, separator, 1)
    return split_part(text, lit(separator), lit(position + 1))


def is_integer(text: Column) -> Column:
    """Check whether the string is an optional sign followed by ASCII digits, with no length limit."""
    return full_match(text, "[+-]?[0-9]+")


def parse_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse an integer, returning null if it is malformed or out of range. A plain cast would accept padding."""
    return when(is_integer(text), text.try_cast(data_type))


def format_double(value: Column) -> Column:
    """Format a double with the fewest digits that round-trip: ``61.0``, ``NaN``, ``5.0E-4``, ``1.0E7``.

    A cast does this, except that JVMs before version 19 emit extra digits for some very large and very small
    numbers. Those are reformatted with 15, 16 and 17 significant digits, and the first exact result is used.
    """
    text = value.cast("string")
    candidates = [format_string(f"%.{decimals}E", value) for decimals in (14, 15, 16)]
    exact = coalesce(
        *[
            when(candidate.cast("double") == value, candidate)
            for candidate in candidates
        ],
        text,
    )
    normalized = regexp_replace(exact, r"(\.[0-9]+?)0*E\+?(-?)0*", "$1E$2")
    return when(_has_exponent(value), normalized).otherwise(text)


def fill_null_text(text: Column) -> Column:
    """Replace null with the string ``null``, so that a missing value does not shift the fields after it."""
    return coalesce(text, lit(NULL_TEXT))


def prefix_with_label(label: Column, line: Column) -> Column:
    """Format a line for console output as ``label> line``."""
    return concat(label, lit("> "), line)


def _has_exponent(value: Column) -> Column:
    magnitude = F.abs(value)
    return ((magnitude > 0) & (magnitude < 1e-3)) | (
        (magnitude >= 1e7) & (magnitude < math.inf)
    )

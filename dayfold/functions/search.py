"""Binary search over a small sorted list embedded in the query plan."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, from_json, get, lit, when

# Lists up to this size use a linear scan, which supports codegen, unlike the binary search.
_LINEAR_SEARCH_LIMIT = 16


def literal_array(values: Sequence, element_type: str) -> Column:
    """Build an array literal, sending the values to the JVM in a single call instead of one per element."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def count_at_most(
    sorted_values: Sequence, value: Column, element_type: str = "bigint"
) -> Column:
    """Count the elements of ``sorted_values`` (ascending) that are at most ``value``, in logarithmic time per row."""
    array_col = literal_array(sorted_values, element_type)
    if len(sorted_values) <= _LINEAR_SEARCH_LIMIT:
        return sum(
            (
                when(array_col[i] <= value, 1).otherwise(0)
                for i in range(len(sorted_values))
            ),
            lit(0),
        )

    strides = [2**power for power in reversed(range(len(sorted_values).bit_length()))]

    def advance(count: Column, stride: Column) -> Column:
        return when(
            get(array_col, count + stride - 1) <= value, count + stride
        ).otherwise(count)

    return aggregate(literal_array(strides, "int"), lit(0), advance)


def greatest_at_most(sorted_values: Sequence[int], value: Column) -> Column:
    """Return the largest element of ``sorted_values`` (ascending) that is at most ``value``, or null if there is none."""
    return get(
        literal_array(sorted_values, "bigint"), count_at_most(sorted_values, value) - 1
    )

"""Skew-tolerant lag, lead and fill operations that split hot keys across tasks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    desc,
    last,
    max_by,
    min_by,
    struct,
    when,
)

from dayfold.functions.search import count_at_most
from dayfold.operators.skew import find_skewed_keys, key_hash

_RANGE_BUCKET = "_stretch"
_CARRY_OVER = "_carried"


def with_nearest_non_null(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    *,
    before: Mapping[str, Column] | None = None,
    after: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add each named expression's nearest non-null value from preceding or following rows of the same key.

    This is ``lag`` or ``lead`` for an expression that is never null, and a forward or backward fill
    otherwise. ``key_cols`` must be non-null, and ``order_cols`` must be non-null integer columns that
    uniquely identify a row within its key.

    A plain window would sort all rows of a key in one task. Instead, a skewed key is split into range
    buckets, each its own window partition, and a row with no match in its bucket falls back to the value
    carried over from earlier or later buckets. All other keys use a single window partition.
    """
    before = dict(before or {})
    after = dict(after or {})
    split_points = find_skewed_keys(df, key_cols, order_cols)
    if not split_points:
        return df.withColumns(
            _nearest_window_exprs(key_cols, order_cols, before, after)
        )

    bounds = sorted(
        [hashed_key, *point]
        for hashed_key, points in split_points.items()
        for point in points
    )
    is_skewed = key_hash(key_cols).isin(list(split_points))
    bucket = count_at_most(
        bounds, array(key_hash(key_cols), *order_cols), "array<bigint>"
    )
    bucketed = df.withColumn(_RANGE_BUCKET, when(is_skewed, bucket))

    # Safe to broadcast: one row per bucket, and the bucket count is bounded regardless of input size.
    boundary_values = broadcast(
        _compute_boundary_values(
            bucketed.filter(is_skewed), key_cols, order_cols, before, after
        )
    )
    output_cols = [*before, *after]
    return (
        bucketed.withColumns(
            _nearest_window_exprs([*key_cols, _RANGE_BUCKET], order_cols, before, after)
        )
        .join(boundary_values, [*key_cols, _RANGE_BUCKET], "left")
        .withColumns(
            {name: coalesce(name, col(_CARRY_OVER)[name]) for name in output_cols}
        )
        .select(*df.columns, *[name for name in output_cols if name not in df.columns])
    )


def _nearest_window_exprs(
    partition_cols: Sequence[str],
    order_cols: Sequence[str],
    before: Mapping[str, Column],
    after: Mapping[str, Column],
) -> dict[str, Column]:
    """Build the window expressions. ``after`` sorts descending because only a growing frame runs in linear time."""
    window = Window.partitionBy(*partition_cols).rowsBetween(
        Window.unboundedPreceding, -1
    )
    asc_window = window.orderBy(*order_cols)
    desc_window = window.orderBy(*map(desc, order_cols))
    return {
        **{
            name: last(value, ignorenulls=True).over(asc_window)
            for name, value in before.items()
        },
        **{
            name: last(value, ignorenulls=True).over(desc_window)
            for name, value in after.items()
        },
    }


def _compute_boundary_values(
    bucketed: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    before: Mapping[str, Column],
    after: Mapping[str, Column],
) -> DataFrame:
    """For each range bucket, find the nearest non-null values in the other buckets of the same key."""

    def get_sort_key(value: Column) -> Column:
        return when(
            value.isNotNull(),
            struct(*order_cols) if len(order_cols) > 1 else col(order_cols[0]),
        )

    boundary_values = bucketed.groupBy(*key_cols, _RANGE_BUCKET).agg(
        *[
            max_by(value, get_sort_key(value)).alias(name)
            for name, value in before.items()
        ],
        *[
            min_by(value, get_sort_key(value)).alias(name)
            for name, value in after.items()
        ],
    )
    carry_exprs = _nearest_window_exprs(
        key_cols,
        [_RANGE_BUCKET],
        {name: col(name) for name in before},
        {name: col(name) for name in after},
    )
    return boundary_values.withColumns(carry_exprs).select(
        *key_cols, _RANGE_BUCKET, struct(*carry_exprs).alias(_CARRY_OVER)
    )

"""Time-based attribution between views and clicks of the same client and ad.

A range join would pair each of a bot's clicks with all of its views. Instead, views and clicks are unioned
into one ordered sequence, and each row is matched to the nearest event of the other type (an as-of join).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from dayfold.functions.instants import MINUTE_MS
from dayfold.operators.neighbours import with_nearest_non_null
from dayfold.operators.records import CLICK, POSITION_COLUMNS

# Maximum delay between a view and a click attributed to it.
ATTRIBUTION_WINDOW_MS = 30 * MINUTE_MS

_ATTRIBUTION_KEY = ["client", "ad"]
_SORT_COLUMNS = ["time_ms", "_is_click", *POSITION_COLUMNS]


def with_previous_view(
    clicks: DataFrame,
    views: DataFrame,
    window_ms: int,
    *,
    events: DataFrame | None = None,
) -> DataFrame:
    """Add ``view_ms`` to each click: the time of the latest view at or before it, within ``window_ms``.

    ``events`` holds additional clicks and views, distinguished by ``action``, so both are read in one scan.
    """
    view_ms = when(col("_is_click") == 0, col("time_ms"))
    all_events = _union_events(_select_event_keys(views), clicks)
    if events is not None:
        flagged_events = events.withColumn(
            "_is_click", (col("action") == CLICK).cast("int")
        ).drop("action")
        all_events = all_events.unionByName(flagged_events, allowMissingColumns=True)
    matched = with_nearest_non_null(
        all_events, _ATTRIBUTION_KEY, _SORT_COLUMNS, before={"view_ms": view_ms}
    ).filter(col("_is_click") == 1)
    in_window = col("time_ms") - col("view_ms") <= window_ms
    return matched.select(
        *clicks.columns, when(in_window, col("view_ms")).alias("view_ms")
    )


def with_next_click(views: DataFrame, clicks: DataFrame, window_ms: int) -> DataFrame:
    """Add ``click_ms`` to each view: the time of the first click at or after it, within ``window_ms``."""
    click_ms = when(col("_is_click") == 1, col("time_ms"))
    all_events = _union_events(views, _select_event_keys(clicks))
    matched = with_nearest_non_null(
        all_events, _ATTRIBUTION_KEY, _SORT_COLUMNS, after={"click_ms": click_ms}
    ).filter(col("_is_click") == 0)
    in_window = col("click_ms") - col("time_ms") <= window_ms
    return matched.select(
        *views.columns, when(in_window, col("click_ms")).alias("click_ms")
    )


def _select_event_keys(events: DataFrame) -> DataFrame:
    return events.select(*_ATTRIBUTION_KEY, "time_ms", *POSITION_COLUMNS)


def _union_events(views: DataFrame, clicks: DataFrame) -> DataFrame:
    """Union views and clicks, adding an ``_is_click`` flag that sorts views first on equal timestamps."""
    return views.withColumn("_is_click", lit(0)).unionByName(
        clicks.withColumn("_is_click", lit(1)), allowMissingColumns=True
    )

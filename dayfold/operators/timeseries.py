"""Per-sensor time series operations. All of them expect complete readings."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    broadcast,
    col,
    count,
    desc,
    explode,
    greatest,
    lead,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    struct,
    when,
    zeroifnull,
)

from dayfold.functions.instants import (
    DAY_MS,
    HOUR_MS,
    format_epoch_day,
    floor_div,
    floor_to,
)
from dayfold.functions.search import count_at_most
from dayfold.functions.temperatures import ALARM_THRESHOLD, is_hot
from dayfold.operators.neighbours import with_nearest_non_null
from dayfold.operators.rows import sum_by_key
from dayfold.operators.skew import find_skewed_keys, key_hash

# Maximum time to forward-fill a reading when no newer one follows.
MAX_FORWARD_FILL_MS = 6 * HOUR_MS

_BLOCK_KEY = ["id", "block"]


def compute_rolling_stats(readings: DataFrame, window_ms: int = HOUR_MS) -> DataFrame:
    """For each reading, compute its sensor's count, mean and max temperature over the trailing ``window_ms``.

    A sliding frame would put each sensor in a single task, and Spark recomputes such a frame for every row.
    Instead, time is divided into window-sized blocks, so each window is the head (prefix) of one block plus
    the tail (suffix) of the previous one (van Herk, 1992). Heads and tails are running aggregates, which take
    linear time and avoid subtraction, where an outlier would cause precision loss.

    A skewed block is split into segments, each of which is combined with the aggregates of the others.
    The readings pass through one shuffle regardless of how many blocks are skewed.
    """
    is_tail = col("is_tail")
    # Emit each reading twice: once for the head of its own block and once for the tail used by the next block.
    exploded_df = (
        readings.select("seq", "id", "timestamp", "temperature")
        .withColumn("is_tail", explode(array(lit(False), lit(True))))
        .withColumn(
            "block", floor_div(col("timestamp"), window_ms) + is_tail.cast("int")
        )
    )
    offset = pmod("timestamp", lit(window_ms))
    if split_points := find_skewed_keys(
        exploded_df.withColumn("offset", offset), _BLOCK_KEY, ["offset"]
    ):
        stats_df = _aggregate_skewed_windows(exploded_df, offset, split_points)
    else:
        stats_df = _aggregate_windows(exploded_df, offset, _BLOCK_KEY)
    n_window = col("n").alias("n_window")
    mean = (col("total") / col("n")).alias("mean_temperature")
    return stats_df.select(
        "seq", "id", "timestamp", n_window, mean, col("peak").alias("max_temperature")
    )


def _aggregate_windows(
    exploded_df: DataFrame, offset: Column, partition_cols: Sequence[str]
) -> DataFrame:
    """Return the head rows with ``n``, ``total`` and ``peak`` for the part of their window within their partition."""
    is_tail = col("is_tail")
    temperature = col("temperature")
    # Lead with the hash: sorting is fast when the first column has high cardinality, unlike blocks or ID prefixes.
    base_window = Window.partitionBy("hashed", *partition_cols)
    # The window's lower bound is exclusive, so tail rows sort last at equal offsets.
    tail_window = base_window.orderBy(desc("offset"), is_tail).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    head_window = base_window.orderBy("offset")
    return (
        exploded_df.repartition(*partition_cols)
        .withColumns({"hashed": key_hash(partition_cols), "offset": offset})
        .withColumns(
            {
                name: agg.over(tail_window)
                for name, agg in _temperature_aggregates(
                    when(is_tail, temperature)
                ).items()
            }
        )
        .filter(~is_tail)
        .withColumns(
            _merge_aggregates(
                *[
                    agg.over(head_window)
                    for agg in _temperature_aggregates(temperature).values()
                ]
            )
        )
    )


def _aggregate_skewed_windows(
    exploded_df: DataFrame, offset: Column, split_points: Mapping[int, list[tuple]]
) -> DataFrame:
    """Aggregate whole blocks like :func:`_aggregate_windows`, splitting skewed ones at ``split_points``.

    Each split point gets its own odd-numbered segment. Its rows receive precomputed aggregates for their whole
    window, so they can be salted across tasks even if a stuck clock produces many identical timestamps.
    """
    block_hash = key_hash(_BLOCK_KEY)
    # Shift each block's offsets by its hash, halved to avoid overflow. Overlapping ranges only add split points.
    positions = {
        (key >> 1) + point
        for key, points in split_points.items()
        for (point,) in points
    }
    bounds = sorted(position + step for position in positions for step in (0, 1))
    is_skewed = block_hash.isin(list(split_points))
    is_split_point = col("stretch") % 2 == 1
    segment_id = when(
        is_skewed, count_at_most(bounds, shiftright(block_hash, 1) + offset)
    ).otherwise(0)
    segmented_df = exploded_df.withColumn("stretch", segment_id)

    # Safe to broadcast: there is one row per segment, and the segment count is bounded regardless of input size.
    boundary_totals = broadcast(
        _compute_boundary_totals(segmented_df.filter(is_skewed), is_split_point)
    )
    salted_df = segmented_df.withColumns(
        {
            "salt": when(is_split_point, col("seq")),
            "temperature": when(~is_split_point, col("temperature")),
        }
    )
    return (
        _aggregate_windows(salted_df, offset, [*_BLOCK_KEY, "stretch", "salt"])
        .join(boundary_totals, [*_BLOCK_KEY, "stretch"], "left")
        .withColumns(
            _merge_aggregates(col("head.n"), col("head.total"), col("head.peak"))
        )
        .withColumns(
            _merge_aggregates(col("tail.n"), col("tail.total"), col("tail.peak"))
        )
    )


def _compute_boundary_totals(
    segmented_df: DataFrame, is_split_point: Column
) -> DataFrame:
    """For each segment, aggregate ``tail`` over later segments and ``head`` over earlier ones.

    For a split point, ``head`` also includes the segment itself.
    """
    is_tail = col("is_tail")
    temperature = col("temperature")

    def segment_totals(condition: Column) -> Column:
        return struct(
            *[
                agg.alias(name)
                for name, agg in _temperature_aggregates(
                    when(condition, temperature)
                ).items()
            ]
        )

    def running_totals(struct_col: str, order: Column, frame_end: int) -> Column:
        frame = (
            Window.partitionBy(*_BLOCK_KEY)
            .orderBy(order)
            .rowsBetween(Window.unboundedPreceding, frame_end)
        )
        agg_funcs = {"n": F.sum, "total": F.sum, "peak": F.max}
        return struct(
            *[
                func(f"{struct_col}.{name}").over(frame).alias(name)
                for name, func in agg_funcs.items()
            ]
        )

    inclusive, exclusive = (
        running_totals("head", asc("stretch"), frame_end)
        for frame_end in (Window.currentRow, -1)
    )
    return (
        segmented_df.groupBy(*_BLOCK_KEY, "stretch")
        .agg(
            segment_totals(~is_tail).alias("head"),
            segment_totals(is_tail).alias("tail"),
        )
        .withColumns(
            {
                "head": when(is_split_point, inclusive).otherwise(exclusive),
                "tail": running_totals("tail", desc("stretch"), -1),
            }
        )
    )


def _temperature_aggregates(temperature: Column) -> dict[str, Column]:
    return {
        "n": count(temperature),
        "total": F.sum(temperature),
        "peak": F.max(temperature),
    }


def _merge_aggregates(n: Column, total: Column, peak: Column) -> dict[str, Column]:
    """Merge a row's aggregates with partial aggregates of other readings, which are null if there are none."""
    return {
        "n": col("n") + zeroifnull(n),
        "total": zeroifnull("total") + zeroifnull(total),
        "peak": greatest("peak", peak),
    }


def resample(
    readings: DataFrame, step_ms: int = HOUR_MS, max_fill_ms: int = MAX_FORWARD_FILL_MS
) -> DataFrame:
    """Forward-fill each sensor's temperature to every multiple ``grid_ms`` of the step while ``age_ms < max_fill_ms``.

    Readings are pre-aggregated to the latest one per grid point before the shuffle, so the window function
    that determines each fill range sees at most one row per sensor and step.
    """
    timestamp = col("timestamp")
    latest_df = (
        readings.groupBy(
            "id", floor_to(timestamp + (step_ms - 1), step_ms).alias("first_ms")
        )
        .agg(F.max(struct("timestamp", "seq", "temperature")).alias("last"))
        .select("id", "first_ms", "last.timestamp", "last.temperature")
    )
    superseded_ms = lead("first_ms").over(Window.partitionBy("id").orderBy("first_ms"))
    return (
        latest_df.withColumn(
            "until_ms", least(superseded_ms, timestamp + max_fill_ms) - 1
        )
        .filter(col("first_ms") <= col("until_ms"))
        .withColumn("grid_ms", explode(sequence("first_ms", "until_ms", lit(step_ms))))
        .select(
            "id", "grid_ms", "temperature", (col("grid_ms") - timestamp).alias("age_ms")
        )
    )


def hot_time_by_day(
    readings: DataFrame,
    threshold: float = ALARM_THRESHOLD,
    max_fill_ms: int = MAX_FORWARD_FILL_MS,
) -> DataFrame:
    """Compute the time covered by readings and the time above ``threshold``, per sensor and UTC day.

    Each reading is forward-filled until the sensor's next one, up to ``max_fill_ms``. The last has zero duration.
    """
    start_ms = col("timestamp")
    end_ms = col("end_ms")
    day = col("day")
    timeline = readings.select(
        "id", "timestamp", "seq", is_hot(col("temperature"), threshold).alias("is_hot")
    )
    spans = (
        with_nearest_non_null(
            timeline, ["id"], ["timestamp", "seq"], after={"next_ms": start_ms}
        )
        .filter(col("next_ms") > start_ms)
        .withColumn("end_ms", least("next_ms", start_ms + max_fill_ms))
        .withColumn(
            "day",
            explode(
                sequence(floor_div(start_ms, DAY_MS), floor_div(end_ms - 1, DAY_MS))
            ),
        )
    )
    covered_ms = least(end_ms, (day + 1) * DAY_MS) - greatest(start_ms, day * DAY_MS)
    hot_ms = when(col("is_hot"), covered_ms)
    durations = spans.select(
        "id", "day", covered_ms.alias("covered_ms"), hot_ms.alias("hot_ms")
    )
    return sum_by_key(durations, ["id", "day"]).select(
        "id", format_epoch_day(day).alias("dt"), "covered_ms", "hot_ms"
    )

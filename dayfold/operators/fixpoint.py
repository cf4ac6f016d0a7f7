"""Fixed-point iteration that updates a per-key interval until the values inside it stop changing."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    avg,
    col,
    collect_list,
    exists,
    inline,
    lit,
    sequence,
    sort_array,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from dayfold.operators.skew import lookup_join
from dayfold.storage import checkpoint_reliably, materialize_to_parquet

# Maps a struct of INTERVAL_FIELDS to the next lower and upper bounds.
IntervalUpdateRule = Callable[[Column], tuple[Column, Column]]

INTERVAL_FIELDS = (
    "low",
    "high",
    "n_inside",
    "mean_inside",
    "sd_inside",
    "n_outside",
    "mean_outside",
)

# A histogram with this many distinct values keeps the row size under 2 MB.
MAX_HISTOGRAM_SIZE = 50_000

# If a value inside the interval could overflow when squared, all values inside are scaled down. The scale factor
# is a power of two, so the division is exact.
_OVERFLOW_THRESHOLD = 1e140
_OVERFLOW_SCALE = 2.0**600


def converge_interval(
    df: DataFrame,
    key_col: str,
    value_col: str,
    initial_bounds: tuple[float, float],
    rule: IntervalUpdateRule,
    max_histogram_size: int = MAX_HISTOGRAM_SIZE,
) -> DataFrame:
    """Return the converged ``INTERVAL_FIELDS`` per non-null key: inclusive bounds and inside/outside statistics.

    Starting from ``initial_bounds``, ``rule`` is applied until the number of values inside stops changing.
    There is no iteration limit, so the rule must be monotonic (only add or only remove values) to terminate.

    Values are first aggregated into counts. A key with at most ``max_histogram_size`` distinct values runs all
    iterations within a single row, with no further shuffle. Larger keys need one distributed aggregation per
    iteration. Both paths give the same result.
    """
    values = df.select(key_col, col(value_col).alias("value"))
    value_counts = checkpoint_reliably(values.groupBy(key_col, "value").count())
    large_keys = (
        value_counts.groupBy(key_col)
        .count()
        .filter(col("count") > max_histogram_size)
        .select(key_col)
    )
    if large_keys.isEmpty():
        return _converge_on_histograms(value_counts, key_col, initial_bounds, rule)

    large_keys = checkpoint_reliably(large_keys)
    small_key_results = _converge_on_histograms(
        lookup_join(value_counts, large_keys, [key_col], "left_anti"),
        key_col,
        initial_bounds,
        rule,
    )
    large_key_results = _converge_distributed(
        materialize_to_parquet(lookup_join(values, large_keys, [key_col], "left_semi")),
        key_col,
        initial_bounds,
        rule,
    )
    return small_key_results.unionByName(large_key_results)


def _converge_on_histograms(
    value_counts: DataFrame,
    key_col: str,
    initial_bounds: tuple[float, float],
    rule: IntervalUpdateRule,
) -> DataFrame:
    histogram = col("histogram")

    def update_state(state: Column, _: Column) -> Column:
        return when(state["settled"], state).otherwise(
            _compute_histogram_stats(histogram, *rule(state), state["n_inside"])
        )

    # Every iteration but the last adds or removes a distinct value, so the histogram size bounds the iteration count.
    iterations = sequence(lit(0), array_size(histogram))
    initial_state = _compute_histogram_stats(
        histogram, lit(initial_bounds[0]), lit(initial_bounds[1]), lit(-1)
    )
    return (
        value_counts.groupBy(key_col)
        .agg(
            sort_array(collect_list(struct("value", "count"))).alias("histogram"),
            collect_list(
                when(F.abs("value") > _OVERFLOW_THRESHOLD, col("value"))
            ).alias("huge"),
        )
        .select(
            key_col, inline(array(aggregate(iterations, initial_state, update_state)))
        )
        .drop("settled")
    )


def _compute_histogram_stats(
    histogram: Column, low: Column, high: Column, prev_n_inside: Column
) -> Column:
    """Compute an interval's statistics and convergence flag in a single pass over a histogram (West, 1979)."""

    def merge(acc: Column, entry: Column) -> Column:
        value, count = entry["value"], entry["count"]
        delta = value / acc["unit"] - acc["mean"]
        n = acc["n"] + count
        current = {name: acc[name] for name in initial_acc}
        inside_update = {
            "n": n,
            "mean": acc["mean"] + delta * (count / n),
            "squares": acc["squares"] + delta * (delta * (acc["n"] / n)) * count,
        }
        outside_update = {
            "n_out": acc["n_out"] + count,
            "sum_out": acc["sum_out"] + value * count,
        }
        is_inside = value.between(acc["low"], acc["high"])
        return when(is_inside, _named_struct(current | inside_update)).otherwise(
            _named_struct(current | outside_update)
        )

    def finish(acc: Column) -> Column:
        stddev = sqrt(try_divide(acc["squares"], acc["n"])) * acc["unit"]
        mean_outside = try_divide(acc["sum_out"], acc["n_out"])
        mean_inside = when(acc["n"] > 0, acc["mean"] * acc["unit"])
        fields = (
            acc["low"],
            acc["high"],
            acc["n"],
            mean_inside,
            stddev,
            acc["n_out"],
            mean_outside,
        )
        return _named_struct(
            {**dict(zip(INTERVAL_FIELDS, fields)), "settled": acc["n"] == prev_n_inside}
        )

    zero_long = lit(0).cast("bigint")
    zero_double = lit(0.0)
    scale = when(
        exists("huge", lambda value: value.between(low, high)), _OVERFLOW_SCALE
    ).otherwise(1.0)
    initial_acc = {
        "low": low,
        "high": high,
        "unit": scale,
        "n": zero_long,
        "mean": zero_double,
        "squares": zero_double,
    }
    initial_acc |= {"n_out": zero_long, "sum_out": zero_double}
    return aggregate(histogram, _named_struct(initial_acc), merge, finish)


def _converge_distributed(
    values: DataFrame,
    key_col: str,
    initial_bounds: tuple[float, float],
    rule: IntervalUpdateRule,
) -> DataFrame:
    initial_cols = {
        "low": lit(initial_bounds[0]),
        "high": lit(initial_bounds[1]),
        "n_before": lit(-1),
    }
    states = checkpoint_reliably(
        _compute_group_stats(values.withColumns(initial_cols), key_col)
    )
    while not (unconverged := states.filter(~col("settled"))).isEmpty():
        low, high = rule(struct(*INTERVAL_FIELDS))
        intervals = unconverged.select(
            key_col,
            low.alias("low"),
            high.alias("high"),
            col("n_inside").alias("n_before"),
        )
        updated_states = _compute_group_stats(
            lookup_join(values, intervals, [key_col], "inner"), key_col
        )
        states = checkpoint_reliably(
            states.filter("settled").unionByName(updated_states).hint("rebalance")
        )
    return states.drop("settled")


def _compute_group_stats(values: DataFrame, key_col: str) -> DataFrame:
    """Aggregate each key's interval state. Rows must include their key's ``low``, ``high`` and ``n_before``."""
    is_inside = col("value").between(col("low"), col("high"))
    inside = when(is_inside, col("value"))
    outside = when(~is_inside, col("value"))
    all_equal = F.min(inside) == F.max(inside)

    def aggregate_without_overflow(agg_fn: Callable[[Column], Column]) -> Column:
        rescaled = agg_fn(inside / _OVERFLOW_SCALE) * _OVERFLOW_SCALE
        return when(F.max(F.abs(inside)) > _OVERFLOW_THRESHOLD, rescaled).otherwise(
            agg_fn(inside)
        )

    return (
        values.groupBy(key_col, "low", "high", "n_before")
        .agg(
            F.count(inside).alias("n_inside"),
            when(all_equal, F.min(inside))
            .otherwise(aggregate_without_overflow(avg))
            .alias("mean_inside"),
            when(all_equal, 0.0)
            .otherwise(aggregate_without_overflow(stddev_pop))
            .alias("sd_inside"),
            F.count(outside).alias("n_outside"),
            avg(outside).alias("mean_outside"),
        )
        .select(
            key_col,
            *INTERVAL_FIELDS,
            (col("n_inside") == col("n_before")).alias("settled"),
        )
    )


def _named_struct(fields: dict[str, Column]) -> Column:
    return struct(*[column.alias(name) for name, column in fields.items()])

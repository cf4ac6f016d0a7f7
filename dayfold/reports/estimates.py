"""Approximate aggregates from sketches whose size is independent of data volume."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    create_map,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
    pmod,
)

from dayfold.functions.instants import DAY_MS, format_epoch_day, floor_div
from dayfold.functions.search import literal_array
from dayfold.operators.readings import BAD_TEMPERATURE, UNDATED, filter_valid_readings
from dayfold.operators.records import parse_client_events

PERCENTS = (1, 25, 50, 75, 95, 99)

# Epoch day 0 (1970-01-01) was a Thursday.
_DAYS_SINCE_MONDAY_AT_EPOCH = 3


def daily_client_sketches(messages: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Compute ``n_records`` and a HyperLogLog sketch of ``clients`` per UTC ``day``.

    At 14 bits a sketch takes at most 16 KB, and its standard error is 0.8%.
    """
    return (
        parse_client_events(messages)
        .groupBy(floor_div(col("time_ms"), DAY_MS).alias("day"))
        .agg(
            count("*").alias("n_records"),
            hll_sketch_agg("client", precision_bits).alias("clients"),
        )
    )


def estimate_distinct_clients(sketches: DataFrame) -> DataFrame:
    """Roll up sketches into record counts and distinct client estimates per day, week (Monday start) and overall."""
    day = col("day")
    week_start = day - pmod(day + _DAYS_SINCE_MONDAY_AT_EPOCH, lit(7))
    periods = create_map(
        lit("day"),
        format_epoch_day(day),
        lit("week"),
        format_epoch_day(week_start),
        lit("all"),
        lit("all"),
    )
    return (
        sketches.select(
            "n_records", "clients", explode(periods).alias("grain", "first_day")
        )
        .groupBy("grain", "first_day")
        .agg(
            F.sum("n_records").alias("n_records"),
            hll_sketch_estimate(hll_union_agg("clients")).alias("n_clients"),
        )
    )


def temperature_quantiles(
    readings: DataFrame, percentiles: Sequence[int] = PERCENTS, accuracy: int = 2_000
) -> DataFrame:
    """Approximate temperature percentiles per UTC day as observed values with rank error at most ``1 / accuracy``."""
    fractions = [percentile / 100 for percentile in percentiles]
    daily_stats = (
        filter_valid_readings(readings, BAD_TEMPERATURE, UNDATED)
        .groupBy(floor_div(col("timestamp"), DAY_MS).alias("day"))
        .agg(
            count("*").alias("n_readings"),
            percentile_approx("temperature", fractions, accuracy).alias("found"),
        )
    )
    quantiles = explode(
        map_from_arrays(literal_array(percentiles, "int"), "found")
    ).alias("pct", "temperature")
    return daily_stats.select(
        format_epoch_day(col("day")).alias("dt"), "n_readings", quantiles
    ).select("dt", "pct", "n_readings", "temperature")

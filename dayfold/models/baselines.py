"""Per-sensor temperature baselines and per-city high-temperature thresholds."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from dayfold.functions.temperatures import ALARM_THRESHOLD
from dayfold.operators.fixpoint import MAX_HISTOGRAM_SIZE, converge_interval
from dayfold.operators.readings import (
    BAD_TEMPERATURE,
    NO_ID,
    has_plausible_temperature,
    filter_valid_readings,
)
from dayfold.operators.skew import lookup_join

# Prevents floating-point error from discarding a value that lies exactly on a clipping bound.
_TOLERANCE = 0.000001
_THRESHOLD_DECIMALS = 6


def compute_clipped_baselines(
    readings: DataFrame, num_sigmas: float = 3.0, max_in_row: int = MAX_HISTOGRAM_SIZE
) -> DataFrame:
    """Compute each sensor's mean and population standard deviation, sigma clipping until no outliers remain."""

    def update_bounds(state: Column) -> tuple[Column, Column]:
        # Work with halved values, which only overflow if the bound itself is outside the range of a double.
        half_mean = state["mean_inside"] / 2
        half_margin = num_sigmas * (state["sd_inside"] / 2) + _TOLERANCE / 2
        # The interval never widens, so discarded outliers stay excluded.
        return greatest(state["low"], (half_mean - half_margin) * 2), least(
            state["high"], (half_mean + half_margin) * 2
        )

    valid_readings = filter_valid_readings(readings, NO_ID, BAD_TEMPERATURE)
    return converge_interval(
        valid_readings,
        "id",
        "temperature",
        (-math.inf, math.inf),
        update_bounds,
        max_in_row,
    ).select(
        "id",
        col("n_inside").alias("n_kept"),
        col("n_outside").alias("n_discarded"),
        col("mean_inside").alias("mean_temperature"),
        col("sd_inside").alias("sd_temperature"),
    )


def compute_city_thresholds(
    readings: DataFrame,
    registry: DataFrame,
    initial_threshold: float = ALARM_THRESHOLD,
    max_in_row: int = MAX_HISTOGRAM_SIZE,
) -> DataFrame:
    """Compute each city's threshold as the midpoint of the means below and above it (Ridler and Calvard, 1978).

    If all of a city's temperatures lie on one side of ``initial_threshold``, that threshold is returned unchanged.
    """

    def update_threshold(state: Column) -> tuple[Column, Column]:
        midpoint = F.round(
            (state["mean_inside"] + state["mean_outside"]) / 2, _THRESHOLD_DECIMALS
        )
        return state["low"], coalesce(midpoint, state["high"])

    valid_readings = readings.filter(has_plausible_temperature()).select(
        "id", "temperature"
    )
    with_city = lookup_join(
        valid_readings, registry.select("id", "city_id").dropna(), ["id"], "inner"
    )
    return converge_interval(
        with_city,
        "city_id",
        "temperature",
        (-math.inf, initial_threshold),
        update_threshold,
        max_in_row,
    ).select(
        "city_id",
        col("high").alias("threshold"),
        col("n_outside").alias("n_hot"),
        col("n_inside").alias("n_normal"),
    )

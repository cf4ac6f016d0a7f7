"""Per-sensor drift, daily seasonality and forecasts. Inputs must already be filtered to plausible readings."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    cos,
    count,
    covar_pop,
    explode,
    lit,
    pmod,
    sequence,
    sin,
    try_divide,
    var_pop,
    when,
)

from dayfold.functions.instants import DAY_MS, HOUR_MS, WEEK_MS, floor_div, floor_to
from dayfold.operators.regression import fit_per_key

# Frequencies, in cycles per day, of the Fourier terms that model daily seasonality.
_HARMONICS = (1, 2)
_RIDGE_PENALTY = 1.0


def fit_drift(readings: DataFrame) -> DataFrame:
    """Fit a linear regression of temperature on time for each sensor with at least two distinct timestamps.

    Squared epoch milliseconds exceed double precision, so moments are computed per week relative to the
    start of the week, then combined relative to the sensor's last reading.
    """
    offset_ms = pmod("timestamp", lit(WEEK_MS))
    weekly_stats = readings.groupBy(
        "id", floor_to(col("timestamp"), WEEK_MS).alias("week_ms")
    ).agg(
        count("*").alias("n"),
        F.min("timestamp").alias("first_ms"),
        F.max("timestamp").alias("last_ms"),
        F.min("temperature").alias("lowest"),
        F.max("temperature").alias("highest"),
        avg(offset_ms).alias("x"),
        avg("temperature").alias("y"),
        var_pop(offset_ms).alias("xx"),
        covar_pop(offset_ms, "temperature").alias("xy"),
    )
    week_offset_ms = col("week_ms") - F.max("last_ms").over(Window.partitionBy("id"))
    x, y = col("x"), col("y")

    def weighted_mean(value: Column) -> Column:
        return F.sum(col("n") * value) / F.sum("n")

    covariance = weighted_mean(col("xy") + x * y) - weighted_mean(x) * weighted_mean(y)
    variance = weighted_mean(col("xx") + x * x) - weighted_mean(x) * weighted_mean(x)
    slope = when(F.min("lowest") == F.max("highest"), 0.0).otherwise(
        try_divide(covariance, variance)
    )
    return (
        weekly_stats.withColumn("x", week_offset_ms + x)
        .groupBy("id")
        .agg(
            F.sum("n").alias("n_readings"),
            F.min("first_ms").alias("first_ms"),
            F.max("last_ms").alias("last_ms"),
            (slope * DAY_MS).alias("slope_per_day"),
            (weighted_mean(y) - slope * weighted_mean(x)).alias("fitted_temperature"),
        )
        .filter(col("first_ms") < col("last_ms"))
        .drop("first_ms")
    )


def aggregate_sensor_hours(readings: DataFrame, origin_ms: int) -> DataFrame:
    """Aggregate by sensor and hour: count ``n``, mean time in ``days`` since the origin, and temperature stats."""
    return readings.groupBy(
        "id", floor_div(col("timestamp"), HOUR_MS).alias("hour")
    ).agg(
        count("*").alias("n"),
        avg((col("timestamp") - origin_ms) / DAY_MS).alias("days"),
        avg("temperature").alias("mean"),
        F.min("temperature").alias("lowest"),
        F.max("temperature").alias("highest"),
    )


def fit_cycles(hourly_stats: DataFrame) -> DataFrame:
    """Fit each sensor's intercept at the origin, ``trend`` per day and daily Fourier coefficients.

    Fitting hourly means weights busy and quiet hours equally. ``n_fitted`` counts the underlying readings.
    """
    features = _cycle_features(col("days"))
    return fit_per_key(
        hourly_stats,
        "id",
        col("mean"),
        features,
        _RIDGE_PENALTY,
        F.sum("n").alias("n_fitted"),
    )


def expected_temperature(days: Column) -> Column:
    """Predict the temperature at ``days`` from the origin, using the fitted coefficients in the same row."""
    return sum(
        (col(name) * value for name, value in _cycle_features(days).items()),
        col("intercept"),
    )


def forecast(
    readings: DataFrame, cutoff_ms: int, horizon_hours: int = 24, min_readings: int = 48
) -> DataFrame:
    """Forecast each sensor's hourly mean temperature from ``cutoff_ms`` onward, using only earlier readings."""
    models = fit_cycles(
        aggregate_sensor_hours(readings.filter(col("timestamp") < cutoff_ms), cutoff_ms)
    )
    hour = col("hour").cast("bigint")
    mid_hour_prediction = expected_temperature((hour + 0.5) * HOUR_MS / DAY_MS)
    return (
        models.filter(col("n_fitted") >= min_readings)
        .withColumn("hour", explode(sequence(lit(0), lit(horizon_hours - 1))))
        .select(
            "id",
            (cutoff_ms + hour * HOUR_MS).alias("hour_ms"),
            mid_hour_prediction.alias("forecast"),
        )
    )


def _cycle_features(days: Column) -> dict[str, Column]:
    features = {"trend": days}
    for harmonic in _HARMONICS:
        angle = 2 * math.pi * harmonic * days
        features |= {f"sine{harmonic}": sin(angle), f"cosine{harmonic}": cos(angle)}
    return features

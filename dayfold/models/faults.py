"""Distinguish faulty sensors from those correctly reporting high temperatures.

Each sensor is first compared with its own baseline, trend and daily cycle, so high temperature alone is not a symptom.
The normal range of each symptom is then estimated across the whole fleet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    count_if,
    desc,
    floor,
    greatest,
    hypot,
    inline,
    lag,
    lit,
    log2,
    percentile_approx,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from dayfold.functions.instants import MINUTE_MS
from dayfold.functions.temperatures import is_hot
from dayfold.models.trends import (
    expected_temperature,
    fit_cycles,
    aggregate_sensor_hours,
)
from dayfold.operators.allowlist import listed_ids
from dayfold.operators.readings import (
    NO_ID,
    has_plausible_temperature,
    has_plausible_time,
    filter_plausible_readings,
    filter_valid_readings,
)
from dayfold.operators.skew import lookup_join
from dayfold.storage import checkpoint_reliably, materialize_to_parquet

_SPIKE_DEGREES = 10.0
_CLOCK_LEAD_MS = MINUTE_MS
# Z-score of the 90th percentile of a normal distribution.
_P90_Z_SCORE = 1.2816
# Smaller differences in proportion or drift are insignificant, however uniform the fleet is.
_MIN_SPREAD = 0.01
_BANDS_PER_DOUBLING = 64


def compute_symptoms(readings: DataFrame) -> DataFrame:
    """Return one row per sensor and measurable ``symptom``, with its ``level`` and standard ``error``.

    - ``stuck``: fraction of hours with the same minimum and maximum temperature as the sensor's previous hour.
    - ``spiking``: fraction of readings that are an hourly extreme and far from the sensor's fitted cycle.
    - ``drifting``: absolute trend, in degrees per day.
    - ``bad_values``: fraction of temperatures that are missing or implausible.
    - ``bad_clock``: fraction of timestamps that are missing, far from the arrival time or ahead of it.
    """
    origin_ms = readings.agg(F.max("arrived_ms")).first()[0] or 0
    hourly_stats = materialize_to_parquet(
        aggregate_sensor_hours(filter_plausible_readings(readings), origin_ms)
    )
    metrics = _compute_delivery_metrics(readings).join(
        _compute_cycle_fit_metrics(hourly_stats), "id", "left"
    )
    estimates = {
        "stuck": _estimate_proportion("n_stuck", "n_hours"),
        "spiking": _estimate_proportion("n_spikes", "n_readings"),
        "drifting": (F.abs("trend"), col("trend_error")),
        "bad_values": _estimate_proportion("n_bad_values", "n_readings"),
        "bad_clock": _estimate_proportion("n_bad_times", "n_readings"),
    }
    symptoms = [
        struct(lit(name).alias("symptom"), level.alias("level"), error.alias("error"))
        for name, (level, error) in estimates.items()
    ]
    return metrics.select(
        "id", "n_readings", "hot_share", inline(array(*symptoms))
    ).dropna()


def rank_faulty_sensors(
    readings: DataFrame,
    registry: DataFrame,
    allowlist: DataFrame,
    score_threshold: float = 5.0,
) -> DataFrame:
    """Return every reporting sensor with its worst symptom, that symptom's ``score`` and its rank (``place``).

    The score is a robust z-score: the symptom's excess over the fleet median, divided by the combined fleet spread
    and standard error, so a small sample cannot flag a sensor. Allowlisted sensors that score at least
    ``score_threshold`` are marked as removal candidates.
    """
    symptoms = checkpoint_reliably(compute_symptoms(readings))
    # Safe to broadcast: one row per symptom.
    fleet_stats = broadcast(
        symptoms.groupBy("symptom").agg(
            percentile_approx("level", [0.5, 0.9]).alias("usual")
        )
    )
    median = col("usual")[0]
    spread = greatest((col("usual")[1] - median) / _P90_Z_SCORE, lit(_MIN_SPREAD))
    z_score = (col("level") - median) / hypot(spread, "error")
    score = F.round(greatest(z_score, lit(0.0)), 2)
    worst_symptoms = (
        symptoms.join(fleet_stats, "symptom")
        .groupBy("id", "n_readings", "hot_share")
        .agg(
            F.max(
                struct(
                    score.alias("score"),
                    "symptom",
                    "level",
                    median.alias("usual_level"),
                )
            ).alias("worst")
        )
        .select("id", "worst.*", "n_readings", "hot_share")
    )
    is_listed = col("is_listed").isNotNull()
    return (
        _with_rank(checkpoint_reliably(worst_symptoms))
        .join(registry, "id", "left")
        .join(listed_ids(allowlist).withColumn("is_listed", lit(True)), "id", "left")
        .select(
            "place",
            *worst_symptoms.columns,
            "city_id",
            "dept_id",
            is_listed.alias("is_listed"),
            (is_listed & (col("score") >= score_threshold)).alias(
                "is_removal_candidate"
            ),
        )
    )


def _compute_delivery_metrics(readings: DataFrame) -> DataFrame:
    has_valid_time = when(
        has_plausible_time(), col("timestamp") - col("arrived_ms") <= _CLOCK_LEAD_MS
    )
    return (
        filter_valid_readings(readings, NO_ID)
        .groupBy("id")
        .agg(
            count("*").alias("n_readings"),
            avg(is_hot(col("temperature")).cast("int")).alias("hot_share"),
            count_if(~has_plausible_temperature()).alias("n_bad_values"),
            count_if(~has_valid_time.otherwise(False)).alias("n_bad_times"),
        )
    )


def _compute_cycle_fit_metrics(hourly_stats: DataFrame) -> DataFrame:
    """Compare each sensor's hourly aggregates with its fitted cycle. The time range bounds the rows per sensor."""
    expected = col("expected")
    extremes = struct("lowest", "highest")
    with_expected = hourly_stats.join(fit_cycles(hourly_stats), "id").withColumns(
        {
            "expected": expected_temperature(col("days")),
            "is_stuck": extremes
            == lag(extremes).over(Window.partitionBy("id").orderBy("hour")),
        }
    )
    max_deviation = greatest(col("highest") - expected, expected - col("lowest"))
    mse = avg((col("mean") - expected) ** 2)
    return with_expected.groupBy("id").agg(
        count("*").alias("n_hours"),
        count_if("is_stuck").alias("n_stuck"),
        count_if(max_deviation > _SPIKE_DEGREES).alias("n_spikes"),
        F.max("trend").alias("trend"),
        sqrt(try_divide(mse, count("*") * var_pop("days"))).alias("trend_error"),
    )


def _estimate_proportion(count_col: str, total_col: str) -> tuple[Column, Column]:
    """Return a proportion and its standard error (Agresti and Coull, 1998)."""
    adjusted = (col(count_col) + 2) / (col(total_col) + 4)
    return col(count_col) / col(total_col), sqrt(
        adjusted * (1 - adjusted) / (col(total_col) + 4)
    )


def _with_rank(sensors: DataFrame) -> DataFrame:
    """Rank by descending score using narrow log-scale buckets. A double's exponent range bounds the bucket count."""
    bucket = floor(log2(col("score") + 1) * _BANDS_PER_DOUBLING).alias("band")
    score_counts = sensors.groupBy(bucket, "score").count()
    bucket_counts = score_counts.groupBy("band").agg(F.sum("count").alias("count"))
    bucket_offsets = bucket_counts.select(
        "band",
        (F.sum("count").over(Window.orderBy(desc("band"))) - col("count")).alias(
            "above"
        ),
    )
    offset_in_bucket = F.sum("count").over(
        Window.partitionBy("band").orderBy(desc("score"))
    ) - col("count")
    ranks = score_counts.join(broadcast(bucket_offsets), "band").select(
        "score", (col("above") + offset_in_bucket + 1).alias("place")
    )
    return lookup_join(sensors, checkpoint_reliably(ranks), ["score"], "inner")

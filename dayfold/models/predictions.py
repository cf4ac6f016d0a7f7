"""Predict temperature alarms and ad click-through probabilities."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, log1p, pmod, signum, when

from dayfold.functions.instants import DAY_MS, HOUR_MS, MINUTE_MS, floor_div
from dayfold.functions.temperatures import ALARM_THRESHOLD, is_hot
from dayfold.models.classifier import (
    FOLD_COLUMN,
    LABEL_COLUMN,
    SCORING_FOLD,
    assign_training_fold,
    predict_probability,
)
from dayfold.operators.attribution import ATTRIBUTION_WINDOW_MS, with_next_click
from dayfold.operators.neighbours import with_nearest_non_null
from dayfold.operators.records import CLICK, POSITION_COLUMNS, VIEW
from dayfold.storage import materialize_to_parquet

_PART_OF_DAY_MS = 3 * HOUR_MS


def predict_alarms(
    readings: DataFrame, cutoff_ms: int, threshold: float = ALARM_THRESHOLD
) -> DataFrame:
    """For each normal reading from ``cutoff_ms`` on, predict whether the sensor's next reading is hot.

    Returns the probability and the actual outcome. The model is trained on plausible readings before the cutoff.
    Its features are the current and previous readings' margins to the threshold, the reporting interval, and the
    sensor's historical alarm rate, both overall and at this time of day.
    """
    timestamp = col("timestamp")
    temperature = col("temperature")
    timeline = with_nearest_non_null(
        readings.select("seq", "id", "timestamp", "temperature"),
        ["id"],
        ["timestamp", "seq"],
        before={"previous_ms": timestamp, "previous_temperature": temperature},
        after={"next_ms": timestamp, LABEL_COLUMN: is_hot(temperature, threshold)},
    )
    # To avoid label leakage, a pre-cutoff reading gets no fold if its next reading is at or after the cutoff.
    fold = when(timestamp >= cutoff_ms, SCORING_FOLD).when(
        col("next_ms") < cutoff_ms, assign_training_fold(timestamp)
    )
    log_margin = log1p(threshold - temperature)
    log_interval = log1p(
        coalesce(timestamp - col("previous_ms"), lit(HOUR_MS)) / MINUTE_MS
    )
    features = {
        "margin": log_margin,
        "pace": log_interval,
        "margin_at_pace": log_margin * log_interval,
        "previous_margin": _signed_log(
            threshold - coalesce("previous_temperature", temperature)
        ),
        "is_unchanged": temperature.eqNullSafe(col("previous_temperature")).cast(
            "double"
        ),
    }
    part_of_day = floor_div(pmod(timestamp, lit(DAY_MS)), _PART_OF_DAY_MS)
    examples = (
        timeline.filter(~is_hot(temperature, threshold))
        .withColumns({FOLD_COLUMN: fold, "part_of_day": part_of_day, **features})
        .select("seq", "id", "part_of_day", FOLD_COLUMN, LABEL_COLUMN, *features)
        .dropna(subset=[FOLD_COLUMN, LABEL_COLUMN])
    )
    scored = predict_probability(
        examples, list(features), [["id"], ["id", "part_of_day"]]
    )
    return scored.select(
        "seq", "id", col(LABEL_COLUMN).alias("turns_hot"), "probability"
    )


def predict_view_clicks(
    events: DataFrame, cutoff_ms: int, window_ms: int = ATTRIBUTION_WINDOW_MS
) -> DataFrame:
    """For each view from ``cutoff_ms`` on, predict whether the client clicks the ad within the attribution window.

    Returns the probability and the actual outcome. The model is trained on events before the cutoff, with the
    click-through rates of the ad, slot and client as features.
    """
    time_ms = col("time_ms")
    click_ms = col("click_ms")
    action = col("action")
    # Attribution takes several passes, so materialize to avoid re-parsing the log on each one.
    events = materialize_to_parquet(
        events.select(*POSITION_COLUMNS, "time_ms", "ad", "slot", "client", "action")
    )
    views = with_next_click(
        events.filter(action == VIEW), events.filter(action == CLICK), window_ms
    )
    is_scoring_fold = time_ms >= cutoff_ms
    examples = views.select(
        *POSITION_COLUMNS,
        "ad",
        "slot",
        "client",
        when(is_scoring_fold, SCORING_FOLD)
        .otherwise(assign_training_fold(time_ms))
        .alias(FOLD_COLUMN),
        # Clicks at or after the cutoff must not leak into training labels.
        (click_ms.isNotNull() & (is_scoring_fold | (click_ms < cutoff_ms))).alias(
            LABEL_COLUMN
        ),
    )
    scored = predict_probability(examples, [], [["ad"], ["slot"], ["client"]])
    return scored.select(
        *POSITION_COLUMNS, col(LABEL_COLUMN).alias("clicked"), "probability"
    )


def _signed_log(value: Column) -> Column:
    return signum(value) * log1p(F.abs(value))

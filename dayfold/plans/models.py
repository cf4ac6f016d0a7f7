"""Plans that fit models to the stored streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dayfold.models import baselines, faults, predictions, profiles, templates, trends
from dayfold.operators.readings import filter_plausible_readings
from dayfold.operators.records import parse_client_events, validate_ad_events
from dayfold.operators.rows import filter_rejected
from dayfold.plans import expected as sql
from dayfold.sources.dataset import load

# Default training cutoff: models train on data timestamped before 2024-03-08 00:00 UTC.
CUTOFF_MS = 1_709_856_000_000


def clipped_sensor_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's mean and standard deviation, sigma-clipping until no outliers remain."""
    return baselines.compute_clipped_baselines(load(spark, data_dir, "readings"))


CLIPPED_SENSOR_BASELINES_SQL = f"""
    WITH RECURSIVE passes(id, n_readings, kept) AS (
        SELECT id, count(*), list(temperature) FROM {sql.MEASURED_READINGS} GROUP BY id
        UNION ALL
        SELECT id, n_readings, list_filter(kept, lambda t: abs(t - mean) <= 3 * sd + 0.000001) AS still_kept
        FROM (SELECT *, list_avg(kept) AS mean, list_stddev_pop(kept) AS sd FROM passes)
        WHERE len(still_kept) < len(kept)
    )
    SELECT id, len(kept) AS n_kept, n_readings - len(kept) AS n_discarded, list_avg(kept) AS mean_temperature,
           if(list_min(kept) = list_max(kept), 0, list_stddev_pop(kept)) AS sd_temperature
    FROM passes QUALIFY row_number() OVER (PARTITION BY id ORDER BY len(kept)) = 1"""


def calibrate_split_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's alarm threshold as the midpoint of its mean normal and mean hot temperatures."""
    return baselines.compute_city_thresholds(
        load(spark, data_dir, "readings"), load(spark, data_dir, "sensor_registry")
    )


CALIBRATE_SPLIT_THRESHOLD_SQL = """
    WITH RECURSIVE placed AS MATERIALIZED (
        SELECT city_id, temperature FROM readings JOIN sensor_registry USING (id)
        WHERE city_id IS NOT NULL AND temperature BETWEEN -100 AND 200
    ), passes(city_id, number, threshold) AS (
        SELECT DISTINCT city_id, 0, 60.5::DOUBLE FROM placed
        UNION ALL
        SELECT city_id, number + 1,
               round((avg(temperature) FILTER (WHERE temperature > threshold)
                      + avg(temperature) FILTER (WHERE temperature <= threshold)) / 2, 6) AS midpoint
        FROM passes JOIN placed USING (city_id) GROUP BY city_id, number, threshold HAVING midpoint <> threshold
    )
    SELECT city_id, threshold, count(*) FILTER (WHERE temperature > threshold) AS n_hot,
           count(*) FILTER (WHERE temperature <= threshold) AS n_normal
    FROM (SELECT city_id, arg_max(threshold, number) AS threshold FROM passes GROUP BY city_id)
    JOIN placed USING (city_id) GROUP BY ALL"""


def fit_sensor_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend per sensor and return its slope and latest fitted temperature."""
    return trends.fit_drift(_load_plausible_readings(spark, data_dir))


FIT_SENSOR_DRIFT_SQL = f"""
    SELECT id, count(*) AS n_readings, last_ms,
           if(min(temperature) = max(temperature), 0, regr_slope(temperature, days)) AS slope_per_day,
           regr_intercept(temperature, days) AS fitted_temperature
    FROM (SELECT *, max(timestamp) OVER (PARTITION BY id) AS last_ms, (timestamp - last_ms) / 86400000 AS days
          FROM {sql.PLAUSIBLE_READINGS})
    GROUP BY id, last_ms HAVING min(timestamp) < last_ms"""


def forecast_hourly_temperature(
    spark: SparkSession, data_dir: str, cutoff_ms: int = CUTOFF_MS
) -> DataFrame:
    """Forecast each sensor's hourly temperature for the 24 hours starting at the cutoff."""
    return trends.forecast(_load_plausible_readings(spark, data_dir), cutoff_ms)


def predict_hot_alarm(
    spark: SparkSession, data_dir: str, cutoff_ms: int = CUTOFF_MS
) -> DataFrame:
    """Score each normal reading at or after the cutoff with the probability that the sensor's next is an alarm."""
    return predictions.predict_alarms(
        _load_plausible_readings(spark, data_dir), cutoff_ms
    )


def predict_clicks(
    spark: SparkSession, data_dir: str, cutoff_ms: int = CUTOFF_MS
) -> DataFrame:
    """Predict the click probability of each view at or after the cutoff."""
    return predictions.predict_view_clicks(
        parse_client_events(load(spark, data_dir, "log_messages")), cutoff_ms
    )


def cluster_daily_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group sensors into four clusters by the shape of their daily temperature profile."""
    return profiles.cluster_profiles(
        profiles.compute_daily_profiles(_load_plausible_readings(spark, data_dir))
    )


def detect_faulty_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank suspected faulty sensors, with their owners and whether to remove them from the allowlist."""
    tables = (
        load(spark, data_dir, table)
        for table in ("readings", "sensor_registry", "filter_id")
    )
    return faults.rank_faulty_sensors(*tables)


def mine_bad_line_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract log templates from messages that fail validation, with counts, examples and senders."""
    quarantined = filter_rejected(
        validate_ad_events(load(spark, data_dir, "log_messages"))
    )
    return templates.mine_templates(
        quarantined, load(spark, data_dir, "message_senders")
    )


def _load_plausible_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_plausible_readings(load(spark, data_dir, "readings"))

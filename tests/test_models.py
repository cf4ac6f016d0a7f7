"""Tests for model accuracy on held-out data and for data leakage."""

from __future__ import annotations

import math
import random
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql.functions import col

from dayfold import schemas
from dayfold.models.baselines import compute_clipped_baselines
from dayfold.models.faults import rank_faulty_sensors
from dayfold.models.predictions import predict_alarms, predict_view_clicks
from dayfold.models.profiles import cluster_profiles, compute_daily_profiles
from dayfold.models.templates import mine_templates
from dayfold.models.trends import fit_drift, forecast
from dayfold.operators.readings import filter_plausible_readings
from dayfold.operators.records import parse_client_events, validate_ad_events
from dayfold.operators.rows import filter_rejected
from dayfold.plans import expected, models
from dayfold.plans.landing import QUARANTINE_BAD_MESSAGES_SQL
from dayfold.plans.models import CUTOFF_MS
from dayfold.sources.dataset import load
from tests.odd_data import FEB_26_MS
from tests.support import (
    DAY,
    HOUR,
    JAN_1_MS,
    assert_same_rows,
    connect_duckdb,
    create_df,
)

ALARM_EXAMPLES = f"""
    SELECT seq, id, lead(temperature) OVER sensor > 60.5 AS label, timestamp AS time_ms
    FROM {expected.PLAUSIBLE_READINGS} WINDOW sensor AS (PARTITION BY id ORDER BY timestamp, seq)
    QUALIFY temperature <= 60.5 AND label IS NOT NULL"""
VIEW_EXAMPLES = f"""
    WITH logged AS MATERIALIZED {expected.CLIENT_EVENTS}
    SELECT topic_partition, msg_offset,
           EXISTS (SELECT 1 FROM logged c WHERE c.action = '2' AND c.client = v.client AND c.ad = v.ad
                   AND c.time_ms - v.time_ms BETWEEN 0 AND 1800000) AS label, time_ms
    FROM logged v WHERE action = '1'"""
CLASSIFIERS = [
    (models.predict_hot_alarm, ALARM_EXAMPLES, 0.65),
    (models.predict_clicks, VIEW_EXAMPLES, 0.92),
]


def run_reference_query(data_dir, sql):
    connection = connect_duckdb(data_dir)
    return connection.sql(sql).fetchall()


def log_loss(labelled_probabilities):
    return -fmean(
        math.log(prob if label else 1 - prob) for label, prob in labelled_probabilities
    )


@pytest.mark.parametrize(
    ("plan", "examples", "share_of_baseline"), CLASSIFIERS, ids=["alarms", "clicks"]
)
def test_classifiers_beat_the_base_rate(
    spark, medium_data, plan, examples, share_of_baseline
):
    labelled_rows = run_reference_query(medium_data, examples)
    base_rate = fmean(
        label for *_, label, time_ms in labelled_rows if time_ms < CUTOFF_MS
    )
    scored = plan(spark, medium_data).collect()
    assert_same_rows(
        [row[:3] for row in scored],
        [row[:3] for row in labelled_rows if row[3] >= CUTOFF_MS],
    )
    assert log_loss(row[2:] for row in scored) < share_of_baseline * log_loss(
        (row[2], base_rate) for row in scored
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("cutoff_ms", [-(10**15), FEB_26_MS + DAY])
@pytest.mark.parametrize(
    ("plan", "examples", "_"), CLASSIFIERS, ids=["alarms", "clicks"]
)
def test_classifiers_score_all_edge_cases_even_without_training_data(
    spark, odd_data, plan, examples, _, cutoff_ms
):
    scored = plan(spark, odd_data, cutoff_ms).collect()
    labelled_rows = run_reference_query(odd_data, examples)
    assert_same_rows(
        [row[:3] for row in scored],
        [row[:3] for row in labelled_rows if row[3] >= cutoff_ms],
    )
    assert scored and all(0 < row.probability < 1 for row in scored)


def test_alarm_predictions_do_not_leak_future_readings(spark, small_data):
    readings = filter_plausible_readings(load(spark, small_data, "readings"))
    full_scores = dict(
        predict_alarms(readings, CUTOFF_MS).select("seq", "probability").collect()
    )
    truncated = predict_alarms(
        readings.filter(col("timestamp") < CUTOFF_MS + DAY), CUTOFF_MS
    ).collect()
    assert truncated and all(
        row.probability == pytest.approx(full_scores[row.seq], rel=1e-6)
        for row in truncated
    )


def test_click_predictions_do_not_leak_clicks_after_cutoff(spark, small_data):
    events = parse_client_events(load(spark, small_data, "log_messages"))
    censored = events.filter((col("time_ms") < CUTOFF_MS) | (col("action") == "1"))
    full_scores, censored_scores = (
        predict_view_clicks(df, CUTOFF_MS).drop("clicked") for df in (events, censored)
    )
    assert_same_rows(censored_scores, full_scores)


def test_forecasts_beat_per_sensor_mean_baseline(spark, medium_data):
    readings_sql = expected.PLAUSIBLE_READINGS
    history_sql = f"{readings_sql} WHERE timestamp < {CUTOFF_MS} GROUP BY id HAVING count(*) >= 48"
    means = dict(
        run_reference_query(
            medium_data, f"SELECT id, avg(temperature) FROM {history_sql}"
        )
    )
    hour_ms = expected.floor_to("timestamp", HOUR)
    actuals = run_reference_query(
        medium_data,
        f"SELECT id, {hour_ms}, avg(temperature) FROM {readings_sql} GROUP BY ALL",
    )
    forecasts = {
        row[:2]: row.forecast
        for row in models.forecast_hourly_temperature(spark, medium_data).collect()
    }

    assert forecasts.keys() == {
        (sensor, CUTOFF_MS + hour * HOUR) for sensor in means for hour in range(24)
    }
    eval_rows = [
        (forecasts[sensor, hour], means[sensor], actual)
        for sensor, hour, actual in actuals
        if (sensor, hour) in forecasts
    ]
    mae = fmean(abs(predicted - actual) for predicted, _, actual in eval_rows)
    assert mae < 0.5 * fmean(abs(mean - actual) for _, mean, actual in eval_rows)


def test_forecast_does_not_leak_readings_after_cutoff(spark, odd_data):
    readings = filter_plausible_readings(load(spark, odd_data, "readings"))
    cutoff_ms = FEB_26_MS + 2 * DAY
    forecasts = forecast(readings, cutoff_ms, min_readings=1).collect()
    assert forecasts and all(math.isfinite(row.forecast) for row in forecasts)
    assert_same_rows(
        forecasts,
        forecast(
            readings.filter(col("timestamp") < cutoff_ms), cutoff_ms, min_readings=1
        ),
    )


def test_drift_is_exact_for_readings_a_millisecond_apart(spark):
    readings = [(0, "a", JAN_1_MS + step, 60.0 + step, 0) for step in (0, 1, 1)] + [
        (0, "one instant", JAN_1_MS, 1.0, 0)
    ] * 2
    assert_same_rows(
        fit_drift(create_df(spark, readings, schemas.READINGS)),
        [("a", 3, JAN_1_MS + 1, float(DAY), 61.0)],
    )


def test_clusters_are_compact_and_sensors_are_assigned_to_nearest_centroid(
    spark, medium_data
):
    bucket_means_sql = ", ".join(
        f"avg(temperature) FILTER (WHERE timestamp % {DAY} // {4 * HOUR} = {n})"
        for n in range(6)
    )
    sensors = run_reference_query(
        medium_data,
        f"SELECT id, count(*), [{bucket_means_sql}] FROM {expected.PLAUSIBLE_READINGS} GROUP BY id",
    )
    sensors = sorted(sensor for sensor in sensors if None not in sensor[2])
    assignments = sorted(models.cluster_daily_profiles(spark, medium_data).collect())
    assert [(row.id, row.n_readings) for row in assignments] == [
        sensor[:2] for sensor in sensors
    ]

    profiles = np.array([np.array(means) - fmean(means) for *_, means in sensors])
    clusters = np.array([row.cluster_id for row in assignments])
    centroids = np.array(
        [profiles[clusters == cluster_id].mean(axis=0) for cluster_id in range(4)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(assignments)), clusters]
    assert [row.distance for row in assignments] == pytest.approx(
        assigned_distances.tolist()
    )
    assert np.mean(distances.argmin(axis=1) == clusters) >= 0.99
    assert np.sum(assigned_distances**2) <= 0.4 * np.sum(
        (profiles - profiles.mean(axis=0)) ** 2
    )


@pytest.mark.parametrize("slopes", [[1], [1, 1], [1, 2], [1, 1, 2, 2, 3]])
def test_clustering_handles_fewer_distinct_profiles_than_clusters(spark, slopes):
    readings = [
        (0, str(i), hour * HOUR, slope * hour, 0)
        for i, slope in enumerate(slopes)
        for hour in range(24)
    ]
    assignments = cluster_profiles(
        compute_daily_profiles(create_df(spark, readings, schemas.READINGS))
    ).collect()
    assert [row.distance for row in assignments] == [0.0] * len(slopes)
    assert {row.cluster_id for row in assignments} == set(range(len(set(slopes))))


def test_faulty_sensors_rank_above_healthy_hot_and_slow_sensors(spark):
    rng = random.Random(1)

    def simulate_temperature(hour):
        return 55 + 9 * math.cos(hour * math.pi / 6) + rng.gauss(0, 1)

    faults = {
        "stuck": lambda hour, ms, temperature: (ms, 55.0),
        "spiking": lambda hour, ms, temperature: (
            ms,
            temperature + rng.choice([-25, 0, 0, 0, 0, 25]),
        ),
        "drifting": lambda hour, ms, temperature: (ms, temperature + hour / 12),
        "bad_values": lambda hour, ms, temperature: (
            ms,
            rng.choice([temperature, None, -999.0]),
        ),
        "bad_clock": lambda hour, ms, temperature: (ms // 1000, temperature),
    }
    healthy = {
        "hot": lambda hour, ms, temperature: (ms, temperature + 40),
        "slow": lambda hour, ms, temperature: (ms, temperature),
    }
    sensors = faults | healthy | {f"sound {i}": healthy["slow"] for i in range(40)}
    readings = [
        (
            0,
            sensor,
            *report(hour, JAN_1_MS + hour * HOUR, simulate_temperature(hour)),
            JAN_1_MS + hour * HOUR,
        )
        for sensor, report in sensors.items()
        for hour in range(0, 240, 6 if sensor == "slow" else 1)
    ]
    ranked = rank_faulty_sensors(
        create_df(spark, readings, schemas.READINGS),
        create_df(spark, [("stuck", 1, 2)], schemas.SENSOR_REGISTRY),
        create_df(
            spark,
            [(sensor, None) for sensor in ("stuck", "stuck", "hot", "slow", None)],
            schemas.ALLOWLIST,
        ),
    ).collect()

    assert sorted(row.id for row in ranked) == sorted(sensors)
    assert {row.id: row.symptom for row in ranked if row.place <= 5} == {
        fault: fault for fault in faults
    }
    assert {row.id for row in ranked if row.score >= 5} == faults.keys()
    assert [
        (row.id, row.city_id, row.dept_id) for row in ranked if row.is_removal_candidate
    ] == [("stuck", 1, 2)]
    assert all(
        row.place == 1 + sum(other.score > row.score for other in ranked)
        for row in ranked
    )


def test_edge_case_sensors_get_finite_scores(spark, odd_data):
    ranked = models.detect_faulty_sensors(spark, odd_data).collect()
    assert ranked and all(math.isfinite(row.score) for row in ranked)
    assert_same_rows(
        [(row.id,) for row in ranked],
        load(spark, odd_data, "readings").select("id").dropna().distinct(),
    )


def test_sensor_with_only_a_few_invalid_readings_ranks_first(spark):
    timestamps = range(JAN_1_MS, JAN_1_MS + 2 * DAY, HOUR)
    healthy_rows = [
        (0, f"sound {i}", ms, 60 + ms % 7 / 9, ms)
        for i in range(20)
        for ms in timestamps
    ]
    readings = create_df(
        spark,
        healthy_rows + [(0, "dead", JAN_1_MS, math.nan, JAN_1_MS)] * 19,
        schemas.READINGS,
    )
    registry = create_df(spark, [], schemas.SENSOR_REGISTRY)
    allowlist = create_df(spark, [], schemas.ALLOWLIST)
    ranked = rank_faulty_sensors(readings, registry, allowlist)
    assert_same_rows(
        ranked.filter("place = 1").select("id", "symptom"), [("dead", "bad_values")]
    )


@pytest.mark.parametrize("max_in_row", [1, 1_000])
def test_extreme_outliers_are_discarded_on_both_code_paths(spark, max_in_row):
    outliers = {
        "one": [1e200],
        "two": [1.7e308, 1.6e308],
        "both ways": [1.7e308, -1.7e308, 1e150],
    }
    rows = [
        (0, sensor, 0, temperature, 0)
        for sensor in outliers
        for temperature in [59.0, 61.0] * 20 + outliers[sensor]
    ]
    baselines = compute_clipped_baselines(
        create_df(spark, rows, schemas.READINGS), max_in_row=max_in_row
    )
    assert_same_rows(
        baselines,
        [(sensor, 40, len(outliers[sensor]), 60.0, 1.0) for sensor in outliers],
    )


def test_templates_keep_frequent_tokens_and_report_main_partition(spark):
    # Synthetic malformed messages from three senders.
    names = [
        "".join(random.Random(seed).choices("abcdefgh", k=6)) for seed in range(12)
    ]
    sender_payloads = [
        [f"WARN relay {name} gave up after {i} ms\r\n" for i, name in enumerate(names)],
        [f"{i} 7 8 {name} 1 retry" for i, name in enumerate(names)],
        ["1\t2", "30\t40", None, "5 7 8 sound 1"],
    ]
    messages = [
        (sender, offset, offset, value)
        for sender, values in enumerate(sender_payloads)
        for offset, value in enumerate(values)
    ]
    templates = mine_templates(
        filter_rejected(
            validate_ad_events(create_df(spark, messages, schemas.MESSAGES))
        )
    )
    assert_same_rows(
        templates.select("template", "n_messages", "main_partition", "example"),
        [
            ("WARN relay <*> gave up after <n> ms", 12, 0, sender_payloads[0][0]),
            ("<n> <n> <n> <*> <n> retry", 12, 1, sender_payloads[1][0]),
            (r"<n> \t <n>", 2, 2, "1\t2"),
            ("<null>", 1, 2, None),
        ],
    )


def test_templates_are_attributed_to_senders(spark):
    messages = create_df(
        spark,
        [(0, offset, 0, "cut" if offset < 5 else "") for offset in range(6)],
        schemas.MESSAGES,
    )
    sender_rows = [
        (0, 0, 7),
        (1, 0, 7),
        (2, 0, 7),
        (3, 0, 8),
        (3, 0, 8),
        (4, 0, None),
        (4, 1, 9),
    ]
    templates = mine_templates(
        filter_rejected(validate_ad_events(messages)),
        create_df(spark, sender_rows, schemas.MESSAGE_SENDERS),
    )
    sender_stats = templates.select(
        "template", "n_messages", "n_senders", "main_sender", "main_sender_share"
    )
    assert_same_rows(sender_stats, [("cut", 5, 2, 7, 0.75), ("", 1, None, None, None)])


@pytest.mark.usefixtures("as_if_large")
def test_every_quarantined_message_has_exactly_one_template(spark, odd_data):
    counts = (
        models.mine_bad_line_templates(spark, odd_data)
        .groupBy("reason")
        .sum("n_messages")
    )
    counts_sql = (
        f"SELECT reason, count(*) FROM ({QUARANTINE_BAD_MESSAGES_SQL}) GROUP BY ALL"
    )
    assert_same_rows(counts, run_reference_query(odd_data, counts_sql))

"""Tests for the accuracy of approximate counts and the determinism of sampling."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from dayfold.plans.monitoring import approx_heavy_sensors
from dayfold.reports.ingestion import daily_sample
from dayfold.session import temporarily
from dayfold.sources.dataset import load
from tests.support import assert_same_rows, connect_duckdb


@pytest.fixture(params=["medium_data", "odd_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def exactly(data_dir):
    connection = connect_duckdb(data_dir)
    return lambda sql: connection.sql(sql).fetchall()


def assert_heavy_sensors_within_bounds(estimates, exact_counts):
    total = exact_counts.total()
    assert {row.id for row in estimates} >= {
        sensor for sensor, count in exact_counts.items() if count * 200 >= total
    }
    for row in estimates:
        assert row.n_total == total and exact_counts[row.id] >= 0.004 * total
        assert abs(row.est_readings - exact_counts[row.id]) <= 0.001 * total


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_approx_heavy_sensors_is_within_error_bounds(
    spark, data_dir, exactly, adaptive
):
    exact_counts = Counter(
        dict(
            exactly(
                "SELECT id, count(*) FROM readings WHERE id IS NOT NULL GROUP BY id"
            )
        )
    )
    with temporarily(spark, {"spark.sql.adaptive.enabled": adaptive}):
        assert_heavy_sensors_within_bounds(
            approx_heavy_sensors(spark, data_dir).collect(), exact_counts
        )


def test_daily_sample_depends_on_seed_not_partitioning(spark, medium_data):
    messages_df = load(spark, medium_data, "log_messages")
    assert_same_rows(
        daily_sample(messages_df.repartition(5)), daily_sample(messages_df)
    )
    assert (
        daily_sample(messages_df, seed=1).intersect(daily_sample(messages_df)).count()
        < 400
    )

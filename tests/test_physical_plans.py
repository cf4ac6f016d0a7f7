"""Tests for the physical plan properties that the jobs need in order to scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql.functions import col

from dayfold.functions.search import count_at_most
from dayfold.operators.records import parse_client_events
from dayfold.plans.index import all_plans
from dayfold.session import temporarily
from dayfold.sources.dataset import load
from tests.support import executed_plan


@pytest.fixture
def final_plan(spark, small_data):
    def get_final_plan(name: str) -> str:
        with temporarily(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            return executed_plan(all_plans()[name](spark, small_data)).partition(
                "== Initial Plan =="
            )[0]

    return get_final_plan


@pytest.mark.parametrize(
    ("name", "columns", "shuffles"),
    [
        ("threshold_split", ["seq", "temperature"], 0),
        ("labelled_lines", ["id", "timestamp", "temperature"], 0),
        ("fit_sensor_drift", ["id", "timestamp", "temperature", "arrived_ms"], 2),
    ],
)
def test_final_plan_prunes_columns_and_has_expected_shuffle_count(
    final_plan, name, columns, shuffles
):
    plan = final_plan(name)
    assert [
        re.findall(r"(\w+):", scan)
        for scan in re.findall(r"ReadSchema: struct<(.*)>", plan)
    ] == [columns]
    assert plan.count(" Exchange ") == shuffles


def test_small_allowlist_is_broadcast_to_avoid_shuffling_readings(final_plan):
    plan = final_plan("allowlist_filter")
    assert "BroadcastHashJoin" in plan and plan.count(" Exchange ") == 1


def test_message_is_split_once_regardless_of_downstream_filters(spark, small_data):
    clicks = parse_client_events(load(spark, small_data, "log_messages")).filter(
        "action = '2' AND ad <> slot"
    )
    assert executed_plan(clicks).count("regexp_extract_all") == 1


def test_search_array_is_constant_folded(spark):
    counts = spark.range(3).select(count_at_most(range(100), col("id")).alias("count"))
    assert "from_json" not in executed_plan(counts)

"""Tests that results are joined back to their input rows and that hot keys stay spread across tasks."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when

from dayfold.llm.repeated_rows import join_and_mark_first
from dayfold.llm.tables import ScratchSpace
from dayfold.session import temporarily
from tests.support import executed_plan


@pytest.mark.usefixtures("small_and_large")
def test_marks_one_first_row_per_key_and_spreads_hot_key_across_tasks(spark):
    passthrough_columns = {name: lit(name) for name in ("_salt", "_number", "a.b")}
    key = when(col("id") % 2 == 0, 0).when(col("id") < 9, 1).otherwise(col("id"))
    df = (
        spark.range(0, 600, 1, 12)
        .select(key.alias("key"))
        .withColumns(passthrough_columns)
    )
    results = spark.range(300).selectExpr("id AS key", "-id AS result")
    with ScratchSpace(spark) as scratch:
        joined = join_and_mark_first(df, df.select("key"), results, "first", scratch)
    with temporarily(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        actual = joined.withColumn("task", spark_partition_id()).collect()

    key_counts = Counter(row.key for row in df.collect())
    assert Counter(row.key for row in actual) == key_counts
    assert sorted(row.key for row in actual if row.first) == sorted(key_counts)
    assert all(row.result == (-row.key if row.key < 300 else None) for row in actual)
    assert all(row[name] == name for row in actual for name in passthrough_columns)
    assert (
        max(Counter(row.task for row in actual if row.key == 0).values())
        < key_counts[0]
    )


def test_avoids_shuffle_for_unique_keys_and_small_result(spark):
    df = spark.range(100).toDF("key")
    with ScratchSpace(spark) as scratch:
        joined = join_and_mark_first(
            df,
            df,
            spark.range(5).selectExpr("id AS key", "id AS result"),
            "first",
            scratch,
        )
    assert [row.first for row in joined.collect()] == [True] * 100
    assert "hashpartitioning" not in executed_plan(joined)

"""Tests that shards are balanced, complete and clustered."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, get, lit

from dayfold.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import (
    SCHEMA,
    create_documents,
    create_edge_case_documents,
    collect_and_check_passthrough,
)
from tests.support import create_df, read_visible_files


def group_by_shard(rows) -> dict[int, list]:
    shards = defaultdict(list)
    for row in rows:
        shards[row.shard].append(row)
    assert all(
        sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        for shard_rows in shards.values()
    )
    return shards


def test_shards_are_balanced_when_half_the_rows_are_duplicates(spark):
    rows = [(doc_id, "copy" * 9, "aa", "hot", 0) for doc_id in range(1_500)]
    rows += [
        (doc_id, "x" * (doc_id % 97), "aa", str(doc_id % 5), 0)
        for doc_id in range(1_500, 3_000)
    ]
    shards = group_by_shard(
        assign_shards(
            create_df(spark, rows, SCHEMA), ["source", "size"], shards=5
        ).collect()
    )
    sizes = [sum(row.size for row in shards[shard]) for shard in range(5)]
    assert sum(map(len, shards.values())) == 3_000 and max(sizes) - min(sizes) <= 2 * (
        96 + 16
    )


def test_splits_on_widest_dimension_until_target_size_is_reached(spark, tmp_path):
    grid = spark.range(400).selectExpr(
        "id AS doc_id", "'four' AS text", "id % 20 AS x", "id DIV 20 * 1e9 AS y"
    )
    sharded = assign_shards(grid, ["x", "y"], target_bytes=2_000)
    quadrants = [
        {(row.x < 10, row.y < 1e10) for row in shard_rows}
        for shard_rows in group_by_shard(sharded.collect()).values()
    ]
    assert list(map(len, quadrants)) == [1] * 4
    write_shards(sharded, f"{tmp_path}/shards")
    assert len(read_visible_files(tmp_path / "shards")) == 4


def test_oversized_document_leaves_no_shard_empty(spark):
    sharded = assign_shards(
        create_documents(spark, ["a", "bb", "c" * 9_000, "ddd"]), ["size"], shards=4
    )
    assert sorted(group_by_shard(sharded.collect())) == [0, 1, 2, 3]


def test_handles_edge_case_rows(spark):
    added_columns = ["size", "shard", "slot", "weight"]
    weight = get(
        lit([math.nan, math.inf, 1.7e308, -1.7e308]), col("doc_id").cast("int") - 1
    )
    docs = create_edge_case_documents(spark, added_columns).withColumn("weight", weight)
    rows = collect_and_check_passthrough(
        assign_shards(docs, ["lang", "n_chars", "weight"], shards=2), added_columns
    )
    assert len(group_by_shard(rows)) == 2 and all(
        row.size == len((row.text or "").encode()) + 16 for row in rows
    )


def test_handles_empty_input_and_rejects_zero_shards(spark):
    assert (
        assign_shards(create_documents(spark, []), ["lang"], shards=2)
        .select("shard", "slot")
        .collect()
        == []
    )
    with pytest.raises(ValueError, match="number of shards"):
        assign_shards(create_documents(spark, []), ["lang"], shards=0)

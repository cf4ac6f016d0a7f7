"""Tests comparing the skew-resistant operators with naive reference implementations."""

from __future__ import annotations

import math
import random
import re
import statistics
from collections import Counter, defaultdict
from unittest import mock

import numpy as np
import pytest
from pyspark.sql.functions import (
    array_repeat,
    col,
    desc,
    lit,
    repeat,
    spark_partition_id,
    when,
)

from dayfold import schemas
from dayfold.models.baselines import compute_city_thresholds, compute_clipped_baselines
from dayfold.operators import hierarchy
from dayfold.operators.bloom import SplitBlockBloomFilter, prefilter_history
from dayfold.operators.hierarchy import ancestors, rollup_hierarchy
from dayfold.operators.neighbours import with_nearest_non_null
from dayfold.operators.ranks import exact_percentiles, top_per_group
from dayfold.operators.regression import fit_per_key
from dayfold.operators.rows import replicate_rows
from dayfold.operators.skew import find_skewed_keys, fits_broadcast, lookup_join
from dayfold.operators.spans import merge_spans
from dayfold.operators.timeseries import compute_rolling_stats
from dayfold.session import temporarily
from tests.support import assert_same_rows, executed_plan, create_df

NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def create_skewed_df(spark, n_rows=200_000):
    """Create a DataFrame where one hot key has two thirds of the rows and positions are unevenly distributed."""
    row_id = col("id")
    key = when(row_id % 3 > 0, "busy").otherwise((row_id % 999).cast("string"))
    return spark.range(n_rows).select(
        key.alias("key"), (row_id * row_id).alias("position")
    )


def largest_task_share(df):
    partition_sizes = [
        row[1] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.usefixtures("small_and_large")
def test_nearest_non_null_finds_values_across_range_buckets(spark):
    rng = random.Random(3)
    rows = [
        (
            rng.choice("aaaabc"),
            rng.choice([7, 7, rng.randint(-50, 50)]),
            seq,
            seq if seq % 97 == 0 else None,
        )
        for seq in range(900)
    ]
    expected = []
    for row in rows:
        non_null_rows = sorted(
            other for other in rows if other[0] == row[0] and other[3] is not None
        )
        earlier = [r[3] for r in non_null_rows if r[:3] < row[:3]]
        later = [r[3] for r in non_null_rows if r[:3] > row[:3]]
        expected.append(
            (*row, earlier[-1] if earlier else None, later[0] if later else None)
        )

    df = create_df(spark, rows, "key STRING, time BIGINT, tie INT, mark INT")
    value_col = col("mark")
    result = with_nearest_non_null(
        df,
        ["key"],
        ["time", "tie"],
        before={"earlier": value_col},
        after={"later": value_col},
    )
    assert_same_rows(result, expected)


def test_only_hot_key_is_split_and_boundaries_are_deterministic(spark):
    first, second = (
        find_skewed_keys(create_skewed_df(spark), ["key"], ["position"])
        for _ in range(2)
    )
    assert first == second and len(first) == 1


def test_nearest_non_null_distributes_hot_key_across_tasks(spark):
    with temporarily(spark, NO_COALESCING):
        result = with_nearest_non_null(
            create_skewed_df(spark, 800_000),
            ["key"],
            ["position"],
            before={"last": col("position")},
        )
        assert largest_task_share(result.filter("last IS NOT NULL")) < 0.25


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, how):
    df = create_df(spark, zip([*"a" * 200, *[None] * 100, *"bcd" * 30]), "key STRING")
    lookup_df = create_df(
        spark,
        [("a", 1), ("a", 2), ("b", 3), (None, 4), ("z", 5)],
        "key STRING, value INT",
    )
    joined = lookup_join(df, lookup_df, ["key"], how)
    assert_same_rows(joined, df.join(lookup_df, "key", how))
    assert "_salt" in executed_plan(joined) and "Broadcast" not in executed_plan(joined)


@pytest.mark.usefixtures("as_if_large")
def test_salted_join_matches_int_and_bigint_keys(spark):
    df = create_df(spark, [(7, i) for i in range(300)], "key INT, number INT")
    lookup_df = create_df(spark, [(7,), (2**40,)], "key BIGINT")
    assert lookup_join(df, lookup_df, ["key"], "inner").count() == 300


@pytest.mark.usefixtures("as_if_large")
def test_salted_join_distributes_hot_key_across_tasks(spark):
    df = create_skewed_df(spark)
    with temporarily(spark, NO_COALESCING):
        assert (
            largest_task_share(
                lookup_join(df, df.select("key").distinct(), ["key"], "left_semi")
            )
            < 0.25
        )


def test_broadcasts_are_limited_by_bytes_and_not_by_rows(spark):
    with temporarily(spark, {"spark.sql.autoBroadcastJoinThreshold": "1MB"}):
        assert fits_broadcast(spark.range(1_000))
        assert not fits_broadcast(spark.range(100_000))
        assert not fits_broadcast(
            spark.range(2).select(repeat(lit("x"), 600_000).alias("text"))
        )
        assert not fits_broadcast(
            spark.range(2).select(array_repeat(lit("x"), 600_000).alias("list"))
        )


def test_replicated_row_counts_are_exact_across_chunk_boundaries(spark):
    copy_counts = {"a": 1, "b": 9_999, "c": 10_000, "d": 10_001, "e": 45_678}
    result = replicate_rows(
        create_df(spark, copy_counts.items(), "value STRING, n BIGINT"),
        "n",
        gather_by=["value"],
    )
    assert dict(result.groupBy("value").count().collect()) == copy_counts


@pytest.mark.parametrize("count", [3, 1_500])
def test_top_rows_per_group(spark, count):
    df = spark.range(6_000).select((col("id") < 2).alias("group"), "id")
    result = top_per_group(df, ["group"], [desc("id")], count)
    assert_same_rows(
        result,
        [
            (True, 1, 1),
            (True, 0, 2),
            *[(False, 6_000 - n, n) for n in range(1, count + 1)],
        ],
    )


def test_percentiles_are_exact(spark):
    rng = random.Random(4)
    groups = {
        size: [
            rng.randint(-bound, bound)
            for bound in rng.choices([0, 10**5, 2**62], k=size)
        ]
        for size in (1, 2, 99, 100, 101, 3_000)
    }
    df = create_df(
        spark,
        [(size, value) for size in groups for value in groups[size]],
        "size INT, value BIGINT",
    )
    percentiles = {"low": 1, "median": 50, "high": 99, "top": 100}
    expected = [
        (
            size,
            size,
            *[
                sorted(values)[-(-size * percentile // 100) - 1]
                for percentile in percentiles.values()
            ],
        )
        for size, values in groups.items()
    ]
    assert_same_rows(exact_percentiles(df, ["size"], "value", percentiles), expected)


def test_span_merge_gap_is_inclusive(spark):
    spans = [
        ("a", -10, -10),
        ("a", 0, 100),
        ("a", 30, 30),
        ("a", 110, 110),
        ("a", 121, 121),
        ("b", 115, 115),
    ]
    merged = merge_spans(
        create_df(spark, spans, "key STRING, start_ms BIGINT, end_ms BIGINT"), "key", 10
    )
    assert_same_rows(merged, [("a", -10, 110), ("a", 121, 121), ("b", 115, 115)])


@pytest.mark.usefixtures("small_and_large")
def test_rolling_stats_are_unaffected_by_outlier_outside_window(spark):
    rng = random.Random(5)
    readings = [
        (seq, "a", rng.randint(-40, 40), 1e18 if seq == 0 else rng.random(), 0)
        for seq in range(150)
    ]
    expected = []
    for seq, sensor, end_ms, *_ in readings:
        window = [
            temperature
            for _, _, time_ms, temperature, _ in readings
            if end_ms - 10 < time_ms <= end_ms
        ]
        expected.append(
            (seq, sensor, end_ms, len(window), statistics.fmean(window), max(window))
        )
    assert_same_rows(
        compute_rolling_stats(
            create_df(spark, readings, schemas.READINGS), window_ms=10
        ),
        expected,
    )


@pytest.mark.usefixtures("as_if_large")
def test_rolling_stats_on_skewed_blocks_use_only_broadcast_joins(spark):
    rng = random.Random(6)
    events = [("busy", rng.randint(-150, 150)) for _ in range(600)]
    events += [
        ("stuck", time_ms)
        for time_ms in (-1, 0, 7, 8, 99, 100, 106, 107)
        for _ in range(30)
    ]
    events += [(f"quiet {i % 40}", rng.randint(-300, 300)) for i in range(160)]
    readings = [
        (seq, sensor, time_ms, rng.uniform(-90, 90), 0)
        for seq, (sensor, time_ms) in enumerate(events)
    ]
    expected = []
    for seq, sensor, end_ms, *_ in readings:
        window = [
            value
            for _, other, time_ms, value, _ in readings
            if other == sensor and end_ms - 100 < time_ms <= end_ms
        ]
        expected.append(
            (seq, sensor, end_ms, len(window), statistics.fmean(window), max(window))
        )

    result = compute_rolling_stats(
        create_df(spark, readings, schemas.READINGS), window_ms=100
    )
    assert_same_rows(result, expected)
    assert set(re.findall(r"\w+Join", executed_plan(result))) == {"BroadcastHashJoin"}


@pytest.mark.parametrize("instants", [1, 20_000])
def test_rolling_stats_distribute_skewed_hour_across_tasks(spark, instants):
    timestamp_expr = f"id % {instants} AS timestamp"
    readings = spark.range(200_000).selectExpr(
        "id AS seq", "'a' AS id", timestamp_expr, "1D AS temperature"
    )
    with temporarily(spark, NO_COALESCING):
        result = compute_rolling_stats(readings).localCheckpoint()
    assert largest_task_share(result) < 0.4
    assert (
        result.filter(f"n_window = (timestamp + 1) * {200_000 // instants}").count()
        == 200_000
    )


def generate_hierarchy_edges(seed):
    """Return shuffled node ids and (child, parent) edges for a chain, a cycle and many small random hierarchies.

    The random hierarchies include cycles and nodes with multiple parents.
    """
    rng = random.Random(seed)
    edges = [(node, node + 1) for node in range(70)] + [
        (100 + step, 100 + (step + 1) % 37) for step in range(37)
    ]
    for start in range(200, 1_000, 20):
        nodes = range(start, start + 20)
        edges += [
            (node, rng.choice(nodes))
            for node in nodes
            for _ in range(rng.choice([0, 1, 1, 1, 1, 2]))
        ]
    ids = rng.sample(range(-500, 500), 1_000)
    return ids, [(ids[child], ids[parent]) for child, parent in edges] + [
        (ids[0], None)
    ]


def find_reachable_nodes(node, edges):
    visited = {node}
    while (
        frontier := {parent for child, parent in edges if child in visited}
        - visited
        - {None}
    ):
        visited |= frontier
    return visited


def test_ancestors_of_chains_cycles_and_diamonds(spark):
    nodes, edges = generate_hierarchy_edges(6)
    expected = [
        (node, ancestor)
        for node in nodes
        for ancestor in find_reachable_nodes(node, edges) - {node}
    ]
    assert_same_rows(
        ancestors(create_df(spark, edges, "unit BIGINT, above BIGINT")), expected
    )


@pytest.mark.usefixtures("small_and_large")
@pytest.mark.parametrize("skipped", [0, 107], ids=["deep", "shallow"])
def test_rollup_counts_each_descendant_once(spark, skipped):
    nodes, edges = generate_hierarchy_edges(skipped)
    expected = Counter()
    for node in nodes:
        expected.update(
            dict.fromkeys(find_reachable_nodes(node, edges[skipped:]), node**2 + 1)
        )
    node_values = create_df(
        spark, [(node, node**2 + 1) for node in nodes], "unit BIGINT, weight BIGINT"
    )
    edges_with_unknown_node = create_df(
        spark,
        [*edges[skipped:], (nodes[5], 9_999), (9_999, nodes[6])],
        "unit BIGINT, above BIGINT",
    )
    assert_same_rows(
        rollup_hierarchy(node_values, edges_with_unknown_node), expected.items()
    )


def test_rollup_handles_long_chain_under_large_cycle(spark):
    node_values = spark.range(40_000).selectExpr("id AS unit", "1 AS size")
    edges = node_values.selectExpr("unit", "if(unit = 39999, 20000, unit + 1) AS above")
    expected = [(node, node + 1 if node < 20_000 else 40_000) for node in range(40_000)]
    assert_same_rows(rollup_hierarchy(node_values, edges), expected)


def test_rollup_avoids_transitive_closure_for_redundant_grandparent_edges(spark):
    node_values = spark.range(3_000).selectExpr("id AS unit", "1 AS size")
    edges = node_values.selectExpr(
        "unit", "explode(array(unit + 1, unit + 2)) AS above"
    )
    with mock.patch.object(hierarchy, "ancestors", wraps=ancestors) as ancestors_spy:
        assert_same_rows(
            rollup_hierarchy(node_values, edges),
            [(node, node + 1) for node in range(3_000)],
        )
    assert ancestors_spy.call_args.args[0].isEmpty()


def test_rollup_preserves_connectivity_of_complete_graph(spark):
    edges = create_df(
        spark,
        [(child, parent) for child in range(3) for parent in range(3)],
        "unit BIGINT, above BIGINT",
    )
    node_values = spark.range(3).selectExpr("id AS unit", "1 AS size")
    assert_same_rows(
        rollup_hierarchy(node_values, edges), [(node, 3) for node in range(3)]
    )


def temperature_groups():
    rng = random.Random(7)
    return {
        "noisy": [rng.gauss(60, 5) for _ in range(300)] + [1e7, -999.0, 150.0, 95.0],
        "stuck": [0.1] * 50 + [1e7],
        "onion": [rng.random() for _ in range(40)]
        + [4.0**power for power in range(2, 9)],
        "single": [70.0],
        "two levels": [rng.choice([40, 58]) + rng.randint(0, 6) for _ in range(200)],
    }


def create_readings_df(spark, groups):
    rows = [
        (0, name, 0, float(value), 0)
        for name, values in groups.items()
        for value in values
    ]
    return create_df(spark, rows, schemas.READINGS)


@pytest.mark.parametrize("max_in_row", [0, 20, 10_000])
def test_in_row_and_multi_pass_sigma_clipping_match_reference(spark, max_in_row):
    expected = []
    for name, values in temperature_groups().items():
        inliers, previous = values, None
        while inliers != previous:
            previous, mean, sd = (
                inliers,
                statistics.fmean(inliers),
                statistics.pstdev(inliers),
            )
            inliers = [value for value in inliers if abs(value - mean) <= 3 * sd + 1e-6]
        expected.append((name, len(inliers), len(values) - len(inliers), mean, sd))
    result = compute_clipped_baselines(
        create_readings_df(spark, temperature_groups()), max_in_row=max_in_row
    ).collect()
    assert_same_rows(result, expected)
    assert {row.id for row in result if row.sd_temperature == 0} == {"stuck", "single"}


def test_sigma_clipping_terminates_when_variance_overflows(spark):
    result = compute_clipped_baselines(
        create_readings_df(spark, {"wild": [1.7e308, -1.7e308, 0.0]})
    ).first()
    assert (result.n_kept, result.n_discarded) == (3, 0)


@pytest.mark.parametrize("max_in_row", [0, 20, 10_000])
def test_in_row_and_multi_pass_thresholds_match_reference(spark, max_in_row):
    groups, expected = temperature_groups(), []
    for city, values in enumerate(groups.values()):
        threshold, previous = 60.5, None
        while threshold != previous:
            previous = threshold
            hot = [value for value in values if threshold < value <= 200]
            normal = [value for value in values if -100 <= value <= threshold]
            if hot and normal:
                threshold = round(
                    (statistics.fmean(hot) + statistics.fmean(normal)) / 2, 6
                )
        expected.append((city, threshold, len(hot), len(normal)))
    registry = create_df(
        spark,
        [(name, city, None) for city, name in enumerate(groups)],
        schemas.SENSOR_REGISTRY,
    )
    assert_same_rows(
        compute_city_thresholds(
            create_readings_df(spark, groups), registry, max_in_row=max_in_row
        ),
        expected,
    )


def test_per_key_ridge_regression_matches_numpy(spark):
    rng = random.Random(8)
    rows = [
        (key, rng.random(), rng.random(), rng.random())
        for key in "a" * 50 + "bbb" + "c"
    ]
    samples_by_key = defaultdict(list)
    for key, *values in rows:
        samples_by_key[key].append([1.0, *values])
    expected = []
    for key, values in samples_by_key.items():
        x = np.array(values)[:, :3]
        y = np.array(values)[:, 3]
        expected.append(
            (key, *np.linalg.solve(x.T @ x + np.diag([0, 0.5, 0.5]), x.T @ y).tolist())
        )
    df = create_df(spark, rows, "key STRING, u DOUBLE, v DOUBLE, y DOUBLE")
    assert_same_rows(
        fit_per_key(df, "key", col("y"), {"u": col("u"), "v": col("v")}, 0.5), expected
    )


@pytest.mark.usefixtures("small_and_large")
def test_saved_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, tmp_path
):
    ids = spark.range(100_000).selectExpr(
        "concat('sensor_', id) AS key", "id < 20000 AS listed"
    )
    members = ids.filter("listed").select("key")
    SplitBlockBloomFilter.build(
        members.union(members).union(create_df(spark, [(None,)], "key STRING")), "key"
    ).save(f"{tmp_path}/s")

    bloom_filter = SplitBlockBloomFilter.load(spark, f"{tmp_path}/s")
    match_counts = Counter(
        row.listed for row in bloom_filter.filter(ids, "key").collect()
    )
    assert match_counts[True] == 20_000 and match_counts[False] < 0.001 * 80_000
    assert {data_type for _, data_type in bloom_filter.blocks.dtypes} == {"bigint"}
    assert math.isclose(bloom_filter.n_blocks * 512, 24 * 20_000, rel_tol=0.2)


def test_prefilter_history_keeps_batch_keys_with_few_false_positives(spark):
    schema = "id STRING, temperature DOUBLE"
    matching_rows = [(None, math.nan), ("a", 0.0), ("a", None)]
    history = create_df(
        spark, matching_rows + [("b", float(i)) for i in range(5_000)], schema
    )
    filtered = prefilter_history(
        history,
        create_df(spark, [(None, math.nan), ("a", -0.0), ("a", None)], schema),
        history.columns,
    )
    assert_same_rows(filtered.filter("id IS DISTINCT FROM 'b'"), matching_rows)
    assert filtered.count() < 50 and "SortMergeJoin" not in executed_plan(filtered)


@pytest.mark.usefixtures("as_if_large")
def test_salted_join_preserves_columns_with_special_or_conflicting_names(spark):
    df = spark.range(200).select(
        (col("id") % 2).alias("key"), col("id").alias("a.`b"), lit(7).alias("_Salt")
    )
    lookup_df = spark.range(2).selectExpr("id AS key", "8 AS _salt_")
    joined = lookup_join(df, lookup_df, ["key"], "inner")
    assert joined.columns == ["key", "a.`b", "_Salt", "_salt_"]
    assert sorted(map(tuple, joined.collect())) == sorted(
        (i % 2, i, 7, 8) for i in range(200)
    )

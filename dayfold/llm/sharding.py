"""Size-balanced sharding that clusters similar documents into the leaves of a k-d tree."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    floor,
    lit,
    min_by,
    octet_length,
    pmod,
    row_number,
    shiftleft,
    shiftrightunsigned,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType

from dayfold.functions.search import literal_array
from dayfold.llm.tables import (
    ScratchSpace,
    doc_id_sort_key,
    make_unique_column_names,
    text_or_empty,
)
from dayfold.operators.skew import get_shuffle_partitions

ROW_OVERHEAD_BYTES = 16
# The tree is part of the query plan, and has a node per shard.
MAX_SHARDS = 1 << 20

# Bit layout of a row's position along a dimension: its coordinate, then text and id hashes as tiebreakers.
_COORDINATE_BITS = 22
_TEXT_BITS = 14
_ID_BITS = 26
_POSITION_UPPER_BOUND = 1 << (_COORDINATE_BITS + _TEXT_BITS + _ID_BITS)
_NUM_BINS = 1024


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[str],
    target_bytes: int = 1 << 30,
    shards: int | None = None,
) -> DataFrame:
    """Add each document's ``size``, zero-based ``shard`` and zero-based ``slot`` within that shard.

    The size is the text's UTF-8 length plus 16, and may be one of the ``dimensions``. The shard count is derived
    from ``target_bytes`` unless ``shards`` is given. A node covering several shards is split along the dimension
    in which its rows span the largest fraction of the table's range. The split point is the exact size-weighted
    median or, for an odd shard count, the quantile matching the number of shards on each side. Finding it shuffles
    no documents: repeated passes over a coordinate table narrow it down for all nodes of a level at once.

    Numeric values keep their order. Other values are categorical and ordered by hash. Nulls, NaN and infinities
    sort first. Ties are broken by text and then id, so one source or duplicate group can span many shards, and
    only rows with the same id, text and dimension values cannot be separated. No shard is empty if there are
    enough distinct rows. A text larger than the target produces an oversized shard.
    """
    docs = docs.withColumn(
        "size", (octet_length(text_or_empty()) + ROW_OVERHEAD_BYTES).cast("long")
    )
    point_col, node_col, bucket_col, offset_col = make_unique_column_names(
        docs, "point", "node", "cell", "before"
    )
    values = array(*(_to_numeric(docs, name) for name in dimensions))
    tiebreaker = shiftleft(
        _hash_bits(text_or_empty(), _TEXT_BITS), _ID_BITS
    ) + _hash_bits(doc_id_sort_key(), _ID_BITS)

    with ScratchSpace(docs.sparkSession) as scratch:
        raw_points = scratch.store(
            docs.select("size", values.alias("values"), tiebreaker.alias("tie"))
        )
        total_bytes, lows, highs = raw_points.agg(
            F.sum("size"), *_axis_bounds("values", len(dimensions))
        ).first()
        if shards is None:
            shards = max(1, math.ceil((total_bytes or 0) / target_bytes))
        if not 1 <= shards <= MAX_SHARDS:
            raise ValueError(
                f"the number of shards must be between 1 and {MAX_SHARDS}, not {shards}"
            )

        points = raw_points.select(
            "size", _point(col("values"), col("tie"), lows, highs).alias("point")
        )
        points = points.withColumn("node", lit(0))
        docs = docs.withColumns(
            {point_col: _point(values, tiebreaker, lows, highs), node_col: lit(0)}
        )
        leaf_counts = [shards]
        while len(leaf_counts) < shards:
            axes, splits = _compute_level_splits(points, leaf_counts, len(dimensions))
            points = points.withColumn(
                "node",
                _child_node(col("node"), col("point"), leaf_counts, axes, splits),
            )
            docs = docs.withColumn(
                node_col,
                _child_node(col(node_col), col(point_col), leaf_counts, axes, splits),
            )
            leaf_counts = [
                child_count
                for count in leaf_counts
                for child_count in (count // 2, count - count // 2)
                if child_count
            ]

        # A shard may be too large for one task, so number its rows per hash bucket and add each bucket's row offset.
        num_buckets = math.ceil(8 * get_shuffle_partitions(docs.sparkSession) / shards)
        counts = points.groupBy(
            col("node").alias(node_col),
            pmod(F.hash("point"), lit(num_buckets)).alias(bucket_col),
        ).count()
        preceding_rows = F.sum("count").over(
            Window.partitionBy(node_col).orderBy(bucket_col)
        ) - col("count")
        bucket_offsets = scratch.store(
            counts.select(node_col, bucket_col, preceding_rows.alias(offset_col)),
            keep=True,
        )

    docs = docs.withColumn(bucket_col, pmod(F.hash(point_col), lit(num_buckets))).join(
        bucket_offsets, [node_col, bucket_col], "left"
    )
    slot = (
        col(offset_col)
        + row_number().over(
            Window.partitionBy(node_col, bucket_col).orderBy(
                col(point_col)[0], "doc_id"
            )
        )
        - 1
    )
    return docs.withColumns({"shard": col(node_col), "slot": slot}).drop(
        point_col, node_col, bucket_col, offset_col
    )


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write the result of :func:`assign_shards` as one Parquet file per shard, sorted by slot."""
    sharded.repartition("shard").sortWithinPartitions(
        "shard", "slot"
    ).write.partitionBy("shard").parquet(output_dir)


def _hash_bits(value: Column, bits: int) -> Column:
    return shiftrightunsigned(xxhash64(value), 64 - bits)


def _to_numeric(docs: DataFrame, name: str) -> Column:
    if isinstance(docs.schema[name].dataType, NumericType):
        value = docs[name].cast("double")
        return when(F.abs(value) < math.inf, value / 2)
    return when(
        docs[name].isNotNull(), _hash_bits(docs[name], _COORDINATE_BITS).cast("double")
    )


def _axis_bounds(array_col: str, num_dimensions: int) -> list[Column]:
    return [
        array(*(agg_func(col(array_col)[axis]) for axis in range(num_dimensions)))
        for agg_func in (F.min, F.max)
    ]


def _point(
    values: Column,
    tiebreaker: Column,
    lows: Sequence[float | None],
    highs: Sequence[float | None],
) -> Column:
    """Return the row's position along each dimension, min-max scaled to a common range."""

    def encode_position(value: Column, low: float | None, high: float | None) -> Column:
        normalized = (value - (low or 0.0)) / (high - low if high != low else 1.0)
        coordinate = coalesce(
            floor(normalized * ((1 << _COORDINATE_BITS) - 2)) + 1, lit(0)
        )
        return shiftleft(coordinate, _TEXT_BITS + _ID_BITS) + tiebreaker

    return array(
        *(
            encode_position(values[axis], *bounds)
            for axis, bounds in enumerate(zip(lows, highs))
        )
    )


def _child_node(
    node: Column,
    point: Column,
    leaf_counts: list[int],
    axes: list[int],
    splits: list[int],
) -> Column:
    """Return the row's node on the next level. Nodes are numbered left to right, so last-level ids are shard ids."""
    left_child_ids = [0]
    for count in leaf_counts:
        left_child_ids.append(left_child_ids[-1] + min(count, 2))
    goes_right = (
        point[literal_array(axes, "int")[node]] >= literal_array(splits, "bigint")[node]
    )
    return literal_array(left_child_ids, "int")[node] + goes_right.cast("int")


def _compute_level_splits(
    points: DataFrame, leaf_counts: list[int], num_dimensions: int
) -> tuple[list[int], list[int]]:
    """Return each node's widest axis and the split point where its right child starts, given its target leaf count."""
    axes, splits, intervals = (
        [0] * len(leaf_counts),
        [_POSITION_UPPER_BOUND] * len(leaf_counts),
        {},
    )
    for node, lows, highs in (
        points.groupBy("node").agg(*_axis_bounds("point", num_dimensions)).collect()
    ):
        if leaf_counts[node] > 1:
            widths = [high - low for low, high in zip(lows, highs)]
            axes[node] = widths.index(max(widths))
            intervals[node] = lows[axes[node]], highs[axes[node]]

    projected = points.withColumn(
        "position", col("point")[literal_array(axes, "int")[col("node")]]
    )
    while intervals:
        for node, low, high, goes_left in _find_median_bins(
            projected, leaf_counts, intervals
        ).collect():
            if node in intervals:
                intervals[node], splits[node] = (low, high), low + goes_left
        intervals = {
            node: (low, high) for node, (low, high) in intervals.items() if low < high
        }
    return axes, splits


def _find_median_bins(
    projected: DataFrame, leaf_counts: list[int], intervals: dict[int, tuple[int, int]]
) -> DataFrame:
    """Return the bounds of the histogram bin containing each node's weighted median, and whether it goes left."""
    lows, highs = zip(
        *(
            intervals.get(node, (_POSITION_UPPER_BOUND, _POSITION_UPPER_BOUND))
            for node in range(len(leaf_counts))
        )
    )
    low, high, leaf_count = (
        literal_array(values, "bigint")[col("node")]
        for values in (lows, highs, leaf_counts)
    )
    position = col("position")
    bin_index = call_function(
        "div", position - low, call_function("div", high - low, lit(_NUM_BINS)) + 1
    )
    bins = projected.groupBy(
        "node",
        when(position < low, -1)
        .when(position > high, _NUM_BINS)
        .otherwise(bin_index)
        .alias("bin"),
    )
    bins = bins.agg(
        F.sum("size").alias("size"),
        F.count("*").alias("rows"),
        F.min(position).alias("low"),
        F.max(position).alias("high"),
    )

    node_window = Window.partitionBy("node")
    cumulative_window = Window.partitionBy("node").orderBy("bin")
    left_leaves = floor(leaf_count / 2)
    excess_bytes = F.sum("size").over(cumulative_window) - F.sum("size").over(
        node_window
    ) * (left_leaves / leaf_count)
    left_rows = F.sum("rows").over(cumulative_window)
    surplus_right_rows = (
        F.sum("rows").over(node_window) - left_rows - (leaf_count - left_leaves)
    )
    reached_target = (excess_bytes >= 0) & (left_rows >= left_leaves) | (
        surplus_right_rows <= 0
    )
    goes_left = (2 * excess_bytes <= col("size")) & (surplus_right_rows >= 0) | (
        left_rows - col("rows") < left_leaves
    )
    candidate_bins = bins.withColumns(
        {"reached": reached_target, "goes_left": goes_left}
    ).filter("reached")
    return candidate_bins.groupBy("node").agg(
        *(min_by(name, "bin") for name in ("low", "high", "goes_left"))
    )

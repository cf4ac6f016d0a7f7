"""Skewed key detection and skew-aware joins."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    element_at,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

from dayfold.functions.search import count_at_most, literal_array
from dayfold.operators.rows import cached

# A key is skewed when its rows exceed one split. Each shuffle partition gets many splits to keep tasks
# balanced. The split count is capped to bound the metadata that is collected or broadcast, and a minimum
# split size keeps the overhead of splitting from outweighing the benefit.
SPLITS_PER_PARTITION = 16
MAX_SPLITS = 20_000
MIN_SPLIT_ROWS_SETTING = "spark.dayfold.skew.minShareRows"
DEFAULT_MIN_SPLIT_ROWS = 10_000

_SAMPLES_PER_SPLIT = 20
_ROW_OVERHEAD_BYTES = 32
_SALT = "_salt"


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def key_hash(key_cols: Sequence[Column | str]) -> Column:
    """Hash zero or more key columns. A collision only causes a key to be split unnecessarily."""
    return xxhash64(lit(0), *key_cols)


def find_skewed_keys(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str] = ()
) -> dict[int, list[tuple]]:
    """Map the hash of each skewed key to its split boundaries, as values of ``order_cols``.

    Like Spark's range partitioning, this scans the input once and collects a few sample rows per split,
    regardless of input size. Sampling affects only how work is distributed, never the result.
    """
    spark = df.sparkSession
    min_split_rows = int(
        spark.conf.get(MIN_SPLIT_ROWS_SETTING, str(DEFAULT_MIN_SPLIT_ROWS))
    )
    stride = min(_SAMPLES_PER_SPLIT, min_split_rows)
    max_samples = stride * min(
        SPLITS_PER_PARTITION * get_shuffle_partitions(spark), MAX_SPLITS
    )
    # Sample enough rows for the minimum split size, then downsample if that would produce too many splits.
    with cached(
        df.select(key_hash(key_cols), *order_cols).sample(
            fraction=stride / min_split_rows, seed=0
        )
    ) as sample:
        if len(sampled_rows := sample.head(max_samples + 1)) > max_samples:
            sampled_rows = sample.sample(
                fraction=max_samples / sample.count(), seed=1
            ).collect()

    samples_by_key = defaultdict(list)
    for hashed_key, *sort_key in sampled_rows:
        samples_by_key[hashed_key].append(tuple(sort_key))
    return {
        hashed_key: sorted(samples)[stride::stride]
        for hashed_key, samples in samples_by_key.items()
        if len(samples) > stride
    }


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table. Supports inner, left, semi and anti joins.

    If its measured size is within ``spark.sql.autoBroadcastJoinThreshold``, the lookup table is broadcast
    to avoid shuffling ``df``. Otherwise both sides are shuffled: each skewed key is salted with one salt
    value per split, and only the lookup rows for that key are replicated across its salts.
    """
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), list(on), how)

    split_points = find_skewed_keys(df, on)
    if not split_points:
        return df.join(lookup_df, list(on), how)

    skewed_keys = sorted(split_points)
    split_counts = literal_array(
        [len(split_points[key]) + 1 for key in skewed_keys], "int"
    )
    # Equal numbers of different types hash differently, so cast the join key to the types in df on both sides.
    hashed_key = key_hash([col(name).try_cast(df.schema[name].dataType) for name in on])
    num_salts = when(
        hashed_key.isin(skewed_keys),
        element_at(split_counts, count_at_most(skewed_keys, hashed_key)),
    ).otherwise(1)
    salt_col = _SALT
    existing_cols = {name.lower() for name in df.columns + lookup_df.columns}
    while salt_col in existing_cols:
        salt_col += "_"
    salted_df = df.withColumn(salt_col, pmod(salt_hash(df), num_salts))
    replicated_df = lookup_df.withColumn(
        salt_col, explode(sequence(lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [*on, salt_col], how).drop(salt_col)


def salt_hash(df: DataFrame) -> Column:
    """Return an evenly distributed row hash. It includes the partition ID so that duplicate rows spread out too."""
    hashable_cols = [
        field.name.replace("`", "``")
        for field in df.schema
        if isinstance(field.dataType, AtomicType)
    ]
    return F.hash(spark_partition_id(), *(f"`{name}`" for name in hashable_cols))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the uncompressed size of ``df``, computed eagerly, is within the broadcast threshold."""
    threshold = _parse_bytes(
        df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    )
    if threshold < 0:
        return False
    row_bytes = sum(map(_field_bytes, df.schema), lit(_ROW_OVERHEAD_BYTES))
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= threshold


def _field_bytes(field: StructField) -> Column:
    value = col(field.name)
    if isinstance(field.dataType, (StringType, BinaryType)):
        return 8 + coalesce(octet_length(value), lit(0))
    if isinstance(field.dataType, AtomicType):
        return lit(8)
    return 8 + coalesce(octet_length(to_json(value)), lit(0))


def _parse_bytes(size: str) -> int:
    """Parse a Spark size setting such as ``-1``, ``10485760b`` or ``10MB`` into bytes."""
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)

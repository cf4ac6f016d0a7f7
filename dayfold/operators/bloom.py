"""A DataFrame-backed Bloom filter that can exceed the memory of a single machine."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from dayfold.operators.skew import fits_broadcast, key_hash, lookup_join

_WORD_COLUMNS = [f"_word{index}" for index in range(8)]
_BLOCK_BITS = 64 * len(_WORD_COLUMNS)
_SCHEMA = ", ".join(f"{name} BIGINT" for name in ["_block", *_WORD_COLUMNS, "n_blocks"])
# Prefilter only when the ratio of history rows to batch rows exceeds this.
_MIN_PREFILTER_RATIO = 4


@dataclass(frozen=True)
class SplitBlockBloomFilter:
    """A split-block Bloom filter (Putze, Sanders and Singler, 2007) with one row per 512-bit block.

    Each key sets one bit in every word of a single block, so building is an aggregation and probing is
    a single equi-join, which broadcasts the filter if it is small enough. The keys are not stored.
    """

    blocks: DataFrame
    n_blocks: int

    @classmethod
    def build(
        cls, keys: DataFrame, key_col: str, bits_per_key: int = 24
    ) -> SplitBlockBloomFilter:
        """Build a filter from the non-null keys. At 24 bits per key, the false positive rate is about 0.01%."""
        keys = keys.select(key_col).dropna()
        n_keys = keys.agg(approx_count_distinct(key_col)).first()[0]
        n_blocks = max(1, math.ceil(n_keys * bits_per_key / _BLOCK_BITS))
        word_aggs = [
            bit_or(mask).alias(word) for word, mask in _bit_masks(key_col).items()
        ]
        return cls(
            keys.groupBy(_block_index(key_col, n_blocks).alias("_block")).agg(
                *word_aggs
            ),
            n_blocks,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SplitBlockBloomFilter:
        blocks = spark.read.schema(_SCHEMA).parquet(path)
        first_row = blocks.select("n_blocks").first()
        return cls(blocks.drop("n_blocks"), first_row.n_blocks if first_row else 1)

    def save(self, path: str) -> None:
        """Write the filter to a new directory as Parquet."""
        self.blocks.withColumn(
            "n_blocks", lit(self.n_blocks).cast("bigint")
        ).write.parquet(path)

    def filter(self, df: DataFrame, key_col: str) -> DataFrame:
        """Return all rows whose key is in the filter, plus any false positives. Null keys never match."""
        probe_df = df.filter(col(key_col).isNotNull()).withColumn(
            "_block", _block_index(key_col, self.n_blocks)
        )
        all_bits_set = reduce(
            and_,
            [
                col(word).bitwiseAND(mask) != 0
                for word, mask in _bit_masks(key_col).items()
            ],
        )
        return (
            lookup_join(probe_df, self.blocks, ["_block"], "inner")
            .filter(all_bits_set)
            .select(*df.columns)
        )


def prefilter_history(
    history: DataFrame,
    batch: DataFrame,
    key_cols: Sequence[str],
    *,
    batch_rows: int | None = None,
    most_history_rows: float = math.inf,
) -> DataFrame:
    """Return a superset of the ``history`` rows whose key occurs in ``batch``, using null-safe matching.

    Call this before comparing a batch with full days of history, so the shuffle scales with the batch size.
    History is returned unfiltered if it is too small to benefit or the Bloom filter is too large to broadcast.
    The size check counts both sides; pass ``batch_rows`` or the upper bound ``most_history_rows`` to save counts.
    """
    row_threshold = _MIN_PREFILTER_RATIO * (
        batch.count() if batch_rows is None else batch_rows
    )
    if most_history_rows <= row_threshold or history.count() <= row_threshold:
        return history
    bloom_filter = SplitBlockBloomFilter.build(
        batch.select(key_hash(key_cols).alias("_key")), "_key", bits_per_key=12
    )
    if not fits_broadcast(bloom_filter.blocks):
        return history
    return bloom_filter.filter(
        history.withColumn("_key", key_hash(key_cols)), "_key"
    ).drop("_key")


def _block_index(key_col: str, n_blocks: int) -> Column:
    return pmod(xxhash64(key_col), lit(n_blocks))


def _bit_masks(key_col: str) -> dict[str, Column]:
    """Return the key's single-bit mask for each word, each derived from six bits of a second hash."""
    bit_hash = xxhash64(lit("bits"), key_col)
    return {
        word: call_function(
            "shiftleft",
            lit(1).cast("bigint"),
            shiftright(bit_hash, 6 * index).bitwiseAND(63),
        )
        for index, word in enumerate(_WORD_COLUMNS)
    }

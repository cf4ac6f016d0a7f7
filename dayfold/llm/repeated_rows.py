"""Skew-tolerant join of per-key results back to input rows that may be heavily duplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from dayfold.llm.tables import ScratchSpace, make_unique_column_names
from dayfold.operators.skew import lookup_join


def join_and_mark_first(
    df: DataFrame,
    keys: DataFrame,
    results: DataFrame,
    is_first_col: str,
    scratch: ScratchSpace,
) -> DataFrame:
    """Left-join ``results``, which has at most one row per key, and flag exactly one row per key in ``is_first_col``.

    ``keys`` holds the non-null join keys of every row and is cheaper to read than ``df``. Rows with duplicate keys
    are split off and assigned ids, and the lowest id per key is flagged. Unlike a window partitioned by the key,
    this never collects a whole group in one task, and flags rows with unique keys without a sort or shuffle.
    """
    key_cols = keys.columns
    duplicate_keys = (
        keys.groupBy(*key_cols).count().filter("count > 1").select(*key_cols)
    )
    if not duplicate_keys.count():
        return df.join(results, key_cols, "left").withColumn(is_first_col, lit(True))

    (row_id_col,) = make_unique_column_names(df, "number")
    duplicate_keys = scratch.store(duplicate_keys, keep=True)
    unique_rows, duplicate_rows = (
        lookup_join(df, duplicate_keys, key_cols, how)
        for how in ("left_anti", "left_semi")
    )
    duplicate_rows = scratch.store(
        duplicate_rows.withColumn(row_id_col, monotonically_increasing_id()), keep=True
    )
    first_ids = (
        duplicate_rows.groupBy(*key_cols)
        .agg(F.min(row_id_col).alias(row_id_col))
        .select(row_id_col, lit(True).alias(is_first_col))
    )
    marked = lookup_join(duplicate_rows, results, key_cols, "left").join(
        first_ids, row_id_col, "left"
    )
    marked = marked.withColumn(is_first_col, col(is_first_col).isNotNull()).drop(
        row_id_col
    )
    return (
        unique_rows.join(results, key_cols, "left")
        .withColumn(is_first_col, lit(True))
        .unionByName(marked)
    )

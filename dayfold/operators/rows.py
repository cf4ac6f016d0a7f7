"""Common DataFrame transformations shared across jobs."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    floor,
    least,
    lit,
    raise_error,
    sequence,
    when,
)

# Column holding the rejection reason. Null for accepted rows.
REASON_COLUMN = "reason"

_COPIES_PER_CHUNK = 10_000


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of the block. Partitions lost with an executor are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def estimate_row_count(rows: DataFrame) -> int:
    """Return the row count from plan statistics (e.g. of a materialized cache), falling back to ``count()``."""
    # A DataFrame memoizes its query plan, so a new one is needed to pick up the cache.
    row_count = (
        rows.select("*")._jdf.queryExecution().optimizedPlan().stats().rowCount()
    )
    return int(row_count.get()) if row_count.isDefined() else rows.count()


def with_column_no_pushdown(rows: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column like ``withColumn``, but block predicate pushdown for an expensive expression.

    The optimizer pushes a filter through a projection by inlining the expression once per reference.
    It cannot push it through a generator, so the value is wrapped in a single-element ``explode``.
    """
    return rows.withColumn(name, explode(array(expr)))


def filter_accepted(validated_df: DataFrame) -> DataFrame:
    """Return the rows with no rejection reason, dropping the reason column."""
    return validated_df.filter(col(REASON_COLUMN).isNull()).drop(REASON_COLUMN)


def filter_rejected(validated_df: DataFrame) -> DataFrame:
    """Return the rejected rows with their rejection reason."""
    return validated_df.filter(col(REASON_COLUMN).isNotNull())


def fail_on_rejected(validated_df: DataFrame) -> DataFrame:
    """Pass rows through unchanged, failing the query at execution time on any rejected row."""
    reason = col(REASON_COLUMN)
    check = when(reason.isNotNull(), raise_error(concat(lit("rejected as "), reason)))
    return with_column_no_pushdown(validated_df, REASON_COLUMN, check.cast("string"))


def sum_by_key(rows: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Group by ``key_cols`` and sum every other column. A sum over only nulls is 0."""
    value_cols = [name for name in rows.columns if name not in key_cols]
    return rows.groupBy(*key_cols).agg(
        *[coalesce(F.sum(name), lit(0)).alias(name) for name in value_cols]
    )


def collect_distinct_days(rows: DataFrame, *day_cols: Column | str) -> set[str]:
    """Collect the distinct non-null days in ``day_cols``. The result is bounded by date range, not data volume."""
    days_df = rows.select(explode(array(*day_cols)).alias("day")).dropna().distinct()
    return {row.day for row in days_df.collect()}


def count_excess_rows(
    rows: DataFrame, other_df: DataFrame, count_col: str
) -> DataFrame:
    """Return distinct rows more frequent in ``rows`` than in ``other_df``, with the difference in ``count_col``."""
    signed_df = rows.withColumn(count_col, lit(1)).unionByName(
        other_df.withColumn(count_col, lit(-1))
    )
    return sum_by_key(signed_df, rows.columns).filter(col(count_col) > 0)


def replicate_rows(
    rows: DataFrame, count_col: str, gather_by: Sequence[str]
) -> DataFrame:
    """Repeat each row ``count_col`` times, rebalancing partitions by ``gather_by``. Counts must be positive.

    Copies are shuffled as bounded chunks and exploded afterwards, so a row with a billion copies
    neither builds one huge array nor ends up in a single task.
    """
    remaining = explode(sequence(col(count_col), lit(1), lit(-_COPIES_PER_CHUNK)))
    return (
        rows.withColumn(count_col, remaining)
        .withColumn("_bundle", floor(col(count_col) / _COPIES_PER_CHUNK))
        .hint("rebalance", *gather_by, "_bundle")
        .withColumn(
            count_col,
            explode(sequence(lit(1), least(count_col, lit(_COPIES_PER_CHUNK)))),
        )
        .drop(count_col, "_bundle")
    )

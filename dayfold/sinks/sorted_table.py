"""Tables that support small lookups and updates at a cost independent of table size.

Rows are sorted within files of bounded size. Lookups use Parquet min/max statistics to skip files outside
their ranges, and updates rewrite only the files that contain an affected row.
"""

from __future__ import annotations

import posixpath
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import array, col, lit, when

from dayfold.functions.instants import HOUR_MS, day_of, floor_to, is_valid_timestamp
from dayfold.operators.skew import key_hash, lookup_join
from dayfold.sinks import sizing
from dayfold.sinks.folders import FILE, PartitionedTable, Snapshot

# Maximum rows per file, which also bounds how many rows a single-row update rewrites.
FILE_ROWS_SETTING = "spark.dayfold.state.fileRows"
DEFAULT_FILE_ROWS = 100_000

# A longer predicate would cost more to evaluate than it saves.
_MAX_RANGES = 16


@dataclass(frozen=True)
class BatchTimeRanges:
    """The UTC days of a batch's timestamps, and a few ranges of whole hours that cover those timestamps."""

    days: frozenset[str]
    spans: Sequence[tuple[int, int]]
    # Total row count of the batch, including rows without a valid timestamp.
    n_rows: int
    # The underlying aggregates: one row per hour and group.
    _hours: Sequence[Row] = field(default=(), compare=False, repr=False)

    @classmethod
    def of(
        cls,
        df: DataFrame,
        time_ms: Column,
        before_ms: Column | int = 0,
        after_ms: Column | int = 0,
        per: Sequence[str] = (),
    ) -> BatchTimeRanges:
        """Compute the ranges covering the valid timestamps in ``df``, each padded by at most a day on either side.

        To handle several groups in one pass, set ``per`` to the grouping columns. The padding may depend
        on these columns, and :meth:`only` selects a group.
        """
        hourly_df = df.groupBy(
            *per,
            when(is_valid_timestamp(time_ms), floor_to(time_ms, HOUR_MS)).alias("hour"),
        ).count()
        first = col("hour") - before_ms
        last = col("hour") + (HOUR_MS - 1 + after_ms)
        days = array(*map(day_of, (first, col("hour"), last))).alias("days")
        return cls._covering(
            hourly_df.select(
                first.alias("first"), last.alias("last"), days, "count", *per
            ).collect()
        )

    def only(self, **filters: str) -> BatchTimeRanges:
        """Return the time ranges for the rows whose ``per`` columns match ``filters``."""
        return self._covering(
            [
                row
                for row in self._hours
                if all(row[name] == filters[name] for name in filters)
            ]
        )

    @classmethod
    def _covering(cls, hourly_rows: Sequence[Row]) -> BatchTimeRanges:
        valid_rows = [row for row in hourly_rows if row.first is not None]
        # Sort starts and ends separately, since one group's padded hour may be nested within another's.
        bounds = list(
            zip(
                sorted(row.first for row in valid_rows),
                sorted(row.last for row in valid_rows),
            )
        )
        gaps = {i: bounds[i][0] - bounds[i - 1][1] for i in range(1, len(bounds))}
        splits = sorted(
            i
            for i in sorted(gaps, key=gaps.get, reverse=True)[: _MAX_RANGES - 1]
            if gaps[i] > 1
        )
        spans = [
            (bounds[start][0], bounds[end - 1][1])
            for start, end in zip([0, *splits], [*splits, len(bounds)])
            if end
        ]
        days = frozenset(day for row in hourly_rows for day in row.days if day)
        return cls(days, spans, sum(row["count"] for row in hourly_rows), hourly_rows)

    def overlap(self, start_col: str, end_col: str | None = None) -> Column:
        """Build a Parquet pushdown predicate for stored timestamps or intervals that overlap these ranges."""
        overlaps = (
            (col(start_col) <= last) & (col(end_col or start_col) >= first)
            for first, last in self.spans
        )
        return reduce(or_, overlaps, lit(False))


class SortedTable(PartitionedTable):
    """A Parquet table whose files are bounded in size and sorted by ``sort_col``."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        sort_col: str,
        partition_by: Sequence[str] = (),
    ) -> None:
        max_rows_per_file = int(
            spark.conf.get(FILE_ROWS_SETTING, str(DEFAULT_FILE_ROWS))
        )
        super().__init__(
            spark,
            root,
            schema,
            partition_by=partition_by,
            max_rows_per_file=max_rows_per_file,
        )
        self.order = sort_col

    def most_rows_in(self, snapshot: Snapshot) -> int:
        """Return an upper bound on the snapshot's row count without reading any files."""
        return len(snapshot.files) * self.max_rows_per_file

    def days_in(self, snapshot: Snapshot) -> list[str]:
        """Return the sorted day partitions that contain the snapshot's files."""
        return sorted(
            {
                self._partition_of(posixpath.dirname(file))[self.day_column]
                for file in snapshot.files
            }
        )

    def with_keys_of(
        self, df: DataFrame, key_cols: Sequence[str], snapshot: Snapshot | None = None
    ) -> Snapshot:
        """Prune ``snapshot``, or the whole table, to files with a key in ``df``. The key must include the sort column."""
        snapshot = snapshot or self.snapshot()
        if len(snapshot.files) <= 1:
            return snapshot
        candidates_df = snapshot.located()
        sort_values = [
            value for (value,) in df.select(self.order).distinct().head(_MAX_RANGES + 1)
        ]
        if len(sort_values) <= _MAX_RANGES:
            candidates_df = candidates_df.filter(
                reduce(or_, map(col(self.order).eqNullSafe, sort_values), lit(False))
            )
        hashed_key = key_hash(key_cols).alias("key")
        keys_df = df.select(hashed_key).distinct()
        return self.files_of(
            lookup_join(
                candidates_df.select(hashed_key, FILE), keys_df, ["key"], "left_semi"
            )
        )

    def _arranged(self, df: DataFrame) -> DataFrame:
        return sizing.repartition_for_write(df, self.partition_by).sortWithinPartitions(
            *self.partition_by, self.order
        )


def sorted_day_table(
    spark: SparkSession, root: str, columns: str, sort_col: str
) -> SortedTable:
    """Return a sorted table of ``columns`` partitioned by ``dt``."""
    return SortedTable(spark, root, f"{columns}, dt STRING", sort_col, ["dt"])

"""Quarantine sink for rows that fail validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from dayfold.functions.instants import format_utc_day, now_ms
from dayfold.operators.rows import REASON_COLUMN, filter_rejected
from dayfold.sinks.folders import PartitionedTable

# The UTC date on which a row was rejected. A rejected row may have no valid event time.
REJECTED_ON = "rejected_on"


class RejectedRowError(ValueError):
    """Raised when a row fails validation in strict mode."""


class Quarantine:
    """Stores rejected rows unchanged, partitioned by reason and day, so that they can be fixed and replayed.

    In ``strict`` mode, a rejected row fails the job instead of being stored.
    """

    def __init__(self, spark: SparkSession, root: str, *, strict: bool = False) -> None:
        self.table = PartitionedTable(
            spark, root, partition_by=[REASON_COLUMN, REJECTED_ON]
        )
        self.strict = strict

    def add(
        self, validated_df: DataFrame, commit_name: str, *, provisional: bool = False
    ) -> list[str]:
        """Append a batch's rejected rows. Jobs call this first, so strict mode fails before any of it is written."""
        return self.table.commit(
            self._rejected(validated_df), commit_name, provisional=provisional
        )

    def add_if_any(self, validated_df: DataFrame, commit_name: str) -> None:
        """Call :meth:`add` only if there are rejected rows, which is cheaper when rejections are rare."""
        if filter_rejected(validated_df).count():
            self.add(validated_df, commit_name)

    def replace(self, validated_df: DataFrame) -> None:
        """Overwrite the quarantine table with this run's rejected rows."""
        self.table.overwrite(self._rejected(validated_df))

    def read(self) -> DataFrame:
        return self.table.read().drop(REJECTED_ON)

    def _rejected(self, validated_df: DataFrame) -> DataFrame:
        rejected_df = filter_rejected(validated_df)
        if self.strict and (example := rejected_df.first()):
            raise RejectedRowError(
                f"rejected as {example[REASON_COLUMN]}: {example.asDict()}"
            )
        return rejected_df.withColumn(REJECTED_ON, format_utc_day(lit(now_ms())))

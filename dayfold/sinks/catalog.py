"""Helpers that keep the catalog in sync with an external table's directories."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

# Hive's native text SerDe, configured to read each line as a single value and never parse a line as null.
_HIVE_TEXT = r"""
    ROW FORMAT SERDE 'org.apache.hadoop.hive.serde2.lazy.LazySimpleSerDe'
    WITH SERDEPROPERTIES ('serialization.last.column.takes.rest' = 'true', 'serialization.null.format' = '\n')
    STORED AS TEXTFILE
"""


def create_table_if_not_exists(
    spark: SparkSession,
    name: str,
    schema: StructType,
    file_format: str,
    partition_by: Sequence[str],
    location: str,
) -> None:
    """Create an external table if it does not exist. Existing partition directories are not registered.

    With a Hive metastore, text tables use Hive DDL because Hive cannot read Spark's text tables.
    """
    is_hive_catalog = spark.conf.get("spark.sql.catalogImplementation") == "hive"
    storage_clause = (
        _HIVE_TEXT
        if is_hive_catalog and file_format == "text"
        else f"USING {file_format}"
    )
    partitioned_by_clause = (
        f"PARTITIONED BY ({', '.join(map(quoted_column, partition_by))})"
        if partition_by
        else ""
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {quote_identifier(name)} ({schema.toDDL()}) {storage_clause} "
        f"{partitioned_by_clause} LOCATION {quote_literal(location)}"
    )


def create_database_if_not_exists(
    spark: SparkSession, name: str, location: str
) -> None:
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quote_identifier(name)} LOCATION {quote_literal(location)}"
    )


def add_partitions(
    spark: SparkSession, name: str, partitions_by_path: Mapping[str, Mapping[str, str]]
) -> None:
    """Register only the given partitions, so the cost is independent of the table's partition count."""
    if partitions_by_path:
        clauses = [
            f"{_partition_clause(partition)} LOCATION {quote_literal(path)}"
            for path, partition in partitions_by_path.items()
        ]
        spark.sql(
            f"ALTER TABLE {quote_identifier(name)} ADD IF NOT EXISTS {' '.join(clauses)}"
        )


def drop_partitions(
    spark: SparkSession, name: str, partitions: Sequence[Mapping[str, str]]
) -> None:
    """Drop the given partitions from the catalog."""
    if partitions:
        spark.sql(
            f"ALTER TABLE {quote_identifier(name)} DROP IF EXISTS {', '.join(map(_partition_clause, partitions))}"
        )


def quoted_column(name: str) -> str:
    """Quote a single identifier for Spark SQL, treating any dots as part of the name."""
    return "`" + name.replace("`", "``") + "`"


def quote_identifier(name: str) -> str:
    """Quote a multipart identifier such as ``database.table`` for Spark SQL."""
    return ".".join(map(quoted_column, name.split(".")))


def quote_literal(text: str) -> str:
    """Escape and quote ``text`` as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _partition_clause(partition: Mapping[str, str]) -> str:
    partition_spec = ", ".join(
        f"{quoted_column(key)} = {quote_literal(value)}"
        for key, value in partition.items()
    )
    return f"PARTITION ({partition_spec})"

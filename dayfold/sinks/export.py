"""Read and write CSV exports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

# RFC 4180: quotes are escaped by doubling, backslashes are literal, and whitespace is preserved.
_CSV_OPTIONS = {
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def export_csv(
    df: DataFrame, output_dir: str, *, files: int | None = 1, separator: str = ","
) -> None:
    """Write ``df`` to ``output_dir`` as headerless CSV. Fail without writing if the directory already exists.

    A single file is convenient for spreadsheets but is written by a single task. For large tables, increase
    ``files``, or pass ``None`` to keep the existing partitioning and avoid a shuffle.
    """
    if files is not None:
        df = df.repartition(files)
    df.write.mode("errorifexists").options(
        sep=separator, quoteAll=True, **_CSV_OPTIONS
    ).csv(output_dir)


def read_export(
    spark: SparkSession, path: str, columns: Sequence[str], separator: str = ","
) -> DataFrame:
    """Read a CSV export as string columns, with empty fields as empty strings."""
    schema = StructType([StructField(name, StringType()) for name in columns])
    return (
        spark.read.schema(schema)
        .options(sep=separator, multiLine=True, **_CSV_OPTIONS)
        .csv(path)
        .fillna("")
    )

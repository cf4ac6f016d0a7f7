"""Document key columns and materialized intermediate tables that survive executor loss."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, conv, lit, sha2, substring

from dayfold.session import temporarily
from dayfold.storage import Storage, get_shared_dir

MAX_ID = 2**63 - 1
DIGEST_COLUMNS = ["digest_high", "digest_low"]

# Clean up shuffle files once a table is written, and split skewed joins even if that adds a shuffle.
_SCRATCH_WRITE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def text_or_empty(text_col: str = "text") -> Column:
    return coalesce(col(text_col), lit(""))


def doc_id_sort_key() -> Column:
    """Return ``doc_id`` as a non-null join and sort key, with null ids sorting last."""
    return coalesce(col("doc_id").cast("long"), lit(MAX_ID))


def text_digest(
    output_cols: Sequence[str] = DIGEST_COLUMNS, text_col: str = "text"
) -> dict[str, Column]:
    """Return 128 bits of the text's SHA-256 as two longs, which, unlike binary, Spark can aggregate without sorting."""
    hex_digest = sha2(text_or_empty(text_col), 256)
    halves = (
        conv(substring(hex_digest, start, 16), 16, -10).cast("long")
        for start in (1, 17)
    )
    # Make the keys non-nullable, or a join would compute them a second time for its null check.
    return {name: coalesce(half, lit(0)) for name, half in zip(output_cols, halves)}


def make_unique_column_names(df: DataFrame, *base_names: str) -> list[str]:
    """Return temporary column names that do not collide with the columns of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    prefix = "_"
    while any(prefix + base_name in existing_names for base_name in base_names):
        prefix += "_"
    return [prefix + base_name for base_name in base_names]


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a top-level column, evaluating the struct only once."""
    (temp_col,) = make_unique_column_names(df, "fields")
    df = df.withColumn(temp_col, struct)
    return df.withColumns(
        {field: col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


class ScratchSpace:
    """Context manager that writes intermediate tables to the shared directory and deletes them on exit."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._storage = Storage(spark)
        self._temporary: list[str] = []

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *_: object) -> None:
        for path in self._temporary:
            self._storage.discard_if_own(path)

    def store(self, df: DataFrame, keep: bool = False) -> DataFrame:
        """Materialize ``df`` as Parquet and read it back. Set ``keep`` for results read after the context exits."""
        path = self._storage.new_path(get_shared_dir(self._spark), "dayfold_")
        if not keep:
            self._temporary.append(path)
        with temporarily(self._spark, _SCRATCH_WRITE_CONF):
            df.write.option("compression", "zstd").parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

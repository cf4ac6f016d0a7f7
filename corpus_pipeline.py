"""Five-stage pipeline that turns raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_FOLDER TARGET_FOLDER

Each stage's output is materialized as Parquet, so losing an executor recomputes at most one stage.
Every stage except the last preserves its input columns, regardless of their names, and returns an empty DataFrame
for empty input. Only ``doc_id``, ``text`` and ``lang`` are read, and all three are nullable.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, get, lit, octet_length, size, struct, when

from dayfold.llm.chunks import get_tokenizer_path
from dayfold.llm.language import LanguageModel
from dayfold.llm.near_duplicates import group_near_duplicates
from dayfold.llm.packing import tokenize_and_split, pack_pieces
from dayfold.llm.quality import RuleCascade
from dayfold.llm.queries import WORD_TOKENIZER
from dayfold.llm.repeats import deduplicate_substrings
from dayfold.llm.tables import ScratchSpace, read_documents
from dayfold.session import get_session

# Low enough to catch any passage of 50 typical words, but high enough to skip common phrases.
MIN_REPEAT_BYTES = 200


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, contains no letters, or matches none of the labeled languages."""
    return LanguageModel(docs).keep_known(docs)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return RuleCascade.tuned_on(docs).keep(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest id per group. Documents with no words are always kept."""
    return _unwrap_rows(group_near_duplicates(_wrap_rows(docs)).filter("kept"), "text")


def drop_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all but the first occurrence of each long passage, and drop documents that become empty.

    ``n_chars`` is updated to match. Documents with nothing removed, including null and empty ones, are unchanged.
    """
    is_unchanged = size("removed") == 0
    first_removed = get("removed", 0)
    should_keep = is_unchanged | (
        first_removed.end - first_removed.start < octet_length("text")
    )
    deduped_df = deduplicate_substrings(_wrap_rows(docs), MIN_REPEAT_BYTES).filter(
        should_keep
    )
    if "n_chars" in docs.columns:
        length = F.length("kept_text").cast(docs.schema["n_chars"].dataType)
        n_chars = when(is_unchanged, col("row.n_chars")).otherwise(length)
        deduped_df = deduped_df.withColumn(
            "row", col("row").withField("n_chars", n_chars)
        )
    return _unwrap_rows(deduped_df, "kept_text")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and position in a 2,048-token sequence.

    Null or empty text yields a single EOS token. Duplicate rows each produce their own pieces.
    """
    return pack_pieces(
        tokenize_and_split(docs, get_tokenizer_path(WORD_TOKENIZER))
    ).withColumn("ids_crc32", crc32("ids"))


PIPELINE_STAGES: list[
    tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]
] = [
    ("language_id", keep_known_languages),
    ("quality_rules", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the ``documents`` table in ``sf_dir``."""
    docs = read_documents(spark, sf_dir)
    with ScratchSpace(spark) as scratch:
        for stage_number, (_, stage) in enumerate(PIPELINE_STAGES, 1):
            docs = scratch.store(
                stage(spark, docs, sf_dir), keep=stage_number == len(PIPELINE_STAGES)
            )
    return docs


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select the operator inputs and nest the rest in a ``row`` struct to avoid column name collisions."""
    return docs.select(
        "doc_id", "text", struct("*").withField("text", lit("")).alias("row")
    )


def _unwrap_rows(df: DataFrame, text_column: str) -> DataFrame:
    return df.select(
        col("row").withField("text", col(text_column)).alias("row")
    ).select("row.*")


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="the folder that holds documents.parquet")
    parser.add_argument("target", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    run(get_session(), arguments.data).write.parquet(arguments.target)

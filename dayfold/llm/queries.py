"""Queries that run each operator with its production settings on a dataset's ``documents`` table.

Texts and token ids are reported as digests, which makes two runs cheap to compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_sort,
    coalesce,
    col,
    crc32,
    get,
    lit,
    octet_length,
    sha2,
    size,
)

from dayfold.llm import bpe
from dayfold.llm.chunks import get_tokenizer_path
from dayfold.llm.language import LanguageModel
from dayfold.llm.licenses import scan_licenses
from dayfold.llm.near_duplicates import group_near_duplicates
from dayfold.llm.packing import tokenize_and_split, pack_pieces
from dayfold.llm.quality import EXTRA_RULES, RuleCascade
from dayfold.llm.repeats import deduplicate_substrings
from dayfold.llm.sharding import assign_shards
from dayfold.llm.tables import read_documents, text_or_empty
from dayfold.llm.text_measures import with_text_metrics
from dayfold.llm.token_counts import count_tokens, longest_prefix_within

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
SHARDS = 40
TOKEN_LIMIT = 512


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 40 size-balanced shards, clustered by language, source and size."""
    docs = read_documents(spark, data_dir).withColumn(
        "text_crc32", crc32(text_or_empty().cast("binary"))
    )
    law = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    sharded = assign_shards(docs, ["lang", "source", "size"], shards=SHARDS)
    return sharded.select(
        "doc_id", "size", "text_crc32", law, "shard", "slot", grown_shard
    )


def find_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best-matching license notice, if any, and all licenses detected in it."""
    best_notice = get("notices", 0)
    license_names = array_sort(array_distinct("notices.license"))
    return scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        "license",
        "dice",
        best_notice.start.alias("notice_start"),
        best_notice.end.alias("notice_end"),
        size("notices").alias("n_notices"),
        array_join(license_names, " AND ").alias("licenses"),
    )


def encode_and_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    return bpe.round_trip(
        read_documents(spark, data_dir), get_tokenizer_path(BYTE_TOKENIZER)
    ).select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 2,048-token sequences and return the position of each piece."""
    pieces = tokenize_and_split(
        read_documents(spark, data_dir), get_tokenizer_path(WORD_TOKENIZER)
    )
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def count_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the number of characters that fit within 512 tokens."""
    return count_tokens(
        read_documents(spark, data_dir), get_tokenizer_path(BYTE_TOKENIZER)
    ).select(
        "doc_id",
        _n_bytes(),
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
        longest_prefix_within(TOKEN_LIMIT).cast("long").alias("chars_within_limit"),
    )


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all occurrences of 400-byte substrings duplicated in the corpus and summarize the result per document."""
    removed_bytes = aggregate(
        "removed", lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    return deduplicate_substrings(
        read_documents(spark, data_dir), min_bytes=400, keep_first=False
    ).select(
        "doc_id",
        _n_bytes(),
        removed_bytes.alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2(coalesce("kept_bytes", lit(b"")), 256).alias("kept_sha256"),
    )


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 25% ``held_out`` split from model training."""
    fold = crc32(col("doc_id").cast("string").cast("binary")) % 4
    docs = read_documents(spark, data_dir).withColumn("held_out", fold.eqNullSafe(2))
    return (
        LanguageModel(docs.filter("not held_out"))
        .identify(docs)
        .select("doc_id", "held_out", "lang_pred", "score")
    )


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using two-word shingles and flag the one to keep in each group."""
    grouped = group_near_duplicates(
        read_documents(spark, data_dir), shingle_words=2, similarity=0.8
    )
    return grouped.select("doc_id", "n_shingles", "component_id", "kept")


def evaluate_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and quality flags. The two base rules use the metrics; a cascade runs the rest."""
    docs = read_documents(spark, data_dir)
    base_failed = (col("n_words") < 10) | (
        100 * col("n_repeat_words") > 20 * col("n_words")
    )
    passes_all_rules = (
        ~base_failed & RuleCascade.tuned_on(docs, EXTRA_RULES).rejected_by().isNull()
    )
    metric_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return with_text_metrics(docs).select(
        "doc_id",
        *metric_cols,
        base_failed.alias("base_failed"),
        passes_all_rules.alias("kept"),
    )


def _n_bytes() -> Column:
    return octet_length(text_or_empty()).cast("long").alias("n_bytes")

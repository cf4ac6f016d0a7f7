"""Mine log templates from malformed messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    max_by,
    min_by,
    posexplode,
    regexp_replace,
    replace,
    sort_array,
    split,
    struct,
    when,
    zip_with,
)

from dayfold.functions.text import strip_terminator
from dayfold.operators.bloom import prefilter_history
from dayfold.operators.records import POSITION_COLUMNS
from dayfold.operators.rows import REASON_COLUMN
from dayfold.operators.skew import lookup_join
from dayfold.storage import checkpoint_reliably, materialize_to_parquet

NUMBER_TOKEN = "<n>"
WILDCARD_TOKEN = "<*>"
NULL_TOKEN = "<null>"

_WHITESPACE_ESCAPES = {"\t": r"\t", "\r\n": r"\r\n", "\r": r"\r", "\n": r"\n"}
_QUOTED_FIELD_PATTERN = r"(?<!\S)'[^']*+(?:''[^']*+)*+'(?!\S)"
_MESSAGE_GROUP_KEY = [REASON_COLUMN, "n_tokens", "starts_with_number"]


def mine_templates(
    quarantined: DataFrame, receipts: DataFrame | None = None, min_support: float = 0.3
) -> DataFrame:
    """Group quarantined messages by ``reason`` and ``template``, with counts, an example and source partition stats.

    Numbers are masked first, and messages are grouped by reason, token count and whether they start with a number.
    A word is kept if it recurs at the same position in at least a ``min_support`` fraction of its group, and is
    replaced with a wildcard otherwise (Vaarandi, 2003). This needs only counts, with no pairwise comparison, and
    each message maps to exactly one template.

    If given, ``receipts`` map message positions to a ``sender_id`` and are used to trace each template to its senders.
    """
    messages = materialize_to_parquet(
        quarantined.select(*POSITION_COLUMNS, "appended_ms", "value", REASON_COLUMN)
        .withColumn("tokens", _tokenize(col("value")))
        .withColumns(
            {
                "n_tokens": array_size("tokens"),
                "starts_with_number": col("tokens")[0].startswith(NUMBER_TOKEN),
            }
        )
    )
    matched = lookup_join(
        messages,
        checkpoint_reliably(_find_frequent_words(messages, min_support)),
        _MESSAGE_GROUP_KEY,
        "left",
    )
    matched = matched.withColumn("template", _build_template())
    by_partition = matched.groupBy(REASON_COLUMN, "template", "topic_partition").agg(
        count("*").alias("n"),
        F.min(struct("appended_ms", *POSITION_COLUMNS, "value")).alias("first"),
        F.max("appended_ms").alias("last_ms"),
    )
    first_message = F.min("first")
    templates = by_partition.groupBy(REASON_COLUMN, "template").agg(
        F.sum("n").alias("n_messages"),
        count("*").alias("n_partitions"),
        max_by("topic_partition", struct("n", -col("topic_partition"))).alias(
            "main_partition"
        ),
        (F.max("n") / F.sum("n")).alias("main_partition_share"),
        first_message["appended_ms"].alias("first_ms"),
        F.max("last_ms").alias("last_ms"),
        first_message["topic_partition"].alias("example_partition"),
        first_message["msg_offset"].alias("example_offset"),
        first_message["value"].alias("example"),
    )
    return (
        templates
        if receipts is None
        else templates.join(
            _summarize_senders(matched, receipts), [REASON_COLUMN, "template"], "left"
        )
    )


def _summarize_senders(matched: DataFrame, receipts: DataFrame) -> DataFrame:
    """Return each template's known sender count, top sender and that sender's share. Receipts are deduplicated."""
    candidate_receipts = prefilter_history(receipts.dropna(), matched, POSITION_COLUMNS)
    with_sender = (
        matched.select(*POSITION_COLUMNS, REASON_COLUMN, "template")
        .join(candidate_receipts, list(POSITION_COLUMNS))
        .distinct()
    )
    by_sender = with_sender.groupBy(REASON_COLUMN, "template", "sender_id").count()
    return by_sender.groupBy(REASON_COLUMN, "template").agg(
        count("*").alias("n_senders"),
        min_by("sender_id", struct(-col("count"), "sender_id")).alias("main_sender"),
        (F.max("count") / F.sum("count")).alias("main_sender_share"),
    )


def _tokenize(value: Column) -> Column:
    """Split the text on spaces after masking numbers and quoted fields and escaping tabs and line breaks."""
    text = coalesce(strip_terminator(value), lit(NULL_TOKEN))
    text = regexp_replace(
        regexp_replace(text, _QUOTED_FIELD_PATTERN, WILDCARD_TOKEN),
        "[0-9]+",
        NUMBER_TOKEN,
    )
    for whitespace, escaped in _WHITESPACE_ESCAPES.items():
        text = replace(text, lit(whitespace), lit(f" {escaped} "))
    return split(text, " ")


def _find_frequent_words(messages: DataFrame, min_support: float) -> DataFrame:
    """Return each message group's ``frequent`` words by token position, at most ``1 / min_support`` per position."""
    words = messages.select(
        *_MESSAGE_GROUP_KEY, posexplode("tokens").alias("position", "word")
    )
    group_sizes = messages.groupBy(*_MESSAGE_GROUP_KEY).agg(
        count("*").alias("n_messages")
    )
    is_frequent = (col("count") > 1) & (col("count") >= min_support * col("n_messages"))
    return (
        lookup_join(
            words.groupBy(*words.columns).count(),
            group_sizes,
            _MESSAGE_GROUP_KEY,
            "inner",
        )
        .groupBy(*_MESSAGE_GROUP_KEY, "position")
        .agg(collect_list(when(is_frequent, col("word"))).alias("words"))
        .groupBy(*_MESSAGE_GROUP_KEY)
        .agg(
            sort_array(collect_list(struct("position", "words")))["words"].alias(
                "frequent"
            )
        )
    )


def _build_template() -> Column:
    def mask_infrequent_word(word: Column, frequent: Column) -> Column:
        is_marker = word.isin(NULL_TOKEN, *_WHITESPACE_ESCAPES.values())
        has_letters = replace(word, lit(NUMBER_TOKEN)).rlike(r"\p{L}")
        return when(
            array_contains(frequent, word) | is_marker | ~has_letters, word
        ).otherwise(WILDCARD_TOKEN)

    template = array_join(zip_with("tokens", "frequent", mask_infrequent_word), " ")
    return regexp_replace(
        template, rf"\Q{WILDCARD_TOKEN}\E(?: \Q{WILDCARD_TOKEN}\E)++", WILDCARD_TOKEN
    )

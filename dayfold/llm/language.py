"""Language identification using Ziv-Merhav cross-parsing.

A text is greedily parsed into the longest substrings (phrases) that occur in each language's sample. A phrase costs
the number of bits needed to reference it in that sample, which avoids bias towards languages with larger samples.
"""

from __future__ import annotations

import math
import pickle

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    concat,
    create_map,
    greatest,
    lit,
    pmod,
    row_number,
    shiftrightunsigned,
    substring,
    xxhash64,
)

from dayfold.llm.automaton import END_BYTE, SuffixAutomaton
from dayfold.llm.tables import expand_struct
from dayfold.llm.tasks import (
    lengths_to_offsets,
    make_text_udf,
    ship_package,
    to_struct_array,
    to_utf8_buffers,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 1024

_LETTER = r"\p{L}"
_SPACE = 0x20
_BLOCK_BYTES = 256
_EXCERPT_CHARACTERS = 400
_LENGTH_BITS = 8
_NON_LETTER_TO_SPACE = np.array(
    [byte if byte > 127 or chr(byte).isalpha() else _SPACE for byte in range(256)],
    np.uint8,
)


class LanguageModel:
    """Language classifier with one suffix automaton per ``lang`` label, built on the executors.

    Training uses a bounded sample per language: one excerpt from each of the ``sample_texts`` distinct texts with
    the smallest hashes, capped at ``sample_bytes`` per language and ``total_sample_bytes`` overall. The model is
    broadcast and uses about 20 bytes per sampled byte. Rows with no label or no letters are ignored, and
    duplicate texts count once.
    """

    def __init__(
        self,
        labelled_df: DataFrame,
        sample_texts: int = 500,
        sample_bytes: int = 1 << 17,
        total_sample_bytes: int = 1 << 22,
    ) -> None:
        spark = labelled_df.sparkSession
        ship_package(spark)
        valid_df = labelled_df.select("lang", "text").filter(
            col("lang").isNotNull() & col("text").rlike(_LETTER)
        )
        valid_df = valid_df.withColumn("hash", shiftrightunsigned(xxhash64("text"), 1))
        text_counts = dict(
            valid_df.groupBy("lang")
            .agg(approx_count_distinct("hash"))
            .head(MAX_LANGUAGES + 1)
        )
        if len(text_counts) > MAX_LANGUAGES:
            raise ValueError(
                f"the documents have more than {MAX_LANGUAGES} different labels"
            )
        bytes_per_lang = min(
            sample_bytes, total_sample_bytes // max(1, len(text_counts))
        )

        def build_automaton(sample: pa.Table) -> pa.Table:
            data, _ = normalise_texts(
                sample.sort_by("hash")["excerpt"].combine_chunks()
            )
            automaton = SuffixAutomaton(data[:bytes_per_lang].tobytes())
            return pa.table(
                {"lang": sample["lang"][:1], "automaton": [pickle.dumps(automaton)]}
            )

        samples_by_lang = _sample_excerpts(valid_df, text_counts, sample_texts).groupBy(
            "lang"
        )
        automata_df = samples_by_lang.applyInArrow(
            build_automaton, "lang string, automaton binary"
        )
        automata = {
            lang: pickle.loads(automaton)
            for lang, automaton in sorted(automata_df.collect())
        }
        self.languages = list(automata)
        self._automata = spark.sparkContext.broadcast(automata)

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred`` (the lowest-cost language), ``phrase_bytes`` (its mean phrase length) and ``score``.

        The score, from 0 to 1, is the relative cost margin over the runner-up, or over a baseline of one phrase per
        byte. Ties are broken by language name. Null texts and texts without letters get ``und`` and zeros, as
        do all texts if the model has no languages. Does not shuffle.
        """
        return expand_struct(docs, self._verdict(docs))

    def keep_known(self, docs: DataFrame, min_phrase_bytes: float = 2.0) -> DataFrame:
        """Filter to documents that contain a letter and have a mean phrase length of at least ``min_phrase_bytes``.

        The schema is unchanged. If the model has no languages, only the letter check applies.
        """
        if not self.languages:
            return docs.filter(col("text").rlike(_LETTER))
        return docs.filter(self._verdict(docs).phrase_bytes >= min_phrase_bytes)

    def _verdict(self, docs: DataFrame) -> Column:
        automata = self._automata
        return_type = "lang_pred string, score double, phrase_bytes double"
        return make_text_udf(
            docs.sparkSession,
            lambda texts: _identify_batch(texts, automata.value),
            return_type,
        )("text")


def normalise_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercased UTF-8 bytes and offsets, collapsing each run of ASCII non-letters into one space."""
    data, offsets = to_utf8_buffers(pc.utf8_lower(texts))
    data = _NON_LETTER_TO_SPACE[data]
    is_space = data == _SPACE
    is_extra_space = np.concatenate(([False], is_space[1:] & is_space[:-1], [False]))
    is_extra_space[offsets] = False
    return data[~is_extra_space[: len(data)]], offsets - np.searchsorted(
        np.flatnonzero(is_extra_space), offsets
    )


def _sample_excerpts(
    df: DataFrame, text_counts: dict[str, int], sample_size: int
) -> DataFrame:
    """Sample excerpts per language, prefiltering by hash using approximate counts so few extra rows leave the scan."""
    hash_bounds = [
        lit(value)
        for lang, count in text_counts.items()
        for value in (lang, 2.0**63 * (2 * sample_size + 20) / count)
    ]
    max_hash: Column = create_map(*hash_bounds)[col("lang")] if text_counts else lit(0)
    start = (
        pmod("hash", greatest(F.length("text") - _EXCERPT_CHARACTERS + 1, lit(1))).cast(
            "int"
        )
        + 1
    )
    excerpt = concat(substring("text", start, _EXCERPT_CHARACTERS), lit(" ")).alias(
        "excerpt"
    )
    excerpts_df = (
        df.filter(col("hash") <= max_hash).select("lang", "hash", excerpt).distinct()
    )
    ranked_df = excerpts_df.withColumn(
        "rank", row_number().over(Window.partitionBy("lang").orderBy("hash"))
    )
    return ranked_df.filter(col("rank") <= sample_size)


def _identify_batch(texts: pa.Array, automata: dict[str, SuffixAutomaton]) -> pa.Array:
    """Predict the language of each text in a batch.

    Texts are parsed in blocks, so one long text vectorises as well as many short ones. Each block starts a new phrase.
    """
    data, offsets = normalise_texts(texts)
    lengths = np.diff(offsets)
    block_offsets = lengths_to_offsets(-(-lengths // _BLOCK_BYTES))
    blocks = np.full(block_offsets[-1] * _BLOCK_BYTES, END_BYTE, np.uint8)
    for target, source, length in zip(
        (block_offsets * _BLOCK_BYTES).tolist(), offsets.tolist(), lengths.tolist()
    ):
        blocks[target : target + length] = data[source : source + length]
    columns = np.ascontiguousarray(blocks.reshape(-1, _BLOCK_BYTES).T)

    phrase_counts = [
        np.diff(lengths_to_offsets(automaton.count_phrases(columns))[block_offsets])
        for automaton in automata.values()
    ]
    phrase_bits = [
        math.log2(automaton.length + 1) + _LENGTH_BITS
        for automaton in automata.values()
    ]
    # Append two baselines that match nothing, so there is always a best and a second-best cost.
    phrase_counts = np.array([*phrase_counts, lengths, lengths])
    phrase_bits = np.array(phrase_bits + 2 * [max(phrase_bits, default=1.0)])
    costs = phrase_counts * phrase_bits[:, np.newaxis]
    best_indices, (best_cost, second_cost) = (
        costs.argmin(axis=0),
        np.sort(costs, axis=0)[:2],
    )
    has_prediction = pc.match_substring_regex(texts, _LETTER).to_numpy(
        zero_copy_only=False
    ) & bool(automata)
    return to_struct_array(
        lang_pred=pa.array([*automata, UNDETERMINED]).take(
            np.where(has_prediction, best_indices, len(automata))
        ),
        score=has_prediction * (1 - best_cost / np.maximum(second_cost, 1)),
        phrase_bytes=has_prediction
        * lengths
        / np.maximum(phrase_counts[best_indices, np.arange(len(texts))], 1),
    )

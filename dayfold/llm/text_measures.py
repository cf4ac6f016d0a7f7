"""Word- and line-level text metrics implemented with built-in Spark expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_remove,
    concat,
    concat_ws,
    get,
    least,
    length,
    lit,
    regexp_count,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from dayfold.llm.tables import text_or_empty, expand_struct

REPEAT_WINDOW = 5

_START_BITS = 31
_WHITESPACE = r"[\x20\x09-\x0D]"
_NON_WHITESPACE = r"[^\x20\x09-\x0D]"


def with_text_metrics(docs: DataFrame) -> DataFrame:
    """Add ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``; 0 for a null text."""
    text = text_or_empty()

    def build_metrics(words: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": count_word_characters(words),
            "n_symbols": count_symbols(text),
            "n_dup_lines": let(split_nonblank_lines(text), repeated_elements),
            "n_repeat_words": count_words_in_repeats(words),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    return expand_struct(docs, let(split_words(text), build_metrics))


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Spark otherwise re-evaluates each reference in a lambda."""
    return transform(F.array(value), lambda x: func(x))[0]


def split_words(text: Column) -> Column:
    """Split the text into words on ASCII whitespace."""
    return array_remove(split(text, _WHITESPACE), "")


def split_nonblank_lines(text: Column) -> Column:
    """Split the text into lines, dropping blank ones."""
    return F.filter(split(text, "\n"), lambda line: line.rlike(_NON_WHITESPACE))


def count_word_characters(words: Column) -> Column:
    return length(concat_ws("", words))


def count_matching_characters(text: Column, character_class: str) -> Column:
    return length(text) - length(regexp_replace(text, f"{character_class}++", ""))


def count_symbols(text: Column) -> Column:
    return count_matching_characters(text, "[#*$%&|<>]")


def count_words_without_letters(text: Column) -> Column:
    pattern = rf"{_WHITESPACE}[{_NON_WHITESPACE}&&\P{{L}}]++(?!{_NON_WHITESPACE})"
    return regexp_count(concat(lit(" "), text), lit(pattern))


def repeated_elements(array: Column) -> Column:
    """Count the elements that duplicate an earlier element."""
    return size(array) - size(array_distinct(array))


def count_words_in_repeats(words: Column) -> Column:
    """Count the words covered by n-grams of :data:`REPEAT_WINDOW` words that occur more than once in the text.

    Sorting the n-gram hashes finds a small set of candidates, and sorting those n-grams rules out hash collisions.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(REPEAT_WINDOW)]

    def pack_hash_and_start(start: Column) -> Column:
        return shiftleft(xxhash64(*get_ngram(start)), _START_BITS) + start

    def build_ngram_struct(start: Column) -> Column:
        return struct(
            concat_ws(" ", *get_ngram(start)).alias("run"), start.alias("start")
        )

    def count_covered_words(sorted_starts: Column) -> Column:
        word_counts = transform(
            sorted_starts,
            lambda start, i: least(
                get(sorted_starts, i + 1) - start, lit(REPEAT_WINDOW)
            ),
        )
        return aggregate(word_counts, lit(0), lambda acc, count: acc + count)

    hashed = transform(
        sequence(lit(0), size(words) - REPEAT_WINDOW), pack_hash_and_start
    )
    candidates = _filter_duplicates_by_key(
        hashed, lambda packed: shiftright(packed, _START_BITS)
    )
    starts = transform(
        candidates, lambda packed: packed.bitwiseAND((1 << _START_BITS) - 1).cast("int")
    )
    duplicates = _filter_duplicates_by_key(
        transform(starts, build_ngram_struct), lambda entry: entry.run
    )
    return when(size(words) <= REPEAT_WINDOW, 0).otherwise(
        let(sort_array(duplicates.start), count_covered_words)
    )


def _filter_duplicates_by_key(array: Column, key: Callable[[Column], Column]) -> Column:
    """Return the elements whose key occurs more than once. Elements must sort primarily by that key."""

    def keep_duplicates(sorted_array: Column) -> Column:
        def has_duplicate_key(element: Column, i: Column) -> Column:
            return (key(element) == key(get(sorted_array, i - 1))) | (
                key(element) == key(get(sorted_array, i + 1))
            )

        return F.filter(sorted_array, has_duplicate_key)

    return let(sort_array(array), keep_duplicates)

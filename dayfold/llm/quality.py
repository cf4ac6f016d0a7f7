"""Quality filters applied as a cascade, with cheap, selective rules first. No Python code runs on the executors."""

from __future__ import annotations

import logging
import time
from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    length,
    lit,
    lower,
    octet_length,
    size,
    split,
    try_divide,
    when,
)

from dayfold.llm.tables import text_or_empty
from dayfold.llm.text_measures import (
    count_matching_characters,
    let,
    split_nonblank_lines,
    repeated_elements,
    count_symbols,
    count_word_characters,
    count_words_in_repeats,
    split_words,
    count_words_without_letters,
)

# Abusive English terms. A single occurrence can be benign, so a text is rejected only if they are frequent.
TOXIC_WORDS = (
    "asshole",
    "bastard",
    "bitch",
    "clown",
    "cretin",
    "disgusting",
    "dumbass",
    "fuck",
    "idiot",
    "imbecile",
    "jerk",
    "loser",
    "moron",
    "pathetic",
    "scum",
    "scumbag",
    "shit",
    "stupid",
    "trash",
    "worthless",
)

_log = logging.getLogger(__name__)
_MIN_SECONDS = 1e-3


@dataclass(frozen=True)
class QualityRule:
    """A named filter. ``rejects`` builds a predicate from the text (never null) and its words; a null result passes."""

    name: str
    rejects: Callable[[Column, Column], Column]


def _exceeds_percent(count: Column, percent: float, total: Column) -> Column:
    return count.cast("long") * 100 > total.cast("long") * percent


def _make_line_pattern_check(
    pattern: str, percent: int
) -> Callable[[Column, Column], Column]:
    def exceeds_threshold(lines: Column) -> Column:
        return _exceeds_percent(
            size(F.filter(lines, lambda line: line.rlike(pattern))),
            percent,
            size(lines),
        )

    return lambda text, _: let(split_nonblank_lines(text), exceeds_threshold)


def _has_duplicate_lines(text: Column, _: Column) -> Column:
    return let(
        split_nonblank_lines(text),
        lambda lines: _exceeds_percent(repeated_elements(lines), 50, size(lines)),
    )


def _has_abnormal_word_length(_: Column, words: Column) -> Column:
    return ~try_divide(count_word_characters(words), size(words)).between(2, 15)


def make_blocklist_rule(name: str, terms: Iterable[str]) -> QualityRule:
    """Build a rule from a blocklist in any language, matched case-insensitively against whole runs of letters.

    The rule rejects texts with at least two matches and more than one match per 200 words.
    """
    blocklist = [term.lower() for term in terms]

    def exceeds_threshold(text: Column, words: Column) -> Column:
        n_matches = size(
            F.filter(split(text, r"\P{L}+"), lambda word: lower(word).isin(blocklist))
        )
        return n_matches.cast("long") * 200 > greatest(size(words), lit(200))

    return QualityRule(name, exceeds_threshold)


# These thresholds assume prose in languages with space-delimited words.
BASE_RULES = (
    QualityRule("too_short", lambda _, words: size(words) < 10),
    QualityRule(
        "repeated_words",
        lambda _, words: _exceeds_percent(
            count_words_in_repeats(words), 20, size(words)
        ),
    ),
)
EXTRA_RULES = (
    QualityRule(
        "symbols",
        lambda text, words: _exceeds_percent(count_symbols(text), 10, size(words)),
    ),
    QualityRule("repeated_lines", _has_duplicate_lines),
    QualityRule("word_length", _has_abnormal_word_length),
    QualityRule(
        "few_letters",
        lambda text, words: _exceeds_percent(
            count_words_without_letters(text), 40, size(words)
        ),
    ),
    QualityRule(
        "shouting",
        lambda text, _: _exceeds_percent(
            count_matching_characters(text, r"\p{Lu}"), 50, length(text)
        ),
    ),
    QualityRule("bullets", _make_line_pattern_check(r"^\s*[-*•]", 90)),
    QualityRule("ellipses", _make_line_pattern_check(r"(\.\.\.|…)\s*$", 30)),
    make_blocklist_rule("insults", TOXIC_WORDS),
)
RULES = BASE_RULES + EXTRA_RULES


@dataclass(frozen=True)
class RuleCascade:
    """Evaluates rules in order, short-circuiting at the first one that rejects a document.

    Rule order affects the cost and which rule is reported, but never whether a document is kept. Null text is
    treated as empty, which the default rules reject. Applying the cascade does not shuffle.
    """

    rules: Sequence[QualityRule] = RULES

    @classmethod
    def tuned_on(
        cls,
        docs: DataFrame,
        rules: Sequence[QualityRule] = RULES,
        sample_rows: int = 2000,
    ) -> RuleCascade:
        """Build a cascade ordered by rule cost and selectivity, measured on a random sample of about ``sample_rows``."""
        texts_df = docs.select(text_or_empty().alias("text"))
        sample_df = texts_df.sample(
            min(1.0, sample_rows / max(texts_df.count(), 1)), seed=0
        ).repartition(1)
        sample_df = sample_df.withColumn("words", split_words(col("text"))).persist()
        conditions = {rule: rule.rejects(col("text"), col("words")) for rule in rules}
        try:
            results = sample_df.select(array(*conditions.values())).collect()
            scan_seconds = _benchmark_condition(
                sample_df, octet_length("text") > size("words")
            )
            costs = {
                rule: max(
                    _benchmark_condition(sample_df, conditions[rule]) - scan_seconds,
                    _MIN_SECONDS,
                )
                for rule in rules
            }
        finally:
            sample_df.unpersist()

        rejection_counts = Counter(
            frozenset(rule for rule, is_rejected in zip(rules, row[0]) if is_rejected)
            for row in results
        )
        ordered_rules = order_rules(costs, rejection_counts)
        _log.info(
            "rules and their seconds: %s",
            ", ".join(f"{rule.name} {costs[rule]:.3f}" for rule in ordered_rules),
        )
        return cls(ordered_rules)

    def rejected_by(self) -> Column:
        """Return the name of the first rule that rejects the text, or null if it passes every rule."""
        text = text_or_empty()
        null_string = lit(None).cast("string")

        def get_first_rejection(words: Column) -> Column:
            return coalesce(
                *(when(rule.rejects(text, words), rule.name) for rule in self.rules),
                null_string,
            )

        return let(split_words(text), get_first_rejection)

    def judge(self, docs: DataFrame) -> DataFrame:
        """Add the ``rejected_by`` and ``kept`` columns."""
        return docs.withColumn("rejected_by", self.rejected_by()).withColumn(
            "kept", col("rejected_by").isNull()
        )

    def keep(self, docs: DataFrame) -> DataFrame:
        """Filter to documents that pass every rule. The schema is unchanged."""
        return docs.filter(self.rejected_by().isNull())


def order_rules(
    costs: Mapping[QualityRule, float],
    rejection_counts: Mapping[frozenset[QualityRule], int],
) -> list[QualityRule]:
    """Greedily order rules by additional documents rejected per unit cost, breaking ties by lowest cost.

    ``rejection_counts`` counts documents by the set of rules that reject them, so documents already rejected by an
    earlier rule do not count towards a rule's score.
    """
    ordered_rules: list[QualityRule] = []

    def score_rule(rule: QualityRule) -> tuple[float, float]:
        n_rejected = sum(
            count
            for rules, count in rejection_counts.items()
            if rule in rules and rules.isdisjoint(ordered_rules)
        )
        return n_rejected / costs[rule], -costs[rule]

    while remaining := [rule for rule in costs if rule not in ordered_rules]:
        ordered_rules.append(max(remaining, key=score_rule))
    return ordered_rules


def _benchmark_condition(sample_df: DataFrame, condition: Column) -> float:
    """Return the seconds taken to evaluate ``condition``, after a warm-up run to exclude planning and compilation."""
    query = sample_df.select(condition)
    query.collect()
    start = time.perf_counter()
    query.collect()
    return time.perf_counter() - start

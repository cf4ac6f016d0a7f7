"""Licence notice detection using the Dice coefficient between sets of word bigrams."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import get

from dayfold.llm.license_templates import TEMPLATES
from dayfold.llm.tasks import make_text_udf

Bigram = tuple[str, str]

_WORD_PATTERN = re.compile(r"[^\W_]+")
_SENTENCE_END_PATTERN = re.compile(r"\n|[.!?](?=\s)|\Z")
_NOTICES_TYPE = pa.list_(
    pa.struct(
        {
            "license": pa.string(),
            "dice": pa.float64(),
            "start": pa.int32(),
            "end": pa.int32(),
        }
    )
)


class LicenseNotice(NamedTuple):
    license: str
    dice: float
    start: int
    end: int


class _Sentence(NamedTuple):
    start: int
    end: int
    bigrams: set[Bigram]
    bridge: Bigram
    """The bigram formed by the previous sentence's last word and this sentence's first word."""


def scan_licenses(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    threshold: float = 0.8,
) -> DataFrame:
    """Add ``notices`` (the passages that match a template) and the ``license`` and ``dice`` of the best match.

    A passage is any span of whole sentences or lines, so notices are detected within long texts, even if line-wrapped
    or prefixed by comment markers. Matching ignores case and punctuation and treats "licence" as "license". Each
    notice has ``license``, ``dice`` and the character offsets ``start`` and ``end``. Notices are ranked by highest
    Dice coefficient, then longest span, earliest start and licence name. Any that overlap a better one are dropped.

    Texts without a notice, including null and empty texts, get an empty list and nulls. Does not shuffle.
    """
    matcher = TemplateMatcher(templates, threshold)

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [matcher.notices(text) for text in texts.to_pylist()], _NOTICES_TYPE
        )

    notices_udf = make_text_udf(
        docs.sparkSession,
        scan_batch,
        "array<struct<license: string, dice: double, start: int, end: int>>",
    )
    best_match = get("notices", 0)
    return docs.withColumn("notices", notices_udf("text")).withColumns(
        {"license": best_match.license, "dice": best_match.dice}
    )


def tokenize_words(text: str) -> list[str]:
    return _WORD_PATTERN.findall(text.lower().replace("licenc", "licens"))


def bigrams(words: Sequence[str]) -> set[Bigram]:
    return set(zip(words, words[1:]))


class TemplateMatcher:
    """Matches passages against licence templates, using size bounds to prune comparisons.

    To reach a Dice coefficient of ``t`` against a template of ``n`` bigrams, a passage must share at least
    ``n t / (2 - t)`` of them and contain at most ``n (2 - t) / t`` bigrams in total.
    """

    def __init__(
        self, templates: Mapping[str, Sequence[str]], threshold: float
    ) -> None:
        if not 0 < threshold <= 1:
            raise ValueError(
                f"the threshold must be above 0 and at most 1, not {threshold}"
            )
        self._threshold = threshold
        self._ratio = threshold / (2 - threshold) * (1 - 1e-9)
        self._templates = [
            (name, bigrams(tokenize_words(text)))
            for name in templates
            for text in templates[name]
        ]
        if not all(template for _, template in self._templates):
            raise ValueError("a template needs at least two words")
        self._known = set().union(*(template for _, template in self._templates))

    def notices(self, text: str) -> list[LicenseNotice]:
        words = tokenize_words(text)
        shared_bigrams = self._known.intersection(zip(words, words[1:]))
        candidates = [
            (name, template)
            for name, template in self._templates
            if len(shared_bigrams & template) >= len(template) * self._ratio
        ]
        if not candidates:
            return []

        sentences = list(_split_sentences(text))
        matches = [
            notice
            for name, template in candidates
            for notice in self._matches(sentences, name, template)
        ]
        covered_mask, selected = bytearray(len(text)), []
        for notice in sorted(
            matches,
            key=lambda match: (
                -match.dice,
                match.start - match.end,
                match.start,
                match.license,
            ),
        ):
            if covered_mask.find(1, notice.start, notice.end) < 0:
                covered_mask[notice.start : notice.end] = b"\1" * (
                    notice.end - notice.start
                )
                selected.append(notice)
        return selected

    def _matches(
        self, sentences: Sequence[_Sentence], name: str, template: set[Bigram]
    ) -> Iterator[LicenseNotice]:
        """Yield matching passages, extending a window from each sentence until it exceeds the size bound."""
        min_bigrams = len(template) * self._ratio
        max_bigrams = math.floor(len(template) / self._ratio)
        for i, first in enumerate(sentences):
            passage: set[Bigram] = set()
            # Cap the window: a passage with more sentences than distinct bigrams is only repeating text.
            for last in sentences[i : i + max_bigrams + 1]:
                passage |= (
                    last.bigrams if last is first else last.bigrams | {last.bridge}
                )
                if len(passage) > max_bigrams:
                    break
                if len(passage) >= min_bigrams:
                    dice = 2 * len(passage & template) / (len(passage) + len(template))
                    if dice >= self._threshold:
                        yield LicenseNotice(name, dice, first.start, last.end)


def _split_sentences(text: str) -> Iterator[_Sentence]:
    start, last_word = 0, ""
    for boundary in _SENTENCE_END_PATTERN.finditer(text):
        sentence = text[start : boundary.end()]
        if words := tokenize_words(sentence):
            trimmed_start = boundary.end() - len(sentence.lstrip())
            yield _Sentence(
                trimmed_start,
                start + len(sentence.rstrip()),
                bigrams(words),
                (last_word, words[0]),
            )
            last_word = words[-1]
        start = boundary.end()

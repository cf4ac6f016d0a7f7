"""Brute-force reference implementations of the corpus operators."""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping, Sequence
from functools import cache
from itertools import combinations

from tokenizers import Tokenizer

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


@cache
def library_tokenizer(file_name: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], file_name))


def reference_token_ids(file_name: str, text: str | None) -> list[int]:
    return library_tokenizer(file_name).encode(text or "", add_special_tokens=False).ids


def find_duplicate_spans(
    texts: Sequence[str | None], window: int, keep_first: bool
) -> list[list[tuple[int, int]]]:
    """Return the maximal byte spans covered by duplicate windows for each text, in input order."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        hash(data[offset : offset + window])
        for data in encoded
        for offset in range(len(data) - window + 1)
    )
    seen, result = set(), []
    for data in encoded:
        spans: list[tuple[int, int]] = []
        for offset in range(len(data) - window + 1):
            window_hash = hash(data[offset : offset + window])
            if window_hash in seen if keep_first else counts[window_hash] > 1:
                spans.append(
                    (
                        spans.pop()[0] if spans and spans[-1][1] >= offset else offset,
                        offset + window,
                    )
                )
            seen.add(window_hash)
        result.append(spans)
    return result


def without(text: str | None, runs: Iterable[tuple[int, int]]) -> bytes:
    data = bytearray((text or "").encode())
    for start, end in sorted(runs, reverse=True):
        del data[start:end]
    return bytes(data)


def shingles(text: str | None, shingle_size: int) -> set[tuple[str, ...]]:
    words = WORD_PATTERN.findall(
        re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
    )
    return (
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, 1))
        }
        if words
        else set()
    )


def smallest_reachable(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    neighbours = defaultdict(list)
    for src, dst in edges:
        neighbours[src].append(dst)
        neighbours[dst].append(src)
    component_ids: dict[int, int] = {}
    for start in sorted(nodes):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = start
                stack += neighbours[node]
    return component_ids


def near_duplicate_components(
    texts: Mapping[int, str | None], shingle_size: int, threshold_percent: int = 80
) -> dict[int, int]:
    shingle_sets = {
        doc_id: set(map(hash, shingles(text, shingle_size)))
        for doc_id, text in texts.items()
    }

    def meets_jaccard_threshold(left: set, right: set) -> bool:
        n_shared = len(left & right)
        return n_shared > 0 and 100 * n_shared >= threshold_percent * (
            len(left) + len(right) - n_shared
        )

    return smallest_reachable(
        shingle_sets,
        (
            pair
            for pair in combinations(shingle_sets, 2)
            if meets_jaccard_threshold(*map(shingle_sets.get, pair))
        ),
    )


def compute_quality_metrics(text: str | None) -> tuple[int, int, int, int, int]:
    """Return the counts of words, word characters, symbols, duplicate lines and words in duplicate 5-grams."""
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    duplicate_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(duplicate_positions),
    )
